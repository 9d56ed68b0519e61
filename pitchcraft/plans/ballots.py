"""Award-ballot tables from stored voting pages.

Pages arrive as rows ``(page_id, url, year, fetched_at, http_status, html)``.
One job extracts the first table of each page (:mod:`pitchcraft.sources.html_tables`),
finds its header row, cleans the header into column names and spreads the
candidate rows over a fixed set of named columns, so that all years and page
layouts land in one table.

Each page is parsed where it is read and its table stays in one row until the candidates
are spread out.  The only shuffle, by address, carries these tables and never HTML.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchcraft.functions import expressions as E
from pitchcraft.functions.names import clean_header_udf
from pitchcraft.sources.html_tables import page_tables, spread_cells

# Cleaned header names whose output column has another name.
RENAMES = {
    "yo_b": "year_on_ballet",
    "ho_fm": "hof_monitor",
    "ho_fs": "hof_standard",
    "g": "games_played",
    "yrs": "years_pro",
    "ops_2": "ops_plus",
    "era_2": "era_plus",
    "g_2": "games_pitched",
    "h_2": "ha",
    "hr_2": "hra",
    "bb_2": "bba",
}
# Output columns of the candidate table, by cleaned header name, in order.
BALLOT_SOURCE_COLUMNS = [
    "rk", "name", "yo_b", "votes", "percent_vote", "ho_fm", "ho_fs", "yrs", "war", "war7",
    "jaws", "jpos", "g", "ab", "r", "h", "hr", "rbi", "sb", "bb", "ba", "obp", "slg", "ops",
    "ops_2", "w", "l", "era", "era_2", "whip", "g_2", "gs", "sv", "ip", "h_2", "hr_2", "bb_2",
    "so", "pos_summary",
]
BALLOT_COLUMNS = (["page_id", "row_idx", "year", "url"]
                  + [RENAMES.get(c, c) for c in BALLOT_SOURCE_COLUMNS]
                  + ["removed_from_ballet", "elected_in_future"])
REQUIRED_SOURCE_COLUMNS = ("name", "percent_vote")


def chosen_tables(pages: DataFrame) -> DataFrame:
    """The tables of the pages to use: fetched with status 200 and a document, latest per url.

    Every such page is parsed where it is read, and the latest fetch (greatest
    ``fetched_at``, then ``page_id``) is chosen among the parsed tables.  So documents are
    read once and never shuffled.
    """
    ok = page_tables(pages.filter(F.col("http_status") == 200), keep=("url", "year", "fetched_at"))
    table = F.struct("page_id", "year", "has_table", "width", "rows")
    latest = ok.groupBy("url").agg(F.max_by(table, F.struct("fetched_at", "page_id")).alias("table"))
    return latest.select("url", "table.*")


def header_row(rows: str = "rows") -> Column:
    """The number of a table's header row: 1 below a banner of ``th`` cells only, else 0."""
    banner = F.exists(rows, lambda r: (r["row_idx"] == 0) & r["all_th"])
    return F.when(banner, 1).otherwise(0)


def with_headers(tables: DataFrame) -> DataFrame:
    """Adds each table's ``header_row``, its cells as ``header_cells`` and their clean ``names``.

    Tables without a header row are left out.
    """
    found = tables.withColumn("header_row", header_row())
    own = F.get(F.filter("rows", lambda r: r["row_idx"] == F.col("header_row")), F.lit(0))
    found = found.withColumn("header", own).filter(F.col("header").isNotNull())
    found = found.withColumn("header_cells", spread_cells(F.col("header.cells"), F.col("width"))).drop("header")
    return found.withColumn("names", clean_header_udf("header_cells"))


def ballot_headers(pages: DataFrame) -> DataFrame:
    """One row per header cell of each page: position, raw text, clean name."""
    cells = with_headers(page_tables(pages)).select(
        "page_id",
        F.posexplode(F.arrays_zip(F.col("header_cells").alias("raw"),
                                  F.col("names").alias("clean"))),
    )
    return cells.select(
        "page_id", F.col("pos").cast("int").alias("position"),
        F.col("col.raw").alias("raw_name"), F.col("col.clean").alias("clean_name"),
    ).filter(F.col("raw_name").isNotNull())


def ballot_layouts(pages: DataFrame) -> DataFrame:
    """Distinct header layouts (ordered clean names) with their page count and years."""
    heads = with_headers(page_tables(pages, keep=("year",))).select(
        "year", F.filter("names", lambda n: n.isNotNull()).alias("columns"))
    return heads.groupBy("columns").agg(
        F.count(F.lit(1)).alias("pages"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )


def candidate_rows(tables: DataFrame) -> DataFrame:
    """Rows after the header row, with a ``cell`` map from clean name to text.

    A page's names are cleaned once and reach its rows when these are spread out, without
    a shuffle.  Page attributes such as ``url`` pass through.
    """
    extra = [c for c in tables.columns if c not in ("page_id", "has_table", "width", "rows")]
    data = with_headers(tables).select(
        "page_id", "width", "header_row", "header_cells", "names", *extra, F.explode("rows").alias("row"))
    data = data.filter(F.col("row.row_idx") > F.col("header_row")).withColumn(
        "cells", spread_cells(F.col("row.cells"), F.col("width")))
    pairs = F.arrays_zip(F.col("names").alias("k"), F.col("cells").alias("v"))
    cell = F.map_from_entries(F.filter(pairs, lambda e: e["k"].isNotNull()))
    return data.select("page_id", F.col("row.row_idx").alias("row_idx"), cell.alias("cell"),
                       (F.col("cells") == F.col("header_cells")).alias("repeats_header"), *extra)


def ballot_table(pages: DataFrame) -> DataFrame:
    """The clean candidate table of all usable pages, every year at once.

    Header names are cleaned, the known columns renamed, a column missing from a
    page's layout is NULL there, and pages without a table give no rows.  From
    the raw name: ``removed_from_ballet`` is 1 when it starts with ``X-`` and
    ``elected_in_future`` when it contains ``HOF``; the name then loses the first
    ``X-`` and the first ``HOF`` and its white space is squished.
    ``percent_vote`` becomes a number (``"77.9%"`` is 77.9); other cells stay
    text.
    """
    return _ballot_rows(pages).drop("repeats_header")


def _ballot_rows(pages: DataFrame) -> DataFrame:
    """The candidate table with ``repeats_header``: the row repeats the header's text."""
    j = candidate_rows(chosen_tables(pages))
    raw_name = F.col("cell")["name"]
    cols = [F.col("page_id"), F.col("row_idx").cast("int").alias("row_idx"),
            F.col("year"), F.col("url")]
    for src in BALLOT_SOURCE_COLUMNS:
        value = F.col("cell")[src]
        if src == "name":
            value = clean_candidate_name(value)
        elif src == "percent_vote":
            value = E.parse_percent(value)
        cols.append(value.alias(RENAMES.get(src, src)))
    cols += [
        removed_flag(raw_name).alias("removed_from_ballet"),
        elected_flag(raw_name).alias("elected_in_future"),
        F.coalesce(F.col("repeats_header"), F.lit(False)).alias("repeats_header"),
    ]
    return j.select(*cols)


def clean_candidate_name(raw: Column) -> Column:
    """The first ``X-`` and then the first ``HOF`` removed, white space squished.

    ``HOF`` is matched bare, so ``"A (HOF)"`` becomes ``"A ()"``.
    """
    return E.squish(E.remove_first(E.remove_first(raw, "X-"), "HOF"))


def removed_flag(raw: Column) -> Column:
    """1 when the raw name starts with ``X-`` (taken off the ballot), else 0."""
    return F.coalesce(E.starts_with_flag(raw, "X-"), F.lit(0))


def elected_flag(raw: Column) -> Column:
    """1 when the raw name contains ``HOF`` (elected in a later year), else 0."""
    return F.coalesce(E.contains_flag(raw, "HOF"), F.lit(0))


NAME_CLEANING_COLUMNS = [
    "page_id", "row_idx", "raw_name", "removed_from_ballet", "elected_in_future", "name",
    "raw_percent_vote", "percent_vote",
]


def name_cleaning(pages: DataFrame) -> DataFrame:
    """The raw name and vote-share cells of every candidate row beside their clean values.

    The same page rule, header handling and cleaning as :func:`ballot_table`,
    with the cell text kept, so that each step (the two flags, the removal of
    the first ``X-`` and ``HOF``, the white-space squish and the reading of
    ``"77.9%"`` as 77.9) can be checked row by row on every stored page.
    """
    cand = candidate_rows(chosen_tables(pages))
    raw_name, raw_pct = F.col("cell")["name"], F.col("cell")["percent_vote"]
    return cand.select(
        "page_id", F.col("row_idx").cast("int").alias("row_idx"),
        raw_name.alias("raw_name"),
        removed_flag(raw_name).alias("removed_from_ballet"),
        elected_flag(raw_name).alias("elected_in_future"),
        clean_candidate_name(raw_name).alias("name"),
        raw_pct.alias("raw_percent_vote"),
        E.parse_percent(raw_pct).alias("percent_vote"),
    )


HISTORY_COLUMNS = [
    "ballot_body", "name", "first_year", "last_year", "ballots", "appearances",
    "best_percent_vote", "removed_from_ballet", "elected_in_future",
]


def ballot_body(url: str = "url") -> Column:
    """The voting body of a yearly page: its address without the year and extension."""
    return F.regexp_replace(F.col(url), r"[0-9]{4}\.[A-Za-z]+$", "")


def candidate_history(pages: DataFrame) -> DataFrame:
    """One row per candidate of each voting body across all years of its ballots.

    Built from the candidate table under the same page rule; header rows that
    repeat inside a table body and rows without a name are not candidates.
    ``ballots`` counts distinct ballot years, ``appearances`` candidate rows;
    ``best_percent_vote`` is the highest share received; each flag is 1 when
    any of the candidate's rows has it (``elected_in_future``: marked as
    elected later).
    """
    cand = _ballot_rows(pages).filter(
        ~F.col("repeats_header") & F.col("name").isNotNull() & (F.col("name") != ""))
    return cand.groupBy(ballot_body().alias("ballot_body"), "name").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count_distinct("year").alias("ballots"),
        F.count(F.lit(1)).alias("appearances"),
        F.max("percent_vote").alias("best_percent_vote"),
        F.max("removed_from_ballet").alias("removed_from_ballet"),
        F.max("elected_in_future").alias("elected_in_future"),
    ).select(*HISTORY_COLUMNS)


def ballot_fetch_quality(pages: DataFrame) -> DataFrame:
    """Per year: stored pages, failed fetches, pages without a table, used pages
    and candidate rows.

    Documents are read and parsed once; of each page only whether it has a table and the
    number of its candidate rows go on.
    """
    status, html = F.col("http_status"), F.col("html")
    read = page_tables(
        pages.select("page_id", "url", "year", "fetched_at", (status == 200).alias("fetched"), html.isNotNull().alias("stored"),
                     F.coalesce(html, F.lit("")).alias("html")).withColumn("filled", F.col("html") != ""),
        keep=("url", "year", "fetched_at", "fetched", "stored", "filled"))
    parsed = read.select(
        "year", "url", "has_table", (F.coalesce("fetched", F.lit(False)) & F.col("stored")).alias("usable"),
        (F.coalesce("fetched", F.lit(False)) & F.col("filled")).alias("sound"),
        F.struct("fetched_at", "page_id").alias("fetch"),
        F.size(F.filter("rows", lambda r: r["row_idx"] > header_row())).cast("long").alias("found"))
    latest = F.max(F.when(F.col("usable"), F.col("fetch"))).over(Window.partitionBy("url"))
    used = F.col("usable") & F.col("has_table") & (F.col("fetch") == F.col("latest"))
    return parsed.withColumn("latest", latest).groupBy("year").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count(F.when(~F.col("sound"), 1)).alias("failed"),
        F.count(F.when(F.col("sound") & ~F.col("has_table"), 1)).alias("no_table"),
        F.count(F.when(used, 1)).alias("used"),
        F.coalesce(F.sum(F.when(used, F.col("found"))), F.lit(0)).alias("candidates"),
    )


def ballot_page_select(spark: SparkSession, pages: DataFrame, prefix: str,
                       first_year: int, last_year: int, suffix: str = ".shtml") -> DataFrame:
    """Addresses ``prefix + year + suffix`` for a range of years and finds each fetch.

    Per year: the latest fetch of exactly that address (greatest ``fetched_at``,
    then ``page_id``) whatever its status, and the number of fetches; NULLs when
    it was never fetched.  Pages are reduced to one row per address before the
    join, and only addresses with the prefix are read.
    """
    years = spark.range(first_year, last_year + 1).select(F.col("id").cast("int").alias("year"))
    wanted = years.withColumn("url", F.concat(F.lit(prefix), F.col("year").cast("string"),
                                              F.lit(suffix)))
    fetched = (pages.filter(F.col("url").startswith(prefix))
               .groupBy(F.col("url").alias("_url"))
               .agg(F.max(F.struct("fetched_at", "page_id", "http_status")).alias("_best"),
                    F.count(F.lit(1)).alias("fetches")))
    j = wanted.join(fetched, wanted["url"] == fetched["_url"], "left")
    return j.select(
        "year", "url", F.col("_best.page_id").alias("page_id"),
        F.col("_best.http_status").alias("http_status"),
        F.col("_best.fetched_at").alias("fetched_at"),
        F.coalesce(F.col("fetches"), F.lit(0)).cast("long").alias("fetches"),
    )


TRAJECTORY_COLUMNS = [
    "ballot_body", "name", "year", "page_id", "row_idx", "percent_vote", "ballot_number",
    "previous_year", "previous_percent_vote", "change",
]


def vote_trajectory(pages: DataFrame) -> DataFrame:
    """Each candidate row with the candidate's previous ballot in the same voting body.

    Candidates are told apart by voting body and name, over the candidate
    rows of :func:`candidate_history`.  Rows are ordered by year, then page
    and row (a name twice on one page keeps both rows); ``ballot_number``
    counts from 1, ``previous_*`` are the prior row's year and share, and
    ``change`` is the difference in share, NULL on a first ballot or when a
    share is missing.  The window is partitioned by candidate, whose rows are
    one per ballot year.
    """
    cand = _ballot_rows(pages).filter(
        ~F.col("repeats_header") & F.col("name").isNotNull() & (F.col("name") != ""))
    cand = cand.select(ballot_body().alias("ballot_body"), "name", "year", "page_id",
                       "row_idx", "percent_vote")
    w = Window.partitionBy("ballot_body", "name").orderBy("year", "page_id", "row_idx")
    prev_share = F.lag("percent_vote").over(w)
    return cand.select(
        "ballot_body", "name", "year", "page_id", "row_idx", "percent_vote",
        F.row_number().over(w).cast("int").alias("ballot_number"),
        F.lag("year").over(w).alias("previous_year"),
        prev_share.alias("previous_percent_vote"),
        (F.col("percent_vote") - prev_share).alias("change"),
    )
