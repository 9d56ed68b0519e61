"""HTML extraction, header cleaning and the candidate table on hand-built pages.

All page contents below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pitchcraft import jobs
from pitchcraft.functions.names import clean_name, clean_names
from pitchcraft.plans import ballots
from pitchcraft.plans import ballots_sql as S
from pitchcraft.sources import tables
from pitchcraft.sources.html_tables import first_table, html_first_table
from pitchcraft.sources.tables import BALLOT_PAGE_SCHEMA
from tests.compare import assert_same_rows, spark_rows


def test_first_table_rows_handles_odd_markup():
    html = ("<p>intro</p><table><tr><th colspan='2'>A</th></tr>"
            "<tr><td>1<td>x&nbsp;HOF <table><tr><td>in</td></tr></table></td><td> 3 </td></tr>"
            "<tr><td>z</table><table><tr><td>second</td></tr></table>")
    assert first_table(html) == (True, 3, [
        (0, True, [("A", 2)]),
        (1, False, [("1", 1), ("x\xa0HOF in", 1), ("3", 1)]),
        (2, False, [("z", 1)]),
    ])


def test_cells_are_repeated_and_padded(spark):
    pages = spark.createDataFrame([(1, "<table><tr><th colspan='2'>A</th></tr><tr><td>1<td>2<td>3</table>")], "page_id long, html string")
    assert [tuple(r) for r in html_first_table(pages).orderBy("row_idx").collect()] == [
        (1, 0, True, ["A", "A", None]), (1, 1, False, ["1", "2", "3"])]


def test_no_table_and_broken_markup():
    for html in ("<html><body><p>No election was held.</p></body></html>", None, ""):
        assert first_table(html) == (False, 0, [])
    # An unfinished table yields the rows read so far; a bogus colspan counts as 1.
    assert first_table("<table><tr><td colspan='x'>a</td><td colspan='0'>b") == (
        True, 2, [(0, False, [("a", 1), ("b", 1)])])


def test_clean_names():
    assert [clean_name(x) for x in ["YoB", "HOFm", "HOFs", "%vote", "OPS+", "Pos Summary",
                                    "WAR7", "Rk", "", "1st", "Émile's #"]] == [
        "yo_b", "ho_fm", "ho_fs", "percent_vote", "ops", "pos_summary", "war7", "rk", "x",
        "x1st", "emiles_number"]
    assert clean_names(["G", "OPS", "OPS+", "G", "%vote", "HOFm", None]) == [
        "g", "ops", "ops_2", "g_2", "percent_vote", "ho_fm", None]
    once = clean_names(["H", "HR", "H", "HR", "H"])
    assert once == ["h", "hr", "h_2", "hr_2", "h_3"]
    assert len(set(once)) == len(once)


HEADER_NEW = ["Rk", "Name", "YoB", "Votes", "%vote", "HOFm", "HOFs", "Yrs", "WAR", "G", "OPS",
              "OPS+", "ERA", "ERA+", "G", "H", "HR", "BB"]
HEADER_OLD = ["Rk", "Name", "YoB", "Votes", "%vote", "HOFm", "HOFs", "Yrs", "WAR", "G", "OPS",
              "ERA", "G", "H", "HR", "BB"]


def _page(header, rows, banner=True):
    head = "<tr class='over_header'><th colspan='4'></th><th colspan='5'>Stats</th></tr>" if banner else ""
    head += "<tr>" + "".join(f"<th>{h}</th>" for h in header) + "</tr>"
    body = "".join("<tr>" + "".join(f"<td>{c}</td>" for c in r) + "</tr>" for r in rows)
    return (f"<html><script>var t='<b>';</script><table id='b'>{head}{body}</table>"
            f"<table><tr><td>other</td></tr></table></html>")


def _row(header, **cells):
    return [cells.get(h, str(i)) for i, h in enumerate(header)]


def _pages(spark):
    t0 = dt.datetime(2026, 5, 1, 12, 0, 0)
    new_rows = [
        _row(HEADER_NEW, Name="X-<a href='#'>Ann&nbsp;Lee</a> HOF", **{"%vote": " 77.9 % "}),
        _row(HEADER_NEW, Name="MAX-Lee", **{"%vote": ""}),
        _row(HEADER_NEW, Name="Bo (HOF)", **{"%vote": "5%"}),
        HEADER_NEW,  # a repeated header row inside the body stays a row
    ]
    old_rows = [_row(HEADER_OLD, Name="Cy Old", **{"%vote": "12.5%"})]
    data = [
        (1, "u/hof_2001.shtml", 2001, t0, 200, _page(HEADER_NEW, new_rows)),
        (2, "u/hof_1950.shtml", 1950, t0, 200, _page(HEADER_OLD, old_rows)),
        # re-fetches: a newer 503 does not replace; a newer 200 does
        (3, "u/hof_1950.shtml", 1950, t0 + dt.timedelta(days=1), 503, None),
        (4, "u/hof_1951.shtml", 1951, t0, 200, _page(HEADER_OLD, old_rows)),
        (5, "u/hof_1951.shtml", 1951, t0 + dt.timedelta(days=2), 200,
         "<html><p>No election was held in 1951.</p></html>"),
        (6, "u/hof_1952.shtml", 1952, t0, 404, ""),
    ]
    return spark.createDataFrame(data, BALLOT_PAGE_SCHEMA)


def test_ballot_table_rules(spark):
    out = ballots.ballot_table(_pages(spark))
    assert out.columns == ballots.BALLOT_COLUMNS
    rows = {(r.page_id, r.row_idx): r for r in out.collect()}
    assert sorted(rows) == [(1, 2), (1, 3), (1, 4), (1, 5), (2, 2)]
    ann = rows[(1, 2)]
    assert (ann.name, ann.removed_from_ballet, ann.elected_in_future) == ("Ann Lee", 1, 1)
    assert ann.percent_vote == 77.9
    assert ann.games_played == "9" and ann.games_pitched == "14"
    assert ann.ops_plus == "11" and ann.era_plus == "13" and ann.h == "15" and ann.ha is None
    mid = rows[(1, 3)]
    assert (mid.name, mid.removed_from_ballet, mid.elected_in_future) == ("MALee", 0, 0)
    assert mid.percent_vote is None
    bo = rows[(1, 4)]
    assert (bo.name, bo.elected_in_future, bo.percent_vote) == ("Bo ()", 1, 5.0)
    assert rows[(1, 5)].name == "Name" and rows[(1, 5)].percent_vote is None
    old = rows[(2, 2)]
    assert old.ops_plus is None and old.era_plus is None and old.war7 is None
    assert old.games_pitched == "12" and old.year == 1950 and old.percent_vote == 12.5


def test_headers_layouts_and_quality(spark):
    pages = _pages(spark)
    heads = ballots.ballot_headers(pages).filter("page_id = 1").orderBy("position").collect()
    assert [h.raw_name for h in heads] == HEADER_NEW
    assert [h.clean_name for h in heads][9:15] == ["g", "ops", "ops_2", "era", "era_2", "g_2"]
    layouts = {tuple(r.columns): (r.pages, r.first_year, r.last_year)
               for r in ballots.ballot_layouts(pages).collect()}
    assert len(layouts) == 2 and sorted(layouts.values()) == [(1, 2001, 2001), (2, 1950, 1951)]
    q = {r.year: tuple(r)[1:] for r in ballots.ballot_fetch_quality(pages).collect()}
    assert q == {2001: (1, 0, 0, 1, 4), 1950: (2, 1, 0, 1, 1), 1951: (2, 0, 1, 0, 0),
                 1952: (1, 1, 0, 0, 0)}


def test_page_select_matches_sql(spark, duck, tables_dir):
    df = jobs.ballot_page_select(spark, tables_dir)
    expected = duck.execute(S.BALLOT_PAGE_SELECT_SQL)
    assert df.columns == [d[0] for d in expected.description]
    assert_same_rows(spark_rows(df), expected.fetchall())


def test_stored_pages_give_a_candidate_table(spark, tables_dir):
    out = jobs.ballot_table(spark, tables_dir)
    assert out.columns == ballots.BALLOT_COLUMNS
    assert out.count() > 0
    assert out.filter("name IS NULL").count() == 0
    assert out.groupBy("page_id", "row_idx").count().filter("count > 1").count() == 0


def test_candidate_history_against_brute_force(spark):
    t0 = dt.datetime(2026, 5, 1, 12, 0, 0)
    later = [
        _row(HEADER_NEW, Name="Ann Lee HOF", **{"%vote": "81.0%"}),
        _row(HEADER_NEW, Name="Cy Old", **{"%vote": "3%"}),
        _row(HEADER_NEW, Name="", **{"%vote": "1%"}),
        HEADER_NEW,
    ]
    extra = spark.createDataFrame([
        (7, "u/hof_2002.shtml", 2002, t0, 200, _page(HEADER_NEW, later)),
        (8, "v/hof_2002.shtml", 2002, t0, 200, _page(HEADER_OLD, [
            _row(HEADER_OLD, Name="Ann Lee", **{"%vote": "40%"})])),
    ], BALLOT_PAGE_SCHEMA)
    pages = _pages(spark).unionByName(extra)
    out = ballots.candidate_history(pages)
    assert out.columns == ballots.HISTORY_COLUMNS

    table = ballots.ballot_table(pages).collect()
    header_text = ballots.ballot_table(spark.createDataFrame(
        [(1, "h/hof_2000.shtml", 2000, t0, 200, _page(HEADER_NEW, [HEADER_NEW]))],
        BALLOT_PAGE_SCHEMA)).collect()[0].name
    expected = {}
    for r in table:
        if not r.name or r.name == header_text and r.rk == "Rk":
            continue
        key = (r.url[: -len("2001.shtml")], r.name)
        expected.setdefault(key, []).append(r)
    want = []
    for (body, name), rs in expected.items():
        votes = [r.percent_vote for r in rs if r.percent_vote is not None]
        want.append((body, name, min(r.year for r in rs), max(r.year for r in rs),
                     len({r.year for r in rs}), len(rs), max(votes) if votes else None,
                     max(r.removed_from_ballet for r in rs),
                     max(r.elected_in_future for r in rs)))
    assert_same_rows(spark_rows(out), want)
    got = {(r.ballot_body, r.name): r for r in out.collect()}
    ann = got[("u/hof_", "Ann Lee")]
    assert (ann.first_year, ann.last_year, ann.ballots, ann.best_percent_vote) == (2001, 2002, 2, 81.0)
    assert (ann.removed_from_ballet, ann.elected_in_future) == (1, 1)
    assert got[("v/hof_", "Ann Lee")].ballots == 1
    assert ("u/hof_", "Name") not in got


def test_name_cleaning_shows_each_step(spark):
    pages = _pages(spark)
    steps = {(r.page_id, r.row_idx): r for r in ballots.name_cleaning(pages).collect()}
    table = {(r.page_id, r.row_idx): r for r in ballots.ballot_table(pages).collect()}
    assert steps.keys() == table.keys()
    for key, r in steps.items():
        t = table[key]
        assert (r.name, r.percent_vote, r.removed_from_ballet, r.elected_in_future) == (
            t.name, t.percent_vote, t.removed_from_ballet, t.elected_in_future)
    ann = steps[(1, 2)]
    assert ann.raw_name == "X-Ann\xa0Lee HOF" and ann.raw_percent_vote == "77.9 %"
    assert (ann.name, ann.percent_vote) == ("Ann Lee", 77.9)
    assert steps[(1, 4)].raw_name == "Bo (HOF)" and steps[(1, 4)].name == "Bo ()"


def test_documents_are_read_once_and_not_shuffled(spark, tables_dir):
    pages = tables.ballot_pages(spark, tables_dir)
    for job in (ballots.ballot_table, ballots.ballot_fetch_quality):
        plan = job(pages)._jdf.queryExecution().toString().split("== Physical Plan ==")[1]
        reads = [line for line in plan.splitlines() if "FileScan" in line and "html" in line]
        assert len(reads) == 1
        assert plan.count("Exchange") <= 2


def test_the_latest_usable_fetch_is_chosen(spark, tables_dir, duck):
    found = ballots.chosen_tables(tables.ballot_pages(spark, tables_dir)).select("page_id").collect()
    want = duck.execute("""SELECT page_id FROM ballot_pages WHERE http_status = 200 AND html IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) = 1""").fetchall()
    assert sorted(map(tuple, found)) == sorted(want)


def test_endless_spans_and_empty_tables(spark):
    t0 = dt.datetime(2026, 5, 1)
    wide = "<table><tr><td>Name</td><td>%vote</td></tr><tr><td colspan='1000000000'>x</td></tr><tr><td>Al</td><td>5%</td></tr></table>"
    many = "<table><tr>" + "<th colspan='90000'>Same</th>" + "</tr></table>"
    pages = spark.createDataFrame([(1, "a", 2000, t0, 200, wide), (2, "b", 2000, t0, 200, "<table></table>"),
                                   (3, "c", 2000, t0, 200, many), (4, "d", 2000, t0, 200, "none")], BALLOT_PAGE_SCHEMA)
    rows = html_first_table(pages).filter("page_id = 1").orderBy("row_idx").collect()
    assert [(r.row_idx, r.cells) for r in rows] == [(0, ["Name", "%vote"]), (2, ["Al", "5%"])]
    assert [r.name for r in ballots.ballot_table(pages).collect()] == ["Al"]
    assert tuple(ballots.ballot_fetch_quality(pages).first()) == (2000, 4, 0, 1, 3, 1)
    assert clean_names(["Same"] * 90_000)[-1] == "same_90000"


def test_vote_trajectory_against_brute_force(spark):
    t0 = dt.datetime(2026, 5, 1, 12, 0, 0)
    pages = _pages(spark).unionByName(spark.createDataFrame([
        (7, "u/hof_2002.shtml", 2002, t0, 200, _page(HEADER_NEW, [
            _row(HEADER_NEW, Name="Ann Lee", **{"%vote": "81.0%"}),
            _row(HEADER_NEW, Name="Cy Old", **{"%vote": ""})])),
        (8, "u/hof_2004.shtml", 2004, t0, 200, _page(HEADER_NEW, [
            _row(HEADER_NEW, Name="Ann Lee HOF", **{"%vote": "90.5%"})])),
    ], BALLOT_PAGE_SCHEMA))
    out = ballots.vote_trajectory(pages)
    assert out.columns == ballots.TRAJECTORY_COLUMNS
    hist = {}
    for r in ballots.ballot_table(pages).collect():
        if r.name and not (r.rk == "Rk" and r.name == "Name"):
            hist.setdefault((r.url[: -len("2001.shtml")], r.name), []).append(r)
    want = []
    for (body, name), rs in hist.items():
        rs.sort(key=lambda r: (r.year, r.page_id, r.row_idx))
        prev = None
        for i, r in enumerate(rs, 1):
            change = (None if prev is None or prev.percent_vote is None or r.percent_vote is None
                      else r.percent_vote - prev.percent_vote)
            want.append((body, name, r.year, r.page_id, r.row_idx, r.percent_vote, i,
                         prev and prev.year, prev and prev.percent_vote, change))
            prev = r
    assert_same_rows(spark_rows(out), want)
    ann = [r for r in out.collect() if r.name == "Ann Lee"]
    assert [(r.year, r.ballot_number, r.previous_year) for r in sorted(ann, key=lambda r: r.year)] \
        == [(2001, 1, None), (2002, 2, 2001), (2004, 3, 2002)]
