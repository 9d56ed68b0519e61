"""Rows of the first ``<table>`` of stored web pages.

The per-page work is a small streaming parser on the standard library's
``html.parser``; it runs on executors as a Python table function in a lateral
join, one call per page, and stops reading as soon as the first table closes.
Spark distributes the pages; nothing about a page reaches the driver.
"""

from __future__ import annotations

from html.parser import HTMLParser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import udtf

from pitchcraft.workers import ship_package

ROW_TYPE = "struct<row_idx:int, all_th:boolean, cells:array<struct<text:string, span:int>>>"
TABLE_SCHEMA = f"has_table boolean, width int, rows array<{ROW_TYPE}>"
UDTF_NAME = "pitchcraft_first_html_table"
# Markup that asks for a row of more cells is broken, and the row is left out.
WIDEST_ROW = 100_000


class _FirstTableDone(Exception):
    pass


class FirstTableParser(HTMLParser):
    """Collects the rows of the first table of a document.

    Only ``tr`` elements that belong to the first table itself count as rows;
    the text of a nested table still belongs to the enclosing cell.  An
    unclosed cell ends at the next cell, row or table end.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.depth = 0          # nesting depth of tables, 1 inside the first table
        self.started = False
        self.spanned: list[tuple[list[tuple[str, int]], list[bool]]] = []  # each cell once, with its span
        self._row: tuple[list[tuple[str, int]], list[bool]] | None = None
        self._cell: list[str] | None = None
        self._cell_is_th = False
        self._cell_span = 1

    @property
    def rows(self) -> list[tuple[list[str], list[bool]]]:
        """The texts of every row, each as often as its cell spans columns, and which cells are ``th``."""
        return [([text for text, span in cells for _ in range(span)], kinds) for cells, kinds in self.spanned]

    def _close_cell(self) -> None:
        if self._cell is not None and self._row is not None:
            self._row[0].append(("".join(self._cell).strip(), self._cell_span))
            self._row[1].append(self._cell_is_th)
        self._cell = None

    def _close_row(self) -> None:
        self._close_cell()
        if self._row is not None:
            self.spanned.append(self._row)
        self._row = None

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            if not self.started:
                self.started = True
                self.depth = 1
                return
            if self.depth:
                self.depth += 1
            return
        if self.depth != 1:
            return
        if tag == "tr":
            self._close_row()
            self._row = ([], [])
        elif tag in ("td", "th"):
            self._close_cell()
            if self._row is None:
                self._row = ([], [])
            span = 1
            for name, value in attrs:
                if name == "colspan" and value:
                    try:
                        span = int(value.strip())
                    except ValueError:
                        span = 1
            self._cell_span = max(span, 1)
            self._cell_is_th = tag == "th"
            self._cell = []

    def handle_endtag(self, tag):
        if tag == "table" and self.depth:
            self.depth -= 1
            if self.depth == 0:
                self._close_row()
                raise _FirstTableDone
            return
        if self.depth != 1:
            return
        if tag in ("td", "th"):
            self._close_cell()
        elif tag == "tr":
            self._close_row()

    def handle_data(self, data):
        if self._cell is not None and self.depth >= 1:
            self._cell.append(data)


def first_table(html: str | None) -> tuple[bool, int, list[tuple[int, bool, list[tuple[str, int]]]]]:
    """Whether a document has a table, the width of the first one, and its rows.

    A row is ``(row_idx, all_th, cells)``, and a cell its text and ``colspan``.  Malformed
    markup never raises: an unfinished table has the rows read so far, and rows wider than
    ``WIDEST_ROW`` are left out.
    """
    parser = FirstTableParser()
    try:
        parser.feed(html or "")
        parser.close()
    except _FirstTableDone:
        pass
    except Exception:  # malformed markup: keep what was read
        pass
    parser._close_row()
    widths = [sum(span for _, span in cells) for cells, _ in parser.spanned]
    rows = [(i, bool(kinds) and all(kinds), cells)
            for i, ((cells, kinds), width) in enumerate(zip(parser.spanned, widths)) if width <= WIDEST_ROW]
    return parser.started, max((w for w in widths if w <= WIDEST_ROW), default=0), rows


@udtf(returnType=TABLE_SCHEMA)
class FirstHtmlTable:
    """Table function: the first table of one page, in one row."""

    def eval(self, html: str | None):
        yield first_table(html)


def register(spark: SparkSession) -> None:
    ship_package(spark)
    # Parsing is a pure function of the page, so Spark may reuse its shuffled
    # output where a plan reads the extracted rows twice.
    spark.udtf.register(UDTF_NAME, FirstHtmlTable.asDeterministic())


def page_tables(pages: DataFrame, key: str = "page_id", html: str = "html",
                keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per page with a document: key, the ``keep`` columns, has_table, width, rows.

    A page's table stays in one row until its rows are needed, so whatever belongs to the
    whole page, such as its header, reaches them without a shuffle.  Cells are listed once,
    with their span.
    """
    spark = pages.sparkSession
    register(spark)
    src = pages.select(F.col(key).alias("_key"), *[F.col(c) for c in keep],
                       F.col(html).alias("_html"))
    kept = "".join(f", p.`{c}`" for c in keep)
    out = spark.sql(
        f"SELECT p._key{kept}, t.has_table, t.width, t.rows "
        f"FROM {{src}} p, LATERAL {UDTF_NAME}(p._html) t WHERE p._html IS NOT NULL",
        src=src,
    )
    return out.withColumnRenamed("_key", key)


def spread_cells(cells: Column, width: Column) -> Column:
    """The texts of a row's cells, each as often as it spans columns, padded with NULL to ``width``."""
    texts = F.flatten(F.transform(cells, lambda c: F.array_repeat(c["text"], c["span"])))
    return F.concat(texts, F.array_repeat(F.lit(None).cast("string"), width - F.size(texts)))


def html_first_table(pages: DataFrame, key: str = "page_id", html: str = "html") -> DataFrame:
    """One row per row of each page's first table: key, row_idx, all_th, cells.

    Cells repeat for ``colspan``; rows shorter than the table's widest row are padded with
    NULL.  Pages with a NULL document or without a table give no rows.
    """
    rows = page_tables(pages, key, html).select(key, "width", F.explode("rows").alias("row"))
    return rows.select(key, "row.row_idx", "row.all_th", spread_cells(F.col("row.cells"), F.col("width")).alias("cells"))
