"""Typed pitch rows from stored CSV export lines.

Exports arrive as a table of physical lines ``(file_name, line_no, line)``.
Each file's first line is its header.  Parsing is all built-in column
expressions: a quote-aware regular expression splits a line into fields, each
file's header is parsed once and joined back by ``file_name`` to find the
position of every wanted column, and the fields are typed with strict patterns
and ``try_`` casts.  No Python runs per line, and the only shuffle is the small
per-file header aggregate.

Rules:

* A trailing carriage return and a leading byte-order mark are not data.
* Blank lines and later copies of the header line are skipped.
* Fields split on commas; a field may be enclosed in double quotes, where a
  doubled quote stands for one quote.  Spaces around a field are trimmed.
* Empty and ``NA`` fields, quoted or not, are NULL; the text ``null`` stays text.
* A line whose field count differs from its header's is rejected with reason
  ``field_count``; one with a field that cannot be read as its column's type
  with reason ``bad_value``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchcraft.functions.expressions import DECIMAL_TEXT
from pitchcraft.operators.joins import dimension_join

# Columns of a pitch export, in the order the exports write them.
CSV_PITCH_FIELDS = [
    ("game_pk", T.LongType()),
    ("game_date", T.DateType()),
    ("at_bat_number", T.IntegerType()),
    ("pitch_number", T.IntegerType()),
    ("inning", T.IntegerType()),
    ("inning_topbot", T.StringType()),
    ("batter", T.LongType()),
    ("pitcher", T.LongType()),
    ("pitcher_name", T.StringType()),
    ("p_throws", T.StringType()),
    ("home_team", T.StringType()),
    ("away_team", T.StringType()),
    ("pitch_name", T.StringType()),
    ("description", T.StringType()),
    ("events", T.StringType()),
    ("des", T.StringType()),
    ("release_speed", T.DoubleType()),
    ("release_spin_rate", T.DoubleType()),
    ("release_extension", T.DoubleType()),
    ("release_pos_x", T.DoubleType()),
    ("release_pos_z", T.DoubleType()),
    ("pfx_x", T.DoubleType()),
    ("pfx_z", T.DoubleType()),
    ("estimated_woba_using_speedangle", T.StringType()),
]
CSV_PITCH_COLUMNS = [n for n, _ in CSV_PITCH_FIELDS]

# One field after a comma, anchored at the end of the previous field: either a
# quoted field (doubled quotes inside) that runs up to the next comma, or any
# text without a comma.  The quoted branch is an unrolled loop, so long fields
# do not deepen the regex engine's recursion.
_FIELD = r'\G,(\s*"[^"]*(?:""[^"]*)*"\s*(?=,|$)|[^,]*)'
_QUOTED = r'^\s*"[^"]*(?:""[^"]*)*"\s*$'
_INTEGER = r"^[+-]?[0-9]+$"
_SPECIAL = r"^(?i)[+-]?(nan|inf|infinity)$"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
NULL_TEXTS = ("", "NA")


def clean_line(line: str | Column = "line") -> Column:
    """The line without a leading byte-order mark or a trailing carriage return."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(F.regexp_replace(c, "^\ufeff", ""), "\r$", "")


def split_fields(text: Column) -> Column:
    """Raw fields of a CSV line, quotes respected, surrounding spaces kept."""
    return F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELD), 1)


def malformed_quotes(raw_fields: Column) -> Column:
    """True when a field opens a quote that is not closed at the field's end."""
    bad = F.filter(raw_fields, lambda f: F.ltrim(f).startswith('"') & ~f.rlike(_QUOTED))
    return F.size(bad) > 0


def field_value(raw: Column) -> Column:
    """A raw field as text: trimmed, unquoted, and NULL when empty or ``NA``."""
    t = F.trim(raw)
    quoted = t.rlike(_QUOTED)
    inner = F.regexp_replace(F.substring(t, F.lit(2), F.length(t) - 2), '""', '"')
    v = F.when(quoted, inner).otherwise(t)
    return F.when(~v.isin(*NULL_TEXTS), v)


def typed_value(text: Column, dtype: T.DataType) -> tuple[Column, Column]:
    """(value, readable) for one field's text; NULL text is readable as NULL."""
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        ok = text.rlike(_INTEGER)
        value = F.when(ok, text.try_cast(dtype))
    elif isinstance(dtype, T.DoubleType):
        ok = text.rlike(DECIMAL_TEXT) | text.rlike(_SPECIAL)
        value = F.when(ok, text.try_cast(dtype))
    elif isinstance(dtype, T.TimestampType):
        value = text.try_cast(dtype)
    elif isinstance(dtype, T.DateType):
        ok = text.rlike(_DATE)
        value = F.when(ok, F.try_to_date(text, "yyyy-MM-dd"))
    else:
        return text, F.lit(True)
    return value, text.isNull() | value.isNotNull()


def parse_pitch_lines(lines: DataFrame,
                      fields: list[tuple[str, T.DataType]] = CSV_PITCH_FIELDS) -> DataFrame:
    """Classifies every data line and types the good ones.

    Returns one row per data line (header, blank and repeated-header lines are
    left out): ``file_name``, ``line_no``, ``line`` as stored, ``reason``
    (NULL for a good line, else ``field_count`` or ``bad_value``) and one typed
    column per field, NULL on rejected lines.  Columns are found by their
    header name, so files may order them differently; a column missing from a
    file's header is NULL there.
    """
    text = clean_line("line")
    base = lines.select("file_name", "line_no", "line", text.alias("_text"))
    headers = (
        base.groupBy("file_name")
        .agg(F.min_by("_text", "line_no").alias("_header"), F.min("line_no").alias("_hline"))
        .select(F.col("file_name").alias("_hfile"), "_header", "_hline")
    )
    names = F.transform(split_fields(F.col("_header")), lambda f: F.trim(field_value(f)))
    headers = headers.withColumn("_hnames", names).select(
        "_hfile", "_header", "_hline", F.size("_hnames").alias("_hsize"),
        *[F.array_position("_hnames", F.lit(name)).cast("int").alias(f"_pos{i}")
          for i, (name, _) in enumerate(fields)],
    )
    j = dimension_join(base, headers, base["file_name"] == headers["_hfile"], how="inner")
    data = j.filter(
        (F.col("line_no") != F.col("_hline"))
        & (F.trim(F.col("_text")) != "")
        & (F.col("_text") != F.col("_header"))
    )
    raw = split_fields(F.col("_text"))
    positions = [f"_pos{i}" for i in range(len(fields))]
    data = data.select("file_name", "line_no", "line", "_hsize", *positions, raw.alias("_raw"))
    known = F.greatest(*positions, F.lit(0)) > 0       # a header without any known column is none
    count_ok = known & (F.size("_raw") == F.col("_hsize")) & ~malformed_quotes(F.col("_raw"))
    vals = F.transform(F.col("_raw"), field_value)
    texts = data.select(
        "file_name", "line_no", "line", count_ok.alias("_count_ok"), vals.alias("_vals"),
        *positions,
    ).select(
        "file_name", "line_no", "line", "_count_ok",
        *[F.when(F.col(f"_pos{i}") > 0,
                 F.try_element_at("_vals", F.greatest(F.col(f"_pos{i}"), F.lit(1))))
          .alias(f"_t{i}") for i in range(len(fields))],
    )
    typed, readable = [], []
    for i, (name, dtype) in enumerate(fields):
        value, ok = typed_value(F.col(f"_t{i}"), dtype)
        typed.append((name, value))
        readable.append(ok)
    all_readable = F.lit(True)
    for ok in readable:
        all_readable = all_readable & ok
    reason = (F.when(~F.col("_count_ok"), F.lit("field_count"))
              .when(~all_readable, F.lit("bad_value")))
    out = texts.withColumn("reason", reason)
    good = F.col("reason").isNull()
    return out.select(
        "file_name", "line_no", "line", "reason",
        *[F.when(good, v).cast(dtype).alias(name)
          for (name, v), (_, dtype) in zip(typed, fields)],
    )


def ingested_rows(classified: DataFrame) -> DataFrame:
    """The good lines of :func:`parse_pitch_lines` as typed pitch rows."""
    return classified.filter(F.col("reason").isNull()).select(
        "file_name", "line_no", *CSV_PITCH_COLUMNS)


def quarantined_lines(classified: DataFrame) -> DataFrame:
    """The rejected lines of :func:`parse_pitch_lines` with their reason."""
    return classified.filter(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "line", "reason")
