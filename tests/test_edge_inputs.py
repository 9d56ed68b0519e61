"""Ordinary inputs that the stored tables lack; all rows here are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from pitchcraft.functions.expressions import to_number
from pitchcraft.functions.names import clean_name, clean_names
from pitchcraft.sources.csv_lines import CSV_PITCH_COLUMNS, parse_pitch_lines
from pitchcraft.sources.html_tables import FirstTableParser


def test_quoted_header_reads_like_a_plain_one(spark):
    rows = []
    for name, header in (("plain", "game_pk,pitcher_name"), ("quoted", '"game_pk","pitcher_name"'), ("none", "x,y")):
        rows += [(name, 1, header), (name, 2, '7,"Lee, A"')]
    found = {r["file_name"]: r for r in parse_pitch_lines(
        spark.createDataFrame(rows, "file_name string, line_no long, line string")).collect()}
    assert found["quoted"]["game_pk"] == 7 and found["quoted"]["pitcher_name"] == "Lee, A"
    assert all(found["quoted"][c] == found["plain"][c] for c in CSV_PITCH_COLUMNS)
    assert found["none"]["reason"] is not None


def test_names_stay_unique_when_a_number_is_taken():
    assert len(set(clean_names(["G", "G", "G 2"]))) == 3
    assert clean_names(["G", "G", "G"]) == ["g", "g_2", "g_3"]
    assert clean_name("2B") == "x2b"


def test_colspan_is_not_cut():
    parser = FirstTableParser()
    parser.feed("<table><tr><td colspan=1500>a</td></tr>")
    parser._close_row()
    assert len(parser.rows[0][0]) == 1500


def test_only_decimal_text_is_a_number(spark):
    texts = [" 0.412 ", ".5", "1e3", "1.5d", "2D", "0x1p3", "NaN", ""]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(to_number(F.col("t")).alias("n")).collect()
    assert [r["n"] for r in rows] == [0.412, 0.5, 1000.0, None, None, None, None, None]
