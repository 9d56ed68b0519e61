"""CSV export parsing against a character-by-character reference parser."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from pitchcraft.sources import csv_lines
from pitchcraft.sources.csv_lines import CSV_PITCH_FIELDS
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_dir

HEADER = ",".join(n for n, _ in CSV_PITCH_FIELDS)


def _split(line: str) -> list[str] | None:
    """Fields of one line; None when a quote opened in a field is not closed there."""
    fields, cur, i, n = [], [], 0, len(line)
    while True:
        while i < n and line[i] == " ":
            cur.append(line[i])
            i += 1
        if i < n and line[i] == '"':
            i += 1
            value = []
            while True:
                if i >= n:
                    return None
                if line[i] == '"':
                    if i + 1 < n and line[i + 1] == '"':
                        value.append('"')
                        i += 2
                        continue
                    i += 1
                    break
                value.append(line[i])
                i += 1
            while i < n and line[i].isspace():
                i += 1
            if i < n and line[i] != ",":
                return None
            fields.append(("q", "".join(value)))
        else:
            while i < n and line[i] != ",":
                cur.append(line[i])
                i += 1
            fields.append(("u", "".join(cur).strip()))
        cur = []
        if i >= n:
            return [(k, v) for k, v in fields]
        i += 1


def _typed(text, dtype):
    name = dtype.typeName()
    if text is None:
        return True, None
    if name in ("long", "integer"):
        if not re.fullmatch(r"[+-]?[0-9]+", text):
            return False, None
        return True, int(text)
    if name == "double":
        if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", text):
            return True, float(text)
        return False, None
    if name == "date":
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
            return False, None
        try:
            return True, dt.date.fromisoformat(text)
        except ValueError:
            return False, None
    return True, text


def reference_parse(rows):
    """(good rows, rejected rows) following the export reading rules."""
    by_file: dict[str, list] = {}
    for f, n, line in rows:
        by_file.setdefault(f, []).append((n, line))
    good, bad = [], []
    for f, lines in by_file.items():
        lines.sort()
        clean = [(n, line.removeprefix("\ufeff").removesuffix("\r"), line) for n, line in lines]
        header = clean[0][1]
        names = [v for _, v in _split(header)]
        for n, text, line in clean[1:]:
            if text.strip() == "" or text == header:
                continue
            parts = _split(text)
            if parts is None or len(parts) != len(names):
                bad.append((f, n, line, "field_count"))
                continue
            values = [None if v in ("", "NA") else v for _, v in parts]
            by_name = dict(zip(names, values))
            out, ok_all = [], True
            for name, dtype in CSV_PITCH_FIELDS:
                ok, v = _typed(by_name.get(name), dtype)
                ok_all = ok_all and ok
                out.append(v)
            if ok_all:
                good.append((f, n, *out))
            else:
                bad.append((f, n, line, "bad_value"))
    return good, bad


def _line(**over):
    values = {
        "game_pk": "700001", "game_date": "2026-04-01", "at_bat_number": "3",
        "pitch_number": "2", "inning": "1", "inning_topbot": "Top", "batter": "500100",
        "pitcher": "500200", "pitcher_name": "Anna Example", "p_throws": "R",
        "home_team": "AAA", "away_team": "BBB", "pitch_name": "Slider",
        "description": "ball", "events": "NA", "des": "null", "release_speed": "85.1",
        "release_spin_rate": "2400.0", "release_extension": "6.1", "release_pos_x": "-1.5",
        "release_pos_z": "5.9", "pfx_x": "0.3", "pfx_z": "-0.2",
        "estimated_woba_using_speedangle": "null",
    }
    values.update(over)
    return ",".join(values[n] for n, _ in CSV_PITCH_FIELDS)


# Made-up export lines for the test, one per rule of the reading rules.
ODD_LINES = [
    ("a.csv", 1, "\ufeff" + HEADER + "\r"),
    ("a.csv", 2, _line() + "\r"),
    ("a.csv", 3, ""),
    ("a.csv", 4, HEADER),
    ("a.csv", 5, _line(des='"Doe bunts, ""safe"" at first"', release_speed=" 85.9 ")),
    ("a.csv", 6, _line(estimated_woba_using_speedangle='""', events='"NA"')),
    ("a.csv", 7, _line(inning="1x")),
    ("a.csv", 8, _line(game_date="2026-13-01")),
    ("a.csv", 9, _line() + ",extra"),
    ("a.csv", 10, "700001,2026-04-01,3"),
    ("a.csv", 11, _line(des='"never closed')),
    ("a.csv", 12, "   "),
    ("a.csv", 13, _line(release_spin_rate="", pitch_name="null", des="x" * 30000)),
    ("b.csv", 1, HEADER),
    ("b.csv", 2, _line(game_pk="700002", release_speed="1e2")),
    ("b.csv", 3, _line(game_pk="700002", batter="5001.5")),
]


@pytest.fixture(scope="module")
def odd_lines(spark):
    return spark.createDataFrame(ODD_LINES, "file_name string, line_no bigint, line string")


def test_odd_lines_match_reference(odd_lines):
    classified = csv_lines.parse_pitch_lines(odd_lines)
    good, bad = reference_parse(ODD_LINES)
    assert_same_rows(spark_rows(csv_lines.ingested_rows(classified)), good)
    assert_same_rows(spark_rows(csv_lines.quarantined_lines(classified)), bad)
    reasons = dict(((f, n), r) for f, n, _, r in bad)
    assert reasons == {("a.csv", 7): "bad_value", ("a.csv", 8): "bad_value",
                       ("a.csv", 9): "field_count", ("a.csv", 10): "field_count",
                       ("a.csv", 11): "field_count", ("b.csv", 3): "bad_value"}


def test_every_data_line_lands_once(odd_lines):
    classified = csv_lines.parse_pitch_lines(odd_lines)
    keys = [(r.file_name, r.line_no) for r in classified.select("file_name", "line_no").collect()]
    assert len(keys) == len(set(keys)) == 11


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_tables_match_reference(spark, scale):
    lines = spark.read.parquet(f"{data_dir(scale)}/pitch_csv_lines.parquet")
    classified = csv_lines.parse_pitch_lines(lines)
    good, bad = reference_parse([tuple(r) for r in lines.collect()])
    ingested = csv_lines.ingested_rows(classified)
    assert ingested.columns == ["file_name", "line_no", *csv_lines.CSV_PITCH_COLUMNS]
    assert_same_rows(spark_rows(ingested), good)
    assert_same_rows(spark_rows(csv_lines.quarantined_lines(classified)), bad)
