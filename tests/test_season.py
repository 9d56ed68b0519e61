"""Seasons from CSV folders, the pitch table kept load by load, and the season table."""

from __future__ import annotations

import csv
import datetime as dt
import gzip

import pytest
from pyspark.sql import functions as F

from pitchcraft import jobs
from pitchcraft.plans import season
from pitchcraft.sources import csv_files, tables
from pitchcraft.sources.pitch_table import PitchTable
from tests.compare import assert_same_rows, spark_rows

KEYS = list(tables.SPIN_KEY)


def _write(path, header, rows, quoting=csv.QUOTE_MINIMAL, opener=open, mark=""):
    with opener(path, "wt", encoding="utf-8", newline="") as file:
        file.write(mark)
        out = csv.writer(file, quoting=quoting, lineterminator="\n")
        out.writerow(header)
        out.writerows(rows)


def test_csv_fields_of_every_kind(spark, tmp_path):
    """Made-up play texts with everything that a CSV file must protect."""
    texts = ['He said "no", twice', "two\nlines", "carriage\r\nreturn", 'a \\" b\\', " \tspaced\t ", "NA", " NA ", "", "null",
             "né, ø", "long " * 40_000, '"', ",", "#5"]
    want = ['He said "no", twice', "two\nlines", "carriage\r\nreturn", 'a \\" b\\', "spaced", None, None, None, "null",
            "né, ø", ("long " * 40_000).strip(), '"', ",", "#5"]
    rows = [[i, t, "1.5E-7" if i % 2 else "NaN", "2020-08-01", "2020-08-01 10:00:00.123456Z"] for i, t in enumerate(texts)]
    header = ["game_pk", "des", "plate_x", "game_date", "loaded_at"]
    _write(tmp_path / "a.csv", header, rows)
    _write(tmp_path / "b.csv", ["other", *header[::-1]], [["x", *r[::-1]] for r in rows], csv.QUOTE_ALL, mark="﻿")
    _write(tmp_path / "c.csv.gz", [f" {h} " for h in header[:2]], [r[:2] for r in rows], opener=gzip.open)
    (tmp_path / "_SUCCESS").touch()
    found = csv_files.read_csv_folder(spark, str(tmp_path), tables.PITCH_SCHEMA, ["game_pk"])
    assert found.columns == tables.PITCH_COLUMNS
    day, time = dt.date(2020, 8, 1), dt.datetime(2020, 8, 1, 10, 0, 0, 123456)
    whole = [(i, t, 1.5e-7 if i % 2 else float("nan"), day, time) for i, t in enumerate(want)]
    assert_same_rows(spark_rows(found.select(*header)), whole * 2 + [(i, t, None, None, None) for i, t, *_ in whole])


@pytest.mark.parametrize("header", [KEYS[1:], [*KEYS, "inning"], []])
def test_files_without_the_right_columns_are_refused(spark, tmp_path, header):
    _write(tmp_path / "good.csv", KEYS, [[1] * 5])
    _write(tmp_path / "odd.csv", header, [])
    with pytest.raises(ValueError, match="odd.csv"):
        csv_files.read_csv_folder(spark, str(tmp_path), tables.SPIN_SCHEMA, KEYS)


@pytest.mark.parametrize("row", [["1", "x", "1", "1", "1"], ["1", "2", "3"]])
def test_unreadable_records_fail_the_job(spark, tmp_path, row):
    _write(tmp_path / "a.csv", KEYS, [["1"] * 5, row])
    with pytest.raises(Exception, match="batter cannot be read as bigint: x|MALFORMED"):
        csv_files.read_csv_folder(spark, str(tmp_path), tables.SPIN_SCHEMA, KEYS).collect()


def test_season_load_keeps_every_match(spark, tmp_path):
    for name, header, rows in (("pitches", [*KEYS, "des"], [[1, 2, 3, 4, 5, "a"], [1, 2, "NA", 4, 5, "b"], [9, 2, 3, 4, 5, "c"]]),
                               ("spin", ["sensor", *KEYS], [["x", 1, 2, 3, 4, 5], ["y", 1, 2, 3, 4, 5], ["z", 1, 2, "NA", 4, 5]])):
        (tmp_path / name).mkdir()
        _write(tmp_path / name / "part.csv", header, rows)
    found = season.load_season(spark, str(tmp_path / "pitches"), str(tmp_path / "spin"))
    assert sorted(map(tuple, found.select("des", "sensor").collect()), key=str) == [("a", "x"), ("a", "y"), ("b", "z"), ("c", None)]


@pytest.fixture(scope="module")
def deliveries(spark, tables_dir):
    rows = tables.pitches(spark, tables_dir)
    games = [r[0] for r in rows.select("game_pk").distinct().orderBy("game_pk").limit(12).collect()]
    return rows.filter(F.col("game_pk").isin(games))


def test_loads_tell_new_corrected_and_repeated_pitches(spark, tmp_path):
    def rows(*own):
        columns = {"game_pk": 0, "at_bat_number": 1, "release_speed": 2, "loaded_at": 3}
        made = spark.createDataFrame([(g, a, s, dt.datetime(2020, 8, d)) for g, a, s, d in own],
                                     "game_pk long, at_bat_number int, release_speed double, loaded_at timestamp")
        return made.select(*[F.col(c) if c in columns else (F.lit(1) if c == "pitch_number" else F.lit(None)).cast(t).alias(c)
                             for c, t in tables.PITCH_FIELDS])

    nan = float("nan")
    table = PitchTable(spark, str(tmp_path / "t"))
    table.load(rows((1, 1, 90.0, 3), (1, 2, nan, 3), (1, 3, 91.0, 3), (900, 1, None, 3), (900, 1, None, 3)), "one")
    table.load(rows((1, 1, 95.0, 4), (1, 2, nan, 4), (1, 3, 99.0, 2), (1, 4, 80.0, 4)), "two")
    table.load(rows(), "nothing")
    assert [tuple(r) for r in table.report().collect()] == [(1, "one", 5, 4, 0, 0, 4), (2, "two", 4, 1, 1, 2, 5)]
    found = {(r["game_pk"], r["at_bat_number"]): (str(r["release_speed"]), r["versions"]) for r in table.current().collect()}
    assert found == {(1, 1): ("95.0", 2), (1, 2): ("nan", 2), (1, 3): ("91.0", 2), (1, 4): ("80.0", 1), (900, 1): ("None", 2)}
    # Only the games of a load are written anew.
    assert {r[3] for r in table.records if r[0] == 2} == {0}
    # And of these games only the load's own pitches.
    second = next(r[2] for r in table.records if r[0] == 2)
    table.load(rows((1, 4, 80.0, 5)), "three")
    third = next(r[2] for r in table.records if r[0] == 3)
    assert [spark.read.parquet(f"{table.folder}/rows/{f}").count() for f in (second, third)] == [4, 1]
    assert table.current().count() == 5


def test_weekly_loads(spark, tables_dir, duck):
    report = jobs.pitch_weekly_loads(spark, tables_dir)
    rows = report.orderBy("week_start").collect()
    want = duck.execute("SELECT CAST(date_trunc('week', loaded_at) AS DATE) w, count(*) FROM pitches GROUP BY w ORDER BY w").fetchall()
    assert [(r["week_start"], r["delivered"]) for r in rows] == want
    total = 0
    for r in rows:
        total += r["new_pitches"]
        assert r["table_pitches"] == total
    assert total == jobs.pitch_upsert(spark, tables_dir).count()
    assert spark_rows(jobs.pitch_weekly_loads(spark, tables_dir).orderBy("week_start")) == [tuple(r) for r in rows]
