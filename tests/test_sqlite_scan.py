"""The parallel SQLite scan reads every stored row exactly once and never writes."""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import sqlite3
import tempfile

import pytest
from pyspark.sql import types as T

from pitchcraft.sources import sqlite_scan
from tests.compare import assert_same_rows, spark_rows

SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("n", T.IntegerType()),
    T.StructField("x", T.DoubleType()),
    T.StructField("s", T.StringType()),
])


def _rows():
    # Made-up rows for the test: NULLs, the text 'null', a long text, repeats.
    rows = [(i, i % 7, i / 3.0, f"row {i}") for i in range(1, 501)]
    rows += [(501, None, None, None), (502, 3, -0.0, "null"), (503, 1, 1e300, "é" * 50000)]
    rows += [(10, 3, 10 / 3.0, "row 10")] * 3
    return rows


@pytest.fixture(scope="module")
def database():
    folder = tempfile.mkdtemp(prefix="sqlite-scan-")
    path = os.path.join(folder, "t.sqlite")
    con = sqlite3.connect(path)
    con.execute("CREATE TABLE t (id INTEGER, n INTEGER, x REAL, s TEXT)")
    con.executemany("INSERT INTO t VALUES (?, ?, ?, ?)", _rows())
    # Leave gaps in rowid: delete and re-add some rows.
    gone = con.execute("SELECT rowid, * FROM t WHERE id BETWEEN 100 AND 120").fetchall()
    con.execute("DELETE FROM t WHERE id BETWEEN 100 AND 120")
    con.executemany("INSERT INTO t VALUES (?, ?, ?, ?)", [r[1:] for r in gone])
    con.commit()
    con.close()
    return path


def _digest(path):
    with open(path, "rb") as f:
        return hashlib.sha256(f.read()).hexdigest()


@pytest.mark.parametrize("partitions", [1, 3, 64, None])
def test_reads_every_row_once(spark, database, partitions):
    before = _digest(database)
    df = sqlite_scan.read_sqlite_table(spark, database, "t", SCHEMA, partitions)
    if partitions:
        assert df.rdd.getNumPartitions() == partitions
    assert_same_rows(spark_rows(df), _rows())
    assert _digest(database) == before


def test_pitch_types_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="sqlite-pitches-")
    path = os.path.join(folder, "p.sqlite")
    schema = sqlite_scan.stored_pitch_schema()
    con = sqlite3.connect(path)
    cols = ", ".join(f'"{f.name}"' for f in schema.fields)
    con.execute(f"CREATE TABLE pitches ({cols})")
    row = [None] * len(schema.fields)
    names = [f.name for f in schema.fields]
    row[names.index("game_pk")] = 1
    row[names.index("game_date")] = "2026-04-01"
    row[names.index("loaded_at")] = 1_775_000_000_123_456
    row[names.index("des")] = "null"
    con.execute(f"INSERT INTO pitches VALUES ({', '.join('?' for _ in names)})", row)
    con.commit()
    con.close()
    got = sqlite_scan.read_sqlite_pitches(spark, path).collect()[0]
    assert got.game_date == dt.date(2026, 4, 1)
    stamp = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=1_775_000_000_123_456)
    assert got.loaded_at.replace(tzinfo=None) == stamp
    assert got.des == "null" and got.pitch_name is None
