"""Properties of the column rules and invariants of the reports over the test tables."""

from __future__ import annotations

from decimal import ROUND_HALF_EVEN, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchcraft import jobs
from pitchcraft.functions import expressions as E
from pitchcraft.functions.names import clean_names
from pitchcraft.operators.joins import join_spin_counts
from pitchcraft.plans import reports
from pitchcraft.sources import tables
from tests.compare import assert_same_rows, spark_rows

HEADER_TEXT = st.lists(
    st.one_of(st.none(), st.text(alphabet="AbcGHOFmsY%#+'\" 12_-é", max_size=6)),
    max_size=30,
)


@given(HEADER_TEXT)
def test_cleaned_names_are_unique(raw):
    names = [n for n in clean_names(raw) if n is not None]
    assert len(names) == len(set(names))
    assert all(n and not n[0].isdigit() and n == n.lower() for n in names)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet=" \t\n\xa0 ab-X", max_size=12), min_size=1, max_size=40))
def test_squish_twice_changes_nothing(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    once = df.select(E.squish("t").alias("s"))
    twice = once.select(F.col("s"), E.squish("s").alias("s2"))
    for r in twice.collect():
        assert r.s == r.s2
        assert r.s == r.s.strip() and "  " not in r.s


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 800), st.integers(0, 800)), min_size=1, max_size=60))
def test_rates_round_half_even_to_one_decimal(spark, pairs):
    rows = [(min(a, b), max(a, b)) for a, b in pairs]
    df = spark.createDataFrame(rows, T.StructType([
        T.StructField("num", T.LongType()), T.StructField("den", T.LongType())]))
    got = df.select("num", "den", E.rate_pct("num", "den").alias("pct")).collect()
    for r in got:
        if r.den == 0:
            assert r.pct is None
            continue
        ratio = (Decimal(r.num) / Decimal(r.den)).quantize(Decimal("0.001"), ROUND_HALF_EVEN)
        assert r.pct == float(ratio * 100)
        assert 0 <= r.pct <= 100


def test_report_counts_and_rates_are_consistent(spark, tables_dir):
    for job in (jobs.quadrant_report_grid, jobs.player_report_grid, jobs.quadrant_report_by_month):
        bad = job(spark, tables_dir).filter(
            (F.col("whiffs") > F.col("swings")) | (F.col("swings") > F.col("pitches"))
            | (F.col("pct") < 0) | (F.col("pct") > 100) | (F.col("csw") < 0)
            | (F.col("csw") > 100)
        )
        assert bad.count() == 0, job.__name__


def test_repartitioning_changes_no_report(spark, tables_dir):
    pitches = tables.pitches(spark, tables_dir)
    spin = tables.spin_readings(spark, tables_dir)
    base = reports.quadrant_report_grid(join_spin_counts(pitches, spin))
    shuffled = reports.quadrant_report_grid(
        join_spin_counts(pitches.repartition(7), spin.repartition(3, "sensor")))
    assert_same_rows(spark_rows(shuffled), spark_rows(base))
