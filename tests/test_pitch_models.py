"""Regressions fitted group by group, and names given to unnamed pitches."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitchcraft import jobs
from pitchcraft.operators.grouped_logistic import with_group_chances
from pitchcraft.plans import pitch_names
from tests.compare import spark_rows

COLUMNS = ["x", "y", "same"]


def _ridge_chances(rows):
    """The same fit by many small steps uphill, in one process."""
    x = np.array([r[3:] for r in rows], float)
    label = np.array([r[2] for r in rows], float)
    if label.min() == label.max():
        return label
    spread = x.std(0)
    x = np.where(spread > 0, (x - x.mean(0)) / np.where(spread > 0, spread, 1), 0)
    x = np.column_stack([np.ones(len(x)), x])
    beta, shrink = np.zeros(x.shape[1]), np.array([0.0, 1, 1, 1])
    for _ in range(60_000):
        beta += (x.T @ (label - 1 / (1 + np.exp(-x @ beta))) - shrink * beta) / len(x)
    return 1 / (1 + np.exp(-x @ beta))


def test_every_group_has_its_own_regression(spark):
    draw = np.random.default_rng(4)
    rows = []
    for group, size in (("a", 300), (None, 80), ("null", 40), ("separable", 30), ("always", 5), ("never", 1)):
        for _ in range(size):
            x, y = draw.normal(90, 3), draw.normal(0, 1e-3)
            hit = {"separable": x > 90, "always": True, "never": False}.get(group, draw.random() < 1 / (1 + math.exp(90 - x)))
            rows.append((len(rows), group, int(hit), float(x), float(y), 0.1))
    found = with_group_chances(spark.createDataFrame(rows, "id int, kind string, hit int, x double, y double, same double"),
                               ["kind"], "hit", COLUMNS)
    chances = {r["id"]: r["chance"] for r in found.collect()}
    assert len(chances) == len(rows)
    for group in {r[1] for r in rows}:
        own = [r for r in rows if r[1] == group]
        np.testing.assert_allclose([chances[r[0]] for r in own], _ridge_chances(own), atol=1e-6)
        assert sum(chances[r[0]] for r in own) == pytest.approx(sum(r[2] for r in own), abs=1e-6)


def test_no_rows_no_chances(spark):
    none = spark.createDataFrame([], "kind string, hit int, x double")
    assert with_group_chances(none, ["kind"], "hit", ["x"]).collect() == []


@pytest.fixture(scope="module")
def season(spark, tables_dir):
    return jobs.season_table(spark, tables_dir)


def test_hidden_names_come_back(season):
    found = pitch_names.names_recovered(season).first()
    assert found["hidden"] > 1000
    assert found["recovered"] >= 0.88


def test_every_pitch_gets_a_name_whatever_is_missing(season):
    names = {r[0] for r in season.filter(pitch_names.is_named()).select("pitch_name").distinct().collect()}
    asked = season.filter(~pitch_names.is_named())
    measures = ["release_speed", "release_spin_rate", "pfx_x", "pfx_z", "release_spin_direction"]
    for value in (None, float("nan"), float("inf"), 1e300):
        bare = asked.withColumns({m: F.lit(value).cast("double") for m in measures}).withColumn("pitcher", F.lit(-1).cast("long"))
        given = pitch_names.name_pitches(season, bare).collect()
        assert len(given) == asked.count()
        assert {r["pitch_name"] for r in given} <= names


def test_named_pitches_keep_their_names(season):
    given = pitch_names.name_pitches(season, season.filter(~pitch_names.is_named()))
    filled = pitch_names.fill_names(season, given)
    key = [*pitch_names.PITCH_KEY, "pitch_name"]
    assert filled.columns == season.columns and filled.count() == season.count()
    assert filled.filter(~pitch_names.is_named()).isEmpty()
    assert season.filter(pitch_names.is_named()).select(key).exceptAll(filled.select(key)).isEmpty()


def test_without_named_pitches_names_stay_missing(season):
    unnamed = season.filter(~pitch_names.is_named())
    assert {r[-1] for r in spark_rows(pitch_names.name_pitches(unnamed, unnamed))} == {None}


def test_only_pitches_without_a_name_are_joined_to_given_ones(spark):
    """Made-up pitches; the given names list a named pitch twice."""
    columns = "game_pk long, at_bat_number int, pitch_number int, pitch_name string, speed double"
    season = spark.createDataFrame([(1, 1, 1, "Slider", 80.0), (1, 1, 2, None, 81.0), (1, 1, 3, "null", 82.0), (1, 1, 4, None, 83.0)], columns)
    given = spark.createDataFrame([(1, 1, 1, "Cutter"), (1, 1, 1, "Curve"), (1, 1, 2, "Cutter"), (1, 1, 3, "Slider")],
                                  columns.rsplit(",", 1)[0])
    filled = pitch_names.fill_names(season, given)
    assert filled.columns == season.columns
    assert sorted(map(tuple, filled.collect())) == [
        (1, 1, 1, "Slider", 80.0), (1, 1, 2, "Cutter", 81.0), (1, 1, 3, "Slider", 82.0), (1, 1, 4, None, 83.0)]
