"""Logistic regression against its defining sums, and the election odds built on it."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitchcraft import jobs
from pitchcraft.operators.logistic import fitted_probability


def _fitted(spark, x, y):
    names = [f"x{i}" for i in range(x.shape[1])]
    rows = spark.createDataFrame([(i, int(b), *map(float, a)) for i, (a, b) in enumerate(zip(x, y))],
                                 "id long, y int, " + ", ".join(f"{n} double" for n in names)).repartition(4).cache()
    found = rows.withColumn("p", fitted_probability(rows, "y", names)).orderBy("id").collect()
    return np.array([r["p"] for r in found])


@pytest.mark.parametrize("flat", [False, True])
def test_fit_meets_its_defining_sums(spark, flat):
    draw = np.random.default_rng(1)
    x = draw.standard_normal((600, 3)) * [1, 1000, 0.001] + [5, -4000, 0]
    y = draw.random(600) < 1 / (1 + np.exp(-(x[:, 0] - 5 + (x[:, 1] + 4000) / 700)))
    more = np.column_stack([x, np.full(600, 7.5), x[:, 0] * 2 - 3]) if flat else x
    p = _fitted(spark, more, y)
    for weight in (np.ones(600), *x.T):
        assert abs(((p - y) * weight).sum()) <= 1e-5 * np.abs(weight).sum()
    odds = np.log(p / (1 - p))
    terms = np.column_stack([np.ones(600), (x - x.mean(0)) / x.std(0)])
    assert np.abs(terms @ np.linalg.lstsq(terms, odds, rcond=None)[0] - odds).max() < 1e-6


def test_separable_labels_give_the_limit(spark):
    x = np.arange(20.0)[:, None]
    assert np.abs(_fitted(spark, x, x[:, 0] > 8) - (x[:, 0] > 8)).max() < 1e-3
    assert _fitted(spark, x, x[:, 0] < 0).max() < 1e-3
    # Only the rows at 5 are mixed: they keep their share, and all others become certain.
    x, y = np.array([[1.0], [2], [5], [5], [5], [8], [9]]), np.array([0, 0, 0, 1, 1, 1, 1])
    assert np.abs(_fitted(spark, x, y) - [0, 0, 2 / 3, 2 / 3, 2 / 3, 1, 1]).max() < 1e-3


def test_election_odds_sum_to_those_elected(spark, tables_dir):
    rows = jobs.ballot_election_odds(spark, tables_dir)
    terms = ["percent_vote", "ballot_no", "hof_monitor", "hof_standard"]
    found = rows.agg(F.count("*"), *[F.sum((F.col("probability") - F.col("elected_in_future")) * w) / F.sum(F.abs(w))
                                     for w in (F.lit(1.0), *map(F.col, terms))]).first()
    assert found[0] > 100
    assert max(map(abs, found[1:])) < 1e-4
