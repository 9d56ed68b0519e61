"""A ridge logistic regression for every group of a table, all fitted side by side.

One aggregation a step sums the gradient and the curvature of every open group, and
a task turns each group's sums into its next coefficients.  Groups may be of any size and
number: neither rows nor coefficients pass through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchcraft.operators.joins import null_safe_left_join
from pitchcraft.storage import new_run_dir, write_table

# What the next step may still add to the likelihood when a group's steps end.
SETTLED = 1e-9
MOST_STEPS = 200


def _advance(beta: np.ndarray, step: np.ndarray, before: float, likelihood: float, slope: np.ndarray,
             curve: np.ndarray) -> tuple[np.ndarray, np.ndarray, float, bool]:
    """Coefficients, next step, likelihood and whether the group is settled, from the sums at ``beta + step``."""
    ahead = beta + step
    shrunk = np.append(0.0, ahead[1:])
    likelihood -= shrunk @ shrunk / 2
    if not likelihood >= before - 1e-12 * abs(before):          # too far, or not a number
        return beta, step / 2, before, bool(np.abs(step).max() < 1e-12)
    slope = slope - shrunk
    step = np.linalg.solve(curve + np.diag(np.append(0.0, np.ones(len(beta) - 1))), slope)
    if slope @ step < SETTLED:
        return ahead + step, step, likelihood, True
    return ahead, step, likelihood, False


def with_group_chances(rows: DataFrame, keys: list[str], label: str, columns: list[str]) -> DataFrame:
    """Adds ``chance``: the fitted probability that ``label`` is 1, by a regression over the row's group.

    Groups are the distinct values of ``keys``, where NULL is a value.  In each group the
    columns are centred and divided by their population standard deviation; constant ones
    drop out.  The fit maximises the log-likelihood minus half the sum of the squared
    slopes.  If a group has only one label, its chances are exactly that.  Labels are 0 or 1
    and columns finite numbers, without NULL.
    """
    spark, folder = rows.sparkSession, new_run_dir(rows.sparkSession, "group_fits")
    terms = [f"term_{i}" for i in range(len(columns) + 1)]
    size = range(len(terms))
    own = [F.struct(F.avg(c).alias("mean"), F.when(F.max(c) > F.min(c), F.stddev_pop(c)).alias("spread")).alias(f"of_{t}")
           for c, t in zip(columns, terms[1:], strict=True)]
    hits, n = F.sum(label), F.count(F.lit(1))
    odds = (F.when(hits == n, float("inf")).when(hits == 0, float("-inf")).otherwise(F.log(hits / (n - hits))))
    groups = rows.groupBy(*keys).agg(odds.alias("odds"), *own)

    def scaled(column: str, term: str) -> Column:
        spread = F.col(f"of_{term}.spread")
        return F.when((spread > 0) & (spread < float("inf")), (F.col(column) - F.col(f"of_{term}.mean")) / spread).otherwise(0.0)

    points = null_safe_left_join(rows, groups, keys, [f"of_{t}" for t in terms[1:]])
    write_table(points.select(*rows.columns, F.lit(1.0).alias(terms[0]), *[
        scaled(c, t).alias(t) for c, t in zip(columns, terms[1:], strict=True)]), f"{folder}/points")
    points = spark.read.parquet(f"{folder}/points")

    none = F.array(*[F.lit(0.0)] * len(terms))
    write_table(groups.select(*keys, F.array("odds", *[F.lit(0.0)] * len(columns)).alias("beta"), none.alias("step"),
                              F.lit(float("-inf")).alias("likelihood"), (F.abs("odds") == float("inf")).alias("settled")), f"{folder}/fit-0")
    fits = spark.read.parquet(f"{folder}/fit-0")

    def linear(weight: Column) -> Column:
        return sum((weight[i] * F.col(terms[i]) for i in size[1:]), weight[0])

    def advance(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        upper = np.triu_indices(len(terms))
        for batch in batches:
            for at, row in enumerate(batch.itertuples(index=False)):
                curve = np.zeros((len(terms), len(terms)))
                curve[upper] = row.curve
                curve += np.triu(curve, 1).T
                found = _advance(np.array(row.beta), np.array(row.step), row.likelihood, row.now, np.array(row.slope), curve)
                for name, value in zip(("beta", "step", "likelihood", "settled"), found, strict=True):
                    batch.at[at, name] = value
            yield batch[[*keys, "beta", "step", "likelihood", "settled"]]

    for number in range(1, MOST_STEPS):
        still = fits.filter("NOT settled")
        if still.isEmpty():
            break
        z = linear(F.transform(F.arrays_zip("beta", "step"), lambda x: x["beta"] + x["step"]))
        at = (null_safe_left_join(points, still, keys, ["beta", "step", "likelihood", "settled"]).filter("beta IS NOT NULL")
              .withColumn("z", z).withColumn("p", 1 / (1 + F.exp(-F.col("z")))))
        wrong = F.when(F.col(label) > 0, -F.col("z")).otherwise(F.col("z"))
        bend = F.col("p") * (1 - F.col("p"))
        sums = at.groupBy(*keys).agg(
            *[F.any_value(c).alias(c) for c in ("beta", "step", "likelihood", "settled")],
            (-F.sum(F.greatest(wrong, F.lit(0.0)) + F.log1p(F.exp(-F.abs("z"))))).alias("now"),
            F.array(*[F.sum((F.col(label) - F.col("p")) * F.col(t)) for t in terms]).alias("slope"),
            F.array(*[F.sum(bend * F.col(terms[i]) * F.col(terms[j])) for i in size for j in size[i:]]).alias("curve"))
        ahead = sums.mapInPandas(advance, T.StructType([fits.schema[c] for c in fits.columns]))
        write_table(ahead.unionByName(fits.filter("settled")), f"{folder}/fit-{number}")
        fits = spark.read.parquet(f"{folder}/fit-{number}")
    return null_safe_left_join(points, fits, keys, ["beta"]).select(
        *rows.columns, (1 / (1 + F.exp(-linear(F.col("beta"))))).alias("chance"))
