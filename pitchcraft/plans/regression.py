"""Least-squares model of spin direction on pitch type, release and movement.

The model frame holds the complete rows of the joined pitch table (see
:func:`pitchcraft.plans.enrich.model_frame`).  Pitch type is a dummy-coded factor
with any number of levels.  Its terms never enter a matrix: numeric terms are
centred within each level, which fits the same model, and each level's coefficient
follows from its own means.

Fitting takes two aggregations by level, both of counts, means and covariances:

1. over the columns as they are, which gives rough coefficients of every numeric
   term, and of the response, on the terms before it;
2. over what those coefficients leave unexplained.  A term of which nothing is
   left is linearly dependent (its statistics are NULL, and the fit is as if it
   were absent); the rest refines the coefficients, so nearly dependent terms
   keep their accuracy.

The driver holds a matrix of the numeric terms only; the levels stay in a table.
A row may stand for several observations with equal terms: it then has their number as
its weight, their mean response, and the spread of their responses about it.
Residual quartiles are exact and computed on request (see
:mod:`pitchcraft.operators.quantiles`).  Spin direction is regressed as a plain
number.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchcraft.functions.stats import f_upper_p, t_two_sided_p
from pitchcraft.operators.quantiles import quantiles
from pitchcraft.storage import new_run_dir, remove_own_folder
from pitchcraft.workers import ship_package

RESPONSE = "release_spin_direction"
FACTOR = "pitch_name"
NUMERIC_TERMS = ["release_speed", "release_pos_x", "release_pos_z", "release_extension",
                 "pfx_x", "pfx_z", "estimated_woba_using_speedangle"]
INTERCEPT = "(Intercept)"
WEIGHT, SPREAD = "_weight", "_spread"
# A term is dependent if this share of its norm, or less, is left beside earlier terms.
DEPENDENT_SHARE = 1e-7
# Sums of squares below this share are too inexact after the first pass to divide by.
CLEAR_SHARE = 1e-10

FIT_SCHEMA = T.StructType([
    T.StructField("term", T.StringType()),
    T.StructField("estimate", T.DoubleType()),
    T.StructField("std_error", T.DoubleType()),
    T.StructField("t_value", T.DoubleType()),
    T.StructField("p_value", T.DoubleType()),
])
SUMMARY_SCHEMA = T.StructType([
    T.StructField("n", T.LongType()),
    T.StructField("df", T.LongType()),
    T.StructField("resid_min", T.DoubleType()),
    T.StructField("resid_q1", T.DoubleType()),
    T.StructField("resid_median", T.DoubleType()),
    T.StructField("resid_q3", T.DoubleType()),
    T.StructField("resid_max", T.DoubleType()),
    T.StructField("residual_se", T.DoubleType()),
    T.StructField("r_squared", T.DoubleType()),
    T.StructField("adj_r_squared", T.DoubleType()),
    T.StructField("f_statistic", T.DoubleType()),
    T.StructField("k", T.LongType()),
    T.StructField("f_p_value", T.DoubleType()),
])

@dataclass
class LinearFit:
    """A fitted model: its terms and whole-model statistics."""

    intercept: tuple
    levels: DataFrame
    numeric: list[tuple]
    n: int
    df: int
    k: int
    residual_quartiles: list[float] | None
    residual_se: float
    r_squared: float
    adj_r_squared: float
    f_statistic: float
    f_p_value: float
    residuals: Callable[[DataFrame], DataFrame]

    def quartiles(self, frame: DataFrame, weight: str | None = None) -> list[float]:
        """The least, the quartiles and the greatest residual of a frame like the fitted one.

        A row counts as often as its ``weight`` says.
        """
        # The search reads the residuals several times, so the joins behind the frame run once.
        spark, folder = frame.sparkSession, new_run_dir(frame.sparkSession, "residuals")
        self.residuals(frame).select("residual", (F.col(weight) if weight else F.lit(1)).cast("long").alias(WEIGHT)).write.parquet(folder)
        try:
            return [float(q) for q in quantiles(spark.read.parquet(folder), "residual", [0.0, 0.25, 0.5, 0.75, 1.0], weight=WEIGHT)]
        finally:
            remove_own_folder(spark, folder)

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """One row per term: intercept, levels beside the baseline, numeric terms."""
        return (spark.createDataFrame([self.intercept], FIT_SCHEMA).unionByName(self.levels)
                .unionByName(spark.createDataFrame(self.numeric, FIT_SCHEMA)))

    def summary(self, spark: SparkSession) -> DataFrame:
        """One row of model statistics; quartiles are NULL unless the fit was asked for them."""
        row = (self.n, self.df, *(self.residual_quartiles or [None] * 5), self.residual_se,
               self.r_squared, self.adj_r_squared, self.f_statistic, self.k, self.f_p_value)
        return spark.createDataFrame([row], SUMMARY_SCHEMA)

    def importance(self, spark: SparkSession) -> DataFrame:
        """The absolute t value of every term but the intercept."""
        return importance(self.coefficients(spark))


def importance(coefficients: DataFrame) -> DataFrame:
    """The absolute t value of every term but the intercept."""
    return coefficients.filter(F.col("term") != INTERCEPT).select("term", F.abs("t_value").alias("overall"))


def _total(columns: list[Column]) -> Column:
    return reduce(add, columns, F.lit(0.0))


def _level_moments(frame: DataFrame, factor: str, columns: list[Column], weight: str) -> DataFrame:
    """Per level its weight ``n``, the means ``m0, m1, ...`` and the covariances ``c0_0, c0_1, ...``.

    Rows are first added up by level and weight, where plain means and covariances hold.
    """
    size = range(len(columns))
    pairs = [(i, j) for i in size for j in size if i <= j]
    alike = (frame.select(factor, F.col(weight).alias("w"), *[c.alias(f"x{i}") for i, c in enumerate(columns)])
             .groupBy(factor, "w").agg((F.col("w") * F.count(F.lit(1))).alias("n"), *[F.avg(f"x{i}").alias(f"m{i}") for i in size],
                                       *[F.covar_pop(f"x{i}", f"x{j}").alias(f"c{i}_{j}") for i, j in pairs]))
    n, total = F.col("n"), F.sum("n")
    means = [F.sum(n * F.col(f"m{i}")) / total for i in size]
    # The heaviest part's means, beside which those of the others are small differences.
    near = alike.groupBy(factor).agg(F.max_by(F.struct(*[f"m{i}" for i in size]), "n").alias("near"))
    apart = [F.col(f"m{i}") - F.col(f"near.m{i}") for i in size]
    return alike.join(near, factor).groupBy(factor).agg(
        total.alias("n"), *[m.alias(f"m{i}") for i, m in enumerate(means)],
        *[(F.sum(n * (F.col(f"c{i}_{j}") + apart[i] * apart[j])) / total
           - F.sum(n * apart[i]) / total * F.sum(n * apart[j]) / total).alias(f"c{i}_{j}") for i, j in pairs])


def _products(size: int) -> list[Column]:
    """Aggregates over level moments: products of the columns, centred within their level."""
    return [F.sum(F.col("n") * F.col(f"c{i}_{j}")).alias(f"c{i}_{j}")
            for i in range(size) for j in range(size) if i <= j]


def _matrix(row, size: int) -> np.ndarray:
    return np.array([[row[f"c{min(i, j)}_{max(i, j)}"] for j in range(size)] for i in range(size)])


def _inverse(products: np.ndarray, terms: list[int]) -> np.ndarray:
    scale = np.sqrt(np.diag(products)[terms])
    return np.linalg.inv(products[np.ix_(terms, terms)] / np.outer(scale, scale)) / np.outer(scale, scale)


def _left(products: np.ndarray, terms: list[int], k: int) -> tuple[np.ndarray, float]:
    """Coefficients of column ``k`` on ``terms`` and the sum of squares that they leave."""
    coefficients = _inverse(products, terms) @ products[terms, k] if terms else np.zeros(0)
    return coefficients, products[k, k] - products[terms, k] @ coefficients


def _statistics(term: str, estimate: float, variance: float, df: int) -> tuple:
    estimate = float(estimate)
    error = math.sqrt(variance) if df > 0 else None
    t = estimate / error if error else None
    return term, estimate, error, t, None if t is None else t_two_sided_p(t, df)


def fit(frame: DataFrame, response: str = RESPONSE, factor: str = FACTOR,
        numeric: list[str] = NUMERIC_TERMS, quartiles: bool = False, weight: str | None = None,
        spread: str | None = None) -> LinearFit:
    """Ordinary least squares with an intercept over a frame of complete rows.

    ``weight`` names the column with the number of observations that a row stands for,
    and ``spread`` that with the sum of their squared distances from the row's response.
    ``quartiles`` also finds the quartiles of the residuals of the frame's rows, which
    takes two more passes.  A frame without rows is an error.
    """
    # Both passes read the frame as written once, not the join behind it.
    spark = frame.sparkSession
    folder = new_run_dir(spark, "model_frame")
    frame.select(response, factor, *numeric, (F.col(weight) if weight else F.lit(1)).cast("long").alias(WEIGHT),
                 (F.col(spread) if spread else F.lit(0)).cast("double").alias(SPREAD)).write.parquet(folder)
    try:
        stored = spark.read.parquet(folder)
        found = _fit(stored, response, factor, numeric)
        if quartiles:
            found.residual_quartiles = found.quartiles(stored, WEIGHT)
        return found
    finally:
        remove_own_folder(spark, folder)


def _fit(frame: DataFrame, response: str, factor: str, numeric: list[str]) -> LinearFit:
    spark, p = frame.sparkSession, len(numeric)
    columns = [F.col(c).cast("double") for c in (*numeric, response)]
    inside = frame.agg(F.sum(SPREAD)).first()[0] or 0.0
    rough = _level_moments(frame, factor, columns, WEIGHT).agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("levels"), F.sum(F.col("n") * F.col(f"m{p}")).alias("total"),
        *[F.sum(F.col("n") * (F.col(f"m{i}") ** 2 + F.col(f"c{i}_{i}"))).alias(f"norm{i}") for i in range(p)],
        *_products(p + 1)).first()
    n = rough["n"]
    if not n:
        raise ValueError("the model frame has no complete rows")
    products = _matrix(rough, p + 1)
    least = [DEPENDENT_SHARE ** 2 * rough[f"norm{i}"] for i in range(p)]

    # Column k of ``parts`` takes from column k what the terms before it explain.
    parts, clear = np.eye(p + 1), []
    for k in range(p + 1):
        coefficients, left = _left(products, clear, k)
        parts[clear, k] = -coefficients
        if k < p and left > max(least[k], CLEAR_SHARE * products[k, k]):
            clear.append(k)
    rests = [_total([columns[j] * float(parts[j, k]) for j in range(p + 1) if parts[j, k]]) for k in range(p + 1)]
    stored = new_run_dir(spark, "model_levels")
    (_level_moments(frame, factor, [*rests, columns[p]], WEIGHT)
     .write.parquet(stored))
    levels = spark.read.parquet(stored)
    fine = levels.agg(F.sum(F.col("n") * (F.col(f"m{p + 1}") - rough["total"] / n) ** 2).alias("between"),
                      *_products(p + 1)).first()
    between, rest = fine["between"], _matrix(fine, p + 1)

    used: list[int] = []
    for k in range(p):
        if k in clear or _left(rest, used, k)[1] > least[k]:
            used.append(k)
    gamma, sse = _left(rest, used, p)
    inverse = _inverse(rest, used) if used else np.zeros((0, 0))
    back = parts[:p, used]
    beta = back @ gamma - parts[:p, p]

    k_terms = rough["levels"] - 1 + len(used)
    df = n - k_terms - 1
    sse = max(float(sse), 0.0) + inside
    sigma2 = sse / df if df > 0 else math.nan
    sst = float(products[p, p] + between) + inside
    r2 = 1.0 - sse / sst if sst > 0 else math.nan
    tested = k_terms > 0 and df > 0
    f_stat = (math.inf if r2 == 1 else (r2 / k_terms) / ((1.0 - r2) / df)) if tested else math.nan

    spread = np.diag(back @ inverse @ back.T) * sigma2
    terms = [_statistics(name, beta[k], spread[k], df) if k in used else (name, None, None, None, None)
             for k, name in enumerate(numeric)]
    # A level's own intercept is what the numeric terms leave of its mean response.
    first = levels.orderBy(factor).first()
    own = F.col(f"m{p}") - _total([F.col(f"m{k}") * float(g) for k, g in zip(used, gamma)])
    base = first[f"m{p}"] - sum(first[f"m{k}"] * float(g) for k, g in zip(used, gamma))
    centre = np.array([first[f"m{k}"] for k in used])
    intercept = _statistics(INTERCEPT, base, sigma2 * (1 / first["n"] + centre @ inverse @ centre), df)
    apart = [F.col(f"m{k}") - first[f"m{k}"] for k in used]
    variance = 1 / F.col("n") + 1 / first["n"] + _total(
        [a * b * float(inverse[i, j]) for i, a in enumerate(apart) for j, b in enumerate(apart)])
    error = F.sqrt(variance * sigma2) if df > 0 else F.lit(None).cast("double")

    ship_package(spark)

    @F.pandas_udf("double")
    def p_value(t: pd.Series) -> pd.Series:
        return t.map(lambda v: t_two_sided_p(v, df), na_action="ignore")

    others = (levels.filter(F.col(factor) != first[factor])
              .select(F.concat(F.lit(factor), F.col(factor)).alias("term"), (own - base).alias("estimate"),
                      error.alias("std_error"))
              .withColumn("t_value", F.try_divide("estimate", "std_error"))
              .withColumn("p_value", p_value("t_value")))

    def residuals(rows: DataFrame) -> DataFrame:
        fitted = _total([c * float(b) for c, b in zip(columns, beta) if b])
        return (rows.join(levels.select(factor, own.alias("_own")), factor)
                .withColumn("residual", columns[p] - fitted - F.col("_own")))

    return LinearFit(
        intercept=intercept, levels=others, numeric=terms, n=n, df=df, k=k_terms, residual_quartiles=None,
        residual_se=math.sqrt(sigma2), r_squared=float(r2),
        adj_r_squared=float(1.0 - (1.0 - r2) * (n - 1) / df) if df > 0 else math.nan,
        f_statistic=float(f_stat), f_p_value=f_upper_p(f_stat, k_terms, df) if tested else math.nan,
        residuals=residuals)
