"""Maximum-likelihood logistic regression by distributed Newton steps.

Each step is one aggregation of the gradient, the curvature and the likelihood over
all rows; only these few sums reach the driver.  The columns are first turned into
uncorrelated ones of equal spread.  Constant and dependent columns vanish there, so they
change nothing.

If the labels can be separated, the likelihood has no greatest value: coefficients grow
from step to step while the probabilities settle.  Steps end once the next one would hardly
raise the likelihood, at which point the probabilities are those of the limit.
"""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A direction with less than this share of the spread of a single column is dependent on others.
DEPENDENT_SHARE = 1e-9
# The likelihood that the next step may still add when steps end.
SETTLED = 1e-9
MOST_STEPS = 200


def _directions(rows: DataFrame, columns: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Means of the columns, and the weights that turn deviations from them into uncorrelated columns."""
    size = range(len(columns))
    found = rows.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(columns)],
                     *[F.covar_pop(columns[i], columns[j]).alias(f"c{i}_{j}") for i in size for j in size if i <= j]).first()
    means = np.array([found[f"m{i}"] for i in size])
    spread = np.array([[found[f"c{min(i, j)}_{max(i, j)}"] for j in size] for i in size])
    own = np.sqrt(np.diag(spread))
    varies = np.flatnonzero(own > 1e-12 * np.abs(means))
    shares, turned = np.linalg.eigh(spread[np.ix_(varies, varies)] / np.outer(own[varies], own[varies]))
    weights = np.zeros((len(columns), len(varies)))
    weights[varies] = turned / own[varies, None]
    used = shares > DEPENDENT_SHARE
    return means, weights[:, used] / np.sqrt(shares[used])


def _sum(terms: list[Column]) -> Column:
    return reduce(add, terms, F.lit(0.0))


def fitted_probability(rows: DataFrame, label: str, columns: list[str]) -> Column:
    """The fitted probability that ``label`` is 1, as an expression over ``columns``.

    The model has an intercept and no penalty.  ``rows`` is read about ten times, more
    often if the labels can be separated, so it should be a stored table.  The columns
    hold finite numbers and the label 0 or 1, without NULL.  Without rows the
    probability is NULL.
    """
    if rows.isEmpty():
        return F.lit(None).cast("double")
    means, weights = _directions(rows, columns)
    terms = [F.lit(1.0), *[_sum([(F.col(c) - float(m)) * float(w) for c, m, w in zip(columns, means, own)]) for own in weights.T]]
    size = range(len(terms))
    names = [f"x{i}" for i in size]
    turned = rows.select(F.col(label).cast("double").alias("y"), *[t.alias(n) for t, n in zip(terms, names)])

    def odds(beta: np.ndarray, of: list[Column]) -> Column:
        return _sum([t * float(b) for t, b in zip(of, beta)])

    def measured(beta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        z = odds(beta, [F.col(n) for n in names])
        at = turned.select("*", z.alias("z"), (1 / (1 + F.exp(-z))).alias("p"))
        wrong = F.when(F.col("y") > 0, -F.col("z")).otherwise(F.col("z"))
        found = at.agg(-F.sum(F.greatest(wrong, F.lit(0.0)) + F.log1p(F.exp(-F.abs("z")))),
                       *[F.sum((F.col("y") - F.col("p")) * F.col(n)) for n in names],
                       *[F.sum(F.col("p") * (1 - F.col("p")) * F.col(names[i]) * F.col(names[j])) for i in size for j in size]).first()
        return found[0], np.array(found[1:len(names) + 1]), np.array(found[len(names) + 1:]).reshape(len(names), -1)

    beta = np.zeros(len(terms))
    likelihood, slope, curve = measured(beta)
    for _ in range(MOST_STEPS):
        scale = np.sqrt(np.diag(curve).clip(1e-300))
        step = np.linalg.lstsq(curve / np.outer(scale, scale), slope / scale, rcond=1e-14)[0] / scale
        if slope @ step < SETTLED:
            break
        ahead = measured(beta + step)
        while not ahead[0] >= likelihood and np.abs(step).max() > 1e-12:      # too far, or not a number
            step = step / 2
            ahead = measured(beta + step)
        beta, (likelihood, slope, curve) = beta + step, ahead
    return 1 / (1 + F.exp(-odds(beta, terms)))
