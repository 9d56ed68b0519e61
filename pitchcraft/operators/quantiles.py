"""Exact order statistics of a column without sorting or collecting it.

A first pass sketches the column: values are counted by size, in bins that are each about
one percent wide.  Such counts add up over any split of the rows, and tell for every wanted
rank in which bin it lies.  A second pass brings only those bins' distinct values to the
driver and settles the ranks.  Where a bin still holds too many rows, further passes
first cut it into equal parts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BINS = 1024
FETCHED_ROWS = 50_000
# Bins for each factor of e, and how many of them lie between 1 and the smallest number.
SIZE_BINS, SMALLEST = 128, 128 * 746


def _values(df: DataFrame, column: str, weight: str | None) -> DataFrame:
    x = F.col(column).cast("double")
    counted = df.select(x.alias("x"), (F.col(weight) if weight else F.lit(1)).cast("long").alias("w"))
    return counted.filter(F.col("x").isNotNull() & ~F.isnan("x") & (F.col("w") > 0))


def _counted(data: DataFrame, *by) -> list:
    """Total weight, rows and range of every group, in order of value."""
    rows = data.groupBy(*by).agg(F.sum("w").alias("w"), F.count(F.lit(1)).alias("rows"),
                                 F.min("x").alias("low"), F.max("x").alias("high")).collect()
    return sorted(rows, key=lambda r: r["low"])


def _sketch(data: DataFrame) -> list:
    size = F.floor(F.least(F.log(F.abs("x")) * SIZE_BINS, F.lit(float(SMALLEST)))) + SMALLEST
    return _counted(data, F.when(F.col("x") == 0, 0).otherwise(F.signum("x").cast("int") * size))


def _settled(data: DataFrame, sketch: list, ranks: Sequence[int], bins: int, fetched: int) -> dict[int, float]:
    total = sum(r["w"] for r in sketch)
    for rank in ranks:
        if not 0 <= rank < total:
            raise ValueError(f"rank {rank} outside 0..{total - 1}")
    found: dict[int, float] = {}
    open_, below = {None: (sketch, set(ranks))}, {None: 0}
    while True:
        # Each rank's part, with the weight of all values before it.
        parts: dict[tuple, tuple] = {}
        for own, (cells, wanted) in open_.items():
            before = below[own]
            for cell in cells:
                inside = {r for r in wanted if before <= r < before + cell["w"]}
                if inside and cell["low"] == cell["high"]:
                    found |= dict.fromkeys(inside, cell["low"])
                elif inside:
                    parts[cell["low"], cell["high"]] = (before, inside, cell["rows"])
                before += cell["w"]
        if not parts:
            return found
        within = F.coalesce(*[F.when(F.col("x").between(low, high), i) for i, (low, high) in enumerate(parts)])
        rest = data.withColumn("part", within).filter(F.col("part").isNotNull())
        if sum(rows for *_, rows in parts.values()) <= fetched:
            cells = _counted(rest, "part", "x")
        else:
            # Only the highest value itself reaches the last bin, so every pass makes parts smaller.
            cells = _counted(rest, "part", F.coalesce(*[
                F.when(F.col("part") == i, F.floor((F.col("x") - low) / (high - low) * bins))
                for i, (low, high) in enumerate(parts)]))
        open_ = {s: ([c for c in cells if s[0] <= c["low"] <= s[1]], inside) for s, (_, inside, _) in parts.items()}
        below = {s: before for s, (before, *_) in parts.items()}


def order_statistics(df: DataFrame, column: str, ranks: Sequence[int], bins: int = DEFAULT_BINS,
                     weight: str | None = None, fetched: int = FETCHED_ROWS) -> dict[int, float]:
    """Values at 0-based ``ranks`` of the non-NULL, non-NaN values of ``column``.

    A row counts as often as its ``weight`` says, a whole number.  At most ``fetched``
    rows' values reach the driver; larger parts are first cut into ``bins``.
    """
    data = _values(df, column, weight)
    return _settled(data, _sketch(data), ranks, bins, fetched)


def quantiles(df: DataFrame, column: str, probs: Sequence[float], bins: int = DEFAULT_BINS,
              weight: str | None = None, fetched: int = FETCHED_ROWS) -> list[float]:
    """Quantiles interpolating linearly between order statistics at ``(n-1)p``.

    NULL and NaN values are left out; without any others the quantiles are NaN.
    """
    data = _values(df, column, weight)
    sketch = _sketch(data)
    n = sum(r["w"] for r in sketch)
    if not n:
        return [float("nan")] * len(probs)
    places = [(n - 1) * p for p in probs]
    stats = _settled(data, sketch, [r for h in places for r in (int(h), min(int(h) + 1, n - 1))], bins, fetched)
    return [stats[int(h)] + (h - int(h)) * (stats[min(int(h) + 1, n - 1)] - stats[int(h)]) for h in places]
