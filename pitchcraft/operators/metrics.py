"""The metric profile that every spin-direction report aggregates.

Reports aggregate the counted form of the pitch-to-spin join (one row per
pitch and quadrant, with ``matches`` standing for the rows of the
row-per-match join), so every count, sum and mean here is weighted by
``matches``.  A row-per-match join is turned into that form with one match
per row, so the same aggregates serve both.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchcraft.functions import expressions as E


COUNT_COLUMNS = ("quadrant", "matches", "directions", "direction_sum")


def as_counted(joined: DataFrame) -> DataFrame:
    """The join in the counted form of :func:`join_spin_counts`.

    A row-per-match join (:func:`join_spin`) gets ``quadrant`` of its own
    direction, one match, and one direction or none; a counted join is
    returned unchanged.  Every report aggregates this form, so it accepts
    either join.
    """
    if all(c in joined.columns for c in COUNT_COLUMNS):
        return joined
    d = E.nan_to_null("release_spin_direction")
    return joined.withColumns({
        "quadrant": E.spin_quadrant("release_spin_direction"),
        "matches": F.lit(1).cast("long"),
        "directions": F.when(d.isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("long"),
        "direction_sum": d,
    })


def with_report_columns(joined: DataFrame) -> DataFrame:
    """Adds the per-pitch columns the reports aggregate.

    The counted columns of :func:`as_counted` (``quadrant``, ``matches``,
    ``directions``, ``direction_sum``), then ``pitch_team``, the numeric
    ``xwoba`` estimate and the 0/1 ``swing``, ``whiff`` and ``called_strike``
    flags.
    """
    return as_counted(joined).withColumns({
        "pitch_team": E.pitch_team(),
        "xwoba": E.to_number("estimated_woba_using_speedangle"),
        "swing": E.swing_flag(),
        "whiff": E.whiff_flag(),
        "called_strike": E.called_strike_flag(),
    })


def match_count() -> Column:
    """Aggregate: rows of the row-per-match join in the group."""
    return F.sum("matches")


def weighted_mean(c: str | Column) -> Column:
    """Aggregate: mean over the matches, skipping NULL and NaN."""
    v = E.nan_to_null(c)
    w = F.col("matches")
    return F.try_divide(F.sum(v * w), F.sum(F.when(v.isNotNull(), w)))


def weighted_sum(c: str | Column) -> Column:
    """Aggregate: sum over the matches."""
    return F.sum(E.col(c) * F.col("matches"))


def weighted_strict_sum(c: str | Column) -> Column:
    """Aggregate: sum over the matches, NULL when any of them is NULL."""
    v = E.col(c)
    w = F.col("matches")
    complete = F.coalesce(F.sum(F.when(v.isNotNull(), w)), F.lit(0)) == F.sum(w)
    return F.when(complete, F.sum(v * w))


def direction_mean() -> Column:
    """Aggregate: mean spin direction over the matches that have one."""
    return F.try_divide(F.sum("direction_sum"), F.sum("directions"))


def strict_direction_mean() -> Column:
    """Aggregate: mean spin direction, NULL when a match lacks a direction."""
    return F.when(F.sum("directions") == F.sum("matches"), direction_mean())


def metric_aggregates(release_side: bool = True, called_strikes: bool = True) -> list[Column]:
    """The count, means and sums of one report group, in output order.

    Every figure is over the matches of the pitch-to-spin join, so a pitch
    matched by two readings counts twice.  Means skip NULL and NaN.
    ``called_strikes`` is NULL when a row of the group has no outcome code.
    Spin direction is averaged as a plain number, so 359 and 1 average to 180.
    """
    aggs = [
        match_count().alias("pitches"),
        direction_mean().alias("mean_sd"),
        weighted_mean("pfx_x").alias("mean_x_mov"),
        weighted_mean("pfx_z").alias("mean_z_mov"),
        weighted_mean("release_spin_rate").alias("mean_spin_rate"),
        weighted_mean("release_pos_z").alias("mean_release_point_height"),
    ]
    if release_side:
        aggs.append(weighted_mean("release_pos_x").alias("mean_release_point_side"))
    aggs += [
        weighted_mean("xwoba").alias("xwOBAcon"),
        weighted_sum("swing").alias("swings"),
        weighted_sum("whiff").alias("whiffs"),
    ]
    if called_strikes:
        aggs.append(weighted_strict_sum("called_strike").alias("called_strikes"))
    return aggs


def with_rates(agg: DataFrame, csw: bool = True) -> DataFrame:
    """Adds ``pct`` (whiffs per swing) and ``csw`` (whiffs and called strikes per pitch)."""
    out = agg.withColumn("pct", E.rate_pct("whiffs", "swings"))
    if csw:
        out = out.withColumn(
            "csw", E.rate_pct(F.col("whiffs") + F.col("called_strikes"), "pitches")
        )
    return out


def most_frequent_quadrant(report: DataFrame, cell: Sequence[str]) -> Column:
    """Window expression: each cell's quadrant with the most pitches.

    Evaluated over a report already grouped by ``cell`` and ``quadrant``, so it
    reads a handful of aggregated rows per cell rather than the pitches.  NULL
    quadrants are ignored, the lowest quadrant wins a tie, and a cell without
    any quadrant gets NULL.
    """
    q = F.col("quadrant")
    order = F.when(q.isNotNull(), F.struct(F.col("pitches"), -q))
    w = Window.partitionBy(*cell) if cell else Window.partitionBy(F.lit(0))
    return F.max_by(F.when(q.isNotNull(), q), order).over(w)


def order_by_rate(report: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Highest whiff rate first, missing rates last, ties by the group keys."""
    return report.orderBy(F.desc_nulls_last("pct"), *[F.asc_nulls_last(k) for k in keys])
