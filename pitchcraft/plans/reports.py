"""Spin-direction reports: results by quadrant for a hand, pitcher or team.

Every report starts from the pitch-to-spin join (:func:`join_spin`) and returns
its keys, ``pitches``, the movement and release means, ``xwOBAcon``, ``swings``,
``whiffs`` and its trailing rate columns.  Cohort filters sit on pitch columns,
so Catalyst pushes them below the join into the Parquet scan; the aggregation is
partial before its shuffle, so even a four-value quadrant key or a pitcher with
a tenth of all pitches does not skew the exchange.

The ``*_grid`` variants answer the same question for every cell at once in one
scan, instead of one job per hand, pitch type, pitcher or team.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchcraft.functions import expressions as E
from pitchcraft.operators.metrics import (
    direction_mean,
    match_count,
    metric_aggregates,
    most_frequent_quadrant,
    order_by_rate,
    weighted_mean,
    weighted_sum,
    with_rates,
    with_report_columns,
)

QUADRANT_REPORT_COLUMNS = [
    "quadrant", "pitches", "mean_sd", "mean_x_mov", "mean_z_mov", "mean_spin_rate",
    "mean_release_point_height", "mean_release_point_side", "xwOBAcon", "swings",
    "whiffs", "called_strikes", "pct", "csw",
]
TEAM_METRIC_COLUMNS = [
    "quadrant", "pitches", "mean_sd", "mean_x_mov", "mean_z_mov", "mean_spin_rate",
    "mean_release_point_height", "xwOBAcon", "swings", "whiffs",
]


def _cohort(joined: DataFrame, hand: str | None, pitch: str | None,
            exclude_bunts: bool) -> DataFrame:
    cond = F.lit(True)
    if hand is not None:
        cond = cond & (F.col("p_throws") == E.hand_code(hand))
    if pitch is not None:
        cond = cond & (F.col("pitch_name") == pitch)
    if exclude_bunts:
        cond = cond & E.not_a_bunt()
    return joined.filter(cond)


def quadrant_report(joined: DataFrame, hand: str = "LHP", pitch: str = "4-Seam Fastball",
                    min_pitches: int = 50) -> DataFrame:
    """Results by spin-direction quadrant for one throwing hand and pitch type.

    Bunt attempts are left out; groups with fewer than ``min_pitches`` pitches
    or without a quadrant are dropped.  Sorted by whiff rate, highest first.
    """
    rows = with_report_columns(_cohort(joined, hand, pitch, exclude_bunts=True))
    agg = rows.groupBy("quadrant").agg(*metric_aggregates())
    agg = agg.filter((F.col("pitches") >= min_pitches) & F.col("quadrant").isNotNull())
    return order_by_rate(with_rates(agg), ["quadrant"]).select(*QUADRANT_REPORT_COLUMNS)


def rate_ranking(joined: DataFrame, hand: str, pitch: str, min_pitches: int = 0) -> DataFrame:
    """The quadrant report with an explicit 1-based ``position`` by whiff rate.

    Higher rate first, missing rate last, ties by the lower quadrant.  The window
    runs over the at most four aggregated rows, not over pitches.
    """
    report = quadrant_report(joined, hand, pitch, min_pitches)
    w = Window.orderBy(F.desc_nulls_last("pct"), F.asc_nulls_last("quadrant"))
    ranked = report.withColumn("position", F.row_number().over(w).cast("int"))
    return ranked.select("position", *QUADRANT_REPORT_COLUMNS).orderBy("position")


def quadrant_report_grid(joined: DataFrame, min_pitches: int = 50,
                         by: tuple[str, ...] = ()) -> DataFrame:
    """The quadrant report for every throwing hand and pitch type in one pass.

    ``by`` names further columns of ``joined`` that split every cell (a period,
    say); they lead the output and their NULLs form groups of their own.
    """
    rows = with_report_columns(
        _cohort(joined, None, None, exclude_bunts=True)
        .filter(F.col("p_throws").isNotNull() & F.col("pitch_name").isNotNull())
    )
    keys = [*by, "p_throws", "pitch_name"]
    agg = rows.groupBy(*keys, "quadrant").agg(*metric_aggregates())
    agg = agg.filter((F.col("pitches") >= min_pitches) & F.col("quadrant").isNotNull())
    return with_rates(agg).select(*keys, *QUADRANT_REPORT_COLUMNS)


def quadrant_report_by_month(joined: DataFrame, min_pitches: int = 50) -> DataFrame:
    """The quadrant report grid per calendar month of the game date.

    Shows whether results by spin quadrant drift over a season.  ``month`` is
    the first day of the month; the 50-pitch minimum applies to each month's
    cell, so a month with few pitches of a type drops out rather than showing
    a noisy rate.
    """
    monthly = joined.withColumn("month", F.trunc("game_date", "month"))
    return quadrant_report_grid(monthly, min_pitches, by=("month",))


def quadrant_report_by_count(joined: DataFrame, min_pitches: int = 50) -> DataFrame:
    """The quadrant report grid per ball-strike count before the pitch.

    Shows whether whiff rates by spin quadrant depend on the count; ``balls``
    and ``strikes`` lead the output, and a missing count is a group of its own.
    The 50-pitch minimum applies to each count's cell.
    """
    return quadrant_report_grid(joined, min_pitches, by=("balls", "strikes"))


ARSENAL_COLUMNS = [
    "pitcher", "pitch_name", "pitches", "usage_pct", "mean_speed", "mean_spin_rate",
    "mean_sd", "swings", "whiffs", "pct",
]


def pitcher_arsenal(joined: DataFrame) -> DataFrame:
    """Per pitcher and pitch type: how often it is thrown, its speed, spin and whiff rate.

    The profile behind choosing which pitcher and pitch type to report on.
    ``usage_pct`` is the pitch type's share of the pitcher's rows, as a
    percentage with one decimal; the pitcher's total is a window over the
    already aggregated rows (a few per pitcher), so a pitcher with a third of
    all pitches is reduced map-side before any row moves.  Every delivery
    counts, bunts included; a NULL pitch type is a group of its own.
    """
    rows = with_report_columns(joined)
    agg = rows.groupBy("pitcher", "pitch_name").agg(
        match_count().alias("pitches"),
        weighted_mean("release_speed").alias("mean_speed"),
        weighted_mean("release_spin_rate").alias("mean_spin_rate"),
        direction_mean().alias("mean_sd"),
        weighted_sum("swing").alias("swings"),
        weighted_sum("whiff").alias("whiffs"),
    )
    pitcher_total = F.sum("pitches").over(Window.partitionBy("pitcher"))
    out = agg.withColumn("usage_pct", E.rate_pct("pitches", pitcher_total))
    return with_rates(out, csw=False).select(*ARSENAL_COLUMNS)


def player_report(joined: DataFrame, player: str, pitch: str) -> DataFrame:
    """Results by quadrant for one pitcher (by exact name) and pitch type.

    Bunts are kept and there is no minimum.  Pitches without a quadrant form
    their own group.  ``called_strikes`` and ``csw`` are NULL for a group that
    holds a pitch without an outcome code.
    """
    rows = with_report_columns(
        joined.filter((F.col("pitcher_name") == player) & (F.col("pitch_name") == pitch))
    )
    agg = rows.groupBy("quadrant").agg(*metric_aggregates())
    return order_by_rate(with_rates(agg), ["quadrant"]).select(*QUADRANT_REPORT_COLUMNS)


def player_report_grid(joined: DataFrame) -> DataFrame:
    """The player report for every pitcher id and pitch type in one pass."""
    rows = with_report_columns(joined)
    agg = rows.groupBy("pitcher", "pitch_name", "quadrant").agg(*metric_aggregates())
    return with_rates(agg).select("pitcher", "pitch_name", *QUADRANT_REPORT_COLUMNS)


SHIFT_METRICS = QUADRANT_REPORT_COLUMNS[1:]
SHIFT_COUNTS = ("pitches", "swings", "whiffs", "called_strikes")


def pitcher_quadrant_shift(joined: DataFrame, pitches: DataFrame) -> DataFrame:
    """The player report for the first and second half of the season side by side.

    The season runs from the earliest to the latest ``game_date`` of ``pitches``;
    its middle day is in half 1.  Rows without a date or a quadrant are left out.
    ``share`` is the quadrant's part of the pitcher's pitches of that type and half.
    A quadrant thrown in one half only has counts of 0 and no means in the other.
    """
    season = pitches.agg(F.min("game_date").alias("start"), F.max("game_date").alias("end")).first()
    start, end = (F.lit(d).cast("date") for d in season)
    half = F.when(F.datediff("game_date", start) <= F.datediff(end, "game_date"), 1).otherwise(2)
    rows = with_report_columns(joined.filter(F.col("game_date").isNotNull() & F.col("quadrant").isNotNull()))
    key = ["pitcher", "pitch_name", "quadrant"]
    halves = with_rates(rows.withColumn("half", half).groupBy(*key, "half").agg(*metric_aggregates()))
    metrics = F.struct(*SHIFT_METRICS)
    both = halves.groupBy(*key).agg(*[F.max(F.when(F.col("half") == h, metrics)).alias(f"half_{h}") for h in (1, 2)])
    columns = [F.when(F.col(f"half_{h}").isNull(), F.lit(0).cast("long")).otherwise(F.col(f"half_{h}.{c}")).alias(f"{c}_{h}")
               if c in SHIFT_COUNTS else F.col(f"half_{h}.{c}").alias(f"{c}_{h}") for h in (1, 2) for c in SHIFT_METRICS]
    of_type = Window.partitionBy("pitcher", "pitch_name")       # at most four rows
    out = both.select(*key, *columns).withColumns(
        {f"share_{h}": E.rate_pct(f"pitches_{h}", F.sum(f"pitches_{h}").over(of_type)) for h in (1, 2)})
    return out.select(*key, *[f"{c}_{h}" for h in (1, 2) for c in (*SHIFT_METRICS, "share")],
                      (F.col("share_2") - F.col("share_1")).alias("share_change"),
                      (F.col("pct_2") - F.col("pct_1")).alias("pct_change"))


def league_report(joined: DataFrame, hand: str = "R", pitch: str = "4-Seam Fastball") -> DataFrame:
    """One row per pitching team, labelled with the quadrant of its mean direction.

    Bunts are left out; pitches without a direction still count.  A missing
    half-inning gives a NULL team, which is a group of its own.  Teams whose
    mean direction has no quadrant are dropped.
    """
    rows = with_report_columns(_cohort(joined, hand, pitch, exclude_bunts=True))
    agg = rows.groupBy("pitch_team").agg(
        *metric_aggregates(release_side=False, called_strikes=False)
    )
    out = with_rates(agg, csw=False).withColumn("quadrant", E.spin_quadrant("mean_sd"))
    out = out.filter(F.col("quadrant").isNotNull())
    return order_by_rate(out, ["pitch_team"]).select(
        "pitch_team", *TEAM_METRIC_COLUMNS[1:], "pct", "quadrant"
    )


def team_report(joined: DataFrame, team: str, hand: str = "L",
                pitch: str = "4-Seam Fastball") -> DataFrame:
    """Results by quadrant for one pitching team, with its most frequent quadrant.

    Bunts are left out and there is no minimum.  ``most_freq_quadrant`` repeats
    on every row: the team's quadrant with the most pitches, the lowest on a tie.
    """
    rows = with_report_columns(_cohort(joined, hand, pitch, exclude_bunts=True))
    rows = rows.filter(F.col("pitch_team") == team)
    agg = rows.groupBy("pitch_team", "quadrant").agg(
        *metric_aggregates(release_side=False, called_strikes=False)
    )
    agg = agg.withColumn("most_freq_quadrant", most_frequent_quadrant(agg, ["pitch_team"]))
    out = with_rates(agg, csw=False)
    return order_by_rate(out, ["pitch_team", "quadrant"]).select(
        "pitch_team", *TEAM_METRIC_COLUMNS, "most_freq_quadrant", "pct"
    )


def team_report_grid(joined: DataFrame) -> DataFrame:
    """The team report for every pitching team, hand and pitch type in one pass."""
    rows = with_report_columns(
        _cohort(joined, None, None, exclude_bunts=True)
        .filter(F.col("p_throws").isNotNull() & F.col("pitch_name").isNotNull())
    )
    cell = ["p_throws", "pitch_name", "pitch_team"]
    agg = rows.groupBy(*cell, "quadrant").agg(
        *metric_aggregates(release_side=False, called_strikes=False)
    )
    agg = agg.withColumn("most_freq_quadrant", most_frequent_quadrant(agg, cell))
    return with_rates(agg, csw=False).select(
        *cell, *TEAM_METRIC_COLUMNS, "most_freq_quadrant", "pct"
    )


ADVICE_METRICS = ["pitches", "pct", "xwOBAcon", "mean_x_mov", "mean_z_mov", "mean_release_point_height"]


def team_quadrant_advice(joined: DataFrame, min_pitches: int = 50) -> DataFrame:
    """The quadrant each team throws most beside the one that gets the most whiffs.

    One row per pitching team, hand and pitch type, to see where pitchers should
    shift.  The best quadrant needs ``min_pitches`` pitches and a whiff rate; the
    lowest wins a tie, and without one its columns are NULL.
    """
    cell = ["pitch_team", "p_throws", "pitch_name"]
    known = team_report_grid(joined).filter(F.col("quadrant").isNotNull())
    found = F.struct("quadrant", *ADVICE_METRICS)
    able = (F.col("pitches") >= min_pitches) & F.col("pct").isNotNull()
    sides = known.groupBy(*cell).agg(
        F.max(F.when(F.col("quadrant") == F.col("most_freq_quadrant"), found)).alias("usual"),
        F.max_by(found, F.when(able, F.struct(F.col("pct"), -F.col("quadrant")))).alias("best"))
    return sides.select(*cell, *[F.col(f"{side}.{c}").alias(f"{side}_{c}")
                                 for side in ("usual", "best") for c in ("quadrant", *ADVICE_METRICS)])


def metric_profile(joined: DataFrame,
                   keys: tuple[str, ...] = ("p_throws", "pitch_name", "quadrant")) -> DataFrame:
    """The metric profile of every group: count, means and sums, nothing dropped.

    No bunt filter, minimum or rate; NULL keys form their own groups.  The
    reports are this profile with their filters and rates applied.
    """
    rows = with_report_columns(joined)
    return rows.groupBy(*keys).agg(*metric_aggregates())


def quadrant_modes(joined: DataFrame) -> DataFrame:
    """Most frequent quadrant per hand, pitch type and pitching team.

    Pitches without a quadrant are not counted; the lowest quadrant wins a tie
    and a group without any quadrant gets NULL.  Matches are first counted per
    group and quadrant (at most five rows per group, reduced map-side), and the
    mode is read off those counts, so no group's pitches meet in one task.
    """
    cell = ["p_throws", "pitch_name", "pitch_team"]
    rows = with_report_columns(joined)
    per_quadrant = rows.groupBy(*cell, "quadrant").agg(match_count().alias("pitches"))
    q = F.col("quadrant")
    return per_quadrant.groupBy(*cell).agg(
        F.sum("pitches").alias("pitches"),
        F.max_by(F.when(q.isNotNull(), q),
                 F.when(q.isNotNull(), F.struct(F.col("pitches"), -q))).alias("most_freq_quadrant"),
    )
