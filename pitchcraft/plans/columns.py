"""The column rules of the analyses, each applied to a whole table on its own.

The reports, the enrichment and the ballot table combine many column rules
(quadrant codes, team roles, outcome flags, rates, text-to-number, name
cleaning).  These jobs run one rule over every row of its input table and
summarise what it produced, so that each rule can be checked at full scale
against the data it meets: which spellings of a number read as what, which
directions fall in which quadrant, which outcome codes count as swings.

All of them are single-pass aggregations of built-in expressions; the group
keys are codes or ids, aggregated partially on every executor before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchcraft.functions import expressions as E
from pitchcraft.operators.metrics import (
    match_count,
    weighted_strict_sum,
    weighted_sum,
    with_report_columns,
)


def classified_pitches(joined: DataFrame, hand: str = "R") -> DataFrame:
    """One hand's pitches that carry a pitch type, the rows behind its direction chart.

    A plain conjunction of an equality and an inequality: rows whose hand is
    missing or whose pitch type is missing do not pass, while the text ``null``
    (an unclassified pitch) is tested as text and dropped by the inequality.
    """
    return joined.filter((F.col("p_throws") == E.hand_code(hand))
                         & (F.col("pitch_name") != "null"))


def estimate_spellings(pitches: DataFrame) -> DataFrame:
    """Every stored spelling of the batted-ball estimate and the number it reads as.

    ``xwoba`` is the text trimmed and read as a double; empty, unparsable text,
    ``null``, ``NA`` and ``NaN`` give NULL.  ``pitches`` counts the rows with
    that spelling.
    """
    raw = F.col("estimated_woba_using_speedangle")
    agg = pitches.groupBy(raw.alias("spelling")).agg(F.count(F.lit(1)).alias("pitches"))
    return agg.select("spelling", E.to_number("spelling").alias("xwoba"), "pitches")


def quadrant_ranges(spin: DataFrame) -> DataFrame:
    """Readings per quadrant code with the smallest and largest direction in it.

    Directions outside 0 to 361 degrees, NaN and NULL fall in the NULL
    quadrant; the range skips NaN and NULL.
    """
    d = E.nan_to_null("release_spin_direction")
    return spin.groupBy(E.spin_quadrant("release_spin_direction").alias("quadrant")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.min(d).alias("min_direction"),
        F.max(d).alias("max_direction"),
    )


def team_roles(pitches: DataFrame) -> DataFrame:
    """Pitching and batting team of every game's half-innings, with pitch counts.

    In the top half the home team pitches and the away team bats; in any other
    known half the reverse; a missing half gives missing teams.
    """
    return pitches.groupBy(
        "game_pk", "inning_topbot",
        E.pitch_team().alias("pitch_team"), E.bat_team().alias("bat_team"),
    ).agg(F.count(F.lit(1)).alias("pitches"))


def outcome_flags(pitches: DataFrame) -> DataFrame:
    """The swing, whiff and called-strike flags of every outcome code, with counts.

    ``swing`` and ``whiff`` are 0 for a missing code; ``called_strike`` is NULL
    for it.
    """
    return pitches.groupBy("description").agg(F.count(F.lit(1)).alias("pitches")).select(
        "description",
        E.swing_flag().alias("swing"),
        E.whiff_flag().alias("whiff"),
        E.called_strike_flag().alias("called_strike"),
        "pitches",
    )


def pitcher_rates(joined: DataFrame) -> DataFrame:
    """Whiff rate and called-strike-plus-whiff rate of every pitcher.

    Over all rows of the pitch-to-spin join, as the reports count them.
    ``called_strikes`` (and so ``csw``) is NULL for a pitcher with a row that has
    no outcome code; a pitcher without swings has a NULL ``pct``.
    """
    rows = with_report_columns(joined)
    agg = rows.groupBy("pitcher").agg(
        match_count().alias("pitches"),
        weighted_sum("swing").alias("swings"),
        weighted_sum("whiff").alias("whiffs"),
        weighted_strict_sum("called_strike").alias("called_strikes"),
    )
    return agg.select(
        "pitcher", "pitches", "swings", "whiffs", "called_strikes",
        E.rate_pct("whiffs", "swings").alias("pct"),
        E.rate_pct(F.col("whiffs") + F.col("called_strikes"), "pitches").alias("csw"),
    )
