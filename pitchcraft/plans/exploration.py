"""Exploration of the joined pitch table: means, distributions, cohorts, lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchcraft.functions import expressions as E
from pitchcraft.operators.metrics import (
    as_counted,
    direction_mean,
    match_count,
    strict_direction_mean,
    weighted_mean,
)
from pitchcraft.operators.joins import null_safe_key_columns
from pitchcraft.sources.tables import SPIN_KEY

COHORT_COLUMNS = ["pitcher", "pitch_name", "release_speed", "release_spin_rate",
                  "release_spin_direction"]


def spin_direction_means(joined: DataFrame) -> DataFrame:
    """Mean spin direction by hand, by pitch type and by both, in one scan.

    A single ``GROUPING SETS`` aggregate; ``grouping`` names the set and the
    column not grouped on is NULL.  A NULL hand or pitch name is its own group.
    Means skip NULL and NaN; ``pitches`` counts every row of the group.
    """
    d = as_counted(joined).select("p_throws", "pitch_name", "matches", "directions",
                                  "direction_sum")
    agg = d.groupingSets(
        [["p_throws"], ["pitch_name"], ["p_throws", "pitch_name"]],
        "p_throws", "pitch_name",
    ).agg(
        F.grouping_id().alias("gid"),
        match_count().alias("pitches"),
        direction_mean().alias("mean_sd"),
    )
    label = (F.when(F.col("gid") == 1, "hand").when(F.col("gid") == 2, "pitch")
             .otherwise("both"))
    return agg.select(label.alias("grouping"), "p_throws", "pitch_name", "pitches", "mean_sd")


def spin_distribution(joined: DataFrame) -> DataFrame:
    """Pitches per hand, pitch type and exact spin-direction value.

    The table behind a bar chart of directions per pitch type.  Unclassified
    pitch types (NULL or the text ``null``) and missing or NaN directions are
    left out; directions are not binned or range-checked.
    """
    d = joined.filter(
        F.col("pitch_name").isNotNull() & (F.col("pitch_name") != "null")
        & F.col("release_spin_direction").isNotNull()
        & ~F.isnan("release_spin_direction")
    )
    return (d.groupBy("p_throws", "pitch_name", "release_spin_direction")
            .agg(F.count(F.lit(1)).alias("pitches")))


def spin_distribution_counted(pitches: DataFrame, spin: DataFrame) -> DataFrame:
    """:func:`spin_distribution` without listing the matches of the spin join.

    Both sides are counted per key first: pitches per key, hand and pitch type,
    readings per key and exact direction.  Joining the counts and summing
    their products gives the same pitch counts, and a key repeated on both
    sides yields one row per hand, pitch type and direction of that key rather
    than one per pair of rows.
    """
    valid_name = F.col("pitch_name").isNotNull() & (F.col("pitch_name") != "null")
    d = F.col("release_spin_direction")
    p = (pitches.filter(valid_name)
         .select(*null_safe_key_columns(SPIN_KEY, "_lk"), "p_throws", "pitch_name")
         .groupBy(*[f"_lk{i}{t}" for i in range(len(SPIN_KEY)) for t in ("v", "n")],
                  "p_throws", "pitch_name")
         .agg(F.count(F.lit(1)).alias("_pc")))
    r = (spin.filter(d.isNotNull() & ~F.isnan(d))
         .select(*null_safe_key_columns(SPIN_KEY, "_rk"), d.alias("release_spin_direction"))
         .groupBy(*[f"_rk{i}{t}" for i in range(len(SPIN_KEY)) for t in ("v", "n")],
                  "release_spin_direction")
         .agg(F.count(F.lit(1)).alias("_rc")))
    cond = [p[f"_lk{i}{t}"] == r[f"_rk{i}{t}"] for i in range(len(SPIN_KEY)) for t in ("v", "n")]
    j = p.join(r, cond, "inner")
    return (j.groupBy("p_throws", "pitch_name", "release_spin_direction")
            .agg(F.sum(F.col("_pc") * F.col("_rc")).alias("pitches")))


def without_bunts(pitches: DataFrame) -> DataFrame:
    """Pitches that are not bunt attempts: the cohort rule of the hand and team reports.

    Bunt outcome codes and play texts containing lower-case ``bunt`` are
    dropped, and so are pitches with a missing outcome or play text.
    """
    return pitches.filter(E.not_a_bunt())


def distinct_outcomes(pitches: DataFrame) -> DataFrame:
    """Every distinct outcome code, NULL included, compared exactly."""
    return pitches.select("description").distinct()


def pitcher_cohort(joined: DataFrame, pitcher: int, pitch: str) -> DataFrame:
    """One pitcher's pitches of one type, with speed, spin rate and direction."""
    return (joined.filter((F.col("pitcher") == pitcher) & (F.col("pitch_name") == pitch))
            .select(*COHORT_COLUMNS))


def cohort_strict_means(joined: DataFrame) -> DataFrame:
    """Per pitcher and pitch type: strict and skipping means of direction and speed.

    A strict mean is NULL as soon as one row lacks the value (an unmatched pitch
    lacks a direction), which is how a plain mean over a pulled-out column
    behaves.
    """
    speed = E.nan_to_null("release_speed")
    complete_speed = (F.coalesce(F.sum(F.when(speed.isNotNull(), F.col("matches"))), F.lit(0))
                      == F.sum("matches"))
    return as_counted(joined).groupBy("pitcher", "pitch_name").agg(
        match_count().alias("pitches"),
        strict_direction_mean().alias("strict_mean_sd"),
        direction_mean().alias("mean_sd"),
        F.when(complete_speed, weighted_mean("release_speed")).alias("strict_mean_speed"),
    )


def player_lookup(players: DataFrame, last_name: str, first_name: str | None = None) -> DataFrame:
    """Register ids whose names match, as case-sensitive regex searches.

    Without a first name only the last name is tested; a NULL name never
    matches; every matching row is returned.
    """
    cond = F.col("name_last").rlike(last_name)
    if first_name is not None:
        cond = cond & F.col("name_first").rlike(first_name)
    return players.filter(cond).select("player_id", "name_first", "name_last")


def spin_join_coverage(pitches: DataFrame, spin: DataFrame) -> DataFrame:
    """How completely pitches match spin readings, as one row of counts.

    Both sides are first reduced to one row per five-column key (pitch count on
    one side; reading, direction and quadrant counts on the other), then full
    outer joined with NULL-safe keys.  The joined row count is the sum of the
    products, so the fan-out of repeated keys is never materialised and the
    shuffle carries one row per key instead of every pitch and reading.
    """
    p = pitches.groupBy(*SPIN_KEY).agg(F.count(F.lit(1)).alias("p_rows"))
    d = E.nan_to_null("release_spin_direction")
    s = spin.groupBy(*SPIN_KEY).agg(
        F.count(F.lit(1)).alias("s_rows"),
        F.count(d).alias("s_dir"),
        F.count(E.spin_quadrant("release_spin_direction")).alias("s_quad"),
    )
    s = s.select(*[F.col(k).alias("_s_" + k) for k in SPIN_KEY], "s_rows", "s_dir", "s_quad")
    j = p.join(s, [p[k].eqNullSafe(s["_s_" + k]) for k in SPIN_KEY], "full")
    any_null_key = F.lit(False)
    for k in SPIN_KEY:
        any_null_key = any_null_key | F.col(k).isNull()
    pr = F.coalesce(F.col("p_rows"), F.lit(0))
    matched = F.col("p_rows").isNotNull() & F.col("s_rows").isNotNull()
    return j.agg(
        F.sum(pr).alias("pitch_rows"),
        F.sum(F.when(F.col("s_rows").isNull(), pr).otherwise(pr * F.col("s_rows"))).alias("joined_rows"),
        F.sum(F.coalesce(F.col("s_rows"), F.lit(0))).alias("spin_rows"),
        F.sum(F.when(matched, pr * F.col("s_dir")).otherwise(0)).alias("with_direction"),
        F.sum(F.when(matched, pr * F.col("s_quad")).otherwise(0)).alias("with_quadrant"),
        F.sum(F.when(F.col("s_rows").isNull(), pr).otherwise(0)).alias("unmatched"),
        F.sum(F.when(matched & any_null_key, pr * F.col("s_rows")).otherwise(0)).alias("null_key_matches"),
    ).select(*[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in [
        "pitch_rows", "joined_rows", "spin_rows", "with_direction", "with_quadrant",
        "unmatched", "null_key_matches"]])
