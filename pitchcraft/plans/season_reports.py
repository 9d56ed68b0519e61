"""Reports on a whole season: what is missing from it, and how release and spin shape its pitches.

The reports on spin and release read the season table
(:func:`pitchcraft.plans.season.season_table`), which has every valid pitch once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchcraft.functions import expressions as E
from pitchcraft.operators.grouped_logistic import with_group_chances
from pitchcraft.operators.joins import null_safe_left_join
from pitchcraft.plans.quality import pitch_upsert
from pitchcraft.sources.tables import SPIN_KEY

HEIGHT_MEASURES = ("release_spin_direction", "pfx_x", "pfx_z", "xwoba", "whiff")
FLIGHT_MEASURES = ("release_speed", "release_spin_rate", "release_extension", "release_pos_x", "release_pos_z", "pfx_x", "pfx_z")


def _missing(number: str) -> Column:
    """Aggregate: how many of 1, 2, ... up to the greatest number do not occur; numbers are distinct."""
    return F.greatest(F.max(number), F.lit(0)).cast("long") - F.count(F.when(F.col(number) >= 1, 1))


def season_completeness(games: DataFrame, pitches: DataFrame, spin: DataFrame) -> DataFrame:
    """Every scheduled or delivered game with what it lacks, and whether to fetch it again.

    A game lacks at-bats and pitches where their numbers have gaps, and the end of an
    at-bat whose last pitch has no result.  ``without_reading`` counts its pitches without
    any spin direction, ``stray_readings`` its readings that belong to no pitch.  It should
    be fetched again if anything is missing or unfinished, if it has no pitches though it
    was finished or measured, or if none of its pitches has a reading.
    """
    current = pitch_upsert(pitches)
    at_bats = current.groupBy("game_pk", "at_bat_number").agg(
        F.count(F.lit(1)).alias("own"), _missing("pitch_number").alias("gaps"),
        F.max_by("events", "pitch_number").isNull().cast("long").alias("unfinished"))
    thrown = at_bats.groupBy("game_pk").agg(
        F.sum("own").alias("pitches"), _missing("at_bat_number").alias("missing_at_bats"),
        F.sum("gaps").alias("missing_pitches"), F.sum("unfinished").alias("unfinished_at_bats"))

    readings = spin.groupBy(*SPIN_KEY).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(E.nan_to_null("release_spin_direction")).alias("directions"))
    keys = current.groupBy(*SPIN_KEY).agg(F.count(F.lit(1)).alias("thrown"))
    unread = null_safe_left_join(keys, readings, SPIN_KEY, ["directions"]).groupBy("game_pk").agg(
        F.sum(F.when(F.coalesce("directions", F.lit(0)) == 0, F.col("thrown"))).alias("without_reading"))
    stray = null_safe_left_join(readings, keys, SPIN_KEY, ["thrown"]).groupBy("game_pk").agg(
        F.sum("readings").alias("readings"), F.sum(F.when(F.col("thrown").isNull(), F.col("readings"))).alias("stray_readings"))

    # One row per game in each part; together they name every game that any table has.
    parts = [games.select("game_pk", "game_date", "status"), thrown, unread, stray]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    counts = ["pitches", "missing_at_bats", "missing_pitches", "unfinished_at_bats", "without_reading", "stray_readings"]
    found = rows.groupBy("game_pk").agg(
        F.max("game_date").alias("game_date"), F.max("status").alias("status"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in [*counts, "readings"]])
    lacking = F.col("missing_at_bats") + F.col("missing_pitches") + F.col("unfinished_at_bats") > 0
    absent = (F.col("pitches") == 0) & (F.col("status").eqNullSafe("Final") | (F.col("readings") > 0))
    unmeasured = (F.col("pitches") > 0) & (F.col("without_reading") == F.col("pitches"))
    return found.select("game_pk", "game_date", "status", *counts, (lacking | absent | unmeasured).alias("fetch_again"))


def _finite(column: str) -> Column:
    return F.abs(F.col(column)) < float("inf")          # NaN is greater than every number


def release_height_effect(season: DataFrame) -> DataFrame:
    """How direction, movement, contact and whiffs change with each foot of release height.

    For every hand, pitch type and measure, one slope is fitted within pitchers: each has
    an intercept of their own, so only how the same pitcher's pitches differ counts.
    ``whiff`` is measured over swings.  Each pitcher is first reduced to a few moments.
    """
    values = F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), (F.when(F.col("swing") == 1, F.col(m)) if m == "whiff" else F.col(m)).cast("double").alias("y"))
        for m in HEIGHT_MEASURES]))
    rows = (season.select("p_throws", "pitch_name", "pitcher", F.col("release_pos_z").alias("z"), values.alias("v"))
            .select("p_throws", "pitch_name", "pitcher", "z", "v.*").filter(_finite("z") & _finite("y")))
    n, varies = F.count(F.lit(1)), F.max("z") > F.min("z")
    own = rows.groupBy("p_throws", "pitch_name", "measure", "pitcher").agg(
        n.alias("n"), F.when(varies, F.var_pop("z") * n).otherwise(0.0).alias("zz"),
        F.when(varies, F.covar_pop("z", "y") * n).otherwise(0.0).alias("zy"), (F.var_pop("y") * n).alias("yy"))
    found = own.groupBy("p_throws", "pitch_name", "measure").agg(
        F.sum("n").alias("pitches"), F.count(F.lit(1)).alias("pitchers"),
        *[F.sum(c).alias(c) for c in ("zz", "zy", "yy")])
    slope = F.when(F.col("zz") > 0, F.col("zy") / F.col("zz"))
    df = F.col("pitches") - F.col("pitchers") - 1
    left = F.greatest(F.col("yy") - slope * F.col("zy"), F.lit(0.0))
    return found.select("p_throws", "pitch_name", "measure", "pitches", "pitchers", slope.alias("slope"),
                        F.when((F.col("zz") > 0) & (df > 0), F.sqrt(left / df / F.col("zz"))).alias("std_error"))


def spin_axis_gap(season: DataFrame) -> DataFrame:
    """Per pitcher and pitch type, how far measured spin directions lie from those that movement implies.

    A ball moves where its spin turns it, so its movement implies a direction.  The gap to
    the measured one is taken the short way round.  ``mean_abs_gap_mirrored`` is the gap
    if directions were read from the batter's side; where it is the smaller one, they were.
    """
    rows = season.filter(F.col("quadrant").isNotNull() & _finite("pfx_x") & _finite("pfx_z")
                         & ((F.col("pfx_x") != 0) | (F.col("pfx_z") != 0)))
    implied = F.degrees(F.atan2(F.col("pfx_x"), -F.col("pfx_z")))

    def gap(direction: Column) -> Column:
        return 180 - F.pmod(180 - (direction - implied), F.lit(360.0))

    measured = F.col("release_spin_direction")
    return rows.select("pitcher", "pitch_name", gap(measured).alias("gap"), gap(360 - measured).alias("mirrored")).groupBy(
        "pitcher", "pitch_name").agg(F.count(F.lit(1)).alias("pitches"), F.avg("gap").alias("mean_gap"),
                                     F.avg(F.abs("gap")).alias("mean_abs_gap"), F.avg(F.abs("mirrored")).alias("mean_abs_gap_mirrored"))


def whiffs_above_expected(season: DataFrame) -> DataFrame:
    """Per pitcher, hand and pitch type, the whiffs beside those that speed, spin, release and movement explain.

    Each hand and pitch type has a regression of its own over all its swings whose measures are
    known.  ``expected_whiffs`` adds up the fitted chances of a pitcher's swings, so over all
    pitchers expected and real whiffs are equally many.
    """
    keys = ["p_throws", "pitch_name"]
    swings = season.filter(F.col("swing") == 1)
    for measure in FLIGHT_MEASURES:
        swings = swings.filter(_finite(measure))
    chances = with_group_chances(swings.select("pitcher", *keys, "whiff", *FLIGHT_MEASURES), keys, "whiff", list(FLIGHT_MEASURES))
    return chances.groupBy("pitcher", *keys).agg(
        F.count(F.lit(1)).alias("swings"), F.sum("whiff").alias("whiffs"), F.sum("chance").alias("expected_whiffs"))
