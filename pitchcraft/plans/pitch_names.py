"""Names for pitches that came without one, judged by how they were thrown, spun and moved.

A pitch is compared with the named pitches of the season.  For each name the model holds
how often it is thrown and how its measures spread; a pitcher's own pitches move both
towards that pitcher's habits, the more of them there are.  Left-handers are seen in a
mirror, so that both hands share one model.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PITCH_KEY = ("game_pk", "at_bat_number", "pitch_number")

# Measures of a pitch with a usual spread of each over all pitches, the unit they are counted in:
# miles an hour, turns a minute, feet moved, and degrees.
UNITS = {"speed": 5.0, "spin": 300.0, "movement": 0.4, "angle": 60.0, "direction": 60.0}
TURN = {"angle": 360 / UNITS["angle"], "direction": 360 / UNITS["direction"]}
MOST_UNITS = 1000           # a greater value is a broken reading
COMMON = 5.0                # how many of a pitcher's own pitches weigh as much as the season
LEAST_SPREAD = 0.1          # variance that a name with few pitches is taken to have


def is_named() -> Column:
    return F.col("pitch_name").isNotNull() & (F.col("pitch_name") != "null")


def _measured(season: DataFrame) -> DataFrame:
    """Key, pitcher and name of every row with its measures; unusable ones are NULL.

    Measured spin direction only stands in where the movement is unknown, as it tells the same.
    """
    side = F.when(F.col("p_throws") == "L", -1.0).otherwise(1.0)
    length = F.sqrt(F.col("pfx_x") * F.col("pfx_x") + F.col("pfx_z") * F.col("pfx_z"))
    values = {"speed": F.col("release_speed"), "spin": F.col("release_spin_rate"), "movement": length,
              "angle": F.when(length > 0, F.degrees(F.atan2(side * F.col("pfx_x"), F.col("pfx_z")))),
              "direction": F.pmod(side * F.col("release_spin_direction"), F.lit(360.0))}
    rows = season.select(*PITCH_KEY, "pitcher", "pitch_name", *[(v / UNITS[m]).alias(m) for m, v in values.items()])
    return rows.withColumns({m: F.when(F.abs(m) < MOST_UNITS, F.col(m)) for m in UNITS})


def name_pitches(season: DataFrame, unnamed: DataFrame) -> DataFrame:
    """The likeliest name for each row of ``unnamed``, learnt from the named rows of ``season``.

    Both have the columns of the season table.  Returns the pitch key and ``pitch_name``, which is
    NULL only if the season has no named pitch.  Missing measures are left out of account.
    """
    named = _measured(season.filter(is_named()))
    of_measure = [F.struct(F.count(m).alias("n"), F.coalesce(F.sum(m), F.lit(0.0)).alias("sum"), F.var_pop(m).alias("var")).alias(m)
                  for m in UNITS]
    own = named.groupBy("pitcher", "pitch_name").agg(F.count(F.lit(1)).alias("thrown"), *of_measure)
    habits = own.groupBy("pitcher").agg(F.map_from_entries(F.collect_list(F.struct(
        "pitch_name", F.struct("thrown", *UNITS)))).alias("own"))
    kinds = named.groupBy("pitch_name").agg(F.count(F.lit(1)).alias("thrown"), *of_measure)
    # One row: as many entries as there are pitch names.
    model = kinds.agg(F.struct(F.sum("thrown").alias("pitches"), F.collect_list(F.struct("pitch_name", "thrown", *UNITS)).alias("kinds")))

    def likelihood(kind: Column) -> Column:
        mine = F.try_element_at("own", kind["pitch_name"])
        total = F.log(F.coalesce(mine["thrown"], F.lit(0)) + COMMON * kind["thrown"] / F.col("model.pitches"))
        for m in UNITS:
            n = kind[m]["n"]
            mean = ((F.coalesce(mine[m]["sum"], F.lit(0.0)) + COMMON * kind[m]["sum"] / F.nullif(n, F.lit(0)))
                    / (F.coalesce(mine[m]["n"], F.lit(0)) + COMMON))
            var = (n * kind[m]["var"] + COMMON * LEAST_SPREAD) / (n + COMMON)
            off = F.col(m) - mean
            if m in TURN:           # the short way round
                off = F.pmod(off + TURN[m] / 2, F.lit(TURN[m])) - TURN[m] / 2
            term = F.coalesce(-off * off / (2 * var) - F.log(var) / 2, F.lit(0.0))
            total = total + (F.when(F.col("angle").isNull(), term).otherwise(0.0) if m == "direction" else term)
        return total

    scored = F.transform("model.kinds", lambda kind: F.struct(likelihood(kind).alias("score"), kind["pitch_name"].alias("name")))
    return (_measured(unnamed).drop("pitch_name").join(habits, "pitcher", "left").withColumn("model", model.scalar())
            .select(*PITCH_KEY, F.array_max(scored)["name"].alias("pitch_name")))


def fill_names(season: DataFrame, given: DataFrame) -> DataFrame:
    """The season table with the given names in place of missing ones.

    Only pitches without a name are joined to the given ones; all others stay where they are.
    """
    filled = season.filter(~is_named()).drop("pitch_name").join(given, list(PITCH_KEY), "left")
    return season.filter(is_named()).unionByName(filled.select(season.columns))


def names_recovered(season: DataFrame, one_in: int = 10) -> DataFrame:
    """One row: how many of the season's names were hidden, and the share that came back right.

    One named pitch in ``one_in`` is hidden, chosen by a hash of its key, and named from the others.
    """
    hidden = is_named() & (F.pmod(F.xxhash64(*PITCH_KEY), F.lit(one_in)) == 0)
    asked = season.filter(hidden)
    found = name_pitches(season.filter(~hidden), asked).withColumnRenamed("pitch_name", "given_name")
    right = F.col("pitch_name").eqNullSafe(F.col("given_name"))
    return asked.select(*PITCH_KEY, "pitch_name").join(found, list(PITCH_KEY)).agg(
        F.count(F.lit(1)).alias("hidden"), F.avg(right.cast("double")).alias("recovered"))
