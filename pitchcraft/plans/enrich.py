"""The enriched pitch table and the regression's model frame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchcraft.functions import expressions as E
from pitchcraft.operators.joins import null_safe_left_join
from pitchcraft.sources.tables import SPIN_KEY

MODEL_NUMERIC = ["release_speed", "release_pos_x", "release_pos_z", "release_extension",
                 "pfx_x", "pfx_z", "estimated_woba_using_speedangle"]
MODEL_COLUMNS = ["release_spin_direction", "pitch_name", *MODEL_NUMERIC]


def enriched_pitches(joined: DataFrame) -> DataFrame:
    """The joined pitch table with quadrant, teams, outcome flags and xwOBA.

    ``quadrant`` comes from the row's own direction; ``bat_team`` and
    ``pitch_team`` from the half-inning; ``swing`` and ``whiff`` are 0/1 (0 for
    a missing outcome), ``called_strike`` is NULL for a missing outcome; and
    ``xwoba`` is the estimate read as a number.
    """
    return joined.withColumns({
        "quadrant": E.spin_quadrant("release_spin_direction"),
        "bat_team": E.bat_team(),
        "pitch_team": E.pitch_team(),
        "swing": E.swing_flag(),
        "whiff": E.whiff_flag(),
        "called_strike": E.called_strike_flag(),
        "xwoba": E.to_number("estimated_woba_using_speedangle"),
    })


def model_frame(joined: DataFrame) -> DataFrame:
    """Complete rows for the spin-direction regression.

    The estimate is read as a number; rows with a NULL or NaN in any of the nine
    columns are dropped, repeats are kept.
    """
    return _complete(joined, MODEL_COLUMNS).select(*MODEL_COLUMNS)


def _complete(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Rows without a NULL or NaN in the columns, with the estimate as a number."""
    estimate = "estimated_woba_using_speedangle"
    rows = rows.withColumn(estimate, E.to_number(estimate))
    for c in columns:
        rows = rows.filter(F.col(c).isNotNull() if c == "pitch_name" else F.col(c).isNotNull() & ~F.isnan(c))
    return rows


def _with_readings(pitches: DataFrame, readings: DataFrame) -> DataFrame:
    """Complete pitches beside what the readings of their key were reduced to."""
    columns = [c for c in readings.columns if c not in SPIN_KEY]
    rows = _complete(pitches, ["pitch_name", *MODEL_NUMERIC]).select(*SPIN_KEY, "pitch_name", *MODEL_NUMERIC)
    joined = null_safe_left_join(rows, readings, SPIN_KEY, columns)
    return joined.filter("readings IS NOT NULL").select("pitch_name", *MODEL_NUMERIC, *columns)


def _known_directions(spin: DataFrame) -> DataFrame:
    return spin.filter(F.col("release_spin_direction").isNotNull() & ~F.isnan("release_spin_direction"))


def counted_model_frame(pitches: DataFrame, spin: DataFrame) -> DataFrame:
    """The rows of :func:`model_frame` with all readings of a pitch in one.

    ``release_spin_direction`` is the mean of the pitch's ``readings`` and
    ``direction_spread`` the sum of their squared distances from it.  However often a key
    repeats on both sides, a pitch is one row at most.
    """
    direction = F.col("release_spin_direction")
    return _with_readings(pitches, _known_directions(spin).groupBy(*SPIN_KEY).agg(
        F.avg(direction).alias("release_spin_direction"), F.count(F.lit(1)).alias("readings"),
        (F.var_pop(direction) * F.count(F.lit(1))).alias("direction_spread")))


def counted_directions(pitches: DataFrame, spin: DataFrame) -> DataFrame:
    """The rows of :func:`model_frame` with equal directions of a pitch in one, counted as ``readings``."""
    return _with_readings(pitches, _known_directions(spin).groupBy(*SPIN_KEY, "release_spin_direction")
                          .agg(F.count(F.lit(1)).alias("readings")))
