"""A season of pitches: loaded from export folders, and as one clean analysis table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchcraft.operators.joins import join_spin
from pitchcraft.plans.enrich import enriched_pitches
from pitchcraft.plans.quality import pitch_quarantine_reasons, pitch_upsert, spin_latest
from pitchcraft.sources.csv_files import read_csv_folder
from pitchcraft.sources.tables import PITCH_SCHEMA, SPIN_KEY, SPIN_SCHEMA
from pitchcraft.storage import write_table


def load_season(spark: SparkSession, pitch_folder: str, spin_folder: str) -> DataFrame:
    """Pitches and spin readings from two folders of CSV files, joined.

    Every match and every repeated row is kept, and pitches without a reading stay (see
    :func:`pitchcraft.operators.joins.join_spin`).  A file without the columns that the
    join needs is refused.
    """
    return join_spin(read_csv_folder(spark, pitch_folder, PITCH_SCHEMA, required=SPIN_KEY),
                     read_csv_folder(spark, spin_folder, SPIN_SCHEMA, required=SPIN_KEY))


def checked_pitches(pitches: DataFrame, games: DataFrame, players: DataFrame, teams: DataFrame, folder: str) -> DataFrame:
    """Writes every pitch row with the rules that it fails, in one pass, and reads it back.

    The folder is partitioned by ``valid``: ``valid=true`` holds the good rows and
    ``valid=false`` the quarantine.
    """
    checked = pitch_quarantine_reasons(pitches, games, players, teams)
    write_table(checked.withColumn("valid", F.size("reasons") == 0), folder, partition_by=["valid"])
    return pitches.sparkSession.read.parquet(folder).withColumn("valid", F.col("valid").cast("boolean"))


def season_table(good: DataFrame, spin: DataFrame) -> DataFrame:
    """Every pitch once, in its current version, with its latest reading and the derived columns.

    ``good`` holds valid deliveries only, so that a bad one never replaces a good one;
    ``versions`` counts them.  Both sides of the join have one row for each key, so
    a pitch never appears twice, and delivering a row again changes only ``versions``.
    """
    joined = enriched_pitches(join_spin(pitch_upsert(good), spin_latest(spin)))
    return joined.select(*[c for c in joined.columns if c != "versions"], "versions")
