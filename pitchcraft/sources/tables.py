"""Schemas of the input tables and typed loaders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pitchcraft.storage import read_table

# Columns of one pitch as the tracking feed delivers it, in table order.
PITCH_FIELDS = [
    ("game_pk", T.LongType()),
    ("game_date", T.DateType()),
    ("at_bat_number", T.IntegerType()),
    ("pitch_number", T.IntegerType()),
    ("inning", T.IntegerType()),
    ("inning_topbot", T.StringType()),
    ("batter", T.LongType()),
    ("pitcher", T.LongType()),
    ("pitcher_name", T.StringType()),
    ("stand", T.StringType()),
    ("p_throws", T.StringType()),
    ("home_team", T.StringType()),
    ("away_team", T.StringType()),
    ("pitch_type", T.StringType()),
    ("pitch_name", T.StringType()),
    ("description", T.StringType()),
    ("events", T.StringType()),
    ("des", T.StringType()),
    ("balls", T.IntegerType()),
    ("strikes", T.IntegerType()),
    ("release_speed", T.DoubleType()),
    ("release_spin_rate", T.DoubleType()),
    ("release_extension", T.DoubleType()),
    ("release_pos_x", T.DoubleType()),
    ("release_pos_z", T.DoubleType()),
    ("pfx_x", T.DoubleType()),
    ("pfx_z", T.DoubleType()),
    ("plate_x", T.DoubleType()),
    ("plate_z", T.DoubleType()),
    ("zone", T.IntegerType()),
    ("launch_speed", T.DoubleType()),
    ("launch_angle", T.DoubleType()),
    ("estimated_woba_using_speedangle", T.StringType()),
    ("loaded_at", T.TimestampType()),
]
PITCH_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in PITCH_FIELDS])
PITCH_COLUMNS = [n for n, _ in PITCH_FIELDS]

# A pitch is identified by these columns.
PITCH_KEY = ["game_pk", "at_bat_number", "pitch_number"]

# Spin readings join to pitches on these five columns; the at-bat is not part of
# the key, so a key can repeat within a game.
SPIN_KEY = ["game_pk", "batter", "pitcher", "pitch_number", "inning"]

SPIN_SCHEMA = T.StructType([
    T.StructField("game_pk", T.LongType()),
    T.StructField("batter", T.LongType()),
    T.StructField("pitcher", T.LongType()),
    T.StructField("pitch_number", T.IntegerType()),
    T.StructField("inning", T.IntegerType()),
    T.StructField("release_spin_direction", T.DoubleType()),
    T.StructField("sensor", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

BALLOT_PAGE_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("html", T.StringType()),
])


def pitches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "pitches")


def spin_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "spin_readings")


def players(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "players")


def games(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "games")


def teams(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "teams")


def ballot_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ballot_pages")


def pitch_csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "pitch_csv_lines")
