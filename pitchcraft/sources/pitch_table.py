"""A stored pitch table with one row per pitch, kept current load by load.

The table is a folder.  Each load writes only the pitches that it delivers, merged with the
versions that the table held, in a folder of its own below ``rows``; a folder below
``replaced`` lists the held versions that these take the place of.  So all loads together
write no more rows than were delivered.  Games are dealt into blocks by their number, and
records below ``loads`` then name the load, its blocks and what happened in each.  Readers
take the rows of all recorded loads but those replaced, so a load takes effect as a whole
when its records are there; what a broken job leaves is never read.  A load that is in the
records is not applied again.

One writer at a time may load into a table.  Replaced rows stay in their files.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchcraft.sources.tables import PITCH_COLUMNS, PITCH_KEY, PITCH_SCHEMA
from pitchcraft.storage import exists

GAMES_IN_BLOCK = 128
RECORD_SCHEMA = T.StructType([
    T.StructField("number", T.LongType()),
    T.StructField("load", T.StringType()),
    T.StructField("folder", T.StringType()),
    T.StructField("block", T.LongType()),
    T.StructField("delivered", T.LongType()),
    T.StructField("new_pitches", T.LongType()),
    T.StructField("corrected_pitches", T.LongType()),
    T.StructField("repeated_pitches", T.LongType()),
])
STORED_SCHEMA = T.StructType([*PITCH_SCHEMA, T.StructField("versions", T.LongType())])
# A stored version of a pitch: its key and the number of the load that wrote it.
VERSION_SCHEMA = T.StructType([*[PITCH_SCHEMA[k] for k in PITCH_KEY], T.StructField("number", T.LongType())])


class PitchTable:
    """The pitch table stored in ``folder``, which need not exist yet."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        stored = f"{self.folder}/loads"
        self.records = ([tuple(r) for r in spark.read.schema(RECORD_SCHEMA).parquet(stored).collect()]
                        if exists(spark, stored) else [])

    def current(self) -> DataFrame:
        """One row per pitch, with ``versions``, the number of its deliveries in all loads."""
        return self._versions().select(*STORED_SCHEMA.names)

    def _versions(self) -> DataFrame:
        """The rows of :meth:`current` with the ``number`` of the load that wrote each."""
        folders = sorted({r[2] for r in self.records})
        schema = T.StructType([*STORED_SCHEMA, VERSION_SCHEMA["number"]])
        if not folders:
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(schema).parquet(*[f"{self.folder}/rows/{f}" for f in folders])
        if len(folders) == 1:
            return rows
        return _matching(rows, self.spark.read.schema(VERSION_SCHEMA).parquet(*[f"{self.folder}/replaced/{f}" for f in folders]),
                         VERSION_SCHEMA.names, "left_anti")

    def report(self) -> DataFrame:
        """What each load did, in order.

        ``delivered`` counts its rows.  Its pitches are new to the table, corrected (the
        kept row now differs in more than its time of arrival) or repeated.
        ``table_pitches`` is the size of the table after the load.
        """
        loads: dict[int, list] = {}
        for number, load, _, _, *counts in self.records:
            own = loads.setdefault(number, [number, load, 0, 0, 0, 0])
            own[2:] = [a + b for a, b in zip(own[2:], counts)]
        size, rows = 0, []
        for number in sorted(loads):
            size += loads[number][3]
            rows.append((*loads[number], size))
        return self.spark.createDataFrame(rows, "number long, load string, delivered long, new_pitches long, "
                                                "corrected_pitches long, repeated_pitches long, table_pitches long")

    def load(self, pitches: DataFrame, name: str) -> bool:
        """Merges deliveries into the table; False if a load of this name was merged before.

        Of all deliveries of a pitch, in this load and earlier ones, the latest is kept; of
        several that arrived together, the greatest by the other columns in table order
        (the rule of :func:`pitchcraft.plans.quality.pitch_upsert`).  Loads of the same rows
        give the same table in any order and division.
        """
        if any(r[1] == name for r in self.records):
            return False
        block = f"floor(game_pk / {GAMES_IN_BLOCK})"
        touched = {r[0] for r in pitches.selectExpr(block).distinct().collect()}
        others = [c for c in PITCH_COLUMNS if c not in (*PITCH_KEY, "loaded_at")]
        if not touched:
            return True
        folder, number = uuid.uuid4().hex, max((r[0] for r in self.records), default=0) + 1
        rows, replaced = f"{self.folder}/rows/{folder}", f"{self.folder}/replaced/{folder}"
        # Which pitches are held is found by their keys, so that only their own rows travel.
        held = self._versions()
        _matching(held.filter(F.expr(block).isin(touched)).select(*VERSION_SCHEMA.names), pitches, PITCH_KEY, "left_semi").write.parquet(replaced)
        held = _matching(held, self.spark.read.schema(VERSION_SCHEMA).parquet(replaced), VERSION_SCHEMA.names, "left_semi")
        sides = (pitches.selectExpr(*PITCH_COLUMNS, "1L AS versions", "true AS arrived")
                 .union(held.selectExpr(*STORED_SCHEMA.names, "false AS arrived")))
        merged = (sides.selectExpr(*PITCH_KEY, f"struct(loaded_at, {', '.join(others)}) AS row", "versions", "arrived")
                  .groupBy(*PITCH_KEY).agg(*map(F.expr, (
                      "max(row) AS kept", "max(row) FILTER (WHERE NOT arrived) AS held", "sum(versions) AS versions",
                      "sum(versions) FILTER (WHERE arrived) AS delivered"))))
        change = f"""CASE WHEN held IS NULL THEN 'new'
                     WHEN {' AND '.join(f'kept.{c} <=> held.{c}' for c in others)} THEN 'repeated' ELSE 'corrected' END"""
        (merged.selectExpr(*PITCH_KEY, "kept.*", "versions", "delivered", f"{change} AS change", f"{block} AS block", f"{number}L AS number")
         .write.parquet(rows))
        counts = self.spark.read.parquet(rows).groupBy("block").agg(
            F.sum("delivered"), *[F.count(F.when(F.col("change") == kind, 1)) for kind in ("new", "corrected", "repeated")]).collect()
        records = [(number, name, folder, *r) for r in counts]
        (self.spark.createDataFrame(records, RECORD_SCHEMA).coalesce(1)
         .write.mode("append").parquet(f"{self.folder}/loads"))
        self.records += records
        return True


def _matching(rows: DataFrame, others: DataFrame, keys: list[str], how: str) -> DataFrame:
    """The rows with (``left_semi``) or without (``left_anti``) a match in ``others``; NULL matches NULL."""
    others = others.select(*[F.col(k).alias(f"_{k}") for k in keys])
    return rows.join(others, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys], how)


def weekly_loads(table: PitchTable, deliveries: DataFrame) -> DataFrame:
    """Merges deliveries into the table, one load for each week of arrival, and reports on all its weeks.

    Weeks begin on Monday in UTC and are merged in order; each reads its own rows only.
    """
    # Day 0 of the epoch was a Thursday.
    week = F.floor((F.unix_micros("loaded_at") / 86_400_000_000 + 3) / 7)
    for own in sorted(r[0] for r in deliveries.select(week).distinct().collect()):
        start, end = (dt.datetime(1969, 12, 29, tzinfo=dt.timezone.utc) + dt.timedelta(weeks=own + n) for n in (0, 1))
        table.load(deliveries.filter((F.col("loaded_at") >= F.lit(start)) & (F.col("loaded_at") < F.lit(end))), f"{start:%Y-%m-%d}")
    return table.report().select(F.to_date("load").alias("week_start"), "delivered", "new_pitches", "corrected_pitches",
                                 "repeated_pitches", "table_pitches")
