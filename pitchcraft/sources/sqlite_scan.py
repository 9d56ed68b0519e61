"""Parallel scan of a table in a single-file SQLite database.

A Python data source splits the table into ``rowid`` ranges; each range is one
Spark partition, read by its own task through a read-only connection and
handed to Spark as Arrow record batches.  The ranges are contiguous and
disjoint, so every stored row is read exactly once (gaps in ``rowid`` are
harmless).  Planning reads only ``min(rowid)`` and ``max(rowid)``, which SQLite
answers from the table's B-tree without a scan.

The database file must sit on a path that the driver and every executor can
open, such as a shared file system mount.  The connection is opened with
``mode=ro``, so the scan never writes to it.

Column types map from the declared Spark schema: integers, doubles, strings and
booleans are read as stored.  Dates and timestamps are stored as ISO text or
integer microseconds and converted afterwards with Spark expressions
(:func:`read_sqlite_pitches`).
"""

from __future__ import annotations

import math
import sqlite3
import urllib.parse
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from pitchcraft.sources.tables import PITCH_FIELDS
from pitchcraft.workers import ship_package

SOURCE_NAME = "sqlite_ranges"
# Rows per range when the caller does not fix the number of ranges.
DEFAULT_ROWS_PER_RANGE = 250_000
FETCH_ROWS = 10_000

_ARROW_TYPES = {
    T.LongType: pa.int64(),
    T.IntegerType: pa.int32(),
    T.ShortType: pa.int16(),
    T.DoubleType: pa.float64(),
    T.FloatType: pa.float32(),
    T.StringType: pa.string(),
    T.BooleanType: pa.bool_(),
}


def connect_read_only(path: str) -> sqlite3.Connection:
    """A connection that cannot modify the database file."""
    uri = "file:" + urllib.parse.quote(path) + "?mode=ro"
    return sqlite3.connect(uri, uri=True, check_same_thread=False)


def quote_name(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


class RowidRange(InputPartition):
    """Rows with ``first <= rowid < stop``."""

    def __init__(self, first: int, stop: int) -> None:
        super().__init__((first, stop))
        self.first = first
        self.stop = stop


class SqliteRangeReader(DataSourceReader):
    def __init__(self, options: dict, schema: T.StructType) -> None:
        self.path = options["path"]
        self.table = options["table"]
        self.ranges = int(options.get("numPartitions", "0"))
        self.min_ranges = int(options.get("minPartitions", "1"))
        self.rows_per_range = int(options.get("rowsPerPartition", DEFAULT_ROWS_PER_RANGE))
        self.schema = schema

    def partitions(self) -> list[RowidRange]:
        with connect_read_only(self.path) as con:
            lo, hi = con.execute(
                f"SELECT min(rowid), max(rowid) FROM {quote_name(self.table)}").fetchone()
        if lo is None:
            return [RowidRange(0, 0)]
        span = hi - lo + 1
        n = self.ranges or max(self.min_ranges, math.ceil(span / self.rows_per_range))
        n = min(n, span)
        bounds = [lo + span * i // n for i in range(n + 1)]
        return [RowidRange(a, b) for a, b in zip(bounds, bounds[1:])]

    def read(self, partition: RowidRange) -> Iterator[pa.RecordBatch]:
        names = [f.name for f in self.schema.fields]
        types = [_ARROW_TYPES[type(f.dataType)] for f in self.schema.fields]
        arrow_schema = pa.schema([pa.field(n, t) for n, t in zip(names, types)])
        cols = ", ".join(quote_name(n) for n in names)
        sql = (f"SELECT {cols} FROM {quote_name(self.table)} "
               "WHERE rowid >= ? AND rowid < ? ORDER BY rowid")
        con = connect_read_only(self.path)
        try:
            cur = con.execute(sql, (partition.first, partition.stop))
            while True:
                rows = cur.fetchmany(FETCH_ROWS)
                if not rows:
                    break
                columns = list(zip(*rows))
                arrays = [pa.array(list(c), type=t) for c, t in zip(columns, types)]
                yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
        finally:
            con.close()


class SqliteRangeSource(DataSource):
    """``spark.read.format("sqlite_ranges")`` with options ``path`` and ``table``.

    Optional ``numPartitions`` fixes the number of ranges; otherwise there is
    one range per ``rowsPerPartition`` rowids, and at least ``minPartitions``.
    The schema is given with ``.schema(...)`` and names the columns to read.
    """

    @classmethod
    def name(cls) -> str:
        return SOURCE_NAME

    def schema(self):
        raise ValueError("give the columns to read with .schema(...)")

    def reader(self, schema: T.StructType) -> SqliteRangeReader:
        return SqliteRangeReader(self.options, schema)


def register(spark: SparkSession) -> None:
    ship_package(spark)
    spark.dataSource.register(SqliteRangeSource)


def read_sqlite_table(spark: SparkSession, path: str, table: str, schema: T.StructType,
                      partitions: int | None = None) -> DataFrame:
    """The whole table, read in parallel ``rowid`` ranges, with the given columns.

    Without ``partitions`` there are at least as many ranges as the cluster's
    default parallelism, and more for a large table.
    """
    register(spark)
    reader = spark.read.format(SOURCE_NAME).schema(schema).option("path", path)
    reader = reader.option("table", table).option(
        "minPartitions", str(spark.sparkContext.defaultParallelism))
    if partitions:
        reader = reader.option("numPartitions", str(partitions))
    return reader.load()


def stored_pitch_schema() -> T.StructType:
    """How pitch columns are stored: dates as ISO text, timestamps as microseconds."""
    fields = []
    for name, dtype in PITCH_FIELDS:
        if isinstance(dtype, T.DateType):
            dtype = T.StringType()
        elif isinstance(dtype, T.TimestampType):
            dtype = T.LongType()
        fields.append(T.StructField(name, dtype))
    return T.StructType(fields)


def read_sqlite_pitches(spark: SparkSession, path: str, table: str = "pitches",
                        partitions: int | None = None) -> DataFrame:
    """A pitch table stored in SQLite, typed as the pitch feed delivers it."""
    raw = read_sqlite_table(spark, path, table, stored_pitch_schema(), partitions)
    cols = []
    for name, dtype in PITCH_FIELDS:
        if isinstance(dtype, T.DateType):
            cols.append(F.to_date(F.col(name), "yyyy-MM-dd").alias(name))
        elif isinstance(dtype, T.TimestampType):
            cols.append(F.timestamp_micros(F.col(name)).alias(name))
        else:
            cols.append(F.col(name))
    return raw.select(*cols)
