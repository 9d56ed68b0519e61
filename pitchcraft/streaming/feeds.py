"""Streaming sources and running a query to the end of its input.

Feeds are folders that receive Parquet files over time (a landing zone).  The
file source remembers which files it has read in the query's checkpoint, so
after a stop the query resumes with the files it has not yet consumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pitchcraft.sources.tables import BALLOT_PAGE_SCHEMA, PITCH_SCHEMA, SPIN_SCHEMA

STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def parquet_feed(spark: SparkSession, folder: str, schema: T.StructType,
                 files_per_batch: int | None = None) -> DataFrame:
    """A stream of the rows of the Parquet files arriving in ``folder``."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(folder)


def pitch_feed(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    return parquet_feed(spark, folder, PITCH_SCHEMA, files_per_batch)


def spin_feed(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    return parquet_feed(spark, folder, SPIN_SCHEMA, files_per_batch)


def page_feed(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    return parquet_feed(spark, folder, BALLOT_PAGE_SCHEMA, files_per_batch)


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keeps large operator state in RocksDB on executor disks instead of the JVM heap.

    Takes effect for queries started afterwards; a restarted query keeps the
    provider recorded in its checkpoint.
    """
    spark.conf.set(STATE_STORE_CONF, ROCKSDB_PROVIDER)


def run_to_end(query: StreamingQuery) -> None:
    """Waits for an ``availableNow`` query to finish, raising its error if it failed."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
