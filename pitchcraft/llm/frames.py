"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchcraft.storage import new_run_dir, read_table, remove_own_folder


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def body(column: str = "text") -> Column:
    """A text column with NULL read as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def unused_name(df: DataFrame, name: str) -> str:
    """The name, with as many underscores after it as it takes to be none of the frame's columns."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Writes a frame to the cluster's shared folder and reads it back.

    This cuts the lineage: later passes read the files, whichever executors are
    lost meanwhile, and joins see a plain scan that adaptive execution can split.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    stored = spark.read.schema(df.schema).parquet(path)
    stored.scratch_folder = path
    return stored


def discard(*stored: DataFrame) -> None:
    """Deletes the files behind frames that :func:`materialise` returned, once nothing will read them again."""
    for frame in stored:
        remove_own_folder(frame.sparkSession, frame.scratch_folder)


def broadcast_if_small(stored: DataFrame, most_rows: int = 250_000) -> DataFrame:
    """Marks a stored frame of a few numbers a row for broadcast if it has at most ``most_rows``.

    What it is joined to then needs no shuffle.  With more rows Spark joins as it sees fit.
    """
    return F.broadcast(stored) if stored.count() <= most_rows else stored


def slices(batches: Iterator[pa.RecordBatch], column: str,
           max_bytes: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """Cuts Arrow batches into runs of rows whose text has about ``max_bytes``.

    A row is never cut: a text longer than that is a run of its own.
    """
    for batch in batches:
        sizes = pa.compute.binary_length(batch.column(column)).to_pylist()
        start = held = 0
        for i, size in enumerate(sizes):
            if held and held + (size or 0) > max_bytes:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size or 0
        if start < len(sizes):
            yield batch.slice(start)


def offsets_before(totals: DataFrame, order: str, size: str, group: int = 4096) -> DataFrame:
    """Adds ``before``: the sum of ``size`` over all rows of a smaller ``order``.

    ``order`` is a non-negative whole number without repeats.  The sums are taken
    in runs of ``group`` values, so that no task sorts more than one run or the
    list of runs.
    """
    runs = totals.withColumn("run", F.floor(F.col(order) / group))
    ahead = Window.orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    bases = (runs.groupBy("run").agg(F.sum(size).alias("total"))
             .select("run", F.coalesce(F.sum("total").over(ahead), F.lit(0)).alias("base")))
    within = Window.partitionBy("run").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (runs.join(bases, "run")
            .withColumn("before", F.col("base") + F.coalesce(F.sum(size).over(within), F.lit(0)))
            .drop("run", "base"))
