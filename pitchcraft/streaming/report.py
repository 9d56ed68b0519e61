"""The quadrant report grid, maintained while pitches arrive.

Each pitch of the stream is joined to the spin readings table reduced to one
row per key (a stream-static left join, the same counted join as the batch
reports) and fed to the batch grid plan unchanged.  The grid's aggregate is a streaming aggregation whose
state is one row per (hand, pitch type, quadrant), a few hundred at most, so the
query runs in complete mode and every micro-batch writes the whole grid to its
own folder; the newest folder is the report (:func:`current_report_grid`).
The 50-pitch minimum and the rates apply to the running totals, so the report
after the last batch equals the batch report over all pitches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pitchcraft.operators.joins import join_spin_counts
from pitchcraft.plans.reports import quadrant_report_grid
from pitchcraft.streaming.batches import read_newest_batch, write_batch

GRID_SCHEMA = T.StructType([
    T.StructField("p_throws", T.StringType()),
    T.StructField("pitch_name", T.StringType()),
    T.StructField("quadrant", T.IntegerType()),
    T.StructField("pitches", T.LongType()),
    T.StructField("mean_sd", T.DoubleType()),
    T.StructField("mean_x_mov", T.DoubleType()),
    T.StructField("mean_z_mov", T.DoubleType()),
    T.StructField("mean_spin_rate", T.DoubleType()),
    T.StructField("mean_release_point_height", T.DoubleType()),
    T.StructField("mean_release_point_side", T.DoubleType()),
    T.StructField("xwOBAcon", T.DoubleType()),
    T.StructField("swings", T.LongType()),
    T.StructField("whiffs", T.LongType()),
    T.StructField("called_strikes", T.LongType()),
    T.StructField("pct", T.DoubleType()),
    T.StructField("csw", T.DoubleType()),
])


def start_report_grid(pitch_stream: DataFrame, spin: DataFrame, table_dir: str,
                      checkpoint: str, min_pitches: int = 50,
                      available_now: bool = True,
                      processing_time: str | None = None) -> StreamingQuery:
    """Starts maintaining the grid of the pitch stream joined to ``spin``."""
    grid = quadrant_report_grid(join_spin_counts(pitch_stream, spin), min_pitches)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, table_dir, batch_id)

    writer = (grid.writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(write))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def current_report_grid(spark: SparkSession, table_dir: str) -> DataFrame:
    """The grid as of the newest finished micro-batch."""
    return read_newest_batch(spark, table_dir, GRID_SCHEMA)
