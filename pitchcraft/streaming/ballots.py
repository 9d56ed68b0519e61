"""The candidate table kept current as fetched voting pages stream in.

Each micro-batch is a batch of stored fetches; ``foreachBatch`` runs the batch
ballot plan on it (usable pages, latest fetch per url within the batch, first
table, header cleaning) and writes two things to the batch's own folders:

* ``rows``: the candidate rows of the batch's chosen pages;
* ``fetches``: every usable fetch of the batch, ``(url, fetched_at, page_id)``.

The page rule picks, per url, the usable fetch with the greatest
``fetched_at`` and then ``page_id``, which does not depend on arrival order.
So the table (:func:`current_ballot_table`) takes the winning fetch of each url
over all batches and keeps the rows of that page: a re-fetch replaces the
rows of the earlier page, and a later fetch that has no table removes them.
Rows are written before fetches, so a reader never sees a winning fetch whose
rows are missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pitchcraft.plans.ballots import BALLOT_COLUMNS, ballot_table
from pitchcraft.streaming.batches import read_batches, write_batch

FETCH_SCHEMA = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("page_id", T.LongType()),
])


def ballot_row_schema() -> T.StructType:
    text = {"page_id": T.LongType(), "row_idx": T.IntegerType(), "year": T.IntegerType(),
            "percent_vote": T.DoubleType(), "removed_from_ballet": T.IntegerType(),
            "elected_in_future": T.IntegerType()}
    return T.StructType([T.StructField(c, text.get(c, T.StringType())) for c in BALLOT_COLUMNS])


def usable_fetches(pages: DataFrame) -> DataFrame:
    ok = (F.col("http_status") == 200) & F.col("html").isNotNull()
    return pages.filter(ok).select("url", "fetched_at", "page_id")


def start_ballot_table(page_stream: DataFrame, table_dir: str, checkpoint: str,
                       available_now: bool = True,
                       processing_time: str | None = None) -> StreamingQuery:
    """Starts applying streamed fetches to the candidate table below ``table_dir``."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            write_batch(ballot_table(batch), f"{table_dir}/rows", batch_id)
            write_batch(usable_fetches(batch), f"{table_dir}/fetches", batch_id)
        finally:
            batch.unpersist()

    writer = (page_stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(apply))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def current_ballot_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Candidate rows of each url's winning fetch."""
    fetches = read_batches(spark, f"{table_dir}/fetches", FETCH_SCHEMA)
    winners = (fetches.groupBy("url")
               .agg(F.max(F.struct("fetched_at", "page_id")).alias("_best"))
               .select(F.col("_best.page_id").alias("_winner")))
    rows = read_batches(spark, f"{table_dir}/rows", ballot_row_schema())
    kept = rows.join(winners, rows["page_id"] == winners["_winner"], "left_semi")
    return kept.select(*BALLOT_COLUMNS)
