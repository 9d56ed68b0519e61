"""Packing of token sequences with a controlled mixture of sources.

Every source is a queue of documents.  Deficit round-robin gives each queue its
share of a window of tokens a round; a document leaves when the queue's saved
share covers it, and what is left over is carried to the next round.  As a
queue is never empty before its end, the round in which a document leaves is
known without playing the rounds: it is the number of shares that cover the
queue up to the document's end.  So running totals over all partitions replace
the round-robin loop, and shares carry over windows and partitions exactly.

The windows in turn form one stream of ids that is cut every ``length`` ids:
every sequence but the last is full.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchcraft.llm.frames import documents, materialise, offsets_before
from pitchcraft.llm.tokens import id_type, read_tokenizer, tokenized


def stream_positions(queued: DataFrame, window: int, weights: dict[str, float] | None = None) -> DataFrame:
    """Where each row's tokens start in the mixed stream: ``row, position``.

    ``queued`` has ``row`` (unique), ``source`` and ``n_tokens`` (at least 1).
    A source's share is its part of all tokens, so that all queues end together,
    or its part of ``weights``; a source that is not named there gets the least
    weight of those that are.  Rows without a source share one queue.
    """
    rows = queued.select("row", F.coalesce("source", F.lit("")).alias("queue"), "n_tokens",
                         F.shiftright("row", 33).alias("chunk"))
    queue = Window.partitionBy("queue")
    ahead = queue.orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = (rows.groupBy("queue", "chunk").agg(F.sum("n_tokens").alias("held"))
              .select("queue", "chunk", F.coalesce(F.sum("held").over(ahead), F.lit(0)).alias("base"),
                      F.sum("held").over(queue).alias("queue_total")))
    if weights:
        least, total = min(weights.values()), sum(weights.values())
        named = F.coalesce(*[F.when(F.col("queue") == k, F.lit(float(v))) for k, v in weights.items()],
                           F.lit(float(least)))
        share = window * named / total
    else:
        total = queued.agg(F.sum("n_tokens")).first()[0] or 1
        share = window * F.col("queue_total") / F.lit(float(total))
    so_far = (Window.partitionBy("queue", "chunk").orderBy("row")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rounds = rows.join(chunks, ["queue", "chunk"]).select(
        "row", "queue", "n_tokens",
        F.ceil((F.col("base") + F.sum("n_tokens").over(so_far)) / share).alias("round"))
    starts = offsets_before(rounds.groupBy("round").agg(F.sum("n_tokens").alias("held")), "round", "held")
    earlier = (Window.partitionBy("round").orderBy("queue", "row")
               .rowsBetween(Window.unboundedPreceding, -1))
    return rounds.join(starts.select("round", "before"), "round").select(
        "row", (F.col("before") + F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0))).alias("position"))


PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long, ids binary")


def pack(docs: DataFrame, tokenizer_json: str, length: int = 1024, window: int = 1 << 14,
         weights: dict[str, float] | None = None, end_id: int = 0) -> DataFrame:
    """Packs ``doc_id, text, source`` rows into sequences of ``length`` ids; one row a piece.

    A document is its ids and ``end_id``; an empty or NULL text is ``end_id``
    alone.  ``ids`` are the piece's ids, little-endian unsigned 32-bit.  Rows that
    repeat or lack a ``doc_id`` are packed like any other.  Other columns are
    ignored.
    """
    dtype = id_type(tokenizer_json)
    tokens = materialise(
        tokenized(docs, [F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source")],
                  tokenizer_json, end_id, dtype=dtype).withColumn("row", F.monotonically_increasing_id()),
        "packing-tokens")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[list] = [[] for _ in range(8)]
            for name, position, held in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "position", "ids")),
                                            strict=True):
                ids = np.frombuffer(held, dtype).astype("<u4")
                cuts = [0, *range(length - position % length, len(ids), length), len(ids)]
                for a, b in zip(cuts, cuts[1:]):
                    part = ids[a:b].tobytes()
                    for column, value in zip(found, (name, a, b - a, zlib.crc32(part), len(ids),
                                                     (position + a) // length, (position + a) % length, part)):
                        column.append(value)
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c, pa.int64()) for c in found[:-1]), pa.array(found[-1], pa.binary())],
                names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"])

    placed = tokens.select("row", "doc_id", "ids").join(stream_positions(tokens, window, weights), "row")
    return placed.select("doc_id", "position", "ids").mapInArrow(cut, PIECES)


def packed_pieces(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1024 ids, without the ids themselves."""
    return pack(documents(spark, tables_dir), read_tokenizer(tokenizer)).drop("ids")
