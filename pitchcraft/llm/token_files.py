"""Token files: one long id array with Elias-Fano coded document boundaries.

A file set is a Parquet folder of blocks in ascending ``doc_id`` order.  A block
holds the ids of many documents back to back and, instead of a 64-bit offset for
every document, the document ends in Elias-Fano form: the low bits of every end
packed side by side, the high bits as a row of ones and zeros, and the place of
every 256th one, from which :meth:`EliasFano.select` finds any end by reading a
few bytes.  That is about ``2 + log2(mean length)`` bits a document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchcraft.llm.frames import body, documents, offsets_before, slices
from pitchcraft.llm.tokens import PieceEncoder, id_type, read_tokenizer
from pitchcraft.storage import new_run_dir

EVERY = 256                 # ones between two sampled places
BLOCK_IDS = 1 << 20         # ids after which a block ends with its document


class EliasFano:
    """Ascending whole numbers in near-minimal space, with access to each of them."""

    def __init__(self, count: int, low_bits: int, low: bytes, high: bytes, samples: bytes):
        self.count, self.low_bits, self.low, self.high, self.samples = count, low_bits, low, high, samples

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        """Encodes non-negative ascending values; equal neighbours are allowed."""
        values = np.asarray(values, np.uint64)
        n = len(values)
        top = int(values[-1]) if n else 0
        bits = max(0, (top // n).bit_length() - 1) if n else 0
        low = (values[:, None] >> np.arange(bits, dtype=np.uint64)) & np.uint64(1)
        ones = (values >> np.uint64(bits)).astype(np.int64) + np.arange(n)
        high = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
        high[ones] = 1
        return cls(n, bits, np.packbits(low.astype(np.uint8).ravel(), bitorder="little").tobytes(),
                   np.packbits(high, bitorder="little").tobytes(), ones[::EVERY].astype("<u4").tobytes())

    def select(self, i: int) -> int:
        """The value at position ``i``, from a sampled place and the few bytes after it."""
        if not 0 <= i < self.count:
            raise IndexError(i)
        start = int.from_bytes(self.samples[4 * (i // EVERY):][:4], "little")
        left, byte = i % EVERY, start // 8
        word = self.high[byte] >> start % 8 << start % 8
        while left >= word.bit_count():
            left -= word.bit_count()
            byte += 1
            word = self.high[byte]
        for _ in range(left):
            word &= word - 1
        place = 8 * byte + (word & -word).bit_length() - 1
        first = i * self.low_bits
        span = int.from_bytes(self.low[first // 8:(first + self.low_bits + 7) // 8], "little")
        return (place - i) << self.low_bits | span >> first % 8 & (1 << self.low_bits) - 1


BLOCKS = ("number long, n_tokens long, doc_ids array<long>, id_bytes int, ids binary, "
          "low_bits int, low binary, high binary, samples binary")


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int = 0) -> None:
    """Writes ``doc_id, text`` rows as a token file set at ``path``.

    Every document's ids are followed by ``end_id``; NULL texts count as empty.
    Rows without a ``doc_id`` come first; rows that share one stay next to each
    other.  Other columns are ignored.
    """
    dtype = id_type(tokenizer_json)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = PieceEncoder(tokenizer_json), TaskContext.get().partitionId()
        names, arrays, held, number = [], [], 0, 0

        def block() -> pa.RecordBatch:
            ends = EliasFano.of(np.cumsum([len(x) for x in arrays]))
            row = {"number": (part << 20) + number, "n_tokens": held, "doc_ids": names,
                   "id_bytes": int(dtype[-1]), "ids": np.concatenate(arrays).tobytes(),
                   "low_bits": ends.low_bits, "low": ends.low, "high": ends.high, "samples": ends.samples}
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in slices(batches, "text"):
            for name, ids in zip(batch.column("doc_id").to_pylist(),
                                 encoder.encode(batch.column("text").to_pylist()), strict=True):
                names.append(name)
                arrays.append(np.append(ids, np.uint32(end_id)).astype(dtype))
                held += len(ids) + 1
                if held >= BLOCK_IDS:
                    yield block()
                    names, arrays, held, number = [], [], 0, number + 1
        if names:
            yield block()

    schema = pa.schema([("number", pa.int64()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                        ("id_bytes", pa.int32()), ("ids", pa.binary()), ("low_bits", pa.int32()),
                        ("low", pa.binary()), ("high", pa.binary()), ("samples", pa.binary())])
    (docs.select(F.col("doc_id").cast("long"), body().alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(blocks, BLOCKS).write.option("compression", "zstd").parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row a document of a file set: block ``number``, ``doc_id``, ``block_start``, ``n_tokens``,
    ``ids`` (little-endian unsigned 32-bit) and their ``ids_crc32``."""

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                names = row["doc_ids"]
                bounds = EliasFano(len(names), row["low_bits"], row["low"], row["high"], row["samples"])
                ends = np.fromiter(map(bounds.select, range(len(names))), np.int64, len(names))
                starts = np.concatenate([[0], ends[:-1]])
                ids = np.frombuffer(row["ids"], f"<u{row['id_bytes']}").astype("<u4")
                parts = [ids[a:b].tobytes() for a, b in zip(starts, ends, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["number"]] * len(names), pa.int64()), pa.array(names, pa.int64()),
                     pa.array(starts, pa.int64()), pa.array(ends - starts, pa.int64()),
                     pa.array(parts, pa.binary()), pa.array([zlib.crc32(x) for x in parts], pa.int64())],
                    names=["number", "doc_id", "block_start", "n_tokens", "ids", "ids_crc32"])

    return spark.read.schema(BLOCKS).parquet(path).mapInArrow(
        spans, "number long, doc_id long, block_start long, n_tokens long, ids binary, ids_crc32 long")


def with_starts(spans: DataFrame, path: str) -> DataFrame:
    """Adds ``start``: how many ids of the whole file set come before a document's first."""
    sizes = spans.sparkSession.read.schema(BLOCKS).parquet(path).select("number", "n_tokens")
    before = offsets_before(sizes, "number", "n_tokens").select("number", "before")
    return spans.join(before, "number").withColumn("start", F.col("before") + F.col("block_start"))


def document_token_offsets(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Writes all documents as token files and returns where each lies, as read back."""
    path = new_run_dir(spark, "token-files")
    write_token_files(documents(spark, tables_dir), path, read_tokenizer(tokenizer))
    spans = read_token_files(spark, path).drop("ids")
    return with_starts(spans, path).select("doc_id", "start", "n_tokens", "ids_crc32")
