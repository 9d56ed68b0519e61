"""Byte-level BPE by folding ranked merges over distinct words inside Spark.

Texts are split into pieces (a word with the space before it, a run of signs and
so on).  They travel in small blocks, each with the pieces that its task has not met
before.  Spark encodes a piece with higher-order functions: the fold starts with a
part for each of its bytes and merges, step by step, the two neighbours that join to
the token of the lowest rank.  The ranks are one value, an array of small maps found
by a checksum.  Decoding puts the tokens' bytes back together.
"""

from __future__ import annotations

import base64
import hashlib
import json
import os
import zlib
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchcraft.llm.frames import body, documents, slices
from pitchcraft.llm.tokens import PieceSplitter

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SLOTS = 1 << 16
LONGEST = 256               # bytes; the fold's work grows with the square of a piece's length
BLOCK_BYTES = 1_000_000      # text of a block
KNOWN_PIECES = 1 << 19      # distinct pieces that a task remembers before it starts afresh
NO_RANK = 2 ** 31 - 1


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Tokens and their ranks; by default byte_bpe_50k.tiktoken in TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


def rank_table(spark: SparkSession, ranks: dict[bytes, int]) -> Column:
    """The ranks as an array of maps, with one character for each byte of a token.

    It is the value of a subquery: Spark would plan a literal of that size for many seconds.
    """
    slots: list[dict[str, int]] = [{} for _ in range(SLOTS)]
    for token, rank in ranks.items():
        spelt = token.decode("latin-1")
        slots[zlib.crc32(spelt.encode()) % SLOTS][spelt] = rank
    return spark.createDataFrame([(json.dumps(slots),)], "slots string").select(
        F.from_json("slots", "array<map<string,int>>")).scalar()


def encoded(piece: Column, ranks: Column) -> Column:
    """The ids of a piece, given with one character for each byte.

    A piece that is a token needs no merges.  Otherwise every part holds the rank of what it
    makes with the next part, and a merge looks up the two ranks beside it only.
    """

    def rank(start: Column, stop: Column) -> Column:
        token = F.substring(piece, start, stop - start)
        return F.get(ranks, F.crc32(token.cast("binary")) % SLOTS)[token]

    def part(start: Column, stop: Column, after: Column) -> Column:
        """The part from ``start`` to ``stop``, whose next part ends at ``after``."""
        return F.struct(F.coalesce(F.when(after > stop, rank(start, after)), F.lit(NO_RANK)).alias("rank"),
                        start.alias("start"), stop.alias("stop"), after.alias("after"))

    def merged(parts: Column, _: Column) -> Column:
        def step(best: Column) -> Column:
            return F.transform(F.filter(parts, lambda x: x["start"] != best["start"]), lambda x: (
                F.when(x["start"] == best["stop"], part(best["start"], x["stop"], x["after"]))
                .when(x["stop"] == best["start"], part(x["start"], x["stop"], best["after"])).otherwise(x)))

        return F.get(F.transform(F.array(F.array_min(parts)),
                                 lambda best: F.when(best["rank"] < NO_RANK, step(best)).otherwise(parts)), F.lit(0))

    size, whole = F.length(piece), rank(F.lit(1), F.length(piece) + 1)
    single = F.transform(F.sequence(F.lit(1), size), lambda i: part(i, i + 1, F.least(i + 2, size + 1)))
    parts = F.aggregate(F.sequence(F.lit(1), size), single, merged)
    return F.when(whole.isNotNull(), F.array(whole)).otherwise(F.transform(parts, lambda x: rank(x["start"], x["stop"])))


def _blocks(docs: DataFrame) -> DataFrame:
    """Blocks of texts as the places of their pieces in the list of distinct ones that the task has met.

    ``pieces`` continues that list, or begins it anew if ``afresh``.
    """
    schema = pa.schema([("afresh", pa.bool_()), ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())),
                        ("places", pa.binary()), ("pieces", pa.list_(pa.string()))])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter, known = PieceSplitter(PATTERN), {}
        for batch in slices(batches, "text", BLOCK_BYTES):
            if len(known) >= KNOWN_PIECES:
                known = {}
            before = len(known)
            places = splitter.places(batch.column("text").to_pylist(), known)
            yield pa.RecordBatch.from_pylist([{
                "afresh": not before, "doc_ids": batch.column("doc_id").to_pylist(), "sizes": [len(p) for p in places],
                "places": pa.compress(np.concatenate(places).astype("<i4").tobytes(), "zstd", asbytes=True),
                "pieces": [p.encode().decode("latin-1") for p in islice(known, before, None)]}], schema)

    return docs.select(F.col("doc_id").cast("long"), body().alias("text")).mapInArrow(
        split, "afresh boolean, doc_ids array<long>, sizes array<long>, places binary, pieces array<string>")


def encode(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Encodes every row's text and decodes the ids again.

    Returns ``doc_id, n_tokens``, the ids (little-endian unsigned 32-bit), the
    decoded bytes, and the SHA-256 of both.  NULL texts count as empty; rows that
    repeat or lack a ``doc_id`` are encoded like any other; other columns are
    ignored.  Pieces of more than 256 bytes are encoded by the tiktoken library,
    whose work does not grow with the square of the length.
    """
    blocks = _blocks(docs).withColumn("ranks", rank_table(docs.sparkSession, ranks)).select(
        "afresh", "doc_ids", "sizes", "places", F.filter("pieces", lambda p: F.length(p) > LONGEST).alias("long"),
        F.transform("pieces", lambda p: F.when(F.length(p) <= LONGEST, encoded(p, F.col("ranks")))).alias("ids"))

    def long_piece_ids(pieces: list[str]) -> list[np.ndarray]:
        import tiktoken

        library = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        return [np.array(library._core_bpe.encode_single_piece(p.encode("latin-1")), "<u4") for p in pieces]

    def lay_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = {rank: token for token, rank in ranks.items()}
        # The ids of all pieces met in one array, and where those of each begin and how many they are.
        flat, starts, sizes = np.empty(0, "<u4"), np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            for i in range(batch.num_rows):
                if batch.column("afresh")[i].as_py():
                    flat, starts, sizes = flat[:0], starts[:0], sizes[:0]
                held = batch.column("ids")[i].values
                own = held.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
                first, known = len(flat), len(sizes)
                starts, sizes = np.concatenate([starts, first + np.cumsum(own) - own]), np.concatenate([sizes, own])
                flat = np.concatenate([flat, held.flatten().to_numpy(zero_copy_only=False).astype("<u4")])
                long = known + np.flatnonzero(held.is_null().to_numpy(zero_copy_only=False))
                if len(long):
                    for j, ids in zip(long.tolist(), long_piece_ids(batch.column("long")[i].as_py()), strict=True):
                        starts[j], sizes[j], flat = len(flat), len(ids), np.concatenate([flat, ids])
                counts = batch.column("sizes")[i].as_py()
                places = np.frombuffer(pa.decompress(batch.column("places")[i].as_py(), 4 * sum(counts), "zstd"), "<i4")
                rows, a = [], 0
                for name, size in zip(batch.column("doc_ids")[i].as_py(), counts, strict=True):
                    own = places[a:a + size]
                    a, each = a + size, sizes[own]
                    after = np.cumsum(each)
                    ids = flat[np.repeat(starts[own] - after + each, each) + np.arange(each.sum())]
                    text = b"".join(map(tokens.__getitem__, ids.tolist()))
                    rows.append({"doc_id": name, "n_tokens": len(ids), "ids": ids.tobytes(), "decoded": text,
                                 "ids_sha256": hashlib.sha256(ids.tobytes()).hexdigest(),
                                 "decoded_sha256": hashlib.sha256(text).hexdigest()})
                yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary()), ("decoded", pa.binary()),
                        ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())])
    return blocks.mapInArrow(lay_out, "doc_id long, n_tokens long, ids binary, decoded binary, ids_sha256 string, decoded_sha256 string")


def document_encodings(spark: SparkSession, tables_dir: str, ranks: str | None = None) -> DataFrame:
    """Token counts and checksums of all documents, encoded and decoded."""
    return encode(documents(spark, tables_dir), read_ranks(ranks)).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
