"""Removal of passages that an earlier document holds, by refining buckets of suffixes.

Sorting all suffixes of a corpus only to compare their first 50 bytes is done
here as in bucket-pointer refinement, with buckets that know their name without
a global order.  Suffixes first fall into buckets by their first 7 bytes.  Then each
suffix is told apart by the bucket that lies at a later offset, and the refined buckets
serve the next refinement: 7 and 7 bytes make buckets of 14, those make buckets of
28, and two of these, 22 bytes apart, buckets of 50.  Only one 28-byte bucket in about
twelve is sent and sorted: of the 23 starts in every 50-byte string, the one with the least
bucket name is its anchor, and equal strings have equal anchors.

An anchor whose whole surroundings (every 50-byte string around it) exist in an
earlier document is decided by bucket names alone.  Only where surroundings
differ inside one bucket, at the ends of a passage, are single strings compared.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from pitchcraft.llm.frames import body, documents, materialise, slices

LENGTH, GRAM = 50, 28
REACH = LENGTH - GRAM               # how far before an anchor a string that holds it may start
SEGMENT = 1 << 20                   # bytes looked at together
PART_ANCHORS = 1_000_000            # anchors compared in one task
FACTOR = 0x9E3779B97F4A7C15
U = np.uint64


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> U(32)) * U(0xD6E8FEB86659FD93)
    return x ^ x >> U(32)


def _sliding(x: np.ndarray, size: int, best: np.ufunc) -> np.ndarray:
    """``best`` of each run of ``size`` neighbours."""
    held, span = x, 1
    while 2 * span <= size:
        held, span = best(held[:-span], held[span:]), 2 * span
    return best(held[:len(x) - size + 1], held[size - span:]) if size > span else held


def _refined(buckets: np.ndarray, offset: int) -> np.ndarray:
    """Buckets split by the bucket that lies ``offset`` bytes later."""
    return _mixed(buckets[..., :-offset] * U(FACTOR) + buckets[..., offset:])


def _buckets(codes: np.ndarray) -> np.ndarray:
    """The bucket of every 28-byte string along the last axis."""
    held = codes.astype(np.uint64)
    for offset in (1, 2, 3):                # 7 bytes fit into a number as they are
        held = held[..., :-offset] | held[..., offset:] << U(8 * offset)
    held = _mixed(held * U(FACTOR))
    for offset in (7, 14):
        held = _refined(held, offset)
    return held


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Where a row of sorted columns differs from the row before it."""
    differs = np.ones(len(columns[0]), bool)
    differs[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return np.flatnonzero(differs)


class Anchors:
    """The anchors of texts that lie back to back in ``codes``, each ending at one of ``ends``."""

    def __init__(self, codes: np.ndarray, ends: np.ndarray):
        begins = np.concatenate([[0], ends[:-1]])
        found = [self._segment(codes, begins, ends, a) for a in range(0, len(codes), SEGMENT)]
        self.place, self.bucket, self.around = (np.concatenate(x) for x in zip(
            *found, (np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.uint64)), strict=True))
        self.text = np.searchsorted(ends, self.place, "right")
        self.low = np.maximum(self.place - REACH, begins[self.text])
        self.high = np.minimum(self.place + LENGTH, ends[self.text])

    def _segment(self, codes: np.ndarray, begins: np.ndarray, ends: np.ndarray, a: int) -> tuple[np.ndarray, ...]:
        low = max(0, a - 128)
        own = codes[low:a + SEGMENT + 128]
        if len(own) < LENGTH:
            return np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.uint64)
        names = _buckets(own) | U(1)
        least = _sliding(names, REACH + 1, np.minimum)
        for end in ends[np.searchsorted(ends, low, "right"):np.searchsorted(ends, low + len(own), "left")].tolist():
            least[max(0, end - low - LENGTH + 1):max(0, end - low)] = 0         # these would cross into the next text
        most = _sliding(np.pad(least, (REACH, REACH)), REACH + 1, np.maximum)
        at = np.flatnonzero(most == names)
        at = at[(at + low >= a) & (at + low < a + SEGMENT)]
        text = np.searchsorted(ends, at + low, "right")
        left = np.maximum(at - REACH, begins[text] - low)
        right = np.minimum(at + LENGTH, ends[text] - low)
        around = _mixed(names[left] * U(3) + names[right - GRAM] * U(5) + ((at - left) * 64 + right - at).astype(np.uint64))
        return at + low, names[at], around


def _blocks(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Texts packed into compressed blocks of about a megabyte: ``block, ids, sizes, bytes, texts, rest``."""
    own = F.struct(F.lit(0).alias("row"), *[F.col(c).alias(f"kept_{i}") for i, c in enumerate(keep)]).alias("rest")
    kept = docs.select(F.array(own).alias("rest"))
    rest = to_arrow_schema(kept.schema).field("rest").type
    schema = pa.schema([("ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("bytes", pa.int64()), ("texts", pa.binary()),
                        ("rest", rest)])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SEGMENT):
            raws = [t.encode("utf-8", "replace") for t in batch.column("text").to_pylist()]
            joined = b"".join(raws)
            yield pa.RecordBatch.from_pylist([{"ids": batch.column("doc_id").to_pylist(), "sizes": [len(r) for r in raws],
                                               "bytes": len(joined), "texts": pa.compress(joined, "zstd", asbytes=True),
                                               "rest": batch.column("rest").to_pylist()}], schema)

    return (docs.select(F.col("doc_id").cast("long"), body().alias("text"), own)
            .mapInArrow(pack, f"ids array<long>, sizes array<long>, bytes long, texts binary, rest {kept.schema['rest'].dataType.simpleString()}")
            .withColumn("block", F.monotonically_increasing_id()))


class Block:
    """A block's texts with their anchors, and what other blocks know about these."""

    def __init__(self, row: dict):
        raw = pa.decompress(row["texts"], row["bytes"], "zstd", asbytes=True) if row["bytes"] else b""
        self.codes, self.ends = np.frombuffer(raw, np.uint8), np.cumsum(row["sizes"])
        self.names = row["ids"]
        self.ids = np.array([np.iinfo(np.int64).max if i is None else i for i in row["ids"]], np.int64)
        self.anchors = a = Anchors(self.codes, self.ends)
        self.id = self.ids[a.text]
        # The earliest text of the block with the same surroundings.
        self.order = np.lexsort((self.id, a.around, a.bucket))
        self.first = _changes(a.bucket[self.order], a.around[self.order])
        self.least = self.id[self.order][self.first]
        self.heads = self.order[self.first]
        self.known = np.full(len(self.first), np.iinfo(np.int64).max)

    def told(self, answers: list[dict] | None) -> None:
        """Takes in the earliest id that has each surroundings in the corpus."""
        for x in answers or []:
            self.known[np.frombuffer(x["heads"], np.int32)] = np.frombuffer(x["values"], np.int64)


def _by_part(block: int, bucket: np.ndarray, parts: int, **columns: np.ndarray) -> Iterator[dict]:
    part = (bucket % U(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    cuts = np.flatnonzero(np.diff(part[order], prepend=-1)).tolist()
    for a, b in zip(cuts, [*cuts[1:], len(order)], strict=False):
        yield {"part": int(part[order[a]]), "block": block} | {k: v[order[a:b]].tobytes() for k, v in columns.items()}


def _joined(rows: list[dict], column: str, dtype: type) -> np.ndarray:
    return np.concatenate([np.frombuffer(r[column], dtype) for r in rows])


def _answers(rows: list[dict], chosen: np.ndarray, values: np.ndarray) -> pa.Table:
    """The chosen entries of each row that came in, addressed to its block and their place among its heads."""
    out, a = [], 0
    for row in rows:
        heads = np.frombuffer(row["heads"], np.int32)
        own = np.flatnonzero(chosen[a:a + len(heads)])
        if len(own):
            out.append({"block": row["block"], "heads": heads[own].tobytes(), "values": values[own + a].tobytes()})
        a += len(heads)
    return pa.Table.from_pylist(out, pa.schema([("block", pa.int64()), ("heads", pa.binary()), ("values", pa.binary())]))


ANSWERS = "block long, heads binary, values binary"


def _earliest(table: pa.Table) -> pa.Table:
    """For each surroundings the earliest id; an entry's own id if its bucket also has other surroundings."""
    rows = table.to_pylist()
    buckets, hashes, ids = _joined(rows, "buckets", np.uint64), _joined(rows, "hashes", np.uint64), _joined(rows, "ids", np.int64)
    order = np.lexsort((hashes, buckets))
    starts = _changes(buckets[order], hashes[order])
    sizes = np.diff(starts, append=len(order))
    least = np.minimum.reduceat(ids[order], starts)
    first = buckets[order][starts]
    same = np.concatenate([[False], first[1:] == first[:-1], [False]])
    mixed = same[:-1] | same[1:]
    values, several = np.empty_like(ids), np.empty(len(ids), bool)
    values[order], several[order] = np.repeat(least, sizes), np.repeat(mixed, sizes)
    return _answers(rows, (values < ids) | several, values)


def _strings(table: pa.Table) -> pa.Table:
    """Which of the 50-byte strings around each anchor start in an earlier text, as a bit for each start."""
    rows = table.to_pylist()
    ids, spans = _joined(rows, "ids", np.int64), _joined(rows, "spans", np.int64)
    texts = _joined(rows, "around", np.uint8).reshape(len(ids), REACH + LENGTH)
    step = 1 << 16
    strings = np.concatenate([_refined(_buckets(texts[a:a + step]), REACH) for a in range(0, len(ids), step)])
    bits = np.zeros(len(ids), np.int64)
    for back in range(REACH + 1):
        rows_in = np.flatnonzero((spans // 64 >= back) & (spans % 64 >= LENGTH - back))
        names = strings[rows_in, REACH - back]
        order = np.argsort(names)
        names, own = names[order], rows_in[order]
        if len(own):
            starts = _changes(names)
            least = np.repeat(np.minimum.reduceat(ids[own], starts), np.diff(starts, append=len(own)))
            bits[own[least < ids[own]]] |= 1 << back
    return _answers(rows, bits > 0, bits)


def _gathered(answers: DataFrame, name: str) -> DataFrame:
    return answers.groupBy("block").agg(F.collect_list(F.struct("heads", "values")).alias(name))


def remove_repeats(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Every row's text without the 50-byte strings that an earlier document holds.

    Texts are UTF-8 bytes; a byte goes if any 50-byte string over it also starts
    in a document with a smaller ``doc_id``, judged on the texts as they came in.
    Returns ``doc_id, n_bytes, n_removed, n_spans``, the remaining bytes as
    ``kept`` and ``kept_sha256`` and as ``kept_text`` without characters cut in two, then the columns named by ``keep``.  NULL counts as empty.  Rows without a
    ``doc_id`` come after all others; rows that share one do not shorten each
    other.  Other columns are ignored.
    """
    keep = keep or []
    stored = materialise(_blocks(docs, keep), "repeats-blocks")
    blocks = stored.drop("rest")
    total = blocks.agg(F.sum("bytes")).first()[0] or 0
    parts = max(1, math.ceil(total / 12 / PART_ANCHORS))

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("part", pa.int64()), ("block", pa.int64()), ("heads", pa.binary()), ("buckets", pa.binary()),
                            ("hashes", pa.binary()), ("ids", pa.binary())])
        for batch in batches:
            for row in batch.to_pylist():
                b = Block(row)
                bucket = b.anchors.bucket[b.heads]
                yield pa.RecordBatch.from_pylist(list(_by_part(
                    row["block"], bucket, parts, heads=np.arange(len(b.heads), dtype=np.int32), buckets=bucket,
                    hashes=b.anchors.around[b.heads], ids=b.least)), schema)

    earliest = materialise(blocks.mapInArrow(emit, "part long, block long, heads binary, buckets binary, hashes binary, ids binary")
                           .groupBy("part").applyInArrow(_earliest, ANSWERS), "repeats-earliest")
    asked = blocks.join(_gathered(earliest, "earliest"), "block")

    def differing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("part", pa.int64()), ("block", pa.int64()), ("heads", pa.binary()), ("ids", pa.binary()),
                            ("spans", pa.binary()), ("around", pa.binary())])
        for batch in batches:
            for row in batch.to_pylist():
                b = Block(row)
                b.told(row["earliest"])
                open_ = np.flatnonzero(b.known == b.least)
                at, a = b.heads[open_], b.anchors
                spans = (a.place[at] - a.low[at]) * 64 + a.high[at] - a.place[at]
                wide = np.pad(b.codes, (REACH, LENGTH))
                around = wide[a.place[at][:, None] + np.arange(REACH + LENGTH)]
                yield pa.RecordBatch.from_pylist(list(_by_part(
                    row["block"], a.bucket[at], parts, heads=open_.astype(np.int32), ids=b.least[open_],
                    spans=spans, around=around)), schema)

    strings = materialise(
        asked.mapInArrow(differing, "part long, block long, heads binary, ids binary, spans binary, around binary")
        .groupBy("part").applyInArrow(_strings, ANSWERS), "repeats-strings")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                b = Block(row)
                b.told(row["earliest"])
                a, size = b.anchors, len(b.codes)
                group = np.empty(len(b.id), np.int64)
                group[b.order] = np.repeat(np.arange(len(b.first)), np.diff(b.first, append=len(b.order)))
                whole = b.id > np.minimum(b.known, b.least)[group]
                edges = np.bincount(a.low[whole], minlength=size + 1) - np.bincount(a.high[whole], minlength=size + 1)
                for x in row["strings"] or []:
                    bits = np.zeros(len(b.first), np.int64)
                    bits[np.frombuffer(x["heads"], np.int32)] = np.frombuffer(x["values"], np.int64)
                    own = np.flatnonzero((bits[group] > 0) & ~whole)
                    for back in range(REACH + 1):
                        start = a.place[own[bits[group[own]] >> back & 1 > 0]] - back
                        np.add.at(edges, start, 1)
                        np.add.at(edges, start + LENGTH, -1)
                gone = np.cumsum(edges[:-1]) > 0
                rows = []
                for name, low, high, rest in zip(b.names, [0, *b.ends[:-1].tolist()], b.ends.tolist(), row["rest"], strict=True):
                    own = gone[low:high]
                    kept = b.codes[low:high][~own].tobytes()
                    rows.append({"doc_id": name, "n_bytes": high - low, "n_removed": high - low - len(kept),
                                 "n_spans": int(np.count_nonzero(np.diff(own.astype(np.int8), prepend=0) == 1)),
                                 "kept": kept, "kept_text": kept.decode("utf-8", "ignore"), "kept_sha256": hashlib.sha256(kept).hexdigest(), "rest": rest})
                yield pa.RecordBatch.from_pylist(rows, pa.schema([
                    ("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                    ("kept", pa.binary()), ("kept_text", pa.string()), ("kept_sha256", pa.string()), ("rest", rest_type)]))

    one = stored.select(F.get("rest", F.lit(0)).alias("rest")).schema
    rest_type = to_arrow_schema(one).field("rest").type
    return (stored.join(_gathered(earliest, "earliest"), "block", "left").join(_gathered(strings, "strings"), "block", "left")
            .mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_text string, kept_sha256 string, "
                             f"rest {one['rest'].dataType.simpleString()}")
            .select("doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_text", "kept_sha256", *[F.col(f"rest.kept_{i}").alias(c) for i, c in enumerate(keep)]))


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document loses to passages of earlier ones."""
    return remove_repeats(documents(spark, tables_dir)).drop("kept", "kept_text")
