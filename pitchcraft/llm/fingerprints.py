"""Near copies by SimHash: texts whose 64-bit fingerprints differ in few bits.

Fingerprints within ``DISTANCE`` bits are found by pigeonring filtering.  The bits form a
ring of eight segments.  If two fingerprints differ in three bits, there is a segment from
which on every chain of following segments holds no more than its share of the
differences, rounded down: none in two segments, one in five, two in seven.  So
fingerprints only meet if, from some segment on, the first two are equal and one half of
the next three is, as at most one bit may differ there.  They are compared in full only
if the longer chains keep to their budgets too.

Each distinct fingerprint goes to the meeting places once for every segment and half.  At
a place, links that join what belongs together are enough, so large groups of copies
never yield all their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchcraft.llm.frames import body, documents, materialise, slices
from pitchcraft.llm.links import components

WORDS = 3
SEED = 42
DISTANCE = 3
SEGMENTS = 8
#: Segments in a chain, counted from its first bit on, and the bits that may differ there.
CHAINS = [(length, length * DISTANCE // SEGMENTS) for length in (2, 5, 7, 8)]
CROWD = 1 << 15                     # fingerprints at one place from which on it is split
FEW = 16                            # of which all pairs may be compared at once


def fingerprint(text: bytes) -> int:
    """The SimHash of a text's word shingles, with repeats; 0 for a text without words."""
    words = text.lower().split()    # of bytes: A to Z only, and only ASCII white space
    if not words:
        return 0
    grams = map(b" ".join, zip(*(words[i:] for i in range(WORDS)), strict=False)) if len(words) >= WORDS else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, grams, repeat(SEED)), np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[start:start + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.int64)
    return sum(1 << i for i in np.flatnonzero(2 * ones > len(hashes)).tolist())


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the fingerprint of every row, as a signed number."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = np.array([fingerprint(t) for t in batch.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], names=["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), body().cast("binary").alias("text")).mapInArrow(of, "doc_id long, fingerprint long")


def _turned(values: np.ndarray, segment: np.ndarray | int) -> np.ndarray:
    """Fingerprints turned left until the given segment comes first."""
    bits = np.asarray(segment).astype(np.uint64) * np.uint64(64 // SEGMENTS)
    return values << bits | values >> np.uint64(1) >> np.uint64(63) - bits


def places(values: np.ndarray) -> Iterator[np.ndarray]:
    """Where fingerprints meet others: for every segment and half, the 28 bits that must be equal.

    The lowest bit names the half, and the three above it the segment.
    """
    for segment in range(SEGMENTS):
        turned = _turned(values, segment)
        for half in (0, 1):
            equal = turned >> np.uint64(48) << np.uint64(12) | turned >> np.uint64(36 - 12 * half) & np.uint64(0xFFF)
            yield (equal << np.uint64(4) | np.uint64(2 * segment + half)).astype(np.int64)


def finer_places(place: np.ndarray, values: np.ndarray) -> Iterator[np.ndarray]:
    """Four places instead of one: the other 36 bits hold three differences, so one quarter of them is equal."""
    turned, half = _turned(values, place >> 1 & 7), place & 1
    open_half = turned >> np.where(half, 36, 24).astype(np.uint64) & np.uint64(0xFFF)
    others = open_half << np.uint64(24) | turned & np.uint64(0xFFFFFF)
    for quarter in range(4):
        equal = (others >> np.uint64(9 * quarter) & np.uint64(0x1FF)).astype(np.int64)
        yield (equal << 2 | quarter) << 32 | place


def _alike(a: np.ndarray, b: np.ndarray, segment: np.ndarray | int) -> np.ndarray:
    """Whether every chain from the segment on keeps to its budget of differing bits."""
    apart = _turned(a ^ b, segment)
    kept = np.ones(len(apart), bool)
    for length, budget in CHAINS:
        kept &= np.bitwise_count(apart >> np.uint64(64 - length * 64 // SEGMENTS)) <= budget
    return kept


def _links_of_many(own: np.ndarray, segment: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join all alike fingerprints of one place: each is compared with those not joined to any yet."""
    waiting, rest = own[:0], own
    while len(rest):
        if not len(waiting):
            waiting, rest = rest[:1], rest[1:]
        one, waiting = waiting[0], waiting[1:]
        near = _alike(rest, one, segment)
        if near.any():
            yield np.full(np.count_nonzero(near), one), rest[near]
            waiting, rest = np.concatenate([waiting, rest[near]]), rest[~near]


def links_at(place: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links between alike fingerprints of the same place; equal places stand together."""
    starts = np.flatnonzero(np.diff(place, prepend=-1))
    sizes = np.diff(starts, append=len(place))
    found = [(own[:0], own[:0])]
    for start, size in zip(starts[sizes > FEW].tolist(), sizes[sizes > FEW].tolist(), strict=True):
        found += _links_of_many(own[start:start + size], int(place[start]) >> 1 & 7)
    few = np.repeat((sizes > 1) & (sizes <= FEW), sizes)
    place, own = place[few], own[few]
    for step in range(1, FEW):
        met = np.flatnonzero(place[step:] == place[:-step])
        near = met[_alike(own[met], own[met + step], place[met] >> 1 & 7)]
        found.append((own[near], own[near + step]))
    return tuple(np.concatenate(side) for side in zip(*found, strict=True))


def _meet(rows: DataFrame, crowd: int | None = None) -> DataFrame:
    """Links ``a, b`` among the fingerprints at each place, with ``place`` NULL.

    A place with more than ``crowd`` fingerprints is not held in memory.  Its rows come
    back with their ``place``, the fingerprint in ``a``, and ``b`` NULL.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows_of(place: np.ndarray | None, a: np.ndarray, b: np.ndarray | None) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.nulls(len(a), pa.int64()) if x is None else pa.array(x.view(np.int64))
                                               for x in (place, a, b)], names=["place", "a", "b"])

        place, own, crowded = np.empty(0, np.int64), np.empty(0, np.uint64), -1
        for batch in batches:
            place = np.concatenate([place, batch.column("place").to_numpy()])
            own = np.concatenate([own, batch.column("fingerprint").to_numpy().view(np.uint64)])
            again = int(np.searchsorted(place, crowded, "right"))
            if again:
                yield rows_of(place[:again], own[:again], None)
                place, own = place[again:], own[again:]
            last = int(np.searchsorted(place, place[-1])) if len(place) else 0
            yield rows_of(None, *links_at(place[:last], own[:last]))
            place, own = place[last:], own[last:]
            if crowd is not None and len(place) > crowd:
                yield rows_of(place, own, None)
                crowded, place, own = int(place[0]), place[:0], own[:0]
        yield rows_of(None, *links_at(place, own))

    return rows.repartition("place").sortWithinPartitions("place").mapInArrow(scan, "place long, a long, b long")


def linked(prints: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Links ``a, b`` that join all distinct values of ``fingerprint`` within ``DISTANCE`` bits of each other.

    Two such values are linked directly or through others.  Places with more than
    ``crowd`` values are split further.
    """

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("fingerprint").to_numpy().view(np.uint64)
            to = finer_places(batch.column("place").to_numpy(), own) if "place" in batch.schema.names else places(own)
            for place in to:
                yield pa.RecordBatch.from_arrays([pa.array(place), batch.column("fingerprint")], names=["place", "fingerprint"])

    columns = "place long, fingerprint long"
    first = materialise(_meet(prints.mapInArrow(spread, columns), crowd), "fingerprint-links")
    crowded = first.filter("b IS NULL").select("place", F.col("a").alias("fingerprint")).mapInArrow(spread, columns)
    return first.filter("b IS NOT NULL").select("a", "b").union(_meet(crowded).select("a", "b"))


def near_fingerprints(docs: DataFrame, crowd: int = CROWD) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, the smallest ``doc_id`` that links lead to, for every row.

    Two documents link if their fingerprints differ in at most three bits.  Texts without
    words, NULL among them, have fingerprint zero and link like any other.  Rows without a
    ``doc_id`` link too, but give no group its name.  Repeated rows are each returned;
    other columns are ignored.
    """
    found = materialise(fingerprints(docs), "fingerprints")
    values = materialise(found.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "fingerprint-values")
    groups = components(linked(values.select("fingerprint"), crowd))
    named = values.join(groups, F.col("fingerprint") == F.col("id"), "left").select(
        F.col("fingerprint").alias("value"), "least", F.coalesce("component", "fingerprint").alias("component"))
    named = materialise(named, "fingerprint-groups")
    heads = named.groupBy("component").agg(F.min("least").alias("component_id"))
    heads = materialise(named.join(heads, "component").select("value", "component_id"), "fingerprint-heads")
    return found.join(heads, F.col("fingerprint") == F.col("value")).select("doc_id", "fingerprint", "component_id")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with their fingerprint in hexadecimal digits and their group."""
    return near_fingerprints(documents(spark, tables_dir)).withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
