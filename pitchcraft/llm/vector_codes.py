"""Short codes for vectors: every vector becomes a few indexes into small codebooks.

Vectors are turned into whole numbers and cut into equal parts.  Each part has its
own codebook, and its code is the index of the nearest entry there.

The nearest entry is found with bitmasks.  A codebook keeps, for every dimension, its
entries' coordinates in order, and for every place in that order a mask of the entries
before it.  The entries whose coordinate lies within a radius of a point are then the
difference of two masks, and those within it in every dimension are what these have in
common.  All entries at that distance or nearer are among them, so once the best of them
is no farther than the radius, it is the nearest of all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from pitchcraft.llm.frames import materialise
from pitchcraft.storage import read_table

ENTRIES = 64                        # one bit of a mask for each entry
LARGEST = 1 << 27                   # whole numbers beyond this count as this, so that squares fit 64 bits


class Codebook:
    """The entries of one part, one row each."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        order = np.argsort(entries, axis=0, kind="stable")
        self.coordinates = np.take_along_axis(entries, order, 0).T
        before = np.bitwise_or.accumulate(np.uint64(1) << order.T.astype(np.uint64), 1)
        self.masks = np.concatenate([np.zeros((len(before), 1), np.uint64), before], 1)
        self.all = np.uint64((1 << len(entries)) - 1)
        apart = ((entries[:, None] - entries) ** 2).sum(2)
        self.spacing = int(np.sqrt(np.median(np.where(apart > 0, apart, apart.max()).min(1)))) + 1

    def within(self, points: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """For every point, the mask of the entries within its radius in each dimension."""
        found = np.full(len(points), self.all)
        for own, masks, x in zip(self.coordinates, self.masks, points.T, strict=True):
            found &= masks[np.searchsorted(own, x + radius, "right")] ^ masks[np.searchsorted(own, x - radius, "left")]
        return found

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The index of every point's nearest entry, the lowest of equals, and its squared distance."""
        entry, distance = np.zeros(len(points), np.int64), np.zeros(len(points), np.int64)
        open_, radius = np.arange(len(points)), np.full(len(points), self.spacing)
        while len(open_):
            masks = self.within(points[open_], radius)
            bits = np.unpackbits(masks.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            who, candidate = np.nonzero(bits)
            apart = ((points[open_[who]] - self.entries[candidate]) ** 2).sum(1)
            starts = np.flatnonzero(np.diff(who, prepend=-1))
            some = who[starts]
            best = np.full(len(open_), -1)
            if len(some):
                best[some] = np.minimum.reduceat(apart, starts)
            first = np.flatnonzero(apart == best[who])[::-1]        # the lowest index is written last
            entry[open_[who[first]]] = candidate[first]
            distance[open_] = best
            settled = (best >= 0) & (best <= radius * radius)
            radius = np.where(best >= 0, np.ceil(np.sqrt(best.clip(0))).astype(np.int64) + 1, 2 * radius)[~settled]
            open_ = open_[~settled]
        return entry, distance


def _points(batch: pa.RecordBatch, length: int, scale: int) -> tuple[pa.RecordBatch, np.ndarray]:
    """The rows whose vector has ``length`` finite components, and these as whole numbers."""
    batch = batch.filter(pa.compute.equal(batch.column("vector").value_lengths(), length))
    values = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, length)
    finite = np.isfinite(values).all(1)
    return batch.filter(pa.array(finite)), np.floor(scale * values[finite]).clip(-LARGEST, LARGEST).astype(np.int64)


def _vectors(vectors: DataFrame, id_column: str, vector_column: str, *others: str) -> DataFrame:
    return vectors.filter(F.col(vector_column).isNotNull()).select(
        F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector"), *others)


def _first_points(rows: DataFrame, parts: int, entries: int, scale: int) -> np.ndarray:
    """The vectors of the smallest ids; the very first decides how long vectors are."""

    def finite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("vector").to_pylist()
            yield batch.filter(pa.array([None not in v and bool(np.isfinite(v).all()) and len(v) > 0 for v in vectors], pa.bool_()))

    rows = rows.mapInArrow(finite, rows.schema)
    first = [r["vector"] for r in rows.orderBy("id", "vector").limit(entries).collect()]
    if any(len(v) != len(first[0]) for v in first):
        first = [r["vector"] for r in rows.filter(F.size("vector") == len(first[0])).orderBy("id", "vector").limit(entries).collect()]
    return np.floor(scale * np.array(first, np.float64)).clip(-LARGEST, LARGEST).astype(np.int64)


def train_codebooks(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", parts: int = 16,
                    entries: int = ENTRIES, scale: int = 256, rounds: int = 2) -> list[Codebook]:
    """Codebooks for all parts, fitted to all vectors.

    A component ``x`` counts as ``floor(scale * x)``.  The codebooks start as the parts
    of the ``entries`` (64 at most) vectors with the smallest ids.  In each round every
    part goes to its nearest entry, and each entry becomes the mean of its parts, rounded
    down; an entry without parts stays.  Only sums and counts for each entry leave the
    tasks.  Vectors that are NULL or hold NULL or non-finite components take no part,
    nor do those of another length than the vector with the smallest id.  A table
    without vectors has no codebooks.
    """
    if not 1 <= entries <= ENTRIES:
        raise ValueError(f"a codebook holds 1 to {ENTRIES} entries")
    rows = _vectors(vectors, id_column, vector_column)
    first = _first_points(rows, parts, entries, scale)
    if not len(first):
        return []
    length = first.shape[1]
    books = [Codebook(part) for part in np.array_split(first, parts, axis=1)]

    for _ in range(rounds):
        def totals(batches: Iterator[pa.RecordBatch], books: list[Codebook] = books) -> Iterator[pa.RecordBatch]:
            sums = [np.zeros((b.entries.shape[1] + 1, len(b.entries)), np.int64) for b in books]
            for batch in batches:
                _, points = _points(batch, length, scale)
                for book, part, own in zip(books, np.array_split(points, parts, axis=1), sums, strict=True):
                    nearest, _ = book.nearest(part)
                    for row, weights in zip(own, [np.ones(len(part)), *part.T], strict=True):
                        row += np.bincount(nearest, weights, len(book.entries)).astype(np.int64)
            cells = np.concatenate([s.ravel() for s in sums])
            used = np.flatnonzero(cells)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(cells[used])], names=["cell", "total"])

        found = rows.mapInArrow(totals, "cell long, total long").groupBy("cell").agg(F.sum("total").alias("total")).collect()
        cells = np.zeros(sum(len(b.entries) * (b.entries.shape[1] + 1) for b in books), np.int64)
        cells[[r["cell"] for r in found]] = [r["total"] for r in found]
        ends = np.cumsum([b.entries.size + len(b.entries) for b in books])
        means = []
        for book, own in zip(books, np.split(cells, ends[:-1]), strict=True):
            counts, sums = own[:len(book.entries)], own[len(book.entries):].reshape(-1, len(book.entries))
            means.append(Codebook(np.where(counts > 0, sums // np.maximum(counts, 1), book.entries.T).T))
        books = means
    return books


def encode(vectors: DataFrame, books: list[Codebook], id_column: str = "vec_id", vector_column: str = "embedding",
           scale: int = 256, others: tuple[str, ...] = ()) -> DataFrame:
    """Every vector's code, a byte for each part, and its squared distance from what the code stands for.

    Returns the id column, ``code`` and ``error``, and the columns named in ``others``.
    Vectors that the codebooks cannot hold (see :func:`train_codebooks`) are left out;
    repeated rows are each encoded.
    """
    length = sum(b.entries.shape[1] for b in books)

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch, points = _points(batch, length, scale)
            found = [book.nearest(part) for book, part in zip(books, np.array_split(points, len(books), axis=1), strict=True)]
            code = np.stack([entry for entry, _ in found], 1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(i) for i in range(batch.num_columns) if i != 1], pa.array([c.tobytes() for c in code], pa.binary()),
                 pa.array(sum(distance for _, distance in found), pa.int64())],
                names=[id_column, *[f"other_{i}" for i in range(len(others))], "code", "error"])

    rows = _vectors(vectors, id_column, vector_column, *[F.col(c).alias(f"other_{i}") for i, c in enumerate(others)])
    if not books:
        rows = rows.limit(0)
    kept = [StructField(name, rows.schema[old].dataType) for name, old in
            [(id_column, "id"), *[(f"other_{i}",) * 2 for i in range(len(others))]]]
    coded = rows.mapInArrow(codes, StructType([*kept, StructField("code", BinaryType()), StructField("error", LongType())]))
    return coded.withColumnsRenamed({f"other_{i}": c for i, c in enumerate(others)})


def codebooks_digest(books: list[Codebook]) -> str:
    """SHA-256 of all components in decimal, by part, entry and place, with commas between them."""
    return hashlib.sha256(",".join(str(x) for b in books for x in b.entries.ravel().tolist()).encode()).hexdigest()


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The code of every embedding, its error, and the error of all embeddings with its label."""
    vectors = read_table(spark, tables_dir, "embeddings")
    books = train_codebooks(vectors)
    coded = materialise(encode(vectors, books, others=("label",)), "vector-codes")
    totals = materialise(coded.groupBy(F.col("label").alias("own")).agg(F.sum("error").alias("label_error")), "vector-code-errors")
    return coded.join(totals, F.col("label").eqNullSafe(F.col("own")), "left").select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(codebooks_digest(books)).alias("codebooks_sha256"))
