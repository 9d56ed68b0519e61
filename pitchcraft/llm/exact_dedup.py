"""Exact deduplication of a growing corpus against immutable snapshots.

A snapshot keeps one entry for every distinct text (its SHA-256, how many
documents have it, and the largest ``doc_id`` among them), dealt into buckets,
and for every bucket a binary-fuse filter of about nine bits an entry.  An
incoming batch is first grouped by text on its own.  Its distinct digests then
meet the filters: what no filter knows is new and skips the large table; only
the positives join the exact buckets, where all bytes of the digests decide.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchcraft.llm.frames import body, documents, materialise

BUCKET_ENTRIES = 1 << 16


class BinaryFuseFilter:
    """A static set of 64-bit keys: no false negatives, about 0.4 % false positives."""

    def __init__(self, seed: int, segment: int, segments: int, cells: bytes):
        self.seed, self.segment, self.segments = seed, segment, segments
        self.cells = np.frombuffer(cells, np.uint8)

    @staticmethod
    def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
        x = keys.astype(np.uint64) + np.uint64(seed * 0x9E3779B97F4A7C15 % (1 << 64))
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            x = (x ^ x >> np.uint64(shift)) * np.uint64(factor)
        return x ^ x >> np.uint64(31)

    @staticmethod
    def _places(mixed: np.ndarray, segment: int, segments: int) -> np.ndarray:
        """Three cells in neighbouring segments for every key."""
        first = (mixed >> np.uint64(32)) * np.uint64(segments * segment) >> np.uint64(32)
        mask = np.uint64(segment - 1)
        second = first + np.uint64(segment) ^ mixed >> np.uint64(18) & mask
        third = first + np.uint64(2 * segment) ^ mixed & mask
        return np.stack([first, second, third]).astype(np.int64)

    @classmethod
    def of(cls, keys: np.ndarray) -> BinaryFuseFilter:
        keys = np.unique(keys.astype(np.uint64))
        n = len(keys)
        segment = 1 << max(2, int(math.log(max(n, 2)) / math.log(3.33) + 2.25))
        spare = max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(max(n, 2)))
        for seed in range(1, 1000):
            segments = max(1, math.ceil(n * spare / segment) - 2 + seed // 8)
            mixed = cls._mixed(keys, seed)
            places = cls._places(mixed, segment, segments)
            layers = cls._peel(places, (segments + 2) * segment)
            if sum(len(rows) for rows, _ in layers) == n:
                cells = np.zeros((segments + 2) * segment, np.uint8)
                marks = (mixed ^ mixed >> np.uint64(32)).astype(np.uint8)
                for rows, own in reversed(layers):      # own cells are still zero
                    cells[own] = marks[rows] ^ np.bitwise_xor.reduce(cells[places[:, rows]], axis=0)
                return cls(seed, segment, segments, cells.tobytes())
        raise RuntimeError("no seed gives a filter")

    @staticmethod
    def _peel(places: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Layers of (keys, the cell that each has alone once earlier layers are gone)."""
        n = places.shape[1]
        counts = np.bincount(places.ravel(), minlength=size)
        sums = np.zeros(size, np.int64)
        np.add.at(sums, places.ravel(), np.tile(np.arange(n), 3))
        layers = []
        while len(alone := np.flatnonzero(counts == 1)):
            rows, at = np.unique(sums[alone], return_index=True)
            layers.append((rows, alone[at]))
            gone = places[:, rows].ravel()
            np.subtract.at(counts, gone, 1)
            np.subtract.at(sums, gone, np.tile(rows, 3))
        return layers

    def contains(self, keys: np.ndarray) -> np.ndarray:
        mixed = self._mixed(keys, self.seed)
        marks = (mixed ^ mixed >> np.uint64(32)).astype(np.uint8)
        return np.bitwise_xor.reduce(self.cells[self._places(mixed, self.segment, self.segments)], axis=0) == marks


def grouped_texts(digests: DataFrame, buckets: int) -> DataFrame:
    """One row a distinct digest: ``bucket, key, digest, last_id, copies``."""
    return (digests.groupBy("digest").agg(F.max("doc_id").alias("last_id"), F.count("*").alias("copies"))
            .withColumn("key", F.xxhash64("digest"))
            .withColumn("bucket", F.pmod("key", F.lit(buckets))))


def snapshot_filters(entries: DataFrame) -> DataFrame:
    """The filter of every bucket of a snapshot's entries."""

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        f = BinaryFuseFilter.of(rows["key"].to_numpy())
        return pd.DataFrame({"bucket": rows["bucket"][:1], "seed": f.seed, "segment": f.segment,
                             "segments": f.segments, "cells": [f.cells.tobytes()]})

    return entries.select("bucket", "key").groupBy("bucket").applyInPandas(
        build, "bucket long, seed int, segment int, segments int, cells binary")


def screen(incoming: DataFrame, filters: DataFrame) -> DataFrame:
    """Adds ``known``: false if a digest is surely in no entry of the snapshot."""

    def look_up(rows: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        known = np.zeros(len(rows), bool)
        for f in own.itertuples():
            known |= BinaryFuseFilter(f.seed, f.segment, f.segments, f.cells).contains(rows["key"].to_numpy())
        return rows.assign(known=known)

    schema = incoming.withColumn("known", F.lit(True)).schema
    return incoming.groupBy("bucket").cogroup(filters.groupBy("bucket")).applyInPandas(look_up, schema)


def merge_batch(entries: DataFrame, filters: DataFrame, incoming: DataFrame) -> DataFrame:
    """The entries of a snapshot and an incoming batch together.

    Each text has one entry in the result, with the copies of both sides.
    """
    screened = materialise(screen(incoming, filters), "dedup-screened")
    positives = screened.filter("known").drop("known")
    found = positives.select("digest", F.col("last_id").alias("new_id"), F.col("copies").alias("new_copies"))
    merged = entries.join(found, "digest", "left").select(
        "digest", F.greatest("last_id", "new_id").alias("last_id"),
        (F.col("copies") + F.coalesce("new_copies", F.lit(0))).alias("copies"))
    columns = ["digest", "last_id", "copies"]
    return (merged.unionByName(screened.filter("NOT known").select(columns))
            .unionByName(positives.join(entries.select("digest"), "digest", "left_anti").select(columns)))


def deduplicate(docs: DataFrame) -> DataFrame:
    """Which document of each group of equal texts stays: the one with the largest ``doc_id``.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256`` for every row.
    Texts are equal when all bytes are; NULL counts as the empty text.  A row
    without a ``doc_id`` stays only where no equal text has one.  Rows that share
    text and ``doc_id`` count each, and stay or go together.  Other columns are
    ignored.  The lower half of the id range is taken as the snapshot and the
    rest as the batch that arrives.
    """
    digests = materialise(docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                                      F.unhex(F.sha2(body(), 256)).alias("digest")), "dedup-digests")
    rows, low, high = digests.agg(F.count("*"), F.min("doc_id"), F.max("doc_id")).first()
    arrived = F.coalesce(F.col("doc_id") > ((low or 0) + (high or 0)) // 2, F.lit(False))
    buckets = max(1, math.ceil(rows / BUCKET_ENTRIES))
    entries = materialise(grouped_texts(digests.filter(~arrived), buckets), "dedup-snapshot")
    classes = materialise(merge_batch(entries, snapshot_filters(entries),
                                      grouped_texts(digests.filter(arrived), buckets)), "dedup-classes")
    return digests.join(classes, "digest").select(
        "doc_id", F.col("last_id").alias("keep_id"), F.col("copies").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.col("last_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy that stays in its place."""
    return deduplicate(documents(spark, tables_dir))
