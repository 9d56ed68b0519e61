"""Nearest neighbours by inner product from one-bit codes.

Every vector is turned by one random rotation and kept as the signs of its
components, with two numbers: its length and how well the signs agree with it.
From these an inner product with a query is estimated by counting bits, with an
error bound.  A candidate whose bound reaches the best results so far is scored
again on the original vectors; the others are passed over.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchcraft.llm.frames import materialise
from pitchcraft.storage import read_table

CANDIDATE_BLOCK, QUERY_BLOCK, QUERY_STEP = 1 << 14, 1 << 12, 128
LEVELS = 4                  # bits to which a query's components are rounded
BOUND = 2.5                 # standard deviations of the estimate's error that the bound covers


def rotation(size: int) -> np.ndarray:
    """A random rotation, the same in every task."""
    return np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))[0]


class BitCodes:
    """One-bit codes of the rows of a matrix, and estimates from them."""

    def __init__(self, vectors: np.ndarray):
        self.size = vectors.shape[1]
        turned = vectors @ rotation(self.size)
        self.lengths = np.linalg.norm(vectors, axis=1)
        self.agreement = np.abs(turned).sum(1) / (self.lengths * math.sqrt(self.size))
        self.words = self.packed(turned > 0)
        self.ones = np.bitwise_count(self.words).sum(1).astype(np.float64)

    @staticmethod
    def packed(bits: np.ndarray) -> np.ndarray:
        wide = np.pad(bits, ((0, 0), (0, -bits.shape[1] % 64)))
        return np.packbits(wide, axis=1).view(np.uint64)

    def estimates(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Inner products of queries (rows) and coded vectors (columns), and their error bounds."""
        turned = queries @ rotation(self.size)
        low = turned.min(1, keepdims=True)
        step = np.maximum((turned.max(1, keepdims=True) - low) / (2 ** LEVELS - 1), 1e-300)
        rounded = np.rint((turned - low) / step).astype(np.uint8)
        dots = np.zeros((len(queries), len(self.words)))
        for level in range(LEVELS):
            plane = self.packed(rounded >> level & 1)
            for w in range(plane.shape[1]):
                dots += np.bitwise_count(plane[:, w, None] & self.words[None, :, w]) * float(1 << level)
        dots = 2 * (step * dots + low * self.ones) - (step * rounded).sum(1, keepdims=True) - low * self.size
        found = dots / math.sqrt(self.size) / self.agreement * self.lengths
        spread = np.sqrt(np.maximum(1 - self.agreement ** 2, 0)) / self.agreement / math.sqrt(max(self.size - 1, 1))
        rounding = np.linalg.norm(low + step * rounded - turned, axis=1) / math.sqrt(self.size)
        size = np.linalg.norm(queries, axis=1)
        return found, BOUND * (size[:, None] * spread + rounding[:, None] / self.agreement) * self.lengths


def best_in_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                  count: int) -> pd.DataFrame:
    """The nearest ``count`` rows of one block for each query, scored on the original vectors."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    codes, found = BitCodes(vectors), []
    for a in range(0, len(queries), QUERY_STEP):
        near, error = codes.estimates(queries[a:a + QUERY_STEP])
        least = near - error
        kth = np.partition(least, -min(count + 1, len(ids)), axis=1)[:, -min(count + 1, len(ids))]
        for i, row in enumerate(near + error >= kth[:, None], a):
            at = np.flatnonzero(row & (ids != query_ids[i]))
            scores = (vectors[at] * queries[i]).sum(1)
            top = np.argsort(-scores, kind="stable")[:count]
            found.append(pd.DataFrame({"query_id": query_ids[i], "vec_id": ids[at[top]], "score": scores[top]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def nearest(vectors: DataFrame, is_query: Column, count: int = 20) -> DataFrame:
    """The ``count`` rows with the largest inner product for each row that is a query.

    ``vectors`` has ``vec_id`` and ``embedding``.  Returns ``query_id, rank,
    vec_id, score``, ties to the smaller ``vec_id``.  Rows without an id, and
    vectors that are NULL, empty, zero or hold a NULL, NaN or infinity take no
    part; vectors of different sizes do not meet; of rows that share an id, all
    are candidates and none is its own neighbour.  Other columns are ignored.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.filter(finite & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"),
        F.size("embedding").alias("size"), is_query.alias("query"))
    all_rows, all_queries = rows.agg(F.count("*"), F.count_if("query")).first()
    blocks = max(1, math.ceil(all_rows / CANDIDATE_BLOCK))
    query_blocks = max(1, math.ceil(all_queries / QUERY_BLOCK))
    every = F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)))
    dealt = F.xxhash64("vec_id", F.lit("block"))
    candidates = rows.select("vec_id", "embedding", "size", F.pmod(dealt, F.lit(blocks)).cast("long").alias("block"),
                             every.alias("query_block"))
    queries = rows.filter("query").select(
        F.col("vec_id").alias("query_id"), "embedding", "size",
        F.pmod(dealt, F.lit(query_blocks)).cast("int").alias("query_block"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"))

    def search(own: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        if own.empty or others.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return best_in_block(own["query_id"].to_numpy(), np.stack(own["embedding"]),
                             others["vec_id"].to_numpy(), np.stack(others["embedding"]), count)

    keys = ["size", "block", "query_block"]
    found = queries.groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInPandas(
        search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (materialise(found, "neighbours").withColumn("rank", rank).filter(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)
