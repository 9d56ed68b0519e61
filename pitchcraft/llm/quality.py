"""Text quality from a generalised additive model with pairwise interactions.

The model is a sum of lookup tables: one for each measure of a text and one for
each of a few pairs of measures.  Training goes round the measures again and
again; each visit grows a shallow tree on what the model still gets wrong and
adds its small steps to that measure's table.  The pairs that explain most of
the rest then get tables of their own in the same way.  Scoring a text is
binning its measures and adding up table cells.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchcraft.llm.frames import body, documents
from pitchcraft.storage import read_table

MEASURES = ["log_bytes", "log_words", "word_length", "upper", "digits", "signs", "spaces", "beyond_ascii",
            "distinct_words", "top_word", "repeated_lines", "line_length", "squeezed", "word_ends",
            "neighbours"]
SENTENCE_END = re.compile(rb"[.!?]\s")


def measures(text: str) -> list[float]:
    """Numbers that describe a text's form; all zero for an empty one."""
    raw = text.encode("utf-8", "replace")
    words = raw.split()
    if not words:
        return [0.0] * len(MEASURES)
    n, w = len(raw), len(words)
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    letters, upper = counts[65:91].sum() + counts[97:123].sum(), counts[65:91].sum()
    digits, spaces, wide = counts[48:58].sum(), counts[9:14].sum() + counts[32], counts[128:].sum()
    seen, lines = Counter(words), [x for x in raw.split(b"\n") if x.strip()]
    same = sum(a == b for a, b in zip(words, words[1:]))
    return [math.log1p(n), math.log1p(w), (n - spaces) / w, upper / max(1, letters), digits / n,
            (n - letters - digits - spaces - wide) / n, spaces / n, wide / n, len(seen) / w,
            max(seen.values()) / w, 1 - len(set(lines)) / len(lines), math.log1p(n / len(lines)),
            len(zlib.compress(raw, 1)) / n, len(SENTENCE_END.findall(raw)) / w, same / w]


@dataclass
class AdditiveModel:
    """Bin edges and lookup tables, in log odds."""

    edges: list[np.ndarray]
    base: float = 0.0
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, rows: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, rows[:, j], "right") for j, e in enumerate(self.edges)])

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1."""
        at = self.bins(rows)
        odds = np.full(len(rows), self.base) + sum(t[at[j]] for j, t in enumerate(self.tables))
        odds = odds + sum(t[at[a], at[b]] for (a, b), t in self.pairs.items())
        return 1 / (1 + np.exp(-odds))


def _split(slope: np.ndarray, weight: np.ndarray, least: float) -> tuple[float, int]:
    """The best cut of a row of bins and what it gains."""
    left_s, left_w = np.cumsum(slope)[:-1], np.cumsum(weight)[:-1]
    all_s, all_w = slope.sum(), weight.sum()
    gain = (left_s ** 2 / (left_w + 1) + (all_s - left_s) ** 2 / (all_w - left_w + 1)
            - all_s ** 2 / (all_w + 1))
    gain[(left_w < least) | (all_w - left_w < least)] = 0
    return (gain.max(), int(gain.argmax()) + 1) if len(gain) else (0.0, 0)


def _tree(slope: np.ndarray, weight: np.ndarray, least: float, depth: int = 2) -> np.ndarray:
    """A shallow tree over one measure's bins, as a value for each bin."""
    gain, cut = _split(slope, weight, least) if depth else (0.0, 0)
    if gain <= 1e-9:
        return np.full(len(slope), slope.sum() / (weight.sum() + 1))
    return np.concatenate([_tree(slope[:cut], weight[:cut], least, depth - 1),
                           _tree(slope[cut:], weight[cut:], least, depth - 1)])


def _pair_tree(slope: np.ndarray, weight: np.ndarray, least: float) -> tuple[float, np.ndarray]:
    """A cut of the first measure and one of the second on each side, as a value for each cell."""
    best, values = 0.0, np.zeros_like(slope)
    for cut in range(1, len(slope)):
        sides = [(slope[s].sum(0), weight[s].sum(0)) for s in (slice(cut), slice(cut, None))]
        gain = sum(_split(s, w, least)[0] + s.sum() ** 2 / (w.sum() + 1) for s, w in sides)
        if gain > best:
            upper, lower = (_tree(s, w, least, 1) for s, w in sides)
            best = gain
            values = np.concatenate([np.tile(upper, (cut, 1)), np.tile(lower, (len(slope) - cut, 1))])
    return best - slope.sum() ** 2 / (weight.sum() + 1), values


def fit(rows: np.ndarray, labels: np.ndarray, bins: int = 32, rounds: int = 150, pairs: int = 4,
        pair_rounds: int = 20, rate: float = 0.15) -> AdditiveModel:
    """Fits the tables to labels 0 and 1; without rows, every score is one half."""
    if not len(rows):
        return AdditiveModel([np.empty(0)] * len(MEASURES))
    model = AdditiveModel([np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in rows.T])
    at, sizes = model.bins(rows), [len(e) + 1 for e in model.edges]
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    model.base = math.log(share / (1 - share))
    model.tables = [np.zeros(s) for s in sizes]
    odds, least = np.full(len(rows), model.base), 2.0
    for _ in range(rounds):
        for j, size in enumerate(sizes):
            p = 1 / (1 + np.exp(-odds))
            step = rate * np.clip(_tree(np.bincount(at[j], labels - p, size),
                                        np.bincount(at[j], p * (1 - p), size), least), -4, 4)
            model.tables[j] += step
            odds += step[at[j]]

    def pair_tree(a: int, b: int) -> tuple[float, np.ndarray]:
        p, cell, shape = 1 / (1 + np.exp(-odds)), at[a] * sizes[b] + at[b], (sizes[a], sizes[b])
        return _pair_tree(np.bincount(cell, labels - p, sizes[a] * sizes[b]).reshape(shape),
                          np.bincount(cell, p * (1 - p), sizes[a] * sizes[b]).reshape(shape), least)

    ranked = sorted(combinations(range(len(sizes)), 2), key=lambda ab: -pair_tree(*ab)[0])
    model.pairs = {ab: np.zeros((sizes[ab[0]], sizes[ab[1]])) for ab in ranked[:pairs]}
    for _ in range(pair_rounds):
        for (a, b), table in model.pairs.items():
            step = rate * np.clip(pair_tree(a, b)[1], -4, 4)
            table += step
            odds += step[at[a], at[b]]
    return model


def fold(parts: int) -> Column:
    """A document's part of a fixed random split, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def labelled_sample(labels: DataFrame, label: str, usable: Column, most_rows: int) -> DataFrame:
    """At most ``most_rows`` labelled ids, drawn by the hash of the id: ``doc_id, label``."""
    return (labels.filter(usable & F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
            .groupBy("doc_id").agg(F.max(label).alias("label"))
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows))


def measured(docs: DataFrame, *keep: str) -> DataFrame:
    """``keep`` columns and the ``measures`` of every row's text."""
    rows = docs.select(*keep, body().alias("__text"))

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [measures(t) for t in batch.column("__text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), pa.array(found, pa.list_(pa.float64()))],
                                             names=[*keep, "measures"])

    return rows.mapInArrow(of, docs.select(*keep).withColumn("measures", F.lit(None).cast("array<double>")).schema)


def train(docs: DataFrame, labels: DataFrame, usable: Column, label: str = "quality",
          most_rows: int = 20_000) -> AdditiveModel:
    """Fits on at most ``most_rows`` labelled documents, a bound that keeps the fit on one machine."""
    sample = labelled_sample(labels, label, usable, most_rows)
    known = measured(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"), "doc_id", "label").orderBy("doc_id")
    rows = known.select("label", "measures").collect()
    return fit(np.array([r.measures for r in rows]), np.array([r.label for r in rows], float))


def score(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """``doc_id, score`` of every row; NULL texts count as empty; other columns are ignored."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([measures(t) for t in batch.column("text").to_pylist()]).reshape(-1, len(MEASURES))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(rows))],
                                             names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), body().alias("text")).mapInArrow(of, "doc_id long, score double")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of all documents; a quarter of the labels is held out for measuring accuracy."""
    docs, held_out = documents(spark, tables_dir), fold(4) == 2
    model = train(docs, read_table(spark, tables_dir, "labels"), ~held_out)
    return score(docs, model).select("doc_id", held_out.alias("held_out"), "score",
                                     (F.col("score") >= 0.7).cast("int").alias("predicted"))
