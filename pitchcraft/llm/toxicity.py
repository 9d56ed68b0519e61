"""Toxicity of texts whose insults may be disguised.

Disguised writing is read as a noisy channel: someone meant plain letters and
wrote digits or signs for some (``1d1ot``, ``a$$``), spaced them out (``i d i o t``) or
repeated them (``idiooot``).  Every suspicious stretch becomes a lattice of the
letters and word edges that may be meant, and a Viterbi search under a character language
model, counted over the whole corpus, finds the likeliest plain spelling.  The
restored text is then scored with the words and word beginnings that mark toxic
texts in the labelled documents.
"""

from __future__ import annotations

import heapq
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchcraft.llm.frames import body, documents, materialise, slices
from pitchcraft.llm.near_copies import near_copies
from pitchcraft.llm.quality import fold, labelled_sample
from pitchcraft.storage import read_table

# What signs and digits may stand for; a star stands for any letter.
MEANT = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
         "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "*": "abcdefghijklmnopqrstuvwxyz"}
EDGE, OTHER, SYMBOLS = 26, 27, 28       # a to z, the edge of a word, any other letter
GAPS = " .-_*"
SIGN = r"(?:[^\W_]|[@$!|+*])"            # what a disguised word is written with
SUSPECT = re.compile(
    r"(?<![^\W_])(?<![@$!|+*])(?:"
    r"(?P<spaced>(?:[^\W_]|[@$!|+])(?:[ .\-_*]{1,2}(?:[^\W_]|[@$!|+])(?![^\W_]|[@$|+])){2,}+)"
    r"|(?=[^\W013457-9_]*+[013457-9@$!|+*])(?=[\d@$!|+*]*+[^\W\d_])" + SIGN + "++"        # letters mixed with signs
    r"|(?=[^\W_]*?([^\W\d_])\2\2)" + SIGN + "++)", re.I)                                  # a letter held down
WORD = re.compile(r"[^\W\d_]{3,}")
BEGINNINGS = (4, 5, 6)


def _symbols() -> np.ndarray:
    found = np.full(256, EDGE, np.int64)
    found[128:] = OTHER
    found[97:123] = found[65:91] = np.arange(26)
    return found


def letter_counts(docs: DataFrame) -> DataFrame:
    """How often each run of four symbols occurs in all texts: ``gram, times``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, symbols = np.zeros(SYMBOLS ** 4, np.int64), _symbols()
        for batch in slices(batches, "text"):
            s = symbols[np.frombuffer("\n".join(batch.column("text").to_pylist()).encode("utf-8", "replace"), np.uint8)]
            total += np.bincount(((s[:-3] * SYMBOLS + s[1:-2]) * SYMBOLS + s[2:-1]) * SYMBOLS + s[3:],
                                 minlength=len(total)) if len(s) > 3 else 0
        grams = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(grams), pa.array(total[grams])], names=["gram", "times"])

    return (docs.select(body().alias("text")).mapInArrow(count, "gram long, times long")
            .groupBy("gram").agg(F.sum("times").alias("times")))


def lattice(written: str, spaced: bool) -> list[list[tuple[int, float, int | None, str]]]:
    """What each character may mean: the place after it, a price, and the symbol and text meant, if any."""
    steps, before, run = [], "", 0
    signs = [0] * (len(written) + 1)                    # where the digits and signs from here on end
    for i in range(len(written) - 1, -1, -1):
        plain = written[i].isalpha() or spaced and written[i] in GAPS
        signs[i] = i if plain else max(i + 1, signs[i + 1])
    for i, c in enumerate(written):
        run = run + 1 if c == before else 1
        before = c
        if spaced and c in GAPS:                        # between two letters or between two words
            steps.append([(i + 1, 0.0, None, ""), (i + 1, 0.0, EDGE, " ")])
            continue
        price = (0.0 if c not in MEANT else 2.5 if c == "*" else 1.0) + (2.0 if run > 2 else 0.0)
        own = [(i + 1, price, ord(x) - 97 if "a" <= x <= "z" else OTHER, x) for x in MEANT.get(c, c if c.isalpha() else "")]
        if run > 1 and written.startswith(3 * c, i + 1 - run):          # the same letter held down
            own.append((i + 1, 0.1 if run > 2 else 1.5, None, ""))
        if signs[i] > i:                                # no letters, but a number, punctuation or decoration
            rest = written[i:signs[i]]
            usual = c in "*|+" if i == 0 else signs[i] == len(written) and (len(rest) > 2 or c not in "@$")
            own.append((signs[i], 3.0 if usual else 8.0, EDGE, rest))
        steps.append(own)
    return steps


class Speller:
    """Finds the plain spelling behind disguised stretches of a text."""

    def __init__(self, grams: np.ndarray, times: np.ndarray):
        counts = np.zeros(SYMBOLS ** 4, np.float32)
        counts[grams] = times
        counts = counts.reshape(-1, SYMBOLS)
        shorter = counts.reshape(SYMBOLS, SYMBOLS ** 2, SYMBOLS).sum(0)
        shorter = (shorter + 0.05) / (shorter.sum(1, keepdims=True) + 0.05 * SYMBOLS)
        backed = np.tile(shorter, (SYMBOLS, 1))
        self.costs = -np.log((counts + 4 * backed) / (counts.sum(1, keepdims=True) + 4))
        self.seen: dict[str, str] = {}

    def plain(self, text: str) -> str:
        """The text with its suspicious stretches restored, in lower case."""
        return SUSPECT.sub(self._restored, text.lower())

    def _restored(self, match: re.Match) -> str:
        written = match.group()
        found = self.seen.get(written)
        if found is None:
            spaced = match["spaced"] is not None
            found = written if spaced and not any(map(str.isalpha, written)) else self.decode(written, spaced)
            if len(self.seen) < 1 << 16:
                self.seen[written] = found
        return found

    def decode(self, written: str, spaced: bool) -> str:
        """The cheapest path through the lattice; a state is the last three symbols meant.

        The search takes up paths in the order of their cost.  So it needs to drop
        none, and it looks only at those cheaper than the spelling it finds.
        """
        steps = lattice(written, spaced)
        start = (EDGE * SYMBOLS + EDGE) * SYMBOLS + EDGE
        paths, done, made = [(0.0, 0, 0, start, None)], set(), 0
        while True:
            cost, _, at, state, meant = heapq.heappop(paths)
            if at > len(written):
                break
            if (at, state) in done:
                continue
            done.add((at, state))
            if at == len(written):
                end = 0.0 if state % SYMBOLS == EDGE else self.costs.item(state, EDGE)
                heapq.heappush(paths, (cost + end, made := made + 1, at + 1, state, meant))
                continue
            for to, price, symbol, x in steps[at]:
                made += 1
                if symbol is None:
                    heapq.heappush(paths, (cost + price, made, to, state, meant))
                elif symbol == EDGE == state % SYMBOLS:         # still between words
                    heapq.heappush(paths, (cost + price, made, to, state, (meant, x)))
                else:
                    after = state % SYMBOLS ** 2 * SYMBOLS + symbol
                    heapq.heappush(paths, (cost + price + self.costs.item(state, symbol), made, to, after, (meant, x)))
        found = []
        while meant:
            meant, x = meant
            found.append(x)
        return "".join(reversed(found))


def terms(plain: str) -> Iterator[list[str]]:
    """For each distinct word of a restored text, the word and its beginnings."""
    for word in set(WORD.findall(plain)):
        yield [word, *(word[:n] + "*" for n in BEGINNINGS if len(word) > n)]


@dataclass
class ToxicityModel:
    speller: Speller
    weights: dict[str, float]
    base: float

    def score(self, text: str) -> float:
        """The probability that a text is toxic."""
        known = self.weights
        odds = self.base + sum(max(known.get(t, 0.0) for t in own) for own in terms(self.speller.plain(text)))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))


def train(docs: DataFrame, labels: DataFrame, usable: Column, most_rows: int = 20_000) -> ToxicityModel:
    """Counts letters over all documents and toxic terms over at most ``most_rows`` labelled ones.

    A term counts if it is seen so much more often in toxic texts that chance
    would not bring up even one such term; a beginning must also be rare in other
    texts, as it covers words that nobody has labelled.  Near copies would count the words of
    one text many times, so of each group of them one text counts for each label.
    """
    counts = letter_counts(docs).toPandas()         # at most 28 ** 4 rows, however large the corpus
    speller = Speller(counts["gram"].to_numpy(), counts["times"].to_numpy())
    sample = labelled_sample(labels, "toxic", usable, most_rows)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [Counter(), Counter()]
        for batch in batches:
            for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist(), strict=True):
                found[label].update({t for own in terms(speller.plain(text)) for t in own})
                found[label][""] += 1
        # A term that a task meets in no toxic text matters only if another task does.
        names = list(found[0].keys() | found[1].keys())
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), *(pa.array([f[n] for n in names], pa.int64()) for f in found)],
                                         names=["term", "clean", "toxic"])

    known = materialise(docs.select("doc_id", body().alias("text")).join(F.broadcast(sample), "doc_id")
                        .select(F.monotonically_increasing_id().alias("doc_id"), "text", "label"), "toxic-sample")
    # Texts without words are one group.
    groups = near_copies(known).select("doc_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).alias("group"))
    seen = (known.join(groups, "doc_id").groupBy("label", "group").agg(F.min("doc_id").alias("doc_id")).select("doc_id")
            .join(known, "doc_id").select("text", "label")
            .mapInArrow(count, "term string, clean long, toxic long")
            .groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))
    seen = materialise(seen.filter("term = '' OR toxic + clean >= 4"), "toxic-terms")
    whole = seen.filter("term = ''").first()
    clean, toxic = (whole["clean"], whole["toxic"]) if whole else (0, 0)
    if not clean or not toxic:
        return ToxicityModel(speller, {}, 0.0 if clean == toxic else -3.0 if clean else 3.0)
    share = toxic / (clean + toxic)
    # Three times the share of toxic texts can be more than all; halfway to all is then enough.
    own = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    surprise = F.col("toxic") * F.log(own / share)      # least log odds against chance
    marked = seen.filter((F.col("term") != "") & (own > F.when(F.col("term").endswith("*"), 0.95).otherwise(min(3 * share, (1 + share) / 2)))
                         & (surprise > math.log(seen.count() + 1) + 2)).collect()
    weights = {r["term"]: math.log((r["toxic"] + 0.5) / (toxic + 1)) - math.log((r["clean"] + 0.5) / (clean + 1))
               for r in marked}
    return ToxicityModel(speller, weights, math.log(share / (1 - share)) - 1.0)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score`` of every row; NULL texts count as empty; other columns are ignored."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.score(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.float64())],
                                             names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), body().alias("text")).mapInArrow(of, "doc_id long, score double")


def without_toxic(docs: DataFrame, model: ToxicityModel, most: float = 0.5) -> DataFrame:
    """The rows, with all their columns, whose text scores below ``most``."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([model.score(t or "") < most for t in batch.column("text").to_pylist()], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents; a fifth of the labels is held out for measuring accuracy."""
    docs, held_out = documents(spark, tables_dir), fold(5) == 0
    model = train(docs, read_table(spark, tables_dir, "labels"), ~held_out)
    return score(docs, model).select("doc_id", held_out.alias("held_out"), "score",
                                     (F.col("score") >= 0.5).cast("int").alias("predicted"))
