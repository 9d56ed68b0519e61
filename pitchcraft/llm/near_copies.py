"""Near copies: texts whose sets of word shingles are similar, found by PartEnum signatures.

Sets are dealt into bands by size, so that only neighbouring bands can hold
similar sets.  In a band, similar sets differ in at most ``k`` elements.  The
shingles are split into groups and every group into three parts: with few enough
differences for the number of groups, some group has at most one, which leaves
two of its parts alike.  The hashes of all pairs of parts are the signatures,
and similar sets share one of them for certain.  Sets so small that they may differ in
one or two shingles only have the hashes of what is left without any one or two.

Large sets that are similar share more than one signature.  If they share ``r`` at least,
each can do without its ``r - 1`` most common ones, as the rarest that they share stays.
So a passage that many texts quote does not bring all of these together.

Sets that share a signature are compared exactly.  Each first meets a few likely
partners: for some random orders, one of the sets with the same least shingle.  The
links found join sets into groups; after that only sets in different groups still
need comparing, so a large group of copies never yields all its pairs.  Two sets meet at
the first signature that they share, not at every one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchcraft.llm.frames import body, broadcast_if_small, discard, documents, materialise, slices
from pitchcraft.llm.links import components

WORDS = 5
PART_SIGNATURES = 3_000_000         # signatures compared in one task
MOST_SPARED = (1 << 15) - 1
SKETCH_WORDS = 8
FIRST_SIGNATURES = 16               # of each set, known at all its others
FEW_DIFFERENCES = 2                 # sets that may differ in no more have too few shingles for parts
ORDERS = np.random.default_rng(9).integers(0, 1 << 63, 16, np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


class Shingler:
    """Hashes the distinct word shingles of many texts at once.

    Words are runs of bytes without ASCII white space, with A to Z in lower case.
    A text with fewer words than a shingle has is one shingle; one without words
    has none.
    """

    def __init__(self):
        draw = np.random.default_rng(5)
        self.values = draw.integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
        self.factors = draw.integers(0, 1 << 63, (WORDS, WORDS), np.uint64) * np.uint64(2) + np.uint64(1)
        self.space = np.zeros(256, bool)
        self.space[[9, 10, 11, 12, 13, 32]] = True
        self.powers = np.ones(1, np.uint64)

    def sets(self, texts: list[str]) -> list[np.ndarray]:
        raws = [t.encode("utf-8", "replace").lower() for t in texts]
        codes = np.frombuffer(b"\n".join(raws) + b"\n", np.uint8)
        ends = np.cumsum([len(r) + 1 for r in raws])
        gap = self.space[codes]
        edges = np.flatnonzero(np.diff(gap, prepend=True))      # words begin and end in turn
        begins, stops = edges[::2], edges[1::2]
        if not len(begins):
            return [np.empty(0, np.uint64)] * len(texts)
        sizes = stops - begins
        if sizes.max() > len(self.powers):
            self.powers = np.multiply.accumulate(np.full(sizes.max(), 0x9E3779B97F4A7C15, np.uint64))
        solid = codes[~gap]
        firsts = np.cumsum(sizes) - sizes
        words = _mixed(np.add.reduceat(
            self.values[solid] * self.powers[np.arange(len(solid)) - np.repeat(firsts, sizes)], firsts))
        cuts = np.searchsorted(begins, ends)
        runs = np.zeros(max(0, len(words) - WORDS + 1), np.uint64)
        for j in range(WORDS):
            runs += words[j:j + len(runs)] * self.factors[-1, j]
        runs = _mixed(runs)
        found = []
        for a, b in zip(np.concatenate([[0], cuts[:-1]]).tolist(), cuts.tolist(), strict=True):
            if b - a >= WORDS:
                found.append(np.unique(runs[a:b - WORDS + 1]))
            else:
                found.append(_mixed((words[a:b] * self.factors[b - a - 1, :b - a]).sum(keepdims=True)) if b > a
                             else np.empty(0, np.uint64))
        return found


def set_name(shingles: np.ndarray) -> int:
    """A signed 64-bit name that equal sets share."""
    return int(_mixed(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64).astype(np.int64))


def sketch(shingles: np.ndarray) -> np.ndarray:
    """For each of 512 classes of shingles, whether the set has an odd number: sets that differ
    in ``d`` elements differ in at most ``d`` classes."""
    odd = np.bincount((shingles >> np.uint64(7) & np.uint64(64 * SKETCH_WORDS - 1)).astype(np.int64),
                      minlength=64 * SKETCH_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def cell_counts(shingles: np.ndarray) -> np.ndarray:
    """How many shingles fall into each of a power of two of cells, two to four on average, 255 at most.

    Sets that differ in ``d`` elements differ by at most ``d`` over all cells.
    """
    cells = max(64, 1 << max(0, len(shingles).bit_length() - 2))
    return np.bincount((shingles >> np.uint64(20) & np.uint64(cells - 1)).astype(np.int64), minlength=cells).clip(max=255).astype(np.uint8)


def cells_apart(a: bytes, b: bytes) -> int:
    """The difference over all cells of two sets, the finer of which is added up to the cells of the other."""
    x, y = (np.frombuffer(c, np.uint8).astype(np.int64) for c in (a, b))
    cells = min(len(x), len(y))
    return int(np.abs(x.reshape(-1, cells).sum(0) - y.reshape(-1, cells).sum(0)).sum())


def least_shingles(shingles: np.ndarray) -> list[int]:
    """The least shingle in each of a few random orders, which similar sets mostly share."""
    return [int((shingles * order).min().astype(np.int64)) for order in ORDERS] if len(shingles) else []


class Signatures:
    """PartEnum signatures for sets whose shared part is at least ``percent`` of all they hold."""

    def __init__(self, percent: int):
        self.percent = percent
        self.tops = [1]
        while self.tops[-1] < 1 << 40:
            self.tops.append(math.ceil(max(self.tops[-1] + 1, self.tops[-1] * 100 / percent)))

    def differences(self, sizes: np.ndarray) -> np.ndarray:
        """The most elements in which two similar sets differ that hold ``sizes`` together."""
        return sizes * (100 - self.percent) // (100 + self.percent)

    def groups(self, band: np.ndarray) -> np.ndarray:
        """How many groups the shingles are split into in a band: more than may hold two differences."""
        most = self.differences(2 * np.array(self.tops)[band])
        return np.where(most > FEW_DIFFERENCES, np.ceil((most + 1) * 0.575).astype(np.int64) + 1, 0)

    def of(self, sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All signatures of all sets, whose each is (twice the set's position, plus one in the
        upper of its two bands), and how many of its signatures each set can do without in either band."""
        sizes = np.array([len(s) for s in sets], np.int64)
        own = np.searchsorted(self.tops, sizes)
        shingles = np.concatenate([*sets, np.empty(0, np.uint64)])
        who = np.repeat(np.arange(len(sets)), sizes)
        values, owners, spare = [], [], np.zeros((len(sets), 2), np.int64)
        for up in (0, 1):
            *large, spare[:, up] = self._band(shingles, who, own + up, len(sets), sizes)
            for found, at in (large, self._short(sets, own + up, sizes)):
                values.append(found)
                owners.append(2 * at + up)
        return np.concatenate(values), np.concatenate(owners), spare

    def _short(self, sets: list[np.ndarray], bands: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Signatures of sets that hardly differ: their hash without each choice of as many shingles as may differ."""
        most = self.differences(2 * np.array(self.tops)[bands])
        found, owners = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        few = np.flatnonzero((most > 0) & (most <= FEW_DIFFERENCES) & (sizes > 0))
        for size, band in set(zip(sizes[few].tolist(), bands[few].tolist(), strict=True)):
            own = few[(sizes[few] == size) & (bands[few] == band)]
            values = _mixed(np.stack([sets[i] for i in own]) ^ np.uint64(0xA0761D6478BD642F))
            whole = values.sum(1, dtype=np.uint64) + np.uint64(band)
            for left_out in range(int(most[own[0]]) + 1):
                for choice in combinations(range(size), left_out):
                    found.append(_mixed(whole - values[:, list(choice)].sum(1, dtype=np.uint64)))
                    owners.append(own)
        return np.concatenate(found), np.concatenate(owners)

    def _band(self, shingles: np.ndarray, who: np.ndarray, bands: np.ndarray, count: int,
              sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        groups = np.where(sizes > 0, self.groups(bands), 0)
        partner = np.minimum(np.array(self.tops)[bands], sizes * 100 // self.percent)
        most = self.differences(sizes + partner)
        used = groups[who] > 0
        shingles, who = shingles[used], who[used]
        if not len(who):
            return np.empty(0, np.uint64), np.empty(0, np.int64), np.zeros(count, np.int64)
        mixed = _mixed(shingles + np.uint64(0x632BE59BD9B4E019))
        first = np.cumsum(groups) - groups
        group = ((mixed >> np.uint64(32)) * groups[who].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        cell = 3 * (first[who] + group) + (mixed & np.uint64(0xFFFFFF)).astype(np.int64) % 3
        total = int(groups.sum())
        value = _mixed(shingles ^ np.uint64(0xD6E8FEB86659FD93))
        halves = [np.bincount(cell, (value >> np.uint64(s) & np.uint64(0xFFFFFFFF)).astype(np.float64), 3 * total)
                  .astype(np.uint64) for s in (0, 32)]
        sums = (halves[0] + (halves[1] << np.uint64(32))).reshape(total, 3)
        held = np.bincount(cell, minlength=3 * total).reshape(total, 3)
        owner = np.repeat(np.arange(count), groups)
        # If enough groups have shingles in two parts, a similar set shares a signature that is
        # not of empty parts; otherwise the set also emits those of empty parts.
        good = np.bincount(owner, (held > 0).sum(1) > 1, count).astype(np.int64)
        poor = good <= most // 2            # these may all have two differences or more
        # Of a good group's three signatures the first difference leaves one, the second none.
        common = np.maximum(2 * good - most, 3 * good - 2 * most)
        place = _mixed(((np.arange(total) - first[owner]) * 64 + bands[owner]).astype(np.uint64) + np.uint64(1))
        pairs = sums.sum(1, keepdims=True, dtype=np.uint64) - sums
        signatures = _mixed(pairs + place[:, None] * np.array([3, 5, 7], np.uint64))
        kept = (held.sum(1, keepdims=True) > held) | poor[owner][:, None]
        return signatures[kept], np.repeat(owner, 3).reshape(total, 3)[kept], np.where(groups > 0, common - 1, 0).clip(0)


def shingle_sets(docs: DataFrame) -> DataFrame:
    """``doc_id``, size, name, sketch and least shingles of every row's set."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        for batch in slices(batches, "text"):
            sets = shingler.sets(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([set_name(s) for s in sets], pa.int64()),
                 pa.array([sketch(s) for s in sets], pa.list_(pa.int64())),
                 pa.array([least_shingles(s) for s in sets], pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "name", "sketch", "least"])

    return docs.select(F.col("doc_id").cast("long"), body().alias("text")).mapInArrow(
        of, "doc_id long, n_shingles long, name long, sketch array<long>, least array<long>")


def shared_signatures(docs: DataFrame, percent: int, parts: int) -> DataFrame:
    """Which sets share a signature with others, without the common ones that a set can spare: ``signature, name``."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, signatures, seen = Shingler(), Signatures(percent), set()
        for batch in slices(batches, "text"):
            sets = {set_name(s): s for s in shingler.sets(batch.column("text").to_pylist()) if len(s)}
            sets = {n: s for n, s in sets.items() if n not in seen}     # copies of a set need no second round
            if len(seen) < 1 << 18:
                seen.update(sets)
            values, who, spare = signatures.of(list(sets.values()))
            names = np.repeat(np.fromiter(sets, np.int64, len(sets)), 2)
            spare = (2 * spare.clip(max=MOST_SPARED) + [0, 1]).ravel().astype("<u2")      # the last bit tells the band
            part = (values % np.uint64(parts)).astype(np.uint32)
            order = np.argsort(part, kind="stable")
            cuts = np.flatnonzero(np.diff(part[order], prepend=-1))
            values, who = (values[order] >> np.uint64(32)).astype("<u4"), who[order].astype("<u4")
            rows = []
            for a, b in zip(cuts.tolist(), [*cuts[1:].tolist(), len(order)], strict=False):
                own, at = np.unique(who[a:b], return_inverse=True)
                rows.append({"part": int(part[order[a]]), "signatures": values[a:b].tobytes(),
                             "who": at.astype("<u2" if len(own) <= 1 << 16 else "<u4").tobytes(),
                             "names": names[own].tobytes(), "spare": spare[own].tobytes()})
            if rows:
                yield pa.RecordBatch.from_pylist(rows, pa.schema([("part", pa.int32()), ("signatures", pa.binary()),
                                                                  ("who", pa.binary()), ("names", pa.binary()), ("spare", pa.binary())]))

    def match(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        values = np.concatenate([np.frombuffer(r["signatures"], "<u4") for r in rows])
        who = [np.frombuffer(r["who"], f"<u{len(r['who']) // (len(r['signatures']) // 4)}") for r in rows]
        names, spare = (np.concatenate([np.frombuffer(r[c], t)[w] for r, w in zip(rows, who, strict=True)])
                        for c, t in (("names", np.int64), ("spare", "<u2")))
        order = np.argsort(values)
        same = np.diff(values[order]) == 0
        order = order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]
        order = order[np.lexsort((spare[order], names[order], values[order]))]
        values, names, spare = values[order], names[order], spare[order]
        new = np.concatenate([[True], (np.diff(values) != 0) | (np.diff(names) != 0) | (np.diff(spare) != 0)])[:len(values)]
        values, names, spare = values[new], names[new], spare[new]
        starts = np.flatnonzero(np.diff(values.astype(np.int64), prepend=-1))
        sizes = np.diff(starts, append=len(values))
        sets = np.repeat(sizes, sizes)
        signature = values.astype(np.int64) << 24 | rows[0]["part"]
        return pa.table([pa.array(x[sets > 1]) for x in (signature, names, spare.astype(np.int32), sets.astype(np.int32))],
                        names=["signature", "name", "spare", "sets"])

    packed = docs.select(body().alias("text")).mapInArrow(
        emit, "part int, signatures binary, who binary, names binary, spare binary")
    common_first = Window.partitionBy("name", "spare").orderBy(F.desc("sets"), "signature")
    return (packed.groupBy("part").applyInArrow(match, "signature long, name long, spare int, sets int")
            .withColumn("place", F.row_number().over(common_first)).filter(F.col("place") > F.shiftright("spare", 1))
            .select("signature", "name"))


def similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those pairs ``a, b`` whose sets hold at least ``percent`` of their union in common.

    Most pairs are told apart by their cell counts, so few whole sets travel.
    """

    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = [cells_apart(x, y) for x, y in zip(batch.column("x").to_pylist(), batch.column("y").to_pylist(), strict=True)]
            size = batch.column("size").to_numpy()
            yield batch.select(["a", "b"]).filter(pa.array(np.array(apart, np.int64) * (100 + percent) <= (100 - percent) * size))

    def similar(shingles: list[bytes]) -> bool:
        x, y = (np.frombuffer(s, np.uint64) for s in shingles)
        common = len(x) + len(y) - len(np.unique(np.concatenate([x, y])))
        return 100 * common >= percent * (len(x) + len(y) - common)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, met = None, {}            # the sets of one pair come one after the other
        for batch in batches:
            found = []
            for *own, name, shingles in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "name", "shingles")), strict=True):
                if own != pair:
                    pair, met = own, {}
                if name not in met:
                    met[name] = shingles
                    if len(met) == 2 and similar(list(met.values())):
                        found.append(own)
            yield pa.RecordBatch.from_arrays([pa.array([p[i] for p in found], pa.int64()) for i in (0, 1)], names=["a", "b"])

    def cells(side: str, size: str, held: str) -> DataFrame:
        return sets.select(F.col("name").alias(side), F.col("size").alias(size), F.col("cells").alias(held))

    near = broadcast_if_small(materialise(pairs.join(cells("a", "n", "x"), "a").join(cells("b", "m", "y"), "b")
                       .select("a", "b", "x", "y", (F.col("n") + F.col("m")).alias("size"))
                       .mapInArrow(possible, "a long, b long").withColumn("name", F.explode(F.array("a", "b"))), "near-copies-pairs"))
    return (near.join(sets.select("name", "shingles"), "name")
            .repartition("a", "b").sortWithinPartitions("a", "b").mapInArrow(compare, "a long, b long"))


def _may_be_similar(percent: int) -> Column:
    """False for sets ``a`` and ``b`` whose sizes or sketches differ too much to be similar."""
    apart = sum((F.bit_count(F.col(f"a.s{i}").bitwiseXOR(F.col(f"b.s{i}"))) for i in range(SKETCH_WORDS)), F.lit(0))
    return ((100 * F.least("a.size", "b.size") >= percent * F.greatest("a.size", "b.size"))
            & (apart * (100 + percent) <= (100 - percent) * (F.col("a.size") + F.col("b.size"))))


def with_firsts(shared: DataFrame) -> DataFrame:
    """Adds to every ``signature, name`` the set's lowest signatures, ``firsts``."""
    own = Window.partitionBy("name")
    return (shared.withColumn("place", F.row_number().over(own.orderBy("signature")))
            .withColumn("firsts", F.collect_list(F.when(F.col("place") <= FIRST_SIGNATURES, F.col("signature"))).over(own))
            .drop("place"))


def meetings(left: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` of sets in different groups that share a signature and may be similar.

    Each pair comes at the lowest signature that its sets share; at a higher one only if
    no lower one that they share is among the ``firsts`` of both.
    """
    a, b = left.alias("a"), left.alias("b")
    lowest = F.array_min(F.array_intersect("a.firsts", "b.firsts"))
    return (a.join(b, (F.col("a.signature") == F.col("b.signature")) & (F.col("a.name") < F.col("b.name"))
                   & (F.col("a.component") != F.col("b.component")) & _may_be_similar(percent)
                   & F.coalesce(lowest >= F.col("a.signature"), F.lit(True)))
            .select(F.col("a.name").alias("a"), F.col("b.name").alias("b")))


def near_copies(docs: DataFrame, percent: int = 75) -> DataFrame:
    """The groups of documents that links between near copies connect.

    Two documents link when the distinct five-word shingles that they share are at
    least ``percent`` of those that either has.  Returns ``doc_id, n_shingles,
    component_id`` for every row, the last being the smallest ``doc_id`` of its
    group.  Texts without words, and rows without a ``doc_id``, stand alone; rows
    that share a ``doc_id`` are linked through it only if their texts are.  Other
    columns are ignored.
    """
    found = materialise(shingle_sets(docs), "near-copies-sets")
    total = found.agg(F.sum("n_shingles")).first()[0] or 0
    shared = materialise(shared_signatures(docs, percent, max(1, math.ceil(1.3 * total / PART_SIGNATURES))),
                         "near-copies-signatures")
    nodes = found.filter("n_shingles > 0").groupBy("name").agg(
        F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("size"), F.first("sketch").alias("sketch"),
        F.first("least").alias("least"))
    nodes = materialise(nodes.join(shared.select("name").distinct(), "name", "left_semi"), "near-copies-nodes")

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        for batch in slices(batches, "text"):
            sets = shingler.sets(batch.column("text").to_pylist())
            right = [i for i, (s, n) in enumerate(zip(sets, batch.column("name").to_pylist(), strict=True)) if set_name(s) == n]
            yield pa.RecordBatch.from_arrays([batch.column("name").take(pa.array(right, pa.int64())),
                                              pa.array([len(sets[i]) for i in right], pa.int64()),
                                              pa.array([cell_counts(sets[i]).tobytes() for i in right], pa.binary()),
                                              pa.array([sets[i].tobytes() for i in right], pa.binary())],
                                             names=["name", "size", "cells", "shingles"])

    wanted = materialise(nodes.select("doc_id", "name"), "near-copies-wanted")
    sets = materialise(docs.select(F.col("doc_id").cast("long").alias("doc_id"), body().alias("text"))
                       .join(broadcast_if_small(wanted), "doc_id").select("name", "text")
                       .mapInArrow(full, "name long, size long, cells binary, shingles binary"), "near-copies-shingles")
    sketches = nodes.select("name", "size", *[F.col("sketch")[i].alias(f"s{i}") for i in range(SKETCH_WORDS)])
    likely = nodes.select("name", F.posexplode("least").alias("order", "least"))
    first = likely.groupBy("order", "least").agg(
        F.min_by("name", F.xxhash64("name", "order")).alias("first"), F.count("*").alias("n")).filter("n > 1")
    partners = (likely.join(first, ["order", "least"]).filter("name <> first").select("name", "first").distinct()
                .join(sketches, "name").alias("a").join(sketches.alias("b"), F.col("a.first") == F.col("b.name"))
                .filter(_may_be_similar(percent)).select(F.col("a.name").alias("a"), F.col("b.name").alias("b")))
    links = materialise(similar_pairs(partners, sets, percent), "near-copies-links")
    # Sets of different groups that share a signature are still to be compared.
    groups = components(links)
    grouped = shared.join(groups.withColumnRenamed("id", "name"), "name", "left").select(
        "signature", "name", F.coalesce("component", "name").alias("component")).repartition("signature")
    # Near copies share many signatures with the same members, of which one is enough.
    members = [F.count("*").alias("n"), F.min("name").alias("low"), F.max("name").alias("high"),
               F.bit_xor(F.xxhash64("name")).alias("all")]
    mixed = (grouped.groupBy("signature").agg((F.min("component") < F.max("component")).alias("mixed"), *members)
             .filter("mixed").groupBy("n", "low", "high", "all").agg(F.min("signature").alias("signature")))
    left = materialise(with_firsts(grouped.join(mixed.select("signature"), "signature", "left_semi"))
                       .join(sketches, "name"), "near-copies-open")
    more = materialise(similar_pairs(meetings(left, percent).distinct(), sets, percent), "near-copies-links")
    discard(shared, nodes, wanted, sets, left)
    groups = components(links.unionByName(more))
    discard(links, more)
    classes = materialise(found.join(groups.withColumnRenamed("id", "name"), "name", "left").select(
        "doc_id", "n_shingles", F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(),
                                       F.coalesce("component", "name")).alias("class")), "near-copies-classes")
    heads = materialise(classes.filter("class IS NOT NULL").groupBy("class").agg(F.min("doc_id").alias("head"), F.count("*").alias("n"))
                        .filter("n > 1").drop("n"), "near-copies-heads")
    discard(found, groups)
    return classes.join(heads, "class", "left").select(
        "doc_id", "n_shingles", F.coalesce("head", "doc_id").alias("component_id"))


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with the group of near copies that each belongs to."""
    return near_copies(documents(spark, tables_dir))
