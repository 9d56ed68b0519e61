"""Vector codes, fill-in-middle and fingerprints against brute force and round trips.

All texts and vectors in this module are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from pitchcraft.llm import fingerprints, infilling, vector_codes

ODD = [None, "", " ", "one", "ONE", "one two", "don't  stop\n\n now", "日本 text é", "é" * 60, "ab" * 3000, "x y " * 500,
       "with <P> in it", "ends in <", "a" * 5000 + "1" + "b" * 5000]


def _texts():
    rng = random.Random(6)
    words = ["".join(rng.choice("aeiounrst,-") for _ in range(rng.randrange(2, 8))) for _ in range(300)]
    shared = " ".join(rng.choice(words) for _ in range(1500))
    return dict(enumerate(ODD + ODD[:6] + [" ".join(rng.choice(words) for _ in range(rng.randrange(1, 400))) + " " + shared * (i % 2)
                                           for i in range(60)]))


def _docs(spark, texts):
    """With columns whose names the operators also use."""
    return spark.createDataFrame([(i, t, i, "x") for i, t in texts.items()], "doc_id long, text string, n int, place string").repartition(4)


def test_fill_in_middle(spark):
    texts = _texts()
    found = infilling.fill_in_middle(_docs(spark, texts)).withColumn("restored", infilling.restored(F.col("output"), F.col("form"))).collect()
    assert len(found) == len(texts) and {r["form"] for r in found} == {"plain", "psm", "spm"}
    for r in found:
        text = texts[r["doc_id"]] or ""
        tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]", text, re.DOTALL)
        h = [int(hashlib.sha256(f"1:{r['doc_id']}".encode()).hexdigest()[i:i + 8], 16) for i in (0, 8, 16, 24)]
        a, b = sorted((h[0] % (len(tokens) + 1), h[1] % (len(tokens) + 1)))
        prefix, middle, suffix = ("".join(x) for x in (tokens[:a], tokens[a:b], tokens[b:]))
        if not text or "<P>" in text or h[2] % 100 >= 90:
            want = ("plain", None, None, text)
        elif h[3] % 100 < 20:
            want = ("spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}")
        else:
            want = ("psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}")
        assert (r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"], r["restored"]) == (len(tokens), *want, text)


def test_shared_passages_are_counted_once():
    rng = random.Random(1)
    passage = bytes(rng.choice(b"etaoin shrdlu") for _ in range(60_000))
    counter = infilling.TokenCounter()
    counter.count(b"one beginning " + passage)
    known = set(counter.known)
    counter.count(b"another, longer beginning " + passage)
    assert len(known) > 20 and len(set(counter.known) - known) <= 2


def _fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes))


def _groups(values):
    group = {i: i for i in values}
    for i, j in itertools.combinations(values, 2):
        if group[i] != group[j] and (values[i] ^ values[j]).bit_count() <= 3:
            a, b = sorted((group[i], group[j]))
            group = {k: a if g == b else g for k, g in group.items()}
    return group


def test_fingerprints_of_texts(spark):
    texts = _texts()
    values = {i: _fingerprint(t) for i, t in texts.items()}
    found = {r["doc_id"]: (r["fingerprint"] % (1 << 64), r["component_id"]) for r in fingerprints.near_fingerprints(_docs(spark, texts)).collect()}
    assert found == {i: (values[i], g) for i, g in _groups(values).items()}


@pytest.mark.parametrize("crowd", [5, fingerprints.CROWD])
def test_all_fingerprints_within_three_bits_are_linked(spark, crowd):
    """Chains and crowds of values that differ in one to five bits, some of them only in one segment."""
    rng = random.Random(crowd)
    values = [0, (1 << 64) - 1]
    for _ in range(12):
        own = rng.getrandbits(64)
        for _ in range(rng.choice([2, 10, 60])):
            values.append(own)
            near = rng.randrange(64)
            own ^= sum({1 << (rng.randrange(64) if rng.random() < 0.7 else (near + rng.randrange(6)) % 64) for _ in range(rng.randrange(1, 6))})
    values = list(dict.fromkeys(values))
    rows = spark.createDataFrame([(v - (1 << 64) if v >> 63 else v,) for v in values], "fingerprint long")
    group = {v: v for v in values}
    for a, b in ((r["a"] % (1 << 64), r["b"] % (1 << 64)) for r in fingerprints.linked(rows, crowd).collect()):
        assert (a ^ b).bit_count() <= 3
        low, high = sorted((group[a], group[b]))
        group = {k: low if g == high else g for k, g in group.items()}
    want = _groups(dict(enumerate(values)))
    assert len(set(group.values())) == len(set(want.values()))
    assert all(group[values[i]] == group[values[g]] for i, g in want.items())


def _codes(vectors, parts=16):
    """Plain version: whole numbers, nearest entries by comparing all, means rounded down."""
    kept = {i: np.floor(256 * np.array(v, np.float64)).astype(int).reshape(parts, -1) for i, v in sorted(vectors.items())
            if v and all(x is not None and np.isfinite(x) for x in v)}
    points = np.array(list(kept.values()))
    books = points[:64].copy()

    def assign():
        apart = ((points[:, None] - books) ** 2).sum(-1)
        return apart.argmin(1), apart.min(1)

    for _ in range(2):
        nearest, _ = assign()
        for p in range(parts):
            for e in range(len(books)):
                if (nearest[:, p] == e).any():
                    books[e, p] = points[nearest[:, p] == e, p].sum(0) // (nearest[:, p] == e).sum()
    nearest, distance = assign()
    digest = hashlib.sha256(",".join(map(str, books.transpose(1, 0, 2).ravel())).encode()).hexdigest()
    return {i: (bytes(c.tolist()), d) for i, c, d in zip(kept, nearest, distance.sum(1).tolist(), strict=True)}, digest


@pytest.mark.parametrize(("count", "length"), [(400, 64), (30, 16), (1, 32), (90, 80)])
def test_vector_codes(spark, count, length):
    draw = np.random.default_rng(count)
    vectors = {i: (draw.standard_normal(length) * draw.choice([0.01, 0.1, 3])).tolist() for i in range(5, 5 + count)}
    vectors |= {2000 + i: v for i, v in list(vectors.items())[:9]}
    vectors |= {0: None, 1: [], 2: [float("nan")] * length, 3: [None, *[1.0] * (length - 1)], 900: [float("inf")] * length, 901: [0.0] * length}
    rows = spark.createDataFrame([(i, v, i) for i, v in vectors.items()], "vec_id long, embedding array<double>, id long").repartition(3)
    books = vector_codes.train_codebooks(rows)
    want, digest = _codes(vectors)
    assert vector_codes.codebooks_digest(books) == digest
    assert {r["vec_id"]: (bytes(r["code"]), r["error"]) for r in vector_codes.encode(rows, books, others=("id",)).collect()} == want


def test_tables_without_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, vec_id long, embedding array<float>")
    assert vector_codes.encode(empty, vector_codes.train_codebooks(empty)).count() == 0
    assert infilling.fill_in_middle(empty).count() == 0
    assert fingerprints.near_fingerprints(empty).count() == 0
