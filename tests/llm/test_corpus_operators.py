"""Corpus operators against brute force, round trips and held-out labels.

All texts, insults and disguises in this module are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitchcraft.llm import (exact_dedup, near_copies, neighbours, packing, quality, quotations, repeats,
                            token_files, toxicity, word_pieces)
from pitchcraft.llm.links import components
from pitchcraft.llm.tokens import read_tokenizer
from tests.conftest import data_dir

ODD = [None, "", " ", "one", "one  two\tthree", "it's  fine's\n\n x", "日本 text", "é" * 60, "ab" * 3000, "x y " * 500]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    words = ["".join(rng.choice("aeiounrst") for _ in range(rng.randrange(2, 8))) for _ in range(300)]
    base = [[rng.choice(words) for _ in range(rng.randrange(5, 120))] for _ in range(40)]
    rows = list(ODD)
    for own in base:
        for _ in range(rng.randrange(1, 5)):
            copy = [rng.choice(words) if rng.random() < 0.03 else w for w in own]
            rows.append(" ".join(copy + rng.choice(base)[:rng.choice([0, 0, 15])]))
    return dict(enumerate(rows + rows[:12]))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """With a column whose name the operators also use."""
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", i) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, name int").repartition(4)


def test_exact_copies(docs, texts):
    found = {r["doc_id"]: r for r in exact_dedup.deduplicate(docs).collect()}
    for i, text in texts.items():
        same = [j for j, t in texts.items() if (t or "") == (text or "")]
        assert (found[i]["keep_id"], found[i]["group_size"], found[i]["kept"]) == (max(same), len(same), i == max(same))
        assert found[i]["text_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()


@pytest.mark.parametrize("count", [0, 1, 5, 20_000])
def test_filter_has_no_false_negatives(count):
    keys = np.random.default_rng(count).integers(-2 ** 63, 2 ** 63 - 1, count)
    built = exact_dedup.BinaryFuseFilter.of(keys)
    assert built.contains(keys).all()
    assert built.contains(np.arange(10_000)).mean() < 0.02


def test_near_copies(docs, texts):
    def shingles(text):
        words = (text or "").encode().lower().split()
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {i: shingles(t) for i, t in texts.items()}
    group = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                a, b = sorted((group[i], group[j]))
                group = {k: a if g == b else g for k, g in group.items()}
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_copies.near_copies(docs).collect()}
    assert found == {i: (len(s), group[i]) for i, s in sets.items()}


def test_near_copies_of_short_texts(spark):
    rng = random.Random(3)
    rows = []
    for _ in range(60):
        own = [rng.choice("abcdefghij") * 3 for _ in range(rng.randrange(4, 16))]
        rows += [own, own[:-1], [*own, "end"], ["new", *own[1:]], own[1:] + own[:1], [*own[:7], "mid", *own[7:]]]
    sets = [frozenset(tuple(r[i:i + 5]) for i in range(max(1, len(r) - 4))) for r in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 75 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame([(i, " ".join(r)) for i, r in enumerate(rows)], "doc_id long, text string")
    assert {r["doc_id"]: r["component_id"] for r in near_copies.near_copies(docs).collect()} == dict(enumerate(group))


def test_repeated_passages(docs, texts):
    raws = {i: (t or "").encode() for i, t in texts.items()}
    first: dict[bytes, int] = {}
    for i in sorted(raws):
        for a in range(len(raws[i]) - 49):
            first.setdefault(raws[i][a:a + 50], i)
    found = {r["doc_id"]: r for r in repeats.remove_repeats(docs, ["source"]).collect()}
    for i, raw in raws.items():
        gone = bytearray(len(raw))
        for a in range(len(raw) - 49):
            if first[raw[a:a + 50]] < i:
                gone[a:a + 50] = b"\1" * 50
        assert found[i]["kept"] == bytes(c for c, g in zip(raw, gone, strict=True) if not g)
        assert found[i]["n_spans"] == bytes(gone).replace(b"\0", b" ").split().__len__()
        assert found[i]["source"] == (None if i % 7 == 0 else f"s{i % 3}")


def test_passages_that_share_a_phrase_and_half_a_hash_stay(spark):
    """Made-up texts around one phrase; the upper 32 bits of the hashes of their surroundings are equal."""
    rows = ["qiuyjouaoluxfbxwwcbqubicdyfmwlghjzpxwnhxcxuwqlkvldgenwcsxipjpagjoeaubdxc",
            "wdntyfhalspprlgboyvdzhicdyfmwlghjzpxwnhxcxuwqlkvldmwixjladcnktzyydkjpmwo"]
    anchors = repeats.Anchors(np.frombuffer("".join(rows).encode(), np.uint8), np.array([72, 144]))
    around = anchors.around[anchors.place % 72 == 22]
    assert around[0] != around[1] and around[0] >> np.uint64(32) == around[1] >> np.uint64(32)
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    assert [r["kept_text"] for r in repeats.remove_repeats(docs).orderBy("doc_id").collect()] == rows


def _ids(texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(read_tokenizer())
    return {i: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], "<u4") for i, t in texts.items()}


def test_token_files(spark, docs, texts, tmp_path):
    path = f"{tmp_path}/tokens"
    token_files.write_token_files(docs, path, read_tokenizer())
    spans = token_files.with_starts(token_files.read_token_files(spark, path), path)
    start = 0
    for row, (i, ids) in zip(spans.orderBy("doc_id").collect(), sorted(_ids(texts).items()), strict=True):
        assert (row["doc_id"], row["start"], row["n_tokens"], bytes(row["ids"])) == (i, start, len(ids), ids.tobytes())
        start += len(ids)


def test_elias_fano_select():
    values = np.sort(np.random.default_rng(1).integers(0, 50_000, 2_000))
    coded = token_files.EliasFano.of(values)
    assert [coded.select(i) for i in range(len(values))] == values.tolist()


@pytest.mark.parametrize("weights", [None, {"s0": 3.0, "s1": 1.0}])
def test_packing_places_every_id_once(docs, texts, weights):
    ids, at, place = _ids(texts), dict.fromkeys(texts, 0), 0
    for r in packing.pack(docs, read_tokenizer(), length=64, window=256, weights=weights).orderBy("sequence_id", "offset").collect():
        assert r["sequence_id"] * 64 + r["offset"] == place
        assert bytes(r["ids"]) == ids[r["doc_id"]][r["start"]:r["start"] + r["length"]].tobytes()
        assert r["ids_crc32"] == zlib.crc32(r["ids"]) and r["doc_tokens"] == len(ids[r["doc_id"]])
        place, at[r["doc_id"]] = place + r["length"], at[r["doc_id"]] + r["length"]
    assert at == {i: len(x) for i, x in ids.items()}


def test_byte_bpe(docs, texts):
    import tiktoken

    ranks = word_pieces.read_ranks()
    library = tiktoken.Encoding("own", pat_str=word_pieces.PATTERN, mergeable_ranks=ranks, special_tokens={})
    for r in word_pieces.encode(docs, ranks).collect():
        text = texts[r["doc_id"]] or ""
        assert np.frombuffer(r["ids"], "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(r["decoded"]) == text.encode()


def test_neighbours(spark):
    draw = np.random.default_rng(2)
    vectors = {i: draw.standard_normal(24).tolist() for i in range(300)}
    vectors |= {300: vectors[5], 301: vectors[5], 302: None, 303: [0.0] * 24, 304: [float("nan")] * 24, 305: [None] * 24}
    rows = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")
    found = neighbours.nearest(rows, F.col("vec_id") % 20 == 0, 10).orderBy("query_id", "rank").collect()
    right = {i: np.array(vectors[i]) for i in range(302)}
    want = [(q, i) for q in range(0, 301, 20)
            for i in sorted((i for i in right if i != q), key=lambda i: (-(right[i] * right[q]).sum(), i))[:10]]
    assert len(set(want) & {(r["query_id"], r["vec_id"]) for r in found}) >= 0.95 * len(want)


def test_components(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, 90), (90, 95), (7, 7)]
    found = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == dict.fromkeys(range(1, 51), 0) | {95: 90, 100: 90}


def test_conversations_from_quotes(spark):
    rows = [(1, "a", "Where is it?\nI looked."), (2, "b", "In the box.\n\nOn Monday a wrote:\n> Where is it?\n> I  looked."),
            (3, "a", "> In the box.\n>> Where is it?\n\nThanks"), (4, "c", None), (5, "c", "> never said\nhello"), (6, "d", "> thanks\nwelcome")]
    found = quotations.link_conversations(spark.createDataFrame(rows, "message_id long, role string, text string")).orderBy("message_id")
    assert [tuple(r)[:4] for r in found.collect()] == [(1, 0, None, 1), (1, 1, 1, 2), (1, 2, 2, 3), (4, 0, None, 4), (5, 0, None, 5), (1, 3, 3, 6)]
    assert [r["text"] for r in found.collect()][1:4] == ["In the box.", "Thanks", ""]


def test_a_line_of_many_marks(spark):
    docs = spark.createDataFrame([(1, "a", "hello"), (2, "b", "> " * 20_000 + "hello\nbye"), (3, "b", ">" * 20_000)],
                                 "message_id long, role string, text string")
    assert quotations.link_conversations(docs).count() == 3


def test_deeper_quotes_lead_to_the_right_conversation(spark):
    """Made-up messages: two people write the same thanks, and message 7 answers one that is missing."""
    rows = [(1, "Where is the key?"), (2, "Who has the map?"), (3, "Thanks\n> Where is the key?"), (4, "Thanks\n> Who has the map?"),
            (5, "Welcome\n> Thanks\n> > Where is the key?"), (6, "Sure\n> Thanks\n> > Who has the map?"),
            (7, "Good\n> It was lost\n> > Where is the key?"), (8, "Bye\n> Welcome\n> > Thanks\n> > > Where is the key?")]
    docs = spark.createDataFrame([(i, "a", t) for i, t in rows], "message_id long, role string, text string")
    found = {r["message_id"]: r["parent_id"] for r in quotations.link_conversations(docs).collect()}
    assert found == {1: None, 2: None, 3: 1, 4: 2, 5: 3, 6: 4, 7: 1, 8: 5}


def test_quality_and_toxicity_on_held_out_labels(spark):
    folder = data_dir("sf0.01")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    for job, label, recall, precision in ((quality.document_quality, "quality", 0.95, 0.95), (toxicity.document_toxicity, "toxic", 0.6, 0.8)):
        rows = job(spark, folder).filter("held_out").join(labels, "doc_id").collect()
        right = sum(r["predicted"] == r[label] == 1 for r in rows)
        assert right >= recall * sum(r[label] for r in rows)
        assert right >= precision * sum(r["predicted"] for r in rows)


def test_quality_without_labels(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    model = quality.train(docs, spark.createDataFrame([], "doc_id long, quality int"), F.lit(True))
    assert [r["score"] for r in quality.score(docs, model).collect()] == [0.5, 0.5]


def test_only_near_copies_are_left_out_of_toxic_terms(spark):
    """Unrelated texts share their common words; copies repeat an odd word without making it toxic."""
    rng = random.Random(8)
    common = ["".join(rng.choice("aeiounrst") for _ in range(5)) for _ in range(60)]
    rows = [" ".join([*rng.sample(common, 60), *["blorkhead"] * (i % 2)]) for i in range(80)]
    copied = " ".join([*rng.sample(common, 60), "zibzab"])
    rows += [f"{copied} {rng.choice(common)}" if i % 2 else rows[0] for i in range(80)]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    model = toxicity.train(docs, docs.select("doc_id", (F.col("doc_id") % 2).alias("toxic")), F.lit(True))
    assert "blorkhead" in model.weights
    assert "zibzab" not in model.weights


def test_disguised_words_are_restored(spark):
    docs = spark.createDataFrame([(i, "the silly clown and the idiot were stupid in the town") for i in range(20)], "doc_id long, text string")
    counts = toxicity.letter_counts(docs).toPandas()
    speller = toxicity.Speller(counts["gram"].to_numpy(), counts["times"].to_numpy())
    for written, meant in (("1d1ot", "idiot"), ("i d i o t", "idiot"), ("$tup1d", "stupid"), ("cl0wn", "clown"), ("stuuupid", "stupid")):
        assert meant in speller.plain(f"the {written} and")
    assert speller.plain("the town in the end") == "the town in the end"


def _speller(spark, *texts):
    counts = toxicity.letter_counts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).toPandas()
    return toxicity.Speller(counts["gram"].to_numpy(), counts["times"].to_numpy())


def test_spaced_out_words_keep_their_edges(spark):
    speller = _speller(spark, *["you are a silly clown and you are an idiot, a stupid idiot"] * 20)
    for written, meant in (("you are a i d i o t", "you are a idiot"), ("y o u i d i o t", "you idiot"), ("i.d.i.o.t!", "idiot!"),
                           (" ".join("youareastupididiot" * 30), " ".join(["you are a stupid idiot"] * 30)), ("1 2 3 4", "1 2 3 4")):
        assert speller.plain(written) == meant


def test_a_rare_spelling_is_found_if_later_letters_confirm_it(spark):
    common = " ".join(f"id{a}{b}e" for a in "abcefghklmnp" for b in "abcefghklmnp")
    assert _speller(spark, *[common] * 30, *["idiot"] * 5).plain("the id**t") == "the idiot"


def test_signs_anywhere_in_a_word_are_read(spark):
    speller = _speller(spark, *["you dumbass, an ass and an idiot, a stupid loser, says hello"] * 20)
    for written, meant in (("a$$", "ass"), ("dumba$$", "dumbass"), ("idi07", "idiot"), ("l0$3r", "loser"), ("$ t u p 1 d", "stupid"),
                           ("stupid$$$", "stupid$$$"), ("hello!", "hello!"), ("**stupid**", "**stupid**"), ("loser99", "loser99")):
        assert speller.plain(f"an {written}, and") == f"an {meant}, and"


def test_pieces_that_are_tokens_need_no_merges(spark):
    """Made-up ranks: no two tokens join to ``abc`` or ``xyxy``, and merges beside a merge change."""
    import tiktoken

    tokens = [bytes([i]) for i in range(256)] + [b"abc", b"xy", b"xyx", b"yx", b"xyxy", b"aa", b"aaa", b"aaaa"]
    ranks = {t: i for i, t in enumerate(tokens)}
    library = tiktoken.Encoding("made-up", pat_str=word_pieces.PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = ["abc", "abcabc", "xyxy", "yxyxyx", "a" * 11, "aaxyaaabcyx", "b"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: np.frombuffer(r["ids"], "<u4").tolist() for r in word_pieces.encode(docs, ranks).collect()}
    assert found == {i: library.encode_ordinary(t) for i, t in enumerate(texts)}


def test_a_task_encodes_each_piece_once(spark, monkeypatch):
    """Made-up texts, a block for each; the second run forgets the pieces between blocks."""
    import tiktoken

    ranks = word_pieces.read_ranks()
    library = tiktoken.Encoding("own", pat_str=word_pieces.PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = ["seen before", "", "seen " + "x" * 300, "seen before again", " before" + "x" * 300]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    monkeypatch.setattr(word_pieces, "BLOCK_BYTES", 1)
    for known, listed in ((100, 5), (1, 8)):
        monkeypatch.setattr(word_pieces, "KNOWN_PIECES", known)
        blocks = word_pieces._blocks(docs).collect()
        assert len(blocks) > 3 and sum(len(b["pieces"]) for b in blocks) == listed
        found = {r["doc_id"]: np.frombuffer(r["ids"], "<u4").tolist() for r in word_pieces.encode(docs, ranks).collect()}
        assert found == {i: library.encode_ordinary(t) for i, t in enumerate(texts)}


def test_texts_that_quote_one_passage_share_no_signature(spark):
    # Words made up for the test: 30 unrelated texts of 1,000 words, with one passage of 60 in each.
    draw = np.random.default_rng(3)
    passage = " ".join(f"quoted{i}" for i in range(60))
    texts = [" ".join(f"w{x}" for x in draw.integers(0, 1 << 40, 1000)) + " " + passage for _ in range(30)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert near_copies.shared_signatures(docs, 75, 1).count() == 0


@pytest.mark.parametrize("size", [20, 60, 300, 1500])
def test_similar_sets_share_more_signatures_than_they_can_spare(size):
    draw, signatures = np.random.default_rng(size), near_copies.Signatures(75)
    for _ in range(40):
        shingles = np.unique(draw.integers(0, 1 << 63, 2 * size, np.uint64))
        common = size * 6 // 7 + 1
        a, b = shingles[:size], np.concatenate([shingles[:common], shingles[size:2 * size - common]])
        values, who, spare = signatures.of([a, b])
        for up in (0, 1):
            shared = np.intersect1d(values[who == up], values[who == 2 + up])
            assert len(shared) > spare[:, up].max()


def test_sets_that_share_many_signatures_meet_once(spark):
    """Sets 1 and 2 share forty signatures; set 3 shares only its last with them."""
    rows = [(s, name, name) for name in (1, 2) for s in range(40)] + [(s, 3, 3) for s in range(39, 90)]
    sketch = [F.lit(0).cast("long").alias(f"s{i}") for i in range(near_copies.SKETCH_WORDS)]
    shared = near_copies.with_firsts(spark.createDataFrame(rows, "signature long, name long, component long"))
    met = near_copies.meetings(shared.select("*", F.lit(100).alias("size"), *sketch), 75)
    assert sorted(map(tuple, met.collect())) == [(1, 2), (1, 3), (2, 3)]
