"""The corpus pipeline on made-up documents: what each stage must remove, and what must stay."""

from __future__ import annotations

import random

import corpus_pipeline
from pitchcraft.llm.tokens import read_tokenizer


def test_pipeline_keeps_one_of_each_text(spark, tmp_path):
    """The insults are invented, and columns have names that the stages use themselves."""
    from tokenizers import Tokenizer

    rng = random.Random(2)
    words = ["".join(rng.choice("aeiounrst") for _ in range(rng.randrange(3, 9))) for _ in range(900)]

    def text(n):
        return " ".join(rng.choice(words) for _ in range(n))

    texts = {i: text(rng.randrange(60, 150)) for i in range(200)}
    for i in range(0, 200, 4):
        texts[i] += " you blorkhead zibzabber " + text(5) + " you blorkhead"
    toxic = set(range(0, 200, 4))
    texts |= {300: texts[1], 301: texts[5] + " again", 302: text(80) + " " + texts[9][:200] + " " + text(80), 303: None, 304: ""}
    rows = [(i, t, "en", f"s{i % 3}", len(t or ""), i, i, i, i) for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, chosen_id long, "
                                       "text_key long, row long, kept long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, int(i in toxic)) for i in range(200)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    pieces = corpus_pipeline.run(spark, str(tmp_path)).orderBy("doc_id", "start").collect()
    tokenizer, found = Tokenizer.from_str(read_tokenizer()), {}
    for r in pieces:
        found.setdefault(r["doc_id"], []).extend(memoryview(bytes(r["ids"])).cast("I").tolist())
    kept = {i: tokenizer.decode(ids[:-1]) for i, ids in found.items()}
    assert not toxic & set(kept)
    assert set(kept) == (set(range(200)) - toxic - {1}) | {300, 302, 304}
    assert all(kept[i] == texts[i] for i in kept if i < 300)
    assert kept[300] == texts[1] and kept[304] == ""
    assert texts[9][:200] not in kept[302] and kept[302].startswith(texts[302][:60])


def test_every_stage_takes_a_table_without_rows(spark, tmp_path):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, str(tmp_path)).count() == 0
