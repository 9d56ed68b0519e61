"""A training corpus from raw documents, in five stages.

Every stage takes the documents that the one before it kept: toxic texts go,
then exact copies, then all but one of each group of near copies, then passages
that an earlier document holds.  Further columns pass through whatever their names.  What remains is packed into token sequences
with an even mixture of sources.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchcraft.llm import exact_dedup, near_copies, packing, repeats, toxicity
from pitchcraft.llm.frames import body, documents, materialise, unused_name
from pitchcraft.llm.tokens import read_tokenizer
from pitchcraft.storage import read_table


def _chosen(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose ``doc_id`` is among ``ids``; NULL matches NULL."""
    chosen = unused_name(docs, "chosen_id")
    return docs.join(ids.select(F.col("doc_id").alias(chosen)), F.col("doc_id").eqNullSafe(F.col(chosen)), "left_semi")


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on all labels, does not reject."""
    return toxicity.without_toxic(docs, toxicity.train(docs, read_table(spark, tables_dir, "labels"), F.lit(True)))


def remove_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text.  Rows that repeat both id and text become one."""
    kept = _chosen(docs, exact_dedup.deduplicate(docs).filter("kept"))
    key = unused_name(kept, "text_key")
    return kept.withColumn(key, F.sha2(body(), 256)).dropDuplicates(["doc_id", key]).drop(key)


def remove_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    groups = near_copies.near_copies(docs)
    return _chosen(docs, groups.filter(F.col("doc_id").eqNullSafe(F.col("component_id"))))


def remove_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the passages that earlier ones hold; a character cut in two goes whole."""
    rest = {c: f"column_{i}" for i, c in enumerate(docs.columns) if c not in ("doc_id", "text")}
    cut = repeats.remove_repeats(docs.withColumnsRenamed(rest), list(rest.values()))
    derived = {"doc_id": F.col("doc_id"), "text": F.col("kept_text"), "n_chars": F.char_length("kept_text").cast("long")}
    return cut.select(*[derived.get(c, F.col(rest.get(c, c))).alias(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The pieces of documents that fill each training sequence, with their ids."""
    return packing.pack(docs, read_tokenizer())


STAGES = [
    ("toxicity", remove_toxic),
    ("exact copies", remove_copies),
    ("near copies", remove_near_copies),
    ("repeated passages", remove_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder of tables."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES[:-1]:
        docs = materialise(stage(spark, docs, tables_dir), "corpus-" + name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
