"""Conversations rebuilt from messages that quote each other.

A reply often holds the text it answers behind ``>`` marks, and behind ``> >``
what that one answered.  The quoted lines of every level are parsed, hashed in a
normal form and looked up among the lines that earlier messages wrote
themselves.  The messages thus linked are laid out by reply depth, each with its
own words only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchcraft.llm.frames import materialise

MARKS = r"^\s*(>[>\s]*)"
ATTRIBUTION = r"(?i)^(on\b.*\bwrote|.*\bwrote|-+ ?original message ?-+):?\s*$"
CHUNK = 1 << 16             # messages whose lines are searched together


def quote_lines(text: Column) -> Column:
    """The lines of a text as an array of ``level`` (0: its own words) and ``line``."""

    def parsed(line: Column) -> Column:
        marks = F.regexp_extract(line, MARKS, 1)
        return F.struct(F.length(F.regexp_replace(marks, r"\s", "")).alias("level"),
                        F.regexp_replace(line, MARKS, "").alias("line"))

    return F.transform(F.split(F.coalesce(text, F.lit("")), r"\r?\n"), parsed)


def own_words(lines: Column) -> Column:
    """A message without quotes and without the line that announces one."""
    kept = F.filter(lines, lambda x: (x["level"] == 0) & ~x["line"].rlike(ATTRIBUTION))
    return F.regexp_replace(F.array_join(F.transform(kept, lambda x: x["line"]), "\n"), r"^\s+|\s+$", "")


def line_keys(lines: Column) -> Column:
    """Each level's distinct lines as ``level`` and ``key``, a hash blind to case, signs and spacing."""
    chosen = F.filter(lines, lambda x: ~x["line"].rlike(ATTRIBUTION))
    plain = F.transform(chosen, lambda x: F.struct(x["level"].alias("level"), F.lower(
        F.regexp_replace(x["line"], r"[^\p{L}\p{N}]+", "")).alias("line")))
    return F.array_distinct(F.transform(F.filter(plain, lambda x: x["line"] != ""), lambda x: F.struct(
        x["level"].alias("level"), F.xxhash64(x["line"]).alias("key"))))


def by_level(keys: Column) -> Column:
    """The sorted hashes of each level's lines, from level 0 to the deepest."""
    deepest = F.coalesce(F.array_max(F.transform(keys, lambda x: x["level"])), F.lit(0))
    return F.transform(F.sequence(F.lit(0), deepest), lambda n: F.array_sort(
        F.transform(F.filter(keys, lambda x: x["level"] == n), lambda x: x["key"])))


def passage_keys(levels: Column) -> Column:
    """Hashes of whole levels together with the deeper ones, as ``level`` and ``key``.

    A message can be quoted with any number of the levels that it quotes itself, so
    its own words have a key for each number; a quoted level has one, with all below it.
    """
    deeper = F.filter(F.sequence(F.lit(0), F.size(levels) - 1), lambda n: n > 0)
    own = F.transform(F.filter(deeper, lambda n: F.size(F.get(levels, F.lit(0))) > 0), lambda n: F.struct(
        F.lit(0).alias("level"), F.xxhash64(F.slice(levels, 1, n + 1)).alias("key")))
    quoted = F.transform(F.filter(deeper, lambda n: (n < F.size(levels) - 1) & (F.size(F.get(levels, n)) > 0)), lambda n: F.struct(
        n.alias("level"), F.xxhash64(F.slice(levels, n + 1, F.size(levels) - n)).alias("key")))
    return F.concat(own, quoted)


def _last_writer(keys: DataFrame) -> DataFrame:
    """For each quoted line, the latest earlier message that wrote it: ``message_id, level, whole, writer``.

    A line may be very common, so its rows are searched in chunks of messages,
    and each chunk takes over the last writer of the chunks before it.
    """
    rows = keys.withColumn("chunk", F.floor(F.col("message_id") / CHUNK))
    writer = F.when(F.col("level") == 0, F.col("message_id"))
    chunks = rows.groupBy("key", "chunk").agg(F.max(writer).alias("last")).withColumn(
        "carried", F.max("last").over(Window.partitionBy("key").orderBy("chunk")
                                      .rowsBetween(Window.unboundedPreceding, -1)))
    earlier = Window.partitionBy("key", "chunk").orderBy("message_id").rangeBetween(Window.unboundedPreceding, -1)
    found = rows.withColumn("near", F.max(writer).over(earlier)).filter("level > 0")
    return (found.join(chunks.select("key", "chunk", "carried"), ["key", "chunk"])
            .select("message_id", "level", "whole", F.coalesce("near", "carried").alias("writer")).filter("writer IS NOT NULL"))


def link_conversations(messages: DataFrame) -> DataFrame:
    """Rebuilds conversations from ``message_id, role, text``; ids ascend in sending order.

    Returns one row a message: ``conversation_id`` (its first message), ``depth``
    (replies before it), ``parent_id`` (the message it answers), ``message_id``,
    ``role`` and ``text`` without quotes; ``depth, message_id`` is reading order.
    The parent is the earlier message whose words and quotes are those quoted, or
    else the one that wrote most of the lines quoted at the first level, the later
    one on a tie.  Where no message wrote that level, the next deeper one decides,
    which leads past missing messages.  A message that quotes nothing known
    starts a conversation.  NULL and empty texts are messages without words; rows
    without an id are left out, and of rows that share an id one stays.  Other
    columns are ignored.
    """
    parsed = materialise(
        messages.filter("message_id IS NOT NULL").groupBy(F.col("message_id").cast("long").alias("message_id"))
        .agg(F.min(F.struct("role", "text")).alias("m"))
        .select("message_id", "m.role", quote_lines(F.col("m.text")).alias("lines"))
        .select("message_id", "role", own_words(F.col("lines")).alias("text"), line_keys(F.col("lines")).alias("keys")),
        "quotation-lines")
    keys = parsed.select("message_id", F.lit(False).alias("whole"), F.inline("keys")).union(
        parsed.select("message_id", by_level(F.col("keys")).alias("levels"))
        .select("message_id", F.lit(True), F.inline(passage_keys(F.col("levels")))))
    votes = _last_writer(keys).groupBy("message_id", "level", "writer").agg(F.max("whole").alias("whole"), F.count("*").alias("count"))
    parents = votes.groupBy("message_id").agg(F.max(F.struct(-F.col("level"), "whole", "count", "writer")).alias("best"))
    jumps = materialise(parsed.select("message_id").join(parents, "message_id", "left").select(
        "message_id", F.col("best.writer").alias("parent_id"),
        F.coalesce("best.writer", "message_id").alias("top"), F.col("best").isNotNull().cast("int").alias("depth")),
        "quotation-parents")
    while True:                                      # each round doubles the steps towards the first message
        up = jumps.select(F.col("message_id").alias("top"), F.col("top").alias("next"), F.col("depth").alias("more"))
        moved = materialise(jumps.join(up, "top").select(
            "message_id", "parent_id", F.col("next").alias("top"), (F.col("depth") + F.col("more")).alias("depth"),
            (F.col("more") > 0).alias("moved")), "quotation-depths")
        jumps = moved.drop("moved")
        if moved.filter("moved").isEmpty():
            break
    return jumps.join(parsed.select("message_id", "role", "text"), "message_id").select(
        F.col("top").alias("conversation_id"), "depth", "parent_id", "message_id", "role", "text")
