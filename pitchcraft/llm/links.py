"""Connected groups of linked rows, found without gathering a group anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchcraft.llm.frames import discard, materialise


def components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id: ``id, component``.

    ``links`` has whole-number columns ``a`` and ``b``.  Every round points each
    neighbour of an id to the smallest id around it, first from larger to smaller
    ids and then back, until all ids of a group point to its smallest.  A group
    thus shrinks to a star in a few rounds, and no id keeps more links than the
    group has members.  The result is stored, and may be given to ``discard``.
    """
    edges = materialise(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = (both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
                 .filter("a <> b").distinct())
        old, edges = edges, materialise(small, "links")
        discard(old)
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            found = edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
            found.scratch_folder = edges.scratch_folder
            return found
        before = state
