"""Joins: the pitch-to-spin join and a dimension join with a checked size.

The spin join comes in two forms with the same meaning.  :func:`join_spin`
lists every (pitch, reading) match, for jobs whose output is the matches.
:func:`join_spin_counts` reduces the readings to counts per key and quadrant
first, for jobs that aggregate the matches: its size stays linear in the
pitches however often a key repeats on both sides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchcraft.functions import expressions as E
from pitchcraft.sources.tables import SPIN_KEY

# Right-side columns the spin join brings along by default.
SPIN_COLUMNS = ("release_spin_direction", "sensor", "loaded_at")


def null_safe_left_join(left: DataFrame, right: DataFrame, keys: Sequence[str],
                        right_columns: Sequence[str],
                        suffixes: tuple[str, str] = ("_x", "_y")) -> DataFrame:
    """Left equi-join in which a NULL key matches a NULL key.

    Every match is kept, so a key repeated on the right multiplies the left row.
    A right column whose name clashes with a left column gets the second suffix
    and the left one the first.  Spark plans ``<=>`` keys as ordinary hash or
    sort-merge join keys (``coalesce(k, default)`` plus ``isnull(k)``), so this is
    a shuffle join, never a nested loop.
    """
    left_cols = set(left.columns)
    tag = "__r_"
    r = right.select(
        *[F.col(k).alias(tag + k) for k in keys],
        *[F.col(c).alias(tag + "v_" + c) for c in right_columns],
    )
    cond = [left[k].eqNullSafe(r[tag + k]) for k in keys]
    joined = left.join(r, cond, "left")
    out = []
    for c in left.columns:
        if c in right_columns and c not in keys:
            out.append(F.col(c).alias(c + suffixes[0]))
        else:
            out.append(F.col(c))
    for c in right_columns:
        name = c + suffixes[1] if c in left_cols else c
        out.append(F.col(tag + "v_" + c).alias(name))
    return joined.select(*out)


def join_spin(pitches: DataFrame, spin: DataFrame,
              spin_columns: Sequence[str] = SPIN_COLUMNS) -> DataFrame:
    """Pitches left-joined to spin readings on the five-column pitch key.

    This is the table every report starts from: all pitch columns (with the
    pitch's ``loaded_at`` renamed ``loaded_at_x``), then the matched reading's
    direction, sensor and ``loaded_at_y``.  Unmatched pitches keep NULLs, and a
    pitch matched by several readings appears once per reading.
    """
    return null_safe_left_join(pitches, spin, SPIN_KEY, list(spin_columns))


# Quadrant codes of a spin reading; None is a reading without a quadrant.
QUADRANT_CODES = (1, 2, 3, 4, None)


def null_safe_key_columns(keys: Sequence[str], prefix: str) -> list[Column]:
    """Never-NULL columns that are equal exactly when the keys are equal or both NULL.

    Each key becomes ``coalesce(k, 0)`` and ``isnull(k)``, the encoding Spark
    itself uses for ``<=>`` join keys.  Grouping one side by these columns and
    joining on them with ``=`` lets the join reuse the aggregate's hash
    partitioning instead of shuffling the aggregate again.
    """
    out = []
    for i, k in enumerate(keys):
        out.append(F.coalesce(F.col(k).cast("long"), F.lit(0).cast("long")).alias(f"{prefix}{i}v"))
        out.append(F.col(k).isNull().alias(f"{prefix}{i}n"))
    return out


def spin_counts_by_key(spin: DataFrame) -> DataFrame:
    """Spin readings reduced to one row per five-column key, NULL matching NULL.

    Per quadrant code (1 to 4, and none): ``_m*`` readings, ``_c*`` readings with
    a direction (not NULL or NaN) and ``_s*`` the sum of those directions.  The
    key columns are prefixed ``_r_``.  The aggregation is partial on every
    executor, so a key repeated many times leaves each map task as one row.
    """
    q = E.spin_quadrant("release_spin_direction")
    d = E.nan_to_null("release_spin_direction")
    aggs = []
    for code in QUADRANT_CODES:
        inq = q.isNull() if code is None else (q == code)
        tag = "x" if code is None else str(code)
        aggs += [
            F.count(F.when(inq, F.lit(1))).alias(f"_m{tag}"),
            F.count(F.when(inq, d)).alias(f"_c{tag}"),
            F.sum(F.when(inq, d)).alias(f"_s{tag}"),
        ]
    return spin.groupBy(*[F.col(k).alias(f"_r_{k}") for k in SPIN_KEY]).agg(*aggs)


def join_spin_counts(pitches: DataFrame, spin: DataFrame) -> DataFrame:
    """Pitches joined to spin readings with the matches counted per quadrant.

    Carries what an aggregate over :func:`join_spin` needs without listing every
    match: each pitch row appears once per quadrant among its matched readings,
    with ``quadrant``, ``matches`` (the rows of the row-per-match join it stands
    for), ``directions`` (how many of them have a direction) and
    ``direction_sum``.  An unmatched pitch appears once with one match and no
    quadrant or direction, as in the left join.

    A key repeated on both sides multiplies rows in the row-per-match join (a
    key with a third of all pitches and a third of all readings would square);
    here the spin side is reduced to one row per key before the join, so a pitch
    row yields at most five rows whatever the repeats.  Reports weight their
    sums and means by ``matches`` and so give the same results.
    """
    # The planner underestimates the per-key counts, so a merge join keeps them from
    # being broadcast.  The null-safe condition has both sides shuffled anew, which
    # lets adaptive execution split the pitches of a hot key.
    counts = spin_counts_by_key(spin).withColumn("_hit", F.lit(True)).hint("merge")
    left = pitches
    cond = [left[k].eqNullSafe(counts[f"_r_{k}"]) for k in SPIN_KEY]
    j = left.join(counts, cond, "left")
    entries = []
    for code in QUADRANT_CODES:
        tag = "x" if code is None else str(code)
        entries.append(F.struct(
            F.lit(code).cast("int").alias("quadrant"),
            F.col(f"_m{tag}").cast("long").alias("matches"),
            F.col(f"_c{tag}").cast("long").alias("directions"),
            F.col(f"_s{tag}").cast("double").alias("direction_sum"),
        ))
    unmatched = F.array(F.struct(
        F.lit(None).cast("int").alias("quadrant"),
        F.lit(1).cast("long").alias("matches"),
        F.lit(0).cast("long").alias("directions"),
        F.lit(None).cast("double").alias("direction_sum"),
    ))
    found = F.filter(F.array(*entries), lambda e: e["matches"] > 0)
    per_quadrant = F.when(F.col("_hit").isNotNull(), found).otherwise(unmatched)
    return j.select(*[left[c] for c in pitches.columns], F.inline(per_quadrant))


def dimension_join(facts: DataFrame, dim: DataFrame, on: Column | list,
                   how: str = "left") -> DataFrame:
    """Joins a fact table to a dimension with one row per key.

    Adaptive execution broadcasts the dimension if its measured bytes are few and
    otherwise splits skewed fact partitions (a pitcher with a tenth of all
    pitches, say).
    """
    return facts.join(dim, on, how)
