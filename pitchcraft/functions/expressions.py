"""Column expressions shared by the pitch analyses.

Everything here returns a ``Column`` built from ``pyspark.sql.functions``, so it
stays inside whole-stage code generation on the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Outcome codes (the pitch-tracking feed's ``description`` values).
# A whiff is a swing and miss; a foul tip counts as a swing, not a whiff.
WHIFF_CODES = ("swinging_strike", "swinging_strike_blocked")
SWING_CODES = (
    "foul",
    "hit_into_play",
    "hit_into_play_score",
    "hit_into_play_no_out",
    "foul_tip",
    "swinging_strike",
    "swinging_strike_blocked",
)
# Bunt attempts that the quadrant, league and team reports leave out.
BUNT_CODES = ("missed_bunt", "foul_bunt", "bunt_foul_tip")
CALLED_STRIKE_CODE = "called_strike"

HANDS = {"L": "L", "LHP": "L", "R": "R", "RHP": "R"}


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL, so that averages skip it instead of turning NaN."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def to_number(c: str | Column) -> Column:
    """Text to double: trimmed; empty, unparsable text and NaN become NULL.

    Only decimal notation counts as a number, not type suffixes (``1.5d``) or hex.
    """
    text = F.trim(col(c))
    return nan_to_null(F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double")))


def spin_quadrant(direction: str | Column) -> Column:
    """Quadrant code of a spin direction in degrees.

    ``[90,180)`` is 1, ``[180,270)`` is 2, ``[0,90)`` is 3 and ``[270,361)`` is 4;
    anything else (negative, 361 and above, NaN, NULL) has no quadrant.  The codes
    are not in angle order, and 360 is not wrapped to 0.
    """
    d = col(direction)
    return (
        F.when((d >= 90) & (d < 180), F.lit(1))
        .when((d >= 180) & (d < 270), F.lit(2))
        .when((d >= 0) & (d < 90), F.lit(3))
        .when((d >= 270) & (d < 361), F.lit(4))
        .cast("int")
    )


def pitch_team(topbot: str | Column = "inning_topbot",
               home: str | Column = "home_team",
               away: str | Column = "away_team") -> Column:
    """The fielding team: home in the top half, away in any other known half."""
    t = col(topbot)
    return F.when(t == "Top", col(home)).when(t.isNotNull(), col(away))


def bat_team(topbot: str | Column = "inning_topbot",
             home: str | Column = "home_team",
             away: str | Column = "away_team") -> Column:
    """The batting team: away in the top half, home in any other known half."""
    t = col(topbot)
    return F.when(t == "Top", col(away)).when(t.isNotNull(), col(home))


def swing_flag(description: str | Column = "description") -> Column:
    """1 when the batter swung, else 0 (a missing outcome is 0)."""
    return F.when(col(description).isin(*SWING_CODES), F.lit(1)).otherwise(F.lit(0))


def whiff_flag(description: str | Column = "description") -> Column:
    """1 when the batter swung and missed, else 0 (a missing outcome is 0)."""
    return F.when(col(description).isin(*WHIFF_CODES), F.lit(1)).otherwise(F.lit(0))


def called_strike_flag(description: str | Column = "description") -> Column:
    """1 for a called strike, 0 for another outcome, NULL for a missing one."""
    return (col(description) == CALLED_STRIKE_CODE).cast("int")


def not_a_bunt(description: str | Column = "description",
               des: str | Column = "des") -> Column:
    """True for pitches that are not bunt attempts.

    Drops bunt outcome codes and play texts containing lower-case ``bunt``;
    a missing outcome or play text is dropped as well.
    """
    d, t = col(description), col(des)
    return (
        d.isNotNull()
        & ~d.isin(*BUNT_CODES)
        & t.isNotNull()
        & ~t.contains("bunt")
    )


def hand_code(hand: str) -> str:
    """Normalises ``L``/``LHP``/``R``/``RHP`` to ``L`` or ``R``."""
    try:
        return HANDS[hand]
    except KeyError:
        raise ValueError(f"unknown throwing hand {hand!r}; use L, R, LHP or RHP") from None


def strict_mean(c: str | Column) -> Column:
    """Aggregate: mean that is NULL when any input is NULL or NaN."""
    v = nan_to_null(c)
    return F.when(F.count(v) == F.count(F.lit(1)), F.avg(v))


def strict_sum(c: str | Column) -> Column:
    """Aggregate: sum that is NULL when any input is NULL."""
    v = col(c)
    return F.when(F.count(v) == F.count(F.lit(1)), F.sum(v))


def rate_pct(numerator: str | Column, denominator: str | Column) -> Column:
    """Percentage with one decimal: the ratio rounded half-even to 3 decimals, x100.

    Rounding the per-mille value and dividing by 10 gives the nearest double to
    the decimal result (``0.523 * 100`` would give 52.300000000000004).  A zero
    or missing denominator gives NULL.
    """
    per_mille = F.try_divide(col(numerator).cast("long") * 1000, col(denominator))
    return F.bround(per_mille, 0) / 10


def squish(c: str | Column) -> Column:
    """Trims and collapses every run of Unicode white space to one space."""
    return F.trim(F.regexp_replace(col(c), r"(?U)\s+", " "))


def remove_first(c: str | Column, literal: str) -> Column:
    """Removes only the first occurrence of a literal text."""
    import re

    return F.regexp_replace(col(c), "(?s)^(.*?)" + re.escape(literal), "$1")


def starts_with_flag(c: str | Column, prefix: str) -> Column:
    """1 when the text starts with the prefix, else 0 (NULL text stays NULL)."""
    return col(c).startswith(prefix).cast("int")


def contains_flag(c: str | Column, pattern: str) -> Column:
    """1 when the regular expression matches anywhere, else 0."""
    return col(c).rlike(pattern).cast("int")


def parse_percent(c: str | Column) -> Column:
    """``' 77.9 % '`` to 77.9: first ``%`` removed, squished, read as a number."""
    return to_number(squish(remove_first(c, "%")))
