"""Cleaning table header text into unique snake_case column names."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LOWER_UPPER = re.compile(r"([a-z])([A-Z])")
_UPPER_RUN = re.compile(r"([A-Z]+)([A-Z][a-z])")
_NON_WORD = re.compile(r"[^A-Za-z0-9]+")


def clean_name(raw: str | None) -> str:
    """One header text to a snake_case name.

    Quotes are dropped, ``%`` and ``#`` are spelled ``percent`` and ``number``,
    accents are stripped, words split at case changes (the last capital of a
    run starts the next word: ``YoB`` is ``yo_b``, ``HOFm`` is ``ho_fm``), other
    punctuation and spaces become ``_``, runs of ``_`` collapse and are trimmed,
    and the result is lower-cased.  An empty name, or one starting with a digit,
    gets an ``x`` in front.
    """
    s = raw or ""
    s = s.replace("'", "").replace('"', "")
    s = s.replace("%", "_percent_").replace("#", "_number_")
    s = "".join(c for c in unicodedata.normalize("NFKD", s) if not unicodedata.combining(c))
    s = _LOWER_UPPER.sub(r"\1_\2", s)
    s = _UPPER_RUN.sub(r"\1_\2", s)
    s = _NON_WORD.sub("_", s).strip("_").lower()
    if not s or s[0].isdigit():
        s = "x" + s
    return s


def clean_names(raw: Iterable[str | None]) -> list[str | None]:
    """Cleans a header row and numbers repeats from left to right.

    The second and later uses of a name get ``_2``, ``_3`` and so on, so ``G``,
    ``G`` become ``g``, ``g_2``; a number that another header already has is
    passed over.  A missing cell (padding) stays ``None``.
    """
    taken: set[str] = set()
    last: dict[str, int] = {}           # the number that a name was given last
    out: list[str | None] = []
    for r in raw:
        if r is None:
            out.append(None)
            continue
        name = base = clean_name(r)
        n = last.get(base, 1)
        while name in taken:
            n += 1
            name = f"{base}_{n}"
        taken.add(name)
        last[base] = n
        out.append(name)
    return out


@F.pandas_udf(T.ArrayType(T.StringType()))
def clean_header_udf(headers: pd.Series) -> pd.Series:
    """Vectorised :func:`clean_names` over a column of header arrays.

    Rows of one page carry the same header, so each distinct header of a batch
    is cleaned once.
    """
    done: dict[tuple, list[str | None]] = {}

    def clean(h):
        if h is None:
            return None
        key = tuple(h)
        if key not in done:
            done[key] = clean_names(list(key))
        return done[key]

    return headers.map(clean)
