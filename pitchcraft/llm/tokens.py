"""Byte-level BPE ids of whole texts, each distinct piece encoded once a batch.

A byte-level tokenizer first splits a text into pieces (a word with the space
before it, a run of digits, of signs or of white space) and then encodes every
piece on its own.  Texts repeat their pieces, so the splitting is done for many
texts at once with NumPy, the tokenizers library encodes each distinct piece,
and the ids are laid out again in text order.  Texts with an apostrophe (whose
contractions split differently) or a character beyond Latin script go to the
library whole.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchcraft.llm.frames import slices

LATIN_END = 0x250
LETTER, NUMBER, SIGN, SPACE, BREAK = range(5)
MOST_PIECE = 4096          # characters; texts with longer pieces go to the library whole
MOST_CACHED = 1 << 19      # distinct pieces whose ids a task remembers before it starts afresh


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer's JSON; by default byte_bpe_50k.json in TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as f:
        return f.read()


def _classes() -> np.ndarray:
    """The piece class of every Latin character."""
    found = np.full(LATIN_END, SIGN, np.uint8)
    for code in range(LATIN_END):
        c = chr(code)
        if c.isspace() and code not in range(0x1C, 0x20):
            found[code] = SPACE
        elif c.isalpha():
            found[code] = LETTER
        elif c.isnumeric():
            found[code] = NUMBER
    return found


def piece_starts(codes: np.ndarray, breaks: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Where pieces start in texts that are joined by one character at ``breaks``.

    A single space belongs to the word after it; of other white space before a
    word, the last character is a piece of its own.
    """
    kind = classes[codes]
    kind[breaks] = BREAK
    starts = np.empty(len(codes), bool)
    starts[:1] = True
    starts[1:] = kind[1:] != kind[:-1]
    words = np.flatnonzero(starts[1:] & (kind[1:] < SPACE) & (kind[:-1] == SPACE)) + 1
    starts[words[codes[words - 1] == 32]] = False
    starts[words - 1] = True
    return np.flatnonzero(starts)


class PieceSplitter:
    """Splits texts into pieces and finds the distinct ones."""

    odd = re.compile(r"['ɐ-\U0010ffff]")

    def __init__(self, pattern: str | None = None):
        self.pattern = pattern
        self.classes = _classes()
        draw = np.random.default_rng(1)
        self.values = draw.integers(1, 1 << 63, LATIN_END, np.uint64)
        self.powers = draw.integers(0, 1 << 63, MOST_PIECE, np.uint64) * np.uint64(2) + np.uint64(1)

    def plain(self, text: str) -> bool:
        """True for texts that :meth:`split` can split."""
        if "'" in text or not text:
            return False
        return text.isascii() or not self.odd.search(text)

    def split(self, texts: list[str]) -> tuple[np.ndarray, list[int], list[str], np.ndarray, np.ndarray]:
        """Splits plain texts.

        Returns which distinct piece stands at each place, their keys, the distinct
        pieces, the places that end the texts (and are no pieces), and the texts
        with a piece too long to tell by its key.
        """
        joined = "\n".join(texts) + "\n"
        codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(np.intp)
        breaks = np.cumsum([len(t) + 1 for t in texts]) - 1
        starts = piece_starts(codes, breaks, self.classes)
        sizes = np.diff(starts, append=len(codes))
        place = np.minimum(np.arange(len(codes)) - np.repeat(starts, sizes), MOST_PIECE - 1)
        keys = np.add.reduceat(self.values[codes] * self.powers[place], starts)
        keys ^= keys >> np.uint64(29)
        rows, distinct = pd.factorize(keys)
        first = np.flatnonzero(np.diff(np.maximum.accumulate(rows), prepend=-1))
        pieces = [joined[a:a + n] for a, n in zip(starts[first].tolist(), np.minimum(sizes[first], MOST_PIECE).tolist(), strict=True)]
        return (rows, distinct.tolist(), pieces, np.searchsorted(starts, breaks),
                np.unique(np.searchsorted(breaks, starts[sizes >= MOST_PIECE])))

    def places(self, texts: list[str], known: dict[str, int]) -> list[np.ndarray]:
        """Each text as the positions of its pieces in ``known``, which takes in new ones."""
        import regex

        plain = [i for i, t in enumerate(texts) if self.plain(t)]
        found: list[np.ndarray | None] = [None] * len(texts)
        if plain:
            rows, _, pieces, ends, long = self.split([texts[i] for i in plain])
            real = np.ones(len(rows), bool)
            real[ends] = False
            used = np.zeros(len(pieces), bool)
            used[rows[real]] = True
            at = np.array([known.setdefault(p, len(known)) if u else 0 for p, u in zip(pieces, used.tolist(), strict=True)], np.int64)
            parts = np.split(at[rows], ends + 1)
            for j, i in enumerate(plain):
                found[i] = None if j in long else parts[j][:-1]
        for i, text in enumerate(texts):
            if found[i] is None:
                found[i] = np.array([known.setdefault(p, len(known)) for p in regex.findall(self.pattern, text)], np.int64)
        return found


class PieceEncoder(PieceSplitter):
    """Encodes lists of texts to ids; keeps the ids of pieces it has met."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        # The character that the model's vocabulary shows for each byte.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        letters = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}
        self.spelt = {i: "".join(letters[b] for b in chr(i).encode()) for i in range(LATIN_END)}
        # The ids of all known pieces in one array, and where those of each begin and how many they are.
        self.known: dict[int, int] = {}
        self.ids, self.begin, self.count = np.empty(0, np.uint32), np.empty(0, np.int64), np.empty(0, np.int64)

    def learn(self, pieces: list[str]) -> list[list[int]]:
        """The ids of pieces, each encoded on its own."""
        tokenize = self.model.tokenize
        spelt = "\uffff".join(pieces).translate(self.spelt).split("\uffff") if pieces else []
        return [[t.id for t in tokenize(s)] for s in spelt]

    def whole(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        plain = [i for i, t in enumerate(texts) if self.plain(t)]
        found: list[np.ndarray | None] = [None if t else np.empty(0, np.uint32) for t in texts]
        if plain:
            for i, ids in zip(plain, self._plain([texts[i] for i in plain]), strict=True):
                found[i] = ids
        return [self.whole(t) if ids is None else ids for t, ids in zip(texts, found, strict=True)]

    def _plain(self, texts: list[str]) -> list[np.ndarray | None]:
        rows, keys, pieces, ends_text, long = self.split(texts)
        if len(self.known) > MOST_CACHED:
            self.known = {}
            self.ids, self.begin, self.count = self.ids[:0], self.begin[:0], self.count[:0]
        known = self.known
        new = [i for i, k in enumerate(keys) if k not in known]
        fresh = self.learn([pieces[i] for i in new])
        sizes = np.fromiter(map(len, fresh), np.int64, len(fresh))
        known.update(zip([keys[i] for i in new], range(len(known), len(known) + len(new)), strict=True))
        self.begin = np.concatenate([self.begin, len(self.ids) + np.cumsum(sizes) - sizes])
        self.count = np.concatenate([self.count, sizes])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(fresh), np.uint32, int(sizes.sum()))])
        places = np.fromiter(map(known.__getitem__, keys), np.int64, len(keys))
        begin, counts = self.begin[places], self.count[places]
        each = counts[rows]
        each[ends_text] = 0
        after = np.cumsum(each)
        at = np.repeat(begin[rows] - (after - each), each) + np.arange(after[-1])
        ids = self.ids[at]
        out: list[np.ndarray | None] = np.split(ids, after[ends_text][:-1])
        for text in long.tolist():
            out[text] = None
        return out


def id_type(tokenizer_json: str) -> str:
    """The smallest little-endian NumPy type that holds every id of a tokenizer."""
    from tokenizers import Tokenizer

    return "<u2" if Tokenizer.from_str(tokenizer_json).get_vocab_size() <= 1 << 16 else "<u4"


def tokenized(docs: DataFrame, keep: list[str | Column], tokenizer_json: str, end_id: int | None = None,
              text: str = "text", dtype: str = "<u4") -> DataFrame:
    """``keep`` columns of every row with ``n_tokens`` and ``ids`` (binary, of type ``dtype``).

    NULL texts count as empty.  ``end_id`` is appended to every text's ids.
    """
    rows = docs.select(*keep, F.coalesce(F.col(text), F.lit("")).alias("__text"))
    names = rows.drop("__text").columns
    schema = rows.drop("__text").withColumns({"n_tokens": F.lit(0).cast("long"), "ids": F.lit(b"")}).schema
    end = np.array([] if end_id is None else [end_id], np.uint32)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(tokenizer_json)
        for batch in slices(batches, "__text"):
            ids = [np.concatenate([x, end]) for x in encoder.encode(batch.column("__text").to_pylist())]
            columns = [batch.column(c) for c in names]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array([len(x) for x in ids], pa.int64()),
                 pa.array([x.astype(dtype).tobytes() for x in ids], pa.binary())],
                names=[*names, "n_tokens", "ids"])

    return rows.mapInArrow(encode, schema)
