"""Documents rearranged so that a model learns to fill in their middle.

A text is cut at two random places between tokens into prefix, middle and suffix, and
written with a marker before each, the middle last.  Tokens are runs of the letters A to
Z and a to z, and every other single character.

To find the places, a text's tokens must be counted.  A rolling hash of the last bytes
cuts texts into chunks at places that only depend on what stands there, so passages that
texts share fall into equal chunks.  Each distinct chunk is counted once; what is kept of
it is how many tokens begin in it and whether a letter stands at either end.  The count of
a text follows from its chunks: a run of letters that goes on in the next chunk is one
token, not two.  Only the chunk in which a cut falls is then looked at more closely.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchcraft.llm.frames import body, documents, slices

MARKERS = ("<P>", "<S>", "<M>")     # before the prefix, the suffix and the middle
CHUNK_BITS = 10                     # chunks have 2 ** 10 bytes on average
REMEMBERED_BYTES = 1 << 26

_codes = np.arange(256)
IS_LETTER = (_codes >= 65) & (_codes <= 90) | (_codes >= 97) & (_codes <= 122)
BEGINS_CHARACTER = (_codes & 0xC0) != 0x80
GEAR = np.random.default_rng(11).integers(0, 1 << 32, 256, np.uint32)


def chunk_ends(codes: np.ndarray) -> np.ndarray:
    """Where chunks end in a run of bytes: after those at which the hash of the last 16 has its upper bits clear."""
    rolling = GEAR[codes]
    for step in (1, 2, 4, 8):
        rolling[step:] = rolling[step:] + (rolling[:-step] << np.uint32(step))
    return np.flatnonzero(rolling >> np.uint32(32 - CHUNK_BITS) == 0) + 1


def token_starts(chunk: bytes) -> np.ndarray:
    """Where tokens begin in a chunk, read on its own."""
    codes = np.frombuffer(chunk, np.uint8)
    letter = IS_LETTER[codes]
    goes_on = letter.copy()
    goes_on[1:] &= letter[:-1]
    goes_on[:1] = False
    return np.flatnonzero(BEGINS_CHARACTER[codes] & ~goes_on)


class TokenCounter:
    """Counts the tokens of texts by their chunks and remembers the chunks."""

    def __init__(self):
        self.known: dict[bytes, tuple[int, bool, bool]] = {}    # by content, so equal hashes cannot mislead
        self.held = 0

    def summary(self, chunk: bytes) -> tuple[int, bool, bool]:
        """How many tokens begin in a chunk, and whether its first and last byte are letters."""
        found = self.known.get(chunk)
        if found is None:
            found = len(token_starts(chunk)), bool(IS_LETTER[chunk[0]]), bool(IS_LETTER[chunk[-1]])
            if self.held + len(chunk) > REMEMBERED_BYTES:
                self.known, self.held = {}, 0
            self.known[chunk] = found
            self.held += len(chunk)
        return found

    def count(self, text: bytes) -> CountedText:
        ends = chunk_ends(np.frombuffer(text, np.uint8)).tolist()
        if text and (not ends or ends[-1] < len(text)):
            ends.append(len(text))
        begins = [0, *ends[:-1]]
        counts, joined, letter = [], [], False
        for a, b in zip(begins, ends, strict=False):
            tokens, first, last = self.summary(text[a:b])
            joined.append(letter and first)
            counts.append(tokens - joined[-1])
            letter = last
        return CountedText(text, begins, ends, joined, np.cumsum([0, *counts]))


class CountedText:
    """A text with the number of tokens before each of its chunks."""

    def __init__(self, text: bytes, begins: list[int], ends: list[int], joined: list[bool], before: np.ndarray):
        self.text, self.begins, self.ends, self.joined, self.before = text, begins, ends, joined, before

    @property
    def tokens(self) -> int:
        return int(self.before[-1])

    def place(self, token: int) -> int:
        """The byte at which a token begins; the end of the text for the number of its tokens."""
        if token >= self.tokens:
            return len(self.text)
        at = int(np.searchsorted(self.before, token, "right")) - 1
        starts = token_starts(self.text[self.begins[at]:self.ends[at]])
        return self.begins[at] + int(starts[token - self.before[at] + self.joined[at]])


def draws(seed: int, doc_id: object) -> list[int]:
    """Four random 32-bit numbers that depend on the seed and the document's id alone."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]


def fill_in_middle(docs: DataFrame, seed: int = 1, markers: tuple[str, str, str] = MARKERS, plain_percent: int = 10,
                   suffix_first_percent: int = 20) -> DataFrame:
    """Every document rearranged, or left plain: ``doc_id, n, form, prefix_chars, middle_chars, output``.

    ``n`` counts tokens.  ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix,
    prefix, middle; ``suffix_first_percent`` of those rearranged) or ``plain``, for
    ``plain_percent`` of the documents, for texts without any character and for those
    that hold a marker; lengths are NULL then.  The cuts depend on ``seed`` and
    ``doc_id``.  A NULL text counts as empty, and a NULL ``doc_id`` as one without digits.
    Repeated rows are each returned; other columns are ignored.
    """
    before_prefix, before_suffix, before_middle = (m.encode() for m in markers)

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter()
        for batch in slices(batches, "text"):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                counted = counter.count(text)
                one, other, plain, order = draws(seed, doc_id)
                n = counted.tokens
                if not text or plain % 100 >= 100 - plain_percent or any(m.encode() in text for m in markers):
                    rows.append((n, "plain", None, None, text))
                    continue
                a, b = (counted.place(k) for k in sorted((one % (n + 1), other % (n + 1))))
                prefix, middle, suffix = text[:a], text[a:b], text[b:]
                first = order % 100 < suffix_first_percent
                output = (before_suffix + suffix + before_prefix + prefix if first else
                          before_prefix + prefix + before_suffix + suffix) + before_middle + middle
                rows.append((n, "spm" if first else "psm", characters(prefix), characters(middle), output))
            n, form, prefix, middle, output = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(form), pa.array(prefix, pa.int64()),
                 pa.array(middle, pa.int64()), pa.array(output, pa.binary())],
                names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return (docs.select("doc_id", body().cast("binary").alias("text"))
            .mapInArrow(rearrange, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n long, form string, "
                                   "prefix_chars long, middle_chars long, output binary")
            .withColumn("output", F.col("output").cast("string")))


def characters(text: bytes) -> int:
    return int(np.count_nonzero(BEGINS_CHARACTER[np.frombuffer(text, np.uint8)]))


def restored(output: Column, form: Column, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The text that an output was made from."""
    pieces = F.split(output, "|".join(re.sub(r"(\W)", r"\\\1", m) for m in markers), -1)
    second, third, last = (F.get(pieces, F.lit(i)) for i in (1, 2, 3))
    return (F.when(form == "psm", F.concat(second, last, third)).when(form == "spm", F.concat(third, last, second))
            .otherwise(output))


def document_infilling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document was rearranged, with digests of the output and of the text restored from it."""
    return fill_in_middle(documents(spark, tables_dir)).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
