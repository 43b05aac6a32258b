"""Packing tokenised documents into training sequences of a fixed length.

Sum-of-squares online packing: a document goes to the fill level that leaves
the smallest sum of squared counts of partially filled windows.  Spreading the
windows over many levels keeps a fitting one at hand for what comes next.  All
that the choice needs is an array with the number of windows at each level.

Each task packs the documents of its own split in one pass, so nothing is
shuffled.  A window is done when it is full.  Windows still open at the end of a
split, or when ``MAX_OPEN`` of them have gathered, are joined by cutting their
documents.  Only what is left at the end of a split makes shorter sequences, of
powers of two, which need no padding.
"""

from __future__ import annotations

import struct
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from stockflow.llm.shared import NO_ID, text_or_empty

#: Partially filled windows a task holds, with their token ids: 64 MB at 2048 tokens.
MAX_OPEN = 8_192

#: Words whose token ids a worker remembers.
MAX_WORDS = 1_000_000

PIECES = ("doc_id long, start long, length long, doc_tokens long, "
          "sequence_id long, offset long, ids binary")


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int,
                   window: int = 2048) -> DataFrame:
    """Cut and place every document's tokens into sequences of at most ``window`` tokens.

    Returns one row per piece: doc_id, start (the document's tokens before the
    piece), length, doc_tokens (the document's tokens, its end token
    included), sequence_id, offset (place in the sequence) and ids (little-
    endian unsigned 32-bit token ids).  Offsets of a sequence follow each
    other from 0 without gaps.

    A null or empty text is its end token alone.  Each row of ``docs`` is a
    document of its own, also when ids repeat or are missing.  The tokenizer must be
    a lower-case byte-level BPE that splits at white space and between letters
    and marks, so that words can be encoded one by one; its file must be
    readable under the same path on every executor.
    """
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(tokenizer_file)
        end = _as_bytes([end_id])
        packer = Packer(window, first_sequence=TaskContext.get().partitionId() << 32)
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                packer.add(doc_id, np.frombuffer(encoder.text(text) + end, "<u4"))
            yield packer.placed()
        packer.finish()
        yield packer.placed()

    return (docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"),
                        text_or_empty().alias("text")).mapInPandas(pack, PIECES)
            .withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID))))


class WordEncoder(dict):
    """Token ids of words and texts as bytes; each different word is encoded once."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.byte_letters = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.marks = {mark: self._encode(mark) for mark in (b".", b",")}

    def text(self, text: str) -> bytes:
        raw = text.encode()
        if len(self) > MAX_WORDS:
            self.clear()
        # Marks such as <|endoftext|> are tokens only as written; all else ignores case.
        words = (raw if b"<|" in raw else raw.lower()).split()
        return b"".join([self[word] for word in words])

    def __missing__(self, word: bytes) -> bytes:
        mark = self.marks.get(word[-1:], b"") if len(word) > 1 else b""
        body = (word[:-1] if mark else word).decode()
        if not self._plain(body):
            ids = self._encode(word)
        else:
            mapped = body if body.isascii() else self.byte_letters.pre_tokenize_str(body)[0][0]
            ids = _as_bytes([token.id for token in self.model.tokenize(mapped)]) + mark
        self[word] = ids
        return ids

    def _encode(self, word: bytes) -> bytes:
        return _as_bytes(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids)

    @staticmethod
    def _plain(text: str) -> bool:
        """Whether the text is one run of lower-case letters, which the vocabulary merges directly."""
        return text.isalpha() and (text.isascii() or (
            text == text.lower() and unicodedata.is_normalized("NFC", text)))


@lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    """One per worker process, which serves many tasks."""
    return WordEncoder(path)


def _as_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class Packer:
    """Windows filled one document at a time."""

    def __init__(self, window: int, first_sequence: int = 0):
        self.window = window
        self.next_sequence = first_sequence
        #: Number of open windows by fill level; full ones are closed, so theirs stays at zero.
        self.levels = np.zeros(window + 1, np.int64)
        self.open: dict[int, list[list[tuple]]] = {}
        self.rows: list[tuple] = []

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        """Place a document: full windows first, the rest by least sum of squares."""
        total, start = len(ids), 0
        while total - start >= self.window:
            self._close([(doc_id, start, total, ids[start:start + self.window])])
            start += self.window
        if start < total:
            piece = (doc_id, start, total, ids[start:])
            level = self._best_level(total - start)
            pieces = self.open[level].pop() if level else []
            self.levels[level] -= level > 0
            self._keep([*pieces, piece], level + total - start)
            if self.levels.sum() >= MAX_OPEN:
                self.join_open()

    def _best_level(self, size: int) -> int:
        """The level (0: a new window) whose change adds least to the sum of squared counts.

        Moving a window from level h to h + size changes the sum by
        2 * (count[h + size] - count[h] + 1); full windows count for nothing.
        Among equal changes the fullest window is taken.
        """
        counts = self.levels
        levels = np.flatnonzero(counts[:self.window + 1 - size])
        levels = np.append(0, levels)
        to = levels + size
        change = np.where(to == self.window, 0, 2 * counts[to] + 1)
        change[1:] -= 2 * counts[levels[1:]] - 1
        return int(levels[len(levels) - 1 - np.argmin(change[::-1])])

    def _keep(self, pieces: list[tuple], level: int) -> None:
        if level == self.window:
            self._close(pieces)
        else:
            self.open.setdefault(level, []).append(pieces)
            self.levels[level] += 1

    def join_open(self) -> None:
        """Fill the open windows from each other, cutting where one is full; the last stays open."""
        rest = self._fill(self._take_open(), self.window)
        if rest:
            self._keep(rest, sum(len(piece[3]) for piece in rest))

    def finish(self) -> None:
        """Close all windows; what doesn't fill one is cut into powers of two."""
        rest = self._fill(self._take_open(), self.window)
        while rest:
            left = sum(len(piece[3]) for piece in rest)
            rest = self._fill(rest, 1 << (left.bit_length() - 1))

    def _take_open(self) -> list[tuple]:
        """The pieces of all open windows, which are gone then; the fullest come first."""
        pieces = [piece for level in sorted(self.open, reverse=True)
                  for pieces in self.open[level] for piece in pieces]
        self.open.clear()
        self.levels[:] = 0
        return pieces

    def _fill(self, left: list[tuple], size: int) -> list[tuple]:
        """Close sequences of ``size`` tokens made of the pieces; returns what is left over."""
        pieces, room = [], size
        for doc_id, start, total, ids in left:
            while len(ids):
                part, ids = ids[:room], ids[room:]
                pieces.append((doc_id, start, total, part))
                start += len(part)
                room -= len(part)
                if not room:
                    self._close(pieces)
                    pieces, room = [], size
        return pieces

    def _close(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, total, ids in pieces:
            self.rows.append((doc_id, start, len(ids), total, self.next_sequence, offset,
                              ids.tobytes()))
            offset += len(ids)
        self.next_sequence += 1

    def placed(self) -> pd.DataFrame:
        """The pieces of the windows done since the last call."""
        rows, self.rows = self.rows, []
        names = [field.split()[0] for field in PIECES.split(", ")]
        return pd.DataFrame(rows, columns=names)
