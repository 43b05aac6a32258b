"""Secrets in texts: keyword prefilter, anchored patterns near its hits, checksums.

An Aho-Corasick automaton finds all keywords in one pass over the text.  Only
where one occurs is the pattern of its kind tried, anchored at that place.
Runs of hex digits have no keyword; for them the text is mapped to one letter
per character class, in which a run of 24 digits is a plain substring.
Access tokens that carry a checksum count only if it is right.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm.shared import text_or_empty

#: Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "checked")

LEAST_VALUE, LEAST_ACCESS, LEAST_HEX = 6, 20, 24

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                    r"""([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
#: Code host and package registry tokens: 30 random characters, then their CRC-32 in base 62.
CHECKED = re.compile(r"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")

KEYWORDS = {
    "assign": ("password", "passwd", "secret", "token", "apikey", "api_key"),
    "access": ("akia",),
    "checked": ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
}
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

#: Hex digits become "h", all other bytes ".".
HEX_CLASS = bytes(104 if chr(b) in "0123456789abcdef" else 46 for b in range(256))
HEX_RUN = b"h" * LEAST_HEX


@lru_cache(maxsize=1)
def _keywords() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, words in KEYWORDS.items():
        for word in words:
            automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    return automaton


def checksum_holds(body: str, check: str) -> bool:
    """Whether ``check`` is the CRC-32 of ``body`` in six base-62 digits."""
    value = 0
    for digit in check:
        value = value * 62 + BASE62.index(digit)
    return value == zlib.crc32(body.encode())


def _accepted(kind: str, match: re.Match) -> bool:
    if kind == "assign":
        return len(match[2]) >= LEAST_VALUE
    if kind == "access":
        return len(match[0]) >= LEAST_ACCESS
    return checksum_holds(match[1], match[2])


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret, in code points, by start and then kind.

    Matches of one kind don't overlap and are taken from the left.  A match
    that is too short is no secret, but its characters stay used up.
    """
    raw = text.encode()
    patterns = {"assign": ASSIGN, "access": ACCESS, "checked": CHECKED}
    # One character per byte: all patterns are ASCII, and lower-casing keeps places.
    letters, lowered = raw.decode("latin-1"), raw.lower().decode("latin-1")
    free = dict.fromkeys(patterns, 0)
    found = []
    for last, (kind, length) in _keywords().iter(lowered):
        start = last - length + 1
        if start >= free[kind] and (match := patterns[kind].match(letters, start)):
            free[kind] = match.end()
            if _accepted(kind, match):
                found.append((kind, start, match.end()))
    classes = raw.translate(HEX_CLASS)
    start = classes.find(HEX_RUN)
    while start >= 0:
        end = classes.find(b".", start)
        end = len(raw) if end < 0 else end
        found.append(("hex", start, end))
        start = classes.find(HEX_RUN, end)
    found.sort(key=lambda span: (span[1], KINDS.index(span[0])))
    return found if len(raw) == len(text) else _in_code_points(raw, found)


def _in_code_points(raw: bytes, spans: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Spans in bytes as spans in code points; spans themselves are ASCII."""
    moved, at, count = [], 0, 0
    for kind, start, end in spans:
        count += len(raw[at:start].decode())
        at = start
        moved.append((kind, count, count + end - start))
    return moved


def scan_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with secrets, an array of (kind, start, end) per whole text; null text: none.

    A column of that name is replaced.
    """
    @F.pandas_udf("array<struct<kind: string, start: long, end: long>>")
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(t)]
                             for t in texts], dtype=object)

    return docs.withColumn("secrets", spans(text_or_empty()))
