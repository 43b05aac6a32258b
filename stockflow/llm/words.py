"""Words of whole batches of texts as 64-bit hashes, computed without a loop over words."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

#: The token that ends every text; it is also what a text's first word follows.
END = np.uint64(0x9E3779B97F4A7C15)

#: Bytes of text in one part.
CHUNK = 1 << 22

#: Bytes of text hashed at a time, with some 40 bytes of memory for each.
BLOCK = 1 << 19

#: A fixed odd base, its inverse modulo 2**64 and a fixed random number per byte.
BASE = 0xD6E8FEB86659FD93
LETTERS = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    values = np.full(n, base, np.uint64)
    values[0] = 1
    return np.cumprod(values)


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads every bit over the whole number."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def tokens(texts: Iterable[str]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The tokens of many texts in parts: first text's index, token hashes, tokens per text.

    A to Z count as lower case, words end at ASCII white space, and every text
    ends with END.
    """
    hashed, done, held, size, first = [], 0, [], 0, 0
    for text in texts:
        raw = text.encode().lower()
        held.append(raw)
        size += len(raw) + 1
        if size >= BLOCK or done + size >= CHUNK:
            hashed.append(_hashed(held, size))
            done, held, size = done + size, [], 0
            if done >= CHUNK:
                words, counts = map(np.concatenate, zip(*hashed))
                yield first, words, counts
                hashed, done, first = [], 0, first + len(counts)
    if held:
        hashed.append(_hashed(held, size))
    if hashed:
        yield first, *map(np.concatenate, zip(*hashed))


def _hashed(texts: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
    letters = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    blank = (letters == 32) | ((letters >= 9) & (letters <= 13))
    # A word starts after and ends before a blank; the first one has none before it.
    edges = np.flatnonzero(np.diff(blank, prepend=True))
    starts, stops = edges[0::2], edges[1::2]
    sums = _powers(BASE, size)
    sums *= LETTERS[letters]
    sums = np.concatenate(([np.uint64(0)], np.cumsum(sums, out=sums)))
    words = (sums[stops] - sums[starts]) * _powers(pow(BASE, -1, 1 << 64), size)[starts]
    ends = np.cumsum([len(t) + 1 for t in texts])
    text_of = np.searchsorted(ends, starts, side="right")
    found = np.full(len(words) + len(texts), END, np.uint64)
    found[np.arange(len(words)) + text_of] = mix(words)
    return found, np.bincount(text_of, minlength=len(texts)) + 1
