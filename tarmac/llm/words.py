"""Word hashing over whole Arrow batches, without a Python loop over words.

A word is a run of ASCII letters and digits and of any non-ASCII characters; A-Z count as
a-z. Each word gets a 64-bit hash that depends on its bytes only, so every task, run and
machine agrees on it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Texts are hashed in slices of about this many bytes, which bounds a task's memory to some
# tens of megabytes; a single longer text is taken whole.
SLICE_BYTES = 1_000_000

_BASE = 0x9E3779B97F4A7C15
_WIDE = np.uint64(0xD6E8FEB86659FD93)


def _folding() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[ord("A") : ord("Z") + 1] += 32
    ascii_words = set(range(ord("0"), ord("9") + 1)) | set(range(ord("A"), ord("Z") + 1)) | set(range(ord("a"), ord("z") + 1))
    table[[b for b in range(128) if b not in ascii_words]] = 0
    return table


_FOLD = _folding()


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def unit(x: np.ndarray) -> np.ndarray:
    """Hashes as doubles in (0, 1]."""
    return ((x >> np.uint64(11)).astype(np.float64) + 1.0) * 2.0**-53


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2**64."""
    up = np.full(n, _BASE, dtype=np.uint64)
    down = np.full(n, pow(_BASE, -1, 2**64), dtype=np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def hash_runs(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each run of positive ``values``, from its start to before its end."""
    # Round the table size up, so that slices of similar size share one table.
    up, down = _powers(max(2**20, 1 << int(len(values)).bit_length()))
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


@dataclass
class Words:
    """The words of consecutive texts: ``hashes[offsets[i]:offsets[i + 1]]`` are those of text i,
    which begins at byte ``texts[i]``."""

    hashes: np.ndarray
    offsets: np.ndarray
    texts: np.ndarray
    folded: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def spell(self, first: int, count: int) -> bytes:
        """``count`` words from word ``first`` on, lower-cased and joined by blanks."""
        return b" ".join(self.folded[self.starts[i] : self.ends[i]].tobytes() for i in range(first, first + count))

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``width`` words inside one text, and each run's first word."""
        n = len(self.hashes) - width + 1
        if n <= 0:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        lengths = np.diff(self.offsets)
        text_end = np.repeat(self.offsets[1:], lengths)[:n]
        first = np.flatnonzero(np.arange(n) + width <= text_end)
        run = np.zeros(n, np.uint64)
        for i in range(width):
            run = run * _WIDE + self.hashes[i : i + n]
        return mix(run[first]), first


def slices(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Cut a string array into (bytes, text offsets) slices of about ``SLICE_BYTES``; null is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1)
        yield raw[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
        at = to


def hash_words(raw: np.ndarray, text_offsets: np.ndarray) -> Words:
    """Find and hash the words of the texts that ``raw`` holds one after another."""
    folded = _FOLD[raw]
    inside = folded != 0
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = text_offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(raw))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(hash_runs(folded, starts, ends), np.searchsorted(starts, text_offsets), text_offsets, folded, starts, ends)


def word_slices(texts: pa.Array) -> Iterator[Words]:
    """The hashed words of a string array, slice by slice in row order."""
    for raw, offsets in slices(texts):
        yield hash_words(raw, offsets)
