"""Byte-level BPE encoding and decoding as a tree reduction.

Encodings form a monoid. A string is cut in half, the halves are encoded by themselves, and two
neighbouring encodings are joined by encoding a window around their border again. The window
grows until the tokens next to it are known to stay.

They are known to stay because of one property of BPE: a sequence of tokens is the encoding of
its bytes exactly if every two neighbours are the encoding of their own bytes. The first merge
that would cross a border between two tokens would also cross it if only those two were encoded.
So one look at the pair on either side of the window settles all tokens beyond.

A text is first split into pieces by a pattern, and no token reaches from one piece into another.
There, and in decoding, joining is plain concatenation.

The leaves of all trees are encoded together: each step merges one pair in every string that still
has one to merge.
"""

from __future__ import annotations

import base64
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.words import hash_runs

# Strings of up to this many bytes are encoded in one go.
LEAF_BYTES = 16
# Texts are encoded about this many characters at a time.
SLICE_CHARS = 1 << 20
# Each Python worker remembers pieces until their encodings have so many ids.
KNOWN_IDS = 3_000_000

_NO_MERGE = (1 << 31) - 1
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
# A piece always ends where white space follows something else.
_CUT = regex.compile(r"(?<=\P{White_Space})(?=\p{White_Space})")


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """For each code point: letter, number, white space or other."""
    kinds = np.full(0x110000, _OTHER, np.uint8)
    # No letters or numbers are assigned beyond.
    kinds[:0x40000] = [{"L": _LETTER, "N": _NUMBER}.get(unicodedata.category(chr(i))[0], _OTHER) for i in range(0x40000)]
    kinds[[ord(c) for c in _WHITE_SPACE]] = _SPACE
    return kinds


def piece_starts(codes: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Where the pieces begin in texts joined to one array of code points; ``texts`` has the
    places where the texts begin.

    This is the split that belongs to the published rank files. A piece is a run of letters, of
    numbers, or of other characters but white space, together with one blank before it. White
    space is a piece without its last character, if something follows; that character is a piece
    of its own unless it is a blank, which goes with what follows. The English endings 's, 't,
    'm, 'd, 're, 've and 'll are pieces where no blank or other such character stands before them.
    """
    n = len(codes)
    kind = _kinds()[codes]
    opens = np.zeros(n + 3, bool)
    opens[texts[texts < n]] = True
    opens[n] = True
    follows = ~opens[1 : n + 1]  # the next character is of the same text
    after = np.append(kind[1:], _SPACE)
    starts = opens.copy()
    starts[1:n] |= kind[1:] != kind[:-1]
    last = (kind == _SPACE) & (after != _SPACE) & follows
    starts[:n] |= last
    starts[1 : n + 1][last & (codes == ord(" "))] = False
    mark = np.flatnonzero((codes == ord("'")) & starts[:n] & follows)
    padded = np.append(codes, [0, 0])
    one, two = padded[mark + 1], padded[mark + 2]
    short = np.isin(one, [ord(c) for c in "stmd"])
    long = np.isin(one, [ord(c) for c in "rv"]) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
    long &= ~opens[mark + 2]
    for found, size in ((mark[short], 2), (mark[long], 3)):
        starts[found + 1] = False
        starts[found + size] = True
    return np.flatnonzero(starts[:n])


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a ``.tiktoken`` file and their ranks, which are also their ids."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


def _hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return hash_runs(codes + np.uint64(1), starts, ends)


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places in all runs that begin at ``starts``, run after run."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


@dataclass(frozen=True)
class _Known:
    """Pieces by their sorted hashes, with the places of their ids in one array."""

    hashes: np.ndarray = field(default_factory=lambda: np.empty(0, np.uint64))
    starts: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    sizes: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    ids: np.ndarray = field(default_factory=lambda: np.empty(0, np.int32))

    def has(self, hashes: np.ndarray) -> np.ndarray:
        place = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return self.hashes[place] == hashes

    def with_more(self, hashes: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> _Known:
        order = np.argsort(hashes)
        hashes, sizes, starts = hashes[order], sizes[order], (len(self.ids) + np.cumsum(sizes) - sizes)[order]
        at = np.searchsorted(self.hashes, hashes)
        return _Known(
            np.insert(self.hashes, at, hashes), np.insert(self.starts, at, starts), np.insert(self.sizes, at, sizes), np.concatenate([self.ids, ids])
        )


class BytePairs:
    """Encodes texts by ``ranks``. A copy sent elsewhere knows the ranks only."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.known: _Known | None = None
        self.merge = lru_cache(maxsize=1 << 16)(self._merge)
        self.stays = lru_cache(maxsize=1 << 16)(lambda a, b: self.merge(a + b) == (a, b))

    def __reduce__(self) -> tuple:
        return BytePairs, (self.ranks,)

    def _merge(self, data: bytes) -> tuple[bytes, ...]:
        """The tokens of a short string: join the two neighbours of lowest rank, leftmost first,
        until no two neighbours are a token."""
        rank = self.ranks.get
        parts = [data[i : i + 1] for i in range(len(data))]
        pairs = [rank(data[i : i + 2], _NO_MERGE) for i in range(len(data) - 1)]
        while pairs and (lowest := min(pairs)) != _NO_MERGE:
            i = pairs.index(lowest)
            parts[i] += parts.pop(i + 1)
            del pairs[i]
            if i:
                pairs[i - 1] = rank(parts[i - 1] + parts[i], _NO_MERGE)
            if i < len(pairs):
                pairs[i] = rank(parts[i] + parts[i + 1], _NO_MERGE)
        return tuple(parts)

    @cached_property
    def _pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of tokens that make up a token, as sorted numbers, and what they make up."""
        rank = self.ranks.get
        found = sorted(
            (a << 32 | b, whole)
            for token, whole in self.ranks.items()
            for i in range(1, len(token))
            if (a := rank(token[:i])) is not None and (b := rank(token[i:])) is not None
        )
        keys, made = np.array([*found, (np.iinfo(np.int64).max, _NO_MERGE)], np.int64).T
        return np.ascontiguousarray(keys), made.astype(np.int32)

    def _made(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each pair makes up, which is also the rank of its merge."""
        keys, made = self._pairs
        pair = (left.astype(np.int64) << 32) + right
        place = np.searchsorted(keys, pair)
        return np.where(keys[place] == pair, made[place], _NO_MERGE).astype(np.int32)

    def leaves(self, data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of many short strings, each merged as :meth:`_merge` does it, and how many each
        has. ``data`` has the bytes of all strings one after another."""
        if not len(sizes):
            return np.empty(0, np.int32), np.empty(0, np.int64)
        width = int(sizes.max())
        single = np.array([self.ranks.get(bytes([i]), -1) for i in range(256)], np.int32)
        # A last column without a token stands before the first and after the last one.
        tokens = np.full((len(sizes), width + 1), -1, np.int32)
        tokens[np.arange(width + 1) < sizes[:, None]] = single[data]
        ranks = np.full(tokens.shape, _NO_MERGE, np.int32)
        ranks[:, :-1] = self._made(tokens[:, :-1], tokens[:, 1:])
        following = np.tile(np.arange(1, width + 2, dtype=np.int8), (len(sizes), 1))
        before = following - np.int8(2)
        rows = np.arange(len(sizes))
        while len(rows):
            open_ranks = ranks[rows]
            at = open_ranks.argmin(1)
            made = open_ranks[np.arange(len(rows)), at]
            more = made != _NO_MERGE
            rows, at, made = rows[more], at[more], made[more]
            gone = following[rows, at]
            right, left = following[rows, gone], before[rows, at]
            tokens[rows, at], tokens[rows, gone], ranks[rows, gone] = made, -1, _NO_MERGE
            following[rows, at], before[rows, right] = right, at
            ranks[rows, at] = self._made(made, tokens[rows, right])
            ranks[rows, left] = self._made(tokens[rows, left], made)
        kept = tokens >= 0
        return tokens[kept], kept.sum(1)

    def join(self, left: tuple[bytes, ...], right: tuple[bytes, ...]) -> tuple[bytes, ...]:
        """The tokens of two neighbouring strings together, from the tokens of each."""
        if self.stays(left[-1], right[0]):
            return left + right
        out = list(left)
        for i, token in enumerate(right):
            if out and self.stays(out[-1], token):
                return (*out, *right[i:])
            window = self.merge(out.pop() + token)
            while out and not self.stays(out[-1], window[0]):
                window = self.merge(out.pop() + b"".join(window))
            out += window
        return tuple(out)

    def tokens(self, data: bytes) -> tuple[bytes, ...]:
        """The tokens of a string of any length above 0."""
        if len(data) <= LEAF_BYTES:
            return self.merge(data)
        half = len(data) // 2
        return self.join(self.tokens(data[:half]), self.tokens(data[half:]))

    def _whole_tokens(self) -> _Known:
        """The pieces known from the start: a piece that is a token is never taken apart."""
        texts = {}
        for token, rank in self.ranks.items():
            try:
                texts[token.decode()] = rank
            except UnicodeDecodeError:
                pass  # part of a character, which no piece is
        ends = np.cumsum([0, *map(len, texts)])
        hashes = _hashes(np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32), ends[:-1], ends[1:])
        return _Known().with_more(hashes, np.fromiter(texts.values(), np.int32), np.ones(len(texts), np.int64))

    def _new_pieces(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the pieces at some places of ``data``, and how many each has."""
        short = sizes <= LEAF_BYTES
        ids, counts = self.leaves(data[_spread(starts[short], sizes[short])], sizes[short])
        if short.all():
            return ids, counts
        found = iter(np.split(ids, np.cumsum(counts)[:-1]))
        parts = [
            next(found) if leaf else np.fromiter(map(self.ranks.__getitem__, self.tokens(data[a : a + n].tobytes())), np.int32)
            for leaf, a, n in zip(short.tolist(), starts.tolist(), sizes.tolist())
        ]
        return np.concatenate(parts), np.fromiter(map(len, parts), np.int64, len(parts))

    def _slice(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of some texts one after another, and how many each has."""
        joined = "".join(texts)
        codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        edges = np.cumsum([0, *map(len, texts)])
        starts = piece_starts(codes, edges[:-1])
        ends = np.append(starts[1:], len(codes))[: len(starts)]
        # Every different piece is encoded once.
        hashes, first, which = np.unique(_hashes(codes, starts, ends), return_index=True, return_inverse=True)
        if self.known is None or len(self.known.ids) > KNOWN_IDS:
            self.known = self._whole_tokens()
        new = ~self.known.has(hashes)
        if new.any():
            places = np.append(0, np.cumsum(1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF)))
            begin = places[starts[first[new]]]
            found = self._new_pieces(np.frombuffer(joined.encode(), np.uint8), begin, places[ends[first[new]]] - begin)
            self.known = self.known.with_more(hashes[new], *found)
        at = np.searchsorted(self.known.hashes, hashes)[which]
        sizes = self.known.sizes[at]
        upto = np.append(0, np.cumsum(sizes))
        return self.known.ids[_spread(self.known.starts[at], sizes)], np.diff(upto[np.searchsorted(starts, edges)])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and how many each has."""
        parts, owners = [], []
        for i, text in enumerate(texts):
            at = 0
            while cut := len(text) - at > SLICE_CHARS and _CUT.search(text, at + SLICE_CHARS):
                parts.append(text[at : cut.start()])
                at = cut.start()
            parts.append(text[at:])
            owners += [i] * (len(parts) - len(owners))
        slices = np.cumsum([0, *map(len, parts)])[:-1] // SLICE_CHARS
        done = [self._slice(parts[a:b]) for a, b in zip(*_runs(slices))]
        ids, counts = (np.concatenate([np.empty(0, np.int32), *x]) for x in (zip(*done) if done else ((), ())))
        return ids.astype(np.int32), np.bincount(owners, counts, len(texts)).astype(np.int64)


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of equal values begin and end."""
    edges = np.flatnonzero(np.diff(values, prepend=-1, append=-1)) if len(values) else np.zeros(1, np.int64)
    return edges[:-1], edges[1:]


def encoder(spark: SparkSession, ranks: dict[bytes, int]) -> Column:
    """A column function: text to ``array<int>`` of token ids; none for a null or empty text.

    Control strings such as end-of-text markers are encoded like any other text.
    """
    shared = spark.sparkContext.broadcast(BytePairs(ranks))  # a worker keeps it from task to task

    @F.arrow_udf("array<int>")
    def encode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = shared.value
        for texts in columns:
            ids, counts = codec.encode(texts.fill_null("").to_pylist())
            yield pa.ListArray.from_arrays(np.append(0, np.cumsum(counts)).astype(np.int32), pa.array(ids))

    return encode


def decoder(spark: SparkSession, ranks: dict[bytes, int]) -> Column:
    """A column function: ``array<int>`` of token ids to the bytes they stand for.

    Null if the array or one of its ids is null, or if an id is no token.
    """
    shared = spark.sparkContext.broadcast(ranks)

    @F.arrow_udf("binary")
    def decode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        spelled: list[bytes | None] = [None] * (max(shared.value.values(), default=-1) + 2)
        for token, rank in shared.value.items():
            spelled[rank] = token
        table = pa.array(spelled, pa.binary())  # the last entry is null and stands for all that is no token
        for rows in columns:
            ids = rows.flatten()
            known = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(spelled)))
            parts = table.take(pc.if_else(known, ids, len(spelled) - 1))
            ends = np.cumsum(pc.fill_null(pc.list_value_length(rows), 0).to_numpy(zero_copy_only=False))
            joined = pc.binary_join(pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), parts), b"")
            yield pc.if_else(rows.is_valid(), joined, pa.scalar(None, pa.binary()))

    return decode
