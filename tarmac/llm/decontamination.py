"""Find and remove test-set passages in training documents.

Every run of 13 consecutive words of a test item is a window; an item with fewer words is one
window. The windows' hashes are broadcast in blocks of bounded size, each task slides over its
documents' words looking for them, and a hit is checked word for word before it counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tarmac.llm.columns import sets_apart, with_new
from tarmac.llm.words import word_slices
from tarmac.workspace import materialize

WINDOW_WORDS = 13
# A document is contaminated when at least one word in so many lies in a test passage.
CONTAMINATED_ONE_IN = 20
# Windows per broadcast, about 100 bytes each; a larger test set is searched block by block.
BLOCK_WINDOWS = 500_000

_FILTER_BITS = 22
_FOUND = "struct<n_words:bigint,n_hit:bigint,spans:array<int>,items:array<string>>"


def _cut_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(item, text) rows to one row per window: its width, hash, words and item."""
    for batch in batches:
        items, row = batch.column(0).to_pylist(), 0
        for words in word_slices(batch.column(1)):
            out = {"width": [], "hash": [], "words": [], "item": []}
            counts = np.diff(words.offsets)
            for width in np.unique(np.minimum(counts[counts > 0], WINDOW_WORDS)).tolist():
                hashes, first = words.windows(width)
                owner = np.searchsorted(words.offsets, first, "right") - 1
                own_width = np.minimum(counts[owner], WINDOW_WORDS) == width
                for h, at, text in zip(hashes[own_width].tolist(), first[own_width].tolist(), owner[own_width].tolist()):
                    out["width"].append(width)
                    out["hash"].append(h - 2**64 if h >= 2**63 else h)
                    out["words"].append(words.spell(at, width))
                    out["item"].append(items[row + text])
            row += len(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(out["width"], pa.int32()), pa.array(out["hash"], pa.int64()), pa.array(out["words"], pa.binary()), pa.array(out["item"], pa.string())],
                names=list(out),
            )


class _Block:
    """One block of windows, arranged for lookup by width and hash."""

    def __init__(self, table: pa.Table):
        self.widths: dict[int, tuple[np.ndarray, list[bytes], list[list[str]], np.ndarray]] = {}
        rows: dict[int, dict[int, tuple[bytes, list[str]]]] = {}
        for width, h, words, item in zip(*(table.column(c).to_pylist() for c in ("width", "hash", "words", "item"))):
            entry = rows.setdefault(width, {}).setdefault(h % 2**64, (words, []))
            if item is not None:
                entry[1].append(item)
        for width, by_hash in rows.items():
            keys = sorted(by_hash)
            hashes = np.array(keys, np.uint64)
            maybe = np.zeros(1 << _FILTER_BITS, bool)
            maybe[hashes >> np.uint64(64 - _FILTER_BITS)] = True
            self.widths[width] = (hashes, [by_hash[k][0] for k in keys], [by_hash[k][1] for k in keys], maybe)


def _search(block) -> Column:
    """A column function of (text, spans found so far) that adds this block's hits."""

    @F.arrow_udf(_FOUND)
    def search(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        lookup = block.value
        for texts, earlier in columns:
            known = earlier.to_pylist() if earlier.null_count < len(earlier) else [None] * len(earlier)
            n_words, n_hit, spans, items = [], [], [], []
            for words in word_slices(texts):
                counts = np.diff(words.offsets)
                change = np.zeros(len(words.hashes) + 1, np.int64)
                found: dict[int, set[str]] = {}
                for width, (keys, spelled, owners, maybe) in lookup.widths.items():
                    hashes, first = words.windows(width)
                    near = np.flatnonzero(maybe[hashes >> np.uint64(64 - _FILTER_BITS)])
                    at = np.minimum(np.searchsorted(keys, hashes[near]), len(keys) - 1)
                    equal = keys[at] == hashes[near]
                    at, first = at[equal], first[near[equal]]
                    # Equal hashes are equal words unless two windows collide: compare the words.
                    distinct, sample = np.unique(at, return_index=True)
                    real = [k for k, i in zip(distinct.tolist(), sample.tolist()) if words.spell(int(first[i]), width) == spelled[k]]
                    keep = np.isin(at, real)
                    at, first = at[keep], first[keep]
                    np.add.at(change, first, 1)
                    np.add.at(change, first + width, -1)
                    text = np.searchsorted(words.offsets, first, "right") - 1
                    for t, k in np.unique(np.stack([text, at]), axis=1).T.tolist():
                        found.setdefault(t, set()).update(owners[k])
                row = len(n_words)
                for t in range(len(counts)):
                    for a, b in zip((known[row + t] or [])[::2], (known[row + t] or [])[1::2]):
                        change[words.offsets[t] + a] += 1
                        change[words.offsets[t] + b] -= 1
                hit = np.concatenate([[0], np.cumsum(np.cumsum(change[:-1]) > 0)])
                hits = hit[words.offsets[1:]] - hit[words.offsets[:-1]]
                n_words += counts.tolist()
                n_hit += hits.tolist()
                for t, n in enumerate(hits.tolist()):
                    own: list[int] = []
                    if n:
                        inside = np.diff(hit[words.offsets[t] : words.offsets[t + 1] + 1])
                        own = np.flatnonzero(np.diff(np.concatenate([[0], inside, [0]]))).tolist()
                    spans.append(own)
                    items.append(sorted(found.get(t, ())))
            yield pa.StructArray.from_arrays(
                [pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()), pa.array(spans, pa.list_(pa.int32())), pa.array(items, pa.list_(pa.string()))],
                names=["n_words", "n_hit", "spans", "items"],
            )

    return search


def _with_hits(docs: DataFrame, items: DataFrame, text: str, item_id: str, item_text: str) -> DataFrame:
    """``docs`` with a ``_found`` struct of the words and items that overlap."""
    pairs = items.select(F.col(item_id).cast("string").alias("item"), F.col(item_text).cast("string").alias("text"))
    windows = materialize(pairs.mapInArrow(_cut_items, "width int, hash bigint, words binary, item string").distinct())
    blocks = max(1, -(-windows.count() // BLOCK_WINDOWS))
    out = with_new(docs, {"_found": F.lit(None).cast(_FOUND)})
    for i in range(blocks):
        rows = windows.where(F.pmod("hash", F.lit(blocks)) == i).toArrow()
        block = docs.sparkSession.sparkContext.broadcast(_Block(rows))
        earlier = out["_found"]
        out = with_new(out, {"_found": _search(block)(out[text], earlier["spans"]), "_items": earlier["items"]})
        if i:
            both = F.array_union(out["_items"], out["_found"]["items"])
            out = with_new(out, {"_found": out["_found"].withField("items", both)})
        out = out.drop("_items")
        if i + 1 < blocks:
            out = materialize(out)
    return out


def _is_contaminated(found: Column) -> Column:
    return (found["n_hit"] > 0) & (found["n_hit"] * CONTAMINATED_ONE_IN >= found["n_words"])


@sets_apart
def measure_overlap(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``docs`` with the share of each text that also occurs in the test ``items``.

    Adds ``n_words``; ``n_hit``, its words inside any test window; ``item_ids``, the items whose
    windows occur, sorted as strings; ``hit_spans``, word positions ``[from, to, from, to, ...]``;
    and ``contaminated``. Columns of these names are replaced. A null or wordless text has no
    words and no hits. An item without words has no window; one without an id still marks words.
    Repeated items count once. With no items nothing is contaminated.
    """
    out = _with_hits(docs, items, text, item_id, item_text)
    found = out["_found"]
    return with_new(out, {
        "n_words": found["n_words"],
        "n_hit": found["n_hit"],
        "hit_spans": found["spans"],
        "item_ids": F.array_sort(found["items"]),
        "contaminated": _is_contaminated(found),
    }).drop("_found")


@sets_apart
def remove_contaminated(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``docs`` without its contaminated rows; all others stay as they are."""
    out = _with_hits(docs, items, text, item_id, item_text)
    return out.where(~_is_contaminated(out["_found"])).drop("_found")


@F.arrow_udf(StringType())
def cut_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """The texts without the words at ``spans``, given as :func:`measure_overlap` returns them."""
    out, known = [], spans.to_pylist()
    for words in word_slices(texts):
        for t, (first, start) in enumerate(zip(words.offsets[:-1].tolist(), words.texts[:-1].tolist())):
            value, edges = texts[len(out)].as_py(), known[len(out)]
            if value is not None and edges:
                raw, parts, last = value.encode("utf-8"), [], 0
                for a, b in zip(edges[::2], edges[1::2]):
                    parts.append(raw[last : words.starts[first + a] - start])
                    last = words.ends[first + b - 1] - start
                value = b"".join([*parts, raw[last:]]).decode("utf-8")
            out.append(value)
    return pa.array(out, pa.string())
