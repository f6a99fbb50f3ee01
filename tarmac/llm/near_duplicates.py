"""Group near-duplicate documents: weighted MinHash from darts, banded joining, exact check.

A document is the multiset of its five-word shingles. Each shingle occurrence is a region at
which hashed darts are thrown: every dart has a rank and a coordinate of the signature, and the
lowest-ranked dart of each coordinate is kept. Two documents agree on a coordinate with a
probability equal to their weighted Jaccard similarity, and a document needs only about
``k ln k`` darts however long it is. Documents that agree on a whole band of coordinates are
candidates; a pair is linked when its exact similarity is at least the one asked for. At the
default of 0.8, about one word in 45 may differ; at 0.5, one in 15.

Equal texts are reduced to one first, and within a band's bucket documents are compared with one
leader, so a group of copies of one original costs about one comparison each. What this leaves
apart in a bucket goes through an exact join on rare shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType

from tarmac.llm.columns import with_row_key
from tarmac.llm.links import connected_components
from tarmac.llm.words import Words, mix, unit, word_slices
from tarmac.operators.joins import bounded_broadcast
from tarmac.workspace import materialize

SHINGLE_WORDS = 5
SIMILARITY = 0.8
COORDINATES = 140
# A pair that is just similar enough may miss all bands with this probability.
MISS = 0.0001
DART_TEXTS = 250
# Sets are sorted by the rarity of their shingles so many at a time.
PREFIX_SETS = 1_000
# Shingle frequencies are counted in a table of 2 ** SLOT_BITS slots.
SLOT_BITS = 18
# Shingle sets of this many bytes in all may be broadcast.
BROADCAST_BYTES = 16 << 20


def band_size(similarity: float) -> int:
    """The most coordinates per band with which similar pairs still share one; 5 for 0.8."""
    return next((n for n in range(5, 1, -1) if (1 - similarity**n) ** (COORDINATES // n) <= MISS), 1)


def _shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """One hash per shingle occurrence, text by text, and the texts' offsets into them.

    The second and later occurrences of a shingle in a text hash differently, which turns the
    multiset into a plain set. A text of one to four words is a single shingle.
    """
    counts = np.diff(words.offsets)
    hashes, first = words.windows(SHINGLE_WORDS)
    owner = np.searchsorted(words.offsets, first, "right") - 1
    for width in range(1, SHINGLE_WORDS):
        if (counts == width).any():
            short, at = words.windows(width)
            text = np.searchsorted(words.offsets, at, "right") - 1
            own = counts[text] == width
            hashes, owner = np.append(hashes, short[own]), np.append(owner, text[own])
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    at = np.arange(len(hashes))
    nth = at - np.maximum.accumulate(np.where(new, at, 0))
    hashes = np.where(nth == 0, hashes, mix(hashes + nth.astype(np.uint64)))
    return hashes, np.searchsorted(owner, np.arange(len(counts) + 1))


def _signatures(regions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The signatures of all texts. A text takes as many darts however short it is, so only
    ``DART_TEXTS`` are thrown at together."""
    blocks = [np.zeros((0, COORDINATES), np.uint64)]
    for at in range(0, len(offsets) - 1, DART_TEXTS):
        own = offsets[at : at + DART_TEXTS + 1]
        blocks.append(_throw_darts(regions[own[0] : own[-1]], own - own[0]))
    return np.concatenate(blocks)


def _throw_darts(regions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each text and coordinate, the lowest-ranked dart that hits one of the text's regions.

    Darts reach a region at exponentially spaced ranks, the same for every text that has the
    region. A text looks at ranks up to a limit that yields enough darts to fill its signature;
    the few texts left with a gap try again with a limit four times as high.
    """
    sizes = np.diff(offsets)
    out = np.zeros((len(sizes), COORDINATES), np.uint64)
    todo, darts = np.flatnonzero(sizes), COORDINATES * (np.log(COORDINATES) + 2.0)
    while len(todo):
        at = np.concatenate([np.arange(offsets[t], offsets[t + 1]) for t in todo])
        owner = np.repeat(np.arange(len(todo)), sizes[todo])
        limit = (darts / sizes[todo])[owner]
        state = regions[at]
        rank = np.zeros(len(at))
        hits = []
        while len(state):
            state = mix(state + np.uint64(0x9E3779B97F4A7C15))
            rank = rank - np.log(unit(state))
            near = rank <= limit
            state, rank, owner, limit = state[near], rank[near], owner[near], limit[near]
            hits.append((rank, owner, state))
        rank, owner, dart = (np.concatenate(x) for x in zip(*hits))
        slot = owner * COORDINATES + (mix(dart ^ np.uint64(0xA5A5A5A5)) % np.uint64(COORDINATES)).astype(np.int64)
        order = np.argsort(-rank, kind="stable")
        found = np.zeros(len(todo) * COORDINATES, np.uint64)
        found[slot[order]] = dart[order] | np.uint64(1)  # the lowest rank is written last
        found = found.reshape(len(todo), COORDINATES)
        full = (found != 0).all(axis=1)
        out[todo[full]] = found[full]
        todo, darts = todo[~full], darts * 4
    return out


def band_keys(size: int) -> Column:
    """A column function: a text's keys, one for each band of ``size`` coordinates; none for a text
    without words."""
    bands = COORDINATES // size

    @F.arrow_udf(ArrayType(LongType()))
    def keys(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in columns:
            parts = []
            for words in word_slices(texts):
                signature = _signatures(*_shingles(words))[:, : bands * size].reshape(-1, bands, size)
                key = np.broadcast_to(np.arange(bands, dtype=np.uint64), signature.shape[:2])
                for i in range(size):
                    key = mix(key * np.uint64(0x9E3779B97F4A7C15) + signature[:, :, i])
                filled = np.diff(words.offsets) > 0
                ends = np.cumsum(np.append(0, filled * bands)).astype(np.int32)
                parts.append(pa.ListArray.from_arrays(ends, pa.array(key[filled].reshape(-1).view(np.int64))))
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int64()))

    return keys


@F.arrow_udf(ArrayType(IntegerType()))
def shingle_set(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """A text's shingle occurrences, as 32-bit hashes."""
    for texts in columns:
        parts = []
        for words in word_slices(texts):
            hashes, offsets = _shingles(words)
            short = (hashes >> np.uint64(32)).astype(np.uint32).view(np.int32)
            parts.append(pa.ListArray.from_arrays(offsets.astype(np.int32), pa.array(short)))
        yield pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))


def _similar(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Links (id, to) for the ``pairs`` (id, leader) whose exact similarity reaches the threshold."""
    needed = pairs.select("id").union(pairs.select("leader")).distinct()
    sets = sets.join(bounded_broadcast(needed), "id", "left_semi")
    member = sets.select(F.col("id"), F.col("shingles").alias("a"))
    leader = sets.select(F.col("id").alias("leader"), F.col("shingles").alias("b"))
    shared = F.size(F.array_intersect("a", "b"))
    leader = leader.join(bounded_broadcast(pairs.select("leader").distinct()), "leader", "left_semi")
    size = leader.agg(F.sum(F.size("b") * 4 + 64)).first()[0] or 0
    joined = pairs.join(member, "id").join(F.broadcast(leader) if size <= BROADCAST_BYTES else leader, "leader")
    return joined.where(shared >= similarity * (F.size("a") + F.size("b") - shared)).select("id", F.col("leader").alias("to"))


def _slots(shingles: np.ndarray) -> np.ndarray:
    """Places of shingle hashes in the table of rough frequencies."""
    return shingles.view(np.uint32) >> np.uint32(32 - SLOT_BITS)


def _count_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per task: how many shingles fall into each slot."""
    held = np.zeros(1 << SLOT_BITS, np.int64)
    for batch in batches:
        held += np.bincount(_slots(batch.column(0).flatten().to_numpy()), minlength=len(held))
    at = np.flatnonzero(held)
    yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), pa.array(held[at])], names=["slot", "n"])


def _prefixes(sets: DataFrame, similarity: float) -> DataFrame:
    """(id, root, shingle, place, size): each document's rarest shingles, rarest first.

    In one order of all shingles, two sets of ``similarity`` s have their first common shingle among
    the first 1 - s of either. Frequencies are rough, which can only lengthen lists.
    """
    counts = sets.select("shingles").mapInArrow(_count_slots, "slot int, n bigint").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(1 << SLOT_BITS, np.int64)
    table[counts.column("slot").to_numpy()] = counts.column("n").to_numpy()
    shared = sets.sparkSession.sparkContext.broadcast(table)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, PREFIX_SETS) for whole in batches for at in range(0, len(whole), PREFIX_SETS)):
            shingles, sizes = batch.column(2).flatten().to_numpy(), batch.column(2).value_lengths().to_numpy().astype(np.int64)
            owner = np.repeat(np.arange(len(sizes)), sizes)
            order = np.lexsort((shingles, shared.value[_slots(shingles)], owner))
            place = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            first = place <= (sizes - np.ceil(similarity * sizes - 1e-6))[owner]
            at = pa.array(owner[first])
            numbers = [pa.array(x[first].astype(np.int32)) for x in (shingles[order], place, sizes[owner])]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(at), batch.column(1).take(at), *numbers], names=["id", "root", "shingle", "place", "size"])

    kind = sets.schema["id"].dataType.simpleString()
    return sets.select("id", "root", "shingles").mapInArrow(cut, f"id {kind}, root {kind}, shingle int, place int, size int")


def _possible_pairs(sets: DataFrame, similarity: float) -> DataFrame:
    """(id, leader) for all pairs of ``sets`` (id, root, shingles) with different roots that can
    be similar enough, by a prefix-filtered join."""
    prefixes = materialize(_prefixes(sets, similarity))
    by_root = prefixes.groupBy("shingle", "root").count()
    mixed = by_root.groupBy("shingle").agg(F.max_by("root", "count").alias("major"), F.count("*").alias("roots")).where("roots > 1")
    lists = materialize(prefixes.join(mixed.drop("roots"), "shingle"))
    # Members of a list's largest class need no comparison with one another.
    one = lists.where("root <> major").select("shingle", *[F.col(c).alias(f"_{c}") for c in ("id", "root", "place", "size")])
    once = (F.col("root") == F.col("major")) | (F.col("_id") < F.col("id"))
    # From their first common shingle on, both must have enough shingles left.
    left = F.least(F.col("size") - F.col("place"), F.col("_size") - F.col("_place"))
    enough = left >= similarity / (1 + similarity) * (F.col("size") + F.col("_size")) - 1e-6
    pairs = one.join(lists, "shingle").where((F.col("root") != F.col("_root")) & once & enough)
    return pairs.select(F.greatest("id", "_id").alias("id"), F.least("id", "_id").alias("leader")).distinct()


def _downward(links: DataFrame) -> DataFrame:
    return links.select(F.greatest("id", "to").alias("id"), F.least("id", "to").alias("to"))


def _grouped(buckets: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """(id, root) of all documents that verified links join to a smaller id.

    ``buckets`` has (key, id). In every bucket all documents are compared with the one that
    shares most buckets with others. An original shares more of them than its edited copies do,
    so this settles groups of copies. Documents that still share a bucket with another class go
    through an exact join, which finds every similar pair left among them.
    """
    sizes = buckets.groupBy("key").agg(F.count("*").alias("n"))
    central = materialize(buckets.join(sizes, "key").groupBy("id").agg(F.sum("n").alias("shared")))
    leaders = buckets.join(central, "id").groupBy("key").agg(F.min(F.struct(-F.col("shared"), "id")).alias("first"))
    pairs = buckets.join(leaders.select("key", F.col("first.id").alias("leader")), "key").where("id <> leader")
    links = _downward(_similar(materialize(pairs.select("id", "leader").distinct()), sets, similarity))
    roots = connected_components(materialize(links.distinct()))

    rooted = materialize(buckets.join(roots, "id", "left").select("key", "id", F.coalesce("root", "id").alias("root")))
    mixed = rooted.groupBy("key").agg(F.min("root").alias("a"), F.max("root").alias("b")).where("a < b").select("key")
    open_ = materialize(rooted.join(mixed, "key").select("id", "root").distinct())
    if open_.isEmpty():
        return roots
    found = _similar(materialize(_possible_pairs(sets.join(bounded_broadcast(open_), "id"), similarity)), sets, similarity)
    return connected_components(materialize(found.union(roots).distinct()))


def duplicate_classes(docs: DataFrame, id: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """One row per row of ``docs``: its id as ``doc_id`` and ``class_id``, the smallest id of its class.

    Classes join documents that are connected by links of equal text or of at least the given
    ``similarity``. A null, empty or blank text is in a class of its own, as is a row without an id
    (its class is null). Rows that repeat an id share its class.
    """
    wordy = F.length(F.trim(text)) > 0
    digest = F.when(wordy & F.col(id).isNotNull(), F.md5(text))
    marked = docs.select(F.col(id).alias("doc_id"), digest.alias("digest"))
    keyed = docs.select(F.col(id).alias("doc_id"), digest.alias("digest"), band_keys(band_size(similarity))(F.col(text)).alias("keys"))
    # Equal texts have equal keys.
    texts = materialize(keyed.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("first"), F.any_value("keys").alias("keys")))
    keys = texts.select(F.col("first").alias("id"), F.explode("keys").alias("key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    buckets = materialize(keys.join(materialize(shared), "key").distinct())
    members = bounded_broadcast(materialize(buckets.select("id").distinct()))
    candidates = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).join(members, "id", "left_semi")
    sets = materialize(candidates.select("id", shingle_set(F.col("text")).alias("shingles")).dropDuplicates(["id"]))
    roots = _grouped(buckets.select("key", "id"), sets, similarity)
    texts = texts.drop("keys")
    first = materialize(texts.join(roots.withColumnRenamed("id", "first"), "first", "left").select("digest", F.coalesce("root", "first").alias("class_id")))
    return marked.join(first, "digest", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def drop_near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with one document of each class, that of the smallest id.

    If ids are missing or repeated, every row counts as a document of its own, and the first row
    of each class stays.
    """
    keyed, row = with_row_key(docs, id)
    classes = duplicate_classes(keyed, row, text, similarity)
    extra = bounded_broadcast(materialize(classes.where("doc_id > class_id").select(F.col("doc_id").alias(row))))
    return keyed.join(extra, row, "left_anti").select(*docs.columns)
