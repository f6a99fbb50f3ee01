"""Phrase collocations of two and three words, mined from a sample and its negative border.

Toivonen's method finds all frequent phrases in few passes. A sample of the texts proposes
phrases. One pass over all texts then counts the proposed phrases and their negative border: the
phrases that were not proposed although all their shorter parts were. A border phrase that turns
out frequent is a failure of the sample. Its longer phrases have not been counted yet, so another
pass counts those, until no counted phrase opens new ones. Phrases have three words at most,
which ends this after three passes at the latest.

These passes count hashes of phrases, which are small to shuffle, and keep what was proposed or
found as fixed-size tables of marked slots, one slot per hash. Phrases that share a slot or a hash
are counted needlessly or too high, never missed. A last pass spells out the phrases found and
counts them exactly.

A phrase lies within one piece of text between punctuation marks or line breaks. Its score
compares how often it occurs with how often its parts do, for the cut that speaks most against it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.words import hash_runs, mix, slices
from tarmac.workspace import materialize

MAX_WORDS = 3
# The sample has about this many texts, whatever the size of the corpus.
SAMPLE_TEXTS = 8_000
# Tables of marked phrases have 2 ** SLOT_BITS slots of one bit.
SLOT_BITS = 25

_INSIDE, _BLANK, _BREAK = range(3)


def _byte_kinds() -> np.ndarray:
    kinds = np.full(256, _INSIDE, np.uint8)
    kinds[list(b"\x20\x09")] = _BLANK
    kinds[list(b".,;:!?\x0a\x0b\x0c\x0d")] = _BREAK
    return kinds


def _lower() -> np.ndarray:
    lower = np.arange(256, dtype=np.uint8)
    lower[ord("A") : ord("Z") + 1] += 32
    return lower


_KINDS, _LOWER = _byte_kinds(), _lower()


class Marked:
    """One table of marked slots for each number of words."""

    def __init__(self, tables: np.ndarray):
        self.tables = tables

    @classmethod
    def everything(cls) -> Marked:
        return cls(np.full((MAX_WORDS, (1 << SLOT_BITS) // 64), ~np.uint64(0)))

    @classmethod
    def of(cls, phrases: DataFrame) -> Marked:
        """Mark ``phrases`` (hash, ...). However many they are, the tables keep their size."""
        slot = F.shiftrightunsigned("hash", 64 - SLOT_BITS)
        words = F.col("hash").bitwiseAND(F.lit(3)).cast("int")
        slots = phrases.select(words.alias("words"), F.shiftright(slot, 6).cast("int").alias("cell"), slot.bitwiseAND(F.lit(63)).cast("int").alias("bit"))
        cells = slots.groupBy("words", "cell").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")).toArrow()
        tables = np.zeros((MAX_WORDS, (1 << SLOT_BITS) // 64), np.uint64)
        tables[cells.column("words").to_numpy() - 1, cells.column("cell").to_numpy()] = cells.column("bits").to_numpy().view(np.uint64)
        return cls(tables)

    def holds(self, words: int, hashes: np.ndarray) -> np.ndarray:
        slot = hashes >> np.uint64(64 - SLOT_BITS)
        return (self.tables[words - 1][slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) > 0


@dataclass
class _Phrases:
    """All phrases of some texts. ``hashes[k]`` and ``whole[k]`` speak of the phrases of k + 1 words
    by their first word; a phrase is whole if it lies within one piece. The lowest two bits of a
    hash are the number of words."""

    hashes: list[np.ndarray]
    whole: list[np.ndarray]
    text: np.ndarray
    spelled: np.ndarray
    begins: np.ndarray
    ends: np.ndarray

    def bordered(self, marked: Marked) -> list[np.ndarray]:
        """Which phrases are marked or in the border: all their shorter parts are marked."""
        out = [self.whole[0]]
        for k in range(1, len(self.hashes)):
            parts = marked.holds(k, self.hashes[k - 1])
            out.append(self.whole[k] & parts[:-1] & parts[1:])
        return out

    def marked(self, marked: Marked) -> list[np.ndarray]:
        return [whole & marked.holds(k, hashes) for k, (hashes, whole) in enumerate(zip(self.hashes, self.whole), 1)]

    def spell(self, at: np.ndarray, words: int) -> pa.Array:
        """The phrases that begin with the words ``at``, with single blanks."""
        length = self.ends[at + words - 1] - self.begins[at]
        upto = np.cumsum(length)
        letters = self.spelled[np.arange(upto[-1]) + np.repeat(self.begins[at] - upto + length, length)]
        return pa.Array.from_buffers(pa.string(), len(at), [None, pa.py_buffer(np.append(0, upto).astype(np.int32)), pa.py_buffer(letters)])


def _phrases(raw: np.ndarray, offsets: np.ndarray, langs: np.ndarray) -> _Phrases | None:
    """The phrases of texts that lie one after another, with a hash of each text's language."""
    kind, low = _KINDS[raw], _LOWER[raw]
    inside = kind == _INSIDE
    edge = np.zeros(len(raw) + 1, bool)
    edge[offsets] = True
    opens, closes = inside & edge[:-1], inside & edge[1:]
    opens[1:] |= inside[1:] & ~inside[:-1]
    closes[:-1] |= inside[:-1] & ~inside[1:]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    if not len(starts):
        return None
    text = np.searchsorted(offsets, starts, "right") - 1
    piece = np.cumsum(kind == _BREAK)[starts] + text * (len(raw) + 1)
    word = hash_runs(low + np.uint64(1), starts, ends) + langs[text]
    run, hashes, whole = word, [], []
    for k in range(min(MAX_WORDS, len(word))):
        if k:
            run = run[:-1] * np.uint64(0xD6E8FEB86659FD93) + word[k:]
        hashes.append(mix(run) & ~np.uint64(3) | np.uint64(k + 1))
        whole.append(piece[: len(run)] == piece[k:])
    # With exactly one blank after every word, a phrase is spelled by one stretch of the text.
    size = ends - starts + 1
    upto = np.cumsum(size)
    spelled, letters = np.full(upto[-1], ord(" "), np.uint8), np.ones(upto[-1], bool)
    letters[upto - 1] = False
    spelled[letters] = low[inside]
    return _Phrases(hashes, whole, text, spelled, upto - size, upto - 1)


def _per_slice(batch: pa.RecordBatch) -> Iterator[tuple[_Phrases, pa.Array]]:
    """The phrases of a batch of (lang, text), slice by slice, and the texts' languages."""
    done = 0
    for raw, offsets in slices(batch.column(1)):
        langs = batch.column(0).slice(done, len(offsets) - 1).dictionary_encode()
        done += len(langs)
        salts = np.array([crc32(lang.encode()) + 1 for lang in langs.dictionary.to_pylist()], np.uint64)
        found = _phrases(raw, offsets, mix(salts)[langs.indices.to_numpy()])
        if found:
            yield found, langs


def _count_hashes(rows: DataFrame, now: Marked, before: Marked | None = None) -> DataFrame:
    """(hash, n) for the phrases of ``rows`` (lang, text) that are marked ``now`` or in the border,
    without those for which that was so ``before``."""
    shared = rows.sparkSession.sparkContext.broadcast((now, before))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, before = shared.value
        for batch in batches:
            for found, _ in _per_slice(batch):
                wanted = found.bordered(now)
                if before is not None:
                    wanted = [a & ~b for a, b in zip(wanted, found.bordered(before))]
                hashes, times = np.unique(np.concatenate([h[w] for h, w in zip(found.hashes, wanted)]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(times)], names=["hash", "n"])

    return rows.mapInArrow(count, "hash bigint, n bigint").groupBy("hash").agg(F.sum("n").alias("n"))


def _count_spelled(rows: DataFrame, marked: Marked) -> DataFrame:
    """(lang, words, phrase, n) for the ``marked`` phrases; the empty phrase counts all words."""
    shared = rows.sparkSession.sparkContext.broadcast(marked)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found, langs in _per_slice(batch):
                code = langs.indices.to_numpy()[found.text]
                total = np.bincount(code, minlength=len(langs.dictionary))
                parts = [(langs.dictionary, 0, pa.array([""] * len(total)), total)]
                for words, wanted in enumerate(found.marked(shared.value), 1):
                    at = np.flatnonzero(wanted)
                    if len(at):
                        _, first, times = np.unique(found.hashes[words - 1][at], return_index=True, return_counts=True)
                        at = at[first]
                        parts.append((langs.dictionary.take(pa.array(code[at])), words, found.spell(at, words), times))
                for lang, words, phrase, times in parts:
                    yield pa.RecordBatch.from_arrays([lang, pa.array(np.full(len(times), words, np.int32)), phrase, pa.array(times)], names=["lang", "words", "phrase", "n"])

    counted = rows.mapInArrow(count, "lang string, words int, phrase string, n bigint")
    return counted.groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n"))


def frequent_phrases(rows: DataFrame, min_count: int, sample_texts: int) -> DataFrame:
    """(lang, words, phrase, n): every phrase of ``rows`` (lang, text) that occurs ``min_count``
    times or more, and per language the empty phrase, which counts all words."""
    rate = min(1.0, sample_texts / max(1, rows.count()))
    often = F.col("n") >= min_count
    proposed = _count_hashes(rows.sample(rate, seed=0) if rate < 1 else rows, Marked.everything())
    now = Marked.of(proposed.where(F.col("n") >= min(min_count, max(3, min_count * rate))))
    found = materialize(_count_hashes(rows, now).where(often))
    while True:
        grown = Marked(now.tables | Marked.of(found).tables)
        # Phrases of most words have no longer ones to open.
        if (grown.tables[:-1] == now.tables[:-1]).all():
            return materialize(_count_spelled(rows, Marked.of(found)).where(often | (F.col("words") == 0)))
        found = found.union(materialize(_count_hashes(rows, grown, now).where(often)))
        now = grown


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", min_count: int = 10, top: int = 2000, absorbed_from: float = 0.5, sample_texts: int = SAMPLE_TEXTS) -> DataFrame:
    """Each language's ``top`` phrases: lang, rank, phrase, a, l, r, n, score.

    Words are lower-cased (A-Z only) and stand between blanks and tabs. ``a`` counts the phrase,
    ``n`` all words of the language. Cutting the phrase in two gives the counts ``l`` and ``r`` of
    its parts and the score ``a * a / (l * r)`` in millionths, rounded down; the cut with the lowest
    score counts, of several the first. A phrase is left out if a longer frequent phrase around it
    occurs at least ``absorbed_from`` times as often. Order: score, ``a``, both falling, phrase.

    A null text is empty, a null language is ``und``, and an empty table gives no rows.
    """
    rows = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    found = frequent_phrases(rows, min_count, sample_texts)
    known = found.where("words > 0").select("lang", "phrase", "n")
    cuts = found.where("words > 1").withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.selectExpr("lang", "phrase", "words", "n as a", "k", "substring_index(phrase, ' ', k) as head", "substring_index(phrase, ' ', k - words) as tail")
    cuts = cuts.join(known.toDF("lang", "head", "l"), ["lang", "head"]).join(known.toDF("lang", "tail", "r"), ["lang", "tail"])
    wide = "cast({} as decimal(19, 0))".format
    score = F.expr(f"({wide('a')} * {wide('a')} * 1000000) div ({wide('l')} * {wide('r')})")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    inner = found.where("words > 2").withColumn("k", F.explode(F.array(F.lit(1), F.lit(-1))))
    around = inner.groupBy("lang", F.expr("substring_index(phrase, ' ', k * (words - 1))").alias("phrase")).agg(F.max("n").alias("longer"))
    kept = scored.join(around, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (F.col("longer") < absorbed_from * F.col("a")))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = found.where("words = 0").select("lang", F.col("n").alias("total"))
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")
