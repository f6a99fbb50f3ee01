"""Score document quality and toxicity by co-training two classifiers on separate views.

One view is the text's content, as hashed runs of three bytes. The other is what is known about
the page: its source and language, its size and the make-up of its characters. Both start from
the labelled rows. In every round each classifier scores all unlabelled documents of the corpus,
and those it is surest of join the other's training rows. At the end both are calibrated on
labelled rows that neither was trained on, and the calibrated views are combined into one score.

Training starts from about ``SAMPLE_ROWS`` labelled rows, chosen by a hash, with about
``VALUE_ROWS`` rows of either label at least, or all there are; in round r, ``EXCHANGED`` * r
documents go either way. Every document is scored on its whole text. Quality and toxicity are
learned separately, each from its own label. A few words make a long text toxic, so there the
content view is which of the most telling words occur.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import islice
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.words import slices, word_slices
from tarmac.workspace import materialize

SAMPLE_ROWS = 4_000
VALUE_ROWS = 500
# The words most unevenly spread over the two labels, and how uneven (in standard deviations).
TELLING_WORDS, TELLING_FROM = 256, 5.0
CONTENT = 2_048
PLACES = 64
ROUNDS = 2
# Documents that a classifier labels for the other, times the round, and at most which share of
# all unlabelled documents.
EXCHANGED, CONFIDENT = 200, 0.1
STEPS = 150


def _byte_kinds() -> np.ndarray:
    """Six kinds of bytes: blank, line break, capital, digit, other ASCII letter, punctuation; then the rest."""
    kinds = np.full(256, 6, np.int64)
    for byte in range(128):
        c = chr(byte)
        kinds[byte] = 1 if c == "\n" else 0 if c.isspace() else 2 if c.isupper() else 3 if c.isdigit() else 4 if c.isalpha() else 5
    return kinds


_KINDS = _byte_kinds()
_SHAPE = 7 + 3


def _features(texts: pa.Array, sources: pa.Array, langs: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Slice by slice, the content view and the page view, one row per text."""
    pages = [(crc32(f"s{s}".encode()) % PLACES, crc32(f"l{x}".encode()) % PLACES) for s, x in zip(sources.to_pylist(), langs.to_pylist())]
    done = 0
    for raw, offsets in slices(texts):
        n, sizes = len(offsets) - 1, np.diff(offsets)
        owner = np.repeat(np.arange(n), sizes)
        wide = raw.astype(np.uint32)
        run = wide[:-2] * np.uint32(0x9E3779B1) + wide[1:-1] * np.uint32(0x85EBCA77) + wide[2:] * np.uint32(0xC2B2AE3D) if len(raw) > 2 else wide[:0]
        slot = (run ^ (run >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(21)
        inside = owner[:-2] == owner[2:]
        counts = np.bincount((owner[:-2] * CONTENT + slot)[inside], minlength=n * CONTENT).reshape(n, CONTENT)
        content = np.sqrt(counts / np.maximum(sizes, 1)[:, None]).astype(np.float32)
        kinds = np.bincount(owner * 7 + _KINDS[raw], minlength=n * 7).reshape(n, 7) / np.maximum(sizes, 1)[:, None]
        variety = (counts > 0).sum(axis=1) / np.minimum(np.maximum(sizes, 1), CONTENT)
        page = np.zeros((n, PLACES + _SHAPE), np.float32)
        for i, places in enumerate(pages[done : done + n]):
            page[i, list(places)] = 1.0
        size = np.log1p(sizes) / 10
        page[:, PLACES:] = np.column_stack([kinds * 4, size, variety, variety * size])
        yield content, page
        done += n


def _word_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each text's distinct words, as sorted hashes."""
    for words in word_slices(texts):
        for a, b in zip(words.offsets[:-1], words.offsets[1:]):
            yield np.unique(words.hashes[a:b])


def _occurring(sets: Iterable[np.ndarray], telling: np.ndarray) -> np.ndarray:
    """One row per word set: 1 for each of the ``telling`` words that it has."""
    rows = [np.isin(telling, own) for own in sets]
    return np.array(rows, np.float32).reshape(len(rows), len(telling))


def _views(texts: pa.Array, sources: pa.Array, langs: pa.Array, telling: np.ndarray | None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Slice by slice, both views; with ``telling`` words, the content view is which of them occur."""
    sets = iter(()) if telling is None else _word_sets(texts)
    for content, page in _features(texts, sources, langs):
        yield content if telling is None else _occurring(islice(sets, len(page)), telling), page


def _telling_words(sets: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """The words whose share of texts differs most between labels 0 and 1."""
    words, at = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(labels, [len(own) for own in sets])
    ones, every = np.bincount(at[owner == 1], minlength=len(words)), np.bincount(at, minlength=len(words))
    n, n1 = len(labels), int((labels == 1).sum())
    share = every / n
    spread = np.sqrt(share * (1 - share) * (1 / max(n1, 1) + 1 / max(n - n1, 1))) + 1e-9
    score = np.abs(ones / max(n1, 1) - (every - ones) / max(n - n1, 1)) / spread
    score[every < 5] = 0
    best = np.argsort(-score, kind="stable")[:TELLING_WORDS]
    return words[best[score[best] >= TELLING_FROM]]


_FEATURES = "view int, label int, content binary, page binary"


def _sampled(telling: np.ndarray | None, as_sets: bool = False):
    """Turn rows (view, label, text, source, lang) into both views, or the content into word sets."""

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            views = list(_views(*batch.columns[2:], telling))
            content = [own.tobytes() for own in _word_sets(batch.column(2))] if as_sets else [row.tobytes() for view in views for row in view[0]]
            page = [row.tobytes() for view in views for row in view[1]]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(content, pa.binary()), pa.array(page, pa.binary())], names=["view", "label", "content", "page"])

    return sample


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float32).reshape(len(column), -1 if len(column) else 0)


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(z, -30, 30)))


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-4) -> np.ndarray:
    """Logistic regression by Adam over all rows; the last weight is the bias."""
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    w, m, v = np.zeros(x.shape[1]), 0.0, 0.0
    for t in range(1, STEPS + 1):
        # Products stay in the precision of x, which would otherwise be copied in every step.
        error = _sigmoid(x @ w.astype(x.dtype)) - y
        g = x.T @ error.astype(x.dtype) / len(y) + penalty * w
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        w = w - 0.2 * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.99**t)) + 1e-8)
    return w


def _apply(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return x @ w[:-1] + w[-1]


@dataclass
class QualityModel:
    """Weights of both views, and how much each view's logit counts in the score.

    With ``telling`` words, the content view is which of them occur.
    """

    content: np.ndarray
    page: np.ndarray
    combine: np.ndarray
    telling: np.ndarray | None = None


def _split(labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The labelled rows held out for calibration, and those to train on."""
    known = np.flatnonzero(labels >= 0)
    return (known[::4], np.delete(known, np.s_[::4])) if len(known) >= 40 else (known, known)


def _described(docs: DataFrame, *columns: str) -> DataFrame:
    return docs.select(*columns, *[F.col(c).cast("string") for c in ("text", "source", "lang")])


def _surest(docs: DataFrame, labels: DataFrame, id: str, weights: list[np.ndarray], telling: np.ndarray | None, most: int, good: float) -> DataFrame:
    """(id, view, label): the unlabelled documents that each view is surest of, for the other view.

    Only their scores are compared across the corpus, not their features.
    """
    shared = docs.sparkSession.sparkContext.broadcast((weights, telling))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, telling = shared.value
        for batch in batches:
            done = 0
            for views in _views(*batch.columns[1:], telling):
                n = len(views[1])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(done, n), *[pa.array(_apply(x, w).astype(np.float64)) for x, w in zip(views, weights)]], names=["id", "content", "page"])
                done += n

    rows = _described(docs.where(F.col(id).isNotNull()).withColumnRenamed(id, "id"), "id")
    scored = rows.mapInArrow(score, f"id {rows.schema['id'].dataType.simpleString()}, content double, page double")
    open_ = materialize(scored.join(labels.select(F.col(id).alias("id")), "id", "left_anti"))
    n = min(most, int(CONFIDENT * open_.count()))
    sides = [(0, F.asc, n - round(n * good)), (1, F.desc, round(n * good))]
    best = [open_.orderBy(order(view), "id").limit(count).select("id", F.lit(1 - i).alias("view"), F.lit(label).alias("label")) for i, view in enumerate(("content", "page")) for label, order, count in sides]
    return materialize(reduce(DataFrame.union, best))


def train(docs: DataFrame, labels: DataFrame, id: str = "doc_id", label: str = "quality", by_words: bool = False) -> QualityModel | None:
    """Fit on ``docs`` (text, source, lang) with the 0/1 ``label`` of some; None if none has one.

    ``by_words`` takes the most telling words for the content view. Without any telling word, the
    page view decides.
    """
    labels = labels.where(F.col(id).isNotNull() & F.col(label).isin(0, 1)).groupBy(id).agg(F.max(label).cast("int").alias("label"))
    draw = F.pmod(F.xxhash64(F.col(id), F.lit("quality sample")), F.lit(1_000_000)) / 1_000_000
    # The sample is bounded, which makes it safe to broadcast.
    sizes = {r["label"]: r["count"] for r in labels.groupBy("label").count().collect()}
    rates = [max(SAMPLE_ROWS / sum(sizes.values()), VALUE_ROWS / sizes[v]) if v in sizes else 0.0 for v in (0, 1)]
    chosen = F.broadcast(labels.where(draw < F.when(F.col("label") == 1, rates[1]).otherwise(rates[0])).withColumn("view", F.lit(-1)))
    docs = docs.select(id, "text", "source", "lang")
    found = _described(docs.join(chosen, id), "view", "label").mapInArrow(_sampled(None, by_words), _FEATURES).toArrow()
    if not len(found):
        return None
    order = np.random.default_rng(0).permutation(len(found))
    known, page, telling = found.column("label").to_numpy()[order], _matrix(found.column("page"))[order], None
    held_out, own = _split(known)
    if by_words:
        sets = [np.frombuffer(found.column("content")[i].as_py(), np.uint64) for i in order]
        telling = _telling_words([sets[i] for i in own], known[own])
        views = _occurring(sets, telling), page
    else:
        views = _matrix(found.column("content"))[order], page
    taught = [(views[i][:0], known[:0]) for i in (0, 1)]
    for round_ in range(ROUNDS + 1):
        weights = [_logistic(np.vstack([views[i][own], taught[i][0]]), np.append(known[own], taught[i][1])) for i in (0, 1)]
        if round_ < ROUNDS:
            most = EXCHANGED * (round_ + 1)
            picked = _surest(docs, labels, id, weights, telling, most, float(known[own].mean()))
            rows = docs.join(F.broadcast(picked.withColumnRenamed("id", id)), id).limit(4 * most)
            more = _described(rows, "view", "label").mapInArrow(_sampled(telling), _FEATURES).toArrow()
            if len(more):
                for_ = more.column("view").to_numpy()
                taught = [(_matrix(more.column(name)).reshape(len(more), views[i].shape[1])[for_ == i], more.column("label").to_numpy()[for_ == i]) for i, name in enumerate(("content", "page"))]
    logits = np.column_stack([_apply(views[i][held_out], weights[i]) for i in (0, 1)])
    return QualityModel(*weights, _logistic(logits / 10, known[held_out]) / np.array([10, 10, 1]), telling)


def scorer(df: DataFrame, models: list[QualityModel | None]) -> Column:
    """A column function of (text, source, lang): for each model, the probability of its label.

    A null text is scored as an empty one; a missing model gives null.
    """
    shared = df.sparkSession.sparkContext.broadcast(models)

    @F.arrow_udf("array<double>")
    def score(columns: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        models = shared.value
        for texts, sources, langs in columns:
            out = np.full((len(texts), len(models)), np.nan)
            done = 0
            sets = _word_sets(texts) if any(m and m.telling is not None for m in models) else iter(())
            for content, page in _features(texts, sources, langs):
                own = list(islice(sets, len(page)))
                for i, m in enumerate(models):
                    if m:
                        content_view = content if m.telling is None else _occurring(own, m.telling)
                        out[done : done + len(page), i] = _sigmoid(_apply(np.column_stack([_apply(content_view, m.content), _apply(page, m.page)]), m.combine))
                done += len(page)
            ends = np.arange(len(texts) + 1, dtype=np.int32) * len(models)
            yield pa.ListArray.from_arrays(ends, pa.array(out.reshape(-1), from_pandas=True))

    return score


def score_quality(docs: DataFrame, labels: DataFrame, keep_from: float = 0.5, toxic_from: float = 0.5) -> DataFrame:
    """(doc_id, score, keep, toxic_score, toxic) for every row of ``docs``.

    ``keep`` speaks of quality only; a document of good quality can be ``toxic``. Without any
    label of a kind, its scores are null, and all is kept or nothing is toxic.
    """
    models = [train(docs, labels), train(docs, labels, label="toxic", by_words=True)]
    scored = docs.select("doc_id", scorer(docs, models)("text", "source", "lang").alias("scores"))
    score, toxic = F.get("scores", F.lit(0)), F.get("scores", F.lit(1))
    return scored.select(
        "doc_id", score.alias("score"), F.coalesce(score >= keep_from, F.lit(True)).alias("keep"),
        toxic.alias("toxic_score"), F.coalesce(toxic >= toxic_from, F.lit(False)).alias("toxic"),
    )
