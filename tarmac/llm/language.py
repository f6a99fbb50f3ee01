"""Language identification with sparse logistic regression on character n-grams.

Two- and three-character runs of the lower-cased text, with everything but letters read as a
blank, are hashed to features weighted by TF-IDF. A multinomial logistic regression is trained
by follow-the-regularised-leader with L1 and L2 penalties, then its temperature is set on rows
it was not trained on, so that scores can be read as probabilities.

Document frequencies cover every training row. The classifier itself is fitted on a sample of
about ``SAMPLE_ROWS`` rows, chosen by a hash, in which every language has about
``LANGUAGE_ROWS`` rows at least, or all it has; whole texts are read throughout. Of more than
``MAX_LANGUAGES`` labels the most frequent are learned, so a column full of stray labels does no harm.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
SAMPLE_ROWS = 5_000
LANGUAGE_ROWS = 200
MAX_LANGUAGES = 300
FEATURES = 1 << 15
EPOCHS = 2
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.05, 0.05
# Relative n-gram frequencies are tiny; this brings a feature value to the order of one.
SCALE = 50.0
SLICE_CHARS = 500_000


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each Unicode code point, itself if it is a letter, else 0."""
    return np.fromiter((i if chr(i).isalpha() else 0 for i in range(0x110000)), np.uint32, 0x110000)


def _ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Slice by slice: features of all n-grams, each text's first feature, each text's letters."""
    values = [(t or "").lower() for t in texts.to_pylist()]
    at = 0
    while at < len(values):
        to, chars = at, 0
        while to < len(values) and (to == at or chars + len(values[to]) <= SLICE_CHARS):
            chars += len(values[to])
            to += 1
        # A blank before and after each text marks its edges.
        joined = "".join(f" {v} " for v in values[at:to])
        code = _letters()[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)]
        offsets = np.cumsum([0] + [len(v) + 2 for v in values[at:to]])
        letters = np.add.reduceat((code > 0).astype(np.int64), offsets[:-1])
        pair = code[:-1] * np.uint32(0x9E3779B1) + code[1:] * np.uint32(0x85EBCA77)
        triple = pair[:-1] * np.uint32(0xC2B2AE3D) + code[2:] * np.uint32(0x27D4EB2F)
        features = np.zeros((len(code), 2), np.uint32)
        features[:-1, 0] = _slot(pair)
        features[:-2, 1] = _slot(triple ^ np.uint32(0x165667B1))
        # Pairs and triples that would run over a text's end read as its blank edge.
        edge = offsets[1:]
        features[edge - 1] = 0
        features[edge - 2, 1] = 0
        yield features.reshape(-1), offsets[:-1] * 2, letters
        at = to


def _slot(h: np.ndarray) -> np.ndarray:
    h = h ^ (h >> np.uint32(15))
    h = h * np.uint32(0x2C1B3C6D)
    return (h >> np.uint32(17)) % np.uint32(FEATURES)


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per task: how many texts hold each feature; feature -1 counts the texts."""
    held, texts = np.zeros(FEATURES, np.int64), 0
    for batch in batches:
        for features, starts, _ in _ngrams(batch.column(0)):
            ends = np.append(starts[1:], len(features))
            for a, b in zip(starts, ends):
                seen = np.zeros(FEATURES, bool)
                seen[features[a:b]] = True
                held += seen
            texts += len(starts)
    at = np.flatnonzero(held)
    yield pa.RecordBatch.from_arrays([pa.array(np.append(at, -1), pa.int32()), pa.array(np.append(held[at], texts), pa.int64())], names=["feature", "texts"])


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(label, text) rows to (label, features, relative frequencies)."""
    for batch in batches:
        ids, shares = [], []
        for features, starts, _ in _ngrams(batch.column(1)):
            for own in np.split(features, starts[1:]):
                found, times = np.unique(own, return_counts=True)
                ids.append(found.astype(np.int32))
                shares.append((times / len(own)).astype(np.float32))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.list_(pa.int32())), pa.array(shares, pa.list_(pa.float32()))], names=["label", "ids", "shares"])


@dataclass
class LanguageModel:
    """``weights[f]`` holds feature f's weight per language, IDF and temperature included."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _leader_weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The weights that follow-the-regularised-leader plays for its gradient sums ``z``, ``n``."""
    return np.where(np.abs(z) <= L1, 0.0, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(n)) / ALPHA + L2))


def _fit(features: np.ndarray, amounts: np.ndarray, starts: np.ndarray, labels: np.ndarray, classes: int) -> tuple[np.ndarray, float]:
    """Train on four rows in five, then pick the temperature on the fifth.

    Row i has the features and values from ``starts[i]`` to ``starts[i + 1]``, and a bias of one.
    """

    def row(i: int) -> tuple[np.ndarray, np.ndarray]:
        own = slice(starts[i], starts[i + 1])
        return np.append(features[own], FEATURES), np.append(amounts[own], 1.0)

    rows = np.random.default_rng(0).permutation(len(labels))
    z, n = np.zeros((FEATURES + 1, classes)), np.zeros((FEATURES + 1, classes))
    held_out = rows[::5] if len(rows) >= 50 else rows
    train = np.delete(rows, np.s_[::5]) if len(rows) >= 50 else rows
    for _ in range(EPOCHS):
        for i in train:
            ids, values = row(i)
            w = _leader_weights(z[ids], n[ids])
            error = _softmax(values @ w)
            error[labels[i]] -= 1.0
            g = values[:, None] * error
            sigma = (np.sqrt(n[ids] + g * g) - np.sqrt(n[ids])) / ALPHA
            z[ids] += g - sigma * w
            n[ids] += g * g
    weights = _leader_weights(z, n)
    logits = np.array([values @ weights[ids] for ids, values in map(row, held_out)])
    heats = np.geomspace(0.25, 20.0, 60)
    loss = [-np.log(_softmax(logits / t)[np.arange(len(held_out)), labels[held_out]] + 1e-12).mean() for t in heats]
    return weights, float(heats[int(np.argmin(loss))])


def train(rows: DataFrame, text: str = "text", label: str = "lang", order: str = "doc_id") -> LanguageModel:
    """Fit a model on the rows that have a text and a label; ``order`` seeds the sample.

    Without such rows the model knows no language and calls every text undetermined.
    """
    rows = rows.where(F.col(text).isNotNull() & F.col(label).isNotNull())
    counts = rows.select(text).mapInArrow(_document_frequencies, "feature int, texts bigint")
    held = counts.groupBy("feature").agg(F.sum("texts").alias("texts")).toArrow()
    feature, texts = held.column("feature").to_numpy(), held.column("texts").to_numpy()
    total = int(texts[feature == -1].sum())
    known = np.zeros(FEATURES)
    known[feature[feature >= 0]] = texts[feature >= 0]
    idf = np.log((1.0 + total) / (1.0 + known)) + 1.0
    draw = F.pmod(F.xxhash64(F.col(order), F.lit("language sample")), F.lit(1_000_000)) / 1_000_000
    sizes = rows.groupBy(F.col(label).alias("_label")).agg(F.count("*").alias("_rows"))
    sizes = sizes.orderBy(F.desc("_rows"), "_label").limit(MAX_LANGUAGES)
    rate = F.greatest(F.lit(SAMPLE_ROWS / max(total, 1)), LANGUAGE_ROWS / F.col("_rows"))
    sample = rows.join(F.broadcast(sizes), F.col(label) == F.col("_label")).where(draw < rate).select(F.col(label).cast("string"), text)
    found = sample.mapInArrow(_count_features, "label string, ids array<int>, shares array<float>").toArrow()
    languages = sorted(set(found.column("label").to_pylist()))
    if not languages:
        return LanguageModel([], np.zeros((FEATURES, 0)), np.zeros(0))
    labels = np.array([languages.index(x) for x in found.column("label").to_pylist()])
    ids = found.column("ids").combine_chunks()
    starts = np.append(0, np.cumsum(ids.value_lengths().to_numpy()))
    ids, shares = ids.flatten().to_numpy(), found.column("shares").combine_chunks().flatten().to_numpy()
    amounts = shares * (idf * SCALE).astype(np.float32)[ids]
    weights, heat = _fit(ids, amounts, starts, labels, len(languages))
    return LanguageModel(languages, (weights[:-1] * (idf * SCALE)[:, None] / heat).astype(np.float32), weights[-1] / heat)


def predictor(df: DataFrame, model: LanguageModel) -> Column:
    """A column function: text to ``struct<lang:string,score:double>``.

    The score is the calibrated probability of the language. A null text, or one without any
    letter, is undetermined (``und``) with score 0.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        m = shared.value
        for texts in columns:
            langs, scores = [], []
            for features, starts, letters in _ngrams(texts):
                lengths = np.diff(np.append(starts, len(features)))
                sums = [np.add.reduceat(m.weights[:, c][features], starts, dtype=np.float64) for c in range(len(m.languages))]
                if not sums:
                    langs += [UNDETERMINED] * len(starts)
                    scores += [0.0] * len(starts)
                    continue
                p = _softmax(np.stack(sums, axis=1) / lengths[:, None] + m.bias)
                best = p.argmax(axis=1)
                langs += [m.languages[b] if n else UNDETERMINED for b, n in zip(best, letters)]
                scores += np.where(letters > 0, p[np.arange(len(best)), best], 0.0).tolist()
            yield pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], names=["lang", "score"])

    return predict
