"""Group spelling variants: words of a vocabulary that are one edit apart.

Words that differ by one inserted, deleted or replaced character are the pairs accepted by the
composition of three machines: the minimised acceptor of the vocabulary, a transducer that makes
one edit, and the acceptor again. The acceptor is never built whole. Its states after a common
beginning are initial states of their own, and each is composed separately.

An edit has its place in one half of a word, so the two words share the other half. Every word is
listed under both of its halves, as the longer and as the shorter word of a pair. The words under
one half are an initial state. Where very many words share a half, their remaining part is halved
again, so that no state outgrows a task; down to single characters if need be, where at most one
word per letter of the alphabet is left.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, reduce
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.links import follow_to_roots
from tarmac.workspace import materialize

RUN = r"[A-Za-zÀ-ÿ]+"
# An initial state has at most this many words, with so many characters still to read.
STATE_WORDS, STATE_CHARS = 20_000, 200
# About how many words a task composes at a time.
TASK_WORDS = 50_000


def word_runs(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, word) for every run of Latin letters in every text, with A-Z as a-z."""
    low = F.translate(F.col(text), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return docs.select(F.col(id), F.explode(F.regexp_extract_all(low, F.lit(RUN), F.lit(0))).alias("word"))


class Acceptor:
    """A minimal acyclic automaton, and the pairs it accepts on both sides of one edit.

    States with the same future are one state, found by looking up their edges.
    """

    def __init__(self) -> None:
        self.numbers: dict[tuple, int] = {}
        self.states: list[tuple[bool, dict[str, int]]] = []
        self.common = cache(self._common)
        self.pairs = cache(self._pairs)

    def add(self, words: list[str], at: int = 0) -> int:
        """The state from which exactly the sorted ``words`` are accepted, from place ``at`` on."""
        final = len(words[0]) == at
        edges = {c: self.add(list(own), at + 1) for c, own in groupby(words[final:], lambda w: w[at])}
        key = final, *edges.items()
        if key not in self.numbers:
            self.numbers[key] = len(self.states)
            self.states.append((final, edges))
        return self.numbers[key]

    def _common(self, p: int, q: int) -> list[str]:
        """All strings accepted from both states."""
        (p_final, p_edges), (q_final, q_edges) = self.states[p], self.states[q]
        out = [""] if p_final and q_final else []
        for c in p_edges.keys() & q_edges.keys():
            out += [c + rest for rest in self.common(p_edges[c], q_edges[c])]
        return out

    def _pairs(self, p: int) -> list[tuple[str, str]]:
        """All pairs of strings accepted from a state that are one edit apart, the longer first."""
        edges, out = self.states[p][1], []
        for a, to in edges.items():
            out += [(a + x, a + y) for x, y in self.pairs(to)]
            out += [(a + rest, b + rest) for b, other in edges.items() if a < b for rest in self.common(to, other)]
            # Of several places where a letter can go, the last one counts.
            out += [(a + rest, rest) for rest in self.common(to, p) if rest[:1] != a]
        return out


def _compose(rows: pa.Table) -> pa.Table:
    """The pairs of near words among (size, head, middle, tail, n), where ``size`` is the length of the
    longer word's middle."""
    columns = [rows.column(c).to_pylist() for c in ("head", "tail", "size", "middle", "n")]
    acceptor, found = Acceptor(), []
    for (head, tail, size), own in groupby(sorted(zip(*columns)), lambda r: r[:3]):
        counts = {r[3]: r[4] for r in own}
        if len(counts) > 1:
            for x, y in acceptor.pairs(acceptor.add(sorted(counts))):
                # Pairs of two shorter words are found elsewhere, and so are letters that could as well go later.
                if len(x) == size and not (x[:-1] == y and tail[:1] == x[-1]):
                    a, b = f"{head}{x}{tail}", f"{head}{y}{tail}"
                    found += [(a, b, counts[y]), (b, a, counts[x])]
    word, near, n = zip(*found) if found else ((), (), ())
    return pa.table({"word": pa.array(word, pa.string()), "near": pa.array(near, pa.string()), "near_n": pa.array(n, pa.int64())})


def _under_halves(parts: DataFrame) -> DataFrame:
    """``parts`` (word, n, longer, a, b) with the edit's place, from a to before b, cut in half.

    Places are those of the longer word of a pair, which has ``longer`` characters.
    """
    middle = F.floor((F.col("a") + F.col("b")) / 2).cast("int")
    halves = F.array(F.struct(F.col("a"), middle.alias("b")), F.struct(middle.alias("a"), F.col("b")))
    return parts.select("word", "n", "longer", F.explode(halves).alias("half")).select("word", "n", "longer", "half.*")


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n) for every two of ``words`` (word, n; no word twice) one edit apart,
    in both directions."""
    length = F.length("word")
    end = F.col("b") - F.col("longer") + length
    head, tail = F.substring("word", F.lit(1), F.col("a")), F.substring("word", end + 1, length)
    size = F.col("b") - F.col("a")
    whole = words.select("word", "n", F.explode(F.array(length, length + 1)).alias("longer"), F.lit(0).alias("a"))
    parts, ready = _under_halves(whole.withColumn("b", F.col("longer"))), []
    while True:
        states = parts.withColumn("state", F.xxhash64("longer", "a", "b", head, tail))
        shared = states.groupBy("state").agg(F.count("*").alias("words")).where("words > 1")
        large = ((F.col("words") > STATE_WORDS) | (size > STATE_CHARS)) & (size > 1)
        listed = materialize(states.join(shared, "state").withColumn("large", large).drop("words"))
        ready.append(listed.where("not large"))
        parts = listed.where("large")
        if parts.isEmpty():
            break
        parts = _under_halves(parts)
    listed = reduce(DataFrame.union, ready)
    tasks = max(1, -(-listed.count() // TASK_WORDS))
    middle = F.substring("word", F.col("a") + 1, end - F.col("a"))
    dealt = listed.select(head.alias("head"), middle.alias("middle"), tail.alias("tail"), size.alias("size"), "n", F.pmod("state", F.lit(tasks)).alias("task"))
    return dealt.groupBy("task").applyInArrow(_compose, "word string, near string, near_n bigint")


def spelling_variants(occurrences: DataFrame, word: str = "word", min_chars: int = 5, min_count: int = 3) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of at least ``min_chars`` characters
    that occurs at least ``min_count`` times in ``occurrences``, one row per occurrence.

    ``n_near`` counts the words one edit away. The most frequent of them, of several the first in
    code point order, is the word's ``form`` if it occurs at least twice as often; else the form and
    its count are null. ``root`` is where the forms lead, one after another. Nulls are no words.
    """
    counted = occurrences.groupBy(F.col(word).alias("word")).agg(F.count("*").alias("n"))
    words = materialize(counted.where((F.length("word") >= min_chars) & (F.col("n") >= min_count)))
    best = F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    form = F.when(-F.col("best.n") >= 2 * F.col("n"), F.col("best.near"))
    found = words.join(near, "word", "left").select("word", form.alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), (-F.col("best.n")).alias("near_n"))
    found = materialize(found)
    roots = follow_to_roots(found.where("form is not null").select(F.col("word").alias("id"), F.col("form").alias("to")))
    joined = found.join(roots.withColumnRenamed("id", "word"), "word", "left")
    form_n = F.when(F.col("form").isNotNull(), F.col("near_n"))
    return joined.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", form_n.alias("form_n"))
