"""Spelling variants against comparing every two words."""

import random
from collections import Counter

import pytest

from tarmac.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def brute_force(occurrences: list[str]) -> dict[str, tuple]:
    counts = {w: n for w, n in Counter(occurrences).items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in counts if v != w and one_edit(v, w)] for w in counts}
    form = {}
    for w in counts:
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None
    root = dict.fromkeys(counts)
    for w in counts:
        root[w] = w
        while form[root[w]]:
            root[w] = form[root[w]]
    return {w: (form[w], root[w], n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


@pytest.mark.parametrize("state_words", [2, 20_000])
def test_equals_comparing_all_words(spark, monkeypatch, state_words):
    # Made-up words of few letters, so that many are near and letters repeat. Small states are
    # halved down to single characters.
    monkeypatch.setattr(spelling, "STATE_WORDS", state_words)
    monkeypatch.setattr(spelling, "TASK_WORDS", 300)
    rng = random.Random(4)
    words = ["".join(rng.choices("aaabé", k=rng.randrange(4, 9))) for _ in range(250)]
    occurrences = [w for w in words for _ in range(rng.choice([1, 3, 4, 9, 30]))] + ["lonely"] * 3
    long = "".join(rng.choices("ab", k=5000))
    occurrences += [long] * 3 + [long[:2000] + long[2001:]] * 7
    found = spelling.spelling_variants(spark.createDataFrame([(w,) for w in [*occurrences, None]], "word string"))
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found.collect()} == brute_force(occurrences)


def test_runs_and_no_words(spark):
    docs = spark.createDataFrame([(1, "Ab-Éa ÉcO×n1x"), (2, None), (3, "日本 12")], "doc_id long, text string")
    assert [tuple(r) for r in spelling.word_runs(docs).collect()] == [(1, "ab"), (1, "Éa"), (1, "Éco×n"), (1, "x")]
    assert spelling.spelling_variants(spelling.word_runs(docs)).isEmpty()
