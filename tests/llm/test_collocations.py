"""Mined phrases against counting every phrase one by one."""

import random
import re
from collections import Counter

import pytest

from tarmac.llm import collocations


def brute_force(rows, min_count, top):
    counts, totals = {}, Counter()
    for text, lang in rows:
        own = counts.setdefault(lang or "und", Counter())
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            own.update(" ".join(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    out = []
    for lang, own in counts.items():
        found = {p: a for p, a in own.items() if a >= min_count and " " in p}
        scored = []
        for phrase, a in found.items():
            words = phrase.split(" ")
            if any(f" {phrase} " in f" {other} " and 2 * f >= a for other, f in found.items() if other != phrase):
                continue
            cuts = [(own[" ".join(words[:k])], own[" ".join(words[k:])]) for k in range(1, len(words))]
            score, k = min((1_000_000 * a * a // (l * r), k) for k, (l, r) in enumerate(cuts))
            scored.append((-score, -a, phrase.encode(), *cuts[k]))
        out += [(lang, i, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def rows_of(found):
    return sorted(tuple(r) for r in found.select("lang", "rank", "phrase", "a", "l", "r", "n", "score").collect())


@pytest.mark.parametrize("sample", [5, 10_000])
def test_equals_counting_everything(spark, sample):
    # Made-up texts; a sample of five misses most phrases, so that all three passes have work.
    rng = random.Random(3)
    known = ["Aa", "b", "éa", "c\x00", "c", "D d", "日本", "e'e"]
    joins = [" ", " ", " ", "  ", "\t", ", ", "\n", ".", " - "]
    rows = [("".join(rng.choice(known) + rng.choice(joins) for _ in range(rng.randrange(40))), rng.choice(["en", "fr", None])) for _ in range(300)]
    rows += [(None, "en"), ("", None), ("...", "de"), ("rare words", "en"), (" ".join(["again"] * 5000), "en")]
    docs = spark.createDataFrame(rows, "text string, lang string")
    for min_count, top in ((10, 2000), (25, 7)):
        assert rows_of(collocations.collocations(docs, min_count=min_count, top=top, sample_texts=sample)) == brute_force(rows, min_count, top)


def test_texts_without_phrases(spark):
    for rows in ([], [("word", "en")], [("one two", None), ("", None)]):
        assert collocations.collocations(spark.createDataFrame(rows, "text string, lang string")).isEmpty()


def test_counts_beyond_64_bits(spark):
    # Only the score is of interest here: the product of two counts passes 64 bits.
    row = spark.sql("select (cast(4000000000001L as decimal(19, 0)) * cast(4000000000001L as decimal(19, 0)) * 1000000) div (cast(5000000000003L as decimal(19, 0)) * cast(6000000000007L as decimal(19, 0))) as s").first()
    assert row.s == 4000000000001**2 * 1_000_000 // (5000000000003 * 6000000000007)
