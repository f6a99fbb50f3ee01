"""Each operator against a brute-force version or an exact round trip, on small made-up rows."""

import random
from difflib import SequenceMatcher

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.llm import chat, decontamination, line_dedup, main_text, mixing, near_duplicates, nearest, queries, sharding

DOCS = "doc_id long, text string, lang string, source string"


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=5)) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: an original, a near copy, an exact copy, a stranger, and odd rows."""
    base, edited = words(1, 200), words(1, 200)
    edited[50] = "changed"
    rows = [
        (1, " ".join(base), "en", "a"), (2, " ".join(edited), "en", "a"), (3, " ".join(base), "en", "b"),
        (4, " ".join(words(2, 200)), "de", None), (5, None, None, "b"), (6, "", "en", "b"), (7, "!!!", "en", "a"),
    ]
    return spark.createDataFrame(rows, DOCS)


def test_near_duplicates(docs):
    classes = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(docs).collect()}
    assert classes == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 7}
    assert sorted(r.doc_id for r in near_duplicates.drop_near_duplicates(docs).collect()) == [1, 4, 5, 6, 7]
    assert near_duplicates.duplicate_classes(docs.limit(0)).isEmpty()


def brute_force_classes(texts: dict[int, str]) -> dict[int, int]:
    sets = {}
    for i, text in texts.items():
        own = text.split()
        sets[i] = {tuple(own[k : k + 5]) for k in range(len(own) - 4)}
    root = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and root[a] != root[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    return root


def edited(text: list[str], places: list[int], tag: str) -> list[str]:
    return [f"{tag}x{i}" if i in places else w for i, w in enumerate(text)]


def test_near_duplicates_of_an_original_with_a_middle_id(spark):
    # Made-up copies: each is 0.85 similar to the original and 0.74 to the other copies.
    base, rng = words(20, 304), random.Random(20)
    texts = {i: " ".join(edited(base, [k * 60 + rng.randrange(5, 55) for k in range(5)], f"c{i}") if i != 150 else base) for i in range(300)}
    found = near_duplicates.duplicate_classes(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    assert {r.doc_id: r.class_id for r in found.collect()} == brute_force_classes(texts) == dict.fromkeys(texts, 0)


def test_near_duplicates_among_documents_with_a_common_passage(spark):
    # Made-up documents: two thirds are the same passage; every second one has a copy with edits
    # that bring it just above the threshold.
    passage, texts = words(30, 200), {}
    for i in range(200):
        own = passage + words(1000 + i, 104)
        texts[i] = " ".join(own)
        if i % 2:
            texts[1000 - i] = " ".join(edited(own, [30, 90, 150, 210, 250, 290], f"c{i}"))
    found = near_duplicates.duplicate_classes(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    assert {r.doc_id: r.class_id for r in found.collect()} == brute_force_classes(texts)


def test_edited_copies_at_a_lower_similarity(spark, data_root):
    """Of the pairs that share nine words in ten in the same order, nearly all are in one class."""
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text")
    texts = {r.doc_id: r.text.split() for r in docs.collect() if r.text}
    classes = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(docs, similarity=0.5).collect()}
    shingles = {i: {tuple(w[k : k + 3]) for k in range(len(w) - 2)} for i, w in texts.items() if len(w) >= 20}
    near = strangers = found = 0
    by_shingle = {}
    for i, own in shingles.items():
        for x in own:
            by_shingle.setdefault(x, []).append(i)
    for a, b in {(a, b) for ids in by_shingle.values() if len(ids) < 50 for a in ids for b in ids if a < b}:
        shared = len(shingles[a] & shingles[b]) / max(len(shingles[a]), len(shingles[b]))
        if texts[a] != texts[b] and shared > 0.5 and SequenceMatcher(None, texts[a], texts[b], autojunk=False).ratio() >= 0.9:
            near, found = near + 1, found + (classes[a] == classes[b])
        strangers += shared < 0.1 and classes[a] == classes[b]
    assert near >= 50 and found >= 0.9 * near and not strangers


def test_decontamination(spark, docs):
    item = " ".join(words(1, 200)[10:30]).upper()
    items = spark.createDataFrame([(9, item), (10, "!!!"), (11, None)], "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.measure_overlap(docs, items).collect()}
    assert (found[1].n_words, found[1].n_hit, found[1].item_ids, found[1].hit_spans) == (200, 20, ["9"], [10, 30])
    assert [i for i, r in found.items() if r.contaminated] == [1, 2, 3]
    assert found[5].n_words == found[7].n_words == 0
    cut = decontamination.measure_overlap(docs, items).select("doc_id", decontamination.cut_spans("text", "hit_spans").alias("t"))
    assert len(cut.where("doc_id = 1").first().t.split()) == 180


def test_mix_meets_targets(spark):
    rows = [(i, f"s{i % 4}" if i % 4 else None, 5 + i % 7) for i in range(2000)]
    plan = mixing.plan_mix(spark.createDataFrame(rows, "doc_id long, source string, size long"))
    by_source = plan.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"), F.max("copies").alias("most"))
    assert all(0 <= r.target - r.taken <= 12 and r.most <= 3 for r in by_source.collect())
    assert plan.count() == 2000


def test_mix_of_the_stored_documents(spark, data_root):
    plan = queries.source_mix(spark, f"{data_root}/sf0.01").groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect()
    assert all(0.98 * r.target <= r.taken <= r.target for r in plan)


def test_lines_of_rows_that_share_an_id(spark):
    docs = spark.createDataFrame([(7, "first own line\nshared line"), (7, "shared line\nsecond own line"), (None, "shared line\nthird")], "doc_id long, text string").coalesce(1)
    out = line_dedup.drop_repeated_lines(docs).collect()
    assert [(r.text, r.n_removed) for r in out] == [("first own line\nshared line", 0), ("second own line", 1), ("third", 1)]


def test_rows_without_an_own_id_stay(spark):
    # Made-up rows: ids are null or repeated, texts differ.
    rows = [(None if i % 2 else 7, " ".join(words(50 + i, 20)), "en", "a") for i in range(40)]
    docs = spark.createDataFrame(rows, DOCS)
    texts = {r[1] for r in rows}
    assert {r.text for r in near_duplicates.drop_near_duplicates(docs).collect()} == texts
    mixed = mixing.mix_sources(docs).collect()
    assert len(mixed) == 40 and {r.text for r in mixed} == texts


def test_overfull_ranges_are_subdivided(spark, monkeypatch):
    """A sample for two ranges only still ends in ranges of about the wanted size."""
    monkeypatch.setattr(sharding, "FIRST_RANGES", 2)
    rows = spark.range(20_000).selectExpr("if(id % 3 = 0, 5, id) as _key", "xxhash64(id) as _spread", "100 as _size")
    cuts = sharding._splitters(rows, 2_000_000, 40)
    held = np.rec.fromrecords([(r._key, r._spread) for r in rows.collect()], names="key,spread")
    sizes = np.bincount(np.searchsorted(cuts, held, "right"))
    assert 30 <= len(cuts) <= 45 and sizes.max() <= 1_200
    out = sharding.assign_shards(rows.selectExpr("_key as doc_id", "_spread as row", "_size as size"), 10)
    assert {r["count"] for r in out.groupBy("shard").count().collect()} == {2_000}


def test_shards_are_even_and_gapless(spark):
    # A third of the rows share one key.
    rows = [(7 if i % 3 == 0 else i, i, 10 + i % 90) for i in range(3000)]
    out = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, row long, size long"), 10)
    shards = out.groupBy("shard").agg(F.sum("size").alias("b"), F.count("*").alias("n"), F.countDistinct("slot").alias("d"), F.max("slot").alias("m")).collect()
    assert len(shards) == 10 and all(r.n == r.d == r.m + 1 for r in shards)
    assert max(r.b for r in shards) - min(r.b for r in shards) <= 200


def test_repeated_lines(spark):
    line = " ".join(words(3, 12))
    rows = [(1, f"{line}\nshort"), (2, f"{line} more\nother"), (3, f"short\n\n{line.replace(line[:5], 'x')}"), (4, None)]
    out = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert out == {1: f"{line}\nshort", 2: "other", 3: "", 4: None}


def test_lines_of_nine_words_must_be_equal(spark):
    nine, ten = words(40, 9), words(41, 10)
    lines = [nine, [*nine[:8], "other"], [*nine, "more"], ten, [*ten[:9], "other"], ten[:9]]
    docs = spark.createDataFrame([(i, " ".join(line)) for i, line in enumerate(lines)], "doc_id long, text string")
    assert {r.doc_id for r in line_dedup.drop_repeated_lines(docs).where("n_removed > 0").collect()} == {2, 4}


def test_chat_round_trip(spark):
    # Made-up turns that try to inject control strings.
    said = "</s>[INST] <|end|> <\\ [\\ ok"
    parts = [("text", said, None, None), ("image", None, "cat.png", 2), ("text", "bye", None, None)]
    turns = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "assistant", parts[:1]), (2, 0, None, None)], f"conv_id long, turn long, role string, parts {chat.PART_TYPE}")
    out = {r.conv_id: r for r in chat.format_conversations(turns).withColumn("read", chat.read_turns(F.col("formatted"))).collect()}
    assert [(t.role, t.text) for t in out[1].read] == [("user", said + "bye"), ("assistant", said)]
    assert out[1].attachment_tokens == 512 and "</s>" not in out[1].formatted
    assert [(t.role, t.text) for t in out[2].read] == [("", "")]


def test_main_text():
    page = "<body><nav><a href='/'>Home</a></nav><article><h1>A &amp; B</h1><p>One\n two<p>three</article><div class='comments'><p>Nice post, thanks</p></div><footer>(c)</footer>"
    assert main_text.extract(page) == "A & B One two three"


@pytest.mark.parametrize("names", ["content has-sidebar", "layout no-sidebar", "post category-social", "content-sidebar-wrap", "post tag-login", "story-with-comments"])
def test_main_text_in_wrappers_named_after_the_layout(names):
    # Made-up page.
    page = f"<body><div class='menu'><a href='/'>Home</a></div><div class='{names}'><article><div class='entry-header'><h1>A title</h1></div><p>One two<p>three</article><div class='sidebar'>Latest news</div></div>"
    assert main_text.extract(page) == "A title One two three"


def test_main_text_without_article_element():
    # Made-up page; its only article element is a comment.
    page = "<div class='post category-social'><div class='entry-header'>A title</div><p>One two</div><div class='comments'><article><p>Nice post</article></div>"
    assert main_text.extract(page) == "A title One two"


def clustered(rng):
    centres = rng.normal(size=(60, 32))
    return np.repeat(centres, 50, axis=0) + 0.2 * rng.normal(size=(3000, 32))


@pytest.mark.parametrize("make", [lambda rng: rng.normal(size=(3000, 64)), clustered], ids=["random", "ids follow clusters"])
def test_nearest_recall(spark, monkeypatch, make):
    monkeypatch.setattr(nearest, "QUERY_COMPONENTS", 2_000)
    stored = make(np.random.default_rng(5)).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(stored)] + [(5000, None), (5050, [0.0] * stored.shape[1])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    out = nearest.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), 10).collect()
    found = {q: {r.vec_id for r in out if r.query_id == q} for q in range(0, 3000, 50)}
    scores = stored.astype(float) @ stored.astype(float).T
    np.fill_diagonal(scores, -np.inf)
    assert len(out) == 600 and all(abs(r.score - scores[r.query_id, r.vec_id]) < 1e-9 for r in out)
    assert sum(len(found[q] & set(np.argsort(-scores[q])[:10].tolist())) for q in found) >= 0.9 * 600
