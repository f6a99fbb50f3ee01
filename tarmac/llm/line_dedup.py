"""Remove lines that repeat an earlier line of the corpus, exactly or with one word changed.

Near-equal lines are found by a deletion-neighbourhood join: leaving out each word of a line in
turn gives its variants, and two lines are one word edit apart exactly when they share a variant
at the same place, or when a variant of one is the other. Variants are compared as hashes, then
the words themselves are checked.

Two lines one edit apart also agree on one whole half. Only lines that share a half with another
line spell out their variants, which loses no match and saves most of the work. All lines with a
common variant are near-equal to one another, so each is compared with the earliest only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.columns import free_name, with_new, with_row_key
from tarmac.operators.joins import bounded_broadcast
from tarmac.workspace import materialize

# One changed word makes lines near-equal only from this length on; shorter lines must be equal.
NEAR_WORDS = 10


def _words(line: Column) -> Column:
    return F.split(line, " ")


def _lines(docs: DataFrame, id: str, text: str) -> DataFrame:
    """(doc_id, pos, line) for every line that is not blank, trimmed."""
    rows = docs.where(F.col(id).isNotNull()).select(F.col(id).alias("doc_id"), F.posexplode(F.split(text, "\n")).alias("pos", "raw"))
    return rows.select("doc_id", "pos", F.btrim("raw", F.lit(" \t\r\f\v")).alias("line")).where("line <> ''")


def _halves(words: Column) -> Column:
    """Hashes of which two lines one word edit apart share at least one."""
    n = F.size(words)
    keys = []
    for shorter in (n, n - 1):
        head = F.floor(shorter / 2).cast("int")
        keys.append(F.xxhash64(F.lit("head"), shorter, F.slice(words, F.lit(1), head)))
        keys.append(F.xxhash64(F.lit("tail"), shorter, F.slice(words, n - (shorter - head) + 1, shorter - head)))
    return F.array(*keys)


def _without(words: str, place: str) -> Column:
    """The words but for the one at ``place`` (from 0)."""
    return F.expr(f"filter({words}, (w, i) -> i <> {place})")


def _near_equal(lines: DataFrame) -> DataFrame:
    """Ids of the lines of ``NEAR_WORDS`` words or more that have an earlier line one word edit away.

    ``lines`` has one row per distinct line: line_id, first (where it first occurs) and words.
    """
    n = F.size("words")
    each = lines.select("line_id", "first", n.alias("n"), F.posexplode("words").alias("place", "word"))
    # Hashes of a word at its place, and at the place it moves to when an earlier word goes.
    # XOR of such hashes stands for a sequence of words.
    each = each.withColumn("here", F.xxhash64("word", "place")).withColumn("moved", F.xxhash64("word", F.col("place") - 1))
    line = Window.partitionBy("line_id")
    upto = line.orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    summed = each.select(
        "line_id", "first", "n", "place", "here",
        F.bit_xor("here").over(line).alias("all_here"), F.bit_xor("here").over(upto).alias("upto_here"),
        F.bit_xor("moved").over(line).alias("all_moved"), F.bit_xor("moved").over(upto).alias("upto_moved"),
    )
    variant = F.col("upto_here").bitwiseXOR(F.col("here")).bitwiseXOR(F.col("all_moved")).bitwiseXOR(F.col("upto_moved"))
    variants = materialize(summed.select(
        "line_id", "first", "n", "place", "all_here",
        F.xxhash64("n", "place", F.col("all_here").bitwiseXOR(F.col("here"))).alias("changed"), variant.alias("shortened"),
    ))

    # A word replaced: the same variant at the same place.
    earliest = variants.groupBy("changed").agg(F.min(F.struct("first", "line_id")).alias("lead"), F.count("*").alias("lines")).where("lines > 1")
    earliest = materialize(earliest.select("changed", F.col("lead.line_id").alias("other")))
    replaced = variants.join(earliest, "changed").where("line_id <> other").select("line_id", "other", "place", F.col("place").alias("other_place"))
    # A word more or less: one line's variant is the other line.
    whole = variants.where("place = 0").select(F.col("line_id").alias("short"), F.col("first").alias("short_first"), (F.col("n") + 1).alias("n"), F.col("all_here").alias("shortened"))
    grown = variants.join(whole, ["n", "shortened"])
    longer_goes = F.col("short_first") < F.col("first")
    resized = grown.select(
        F.when(longer_goes, F.col("line_id")).otherwise(F.col("short")).alias("line_id"),
        F.when(longer_goes, F.col("short")).otherwise(F.col("line_id")).alias("other"),
        F.when(longer_goes, F.col("place")).otherwise(-1).alias("place"),
        F.when(longer_goes, -1).otherwise(F.col("place")).alias("other_place"),
    )
    pairs = replaced.union(resized)
    known = lines.select("line_id", "words")
    other = lines.select(F.col("line_id").alias("other"), F.col("words").alias("other_words"))
    checked = pairs.join(known, "line_id").join(other, "other").where(_without("words", "place") == _without("other_words", "other_place"))
    # Shorter lines are here as partners only.
    return checked.where(F.size("words") >= NEAR_WORDS).select("line_id").distinct()


def repeated_lines(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, places): for each document with lines to remove, their places from 0.

    A line goes if an equal line comes before it, in order of id and place, or if it has at least
    ``NEAR_WORDS`` words and a line one word edit away comes before it anywhere.
    White space around a line is ignored and blank lines are never removed.
    """
    rows = _lines(docs, id, text)
    line_id = F.unhex(F.md5("line"))
    split = rows.select(line_id.alias("line_id"), "doc_id", "pos", _words(F.col("line")).alias("words"))
    halves = F.when(F.size("words") >= NEAR_WORDS - 1, _halves(F.col("words")))
    hashed = materialize(split.select("line_id", "doc_id", "pos", halves.alias("halves")))
    first = F.min(F.struct("doc_id", "pos")).alias("first")
    distinct = materialize(hashed.groupBy("line_id").agg(first, F.count("*").alias("times"), F.first("halves").alias("halves")))

    half = distinct.select("line_id", F.explode("halves").alias("half"))
    shared = materialize(half.groupBy("half").count().where("count > 1").select("half"))
    close = materialize(half.join(bounded_broadcast(shared), "half").select("line_id").distinct())
    places = materialize(distinct.join(bounded_broadcast(close), "line_id").select("line_id", "first", "first.*"))
    texts = rows.join(bounded_broadcast(places), ["doc_id", "pos"])
    lines = materialize(texts.select("line_id", "first", _words(F.col("line")).alias("words")).dropDuplicates(["line_id"]))
    near = materialize(_near_equal(lines).withColumn("near", F.lit(True)))

    # All other lines occur once and stay.
    told = distinct.select("line_id", "first", "times").join(bounded_broadcast(near), "line_id", "left").where("near or times > 1")
    fates = bounded_broadcast(materialize(told.drop("times")))
    gone = hashed.select("line_id", "doc_id", "pos").join(fates, "line_id").where(F.col("near") | (F.struct("doc_id", "pos") != F.col("first")))
    return gone.groupBy("doc_id").agg(F.sort_array(F.collect_set("pos")).alias("places"))


def drop_repeated_lines(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, and ``n_lines`` and ``n_removed`` added.

    Null texts stay null with no lines; a text may become empty. Rows whose id is missing or
    repeated are documents of their own, in the order in which they are stored.
    """
    keyed, row = with_row_key(docs, id)
    found = free_name(keyed, "_places")
    gone = materialize(repeated_lines(keyed, row, text)).select(F.col("doc_id").alias(row), F.col("places").alias(found))
    joined = keyed.join(bounded_broadcast(gone), row, "left")
    kept = F.array_join(F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains(found, i)), "\n")
    return with_new(joined, {
        text: F.when(F.col(found).isNull(), F.col(text)).otherwise(kept),
        "n_lines": F.coalesce(F.size(F.split(text, "\n")), F.lit(0)),
        "n_removed": F.coalesce(F.size(found), F.lit(0)),
    }).drop(row, found)
