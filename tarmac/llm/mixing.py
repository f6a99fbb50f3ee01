"""Mix document sources to target shares by weighted sampling without replacement.

Each source gets a word budget. It first gives all its documents as often as whole epochs fit
into the budget; the rest is drawn from it once more by Efraimidis-Spirakis sampling: every
document gets an exponential key divided by its quality weight, and documents are taken in key
order until their summed sizes fill what is left. Where the next document is too long, the ones
after it that still fit are taken instead. Keys come from a hash, so reruns agree.

The prefix sums run over ranges of keys, each summed in a task of its own, so a source that
holds most of the data is spread out like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.columns import free_name, with_row_key
from tarmac.operators.joins import bounded_broadcast
from tarmac.workspace import materialize

MAX_EPOCHS = 3
# Documents whose keys are sorted and summed together by one task, about.
RANGE_ROWS = 2_000
# How often what is left of a budget is filled with documents that fit.
FILLS = 4

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words between white space; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, source: str = "source", size: str = "size", weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """(number, source, source_size, rows, target): how many words each source should give to the mix.

    Sources in code point order, null last, take the ``weights`` in turn and share the total
    size in that proportion. No source gives more than ``MAX_EPOCHS`` times its size; what it
    cannot give is shared among the others by weight, until none is above its limit.
    """
    by_source = sizes.groupBy(F.col(source).alias("source")).agg(F.sum(size).alias("source_size"), F.count("*").alias("rows"))
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    numbered = by_source.withColumn("number", F.row_number().over(ordered))
    turn = (F.col("number") - 1) % len(weights)
    weighted = numbered.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1))
    # Sources reach their limits in the order of limit / weight. With all earlier ones at their
    # limits, a source would get ``level`` words per unit of weight; the first source for which
    # that stays below its limit sets the level for itself and all later ones.
    limit = F.col("source_size") * MAX_EPOCHS
    by_limit = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    levels = weighted.withColumn("level", left / open_weight)
    fits = F.when(F.col("level") * F.col("weight") <= limit, F.col("level"))
    level = F.first(fits, ignorenulls=True).over(by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    target = F.least(limit.cast("double"), F.coalesce(level * F.col("weight"), limit.cast("double")))
    return levels.select("number", "source", "source_size", "rows", target.alias("target"))


def _take_fitting(rows: DataFrame) -> DataFrame:
    """Take documents of ``rows`` in the order of their draws while they fit into ``room``.

    Documents larger than the whole room are passed over. What is taken leaves ``room``.
    """
    fits = ~F.col("drawn") & (F.col("size") > 0) & (F.col("size") <= F.col("room"))
    rows = rows.withColumn("fitting", F.when(fits, F.col("size")).otherwise(0))
    earlier = Window.partitionBy("number").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy("number", "range").agg(F.sum("fitting").alias("n"))
    offsets = materialize(sums.select("number", "range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset")))
    inside = Window.partitionBy("number", "range").orderBy("draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.withColumn("upto", F.sum("fitting").over(inside)).join(bounded_broadcast(offsets), ["number", "range"])
    now = (F.col("fitting") > 0) & (F.col("offset") + F.col("upto") <= F.col("room"))
    placed = materialize(placed.withColumn("now", now).drop("fitting", "upto", "offset"))
    used = materialize(placed.where("now").groupBy("number").agg(F.sum("size").alias("used")))
    left = placed.join(bounded_broadcast(used), "number", "left")
    return left.select(*rows.drop("fitting", "drawn", "room").columns, (F.col("drawn") | F.col("now")).alias("drawn"), (F.col("room") - F.coalesce("used", F.lit(0))).alias("room"))


def plan_mix(docs: DataFrame, id: str = "doc_id", source: str = "source", size: str = "size", quality: str | None = None) -> DataFrame:
    """(doc_id, source, size, source_size, target, copies) for every row of ``docs``.

    ``copies`` says how often the mix takes the document. A source never takes more words than its
    target; it takes fewer by less than the shortest documents that it could still take, as a rule.
    ``quality`` names a column of positive weights; a document of twice the weight is drawn
    earlier. Null or non-positive weights count as 1. Rows that are alike in every respect are
    drawn one by one. A null source is a source.
    """
    weight = F.col(quality).cast("double") if quality else F.lit(1.0)
    weight = F.when((weight > 0) & (weight < float("inf")), weight).otherwise(1.0)
    uniform = (F.pmod(F.xxhash64(F.col(id), F.lit("mix")), F.lit(2**52)) + 1) / F.lit(float(2**52 + 1))
    rows = materialize(docs.select(F.col(id).alias("doc_id"), F.col(source).alias("source"), F.col(size).alias("size"), (-F.log(uniform) / weight).alias("draw")))
    targets = materialize(source_targets(rows))
    # 1 - exp(-draw) lies between 0 and 1 and rises with the key, which makes it a range number.
    known = bounded_broadcast(targets.withColumnRenamed("source", "_source"))
    numbered = rows.join(known, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    ranges = F.ceil(F.col("rows") / RANGE_ROWS)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    open_ = numbered.select("*", F.floor((1 - F.exp(-F.col("draw"))) * ranges).alias("range"), epochs.alias("epochs"), F.lit(False).alias("drawn"))
    open_ = open_.withColumn("room", F.col("target") - F.col("epochs") * F.col("source_size"))
    for _ in range(FILLS):
        open_ = _take_fitting(open_)
    return open_.select("doc_id", "source", "size", "source_size", "target", (F.col("epochs") + F.col("drawn").cast("int")).cast("int").alias("copies"))


def mix_sources(docs: DataFrame, id: str = "doc_id", source: str = "source", text: str = "text", quality: str | None = None) -> DataFrame:
    """The mixed corpus: rows of ``docs``, each as often as the mix takes it.

    Rows whose id is missing or repeated are drawn one by one like all others.
    """
    keyed, row = with_row_key(docs, id)
    size, copies, copy = (free_name(keyed, name) for name in ("_size", "_copies", "_copy"))
    plan = plan_mix(keyed.withColumn(size, word_count(F.col(text))), row, source, size, quality)
    taken = materialize(plan.where("copies > 0").select(F.col("doc_id").alias(row), F.col("copies").alias(copies)))
    found = keyed.join(taken, row)
    return found.withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(copies)))).select(*docs.columns)
