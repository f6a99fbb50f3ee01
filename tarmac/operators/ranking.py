"""Ranking that stays balanced when one group holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators.joins import bounded_broadcast
from tarmac.workspace import materialize

# Groups whose cut points may be broadcast: at 2 KB each, 20 MB in all.
CUT_POINT_GROUPS = 10_000


def join_null_safe(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on same-named columns where null equals null; right-side keys are dropped.

    Spark still plans ``<=>`` keys as a hash or sort-merge join, not a nested loop.
    """
    lhs, rhs = left.alias("_l"), right.alias("_r")
    on = [F.col(f"_l.{c}").eqNullSafe(F.col(f"_r.{c}")) for c in cols]
    rest = [c for c in right.columns if c not in cols]
    return lhs.join(rhs, on, how).select("_l.*", *[F.col(f"_r.{c}") for c in rest])


def rank_desc_within(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    rank_col: str = "rank",
    buckets: int = 256,
) -> DataFrame:
    """Add ``rank_col``: 1 plus the number of rows in the same group with a strictly greater value.

    Ties share a rank, as SQL ``RANK() OVER (PARTITION BY groups ORDER BY value DESC)``.
    Rows whose value is null get a null rank. Group keys compare null-safely.

    A plain window puts a whole group in one task; a group holding a third of the rows
    would then stall the job. Instead:

    1. Collapse to distinct ``(group, value)`` with their row counts.
    2. Cut each group's values into up to ``buckets`` value ranges at approximate
       quantiles; the cut points form a small table (groups x buckets).
    3. Count rows per ``(group, range)``; rows in higher ranges are all greater, summed by a
       window over that small table.
    4. Inside one ``(group, range)`` a window adds the rows with greater values; each such
       window holds about ``1/buckets`` of the group's distinct values.
    5. Join the ranks back to the rows on ``(group, value)``.
    """
    if not groups:
        out = rank_desc_within(df.withColumn("_all", F.lit(0)), ["_all"], value, rank_col, buckets)
        return out.drop("_all")
    groups = list(groups)
    valued = df.where(F.col(value).isNotNull())
    hist = valued.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_n"))

    qs = [i / buckets for i in range(1, buckets)]
    cuts = hist.groupBy(*groups).agg(
        F.percentile_approx(value, qs, 10 * buckets).alias("_cuts")
    )
    hist = join_null_safe(hist, bounded_broadcast(materialize(cuts), CUT_POINT_GROUPS), groups, "left")
    hist = hist.withColumn(
        "_b", F.size(F.filter("_cuts", lambda x: x < F.col(value)))
    ).drop("_cuts")

    per_bucket = hist.groupBy(*groups, "_b").agg(F.sum("_n").alias("_bn"))
    higher = Window.partitionBy(*groups).orderBy(F.col("_b").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    per_bucket = per_bucket.withColumn("_above_b", F.coalesce(F.sum("_bn").over(higher), F.lit(0)))

    inside = Window.partitionBy(*groups, "_b").orderBy(F.col(value).desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    hist = hist.withColumn("_above_in", F.coalesce(F.sum("_n").over(inside), F.lit(0)))
    ranked = join_null_safe(hist, per_bucket.select(*groups, "_b", "_above_b"), [*groups, "_b"]).select(
        *groups, value, (F.lit(1) + F.col("_above_b") + F.col("_above_in")).cast("int").alias(rank_col)
    )
    return join_null_safe(df, ranked, [*groups, value], "left")


def score_by_rank(df: DataFrame, value: str, score_col: str, levels: int = 5, ranges: int = 256) -> DataFrame:
    """Add ``score_col``: 1 plus ``levels`` times the share of rows with a strictly smaller number, rounded down.

    Scores run from 1 to ``levels``, are exact, and equal values share one; a null value scores
    null and does not count. Rows are collapsed to distinct values, whose running count is taken
    inside ``ranges`` value ranges, so no task sorts them all. The lowest value of each score, at
    most ``levels`` of them, then scores the rows without a join.
    """
    hist = materialize(df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_n")))
    probes = [i / ranges for i in range(1, ranges)]
    cuts, total = hist.agg(F.percentile_approx(value, probes, 10 * ranges), F.sum("_n")).first()
    if not total:
        return df.withColumn(score_col, F.lit(None).cast("int"))
    hist = hist.withColumn("_range", F.size(F.filter(F.lit(sorted(set(cuts))), lambda x: x < F.col(value))))
    lower = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    per_range = hist.groupBy("_range").agg(F.sum("_n").alias("_rows"))
    per_range = per_range.select("_range", F.coalesce(F.sum("_rows").over(lower), F.lit(0)).alias("_below"))
    inside = Window.partitionBy("_range").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    smaller = F.col("_below") + F.coalesce(F.sum("_n").over(inside), F.lit(0))
    scored = hist.join(F.broadcast(per_range), "_range").select(value, (F.floor(smaller * levels / total) + 1).alias("score"))
    lowest = scored.groupBy("score").agg(F.min(value).alias("low")).orderBy(F.desc("score")).collect()
    return df.withColumn(score_col, F.coalesce(*[F.when(F.col(value) >= r.low, r.score) for r in lowest]).cast("int"))


def top_k_with_ties(df: DataFrame, value: str, k: int, rank_col: str = "rank") -> DataFrame:
    """Rows whose rank by descending ``value`` is at most ``k``; ties at the cut are all kept.

    Rank is 1 plus the number of rows with a strictly greater value. Rows with a null value
    are left out. The cut value comes from a distributed top-k (each task keeps its own
    best ``k``), so the whole input never meets in one task; the rows above the cut number
    fewer than ``k``, so ranking them needs no partitioning.
    """
    valued = df.where(F.col(value).isNotNull())
    cut = valued.select(value).orderBy(F.col(value).desc()).limit(k).agg(F.min(value)).scalar()
    above = valued.where(F.col(value) > cut)
    n_above = above.agg(F.count(F.lit(1))).scalar()
    ranked_above = above.withColumn(
        rank_col, F.rank().over(Window.orderBy(F.col(value).desc())).cast("int")
    )
    at_cut = valued.where(F.col(value) == cut).withColumn(rank_col, (F.lit(1) + n_above).cast("int"))
    return ranked_above.unionByName(at_cut)
