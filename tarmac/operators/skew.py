"""Joins that stay balanced when a few keys hold a large share of one side's rows.

Adaptive execution splits a skewed join partition only when the join reads two plain
shuffles and nothing after it relies on the join's partitioning. A join into an aggregate
on the same key, or against an aggregated side, gets no such help. :func:`salted_join`
handles hot keys explicitly, so no single task receives a hot key's rows whatever follows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOT_KEYS_MAX = 1000
SALTS = 256
# A key is only worth salting once one task would spend real time on it.
HOT_KEY_MIN_ROWS = 50_000


def hot_keys(rows: DataFrame, key: str, max_keys: int = HOT_KEYS_MAX, min_rows: int = HOT_KEY_MIN_ROWS) -> DataFrame:
    """Keys holding at least ``1 / max_keys`` of the non-null keys of ``rows``, and at least
    ``min_rows`` rows.

    There are never more than ``max_keys`` of them, so the result can be broadcast without
    a size check. Counting is a decomposable aggregate (one partial row per key per task),
    and the total is summed from the same counts.
    """
    counts = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n")).scalar()
    big = (F.col("_n") * F.lit(max_keys) >= total) & (F.col("_n") >= F.lit(min_rows))
    return counts.where(big).select(key)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "inner",
    condition: Column | None = None,
    hot_from: DataFrame | None = None,
    salts: int = SALTS,
    max_hot: int | None = None,
    min_rows: int | None = None,
) -> DataFrame:
    """Equi-join ``left`` and ``right`` on ``key`` (emitted once), spreading hot keys.

    Hot keys are those holding at least ``1 / max_hot`` of the rows of ``hot_from`` and at
    least ``min_rows`` rows. ``hot_from`` defaults to ``left``; a cheaper frame with the same
    key distribution can stand in, such as the raw bookings for the fact. ``max_hot`` and
    ``min_rows`` default to the module's ``HOT_KEYS_MAX`` and ``HOT_KEY_MIN_ROWS``, read at
    call time. A left row of a hot key gets a salt in ``[0, salts)`` from a
    hash of the whole row, so a retried task sees the same salt; every other left row gets
    salt 0. A right row of a hot key is copied once per salt, any other right row once with
    salt 0. One join on ``(key, salt)`` then puts each hot key into ``salts`` tasks, reads
    each side once, and leaves every left row with exactly the right rows it would have
    matched. ``condition`` is an extra join condition over the two sides' columns; ``how``
    is ``inner`` or ``left``.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"salted_join supports inner and left joins, not {how!r}")
    counted = hot_from if hot_from is not None else left
    max_hot = HOT_KEYS_MAX if max_hot is None else max_hot
    min_rows = HOT_KEY_MIN_ROWS if min_rows is None else min_rows
    hot = F.broadcast(hot_keys(counted, key, max_hot, min_rows).withColumn("_hot", F.lit(True)))
    row_hash = F.xxhash64(*[F.col(c) for c in left.columns])
    salted_left = left.join(hot, key, "left").withColumn(
        # Rows without a key match nothing and may go anywhere.
        "_salt", F.when(F.col("_hot") | F.col(key).isNull(), F.pmod(row_hash, F.lit(salts))).otherwise(F.lit(0)).cast("int")
    ).drop("_hot")
    salted_right = right.join(hot, key, "left").withColumn(
        "_salt",
        F.explode(F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))),
    ).drop("_hot")
    return _join(salted_left, salted_right, [key, "_salt"], how, condition).drop("_salt")


def _join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, condition: Column | None) -> DataFrame:
    if condition is None:
        return left.join(right, list(keys), how)
    lhs, rhs = left.alias("_sl"), right.alias("_sr")
    on = [F.col(f"_sl.{k}") == F.col(f"_sr.{k}") for k in keys]
    joined = lhs.join(rhs, on + [condition], how)
    rest = [c for c in right.columns if c not in keys]
    return joined.select(*[F.col(f"_sl.{c}") for c in left.columns], *[F.col(f"_sr.{c}") for c in rest])
