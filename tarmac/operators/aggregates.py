"""Aggregations shared by the dashboards and data-quality reports.

Every aggregate here is decomposable, so Spark combines partial results map-side before
the shuffle; a hot key (a hub airport, an agency customer) costs one partial row per task
rather than all of its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def revenue(price: str = "price_baht", quantity: str = "quantity") -> Column:
    """Price times quantity; null when either is null."""
    return F.col(price) * F.col(quantity)


def booking_metrics() -> list[Column]:
    """``bookings`` (rows), ``seats`` (sum of quantity) and ``revenue_baht`` (sum of price x quantity).

    Sums skip nulls and are null when nothing was summed.
    """
    return [
        F.count(F.lit(1)).alias("bookings"),
        F.sum("quantity").cast("bigint").alias("seats"),
        F.sum(revenue()).cast("bigint").alias("revenue_baht"),
    ]


def keys_with_versions(df: DataFrame, key: str, min_rows: int = 2) -> DataFrame:
    """Per ``key`` found on at least ``min_rows`` rows: ``rows`` and distinct ``versions``.

    Versions compare every column, with nulls equal to nulls. Two decomposable aggregations:
    rows are first counted per version (exact repeats collapse map-side, and the shuffle
    hashes on every column, so one key with many versions still spreads over many tasks),
    then versions are counted per key, where partial aggregation leaves one row per key
    per task before the second shuffle. No key, however hot, lands whole in one task.
    """
    cols = df.columns
    versions = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    per_key = versions.groupBy(key).agg(
        F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("versions")
    )
    return per_key.where(F.col("rows") >= min_rows)


def repeated_keys_with_values(
    df: DataFrame, key: str, value: str, count_name: str, values_name: str, min_rows: int = 2
) -> DataFrame:
    """Per ``key`` on at least ``min_rows`` rows: the row count and the sorted non-null values.

    Null keys are left out. Values are sorted ascending by code point, duplicates kept. Meant
    for bounded dimensions, where a key repeats a handful of times.
    """
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias(count_name),
            F.array_sort(F.collect_list(value)).alias(values_name),
        )
        .where(F.col(count_name) >= min_rows)
    )


def group_share(df: DataFrame, count_col: str, share_col: str, total: Column | None = None) -> DataFrame:
    """Add ``share_col``: each group's count over ``total`` (by default the sum over groups).

    Pass ``total`` as a scalar over the ungrouped rows (``rows.agg(count).scalar()``) when the
    grouped frame is costly, so the grouping is not run a second time for its sum.
    """
    if total is None:
        total = df.agg(F.sum(count_col)).scalar()
    return df.withColumn(share_col, F.col(count_col).cast("double") / total)

