"""Row filters. Every predicate is a native expression, so Catalyst can push it down."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def drop_null_keys(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows where any of ``columns`` is null; empty strings are kept."""
    return df.dropna(subset=list(columns))


def columns_differ(left: str, right: str) -> Column:
    """Both columns non-null and different (exact, case-sensitive)."""
    return F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col(left) != F.col(right))


def filter_columns_differ(df: DataFrame, left: str, right: str) -> DataFrame:
    """Keep rows whose two columns are non-null and differ, such as a route's two airports."""
    return df.where(columns_differ(left, right))


def in_category_band(category: str, value: str, bands: Mapping[str, tuple[int, int]]) -> Column:
    """True when ``value`` lies inside the inclusive band of the row's ``category``.

    The category is matched exactly. An unknown category is false; a null category or
    value gives null, which a filter treats as false. The plain OR of comparisons is kept
    so Parquet can skip row groups by their min/max statistics; wrap it in
    ``coalesce(..., false)`` before negating it.
    """
    tests = [
        (F.col(category) == F.lit(k)) & F.col(value).between(lo, hi) for k, (lo, hi) in bands.items()
    ]
    return reduce(lambda a, b: a | b, tests)


def filter_category_bands(
    df: DataFrame, category: str, value: str, bands: Mapping[str, tuple[int, int]]
) -> DataFrame:
    """Keep rows whose value lies inside their category's inclusive band."""
    return df.where(in_category_band(category, value, bands))


def happens_before(earlier: str | Column, later: str | Column) -> Column:
    """Strictly earlier; ties and nulls are false."""
    e = F.col(earlier) if isinstance(earlier, str) else earlier
    l_ = F.col(later) if isinstance(later, str) else later
    return e < l_


def filter_happens_before(df: DataFrame, earlier: str, later: str) -> DataFrame:
    """Keep rows where ``earlier`` is strictly before ``later``."""
    return df.where(happens_before(earlier, later))
