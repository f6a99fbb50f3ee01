"""Column-level reshaping of DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Lower-case every column name and turn each space into ``_``; nothing else changes.

    Raises ``ValueError`` when two names become equal, since a silent collision would make
    later selections ambiguous. One ``toDF`` keeps the plan to a single projection.
    """
    names = [n.lower().replace(" ", "_") for n in df.columns]
    seen: dict[str, str] = {}
    for old, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {old!r} both normalise to {new!r}")
        seen[new] = old
    return df.toDF(*names)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns by ``{old: new}``; absent names are ignored."""
    return df.withColumnsRenamed(dict(mapping))


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop the named columns; an absent name is not an error."""
    return df.drop(*names)


def select_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Keep the named columns, in the given order."""
    return df.select(*names)


def derive_columns(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Add computed columns, or replace existing ones in place, in one projection."""
    return df.withColumns(dict(exprs))


def project_roles(fact: DataFrame, fact_alias: str, roles: list[tuple[str, str, str]]) -> list[Column]:
    """Columns for a star projection: ``(alias, column, output name)`` role columns, then the fact.

    Returns the select list; dimension columns come first, aliased by role, followed by
    every fact column in its own order.
    """
    picked = [F.col(f"{alias}.{column}").alias(name) for alias, column, name in roles]
    return picked + [F.col(f"{fact_alias}.{c}") for c in fact.columns]
