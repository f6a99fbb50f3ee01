"""Equi-joins, role-playing dimensions and a size-checked broadcast."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, MapType, NumericType, StringType, StructType

# A side is broadcast only when it has at most so many rows and bytes.
BROADCAST_ROWS = 1_000_000
BROADCAST_BYTES = 64 << 20


def row_bytes(df: DataFrame) -> Column:
    """About how many bytes a row of ``df`` takes; values of variable length count by their length."""
    total = F.lit(16)
    for field in df.schema.fields:
        value, kind = F.col(f"`{field.name}`"), field.dataType
        if isinstance(kind, (StringType, BinaryType)):
            size = F.octet_length(value)
        elif isinstance(kind, ArrayType) and isinstance(kind.elementType, (NumericType, BooleanType)):
            size = F.size(value) * 8
        elif isinstance(kind, (ArrayType, MapType, StructType)):
            size = F.octet_length(F.to_json(F.struct(value)))
        else:
            size = F.lit(8)
        total = total + 8 + F.coalesce(F.greatest(size, F.lit(0)), F.lit(0))
    return total


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROWS, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only after checking its rows and bytes.

    The check reads at most ``max_rows + 1`` rows of ``df``. Beyond a bound the frame is
    returned unmarked, and Spark plans a shuffle join (which adaptive execution may still
    turn into a broadcast once it has measured the real size).
    """
    n, size = df.limit(max_rows + 1).agg(F.count("*"), F.coalesce(F.sum(row_bytes(df)), F.lit(0))).first()
    return F.broadcast(df) if n <= max_rows and size <= max_bytes else df


def join_on_key(left: DataFrame, right: DataFrame, key: str | list[str]) -> DataFrame:
    """Inner equi-join on same-named key columns, emitting each key once; nulls never match."""
    return left.join(right, key, "inner")


def join_dimension(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    columns: Mapping[str, str],
    how: str = "inner",
) -> DataFrame:
    """Look up dimension attributes with an explicit ``fact_key = dim_key`` condition.

    ``columns`` maps a dimension column to its output name. The dimension is renamed before
    the join, so the same dimension can be joined again under another role without
    ambiguous names. Duplicate dimension keys multiply fact rows, as an inner join does.
    """
    tag = f"__{dim_key}_{len(fact.columns)}"
    side = dim.select(F.col(dim_key).alias(tag), *[F.col(c).alias(n) for c, n in columns.items()])
    joined = fact.join(side, F.col(fact_key) == F.col(tag), how)
    return joined.drop(tag)


def join_role_playing(
    fact: DataFrame,
    dim: DataFrame,
    dim_key: str,
    roles: Mapping[str, tuple[str, Iterable[str]]],
) -> DataFrame:
    """Join one dimension once per role.

    ``roles`` maps a fact key column to ``(prefix, dimension columns)``; each dimension
    column ``c`` comes out as ``prefix + c``.
    """
    out = fact
    for fact_key, (prefix, cols) in roles.items():
        out = join_dimension(out, dim, fact_key, dim_key, {c: prefix + c for c in cols})
    return out


def join_snowflake(fact: DataFrame, hops: Iterable[tuple[DataFrame, str, str, Mapping[str, str]]]) -> DataFrame:
    """Chain dimension lookups: each hop is ``(dim, fact_key, dim_key, columns)``.

    A later hop may use a column brought in by an earlier one, such as an airport's country
    code looked up in the country table.
    """
    out = fact
    for dim, fact_key, dim_key, cols in hops:
        out = join_dimension(out, dim, fact_key, dim_key, cols)
    return out
