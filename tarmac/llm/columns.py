"""Small DataFrame helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.workspace import materialize


def with_new(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add ``columns``; an existing column of the same name, in any case, is replaced."""
    taken = {name.lower() for name in columns}
    kept = [df[c] for c in df.columns if c.lower() not in taken]
    return df.select(*kept, *[value.alias(name) for name, value in columns.items()])


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as no column of ``df`` has."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def sets_apart(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let an operator on a DataFrame name its own helper columns with an underscore.

    Columns of the input that begin with one and are not arguments have other names meanwhile.
    """

    @wraps(operator)
    def run(docs: DataFrame, *args: Any, **named: Any) -> DataFrame:
        given = [x for x in (*args, *named.values()) if isinstance(x, str)]
        apart = {c: free_name(docs, f"apart_{i}") for i, c in enumerate(docs.columns) if c.startswith("_") and c not in given}
        return operator(docs.withColumnsRenamed(apart), *args, **named).withColumnsRenamed({new: old for old, new in apart.items()})

    return run


def limit_batches(spark: SparkSession) -> None:
    """Send Python workers 1,000 rows at a time, unless the session says otherwise than Spark.

    Spark's 10,000 whole texts and what is derived from them take hundreds of megabytes a worker.
    """
    if spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == "10000":
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def with_row_key(df: DataFrame, id: str) -> tuple[DataFrame, str]:
    """Add a column that tells all rows apart, and return its name: the id where it does so, else
    a number that rises with the rows' stored order.

    Numbers are written once together with the rows, so that every later read sees the same.
    """
    row = free_name(df, "_row")
    unclear = df.groupBy(F.col(id).alias("id")).count().where("id is null or count > 1")
    if unclear.isEmpty():
        return df.withColumn(row, F.col(id)), row
    return materialize(df.withColumn(row, F.monotonically_increasing_id())), row
