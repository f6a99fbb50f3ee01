"""Catalog tables: create a database, replace a table's rows, load staged datasets."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tarmac.sources.parquet import parquet_scan


def quote_ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create ``database`` if it is missing, optionally at an explicit shared location."""
    sql = f"CREATE DATABASE IF NOT EXISTS {quote_ident(database)}"
    if location:
        sql += " LOCATION '" + location.replace("'", "\\'") + "'"
    spark.sql(sql)


def _can_move(spark: SparkSession, table: str, columns: list[tuple[str, str]], fmt: str) -> bool:
    """Whether ``table`` is a plain table of these columns and format, so that it can point to
    another folder and stay the same table."""
    if not spark.catalog.tableExists(table) or spark.read.table(table).dtypes != columns:
        return False
    about = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}
    return about.get("Provider", "").lower() == fmt.lower() and not about.keys() & {"# Partition Information", "Num Buckets"}


def table_overwrite(df: DataFrame, table: str, path: str, fmt: str = "parquet") -> None:
    """Replace the rows of catalog table ``table`` with ``df``, creating it if missing.

    The rows are first written to a new folder under ``path``; only then does the table point
    there. A table of the same columns and format exists throughout, with either the old or the
    new rows; one with others is created anew. Earlier folders stay until someone removes them, as
    a running reader may still use them.
    """
    folder = f"{path.rstrip('/')}/{uuid.uuid4().hex}"
    df.write.format(fmt).save(folder)
    table_move(df.sparkSession, table, folder, fmt)


def table_move(spark: SparkSession, table: str, folder: str, fmt: str = "parquet") -> None:
    """Let catalog table ``table`` show the dataset at ``folder``, creating it if missing."""
    place = "'" + folder.replace("'", "\\'") + "'"
    if _can_move(spark, table, spark.read.format(fmt).load(folder).dtypes, fmt):
        spark.sql(f"ALTER TABLE {table} SET LOCATION {place}")
        spark.catalog.refreshTable(table)
    else:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.sql(f"CREATE TABLE {table} USING {fmt} LOCATION {place}")


def parquet_load_tables(
    spark: SparkSession, sources: Iterable[tuple[str, str]], database: str, table_dir: str
) -> list[tuple[str, int]]:
    """Replace tables from staged Parquet datasets, in order, stopping at the first failure.

    ``sources`` holds ``(table name, staged dataset path)`` pairs. Each table takes the
    dataset's stored types. The first failed load raises, so no later table is touched.
    Returns ``(table, rows)`` for every table loaded; rows are counted from the published
    table.
    """
    loaded = []
    for table, path in sources:
        name = f"{quote_ident(database)}.{quote_ident(table)}"
        table_overwrite(parquet_scan(spark, path), name, f"{table_dir.rstrip('/')}/{table}")
        loaded.append((table, spark.read.table(name).count()))
    return loaded


def register_table(spark: SparkSession, table: str, path: str, fmt: str = "parquet") -> DataFrame:
    """Name the dataset at ``path`` as ``table`` if no such table exists; returns its rows."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} USING {fmt} LOCATION '" + path.replace("'", "\\'") + "'")
    # The session may still hold the file list of an earlier read.
    spark.catalog.refreshTable(table)
    return spark.read.table(table)


def bucketed_overwrite(df: DataFrame, table: str, path: str, key: str, buckets: int | None = None) -> DataFrame:
    """Replace ``table`` with ``df`` hash-bucketed and sorted on ``key``; returns its rows.

    A join on ``key`` against such a table shuffles only the other side, which suits a
    static side joined again by every micro-batch of a stream. ``buckets`` defaults to the
    session's shuffle partition count, so the other side is shuffled into the buckets.
    """
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.mode("overwrite").bucketBy(n, key).sortBy(key).option("path", path).saveAsTable(table)
    return spark.read.table(table)
