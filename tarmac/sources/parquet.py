"""Parquet datasets: the raw landed tables and the staged intermediate datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet dataset with its stored types; filters and projections push into the scan."""
    return spark.read.parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of Parquet tables."""
    return parquet_scan(spark, table_path(data_dir, name))


def parquet_write(df: DataFrame, path: str) -> None:
    """Stage ``df`` as a Parquet dataset at ``path``, replacing what is there."""
    df.write.mode("overwrite").parquet(path)
