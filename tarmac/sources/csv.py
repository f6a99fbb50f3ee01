"""Delimited text: inferred, declared and overridden schemas, typed loads and writes.

Quoting follows the common export convention: a field holding the separator, a quote or a
line break is quoted, and an embedded quote is doubled. The same options are used both ways,
so anything written here reads back unchanged (empty text reads back as null).

At scale, declare the schema (:func:`csv_load_typed`) instead of inferring it: inference
is an extra pass over the data, which :func:`csv_scan_inferred` can limit with
``sampling_ratio``. ``multi_line`` is needed only when values may hold line breaks; it
stops Spark from splitting a file, so parallelism then comes from the number of files.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tarmac.sources.tables import table_overwrite


def csv_read_options(sep: str = ",", multi_line: bool = False, null_text: str = "") -> dict[str, str]:
    """Reader options matching :func:`csv_write`: header, doubled quotes, blanks kept."""
    return {
        "nullValue": null_text,
        "header": "true",
        "sep": sep,
        "quote": '"',
        "escape": '"',
        "multiLine": str(multi_line).lower(),
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    }


def csv_write_options(sep: str = ",", null_text: str = "") -> dict[str, str]:
    """Writer options: header, quotes only where needed, doubled embedded quotes, blanks and
    microseconds kept (Spark's defaults trim blanks and cut timestamps to milliseconds)."""
    return {
        "nullValue": null_text,
        "header": "true",
        "sep": sep,
        "quote": '"',
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
        "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    }


def _widen_integers(schema: T.StructType) -> T.StructType:
    """Inferred whole-number columns become bigint, whatever their range."""
    return T.StructType([
        T.StructField(f.name, T.LongType() if isinstance(f.dataType, (T.IntegerType, T.ShortType, T.ByteType)) else f.dataType, True)
        for f in schema.fields
    ])


def infer_csv_schema(
    spark: SparkSession, path: str, sep: str = ",", multi_line: bool = False, sampling_ratio: float = 1.0
) -> T.StructType:
    """Column names from the header and types inferred from the values (whole numbers as bigint)."""
    reader = spark.read.options(**csv_read_options(sep, multi_line)).option("inferSchema", "true")
    if sampling_ratio < 1.0:
        reader = reader.option("samplingRatio", str(sampling_ratio))
    return _widen_integers(reader.csv(path).schema)


def csv_scan_inferred(
    spark: SparkSession, path: str, sep: str = ",", multi_line: bool = False, sampling_ratio: float = 1.0
) -> DataFrame:
    """Read headered delimited text, inferring each column's type from its values.

    A column whose non-empty values are all whole numbers is bigint; one holding any value
    that is not valid timestamp text stays text. Empty fields read as null.
    """
    schema = infer_csv_schema(spark, path, sep, multi_line, sampling_ratio)
    return spark.read.schema(schema).options(**csv_read_options(sep, multi_line)).csv(path)


def csv_scan_delimited(spark: SparkSession, path: str, sep: str = ";", multi_line: bool = False) -> DataFrame:
    """Read headered text with another separator, every column as text, names unchanged."""
    return spark.read.options(**csv_read_options(sep, multi_line)).option("inferSchema", "false").csv(path)


def csv_scan_override(
    spark: SparkSession,
    path: str,
    types: Mapping[str, T.DataType],
    sep: str = ",",
    multi_line: bool = False,
    sampling_ratio: float = 1.0,
) -> DataFrame:
    """Infer every column except those named in ``types``, which are forced to that type.

    The types are fixed at read time, so a phone such as ``0123456789`` keeps its leading
    zero; casting after an inferred read would be too late.
    """
    inferred = infer_csv_schema(spark, path, sep, multi_line, sampling_ratio)
    unknown = set(types) - set(inferred.fieldNames())
    if unknown:
        raise ValueError(f"columns not in the file: {sorted(unknown)}")
    patched = T.StructType([
        T.StructField(f.name, types.get(f.name, f.dataType), True) for f in inferred.fields
    ])
    return spark.read.schema(patched).options(**csv_read_options(sep, multi_line)).csv(path)


def csv_scan_declared(
    spark: SparkSession, path: str, schema: T.StructType, sep: str = ",", multi_line: bool = False, null_text: str = ""
) -> DataFrame:
    """Read headered text under a declared schema, failing on a mismatched header or a bad row.

    Each file's header must name the schema's fields in order; a row that does not fit the
    types fails the read instead of turning into nulls.
    """
    return (
        spark.read.schema(schema)
        .options(**csv_read_options(sep, multi_line, null_text))
        .option("enforceSchema", "false")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def csv_scan_named(
    spark: SparkSession, path: str, schema: T.StructType, sep: str = ",", multi_line: bool = False
) -> DataFrame:
    """Read the columns of ``schema`` by header name, in whatever order the file has them.

    Names are compared in lower case with blanks as underscores. Other columns are left out; a
    missing one raises at once, and a value that does not fit its type fails the read.
    """
    names = spark.read.options(**csv_read_options(sep, multi_line)).csv(path).columns
    plain = [n.lower().replace(" ", "_") for n in names]
    missing = [f.name for f in schema.fields if plain.count(f.name) != 1]
    if missing:
        raise ValueError(f"{path} must have each of these columns once: {missing}")
    types = {f.name: f.dataType for f in schema.fields}
    stored = T.StructType([T.StructField(n, types.get(p, T.StringType())) for n, p in zip(names, plain)])
    return csv_scan_declared(spark, path, stored, sep, multi_line).toDF(*plain).select(*schema.fieldNames())


def csv_stage_typed(
    spark: SparkSession, path: str, schema: T.StructType, folder: str, sep: str = ",", multi_line: bool = False, null_text: str = ""
) -> DataFrame:
    """Write headered text as Parquet under a declared schema; fails on a wrong header or a bad row."""
    csv_scan_declared(spark, path, schema, sep, multi_line, null_text).write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


def csv_load_typed(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    table: str,
    table_path: str,
    sep: str = ",",
    multi_line: bool = False,
) -> DataFrame:
    """Load headered text under a declared schema into a table, replacing its rows.

    ``multi_line`` allows line breaks inside quoted values, but then each file is read by one
    task; such exports should arrive as many files.

    The rows are first written to ``<table_path>__incoming``, so a header mismatch or a
    malformed row fails the load before the table is touched. The table is created if
    missing. Returns the table's rows.
    """
    incoming = table_path.rstrip("/") + "__incoming"
    table_overwrite(csv_stage_typed(spark, path, schema, incoming, sep, multi_line), table, table_path)
    return spark.read.table(table)


def csv_write(df: DataFrame, path: str, sep: str = ",", null_text: str = "") -> None:
    """Write headered delimited text to ``path``, replacing what is there; no row index.

    With a ``null_text`` such as ``\\N``, empty text and null stay apart.
    """
    df.write.mode("overwrite").options(**csv_write_options(sep, null_text)).csv(path)
