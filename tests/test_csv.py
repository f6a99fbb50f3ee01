"""Delimited text: exact round trips of awkward values, and each reader's typing rules."""

import pytest
from pyspark.sql import types as T

from tarmac.sources import csv

# Made-up rows for the test: quotes, separators, line breaks, padding, Unicode, empty text.
ROWS = [
    (1, 'a "b", c', "0123456789", " pad "),
    (2, "line\nbreak", "012-345-6789", ""),
    (3, None, None, "semi;colon"),
    (4, "陈 Ñandú", "0000000000", "x, y"),
]
SCHEMA = "id long, name string, phone string, note string"


def _expected():
    # Empty text reads back as null; everything else is unchanged.
    return sorted(tuple(None if v == "" else v for v in r) for r in ROWS)


def test_write_and_declared_read_round_trip(spark, tmp_path):
    df = spark.createDataFrame(ROWS, SCHEMA)
    path = str(tmp_path / "out")
    csv.csv_write(df, path)
    csv.csv_write(df, path)  # replacing, not appending
    back = csv.csv_scan_declared(spark, path, df.schema, multi_line=True)
    assert sorted(tuple(r) for r in back.collect()) == _expected()


def test_inferred_and_override(spark, tmp_path):
    path = str(tmp_path / "inferred")
    csv.csv_write(spark.createDataFrame(ROWS, SCHEMA), path)
    inferred = csv.csv_scan_inferred(spark, path, multi_line=True)
    assert dict(inferred.dtypes)["id"] == "bigint"
    # Phones of digits only would infer as numbers and lose the zero; forcing text keeps them.
    only_digits = str(tmp_path / "digits")
    csv.csv_write(spark.createDataFrame([(1, "0123456789"), (2, "0000000001")], "id long, phone string"), only_digits)
    assert dict(csv.csv_scan_inferred(spark, only_digits).dtypes)["phone"] != "string"
    forced = csv.csv_scan_override(spark, only_digits, {"phone": T.StringType()})
    assert sorted(r.phone for r in forced.collect()) == ["0000000001", "0123456789"]
    with pytest.raises(ValueError):
        csv.csv_scan_override(spark, only_digits, {"missing": T.StringType()})


def test_semicolon_export(spark, tmp_path):
    path = str(tmp_path / "semi")
    csv.csv_write(spark.createDataFrame(ROWS, SCHEMA), path, sep=";")
    back = csv.csv_scan_delimited(spark, path, sep=";", multi_line=True)
    assert all(t == "string" for _, t in back.dtypes)
    assert sorted((int(r.id), r.name, r.phone, r.note) for r in back.collect()) == _expected()


def test_malformed_row_fails_the_declared_read(spark, tmp_path):
    path = str(tmp_path / "bad")
    csv.csv_write(spark.createDataFrame([("1", "a"), ("x", "b")], "id string, name string"), path)
    with pytest.raises(Exception):
        csv.csv_scan_declared(spark, path, T.StructType([T.StructField("id", T.LongType()),
                                                         T.StructField("name", T.StringType())])).collect()
