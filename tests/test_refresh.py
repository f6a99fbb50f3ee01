"""Full refreshes: both variants agree, reruns change nothing, failures stop the loads."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac import schemas
from tarmac.plans import generate, refresh
from tarmac.sources.csv import csv_write
from tarmac.sources.parquet import parquet_write, read_table
from tarmac.sources.tables import table_overwrite

TABLES = ["booking_with_flight", "airport", "country", "customer"]


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def _tables(spark, database):
    return {t: _rows(spark.read.table(f"`{database}`.`{t}`")) for t in TABLES}


def test_staged_and_direct_agree_and_reruns_change_nothing(spark, odd_dir, tmp_path):
    inputs = refresh.RawInputs.from_parquet(spark, odd_dir)
    mart = refresh.refresh_staged(inputs, str(tmp_path / "stage"), "staged_db", str(tmp_path / "staged_tables"))
    first = _tables(spark, "staged_db")
    first_mart = _rows(mart)
    mart = refresh.refresh_staged(inputs, str(tmp_path / "stage"), "staged_db", str(tmp_path / "staged_tables"))
    assert _tables(spark, "staged_db") == first
    assert _rows(mart) == first_mart
    customer_file = str(tmp_path / "customer.csv")
    csv_write(inputs.customers, customer_file, null_text="\\N")
    direct = refresh.refresh_direct(inputs, customer_file, "direct_db", str(tmp_path / "direct_tables"), null_text="\\N")
    assert _tables(spark, "direct_db") == first
    assert _rows(direct) == first_mart


def test_first_failed_load_stops_the_rest(spark, small_dir, tmp_path):
    inputs = refresh.RawInputs.from_parquet(spark, small_dir)
    stage = str(tmp_path / "stage")
    refresh.stage_datasets(inputs, stage)
    # Stage a broken country dataset: a folder of text where Parquet is expected.
    broken = str(tmp_path / "stage_broken")
    for table, dataset in refresh.PUBLISHED_TABLES:
        src = spark.read.parquet(f"{stage}/{dataset}")
        if dataset == "countries":
            csv_write(src, f"{broken}/{dataset}")
        else:
            parquet_write(src, f"{broken}/{dataset}")
    with pytest.raises(Exception):
        refresh.publish_staged_tables(spark, broken, "failing_db", str(tmp_path / "tables"))
    names = {r.tableName for r in spark.sql("SHOW TABLES IN failing_db").collect()}
    assert {"booking_with_flight", "airport"} <= names
    assert "customer" not in names


def test_typed_load_rejects_bad_header_and_keeps_the_table(spark, tmp_path):
    good = spark.createDataFrame([(1, "Ann", "Lee", "a@example.com", "0123456789", "TH")], schemas.CUSTOMER)
    csv_write(good, str(tmp_path / "good"))
    loaded = refresh.load_customers_typed(spark, str(tmp_path / "good"), "typed_db", str(tmp_path / "tables"))
    assert [tuple(r) for r in loaded.collect()] == [(1, "Ann", "Lee", "a@example.com", "0123456789", "TH")]
    swapped = T.StructType([schemas.CUSTOMER["customer_id"], schemas.CUSTOMER["last_name"], schemas.CUSTOMER["first_name"],
                            *schemas.CUSTOMER.fields[3:]])
    csv_write(spark.createDataFrame([(2, "Kim", "Bo", "b@example.com", "0987654321", "NA")], swapped), str(tmp_path / "bad"))
    with pytest.raises(Exception):
        refresh.load_customers_typed(spark, str(tmp_path / "bad"), "typed_db", str(tmp_path / "tables"))
    assert [r.customer_id for r in spark.read.table("typed_db.customer").collect()] == [1]


def test_generated_files_refresh_a_named_database(spark, small_dir, tmp_path):
    raw, tables = str(tmp_path / "raw"), str(tmp_path / "tables")
    airports, countries = read_table(spark, small_dir, "raw_airport"), read_table(spark, small_dir, "raw_country")
    generate.generate_dataset(spark, airports, countries, raw, 1, 500, 200, 1000, 500, 200)
    mart = refresh.refresh_from_files(spark, raw, "files_db", tables)
    before = _tables(spark, "files_db")
    assert mart.count() > 0 and sum(before["customer"].values()) == 200
    customers = spark.read.option("header", "true").csv(f"{raw}/customer.csv")
    swapped = spark.createDataFrame(customers.select("customer_id", "last_name", "first_name", "email", "phone", "country_code").collect())
    csv_write(swapped, f"{raw}/customer.csv")
    with pytest.raises(Exception):
        refresh.refresh_from_files(spark, raw, "files_db", tables)
    assert _tables(spark, "files_db") == before


def test_a_failed_overwrite_keeps_the_old_rows(spark, tmp_path):
    spark.sql("CREATE DATABASE IF NOT EXISTS kept_db")
    table_overwrite(spark.range(3), "kept_db.numbers", str(tmp_path / "numbers"))
    with pytest.raises(Exception):
        table_overwrite(spark.range(5).select(F.raise_error(F.lit("stopped for the test")).cast("bigint").alias("id")), "kept_db.numbers", str(tmp_path / "numbers"))
    assert spark.read.table("kept_db.numbers").count() == 3
    table_overwrite(spark.range(5), "kept_db.numbers", str(tmp_path / "numbers"))
    assert spark.read.table("kept_db.numbers").count() == 5


def test_an_overwritten_table_exists_throughout(spark, tmp_path, monkeypatch):
    spark.sql("CREATE DATABASE IF NOT EXISTS kept_db")
    ran = []
    run = type(spark).sql
    monkeypatch.setattr(type(spark), "sql", lambda self, query, *args, **named: ran.append(query) or run(self, query, *args, **named))
    for n in (3, 5, 0):
        table_overwrite(spark.range(n), "kept_db.lasting", str(tmp_path / "it's"))
        assert spark.read.table("kept_db.lasting").count() == n
    assert sum("DROP" in query for query in ran) == 1
    # Other columns or another format need a new table.
    table_overwrite(spark.range(2).withColumnRenamed("id", "other"), "kept_db.lasting", str(tmp_path / "it's"))
    table_overwrite(spark.range(2).withColumnRenamed("id", "other"), "kept_db.lasting", str(tmp_path / "it's"), "json")
    assert spark.read.table("kept_db.lasting").columns == ["other"] and sum("DROP" in query for query in ran) == 3
