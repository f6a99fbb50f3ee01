"""Salted joins return exactly the plain join's rows, with a third of the rows on one key."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tarmac.operators.skew import hot_keys, salted_join


@pytest.fixture(scope="module")
def skewed(spark):
    # Made-up rows: key 7 holds a third of the left side; keys repeat on the right.
    n = 3000
    left = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit(7)).when(F.col("id") % 97 == 1, F.lit(None)).otherwise(F.col("id") % 50).cast("long").alias("k"),
        (F.col("id") % 11).alias("t"),
        F.col("id").alias("payload"),
    )
    left = left.unionByName(left.limit(20))  # exact repeats
    right = spark.createDataFrame(
        [(7, 5, "a"), (7, 8, "b"), (3, 0, "c"), (3, 20, "d"), (None, 1, "e"), (60, 1, "f")] + [(k, 6, f"r{k}") for k in range(10, 50)],
        "k long, limit long, tag string",
    )
    return left, right


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_hot_keys_are_bounded(skewed):
    left, _ = skewed
    assert [r.k for r in hot_keys(left, "k", max_keys=4, min_rows=1).collect()] == [7]
    assert hot_keys(left, "k", max_keys=4, min_rows=10_000).count() == 0
    assert hot_keys(left, "k", max_keys=1000).count() <= 1000


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("with_condition", [False, True])
def test_same_rows_as_plain_join(skewed, how, with_condition):
    left, right = skewed
    cond = (F.col("t") < F.col("limit")) if with_condition else None
    got = salted_join(left, right, "k", how, cond, salts=16, max_hot=4, min_rows=1)
    if cond is None:
        want = left.join(right, "k", how)
    else:
        lhs, rhs = left.alias("l"), right.alias("r")
        want = lhs.join(rhs, [F.col("l.k") == F.col("r.k"), cond], how).select("l.k", "l.t", "l.payload", "r.limit", "r.tag")
    assert got.columns == want.columns
    assert _rows(got) == _rows(want)


def test_hot_key_spreads_over_tasks(skewed, spark):
    left, right = skewed
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    saved = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        got = salted_join(left, right, "k", "inner", salts=16, max_hot=4, min_rows=1).where("k = 7")
        per_task = got.groupBy(F.spark_partition_id().alias("p")).count().collect()
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    assert len(per_task) > 4


def test_plain_fact_join_is_split_by_adaptive_execution(spark):
    from tarmac.plans.facts import booking_with_flight

    # Made-up bookings: flight 1 holds half of them.
    bookings = spark.range(40000).select(
        F.col("id").alias("booking_id"),
        F.lit("2020-01-01 00:00:00").cast("timestamp_ntz").alias("booking_timestamp"),
        F.when(F.col("id") % 2 == 0, F.lit(1)).otherwise(F.col("id") % 500).cast("long").alias("flight_id"),
        F.lit(1).cast("long").alias("customer_id"),
        F.lit(2).cast("long").alias("quantity"),
    )
    flights = spark.range(500).select(
        F.col("id").alias("flight_id"), F.lit("AAA").alias("departure_airport"), F.lit("BBB").alias("destination_airport"),
        F.lit("2021-01-01 00:00:00").cast("timestamp_ntz").alias("departing_timestamp"),
        F.lit(2).cast("long").alias("duration_hours"), F.lit(5000).cast("long").alias("price_baht"),
        F.lit("Economy").alias("flight_class"),
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    saved = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        df = booking_with_flight(bookings, flights).groupBy("flight_class").count()
        assert df.collect()[0]["count"] == 40000
        assert "skew=true" in df._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)


def test_mart_customer_join_is_split_by_adaptive_execution(spark):
    from tarmac.plans.facts import MartSides

    # Made-up routed fact rows: customer 1 holds half of them.
    routed = spark.range(40000).select(
        F.when(F.col("id") % 2 == 0, F.lit(1)).otherwise(F.col("id") % 700).cast("long").alias("customer_id"),
        *[F.lit("x").alias(c) for c in ("dep_airport_name", "dep_city_name", "dep_country_code", "des_airport_name",
                                         "des_city_name", "des_country_code", "dep_country", "des_country")],
        F.col("id").alias("flight_id"), F.lit("AAA").alias("departure_airport"), F.lit("BBB").alias("destination_airport"),
        F.lit(None).cast("timestamp_ntz").alias("departing_timestamp"), F.lit(1).cast("long").alias("duration_hours"),
        F.lit(10).cast("long").alias("price_baht"), F.lit("Economy").alias("flight_class"), F.col("id").alias("booking_id"),
        F.lit(None).cast("timestamp_ntz").alias("booking_timestamp"), F.lit(1).cast("long").alias("quantity"),
    )
    customers = spark.range(700).select(
        F.col("id").alias("customer_id"), *[F.lit("y").alias(c) for c in ("first_name", "last_name", "email", "phone")],
        F.lit("TH").alias("cus_country_code"), F.lit("Thailand").alias("country"),
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    saved = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        df = MartSides(routed, customers).rows().groupBy("departure_airport").count()
        assert df.collect()[0]["count"] == 40000
        assert "skew=true" in df._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
