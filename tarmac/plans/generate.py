"""Synthetic raw inputs of any size, generated as Spark jobs over ``spark.range``.

Rows are produced in parallel from their id alone (see :mod:`tarmac.functions.random`),
so the same seed and size give the same rows on any cluster and partitioning. Invalid
rows on purpose (same-airport routes, prices outside the fare bands, bookings after
departure) are kept: they are what the cleaning jobs exist to remove.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.random import (
    random_choice, random_digits, random_int, random_timestamp, synthetic_identity, uniform_hash,
)
from tarmac.functions.text import string_prefix
from tarmac.operators.joins import bounded_broadcast
from tarmac.sources.csv import csv_write

FLIGHT_CLASSES = ["Economy", "Business", "First"]


def numbered(dim: DataFrame, value: str) -> DataFrame:
    """The dimension's ``value`` column numbered ``0..m-1`` in a fixed order.

    Repeated values keep their weight. Meant for bounded dimensions: the numbering is one
    window over the whole (small) table.
    """
    return dim.select(value).withColumn(
        "_idx", (F.row_number().over(Window.orderBy(F.col(value).asc_nulls_first())) - 1).cast("bigint")
    )


def sample_foreign_key(
    facts: DataFrame, seed: int, tag: str, dim: DataFrame, value: str, out: str
) -> DataFrame:
    """Add ``out``: a value drawn uniformly, with replacement, from the dimension's rows.

    The dimension is numbered and broadcast after its size is checked; each fact row looks
    up the row at ``hash % count``, so the draw is a map-side join.
    """
    nums = numbered(dim, value)
    count = nums.agg(F.count(F.lit(1))).scalar()
    keyed = facts.withColumn(f"_{out}_idx", F.pmod(uniform_hash(seed, tag, "id"), count))
    lookup = bounded_broadcast(nums.select(F.col("_idx").alias(f"_{out}_idx"), F.col(value).alias(out)))
    return keyed.join(lookup, f"_{out}_idx", "inner").drop(f"_{out}_idx")


def _ids(spark: SparkSession, n: int, partitions: int | None) -> DataFrame:
    return spark.range(0, n, 1, partitions) if partitions else spark.range(n)


def generate_flights(
    spark: SparkSession, airports: DataFrame, seed: int = 0, n: int = 200_000, partitions: int | None = None
) -> DataFrame:
    """``n`` flights with ids ``0..n-1`` between airports drawn from ``airports.airport_code``.

    The two airports are independent (so they may be equal); departure is uniform over
    2010-01-01 to 2024-12-31 23:59 with microseconds; 1-14 hours; price 500-49,999,
    independent of the uniformly drawn class.
    """
    base = _ids(spark, n, partitions)
    base = sample_foreign_key(base, seed, "departure_airport", airports, "airport_code", "departure_airport")
    base = sample_foreign_key(base, seed, "destination_airport", airports, "airport_code", "destination_airport")
    return base.select(
        F.col("id").alias("flight_id"),
        "departure_airport",
        "destination_airport",
        random_timestamp(seed, "departing_timestamp", "id").alias("departing_timestamp"),
        random_int(seed, "duration_hours", "id", 1, 15).alias("duration_hours"),
        random_int(seed, "price_baht", "id", 500, 50_000).alias("price_baht"),
        random_choice(seed, "flight_class", "id", FLIGHT_CLASSES).alias("flight_class"),
    )


def generate_customers(
    spark: SparkSession, countries: DataFrame, seed: int = 0, n: int = 100_000, partitions: int | None = None
) -> DataFrame:
    """``n`` customers with ids ``0..n-1``, invented names and email, a zero-led phone.

    ``country_code`` is the first two characters of the ISO field of a uniformly drawn
    country row; rows without an ISO field are skipped, repeated prefixes keep their weight.
    """
    prefixes = countries.where(F.col("iso_codes").isNotNull()).select(string_prefix("iso_codes", 2).alias("prefix"))
    base = sample_foreign_key(_ids(spark, n, partitions), seed, "country_code", prefixes, "prefix", "country_code")
    person = synthetic_identity(seed, "id")
    return base.select(
        F.col("id").alias("customer_id"),
        person["first_name"].alias("first_name"),
        person["last_name"].alias("last_name"),
        person["email"].alias("email"),
        random_digits(seed, "phone", "id").alias("phone"),
        "country_code",
    )


def generate_bookings(
    spark: SparkSession,
    seed: int = 0,
    n: int = 400_000,
    flight_ids: int = 9_999,
    customer_ids: int = 9_999,
    partitions: int | None = None,
) -> DataFrame:
    """``n`` bookings with ids ``0..n-1``; flight and customer ids below the given bounds.

    The booking time is drawn independently of the flight's departure, so about half of
    the bookings fall after departure; quantity is 1-4.
    """
    return _ids(spark, n, partitions).select(
        F.col("id").alias("booking_id"),
        random_timestamp(seed, "booking_timestamp", "id").alias("booking_timestamp"),
        random_int(seed, "flight_id", "id", 0, flight_ids).alias("flight_id"),
        random_int(seed, "customer_id", "id", 0, customer_ids).alias("customer_id"),
        random_int(seed, "quantity", "id", 1, 5).alias("quantity"),
    )


def generate_dataset(
    spark: SparkSession,
    airports: DataFrame,
    countries: DataFrame,
    out_dir: str,
    seed: int = 0,
    n_flights: int = 200_000,
    n_customers: int = 100_000,
    n_bookings: int = 400_000,
    booking_flight_ids: int = 9_999,
    booking_customer_ids: int = 9_999,
) -> DataFrame:
    """Write the five raw input files, in order: airport, flight, country, customer, booking.

    Each is a folder of headered comma-separated files under ``out_dir``, replacing earlier
    ones. The airport and country lists are landed unchanged (the country list with its row
    index column); flights and customers are drawn from them. Returns ``(file, rows)``.
    """
    root = out_dir.rstrip("/")
    outputs: list[tuple[str, DataFrame]] = [
        ("airport.csv", airports),
        ("flight.csv", generate_flights(spark, airports, seed, n_flights)),
        ("country.csv", countries),
        ("customer.csv", generate_customers(spark, countries, seed, n_customers)),
        ("booking.csv", generate_bookings(spark, seed, n_bookings, booking_flight_ids, booking_customer_ids)),
    ]
    written = []
    for name, df in outputs:
        path = f"{root}/{name}"
        csv_write(df, path)
        written.append((name, spark.read.options(header="true", multiLine="true").csv(path).count()))
    return spark.createDataFrame(written, "file string, rows bigint")

