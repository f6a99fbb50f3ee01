"""Generator properties: ids, ranges, references, shares and partition independence."""

import datetime as dt

from pyspark.sql import functions as F

from tarmac.plans import generate
from tarmac.sources.parquet import read_table


def test_flights_ranges_and_references(spark, small_dir):
    airports = read_table(spark, small_dir, "raw_airport")
    df = generate.generate_flights(spark, airports, seed=7, n=3000)
    rows = df.collect()
    assert [r.flight_id for r in sorted(rows)] == list(range(3000))
    codes = {r.airport_code for r in airports.collect()}
    assert all(r.departure_airport in codes and r.destination_airport in codes for r in rows)
    assert all(1 <= r.duration_hours <= 14 and 500 <= r.price_baht <= 49_999 for r in rows)
    assert {r.flight_class for r in rows} == {"Economy", "Business", "First"}
    lo, hi = dt.datetime(2010, 1, 1), dt.datetime(2024, 12, 31, 23, 59)
    assert all(lo <= r.departing_timestamp < hi for r in rows)
    assert any(r.departing_timestamp.microsecond for r in rows)
    assert all(v is not None for r in rows for v in r)
    assert df.schema.simpleString().startswith("struct<flight_id:bigint,departure_airport:string")
    shares = {c: sum(r.flight_class == c for r in rows) / 3000 for c in ("Economy", "Business", "First")}
    assert all(0.28 < s < 0.39 for s in shares.values())


def test_same_rows_whatever_the_partitioning(spark, small_dir):
    airports = read_table(spark, small_dir, "raw_airport")
    a = generate.generate_flights(spark, airports, seed=3, n=500, partitions=1).collect()
    b = generate.generate_flights(spark, airports, seed=3, n=500, partitions=7).collect()
    assert sorted(a) == sorted(b)
    c = generate.generate_flights(spark, airports, seed=4, n=500).collect()
    assert sorted(a) != sorted(c)


def test_customers(spark, small_dir):
    countries = read_table(spark, small_dir, "raw_country")
    df = generate.generate_customers(spark, countries, seed=1, n=2000)
    rows = df.collect()
    assert sorted(r.customer_id for r in rows) == list(range(2000))
    prefixes = {r.iso_codes[:2] for r in countries.collect() if r.iso_codes is not None}
    assert all(r.country_code in prefixes for r in rows)
    assert all(len(r.phone) == 10 and r.phone[0] == "0" and r.phone.isdigit() for r in rows)
    assert all(" " not in r.first_name and " " not in r.last_name for r in rows)
    assert all(r.email.split("@")[1].endswith("example.com") or "example." in r.email.split("@")[1] for r in rows)


def test_bookings(spark):
    df = generate.generate_bookings(spark, seed=2, n=4000, flight_ids=50, customer_ids=30)
    agg = df.agg(
        F.min("flight_id"), F.max("flight_id"), F.min("customer_id"), F.max("customer_id"),
        F.min("quantity"), F.max("quantity"), F.countDistinct("booking_id"),
    ).first()
    assert tuple(agg) == (0, 49, 0, 29, 1, 4, 4000)


def test_dataset_files(spark, small_dir, tmp_path):
    out = generate.generate_dataset(
        spark, read_table(spark, small_dir, "raw_airport"), read_table(spark, small_dir, "raw_country"),
        str(tmp_path / "raw"), seed=5, n_flights=300, n_customers=200, n_bookings=400,
    )
    got = {r.file: r.rows for r in out.collect()}
    assert got == {
        "airport.csv": read_table(spark, small_dir, "raw_airport").count(),
        "flight.csv": 300,
        "country.csv": 240,
        "customer.csv": 200,
        "booking.csv": 400,
    }
    phones = spark.read.options(header="true").schema("customer_id long, first_name string, last_name string, "
                                                       "email string, phone string, country_code string").csv(str(tmp_path / "raw" / "customer.csv"))
    assert phones.where(~F.col("phone").startswith("0")).count() == 0
    country = spark.read.options(header="true").csv(str(tmp_path / "raw" / "country.csv"))
    assert country.columns[0] == "row_index"


def test_seeded_draws_over_landed_rows(spark, small_dir):
    from tarmac import steps

    n_flights = read_table(spark, small_dir, "raw_flight").count()
    ints = steps.random_int_step(spark, small_dir).agg(
        F.count(F.lit(1)), F.min("duration_hours"), F.max("duration_hours"), F.min("price_baht"), F.max("price_baht")
    ).first()
    assert ints[0] == n_flights and 1 <= ints[1] and ints[2] <= 14 and 500 <= ints[3] and ints[4] <= 49_999
    classes = {r.flight_class for r in steps.random_choice_step(spark, small_dir).collect()}
    assert classes == {"Economy", "Business", "First"}
    codes = {r.airport_code for r in read_table(spark, small_dir, "raw_airport").collect()}
    drawn = steps.sample_foreign_key_step(spark, small_dir).collect()
    assert len(drawn) == n_flights and all(r.departure_airport in codes for r in drawn)
    times = steps.random_timestamp_step(spark, small_dir).collect()
    assert all(dt.datetime(2010, 1, 1) <= r.booking_timestamp < dt.datetime(2024, 12, 31, 23, 59) for r in times)
    phones = steps.random_digits_step(spark, small_dir).collect()
    assert all(len(r.phone) == 10 and r.phone.startswith("0") and r.phone.isdigit() for r in phones)
    people = steps.synthetic_identity_step(spark, small_dir).collect()
    assert all(r.first_name and r.last_name and "@" in r.email for r in people)
    assert len(people) == read_table(spark, small_dir, "raw_customer").count()
