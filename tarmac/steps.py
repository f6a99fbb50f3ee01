"""Single-step jobs: each runs one building block over the landed raw tables.

They show, and let a team check, what every operator does on real input: a scan, a sink,
a projection, a filter, a join, a column function or a seeded draw. Each takes
``(spark, data_dir)`` like :mod:`tarmac.jobs` and reads whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac import jobs, schemas, workspace
from tarmac.functions import cast_nullable_int, parse_timestamp, regex_extract, sentinel_to_null
from tarmac.functions.random import (
    random_choice, random_digits, random_int, random_timestamp, synthetic_identity,
)
from tarmac.functions.text import ISO2_PATTERN
from tarmac.operators import filters, joins, projections
from tarmac.plans.generate import FLIGHT_CLASSES, sample_foreign_key
from tarmac.sources import csv, html_tables, tables
from tarmac.sources.parquet import parquet_scan, parquet_write, read_table, table_path

RAW_TABLES = ("raw_flight", "raw_booking", "raw_customer", "raw_airport", "raw_country")
PAGE_COLUMNS = ["COUNTRY", "COUNTRY CODE", "ISO CODES", "POPULATION", "AREA KM2"]


def _dir(spark: SparkSession, step: str) -> str:
    return workspace.job_dir(spark, f"steps/{step}")


# --- scans and sinks ---------------------------------------------------------------------------

def parquet_scan_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed booking table, read with its stored types."""
    return parquet_scan(spark, table_path(data_dir, "raw_booking"))


def html_table_extract_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of the first table of every stored code page, cells picked by header name."""
    return html_tables.html_table_extract(
        read_table(spark, data_dir, "country_html"), PAGE_COLUMNS, keep=["page_id"]
    )


def csv_write_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings written as headered text (replacing the folder) and read back, header checked."""
    path = f"{_dir(spark, 'csv_write')}/bookings_csv"
    csv.csv_write(read_table(spark, data_dir, "raw_booking"), path)
    return csv.csv_scan_declared(spark, path, schemas.RAW_BOOKING, multi_line=True)


def parquet_write_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers staged as a Parquet dataset (replacing it) and read back."""
    path = f"{_dir(spark, 'parquet_write')}/customers"
    parquet_write(read_table(spark, data_dir, "raw_customer"), path)
    return parquet_scan(spark, path)


def table_overwrite_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """The airport export published as table ``airport_export``, rows replaced, read back."""
    name = f"{tables.quote_ident(workspace.database(spark))}.`airport_export`"
    tables.table_overwrite(read_table(spark, data_dir, "raw_airport"), name, f"{_dir(spark, 'table_overwrite')}/airport_export")
    return spark.read.table(name)


def parquet_load_tables_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five landed raw tables loaded into the catalog, in order; rows per table."""
    loaded = tables.parquet_load_tables(
        spark, [(t, table_path(data_dir, t)) for t in RAW_TABLES], workspace.database(spark), f"{_dir(spark, 'parquet_load_tables')}/tables"
    )
    schema = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("rows", T.LongType())])
    return spark.createDataFrame(loaded, schema)


# --- projections -------------------------------------------------------------------------------

def normalize_column_names_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the stored code pages with their header names normalised (``COUNTRY CODE`` -> ``country_code``)."""
    return projections.normalize_column_names(html_table_extract_step(spark, data_dir))


def rename_columns_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """The country list with ``iso_codes`` renamed to ``iso_code_2_digits``."""
    return projections.rename_columns(read_table(spark, data_dir, "raw_country"), {"iso_codes": "iso_code_2_digits"})


def drop_columns_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """The airport export without ``coordinates`` and ``country_name``."""
    return projections.drop_columns(read_table(spark, data_dir, "raw_airport"), ["coordinates", "country_name"])


def select_columns_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """The country list reduced to ``country`` and ``iso_codes``, in that order."""
    return projections.select_columns(read_table(spark, data_dir, "raw_country"), ["country", "iso_codes"])


def derive_columns_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """The country list with a derived two-letter code column added."""
    raw = read_table(spark, data_dir, "raw_country")
    return projections.derive_columns(raw, {"iso_code_2_digits": regex_extract("iso_codes", ISO2_PATTERN)})


def project_roles_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows led by their departure airport's name and city, in role-prefixed columns."""
    fact = jobs.fact(spark, data_dir)
    airports = jobs.airports(spark, data_dir)
    joined = fact.alias("fact").join(
        joins.bounded_broadcast(airports).alias("dep"), F.col("fact.departure_airport") == F.col("dep.airport_code")
    )
    roles = [("dep", "airport_name", "dep_airport_name"), ("dep", "city_name", "dep_city_name")]
    return joined.select(*projections.project_roles(fact, "fact", roles))


# --- filters -----------------------------------------------------------------------------------

def drop_null_keys_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport export rows that have a country code (empty text kept)."""
    return filters.drop_null_keys(read_table(spark, data_dir, "raw_airport"), ["country_code"])


def filter_columns_differ_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw flights between two known, different airports."""
    return filters.filter_columns_differ(read_table(spark, data_dir, "raw_flight"), "departure_airport", "destination_airport")


def filter_category_bands_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw flights whose price lies inside their class's fare band."""
    return filters.filter_category_bands(read_table(spark, data_dir, "raw_flight"), "flight_class", "price_baht", schemas.FARE_BANDS)


def filter_happens_before_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of a typed booking and its clean flight, kept when booked strictly before departure."""
    pairs = join_on_key_step(spark, data_dir)
    return filters.filter_happens_before(pairs, "booking_timestamp", "departing_timestamp").select(*schemas.FACT_COLUMNS)


# --- joins -------------------------------------------------------------------------------------

def join_on_key_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of a clean flight and a typed booking with the same ``flight_id``."""
    return joins.join_on_key(jobs.flights(spark, data_dir), jobs.bookings(spark, data_dir), "flight_id")


def join_dimension_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows with the booking customer's names looked up."""
    return joins.join_dimension(
        jobs.fact(spark, data_dir), jobs.customers(spark, data_dir), "customer_id", "customer_id",
        {"first_name": "first_name", "last_name": "last_name"},
    )


def join_role_playing_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows with both airports' names and country codes, one lookup per role."""
    cols = ["airport_name", "country_code"]
    return joins.join_role_playing(
        jobs.fact(spark, data_dir), joins.bounded_broadcast(jobs.airports(spark, data_dir)), "airport_code",
        {"departure_airport": ("dep_", cols), "destination_airport": ("des_", cols)},
    )


def join_snowflake_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows with the departure airport and, one hop further, that airport's country."""
    airports = joins.bounded_broadcast(jobs.airports(spark, data_dir))
    countries = joins.bounded_broadcast(jobs.countries(spark, data_dir))
    return joins.join_snowflake(jobs.fact(spark, data_dir), [
        (airports, "departure_airport", "airport_code", {"country_code": "dep_country_code"}),
        (countries, "dep_country_code", "iso_code_2_digits", {"country": "dep_country"}),
    ])


# --- column functions --------------------------------------------------------------------------

def sentinel_to_null_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport city geo ids with the text ``\\N`` turned into null."""
    return read_table(spark, data_dir, "raw_airport").select(
        "airport_code", sentinel_to_null("city_name_geo_name_id", "\\N").alias("city_name_geo_name_id")
    )


def cast_nullable_int_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both airport geo ids as bigint where they hold whole numbers, else null."""
    raw = read_table(spark, data_dir, "raw_airport").select(
        "airport_code", "city_name_geo_name_id", "country_name_geo_name_id"
    )
    return cast_nullable_int(raw, ["city_name_geo_name_id", "country_name_geo_name_id"])


def parse_timestamp_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departure time text of every raw flight with its parsed ``timestamp_ntz``."""
    return read_table(spark, data_dir, "raw_flight").select(
        "flight_id", "departing_timestamp", parse_timestamp("departing_timestamp").alias("departing_at")
    )


def regex_extract_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two-letter code at the start of each country's ISO field, null when absent."""
    return read_table(spark, data_dir, "raw_country").select(
        "row_index", "iso_codes", regex_extract("iso_codes", ISO2_PATTERN).alias("iso_code_2_digits")
    )


# --- seeded draws, one per landed row -----------------------------------------------------------

def random_timestamp_step(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """A synthetic booking time for every landed booking id."""
    return read_table(spark, data_dir, "raw_booking").select(
        "booking_id", random_timestamp(seed, "booking_timestamp", "booking_id").alias("booking_timestamp")
    )


def random_int_step(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """A synthetic duration (1-14 hours) and price (500-49,999) for every landed flight id."""
    return read_table(spark, data_dir, "raw_flight").select(
        "flight_id",
        random_int(seed, "duration_hours", "flight_id", 1, 15).alias("duration_hours"),
        random_int(seed, "price_baht", "flight_id", 500, 50_000).alias("price_baht"),
    )


def random_choice_step(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """A uniformly drawn class for every landed flight id."""
    return read_table(spark, data_dir, "raw_flight").select(
        "flight_id", random_choice(seed, "flight_class", "flight_id", FLIGHT_CLASSES).alias("flight_class")
    )


def sample_foreign_key_step(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """For every landed flight id, an airport code drawn uniformly from the airport export."""
    flight_ids = read_table(spark, data_dir, "raw_flight").select(F.col("flight_id").alias("id"))
    drawn = sample_foreign_key(flight_ids, seed, "departure_airport", read_table(spark, data_dir, "raw_airport"),
                               "airport_code", "departure_airport")
    return drawn.select(F.col("id").alias("flight_id"), "departure_airport")


def random_digits_step(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """A zero-led ten-digit synthetic phone for every landed customer id."""
    return read_table(spark, data_dir, "raw_customer").select(
        "customer_id", random_digits(seed, "phone", "customer_id").alias("phone")
    )


def synthetic_identity_step(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Invented first name, last name and email for every landed customer id."""
    person = synthetic_identity(seed, "customer_id")
    return read_table(spark, data_dir, "raw_customer").select(
        "customer_id", person["first_name"].alias("first_name"), person["last_name"].alias("last_name"),
        person["email"].alias("email"),
    )
