"""Full refreshes: clean the five raw inputs and publish the four analysis tables.

Two variants give the same tables:

* :func:`refresh_staged` materialises six staged Parquet datasets first, then publishes
  four tables from them. A stage that fails leaves earlier stages intact, and the
  published tables are only touched once every dataset is staged.
* :func:`refresh_direct` publishes straight from lazy plans over the raw inputs, with
  customers going through a typed load. :func:`refresh_from_files` does so for raw text files.

Both replace rows on every run, so running again, or after a stop at any point, leaves
the same tables. Tables are published one at a time and the first failure raises, so no
later table is touched.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor, wait
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tarmac import schemas
from tarmac.plans import cleaning, facts
from tarmac.sources.csv import csv_load_typed, csv_scan_named, csv_stage_typed
from tarmac.sources.parquet import parquet_scan, parquet_write, read_table
from tarmac.sources.tables import ensure_database, parquet_load_tables, quote_ident, table_overwrite

# Staged dataset names, in the order they are written.
STAGED_DATASETS = ("flights", "airports", "countries", "bookings", "customers", "booking_with_flight")

# Published table -> staged dataset it is loaded from, in load order.
PUBLISHED_TABLES = (
    ("booking_with_flight", "booking_with_flight"),
    ("airport", "airports"),
    ("country", "countries"),
    ("customer", "customers"),
)


@dataclass(frozen=True)
class RawInputs:
    """The five raw inputs as DataFrames."""

    flights: DataFrame
    bookings: DataFrame
    customers: DataFrame
    airports: DataFrame
    countries: DataFrame

    @classmethod
    def from_parquet(cls, spark: SparkSession, raw_dir: str) -> RawInputs:
        """The raw tables ``raw_flight`` ... ``raw_country`` of a folder of Parquet tables."""
        def read(name: str) -> DataFrame:
            return read_table(spark, raw_dir, name)

        return cls(read("raw_flight"), read("raw_booking"), read("raw_customer"), read("raw_airport"), read("raw_country"))

    @classmethod
    def from_csv(cls, spark: SparkSession, raw_dir: str) -> RawInputs:
        """The headered text files ``flight.csv`` ... ``country.csv`` of a folder; empty fields are null.

        Values may hold line breaks, so a file is read by one task; large exports should arrive
        as folders of many files.
        """
        def read(name: str, schema: T.StructType) -> DataFrame:
            return csv_scan_named(spark, f"{raw_dir.rstrip('/')}/{name}.csv", schema, multi_line=True)

        return cls(
            read("flight", schemas.RAW_FLIGHT), read("booking", schemas.RAW_BOOKING), read("customer", schemas.CUSTOMER),
            read("airport", schemas.RAW_AIRPORT), read("country", schemas.RAW_COUNTRY),
        )


def _table(database: str, name: str) -> str:
    return f"{quote_ident(database)}.{quote_ident(name)}"


def stage_datasets(inputs: RawInputs, stage_dir: str, parallel: int = 5) -> dict[str, str]:
    """Clean every input and stage the six datasets; returns dataset name -> path.

    The five cleaning jobs are independent narrow scans, so up to ``parallel`` of them are
    submitted at once and share the cluster; the first failure is raised once they have
    all finished. The fact is then built from the staged flights and bookings, so the
    cleaning runs only once.
    """
    spark = inputs.flights.sparkSession
    paths = {name: f"{stage_dir.rstrip('/')}/{name}" for name in STAGED_DATASETS}
    cleaned = [
        (cleaning.clean_flights(inputs.flights), paths["flights"]),
        (cleaning.clean_airports(inputs.airports), paths["airports"]),
        (cleaning.clean_countries(inputs.countries), paths["countries"]),
        (cleaning.clean_bookings(inputs.bookings), paths["bookings"]),
        (cleaning.clean_customers(inputs.customers), paths["customers"]),
    ]
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        futures = [pool.submit(parquet_write, df, path) for df, path in cleaned]
        wait(futures)
    for future in futures:
        future.result()
    fact = facts.booking_with_flight(parquet_scan(spark, paths["bookings"]), parquet_scan(spark, paths["flights"]))
    parquet_write(fact, paths["booking_with_flight"])
    return paths


def publish_staged_tables(spark: SparkSession, stage_dir: str, database: str, table_dir: str) -> DataFrame:
    """Replace the four published tables from the staged datasets, in order.

    Stops and raises at the first failed load. Returns one row per table loaded:
    ``table_name`` and its row count.
    """
    ensure_database(spark, database)
    sources = [(table, f"{stage_dir.rstrip('/')}/{dataset}") for table, dataset in PUBLISHED_TABLES]
    loaded = parquet_load_tables(spark, sources, database, table_dir)
    schema = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("rows", T.LongType())])
    return spark.createDataFrame(loaded, schema)


def mart_from_tables(spark: SparkSession, database: str) -> DataFrame:
    """The booking mart over the four published tables."""
    def t(name: str) -> DataFrame:
        return spark.read.table(_table(database, name))

    return facts.booking_mart(t("booking_with_flight"), t("airport"), t("country"), t("customer"))


def refresh_staged(inputs: RawInputs, stage_dir: str, database: str, table_dir: str) -> DataFrame:
    """Stage six datasets, publish four tables, and return the mart read from those tables."""
    spark = inputs.flights.sparkSession
    stage_datasets(inputs, stage_dir)
    publish_staged_tables(spark, stage_dir, database, table_dir)
    return mart_from_tables(spark, database)


def load_customers_typed(
    spark: SparkSession, path: str, database: str, table_dir: str, schema: T.StructType = schemas.CUSTOMER
) -> DataFrame:
    """Load a headered customer file under the declared schema into table ``customer``.

    The header must name the schema's columns in order and every row must fit the types,
    else the load fails before the table is touched. The table is created if missing and
    its rows are replaced. Returns the table's rows.
    """
    ensure_database(spark, database)
    return csv_load_typed(spark, path, schema, _table(database, "customer"), f"{table_dir.rstrip('/')}/customer", multi_line=True)


def refresh_direct(
    inputs: RawInputs, customer_file: str, database: str, table_dir: str, null_text: str = ""
) -> DataFrame:
    """Publish the four tables straight from lazy plans and return the mart read from them.

    Customers come from ``customer_file``, headered text with the declared columns in order, in
    which ``null_text`` stands for null. The file is loaded and checked whole before any table
    changes. Tables are written in the same order as the staged refresh.
    """
    spark = inputs.flights.sparkSession
    root = table_dir.rstrip("/")
    customers = csv_stage_typed(spark, customer_file, schemas.CUSTOMER, f"{root}/customer__incoming", multi_line=True, null_text=null_text)
    ensure_database(spark, database)
    fact = facts.booking_with_flight(cleaning.clean_bookings(inputs.bookings), cleaning.clean_flights(inputs.flights))
    outputs = {
        "booking_with_flight": fact,
        "airport": cleaning.clean_airports(inputs.airports),
        "country": cleaning.clean_countries(inputs.countries),
        "customer": customers,
    }
    for table, rows in outputs.items():
        table_overwrite(rows, _table(database, table), f"{root}/{table}")
    return mart_from_tables(spark, database)


def refresh_from_files(spark: SparkSession, raw_dir: str, database: str, table_dir: str) -> DataFrame:
    """Publish the four tables from the five raw text files of ``raw_dir``; returns the mart read from them.

    A missing file or column, or a customer header other than the declared columns in order,
    raises before any table changes.
    """
    return refresh_direct(RawInputs.from_csv(spark, raw_dir), f"{raw_dir.rstrip('/')}/customer.csv", database, table_dir)
