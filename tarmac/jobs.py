"""Runnable jobs over a folder of raw Parquet tables.

Every function takes ``(spark, data_dir)``, where ``data_dir`` holds ``raw_flight``,
``raw_booking``, ``raw_customer``, ``raw_airport``, ``raw_country`` and ``country_html``
as ``<name>.parquet``, and returns a DataFrame. Jobs that stage datasets or publish tables
write them under the session's shared work folder (see :mod:`tarmac.workspace`) and return
what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac import schemas, workspace
from tarmac.functions import first_token as first_word_of
from tarmac.functions import string_prefix as prefix_of
from tarmac.operators.joins import bounded_broadcast
from tarmac.plans import cleaning, customers as customer_reports, dashboards, facts, generate, incremental, network, quality, refresh
from tarmac.plans.refresh import RawInputs
from tarmac.sources.csv import csv_scan_declared, csv_write
from tarmac.sources.parquet import parquet_scan, parquet_write, read_table
from tarmac.sources.tables import bucketed_overwrite, ensure_database, quote_ident, register_table, table_move, table_overwrite
from tarmac.streaming import jobs as streams


def _publish(spark: SparkSession, df: DataFrame, job: str, table: str) -> DataFrame:
    """Replace table ``airline.<table>`` with ``df`` and return the published rows."""
    root = workspace.job_dir(spark, job)
    name = f"{quote_ident(workspace.database(spark))}.{quote_ident(table)}"
    table_overwrite(df, name, f"{root}/{table}")
    return spark.read.table(name)


def _stage(spark: SparkSession, df: DataFrame, job: str, dataset: str) -> DataFrame:
    """Stage ``df`` as a Parquet dataset, replacing the previous one, and read it back."""
    path = f"{workspace.job_dir(spark, job)}/{dataset}"
    parquet_write(df, path)
    return parquet_scan(spark, path)


# --- inputs as the cleaning jobs see them -------------------------------------------------

def flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean flights (lazy plan)."""
    return cleaning.clean_flights(read_table(spark, data_dir, "raw_flight"))


def bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed bookings (lazy plan)."""
    return cleaning.clean_bookings(read_table(spark, data_dir, "raw_booking"))


def airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean airports (lazy plan)."""
    return cleaning.clean_airports(read_table(spark, data_dir, "raw_airport"))


def countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country names with two-letter codes (lazy plan)."""
    return cleaning.clean_countries(read_table(spark, data_dir, "raw_country"))


def customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers under the declared schema (lazy plan)."""
    return cleaning.clean_customers(read_table(spark, data_dir, "raw_customer"))


def fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings on a valid flight made before departure (lazy plan)."""
    return facts.booking_with_flight(bookings(spark, data_dir), flights(spark, data_dir))


def mart_sides(spark: SparkSession, data_dir: str) -> facts.MartSides:
    """The mart split at its customer join (lazy plans)."""
    return facts.mart_sides(
        fact(spark, data_dir), airports(spark, data_dir), countries(spark, data_dir), customers(spark, data_dir)
    )


def mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25-column mart rows (lazy plan)."""
    return facts.booking_mart(
        fact(spark, data_dir), airports(spark, data_dir), countries(spark, data_dir), customers(spark, data_dir)
    )


# --- cleaning jobs --------------------------------------------------------------------------

def clean_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid flights with typed departure time, staged as the clean flight dataset."""
    return _stage(spark, flights(spark, data_dir), "clean_flights", "flights")


def clean_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every booking with typed booking time, staged as the typed booking dataset."""
    return _stage(spark, bookings(spark, data_dir), "clean_bookings", "bookings")


def clean_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean airports, published as table ``airport``."""
    return _publish(spark, airports(spark, data_dir), "clean_airports", "airport")


def clean_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country names with two-letter codes, published as table ``country``."""
    return _publish(spark, countries(spark, data_dir), "clean_countries", "country")


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers under the declared schema, published as table ``customer``."""
    return _publish(spark, customers(spark, data_dir), "clean_customers", "customer")


def booking_with_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings on a valid flight made before departure, published as ``booking_with_flight``."""
    return _publish(spark, fact(spark, data_dir), "booking_with_flight", "booking_with_flight")


def booking_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25-column booking mart over the cleaned inputs."""
    return mart(spark, data_dir)


# --- dashboards -----------------------------------------------------------------------------

def revenue_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings, seats and revenue per airport pair over the mart."""
    return dashboards.revenue_by_route(mart(spark, data_dir))


def revenue_by_month_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings, seats and revenue per departure month and class over the mart."""
    return dashboards.revenue_by_month_class(mart(spark, data_dir))


def revenue_by_customer_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings, seats and revenue per customer country over the mart."""
    return dashboards.revenue_by_customer_country_from_sides(mart_sides(spark, data_dir))


def top_routes_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten airport pairs with the highest revenue, ties at the cut kept."""
    return dashboards.top_routes_by_revenue(mart(spark, data_dir))


def booking_lead_time_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours from booking to departure per class over the fact table."""
    return dashboards.booking_lead_time_by_class(fact(spark, data_dir))


def domestic_international_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings, seats and revenue per departure year, domestic versus international."""
    return dashboards.domestic_international_split(mart(spark, data_dir))


def customer_spend_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's spend and rank within their country."""
    return dashboards.customer_spend_rank_from_sides(mart_sides(spark, data_dir))


def busiest_departure_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights, distinct destinations and share of all clean flights per departure airport."""
    return dashboards.busiest_departure_airports(flights(spark, data_dir))


def seats_sold_per_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings, seats and revenue per flight over the fact table (hot flights salted)."""
    salted_fact = facts.booking_with_flight(bookings(spark, data_dir), flights(spark, data_dir), salted=True)
    return dashboards.seats_sold_per_flight(salted_fact)


def daily_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean flights per departure day, days without flights as zero."""
    return dashboards.daily_departures(flights(spark, data_dir))


def stage_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and revenue from raw bookings to fact rows to mart rows."""
    raw = read_table(spark, data_dir, "raw_booking")
    return dashboards.stage_reconciliation_one_pass(
        raw, fact(spark, data_dir), airports(spark, data_dir), countries(spark, data_dir), customers(spark, data_dir),
        customer_keys=raw,
    )


def approx_distinct_customers_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct customers per departure airport over the fact table."""
    return dashboards.approx_distinct_customers_by_airport(fact(spark, data_dir))


def approx_price_quantiles_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile fare per class among clean flights."""
    return dashboards.approx_price_quantiles_by_class(flights(spark, data_dir))


def booking_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers by month of first booking, and how many of them booked in each later month."""
    return customer_reports.booking_cohorts(fact(spark, data_dir))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer scored from 1 to 5 on recency, frequency and spend."""
    return customer_reports.customer_rfm(fact(spark, data_dir))


def onward_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first onward flight for the passengers of every clean flight."""
    return network.onward_connections(flights(spark, data_dir))


def customer_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ids that share an email or phone, directly or through others, as one person."""
    return customer_reports.customer_identities(read_table(spark, data_dir, "raw_customer"))


def repeat_booking_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each customer is to book again within twelve months, with a test on the last twelve."""
    return customer_reports.repeat_booking_forecast(fact(spark, data_dir))


def cheapest_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lowest fare per airport pair, class and month of departure, direct or with one change."""
    return network.cheapest_fares(flights(spark, data_dir))


def aircraft_needed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fewest aircraft that must stand at each airport at first for every clean flight to be flown."""
    return network.aircraft_needed(flights(spark, data_dir))


def destination_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each destination, the ten others that share most of its customers."""
    return network.destination_affinity(fact(spark, data_dir))


def seat_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seats expected per departure airport in the next twelve months, with a test on the last twelve."""
    return network.seat_forecast(fact(spark, data_dir))


# --- data quality ---------------------------------------------------------------------------

def flight_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flight rows the cleaning drops, with the first rule broken, written beside clean flights."""
    return _stage(spark, quality.flight_rejects(read_table(spark, data_dir, "raw_flight")), "clean_flights", "flight_rejects")


def booking_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booking rows that yield no fact row, with the reason, written beside the fact table."""
    rejects = quality.booking_rejects(read_table(spark, data_dir, "raw_booking"), read_table(spark, data_dir, "raw_flight"))
    return _stage(spark, rejects, "booking_with_flight", "booking_rejects")


def mart_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows that reach no mart row, with the first failed lookup."""
    return quality.mart_orphans(
        fact(spark, data_dir), airports(spark, data_dir), countries(spark, data_dir), customers(spark, data_dir),
        customer_keys=read_table(spark, data_dir, "raw_booking"),
    )


def airport_duplicate_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport codes listed more than once after cleaning."""
    return quality.airport_duplicate_codes(airports(spark, data_dir))


def country_code_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-letter codes that more than one cleaned country carries."""
    return quality.country_code_collisions(countries(spark, data_dir))


def booking_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booking ids on more than one raw row, with their number of versions."""
    return quality.booking_duplicate_rows(read_table(spark, data_dir, "raw_booking"))


def customer_relistings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ids listed more than once, with their number of versions."""
    return quality.customer_relistings(read_table(spark, data_dir, "raw_customer"))


def mart_duplicate_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings on more than one mart row."""
    return quality.mart_duplicate_bookings(mart(spark, data_dir))


def timestamp_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null departure and booking time texts that do not parse."""
    return quality.timestamp_parse_failures(read_table(spark, data_dir, "raw_flight"), read_table(spark, data_dir, "raw_booking"))


def fare_band_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights inside, below and above their class's fare band, per raw class value."""
    return quality.fare_band_compliance(read_table(spark, data_dir, "raw_flight"))


def customer_country_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer rows whose country code matches no cleaned country code."""
    return quality.customer_country_unmatched(read_table(spark, data_dir, "raw_customer"), countries(spark, data_dir))


def reject_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows dropped at the flight, fact and mart stages, counted per reason."""
    raw_flights = read_table(spark, data_dir, "raw_flight")
    raw_bookings = read_table(spark, data_dir, "raw_booking")
    orphans = quality.mart_orphans(
        fact(spark, data_dir), airports(spark, data_dir), countries(spark, data_dir), customers(spark, data_dir),
        customer_keys=raw_bookings,
    )
    return quality.reject_reasons(
        quality.flight_rejects(raw_flights), quality.booking_rejects(raw_bookings, raw_flights), orphans
    )


# --- text helpers as the generator uses them ------------------------------------------------

def string_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """First two characters of each country's ISO field, as the customer generator draws codes."""
    return read_table(spark, data_dir, "raw_country").select("row_index", prefix_of("iso_codes", 2).alias("iso_prefix"))


def first_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """First whitespace-separated word of each customer's first name."""
    return read_table(spark, data_dir, "raw_customer").select(
        "customer_id", "first_name", first_word_of("first_name").alias("first_word")
    )


# --- sources, sinks and full refreshes ------------------------------------------------------

def csv_write_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write raw flights as headered text, replacing the folder, and read them back checked.

    The read checks every file's header against the raw flight columns and fails on a row
    that does not fit their types.
    """
    path = f"{workspace.job_dir(spark, 'csv_write_round_trip')}/flights_csv"
    csv_write(read_table(spark, data_dir, "raw_flight"), path)
    return csv_scan_declared(spark, path, schemas.RAW_FLIGHT, multi_line=True)


def refresh_staged(spark: SparkSession, data_dir: str, database: str = workspace.DEFAULT_DATABASE) -> DataFrame:
    """Full refresh through six staged datasets; returns the mart read from the four tables."""
    root = workspace.job_dir(spark, "refresh_staged")
    return refresh.refresh_staged(RawInputs.from_parquet(spark, data_dir), f"{root}/stage", workspace.database(spark, database), f"{root}/tables_{database}")


def refresh_direct(spark: SparkSession, data_dir: str, database: str = workspace.DEFAULT_DATABASE) -> DataFrame:
    """Full refresh without staging; returns the mart read from the four tables.

    Customers are landed as headered text first and loaded from there, null as ``\\N``.
    """
    root = workspace.job_dir(spark, "refresh_direct")
    inputs = RawInputs.from_parquet(spark, data_dir)
    customer_file = f"{root}/customer.csv"
    csv_write(inputs.customers, customer_file, null_text="\\N")
    return refresh.refresh_direct(inputs, customer_file, workspace.database(spark, database), f"{root}/tables_{database}", null_text="\\N")


def refresh_from_files(spark: SparkSession, data_dir: str, database: str = workspace.DEFAULT_DATABASE) -> DataFrame:
    """Full refresh from the text files ``airport.csv``, ``flight.csv``, ``country.csv``, ``customer.csv``
    and ``booking.csv`` of ``data_dir``; returns the mart read from the four tables."""
    root = workspace.job_dir(spark, "refresh_from_files")
    return refresh.refresh_from_files(spark, data_dir, workspace.database(spark, database), f"{root}/tables_{database}")


def refresh_incremental(spark: SparkSession, data_dir: str, database: str = "airline_deliveries") -> DataFrame:
    """Load the deliveries of ``data_dir`` that are not loaded yet; returns the mart read from the four tables."""
    root = workspace.job_dir(spark, "refresh_incremental")
    return incremental.refresh_incremental(spark, data_dir, workspace.database(spark, database), f"{root}/tables_{database}")


def publish_staged_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the datasets from the raw tables, then replace the four tables; rows per table."""
    root = workspace.job_dir(spark, "publish_staged_tables")
    refresh.stage_datasets(RawInputs.from_parquet(spark, data_dir), f"{root}/stage")
    return refresh.publish_staged_tables(spark, f"{root}/stage", workspace.database(spark), f"{root}/tables")


def countries_from_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country table from the stored code pages, published as table ``country``."""
    pages = read_table(spark, data_dir, "country_html")
    return _publish(spark, cleaning.countries_from_pages(pages), "countries_from_pages", "country")


# --- synthetic data at the size of the landed tables ----------------------------------------

def _generated(spark: SparkSession, df: DataFrame, job: str, file: str, schema) -> DataFrame:
    path = f"{workspace.job_dir(spark, job)}/{file}"
    csv_write(df, path)
    return csv_scan_declared(spark, path, schema, multi_line=False)


def generate_flights(spark: SparkSession, data_dir: str, seed: int = 0, n: int = 200_000) -> DataFrame:
    """``n`` synthetic flights between landed airports, written as a headered file."""
    flights_df = generate.generate_flights(spark, read_table(spark, data_dir, "raw_airport"), seed, n)
    return _generated(spark, flights_df, "generate_flights", "flight.csv", schemas.FLIGHT)


def generate_customers(spark: SparkSession, data_dir: str, seed: int = 0, n: int = 100_000) -> DataFrame:
    """``n`` synthetic customers from landed countries, written as a headered file."""
    customers_df = generate.generate_customers(spark, read_table(spark, data_dir, "raw_country"), seed, n)
    return _generated(spark, customers_df, "generate_customers", "customer.csv", schemas.CUSTOMER)


def generate_bookings(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """As many synthetic bookings as the landed booking table has rows, written as a headered file.

    Flight and customer ids are drawn from the first 5% of flight ids and 10% of customer
    ids, at the landed tables' sizes.
    """
    n = read_table(spark, data_dir, "raw_booking").count()
    n_flights = read_table(spark, data_dir, "raw_flight").count()
    n_customers = read_table(spark, data_dir, "raw_customer").count()
    bookings_df = generate.generate_bookings(
        spark, seed, n, flight_ids=max(1, round(n_flights * 0.05)), customer_ids=max(1, round(n_customers * 0.10))
    )
    return _generated(spark, bookings_df, "generate_bookings", "booking.csv", schemas.BOOKING)


def generate_dataset(
    spark: SparkSession, data_dir: str, seed: int = 0, n_flights: int = 200_000, n_customers: int = 100_000, n_bookings: int = 1_000_000
) -> DataFrame:
    """The five raw input files at the given sizes; one row per file with its rows.

    Bookings refer to the first 5% of flight ids and 10% of customer ids, the proportions of
    the generator's default sizes.
    """
    return generate.generate_dataset(
        spark,
        read_table(spark, data_dir, "raw_airport"),
        read_table(spark, data_dir, "raw_country"),
        f"{workspace.job_dir(spark, 'generate_dataset')}/raw",
        seed,
        n_flights,
        n_customers,
        n_bookings,
        booking_flight_ids=max(1, round(n_flights * 0.05)),
        booking_customer_ids=max(1, round(n_customers * 0.10)),
    )


# --- streams over the landed raw files ------------------------------------------------------

def _landed(data_dir: str, table: str) -> str:
    """Glob naming the landed Parquet file(s) of a raw table, as a stream source."""
    return f"{data_dir.rstrip('/')}/{table}[.]parquet"


def _stream_database(spark: SparkSession, state: str) -> str:
    database = f"{workspace.DEFAULT_DATABASE}_{'_'.join(state.split('/')[-2:])}"
    ensure_database(spark, database, f"{state}/{database}.db")
    return database


def _stream_table(spark: SparkSession, state: str, table: str, path: str) -> DataFrame:
    """Name a stream's output dataset in the stream's own database."""
    return register_table(spark, f"{quote_ident(_stream_database(spark, state))}.{quote_ident(table)}", path)


def _static_side(spark: SparkSession, state: str, df: DataFrame, table: str, key: str) -> DataFrame:
    """A static side of the booking streams, stored once as a table bucketed on ``key``.

    Later runs of the stream read the stored table, so they see the same rows as the first.
    """
    name = f"{quote_ident(_stream_database(spark, state))}.{quote_ident(table)}"
    if spark.catalog.tableExists(name):
        return spark.read.table(name)
    return bucketed_overwrite(df, name, f"{state}/{table}", key)


def _static_flights(spark: SparkSession, data_dir: str, state: str) -> DataFrame:
    """Clean flights, bucketed by ``flight_id``, as the static side of the booking streams."""
    return _static_side(spark, state, flights(spark, data_dir), "static_clean_flights", "flight_id")


def flight_clean_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw flights into the clean flight dataset; resumes from its checkpoint."""
    source = _landed(data_dir, "raw_flight")
    state = workspace.state_dir(spark, "flight_clean_stream", source)
    streams.flight_clean_stream(spark, source, f"{state}/flights", f"{state}/checkpoint")
    return _stream_table(spark, state, "clean_flights", f"{state}/flights")


def booking_fact_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bookings onto clean flights and append the fact rows to ``booking_with_flight``."""
    source = _landed(data_dir, "raw_booking")
    state = workspace.state_dir(spark, "booking_fact_stream", source)
    streams.booking_fact_stream(
        spark, source, _static_flights(spark, data_dir, state), f"{state}/fact", f"{state}/checkpoint"
    )
    return _stream_table(spark, state, "booking_with_flight", f"{state}/fact")


def _mart_stream(spark: SparkSession, data_dir: str, job: str) -> tuple[str, str]:
    source = _landed(data_dir, "raw_booking")
    state = workspace.state_dir(spark, job, source)
    customer_side = _static_side(
        spark, state,
        facts.customers_with_country(customers(spark, data_dir), bounded_broadcast(countries(spark, data_dir))),
        "static_customers_with_country", "customer_id",
    )
    streams.booking_mart_stream(
        spark, source, _static_flights(spark, data_dir, state), airports(spark, data_dir),
        countries(spark, data_dir), customers(spark, data_dir), f"{state}/mart", f"{state}/checkpoint",
        customer_side=customer_side,
    )
    return state, f"{state}/mart"


def booking_mart_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bookings through every lookup and append the rows to the mart table."""
    state, path = _mart_stream(spark, data_dir, "booking_mart_stream")
    return _stream_table(spark, state, "booking_mart", path)


def revenue_by_route_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running bookings, seats and revenue per airport pair, fed by the mart stream."""
    state, mart_path = _mart_stream(spark, data_dir, "revenue_by_route_stream")
    streams.revenue_by_route_stream(spark, mart_path, f"{state}/routes", f"{state}/routes_checkpoint")
    table = f"{quote_ident(_stream_database(spark, state))}.`revenue_by_route`"
    table_move(spark, table, streams.latest_batch(spark, f"{state}/routes"))
    return spark.read.table(table)
