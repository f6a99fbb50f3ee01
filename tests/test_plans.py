"""Plan shape: no Python evaluation or all-pairs joins, narrow cleaning, pushed-down filters."""

import pytest

from tarmac import jobs
from tarmac.plans import cleaning
from tarmac.sources.parquet import read_table

LAZY_JOBS = [
    "mart", "fact", "revenue_by_route", "revenue_by_month_class", "revenue_by_customer_country",
    "booking_lead_time_by_class", "domestic_international_split", "busiest_departure_airports",
    "seats_sold_per_flight", "daily_departures", "stage_reconciliation", "approx_distinct_customers_by_airport",
    "approx_price_quantiles_by_class", "mart_orphans", "airport_duplicate_codes", "country_code_collisions",
    "booking_duplicate_rows", "customer_relistings", "mart_duplicate_bookings", "timestamp_parse_failures",
    "fare_band_compliance", "customer_country_unmatched", "string_prefix", "first_token",
    "customer_spend_rank", "top_routes_by_revenue", "reject_reasons",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_or_all_pairs(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plans {bad}"


@pytest.mark.parametrize("clean,table", [
    (cleaning.clean_flights, "raw_flight"), (cleaning.clean_bookings, "raw_booking"),
    (cleaning.clean_customers, "raw_customer"), (cleaning.clean_airports, "raw_airport"),
    (cleaning.clean_countries, "raw_country"),
])
def test_cleaning_is_narrow(spark, small_dir, clean, table):
    plan = _plan(clean(read_table(spark, small_dir, table)))
    assert "Exchange" not in plan


def test_fare_bands_reach_the_scan(spark, small_dir):
    plan = _plan(cleaning.clean_flights(read_table(spark, small_dir, "raw_flight")))
    assert "PushedFilters: [IsNotNull(departure_airport), IsNotNull(destination_airport), Or(" in plan


def test_airport_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(jobs.mart(spark, small_dir))
    assert "ReadSchema: struct<airport_code:string,airport_name:string,city_name:string,country_code:string>" in plan


def test_mart_shuffles_the_fact_without_airport_names(spark, small_dir):
    saved = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(jobs.mart(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", saved)
    # A plan lists the last step first.
    assert 0 < plan.index("BroadcastHashJoin [departure_airport") < plan.index("SortMergeJoin [customer_id")
