"""Dashboard aggregates over clean flights, the fact table and the mart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions import hours_between
from tarmac.operators.aggregates import booking_metrics, group_share, revenue
from tarmac.operators.joins import bounded_broadcast
from tarmac.operators.ranking import rank_desc_within, top_k_with_ties
from tarmac.operators.skew import salted_join
from tarmac.plans.facts import MartSides, airports_with_country, customers_with_country
from tarmac.workspace import materialize

PRICE_QUANTILES = (0.5, 0.9, 0.99)


def revenue_by_route(mart: DataFrame) -> DataFrame:
    """Bookings, seats and revenue per (departure, destination) airport pair."""
    return mart.groupBy("departure_airport", "destination_airport").agg(*booking_metrics())


def revenue_by_month_class(mart: DataFrame) -> DataFrame:
    """Bookings, seats and revenue per departure month (first day, as a date) and class."""
    month = F.trunc(F.to_date("departing_timestamp"), "month").alias("month")
    return mart.groupBy(month, "flight_class").agg(*booking_metrics())


def revenue_by_customer_country(mart: DataFrame) -> DataFrame:
    """Bookings, seats and revenue per customer country code and country name."""
    return mart.groupBy("cus_country_code", "country").agg(*booking_metrics())


def _per_customer(sides: MartSides) -> DataFrame:
    """Mart metrics per customer id, summed before the customer join.

    Partial aggregation collapses each customer's rows inside every task, so the join that
    follows sees one row per customer id instead of every booking of a hot account.
    """
    return sides.routed.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum("quantity").alias("_seats"),
        F.sum(revenue()).alias("_revenue"),
    )


def revenue_by_customer_country_from_sides(sides: MartSides) -> DataFrame:
    """:func:`revenue_by_customer_country`, aggregating per customer before the customer join.

    Each customer row (with its matched country) receives its customer's totals, exactly as
    each of its mart rows would have counted them.
    """
    joined = _per_customer(sides).join(sides.customers, "customer_id", "inner")
    return joined.groupBy("cus_country_code", "country").agg(
        F.sum("_rows").cast("bigint").alias("bookings"),
        F.sum("_seats").cast("bigint").alias("seats"),
        F.sum("_revenue").cast("bigint").alias("revenue_baht"),
    )


def top_routes_by_revenue(mart: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` airport pairs with the highest revenue; ties at the cut are all kept."""
    routes = materialize(revenue_by_route(mart).select("departure_airport", "destination_airport", "revenue_baht"))
    top = top_k_with_ties(routes, "revenue_baht", k)
    return top.select("rank", "departure_airport", "destination_airport", "revenue_baht")


def booking_lead_time_by_class(fact: DataFrame) -> DataFrame:
    """Row count and min, mean and max hours from booking to departure, per class."""
    lead = hours_between("booking_timestamp", "departing_timestamp")
    return fact.groupBy("flight_class").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.min(lead).alias("min_lead_hours"),
        F.avg(lead).alias("avg_lead_hours"),
        F.max(lead).alias("max_lead_hours"),
    )


def domestic_international_split(mart: DataFrame) -> DataFrame:
    """Bookings, seats and revenue per departure year on domestic and international routes.

    A route is domestic when both airports carry exactly the same country code.
    """
    route_type = F.when(F.col("dep_country_code") == F.col("des_country_code"), "domestic").otherwise(
        "international"
    )
    return mart.groupBy(
        F.year("departing_timestamp").alias("year"), route_type.alias("route_type")
    ).agg(*booking_metrics())


def customer_spend_rank(mart: DataFrame) -> DataFrame:
    """Each customer's bookings and spend, ranked within their country (ties share a rank).

    A home country may hold a third of all customers, so the rank is computed by the
    skew-safe :func:`tarmac.operators.ranking.rank_desc_within` rather than one window per
    country. The per-customer spend feeds several branches of that plan, so it is written
    once to the shared checkpoint folder first.
    """
    spend = mart.groupBy("customer_id", "cus_country_code").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.coalesce(F.sum(revenue()), F.lit(0)).cast("bigint").alias("spend_baht"),
    )
    return rank_customers_by_spend(spend)


def rank_customers_by_spend(spend: DataFrame) -> DataFrame:
    """Rank per-customer spend within each country, from a written copy of the spend."""
    return rank_desc_within(materialize(spend), ["cus_country_code"], "spend_baht", "rank_in_country")


def customer_spend_rank_from_sides(sides: MartSides) -> DataFrame:
    """:func:`customer_spend_rank`, aggregating per customer before the customer join.

    An aggregate keyed on ``customer_id`` right after a join on ``customer_id`` would keep
    the join's partitioning, and adaptive execution could then not split a hot customer's
    partition; summing first leaves one row per customer id to join.
    """
    joined = _per_customer(sides).join(sides.customers, "customer_id", "inner")
    spend = joined.groupBy("customer_id", "cus_country_code").agg(
        F.sum("_rows").cast("bigint").alias("bookings"),
        F.coalesce(F.sum("_revenue"), F.lit(0)).cast("bigint").alias("spend_baht"),
    )
    return rank_customers_by_spend(spend)


def busiest_departure_airports(flights: DataFrame) -> DataFrame:
    """Flights, distinct destinations and share of all flights per departure airport."""
    per_airport = flights.groupBy("departure_airport").agg(
        F.count(F.lit(1)).alias("flights"),
        F.countDistinct("destination_airport").alias("destinations"),
    )
    total = flights.agg(F.count(F.lit(1))).scalar()
    return group_share(per_airport, "flights", "share", total)


def seats_sold_per_flight(fact: DataFrame) -> DataFrame:
    """Bookings, seats and revenue per flight."""
    return fact.groupBy("flight_id").agg(*booking_metrics())


def daily_departures(flights: DataFrame) -> DataFrame:
    """Flights per departure day, every day from the first to the last, empty days as 0.

    The calendar is generated from the one-row min/max aggregate, so its size depends on
    the span of dates, not on the data volume.
    """
    days = flights.where(F.col("departing_timestamp").isNotNull()).select(
        F.to_date("departing_timestamp").alias("day")
    )
    counts = days.groupBy("day").agg(F.count(F.lit(1)).alias("flights"))
    calendar = (
        days.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
        .where(F.col("lo").isNotNull())
        .select(F.explode(F.sequence("lo", "hi")).alias("day"))
    )
    return calendar.join(counts, "day", "left").select(
        "day", F.coalesce("flights", F.lit(0)).cast("bigint").alias("flights")
    )


def stage_reconciliation(raw_bookings: DataFrame, fact: DataFrame, mart: DataFrame) -> DataFrame:
    """Rows and revenue at the raw booking, fact and mart stages, one row each."""
    def stage(name: str, df: DataFrame, with_revenue: bool) -> DataFrame:
        rev = F.sum(revenue()).cast("bigint") if with_revenue else F.lit(None).cast("bigint")
        return df.agg(F.count(F.lit(1)).alias("rows"), rev.alias("revenue_baht")).select(
            F.lit(name).alias("stage"), "rows", "revenue_baht"
        )

    return (
        stage("raw_booking", raw_bookings, False)
        .unionByName(stage("booking_with_flight", fact, True))
        .unionByName(stage("booking_mart", mart, True))
    )


def stage_reconciliation_one_pass(
    raw_bookings: DataFrame,
    fact: DataFrame,
    airports: DataFrame,
    countries: DataFrame,
    customers: DataFrame,
    customer_keys: DataFrame | None = None,
) -> DataFrame:
    """:func:`stage_reconciliation` with the fact computed once.

    Each fact row reaches as many mart rows as the product of its lookups' match counts:
    departure airport rows with a country, destination airport rows with a country, and
    customer rows with a country. So the mart's totals are the fact's totals weighted by that
    product, with no mart row built. The airport counts are a bounded broadcast; the
    customer counts join on ``customer_id`` with hot customers salted (``customer_keys``
    finds them, such as the raw bookings).
    """
    countries = bounded_broadcast(countries.select("country", "iso_code_2_digits"))
    per_airport = airports_with_country(airports, countries).groupBy("airport_code").agg(F.count(F.lit(1)).alias("_n"))
    per_airport = bounded_broadcast(per_airport)
    per_customer = customers_with_country(customers, countries).groupBy("customer_id").agg(F.count(F.lit(1)).alias("_cn"))
    dep = per_airport.select(F.col("airport_code").alias("departure_airport"), F.col("_n").alias("_dn"))
    des = per_airport.select(F.col("airport_code").alias("destination_airport"), F.col("_n").alias("_sn"))
    weighted = (
        fact.select("departure_airport", "destination_airport", "customer_id", "price_baht", "quantity")
        .join(dep, "departure_airport", "left")
        .join(des, "destination_airport", "left")
    )
    weighted = salted_join(weighted, per_customer, "customer_id", "left", hot_from=customer_keys)
    weight = F.coalesce(F.col("_dn") * F.col("_sn") * F.col("_cn"), F.lit(0))
    totals = weighted.agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.sum(revenue()).cast("bigint").alias("fact_revenue"),
        F.sum(weight).cast("bigint").alias("mart_rows"),
        F.sum(F.when(weight > 0, revenue() * weight)).cast("bigint").alias("mart_revenue"),
    )
    raw = raw_bookings.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("raw_booking").alias("stage"), "rows", F.lit(None).cast("bigint").alias("revenue_baht")
    )
    stages = totals.select(
        F.explode(F.array(
            F.struct(F.lit("booking_with_flight").alias("stage"), F.col("fact_rows").alias("rows"),
                     F.col("fact_revenue").alias("revenue_baht")),
            F.struct(F.lit("booking_mart").alias("stage"), F.coalesce(F.col("mart_rows"), F.lit(0)).alias("rows"),
                     F.when(F.col("mart_rows") > 0, F.col("mart_revenue")).alias("revenue_baht")),
        )).alias("s")
    ).select("s.stage", "s.rows", "s.revenue_baht")
    return raw.unionByName(stages)


def approx_distinct_customers_by_airport(fact: DataFrame, lg_nominal_entries: int = 14) -> DataFrame:
    """Approximate distinct customers per departure airport, from Theta sketches.

    A Theta sketch keeps every customer hash while it has fewer than
    ``2 ** lg_nominal_entries`` of them, so small counts are exact; beyond that it keeps
    the smallest hashes and its relative standard error is about
    ``1 / sqrt(2 ** lg_nominal_entries)`` (0.8% at the default). Partial sketches are merged
    across tasks, so only sketches are shuffled and a hub airport costs one sketch per task.
    Airports whose customer ids are all null give 0.
    """
    sketch = F.theta_sketch_agg("customer_id", lg_nominal_entries)
    return fact.groupBy("departure_airport").agg(
        F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("bigint").alias("customers")
    )


def approx_price_quantiles_by_class(flights: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile price per class, with the exact row count.

    Each reported value is a price of the class whose rank is within ``n / accuracy`` of the
    exact rank; sketches are merged across tasks, so a class of any size needs no sort.
    """
    priced = flights.where(F.col("price_baht").isNotNull())
    q = F.percentile_approx("price_baht", list(PRICE_QUANTILES), accuracy)
    return priced.groupBy("flight_class").agg(F.count(F.lit(1)).alias("flights"), q.alias("_q")).select(
        "flight_class",
        "flights",
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"),
        F.col("_q")[2].cast("bigint").alias("p99"),
    )

