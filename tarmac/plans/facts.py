"""The booking fact and the denormalised booking mart."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac import schemas
from tarmac.operators.joins import bounded_broadcast, join_dimension, join_on_key
from tarmac.operators.skew import salted_join


def booking_with_flight(bookings: DataFrame, flights: DataFrame, salted: bool = False) -> DataFrame:
    """Attach each typed booking to its clean flight, keeping bookings made before departure.

    An inner equi-join on ``flight_id`` (nulls never match) with the strict
    ``booking_timestamp < departing_timestamp`` test as the join's residual condition; ties
    and null times drop the pair and repeated rows on either side multiply. Columns: the
    flight's seven, then the booking's id, time, customer and quantity.

    Both inputs grow with the data, so this is a shuffle join on ``flight_id`` reading two
    plain shuffles. Adaptive execution splits the partition of a flight holding a large
    share of the bookings, as long as the consumer shuffles again. A consumer that groups
    by ``flight_id`` right away keeps the join's partitioning, so adaptive execution could
    not split it; such consumers ask for ``salted=True``, which spreads hot flights with
    :func:`tarmac.operators.skew.salted_join` (batch only).
    """
    before = F.col("booking_timestamp") < F.col("departing_timestamp")
    if salted and not bookings.isStreaming:
        joined = salted_join(bookings, flights, "flight_id", "inner", before)
    else:
        joined = join_on_key(flights, bookings, "flight_id").where(before)
    return joined.select(*schemas.FACT_COLUMNS)


def airports_with_country(airports: DataFrame, countries: DataFrame) -> DataFrame:
    """Each clean airport row paired with every country whose code equals its country_code.

    Both inputs are small, bounded dimensions; the result is the airport side of the mart.
    """
    return join_dimension(
        airports.select("airport_code", "airport_name", "city_name", "country_code"),
        countries,
        "country_code",
        "iso_code_2_digits",
        {"country": "country"},
    )


def customers_with_country(customers: DataFrame, countries: DataFrame) -> DataFrame:
    """Each customer row paired with every country whose code equals its country_code.

    ``countries`` should already be marked for broadcast (it is a bounded list), so the
    customer side is looked up map-side before its shuffle to the fact.
    """
    return join_dimension(
        customers.select(
            "customer_id", "first_name", "last_name", "email", "phone",
            F.col("country_code").alias("cus_country_code"),
        ),
        countries,
        "cus_country_code",
        "iso_code_2_digits",
        {"country": "country"},
    )


@dataclass(frozen=True)
class MartSides:
    """The two halves of the mart before its one shuffle join on ``customer_id``.

    ``routed`` is each fact row with both airports and their countries (map-side lookups);
    ``customers`` is each customer row with its country. Their inner join on
    ``customer_id`` gives the mart rows. Customer-level reports aggregate ``routed`` per
    customer first and join the aggregates instead, so no customer's rows, however many,
    are shuffled or joined as individual rows.
    """

    routed: DataFrame
    customers: DataFrame

    def rows(self) -> DataFrame:
        """The mart rows, in the 25-column order.

        The join reads two plain shuffles on ``customer_id``, so adaptive execution splits
        the partition of a customer holding a large share of the bookings (an agency
        account) for every consumer that shuffles again. Reports keyed on the customer
        aggregate :attr:`routed` first instead (see :mod:`tarmac.plans.dashboards`).
        """
        return self.routed.join(self.customers, "customer_id", "inner").select(*schemas.MART_COLUMNS)


def mart_sides(fact: DataFrame, airports: DataFrame, countries: DataFrame, customers: DataFrame) -> MartSides:
    """Split the mart at its customer join; see :class:`MartSides`.

    The airport-with-country dimension is bounded (checked before it is broadcast), so both
    airport roles are map-side lookups without a shuffle of the fact. The customer's country
    is attached on the customer side, so the fact is shuffled only once more.
    """
    countries = bounded_broadcast(countries.select("country", "iso_code_2_digits"))
    routed = _with_airports(fact, bounded_broadcast(airports_with_country(airports, countries)))
    return MartSides(routed, customers_with_country(customers, countries))


def _with_airports(rows: DataFrame, geo: DataFrame) -> DataFrame:
    """``rows`` with the names and countries of both airports."""
    columns = ("airport_name", "city_name", "country_code", "country")
    for airport, prefix in (("departure_airport", "dep_"), ("destination_airport", "des_")):
        rows = join_dimension(rows, geo, airport, "airport_code", {c: prefix + c for c in columns})
    return rows


def booking_mart(fact: DataFrame, airports: DataFrame, countries: DataFrame, customers: DataFrame) -> DataFrame:
    """Denormalise fact rows with both airports, their countries, the customer and its country.

    Every lookup is an exact, case-sensitive inner equi-join where nulls never match, so a
    fact row with any failed lookup disappears and duplicate dimension keys multiply rows.

    Plan: the customer lookup is one shuffle join on ``customer_id``, which adaptive execution
    splits for a customer holding a large share of the bookings. Both airport roles are broadcast
    lookups (a bounded, size-checked dimension) after it, so that the fact is shuffled without
    the eight text columns they add.
    """
    countries = bounded_broadcast(countries.select("country", "iso_code_2_digits"))
    geo = bounded_broadcast(airports_with_country(airports, countries))
    booked = fact.join(customers_with_country(customers, countries), "customer_id", "inner")
    return _with_airports(booked, geo).select(*schemas.MART_COLUMNS)
