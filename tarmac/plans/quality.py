"""Data-quality reports: quarantined rows with reasons, duplicates, collisions, parse failures."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac import schemas
from tarmac.functions import parse_timestamp
from tarmac.operators.aggregates import keys_with_versions, repeated_keys_with_values
from tarmac.operators.joins import bounded_broadcast
from tarmac.operators.skew import salted_join
from tarmac.plans.cleaning import flight_is_valid_flag

KNOWN_CLASSES = tuple(schemas.FARE_BANDS)


def flight_rejects(raw: DataFrame, bands: Mapping[str, tuple[int, int]] = schemas.FARE_BANDS) -> DataFrame:
    """Every flight row the cleaning drops, with the first rule it breaks.

    Reasons, in order: ``missing_airport``, ``same_airport``, ``unknown_class``,
    ``missing_price``, ``price_out_of_band``. Together with the clean flights this
    partitions the raw rows.
    """
    dep, des, cls, price = (F.col(c) for c in ("departure_airport", "destination_airport", "flight_class", "price_baht"))
    reason = (
        F.when(dep.isNull() | des.isNull(), "missing_airport")
        .when(dep == des, "same_airport")
        .when(cls.isNull() | ~cls.isin(*bands), "unknown_class")
        .when(price.isNull(), "missing_price")
        .otherwise("price_out_of_band")
    )
    return raw.where(~flight_is_valid_flag(bands)).select(
        "flight_id", "departure_airport", "destination_airport", "flight_class", "price_baht",
        reason.alias("reason"),
    )


def flight_summary(raw_flights: DataFrame, bands: Mapping[str, tuple[int, int]] = schemas.FARE_BANDS) -> DataFrame:
    """Per flight id: whether any raw row is valid, and the latest valid departure time."""
    valid = flight_is_valid_flag(bands)
    return (
        raw_flights.where(F.col("flight_id").isNotNull())
        .select("flight_id", valid.alias("_valid"), parse_timestamp("departing_timestamp").alias("_dep"))
        .groupBy("flight_id")
        .agg(
            F.bool_or("_valid").alias("any_valid"),
            F.max(F.when(F.col("_valid"), F.col("_dep"))).alias("last_departure"),
        )
    )


def booking_rejects(
    raw_bookings: DataFrame, raw_flights: DataFrame, bands: Mapping[str, tuple[int, int]] = schemas.FARE_BANDS
) -> DataFrame:
    """Every booking row that yields no fact row, with the reason.

    A booking yields a fact row exactly when its parsed time is before the latest valid
    departure of its flight id, so one summary row per flight id decides every booking: a
    left join instead of the fact's pair-wise join. The summary side is an aggregate already
    partitioned by ``flight_id``, which adaptive execution cannot split around a hot
    flight, so hot flights are salted (:func:`tarmac.operators.skew.salted_join`). Reasons, first that holds:
    ``missing_flight_id``, ``unknown_flight``, ``invalid_flight``, ``missing_booking_time``,
    ``missing_departure_time``, ``not_before_departure``. ``booking_timestamp`` is the raw text.
    """
    booked = raw_bookings.withColumn("_booked", parse_timestamp("booking_timestamp"))
    joined = salted_join(booked, flight_summary(raw_flights, bands), "flight_id", "left")
    reason = (
        F.when(F.col("flight_id").isNull(), "missing_flight_id")
        .when(F.col("any_valid").isNull(), "unknown_flight")
        .when(~F.col("any_valid"), "invalid_flight")
        .when(F.col("_booked").isNull(), "missing_booking_time")
        .when(F.col("last_departure").isNull(), "missing_departure_time")
        .otherwise("not_before_departure")
    )
    return joined.where(~F.coalesce(F.col("_booked") < F.col("last_departure"), F.lit(False))).select(
        "booking_id", "booking_timestamp", "flight_id", "customer_id", "quantity", reason.alias("reason")
    )


def mart_orphans(
    fact: DataFrame,
    airports: DataFrame,
    countries: DataFrame,
    customers: DataFrame,
    customer_keys: DataFrame | None = None,
) -> DataFrame:
    """Fact rows that reach no mart row, naming the first lookup that fails.

    Reasons, first that holds: ``departure_airport_unknown``, ``destination_airport_unknown``,
    ``departure_country_unknown``, ``destination_country_unknown``, ``customer_unknown``,
    ``customer_country_unknown``. Each dimension is reduced to one existence row per key
    first, so the fact keeps its row count through the left joins. The customer lookup is
    salted for customers holding a large share of the rows; ``customer_keys`` (such as the
    raw bookings) finds them without computing the fact twice.
    """
    codes = bounded_broadcast(
        countries.where(F.col("iso_code_2_digits").isNotNull()).select("iso_code_2_digits").distinct()
    )

    def with_country(df: DataFrame, key: str) -> DataFrame:
        return (
            df.where(F.col(key).isNotNull())
            .join(codes, F.col("country_code") == F.col("iso_code_2_digits"), "left")
            .groupBy(key)
            .agg(F.bool_or(F.col("iso_code_2_digits").isNotNull()).alias("has_country"))
        )

    airport_ok = bounded_broadcast(with_country(airports, "airport_code"))
    customer_ok = with_country(customers, "customer_id")
    dep = airport_ok.select(F.col("airport_code").alias("departure_airport"), F.col("has_country").alias("_dep_ok"))
    des = airport_ok.select(F.col("airport_code").alias("destination_airport"), F.col("has_country").alias("_des_ok"))
    cus = customer_ok.select("customer_id", F.col("has_country").alias("_cus_ok"))
    joined = (
        fact.select("booking_id", "flight_id", "customer_id", "departure_airport", "destination_airport")
        .join(dep, "departure_airport", "left")
        .join(des, "destination_airport", "left")
    )
    joined = salted_join(joined, cus, "customer_id", "left", hot_from=customer_keys)
    reason = (
        F.when(F.col("_dep_ok").isNull(), "departure_airport_unknown")
        .when(F.col("_des_ok").isNull(), "destination_airport_unknown")
        .when(~F.col("_dep_ok"), "departure_country_unknown")
        .when(~F.col("_des_ok"), "destination_country_unknown")
        .when(F.col("_cus_ok").isNull(), "customer_unknown")
        .when(~F.col("_cus_ok"), "customer_country_unknown")
    )
    return joined.select(
        "booking_id", "flight_id", "customer_id", "departure_airport", "destination_airport", reason.alias("reason")
    ).where(F.col("reason").isNotNull())


def airport_duplicate_codes(airports: DataFrame) -> DataFrame:
    """Airport codes on two or more clean rows, with the sorted names of those rows."""
    return repeated_keys_with_values(airports, "airport_code", "airport_name", "listings", "airport_names")


def country_code_collisions(countries: DataFrame) -> DataFrame:
    """Two-letter codes carried by two or more clean country rows, with their sorted names."""
    return repeated_keys_with_values(countries, "iso_code_2_digits", "country", "countries", "names")


def booking_duplicate_rows(raw_bookings: DataFrame) -> DataFrame:
    """Booking ids on two or more raw rows, with their row and distinct-version counts."""
    return keys_with_versions(raw_bookings.select(*schemas.RAW_BOOKING.fieldNames()), "booking_id")


def customer_relistings(raw_customers: DataFrame) -> DataFrame:
    """Customer ids listed two or more times, with their row and distinct-version counts."""
    return keys_with_versions(raw_customers.select(*schemas.CUSTOMER.fieldNames()), "customer_id")


def mart_duplicate_bookings(mart: DataFrame) -> DataFrame:
    """Bookings that appear on two or more mart rows."""
    return (
        mart.groupBy("booking_id")
        .agg(F.count(F.lit(1)).alias("mart_rows"))
        .where(F.col("mart_rows") >= 2)
    )


def timestamp_parse_failures(raw_flights: DataFrame, raw_bookings: DataFrame) -> DataFrame:
    """Non-null departure and booking time texts that do not parse, with the row's id."""
    def failures(df: DataFrame, source: str, key: str, text: str) -> DataFrame:
        return df.where(F.col(text).isNotNull() & parse_timestamp(text).isNull()).select(
            F.lit(source).alias("source"), F.col(key).alias("row_id"), F.col(text).alias("raw_text")
        )

    return failures(raw_flights, "raw_flight", "flight_id", "departing_timestamp").unionByName(
        failures(raw_bookings, "raw_booking", "booking_id", "booking_timestamp")
    )


def fare_band_compliance(raw_flights: DataFrame, bands: Mapping[str, tuple[int, int]] = schemas.FARE_BANDS) -> DataFrame:
    """Per raw class value: flights inside, below and above the class's band, and null prices."""
    cls, price = F.col("flight_class"), F.col("price_baht")
    lo = hi = None
    for name, (low, high) in bands.items():
        lo = (F.when(cls == name, low) if lo is None else lo.when(cls == name, low))
        hi = (F.when(cls == name, high) if hi is None else hi.when(cls == name, high))
    return raw_flights.groupBy("flight_class").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count(F.when(price.between(lo, hi), 1)).alias("in_band"),
        F.count(F.when(price < lo, 1)).alias("below_band"),
        F.count(F.when(price > hi, 1)).alias("above_band"),
        F.count(F.when(price.isNull(), 1)).alias("null_price"),
    )


def customer_country_unmatched(raw_customers: DataFrame, countries: DataFrame) -> DataFrame:
    """Customer rows whose country code is null or equals no clean two-letter code."""
    codes = bounded_broadcast(
        countries.where(F.col("iso_code_2_digits").isNotNull()).select(F.col("iso_code_2_digits").alias("country_code")).distinct()
    )
    return raw_customers.select("customer_id", "country_code").join(codes, "country_code", "left_anti").select(
        "customer_id", "country_code"
    )


def reject_reasons(flight_rejects_df: DataFrame, booking_rejects_df: DataFrame, orphans_df: DataFrame) -> DataFrame:
    """Rows dropped at each stage, per reason: one row per (stage, reason).

    ``stage`` is ``clean_flights`` for flight rejects, ``booking_with_flight`` for bookings
    that yield no fact row and ``booking_mart`` for fact rows that reach no mart row. Each
    count is a decomposable aggregate over its report.
    """
    def per_reason(df: DataFrame, stage: str) -> DataFrame:
        return df.groupBy("reason").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(stage).alias("stage"), "reason", "rows"
        )

    return (
        per_reason(flight_rejects_df, "clean_flights")
        .unionByName(per_reason(booking_rejects_df, "booking_with_flight"))
        .unionByName(per_reason(orphans_df, "booking_mart"))
    )
