"""Declared schemas of the raw inputs and published tables, and the default fare bands."""

from __future__ import annotations

from pyspark.sql import types as T

# Fare bands per flight class, inclusive, in baht.
FARE_BANDS: dict[str, tuple[int, int]] = {
    "Economy": (1000, 30000),
    "Business": (10000, 100000),
    "First": (30000, 200000),
}


def _schema(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_FLIGHT = _schema([
    ("flight_id", T.LongType()),
    ("departure_airport", T.StringType()),
    ("destination_airport", T.StringType()),
    ("departing_timestamp", T.StringType()),
    ("duration_hours", T.LongType()),
    ("price_baht", T.LongType()),
    ("flight_class", T.StringType()),
])

RAW_BOOKING = _schema([
    ("booking_id", T.LongType()),
    ("booking_timestamp", T.StringType()),
    ("flight_id", T.LongType()),
    ("customer_id", T.LongType()),
    ("quantity", T.LongType()),
])

# The declared customer schema: six nullable columns, phone kept as text.
CUSTOMER = _schema([
    ("customer_id", T.LongType()),
    ("first_name", T.StringType()),
    ("last_name", T.StringType()),
    ("email", T.StringType()),
    ("phone", T.StringType()),
    ("country_code", T.StringType()),
])

RAW_AIRPORT = _schema([
    ("airport_code", T.StringType()),
    ("airport_name", T.StringType()),
    ("city_name", T.StringType()),
    ("country_name", T.StringType()),
    ("country_code", T.StringType()),
    ("city_name_geo_name_id", T.StringType()),
    ("country_name_geo_name_id", T.StringType()),
    ("coordinates", T.StringType()),
])

RAW_COUNTRY = _schema([
    ("row_index", T.LongType()),
    ("country", T.StringType()),
    ("country_code", T.StringType()),
    ("iso_codes", T.StringType()),
    ("population", T.StringType()),
    ("area_km2", T.StringType()),
])

FLIGHT = _schema([
    ("flight_id", T.LongType()),
    ("departure_airport", T.StringType()),
    ("destination_airport", T.StringType()),
    ("departing_timestamp", T.TimestampNTZType()),
    ("duration_hours", T.LongType()),
    ("price_baht", T.LongType()),
    ("flight_class", T.StringType()),
])

BOOKING = _schema([
    ("booking_id", T.LongType()),
    ("booking_timestamp", T.TimestampNTZType()),
    ("flight_id", T.LongType()),
    ("customer_id", T.LongType()),
    ("quantity", T.LongType()),
])

AIRPORT = _schema([
    ("airport_code", T.StringType()),
    ("airport_name", T.StringType()),
    ("city_name", T.StringType()),
    ("country_code", T.StringType()),
    ("city_name_geo_name_id", T.LongType()),
    ("country_name_geo_name_id", T.LongType()),
])

COUNTRY = _schema([
    ("country", T.StringType()),
    ("iso_code_2_digits", T.StringType()),
])

# Fact columns: the flight's seven, then the booking's own four.
FACT_COLUMNS: list[str] = [
    "flight_id", "departure_airport", "destination_airport", "departing_timestamp",
    "duration_hours", "price_baht", "flight_class",
    "booking_id", "booking_timestamp", "customer_id", "quantity",
]

MART_COLUMNS: list[str] = [
    "dep_airport_name", "dep_city_name", "dep_country_code",
    "des_airport_name", "des_city_name", "des_country_code",
    "dep_country", "des_country",
    *FACT_COLUMNS,
    "first_name", "last_name", "email", "phone", "cus_country_code", "country",
]

MART = _schema([
    ("dep_airport_name", T.StringType()), ("dep_city_name", T.StringType()), ("dep_country_code", T.StringType()),
    ("des_airport_name", T.StringType()), ("des_city_name", T.StringType()), ("des_country_code", T.StringType()),
    ("dep_country", T.StringType()), ("des_country", T.StringType()),
    *[(f.name, f.dataType) for f in FLIGHT.fields],
    *[(f.name, f.dataType) for f in BOOKING.fields if f.name != "flight_id"],
    ("first_name", T.StringType()), ("last_name", T.StringType()), ("email", T.StringType()),
    ("phone", T.StringType()), ("cus_country_code", T.StringType()), ("country", T.StringType()),
])
