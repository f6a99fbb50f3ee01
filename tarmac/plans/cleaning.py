"""Cleaning jobs: one per raw input, each a narrow plan with no shuffle."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac import schemas
from tarmac.functions import cast_nullable_int, iso2_code, parse_timestamp, sentinel_to_null
from tarmac.operators.filters import columns_differ, drop_null_keys, in_category_band
from tarmac.operators.projections import (
    derive_columns, drop_columns, normalize_column_names, rename_columns, select_columns,
)
from tarmac.sources.html_tables import html_table_extract

GEO_ID_COLUMNS = ("city_name_geo_name_id", "country_name_geo_name_id")


def flight_is_valid(bands: Mapping[str, tuple[int, int]] = schemas.FARE_BANDS):
    """A route between two different, known airports and a price inside the class's band.

    Null (never true) when class or price is null; use :func:`flight_is_valid_flag` where
    the predicate is negated or stored.
    """
    return columns_differ("departure_airport", "destination_airport") & in_category_band(
        "flight_class", "price_baht", bands
    )


def flight_is_valid_flag(bands: Mapping[str, tuple[int, int]] = schemas.FARE_BANDS):
    """:func:`flight_is_valid` as a non-null boolean."""
    return F.coalesce(flight_is_valid(bands), F.lit(False))


def type_flights(raw: DataFrame) -> DataFrame:
    """Raw flights with ``departing_timestamp`` parsed; no row is removed."""
    return raw.withColumn("departing_timestamp", parse_timestamp("departing_timestamp")).select(
        *schemas.FLIGHT.fieldNames()
    )


def clean_flights(raw: DataFrame, bands: Mapping[str, tuple[int, int]] = schemas.FARE_BANDS) -> DataFrame:
    """Keep flights between two different airports whose price is inside their class's band.

    Airport codes and class are compared exactly, without trimming or recasing. A null or
    unparseable departure time becomes null but does not drop the row. Repeated rows stay.
    """
    return type_flights(raw.where(flight_is_valid(bands)))


def clean_bookings(raw: DataFrame) -> DataFrame:
    """Every booking row with ``booking_timestamp`` parsed; nothing is removed."""
    return raw.withColumn("booking_timestamp", parse_timestamp("booking_timestamp")).select(
        *schemas.BOOKING.fieldNames()
    )


def clean_customers(raw: DataFrame) -> DataFrame:
    """Conform customers to the declared six-column schema; values are kept exactly."""
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.CUSTOMER.fields])


def clean_airports(raw: DataFrame) -> DataFrame:
    """Normalise column names, drop coordinates and country name, and type the geo ids.

    Rows with a null ``country_code`` are removed (empty text is kept). The exact text
    ``\\N`` in ``city_name_geo_name_id`` becomes null, and both geo ids become bigint when
    they hold a whole number, else null. Unknown extra columns pass through unchanged.
    """
    df = normalize_column_names(raw)
    df = drop_columns(df, ["coordinates", "country_name"])
    df = drop_null_keys(df, ["country_code"])
    if dict(df.dtypes).get("city_name_geo_name_id") == "string":
        df = derive_columns(df, {"city_name_geo_name_id": sentinel_to_null("city_name_geo_name_id", "\\N")})
    return cast_nullable_int(df, GEO_ID_COLUMNS)


def clean_countries(raw: DataFrame) -> DataFrame:
    """Reduce the country list to ``country`` and its two-letter ``iso_code_2_digits``.

    No row is removed. The code is the first two characters of the ISO field when both are
    ASCII letters, digits or underscore, else null. Any row-index column is discarded.
    """
    df = rename_columns(normalize_column_names(raw), {"iso_codes": "iso_code_2_digits"})
    df = derive_columns(df, {"iso_code_2_digits": iso2_code("iso_code_2_digits")})
    return select_columns(df, ["country", "iso_code_2_digits"])


def latest_fetch_per_url(pages: DataFrame) -> DataFrame:
    """Keep each url's latest fetch: larger ``fetched_at``, then larger ``page_id``.

    Only the small key columns are aggregated; the pages themselves meet the winners in a
    semi-join, so page bodies are not shuffled for the aggregation.
    """
    latest = pages.groupBy("url").agg(F.max(F.struct("fetched_at", "page_id")).alias("_latest"))
    winners = latest.select(F.col("_latest.page_id").alias("page_id"))
    return pages.join(winners, "page_id", "left_semi")


def countries_from_pages(pages: DataFrame) -> DataFrame:
    """The country table built from stored code pages instead of the landed list.

    The first table of each url's latest fetch is read; its ``COUNTRY`` and ``ISO CODES``
    cells go through :func:`clean_countries`. Equal rows on different pages stay separate.
    """
    rows = html_table_extract(latest_fetch_per_url(pages), ["COUNTRY", "ISO CODES"], keep=["page_id"])
    return clean_countries(rows.select("COUNTRY", "ISO CODES"))
