"""Hand-made rows covering every fare-band limit, ties, nulls, orphans and duplicate keys.

All names, codes and ids below are made up for the test.
"""

from collections import Counter

import pytest

from tarmac import schemas
from tarmac.functions import parse_timestamp, to_nullable_long
from tarmac.operators.projections import normalize_column_names
from tarmac.plans import cleaning, dashboards, facts, quality

DEP = "2020-06-01 12:00:00"
EARLY = "2020-05-01 00:00:00"


@pytest.fixture(scope="module")
def raw(spark):
    countries = spark.createDataFrame(
        [(0, "Thailand", "66", "TH / THA", "1", "1"), (1, "Namibia", "264", "NA / NAM", "1", "1"),
         (2, "United States", "1", "US / USA", "1", "1"), (3, "Nowhere", "0", "?", "1", "1")],
        schemas.RAW_COUNTRY,
    )
    airports = spark.createDataFrame(
        [("AAA", "A Intl", "A City", "Thai", "TH", "101", "201.0", "1, 2"),
         ("BBB", "B Intl", "B City", "US", "US", "\\N", "202.0", "1, 2"),
         ("CCC", "C Intl", "C City", "Nam", "NA", "103", None, "1, 2"),
         ("DDD", "D Intl", "D City", "Nil", None, "104", "204.0", "1, 2")],
        schemas.RAW_AIRPORT,
    )
    customers = spark.createDataFrame(
        [(1, "Ann", "Lee", "a@example.com", "0123456789", "TH"), (2, "Bo", "Kim", "b@example.com", "0987654321", "NA"),
         (3, "Cy", "Day", "c@example.com", "0111111111", "ZZ")],
        schemas.CUSTOMER,
    )
    f = [
        (1, "AAA", "BBB", "Economy", 1000), (2, "AAA", "BBB", "Economy", 30000), (3, "AAA", "BBB", "Economy", 999),
        (4, "AAA", "BBB", "Economy", 30001), (5, "BBB", "AAA", "Business", 10000), (6, "BBB", "AAA", "Business", 100000),
        (7, "BBB", "AAA", "Business", 9999), (8, "BBB", "AAA", "Business", 100001), (9, "AAA", "CCC", "First", 30000),
        (10, "AAA", "DDD", "First", 200000), (11, "AAA", "BBB", "First", 29999), (12, "AAA", "BBB", "First", 200001),
        (13, "AAA", "AAA", "Economy", 5000), (14, None, "BBB", "Economy", 5000), (15, "AAA", "BBB", "economy", 5000),
        (16, "AAA", "BBB", "Economy", None),
    ]
    flights = spark.createDataFrame([(i, a, b, DEP, 2, p, c) for i, a, b, c, p in f], schemas.RAW_FLIGHT)
    bookings = spark.createDataFrame(
        [(1, "2020-06-01 11:59:59.999999", 1, 1, 2), (2, DEP, 1, 1, 1), (3, "2020-06-02 00:00:00", 1, 1, 1),
         (4, EARLY, 3, 1, 1), (5, EARLY, 99, 1, 1), (6, None, 1, 1, 1), (7, EARLY, 9, 2, 1), (8, EARLY, 10, 1, 1),
         (9, EARLY, 5, 99, 1), (10, EARLY, 6, 3, 1), (11, EARLY, 2, 2, 4), (12, EARLY, None, 1, 1)],
        schemas.RAW_BOOKING,
    )
    return {"flights": flights, "bookings": bookings, "customers": customers, "airports": airports, "countries": countries}


def _fact(raw):
    return facts.booking_with_flight(cleaning.clean_bookings(raw["bookings"]), cleaning.clean_flights(raw["flights"]))


def _mart(raw, airports=None):
    return facts.booking_mart(
        _fact(raw), cleaning.clean_airports(airports if airports is not None else raw["airports"]),
        cleaning.clean_countries(raw["countries"]), cleaning.clean_customers(raw["customers"]),
    )


def test_clean_flights_band_limits(raw):
    kept = sorted(r.flight_id for r in cleaning.clean_flights(raw["flights"]).collect())
    assert kept == [1, 2, 5, 6, 9, 10]


def test_flight_rejects_reasons(raw):
    got = {r.flight_id: r.reason for r in quality.flight_rejects(raw["flights"]).collect()}
    assert got == {
        3: "price_out_of_band", 4: "price_out_of_band", 7: "price_out_of_band", 8: "price_out_of_band",
        11: "price_out_of_band", 12: "price_out_of_band", 13: "same_airport", 14: "missing_airport",
        15: "unknown_class", 16: "missing_price",
    }


def test_fact_rows(raw):
    assert sorted(r.booking_id for r in _fact(raw).collect()) == [1, 7, 8, 9, 10, 11]
    assert _fact(raw).columns == schemas.FACT_COLUMNS


def test_booking_rejects_reasons(raw):
    got = {r.booking_id: r.reason for r in quality.booking_rejects(raw["bookings"], raw["flights"]).collect()}
    assert got == {
        2: "not_before_departure", 3: "not_before_departure", 4: "invalid_flight", 5: "unknown_flight",
        6: "missing_booking_time", 12: "missing_flight_id",
    }


def test_mart_rows(raw):
    mart = _mart(raw)
    assert mart.columns == schemas.MART_COLUMNS
    got = sorted((r.booking_id, r.dep_country, r.des_country, r.country, r.price_baht * r.quantity) for r in mart.collect())
    assert got == [
        (1, "Thailand", "United States", "Thailand", 2000),
        (7, "Thailand", "Namibia", "Namibia", 30000),
        (11, "Thailand", "United States", "Namibia", 120000),
    ]


def test_mart_orphans_reasons(raw):
    got = {
        r.booking_id: r.reason
        for r in quality.mart_orphans(
            _fact(raw), cleaning.clean_airports(raw["airports"]), cleaning.clean_countries(raw["countries"]),
            cleaning.clean_customers(raw["customers"]),
        ).collect()
    }
    assert got == {8: "destination_airport_unknown", 9: "customer_unknown", 10: "customer_country_unknown"}


def test_duplicate_airport_key_multiplies_rows(spark, raw):
    extra = spark.createDataFrame([("AAA", "A Second", "A City", "Thai", "TH", "105", "201", "1, 2")], schemas.RAW_AIRPORT)
    mart = _mart(raw, raw["airports"].unionByName(extra))
    assert Counter(r.booking_id for r in mart.collect()) == {1: 2, 7: 2, 11: 2}
    dups = quality.mart_duplicate_bookings(mart).collect()
    assert sorted((r.booking_id, r.mart_rows) for r in dups) == [(1, 2), (7, 2), (11, 2)]
    names = quality.airport_duplicate_codes(cleaning.clean_airports(raw["airports"].unionByName(extra))).collect()
    assert [(r.airport_code, r.listings, r.airport_names) for r in names] == [("AAA", 2, ["A Intl", "A Second"])]


def test_clean_dimensions(raw):
    countries = {r.country: r.iso_code_2_digits for r in cleaning.clean_countries(raw["countries"]).collect()}
    assert countries == {"Thailand": "TH", "Namibia": "NA", "United States": "US", "Nowhere": None}
    airports = {r.airport_code: (r.city_name_geo_name_id, r.country_name_geo_name_id)
                for r in cleaning.clean_airports(raw["airports"]).collect()}
    assert airports == {"AAA": (101, 201), "BBB": (None, 202), "CCC": (103, None)}


def test_customer_spend_rank_ties(spark):
    mart = spark.createDataFrame(
        [(1, "TH", 100, 1), (2, "TH", 50, 2), (3, "TH", 100, 1), (4, "TH", 10, 1), (5, "NA", 7, 1), (6, None, 3, 1)],
        "customer_id long, cus_country_code string, price_baht long, quantity long",
    )
    got = {r.customer_id: (r.spend_baht, r.rank_in_country) for r in dashboards.customer_spend_rank(mart).collect()}
    assert got == {1: (100, 1), 2: (100, 1), 3: (100, 1), 4: (10, 4), 5: (7, 1), 6: (3, 1)}


def test_whole_number_casts(spark):
    text = spark.createDataFrame([("12.0",), ("3000000000",), ("1.5",), ("abc",), ("",), ("-7",), ("12.",), (None,)], "v string")
    assert [r[0] for r in text.select(to_nullable_long("v", text.schema["v"].dataType)).collect()] == [
        12, 3000000000, None, None, None, -7, 12, None]
    nums = spark.createDataFrame([(10000000.0,), (1.5,), (float("nan"),), (None,), (-3.0,)], "v double")
    assert [r[0] for r in nums.select(to_nullable_long("v", nums.schema["v"].dataType)).collect()] == [
        10000000, None, None, None, -3]


def test_timestamp_text(spark):
    df = spark.createDataFrame(
        [("2020-01-01 10:00:00.123456",), ("2020-01-01 10:00:00",), (" 2020-01-01 10:00:00.1 ",), ("2019-02-30 10:00:00",),
         ("2020-06-01 25:61:00",), ("31/12/2020 08:15",), ("N/A",), ("",), (None,), ("2020-01-01 10:00:00.1234567",)],
        "s string",
    )
    got = [r[0] for r in df.select(parse_timestamp("s").cast("string")).collect()]
    assert got == ["2020-01-01 10:00:00.123456", "2020-01-01 10:00:00", "2020-01-01 10:00:00.1",
                   None, None, None, None, None, None, None]


def test_column_name_collision(spark):
    df = spark.createDataFrame([(1, 2)], "`A B` int, a_b int")
    with pytest.raises(ValueError):
        normalize_column_names(df)
    assert normalize_column_names(spark.createDataFrame([(1,)], "`Airport Code` int")).columns == ["airport_code"]


def test_customer_reports_from_sides_equal_mart_based(spark, raw):
    extra_airport = spark.createDataFrame([("AAA", "A Second", "A City", "Thai", "TH", "105", "201", "1, 2")], schemas.RAW_AIRPORT)
    # A relisted customer in two countries and a duplicated country code multiply rows.
    extra_customer = spark.createDataFrame([(2, "Bo", "Kim", "b2@example.com", "0987654321", "TH")], schemas.CUSTOMER)
    extra_country = spark.createDataFrame([(4, "Thai Two", "66", "TH / THX", "1", "1")], schemas.RAW_COUNTRY)
    sides = facts.mart_sides(
        _fact(raw), cleaning.clean_airports(raw["airports"].unionByName(extra_airport)),
        cleaning.clean_countries(raw["countries"].unionByName(extra_country)),
        cleaning.clean_customers(raw["customers"].unionByName(extra_customer)),
    )
    mart = sides.rows()
    assert Counter(tuple(r) for r in dashboards.customer_spend_rank_from_sides(sides).collect()) == Counter(
        tuple(r) for r in dashboards.customer_spend_rank(mart).collect())
    assert Counter(tuple(r) for r in dashboards.revenue_by_customer_country_from_sides(sides).collect()) == Counter(
        tuple(r) for r in dashboards.revenue_by_customer_country(mart).collect())


def test_one_pass_reconciliation_equals_mart_based(spark, raw):
    extra_airport = spark.createDataFrame([("AAA", "A Second", "A City", "Thai", "TH", "105", "201", "1, 2")], schemas.RAW_AIRPORT)
    extra_customer = spark.createDataFrame([(2, "Bo", "Kim", "b2@example.com", "0987654321", "TH")], schemas.CUSTOMER)
    extra_country = spark.createDataFrame([(4, "Thai Two", "66", "TH / THX", "1", "1")], schemas.RAW_COUNTRY)
    airports = cleaning.clean_airports(raw["airports"].unionByName(extra_airport))
    countries = cleaning.clean_countries(raw["countries"].unionByName(extra_country))
    customers = cleaning.clean_customers(raw["customers"].unionByName(extra_customer))
    fact = _fact(raw)
    mart = facts.booking_mart(fact, airports, countries, customers)
    want = Counter(tuple(r) for r in dashboards.stage_reconciliation(raw["bookings"], fact, mart).collect())
    got = Counter(tuple(r) for r in dashboards.stage_reconciliation_one_pass(raw["bookings"], fact, airports, countries, customers).collect())
    assert got == want
    assert dict((r[0], r[1]) for r in want)["booking_mart"] > 3
