"""Reports over a few rows made up for the test, with results worked out by hand."""

import datetime as dt
import random
from fractions import Fraction

from pyspark.sql import functions as F

from tarmac import jobs, schemas
from tarmac.operators.skew import salted_join
from tarmac.plans import cleaning, customers, dashboards, network, quality


def _at(text):
    return dt.datetime.fromisoformat(text)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _same(df, *rows):
    assert _rows(df) == sorted(rows, key=repr)


FACT = "flight_id bigint, departure_airport string, destination_airport string, departing_timestamp timestamp_ntz, " \
    "price_baht bigint, flight_class string, booking_timestamp timestamp_ntz, customer_id bigint, quantity bigint"


def _fact(spark):
    return spark.createDataFrame([
        (1, "AAA", "BBB", _at("2020-03-10 12:00"), 1000, "Economy", _at("2020-03-10 06:00"), 7, 2),
        (1, "AAA", "BBB", _at("2020-03-10 12:00"), 1000, "Economy", _at("2020-03-10 06:00"), 7, 2),
        (1, "AAA", "BBB", _at("2020-03-10 12:00"), 1000, "Economy", _at("2020-03-09 12:00"), 8, None),
        (2, "BBB", "AAA", _at("2020-05-01 00:00"), 50000, "First", _at("2020-04-30 23:30"), 7, 1),
        (3, "BBB", "AAA", _at("2021-05-01 00:00"), 50000, "First", _at("2020-04-30 00:00"), None, None),
    ], FACT)


def test_fact_reports(spark):
    fact = _fact(spark)
    _same(dashboards.booking_lead_time_by_class(fact), ("Economy", 3, 6.0, 12.0, 24.0), ("First", 2, 0.5, 4392.25, 8784.0))
    _same(dashboards.seats_sold_per_flight(fact), (1, 3, 4, 4000), (2, 1, 1, 50000), (3, 1, None, None))


def test_mart_reports(spark):
    mart = _fact(spark).withColumn("dep_country_code", F.lit("TH")).withColumn(
        "des_country_code", F.when(F.col("flight_id") == 1, "TH").otherwise("th"))
    _same(dashboards.domestic_international_split(mart),
          (2020, "domestic", 3, 4, 4000), (2020, "international", 1, 1, 50000), (2021, "international", 1, None, None))
    _same(dashboards.revenue_by_month_class(mart), (dt.date(2020, 3, 1), "Economy", 3, 4, 4000),
          (dt.date(2020, 5, 1), "First", 1, 1, 50000), (dt.date(2021, 5, 1), "First", 1, None, None))


def _flights(spark, *rows):
    return spark.createDataFrame(
        [(i, a, b, _at(t) if t else None, h, 2000, "Economy") for i, a, b, t, h in rows], schemas.FLIGHT)


def test_flight_reports(spark):
    flights = _flights(spark, (1, "A", "B", "2020-01-01 10:00", 1), (1, "A", "B", "2020-01-01 10:00", 1),
                       (2, "A", "C", "2020-01-03 10:00", 1), (3, "B", "A", None, 1))
    _same(dashboards.busiest_departure_airports(flights), ("A", 3, 2, 0.75), ("B", 1, 1, 0.25))
    _same(dashboards.daily_departures(flights), (dt.date(2020, 1, 1), 2), (dt.date(2020, 1, 2), 0), (dt.date(2020, 1, 3), 1))


def test_quality_reports(spark):
    raw = spark.createDataFrame([
        (1, "A", "B", " 2020-02-29 10:00:00 ", 1, 999, "Economy"), (2, "A", "B", "2019-02-29 10:00:00", 1, 1000, "Economy"),
        (3, "A", "B", "", 1, None, "Economy"), (4, "A", "B", None, 1, 5, None), (5, "A", "B", None, 1, 200001, "First"),
    ], schemas.RAW_FLIGHT)
    bookings = spark.createDataFrame([(9, "soon", 1, 1, 1)], schemas.RAW_BOOKING)
    _same(quality.timestamp_parse_failures(raw, bookings),
          ("raw_flight", 2, "2019-02-29 10:00:00"), ("raw_flight", 3, ""), ("raw_booking", 9, "soon"))
    _same(quality.fare_band_compliance(raw), ("Economy", 3, 1, 1, 0, 1), (None, 1, 0, 0, 0, 0), ("First", 1, 0, 0, 1, 0))
    codes = cleaning.clean_countries(spark.createDataFrame(
        [(0, "Two", None, "TH / THA", None, None), (1, "One", None, "TH", None, None), (2, "Low", None, "th", None, None)],
        schemas.RAW_COUNTRY))
    _same(quality.country_code_collisions(codes), ("TH", 2, ["One", "Two"]))
    people = spark.createDataFrame([(i, None, None, None, None, c) for i, c in enumerate(["TH", "TH ", None])], schemas.CUSTOMER)
    _same(quality.customer_country_unmatched(people, codes), (1, "TH "), (2, None))


def test_mart_revenue_is_null_when_no_mart_row_has_any(spark):
    fact = _fact(spark).where("flight_id <> 2")
    airports = spark.createDataFrame([(a, "TH") for a in ("AAA", "BBB")], "airport_code string, country_code string") \
        .withColumn("airport_name", F.lit("x")).withColumn("city_name", F.lit("x"))
    countries = spark.createDataFrame([("Thailand", "TH")], schemas.COUNTRY)
    people = spark.createDataFrame([(8, None, None, None, None, "TH")], schemas.CUSTOMER)
    found = dashboards.stage_reconciliation_one_pass(fact, fact, airports, countries, people)
    _same(found, ("raw_booking", 4, None), ("booking_with_flight", 4, 4000), ("booking_mart", 1, None))


def test_rows_without_a_key_spread_over_tasks(spark):
    left = spark.range(3000).select("id", F.when(F.col("id") % 3 > 0, F.col("id")).alias("k"))
    right = spark.range(0, 3000, 2).select(F.col("id").alias("k"), F.lit(1).alias("hit"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = salted_join(left, right, "k", "left")
        tasks = joined.where("k is null").select(F.spark_partition_id()).distinct().count()
        assert tasks > 4
        assert _rows(joined.select("id", "k", "hit")) == _rows(left.join(right, "k", "left").select("id", "k", "hit"))
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_cohorts_and_scores(spark):
    fact = _fact(spark)
    march = dt.date(2020, 3, 1)
    _same(customers.booking_cohorts(fact), (march, 0, 2, 2, 1.0), (march, 1, 1, 2, 0.5))
    _same(customers.customer_rfm(fact), (7, _at("2020-04-30 23:30"), 3, 54000, 3, 3, 3), (8, _at("2020-03-09 12:00"), 1, 0, 1, 1, 1))
    assert customers.customer_rfm(fact.limit(0)).count() == 0


def test_onward_flights_skip_the_way_back(spark):
    flights = _flights(
        spark,
        (1, "A", "B", "2020-01-01 10:00", 2),  # lands at noon, when flight 3 leaves
        (2, "B", "A", "2020-01-01 12:00", 1),  # leads back for flight 1
        (3, "B", "C", "2020-01-01 12:00", 1),
        (4, "C", "B", "2020-01-01 13:00", 1),  # only flight 5 leaves later, days after
        (5, "B", "A", "2020-01-09 00:00", 1),
        (6, "C", "B", None, 1),
    )
    found = {r.flight_id: (r.onward_flight_id, r.onward_airport, r.wait_hours) for r in network.onward_connections(flights).collect()}
    assert found == {1: (3, "C", 0.0), 2: (None,) * 3, 3: (None,) * 3, 4: (5, "A", 178.0), 5: (None,) * 3, 6: (None,) * 3}


def test_backtest_ignores_the_months_it_predicts(spark):
    months = spark.range(36).select(F.expr("timestamp_ntz'2020-01-05' + make_ym_interval(0, int(id))").alias("departing_timestamp"), "id")
    fact = months.select("departing_timestamp", F.lit("AAA").alias("departure_airport"), (F.col("id") + 10).alias("quantity"))
    later = fact.withColumn("quantity", F.when(F.col("departing_timestamp") < "2022-01-01", F.col("quantity")).otherwise(0))
    found = network.seat_forecast(fact).orderBy("month").collect()
    assert [round(r.predicted_seats, 6) for r in found] == [float(n) for n in range(34, 58)]
    assert [r.seats for r in found] == list(range(34, 46)) + [None] * 12
    changed = network.seat_forecast(later).where("part = 'backtest'").orderBy("month").collect()
    assert [round(r.predicted_seats, 6) for r in changed] == [float(n) for n in range(34, 46)]


def test_destination_affinity(spark, monkeypatch):
    monkeypatch.setattr(network, "PAIRED_AT_ONCE", 3)
    rng = random.Random(8)
    places = [f"A{i:02}" for i in range(24)] + ["a00", "Lone"]
    visited = {(c, p) for c in range(60) for p in rng.sample(places[:25], rng.randint(1, 5))}
    # One account has been everywhere but at one airport, which has a customer of its own.
    visited |= {(1000, p) for p in places[:25]} | {(1001, "Lone")}
    rows = [*visited, *visited, (None, "A00"), (5, None)]
    fact = spark.createDataFrame(rows, "customer_id bigint, destination_airport string")
    of = {p: {c for c, q in visited if q == p} for p in places}
    expected = []
    for p in places:
        others = [(-Fraction(len(of[p] & of[q]), len(of[p] | of[q])), q) for q in places if q != p and of[p] & of[q]]
        expected += [(p, i, q, len(of[p] & of[q]), float(-s)) for i, (s, q) in enumerate(sorted(others)[:10], 1)]
    _same(network.destination_affinity(fact), *expected)


def test_aircraft_needed(spark):
    flights = _flights(
        spark,
        (1, "A", "B", "2020-01-01 10:00", 2), (1, "A", "B", "2020-01-01 10:00", 2),  # one flight, listed twice
        (2, "B", "A", "2020-01-01 12:00", 1),  # takes the aircraft that lands at noon
        (3, "A", "C", "2020-01-01 12:59", 30),
        (4, "A", "C", "2020-01-02 09:00", 1),  # flown by the aircraft of flight 2
        (5, "A", "B", None, 1), (6, "A", "B", "2020-01-01 10:00", None),
    )
    _same(network.aircraft_needed(flights), ("A", 3, 1, 2, _at("2020-01-01 12:59")), ("B", 1, 1, 0, None), ("C", 0, 2, 0, None))


def test_customer_identities(spark):
    rows = [
        (1, "Ann@x.org", None), (5, " ann@X.org\n", "+1 (23)"), (9, None, "123"), (9, "nine@x.org", "-"),  # one person
        (2, "123", ""), (3, "", "---"), (4, None, None), (4, None, None),  # share nothing
    ]
    # A made-up chain of customers, each sharing a phone with the next one, in shuffled order of ids.
    ids = random.Random(4).sample(range(100, 160), 60)
    rows += [(i, None, f"7{n:03}") for k, i in enumerate(ids) for n in (k, k + 1)]
    # A phone that very many customers gave.
    rows += [(i, None, "000") for i in range(1000, 3000)]
    found = customers.customer_identities(spark.createDataFrame(rows, "customer_id bigint, email string, phone string"))
    expected = [(i, 1, 3) for i in (1, 5, 9)] + [(i, i, 1) for i in (2, 3, 4)] + [(i, 100, 60) for i in ids]
    _same(found, *expected, *[(i, 1000, 2000) for i in range(1000, 3000)])


def test_repeat_booking_forecast(spark, small_dir):
    fact = jobs.fact(spark, small_dir).where("customer_id is not null")
    found = {part: {r.customer_id: r for r in customers.repeat_booking_forecast(fact).where(F.col("part") == part).collect()} for part in ("backtest", "forecast")}
    times = {}
    for r in fact.select("customer_id", "booking_timestamp").collect():
        times.setdefault(r.customer_id, []).append(r.booking_timestamp)
    last = max(t for own in times.values() for t in own)
    test, learn = last.replace(year=last.year - 1), last.replace(year=last.year - 2)

    def upto(own, end):
        return min(10, sum(t <= end for t in own))

    rebooked = {c: int(max(own) > test) for c, own in times.items() if upto(own, test)}
    assert {c: r.rebooked for c, r in found["backtest"].items()} == rebooked
    assert found["forecast"].keys() == times.keys() and all(r.rebooked is None for r in found["forecast"].values())
    # The plain rule that it has to keep up with: the share of returns among customers with as many bookings.
    share = {}
    for own in times.values():
        share.setdefault(upto(own, learn), []).append(any(learn < t <= test for t in own))
    plain = [(sum(share[n]) / len(share[n]) if (n := upto(times[c], test)) in share else 0.5) - y for c, y in rebooked.items()]
    error = [r.probability - r.rebooked for r in found["backtest"].values()]
    assert sum(e * e for e in error) <= 1.01 * sum(e * e for e in plain)


def test_cheapest_fares_against_all_pairs(spark):
    """Few airports, many flights: most connections leave at the very limits or lead back."""
    rng, day = random.Random(12), dt.timedelta(days=1)
    rows = []
    for i in range(300):
        a, b = rng.sample("ABCDE", 2)
        at = _at("2020-01-28 00:00") + dt.timedelta(hours=rng.choice((0, 6, 12, 18, 23)), days=rng.randrange(9))
        rows.append((i, a, b, at if i % 50 else None, rng.choice((1, 6, 12, 25, None)), rng.randrange(1000, 1020), rng.choice(("Economy", "First"))))
    best = {}

    def offer(first, end, price, stops, via):
        key = (first[1], end, first[6], first[3].date().replace(day=1))
        best[key] = min(best.get(key, (price, stops, via)), (price, stops, via))

    known = [r for r in rows if r[3]]
    for f in known:
        offer(f, f[2], f[5], 0, "")
        for s in known:
            if f[4] and s[1] == f[2] and s[6] == f[6] and s[2] != f[1]:
                if dt.timedelta(0) <= s[3] - f[3] - dt.timedelta(hours=f[4]) <= day:
                    offer(f, s[2], f[5] + s[5], 1, f[2])
    _same(network.cheapest_fares(spark.createDataFrame(rows + rows[:40], schemas.FLIGHT)), *[(*k, p, n, via or None) for k, (p, n, via) in best.items()])


def test_cheapest_fares_deal_out_the_journeys_through_a_hub(spark, monkeypatch):
    """200 flights into a hub and 200 out of it make 40,000 journeys, which no task holds alone."""
    monkeypatch.setattr(network, "JOURNEYS_PER_TASK", 1000, raising=False)
    into = [(i, f"A{i}", "HUB", _at("2020-01-01 06:00"), 2, 1000 + i, "Economy") for i in range(200)]
    out = [(i, "HUB", f"B{i}", _at("2020-01-01 12:00"), 2, 1000 + i, "Economy") for i in range(200)]
    fares = network.cheapest_fares(spark.createDataFrame(into + out, schemas.FLIGHT))
    sizes = [r["count"] for r in fares.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 40_400 and max(sizes) < 3000
