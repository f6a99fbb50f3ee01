"""Deliveries in any order and split give the tables of a full refresh, also after a stop."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tarmac.plans import facts, incremental
from tarmac.plans.cleaning import clean_airports, clean_bookings, clean_countries, clean_customers, clean_flights
from tarmac.sources.parquet import read_table


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_deliveries_add_up_to_a_full_refresh(spark, odd_dir, tmp_path, monkeypatch):
    raw = {t: read_table(spark, odd_dir, f"raw_{t}") for t in ("flight", "booking", "customer", "airport", "country")}
    # Most bookings come before their flights; customers come last.
    names = {"flight": ("b's", "c", "c"), "booking": ("a", "b's", "c"), "customer": ("c",) * 3, "airport": ("a", "a", "c"), "country": ("b's",) * 3}
    part = {t: F.element_at(F.array(*map(F.lit, names[t])), (F.pmod(F.xxhash64(*df.columns), F.lit(3)) + 1).cast("int")) for t, df in raw.items()}
    folder = str(tmp_path / "landed")

    def so_far(deliveries):
        df = {t: raw[t].where(part[t].isin(*deliveries)) for t in raw}
        return {
            "booking_with_flight": _rows(facts.booking_with_flight(clean_bookings(df["booking"]), clean_flights(df["flight"]))),
            "airport": _rows(clean_airports(df["airport"])), "country": _rows(clean_countries(df["country"])),
            "customer": _rows(clean_customers(df["customer"])),
        }

    def published():
        return {t: _rows(spark.read.table(f"deliveries_db.{t}")) for t in ("booking_with_flight", "airport", "country", "customer")}

    def run():
        return incremental.refresh_incremental(spark, folder, "deliveries_db", str(tmp_path / "tables"))

    add = incremental._Parts.add
    for i, delivery in enumerate(("a", "b's", "c")):
        for t in raw:
            if delivery in names[t]:
                raw[t].where(part[t] == delivery).write.parquet(f"{folder}/delivery={delivery}/table=raw_{t}")
        if i:
            # Stop after some tables have the new delivery: all stay readable, and the next run goes on.
            stop = ("clean_booking", "country")[i - 1]
            monkeypatch.setattr(incremental._Parts, "add", lambda self, d, rows: 1 / 0 if f"`{stop}`" in self.view else add(self, d, rows))
            with pytest.raises(ZeroDivisionError):
                run()
            published()
            monkeypatch.setattr(incremental._Parts, "add", add)
        mart = run()
        assert published() == so_far(("a", "b's", "c")[: i + 1])

    whole = facts.booking_mart(
        facts.booking_with_flight(clean_bookings(raw["booking"]), clean_flights(raw["flight"])),
        clean_airports(raw["airport"]), clean_countries(raw["country"]), clean_customers(raw["customer"]),
    )
    assert _rows(mart) == _rows(whole) and mart.count() > 0
    monkeypatch.setattr(incremental._Parts, "add", None)  # loading anything again would fail
    assert _rows(run()) == _rows(whole)


def test_only_bookings_that_may_have_a_flight_are_shuffled(spark, tmp_path, monkeypatch):
    """Deliveries too large to broadcast: bookings without a flight so far mostly stay where they are."""
    joined = []
    join = facts.booking_with_flight
    monkeypatch.setattr(incremental, "bounded_broadcast", lambda df: df)
    monkeypatch.setattr(facts, "booking_with_flight", lambda bookings, flights: joined.append(bookings.count()) or join(bookings, flights))
    # Made up for the test: flights 0 to 299 come first, the others after all bookings.
    flights = spark.range(3000).selectExpr(
        "id as flight_id", "'AAA' as departure_airport", "'BBB' as destination_airport", "'2021-01-01 00:00:00' as departing_timestamp",
        "2L as duration_hours", "5000L as price_baht", "'Economy' as flight_class",
    )
    bookings = spark.range(6000).selectExpr(
        "id as booking_id", "'2020-01-01 00:00:00' as booking_timestamp", "if(id % 100 = 0, null, id % 3000) as flight_id", "1L as customer_id", "2L as quantity"
    )
    folder = str(tmp_path / "landed")
    bookings.write.parquet(f"{folder}/delivery=a/table=raw_booking")
    flights.where("flight_id < 300").write.parquet(f"{folder}/delivery=a/table=raw_flight")
    flights.where("flight_id >= 300 and flight_id < 600").write.parquet(f"{folder}/delivery=b/table=raw_flight")
    incremental.refresh_incremental(spark, folder, "large_deliveries_db", str(tmp_path / "tables"))
    assert _rows(spark.read.table("large_deliveries_db.booking_with_flight")) == _rows(join(clean_bookings(bookings), clean_flights(flights.where("flight_id < 600"))))
    assert len(joined) == 3 and joined[0] < 1200 and joined[2] < 1200
