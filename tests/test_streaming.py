"""Streams equal their batch jobs whatever the batch boundaries, and survive a restart."""

from collections import Counter

from tarmac import jobs
from tarmac.plans import cleaning, dashboards, facts
from tarmac.sources.parquet import read_table
from tarmac.streaming import jobs as streams


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def _land_in_parts(df, folder, parts):
    """Write ``df`` into ``folder`` as ``parts`` separate arrivals (appended one by one)."""
    chunks = df.randomSplit([1.0] * parts, seed=11)
    for chunk in chunks:
        chunk.coalesce(1).write.mode("append").parquet(folder)


def test_fact_stream_batches_and_restart(spark, odd_dir, tmp_path):
    raw_bookings = read_table(spark, odd_dir, "raw_booking")
    flights = cleaning.clean_flights(read_table(spark, odd_dir, "raw_flight"))
    expected = _rows(facts.booking_with_flight(cleaning.clean_bookings(raw_bookings), flights))

    landing, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "fact"), str(tmp_path / "ckpt")
    first, second = raw_bookings.randomSplit([0.6, 0.4], seed=5)
    _land_in_parts(first, landing, 3)
    # Stop after a single batch of one file, as if the job were killed there.
    streams.booking_fact_stream(spark, landing, flights, out, ckpt, max_files_per_trigger=1, once=True)
    assert 0 < spark.read.parquet(out).count() < sum(expected.values())
    # More files arrive, including late ones; the restarted stream picks up where it stopped.
    _land_in_parts(second, landing, 2)
    got = streams.booking_fact_stream(spark, landing, flights, out, ckpt, max_files_per_trigger=2)
    assert _rows(got) == expected
    # A further run with nothing new changes nothing.
    assert _rows(streams.booking_fact_stream(spark, landing, flights, out, ckpt)) == expected


def test_flight_stream(spark, odd_dir, tmp_path):
    raw = read_table(spark, odd_dir, "raw_flight")
    landing = str(tmp_path / "landing")
    _land_in_parts(raw, landing, 4)
    got = streams.flight_clean_stream(spark, landing, str(tmp_path / "out"), str(tmp_path / "ckpt"), max_files_per_trigger=1)
    assert _rows(got) == _rows(cleaning.clean_flights(raw))


def test_mart_and_route_streams_restart(spark, odd_dir, tmp_path):
    def t(name):
        return read_table(spark, odd_dir, name)

    flights = cleaning.clean_flights(t("raw_flight"))
    airports = cleaning.clean_airports(t("raw_airport"))
    countries = cleaning.clean_countries(t("raw_country"))
    customers = cleaning.clean_customers(t("raw_customer"))
    batch_mart = facts.booking_mart(
        facts.booking_with_flight(cleaning.clean_bookings(t("raw_booking")), flights), airports, countries, customers
    )
    landing = str(tmp_path / "landing")
    mart_out, mart_ck = str(tmp_path / "mart"), str(tmp_path / "mart_ck")
    routes_out, routes_ck = str(tmp_path / "routes"), str(tmp_path / "routes_ck")
    _land_in_parts(t("raw_booking"), landing, 4)

    args = (spark, landing, flights, airports, countries, customers, mart_out, mart_ck)
    streams.booking_mart_stream(*args, max_files_per_trigger=1, once=True)
    streams.revenue_by_route_stream(spark, mart_out, routes_out, routes_ck, once=True)
    mart = streams.booking_mart_stream(*args, max_files_per_trigger=1)
    assert _rows(mart) == _rows(batch_mart)
    routes = streams.revenue_by_route_stream(spark, mart_out, routes_out, routes_ck, max_files_per_trigger=1)
    assert _rows(routes) == _rows(dashboards.revenue_by_route(batch_mart))
    routes = streams.revenue_by_route_stream(spark, mart_out, routes_out, routes_ck)
    assert _rows(routes) == _rows(dashboards.revenue_by_route(batch_mart))


def test_jobs_continue_after_new_files(spark, small_dir, tmp_path):
    """A second run in one session adds exactly what landed in between."""
    from pyspark.sql import functions as F

    landing = str(tmp_path / "landing")
    for name in ("raw_flight", "raw_customer", "raw_airport", "raw_country"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{landing}/{name}.parquet")
    bookings = spark.read.parquet(f"{small_dir}/raw_booking.parquet")
    late = F.pmod(F.hash("booking_id", "quantity"), F.lit(2)) == 0
    bookings.where(late).write.mode("append").parquet(f"{landing}/raw_booking.parquet")
    names = ("booking_fact_stream", "booking_mart_stream", "revenue_by_route_stream")
    for name in names:
        getattr(jobs, name)(spark, landing).count()
    bookings.where(~late).write.mode("append").parquet(f"{landing}/raw_booking.parquet")
    for name, batch in zip(names, ("booking_with_flight", "booking_mart", "revenue_by_route")):
        streamed = getattr(jobs, name)(spark, landing)
        expected = getattr(jobs, batch)(spark, small_dir)
        assert streamed.exceptAll(expected).isEmpty() and expected.exceptAll(streamed).isEmpty(), name


def test_static_sides_are_written_once(spark, small_dir, tmp_path, monkeypatch):
    data = f"{tmp_path}/data"
    for table in ("raw_flight", "raw_booking"):
        read_table(spark, small_dir, table).write.parquet(f"{data}/{table}.parquet")
    first = _rows(jobs.booking_fact_stream(spark, data))
    monkeypatch.setattr(jobs, "bucketed_overwrite", None)  # a second write would fail
    assert first and _rows(jobs.booking_fact_stream(spark, data)) == first
