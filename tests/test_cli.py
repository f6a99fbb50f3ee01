"""The command line runs a job by name and writes its result."""

from tarmac.__main__ import available, main


def test_every_listed_job_is_available():
    jobs = available()
    assert {"booking_mart", "revenue_by_route", "clean_flights", "join_on_key", "random_int"} <= set(jobs)
    assert "mart_sides" not in jobs


def test_writes_the_result(spark, small_dir, tmp_path):
    out = str(tmp_path / "routes")
    main(["revenue_by_route", small_dir, out])
    assert spark.read.parquet(out).count() > 0
    main(["revenue_by_route", small_dir, str(tmp_path / "routes_csv"), "--format", "csv"])
    assert spark.read.option("header", "true").csv(str(tmp_path / "routes_csv")).columns[:2] == [
        "departure_airport", "destination_airport"]
