"""Approximate dashboards stay within their stated error of the exact answer."""

import math
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from tarmac import jobs


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_distinct_customers_within_five_percent(spark, data_root, which):
    data_dir = f"{data_root}/{which}"
    got = {r.departure_airport: r.customers for r in jobs.approx_distinct_customers_by_airport(spark, data_dir).collect()}
    exact = {
        r.departure_airport: r.n
        for r in jobs.fact(spark, data_dir).groupBy("departure_airport").agg(F.countDistinct("customer_id").alias("n")).collect()
    }
    assert got.keys() == exact.keys()
    for airport, n in exact.items():
        if n <= 100:
            assert got[airport] == n
        else:
            assert abs(got[airport] - n) <= math.ceil(0.05 * n)


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_price_quantile_ranks(spark, data_root, which):
    data_dir = f"{data_root}/{which}"
    got = jobs.approx_price_quantiles_by_class(spark, data_dir).collect()
    prices = {}
    for r in jobs.flights(spark, data_dir).where("price_baht is not null").select("flight_class", "price_baht").collect():
        prices.setdefault(r.flight_class, []).append(r.price_baht)
    assert {r.flight_class for r in got} == set(prices)
    for r in got:
        values = sorted(prices[r.flight_class])
        n = len(values)
        assert r.flights == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            first, last = bisect_left(values, v) + 1, bisect_right(values, v)
            assert first <= last, f"{v} is not a price of {r.flight_class}"
            target = math.ceil(q * n)
            distance = 0 if first <= target <= last else min(abs(first - target), abs(last - target))
            assert distance <= 0.01 * n
