"""Generic operators on small made-up frames."""

import pytest
from pyspark.sql import functions as F

from tarmac.functions import first_token, iso2_code, regex_extract, sentinel_to_null, string_prefix
from tarmac.operators import filters, joins, projections
from tarmac.operators.aggregates import keys_with_versions
from tarmac.operators.ranking import rank_desc_within, top_k_with_ties


def test_projections(spark):
    df = spark.createDataFrame([(1, "x", "y")], "`Airport Code` int, `City Name` string, coordinates string")
    df = projections.normalize_column_names(df)
    assert df.columns == ["airport_code", "city_name", "coordinates"]
    df = projections.drop_columns(df, ["coordinates", "not_there"])
    df = projections.rename_columns(df, {"city_name": "city", "absent": "x"})
    df = projections.derive_columns(df, {"code2": F.col("airport_code") * 2, "city": F.upper("city")})
    assert projections.select_columns(df, ["code2", "city"]).collect()[0] == (2, "X")


def test_filters(spark):
    df = spark.createDataFrame(
        [("a", "b", "Economy", 1000, 1, 2), ("a", "a", "Economy", 1000, 1, 2), (None, "b", "First", 30000, 2, 2),
         ("a", "b", "First", 29999, 3, 2), ("a", "b", None, 5000, None, 2), ("c", "d", "Business", None, 1, None)],
        "l string, r string, cls string, price long, t1 int, t2 int",
    )
    assert filters.filter_columns_differ(df, "l", "r").count() == 4
    bands = {"Economy": (1000, 30000), "First": (30000, 200000)}
    assert filters.filter_category_bands(df, "cls", "price", bands).count() == 3
    assert [r.t1 for r in filters.filter_happens_before(df, "t1", "t2").collect()] == [1, 1]
    assert filters.drop_null_keys(df, ["l", "cls"]).count() == 4


def test_role_playing_and_snowflake_joins(spark):
    fact = spark.createDataFrame([(1, "AAA", "BBB", 10), (2, "AAA", "ZZZ", 11)], "id long, dep string, des string, cus long")
    airports = spark.createDataFrame([("AAA", "A", "TH"), ("BBB", "B", "US")], "code string, name string, cc string")
    countries = spark.createDataFrame([("TH", "Thailand"), ("US", "United States")], "iso string, country string")
    roles = joins.join_role_playing(fact, airports, "code", {"dep": ("dep_", ["name", "cc"]), "des": ("des_", ["name", "cc"])})
    out = joins.join_snowflake(roles, [
        (joins.bounded_broadcast(countries), "dep_cc", "iso", {"country": "dep_country"}),
        (countries, "des_cc", "iso", {"country": "des_country"}),
    ])
    assert [tuple(r) for r in out.select("id", "dep_name", "des_name", "dep_country", "des_country").collect()] == [
        (1, "A", "B", "Thailand", "United States")
    ]
    keyed = joins.join_on_key(fact, spark.createDataFrame([(1, "x"), (None, "y")], "id long, tag string"), "id")
    assert keyed.columns == ["id", "dep", "des", "cus", "tag"] and keyed.count() == 1
    f, d = fact.alias("f"), airports.alias("d")
    star = f.join(d, F.col("f.dep") == F.col("d.code")).select(*projections.project_roles(fact, "f", [("d", "name", "dep_name")]))
    assert star.columns == ["dep_name", "id", "dep", "des", "cus"]


def test_bounded_broadcast_falls_back(spark):
    small = spark.range(5)
    assert "broadcast" in joins.bounded_broadcast(small, 10)._jdf.queryExecution().analyzed().toString().lower()
    assert "broadcast" not in joins.bounded_broadcast(small, 3)._jdf.queryExecution().analyzed().toString().lower()


def test_few_wide_rows_are_not_broadcast(spark):
    wide = spark.range(3).withColumn("text", F.repeat(F.lit("x"), 1000)).withColumn("list", F.sequence(F.lit(1), F.lit(100)))
    assert 3 * 1800 <= wide.agg(F.sum(joins.row_bytes(wide))).first()[0] <= 3 * 2000
    assert "broadcast" in joins.bounded_broadcast(wide, max_bytes=10_000)._jdf.queryExecution().analyzed().toString().lower()
    assert "broadcast" not in joins.bounded_broadcast(wide, max_bytes=5_000)._jdf.queryExecution().analyzed().toString().lower()


def test_text_functions(spark):
    df = spark.createDataFrame(
        [("TH / THA", "  Ann-Marie  Lee", "\\N"), (" EE / EEB", "\t陈 伟", "x"), ("?", "   ", None), (None, None, "\\N ")],
        "iso string, name string, geo string",
    )
    rows = df.select(
        iso2_code("iso"), string_prefix("iso", 2), first_token("name"), sentinel_to_null("geo", "\\N"),
        regex_extract("iso", r"/ (\w+)", 1),
    ).collect()
    assert [tuple(r) for r in rows] == [
        ("TH", "TH", "Ann-Marie", None, "THA"),
        (None, " E", "陈", "x", "EEB"),
        (None, "?", None, None, None),
        (None, None, None, "\\N ", None),
    ]


@pytest.mark.parametrize("buckets", [2, 256])
def test_rank_matches_sql_rank(spark, buckets):
    rows = [(g, v) for g in ("hot", "cold", None) for v in ([5] * 40 + list(range(100)) if g == "hot" else [3, 3, 1])]
    rows.append(("hot", None))
    df = spark.createDataFrame(rows, "g string, v long")
    got = rank_desc_within(df, ["g"], "v", "r", buckets=buckets)
    want = {}
    for g, v in rows:
        if v is not None:
            want[(g, v)] = 1 + sum(1 for g2, v2 in rows if g2 == g and v2 is not None and v2 > v)
    for r in got.collect():
        assert r.r == (want[(r.g, r.v)] if r.v is not None else None)
    assert got.count() == len(rows)


def test_top_k_keeps_ties(spark):
    df = spark.createDataFrame([(k, v) for k, v in enumerate([9, 9, 8, 7, 7, 7, 1, None])], "k long, v long")
    got = sorted((r.rank, r.v) for r in top_k_with_ties(df, "v", 4).collect())
    assert got == [(1, 9), (1, 9), (3, 8), (4, 7), (4, 7), (4, 7)]
    assert top_k_with_ties(df, "v", 20).count() == 7


def test_keys_with_versions(spark):
    df = spark.createDataFrame([(1, "a", None), (1, "a", None), (1, "b", None), (2, "a", 1), (3, None, None), (3, None, None)],
                               "k long, x string, y long")
    got = sorted(tuple(r) for r in keys_with_versions(df, "k").collect())
    assert got == [(1, 3, 2), (3, 2, 1)]
