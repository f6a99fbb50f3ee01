"""The shared work folder comes from the session, and materialised copies read back whole."""

from tarmac import workspace


def test_work_root_follows_the_session(spark):
    root = workspace.work_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    assert workspace.job_dir(spark, "x") == f"{root}/x"
    a = workspace.state_dir(spark, "s", "/landing/a")
    assert a.startswith(f"{root}/s/") and a != workspace.state_dir(spark, "s", "/landing/b")
    assert a == workspace.state_dir(spark, "s", "/landing/a")


def test_materialize_keeps_every_row(spark):
    df = spark.range(1000).selectExpr("id", "id % 7 AS k")
    copy = workspace.materialize(df)
    assert sorted(tuple(r) for r in copy.collect()) == sorted(tuple(r) for r in df.collect())
    plan = copy._jdf.queryExecution().executedPlan().toString()
    assert "Scan ExistingRDD" in plan and "Range" not in plan
