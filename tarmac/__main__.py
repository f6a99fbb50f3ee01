"""Run one job from the command line and write its result.

    python -m tarmac booking_mart /data/landing /data/marts/booking_mart
    python -m tarmac revenue_by_route /data/landing /data/dashboards/revenue_by_route --format csv

The job reads the raw tables in the landing folder and the result replaces what is at the
output path. Without an output path the first rows are printed instead.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from tarmac import jobs, steps
from tarmac.sources.csv import csv_write


def available() -> dict:
    """Job name -> function of ``(spark, data_dir)``."""
    found = {}
    for module, suffix in ((jobs, ""), (steps, "_step")):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_") or not name.endswith(suffix):
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "data_dir"] and sig.return_annotation == "DataFrame":
                found[name[: len(name) - len(suffix)] if suffix else name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    registry = available()
    parser = argparse.ArgumentParser(prog="tarmac", description="Run one airline data job.")
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("data_dir", help="folder holding raw_flight.parquet, raw_booking.parquet, ...")
    parser.add_argument("output", nargs="?", help="where to write the result (replaced)")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--database", help="database to publish to, for the refresh jobs")
    parser.add_argument("--ui", action="store_true", help="serve Spark's web UI while the job runs")
    args = parser.parse_args(argv)
    options = {"database": args.database} if args.database else {}
    if options and "database" not in inspect.signature(registry[args.job]).parameters:
        parser.error(f"{args.job} publishes to no database of choice")

    builder = SparkSession.builder.appName(f"tarmac-{args.job}")
    if not args.ui:
        builder = builder.config("spark.ui.enabled", "false")
    spark = builder.getOrCreate()
    result = registry[args.job](spark, args.data_dir, **options)
    if args.output and args.format == "csv":
        csv_write(result, args.output)
    elif args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
