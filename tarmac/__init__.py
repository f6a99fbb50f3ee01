"""tarmac: Spark jobs that turn raw airline booking exports into analysis-ready tables.

The package is layered:

* ``tarmac.functions`` - Column-level helpers (timestamp parsing, code extraction,
  whole-number casts, seeded pseudo-random values).
* ``tarmac.operators`` - generic DataFrame operators (projections, filters, joins,
  skew-safe ranking, aggregates) that know nothing about airlines.
* ``tarmac.sources`` - readers and writers: CSV, Parquet, catalog tables and HTML tables.
* ``tarmac.plans`` - the airline jobs: cleaning, fact and mart building, data-quality
  reports, dashboards, full refreshes and the synthetic data generator.
* ``tarmac.streaming`` - Structured Streaming versions of the fact, mart and route jobs.
* ``tarmac.jobs`` - runnable entry points taking ``(spark, data_dir)``.
"""

__version__ = "0.2.0"
