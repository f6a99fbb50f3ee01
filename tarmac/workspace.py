"""Where jobs keep their staged datasets, published tables and stream checkpoints.

On a cluster this is the shared folder named by ``spark.checkpoint.dir``. When that is
unset, a local session uses its warehouse folder instead; on a cluster that could be a folder
of one machine, so jobs fail there. Nothing is ever placed in a machine-local temporary folder.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

DEFAULT_DATABASE = "airline"


def work_root(spark: SparkSession) -> str:
    """The shared folder for this session's job outputs (see module docstring)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_tarmac"
    root = root.rstrip("/")
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root + "/checkpoints")
    return root


def database(spark: SparkSession, name: str = DEFAULT_DATABASE) -> str:
    """The catalog database of published tables, created in the shared work folder if missing."""
    location = f"{work_root(spark)}/{name}.db".replace("'", "\\'")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    return name


def job_dir(spark: SparkSession, job: str) -> str:
    """A fixed folder for one job's outputs; every run of the job replaces what it wrote."""
    return f"{work_root(spark)}/{job}"


def state_dir(spark: SparkSession, job: str, source: str) -> str:
    """A job's folder for one input source: its checkpoint and outputs live here.

    A stream's progress belongs to the source it reads and to the version of the job that
    reads it: a rerun on the same source resumes where it stopped, while another source or
    a new release starts from nothing instead of mixing its rows with old output.
    """
    from tarmac import __version__

    digest = hashlib.sha1(f"{__version__}:{source}".encode("utf-8")).hexdigest()[:12]
    return f"{job_dir(spark, job)}/{digest}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and continue from the written copy.

    Used where a derived table feeds several branches of one plan: each branch then reads
    the copy instead of recomputing the joins behind it, and a lost executor costs a re-read
    rather than a recomputation of the whole lineage.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)
