"""From raw documents to training shards, in five stages.

Each stage takes (spark, docs, sf_dir) and returns the documents it keeps; :func:`run` writes every
stage's result as Parquet in the shared work folder and hands the written rows to the next one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import decontamination, language, mixing, near_duplicates, queries, sharding
from tarmac.llm.columns import free_name, limit_batches
from tarmac.workspace import job_dir

# Documents whose best language is less likely than this are rejected.
MIN_LANGUAGE_SCORE = 0.5


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those whose language stays in doubt.

    Without any labelled document no language is known and all documents with a text stay.
    """
    limit_batches(spark)
    model = language.train(docs)
    if not model.languages:
        return docs.where(F.col("text").isNotNull())
    name = free_name(docs, "_found")
    found = docs.withColumn(name, language.predictor(docs, model)("text"))
    sure = (found[name]["lang"] != language.UNDETERMINED) & (found[name]["score"] >= MIN_LANGUAGE_SCORE)
    return found.where(sure).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    limit_batches(spark)
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are benchmark text to a twentieth or more."""
    return decontamination.remove_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring sources to their target shares; a document taken several times is several rows."""
    weight = free_name(docs, "quality_weight")
    weighted = queries.with_quality_weight(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), weight)
    return mixing.mix_sources(weighted, quality=weight).select(*docs.columns)


def cut_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every row its ``shard`` and its ``slot`` in it."""
    size = free_name(docs, "_bytes")
    sized = docs.withColumn(size, sharding.record_size(F.col("text")))
    return sharding.assign_shards(sized, queries.SHARDS, size=size).drop(size)


STAGES = [
    ("identify_language", identify_language),
    ("drop_near_duplicates", drop_near_duplicates),
    ("drop_contaminated", drop_contaminated),
    ("mix_sources", mix_sources),
    ("cut_shards", cut_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    out = f"{job_dir(spark, 'corpus_pipeline')}/{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
