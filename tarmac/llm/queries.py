"""The operators applied to a folder of tables, each over its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import byte_pairs, collocations, decontamination, language, line_dedup, main_text, mixing, near_duplicates, nearest, quality, sharding
from tarmac.llm.columns import limit_batches

SHARDS = 40
NEIGHBOURS = 20
RANKS = "byte_bpe_multi_50k.tiktoken"
LABELLED_QUALITY = {1: 2.0, 0: 0.5}


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    limit_batches(spark)
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def with_quality_weight(docs: DataFrame, labels: DataFrame, name: str = "quality_weight") -> DataFrame:
    """``docs`` with a weight column: documents labelled good are drawn earlier, bad ones later."""
    weight = F.lit(1.0)
    for value, w in LABELLED_QUALITY.items():
        weight = F.when(F.max("quality") == value, w).otherwise(weight)
    return docs.join(labels.groupBy("doc_id").agg(weight.alias(name)), "doc_id", "left")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document the weighted source mix takes, repeats counted."""
    sized = _table(spark, sf_dir, "documents").select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    plan = mixing.plan_mix(with_quality_weight(sized, _table(spark, sf_dir, "labels")), quality="quality_weight")
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's quality score, whether it is good enough to keep, and whether it is toxic."""
    return quality.score_quality(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels"))


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The nearest vectors of every twentieth embedding, searched among all of them."""
    vectors = _table(spark, sf_dir, "embeddings")
    return nearest.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), NEIGHBOURS)


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and from which items."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    found = decontamination.measure_overlap(docs, _table(spark, sf_dir, "benchmark"))
    items = F.sha2(F.array_join("item_ids", ","), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"), items.alias("items_sha256"), "contaminated")


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A shard and a place in it for every document, shards being nearly equal in bytes."""
    text = F.col("text")
    sized = _table(spark, sf_dir, "documents").select("doc_id", sharding.record_size(text).alias("size"), F.crc32(text).alias("text_crc32"))
    placed = sharding.assign_shards(sized, SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_language(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = _table(spark, sf_dir, "documents")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0, F.lit(False))
    model = language.train(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.predictor(docs, model)("text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's class of near-duplicates, and whether it is the one to keep."""
    classes = near_duplicates.duplicate_classes(_table(spark, sf_dir, "documents"))
    return classes.withColumn("keep", F.col("doc_id") == F.col("class_id"))


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every stored page."""
    pages = _table(spark, sf_dir, "pages").select("page_id", "url", main_text.extractor()("html").alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's text without the lines that repeat an earlier line of the corpus."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs).select("doc_id", "n_lines", "n_removed", "text")


def document_tokens(spark: SparkSession, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How many tokens every document has, with digests of the tokens and of the text decoded from
    them. ``tokenizers`` is the folder of the rank file, by default that of ``TOKENIZER_DIR``."""
    ranks = byte_pairs.read_ranks(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANKS))
    encoded = _table(spark, sf_dir, "documents").select("doc_id", byte_pairs.encoder(spark, ranks)("text").alias("ids"))
    digests = F.sha2(F.array_join("ids", ","), 256), F.sha2(byte_pairs.decoder(spark, ranks)("ids"), 256)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), digests[0].alias("ids_sha256"), digests[1].alias("decoded_sha256"))


def phrase_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The phrases of two and three words that belong together most, for every language."""
    return collocations.collocations(_table(spark, sf_dir, "documents"))
