"""The trained operators on held-out rows."""

from pyspark.sql import functions as F

from tarmac.llm import language, quality, queries


def test_language_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.01"
    found = queries.document_language(spark, folder).join(spark.read.parquet(f"{folder}/documents.parquet"), "doc_id")
    right = found.where("held_out and lang is not null").agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0]
    assert right >= 0.97


def test_rare_language_is_learned(spark):
    # Made-up words; one row in 2,000 is Greek.
    rows = spark.range(200_000).withColumnRenamed("id", "doc_id").withColumn("lang", F.expr("if(doc_id % 2000 = 0, 'el', if(doc_id % 2 = 0, 'en', 'ru'))"))
    letters = F.expr("case lang when 'el' then 'αβγδεζηθικλμνξοπ' when 'en' then 'abcdefghijklmnop' else 'абвгдежзийклмноп' end")
    docs = rows.withColumn("text", F.translate(F.md5(F.col("doc_id").cast("string")), "0123456789abcdef", "ABCDEFGHIJKLMNOP")).withColumn("letters", letters)
    docs = docs.withColumn("text", F.expr("array_join(transform(split(text, ''), c -> substr(letters, ascii(c) - 64, 1)), '')"))
    model = language.train(docs)
    rare = docs.where("lang = 'el'")
    assert rare.select(language.predictor(rare, model)("text").alias("p")).where("p.lang = 'el'").count() == 100


def test_language_without_labels(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, None, None)], "doc_id long, text string, lang string")
    model = language.train(docs)
    assert {r.p.lang for r in docs.select(language.predictor(docs, model)("text").alias("p")).collect()} == {"und"}


def test_quality_of_documents_not_trained_on(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 0
    scored = quality.score_quality(docs, labels.where(~held_out)).join(labels.where(held_out), "doc_id").where("quality is not null")
    right, n = scored.agg(F.avg((F.col("keep").cast("int") == F.col("quality")).cast("int")), F.count("*")).first()
    assert n >= 50 and right >= 0.9


def test_quality_without_telling_words_or_labels(spark, small_dir):
    assert queries.document_quality(spark, small_dir).where("toxic_score is not null").count() > 0
    docs = spark.createDataFrame([(1, "some text", "en", "a"), (2, None, None, None)], "doc_id long, text string, lang string, source string")
    labels = "doc_id long, quality int, toxic int"
    found = quality.score_quality(docs, spark.createDataFrame([], labels)).collect()
    assert [(r.score, r.keep, r.toxic) for r in found] == [(None, True, False)] * 2
    assert quality.score_quality(docs, spark.createDataFrame([(1, 1, 0)], labels)).where("score is not null").count() == 2


def test_toxic_documents_are_flagged(spark, data_root):
    folder = f"{data_root}/sf0.01"
    scored = queries.document_quality(spark, folder).withColumnRenamed("toxic", "flagged")
    found = scored.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("toxic is not null")
    rates = {r.toxic: r.rate for r in found.groupBy("toxic").agg(F.avg(F.col("flagged").cast("int")).alias("rate")).collect()}
    # The few labelled rows here show only some of the telling words often enough.
    assert rates[1] >= 0.6 and rates[0] <= 0.02
