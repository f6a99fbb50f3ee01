"""The stages from raw documents to shards, on documents with awkward columns."""

import corpus_pipeline


def test_stages_keep_extra_columns(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    extra = ["_id", "_row", "_found", "_size", "_bytes", "_key", "_copies", "quality", "quality_weight"]
    docs = docs.select("*", *[docs.doc_id.alias(c) for c in extra])
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, small_dir)
        assert set(docs.columns) <= set(out.columns), name
        rows = out.select("doc_id", *extra).collect()
        assert rows and all(set(r) == {r.doc_id} for r in rows), name
