"""The corpus pipeline from raw documents to packed sequences."""

import os

import corpus_pipeline


def test_stages_keep_the_columns_and_pack_what_is_left(spark, odd):
    docs = spark.read.parquet(os.path.join(odd, "documents.parquet"))
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, odd)
        assert out.columns == docs.columns, name
        out.write.parquet(path := f"{spark.conf.get('spark.checkpoint.dir')}/pipeline-test-{name}")
        docs = spark.read.parquet(path)
        left = docs.count()
        assert 0.8 * before < left <= before, name
        before = left
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, odd)
    assert packed.select("doc_id").distinct().count() == before
