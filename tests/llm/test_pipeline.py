import os

import pytest

import corpus_pipeline


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="no tokenizer files")
def test_stages_keep_the_columns_of_documents(spark, sf001):
    docs = before = spark.read.parquet(f"{sf001}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001)
        assert docs.schema.simpleString() == before.schema.simpleString(), name
    assert 0 < docs.count() < before.count()
    assert corpus_pipeline.run(spark, sf001).where("NOT restored").count() == 0
