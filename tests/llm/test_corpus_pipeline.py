"""Every stage of the corpus pipeline acts on what the one before it kept."""

import corpus_pipeline


def test_pipeline(spark, tables_small):
    documents = spark.read.parquet(f"{tables_small}/documents.parquet")
    result = corpus_pipeline.run(spark, tables_small)
    assert result.columns == [*documents.columns, "token_ids"]
    assert 0 < result.count() < documents.count()
    assert result.where("text rlike '[a-z0-9]@[a-z0-9]+[.]' or n_chars != length(text) or size(token_ids) = 0").count() == 0
