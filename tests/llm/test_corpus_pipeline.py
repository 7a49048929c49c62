import os

import corpus_pipeline


def test_stages_keep_the_columns_and_only_ever_drop_rows(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    result = corpus_pipeline.run(spark, folder)
    assert result.columns == [*documents.columns, "piece_ids"]
    assert 0 < result.count() < documents.count()
    assert result.select("doc_id").distinct().join(documents, "doc_id").count() == result.count()
