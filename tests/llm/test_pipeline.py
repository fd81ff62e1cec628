"""The stages one after another on whole tables."""

import corpus_pipeline as pipeline


def test_stages_keep_the_columns_and_the_good_documents(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    ids, columns = {r.doc_id for r in docs.select("doc_id").collect()}, docs.columns
    for _, stage in pipeline.STAGES[:-1]:
        docs = stage(spark, docs, mid_dir).cache()
        left = {r.doc_id for r in docs.select("doc_id").collect()}
        assert docs.columns == columns and left <= ids
        assert docs.count() == len(left)
        ids = left
    assert 500 < len(ids) < 1000


def test_run_packs_what_is_left(spark, small_dir):
    windows = pipeline.run(spark, small_dir)
    found = {p["key"] for r in windows.collect() for p in r.pieces}
    assert 0 < len(found) <= spark.read.parquet(f"{small_dir}/documents.parquet").count()
    assert windows.columns == ["sequence_id", "ids", "pieces"]
