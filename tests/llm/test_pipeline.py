"""The whole corpus pipeline on the smallest tables and on odd ones."""

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stages_keep_the_columns_and_only_remove_or_mix(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns, ids = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root).checkpoint()
        assert docs.columns == columns, name
        left = {r.doc_id for r in docs.select("doc_id").collect()}
        assert left <= ids and len(left) > 0.5 * len(ids), name
        ids = left
    index = corpus_pipeline.STAGES[-1][1](spark, docs, root)
    assert index.count() == docs.count()


def test_empty_tables_pass_through(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{root}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, root).count() == 0
