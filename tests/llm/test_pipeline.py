"""The stages one after the other."""

import corpus_pipeline
from conftest import data_dir
from headway.llm import queries
from odd import odd_docs


def test_stages_keep_documents_whole(spark, tmp_path):
    folder = f"{data_dir()}/sf0.01"
    docs = queries.table(spark, folder, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = str(tmp_path / name)
        stage(spark, docs, folder).write.parquet(out)
        after = spark.read.parquet(out)
        assert after.columns == docs.columns and 0.5 * docs.count() < after.count() <= docs.count()
        assert after.select("doc_id").distinct().count() == after.count()
        docs = after
    assert docs.count() <= corpus_pipeline.packing(spark, docs, folder).count()


def test_stages_take_odd_rows(spark):
    docs = odd_docs(spark)
    for _, stage in corpus_pipeline.STAGES:
        stage(spark, docs, f"{data_dir()}/sf0.001").count()
        stage(spark, docs.limit(0), f"{data_dir()}/sf0.001").count()


def test_stages_take_columns_named_like_their_own(spark):
    docs = odd_docs(spark).selectExpr("*", "'a' _id", "'b' _content", "'c' _lines", "'d' _dropped", "'e' __id")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, f"{data_dir()}/sf0.001").columns == docs.columns
