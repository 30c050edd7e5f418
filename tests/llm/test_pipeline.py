"""The corpus pipeline from documents to packed sequences."""

import corpus_pipeline
from tests.conftest import data_dir


def test_stages_keep_the_columns_and_shrink_the_corpus(spark):
    folder = data_dir("sf0.001")
    docs = rows = spark.read.parquet(f"{folder}/documents.parquet")
    count = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        rows = stage(spark, rows, folder).cache()
        assert rows.columns == docs.columns and 0 < rows.count() <= count
        count = rows.count()
    packed = corpus_pipeline.run(spark, folder)
    assert packed.select("doc_id").distinct().count() == count


def test_stages_leave_no_shuffle_files(spark, monkeypatch):
    def shuffle_files():
        disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        return {f for f in disk.getAllFiles().mkString("\n").split("\n") if "shuffle_" in f}

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("dealt", lambda spark, rows, folder: rows.repartition(3, "doc_id"))])
    before = shuffle_files()
    packed = corpus_pipeline.run(spark, data_dir("sf0.001"))
    assert not shuffle_files() - before
    assert packed.count()
