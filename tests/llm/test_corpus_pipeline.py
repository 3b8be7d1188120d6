"""The whole corpus pipeline over the smallest tables."""

from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import data_dir
from tests.llm.texts import documents


def test_stages_take_effect(spark):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids = corpus_pipeline.run(spark, folder).cache()
    assert 0 < ids.count() < docs.count()
    assert ids.where(~F.col("decodes_exactly")).count() == 0
    items = [r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    leaked = {r.doc_id for r in docs.collect() if any(item in r.text for item in items)}
    assert leaked and not leaked & {r.doc_id for r in ids.select("doc_id").collect()}


def test_rows_are_removed_one_by_one_whatever_their_ids(spark, tmp_path):
    """Made-up texts with missing and repeated ids."""
    one, two, three, item = (" ".join(f"{name}{n}" for n in range(30)) for name in ("one", "two", "three", "item"))
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    def left(stage, texts, ids):
        docs = documents(spark, texts, ids).withColumn("row_key", F.monotonically_increasing_id())
        return sorted((str(r.doc_id), r.text) for r in stage(spark, docs, str(tmp_path)).collect())

    assert left(corpus_pipeline.drop_benchmark_leaks, [one, f"{two} {item}", f"{three} {item}", two],
                [7, 7, None, None]) == [("7", one), ("None", two)]
    assert left(corpus_pipeline.drop_near_copies, [one, one, two, three, two, two],
                [None, None, 9, 9, 4, None]) == [("4", two), ("9", three), ("None", one)]
