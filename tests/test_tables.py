"""Bucketed tables look up and join by their key without moving rows."""

from __future__ import annotations

from collospark.session import new_work_dir
from collospark.sinks.tables import open_bucketed, write_bucketed


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_bucketed_tables_join_and_look_up_without_moving_rows(spark):
    path = new_work_dir(spark, "bucket-test")
    rows = spark.range(2000).selectExpr("concat('w', id % 500) AS word", "id AS place")
    table = write_bucketed(rows, "bucket_test", path, "word", ["place"], buckets=8)
    again = open_bucketed(spark, "bucket_test_again", path, rows.schema, "word", ["place"], buckets=8)
    assert sorted(again.collect()) == sorted(rows.collect()) == sorted(table.collect())
    for opened in (table, again):
        joined = opened.hint("merge").join(opened.groupBy("word").count(), "word")
        assert "Exchange" not in _plan(joined) and joined.count() == 2000
    spark.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", "false")
    try:
        assert "SelectedBucketsCount: 1 out of 8" in _plan(again.where("word = 'w7'"))
    finally:
        spark.conf.unset("spark.sql.sources.bucketing.autoBucketedScan.enabled")
        spark.sql("DROP TABLE bucket_test_again")
        spark.sql("DROP TABLE bucket_test")
