"""Plan shape and invariants of the analysis on the sf0.01 tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from collospark.operators.ingest_reports import drop_redelivered_records
from collospark.operators.ranking import rank_pairs, top_collocations
from collospark.plans.pipeline import collocations_from_counts, count_corpus, extract_collocations
from collospark.tables import CorpusTables
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def tables(spark):
    return CorpusTables(spark, data_dir("sf0.01"))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan_has_group_limit_and_no_python_or_cartesian(tables):
    df = extract_collocations(tables.unigram_lines, tables.bigram_lines, tables.stopword_lines)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in optimized or "WindowGroupLimit" in plan
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan


def test_record_scan_reads_only_the_line(tables):
    df = extract_collocations(tables.unigram_lines, tables.bigram_lines, tables.stopword_lines)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<line:string>" in text or "struct<line:string>" in str(df._jdf.queryExecution().toString())


def test_word_counts_add_up_to_decade_totals(tables):
    counts = count_corpus(tables.unigram_lines, tables.bigram_lines, tables.stopword_lines)
    summed = counts.words.groupBy("decade").agg(F.sum("c").alias("s"))
    diff = summed.join(counts.totals, "decade", "full").where(F.col("s") != F.col("n")).count()
    assert diff == 0


def test_joins_keep_every_pair(tables):
    counts = count_corpus(tables.unigram_lines, tables.bigram_lines, tables.stopword_lines)
    assert counts.pair_counts.count() == counts.pairs.count()


def test_result_does_not_depend_on_partition_count(spark, tables):
    def run():
        df = extract_collocations(tables.unigram_lines, tables.bigram_lines, tables.stopword_lines)
        return sorted((r["decade"], r["rank"], r["w1"], r["w2"]) for r in df.collect())
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        three = run()
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        seventeen = run()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert three == seventeen


def test_finishing_from_counts_equals_whole_run(tables):
    counts = count_corpus(tables.unigram_lines, tables.bigram_lines, tables.stopword_lines)
    whole = extract_collocations(tables.unigram_lines, tables.bigram_lines, tables.stopword_lines)
    finished = collocations_from_counts(counts.words, counts.pairs)
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, finished.collect()))


def test_full_ranking_agrees_with_top_k(tables):
    counts = count_corpus(tables.unigram_lines, tables.bigram_lines, tables.stopword_lines)
    scores = counts.scores()
    ranked = rank_pairs(scores)
    assert ranked.count() == scores.count()
    gaps = (ranked.groupBy("decade").agg(F.count(F.lit(1)).alias("k"), F.max("rank").alias("m"),
                                         F.min("rank").alias("lo"))
            .where((F.col("k") != F.col("m")) | (F.col("lo") != 1)).count())
    assert gaps == 0
    top = sorted(map(tuple, top_collocations(scores).collect()))
    cut = sorted(map(tuple, ranked.where(F.col("rank") <= 100).collect()))
    assert top == cut


def test_full_ranking_spreads_a_hot_decade(spark):
    # One made-up decade holding most pairs must still be ranked by many tasks.
    rows = [(200 if i % 10 else 199, f"w{i % 997}", f"v{i}", float(i % 313)) for i in range(20000)]
    scores = spark.createDataFrame(rows, "decade int, w1 string, w2 string, llr double")
    ranked = rank_pairs(scores)
    expected = (scores.withColumn("_s", F.round("llr", 6))
                .orderBy("decade", F.col("_s").desc(), "w1", "w2").collect())
    got = ranked.orderBy("decade", "rank").collect()
    assert [(r["decade"], r["w1"], r["w2"]) for r in got] == [(r["decade"], r["w1"], r["w2"]) for r in expected]


def test_first_deliveries_are_found_without_sorting_lines(spark):
    early, late = dt.datetime(1960, 3, 1), dt.datetime(2026, 3, 1)
    largest = 2**63 - 1
    rows = [(7, "f", "tie", late), (3, "f", "tie", late), (9, "f", "time", early), (1, "f", "time", late),
            (5, "f", "no time", None), (2, "f", "no time", early), (None, "f", "no id", early), (4, "f", "no id", early),
            (largest, "f", "far", early), (largest - 1, "f", "far", early), (8, None, None, None), (6, None, None, None)]
    lines = spark.createDataFrame(rows, "rec_id bigint, source_file string, line string, landed_at timestamp")
    kept = drop_redelivered_records(lines, lines.limit(0))
    assert "SortAggregate" not in _plan(kept)
    assert {r.line: (r.rec_id, r.landed_at, r.copies) for r in kept.collect()} == {
        "tie": (3, late, 2), "time": (9, early, 2), "no time": (5, None, 2), "no id": (None, early, 2),
        "far": (largest - 1, early, 2), None: (6, None, 2)}
