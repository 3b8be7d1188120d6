"""Stops at awkward moments, changed parameters and inputs, and records that land later."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from collospark.operators.analysis import zipf_fit
from collospark.operators.ingest_reports import late_delivery_report
from collospark.plans import jobs
from collospark.plans.incremental import (CollocationPublisher, CountStore, incremental_collocations,
                                          merge_pair_counts, merge_word_counts)
from collospark.plans.ingest import convert_corpus
from collospark.plans.pipeline import extract_collocations
from collospark.sources.records import read_ngram_lines, read_stopword_file, read_stopwords
from collospark.sources.stages import read_mixed_stages
from collospark.streaming import jobs as streams
from tests.corpus import GOLDEN_BIGRAMS, GOLDEN_UNIGRAMS, golden, record_lines, stopword_lines


class Stopped(Exception):
    """Stands for a job that was killed."""


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="collospark-test-")


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def write_inputs(spark, scratch):
    uni, big, stop = golden(spark)
    paths = [os.path.join(scratch, f"{name}.parquet") for name in ("stop", "uni", "big")]
    for df, path in zip((stop, uni, big), paths):
        df.write.parquet(path)
    return paths


def test_word_counts_of_an_earlier_job_are_found_in_its_output(spark, scratch):
    stop, uni, big = write_inputs(spark, scratch)
    top = jobs.run_collocation_job(spark, stop, uni, big, f"{scratch}/whole")
    text = f"{scratch}/bigrams.txt"
    with open(text, "w", encoding="utf-8") as file:
        file.write("\n".join(GOLDEN_BIGRAMS))
    words = f"{scratch}/whole/unigram_counts"
    again = jobs.resume_from_word_count_folder(spark, words, text, stop, f"{scratch}/again", input_format="text")
    assert rows(again) == rows(top) and any(r.llr > 0 for r in top.collect())


def test_missing_unfinished_or_empty_word_counts_are_errors(spark, scratch):
    stop, _, big = write_inputs(spark, scratch)
    os.makedirs(f"{scratch}/unfinished/attempt-x-1")
    for folder in ("missing", "unfinished"):
        with pytest.raises(FileNotFoundError):
            jobs.resume_from_word_count_folder(spark, f"{scratch}/{folder}", big, stop, f"{scratch}/out")
    spark.createDataFrame([], "value string").write.text(f"{scratch}/empty")
    with pytest.raises(ValueError, match="no word"):
        jobs.resume_from_word_count_folder(spark, f"{scratch}/empty", big, stop, f"{scratch}/out")


def test_resuming_redoes_what_changed(spark, scratch):
    stop, uni, big = write_inputs(spark, scratch)
    out = f"{scratch}/out"
    jobs.run_collocation_job(spark, stop, uni, big, out)
    counted = os.listdir(f"{out}/unigram_counts")
    best = jobs.run_collocation_job(spark, stop, uni, big, out, k=1, resume=True)
    report = spark.read.text(jobs.newest_attempt(spark, f"{out}/report"))
    assert report.count() == best.count() == 2
    assert os.listdir(f"{out}/unigram_counts") == counted
    direct = jobs.run_collocation_job(spark, stop, uni, big, out, method="direct", resume=True)
    uni_df, big_df, stop_df = golden(spark)
    assert rows(direct) == rows(extract_collocations(uni_df, big_df, stop_df, method="direct"))
    record_lines(spark, ["new york\t1991\t500\t1\t1"], 9000).write.mode("append").parquet(big)
    changed = jobs.run_collocation_job(spark, stop, uni, big, out, resume=True)
    assert rows(changed) == rows(extract_collocations(uni_df, spark.read.parquet(big), stop_df))


@pytest.mark.parametrize("merge, order, line", [(merge_word_counts, 1, "tea\t1991\t5\t1\t1"),
                                                (merge_pair_counts, 2, "red tea\t1991\t5\t1\t1")])
def test_a_merge_stopped_before_its_commit_leaves_nothing(spark, scratch, merge, order, line):
    store, stop = CountStore(spark, scratch), stopword_lines(spark, "the\n")
    lines = record_lines(spark, [line], landed=[dt.datetime(2026, 3, 20, tzinfo=dt.timezone.utc)])
    merge(store, lines, stop)
    # A made-up stop before the commit: the files lie there, the success marker does not.
    os.remove(f"{scratch}/{store.batches()[0]}/_SUCCESS")
    assert not store.batches()
    once = rows(merge(CountStore(spark, scratch), lines, stop))
    assert once == rows(merge(store, lines, stop)) and once[0][-1] == 5


def test_days_and_late_records_land_after_the_first_call(spark, scratch, monkeypatch):
    monkeypatch.setattr(CountStore, "FOLD_AFTER", 2)
    uni, big, stop = golden(spark)
    days = [dt.datetime(2026, 3, 1 + i % 3, tzinfo=dt.timezone.utc) for i in range(len(GOLDEN_BIGRAMS))]
    big = record_lines(spark, GOLDEN_BIGRAMS, 1000, landed=days).persist()
    publisher = CollocationPublisher(spark, scratch)
    incremental_collocations(publisher, uni, big.where("rec_id % 2 = 0"), stop)

    def stopped(self):
        raise Stopped

    with monkeypatch.context() as patch:
        patch.setattr(CollocationPublisher, "publish", stopped)
        with pytest.raises(Stopped):
            incremental_collocations(publisher, uni, big, stop)
    got = incremental_collocations(CollocationPublisher(spark, scratch), uni, big, stop)
    assert rows(got.drop("llr")) == rows(extract_collocations(uni, big, stop).drop("llr"))


def replay_last_epoch(checkpoint):
    """Forget that the last epoch was finished, as a stop between the sink's write and Spark's log leaves it."""
    commits = os.path.join(checkpoint, "commits")
    last = max(n for n in os.listdir(commits) if n.isdigit())
    for name in (last, f".{last}.crc"):
        os.remove(os.path.join(commits, name))


@pytest.mark.parametrize("job", ["totals", "pairs", "monitor", "first", "collocations"])
def test_streams_survive_a_stop_in_mid_epoch(spark, scratch, job):
    uni, big, stop = golden(spark)
    uni.write.parquet(f"{scratch}/uni/1")
    big.write.parquet(f"{scratch}/big/1")

    def run(checkpoint):
        u, b = (streams.record_stream(spark, f"{scratch}/{name}/*") for name in ("uni", "big"))
        out = f"{scratch}/out"
        log = {"totals": lambda: streams.decade_totals_stream(u, stop, out, checkpoint),
               "pairs": lambda: streams.pair_counts_stream(b, stop, out, checkpoint),
               "monitor": lambda: streams.landing_monitor_stream(u, b, out, checkpoint),
               "first": lambda: streams.first_deliveries_stream(u, b, out, checkpoint),
               "collocations": lambda: streams.collocations_stream(u, b, stop, out, checkpoint)}[job]()
        return rows(log.published() if job == "collocations" else log.read())

    checkpoint = f"{scratch}/checkpoint"
    once = run(checkpoint)
    replay_last_epoch(checkpoint)
    assert run(checkpoint) == once
    with pytest.raises(ValueError, match="belongs to another checkpoint"):
        run(f"{scratch}/other")


def test_file_count_does_not_follow_the_number_of_tasks(spark, scratch):
    uni, big, _ = golden(spark)
    convert_corpus(uni.repartition(12), big.repartition(12), f"{scratch}/corpus")
    folders = [d for d, _, names in os.walk(f"{scratch}/corpus/corpus") if any(n.endswith(".parquet") for n in names)]
    files = [n for d in folders for n in os.listdir(d) if n.endswith(".parquet")]
    assert len(files) == len(folders)


def test_late_deliveries_never_gather_a_file(spark):
    uni, big, _ = golden(spark)
    plan = late_delivery_report(uni, big)._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in plan.splitlines() if "hashpartitioning(order" in line]
    assert exchanges and "_bucket" in plan


def test_equal_counts_have_a_flat_fit(spark):
    words = spark.range(1, 54, 1, 4).select(F.lit(199).alias("decade"), F.col("id").alias("rank"), F.lit(7).alias("c"))
    fit = zipf_fit(words).first()
    assert (fit.slope, fit.r2) == (0.0, None)


def test_stop_lists_in_several_files(spark, scratch):
    for name, text in (("a", "﻿the\r\nof\r\n"), ("b", "﻿and\nto")):
        with open(f"{scratch}/{name}.txt", "w", encoding="utf-8", newline="") as file:
            file.write(text)
    assert rows(read_stopwords(read_stopword_file(spark, scratch))) == [("and",), ("of",), ("the",), ("to",)]


def test_star_rows_have_no_pair_count(spark):
    line = spark.createDataFrame([(1, "bigram_counts", "part-0", "tea\t*\t199\t0\t0\t5")],
                                 "row_id bigint, stage string, part_file string, line string")
    assert read_mixed_stages(line).first().c12 is None


def test_sequence_files_never_pass_through_python(spark, scratch):
    spark.sparkContext.parallelize(list(enumerate(GOLDEN_UNIGRAMS)), 2).saveAsSequenceFile(f"{scratch}/seq")
    lines = read_ngram_lines(spark, f"{scratch}/seq", "sequencefile")
    assert "Python" not in lines._jdf.queryExecution().toString()
    assert sorted(r.line for r in lines.collect()) == sorted(GOLDEN_UNIGRAMS)
