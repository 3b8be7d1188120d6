"""Batch upserts and daily publishing on small made-up batches."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from collospark.plans.incremental import (CollocationPublisher, CountStore, incremental_collocations,
                                          merge_pair_counts, merge_word_counts, seed_pair_store,
                                          seed_word_store)
from collospark.plans.pipeline import extract_collocations
from tests.corpus import GOLDEN_BIGRAMS, GOLDEN_UNIGRAMS, golden, record_lines, stopword_lines

UTC = dt.timezone.utc


def _days(n):
    return [dt.datetime(2026, 3, 1 + i % 5, 23, 30, tzinfo=UTC) for i in range(n)]


def test_rerunning_a_word_batch_adds_nothing(spark):
    store = CountStore(spark, tempfile.mkdtemp(prefix="store-"))
    stored = spark.createDataFrame([(199, "new", 3, 50), (199, "york", 1, 40), (200, "tea", 4, 9)],
                                   "decade int, word string, c long, n long")
    seed_word_store(store, stored)
    landed = [dt.datetime(2026, 3, 20, tzinfo=UTC)] * 3 + [dt.datetime(2026, 3, 1, tzinfo=UTC)]
    lines = record_lines(spark, ["new\t1991\t2\t1\t1", "fresh\t1992\t5\t1\t1", "x\t1993\t9\t1\t1",
                                 "old\t1994\t7\t1\t1"], landed=landed)
    stop = stopword_lines(spark, "the\n")
    once = sorted(tuple(r) for r in merge_word_counts(store, lines, stop).collect())
    twice = sorted(tuple(r) for r in merge_word_counts(store, lines, stop).collect())
    assert once == twice == [(199, "fresh", 5, 57), (199, "new", 5, 57), (199, "york", 1, 57),
                             (200, "tea", 4, 9)]


def test_rerunning_a_pair_batch_adds_nothing(spark):
    store = CountStore(spark, tempfile.mkdtemp(prefix="store-"))
    seed_pair_store(store, spark.createDataFrame([(199, "new", "york", 3)], "decade int, w1 string, w2 string, c12 long"))
    landed = [dt.datetime(2026, 3, 20, tzinfo=UTC)] * 2
    lines = record_lines(spark, ["new york\t1991\t2\t1\t1", "red wine\t2001\t1\t1\t1"], landed=landed)
    stop = stopword_lines(spark, "the\n")
    merge_pair_counts(store, lines, stop)
    again = sorted(tuple(r) for r in merge_pair_counts(store, lines, stop).collect())
    assert again == [(199, "new", "york", 5), (200, "red", "wine", 1)]


def test_daily_batches_end_at_the_whole_result(spark):
    uni = record_lines(spark, GOLDEN_UNIGRAMS, landed=_days(len(GOLDEN_UNIGRAMS)))
    big = record_lines(spark, GOLDEN_BIGRAMS, 1000, landed=_days(len(GOLDEN_BIGRAMS)))
    _, _, stop = golden(spark)
    publisher = CollocationPublisher(spark, tempfile.mkdtemp(prefix="publish-"))
    got = sorted(tuple(r) for r in incremental_collocations(publisher, uni, big, stop).collect())
    want = sorted(tuple(r) for r in extract_collocations(uni, big, stop).collect())
    assert [g[:4] for g in got] == [w[:4] for w in want]


def test_replayed_batch_is_added_once(spark):
    uni, big, stop = golden(spark)
    publisher = CollocationPublisher(spark, tempfile.mkdtemp(prefix="publish-"))
    publisher.add_batch(uni, big, stop, batch="b1")
    publisher.add_batch(uni, big, stop, batch="b1")
    got = sorted(tuple(r)[:4] for r in publisher.published().collect())
    want = sorted(tuple(r)[:4] for r in extract_collocations(uni, big, stop).collect())
    assert got == want


def test_withdrawn_files_leave_no_trace(spark):
    """In any order, twice, before late records and after a fold."""
    _, _, stop = golden(spark)
    files = {"a": (GOLDEN_UNIGRAMS[:10], GOLDEN_BIGRAMS[:11]), "b": (GOLDEN_UNIGRAMS[10:], GOLDEN_BIGRAMS[11:]),
             "c": (["lone\t1850\t9\t1\t1"], ["lone word\t1850\t3\t1\t1"])}
    tables = {name: (record_lines(spark, uni, 100 * i, name), record_lines(spark, big, 1000 + 100 * i, name))
              for i, (name, (uni, big)) in enumerate(files.items())}
    uni, big = (tables["a"][i].union(tables["b"][i]).union(tables["c"][i]) for i in (0, 1))
    kept = sorted(map(tuple, extract_collocations(*tables["a"], stop).collect()))
    for order in (["b", "c", "b", "no such file"], ["c", "b"]):
        publisher = CollocationPublisher(spark, tempfile.mkdtemp(prefix="withdraw-"))
        publisher.add_batch(uni, big, stop)
        assert {r.decade for r in publisher.published().collect()} == {185, 199, 200}
        for name in order:
            publisher.withdraw([name])
        assert sorted(map(tuple, publisher.published().collect())) == kept
        publisher.store.fold()
        publisher.add_batch(record_lines(spark, ["late\t2001\t4\t1\t1"], 5000, "b"), big.limit(0), stop)
        assert sorted(map(tuple, publisher.published().collect())) == kept


def test_reading_some_decades_skips_the_folders_of_others(spark):
    uni, big, stop = golden(spark)
    publisher = CollocationPublisher(spark, tempfile.mkdtemp(prefix="prune-"))
    publisher.add_batch(uni, big, stop)
    plan = publisher.store.counts("pairs", [199])._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "decade" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_every_day_has_a_report_of_the_decades_it_touched(spark):
    uni = record_lines(spark, GOLDEN_UNIGRAMS, landed=_days(len(GOLDEN_UNIGRAMS)))
    big = record_lines(spark, GOLDEN_BIGRAMS, 1000, landed=_days(len(GOLDEN_BIGRAMS)))
    _, _, stop = golden(spark)
    publisher = CollocationPublisher(spark, tempfile.mkdtemp(prefix="daily-"))
    incremental_collocations(publisher, uni, big, stop)
    batches = [name for name in publisher.store.batches() if "-fold-" not in name]
    reports = sorted(os.listdir(publisher.reports))
    assert len(batches) == len(reports) == 5
    for day, (batch, report) in enumerate(zip(batches, reports), 1):
        until = dt.datetime(2026, 3, day + 1, tzinfo=UTC)
        touched = publisher.store.touched(batch)
        want = extract_collocations(uni.where(uni.landed_at < until), big.where(big.landed_at < until), stop)
        got = spark.read.schema("decade int, rank int, w1 string, w2 string").parquet(f"{publisher.reports}/{report}")
        assert (sorted(tuple(r) for r in got.where("rank is not null").select("decade", "rank", "w1", "w2").collect())
                == sorted(tuple(r)[:4] for r in want.where(want.decade.isin(touched)).collect()))


def test_record_ids_are_dealt_over_tasks(spark):
    """Ids have no decade, so by decade alone one task would write them all."""
    store = CountStore(spark, tempfile.mkdtemp(prefix="ids-"))
    ids = spark.range(600_000).selectExpr("1 as `order`", "id as rec_id", "'a' as source_file",
                                          "timestamp '2026-03-20' as landed_at")
    store.merge(ids=ids)
    files = store._rows("ids").groupBy(F.input_file_name()).count().collect()
    assert sum(f["count"] for f in files) == 600_000 and max(f["count"] for f in files) < 400_000
