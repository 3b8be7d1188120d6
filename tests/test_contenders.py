"""Leaving out pairs that cannot be among the best, on made-up counts and batches."""

from __future__ import annotations

import random
import tempfile

import pytest
from collospark.plans.incremental import CollocationPublisher, CountStore
from collospark.plans.pipeline import extract_collocations
from tests.corpus import record_lines, stopword_lines


def test_later_batches_score_contenders_only_unless_scores_fell(spark, monkeypatch):
    names = [f"word{chr(97 + i)}" for i in range(12)]
    stop = stopword_lines(spark, "the\n")
    uni = [f"{w}\t1991\t{200 + i}\t1\t1" for i, w in enumerate(names)]
    big = [f"{a} {b}\t1991\t{3 + 9 * i}\t1\t1" for i, (a, b) in enumerate(zip(names, names[1:]))]
    # The best pairs then occur more often than their words, which scores 0.
    faulty = [f"{a} {b}\t1992\t5000\t1\t1" for a, b in zip(names[-5:], names[-4:])]
    batches = [(uni, big), (uni[:3], big[-2:]), (uni[:1], faulty)]
    publisher = CollocationPublisher(spark, tempfile.mkdtemp(prefix="contenders-"), k=3)
    monkeypatch.setattr(CollocationPublisher, "MANY_WORDS", 0)
    whole, scores = [], CountStore.scores
    monkeypatch.setattr(CountStore, "scores", lambda self, *a, **k: whole.append(1) or scores(self, *a, **k))
    all_uni, all_big, scored_whole = [], [], []
    for at, (one, two) in enumerate(batches):
        publisher.add_batch(record_lines(spark, one, 1000 * at), record_lines(spark, two, 1000 * at + 500), stop)
        all_uni, all_big = all_uni + one, all_big + two
        want = extract_collocations(record_lines(spark, all_uni), record_lines(spark, all_big, 5000), stop, k=3)
        assert ([tuple(r)[:4] for r in publisher.published().orderBy("rank").collect()]
                == [tuple(r)[:4] for r in want.orderBy("rank").collect()])
        scored_whole.append(len(whole))
    assert scored_whole == [1, 1, 2]
