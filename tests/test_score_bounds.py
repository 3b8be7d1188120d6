"""Dropping pairs by score bounds keeps every pair that belongs to a decade's best."""

from __future__ import annotations

import random

from collospark import queries
from collospark.operators.approximate import hopeful_pairs, top_by_bounds
from collospark.operators.joins import attach_second_count
from collospark.operators.scoring import score_pairs
from tests.conftest import data_dir


def test_best_pairs_survive_on_odd_counts(spark):
    pick = random.Random(9)
    names = [f"w{i}" for i in range(60)]
    words = [(d, w, pick.choice([-1, 0, 1, 3, 20, 400, 9000])) for d in (150, 151) for w in names[:50]]
    totals = {d: sum(c for x, _, c in words if x == d) for d in (150, 151)}
    counts = {(d, w): c for d, w, c in words}
    # Some words have no count, some pairs occur more often than their words.
    pairs = [(d, a, b, pick.choice([0, 1, 1, 2, 15, 300]), counts.get((d, a), 0), totals[d])
             for d in (150, 151) for a in names for b in names if pick.random() < 0.4 or a == "w1"]
    words = spark.createDataFrame(words, "decade int, word string, c bigint")
    first = spark.createDataFrame(pairs, "decade int, w1 string, w2 string, c12 bigint, c1 bigint, n bigint")
    exact = [(r.decade, -round(r.llr, 9), r.w1, r.w2) for r in score_pairs(attach_second_count(first, words)).collect()]
    for k in (1, 7, 100, 5000):
        expected = [row for d in (150, 151) for row in sorted(r for r in exact if r[0] == d)[:k]]
        found = top_by_bounds(first, words, k).orderBy("decade", "rank").collect()
        assert [(r.decade, -r.llr, r.w1, r.w2) for r in found] == expected
    assert hopeful_pairs(first, words, 5000).count() == len(pairs)
    assert top_by_bounds(first.limit(0), words).count() == 0


def test_most_pairs_skip_the_second_join(spark):
    first, words = (getattr(queries, name)(spark, data_dir("sf0.01")) for name in ("attach_first_count", "unigram_counts"))
    assert hopeful_pairs(first, words, 10).count() < 0.5 * first.count()
