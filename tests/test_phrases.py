"""Planted phrases grow round by round, and rounds end by themselves."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from collospark import queries
from collospark.operators.phrases import merge_phrases, sequence_counts
from tests.conftest import data_dir
from tests.corpus import record_lines


def _corpus(spark):
    """Sequences counted in a made-up text that repeats two phrases among random words."""
    pick = random.Random(4)
    words = [f"w{i}" for i in range(40)]
    text = []
    for _ in range(3000):
        text += pick.choices(words, k=5)
        text += pick.choice([["new", "york", "city"], ["once", "upon", "a", "time"], [], []])
    counts = {size: {} for size in (1, 2, 3, 4)}
    for size, found in counts.items():
        for i in range(len(text) - size + 1):
            gram = " ".join(text[i:i + size])
            found[gram] = found.get(gram, 0) + 1
    lines = {size: record_lines(spark, [f"{gram}\t1990\t{n}\t1\t1" for gram, n in found.items()] + ["broken\t1990\t7"])
             for size, found in counts.items() if size > 1}
    return spark.createDataFrame(list(counts[1].items()), "word string, n bigint"), sequence_counts(lines)


def test_planted_phrases_of_three_and_four_words_are_found(spark):
    found = merge_phrases(*_corpus(spark)).collect()
    phrases = {r.phrase: r for r in found}
    assert {"new york city", "once upon a time"} <= set(phrases)
    assert phrases["new york city"].round == 2 and phrases["once upon a time"].round in (2, 3)
    assert not [r for r in found if r.phrase.startswith("w") and " w" in r.phrase and r.round > 1]
    for r in found:
        assert r.phrase == f"{r.first} {r.second}"
        assert all(" " not in part or phrases[part].round < r.round for part in (r.first, r.second))
    assert len(phrases) == len(found)


def test_a_round_without_strong_pairs_ends_the_merging(spark):
    words, sequences = _corpus(spark)
    assert merge_phrases(words, sequences, min_llr=1e12).count() == 0
    assert merge_phrases(words.limit(0), sequences).count() == 0
    assert merge_phrases(words, sequences, k=1).where(F.col("rank") > 1).count() == 0


def test_phrases_of_a_corpus(spark):
    found = queries.phrase_merging_rounds(spark, data_dir("sf0.01"))
    sizes = {r[0]: r[1] for r in found.groupBy(F.size(F.split("phrase", " "))).count().collect()}
    assert sizes.get(2, 0) > 0 and sizes.get(3, 0) + sizes.get(4, 0) > 0
