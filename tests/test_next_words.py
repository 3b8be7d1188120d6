"""Next-word suggestions equal those found by scoring every word after every context."""

from __future__ import annotations

import random
import re

from collospark import queries
from collospark.operators.next_words import next_words
from tests.conftest import data_dir, duck_views


def _by_brute_force(words: dict[str, int], sequences: dict[tuple[str, ...], int], k: int) -> set[tuple]:
    """Every word scored after every context, following the definition."""
    followers: dict[tuple[str, ...], dict[str, int]] = {(): words}
    for seq, n in sequences.items():
        followers.setdefault(seq[:-1], {})[seq[-1]] = n

    totals = {context: sum(seen.values()) for context, seen in followers.items()}

    def score(context, word):
        seen = followers.get(context, {})
        if word in seen:
            return seen[word] / totals[context], len(context)
        if not context:
            return None
        shorter = score(context[1:], word)
        return shorter and (0.4 * shorter[0], shorter[1])

    vocabulary = set(words) | {seq[-1] for seq in sequences}
    rows = set()
    for context in followers:
        scored = [(w, s) for w in vocabulary if context and (s := score(context, w))]
        scored.sort(key=lambda x: (-round(x[1][0], 12), x[0]))
        rows |= {(" ".join(context), i + 1, w, round(s, 12), left) for i, (w, (s, left)) in enumerate(scored[:k])}
    return rows


def _check(spark, words, sequences, k=5):
    found = next_words(spark.createDataFrame(list(words.items()), "word string, n bigint"),
                       spark.createDataFrame([(list(s), n) for s, n in sequences.items()], "words array<string>, n bigint"), k)
    rows = [(r.context, r["rank"], r.word, round(r.score, 12), r.context_words) for r in found.collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == _by_brute_force(words, sequences, k)


def test_suggestions_equal_brute_force(spark):
    pick = random.Random(3)
    vocabulary = [f"w{i}" for i in range(40)]
    common = [1 / (i + 1) for i in range(40)]
    words = {w: pick.choice([1, 2, 2, 5, 90]) for w in vocabulary[:35]}
    # "w0" is followed by nearly every word, so much of the shorter ranking is hidden.
    sequences = {("w0", w): 1 + i % 3 for i, w in enumerate(vocabulary[:33])}
    for _ in range(400):
        size = pick.choice([2, 3, 3, 4])
        sequences[tuple(pick.choices(vocabulary, common, k=size))] = pick.choice([1, 1, 2, 7])
    _check(spark, words, sequences)
    _check(spark, words, sequences, k=1)


def test_contexts_without_shorter_ones_and_empty_tables(spark):
    _check(spark, {"a": 2, "b": 2}, {("x", "y", "z", "q"): 3})
    _check(spark, {}, {("x", "y"): 3, ("y", "x"): 1})
    _check(spark, {"a": 1}, {})


def _counted(lines: list[str], size: int) -> dict[tuple[str, ...], int]:
    """Occurrences of every sequence in well-formed records of ``size`` words."""
    counts: dict[tuple[str, ...], int] = {}
    for line in lines:
        fields = line.rstrip("\t").split("\t")
        words = fields[0].split(" ") if size == 1 else fields[0].rstrip(" ").split(" ")
        numbers = [re.fullmatch("[+-]?[0-9]+", x, re.ASCII) for x in fields[1:3]]
        if len(fields) != 5 or len(words) != size or "" in words or not all(numbers):
            continue
        year, n = int(fields[1]), int(fields[2])
        if -2**31 <= year < 2**31 and -2**63 <= n < 2**63:
            counts[tuple(words)] = counts.get(tuple(words), 0) + n
    return {words: n for words, n in counts.items() if n > 0}


def test_suggestions_of_a_corpus_equal_brute_force(spark):
    con = duck_views("sf0.001")
    words, *longer = (_counted([line for (line,) in con.execute(f"SELECT line FROM {name}_lines").fetchall()], size)
                      for size, name in enumerate(("unigram", "bigram", "trigram", "fourgram"), 1))
    expected = _by_brute_force({w: n for (w,), n in words.items()}, {s: n for counts in longer for s, n in counts.items()}, 5)
    found = queries.next_word_suggestions(spark, data_dir("sf0.001")).collect()
    assert {(r.context, r["rank"], r.word, round(r.score, 12), r.context_words) for r in found} == expected
    assert len(found) == len(expected)
