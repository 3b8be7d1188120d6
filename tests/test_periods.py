"""Language periods equal a plain agglomeration."""

from __future__ import annotations

import math
import random

from collospark import queries
from collospark.operators.periods import language_periods
from tests.conftest import data_dir


def _plain_periods(rows: list[tuple[int, str, int]]) -> list[tuple]:
    periods = []
    for decade in sorted({d for d, _, c in rows if c > 0}):
        periods.append((decade, decade, {w: c for d, w, c in rows if d == decade and c > 0}))

    def distance(a, b):
        a, b = ({w: math.log(1 + c) for w, c in p[2].items()} for p in (a, b))
        lengths = math.sqrt(sum(x * x for x in a.values())) * math.sqrt(sum(x * x for x in b.values()))
        return 1 - sum(x * b.get(w, 0) for w, x in a.items()) / lengths

    steps = []
    while len(periods) > 1:
        near = [round(distance(a, b), 9) for a, b in zip(periods, periods[1:])]
        at = near.index(min(near))
        a, b = periods[at:at + 2]
        both = {w: a[2].get(w, 0) + b[2].get(w, 0) for w in a[2].keys() | b[2].keys()}
        steps.append((len(steps) + 1, a[0], b[0], b[1], near[at]))
        periods[at:at + 2] = [(a[0], b[1], both)]
    return steps


def _found(words) -> list[tuple]:
    return [(*r[:4], abs(round(r.distance, 9))) for r in language_periods(words).orderBy("step").collect()]


def test_periods_of_a_small_corpus(spark):
    pick = random.Random(5)
    rows = [(d, f"w{i}", pick.randint(-2, 40)) for d in (-3, 150, 151, 155, 156, 157, 199) for i in range(12) if pick.random() < 0.6]
    rows += [(160, "alone", 4), (161, "w1", 0), (162, "twin", 3), (163, "twin", 3), (164, "twin", 3)]
    schema = "decade int, word string, c bigint"
    expected = [(*s[:4], abs(s[4])) for s in _plain_periods(rows)]
    assert _found(spark.createDataFrame(rows, schema)) == expected
    assert _found(spark.createDataFrame([(150, "one", 3)], schema)) == []
    assert _found(spark.createDataFrame([], schema)) == []


def test_every_decade_but_the_first_begins_a_later_part_once(spark):
    counts = queries.unigram_counts(spark, data_dir("sf0.001"))
    decades = sorted(r.decade for r in counts.where("c > 0").select("decade").distinct().collect())
    steps = queries.language_periods(spark, data_dir("sf0.001")).collect()
    assert sorted(r.split_decade for r in steps) == decades[1:]
