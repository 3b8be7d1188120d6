"""Stage-line parsing on made-up lines: layouts, number forms, pieces and rejects."""

from __future__ import annotations

import math

import pytest

from collospark.schemas import STAGE_LINES
from collospark.sources.stages import (read_bigram_count_stage, read_decade_total_stage,
                                       read_first_joined_stage, read_mixed_stages, read_score_stage,
                                       read_unigram_count_stage, stage_line_rejects)


def _lines(spark, rows):
    return spark.createDataFrame([(i, stage, "part-r-00000", line) for i, (stage, line) in enumerate(rows)],
                                 STAGE_LINES)


SCORE_LINES = [
    ("tea\tcup\t199\t12.5\t", 12.5),
    ("tea\tcup\t199\t1.2E7\t", 1.2e7),
    ("tea\tpot\t199\t3.0E-4\t", 3.0e-4),
    ("a\tb\t200\tNaN\t", "nan"),
    ("a\tc\t200\tInfinity\t", math.inf),
    ("a\td\t200\t-Infinity\t", -math.inf),
    ("a\te\t200\t-0.5", -0.5),
    ("a\tf\t200\t+Infinity\t", None),
    ("a\tg\t200\t1.\t", None),
    ("a\th\t200\t1.2E\t", None),
    ("a\ti\t20x\t1.0\t", None),
    ("a\tj\t200", None),
    ("", None),
]


@pytest.mark.parametrize("line,value", SCORE_LINES)
def test_score_line_forms(spark, line, value):
    df = _lines(spark, [("scores", line)])
    rows = read_score_stage(df).collect()
    if value is None:
        assert rows == []
        assert len(stage_line_rejects(df).collect()) == 1
    elif value == "nan":
        assert math.isnan(rows[0]["llr"])
    else:
        assert rows[0]["llr"] == value


def test_pieces_are_added_up(spark):
    df = _lines(spark, [
        ("decade_totals", "199\t10"), ("decade_totals", "199\t5\t"), ("decade_totals", "200\t1"),
        ("unigram_counts", "tea\t*\t199\t100\t3\t1"), ("unigram_counts", "tea\t*\t199\t120\t4\t1"),
        ("unigram_counts", "tea \t*\t199\t120\t1\t1"),
        ("bigram_counts", "tea\tcup\t199\t0\t0\t2"), ("bigram_counts", "tea\tcup\t199\t0\t0\t5"),
        ("first_joined", "tea\tcup\t199\t7\t2\t100"), ("first_joined", "tea\tcup\t199\t9\t5\t90"),
    ])
    assert sorted(map(tuple, read_decade_total_stage(df).collect())) == [(199, 15), (200, 1)]
    assert sorted(map(tuple, read_unigram_count_stage(df).collect())) == [(199, "tea", 7, 120),
                                                                         (199, "tea ", 1, 120)]
    assert sorted(map(tuple, read_bigram_count_stage(df).collect())) == [(199, "tea", "cup", 7)]
    assert sorted(map(tuple, read_first_joined_stage(df).collect())) == [(199, "tea", "cup", 7, 9, 100)]


def test_reject_reasons_come_in_order(spark):
    df = _lines(spark, [
        ("unigram_counts", "tea\t*\t199\t100"),            # cut short: field_count
        ("unigram_counts", "tea\t+\t199\t100\t3\t1"),       # wrong marker
        ("unigram_counts", "tea\t*\t199\t100\t3.5\t1"),     # not a whole number
        ("bigram_counts", "tea\tcup\t199\t0\t0\t99999999999999999999"),  # beyond 64 bits
        ("decade_totals", "9999999999\t5"),                 # decade beyond 32 bits
        ("decade_totals", "199\t5"),
    ])
    reasons = sorted((r["stage"], r["reason"]) for r in stage_line_rejects(df).collect())
    assert reasons == [("bigram_counts", "bad_number"), ("decade_totals", "bad_number"),
                       ("unigram_counts", "bad_marker"), ("unigram_counts", "bad_number"),
                       ("unigram_counts", "field_count")]


def test_mixed_stages_tag_rows(spark):
    df = _lines(spark, [
        ("unigram_counts", "tea\t*\t199\t100\t3\t1"),
        ("bigram_counts", "tea\tcup\t199\t0\t0\t2"),
        ("first_joined", "tea\tcup\t199\t7\t2\t100"),
    ])
    rows = sorted(((r["kind"], r["w1"], r["w2"], r["c1"], r["c12"], r["n"])
                   for r in read_mixed_stages(df).collect()), key=str)
    assert rows == sorted([("bigram", "tea", "cup", None, 2, None), ("bigram", "tea", "cup", 7, 2, 100),
                           ("unigram", "tea", None, 3, None, 100)], key=str)
