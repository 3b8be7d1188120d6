"""The small golden corpus, record edge cases and score vectors."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from collospark.functions.scoring import direct_llr, stable_llr
from collospark.operators.ranking import top_collocations
from collospark.plans.pipeline import count_corpus, extract_collocations
from collospark.sources.records import load_bigrams, load_unigrams, rejected_records, read_stopwords
from tests.corpus import GOLDEN_TOP, golden, record_lines, stopword_lines


def _close(a: float, b: float) -> bool:
    return abs(a - b) <= 1e-6 * max(1.0, abs(b))


def test_golden_top_collocations(spark):
    uni, big, stop = golden(spark)
    rows = sorted(tuple(r) for r in extract_collocations(uni, big, stop).collect())
    assert [r[:4] for r in rows] == [r[:4] for r in GOLDEN_TOP]
    for got, want in zip(rows, GOLDEN_TOP):
        assert _close(got[4], want[4]), (got, want)


def test_golden_counts(spark):
    uni, big, stop = golden(spark)
    counts = count_corpus(uni, big, stop)
    totals = {r["decade"]: r["n"] for r in counts.totals.collect()}
    assert totals == {199: 100, 200: 40}
    pairs = {(r["decade"], r["w1"], r["w2"]): tuple(r)[3:] for r in counts.pair_counts.collect()}
    assert pairs[(199, "new", "york")] == (10, 20, 15, 100)
    assert pairs[(199, "green", "tea")] == (2, 0, 10, 100)
    assert pairs[(199, "New", "york")] == (5, 5, 15, 100)


def test_per_decade_limit_and_ties(spark):
    uni, big, stop = golden(spark)
    top1 = sorted(tuple(r)[:4] for r in extract_collocations(uni, big, stop, k=1).collect())
    assert top1 == [(199, 1, "New", "york"), (200, 1, "ice", "cream")]


def test_limit_is_per_decade_not_shared(spark):
    # 150 made-up pairs in each of three decades; each decade keeps 100.
    rows = [(d, f"a{i:03d}", f"b{i:03d}", float(i)) for d in (166, 168, 200) for i in range(150)]
    scores = spark.createDataFrame(rows, "decade int, w1 string, w2 string, llr double")
    kept = top_collocations(scores, 100).groupBy("decade").count().collect()
    assert {r["decade"]: r["count"] for r in kept} == {166: 100, 168: 100, 200: 100}


EDGE_CASES = [
    (1, "tea\t1995\t3\t1\t1\t", None),
    (1, "tea\t1995\t3\t1\t", "field_count"),
    (1, "tea\t1995\t3\t1\t1\t1", "field_count"),
    (1, "tea\t1995\t3\t\tz", None),
    (1, "tea \t1995\t3\t1\t1", None),
    (1, "\"tea\t1995\t3\t1\t1", None),
    (1, "thé\t1995\t5000000000\t1\t1", None),
    (1, "tea\t 1995\t3\t1\t1", "bad_year"),
    (1, "tea\t1995\t3.0\t1\t1", "bad_count"),
    (1, "tea\t1995\r\t3\t1\t1", "bad_year"),
    (1, "tea\t+1995\t-17\t1\t1", None),
    (1, "tea\t99999999999\t3\t1\t1", "bad_year"),
    (1, "tea\t1995\t99999999999999999999\t1\t1", "bad_count"),
    (1, "", "field_count"),
    (2, "aa bb \t1995\t3\t1\t1", None),
    (2, " bb\t1995\t3\t1\t1", None),
    (2, "aa  bb\t1995\t3\t1\t1", "token_count"),
    (2, "aa\t1995\t3\t1\t1", "token_count"),
    (2, "aa bb\t19x5\t3\t1\t1", "bad_year"),
    (2, "aa\tbb\t1995\t3\t1", "token_count"),
]


@pytest.mark.parametrize("order,line,reason", EDGE_CASES)
def test_record_edge_cases(spark, order, line, reason):
    lines = record_lines(spark, [line])
    empty = record_lines(spark, [])
    uni, big = (lines, empty) if order == 1 else (empty, lines)
    rejected = [r["reason"] for r in rejected_records(uni, big).collect()]
    loaded = (load_unigrams(uni) if order == 1 else load_bigrams(big)).count()
    assert rejected == ([] if reason is None else [reason])
    assert loaded == (1 if reason is None else 0)


def test_loaded_fields_are_untouched(spark):
    uni = record_lines(spark, ["tea \t+1995\t-17\t1\t1", "thé\t1995\t5000000000\t1\t1"])
    rows = sorted(tuple(r)[1:] for r in load_unigrams(uni).collect())
    assert rows == [("tea ", 1995, -17), ("thé", 1995, 5000000000)]
    big = record_lines(spark, [" bb\t1995\t3\t1\t1"])
    assert [tuple(r)[1:3] for r in load_bigrams(big).collect()] == [("", "bb")]


def test_stopword_file_rules(spark):
    # A made-up stop-word file: BOM on line 1, CRLF and LF endings, a blank line,
    # a repeated entry, a trailing space and a capital.
    stop = stopword_lines(spark, "\ufeffthe\r\nof\r\nof\nAb\r\nab \r\n\r\nx")
    words = sorted(r["word"] for r in read_stopwords(stop).collect())
    assert words == ["", "Ab", "ab ", "of", "the", "x"]


SCORE_VECTORS = [
    (10, 20, 15, 100, 19.409265, 19.409265),
    (10, 15, 20, 100, 19.409265, 19.409265),
    (2, 20, 10, 100, 0.0, 0.0),
    (5, 5, 5, 100, 39.703049, 39.703049),
    (1, 40, 40, 100, 47.556189, 47.556189),
    (5, 10, 10, 10, 0.0, 0.0),
    (20, 42, 20, 14307668, 521.093839, 521.093839),
    (150, 12593, 932, 14307668, 1291.319057, 0.0),
    (500000, 2000000, 800000, 1000000000, 5293711.920280, 0.0),
    (100000000, 4000000000, 5000000000, 300000000000, 14939193.652884, 0.0),
]


def test_score_vectors(spark):
    df = spark.createDataFrame([v[:4] for v in SCORE_VECTORS], "c12 long, c1 long, c2 long, n long")
    got = df.select(stable_llr("c12", "c1", "c2", "n").alias("s"),
                    direct_llr("c12", "c1", "c2", "n").alias("d")).collect()
    for row, vec in zip(got, SCORE_VECTORS):
        assert _close(row["s"], vec[4]), (vec, row)
        assert _close(row["d"], vec[5]), (vec, row)


def test_stable_score_never_negative_or_missing(spark):
    rows = [(c12, c1, c2, n) for c12 in (0, 1, 7) for c1 in (0, 1, 9) for c2 in (0, 3, 9) for n in (0, 5, 20)]
    df = spark.createDataFrame(rows, "c12 long, c1 long, c2 long, n long")
    for r in df.select(stable_llr("c12", "c1", "c2", "n").alias("s")).collect():
        assert r["s"] is not None and r["s"] >= 0 and math.isfinite(r["s"])


def test_stable_score_symmetric_in_word_counts(spark):
    rows = [(3, 40, 17, 1000), (1, 2, 900, 1000), (50, 60, 70, 10 ** 9)]
    df = spark.createDataFrame(rows, "c12 long, c1 long, c2 long, n long")
    a = df.select(stable_llr("c12", "c1", "c2", "n")).collect()
    b = df.select(stable_llr("c12", "c2", "c1", "n")).collect()
    for x, y in zip(a, b):
        assert _close(x[0], y[0])


def test_direct_and_stable_agree_clear_of_underflow(spark):
    rows = [(3, 40, 17, 1000), (10, 20, 15, 100), (12, 30, 25, 5000)]
    df = spark.createDataFrame(rows, "c12 long, c1 long, c2 long, n long")
    for r in df.select(stable_llr("c12", "c1", "c2", "n").alias("s"),
                       direct_llr("c12", "c1", "c2", "n").alias("d")).collect():
        assert abs(r["s"] - r["d"]) <= 1e-6 * max(1.0, r["s"])


def test_decade_truncates_toward_zero(spark):
    from collospark.functions.parsing import decade_of
    df = spark.createDataFrame([(1999,), (2000,), (-15,), (5,)], "year int")
    assert [r[0] for r in df.select(decade_of(F.col("year"))).collect()] == [199, 200, -1, 0]


def test_strict_loading_fails_on_a_malformed_record(spark):
    good = record_lines(spark, ["tea\t1995\t3\t1\t1"])
    assert load_unigrams(good, strict=True).count() == 1
    bad = record_lines(spark, ["tea\t1995\t3\t1\t1", "tea\t19x5\t3\t1\t1"])
    with pytest.raises(Exception, match="malformed record"):
        load_unigrams(bad, strict=True).collect()


def test_length_can_count_like_java(spark):
    from collospark.operators.filters import filter_unigrams
    # A lone emoji is one code point but two UTF-16 units.
    uni = load_unigrams(record_lines(spark, ["\U0001F600\t1995\t3\t1\t1", "ab\t1995\t3\t1\t1"]))
    stop = read_stopwords(stopword_lines(spark, "the\n"))
    assert filter_unigrams(uni, stop).count() == 1
    assert filter_unigrams(uni, stop, length_unit="utf16").count() == 2
