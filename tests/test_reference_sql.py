"""Each analysis against its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from collospark import queries, queries_sql
from tests.comparing import assert_same_rows
from tests.conftest import data_dir

# Number of leading key columns used to match rows; rows of the others are
# compared as whole multisets.
KEYS = {
    "load_unigrams": 1, "load_bigrams": 1, "rejected_records": 2, "read_stopwords": 1,
    "filter_unigrams": 1, "filter_bigrams": 1, "with_decade": 1,
    "decade_totals": 1, "unigram_counts": 2, "bigram_counts": 3,
    "attach_first_count": 3, "attach_second_count": 3, "pair_probabilities": 3,
    "score_pairs": 3, "score_pairs_direct": 3, "rank_pairs": 2,
    "top_collocations": 2, "extract_collocations": 2, "extract_collocations_direct": 2,
    "read_decade_total_stage": 1, "read_unigram_count_stage": 2, "read_bigram_count_stage": 3,
    "read_first_joined_stage": 3, "read_score_stage": 1, "clean_scores": 1,
    "stage_line_rejects": 1, "read_mixed_stages": 1,
    "count_decades_job": 1, "count_words_job": 2, "count_pairs_job": 3,
    "join_first_counts_job": 3, "score_stored_pairs_job": 3, "rank_stored_scores_job": 2,
    "resume_from_word_counts": 2, "collocations_from_stored_counts": 2,
    "restart_after_stop": 2, "approx_top_collocations": 2,
    "convert_corpus_to_tables": 2, "ingest_quality_report": 2, "late_delivery_report": 2,
    "drop_redelivered_records": 2, "stopword_hits": 2,
    "collocations_for_words": 3, "collocation_trends": 3, "new_collocations_per_decade": 3,
    "collocation_persistence": 2, "decade_summary": 1, "top_words_per_decade": 2,
    "vocabulary_growth": 1, "join_miss_report": 3, "inconsistent_counts_report": 3,
    "underflow_report": 3, "top_rank_changes": 3, "zipf_fit_per_decade": 1, "approx_frequent_pairs": 3,
    "decade_keywords": 2, "collocate_change": 2, "yearly_frequency": 3, "audit_stored_counts": 2,
    "withdraw_files": 2, "collocation_dictionary": 3,
}

NAMES = sorted(n[:-4].lower() for n in dir(queries_sql) if n.endswith("_SQL"))


def test_every_reference_sql_has_a_query():
    for name in NAMES:
        assert callable(getattr(queries, name, None)), name


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, duck_small, duck_odd, scale, name):
    con = duck_small if scale == "sf0.01" else duck_odd
    sql = getattr(queries_sql, f"{name.upper()}_SQL")
    expected = [tuple(r) for r in con.execute(sql).fetchall()]
    df = getattr(queries, name)(spark, data_dir(scale))
    actual = [tuple(r) for r in df.collect()]
    assert_same_rows(actual, expected, key=KEYS.get(name))
