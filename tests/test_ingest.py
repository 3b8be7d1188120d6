"""Converting record tables reads them twice and notices lost rows."""

from __future__ import annotations

import pytest

from collospark.plans.ingest import IngestCountMismatch, check_ingest_counts, convert_corpus
from collospark.session import new_work_dir
from tests.corpus import golden


def test_each_record_table_is_read_at_most_twice(spark):
    unigrams, bigrams, _ = golden(spark)
    rows_read = spark.sparkContext.accumulator(0)

    def watched(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    tables = [lines.mapInArrow(watched, lines.schema) for lines in (unigrams, bigrams)]
    path = new_work_dir(spark, "ingest-test")
    corpus = convert_corpus(*tables, path)
    assert rows_read.value <= 2 * (unigrams.count() + bigrams.count())
    rejected = spark.read.parquet(f"{path}/quarantine")
    assert corpus.count() + rejected.count() == unigrams.count() + bigrams.count()

    inputs = {1: unigrams.count(), 2: bigrams.count()}
    check_ingest_counts(inputs, corpus, rejected)
    with pytest.raises(IngestCountMismatch, match="order 2"):
        check_ingest_counts(inputs, corpus.where("w2 IS NULL OR w2 <> 'york'"), rejected)
    with pytest.raises(IngestCountMismatch, match="order 1"):
        check_ingest_counts(inputs, corpus, rejected.where("order <> 1"))


def test_an_empty_table_is_converted(spark):
    unigrams, bigrams, _ = golden(spark)
    corpus = convert_corpus(unigrams, bigrams.limit(0), new_work_dir(spark, "ingest-empty"))
    assert {r["order"] for r in corpus.select("order").distinct().collect()} == {1}
