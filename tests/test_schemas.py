"""Each step's output schema equals the one declared in collospark.schemas."""

from __future__ import annotations

from pyspark.sql.types import _parse_datatype_string

from collospark import schemas
from collospark.operators.ranking import top_collocations
from collospark.plans.pipeline import count_corpus
from collospark.sources.records import load_bigrams, load_unigrams, rejected_records, typed_corpus
from tests.corpus import golden


def _fields(ddl: str):
    return [(f.name, f.dataType) for f in _parse_datatype_string(ddl).fields]


def _of(df):
    return [(f.name, f.dataType) for f in df.schema.fields]


def test_declared_schemas(spark):
    uni, big, stop = golden(spark)
    counts = count_corpus(uni, big, stop)
    cases = [
        (load_unigrams(uni), schemas.UNIGRAMS),
        (load_bigrams(big), schemas.BIGRAMS),
        (rejected_records(uni, big), schemas.REJECTED),
        (typed_corpus(uni, big), schemas.CORPUS),
        (counts.totals, schemas.DECADE_TOTALS),
        (counts.unigram_counts, schemas.UNIGRAM_COUNTS),
        (counts.pairs, schemas.BIGRAM_COUNTS),
        (counts.first_joined, schemas.FIRST_JOINED),
        (counts.pair_counts, schemas.PAIR_COUNTS),
        (counts.scores(), schemas.SCORES),
        (top_collocations(counts.scores()), schemas.COLLOCATIONS),
    ]
    for df, ddl in cases:
        assert _of(df) == _fields(ddl), ddl
