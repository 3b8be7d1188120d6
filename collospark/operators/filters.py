"""Word filters and the decade projection.

Stop words are removed with anti joins against the (size-checked, broadcast)
stop list, so membership is a hash lookup in each task and the filter runs
before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collospark.functions.parsing import decade_of
from collospark.functions.words import long_enough, stop_key
from collospark.operators.sizing import STOPWORD_BROADCAST_LIMIT, broadcast_if_small
from collospark.schemas import DEFAULT_MIN_LENGTH


def _stop_list(stopwords: DataFrame) -> DataFrame:
    entries = stopwords.select(F.col("word").alias("_stop")).where(F.col("_stop").isNotNull())
    return broadcast_if_small(entries, STOPWORD_BROADCAST_LIMIT)


def _drop_stop(df: DataFrame, word_col: str, stop: DataFrame) -> DataFrame:
    return df.join(stop, stop_key(df[word_col]) == stop["_stop"], "left_anti")


def filter_unigrams(unigrams: DataFrame, stopwords: DataFrame,
                    min_length: int = DEFAULT_MIN_LENGTH, length_unit: str = "code_points") -> DataFrame:
    """Keep 1-gram rows whose word passes the word test; the word is unchanged."""
    stop = _stop_list(stopwords)
    kept = unigrams.where(long_enough(F.col("word"), min_length, length_unit))
    return _drop_stop(kept, "word", stop)


def filter_bigrams(bigrams: DataFrame, stopwords: DataFrame,
                   min_length: int = DEFAULT_MIN_LENGTH, length_unit: str = "code_points") -> DataFrame:
    """Keep 2-gram rows whose two words both pass the word test."""
    stop = _stop_list(stopwords)
    kept = bigrams.where(long_enough(F.col("w1"), min_length, length_unit)
                         & long_enough(F.col("w2"), min_length, length_unit))
    return _drop_stop(_drop_stop(kept, "w1", stop), "w2", stop)


def with_decade(df: DataFrame) -> DataFrame:
    """Add ``decade`` = year div 10 (199 for the 1990s)."""
    return df.withColumn("decade", decade_of(F.col("year")))
