"""Exact 64-bit occurrence sums per decade, word and ordered pair.

Each is a ``groupBy().agg(sum)``; Spark adds the partial (map-side) phase, so
a hot word is pre-summed in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collospark.operators.filters import with_decade
from collospark.operators.sizing import join_per_decade


def _decaded(df: DataFrame) -> DataFrame:
    return df if "decade" in df.columns else with_decade(df)


def decade_totals(unigrams: DataFrame) -> DataFrame:
    """(decade, n): total occurrences of the given (filtered) 1-gram rows."""
    return _decaded(unigrams).groupBy("decade").agg(F.sum("occurrences").alias("n"))


def word_counts(unigrams: DataFrame) -> DataFrame:
    """(decade, word, c): occurrences per decade and exact, case-sensitive word."""
    return _decaded(unigrams).groupBy("decade", "word").agg(F.sum("occurrences").alias("c"))


def totals_from_word_counts(counts: DataFrame) -> DataFrame:
    """(decade, n) summed from word counts: far fewer rows than the records."""
    return counts.groupBy("decade").agg(F.sum("c").alias("n"))


def unigram_counts(unigrams: DataFrame) -> DataFrame:
    """(decade, word, c, n): word counts with their decade's total attached."""
    counts = word_counts(unigrams)
    return attach_totals(counts, totals_from_word_counts(counts)).select("decade", "word", "c", "n")


def bigram_counts(bigrams: DataFrame) -> DataFrame:
    """(decade, w1, w2, c12): occurrences per decade and ordered pair."""
    return _decaded(bigrams).groupBy("decade", "w1", "w2").agg(F.sum("occurrences").alias("c12"))


def attach_totals(df: DataFrame, totals: DataFrame, spread_by: list[str] | None = None) -> DataFrame:
    """Add the decade total ``n`` (0 for a decade without one).

    The join spreads each decade over hash buckets of ``spread_by`` (by
    default every column but ``decade``), see ``join_per_decade``.
    """
    keys = spread_by or [c for c in df.columns if c != "decade"]
    joined = join_per_decade(df, totals.select("decade", F.col("n").alias("_n")), keys)
    return joined.withColumn("n", F.coalesce(F.col("_n"), F.lit(0).cast("bigint"))).drop("_n")
