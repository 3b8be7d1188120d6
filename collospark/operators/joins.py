"""Attaching word counts to pair counts.

Both joins are left outer joins on (decade, word): every pair is kept, and a
word without a count gets 0 rather than another word's count.  Word counts
grow with the vocabulary, so they are never forced into a broadcast; the
planner sort-merges them, and adaptive execution splits the partition of a
hot first word when one word starts a large share of all pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collospark.operators.counts import attach_totals


def _word_side(word_counts: DataFrame, word_col: str, count_col: str) -> DataFrame:
    return word_counts.select("decade", F.col("word").alias(word_col), F.col("c").alias(count_col))


def attach_first_count(pairs: DataFrame, word_counts: DataFrame, totals: DataFrame) -> DataFrame:
    """(decade, w1, w2, c12, c1, n): c1 of (decade, w1), n of the decade; 0 when absent."""
    joined = pairs.join(_word_side(word_counts, "w1", "c1"), ["decade", "w1"], "left")
    joined = joined.withColumn("c1", F.coalesce(F.col("c1"), F.lit(0).cast("bigint")))
    return attach_totals(joined, totals, ["w1", "w2"]).select("decade", "w1", "w2", "c12", "c1", "n")


def attach_second_count(first_joined: DataFrame, word_counts: DataFrame) -> DataFrame:
    """(decade, w1, w2, c12, c1, c2, n): adds c2 of (decade, w2), 0 when absent."""
    joined = first_joined.join(_word_side(word_counts, "w2", "c2"), ["decade", "w2"], "left")
    joined = joined.withColumn("c2", F.coalesce(F.col("c2"), F.lit(0).cast("bigint")))
    return joined.select("decade", "w1", "w2", "c12", "c1", "c2", "n")
