"""Scoring pair rows: probabilities, log-likelihood ratio and score cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collospark.functions.scoring import direct_llr, probabilities, stable_llr

METHODS = ("stable", "direct")


def pair_probabilities(pair_counts: DataFrame) -> DataFrame:
    """Pair rows plus p = c2/n, p1 = c12/c1, p2 = (c2-c12)/(n-c1)."""
    p, p1, p2 = probabilities("c12", "c1", "c2", "n")
    return pair_counts.select("decade", "w1", "w2", "c12", "c1", "c2", "n",
                              p.alias("p"), p1.alias("p1"), p2.alias("p2"))


def llr_column(method: str = "stable"):
    if method == "stable":
        return stable_llr("c12", "c1", "c2", "n")
    if method == "direct":
        return direct_llr("c12", "c1", "c2", "n")
    raise ValueError(f"unknown score method {method!r}; use one of {METHODS}")


def score_pairs(pair_counts: DataFrame, method: str = "stable") -> DataFrame:
    """(decade, w1, w2, llr) for every pair row with c12, c1, c2 and n."""
    return pair_counts.select("decade", "w1", "w2", llr_column(method).alias("llr"))


def clean_scores(scores: DataFrame) -> DataFrame:
    """Replace NaN and +Infinity scores by 0 (``-Infinity`` and finite values pass).

    Spark sorts NaN above every number, so this must come before ranking.
    """
    llr = F.col("llr")
    bad = F.isnan(llr) | (llr == F.lit(float("inf")))
    return scores.withColumn("llr", F.when(bad, F.lit(0.0)).otherwise(llr))
