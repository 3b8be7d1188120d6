"""A collocation dictionary over the whole corpus.

Each word lists its strongest companions directly before and after it, with
the decade in which the pair was most usual and a longer phrase that shows it
in use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from collospark.functions.scoring import ranking_score
from collospark.operators.joins import attach_first_count, attach_second_count
from collospark.operators.scoring import llr_column
from collospark.operators.sizing import join_per_decade

COMPANIONS = 20
PAIR = ["w1", "w2"]


def attracted_pairs(words: DataFrame, totals: DataFrame, pairs: DataFrame) -> DataFrame:
    """(w1, w2, llr) of pairs that occur together more often than by chance, over all decades.

    Takes counts per decade: words (word, c), totals (n) and pairs (w1, w2, c12).
    """
    # The joins of counts work per decade, so the whole corpus counts as one.
    whole = F.lit(0).alias("decade")
    words = words.groupBy(whole, "word").agg(F.sum("c").alias("c"))
    totals = totals.groupBy(whole).agg(F.sum("n").alias("n"))
    pairs = pairs.groupBy(whole, *PAIR).agg(F.sum("c12").alias("c12"))
    counted = attach_second_count(attach_first_count(pairs, words, totals), words)
    attracted = F.col("c12").cast("double") * F.col("n") > F.col("c1").cast("double") * F.col("c2")
    return (counted.where(attracted).select(*PAIR, llr_column().alias("llr"))
            .where(ranking_score("llr") > 0))


def strongest_companions(pairs: DataFrame, k: int = COMPANIONS) -> DataFrame:
    """(word, side, rank, companion, llr, w1, w2): the ``k`` best scored pairs of each word on either side."""
    sides = F.explode(F.array(
        F.struct(F.col("w1").alias("word"), F.lit("after").alias("side"), F.col("w2").alias("companion")),
        F.struct(F.col("w2").alias("word"), F.lit("before").alias("side"), F.col("w1").alias("companion"))))
    best = Window.partitionBy("word", "side").orderBy(ranking_score("llr").desc(), "companion")
    return (pairs.select(*PAIR, "llr", sides.alias("_s")).select("_s.*", "llr", *PAIR)
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k))


def peak_decades(pairs: DataFrame, totals: DataFrame) -> DataFrame:
    """(w1, w2, peak_decade): the earliest decade with the pair's largest share of the decade's words.

    Decades without a positive total are left out.
    """
    shares = join_per_decade(pairs, totals.where(F.col("n") > 0), PAIR, how="inner")
    peak = F.struct((F.col("c12") / F.col("n")).alias("share"), (-F.col("decade")).alias("early"))
    return shares.groupBy(*PAIR).agg((-F.max(peak)["early"]).alias("peak_decade"))


def example_phrases(pairs: DataFrame, sequences: DataFrame) -> DataFrame:
    """(w1, w2, example): the longest, then most frequent, sequence that holds each of ``pairs`` side by side.

    ``sequences`` has an array ``words`` and ``occurrences``; equal sequences are added up.
    """
    counted = sequences.groupBy("words").agg(F.sum("occurrences").alias("n"))
    inside = (counted.select("words", "n", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("at"))
              .select(F.element_at("words", F.col("at")).alias("w1"), F.element_at("words", F.col("at") + 1).alias("w2"),
                      F.struct((-F.size("words")).alias("size"), (-F.col("n")).alias("n"),
                               F.array_join("words", " ").alias("text")).alias("phrase")))
    return (inside.join(pairs.select(*PAIR).distinct(), PAIR, "left_semi")
            .groupBy(*PAIR).agg(F.min("phrase")["text"].alias("example")))


def collocation_dictionary(companions: DataFrame, pairs: DataFrame, totals: DataFrame,
                           sequences: DataFrame) -> DataFrame:
    """word, side, rank, companion, llr, peak_decade and example of every entry in ``companions``."""
    wanted = companions.select(*PAIR).distinct()
    peaks = peak_decades(pairs.join(wanted, PAIR, "left_semi"), totals)
    return (companions.join(peaks, PAIR, "left").join(example_phrases(wanted, sequences), PAIR, "left")
            .select("word", "side", "rank", "companion", "llr", "peak_decade", "example"))
