"""Approximate profiles of the corpus with bounded error.

* Distinct words per decade use HyperLogLog++ (``approx_count_distinct``),
  whose sketches merge across tasks, so the estimate does not depend on how
  rows are split.
* Score quantiles use Spark's mergeable quantile summaries
  (``percentile_approx``) with a rank error of 1 / accuracy.
* Frequent pairs are found from the exact pair counts, which are already a
  partial-aggregated shuffle; an exact answer meets any error bound.
* Top collocations drop pairs by bounds on their score before the second
  word's count is joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from collospark.functions.scoring import stable_llr
from collospark.operators.joins import attach_second_count
from collospark.operators.ranking import top_collocations
from collospark.operators.scoring import score_pairs
from collospark.operators.sizing import join_per_decade
from collospark.schemas import DEFAULT_TOP_K

# Relative standard error of the distinct-word sketch: 1 % (an error of 5 %
# is five standard errors away).
DISTINCT_RSD = 0.01

QUANTILES = (0.5, 0.9, 0.99, 0.999)

# Quantile sketch accuracy: the rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# Pairs per decade and wanted pair that are scored first to find the score to beat.
PROBES = 10

# Decimals of scores found by bounds; float noise lies below.
SCORE_DIGITS = 9


def approx_distinct_words(unigrams: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """(decade, approx_words): estimated distinct exact words per decade."""
    return (unigrams.groupBy("decade")
            .agg(F.approx_count_distinct("word", rsd).cast("double").alias("approx_words")))


def approx_frequent_pairs(pairs: DataFrame, phi: float = 0.001) -> DataFrame:
    """(decade, w1, w2, est_c12) for pairs holding at least ``phi`` of their decade's pair occurrences.

    The decade's total P counts only pairs with c12 > 0.  The per-decade totals
    are joined back spread over hash buckets, so no decade is gathered in one
    task (see ``join_per_decade``).
    """
    totals = (pairs.where(F.col("c12") > 0).groupBy("decade")
              .agg(F.sum("c12").cast("double").alias("_p")))
    return (join_per_decade(pairs, totals, ["w1", "w2"], how="inner")
            .where(F.col("c12").cast("double") >= F.lit(phi) * F.col("_p"))
            .select("decade", "w1", "w2", F.col("c12").cast("double").alias("est_c12")))


def approx_llr_quantiles(scores: DataFrame, quantiles=QUANTILES,
                         accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """(decade, q, llr): approximate quantiles of the decade's scores."""
    qs = list(quantiles)
    per_decade = scores.groupBy("decade").agg(
        F.percentile_approx("llr", qs, accuracy).alias("_v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_v").alias("llr"))
    return (per_decade.select("decade", F.explode(pairs).alias("_z"))
            .select("decade", F.col("_z.q").alias("q"), F.col("_z.llr").alias("llr")))


def hopeful_pairs(first_joined: DataFrame, words: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """The rows of ``first_joined`` that can still be among the ``k`` best of their decade.

    ``first_joined`` has decade, w1, w2, c12, c1 and n, ``words`` decade, word
    and c.  With the other counts fixed, a score falls while the second word's
    count rises towards independence and grows beyond it.  It is thus at most
    the score at either end: a second word that occurs in this pair only, or
    one as frequent as the decade's most frequent word.  The pairs with the
    highest scores at the first end are scored exactly, and the k-th best of
    them is the score that others must be able to reach.
    """
    pair = ["w1", "w2"]
    most = words.groupBy("decade").agg(F.max("c").alias("_most"))
    ends = join_per_decade(first_joined, most, pair).withColumn("_alone", stable_llr("c12", "c1", "c12", "n"))

    promising = Window.partitionBy("decade").orderBy(F.col("_alone").desc(), *pair)
    probes = (ends.withColumn("_at", F.row_number().over(promising)).where(F.col("_at") <= PROBES * k)
              .join(words.select("decade", F.col("word").alias("w2"), F.col("c").alias("c2")), ["decade", "w2"])
              .select("decade", stable_llr("c12", "c1", "c2", "n").alias("_beat")))
    best = Window.partitionBy("decade").orderBy(F.col("_beat").desc())
    beat = (probes.withColumn("_at", F.row_number().over(best)).where(F.col("_at") <= k)
            .groupBy("decade").agg(F.min("_beat").alias("_beat"), F.count(F.lit(1)).alias("_found"))
            .where(F.col("_found") == k).drop("_found"))

    highest = F.least("_most", F.col("n") - F.col("c1") + F.col("c12"))
    bound = F.greatest("_alone", F.when(highest >= F.col("c12"), stable_llr("c12", "c1", highest, "n")))
    slack = F.lit(10.0 ** -SCORE_DIGITS) + F.col("_beat") * 1e-9
    return (join_per_decade(ends, beat, pair)
            .where(F.col("_beat").isNull() | (bound >= F.col("_beat") - slack))
            .select(*first_joined.columns))


def top_by_bounds(first_joined: DataFrame, words: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """(decade, rank, w1, w2, llr): the ``k`` best pairs, joining second counts to hopeful pairs only.

    Scores are rounded to ``SCORE_DIGITS`` decimals and ranked as returned.
    """
    scores = score_pairs(attach_second_count(hopeful_pairs(first_joined, words, k), words))
    return top_collocations(scores.withColumn("llr", F.round("llr", SCORE_DIGITS)), k, SCORE_DIGITS)
