"""How words are used over time: typical words, changing company and yearly shares.

All work on counts, not records, so what is shuffled grows with the
vocabulary.  Windows are keyed by a word or a word pair and hold at most one
row per decade or year.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from collospark.functions.scoring import ranking_score, stable_llr
from collospark.operators.sizing import join_per_decade, join_spread

KEYWORDS = 100
NEARBY_YEARS = 3


def decade_keywords(words: DataFrame, totals: DataFrame, k: int = KEYWORDS) -> DataFrame:
    """The ``k`` words most typical of each decade: decade, rank, word, c, total, llr.

    ``words`` has (decade, word, c) and ``totals`` (decade, n).  A word scores
    by how unevenly it divides between the decade and the rest of the corpus,
    and only words more frequent than in the whole corpus count.
    """
    # One row per decade, so the window over all rows stays tiny.
    sizes = totals.select("decade", "n", F.sum("n").over(Window.partitionBy()).alias("_all"))
    counted = words.withColumn("total", F.sum("c").over(Window.partitionBy("word")))
    scored = join_per_decade(counted, sizes, ["word"], how="inner").withColumn(
        "llr", stable_llr("c", "n", "total", "_all"))
    typical = F.try_divide(F.col("c").cast("double"), F.col("n")) > F.try_divide(
        F.col("total").cast("double"), F.col("_all"))
    best = Window.partitionBy("decade").orderBy(ranking_score("llr").desc(), F.col("word").asc())
    return (scored.where((ranking_score("llr") > 0) & typical)
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("decade", "rank", "word", "c", "total", "llr"))


def _if_previous(value: str, window) -> Column:
    """``value`` of the row before in the window, if that row is of the decade before."""
    return F.when(F.lag("decade").over(window) == F.col("decade") - 1, F.lag(value).over(window))


def collocate_change(scores: DataFrame) -> DataFrame:
    """How alike each word's company is in successive decades: decade, word, neighbours, kept, similarity.

    ``scores`` has (decade, w1, w2, llr).  A word's neighbours are the words
    it forms a positively scored pair with, on either side, weighted by the
    logarithm of the scores.  ``similarity`` is the cosine of the weights in
    this decade and in the one before; words without neighbours in either have
    no row.
    """
    linked = scores.where(ranking_score("llr") > 0).withColumn("_weight", F.log1p("llr"))
    sides = F.array(F.struct(F.col("w1").alias("word"), F.col("w2").alias("other")),
                    F.struct(F.col("w2").alias("word"), F.col("w1").alias("other")))
    weights = (linked.select("decade", "_weight", F.explode(sides).alias("_side"))
               .groupBy("decade", "_side.word", "_side.other").agg(F.sum("_weight").alias("_weight")))
    pair = Window.partitionBy("word", "other").orderBy("decade")
    company = (weights.withColumn("_before", _if_previous("_weight", pair))
               .groupBy("decade", "word")
               .agg(F.count(F.lit(1)).alias("neighbours"), F.count("_before").alias("kept"),
                    F.coalesce(F.sum(F.col("_weight") * F.col("_before")), F.lit(0.0)).alias("_common"),
                    F.sqrt(F.sum(F.col("_weight") * F.col("_weight"))).alias("_length")))
    cosine = F.col("_common") / (F.col("_length") * F.col("_length_before"))
    return (company.withColumn("_length_before", _if_previous("_length", Window.partitionBy("word").orderBy("decade")))
            .where(F.col("_length_before").isNotNull())
            .select("decade", "word", "neighbours", "kept", F.least(F.lit(1.0), cosine).alias("similarity")))


def yearly_frequency(unigrams: DataFrame, bigrams: DataFrame, nearby: int = NEARBY_YEARS) -> DataFrame:
    """Every word's and pair's share of each year: order, gram, year, occurrences, share, smoothed.

    Takes filtered 1-gram and 2-gram records.  ``smoothed`` is the mean share
    over the years at most ``nearby`` away that have text; a year where the
    gram is missing counts as 0.  Years whose occurrences add up to 0 or less
    are left out.
    """
    records = (unigrams.select(F.lit(1).alias("order"), F.col("word").alias("gram"), "year", "occurrences")
               .unionByName(bigrams.select(F.lit(2).alias("order"), F.concat_ws(" ", "w1", "w2").alias("gram"),
                                           "year", "occurrences")))
    counts = records.groupBy("order", "gram", "year").agg(F.sum("occurrences").alias("occurrences"))

    def around(*keys: str):
        return Window.partitionBy(*keys).orderBy(F.col("year").cast("long")).rangeBetween(-nearby, nearby)

    years = (counts.groupBy("order", "year").agg(F.sum("occurrences").alias("_total")).where(F.col("_total") > 0)
             .withColumn("_years", F.count(F.lit(1)).over(around("order"))))
    shares = join_spread(counts, years, ["order", "year"], ["gram"], how="inner").withColumn(
        "share", F.col("occurrences") / F.col("_total"))
    smoothed = F.sum("share").over(around("order", "gram")) / F.col("_years")
    return shares.select("order", "gram", "year", "occurrences", "share", smoothed.alias("smoothed"))
