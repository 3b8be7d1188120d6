"""Growing phrases of several words by merging strongly associated neighbours.

A round scores every two neighbouring tokens, merges the best pairs into
single tokens and counts again: a merged occurrence no longer counts for its
parts.  The next round scores pairs in which such a new token takes part, with
the counts of the longer word sequences.  In "new york city" both "new york" and
"york city" are strong, but one "york" cannot go to both: within a round, a
token merges only on the side where its strongest pair lies.  Rounds end when no pair is strong
enough, at the latest when phrases are as long as the longest sequences.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from collospark.functions.scoring import ranking_score, stable_llr
from collospark.session import checkpoint_root, new_work_dir
from collospark.sources.records import load_sequences

# Strongest pairs that a round merges, and the score they need: a pair of
# unrelated words reaches it once in about ten thousand cases.
PAIRS_PER_ROUND = 5_000
MIN_LLR = 15.13


def sequence_counts(lines_by_size: Mapping[int, DataFrame]) -> DataFrame:
    """Occurrences of every exact word sequence over all years: words (array) and n.

    ``lines_by_size`` holds delivered record lines by their number of words.
    Malformed records are left out as for 1-grams and 2-grams.
    """
    rows = reduce(DataFrame.unionByName, [load_sequences(lines, size) for size, lines in lines_by_size.items()])
    return rows.groupBy("words").agg(F.sum("occurrences").alias("n")).where(F.col("n") > 0)


def merge_phrases(words: DataFrame, sequences: DataFrame, k: int = PAIRS_PER_ROUND,
                  min_llr: float = MIN_LLR) -> DataFrame:
    """The phrases that rounds of merging find, from counts of words and of longer sequences.

    ``words`` has word and n, ``sequences`` an array ``words`` of two or more,
    and n.  Only phrases made of ``words`` are found.  Returns round, rank (by
    score within the round), phrase, first and second (the tokens merged), n,
    the occurrences not merged otherwise before, and llr.  A phrase that can be merged from several pairs takes the best.
    """
    spark = words.sparkSession
    checkpoint_root(spark)
    path = new_work_dir(spark, "phrases")
    cut = F.posexplode(F.sequence(F.lit(1), F.size("words") - 1)).alias("_", "at")
    parts = sequences.where(F.size("words") > 1).select("words", "n", cut).select(
        F.array_join("words", " ").alias("phrase"), "n",
        F.array_join(F.slice("words", F.lit(1), F.col("at")), " ").alias("first"),
        F.array_join(F.slice("words", F.col("at") + 1, F.size("words")), " ").alias("second"))
    parts.write.parquet(f"{path}/parts")
    words.select(F.col("word").alias("token"), "n", F.lit(0).alias("round")).where(F.col("n") > 0).write.parquet(
        f"{path}/tokens-0")
    parts, tokens = (spark.read.parquet(f"{path}/{name}") for name in ("parts", "tokens-0"))

    number, found = 0, []
    while True:
        total = tokens.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
        sides = [tokens.select(F.col("token").alias(side), F.col("n").alias(f"{side}_n"), F.col("round").alias(f"{side}_round"))
                 for side in ("first", "second")]
        pairs = (parts.join(sides[0], "first").join(sides[1], "second")
                 .where(F.greatest("first_round", "second_round") == number)
                 .join(tokens.select(F.col("token").alias("phrase")), "phrase", "left_anti"))
        # A pair occurs at most as often as both of its parts are still free.
        free = F.least("n", "first_n", "second_n")
        attracted = F.col("free").cast("double") * total > F.col("first_n").cast("double") * F.col("second_n")
        scored = (pairs.withColumn("free", free).where((F.col("free") > 0) & attracted)
                  .withColumn("llr", stable_llr(F.col("free"), F.col("first_n"), F.col("second_n"), F.lit(total))))
        best = (scored.where(F.col("llr") >= min_llr).groupBy("phrase")
                .agg(F.max(F.struct("llr", "first", "second", F.col("free").alias("n"))).alias("_best"))
                .select("phrase", "_best.*")).checkpoint()
        leaning = (best.select("phrase", "llr", F.explode(F.array(*(F.struct(F.col(s).alias("token"), F.lit(s).alias("side"))
                                                                     for s in ("first", "second")))).alias("t"))
                   .groupBy("t.token").agg(F.min(F.struct(-ranking_score("llr"), F.col("phrase"), F.col("t.side"))).alias("_top"))
                   .select("token", F.col("_top.side").alias("side")))
        for side in ("first", "second"):
            fitting = leaning.where(F.col("side") == side).select(F.col("token").alias(side))
            best = best.join(fitting, side, "left_semi")
        order = [ranking_score("llr").desc(), F.col("phrase")]
        number += 1
        merged = best.select("phrase", "first", "second", "n", "llr").orderBy(*order).limit(k).withColumn("rank", F.row_number().over(Window.orderBy(*order)))
        merged.select(F.lit(number).alias("round"), "rank", "phrase", "first", "second", "n", "llr").write.parquet(
            f"{path}/merged-{number}")
        found.append(f"{path}/merged-{number}")
        merged = spark.read.parquet(found[-1])
        if merged.isEmpty():
            return spark.read.parquet(*found)
        used = (merged.select(F.explode(F.array("first", "second")).alias("token"), "n")
                .groupBy("token").agg(F.sum("n").alias("used")))
        left = F.greatest(F.col("n") - F.coalesce("used", F.lit(0)), F.lit(0))
        (tokens.join(used, "token", "left").select("token", left.alias("n"), "round")
         .unionByName(merged.select(F.col("phrase").alias("token"), "n", "round")).write.parquet(f"{path}/tokens-{number}"))
        tokens = spark.read.parquet(f"{path}/tokens-{number}")
