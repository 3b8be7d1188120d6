"""Suggesting the next word after a context, backing off to shorter contexts.

A word seen after the context scores its share of all words seen there.  Any
other word scores a part of what it scores after the context without its first
word, down to its plain share of all words.

Every word thus has a score after every context, but few need computing.  A
context with f followers of its own can only hide f words of the shorter
context's ranking, so its best k words lie among its own and the first k + f
of that ranking.  Contexts therefore first pass down, from long to short, how
far they look into the shorter ranking; rankings of that length are then built
from short to long.  All of them together grow with the number of sequences.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from collospark.operators.ranking import rank_within_groups
from collospark.operators.sizing import broadcast_if_small
from collospark.session import new_work_dir

SUGGESTIONS = 5
LONGEST_CONTEXT = 3
BACKOFF = 0.4
DIGITS = 12
MAX_BROADCAST_ROWS = 1_000_000


def next_words(words: DataFrame, sequences: DataFrame, k: int = SUGGESTIONS) -> DataFrame:
    """The ``k`` best next words after every context: context, rank, word, score, context_words.

    ``words`` has (word, n) and ``sequences`` an array ``words`` of two to four
    and n, with each sequence once and n positive; sequences with an empty word
    are left out.  ``context_words`` tells how much of the context was left when
    the word was found.  Scores are ranked rounded to ``DIGITS`` decimals, then
    by word.
    """
    spark = words.sparkSession
    folder = new_work_dir(spark, "next-words")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    length = F.size("words") - 1
    grams = stored(sequences.where(~F.array_contains("words", "") & length.between(1, LONGEST_CONTEXT))
                   .select(length.alias("length"), F.array_join(F.slice("words", F.lit(1), length), " ").alias("context"),
                           F.element_at("words", -1).alias("word"), "n"), "grams")
    followed = grams.groupBy("length", "context").agg(F.count(F.lit(1)).alias("followers"), F.sum("n").alias("total"))

    shorter = F.regexp_replace("context", "^[^ ]* ?", "")
    contexts = {}
    looked_up = spark.createDataFrame([], "context string, depth bigint")
    for size in range(LONGEST_CONTEXT, 0, -1):
        level = followed.where(F.col("length") == size).join(looked_up, "context", "full").select(
            "context", F.coalesce("followers", F.lit(0)).alias("followers"), "total",
            F.greatest(F.lit(k), "depth").cast("long").alias("depth"))
        contexts[size] = stored(level, f"contexts-{size}")
        looked_up = (contexts[size].groupBy(shorter.alias("context"))
                     .agg(F.max(F.col("depth") + F.col("followers")).alias("depth")))

    best = [F.round("score", DIGITS).desc(), F.col("word")]
    all_words = words.agg(F.sum("n")).first()[0]
    depth = looked_up.agg(F.coalesce(F.max("depth"), F.lit(0))).first()[0]
    shares = words.select(F.lit("").alias("context"), "word", (F.col("n") / F.lit(all_words)).alias("score"),
                          F.lit(0).alias("context_words"))
    ranking = stored(rank_within_groups(shares, "context", best, rank_type="bigint").where(F.col("rank") <= depth), "ranking-0")

    found = []
    for size in range(1, LONGEST_CONTEXT + 1):
        level = contexts[size]
        own = (grams.where(F.col("length") == size).join(level, "context")
               .select("context", "followers", "depth", "word", (F.col("n") / F.col("total")).alias("score"),
                       F.lit(size).alias("context_words")))
        places = F.explode(F.sequence(F.lit(1).cast("long"), F.col("depth") + F.col("followers")))
        borrowed = (level.select(F.col("context").alias("_for"), "followers", "depth", shorter.alias("context"), places.alias("rank"))
                    .join(broadcast_if_small(ranking.select("context", "rank", "word", "score", "context_words"),
                                             MAX_BROADCAST_ROWS), ["context", "rank"])
                    .select(F.col("_for").alias("context"), "followers", "depth", "word",
                            (F.col("score") * BACKOFF).alias("score"), "context_words"))
        # A word seen after the context itself keeps that score, even if the other is higher.
        seen = F.max(F.when(F.col("context_words") == size, F.col("score")))
        scored = own.unionByName(borrowed).groupBy("context", "followers", "depth", "word").agg(
            F.coalesce(seen, F.max("score")).alias("score"), F.max("context_words").alias("context_words"))
        placed = scored.withColumn("rank", F.row_number().over(Window.partitionBy("context").orderBy(*best)).cast("long"))
        ranking = stored(placed.where(F.col("rank") <= F.col("depth")), f"ranking-{size}")
        found.append(ranking.where((F.col("followers") > 0) & (F.col("rank") <= k)))
    return reduce(DataFrame.unionByName, found).select("context", F.col("rank").cast("int").alias("rank"), "word", "score",
                                                       "context_words")
