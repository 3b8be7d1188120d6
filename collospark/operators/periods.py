"""Dividing the corpus into language periods by the likeness of neighbouring vocabularies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from collospark.session import new_work_dir

PERIODS = "step int, first_decade int, split_decade int, last_decade int, distance double"
DIGITS = 9


def _distances(words: DataFrame, joints: list[tuple[int, int, int]]) -> dict[int, float]:
    """Distance of the two periods at each joint (first, split, last decade), by split decade.

    ``words`` holds a word's ``counts`` as an array of (decade, c), so no words are shuffled.
    """
    def weight(first: Column, end: Column) -> Column:
        inside = F.aggregate("counts", F.lit(0).cast("long"), lambda total, x: total + F.when(
            (x["decade"] >= first) & (x["decade"] < end), x["c"]).otherwise(0))
        return F.log1p(inside)

    each = F.explode(F.array(*(F.struct(F.lit(a).alias("first"), F.lit(b).alias("split"), F.lit(c).alias("last"))
                               for a, b, c in joints))).alias("at")
    sides = words.select("counts", each).select(
        F.col("at.split").alias("split"), weight(F.col("at.first"), F.col("at.split")).alias("a"),
        weight(F.col("at.split"), F.col("at.last") + 1).alias("b"))
    cosine = F.sum(F.col("a") * F.col("b")) / (F.sqrt(F.sum(F.col("a") * F.col("a"))) * F.sqrt(F.sum(F.col("b") * F.col("b"))))
    return dict(sides.groupBy("split").agg((1 - cosine).alias("distance")).collect())


def language_periods(words: DataFrame) -> DataFrame:
    """Merge neighbouring decades, the most alike first, until one period is left.

    ``words`` has (decade, word, c); only positive counts take part.  A period
    is the vector of ln(1 + c) over its words, and periods are as distant as 1
    minus the cosine of their vectors.  Returns a row per merge: step, the first
    and last decade of the new period, split_decade, where its later part
    begins, and distance.  Ties go to the earliest periods.

    A merge changes the distances to two neighbours only, so each step reads
    the counted words once.
    """
    spark = words.sparkSession
    path = new_work_dir(spark, "language-periods")
    (words.where(F.col("c") > 0).groupBy("word").agg(F.collect_list(F.struct("decade", "c")).alias("counts"))
     .write.parquet(path))
    stored = spark.read.parquet(path)
    found = stored.select(F.explode("counts.decade").alias("decade")).distinct().orderBy("decade").collect()
    periods = [(r.decade, r.decade) for r in found]

    def joint(at: int) -> tuple[int, int, int]:
        return periods[at][0], periods[at + 1][0], periods[at + 1][1]

    changed = [joint(at) for at in range(len(periods) - 1)]
    distances: dict[int, float] = {}
    steps = []
    while len(periods) > 1:
        distances |= _distances(stored, changed)
        at = min(range(len(periods) - 1), key=lambda i: (round(distances[periods[i + 1][0]], DIGITS), i))
        first, split, last = joint(at)
        steps.append((len(steps) + 1, first, split, last, float(distances[split])))
        periods[at:at + 2] = [(first, last)]
        changed = [joint(i) for i in (at - 1, at) if 0 <= i < len(periods) - 1]
    return spark.createDataFrame(steps, PERIODS)
