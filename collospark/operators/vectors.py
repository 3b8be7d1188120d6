"""Dense word vectors per decade from pair association scores.

Each decade's positive pair scores form a sparse matrix (first word x second
word).  Alternating least squares (Spark ML's distributed ``ALS``) factors
it into a vector per word as a first word and one as a second word, so that
their dot product approximates ``log1p(llr)``.  Words are identified by
(decade, word); since pairs never cross decades, one fit over all decades is
the same as one fit per decade, and every decade's vectors live in their own
space.

Word ids are dense integers from a distributed global ranking, so the
vocabulary never passes through the driver.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collospark.operators.ranking import rank_within_groups
from collospark.session import checkpoint_root

VECTOR_SCHEMA = "decade int, word string, as_first array<float>, as_second array<float>"


def _word_ids(scores: DataFrame) -> DataFrame:
    words = (scores.select("decade", F.col("w1").alias("word"))
             .union(scores.select("decade", F.col("w2").alias("word"))).distinct()
             .withColumn("_all", F.lit(0)))
    ranked = rank_within_groups(words, "_all", [F.col("decade").asc(), F.col("word").asc()], "id")
    return ranked.select("decade", "word", "id")


def word_vectors(scores: DataFrame, rank: int = 16, max_iter: int = 10, reg: float = 0.05,
                 seed: int = 7) -> DataFrame:
    """(decade, word, as_first, as_second): vectors of every word with a positive score.

    ``as_first`` is NULL for a word never first in a positive pair, and
    ``as_second`` for one never second.
    """
    checkpoint_root(scores.sparkSession)
    positive = scores.where(F.col("llr") > 0)
    ids = _word_ids(positive).checkpoint(eager=True)
    first = ids.select("decade", F.col("word").alias("w1"), F.col("id").alias("u"))
    second = ids.select("decade", F.col("word").alias("w2"), F.col("id").alias("i"))
    ratings = (positive.join(first, ["decade", "w1"]).join(second, ["decade", "w2"])
               .select("u", "i", F.log1p("llr").cast("float").alias("r")))
    model = ALS(rank=rank, maxIter=max_iter, regParam=reg, userCol="u", itemCol="i",
                ratingCol="r", nonnegative=False, seed=seed,
                coldStartStrategy="drop").fit(ratings)
    users = model.userFactors.select(F.col("id"), F.col("features").alias("as_first"))
    items = model.itemFactors.select(F.col("id"), F.col("features").alias("as_second"))
    return (ids.join(users, "id", "left").join(items, "id", "left")
            .where(F.col("as_first").isNotNull() | F.col("as_second").isNotNull())
            .select("decade", "word", "as_first", "as_second"))


def _cosine(a, b):
    dot = F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)
    norm_a = F.sqrt(F.aggregate(F.transform(a, lambda x: x * x), F.lit(0.0), lambda acc, v: acc + v))
    norm_b = F.sqrt(F.aggregate(F.transform(b, lambda x: x * x), F.lit(0.0), lambda acc, v: acc + v))
    return dot / (norm_a * norm_b)


def similar_words(vectors: DataFrame, decade: int, word: str, k: int = 10,
                  role: str = "as_first") -> DataFrame:
    """The ``k`` words of ``decade`` whose ``role`` vector is closest (cosine) to ``word``'s.

    One query vector is compared with every word of the decade: a linear scan
    joined on ``decade`` to the query row, which is unique by (decade, word)
    and so can be broadcast; no pairs of words are formed.
    """
    in_decade = vectors.where((F.col("decade") == decade) & F.col(role).isNotNull())
    query = in_decade.where(F.col("word") == word).select("decade", F.col(role).alias("_q"))
    scored = (in_decade.where(F.col("word") != word).join(F.broadcast(query), "decade")
              .select("decade", "word", _cosine(F.col(role), F.col("_q")).alias("similarity")))
    return scored.orderBy(F.col("similarity").desc(), F.col("word").asc()).limit(k)
