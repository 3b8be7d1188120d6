"""Ranking pairs within each decade.

There are only tens of decades and the recent ones hold most pairs, so a
window partitioned by decade would sort a whole hot decade in one task.  Two
strategies avoid that:

* ``top_collocations`` keeps ``rank <= k`` directly above a ``row_number``
  window.  Spark plans this as a ``WindowGroupLimit`` that keeps only the
  best ``k`` rows of each decade in every task *before* the shuffle, so a
  decade's final task sees at most ``k`` rows per input partition.
* ``rank_within_groups`` gives every row its exact position without a cut:
  one range-partitioned global sort spreads each decade over many tasks,
  and a small table of per-partition row counts turns local positions into
  ranks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from collospark.functions.scoring import ranking_score
from collospark.schemas import DEFAULT_TOP_K
from collospark.operators.sizing import broadcast_if_small
from collospark.session import checkpoint_root

RANK_COLUMNS = ["decade", "rank", "w1", "w2", "llr"]

# Largest table of per-partition row counts shipped to every task.
SPAN_BROADCAST_LIMIT = 1_000_000


# Scores are compared rounded to this many decimals, so that floating-point
# noise cannot reorder pairs whose scores are equal.
RANK_DIGITS = 6


def pair_order(digits: int = RANK_DIGITS) -> list[Column]:
    """Best first: rounded score descending, then w1 and w2 by code point."""
    return [ranking_score("llr", digits).desc(), F.col("w1").asc(), F.col("w2").asc()]


def top_collocations(scores: DataFrame, k: int = DEFAULT_TOP_K, digits: int = RANK_DIGITS) -> DataFrame:
    """The ``k`` best pairs of every decade with their rank (1 = best).

    The limit is per decade; a decade with fewer pairs keeps all of them.
    """
    window = Window.partitionBy("decade").orderBy(*pair_order(digits))
    ranked = scores.withColumn("rank", F.row_number().over(window))
    return ranked.where(F.col("rank") <= k).select(*RANK_COLUMNS)


def rank_within_groups(df: DataFrame, group: str, order: Sequence[Column],
                       rank_col: str = "rank", num_partitions: int | None = None,
                       rank_type: str = "int") -> DataFrame:
    """Add ``rank_col``: the row's 1-based position within ``group`` by ``order``.

    With ``rank_type`` bigint, groups may hold more rows than an int counts.
    ``order`` must be a total order within a group for ranks to be
    reproducible (ties get distinct, arbitrary ranks).  The sorted rows are
    checkpointed to the shared checkpoint folder, which fixes their
    partitioning so that the per-partition counts and the rows agree even if
    a task is re-run.  The count table has at most one row per (partition,
    group) that meets, i.e. fewer than partitions + groups rows; it is
    broadcast after a count confirms it is small.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(group).asc(), *order]
    placed = (df.repartitionByRange(parts, *keys)
              .sortWithinPartitions(*keys)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    spans = placed.groupBy("_part", group).agg(F.count(F.lit(1)).alias("_rows"),
                                               F.min("_pos").alias("_first"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("_before", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
    ranked = placed.join(broadcast_if_small(spans, SPAN_BROADCAST_LIMIT), ["_part", group])
    position = F.col("_pos") - F.col("_first") + F.col("_before") + 1
    return ranked.withColumn(rank_col, position.cast(rank_type)).drop("_part", "_pos", "_rows", "_first", "_before")


def rank_pairs(scores: DataFrame, digits: int = RANK_DIGITS) -> DataFrame:
    """Every scored pair with its rank in its decade, without a cut.

    Ranks of a decade run from 1 to its number of pairs without gaps.
    """
    keyed = scores.withColumn("_score", ranking_score("llr", digits))
    order = [F.col("_score").desc(), F.col("w1").asc(), F.col("w2").asc()]
    return rank_within_groups(keyed, "decade", order).select(*RANK_COLUMNS)
