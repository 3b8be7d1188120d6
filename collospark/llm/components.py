"""Connected components of a large graph, by alternating star operations.

Every step joins each node's neighbours to the smallest node among them,
until every component is a star around its smallest node.  The number of
steps grows with the logarithm of the longest path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Parts that the edges of one node are dealt into.
SLOTS = 256


def _with_least(edges: DataFrame) -> DataFrame:
    """Every edge (a, b) beside ``_least``, the smallest b of its node a.

    The edges of a node are dealt into ``SLOTS`` slots and only one row per
    slot is gathered, so a node linked with a third of all others still
    spreads over many tasks.
    """
    dealt = edges.withColumn("_slot", F.pmod(F.xxhash64("b"), F.lit(SLOTS)))
    slots = dealt.groupBy("a", "_slot").agg(F.min("b").alias("_least"))
    least = slots.withColumn("_least", F.min("_least").over(Window.partitionBy("a")))
    return dealt.join(least, ["a", "_slot"]).drop("_slot")


def _large_star(edges: DataFrame) -> DataFrame:
    """Join the larger neighbours of every node to its smallest neighbour, or to itself."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return (_with_least(both).where(F.col("b") > F.col("a"))
            .select(F.col("b").alias("a"), F.least("a", "_least").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Join every node and its smaller neighbours to the smallest of them."""
    moved = F.when(F.col("b") > F.col("_least"), F.col("b")).otherwise(F.col("a"))
    return _with_least(edges).select(moved.alias("a"), F.col("_least").alias("b"))


def components(edges: DataFrame) -> DataFrame:
    """(id, root) for every node with an edge, except the roots: the smallest node reachable from it.

    ``edges`` has two bigint columns; order, repetition and loops do not
    matter, and edges with a null end are ignored.
    """
    one, two = edges.columns
    stars = (edges.where(F.col(one) != F.col(two))
             .select(F.greatest(one, two).alias("a"), F.least(one, two).alias("b")).distinct().checkpoint())
    seen = None
    while True:
        state = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen or not state[0]:
            return stars.select(F.col("a").alias("id"), F.col("b").alias("root"))
        seen = state
        stars = _small_star(_large_star(stars)).distinct().checkpoint()
