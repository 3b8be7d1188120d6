"""Comparing stored counts with the counts of the records they should stand for."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Key columns after the decade, and the count, of each stage that can be audited.
AUDITED = {"decade_totals": ([], "n"), "unigram_counts": (["word"], "c"), "bigram_counts": (["w1", "w2"], "c12")}


def compare_counts(stored: dict[str, DataFrame], corpus: dict[str, DataFrame]) -> DataFrame:
    """Every key of either side with both counts: stage, decade, w1, w2, stored, corpus, equal.

    Both sides map the stages of ``AUDITED`` to tables with one row per key.  A
    count is null on the side that lacks the key.  Both sides are summed by
    key together, which takes one shuffle where a full join takes two.
    """
    def rows(stage: str, side: str) -> DataFrame:
        words, count = AUDITED[stage]
        table = {"stored": stored, "corpus": corpus}[side][stage]
        named = [F.col(w).alias(f"w{i + 1}") for i, w in enumerate(words)]
        missing = [F.lit(None).cast("string").alias(f"w{i + 1}") for i in range(len(words), 2)]
        counts = [(F.col(count) if s == side else F.lit(None)).cast("long").alias(s) for s in ("stored", "corpus")]
        return table.select(F.lit(stage).alias("stage"), "decade", *named, *missing, *counts)

    both = reduce(DataFrame.unionByName, [rows(stage, side) for stage in AUDITED for side in ("stored", "corpus")])
    return (both.groupBy("stage", "decade", "w1", "w2")
            .agg(F.sum("stored").alias("stored"), F.sum("corpus").alias("corpus"))
            .withColumn("equal", F.coalesce(F.col("stored") == F.col("corpus"), F.lit(False))))


def summarise_audit(compared: DataFrame) -> DataFrame:
    """Per stage and decade: keys by outcome, both sums, and whether the stored counts can be reused."""
    stored, corpus = F.col("stored"), F.col("corpus")

    def number(condition: Column) -> Column:
        return F.count(F.when(condition, 1))

    def total(side: str) -> Column:
        return F.coalesce(F.sum(side), F.lit(0).cast("long")).alias(f"{side}_sum")

    return compared.groupBy("stage", "decade").agg(
        number(F.col("equal")).alias("equal_keys"),
        number(stored != corpus).alias("different_keys"),
        number(corpus.isNull()).alias("stored_only"),
        number(stored.isNull()).alias("corpus_only"),
        total("stored"), total("corpus"), F.every("equal").alias("reusable"))
