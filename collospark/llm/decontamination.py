"""Benchmark items inside documents, by size-partitioned MinHash containment search.

A short test item can hide in a document a thousand times its size, where
their resemblance is close to zero.  What counts is containment: the share of
the item's word windows that the document holds.

Items are partitioned by size.  From an item of a partition with at most u
windows, the floor((1 - t) * u) + 1 windows with the smallest hashes are
indexed.  A document that holds a share t or more of the item lacks fewer
windows than that, so it holds at least one indexed window: the search misses
nothing.  Documents that hold an indexed window are then compared with the
items' complete window sets.

Everything here is a Spark expression.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from collospark.functions.parsing import evaluate_once
from collospark.operators.sizing import broadcast_if_small
from collospark.session import checkpoint_root

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
MAX_INDEXED = 1_000_000
MAX_CANDIDATES = 1_000_000

WORD = r"([\p{L}\p{N}]+)"


def windows(table: DataFrame, keep: list[Column]) -> DataFrame:
    """``keep`` and ``_hash`` of every window of ``SHINGLE_WORDS`` words, repeated ones included.

    Words are runs of letters and digits in lower case.  Texts with fewer
    words have no window.
    """
    split = evaluate_once(table.select(*keep, F.lower("text").alias("_body")),
                          _words=F.regexp_extract_all("_body", F.lit(WORD)))
    hashes = F.transform("_words", lambda word, i: F.xxhash64(
        word, *(F.get("_words", i + k) for k in range(1, SHINGLE_WORDS))))
    whole = F.slice(hashes, 1, F.greatest(F.size("_words") - (SHINGLE_WORDS - 1), F.lit(0)))
    names = [c for c in split.columns if c not in ("_body", "_words")]
    return split.select(*names, F.explode(whole).alias("_hash"))


def index_items(items: DataFrame) -> DataFrame:
    """(item_id, _hash, n_windows, indexed): each item's distinct windows, the indexed ones marked."""
    by_item = Window.partitionBy("item_id")
    sized = (windows(items.where(F.col("item_id").isNotNull()), [F.col("item_id")]).distinct()
             .withColumn("n_windows", F.count(F.lit(1)).over(by_item))
             .withColumn("_order", F.row_number().over(by_item.orderBy("_hash"))))
    largest = F.pow(F.lit(2), F.ceil(F.log2("n_windows")))
    return sized.select("item_id", "_hash", "n_windows",
                        (F.col("_order") <= F.floor((1 - CONTAINMENT) * largest) + 1).alias("indexed"))


def find_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Every pair of a document and an item it contains: doc_id, item_id, n_windows, n_found.

    A pair qualifies when the document holds at least the share
    ``CONTAINMENT`` of the item's distinct windows of ``SHINGLE_WORDS`` words.
    Items and documents with fewer words or null texts match nothing, items
    that share an id count as one, and rows without an id are left out.
    """
    checkpoint_root(docs.sparkSession)
    indexed = index_items(items).checkpoint()
    search = indexed.where("indexed").select("_hash").distinct()
    named = docs.where(F.col("doc_id").isNotNull()).select("doc_id", F.xxhash64("text").alias("_text"), "text")
    keys = ["doc_id", "_text"]
    found = (windows(named, [F.col(k) for k in keys])
             .join(broadcast_if_small(search, MAX_INDEXED), "_hash").select(*keys).distinct()
             .withColumnsRenamed({k: f"{k}_found" for k in keys})).checkpoint()
    same = reduce(and_, (F.col(k) == F.col(f"{k}_found") for k in keys))
    candidates = named.join(broadcast_if_small(found, MAX_CANDIDATES), same, "left_semi")
    return (windows(candidates, [F.col(k) for k in keys]).join(broadcast_if_small(indexed, MAX_INDEXED), "_hash")
            .groupBy(*keys, "item_id", "n_windows").agg(F.count_distinct("_hash").alias("n_found"))
            .where(F.col("n_found") >= CONTAINMENT * F.col("n_windows"))
            .select("doc_id", "item_id", "n_windows", "n_found").distinct())
