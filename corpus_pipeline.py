"""From raw documents to token ids of a clean training corpus.

Every stage takes the documents that the one before it kept and returns
documents with the same columns; the last returns token ids.  The first also
gives every row a key of its own, ``row_key``, by which later stages remove
rows, since ids may be missing or repeated.  :func:`run` stores each stage's
result as Parquet in the shared work folder and reads it again, so keys stay
fixed and a lost executor costs at most the stage it was working on.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collospark.llm.decontamination import find_items
from collospark.llm.line_dedup import drop_shared_lines
from collospark.llm.near_duplicates import near_duplicates
from collospark.llm.quality_rules import rate_documents
from collospark.llm.sentence_pieces import decode_pieces, encode_pieces
from collospark.operators.sizing import broadcast_if_small
from collospark.session import new_work_dir

PIECE_MODEL = "piece_bpe_32k.model"
MAX_REJECTED_ROWS = 2_000_000

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _by_key(docs: DataFrame) -> DataFrame:
    """The texts with their row keys as doc_id."""
    return docs.select(F.col("row_key").alias("doc_id"), "text")


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose row_key is not among the rejected ones."""
    return docs.join(broadcast_if_small(rejected.select("row_key").distinct(), MAX_REJECTED_ROWS), "row_key", "left_anti")


def drop_poor_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules of their language and source, each with a new row_key."""
    passed = rate_documents(docs, docs.columns).where("kept").select("row.*")
    return passed.withColumn("row_key", F.monotonically_increasing_id())


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that an earlier document holds too."""
    cleaned = drop_shared_lines(docs, docs.columns).select("row.*", "kept_text", "n_dropped")
    text = F.when(F.col("n_dropped") > 0, F.col("kept_text")).otherwise(F.col("text"))
    return cleaned.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near copies, by five-word shingles."""
    groups = near_duplicates(_by_key(docs), width=5)
    copies = groups.where(~F.col("kept")).select(F.col("doc_id").alias("row_key"), "component_id")
    members = copies.unionByName(copies.select(F.col("component_id").alias("row_key"), "component_id").distinct())
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    first = (docs.select("row_key", "doc_id").join(members, "row_key").groupBy("component_id")
             .agg(F.min_by("row_key", order).alias("row_key")))
    return _without(docs, members.join(first, "row_key", "left_anti")).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no item of the ``benchmark`` table."""
    items = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    leaks = find_items(_by_key(docs), items).select(F.col("doc_id").alias("row_key"))
    return _without(docs, leaks).select(*docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and whether they decode to exactly its text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    encoded = docs.withColumn("ids", encode_pieces(spark, F.col("text"), model))
    decoded = encoded.withColumn("_decoded", decode_pieces(spark, F.col("ids"), model))
    return decoded.select("doc_id", "lang", "source", "ids", F.size("ids").cast("long").alias("n_tokens"),
                          (F.col("_decoded") == F.coalesce("text", F.lit(""))).alias("decodes_exactly"))


STAGES: list[tuple[str, Stage]] = [
    ("quality rules", drop_poor_texts),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a data folder."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    path = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
