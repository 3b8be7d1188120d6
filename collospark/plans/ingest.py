"""Ingesting raw record tables into one typed, partitioned table.

``convert_corpus`` writes the well-formed 1-gram and 2-gram records as one
Parquet table partitioned by ``order`` and ``decade`` (so later jobs read
only the decades and orders they need) and the malformed ones to a
quarantine table with their reason, then checks that loaded plus rejected
rows equal the input rows of each order.  Input rows are counted while the
quarantine is written, so each record table is read twice in all.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from collospark.operators.sizing import planned_bytes
from collospark.sinks import fs
from collospark.sources.records import read_ngram_lines, rejected_records, typed_corpus

CORPUS_COLUMNS = ["order", "rec_id", "source_file", "landed_at", "w1", "w2", "year", "decade",
                  "occurrences"]


# A decade's records are dealt into one more file for so many bytes of input.
FILE_BYTES = 512 * 1024 * 1024


def land_sequence_files(spark: SparkSession, unigrams: str, bigrams: str, output: str) -> DataFrame:
    """Turn delivered 1-gram and 2-gram SequenceFiles into record tables that every other job reads.

    Writes ``<output>/unigram_lines.parquet`` and ``<output>/bigram_lines.parquet``
    and returns their records as (order, source_file, line).  Nothing is parsed
    or left out.
    """
    if fs.exists(spark, output):
        raise FileExistsError(f"output location {output} already exists")
    landed = []
    for order, name, path in ((1, "unigram_lines", unigrams), (2, "bigram_lines", bigrams)):
        table = f"{output.rstrip('/')}/{name}.parquet"
        read_ngram_lines(spark, path, "sequencefile").write.parquet(table)
        landed.append(spark.read.parquet(table).select(F.lit(order).alias("order"), "source_file", "line"))
    return landed[0].unionByName(landed[1])


class IngestCountMismatch(RuntimeError):
    """Loaded plus rejected rows do not add up to the input rows of an order."""


def convert_corpus(unigram_lines: DataFrame, bigram_lines: DataFrame, output: str) -> DataFrame:
    """Write ``<output>/corpus`` and ``<output>/quarantine``; return the written corpus table."""
    spark = unigram_lines.sparkSession
    if fs.exists(spark, output):
        raise FileExistsError(f"output location {output} already exists")
    corpus_path, quarantine_path = f"{output}/corpus", f"{output}/quarantine"
    typed = typed_corpus(unigram_lines, bigram_lines)
    files = ceil((planned_bytes(typed) or 0) / FILE_BYTES) or 1
    (typed.repartition("order", "decade", F.pmod(F.xxhash64("rec_id"), F.lit(files)))
     .write.mode("errorifexists").partitionBy("order", "decade").parquet(corpus_path))
    # The quarantine is written without a shuffle, so a task that runs again is counted once.
    read = {1: Observation(), 2: Observation()}
    counted = [lines.observe(read[order], F.count(F.lit(1)).alias("rows"))
               for order, lines in ((1, unigram_lines), (2, bigram_lines))]
    rejected_records(*counted).write.mode("errorifexists").parquet(quarantine_path)
    corpus = spark.read.parquet(corpus_path).select(*CORPUS_COLUMNS)
    # Spark plans no read, and so no count, of a table that it knows to be empty.
    inputs = {order: seen.get.get("rows", 0) for order, seen in read.items()}
    check_ingest_counts(inputs, corpus, spark.read.parquet(quarantine_path))
    return corpus


def check_ingest_counts(inputs: dict[int, int], corpus: DataFrame, quarantine: DataFrame) -> None:
    """Raise when loaded plus rejected rows differ from the input rows of an order."""
    loaded = {r["order"]: r["n"] for r in corpus.groupBy("order").agg(F.count(F.lit(1)).alias("n")).collect()}
    rejected = {r["order"]: r["n"] for r in quarantine.groupBy("order").agg(F.count(F.lit(1)).alias("n")).collect()}
    for order, total in inputs.items():
        got = loaded.get(order, 0) + rejected.get(order, 0)
        if got != total:
            raise IngestCountMismatch(f"order {order}: {got} loaded and rejected rows for {total} input rows")
