"""Opening the corpus tables of a data folder.

A data folder holds one Parquet table per name: ``unigram_lines``,
``bigram_lines``, ``stopword_lines`` and ``stage_lines``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = ("unigram_lines", "bigram_lines", "stopword_lines", "stage_lines")


class CorpusTables:
    """Lazy readers for the tables under ``base``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.base}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    @property
    def unigram_lines(self) -> DataFrame:
        return self.table("unigram_lines")

    @property
    def bigram_lines(self) -> DataFrame:
        return self.table("bigram_lines")

    @property
    def stopword_lines(self) -> DataFrame:
        return self.table("stopword_lines")

    @property
    def stage_lines(self) -> DataFrame:
        return self.table("stage_lines")
