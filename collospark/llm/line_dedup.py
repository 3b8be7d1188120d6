"""Removal of lines that many documents share, over levelled sorted runs of line hashes.

Boilerplate such as menus and licence notes repeats across documents.  Each
repeated line stays in the document with the smallest id and goes from all
others.  Documents are worked off in batches of ascending ids.  The hashes of
all lines seen so far lie in sorted runs; a batch is joined with the runs to
tell new lines from known ones and then adds a run of its own new lines.
Once ``FANOUT`` runs of a level exist they are merged into one run of the next
level, so a long history stays a few runs.

A line that a third of all documents hold is reduced to one row per task
before any shuffle.  Everything here is a Spark expression.
"""

from __future__ import annotations

import string
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from collospark.functions.parsing import evaluate_once
from collospark.operators.sizing import broadcast_if_small
from collospark.session import new_work_dir

BATCHES = 4
FANOUT = 3
MIN_CHARS = 10
MAX_SHARED_LINES = 500_000

SPACE = " \t\n\x0b\x0c\r"
KEY = ["_hash", "_check"]


def line_key(line: Column) -> Column:
    """What makes two lines equal: the line without outer white space, A-Z in lower case."""
    bare = F.btrim(line, F.lit(SPACE))
    # Lower-casing is exact and fast where every character takes one byte.
    return (F.when(F.octet_length(bare) == F.length(bare), F.lower(bare))
            .otherwise(F.translate(bare, string.ascii_uppercase, string.ascii_lowercase)))


def long_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, _text, _at, _hash, _check) of every line whose key has ``MIN_CHARS`` code points.

    ``_text`` is a hash of the whole text, which tells apart rows that share an
    id.  Two independent 64-bit hashes stand for the key.
    """
    lines = (docs.where(F.col("doc_id").isNotNull())
             .select("doc_id", F.xxhash64("text").alias("_text"),
                     F.posexplode(F.split("text", "\n", -1)).alias("_at", "_line")))
    keyed = evaluate_once(lines, _key=line_key(F.col("_line")))
    return (keyed.where(F.length("_key") >= MIN_CHARS)
            .select("doc_id", "_text", "_at", F.xxhash64("_key").alias("_hash"),
                    F.xxhash64(F.lit(1), "_key").alias("_check")))


@dataclass
class LineRuns:
    """Sorted runs of line hashes with the smallest document id that holds each line."""

    spark: SparkSession
    folder: str
    levels: dict[int, list[str]] = field(default_factory=dict)
    written: int = 0

    def _new_path(self) -> str:
        self.written += 1
        return f"{self.folder}/run-{self.written}"

    def known(self) -> DataFrame | None:
        """Every line of the runs: its hashes and ``owner``."""
        paths = [p for level in self.levels.values() for p in level]
        if not paths:
            return None
        return self.spark.read.parquet(*paths).where("fresh").select(*KEY, F.col("owner").alias("_owner"))

    def add(self, docs: DataFrame) -> DataFrame:
        """Add a batch, whose ids lie above those of all earlier ones.

        Returns the batch's lines that more than one document holds, with the
        owner that keeps them.
        """
        lines = long_lines(docs).groupBy(*KEY).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        known = self.known()
        lines = lines.join(known, KEY, "left") if known else lines.withColumn("_owner", F.lit(None).cast("long"))
        path = self._new_path()
        (lines.select(*KEY, F.coalesce("_owner", "first").alias("owner"), F.col("_owner").isNull().alias("fresh"),
                      (F.col("_owner").isNotNull() | (F.col("first") < F.col("last"))).alias("shared"))
         .sortWithinPartitions(*KEY).write.parquet(path))
        self.levels.setdefault(0, []).append(path)
        self._compact(0)
        return self.spark.read.parquet(path).where("shared").select(*KEY, "owner")

    def _compact(self, level: int) -> None:
        runs = self.levels[level]
        if len(runs) < FANOUT:
            return
        path = self._new_path()
        (self.spark.read.parquet(*runs).where("fresh").repartition(*KEY).sortWithinPartitions(*KEY)
         .write.parquet(path))
        self.levels[level] = []
        self.levels.setdefault(level + 1, []).append(path)
        self._compact(level + 1)


def shared_lines(docs: DataFrame) -> DataFrame:
    """Hashes and owner of every line that at least two documents hold."""
    runs = LineRuns(docs.sparkSession, new_work_dir(docs.sparkSession, "line-runs"))
    cuts = docs.agg(F.percentile_approx("doc_id", [i / BATCHES for i in range(1, BATCHES)])).first()[0] or []
    edges = [None, *sorted(set(cuts)), None]
    found = []
    for low, high in zip(edges, edges[1:]):
        batch = docs if low is None else docs.where(F.col("doc_id") > low)
        found.append(runs.add(batch if high is None else batch.where(F.col("doc_id") <= high)))
    shared = found[0]
    for more in found[1:]:
        shared = shared.unionByName(more)
    return shared.groupBy(*KEY).agg(F.min("owner").alias("owner"))


def drop_shared_lines(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Texts without the lines that a document with a smaller id holds too.

    Returns one row per document: ``row`` (a struct of the columns ``keep``),
    ``kept_text`` (the other lines in order; empty for a null text), ``n_lines``
    and ``n_dropped``.  Lines of fewer than ``MIN_CHARS`` code points always
    stay, and so do all lines of a document without an id.
    """
    shared = broadcast_if_small(shared_lines(docs), MAX_SHARED_LINES)
    dropped = (long_lines(docs).join(shared, KEY).where(F.col("doc_id") > F.col("owner"))
               .groupBy(F.col("doc_id").alias("_id"), F.col("_text").alias("_of"))
               .agg(F.collect_set("_at").alias("_dropped")))
    rows = docs.select(F.struct(*keep).alias("row"), F.col("doc_id").alias("_doc"), F.xxhash64("text").alias("_text"),
                       F.coalesce("text", F.lit("")).alias("_body"))
    joined = rows.join(dropped, (F.col("_doc") == F.col("_id")) & (F.col("_text") == F.col("_of")), "left")
    split = evaluate_once(joined, _lines=F.split("_body", "\n", -1))
    stay = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("_dropped"))
    text = F.when(F.col("_dropped").isNull(), F.col("_body")).otherwise(
        F.array_join(F.transform(stay, lambda at: F.get("_lines", at)), "\n"))
    return split.select("row", text.alias("kept_text"), F.size("_lines").cast("long").alias("n_lines"),
                        F.coalesce(F.array_size("_dropped"), F.lit(0)).cast("long").alias("n_dropped"))
