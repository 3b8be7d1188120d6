"""An exactly-once keyed upsert table for ``foreachBatch`` sinks.

Each micro-batch (epoch) writes the rows it changed to
``<root>/epoch=<id>/attempt=<time>-<uuid>``; an attempt counts once Spark
committed it.  A replayed epoch is written again, which also lets Spark commit
its state, and readers take the newest committed attempt.  One that died
mid-write leaves an uncommitted attempt that readers ignore.  The current
table is, for every key, its row from the newest epoch, or what ``merge``
makes of its rows from all epochs.  Every
``WHOLE_EVERY`` epochs the whole table is written as one attempt, so readers
never go further back than that.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collospark.sinks import fs


WHOLE_EVERY = 50


class UpsertLog:
    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], columns: Sequence[str],
                 merge: Callable[[DataFrame], DataFrame] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.columns = list(columns)
        self.merge = merge

    def _committed(self) -> list[tuple[int, str]]:
        """The attempts that make up the current table, with their epochs, oldest first."""
        out: list[tuple[int, str]] = []
        for name in fs.child_dirs(self.spark, self.root):
            if not name.startswith("epoch="):
                continue
            epoch_dir = f"{self.root}/{name}"
            done = [a for a in fs.child_dirs(self.spark, epoch_dir)
                    if fs.is_complete(self.spark, f"{epoch_dir}/{a}")]
            if done:
                whole = [a for a in done if a.startswith("attempt=whole")]
                out = [] if whole else out
                out.append((int(name[len("epoch="):]), f"{epoch_dir}/{max(whole or done)}"))
        return out

    def write_epoch(self, rows: DataFrame, epoch_id: int) -> None:
        """Record the rows an epoch changed; those of a replayed epoch replace its earlier ones."""
        rows.select(*self.columns).write.parquet(self._attempt(epoch_id, ""))
        if epoch_id % WHOLE_EVERY == WHOLE_EVERY - 1:
            self.read().write.parquet(self._attempt(epoch_id, "whole-"))

    def _attempt(self, epoch_id: int, kind: str) -> str:
        return f"{self.root}/epoch={epoch_id:012d}/attempt={kind}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"

    def read(self) -> DataFrame:
        """The current table: each key's row from the newest epoch that wrote it, or its merged rows.

        All committed attempts are read in one scan; ``epoch`` comes from the
        folder names.
        """
        committed = self._committed()
        if not committed:
            raise FileNotFoundError(f"no committed epoch under {self.root}")
        rows = self.spark.read.option("basePath", self.root).parquet(*[p for _, p in committed])
        if self.merge:
            return self.merge(rows).select(*self.columns)
        values = [c for c in self.columns if c not in self.keys]
        newest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), F.col("epoch")).alias("_v"))
        return newest.select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in values]).select(*self.columns)
