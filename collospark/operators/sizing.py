"""Size-checked broadcasting.

A table is broadcast only when its size is known to be small; anything
bigger is left to the planner (and to adaptive execution, which measures
shuffled sides at runtime before converting a join to a broadcast).
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest table shipped to every task.
BROADCAST_BYTES = 32 * 1024 * 1024

# Most buckets that a per-decade table is repeated for.
MAX_BUCKETS = 256

# Rows looked at before a table counts as large.
STOPWORD_BROADCAST_LIMIT = 1_000_000

# A file this small is shipped unmeasured: no common codec unpacks it to more
# than BROADCAST_BYTES.
TINY_FILE_BYTES = 32 * 1024


def planned_bytes(df: DataFrame) -> int | None:
    """Catalyst's upper estimate of the table's size, or None when unavailable."""
    try:
        return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return None


def row_bytes(df: DataFrame) -> Column:
    """Bytes that a row takes: sixteen per column, and the length of text and binary values."""
    lengths = [F.coalesce(F.octet_length(name), F.lit(0)) for name, kind in df.dtypes if kind in ("string", "binary")]
    return reduce(add, lengths, F.lit(16 * len(df.columns)))


def broadcast_if_small(df: DataFrame, max_rows: int, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``broadcast(df)`` when its rows take at most ``max_bytes``, else ``df`` unchanged.

    At most ``max_rows + 1`` rows are measured, so the check stays cheap even
    when the table turns out to be large.
    """
    planned = planned_bytes(df)
    if planned is not None and planned <= TINY_FILE_BYTES:
        return F.broadcast(df)
    rows, size = (df.limit(max_rows + 1).select(row_bytes(df).cast("long").alias("size"))
                  .agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first())
    return F.broadcast(df) if rows <= max_rows and size <= max_bytes else df


def join_spread(df: DataFrame, table: DataFrame, keys: list[str], spread_by: list[str], how: str = "left",
                buckets: int | None = None) -> DataFrame:
    """Join a small table on ``keys`` without gathering the rows of a hot key in one task.

    Rows of ``df`` are dealt into hash buckets of ``spread_by``, and ``table``
    is repeated once per bucket.
    """
    buckets = buckets or min(MAX_BUCKETS, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    spread = df.withColumn("_bucket", F.pmod(F.xxhash64(*spread_by), F.lit(buckets)).cast("int"))
    repeated = table.withColumn("_bucket", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    return spread.join(repeated, [*keys, "_bucket"], how).drop("_bucket")


def join_per_decade(df: DataFrame, per_decade: DataFrame, spread_by: list[str],
                    how: str = "left", buckets: int | None = None) -> DataFrame:
    """Join a table with one row per decade without gathering a decade in one task.

    There are only tens of decades and the recent ones hold most rows, so a
    join on ``decade`` alone would send a whole hot decade to one task.  Rows
    of ``df`` are spread over ``buckets`` hash buckets of ``spread_by`` and
    ``per_decade`` is repeated once per bucket, so the join key is (decade,
    bucket).  The hash is deterministic, so a re-run task sees the same
    buckets.  Adaptive execution usually broadcasts the repeated side, which
    stays tiny, and then nothing is shuffled at all.
    """
    return join_spread(df, per_decade, ["decade"], spread_by, how, buckets)
