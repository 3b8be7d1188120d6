"""Reports on delivered record files: quality, lateness and re-deliveries.

All are single aggregations keyed by file (or by file and line) whose
functions -- count, sum, min, max, min_by -- have a partial phase,
so even a file holding a third of all records is pre-aggregated in every
task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collospark.operators.sizing import join_spread
from collospark.sources.records import parse_records

MICROS_PER_SECOND = 1_000_000
LATE_AFTER_SECONDS = 3600


def _both(unigram_lines: DataFrame, bigram_lines: DataFrame) -> DataFrame:
    return parse_records(unigram_lines, 1).unionByName(parse_records(bigram_lines, 2))


def _count_if(cond) -> F.Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def ingest_quality_report(unigram_lines: DataFrame, bigram_lines: DataFrame) -> DataFrame:
    """Per (order, source_file): records, loaded, rejected per reason, year range, landing range."""
    reason = F.col("reason")
    loaded = reason.isNull()
    return (_both(unigram_lines, bigram_lines)
            .groupBy("order", "source_file")
            .agg(F.count(F.lit(1)).alias("records"),
                 _count_if(loaded).alias("loaded"),
                 _count_if(reason == "field_count").alias("field_count"),
                 _count_if(reason == "token_count").alias("token_count"),
                 _count_if(reason == "bad_year").alias("bad_year"),
                 _count_if(reason == "bad_count").alias("bad_count"),
                 F.min(F.when(loaded, F.col("year"))).alias("min_year"),
                 F.max(F.when(loaded, F.col("year"))).alias("max_year"),
                 F.min("landed_at").alias("first_landed"),
                 F.max("landed_at").alias("last_landed")))


def _landings(unigram_lines: DataFrame, bigram_lines: DataFrame) -> DataFrame:
    cols = ["rec_id", "source_file", "line", "landed_at"]
    return (unigram_lines.select(F.lit(1).alias("order"), *cols)
            .unionByName(bigram_lines.select(F.lit(2).alias("order"), *cols)))


def _whole_seconds(micros) -> F.Column:
    # micros is never negative here, so truncation is rounding down.
    return ((micros - micros % MICROS_PER_SECOND) / MICROS_PER_SECOND).cast("bigint")


def late_delivery_report(unigram_lines: DataFrame, bigram_lines: DataFrame) -> DataFrame:
    """Per (order, source_file): records, late_records and max_delay_seconds.

    A record is late when it landed more than an hour after the file's first
    record.  The per-file first landing is a small table (one row per file)
    joined back to the records, which are spread over buckets so that a file
    with a third of all records is not gathered in one task.
    """
    rows = _landings(unigram_lines, bigram_lines).select(
        "order", "source_file", F.unix_micros("landed_at").alias("_t"))
    first = rows.groupBy("order", "source_file").agg(F.min("_t").alias("_first"))
    late = (F.col("_t") - F.col("_first")) > F.lit(LATE_AFTER_SECONDS * MICROS_PER_SECOND)
    return (join_spread(rows, first, ["order", "source_file"], ["_t"])
            .groupBy("order", "source_file")
            .agg(F.count(F.lit(1)).alias("records"),
                 _count_if(late).alias("late_records"),
                 _whole_seconds(F.max("_t") - F.min("_first")).alias("max_delay_seconds")))


def first_deliveries(landings: DataFrame) -> DataFrame:
    """The earliest landing of every (order, source_file, line), and how many there are.

    Ties are broken by the smallest rec_id; a missing time or id comes first.
    Both make up one number, as the least number of a group can be kept in a
    hash table, while a struct would have all lines sorted.
    """
    first = F.lit(-2**63).cast("decimal(19,0)")
    landed, rec_id = (F.coalesce(c.cast("decimal(19,0)"), first) for c in (F.unix_micros("landed_at"), F.col("rec_id")))
    order = landed * F.lit("1" + "0" * 19).cast("decimal(20,0)") + rec_id
    return (landings.withColumn("_order", order)
            .groupBy("order", "source_file", "line")
            .agg(F.min_by("rec_id", "_order").alias("rec_id"), F.min_by("landed_at", "_order").alias("landed_at"),
                 F.count(F.lit(1)).alias("copies"))
            .select("order", "rec_id", "source_file", "line", "landed_at", "copies"))


def drop_redelivered_records(unigram_lines: DataFrame, bigram_lines: DataFrame) -> DataFrame:
    """One row per (order, source_file, byte-identical line): the first delivery and its copies."""
    return first_deliveries(_landings(unigram_lines, bigram_lines))
