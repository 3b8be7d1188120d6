"""Structured Streaming versions of the ingest and counting jobs.

Records land as Parquet files (rec_id, source_file, line, landed_at) in a
landing folder per record table.  Every job keeps its progress (and any
aggregation state) in a checkpoint folder, so a stopped job resumes where it
left off: sinks are either Spark's file sink (exactly once through its
commit log) or an ``UpsertLog`` written from ``foreachBatch``, in which a
replayed epoch takes the place of its first run.  An output belongs to the
checkpoint that started it; a run with another one is refused.

No job sets a watermark: every record counts however late it lands, so state
keeps one row per key (decade, pair, hour window).  Sessions made by
``collospark.session.build_session`` keep that state in the RocksDB state
store, on disk rather than in executor memory.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from collospark.operators.counts import bigram_counts, decade_totals
from collospark.operators.filters import filter_bigrams, filter_unigrams, with_decade
from collospark.functions.parsing import decade_of
from collospark.operators.ingest_reports import first_deliveries
from collospark.plans.incremental import CollocationPublisher
from collospark.schemas import RECORD_LINES
from collospark.sinks import fs
from collospark.sources.records import parse_records, stop_entries
from collospark.streaming.sinks import UpsertLog

CORPUS_COLUMNS = ["order", "rec_id", "source_file", "landed_at", "w1", "w2", "year", "decade",
                  "occurrences"]
QUARANTINE_COLUMNS = ["order", "rec_id", "source_file", "line", "reason"]


# Most files that one trigger adds to a folder of the typed table.
FILES_PER_FOLDER = 2


@dataclass
class Trigger:
    """How a run processes what has landed: all of it now, or at a fixed pace."""

    available_now: bool = True
    processing_time: str | None = None
    max_files_per_trigger: int | None = None

    @property
    def runs_to_end(self) -> bool:
        """True when a run stops by itself after processing what has landed."""
        return not self.processing_time

    def apply(self, writer):
        if self.processing_time:
            return writer.trigger(processingTime=self.processing_time)
        return writer.trigger(availableNow=True)


def record_stream(spark: SparkSession, landing: str, trigger: Trigger | None = None) -> DataFrame:
    """Landing record files as a stream (rec_id, source_file, line, landed_at)."""
    reader = spark.readStream.schema(RECORD_LINES).format("parquet")
    if trigger and trigger.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", trigger.max_files_per_trigger)
    return reader.load(landing)


def _parsed_both(uni: DataFrame, big: DataFrame) -> DataFrame:
    return parse_records(uni, 1).unionByName(parse_records(big, 2))


def _await(queries: list[StreamingQuery], trigger: Trigger) -> list[StreamingQuery]:
    """Wait for runs that end by themselves; continuous runs are left running.

    Continuous runs are named (``collospark-...``) so they can be found and
    stopped through ``spark.streams``.
    """
    if not trigger.runs_to_end:
        return queries
    for q in queries:
        q.awaitTermination()
        if q.exception():
            raise q.exception()
    return queries


def ingest_records(uni: DataFrame, big: DataFrame, table: str, quarantine: str,
                   checkpoint: str, trigger: Trigger = Trigger()) -> list[StreamingQuery]:
    """Typed records to ``table`` (partitioned by order and decade), rejects to ``quarantine``.

    Both sinks are Spark's file sink, which commits each micro-batch exactly
    once; readers of the folders see only committed files.
    """
    parsed = _parsed_both(uni, big)
    typed = (parsed.where(F.col("reason").isNull())
             .withColumn("decade", decade_of(F.col("year")))
             .select(*CORPUS_COLUMNS)
             .repartition("order", "decade", F.pmod(F.xxhash64("rec_id"), F.lit(FILES_PER_FOLDER))))
    rejects = parsed.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
    runs = [
        trigger.apply(typed.writeStream.format("parquet").partitionBy("order", "decade")
                      .queryName("collospark-ingest-typed")
                      .option("checkpointLocation", f"{checkpoint}/typed")).start(table),
        trigger.apply(rejects.writeStream.format("parquet")
                      .queryName("collospark-ingest-quarantine")
                      .option("checkpointLocation", f"{checkpoint}/quarantine")).start(quarantine),
    ]
    return _await(runs, trigger)


def _upsert_run(rows: DataFrame, log: UpsertLog, checkpoint: str, trigger: Trigger,
                name: str, mode: str = "update") -> StreamingQuery:
    spark = rows.sparkSession
    fs.claim_output(spark, log.root, checkpoint)

    def upsert(df: DataFrame, epoch: int) -> None:
        log.write_epoch(log.merge(df) if log.merge else df, epoch)
        fs.claim_output(spark, log.root, checkpoint)

    writer = (rows.writeStream.outputMode(mode).queryName(f"collospark-{name}")
              .option("checkpointLocation", checkpoint).foreachBatch(upsert))
    return _await([trigger.apply(writer).start()], trigger)[0]


def decade_totals_stream(uni: DataFrame, stopword_lines: DataFrame, out: str, checkpoint: str,
                         trigger: Trigger = Trigger()) -> UpsertLog:
    """Running decade totals of surviving 1-gram occurrences, upserted each trigger."""
    loaded = (parse_records(uni, 1).where(F.col("reason").isNull())
              .select(F.col("w1").alias("word"), "year", "occurrences"))
    kept = with_decade(filter_unigrams(loaded, stop_entries(stopword_lines)))
    log = UpsertLog(uni.sparkSession, out, ["decade"], ["decade", "n"])
    _upsert_run(decade_totals(kept), log, checkpoint, trigger, "decade-totals")
    return log


def pair_counts_stream(big: DataFrame, stopword_lines: DataFrame, out: str, checkpoint: str,
                       trigger: Trigger = Trigger()) -> UpsertLog:
    """Running (decade, w1, w2, c12) counts, changed keys upserted each trigger."""
    loaded = (parse_records(big, 2).where(F.col("reason").isNull())
              .select("w1", "w2", "year", "occurrences"))
    kept = with_decade(filter_bigrams(loaded, stop_entries(stopword_lines)))
    log = UpsertLog(big.sparkSession, out, ["decade", "w1", "w2"], ["decade", "w1", "w2", "c12"])
    _upsert_run(bigram_counts(kept), log, checkpoint, trigger, "pair-counts")
    return log


def landing_monitor_stream(uni: DataFrame, big: DataFrame, out: str, checkpoint: str,
                           trigger: Trigger = Trigger()) -> UpsertLog:
    """Records, loaded and rejected per (order, UTC landing hour), late records included."""
    parsed = _parsed_both(uni, big)
    hourly = (parsed.groupBy("order", F.window("landed_at", "1 hour").alias("w"))
              .agg(F.count(F.lit(1)).alias("records"),
                   F.sum(F.when(F.col("reason").isNull(), 1).otherwise(0)).cast("bigint").alias("loaded"))
              .select("order", F.col("w.start").alias("window_start"), "records", "loaded",
                      (F.col("records") - F.col("loaded")).alias("rejected")))
    log = UpsertLog(uni.sparkSession, out, ["order", "window_start"],
                    ["order", "window_start", "records", "loaded", "rejected"])
    _upsert_run(hourly, log, checkpoint, trigger, "landing-monitor")
    return log


def first_deliveries_stream(uni: DataFrame, big: DataFrame, out: str, checkpoint: str,
                            trigger: Trigger = Trigger()) -> UpsertLog:
    """One row per (order, source_file, line): its first arrival, however late a copy lands.

    Each trigger writes the first arrivals among its own records, and the
    table keeps the earliest of all triggers, so no copy is ever passed on.
    Spark keeps no state per line: it would hold every line ever landed.
    """
    cols = ["rec_id", "source_file", "line", "landed_at"]
    landed = (uni.select(F.lit(1).alias("order"), *cols)
              .unionByName(big.select(F.lit(2).alias("order"), *cols)))
    log = UpsertLog(uni.sparkSession, out, ["order", "source_file", "line"],
                    ["order", "rec_id", "source_file", "line", "landed_at"], merge=first_deliveries)
    _upsert_run(landed, log, checkpoint, trigger, "first-deliveries", mode="append")
    return log


def collocations_stream(uni: DataFrame, big: DataFrame, stopword_lines: DataFrame, root: str,
                        checkpoint: str, trigger: Trigger = Trigger()) -> CollocationPublisher:
    """Republish each decade's top pairs after every trigger.

    Each micro-batch's counts are merged into a ``CollocationPublisher``
    under ``root`` (keyed by the epoch, so a replayed epoch is not added
    twice), which rewrites the report of only the decades it touched.
    """
    spark = uni.sparkSession
    fs.claim_output(spark, root, checkpoint)
    publisher = CollocationPublisher(spark, root)
    cols = ["rec_id", "source_file", "line", "landed_at"]
    both = (uni.select(F.lit(1).alias("order"), *cols)
            .unionByName(big.select(F.lit(2).alias("order"), *cols)))

    def publish(batch: DataFrame, epoch: int) -> None:
        fs.claim_output(spark, root, checkpoint)
        batch = batch.persist()
        publisher.add_batch(batch.where(F.col("order") == 1).drop("order"),
                            batch.where(F.col("order") == 2).drop("order"),
                            stopword_lines, batch=f"epoch{epoch}")
        batch.unpersist()

    writer = (both.writeStream.queryName("collospark-collocations")
              .option("checkpointLocation", checkpoint).foreachBatch(publish))
    _await([trigger.apply(writer).start()], trigger)
    return publisher
