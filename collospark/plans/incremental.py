"""Keeping counts and collocations current as records land, late or wrongly delivered ones too.

Every batch is one Spark write to a new folder::

    <root>/batch=<number>-<key>-<id>/kind=<words|totals|pairs|ids|withdrawn>/decade=<d>/part-*.parquet

Spark's success marker makes the whole batch part of the state; a batch that
was stopped before has none and is never read.  Counts are kept per delivered
file and summed on reading, so a file is taken back by writing down its name.

The report is small (k rows per decade) and lies in versions partitioned by
decade.  Every batch has its own version, which holds only the decades that
the batch touched, as they stood after it.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections import Counter
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from collospark.operators.contenders import contenders, words_of
from collospark.operators.filters import filter_bigrams, filter_unigrams, with_decade
from collospark.operators.joins import attach_first_count, attach_second_count
from collospark.operators.ranking import RANK_COLUMNS, top_collocations
from collospark.operators.scoring import score_pairs
from collospark.operators.sizing import broadcast_if_small
from collospark.schemas import DEFAULT_TOP_K
from collospark.sinks import fs
from collospark.sinks.stages import write_report
from collospark.sources.records import parse_records, stop_entries

# Records landed at or after this instant form the default upsert batch.
DEFAULT_CUTOFF = dt.datetime(2026, 3, 16, 0, 0, 0, tzinfo=dt.timezone.utc)

SECONDS_PER_DAY = 86_400

# Rows of every kind; each kind uses some of the columns.
ROWS = ("kind string, decade int, source_file string, w1 string, w2 string, n bigint, "
        "order int, rec_id bigint, landed_at timestamp")
COLUMNS = [c.strip().split(" ")[0] for c in ROWS.split(",")]
REPORT = "decade int, rank int, w1 string, w2 string, llr double"
COUNT_KEYS = {"words": ["decade", "w1"], "totals": ["decade"], "pairs": ["decade", "w1", "w2"]}

MAX_WITHDRAWN = 100_000

# Share of a decade's last k-th best score that its next k-th best is expected to reach.
EXPECTED = 0.9

# Small Spark jobs started side by side, so that one plans while others run.
JOBS_AT_ONCE = 8


def _number(folder: str) -> int:
    """The number in a folder name such as ``batch=00000012-...``."""
    return int(folder.split("=", 1)[1].split("-", 1)[0])


def _committed(spark: SparkSession, root: str, kind: str) -> list[str]:
    """Folders ``<kind>=<number>-...`` whose write has ended, oldest first."""
    names = [n for n in fs.child_dirs(spark, root) if n.startswith(f"{kind}=")]
    return sorted((n for n in names if fs.is_complete(spark, f"{root}/{n}")), key=_number)


def _side_by_side(job: Callable[[Any], None], items: list) -> None:
    """Run a job for every item, several at once; the first failure is raised when all have ended."""
    if len(items) == 1:
        job(items[0])
        return
    with ThreadPoolExecutor(JOBS_AT_ONCE) as pool:
        list(pool.map(job, items))


def _as_rows(kind: str, df: DataFrame, more: Iterable[str] = ()) -> DataFrame:
    """A table in the columns of ``ROWS``, those it lacks null, and ``more`` of its own."""
    kinds = dict(c.strip().split(" ") for c in ROWS.split(","))
    df = df.withColumn("kind", F.lit(kind))
    return df.select(*more, *(F.col(c) if c in df.columns else F.lit(None).cast(kinds[c]).alias(c) for c in COLUMNS))


def _all_rows(tables: dict[str, DataFrame], more: Iterable[str] = ()) -> DataFrame:
    """Tables by their kind as one table of ``ROWS`` and ``more`` columns."""
    first, *rest = (_as_rows(kind, df, more) for kind, df in tables.items())
    for rows in rest:
        first = first.unionByName(rows)
    return first


class CountStore:
    """Word counts, decade totals and pair counts kept current batch by batch.

    One job at a time may write to a store.  With ``upto``, a store is read as
    it stood after the batch of that number, and with ``recent`` as if these
    ``ROWS`` had been merged after it.
    """

    # Batches read together before they are summed into one.
    FOLD_AFTER = 12

    def __init__(self, spark: SparkSession, root: str, upto: int | None = None, recent: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.upto = upto
        self.recent = recent

    def batches(self) -> list[str]:
        """Folders of all committed batches, oldest first."""
        names = _committed(self.spark, self.root, "batch")
        return names if self.upto is None else [n for n in names if _number(n) <= self.upto]

    def _live(self) -> list[str]:
        """Batches that make up the state: the newest sum of earlier batches, and those after it."""
        names = self.batches()
        folded = [i for i, name in enumerate(names) if "-fold-" in name]
        return names[folded[-1]:] if folded else names

    def _folders(self, kind: str) -> list[str]:
        """The decade folders of a kind in all live batches."""
        kinds = [f"{self.root}/{name}/kind={kind}" for name in self._live()]
        return [f"{folder}/{decade}" for folder in kinds for decade in fs.child_dirs(self.spark, folder)]

    def _rows(self, kind: str) -> DataFrame:
        """Rows of a kind in all live batches; the folders of other kinds are not even listed.

        Given the decade folders, Spark lists them in one job and not in one per batch.
        """
        recent = [] if self.recent is None else [self.recent.where(F.col("kind") == kind).select(*COLUMNS)]
        folders = self._folders(kind)
        if not folders:
            return recent[0] if recent else self.spark.createDataFrame([], ROWS)
        rows = self.spark.read.schema(f"{ROWS}, batch string").option("basePath", self.root).parquet(*folders)
        return rows.select(*COLUMNS).unionByName(recent[0]) if recent else rows

    def withdrawn(self) -> DataFrame:
        """Names of the files that were taken back."""
        return self._rows("withdrawn").select("source_file").distinct()

    def _standing(self, kind: str) -> DataFrame:
        """Rows of files that were not taken back."""
        if not self._folders("withdrawn"):
            return self._rows(kind)
        return self._rows(kind).join(broadcast_if_small(self.withdrawn(), MAX_WITHDRAWN), "source_file", "left_anti")

    def counts(self, kind: str, decades: list[int] | None = None) -> DataFrame:
        """Current ``words`` (w1, n), ``totals`` (n) or ``pairs`` (w1, w2, n) per decade, of all or some decades."""
        rows = self._standing(kind)
        rows = rows if decades is None else rows.where(F.col("decade").isin(decades))
        return rows.groupBy(*COUNT_KEYS[kind]).agg(F.sum("n").alias("n"))

    def _next(self) -> int:
        """The first number that no batch has, committed or not."""
        taken = [_number(n) for n in fs.child_dirs(self.spark, self.root) if n.startswith("batch=")]
        return max(taken, default=0) + 1

    def _write(self, rows: DataFrame, key: str, number: int | None = None) -> None:
        folder = f"{self.root}/batch={number or self._next():08d}-{key}-{uuid.uuid4().hex[:8]}"
        # Adaptive execution sizes the files of each decade.  Record ids have no decade and are dealt out one by one.
        rows.hint("rebalance", F.col("kind"), F.col("decade"), F.col("rec_id")).write.partitionBy("kind", "decade").parquet(folder)

    def merge(self, batch: str | None = None, **tables: DataFrame) -> None:
        """Add tables of count deltas and record ids by their kind, all at once.

        A batch whose key was merged before is skipped.
        """
        key = "new" if batch is None else hashlib.sha256(batch.encode()).hexdigest()[:12]
        if batch is not None and any(name.split("-")[1] == key for name in self.batches()):
            return
        self._write(_all_rows(tables), key)
        if len(self._live()) > self.FOLD_AFTER:
            self.fold()

    def merge_each(self, batches: list[DataFrame]) -> list[str]:
        """Add several batches of ``ROWS``, written side by side; returns their folders in the same order."""
        first = self._next()
        _side_by_side(lambda i: self._write(batches[i], "new", first + i), list(range(len(batches))))
        return [name for name in self.batches() if _number(name) >= first]

    def fold(self, counts: CountStore | None = None) -> None:
        """Sum all batches into one; what was taken back is left out for good.

        ``counts`` may give the same rows from fewer files.
        """
        counts = counts or self
        sums = [_as_rows(kind, counts._standing(kind).groupBy(*keys, "source_file").agg(F.sum("n").alias("n")))
                for kind, keys in COUNT_KEYS.items()]
        rows = _as_rows("ids", counts._rows("ids")).unionByName(_as_rows("withdrawn", counts.withdrawn()))
        for part in sums:
            rows = rows.unionByName(part)
        self._write(rows, "fold")

    def unmerged(self, lines: DataFrame, order: int) -> DataFrame:
        """Records that no committed batch has merged yet.

        Only ids of records that landed no earlier than the first of ``lines``
        are looked at.
        """
        seen = self._rows("ids").where(F.col("order") == order)
        first = lines.agg(F.min("landed_at")).first()[0]
        if first is not None:
            seen = seen.where((F.col("landed_at") >= F.lit(first)) | F.col("landed_at").isNull())
        return lines.join(seen.select("rec_id"), "rec_id", "left_anti")

    def withdraw(self, files: Iterable[str]) -> None:
        """Take back every record of the named files, also those that land later.

        Names that occur nowhere, or were taken back before, change nothing.
        """
        names = self.spark.createDataFrame([(name,) for name in set(files)], "source_file string")
        names = names.join(self.withdrawn(), "source_file", "left_anti")
        if names.isEmpty():
            return
        held = self._rows("words").unionByName(self._rows("pairs")).select("source_file", "decade").distinct()
        self.merge(withdrawn=names.join(held, "source_file", "left"))

    def touched(self, batch: str) -> list[int]:
        """Decades that a batch touches, from the names of its folders."""
        decades: set[int] = set()
        for kind in ("words", "pairs", "withdrawn"):
            found = fs.child_dirs(self.spark, f"{self.root}/{batch}/kind={kind}")
            decades |= {int(d.split("=")[1]) for d in found if d.split("=")[1].lstrip("-").isdigit()}
        return sorted(decades)

    def unigram_counts(self) -> DataFrame:
        """(decade, word, c, n) with each decade's current total."""
        totals = self.counts("totals")
        return (self.word_counts()
                .join(totals, "decade", "left").na.fill(0, ["n"]).select("decade", "word", "c", "n"))

    def pair_counts(self, decades: list[int] | None = None) -> DataFrame:
        """(decade, w1, w2, c12)."""
        return self.counts("pairs", decades).withColumnRenamed("n", "c12")

    def word_counts(self, decades: list[int] | None = None) -> DataFrame:
        """(decade, word, c)."""
        return self.counts("words", decades).select("decade", F.col("w1").alias("word"), F.col("n").alias("c"))

    def scores(self, words: DataFrame, decades: list[int] | None = None, method: str = "stable") -> DataFrame:
        """Scores of the stored pairs by ``words``, the stored word counts, whose sum is the decade's total.

        ``words`` is read three times and best kept in the cache, which also
        spares Spark from planning all pairs again to choose folders of words.
        """
        totals = words.groupBy("decade").agg(F.sum("c").alias("n"))
        return _scores(self.pair_counts(decades), words, totals, method)


def _scores(pairs: DataFrame, words: DataFrame, totals: DataFrame, method: str = "stable") -> DataFrame:
    return score_pairs(attach_second_count(attach_first_count(pairs, words, totals), words), method)


# ---- counts of a batch ----------------------------------------------------------

def utc_day(ts: str = "landed_at") -> Column:
    """Days since 1970-01-01 in UTC, whatever the session time zone; 0 for records without a time."""
    seconds = F.unix_seconds(F.col(ts))
    day = ((seconds - F.pmod(seconds, F.lit(SECONDS_PER_DAY))) / SECONDS_PER_DAY).cast("int")
    return F.coalesce(day, F.lit(0))


def batch_counts(lines: DataFrame, order: int, stopword_lines: DataFrame, by: Iterable[str] = ()) -> dict[str, DataFrame]:
    """Counts of surviving records per file, by kind, and the ids of all records; ``by`` names columns to keep apart."""
    by = list(by)
    stop = stop_entries(stopword_lines)
    loaded = parse_records(lines, order).where(F.col("reason").isNull()).withColumn("day", utc_day())
    ids = lines.withColumn("day", utc_day()).select(*by, "source_file", F.lit(order).alias("order"), "rec_id", "landed_at")
    if order == 1:
        kept = with_decade(filter_unigrams(loaded.withColumnRenamed("w1", "word"), stop))
        words = (kept.groupBy(*by, "source_file", "decade", F.col("word").alias("w1"))
                 .agg(F.sum("occurrences").alias("n")))
        totals = words.groupBy(*by, "source_file", "decade").agg(F.sum("n").alias("n"))
        return {"words": words, "totals": totals, "ids": ids}
    kept = with_decade(filter_bigrams(loaded, stop))
    return {"pairs": kept.groupBy(*by, "source_file", "decade", "w1", "w2").agg(F.sum("occurrences").alias("n")), "ids": ids}


def _both(first: dict[str, DataFrame], second: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {**first, **second, "ids": first["ids"].unionByName(second["ids"])}


# ---- batch upserts ------------------------------------------------------------

def _landed_since(lines: DataFrame, cutoff: dt.datetime) -> DataFrame:
    micros = int(cutoff.timestamp() * 1_000_000)
    return lines.where(F.unix_micros("landed_at") >= F.lit(micros))


def seed_word_store(store: CountStore, stored_words: DataFrame) -> None:
    """Start a store from stored word counts (decade, word, c, n): n is the decade's largest n."""
    totals = stored_words.groupBy("decade").agg(F.max("n").alias("n"))
    store.merge(words=stored_words.select("decade", F.col("word").alias("w1"), F.col("c").alias("n")), totals=totals)


def seed_pair_store(store: CountStore, stored_pairs: DataFrame) -> None:
    """Start a store from stored pair counts (decade, w1, w2, c12)."""
    store.merge(pairs=stored_pairs.withColumnRenamed("c12", "n"))


def merge_word_counts(store: CountStore, unigram_lines: DataFrame, stopword_lines: DataFrame,
                      cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Upsert 1-grams landed at or after ``cutoff`` into the store's word counts and totals.

    Returns (decade, word, c, n) for every stored or new key.  Records merged
    before (by rec_id) are skipped, so re-running a batch adds nothing.
    """
    store.merge(**batch_counts(store.unmerged(_landed_since(unigram_lines, cutoff), 1), 1, stopword_lines))
    return store.unigram_counts()


def merge_pair_counts(store: CountStore, bigram_lines: DataFrame, stopword_lines: DataFrame,
                      cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Upsert 2-grams landed at or after ``cutoff`` into the store's pair counts."""
    store.merge(**batch_counts(store.unmerged(_landed_since(bigram_lines, cutoff), 2), 2, stopword_lines))
    return store.pair_counts()


# ---- publishing -----------------------------------------------------------------

class CollocationPublisher:
    """Counts and a per-decade report kept current as batches of records arrive.

    ``add_batch`` merges a batch's counts and rewrites the report folders of
    only the decades the batch touched; ``published`` reads the newest report
    of every decade.
    """

    # Stored words from which on leaving out pairs saves more time than it takes.
    MANY_WORDS = 5_000_000

    def __init__(self, spark: SparkSession, root: str, k: int = DEFAULT_TOP_K):
        self.spark = spark
        self.root = root.rstrip("/")
        self.k = k
        self.store = CountStore(spark, f"{self.root}/counts")
        self.reports = f"{self.root}/report"

    def publish(self) -> None:
        """Write the report of every batch that has none yet."""
        done = set(map(_number, _committed(self.spark, self.reports, "v")))
        waiting = [name for name in self.store.batches() if "-fold-" not in name and _number(name) not in done]
        _side_by_side(self._publish_batch, waiting)

    def publish_each(self, batches: dict[str, CountStore]) -> None:
        """Write the reports of new batches, each from the counts given with it."""
        _side_by_side(lambda item: self._publish_batch(*item), list(batches.items()))

    def _publish_batch(self, batch: str, counts: CountStore | None = None) -> None:
        """Rewrite the report of the decades that a batch touches, from the counts up to this batch.

        A version is numbered like its batch.  A row without a rank stands for
        each rewritten decade, so that one left without pairs loses its old
        report.
        """
        decades = self.store.touched(batch)
        if not decades:
            return
        number = _number(batch)
        marks = self.spark.range(1).select(F.explode(F.array(*map(F.lit, decades))).alias("decade"))
        store = counts or CountStore(self.spark, self.store.root, number)
        words = store.word_counts(decades).persist()
        rows = self._best(store, words, decades).unionByName(marks, allowMissingColumns=True)
        version = f"{self.reports}/v={number:08d}-{uuid.uuid4().hex[:8]}"
        rows.repartition("decade").write.partitionBy("decade").parquet(version)
        words.unpersist()

    def _expected(self, decades: list[int]) -> dict[int, float]:
        """The score that the k-th best pair is expected to reach, of decades with k pairs in their newest report."""
        last = self.published().where(F.col("decade").isin(decades)).groupBy("decade")
        last = last.agg(F.min("llr").alias("llr"), F.count(F.lit(1)).alias("found")).collect()
        return {r.decade: r.llr * EXPECTED for r in last if r.found == self.k and r.llr > 0}

    def _best(self, store: CountStore, words: DataFrame, decades: list[int]) -> DataFrame:
        """The k best pairs of some decades.

        Pairs that cannot reach the score expected of their decade's k-th best
        are neither joined with word counts nor scored: once k others reach
        it, none of them is among the best.  Where k others do not, all pairs
        are scored.
        """
        sizes = (words.groupBy("decade").agg(F.sum("c").alias("n"), F.max("c").alias("most"),
                                             F.count(F.lit(1)).alias("words")).collect())
        expected = self._expected(decades) if sum(r.words for r in sizes) >= self.MANY_WORDS else {}
        if not expected:
            return top_collocations(store.scores(words, decades), self.k)
        sizes = self.spark.createDataFrame([(r.decade, r.n, r.most, expected.get(r.decade)) for r in sizes],
                                           "decade int, n bigint, most bigint, reach double")
        pairs = contenders(store.pair_counts(decades), words, sizes).persist()
        best = top_collocations(_scores(pairs, words_of(pairs, words), sizes.select("decade", "n")), self.k).collect()
        pairs.unpersist()
        reached = Counter(r.decade for r in best if r.llr >= expected.get(r.decade, 0))
        missed = [decade for decade in expected if reached[decade] < self.k]
        rows = self.spark.createDataFrame([r for r in best if r.decade not in missed], REPORT)
        if not missed:
            return rows
        words = words.where(F.col("decade").isin(missed))
        return rows.unionByName(top_collocations(store.scores(words, missed), self.k))

    def published(self) -> DataFrame:
        """(decade, rank, w1, w2, llr) of every decade's newest report."""
        newest: dict[str, str] = {}
        for version in _committed(self.spark, self.reports, "v"):
            newest |= {decade: version for decade in fs.child_dirs(self.spark, f"{self.reports}/{version}")}
        if not newest:
            return self.spark.createDataFrame([], REPORT)
        rows = (self.spark.read.schema(f"{REPORT}, v string").option("basePath", self.reports)
                .parquet(*(f"{self.reports}/{version}/{decade}" for decade, version in newest.items())))
        return rows.where(F.col("rank").isNotNull()).select(*RANK_COLUMNS)

    def add_batch(self, unigram_lines: DataFrame, bigram_lines: DataFrame,
                  stopword_lines: DataFrame, batch: str | None = None) -> None:
        """Merge a batch of raw records and republish the decades it touches.

        Replaying a batch with the same key adds nothing, and publishes again
        what a stop may have kept from being published.
        """
        self.store.merge(batch, **_both(batch_counts(unigram_lines, 1, stopword_lines),
                                        batch_counts(bigram_lines, 2, stopword_lines)))
        self.publish()

    def withdraw(self, files: Iterable[str]) -> None:
        """Take back every record of the named files and republish the decades they touched."""
        self.store.withdraw(files)
        self.publish()

    def write_text_report(self, path: str) -> None:
        write_report(self.published(), path)


def incremental_collocations(publisher: CollocationPublisher, unigram_lines: DataFrame,
                             bigram_lines: DataFrame, stopword_lines: DataFrame) -> DataFrame:
    """Merge the records that no earlier call merged as daily batches (UTC landing day), oldest first.

    Call it again whenever records have landed; late records of an old day
    count like any others.  The records are counted once for all days; each
    day's counts then become a batch with a report of its own, for the decades
    it touched.  Several days are written side by side, as many as are read
    before they are summed.  After a stop the next call goes on with the
    records that were not merged and the batches that have no report.
    """
    spark, store = publisher.spark, publisher.store
    counted = _both(batch_counts(store.unmerged(unigram_lines, 1), 1, stopword_lines, by=["day"]),
                    batch_counts(store.unmerged(bigram_lines, 2), 2, stopword_lines, by=["day"]))
    path = f"{publisher.root}/daily/{uuid.uuid4().hex}"
    _all_rows(counted, ["day"]).hint("rebalance", F.col("day")).write.partitionBy("day").parquet(path)
    days = sorted(int(name.removeprefix("day=")) for name in fs.child_dirs(spark, path))
    before = max(map(_number, store.batches()), default=0)
    landed = spark.read.schema(f"{ROWS}, day int").parquet(path)
    for at in range(0, len(days), store.FOLD_AFTER):
        some = days[at:at + store.FOLD_AFTER]
        names = store.merge_each([landed.where(F.col("day") == day).select(*COLUMNS) for day in some])
        # The days' counts lie in few files here, in many in the store.
        publisher.publish_each({name: CountStore(spark, store.root, before, landed.where(F.col("day") <= day))
                                for name, day in zip(names, some)})
    publisher.publish()
    if len(days) > store.FOLD_AFTER:
        store.fold(CountStore(spark, store.root, before, landed))
    return publisher.published()


def worst_files(rejected: DataFrame) -> list[str]:
    """Of each record table, the file with the most rejected records; ties by name."""
    per_file = rejected.groupBy("order", "source_file").agg(F.count(F.lit(1)).alias("n"))
    worst = per_file.groupBy("order").agg(F.min(F.struct(-F.col("n"), F.col("source_file"))).alias("worst"))
    return [r[0] for r in worst.select("worst.source_file").collect()]
