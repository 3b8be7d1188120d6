"""Stage jobs and the restartable whole-analysis job.

The analysis is split into the stages of ``collospark.schemas.STAGE_NAMES``,
each written as text part files in its layout:

    decade_totals, unigram_counts  <- 1-gram records and stop words
    bigram_counts                  <- 2-gram records and stop words
    first_joined                   <- bigram_counts + unigram_counts + decade_totals
    scores                         <- first_joined + unigram_counts
    report                         <- scores (top k per decade)

Every stage is written to a fresh attempt folder
``<output>/<stage>/attempt-<key>-<id>`` and counts as complete once Spark has
committed it (its ``_SUCCESS`` marker exists).  The folder's name also holds a
key of the parameters and inputs that the stage depends on.  A restarted run
reuses complete stages with the same key and redoes the others into new attempt folders, so a stage
interrupted mid-write is never read and never duplicated.  Downstream stages
read their inputs back from the written stage, which also cuts the lineage:
a lost executor recomputes from the last written stage, not from the raw
records.
"""

from __future__ import annotations

import hashlib
import json
import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collospark.operators.counts import attach_totals, bigram_counts, decade_totals, word_counts
from collospark.operators.joins import attach_first_count, attach_second_count
from collospark.operators.ranking import top_collocations
from collospark.operators.scoring import clean_scores, score_pairs
from collospark.plans.pipeline import filtered_bigrams, filtered_unigrams
from collospark.schemas import DEFAULT_MIN_LENGTH, DEFAULT_TOP_K, STAGE_NAMES
from collospark.sinks import fs
from collospark.sinks.stages import write_report, write_stage
from collospark.sources.records import (read_ngram_lines, read_stopword_file, rejected_lines,
                                        rejected_records)
from collospark.sources.stages import (read_bigram_count_stage, read_first_joined_stage,
                                       read_own_stage, read_score_stage, read_stage_folder,
                                       read_unigram_count_stage, stage_line_rejects)


def newest_attempt(spark: SparkSession, folder: str, key: str = "") -> str | None:
    """The newest committed attempt folder in a stage's folder, or None."""
    names = [n for n in fs.child_dirs(spark, folder) if n.startswith(f"attempt-{key}")]
    done = [n for n in names if fs.is_complete(spark, f"{folder}/{n}")]
    return f"{folder}/{max(done, key=lambda n: n.split('-')[2:])}" if done else None


def stage_key(*parts: object) -> str:
    """A short key of the parameters and inputs of a stage."""
    return hashlib.sha256(json.dumps(parts, default=str).encode()).hexdigest()[:12]


class StageFolder:
    """The stage folders of one output location."""

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output.rstrip("/")

    def _root(self, stage: str) -> str:
        return f"{self.output}/{stage}"

    def committed(self, stage: str, key: str = "") -> str | None:
        """The newest committed attempt of ``stage`` with ``key`` (of any without one), or None."""
        return newest_attempt(self.spark, self._root(stage), key)

    def new_attempt(self, stage: str, key: str = "") -> str:
        return f"{self._root(stage)}/attempt-{key or 'plain'}-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"

    def read(self, stage: str, path: str) -> DataFrame:
        """A stage that this class has written, read back."""
        if stage == "quarantine":
            return self.spark.read.parquet(path)
        return read_own_stage(self.spark, path, stage)

    def ensure(self, stage: str, compute: Callable[[], DataFrame], reuse: bool = True, key: str = "") -> DataFrame:
        """The stage's rows: reused when committed with ``key`` (and ``reuse``), else computed and written."""
        done = self.committed(stage, key) if reuse else None
        if done is None:
            done = self.new_attempt(stage, key)
            if stage == "quarantine":
                compute().write.mode("errorifexists").parquet(done)
            else:
                write_stage(compute(), done, stage)
        return self.read(stage, done)

    def write_report(self, collocations: DataFrame, reuse: bool = True, key: str = "") -> str:
        done = self.committed("report", key) if reuse else None
        if done is None:
            done = self.new_attempt("report", key)
            write_report(collocations, done)
        return done


def open_stopwords(spark: SparkSession, path: str) -> DataFrame:
    """Stop-word lines from a Parquet table (line_no, line) or a plain text file."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path)
    return read_stopword_file(spark, path)


def run_collocation_job(spark: SparkSession, stopwords_path: str, unigrams_path: str,
                        bigrams_path: str, output: str, k: int = DEFAULT_TOP_K,
                        method: str = "stable", input_format: str = "parquet",
                        resume: bool = False, until: str | None = None,
                        min_length: int = DEFAULT_MIN_LENGTH) -> DataFrame:
    """Run the whole analysis from files, writing every stage, the quarantine and the report.

    ``output`` must not exist unless ``resume`` is set, in which case
    committed stages left there by a stopped run are reused and the rest are
    redone, among them every stage whose parameters or inputs have changed
    since.  ``until`` stops after the named stage (a partial run).  Returns
    the top ``k`` pairs per decade, ranked from the written scores.
    """
    if not resume and fs.exists(spark, output):
        raise FileExistsError(f"output location {output} already exists")
    stop = open_stopwords(spark, stopwords_path)
    uni = read_ngram_lines(spark, unigrams_path, input_format)
    big = read_ngram_lines(spark, bigrams_path, input_format)
    folder = StageFolder(spark, output)
    order = list(STAGE_NAMES) + ["report"]
    last = order.index(until) if until else len(order) - 1

    inputs = {name: fs.fingerprint(spark, path) for name, path in
              (("stop", stopwords_path), ("uni", unigrams_path), ("big", bigrams_path))}
    counting = (input_format, min_length, inputs["stop"])
    word_key, pair_key = stage_key(counting, inputs["uni"]), stage_key(counting, inputs["big"])
    joined_key = stage_key(word_key, pair_key)
    score_key = stage_key(joined_key, method)
    keys = {"decade_totals": word_key, "unigram_counts": word_key, "bigram_counts": pair_key,
            "first_joined": joined_key, "scores": score_key}

    folder.ensure("quarantine", lambda: rejected_records(uni, big), resume,
                  stage_key(input_format, inputs["uni"], inputs["big"]))
    done: dict[str, DataFrame] = {}

    def step(stage: str, compute: Callable[[], DataFrame]) -> bool:
        done[stage] = folder.ensure(stage, compute, resume, keys[stage])
        return order.index(stage) >= last

    def words() -> DataFrame:
        counts = word_counts(filtered_unigrams(uni, stop, min_length))
        return attach_totals(counts, counts.groupBy("decade").agg(F.sum("c").alias("n")))

    # Totals are summed from the written word counts, so the records are parsed once.
    step("unigram_counts", words)
    if step("decade_totals", lambda: done["unigram_counts"].groupBy("decade").agg(F.sum("c").alias("n"))):
        return done["decade_totals"]
    if last == order.index("unigram_counts"):
        return done["unigram_counts"]
    if step("bigram_counts", lambda: bigram_counts(filtered_bigrams(big, stop, min_length))):
        return done["bigram_counts"]
    stored_words = done["unigram_counts"].select("decade", "word", "c")
    if step("first_joined", lambda: attach_first_count(done["bigram_counts"], stored_words,
                                                       done["decade_totals"])):
        return done["first_joined"]
    if step("scores", lambda: score_pairs(attach_second_count(done["first_joined"], stored_words),
                                          method)):
        return done["scores"]
    top = top_collocations(clean_scores(done["scores"]), k)
    folder.write_report(top, resume, stage_key(score_key, k))
    return top


# ---- single stage jobs ------------------------------------------------------

def count_decades_job(unigram_lines: DataFrame, stopword_lines: DataFrame, output: str,
                      min_length: int = DEFAULT_MIN_LENGTH) -> DataFrame:
    """Stage job 0: decade totals of surviving 1-gram occurrences, and the 1-gram quarantine."""
    folder = StageFolder(unigram_lines.sparkSession, output)
    folder.ensure("quarantine", lambda: rejected_lines(unigram_lines, 1), reuse=False)
    return folder.ensure("decade_totals", lambda: decade_totals(
        filtered_unigrams(unigram_lines, stopword_lines, min_length)), reuse=False)


def count_words_job(unigram_lines: DataFrame, stopword_lines: DataFrame, output: str,
                    min_length: int = DEFAULT_MIN_LENGTH) -> DataFrame:
    """Stage job 1: (decade, word, c, n) written as word-count lines."""
    folder = StageFolder(unigram_lines.sparkSession, output)
    counts = word_counts(filtered_unigrams(unigram_lines, stopword_lines, min_length))
    totals = counts.groupBy("decade").agg(F.sum("c").alias("n"))
    return folder.ensure("unigram_counts", lambda: attach_totals(counts, totals), reuse=False)


def count_pairs_job(bigram_lines: DataFrame, stopword_lines: DataFrame, output: str,
                    min_length: int = DEFAULT_MIN_LENGTH) -> DataFrame:
    """Stage job 2: (decade, w1, w2, c12) written as pair-count lines, and the 2-gram quarantine."""
    folder = StageFolder(bigram_lines.sparkSession, output)
    folder.ensure("quarantine", lambda: rejected_lines(bigram_lines, 2), reuse=False)
    return folder.ensure("bigram_counts", lambda: bigram_counts(
        filtered_bigrams(bigram_lines, stopword_lines, min_length)), reuse=False)


def stored_decade_totals(stored_words: DataFrame) -> DataFrame:
    """The largest stored n of each decade among stored word-count rows."""
    return stored_words.groupBy("decade").agg(F.max("n").alias("n"))


def join_first_counts(stored_pairs: DataFrame, stored_words: DataFrame) -> DataFrame:
    """Stored pairs with c1 of the stored (decade, w1) row and the decade's largest stored n."""
    return attach_first_count(stored_pairs, stored_words.select("decade", "word", "c"),
                              stored_decade_totals(stored_words))


def join_first_counts_job(stage_lines: DataFrame, output: str) -> DataFrame:
    """Stage job 3 run alone: stored pair counts joined to stored word counts on w1."""
    folder = StageFolder(stage_lines.sparkSession, output)
    return folder.ensure("first_joined", lambda: join_first_counts(
        read_bigram_count_stage(stage_lines), read_unigram_count_stage(stage_lines)), reuse=False)


def score_stored_pairs(first_joined: DataFrame, stored_words: DataFrame,
                       method: str = "stable") -> DataFrame:
    """Stored half-joined pairs completed with c2 of the stored (decade, w2) row, scored."""
    return score_pairs(attach_second_count(first_joined, stored_words.select("decade", "word", "c")),
                       method)


def score_stored_pairs_job(stage_lines: DataFrame, output: str, method: str = "stable") -> DataFrame:
    """Stage job 4 run alone: attach c2 to stored joined pairs and score them."""
    folder = StageFolder(stage_lines.sparkSession, output)
    return folder.ensure("scores", lambda: score_stored_pairs(
        read_first_joined_stage(stage_lines), read_unigram_count_stage(stage_lines), method),
        reuse=False)


def rank_stored_scores(stage_lines: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Top ``k`` per decade from stored score lines, NaN and +Infinity read as 0.

    Every stored line is a candidate, so a pair stored twice can take two ranks.
    """
    return top_collocations(clean_scores(read_score_stage(stage_lines)), k)


def rank_stored_scores_job(stage_lines: DataFrame, output: str, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Stage job 5 run alone: stored score lines to the report of the top ``k`` per decade."""
    top = rank_stored_scores(stage_lines, k)
    StageFolder(stage_lines.sparkSession, output).write_report(top, reuse=False)
    return top


def resume_from_word_counts(stored_words: DataFrame, bigram_lines: DataFrame,
                            stopword_lines: DataFrame, output: str | None = None,
                            k: int = DEFAULT_TOP_K, method: str = "stable",
                            min_length: int = DEFAULT_MIN_LENGTH) -> DataFrame:
    """Reuse stored word counts, count pairs from raw 2-gram lines, join, score and rank.

    c1 and c2 come from the stored word counts and n is the decade's largest
    stored n.  With ``output`` the bigram_counts, first_joined and scores
    stages and the report are written there.  Stored counts without a single
    word are an error, since every score would be zero.
    """
    if stored_words.isEmpty():
        raise ValueError("the stored word counts hold no word")

    def pairs() -> DataFrame:
        return bigram_counts(filtered_bigrams(bigram_lines, stopword_lines, min_length))

    if output is None:
        joined = join_first_counts(pairs(), stored_words)
        return top_collocations(score_stored_pairs(joined, stored_words, method), k)
    folder = StageFolder(bigram_lines.sparkSession, output)
    stored_pairs = folder.ensure("bigram_counts", pairs, reuse=False)
    joined = folder.ensure("first_joined", lambda: join_first_counts(stored_pairs, stored_words),
                           reuse=False)
    scores = folder.ensure("scores", lambda: score_stored_pairs(joined, stored_words, method),
                           reuse=False)
    top = top_collocations(clean_scores(scores), k)
    folder.write_report(top, reuse=False)
    return top


def resume_from_word_count_folder(spark: SparkSession, word_count_path: str, bigrams_path: str,
                                  stopwords_path: str, output: str, k: int = DEFAULT_TOP_K,
                                  input_format: str = "parquet") -> DataFrame:
    """Finish from a stored word-count stage.

    ``word_count_path`` is a written stage, or a stage's folder with its
    attempts, of which the newest complete one is read.  A missing or
    unfinished stage is an error.
    """
    path = word_count_path.rstrip("/")
    stage = path if fs.is_complete(spark, path) else newest_attempt(spark, path)
    if stage is None:
        raise FileNotFoundError(f"no complete word-count stage in {word_count_path}")
    stored = read_unigram_count_stage(read_stage_folder(spark, stage, "unigram_counts"))
    return resume_from_word_counts(stored, read_ngram_lines(spark, bigrams_path, input_format),
                                   open_stopwords(spark, stopwords_path), output, k)


def quarantine_stage_lines(stage_lines: DataFrame, output: str) -> DataFrame:
    """Write every stage line that does not fit its layout, with its reason, to a new table."""
    spark = stage_lines.sparkSession
    if fs.exists(spark, output):
        raise FileExistsError(f"quarantine location {output} already exists")
    stage_line_rejects(stage_lines).write.mode("errorifexists").parquet(output)
    return spark.read.parquet(output)


def collocations_from_stored_counts(stage_lines: DataFrame, k: int = DEFAULT_TOP_K,
                                    method: str = "stable") -> DataFrame:
    """Top ``k`` per decade from stored word and pair counts alone.

    The decade total is recomputed as the sum of the decade's stored word
    counts; the stored n field is ignored.
    """
    words = read_unigram_count_stage(stage_lines).select("decade", "word", "c")
    pairs = read_bigram_count_stage(stage_lines)
    totals = words.groupBy("decade").agg(F.sum("c").alias("n"))
    scored = score_pairs(attach_second_count(attach_first_count(pairs, words, totals), words), method)
    return top_collocations(scored, k)


def stage_tables(unigram_lines: DataFrame, bigram_lines: DataFrame, stopword_lines: DataFrame,
                 stages: Sequence[str] = STAGE_NAMES,
                 min_length: int = DEFAULT_MIN_LENGTH) -> dict[str, DataFrame]:
    """The computed stage tables of a corpus, by stage name, all lazy."""
    words = word_counts(filtered_unigrams(unigram_lines, stopword_lines, min_length))
    totals = words.groupBy("decade").agg(F.sum("c").alias("n"))
    pairs = bigram_counts(filtered_bigrams(bigram_lines, stopword_lines, min_length))
    first = attach_first_count(pairs, words, totals)
    tables = {
        "decade_totals": totals,
        "unigram_counts": attach_totals(words, totals),
        "bigram_counts": pairs,
        "first_joined": first,
        "scores": score_pairs(attach_second_count(first, words)),
    }
    return {s: tables[s] for s in stages}
