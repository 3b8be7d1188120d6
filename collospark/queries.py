"""Named analyses over a data folder.

Each function takes a SparkSession and the folder holding the corpus tables
(see ``collospark.tables``) and returns a lazy DataFrame; nothing is
collected.  They are thin: the work is in ``operators``, ``plans`` and
``sources``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collospark.operators import (analysis, approximate, auditing, counts, dictionary, filters, graphs, ingest_reports,
                                  next_words, periods, phrases, ranking, scoring, vectors, word_usage)
from collospark.plans import incremental, jobs, pipeline
from collospark.plans.ingest import convert_corpus
from collospark.schemas import STAGE_NAMES
from collospark.session import new_work_dir
from collospark.sinks.stages import read_report
from collospark.sinks.stages import write_report as write_report_files
from collospark.sinks.tables import write_bucketed
from collospark.sources import records, stages
from collospark.tables import CorpusTables


def _counts(spark: SparkSession, data_dir: str) -> pipeline.CorpusCounts:
    t = CorpusTables(spark, data_dir)
    return pipeline.count_corpus(t.unigram_lines, t.bigram_lines, t.stopword_lines)


# ---- ingest -----------------------------------------------------------------

def load_unigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.load_unigrams(CorpusTables(spark, data_dir).unigram_lines)


def load_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.load_bigrams(CorpusTables(spark, data_dir).bigram_lines)


def _stored(spark: SparkSession, table: DataFrame, name: str) -> DataFrame:
    """A table written to a fresh work folder and read back."""
    path = new_work_dir(spark, name)
    table.write.parquet(path)
    return spark.read.parquet(path)


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine table of malformed records."""
    t = CorpusTables(spark, data_dir)
    return _stored(spark, records.rejected_records(t.unigram_lines, t.bigram_lines), "rejected-records")


def read_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.read_stopwords(CorpusTables(spark, data_dir).stopword_lines)


def filter_unigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    t = CorpusTables(spark, data_dir)
    return filters.filter_unigrams(records.load_unigrams(t.unigram_lines), records.read_stopwords(t.stopword_lines))


def filter_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    t = CorpusTables(spark, data_dir)
    return filters.filter_bigrams(records.load_bigrams(t.bigram_lines), records.read_stopwords(t.stopword_lines))


def with_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.with_decade(filter_bigrams(spark, data_dir))


def read_ngram_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both record tables' lines through the record reader, as one table of lines."""
    t = CorpusTables(spark, data_dir)
    return records.read_ngram_lines(spark, [t.path("unigram_lines"), t.path("bigram_lines")])


# ---- counts and joins -------------------------------------------------------

def decade_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return _counts(spark, data_dir).totals


def unigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = CorpusTables(spark, data_dir)
    return counts.unigram_counts(pipeline.filtered_unigrams(t.unigram_lines, t.stopword_lines))


def attach_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts with their decade's total attached."""
    return _counts(spark, data_dir).unigram_counts


def bigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _counts(spark, data_dir).pairs


def attach_first_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return _counts(spark, data_dir).first_joined


def attach_second_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return _counts(spark, data_dir).pair_counts


# ---- scoring and ranking ----------------------------------------------------

def pair_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.pair_probabilities(_counts(spark, data_dir).pair_counts)


def score_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _counts(spark, data_dir).scores("stable")


def score_pairs_direct(spark: SparkSession, data_dir: str) -> DataFrame:
    return _counts(spark, data_dir).scores("direct")


def rank_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.rank_pairs(_counts(spark, data_dir).scores("stable"))


def top_collocations(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    return ranking.top_collocations(_counts(spark, data_dir).scores("stable"), k)


def collocation_rows(spark: SparkSession, data_dir: str, method: str = "stable") -> DataFrame:
    """The top pairs of every decade as one lazy plan that writes nothing."""
    t = CorpusTables(spark, data_dir)
    return pipeline.extract_collocations(t.unigram_lines, t.bigram_lines, t.stopword_lines, method=method)


def _job(spark: SparkSession, data_dir: str, output: str, until: str | None = None) -> DataFrame:
    paths = [f"{data_dir.rstrip('/')}/{t}_lines.parquet" for t in ("stopword", "unigram", "bigram")]
    return jobs.run_collocation_job(spark, *paths, output, until=until)


def extract_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole analysis as a job: quarantine, every stage and the report are written to a fresh folder."""
    return _job(spark, data_dir, new_work_dir(spark, "collocations"))


def collocations_from_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 100 per decade finished from word and pair counts, totals summed from the words."""
    corpus = _counts(spark, data_dir)
    return pipeline.collocations_from_counts(corpus.words, corpus.pairs)


def extract_collocations_direct(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top pairs by the direct score, with their report written to a fresh folder."""
    top = _stored(spark, collocation_rows(spark, data_dir, "direct"), "direct-collocations")
    write_report_files(top, new_work_dir(spark, "direct-report"))
    return top


# ---- stage files ------------------------------------------------------------

def read_decade_total_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    return stages.read_decade_total_stage(CorpusTables(spark, data_dir).stage_lines)


def read_unigram_count_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    return stages.read_unigram_count_stage(CorpusTables(spark, data_dir).stage_lines)


def read_bigram_count_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    return stages.read_bigram_count_stage(CorpusTables(spark, data_dir).stage_lines)


def read_first_joined_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    return stages.read_first_joined_stage(CorpusTables(spark, data_dir).stage_lines)


def read_score_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    return stages.read_score_stage(CorpusTables(spark, data_dir).stage_lines)


def read_mixed_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    return stages.read_mixed_stages(CorpusTables(spark, data_dir).stage_lines)


def stage_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine table of stage lines that do not fit their layout."""
    return jobs.quarantine_stage_lines(CorpusTables(spark, data_dir).stage_lines, new_work_dir(spark, "stage-rejects"))


def clean_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = stages.read_score_stage(CorpusTables(spark, data_dir).stage_lines)
    return scoring.clean_scores(scores).select("row_id", "decade", "w1", "w2", "llr")


def write_stage_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every stage as text, one folder each, and return the lines as they lie in the files."""
    folder = jobs.StageFolder(spark, new_work_dir(spark, "stage-text"))
    _job(spark, data_dir, folder.output, until="scores")
    lines = [stages.read_stage_folder(spark, folder.committed(s), s).select("stage", "line") for s in STAGE_NAMES]
    return reduce(DataFrame.unionByName, lines)


def write_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report, one text file per decade, and return its lines as they lie in the files."""
    path = new_work_dir(spark, "report")
    write_report_files(collocation_rows(spark, data_dir), path)
    return read_report(spark, path)


# ---- stage jobs -------------------------------------------------------------

def count_decades_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = CorpusTables(spark, data_dir)
    return jobs.count_decades_job(t.unigram_lines, t.stopword_lines, new_work_dir(spark, "count-decades"))


def count_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = CorpusTables(spark, data_dir)
    return jobs.count_words_job(t.unigram_lines, t.stopword_lines, new_work_dir(spark, "count-words"))


def count_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = CorpusTables(spark, data_dir)
    return jobs.count_pairs_job(t.bigram_lines, t.stopword_lines, new_work_dir(spark, "count-pairs"))


def join_first_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = CorpusTables(spark, data_dir)
    return jobs.join_first_counts_job(t.stage_lines, new_work_dir(spark, "join-first"))


def score_stored_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = CorpusTables(spark, data_dir)
    scored = jobs.score_stored_pairs_job(t.stage_lines, new_work_dir(spark, "score-stored"))
    return scored.select("decade", "w1", "w2", "llr")


def rank_stored_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = CorpusTables(spark, data_dir)
    return jobs.rank_stored_scores_job(t.stage_lines, new_work_dir(spark, "rank-stored"))


def resume_from_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = CorpusTables(spark, data_dir)
    stored = stages.read_unigram_count_stage(t.stage_lines)
    return jobs.resume_from_word_counts(stored, t.bigram_lines, t.stopword_lines,
                                        new_work_dir(spark, "resume-words"))


def collocations_from_stored_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.collocations_from_stored_counts(CorpusTables(spark, data_dir).stage_lines)


def restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """A run stopped after the pair counts, then restarted on the same output location."""
    t = CorpusTables(spark, data_dir)
    output = new_work_dir(spark, "restart")
    args = (t.path("stopword_lines"), t.path("unigram_lines"), t.path("bigram_lines"), output)
    jobs.run_collocation_job(spark, *args, until="bigram_counts")
    return jobs.run_collocation_job(spark, *args, resume=True)


def audit_stored_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether stored totals, word counts and pair counts still match the records, decade by decade.

    The compared keys are written first; those that differ lie in the folder ``equal=false``.
    """
    lines, corpus = CorpusTables(spark, data_dir).stage_lines, _counts(spark, data_dir)
    compared = auditing.compare_counts(
        {"decade_totals": stages.read_decade_total_stage(lines),
         "unigram_counts": stages.read_unigram_count_stage(lines),
         "bigram_counts": stages.read_bigram_count_stage(lines)},
        {"decade_totals": corpus.totals, "unigram_counts": corpus.words, "bigram_counts": corpus.pairs})
    path = new_work_dir(spark, "count-audit")
    compared.write.partitionBy("equal").parquet(path)
    return auditing.summarise_audit(spark.read.schema(compared.schema).parquet(path))


# ---- ingest reports ---------------------------------------------------------

def convert_corpus_to_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    t = CorpusTables(spark, data_dir)
    return convert_corpus(t.unigram_lines, t.bigram_lines, new_work_dir(spark, "convert"))


def drop_redelivered_records(spark: SparkSession, data_dir: str) -> DataFrame:
    t = CorpusTables(spark, data_dir)
    return ingest_reports.drop_redelivered_records(t.unigram_lines, t.bigram_lines)


def ingest_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = CorpusTables(spark, data_dir)
    return ingest_reports.ingest_quality_report(t.unigram_lines, t.bigram_lines)


def late_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = CorpusTables(spark, data_dir)
    return ingest_reports.late_delivery_report(t.unigram_lines, t.bigram_lines)


def stopword_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    t = CorpusTables(spark, data_dir)
    return analysis.stopword_hits(records.read_stopwords(t.stopword_lines),
                                  records.load_unigrams(t.unigram_lines))


# ---- analyses ---------------------------------------------------------------

def collocations_for_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ranked pair containing a word that starts some decade's best pair."""
    ranked = rank_pairs(spark, data_dir)
    leaders = ranked.where(F.col("rank") == 1).select(F.col("w1").alias("word"))
    return analysis.collocations_for_words(ranked, leaders)


def collocation_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    ranked = analysis.ranked_pair_counts(_counts(spark, data_dir).pair_counts)
    return analysis.collocation_trends(ranked)


def new_collocations_per_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.new_collocations_per_decade(collocation_rows(spark, data_dir))


def collocation_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.collocation_persistence(collocation_rows(spark, data_dir))


def decade_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    corpus = _counts(spark, data_dir)
    return analysis.decade_summary(corpus.totals, corpus.words, corpus.pair_counts)


def top_words_per_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.top_words_per_decade(unigram_counts(spark, data_dir))


def vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.vocabulary_growth(_counts(spark, data_dir).words)


def decade_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words most typical of each decade, compared with the whole corpus."""
    corpus = _counts(spark, data_dir)
    return word_usage.decade_keywords(corpus.words, corpus.totals)


def collocate_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each word's company changed from one decade to the next."""
    return word_usage.collocate_change(_counts(spark, data_dir).scores("stable"))


def yearly_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each word's and pair's share of every year's text, raw and smoothed."""
    t = CorpusTables(spark, data_dir)
    return word_usage.yearly_frequency(pipeline.filtered_unigrams(t.unigram_lines, t.stopword_lines),
                                       pipeline.filtered_bigrams(t.bigram_lines, t.stopword_lines))


def join_miss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    corpus = _counts(spark, data_dir)
    return analysis.join_miss_report(corpus.pairs, corpus.words)


def inconsistent_counts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    corpus = _counts(spark, data_dir)
    return analysis.inconsistent_counts_report(corpus.pair_counts, corpus.words)


def underflow_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.underflow_report(_counts(spark, data_dir).pair_counts)


def top_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pairs enter or leave each decade's top 100 when the direct score replaces the stable one."""
    return analysis.top_rank_changes(_counts(spark, data_dir).pair_counts)


def zipf_fit_per_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    words = _counts(spark, data_dir).words.where(F.col("c") > 0)
    ranked = ranking.rank_within_groups(words, "decade", [F.col("c").desc(), F.col("word").asc()])
    return analysis.zipf_fit(ranked)


def approx_distinct_words_per_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    t = CorpusTables(spark, data_dir)
    return approximate.approx_distinct_words(pipeline.filtered_unigrams(t.unigram_lines, t.stopword_lines))


def approx_frequent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_frequent_pairs(_counts(spark, data_dir).pairs)


def approx_llr_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_llr_quantiles(_counts(spark, data_dir).scores("stable"))


def approx_top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top 100 of each decade, leaving out early the pairs whose score cannot be high enough."""
    corpus = _counts(spark, data_dir)
    return approximate.top_by_bounds(corpus.first_joined, corpus.words)


def word_vectors_from_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-decade word vectors factored from every positive pair score."""
    return vectors.word_vectors(_counts(spark, data_dir).scores("stable"))


def phrase_merging_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phrases of up to four words, grown by merging the strongest neighbours round by round."""
    t = CorpusTables(spark, data_dir)
    words = unigram_counts(spark, data_dir).groupBy("word").agg(F.sum("c").alias("n"))
    sequences = phrases.sequence_counts({2: t.bigram_lines, 3: t.table("trigram_lines"), 4: t.table("fourgram_lines")})
    return phrases.merge_phrases(words, sequences)


def next_word_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five likeliest next words after every context of one to three words, no word filter applied."""
    t = CorpusTables(spark, data_dir)
    words = (records.load_unigrams(t.unigram_lines).where((F.col("word") != "") & ~F.col("word").contains(" "))
             .groupBy("word").agg(F.sum("occurrences").alias("n")).where(F.col("n") > 0))
    sequences = phrases.sequence_counts({2: t.bigram_lines, 3: t.table("trigram_lines"), 4: t.table("fourgram_lines")})
    return next_words.next_words(words, sequences)


def language_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbouring decades merged by the likeness of their vocabulary, until one period is left."""
    return periods.language_periods(_counts(spark, data_dir).words)


def collocation_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word's strongest companions, written as a table in buckets of the word."""
    t, corpus = CorpusTables(spark, data_dir), _counts(spark, data_dir)
    attracted = dictionary.attracted_pairs(corpus.words, corpus.totals, corpus.pairs)
    companions = _stored(spark, dictionary.strongest_companions(attracted), "companions")
    sequences = records.load_sequences(t.table("trigram_lines"), 3).unionByName(
        records.load_sequences(t.table("fourgram_lines"), 4))
    entries = dictionary.collocation_dictionary(companions, corpus.pairs, corpus.totals, sequences)
    path = new_work_dir(spark, "collocation-dictionary")
    name = path.rsplit("/", 1)[-1].replace("-", "_")
    return write_bucketed(entries, name, path, "word", ["side", "rank"])


def collocation_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return graphs.collocation_clusters(collocation_rows(spark, data_dir))


def collocation_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    return graphs.collocation_centrality(collocation_rows(spark, data_dir))


# ---- batch upserts and incremental runs ---------------------------------------

def merge_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored word counts plus the records landed since the default cutoff, merged twice.

    The second merge of the same batch must add nothing.
    """
    t = CorpusTables(spark, data_dir)
    store = incremental.CountStore(spark, new_work_dir(spark, "merge-words"))
    incremental.seed_word_store(store, stages.read_unigram_count_stage(t.stage_lines))
    incremental.merge_word_counts(store, t.unigram_lines, t.stopword_lines)
    return incremental.merge_word_counts(store, t.unigram_lines, t.stopword_lines)


def merge_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = CorpusTables(spark, data_dir)
    store = incremental.CountStore(spark, new_work_dir(spark, "merge-pairs"))
    incremental.seed_pair_store(store, stages.read_bigram_count_stage(t.stage_lines))
    incremental.merge_pair_counts(store, t.bigram_lines, t.stopword_lines)
    return incremental.merge_pair_counts(store, t.bigram_lines, t.stopword_lines)


def incremental_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    t = CorpusTables(spark, data_dir)
    publisher = incremental.CollocationPublisher(spark, new_work_dir(spark, "incremental"))
    return incremental.incremental_collocations(publisher, t.unigram_lines, t.bigram_lines,
                                                t.stopword_lines)


def withdraw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all records, then take back the file of each table with the most malformed ones."""
    t = CorpusTables(spark, data_dir)
    publisher = incremental.CollocationPublisher(spark, new_work_dir(spark, "withdraw"))
    publisher.add_batch(t.unigram_lines, t.bigram_lines, t.stopword_lines)
    publisher.withdraw(incremental.worst_files(records.rejected_records(t.unigram_lines, t.bigram_lines)))
    return publisher.published()
