"""The collocation analysis as one lazy plan.

``extract_collocations`` goes from raw record lines and a stop list to the
``k`` highest-scoring pairs of every decade:

    parse -> filter -> decade -> count words / pairs / totals
          -> attach c1, n, c2 -> score -> rank -> top k

Catalyst sees the whole plan, so filters run before the first shuffle, the
unigram counts are shuffled once and reused by both word joins, and the
top-k cut happens partly before the final shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from collospark.operators.counts import (attach_totals, bigram_counts, totals_from_word_counts,
                                         word_counts)
from collospark.operators.filters import filter_bigrams, filter_unigrams, with_decade
from collospark.operators.joins import attach_first_count, attach_second_count
from collospark.operators.ranking import top_collocations
from collospark.operators.scoring import score_pairs
from collospark.schemas import DEFAULT_MIN_LENGTH, DEFAULT_TOP_K
from collospark.sources.records import load_bigrams, load_unigrams, stop_entries


@dataclass
class CorpusCounts:
    """The counted tables of one corpus, all lazy."""

    words: DataFrame          # decade, word, c
    totals: DataFrame         # decade, n
    pairs: DataFrame          # decade, w1, w2, c12

    @property
    def unigram_counts(self) -> DataFrame:
        return attach_totals(self.words, self.totals).select("decade", "word", "c", "n")

    @property
    def first_joined(self) -> DataFrame:
        return attach_first_count(self.pairs, self.words, self.totals)

    @property
    def pair_counts(self) -> DataFrame:
        return attach_second_count(self.first_joined, self.words)

    def scores(self, method: str = "stable") -> DataFrame:
        return score_pairs(self.pair_counts, method)


def filtered_unigrams(unigram_lines: DataFrame, stopword_lines: DataFrame,
                      min_length: int = DEFAULT_MIN_LENGTH) -> DataFrame:
    """Loaded, filtered 1-gram records with their decade."""
    stop = stop_entries(stopword_lines)
    return with_decade(filter_unigrams(load_unigrams(unigram_lines), stop, min_length))


def filtered_bigrams(bigram_lines: DataFrame, stopword_lines: DataFrame,
                     min_length: int = DEFAULT_MIN_LENGTH) -> DataFrame:
    """Loaded, filtered 2-gram records with their decade."""
    stop = stop_entries(stopword_lines)
    return with_decade(filter_bigrams(load_bigrams(bigram_lines), stop, min_length))


def count_corpus(unigram_lines: DataFrame, bigram_lines: DataFrame, stopword_lines: DataFrame,
                 min_length: int = DEFAULT_MIN_LENGTH) -> CorpusCounts:
    """Word, total and pair counts of a corpus of record lines.

    Decade totals are summed from the word counts rather than from the
    records, which reads the 1-gram records once instead of twice.
    """
    words = word_counts(filtered_unigrams(unigram_lines, stopword_lines, min_length))
    pairs = bigram_counts(filtered_bigrams(bigram_lines, stopword_lines, min_length))
    return CorpusCounts(words=words, totals=totals_from_word_counts(words), pairs=pairs)


def collocations_from_counts(words: DataFrame, pairs: DataFrame, totals: DataFrame | None = None,
                             k: int = DEFAULT_TOP_K, method: str = "stable") -> DataFrame:
    """Top ``k`` pairs per decade from word counts (decade, word, c) and pair counts.

    Without ``totals`` the decade total is the sum of the decade's word counts.
    """
    totals = totals if totals is not None else totals_from_word_counts(words)
    counts = CorpusCounts(words=words, totals=totals, pairs=pairs)
    return top_collocations(counts.scores(method), k)


def extract_collocations(unigram_lines: DataFrame, bigram_lines: DataFrame,
                         stopword_lines: DataFrame, k: int = DEFAULT_TOP_K,
                         method: str = "stable", min_length: int = DEFAULT_MIN_LENGTH) -> DataFrame:
    """The whole analysis: (decade, rank, w1, w2, llr), the ``k`` best pairs of each decade."""
    counts = count_corpus(unigram_lines, bigram_lines, stopword_lines, min_length)
    return top_collocations(counts.scores(method), k)

