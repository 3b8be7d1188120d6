"""Analyses built on the counted and ranked tables.

The top-k tables have at most k rows per decade, so sets derived from them
(pairs ever in a top k, words of the top pairs) stay small; joins against
them are left to adaptive execution, which broadcasts them once measured.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from collospark.functions.parsing import decade_of
from collospark.functions.scoring import direct_llr, stable_llr
from collospark.functions.words import stop_key
from collospark.operators.ranking import rank_within_groups
from collospark.operators.sizing import STOPWORD_BROADCAST_LIMIT, broadcast_if_small
from collospark.schemas import DEFAULT_TOP_K


def _zero():
    return F.lit(0).cast("bigint")


# ---- collocations across decades ---------------------------------------------

def collocations_for_words(ranked: DataFrame, words: Iterable[str] | DataFrame) -> DataFrame:
    """Ranked pairs (decade, w1, w2, llr, rank) with w1 or w2 among ``words``.

    ``words`` is a list of exact strings or a one-column DataFrame ``word``.
    """
    if not isinstance(words, DataFrame):
        wanted = sorted(set(words))
        hit = F.col("w1").isin(wanted) | F.col("w2").isin(wanted)
        return ranked.where(hit).select("decade", "w1", "w2", "llr", "rank")
    wanted = broadcast_if_small(words.select("word").distinct(), STOPWORD_BROADCAST_LIMIT)
    first = ranked.join(wanted, ranked["w1"] == wanted["word"], "left_semi")
    second = (ranked.join(wanted, ranked["w2"] == wanted["word"], "left_semi")
              .join(wanted, ranked["w1"] == wanted["word"], "left_anti"))
    return first.unionByName(second).select("decade", "w1", "w2", "llr", "rank")


def collocation_trends(ranked: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Every pair ever in a decade's top ``k``, followed through all decades where it is scored.

    ``ranked`` is every scored pair with its rank and its count c12 (see
    ``ranked_pair_counts``).  Columns: decade, w1, w2, c12, llr, rank,
    prev_rank (rank in the decade before, NULL when not scored there).  The
    tracked pairs number at most k per decade, and only their rows are joined
    to each other.
    """
    tracked = ranked.where(F.col("rank") <= k).select("w1", "w2").distinct()
    path = ranked.join(tracked, ["w1", "w2"], "left_semi")
    prev = path.select("w1", "w2", (F.col("decade") + 1).alias("decade"), F.col("rank").alias("prev_rank"))
    return (path.join(prev, ["decade", "w1", "w2"], "left")
            .select("decade", "w1", "w2", "c12", "llr", "rank", "prev_rank"))


def ranked_pair_counts(pair_counts: DataFrame) -> DataFrame:
    """Every pair with c12, its stable score and its rank within the decade (no cut)."""
    scored = pair_counts.select("decade", "w1", "w2", "c12",
                                stable_llr("c12", "c1", "c2", "n").alias("llr"))
    keyed = scored.withColumn("_score", F.round("llr", 6))
    order = [F.col("_score").desc(), F.col("w1").asc(), F.col("w2").asc()]
    return rank_within_groups(keyed, "decade", order).drop("_score")


def new_collocations_per_decade(top: DataFrame) -> DataFrame:
    """Top pairs of decade d that were not top pairs of decade d - 1."""
    before = top.select((F.col("decade") + 1).alias("decade"), "w1", "w2")
    return (top.join(before, ["decade", "w1", "w2"], "left_anti")
            .select("decade", "w1", "w2", "rank", "llr"))


def collocation_persistence(top: DataFrame) -> DataFrame:
    """Per pair ever in a top table: decades in it, first and last, best rank and its earliest decade."""
    return (top.groupBy("w1", "w2")
            .agg(F.count(F.lit(1)).alias("decades"),
                 F.min("decade").alias("first_decade"),
                 F.max("decade").alias("last_decade"),
                 F.min(F.struct("rank", "decade")).alias("_best"))
            .select("w1", "w2", "decades", "first_decade", "last_decade",
                    F.col("_best.rank").alias("best_rank"), F.col("_best.decade").alias("best_decade")))


# ---- decade profiles ---------------------------------------------------------

def decade_summary(totals: DataFrame, words: DataFrame, pair_counts: DataFrame) -> DataFrame:
    """Per decade: n, words, pairs, pair_occurrences, positive_pairs, max_llr.

    ``pair_counts`` carries c12, c1, c2 and n so that scores and pair sums come
    from one pass over the pairs.
    """
    scored = pair_counts.withColumn("llr", stable_llr("c12", "c1", "c2", "n"))
    pair_stats = scored.groupBy("decade").agg(
        F.count(F.lit(1)).alias("pairs"), F.sum("c12").alias("pair_occurrences"),
        F.sum(F.when(F.col("llr") > 0, 1).otherwise(0)).cast("bigint").alias("positive_pairs"),
        F.max("llr").alias("max_llr"))
    word_stats = words.groupBy("decade").agg(F.count(F.lit(1)).alias("words"))
    out = (totals.join(pair_stats, "decade", "full")
           .join(word_stats, "decade", "left"))
    return out.select(
        "decade", F.coalesce("n", _zero()).alias("n"), F.coalesce("words", _zero()).alias("words"),
        F.coalesce("pairs", _zero()).alias("pairs"),
        F.coalesce("pair_occurrences", _zero()).alias("pair_occurrences"),
        F.coalesce("positive_pairs", _zero()).alias("positive_pairs"), "max_llr")


def top_words_per_decade(unigram_counts: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """The ``k`` most frequent words of each decade with their share c / n."""
    window = Window.partitionBy("decade").orderBy(F.col("c").desc(), F.col("word").asc())
    ranked = unigram_counts.withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= k)
    share = F.when(F.col("n") != 0, F.col("c").cast("double") / F.col("n").cast("double"))
    return ranked.select("decade", "rank", "word", "c", share.alias("share"))


def vocabulary_growth(words: DataFrame) -> DataFrame:
    """Per decade: distinct words, words first seen in it, and the vocabulary so far."""
    # Word counts hold one row per (decade, word), so a count is a distinct count.
    per_decade = words.groupBy("decade").agg(F.count(F.lit(1)).alias("words"))
    first_seen = words.groupBy("word").agg(F.min("decade").alias("decade"))
    new = first_seen.groupBy("decade").agg(F.count(F.lit(1)).alias("new_words"))
    # One row per decade: a tiny table, so an unpartitioned running sum is fine.
    running = Window.orderBy("decade").rowsBetween(Window.unboundedPreceding, 0)
    return (per_decade.join(new, "decade", "left")
            .withColumn("new_words", F.coalesce("new_words", _zero()))
            .withColumn("cumulative", F.sum("new_words").over(running).cast("bigint"))
            .select("decade", "words", "new_words", "cumulative"))


def zipf_fit(ranked_words: DataFrame) -> DataFrame:
    """Least-squares fit of ln(c) on ln(rank) per decade: words, slope, intercept, r2.

    Spark's regression aggregates keep running co-moments, so the fit is one
    partial-able aggregation.  All-equal counts give slope 0 and no r2.
    """
    x = F.log(F.col("rank").cast("double"))
    y = F.log(F.col("c").cast("double"))
    fitted = ranked_words.groupBy("decade").agg(
        F.count(F.lit(1)).alias("words"), F.regr_slope(y, x).alias("_slope"),
        F.regr_intercept(y, x).alias("_intercept"), F.regr_r2(y, x).alias("_r2"),
        (F.min("c") == F.max("c")).alias("_flat"))
    flat = F.col("_flat")
    enough = F.col("words") >= 2
    return fitted.select(
        "decade", "words",
        F.when(enough, F.when(flat, F.lit(0.0)).otherwise(F.col("_slope"))).alias("slope"),
        F.when(enough, F.col("_intercept")).alias("intercept"),
        F.when(enough & ~flat, F.col("_r2")).alias("r2"))


# ---- data checks -------------------------------------------------------------

def stopword_hits(stopwords: DataFrame, unigrams: DataFrame) -> DataFrame:
    """Per (entry, decade): records and occurrences of 1-grams the entry removes.

    Entries with no hit at all get one row with decade NULL and zeros.
    """
    entries = broadcast_if_small(stopwords.select(F.col("word").alias("entry")), STOPWORD_BROADCAST_LIMIT)
    keyed = unigrams.withColumn("decade", decade_of(F.col("year")))
    hits = (keyed.join(entries, stop_key(keyed["word"]) == entries["entry"])
            .groupBy("entry", "decade")
            .agg(F.count(F.lit(1)).alias("records"), F.sum("occurrences").alias("occurrences")))
    return entries.join(hits, "entry", "left").select(
        "entry", "decade", F.coalesce("records", _zero()).alias("records"),
        F.when(F.col("records").isNull(), _zero()).otherwise(F.col("occurrences")).alias("occurrences"))


def _flag_words(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """Pairs with has_w1 / has_w2: whether (decade, w1) and (decade, w2) have a word count."""
    keys = words.select("decade", "word")
    a = keys.select("decade", F.col("word").alias("w1"), F.lit(True).alias("has_w1"))
    b = keys.select("decade", F.col("word").alias("w2"), F.lit(True).alias("has_w2"))
    return (pairs.join(a, ["decade", "w1"], "left").join(b, ["decade", "w2"], "left")
            .withColumn("has_w1", F.coalesce("has_w1", F.lit(False)))
            .withColumn("has_w2", F.coalesce("has_w2", F.lit(False))))


def join_miss_report(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """Counted pairs whose w1 or w2 has no word count in the decade: missing = w1, w2 or both."""
    flagged = _flag_words(pairs, words).where(~F.col("has_w1") | ~F.col("has_w2"))
    missing = (F.when(~F.col("has_w1") & ~F.col("has_w2"), F.lit("both"))
               .when(~F.col("has_w1"), F.lit("w1")).otherwise(F.lit("w2")))
    return flagged.select("decade", "w1", "w2", "c12", missing.alias("missing"))


def inconsistent_counts_report(pair_counts: DataFrame, words: DataFrame) -> DataFrame:
    """Pairs with both words counted whose counts cannot form a contingency table."""
    flagged = _flag_words(pair_counts, words).where(F.col("has_w1") & F.col("has_w2"))
    rest = F.col("n") - F.col("c1") - F.col("c2") + F.col("c12")
    out = flagged.select(
        "decade", "w1", "w2", "c12", "c1", "c2", "n",
        (F.col("c12") > F.col("c1")).alias("over_c1"), (F.col("c12") > F.col("c2")).alias("over_c2"),
        (rest < 0).alias("negative_rest"), (F.col("c12") < 0).alias("negative_c12"))
    return out.where(F.col("over_c1") | F.col("over_c2") | F.col("negative_rest") | F.col("negative_c12"))


def underflow_report(pair_counts: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Pairs whose direct (product-form) score differs from the stable score."""
    scored = pair_counts.select(
        "decade", "w1", "w2", "c12", "c1", "c2", "n",
        stable_llr("c12", "c1", "c2", "n").alias("stable"),
        direct_llr("c12", "c1", "c2", "n").alias("direct"))
    differs = F.abs(F.col("stable") - F.col("direct")) > F.lit(tolerance) * F.greatest(F.lit(1.0), F.col("stable"))
    return scored.where(differs)


def top_rank_changes(pair_counts: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Pairs in a decade's top ``k`` by the stable or by the direct score, with both ranks.

    Columns: decade, w1, w2, stable_rank, direct_rank (NULL outside that top
    k), stable_llr, direct_llr.  Both scores come from one pass over the
    pairs; each top k is cut per task before its shuffle, so the final join
    sees at most 2k rows per decade.
    """
    scored = pair_counts.select(
        "decade", "w1", "w2",
        stable_llr("c12", "c1", "c2", "n").alias("stable_llr"),
        direct_llr("c12", "c1", "c2", "n").alias("direct_llr"))

    def top(score: str, rank: str) -> DataFrame:
        window = Window.partitionBy("decade").orderBy(F.round(score, 6).desc(), F.col("w1"), F.col("w2"))
        return scored.withColumn(rank, F.row_number().over(window)).where(F.col(rank) <= k)

    stable = top("stable_llr", "stable_rank")
    direct = top("direct_llr", "direct_rank").select("decade", "w1", "w2", "direct_rank",
                                                     F.col("stable_llr").alias("_s"),
                                                     F.col("direct_llr").alias("_d"))
    both = stable.join(direct, ["decade", "w1", "w2"], "full")
    return both.select("decade", "w1", "w2", "stable_rank", "direct_rank",
                       F.coalesce("stable_llr", "_s").alias("stable_llr"),
                       F.coalesce("direct_llr", "_d").alias("direct_llr"))
