"""Quality rules with thresholds learned from the corpus itself.

Fixed cutoffs that suit one language or source reject good text of another.
Here every measure of a document is compared with the distribution of that
measure in its own language and source.  The distributions are KLL quantile
sketches: each task sketches its rows, and sketches merge, so no group is
ever gathered, however large.  A small group borrows the merged sketch of its
language, and a small language that of the whole corpus.

Everything here is a Spark expression.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from collospark.functions.parsing import evaluate_once
from collospark.operators.sizing import broadcast_if_small
from collospark.session import checkpoint_root, new_work_dir

SPACE = r"\x20\x09-\x0D"
SYMBOLS = "#*$%&|<>"

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# A group needs this many sketched documents to set its own thresholds.
MIN_GROUP = 200
# A document fails when a measure lies this many interquartile ranges outside
# the quartiles; RANGE_FLOOR is the smallest range assumed, per measure.
FENCE = 6.0
RANGE_FLOOR = {"word_length": 0.25, "symbol_share": 0.01, "duplicate_share": 0.005, "repeat_share": 0.05}
TWO_SIDED = ("word_length",)
# Groups looked at before their ranges are joined by a shuffle.
MAX_GROUPS = 100_000

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _repeated_words(grams: Column) -> Column:
    """Words inside repeated three-word windows, from the sorted (hash, position) of all windows."""
    repeated = F.filter(grams, lambda g, i: (g.hash == F.get(grams, i - 1).hash) | (g.hash == F.get(grams, i + 1).hash))
    covered = F.flatten(F.transform(repeated, lambda g: F.array(g.at, g.at + 1, g.at + 2)))
    return F.size(F.array_distinct(covered)).cast("long")


def text_counts(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Counts of every whole text (null: no words), beside lang, source and ``row``, a struct of ``keep``.

    * ``n_words`` and ``word_chars``: words and the code points in them;
    * ``n_symbols``: characters that prose rarely holds;
    * ``n_dup_lines``: lines with a word that equal an earlier line;
    * ``n_repeat_words``: words inside three-word windows that occur twice or more.
    """
    named = docs.select(F.struct(*keep).alias("row"), "lang", "source", F.coalesce("text", F.lit("")).alias("_body"))
    split = evaluate_once(
        named, _words=F.regexp_extract_all("_body", F.lit(f"([^{SPACE}]+)")),
        _lines=F.filter(F.split("_body", "\n", -1), lambda line: line.rlike(f"[^{SPACE}]")))
    counted = split.select(
        "row", "lang", "source", "_words",
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.regexp_replace("_body", f"[{SPACE}]+", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("_body", f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"))
    windows = F.transform("_words", lambda word, i: F.struct(
        F.xxhash64(word, F.get("_words", i + 1), F.get("_words", i + 2)).alias("hash"), i.alias("at")))
    return (evaluate_once(counted, _windows=F.sort_array(windows))
            .select("row", "lang", "source", *COUNTS[:-1],
                    _repeated_words(F.col("_windows")).alias("n_repeat_words")))


def _fence(sketch: str, measure: str) -> Column:
    """Lowest and highest accepted value of a measure, from its sketch."""
    low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
    reach = FENCE * F.greatest(high - low, F.lit(RANGE_FLOOR[measure]))
    lowest = low - reach if measure in TWO_SIDED else F.lit(float("-inf"))
    return F.struct(lowest.alias("low"), (high + reach).alias("high")).alias(measure)


def learn_fences(measured: DataFrame) -> DataFrame:
    """Accepted range of every measure per (lang, source), from merged quantile sketches.

    ``measured`` has lang, source and the measures.  A group with fewer than
    ``MIN_GROUP`` documents takes the range of its language, and a language
    with fewer that of all documents.
    """
    names = list(RANGE_FLOOR)
    groups = measured.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"), *(F.kll_sketch_agg_double(m).alias(m) for m in names)).checkpoint()
    merged = [F.sum("n").alias("n"), *(F.kll_merge_agg_double(m).alias(m) for m in names)]
    languages = groups.groupBy("lang").agg(*merged)
    corpus = groups.groupBy(F.lit(0).alias("one")).agg(*merged)

    def fences(sketches: DataFrame, key: str, name: str) -> DataFrame:
        return sketches.select(F.col(key).alias(f"{name}_key"), F.col("n").alias(f"{name}_n"),
                               F.struct(*(_fence(m, m) for m in names)).alias(name))

    own = groups.select("lang", "source", "n", F.struct(*(_fence(m, m) for m in names)).alias("own"))
    return (own.join(fences(languages, "lang", "language"), F.col("lang").eqNullSafe(F.col("language_key")), "left")
            .join(fences(corpus, "one", "all"), F.col("all_key") == F.lit(0), "left")
            .select("lang", "source",
                    F.when(F.col("n") >= MIN_GROUP, F.col("own"))
                    .when(F.col("language_n") >= MIN_GROUP, F.col("language"))
                    .otherwise(F.col("all")).alias("fences")))


def rate_documents(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Judge every document by fixed base rules and by its own language and source.

    ``docs`` has text, lang and source, any of them null.  Returns one row per
    document: ``row`` (a struct of the columns ``keep``), the counts of
    :func:`text_counts`, ``base_failed`` (too short, or mostly repetition) and
    ``kept``.  Measures are stored once in the shared work folder, since both
    the sketches and the verdicts read them.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    path = new_work_dir(spark, "quality-counts")
    text_counts(docs, keep).write.parquet(path)
    words = F.greatest("n_words", F.lit(1))
    rated = spark.read.parquet(path).withColumns({
        "base_failed": (F.col("n_words") < MIN_WORDS)
                       | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")),
        "word_length": F.col("word_chars") / words,
        "symbol_share": F.col("n_symbols") / F.greatest("word_chars", F.lit(1)),
        "duplicate_share": F.col("n_dup_lines") / words,
        "repeat_share": F.col("n_repeat_words") / words})
    fences = learn_fences(rated.where(~F.col("base_failed"))).checkpoint()
    fences = broadcast_if_small(fences.withColumnsRenamed({"lang": "_lang", "source": "_source"}), MAX_GROUPS)
    within = [F.col(m).between(F.col(f"fences.{m}.low"), F.col(f"fences.{m}.high")) for m in RANGE_FLOOR]
    normal = F.coalesce(reduce(and_, within), F.lit(True))
    same_group = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    return (rated.join(fences, same_group, "left")
            .select("row", *COUNTS, "base_failed", (~F.col("base_failed") & normal).alias("kept")))
