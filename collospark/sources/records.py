"""Reading delivered n-gram records and the stop-word file.

A 1-gram record is ``word<TAB>year<TAB>count<TAB>pages<TAB>volumes`` and a
2-gram record the same with ``w1 w2`` as its first field.  A record is
well-formed when, after trailing tabs are removed, it has exactly five
fields, the year is a whole number within 32 bits and the count a whole
number within signed 64 bits; a 2-gram's first field must also split on
single spaces into exactly two tokens once trailing spaces are removed.
Fields 4 and 5 are never read.

Loading and quarantining use one shared parse (``parse_records``), so the
loaded and rejected rows of a table always add up to its input.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collospark.functions.parsing import (decade_of, evaluate_once, field, parse_int,
                                          parse_long, space_tokens, tab_fields)

RECORD_FIELDS = 5

# Rejection reasons, in the order they are tested.
REASONS = ("field_count", "token_count", "bad_year", "bad_count")


def read_ngram_lines(spark: SparkSession, paths: str | Iterable[str], fmt: str = "parquet") -> DataFrame:
    """Open delivered record lines.

    ``parquet`` expects the landing table (rec_id, source_file, line,
    landed_at).  ``text`` reads plain text files, one record per line, and
    ``sequencefile`` reads Hadoop SequenceFiles of (key, Text), one record per
    stored value; both number the records and name their file, with
    ``landed_at`` left NULL.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    if fmt == "parquet":
        return spark.read.parquet(*paths)
    if fmt == "text":
        lines = spark.read.text(paths, lineSep="\n").select(
            F.col("_metadata.file_name").alias("source_file"), F.col("value").alias("line"))
    elif fmt == "sequencefile":
        lines = read_sequence_files(spark, paths)
    else:
        raise ValueError(f"unknown record format {fmt!r}")
    return lines.select(F.monotonically_increasing_id().alias("rec_id"), "source_file", "line",
                        F.lit(None).cast("timestamp").alias("landed_at"))


def read_sequence_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """(source_file, line) of every record in Hadoop SequenceFiles, character for character.

    Keys of any type are ignored.  A damaged file fails the job.  Hadoop's own
    classes read the files, split by split, and Spark takes each value's bytes
    from them, so no record passes through Python or a copy of the corpus.
    """
    sc = spark.sparkContext
    key, text = (sc._jvm.java.lang.Class.forName(f"org.apache.hadoop.io.{name}") for name in ("Writable", "Text"))
    values = sc._jsc.sequenceFile(",".join(paths), key, text).values()
    stored = DataFrame(spark._jsparkSession.createDataset(
        values.rdd(), sc._jvm.org.apache.spark.sql.Encoders.bean(text)).toDF(), spark)
    # The buffer of a value may be longer than the value.
    line = F.substring("bytes", F.lit(1), F.col("length")).cast("string")
    return stored.select(F.regexp_extract(F.input_file_name(), r"([^/]*)$", 1).alias("source_file"), line.alias("line"))


def parse_records(lines: DataFrame, order: int) -> DataFrame:
    """Every record with its parsed fields and ``reason`` (NULL when well-formed).

    ``order`` is 1 for 1-grams and 2 for 2-grams.  Columns: order, rec_id,
    source_file, line, landed_at, w1, w2, year, occurrences, reason.
    """
    parsed = evaluate_once(lines.select("rec_id", "source_file", "line", "landed_at"),
                           _f=tab_fields(F.col("line")))
    fields = F.col("_f")
    typed = {"year": parse_int(field(fields, 2)), "occurrences": parse_long(field(fields, 3))}
    if order == 2:
        typed["_t"] = space_tokens(field(fields, 1))
    parsed = evaluate_once(parsed, **typed)
    field_ok = F.coalesce(F.size(fields) == RECORD_FIELDS, F.lit(False))
    if order == 1:
        w1, w2 = field(fields, 1), F.lit(None).cast("string")
        tokens_ok = F.lit(True)
    else:
        tokens_ok = F.size("_t") == 2
        w1, w2 = field(F.col("_t"), 1), field(F.col("_t"), 2)
    reason = (F.when(~field_ok, F.lit("field_count"))
              .when(~tokens_ok, F.lit("token_count"))
              .when(F.col("year").isNull(), F.lit("bad_year"))
              .when(F.col("occurrences").isNull(), F.lit("bad_count")))
    return parsed.select(
        F.lit(order).alias("order"), "rec_id", "source_file", "line", "landed_at",
        w1.alias("w1"), w2.alias("w2"), "year", "occurrences", reason.alias("reason"))


def _well_formed(parsed: DataFrame, strict: bool) -> DataFrame:
    if not strict:
        return parsed.where(F.col("reason").isNull())
    message = F.concat(F.lit("malformed record "), F.col("rec_id").cast("string"), F.lit(": "),
                       F.col("reason"))
    # A filter is never pruned away, so the check runs on every record.
    return parsed.where(F.when(F.col("reason").isNotNull(), F.raise_error(message)).isNull())


def load_unigrams(unigram_lines: DataFrame, strict: bool = False) -> DataFrame:
    """Well-formed 1-gram records as (rec_id, word, year, occurrences).

    The word is field 1 exactly as written.  Repeated records each give a row
    and negative counts pass: filtering words is a later step.  Malformed
    records are left out (see ``rejected_records``), or with ``strict`` the
    job fails on the first one.
    """
    return (_well_formed(parse_records(unigram_lines, 1), strict)
            .select("rec_id", F.col("w1").alias("word"), "year", "occurrences"))


def load_bigrams(bigram_lines: DataFrame, strict: bool = False) -> DataFrame:
    """Well-formed 2-gram records as (rec_id, w1, w2, year, occurrences); see ``load_unigrams``."""
    return (_well_formed(parse_records(bigram_lines, 2), strict)
            .select("rec_id", "w1", "w2", "year", "occurrences"))


def load_sequences(lines: DataFrame, size: int) -> DataFrame:
    """Well-formed records of ``size`` words as (words, year, occurrences), ``words`` an array."""
    parsed = evaluate_once(lines.select("line"), _f=tab_fields(F.col("line")))
    parsed = evaluate_once(parsed, words=space_tokens(field(F.col("_f"), 1)), year=parse_int(field(F.col("_f"), 2)),
                           occurrences=parse_long(field(F.col("_f"), 3)))
    well_formed = ((F.size("_f") == RECORD_FIELDS) & (F.size("words") == size)
                   & F.col("year").isNotNull() & F.col("occurrences").isNotNull())
    return parsed.where(well_formed).select("words", "year", "occurrences")


def rejected_lines(lines: DataFrame, order: int) -> DataFrame:
    """Malformed records of one table with the first reason each fails."""
    return (parse_records(lines, order)
            .where(F.col("reason").isNotNull())
            .select("order", "rec_id", "source_file", "line", "reason"))


def rejected_records(unigram_lines: DataFrame, bigram_lines: DataFrame) -> DataFrame:
    """The quarantine: malformed 1-gram (order 1) and 2-gram (order 2) records."""
    return rejected_lines(unigram_lines, 1).unionByName(rejected_lines(bigram_lines, 2))


def stop_entries(stopword_lines: DataFrame) -> DataFrame:
    """Stop-list entries of the stop-word file's lines, repeats kept (column ``word``).

    Every carriage return is removed and, on the first line only, one leading
    byte-order mark.  Entries are neither trimmed nor case-folded, and a blank
    line gives the empty entry.  Filters can use this directly: a repeated
    entry in a lookup table changes nothing, and skipping the distinct saves
    a shuffle.
    """
    entry = F.replace(F.col("line"), F.lit("\r"), F.lit(""))
    entry = F.when(F.col("line_no") == 1, F.regexp_replace(entry, "^\ufeff", "")).otherwise(entry)
    return stopword_lines.select(entry.alias("word")).where(F.col("word").isNotNull())


def read_stopwords(stopword_lines: DataFrame) -> DataFrame:
    """Distinct stop-list entries of the stop-word file (see ``stop_entries``)."""
    return stop_entries(stopword_lines).distinct()


def read_stopword_file(spark: SparkSession, path: str) -> DataFrame:
    """The stop-word file, or several (UTF-8, LF or CRLF), as lines numbered within their file."""
    files = spark.read.text(path, wholetext=True).where(F.col("value") != "")
    lines = F.split(F.regexp_replace("value", r"\n\z", ""), "\n", -1)
    return files.select(F.posexplode(lines).alias("at", "line")).select((F.col("at") + 1).alias("line_no"), "line")


def typed_corpus(unigram_lines: DataFrame, bigram_lines: DataFrame) -> DataFrame:
    """Both record tables as one typed table, without word filters.

    One row per well-formed record: order, rec_id, source_file, landed_at,
    w1 (the word of a 1-gram), w2 (NULL for a 1-gram), year, decade,
    occurrences.
    """
    both = parse_records(unigram_lines, 1).unionByName(parse_records(bigram_lines, 2))
    return (both.where(F.col("reason").isNull())
            .select("order", "rec_id", "source_file", "landed_at", "w1", "w2", "year",
                    decade_of(F.col("year")).alias("decade"), "occurrences"))
