"""Reading stage files: the tab-separated tables passed between stage jobs.

A stage line parses when, after trailing tabs are removed, it has its
layout's field count, a word-count line has ``*`` in field 2, and every
number field is in form and range (decade 32-bit, counts 64-bit, scores a
decimal or ``NaN``/``Infinity``/``-Infinity``).  Lines that do not parse --
such as lines cut short mid-write -- go to ``stage_line_rejects``; parsed
and rejected lines of a stage add up to its input.

Keys may be stored in several pieces (several lines of one key); the readers
add the pieces up as each layout prescribes.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from collospark.functions.parsing import (evaluate_once, field, parse_int, parse_long,
                                          parse_score, tab_fields)
from collospark.schemas import STAGE_FIELD_COUNTS, UNIGRAM_MARKER

# Number fields of each layout: (1-based position, output column, kind).
_NUMBER_FIELDS = {
    "decade_totals": [(1, "decade", "int"), (2, "n", "long")],
    "unigram_counts": [(3, "decade", "int"), (4, "n", "long"), (5, "c", "long")],
    "bigram_counts": [(3, "decade", "int"), (6, "c12", "long")],
    "first_joined": [(3, "decade", "int"), (4, "c1", "long"), (5, "c12", "long"), (6, "n", "long")],
    "scores": [(3, "decade", "int"), (4, "llr", "score")],
}

# Word fields of each layout: (1-based position, output column).
_WORD_FIELDS = {
    "decade_totals": [],
    "unigram_counts": [(1, "word")],
    "bigram_counts": [(1, "w1"), (2, "w2")],
    "first_joined": [(1, "w1"), (2, "w2")],
    "scores": [(1, "w1"), (2, "w2")],
}

# Columns of each stage's table.
STAGE_COLUMNS = {
    "decade_totals": ["decade", "n"],
    "unigram_counts": ["decade", "word", "c", "n"],
    "bigram_counts": ["decade", "w1", "w2", "c12"],
    "first_joined": ["decade", "w1", "w2", "c12", "c1", "n"],
    "scores": ["row_id", "decade", "w1", "w2", "llr"],
}

_PARSERS = {"int": parse_int, "long": parse_long, "score": parse_score}


def read_stage_folder(spark: SparkSession, path: str, stage: str) -> DataFrame:
    """Text part files of one stage folder as (row_id, stage, part_file, line)."""
    text = spark.read.text(path, lineSep="\n")
    return text.select(F.monotonically_increasing_id().alias("row_id"), F.lit(stage).alias("stage"),
                       F.regexp_extract(F.input_file_name(), r"([^/]*)$", 1).alias("part_file"),
                       F.col("value").alias("line"))


def read_stage(spark: SparkSession, path: str, stage: str, fmt: str = "text") -> DataFrame:
    """A stage folder as its table: text part files in the stage's layout, or Parquet.

    Text lines are validated and their pieces added up exactly as the
    stage readers below do.
    """
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt != "text":
        raise ValueError(f"unknown stage format {fmt!r}")
    return STAGE_READERS[stage](read_stage_folder(spark, path, stage))


def read_own_stage(spark: SparkSession, path: str, stage: str) -> DataFrame:
    """A stage folder written from one row per key, as its table.

    Lines are validated as elsewhere.  No key lies there in pieces, so nothing
    is added up, which would shuffle the whole stage.
    """
    return _parsed(read_stage_folder(spark, path, stage), stage).select(*STAGE_COLUMNS[stage])


def _reason(stage: str, fields: Column, numbers: list[Column]) -> Column:
    """The first test of a stage's layout that a line fails, or NULL."""
    reason = F.when(~F.coalesce(F.size(fields) == STAGE_FIELD_COUNTS[stage], F.lit(False)), F.lit("field_count"))
    if stage == "unigram_counts":
        reason = reason.when(field(fields, 2) != F.lit(UNIGRAM_MARKER), F.lit("bad_marker"))
    return reason.when(~reduce(and_, (n.isNotNull() for n in numbers), F.lit(True)), F.lit("bad_number"))


def parse_stage(stage_lines: DataFrame, stage: str) -> DataFrame:
    """Lines of ``stage`` with typed layout columns and ``reason`` (NULL when parsed)."""
    if stage not in STAGE_FIELD_COUNTS:
        raise ValueError(f"unknown stage {stage!r}")
    fields = F.col("_f")
    rows = evaluate_once(stage_lines.where(F.col("stage") == stage)
                         .select("row_id", "stage", "part_file", "line"),
                         _f=tab_fields(F.col("line")))
    rows = evaluate_once(rows, **{name: _PARSERS[kind](field(fields, pos))
                                  for pos, name, kind in _NUMBER_FIELDS[stage]})
    reason = _reason(stage, fields, [F.col(name) for _, name, _ in _NUMBER_FIELDS[stage]])
    cols = [F.col("row_id"), F.col("stage"), F.col("part_file"), F.col("line"),
            field(fields, 2).alias("_field2")]
    cols += [field(fields, pos).alias(name) for pos, name in _WORD_FIELDS[stage]]
    cols += [F.col(name) for _, name, _ in _NUMBER_FIELDS[stage]]
    cols.append(reason.alias("reason"))
    return rows.select(*cols)


def _parsed(stage_lines: DataFrame, stage: str) -> DataFrame:
    return parse_stage(stage_lines, stage).where(F.col("reason").isNull())


def read_decade_total_stage(stage_lines: DataFrame) -> DataFrame:
    """(decade, n), pieces of a decade added up."""
    return _parsed(stage_lines, "decade_totals").groupBy("decade").agg(F.sum("n").alias("n"))


def read_unigram_count_stage(stage_lines: DataFrame) -> DataFrame:
    """(decade, word, c, n): c summed over pieces, n the largest among them."""
    return (_parsed(stage_lines, "unigram_counts").groupBy("decade", "word")
            .agg(F.sum("c").alias("c"), F.max("n").alias("n")))


def read_bigram_count_stage(stage_lines: DataFrame) -> DataFrame:
    """(decade, w1, w2, c12), pieces added up."""
    return (_parsed(stage_lines, "bigram_counts").groupBy("decade", "w1", "w2")
            .agg(F.sum("c12").alias("c12")))


def read_first_joined_stage(stage_lines: DataFrame) -> DataFrame:
    """(decade, w1, w2, c12, c1, n): c12 summed over pieces, c1 and n the largest."""
    return (_parsed(stage_lines, "first_joined").groupBy("decade", "w1", "w2")
            .agg(F.sum("c12").alias("c12"), F.max("c1").alias("c1"), F.max("n").alias("n")))


def read_score_stage(stage_lines: DataFrame) -> DataFrame:
    """(row_id, decade, w1, w2, llr), one row per line; non-finite scores kept."""
    return _parsed(stage_lines, "scores").select("row_id", "decade", "w1", "w2", "llr")


def stage_line_rejects(stage_lines: DataFrame) -> DataFrame:
    """Every stage line that does not fit its layout, with the first failing test."""
    rows = evaluate_once(stage_lines.where(F.col("stage").isin(*STAGE_FIELD_COUNTS)), _f=tab_fields(F.col("line")))
    fields = F.col("_f")
    reasons = [F.when(F.col("stage") == stage, _reason(stage, fields, [
        _PARSERS[kind](field(fields, pos)) for pos, _, kind in _NUMBER_FIELDS[stage]])) for stage in STAGE_FIELD_COUNTS]
    return (evaluate_once(rows, reason=F.coalesce(*reasons)).where(F.col("reason").isNotNull())
            .select("row_id", "stage", "part_file", "line", "reason"))


def read_mixed_stages(stage_lines: DataFrame) -> DataFrame:
    """Word-count and pair stage lines as one input, each tagged 'unigram' or 'bigram'.

    The tag follows field 2: ``*`` marks a word row.  Columns: row_id, kind,
    decade, w1 (the word of a word row), w2, c1 (a word row's c, or the stored
    c1 of a half-joined pair), c12 and n, NULL where the layout has none.
    """
    nul = F.lit(None)
    uni = _parsed(stage_lines, "unigram_counts").select(
        "row_id", "_field2", "decade", F.col("word").alias("w1"), nul.cast("string").alias("w2"),
        F.col("c").alias("c1"), nul.cast("bigint").alias("c12"), "n")
    big = _parsed(stage_lines, "bigram_counts").select(
        "row_id", "_field2", "decade", "w1", "w2", nul.cast("bigint").alias("c1"), "c12",
        nul.cast("bigint").alias("n"))
    joined = _parsed(stage_lines, "first_joined").select(
        "row_id", "_field2", "decade", "w1", "w2", "c1", "c12", "n")
    both = uni.unionByName(big).unionByName(joined)
    kind = F.when(F.col("_field2") == F.lit(UNIGRAM_MARKER), F.lit("unigram")).otherwise(F.lit("bigram"))
    return both.select("row_id", kind.alias("kind"), "decade", "w1",
                       F.when(kind == "bigram", F.col("w2")).alias("w2"), "c1",
                       F.when(kind == "bigram", F.col("c12")).alias("c12"), "n")


# The reader of each stage's lines, by stage name.
STAGE_READERS = {
    "decade_totals": read_decade_total_stage,
    "unigram_counts": read_unigram_count_stage,
    "bigram_counts": read_bigram_count_stage,
    "first_joined": read_first_joined_stage,
    "scores": read_score_stage,
}
