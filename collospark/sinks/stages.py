"""Writing stage files and the collocation report.

Stage lines use the tab-separated layouts of ``collospark.schemas``; numbers
are plain decimals and scores are printed as Java prints a double
(``19.409265``, ``1.2939E7``), which is what Spark's cast to string yields and
what the stage readers parse back exactly.  Writers never overwrite: an
existing folder is an error, as it is for Hadoop output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _s(col: str) -> Column:
    return F.col(col).cast("string")


def _tabbed(*cols: Column) -> Column:
    return F.concat_ws("\t", *cols)


def stage_lines_of(stage: str, df: DataFrame) -> DataFrame:
    """Render the rows of a computed stage table as (stage, line)."""
    if stage == "decade_totals":
        line = _tabbed(_s("decade"), _s("n"))
    elif stage == "unigram_counts":
        line = _tabbed(F.col("word"), F.lit("*"), _s("decade"), _s("n"), _s("c"), F.lit("1"))
    elif stage == "bigram_counts":
        line = _tabbed(F.col("w1"), F.col("w2"), _s("decade"), F.lit("0"), F.lit("0"), _s("c12"))
    elif stage == "first_joined":
        line = _tabbed(F.col("w1"), F.col("w2"), _s("decade"), _s("c1"), _s("c12"), _s("n"))
    elif stage == "scores":
        line = F.concat(_tabbed(F.col("w1"), F.col("w2"), _s("decade"), _s("llr")), F.lit("\t"))
    else:
        raise ValueError(f"unknown stage {stage!r}")
    return df.select(F.lit(stage).alias("stage"), line.alias("line"))


def write_stage(df: DataFrame, path: str, stage: str, fmt: str = "text") -> None:
    """Write a stage table to a new folder: text part files in its layout, or Parquet."""
    if fmt == "text":
        stage_lines_of(stage, df).select("line").write.mode("errorifexists").text(path)
    elif fmt == "parquet":
        df.write.mode("errorifexists").parquet(path)
    else:
        raise ValueError(f"unknown stage format {fmt!r}")


def report_lines(collocations: DataFrame) -> DataFrame:
    """(decade, rank, line) with line = ``decade w1 w2<TAB>llr``."""
    line = F.concat(_s("decade"), F.lit(" "), F.col("w1"), F.lit(" "), F.col("w2"),
                    F.lit("\t"), _s("llr"))
    return collocations.select("decade", "rank", line.alias("line"))


def write_report(collocations: DataFrame, path: str) -> None:
    """Write the report: one folder per decade (``decade=199``), lines best first.

    Every decade holds at most k rows, so gathering a decade into one task to
    write it as one ordered file is cheap.
    """
    lines = report_lines(collocations)
    (lines.repartition("decade")
     .sortWithinPartitions("decade", "rank")
     .select("decade", F.col("line").alias("value"))
     .write.mode("errorifexists").partitionBy("decade").text(path))


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """(decade, rank, line) of a written report; a line's rank is its place in the decade's file."""
    files = spark.read.text(path, wholetext=True)
    lines = F.split(F.regexp_replace("value", r"\n\z", ""), "\n", -1)
    return (files.select(F.col("decade").cast("int").alias("decade"), F.posexplode(lines).alias("at", "line"))
            .select("decade", (F.col("at") + 1).alias("rank"), "line"))
