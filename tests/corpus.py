"""Small record tables built inside the tests.

The words and counts are made up for the tests; lines use the delivered
layouts (``word<TAB>year<TAB>count<TAB>pages<TAB>volumes``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from collospark.schemas import RECORD_LINES, STOPWORD_LINES

LANDED = dt.datetime(2026, 3, 2, 12, 0, 0, tzinfo=dt.timezone.utc)

GOLDEN_STOPWORDS = "the\r\nof\r\nAnd\r\n"

GOLDEN_UNIGRAMS = [
    "new\t1990\t12\t1\t1", "new\t1999\t8\t1\t1", "New\t1993\t5\t1\t1", "york\t1995\t15\t1\t1",
    "strong\t1991\t25\t1\t1", "tea\t1992\t10\t1\t1", "and\t1994\t25\t1\t1", "The\t1995\t500\t1\t1",
    "x\t1995\t70\t1\t1", "short\t1995\t9\t1", "red\t2000\t10\t1\t1", "wine\t2009\t10\t1\t1",
    "ice\t2001\t10\t1\t1", "cream\t2001\t10\t1\t1",
]

GOLDEN_BIGRAMS = [
    "new york\t1990\t6\t1\t1", "new york\t1999\t4\t1\t1", "New york\t1993\t5\t1\t1",
    "strong tea\t1992\t8\t1\t1", "strong and\t1994\t4\t1\t1", "new strong\t1991\t5\t1\t1",
    "green tea\t1992\t2\t1\t1", "The tea\t1995\t7\t1\t1", "tea of\t1995\t7\t1\t1",
    "tea x\t1995\t3\t1\t1", "new york city\t1995\t3\t1\t1", "red wine\t2000\t6\t1\t1",
    "ice cream\t2001\t6\t1\t1", "red cream\t2005\t1\t1\t1", "ice wine\t2009\t3\t1\t1",
]

# (decade, rank, w1, w2, llr) expected from the golden corpus with k = 100.
GOLDEN_TOP = [
    (199, 1, "New", "york", 20.607624), (199, 2, "new", "york", 19.409265),
    (199, 3, "strong", "tea", 15.229572), (199, 4, "strong", "and", 1.540537),
    (199, 5, "green", "tea", 0.0), (199, 6, "new", "strong", 0.0),
    (200, 1, "ice", "cream", 7.966110), (200, 2, "red", "wine", 7.966110),
    (200, 3, "red", "cream", 1.833294), (200, 4, "ice", "wine", 0.173159),
]


def record_lines(spark: SparkSession, lines: list[str], first_id: int = 0,
                 source: str = "test-file", landed: list[dt.datetime] | None = None) -> DataFrame:
    landed = landed or [LANDED] * len(lines)
    rows = [(first_id + i, source, line, ts) for i, (line, ts) in enumerate(zip(lines, landed))]
    return spark.createDataFrame(rows, RECORD_LINES)


def stopword_lines(spark: SparkSession, text: str) -> DataFrame:
    """Numbered lines of a stop-word file's text (a final line feed ends the last line)."""
    lines = text.split("\n")
    if lines and lines[-1] == "":
        lines = lines[:-1]
    return spark.createDataFrame([(i + 1, line) for i, line in enumerate(lines)], STOPWORD_LINES)


def golden(spark: SparkSession) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (record_lines(spark, GOLDEN_UNIGRAMS), record_lines(spark, GOLDEN_BIGRAMS, 1000),
            stopword_lines(spark, GOLDEN_STOPWORDS))
