"""Small made-up texts, odd ones included, and a table of them."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id bigint, text string, lang string, source string, n_words string"

ODD = [None, "", " ", "\n\n", "word", "Ünïcode ｆｕｌｌ　width İSTANBUL ΣΑΣ", "▁ literal ▁▁ marks", "tab\tand\x0bfeed\x0c",
       "😀 emoji 中文字 \u0301combining", "<|endoftext|> inside<|startoftext|>", "don't we'll I'M", "x" * 3000, "a b " * 2000]


def random_texts(count: int, seed: int = 5) -> list[str]:
    """Texts of words built from a few syllables, with digits, marks and line ends."""
    pick = random.Random(seed)
    words = ["".join(pick.choices(["th", "er", "ing", "é", "on", "ß", "a", "st"], k=pick.randint(1, 4)))
             for _ in range(300)]
    marks = ["", "", "", "", ",", ".", "!\n", " 12", "\n"]
    return ["".join(pick.choice([" ", " ", "  "]) + pick.choice(words) + pick.choice(marks)
                    for _ in range(pick.randint(0, 120))) for _ in range(count)]


def documents(spark: SparkSession, texts: list[str | None], ids: list[int | None] | None = None) -> DataFrame:
    """A documents table; its column ``n_words`` clashes with names that operators use."""
    ids = list(range(len(texts))) if ids is None else ids
    rows = [(i, t, None if n % 5 == 4 else "en", "web", "own") for n, (i, t) in enumerate(zip(ids, texts))]
    return spark.createDataFrame(rows, SCHEMA)
