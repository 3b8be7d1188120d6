"""The word test shared by the 1-gram and 2-gram filters and the stop-word report.

A word passes when, with every space removed, it has at least ``min_length``
code points and its lower case is not a stop-list entry.  The word itself is
never rewritten: spaces and case stay for grouping.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def without_spaces(word: Column) -> Column:
    return F.replace(word, F.lit(" "), F.lit(""))


def stop_key(word: Column) -> Column:
    """The form compared with stop-list entries: spaces removed, lower-cased."""
    return F.lower(without_spaces(word))


def long_enough(word: Column, min_length: int, unit: str = "code_points") -> Column:
    """At least ``min_length`` characters once spaces are removed.

    ``unit`` is ``code_points`` (the default) or ``utf16``, which counts as
    Java's ``String.length`` does, so a character outside the Basic
    Multilingual Plane (an emoji) counts twice.
    """
    bare = without_spaces(word)
    if unit == "code_points":
        size = F.length(bare)
    elif unit == "utf16":
        size = F.octet_length(F.encode(bare, "UTF-16BE")) / 2
    else:
        raise ValueError(f"unknown length unit {unit!r}")
    return size >= F.lit(min_length)
