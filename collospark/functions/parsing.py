"""Column expressions that parse delivered text lines.

Everything here is a built-in Spark expression, so parsing runs inside
whole-stage code generation and never leaves the JVM.  Regular expressions
anchor with ``\\z`` (end of input) rather than ``$``, which in Java also
matches before a final line terminator and would let ``"1995\\r"`` through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A whole number: optional sign and decimal digits, nothing else.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# A stored score: a decimal number with optional sign, fraction and exponent
# (the words Java prints for non-finite doubles are matched in parse_score).
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def strip_trailing(col: Column, char: str) -> Column:
    """Remove every trailing ``char`` (a tab or a space)."""
    return F.regexp_replace(col, f"{char}+\\z", "")


def tab_fields(line: Column) -> Column:
    """Split a line on tabs after removing trailing tabs; inner empty fields stay."""
    return F.split(strip_trailing(line, "\t"), "\t", -1)


def space_tokens(gram: Column) -> Column:
    """Split an n-gram on single spaces after removing trailing spaces.

    Empty tokens count: ``"a  b"`` gives three tokens, ``" b"`` two.
    """
    return F.split(strip_trailing(gram, " "), " ", -1)


def field(fields: Column, position: int) -> Column:
    """Field ``position`` counted from 1; NULL when the line is shorter."""
    return F.get(fields, position - 1)


def is_integer_text(text: Column) -> Column:
    return F.coalesce(text.rlike(INTEGER_PATTERN), F.lit(False))


def parse_int(text: Column) -> Column:
    """A 32-bit integer, or NULL when the text is not one or is out of range."""
    return F.when(is_integer_text(text), text.try_cast("int"))


def parse_long(text: Column) -> Column:
    """A signed 64-bit integer, or NULL when the text is not one or is out of range."""
    return F.when(is_integer_text(text), text.try_cast("bigint"))


def parse_score(text: Column) -> Column:
    """A stored score as a double; NaN and both infinities are kept as written."""
    return (F.when(text == "NaN", F.lit(float("nan")))
            .when(text == "Infinity", F.lit(float("inf")))
            .when(text == "-Infinity", F.lit(float("-inf")))
            .when(F.coalesce(text.rlike(DECIMAL_PATTERN), F.lit(False)), text.try_cast("double")))


def decade_of(year: Column) -> Column:
    """Year divided by ten, truncated toward zero: 1990 to 1999 give 199.

    ``year - year % 10`` is an exact multiple of ten (``%`` keeps the sign of
    the dividend, as in Java), so the division is exact and cannot overflow.
    """
    return ((year - year % 10) / 10).cast("int")


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add ``columns``, each computed exactly once per row.

    Catalyst copies a projected expression into every filter pushed below the
    projection, so a line split or a guarded cast that several predicates use
    would run several times per row.  Producing the columns with a one-row
    ``inline`` generator stops that: predicates on generated columns stay
    above the generator and read the values it produced.
    """
    fields = [col.alias(name) for name, col in columns.items()]
    return df.select("*", F.inline(F.array(F.struct(*fields))))
