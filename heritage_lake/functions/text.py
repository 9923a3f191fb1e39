"""Column predicates on text values."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# A value is blank when it is NULL, empty, or made only of Unicode space separators
# (general category Zs: U+0020, U+00A0, U+1680, U+2000-U+200A, U+202F, U+205F, U+3000).
# Tab, newline and U+200B are not in Zs, so a value made of them is not blank.
# The pattern finds one character outside Zs; Java regex knows the category by name.
NON_SPACE_PATTERN = r"[^\p{Zs}]"


def as_column(column: str | Column) -> Column:
    return F.col(column) if isinstance(column, str) else column


def is_nonblank(column: str | Column) -> Column:
    """True when the value, cast to text, holds a character that is not a space separator.

    NULL gives false, never NULL, so the predicate can be negated safely. The value
    itself is not trimmed. ``IsNotNull`` reaches the Parquet reader as a pushed filter.
    """
    c = as_column(column)
    return c.isNotNull() & c.cast("string").rlike(NON_SPACE_PATTERN)


def is_blank(column: str | Column) -> Column:
    """True for NULL, the empty string and values made only of space separators."""
    return ~is_nonblank(column)


def nonblank_or_null(column: str | Column) -> Column:
    """The value itself when it is not blank, otherwise NULL."""
    c = as_column(column)
    return F.when(is_nonblank(c), c)


def single_spaced(column: str | Column) -> Column:
    """The text without outer space separators and with every inner run of them as one plain space."""
    return F.trim(F.regexp_replace(as_column(column), r"\p{Zs}+", " "))


@F.pandas_udf(StringType())
def composed(text: pd.Series) -> pd.Series:
    """The text in composed Unicode form (NFC), so that equal letters have equal code points. Spark has no such function."""
    return text.map(lambda t: unicodedata.normalize("NFC", t), na_action="ignore")
