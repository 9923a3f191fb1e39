"""Row counts, the clean-row gate and per-key counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heritage_lake.functions.text import is_nonblank


class NoCleanRowsError(RuntimeError):
    """Raised by the gate when no row has a non-blank value in the checked column."""


def row_count(df: DataFrame, name: str = "rows") -> DataFrame:
    """One row holding the number of rows, repeats included; 0 for empty input.

    ``count(1)`` needs no column, so the Parquet scan reads only row-group metadata.
    """
    return df.agg(F.count(F.lit(1)).alias(name))


def nonblank_count(column: str = "name") -> Column:
    """Aggregate expression: rows whose ``column`` is not blank."""
    return F.count_if(is_nonblank(column))


def count_clean(df: DataFrame, column: str = "name", name: str = "rows") -> DataFrame:
    """One row: the number of rows whose ``column``, cast to text, is not blank."""
    return df.agg(nonblank_count(column).alias(name))


def require_rows(df: DataFrame, column: str = "name") -> int:
    """The gate: count non-blank ``column`` values over the whole input, fail on zero.

    It is an action of its own and reads one column, so it runs before any write
    and leaves earlier output intact when it fails.
    """
    rows = count_clean(df, column).first()[0]
    if rows == 0:
        raise NoCleanRowsError(f"no row has a non-blank {column}; nothing was written")
    return rows


def value_counts(df: DataFrame, key: str | list[str], name: str = "objects") -> DataFrame:
    """Rows per exact value of ``key`` (one column or several).

    NULL is one group; padding, case and Unicode form make separate groups. A
    partial count runs in each task before the shuffle, so a key that holds a large
    share of the rows sends one row per task, not its rows.
    """
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def curation_counts(df: DataFrame, cap: int, column: str = "name") -> DataFrame:
    """One row: ``rows_raw``, ``rows_clean`` and ``rows_written`` under ``cap`` (0 means no cap).

    One scan of one column computes both counts.
    """
    if cap < 0:
        raise ValueError("cap must be 0 (no cap) or positive")
    counts = df.agg(F.count(F.lit(1)).alias("rows_raw"), nonblank_count(column).alias("rows_clean"))
    clean = F.col("rows_clean")
    written = clean if cap == 0 else F.least(F.lit(cap).cast("bigint"), clean)
    return counts.select("rows_raw", "rows_clean", written.alias("rows_written"))
