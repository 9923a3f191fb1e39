"""Schema profile: columns with their stored types and measured NULL counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def schema_profile(df: DataFrame) -> DataFrame:
    """``position, column_name, column_type, null_count`` for every top-level column.

    Positions count from 1 in stored order and types are Spark's type strings. A
    struct is NULL only when the whole struct is; an empty array or blank string is
    not NULL. All NULL counts come from one aggregate in one scan; the schema part
    is metadata.
    """
    fields = df.schema.fields
    if not fields:
        raise ValueError("the table has no columns")
    counts = df.agg(*[F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"c{i}") for i, f in enumerate(fields)])
    rows = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("column_type"),
            F.col(f"c{i}").alias("null_count"),
        )
        for i, f in enumerate(fields)
    ]
    return counts.select(F.inline(F.array(*rows)))
