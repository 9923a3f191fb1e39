"""Order-preserving integer names for pairs of values, without a global sort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A name is a bucket in the upper bits and the rank inside that bucket in the lower ones.
BUCKET_BITS = 12
RANK_BITS = 51 - BUCKET_BITS


def ranked_pairs(pairs: DataFrame, left: str, right: str, name: str, spread: F.Column | None = None) -> DataFrame:
    """Distinct rows of ``pairs`` with an integer ``name``: equal pairs share it, different ones never do.

    Buckets are sorted on their own, in parallel; ``spread`` picks the bucket (0 to
    2**BUCKET_BITS - 1) and defaults to a hash of both values. Names depend on the
    values alone, so a repeated task gives the same ones.
    """
    bucket = F.pmod(F.xxhash64(left, right), F.lit(1 << BUCKET_BITS)) if spread is None else spread
    order = Window.partitionBy("_bucket").orderBy(left, right)
    return (pairs.withColumn("_bucket", bucket)
            .withColumn(name, F.shiftleft("_bucket", RANK_BITS) + F.row_number().over(order))
            .drop("_bucket"))
