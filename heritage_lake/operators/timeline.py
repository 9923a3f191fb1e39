"""Objects in the collection by the time they may date from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _decade(day: Column) -> Column:
    return (F.floor(F.year(day) / 10) * 10).cast("int")


def objects_per_decade(curated: DataFrame) -> DataFrame:
    """``decade, objects``: how many records may date from each decade, from the earliest to the latest.

    A dating interval lies between ``startDate`` and ``finishDate`` in either order, or is
    the one day that is known. An object counts once in each decade that any of its rows
    touches. Intervals are not spread out: each adds one where it begins and takes one away
    where it ends, and the totals run over the calendar's decades, a thousand at most.
    """
    first, last = _decade(F.least("startDate", "finishDate")), _decade(F.greatest("startDate", "finishDate"))
    spans = curated.select("id", first.alias("first"), last.alias("last")).where("first is not null").distinct()
    earlier = Window.partitionBy("id").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    fresh = spans.withColumn("first", F.greatest("first", F.max("last").over(earlier) + 10)).where("first <= last")
    steps = fresh.select(F.inline(F.array(F.struct(F.col("first").alias("decade"), F.lit(1).alias("step")),
                                          F.struct((F.col("last") + 10).alias("decade"), F.lit(-1).alias("step")))))
    changes = steps.groupBy("decade").agg(F.sum("step").alias("step"))
    every = changes.agg(F.min("decade").alias("low"), F.max("decade").alias("high")).select(
        F.explode(F.sequence("low", F.col("high") - 10, F.lit(10))).alias("decade"))
    running = Window.partitionBy(F.lit(0)).orderBy("decade")
    return every.join(changes, "decade", "left").select("decade", F.sum(F.coalesce("step", F.lit(0))).over(running).alias("objects"))
