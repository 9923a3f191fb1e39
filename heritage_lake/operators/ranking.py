"""Rankings and distributions of report keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heritage_lake.functions.text import is_nonblank, nonblank_or_null
from heritage_lake.operators.counting import value_counts
from heritage_lake.operators.limits import top_k

# Report keys of the curated table and how many top values each report keeps.
REPORT_KEYS: dict[str, int] = {"museum_name": 20, "typology_name": 20, "periodStr": 30}

# Up to this k Spark cuts the rows of a ranking in each task by itself (spark.sql.optimizer.windowGroupLimitThreshold).
PLANNED_CUT = 1000
RANKING_PARTS = 256


def top_values(df: DataFrame, key: str, k: int, name: str = "objects") -> DataFrame:
    """The ``k`` most frequent non-blank values of ``key`` with their row counts.

    Keys match exactly (padding, case and Unicode form separate them); blank keys are
    dropped; ties at the cut go to the smaller key. Plan: scan of one column, partial
    count, one shuffle of (key, count) pairs, then a top-k merge.
    """
    counted = value_counts(df.where(is_nonblank(key)), key, name)
    return top_k(counted, name, k, tie_break=[key])


def top_museums(df: DataFrame, k: int = REPORT_KEYS["museum_name"]) -> DataFrame:
    """``museum_name, objects``: the museums with most objects, grouped by name (namesakes merge)."""
    return top_values(df, "museum_name", k)


def top_typologies(df: DataFrame, k: int = REPORT_KEYS["typology_name"]) -> DataFrame:
    """``typology_name, objects``: the most common typologies, obsolete ones included."""
    return top_values(df, "typology_name", k)


def objects_by_period(df: DataFrame, k: int = REPORT_KEYS["periodStr"]) -> DataFrame:
    """``periodStr, objects``: the most common period labels, ranked as opaque text."""
    return top_values(df, "periodStr", k)


def _long_form(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """(dimension, value) per row and key, blank values dropped, in one scan of the keys."""
    cast = df.select(*[F.col(k).cast("string").alias(k) for k in keys])
    return cast.unpivot([], list(keys), "dimension", "value").where(is_nonblank("value"))


def value_distributions(df: DataFrame, keys: Sequence[str] = tuple(REPORT_KEYS),
                        name: str = "objects") -> DataFrame:
    """``dimension, value, objects`` for every distinct non-blank value of each key.

    All keys are counted in one scan and one shuffle of partial counts.
    """
    return value_counts(_long_form(df, keys), ["dimension", "value"], name)


def ranked_values(df: DataFrame, ks: Mapping[str, int] = REPORT_KEYS,
                  name: str = "objects") -> DataFrame:
    """Long-form top-k of several keys in one pass: ``dimension, value, objects, rank``.

    Each dimension keeps its own k; ``rank`` runs 1..n with counts non-increasing and
    ties ordered by value. The filter on the largest k lets Spark cut every task's
    partial result to k rows per dimension before the shuffle by dimension, so that
    shuffle moves at most k rows per task and dimension, however many values exist.
    Spark plans that cut for small k only. For a larger k each dimension is dealt into
    :data:`RANKING_PARTS` parts that are cut to k rows on their own. Either way the final
    ranking of a dimension sees at most k rows from each task, never all its values.
    """
    if not ks:
        raise ValueError("give at least one key")
    if min(ks.values()) < 0:
        raise ValueError("k must not be negative")
    counted = value_distributions(df, list(ks), name)
    order = Window.partitionBy("dimension").orderBy(F.desc(name), F.asc("value"))
    largest = max(ks.values())
    if largest > PLANNED_CUT:
        part = F.pmod(F.xxhash64("value"), F.lit(RANKING_PARTS))
        within = Window.partitionBy("dimension", "part").orderBy(F.desc(name), F.asc("value"))
        counted = counted.withColumn("part", part).withColumn("place", F.row_number().over(within)).where(
            F.col("place") <= largest).drop("part", "place")
    ranked = counted.withColumn("rank", F.row_number().over(order))
    own_k = F.create_map(*[x for key, k in ks.items() for x in (F.lit(key), F.lit(k))])[F.col("dimension")]
    return ranked.where(F.col("rank") <= largest).where(F.col("rank") <= own_k)


def dimension_report(ranked: DataFrame, key: str, name: str = "objects") -> DataFrame:
    """One dimension of :func:`ranked_values` as a two-column report in rank order.

    A dimension holds at most its k rows, so they are gathered into one partition and
    sorted there, without a range shuffle or its sampling job.
    """
    return (ranked.where(F.col("dimension") == key)
            .coalesce(1)
            .sortWithinPartitions("rank")
            .select(F.col("value").alias(key), F.col(name)))


def approx_distinct_values(df: DataFrame, keys: Sequence[str] = tuple(REPORT_KEYS),
                           relative_sd: float = 0.03) -> DataFrame:
    """``dimension, distinct_values``: HyperLogLog++ estimates of distinct non-blank values.

    Each task builds one sketch per key and only the sketches are merged, so no key
    is shuffled. The default relative standard deviation of 3% (2,048 registers per
    sketch) puts a 10% error more than four standard deviations away; smaller values
    cost more per row than they gain.
    """
    estimates = df.agg(*[F.approx_count_distinct(nonblank_or_null(k), relative_sd).alias(k) for k in keys])
    return estimates.unpivot([], list(keys), "dimension", "distinct_values")
