"""Museums by code: their names, and who shares makers with whom."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heritage_lake.functions.text import is_nonblank, single_spaced

PARTNERS = 20


def usual_names(objects: DataFrame, name: str) -> DataFrame:
    """``museum_code`` and, as ``name``, the museum name that most of its records have; the first in code-point order on a tie."""
    named = objects.select("museum_code", "id", single_spaced("museum_name").alias("text")).where("museum_code is not null and text <> ''")
    held = named.groupBy("museum_code", "text").agg(F.count_distinct("id").alias("records"))
    return held.groupBy("museum_code").agg(F.min(F.struct(-F.col("records"), "text"))["text"].alias(name))


def museum_register(curated: DataFrame, official: DataFrame) -> DataFrame:
    """``museum_code, name, legal_name, objects, namesakes`` for every museum code of either table.

    ``official`` holds the same kind of records under the museums' legal names. Names are
    compared without padding and repeated spaces. ``namesakes`` is how many other codes go
    by the same ``name``.
    """
    codes = curated.select("museum_code").unionByName(official.select("museum_code")).where("museum_code is not null").distinct()
    objects = curated.groupBy("museum_code").agg(F.count_distinct("id").alias("objects"))
    names = usual_names(curated, "name")
    shared = names.groupBy("name").agg((F.count("*") - 1).alias("namesakes"))
    register = codes.join(names.join(shared, "name"), "museum_code", "left").join(
        usual_names(official, "legal_name"), "museum_code", "left").join(objects, "museum_code", "left")
    none = F.lit(0).cast("bigint")
    return register.select("museum_code", "name", "legal_name", F.coalesce("objects", none).alias("objects"),
                           F.coalesce("namesakes", none).alias("namesakes"))


def museum_partners(curated: DataFrame, k: int = PARTNERS) -> DataFrame:
    """``museum_code, rank, partner_code, shared_makers``: the ``k`` museums that hold works by most of the same makers.

    Makers are the texts in ``authors``, compared exactly. Makers held by the same museums
    are counted together before pairs of museums are formed, so the pairs grow with the
    different sets of museums and not with the makers.
    """
    makers = curated.where("museum_code is not null").select(
        "museum_code", F.explode(F.filter("authors", is_nonblank)).alias("maker"))
    holders = makers.groupBy("maker").agg(F.array_sort(F.collect_set("museum_code")).alias("museums")).where("size(museums) > 1")
    sets = holders.groupBy("museums").agg(F.count("*").alias("makers"))
    pairs = sets.select("museums", "makers", F.explode("museums").alias("museum_code")).select(
        "museum_code", "makers", F.explode("museums").alias("partner_code")).where("museum_code <> partner_code")
    shared = pairs.groupBy("museum_code", "partner_code").agg(F.sum("makers").alias("shared_makers"))
    order = Window.partitionBy("museum_code").orderBy(F.desc("shared_makers"), "partner_code")
    return shared.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "museum_code", "rank", "partner_code", "shared_makers")
