"""Objects that a museum has probably catalogued more than once."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heritage_lake.functions.text import composed
from heritage_lake.operators.components import connected_components
from heritage_lake.session import stored

COMPARED = ("name", "description", "invNumber", "gikNumber")


def loose_text(column: str) -> Column:
    """The text without white space, case and differences of Unicode form; NULL if nothing is left."""
    text = F.regexp_replace(F.lower(composed(column)), r"\p{IsWhite_Space}+", "")
    return F.when(text != "", text)


def duplicate_objects(records: DataFrame, compared: Sequence[str] = COMPARED) -> DataFrame:
    """``id, group_id, group_size`` for every record that seems to describe the same object as another.

    Records match if they have the same museum code and agree in two of the ``compared``
    texts; groups are linked by matches and named by their smallest id. Each pair of texts
    is a key of its own, and only records that share a key meet: they are linked to its
    smallest id, so a text that very many records share costs one link for each of them.
    """
    texts = records.where("museum.code is not null").select(
        "id", F.col("museum.code").alias("code"), *[loose_text(c).alias(f"text_{i}") for i, c in enumerate(compared)])
    pairs = [F.when(F.col(f"text_{i}").isNotNull() & F.col(f"text_{j}").isNotNull(), F.sha2(
                F.to_json(F.array("code", F.lit(f"{i} {j}"), f"text_{i}", f"text_{j}")), 256))
             for i, j in combinations(range(len(compared)), 2)]
    keys = stored(texts.select("id", F.explode(F.array_compact(F.array(*pairs))).alias("key")).distinct(), "duplicate-keys")
    shared = keys.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    links = keys.join(shared, "key").where("id <> first").select(F.col("id").alias("a"), F.col("first").alias("b"))
    groups = connected_components(links)
    sizes = groups.groupBy("component").agg(F.count("*").alias("group_size"))
    return groups.join(sizes, "component").select(F.col("node").alias("id"), F.col("component").alias("group_id"), "group_size")
