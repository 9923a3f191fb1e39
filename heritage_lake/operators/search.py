"""Ranked full-text search over catalogue records."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heritage_lake.functions.text import composed
from heritage_lake.session import stored

# BM25: how soon repeated words stop counting, and how much long texts are marked down.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def text_words(text: Column) -> Column:
    """Runs of letters, marks and numbers in lower case and composed Unicode form."""
    return F.regexp_extract_all(F.lower(composed(text)), F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0))


def catalogue_search(curated: DataFrame, queries: Sequence[str], k: int = 20) -> DataFrame:
    """``query, rank, id, score``: the ``k`` records that answer each query best, by BM25 over name and description.

    All queries are answered in one scan. It reduces each text to its length and the words
    that any query asks for, which is all that is stored and scored. A record with several
    texts has the score of its best one; ties go to the smaller id. A query without words
    finds nothing.
    """
    spark = curated.sparkSession
    numbered = spark.createDataFrame([(q,) for q in dict.fromkeys(queries)], "query string")
    asked = {r["query"]: set(r["words"]) for r in numbered.select("query", text_words(F.col("query")).alias("words")).collect()}
    wanted = sorted(set().union(*asked.values()))
    text = F.concat_ws(" ", F.coalesce("name", F.lit("")), F.coalesce("description", F.lit("")))
    words = curated.select("id", "name", "description").distinct().select("id", text_words(text).alias("words"))
    found = F.filter("words", lambda w: w.isin(wanted))
    times = F.transform(F.array_distinct(found), lambda w: F.struct(
        w.alias("word"), F.size(F.filter(found, lambda x: x == w)).alias("times")))
    texts = stored(words.select("id", F.size("words").alias("length"), times.alias("found")), "search-texts")
    total, mean = texts.agg(F.count("*"), F.avg("length")).first()
    holding = {r["word"]: r["texts"] for r in texts.select(F.explode("found.word").alias("word")).groupBy("word").agg(
        F.count("*").alias("texts")).collect()}
    rarity = {w: math.log(1 + (total - n + 0.5) / (n + 0.5)) for w, n in holding.items()}
    scores = []
    for query, own in asked.items():
        known = sorted(own & rarity.keys())
        if known:
            weight = F.create_map(*[F.lit(x) for w in known for x in (w, rarity[w])])
            damping = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.lit(mean))
            score = F.aggregate(F.filter("found", lambda f: f["word"].isin(known)), F.lit(0.0), lambda total, f: total + weight[
                f["word"]] * (SATURATION + 1) * f["times"] / (f["times"] + damping))
            scores.append(F.when(F.exists("found", lambda f: f["word"].isin(known)), F.struct(
                F.lit(query).alias("query"), F.round(score, 6).alias("score"))))
    if not scores:
        return spark.createDataFrame([], "query string, rank int, id bigint, score double")
    scored = texts.where(F.size("found") > 0).select("id", F.inline(F.array_compact(F.array(*scores)))).groupBy("query", "id").agg(
        F.max("score").alias("score"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query", "rank", "id", "score")
