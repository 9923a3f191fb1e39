"""Reports on the state of the catalogue: data quality, makers, arriving files and changes between loads."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from heritage_lake.functions.text import is_blank, is_nonblank, nonblank_or_null
from heritage_lake.session import stored


def museum_quality(records: DataFrame) -> DataFrame:
    """One row per museum code of the raw catalogue with what that museum has to correct.

    Rows without a code form one row with a NULL code. More than one in ``museum_names``
    shows spelling variants; the last three columns count rows, repeated ones too.
    """
    return records.groupBy(F.col("museum.code").alias("museum_code")).agg(
        F.count("*").alias("rows"),
        F.count_distinct("id").alias("records"),
        F.count_distinct(nonblank_or_null("museum.name")).alias("museum_names"),
        F.count_if(is_blank("name")).alias("blank_names"),
        F.count_if(F.col("startDate").isNull() & F.col("finishDate").isNull()).alias("undated"),
        F.count_if(F.col("finishDate") < F.col("startDate")).alias("reversed_dates"),
    )


def author_index(curated: DataFrame) -> DataFrame:
    """One row per author text: distinct objects and museums, earliest start and latest finish.

    An object counts for every author that it lists; names are compared exactly.
    """
    named = F.array_distinct(F.filter("authors", is_nonblank))
    return curated.select("id", "museum_code", "startDate", "finishDate", F.explode(named).alias("author")).groupBy("author").agg(
        F.count_distinct("id").alias("objects"),
        F.count_distinct("museum_code").alias("museums"),
        F.min("startDate").alias("earliest"),
        F.max("finishDate").alias("latest"),
    )


def arrival_audit(arrivals: DataFrame, records: DataFrame) -> DataFrame:
    """One row per arriving file: repeated rows, blank names, and how its records relate to the catalogue.

    A known record is stale when the catalogue holds a version at least as late as the
    newest in the file; a NULL ``modifiedAt`` is earliest.
    """
    found = arrivals.groupBy("sourceFile", "id").agg(
        F.count("*").alias("rows"),
        F.count_distinct(F.struct(*[F.col(f"`{c}`") for c in arrivals.columns])).alias("different"),
        F.count_if(is_blank("name")).alias("blank_names"),
        F.max("modifiedAt").alias("newest"),
    )
    known = records.groupBy("id").agg(F.max("modifiedAt").alias("latest"), F.lit(True).alias("known"))
    is_known = F.col("known").isNotNull()
    stale = F.coalesce(F.col("newest") <= F.col("latest"), F.col("newest").isNull())
    return found.join(known, "id", "left").groupBy("sourceFile").agg(
        F.sum("rows").alias("rows"),
        F.sum(F.col("rows") - F.col("different")).alias("repeated_rows"),
        F.sum("blank_names").alias("blank_names"),
        F.count_if(~is_known).alias("new_records"),
        F.count_if(is_known).alias("known_records"),
        F.count_if(is_known & stale).alias("stale_records"),
    )


def curated_changes(earlier: DataFrame, later: DataFrame, key: str = "id") -> DataFrame:
    """``id, change, changed_columns`` for every record of two loads with the same columns.

    ``change`` is added, removed, changed or unchanged. A record may have several
    versions in a load; a column has changed when the sets of its values differ, NULL
    being a value. Only 64-bit hashes of the values are moved, and compared only within one
    column of one record. The lowest and highest hash in each load settle nearly all
    columns; those with several values and equal ends are compared value by value, so no
    task ever holds all versions of a record.
    """
    kinds = {f.name: f.dataType for f in earlier.unionByName(later.select(earlier.columns)).schema if f.name != key}

    def value(column: str, kind: DataType) -> Column:
        plain = F.col(column).cast(kind)
        if isinstance(kind, (ArrayType, MapType, StructType)):
            # The hash of a list skips its NULLs, and that of an empty list is that of NULL; their JSON texts differ.
            plain = F.to_json(F.struct(plain.alias("v")), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})
        return F.xxhash64(plain)

    def values(load: DataFrame) -> DataFrame:
        return load.select(key, *[value(c, kind).alias(f"v{i}") for i, (c, kind) in enumerate(kinds.items())])

    def ends(load: DataFrame, name: str) -> DataFrame:
        # Few rows share a key, so rows are moved before they are reduced.
        places = range(len(kinds))
        return values(load).repartition(key).groupBy(key).agg(
            F.array(*[F.min(f"v{i}") for i in places]).alias(f"{name}_low"),
            F.array(*[F.max(f"v{i}") for i in places]).alias(f"{name}_high"))

    def columns_where(condition: Callable[[int], Column]) -> Column:
        return F.array_compact(F.array(*[F.when(condition(i), F.lit(i)) for i in range(len(kinds))]))

    def end(name: str, i: int) -> Column:
        return F.get(name, F.lit(i))

    def same_ends(i: int) -> Column:
        return (end("old_low", i) == end("new_low", i)) & (end("old_high", i) == end("new_high", i))

    both = ends(earlier, "old").join(ends(later, "new"), key, "full")
    compared = stored(both.select(
        key, F.col("old_low").isNull().alias("added"), F.col("new_low").isNull().alias("removed"),
        columns_where(lambda i: ~same_ends(i)).alias("differing"),
        columns_where(lambda i: same_ends(i) & (end("old_low", i) < end("old_high", i))).alias("unsettled")), "load-changes")
    unsettled = stored(compared.where(F.size("unsettled") > 0).select(key, "unsettled"), "load-changes")

    def unsettled_values(load: DataFrame, name: str) -> DataFrame:
        each = F.array(*[F.col(f"v{i}") for i in range(len(kinds))])
        found = values(load).select(key, each.alias("values")).join(unsettled, key)
        return found.select(key, "values", F.explode("unsettled").alias("column")).select(
            key, "column", F.get("values", F.col("column")).alias("value"), F.lit(name == "new").alias("later"))

    held = unsettled_values(earlier, "old").unionByName(unsettled_values(later, "new")).groupBy(key, "column", "value").agg(
        F.min("later").alias("first"), F.max("later").alias("last"))
    uneven = held.where(F.col("first") == F.col("last")).groupBy(key).agg(F.collect_set("column").alias("uneven"))
    places = F.array_sort(F.concat("differing", F.coalesce("uneven", F.array().cast("array<int>"))))
    names = F.array(*[F.lit(c) for c in kinds])
    change = (F.when(F.col("added"), "added").when(F.col("removed"), "removed")
              .when(F.size("places") > 0, "changed").otherwise("unchanged"))
    return compared.join(uneven, key, "left").withColumn("places", places).select(
        key, change.alias("change"), F.transform("places", lambda i: F.get(names, i)).alias("changed_columns"))
