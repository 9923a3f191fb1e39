"""Sizes and weights that can hardly be right."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Each measurement and the column that holds its unit.
UNITS = {"width": "dim_unit", "length": "dim_unit", "height": "dim_unit", "weight": "weightUnit"}
FACTOR = 100


def implausible_measures(curated: DataFrame, factor: float = FACTOR) -> DataFrame:
    """``id, typology_code, measure, unit, value, median``: measurements far from what is usual for their typology.

    They are 0 or less, or more than ``factor`` times above or below the median of the
    positive values with the same typology, measure and unit (NULL is a value of its own).
    The median is a value that occurs. It is found in running totals over the different
    values of a group, so a typology with very many objects costs no more than those.
    """
    measured = F.array(*[F.struct(F.lit(name).alias("measure"), F.col(unit).alias("unit"), F.col(name).cast("double").alias("value"))
                         for name, unit in UNITS.items()])
    values = curated.select("id", "typology_code", F.inline(measured)).where("value is not null and not isnan(value)").distinct()
    group = ["typology_code", "measure", "unit"]
    counts = values.where("value > 0").groupBy(*group, "value").agg(F.count("*").alias("rows"))
    ordered = Window.partitionBy(*group).orderBy("value")
    upto = counts.withColumns({"upto": F.sum("rows").over(ordered), "all": F.sum("rows").over(Window.partitionBy(*group))})
    medians = upto.where("2 * upto >= all").groupBy(*group).agg(F.min("value").alias("median"))
    v, m = values.alias("v"), medians.alias("m")
    same = F.col("v.measure") == F.col("m.measure")
    for column in ("typology_code", "unit"):
        same = same & F.col(f"v.{column}").eqNullSafe(F.col(f"m.{column}"))
    odd = (F.col("value") <= 0) | (F.col("value") > factor * F.col("median")) | (F.col("value") < F.col("median") / factor)
    return v.join(m, same, "left").where(odd).select("id", "v.typology_code", "v.measure", "v.unit", "value", "median")
