"""Projections from the raw nested catalogue to flat curated columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The curated layer: (curated column, raw column path), in curated column order.
# Six struct fields are lifted to flat columns and `precision` is renamed; every
# other listed column passes through with its stored type.
CURATED_COLUMNS: tuple[tuple[str, str], ...] = (
    ("id", "id"),
    ("name", "name"),
    ("productionPlace", "productionPlace"),
    ("description", "description"),
    ("partsCount", "partsCount"),
    ("regNumber", "regNumber"),
    ("invNumber", "invNumber"),
    ("gikNumber", "gikNumber"),
    ("type", "type"),
    ("statusId", "statusId"),
    ("museum_name", "museum.name"),
    ("museum_code", "museum.code"),
    ("typology_name", "typology.name"),
    ("typology_code", "typology.code"),
    ("typology_obsolete", "typology.obsolete"),
    ("periodStr", "periodStr"),
    ("startDate", "startDate"),
    ("finishDate", "finishDate"),
    ("date_precision", "precision"),
    ("dimStr", "dimStr"),
    ("dim_unit", "dimUnit.name"),
    ("width", "width"),
    ("length", "length"),
    ("height", "height"),
    ("weight", "weight"),
    ("weightUnit", "weightUnit"),
    ("authors", "authors"),
    ("technologies", "technologies"),
    ("findPlace", "findPlace"),
    ("mainWords", "mainWords"),
    ("provenance", "provenance"),
    ("extUrl", "extUrl"),
    ("fund", "fund"),
)

CURATED_NAMES: tuple[str, ...] = tuple(name for name, _ in CURATED_COLUMNS)

# Curated columns that come from a field of a nested struct.
STRUCT_FIELD_COLUMNS: tuple[tuple[str, str], ...] = tuple(
    (name, path) for name, path in CURATED_COLUMNS if "." in path
)

# Curated columns that come from a top-level raw column (renamed or not).
SCALAR_COLUMNS: tuple[tuple[str, str], ...] = tuple(
    (name, path) for name, path in CURATED_COLUMNS if "." not in path
)


def _path_column(path: str):
    return F.col(".".join(f"`{part}`" for part in path.split(".")))


def project(df: DataFrame, mapping: Iterable[tuple[str, str]]) -> DataFrame:
    """Select ``path AS name`` for each pair, in order; unlisted columns are dropped.

    Dotted paths read struct fields; a NULL struct gives NULL fields and keeps its
    row. A missing column is an ``AnalysisException``. No value is cast, so the
    stored types pass through, and only the listed (nested) fields are read.
    """
    return df.select(*[_path_column(path).alias(name) for name, path in mapping])


def to_curated(df: DataFrame) -> DataFrame:
    """All 33 curated columns, in curated order."""
    return project(df, CURATED_COLUMNS)


def project_rename(df: DataFrame) -> DataFrame:
    """The 27 curated columns read from top-level raw columns; ``precision`` becomes ``date_precision``."""
    return project(df, SCALAR_COLUMNS)


def flatten_structs(df: DataFrame, key: str = "id") -> DataFrame:
    """``key`` and the six struct fields lifted to flat columns, one row per input row."""
    return project(df, ((key, key), *STRUCT_FIELD_COLUMNS))
