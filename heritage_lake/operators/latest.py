"""The newest version of each catalogue record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_records(records: DataFrame, key: str = "id", changed: str = "modifiedAt") -> DataFrame:
    """One unchanged row per ``key``: the one with the latest ``changed``, NULL being earliest.

    Rows that tie are compared column by column in table order and the greater value
    wins, NULL being lowest, so neither row order nor repeated rows matter. Each task
    keeps one row per key before the shuffle.
    """
    others = [F.col(f"`{c}`") for c in records.columns if c not in (key, changed)]
    newest = records.groupBy(key).agg(F.max(F.struct(F.col(changed), *others)).alias("newest"))
    return newest.select(*[F.col(key) if c == key else F.col(f"newest.`{c}`") for c in records.columns])
