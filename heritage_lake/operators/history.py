"""Every version of each catalogue record, and the catalogue as of any moment."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def record_history(records: DataFrame, key: str = "id", changed: str = "modifiedAt") -> DataFrame:
    """The different versions of each record with ``version`` (from 1) and ``valid_to``.

    A version is valid from ``changed`` (NULL: always) until just before ``valid_to``, the
    next version's ``changed`` (NULL: still valid). Rows that share ``key`` and ``changed``
    are compared column by column in table order and the greatest stays, NULL being lowest,
    so neither row order nor repeated rows matter. Each task drops repeated versions before
    the shuffle.
    """
    others = [F.col(f"`{c}`") for c in records.columns if c not in (key, changed)]
    versions = records.groupBy(key, changed).agg(F.max(F.struct(*others)).alias("kept")).select(
        *[F.col(c) if c in (key, changed) else F.col(f"kept.`{c}`") for c in records.columns])
    order = Window.partitionBy(key).orderBy(F.asc_nulls_first(changed))
    return versions.withColumns({"version": F.row_number().over(order), "valid_to": F.lead(changed).over(order)})


def catalogue_as_of(history: DataFrame, moment: dt.datetime | Column, changed: str = "modifiedAt") -> DataFrame:
    """The version of each record in ``history`` that was valid at ``moment``, in the columns of the catalogue."""
    moment = moment if isinstance(moment, Column) else F.lit(moment)
    begun = F.col(changed).isNull() | (F.col(changed) <= moment)
    return history.where(begun & (F.col("valid_to").isNull() | (F.col("valid_to") > moment))).drop("version", "valid_to")
