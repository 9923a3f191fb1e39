"""Helpers that compare Spark results with DuckDB results as multisets of rows."""

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import pytest

TABLES = ("museum_objects", "curated_objects", "object_arrivals", "official_objects")


def _norm(value):
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    return value


def spark_rows(df):
    return Counter(tuple(_norm(v) for v in row) for row in df.collect())


def duckdb_result(data_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')")
    rel = con.execute(sql)
    columns = [d[0] for d in rel.description]
    rows = Counter(tuple(_norm(v) for v in row) for row in rel.fetchall())
    return columns, rows


def scale_folder(data_root, scale):
    """The data folder of one scale; a test that needs a missing one is skipped."""
    path = f"{data_root}/{scale}"
    if not os.path.isdir(path):
        pytest.skip(f"no tables at {path}")
    return path
