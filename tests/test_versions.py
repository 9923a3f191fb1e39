"""Record versions: histories, unique arrivals and changes between loads, against brute force."""

import datetime as dt
import os
import random
from collections import defaultdict
from urllib.parse import unquote, urlparse

import pytest
from pyspark.sql import functions as F

from heritage_lake.operators.audits import curated_changes
from heritage_lake.operators.history import catalogue_as_of, record_history
from heritage_lake.plans import jobs
from tests.compare import scale_folder, spark_rows


def greatness(value):
    """A sort key with NULL lowest, text by code point and structs and lists by their parts."""
    if value is None:
        return (0,)
    if isinstance(value, (tuple, list)):
        return (1, [greatness(v) for v in value])
    return (1, value)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_history_equals_brute_force(spark, data_root, scale):
    data_dir = scale_folder(data_root, scale)
    raw = spark.read.parquet(f"{data_dir}/museum_objects.parquet")
    arrived = spark.read.parquet(f"{data_dir}/object_arrivals.parquet").select(*raw.columns)
    versions = defaultdict(dict)
    for row in spark_rows(raw.unionByName(arrived)):
        same = versions[row[0]].setdefault(row[-1], row)
        versions[row[0]][row[-1]] = max(same, row, key=lambda r: greatness(r[1:-1]))
    expected = set()
    for found in versions.values():
        times = sorted(found, key=greatness)
        expected |= {(*found[t], n, after) for n, (t, after) in enumerate(zip(times, times[1:] + [None]), 1)}
    got = spark_rows(jobs.catalogue_history(spark, data_dir))
    assert set(got) == expected and set(got.values()) == {1}


def test_catalogue_as_of_a_date(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    rows = [(1, "a", None), (1, "b", day(5)), (1, "c", day(9)), (2, "x", day(7)), (2, "x", day(7))]
    history = record_history(spark.createDataFrame(rows, "id bigint, name string, modifiedAt timestamp")).cache()
    at = lambda n: {(r.id, r.name) for r in catalogue_as_of(history, day(n)).collect()}
    assert (at(1), at(5), at(8), at(9)) == ({(1, "a")}, {(1, "b")}, {(1, "b"), (2, "x")}, {(1, "c"), (2, "x")})


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_unique_arrivals_hold_each_version_once(spark, data_root, scale):
    data_dir = scale_folder(data_root, scale)
    arrived = spark_rows(spark.read.parquet(f"{data_dir}/object_arrivals.parquet"))
    unique = spark_rows(jobs.unique_arrivals(spark, data_dir))
    assert set(unique) <= set(arrived)
    assert sorted(map(repr, (row[:-2] for row in unique.elements()))) == sorted({repr(row[:-2]) for row in arrived})


def test_changes_of_records_with_many_versions(spark):
    schema = "id bigint, name string, width double, authors array<string>"
    old = [(1, "a", 1.0, ["x"]), (1, "b", 1.0, ["x"]), (2, "a", 0.0, None), (2, "b", 0.0, None), (3, "a", None, []), (4, "a", 1.0, []), (4, "b", 2.0, [])]
    new = [(1, "b", 1.0, ["x"]), (1, "a", 2.0, ["x"]), (2, "b", -0.0, None), (2, "a", 0.0, None), (2, "a", 0.0, None),
           (3, "a", None, []), (5, "a", 1.0, []), (5, "b", 1.0, [])]
    found = curated_changes(spark.createDataFrame(old, schema), spark.createDataFrame(new, schema)).collect()
    assert {(r.id, r.change, tuple(r.changed_columns)) for r in found} == {
        (1, "changed", ("width",)), (2, "unchanged", ()), (3, "unchanged", ()), (4, "removed", ()), (5, "added", ())}
    many = spark.range(300_000).selectExpr("7L as id", "string(id) as name", "0D as width", "array('x') as authors")
    changed = curated_changes(many, many.where("name <> '9'")).first()
    assert (changed.id, changed.change, changed.changed_columns) == (7, "changed", ["name"])


def test_changes_equal_brute_force(spark):
    draw = random.Random(5)
    lists = [None, [], [None], ["a"], [None, "a"], ["a", None]]
    # Made-up records with up to six versions in each load.
    loads = [[(n, draw.choice([None, "", "a", "b"]), draw.choice([None, 0, 42]), draw.choice(lists))
              for n in range(300) for _ in range(draw.randrange(7))] for _ in range(2)]
    same = [row for row in loads[0] if row[0] % 3 == 0]
    loads[1] = [row for row in loads[1] if row[0] % 3] + same[::-1] + same[:50]
    old, new = (defaultdict(list), defaultdict(list))
    for load, rows in zip((old, new), loads):
        for key, *values in rows:
            load[key].append([repr(v) for v in values])
    expected = set()
    for key in old.keys() | new.keys():
        columns = tuple(c for i, c in enumerate(("name", "parts", "authors"))
                        if key in old and key in new and {v[i] for v in old[key]} != {v[i] for v in new[key]})
        expected.add((key, "added" if key not in old else "removed" if key not in new else "changed" if columns else "unchanged", columns))
    assert {change for _, change, _ in expected} == {"added", "removed", "changed", "unchanged"}
    frames = [spark.createDataFrame(rows, f"id bigint, name string, parts {kind}, authors array<string>")
              for rows, kind in zip(loads, ("int", "bigint"))]
    found = curated_changes(*frames).collect()
    assert len(found) == len(expected) and {(r.id, r.change, tuple(r.changed_columns)) for r in found} == expected


def test_changes_do_not_copy_the_texts(spark):
    text = "array_join(transform(sequence(1, 100), i -> sha2(concat(id, '-', i), 256)), ' ')"
    old = spark.range(1000).selectExpr("id", f"{text} as description")
    changes = curated_changes(old, old.selectExpr("id", "if(id = 7, 'new', description) as description"))
    assert [(r.id, r.changed_columns) for r in changes.where("change <> 'unchanged'").collect()] == [(7, ["description"])]
    # The texts take 6.5 MB in each load.
    assert sum(os.path.getsize(unquote(urlparse(file).path)) for file in changes.inputFiles()) < 100_000
