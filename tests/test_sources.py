"""Parquet layers, CSV reports, manifests and schema profiles."""

import os

import pandas as pd
import pytest

from heritage_lake.operators.profiling import schema_profile
from heritage_lake.plans.reports import run_reports
from heritage_lake.sources.csv import read_report, write_report
from heritage_lake.sources.manifest import source_manifest, write_manifest
from heritage_lake.sources.parquet import read_curated, verify_write, write_checked, write_curated
from tests.rows import raw_row, raw_table

# Report keys that need quoting or must survive untrimmed; made up for the tests.
TRICKY = [(' a ', 9), ('Музей "Х", г', 8), ('line\nbreak', 7), ('back\\slash', 6), ('Ж', 5)]


def _csv_files(path):
    return [f for f in os.listdir(path) if f.endswith(".csv")]


def test_csv_round_trip(spark, scratch):
    df = spark.createDataFrame(TRICKY, "museum_name string, objects bigint").orderBy("objects", ascending=False)
    path = write_report(df, f"{scratch}/top_museums.csv")
    assert len(_csv_files(path)) == 1
    back = read_report(spark, path, "museum_name string, objects bigint").collect()
    assert [tuple(r) for r in back] == TRICKY
    with open(os.path.join(path, _csv_files(path)[0]), encoding="utf-8", newline="") as handle:
        assert handle.read() == ('museum_name,objects\n a ,9\n"Музей ""Х"", г",8\n"line\nbreak",7\n'
                                 'back\\slash,6\nЖ,5\n')
    text = pd.read_csv(os.path.join(path, _csv_files(path)[0]), keep_default_na=False)
    assert list(text.columns) == ["museum_name", "objects"]
    assert list(text.museum_name) == [k for k, _ in TRICKY]


def test_empty_report_keeps_header(spark, scratch):
    df = spark.createDataFrame([], "museum_name string, objects bigint")
    path = write_report(df, f"{scratch}/empty.csv")
    with open(os.path.join(path, _csv_files(path)[0]), encoding="utf-8") as handle:
        assert handle.read().strip() == "museum_name,objects"


def test_curated_folder_and_dataset_paths(spark, scratch):
    rows = raw_table(spark, [raw_row(1, "x"), raw_row(2, "y")])
    write_curated(rows, scratch)
    rows.limit(1).write.parquet(f"{scratch}/other.parquet")
    with open(f"{scratch}/notes.txt", "w", encoding="utf-8") as handle:
        handle.write("sibling file")
    assert read_curated(spark, scratch).count() == 2
    assert read_curated(spark, f"{scratch}/curated.parquet").count() == 2
    with pytest.raises(FileNotFoundError):
        read_curated(spark, f"{scratch}/other_folder")
    with pytest.raises(FileNotFoundError):
        read_curated(spark, f"{scratch}/absent.parquet")


def test_curated_write_replaces_only_its_dataset(spark, scratch):
    rows = raw_table(spark, [raw_row(1, "x"), raw_row(1, "x")])
    with open(f"{scratch}/keep.txt", "w", encoding="utf-8") as handle:
        handle.write("kept")
    write_curated(rows, scratch)
    check = write_checked(rows, scratch)
    assert check.ok and check.rows_written == 2
    assert os.path.exists(f"{scratch}/keep.txt")
    assert spark.read.parquet(f"{scratch}/curated.parquet").count() == 2


def test_verify_write_row(spark, scratch):
    rows = raw_table(spark, [raw_row(1, "x"), raw_row(2, None)])
    got = verify_write(rows, scratch).first()
    assert (got.rows_expected, got.rows_written, got.schema_ok) == (2, 2, True)


def test_manifest_lists_files_with_sizes_and_rows(spark, scratch):
    source = f"{scratch}/source"
    table = raw_table(spark, [raw_row(i, "x") for i in range(10)])
    table.repartition(3).write.parquet(source)
    table.where("false").coalesce(1).write.mode("append").parquet(source)
    manifest = source_manifest(spark, source).collect()
    data_files = [f for f in os.listdir(source) if f.endswith(".parquet")]
    assert len(manifest) == len(data_files) == 4
    assert sum(r.rows for r in manifest) == 10
    assert sorted(r.rows for r in manifest)[0] == 0
    for r in manifest:
        local = r.file_path.removeprefix("file:")
        assert r.size_bytes == os.path.getsize(local)
    out = f"{scratch}/raw_layer"
    write_manifest(source_manifest(spark, source), out)
    assert os.path.exists(f"{out}/_SUCCESS")
    assert spark.read.parquet(f"{out}/_manifest").count() == 4


def test_manifest_of_missing_or_empty_source_fails(spark, scratch):
    with pytest.raises(FileNotFoundError):
        source_manifest(spark, f"{scratch}/absent")
    os.makedirs(f"{scratch}/empty")
    with pytest.raises(FileNotFoundError):
        source_manifest(spark, f"{scratch}/empty")


def test_schema_profile_counts_nulls(spark):
    rows = [raw_row(1, None, museum=None, authors=None), raw_row(2, "", museum=(None, None), authors=()),
            raw_row(3, "x")]
    profile = {r.column_name: r for r in schema_profile(raw_table(spark, rows)).collect()}
    assert profile["id"].position == 1 and profile["modifiedAt"].position == 31
    assert profile["name"].null_count == 1
    assert profile["museum"].null_count == 1
    assert profile["authors"].null_count == 1
    assert profile["museum"].column_type == "struct<name:string,code:string>"
    assert profile["height"].null_count == 3


def test_report_files(spark, scratch):
    rows = [(f"М{i % 3}", f"Т{i % 2}", "XIX в.") for i in range(10)] + [(" ", None, "")]
    curated = spark.createDataFrame(rows, "museum_name string, typology_name string, periodStr string")
    curated.write.parquet(f"{scratch}/in/curated.parquet")
    ranked = run_reports(spark, f"{scratch}/in", f"{scratch}/out")
    assert ranked.count() == 3 + 2 + 1
    names = sorted(os.listdir(f"{scratch}/out"))
    assert names == ["_rankings", "objects_by_period.csv", "summary.csv", "top_museums.csv", "top_typologies.csv"]
    summary = read_report(spark, f"{scratch}/out/summary.csv", "rows bigint").first()["rows"]
    assert summary == 11
    top = read_report(spark, f"{scratch}/out/top_museums.csv", "museum_name string, objects bigint").collect()
    assert [tuple(r) for r in top] == [("М0", 4), ("М1", 3), ("М2", 3)]


def test_unreadable_file_fails_and_marks_nothing(spark, scratch):
    source = f"{scratch}/source"
    raw_table(spark, [raw_row(1, "x")]).write.parquet(source)
    with open(f"{source}/broken.parquet", "wb") as handle:
        # Made-up bytes for the test: not a Parquet file.
        handle.write(b"this is not parquet at all")
    out = f"{scratch}/raw_layer"
    with pytest.raises(Exception):
        write_manifest(source_manifest(spark, source), out)
    assert not os.path.exists(f"{out}/_SUCCESS")


def test_paths_with_spaces(spark, scratch):
    from pyspark.sql import functions as F
    from heritage_lake.operators.limits import cap_file_rows
    source = f"{scratch}/raw files/catalogue"
    raw_table(spark, [raw_row(i, "x" if i % 2 else " ") for i in range(12)]).repartition(3).write.parquet(source)
    manifest = source_manifest(spark, source).collect()
    assert sum(r.rows for r in manifest) == 12 and all(r.size_bytes > 0 for r in manifest)
    capped = cap_file_rows(spark.read.parquet(source), 4, F.col("name") != " ").collect()
    assert len(capped) == 4 and all(r.name == "x" for r in capped)


def test_reports_replace_only_their_files(spark, scratch):
    rows = [(f"M{i % 2}", "T", "P") for i in range(6)]
    spark.createDataFrame(rows, "museum_name string, typology_name string, periodStr string") \
        .write.parquet(f"{scratch}/in/curated.parquet")
    out = f"{scratch}/out"
    os.makedirs(out)
    with open(f"{out}/notes.txt", "w", encoding="utf-8") as handle:
        handle.write("kept")
    run_reports(spark, f"{scratch}/in", out)
    run_reports(spark, f"{scratch}/in", out)
    assert sorted(os.listdir(out)) == ["_rankings", "_replaced", "notes.txt", "objects_by_period.csv", "summary.csv", "top_museums.csv",
                                       "top_typologies.csv"]
    assert read_report(spark, f"{out}/summary.csv", "rows bigint").first()["rows"] == 6
    assert len(_csv_files(f"{out}/top_museums.csv")) == 1
