"""Blank-name rule, curated projection and the ETL gate."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from heritage_lake.functions.text import is_blank, is_nonblank
from heritage_lake.operators.counting import NoCleanRowsError, count_clean, curation_counts, require_rows
from heritage_lake.operators.projection import CURATED_NAMES, flatten_structs, project_rename, to_curated
from heritage_lake.plans.etl import curate, run_etl
from tests.rows import NAME_CASES, raw_row, raw_table


def test_nonblank_follows_space_separators(spark):
    rows = [(i, name) for i, (name, _) in enumerate(NAME_CASES)]
    df = spark.createDataFrame(rows, "id bigint, name string")
    kept = {r.id for r in df.where(is_nonblank("name")).collect()}
    assert kept == {i for i, (_, keep) in enumerate(NAME_CASES) if keep}
    dropped = {r.id for r in df.where(is_blank("name")).collect()}
    assert dropped == {i for i, (_, keep) in enumerate(NAME_CASES) if not keep}


def test_kept_names_are_not_trimmed(spark):
    df = raw_table(spark, [raw_row(1, " a "), raw_row(2, "\t")])
    assert sorted(r.name for r in curate(df).collect()) == ["\t", " a "]


def test_numeric_name_is_cast_to_text(spark):
    df = spark.createDataFrame([(1, 5), (2, None)], "id bigint, name bigint")
    assert count_clean(df).first()["rows"] == 1


def test_curated_columns_keep_order_and_types(spark):
    raw = raw_table(spark, [raw_row(1, "x")]).withColumn("extra", F.col("id") * 2)
    curated = to_curated(raw)
    assert tuple(curated.columns) == CURATED_NAMES
    types = dict(curated.dtypes)
    assert types["id"] == "bigint" and types["partsCount"] == "int" and types["startDate"] == "date"
    assert types["typology_obsolete"] == "boolean" and types["authors"] == "array<string>"
    assert "extra" not in curated.columns and "modifiedAt" not in curated.columns


def test_null_struct_keeps_its_row(spark):
    df = raw_table(spark, [raw_row(1, "x", museum=None, typology=None, unit=None),
                           raw_row(2, "y", museum=(None, "M2"))])
    flat = {r.id: r for r in flatten_structs(df).collect()}
    assert flat[1].museum_name is None and flat[1].typology_obsolete is None and flat[1].dim_unit is None
    assert flat[2].museum_name is None and flat[2].museum_code == "M2"


def test_project_rename_drops_struct_columns(spark):
    out = project_rename(raw_table(spark, [raw_row(1, "x")]))
    assert "date_precision" in out.columns and "precision" not in out.columns
    assert not {"museum", "typology", "dimUnit", "museum_name"} & set(out.columns)
    assert len(out.columns) == 27


def test_missing_listed_column_is_an_error(spark):
    with pytest.raises(AnalysisException):
        to_curated(raw_table(spark, [raw_row(1, "x")]).drop("fund")).collect()


def test_repeated_rows_are_kept(spark):
    df = raw_table(spark, [raw_row(1, "x"), raw_row(1, "x"), raw_row(1, "  ")])
    assert curate(df).count() == 2


def test_curation_counts(spark):
    rows = [raw_row(i, name) for i, (name, _) in enumerate(NAME_CASES)]
    clean = sum(keep for _, keep in NAME_CASES)
    counts = curation_counts(raw_table(spark, rows), cap=3).first()
    assert (counts.rows_raw, counts.rows_clean, counts.rows_written) == (len(rows), clean, 3)
    assert curation_counts(raw_table(spark, rows), cap=0).first().rows_written == clean


def test_gate_fails_on_all_blank_input(spark):
    df = raw_table(spark, [raw_row(1, None), raw_row(2, "\xa0")])
    with pytest.raises(NoCleanRowsError):
        require_rows(df)


def test_failed_gate_leaves_earlier_output(spark, scratch):
    good = f"{scratch}/good.parquet"
    raw_table(spark, [raw_row(1, "x"), raw_row(2, "y")]).write.parquet(good)
    first = run_etl(spark, good, f"{scratch}/out", limit=0)
    assert first.rows_clean == 2
    blank = f"{scratch}/blank.parquet"
    raw_table(spark, [raw_row(3, " ")]).write.parquet(blank)
    with pytest.raises(NoCleanRowsError):
        run_etl(spark, blank, f"{scratch}/out", limit=0)
    assert spark.read.parquet(f"{scratch}/out/curated.parquet").count() == 2


def test_missing_input_is_an_error(spark, scratch):
    with pytest.raises(FileNotFoundError):
        run_etl(spark, f"{scratch}/absent.parquet", f"{scratch}/out")


def test_old_dates_and_utc_timestamps_survive(spark, scratch):
    import datetime as dt
    raw = f"{scratch}/raw.parquet"
    raw_table(spark, [raw_row(1, "x", start=dt.date(1200, 3, 1)), raw_row(2, "y", start=dt.date(1581, 12, 31))]
              ).write.parquet(raw)
    etl = run_etl(spark, raw, f"{scratch}/out", limit=0)
    got = {r.id: r.startDate for r in spark.read.parquet(etl.path).collect()}
    assert got == {1: dt.date(1200, 3, 1), 2: dt.date(1581, 12, 31)}
    stamps = {r.modifiedAt for r in spark.read.parquet(raw).collect()}
    assert stamps == {dt.datetime(2024, 1, 2, 3, 4, 5)}


def test_blank_rule_matches_duckdb_trim_on_every_bmp_character(spark):
    import duckdb
    import pandas as pd
    chars = [chr(c) for c in range(1, 0x10000) if not 0xD800 <= c <= 0xDFFF]
    values = pd.DataFrame({"name": [c * k for c in chars for k in (1, 2)]})
    values.insert(0, "id", range(len(values)))
    df = spark.createDataFrame(values, "id bigint, name string")
    spark_blank = {r.id for r in df.where(is_blank("name")).select("id").collect()}
    con = duckdb.connect()
    con.register("t", values)
    duck_blank = {r[0] for r in con.execute("SELECT id FROM t WHERE trim(name) = ''").fetchall()}
    assert spark_blank == duck_blank
    assert len(spark_blank) == 2 * 17
