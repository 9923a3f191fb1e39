"""Tables, snapshots and markers are replaced only by complete successors."""

import os

import pytest
from pyspark.sql import functions as F

from heritage_lake.operators.latest import latest_records
from heritage_lake.plans.etl import run_etl
from heritage_lake.plans.reports import run_reports, write_size_sweep
from heritage_lake.sources.manifest import mark_source
from heritage_lake.sources.parquet import WriteCheckError, read_curated, write_checked, write_curated
from heritage_lake.streaming.counts import museum_counts_stream, snapshot_path
from heritage_lake.streaming.ingest import curate_stream, ingest_stream, run_to_end
from tests.rows import raw_row, raw_table


def test_failed_writes_leave_the_earlier_table(spark, scratch):
    write_curated(spark.range(5), scratch)
    with pytest.raises(Exception):
        write_curated(spark.range(9).select(F.assert_true(F.col("id") < 8), "id"), scratch)
    with pytest.raises(WriteCheckError):
        write_checked(spark.range(7), scratch, expected=8)
    assert spark.read.parquet(f"{scratch}/curated.parquet").count() == 5
    write_checked(spark.range(7), scratch)
    assert spark.read.parquet(f"{scratch}/curated.parquet").count() == 7


def test_source_check_leaves_no_marker_when_it_fails(spark, scratch):
    source, out = f"{scratch}/source", f"{scratch}/layer"
    spark.range(5).write.parquet(source)
    mark_source(spark, source, out)
    assert os.path.exists(f"{out}/_SUCCESS")
    open(f"{source}/zz.parquet", "w").close()
    with pytest.raises(ValueError):
        mark_source(spark, source, out)
    assert not os.path.exists(f"{out}/_SUCCESS")


def _arrive(spark, rows, folder, name, age_days):
    part = f"{folder}-{name}-{age_days}"
    rows.coalesce(1).write.parquet(part)
    file = next(f for f in os.listdir(part) if f.endswith(".parquet"))
    os.makedirs(folder, exist_ok=True)
    os.replace(f"{part}/{file}", f"{folder}/{name}.parquet")
    then = os.path.getmtime(f"{folder}/{name}.parquet") - age_days * 86400
    os.utime(f"{folder}/{name}.parquet", (then, then))


def test_streams_take_old_files_once(spark, scratch):
    inbox, raw, counts = f"{scratch}/inbox", f"{scratch}/raw", f"{scratch}/counts"
    rows = raw_table(spark, [raw_row(i, "a") for i in range(3)])

    def run():
        run_to_end(ingest_stream(spark, inbox, raw, rows.schema, available_now=True))
        run_to_end(museum_counts_stream(spark, inbox, counts, rows.schema, available_now=True, state_partitions=2))

    _arrive(spark, rows, inbox, "new", 0)
    run()
    _arrive(spark, rows, inbox, "old", 30)
    run()
    _arrive(spark, rows, inbox, "old", 20)  # written anew under a name already taken
    _arrive(spark, rows, inbox, "older", 300)
    run()
    assert spark.read.parquet(raw).count() == 9
    assert spark.read.parquet(snapshot_path(counts)).agg(F.sum("objects")).first()[0] == 9


def test_reports_on_a_live_curated_layer_and_benchmark_on_a_raw_one(spark, scratch):
    rows = raw_table(spark, [raw_row(i, "a") for i in range(4)])
    _arrive(spark, rows, f"{scratch}/inbox", "a", 0)
    run_to_end(curate_stream(spark, f"{scratch}/inbox", f"{scratch}/live", available_now=True))
    assert run_reports(spark, f"{scratch}/live", f"{scratch}/reports").count() > 0
    sweep = write_size_sweep(read_curated(spark, f"{scratch}/inbox", any_columns=True), f"{scratch}/reports", [3], "museum")
    assert sweep.first()["rows_limited"] == 3
    with pytest.raises(FileNotFoundError):
        read_curated(spark, f"{scratch}/inbox")
    assert run_etl(spark, f"{scratch}/inbox", f"{scratch}/etl").check.rows_written == 4


def test_latest_records_against_brute_force(spark):
    rows = [(1, "a", None), (1, "b", None), (1, None, 5), (2, "x", 3), (2, "y", 3), (2, "y", 3), (2, "z", 2), (3, None, None)]
    df = spark.createDataFrame(rows, "id bigint, name string, modifiedAt bigint")
    low = lambda v: (v is not None, v if v is not None else 0)
    best = {i: max((r for r in rows if r[0] == i), key=lambda r: (low(r[2]), (r[1] is not None, r[1] or ""))) for i in (1, 2, 3)}
    newest = latest_records(df)
    assert sorted(map(tuple, newest.collect())) == sorted(best.values())
    assert sorted(map(tuple, latest_records(newest).collect())) == sorted(best.values())
