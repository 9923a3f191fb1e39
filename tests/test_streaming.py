"""File-arrival streams: restarts, seen files, schema inference and running counts."""

import os
import shutil

import pytest

from heritage_lake.streaming.counts import museum_counts, museum_counts_stream, snapshot_path
from heritage_lake.streaming.ingest import curate_stream, ingest_stream, read_raw_stream, run_to_end
from tests.rows import raw_row, raw_table


def _arrive(spark, rows, folder, name, schema="id bigint"):
    """Write rows as one Parquet file called ``name`` in ``folder``."""
    staging = f"{os.path.dirname(folder)}/staging-{len(os.listdir(os.path.dirname(folder)))}-{name}"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(staging)
    part = next(f for f in os.listdir(staging) if f.endswith(".parquet"))
    os.makedirs(folder, exist_ok=True)
    shutil.copy(f"{staging}/{part}", f"{folder}/{name}.tmp")
    os.replace(f"{folder}/{name}.tmp", f"{folder}/{name}")


def _ids(spark, path):
    return sorted(r.id for r in spark.read.parquet(path).collect())


def test_arrivals_restarts_and_seen_names(spark, scratch):
    inbox, out = f"{scratch}/inbox", f"{scratch}/raw"

    def ingest():
        run_to_end(ingest_stream(spark, inbox, out, available_now=True, path_glob="*.parquet"), 300)
        return _ids(spark, out)

    _arrive(spark, [(1,), (2,), (3,)], inbox, "a.parquet")
    assert ingest() == [1, 2, 3]
    assert ingest() == [1, 2, 3]
    _arrive(spark, [(3,), (4,)], inbox, "b.parquet")
    assert ingest() == [1, 2, 3, 3, 4]
    _arrive(spark, [(9,)], inbox, "a.parquet")
    assert ingest() == [1, 2, 3, 3, 4]
    assert os.path.isdir(f"{out}/_checkpoints")


def test_empty_folder_without_schema_fails(spark, scratch):
    os.makedirs(f"{scratch}/empty")
    with pytest.raises(ValueError):
        read_raw_stream(spark, f"{scratch}/empty")


def test_hidden_files_are_not_data(spark, scratch):
    inbox, out = f"{scratch}/inbox", f"{scratch}/raw"
    _arrive(spark, [(1,)], inbox, "a.parquet")
    _arrive(spark, [(7,)], inbox, "_hidden.parquet")
    _arrive(spark, [(8,)], inbox, ".dot.parquet")
    run_to_end(ingest_stream(spark, inbox, out, available_now=True), 300)
    assert _ids(spark, out) == [1]


def test_curate_stream_matches_batch_over_restarts(spark, scratch):
    from tests.rows import RAW_SCHEMA
    inbox, out = f"{scratch}/inbox", f"{scratch}/curated"
    first = [raw_row(1, "x"), raw_row(2, " "), raw_row(2, " "), raw_row(3, "\t")]
    second = [raw_row(4, None), raw_row(5, "y"), raw_row(5, "y")]
    _arrive(spark, first, inbox, "f1.parquet", RAW_SCHEMA)
    run_to_end(curate_stream(spark, inbox, out, available_now=True), 300)
    _arrive(spark, second, inbox, "f2.parquet", RAW_SCHEMA)
    run_to_end(curate_stream(spark, inbox, out, available_now=True), 300)
    run_to_end(curate_stream(spark, inbox, out, available_now=True), 300)
    assert _ids(spark, out) == [1, 3, 5, 5]
    assert "museum_name" in spark.read.parquet(out).columns


def test_running_counts_survive_restart(spark, scratch):
    from tests.rows import RAW_SCHEMA
    inbox, out = f"{scratch}/inbox", f"{scratch}/counts"
    first = [raw_row(1, "x", museum=("A", "1")), raw_row(2, "x", museum=("A", "1")),
             raw_row(3, " ", museum=("A", "1")), raw_row(4, "x", museum=(" ", "2")),
             raw_row(5, "x", museum=None)]
    second = [raw_row(6, "x", museum=("A", "1")), raw_row(7, "x", museum=("A ", "3")),
              raw_row(7, "x", museum=("A ", "3"))]
    _arrive(spark, first, inbox, "f1.parquet", RAW_SCHEMA)
    run_to_end(museum_counts_stream(spark, inbox, out, available_now=True), 300)
    assert {tuple(r) for r in spark.read.parquet(snapshot_path(out)).collect()} == {("A", 2)}
    run_to_end(museum_counts_stream(spark, inbox, out, available_now=True), 300)
    _arrive(spark, second, inbox, "f2.parquet", RAW_SCHEMA)
    run_to_end(museum_counts_stream(spark, inbox, out, available_now=True), 300)
    got = {tuple(r) for r in spark.read.parquet(snapshot_path(out)).collect()}
    assert got == {("A", 3), ("A ", 2)}
    batch = museum_counts(raw_table(spark, first + second))
    assert {tuple(r) for r in batch.collect()} == got


def test_backlog_in_bounded_batches(spark, scratch):
    inbox, out = f"{scratch}/inbox", f"{scratch}/raw"
    for i in range(3):
        _arrive(spark, [(i,)], inbox, f"f{i}.parquet")
    query = ingest_stream(spark, inbox, out, available_now=True, max_files_per_trigger=1)
    run_to_end(query, 300)
    batches = [p for p in query.recentProgress if p["numInputRows"] > 0]
    assert len(batches) == 3
    assert _ids(spark, out) == [0, 1, 2]


def test_live_top_museums_survive_restart(spark, scratch):
    from tests.rows import RAW_SCHEMA
    inbox, out = f"{scratch}/inbox", f"{scratch}/top"
    first = [raw_row(i, "x", museum=(f"M{i % 4}", "c")) for i in range(12)]
    second = [raw_row(100 + i, "x", museum=("M3", "c")) for i in range(5)] + [raw_row(200, " ", museum=("M9", "c"))]
    _arrive(spark, first, inbox, "f1.parquet", RAW_SCHEMA)
    run_to_end(museum_counts_stream(spark, inbox, out, available_now=True, k=2), 300)
    assert [tuple(r) for r in spark.read.parquet(snapshot_path(out)).orderBy("objects", "museum_name").collect()] \
        == [("M0", 3), ("M1", 3)]
    _arrive(spark, second, inbox, "f2.parquet", RAW_SCHEMA)
    run_to_end(museum_counts_stream(spark, inbox, out, available_now=True, k=2), 300)
    got = sorted(tuple(r) for r in spark.read.parquet(snapshot_path(out)).collect())
    assert got == [("M0", 3), ("M3", 8)]


def test_state_partitions_leave_the_session_alone(spark, scratch):
    from tests.rows import RAW_SCHEMA
    inbox, out = f"{scratch}/inbox", f"{scratch}/counts"
    rows = [raw_row(i, "x", museum=(f"M{i % 3}", "c")) for i in range(9)]
    _arrive(spark, rows, inbox, "f1.parquet", RAW_SCHEMA)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    query = museum_counts_stream(spark, inbox, out, available_now=True, state_partitions=3)
    run_to_end(query, 300)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    assert sorted(tuple(r) for r in spark.read.parquet(snapshot_path(out)).collect()) == [
        ("M0", 3), ("M1", 3), ("M2", 3)]
    state = [p for p in query.lastProgress["stateOperators"]] if query.lastProgress else []
    assert not state or state[0]["numRowsTotal"] == 3


def test_trigger_choices_exclude_each_other(spark, scratch):
    from heritage_lake.streaming.ingest import append_parquet
    inbox = f"{scratch}/inbox"
    _arrive(spark, [(1,)], inbox, "a.parquet")
    with pytest.raises(ValueError):
        append_parquet(read_raw_stream(spark, inbox), f"{scratch}/out", available_now=True, processing_time="1 second")
