"""Keeping the curated catalogue and its reports current while records arrive as files."""

from __future__ import annotations

from pyspark.sql import SparkSession

from heritage_lake.operators.latest import latest_records
from heritage_lake.plans.etl import EtlResult, run_etl
from heritage_lake.plans.reports import write_reports
from heritage_lake.session import run_dir
from heritage_lake.sources.parquet import read_raw
from heritage_lake.sources.swap import delete_own
from heritage_lake.streaming.ingest import ingest_stream, run_to_end


def update_catalogue(spark: SparkSession, raw_path: str, arrivals_path: str, output_dir: str) -> EtlResult:
    """Take in the files that have arrived and rebuild the curated table from each record's newest version.

    Layout of ``output_dir``: ``arrived/`` is the raw layer of all arrivals with its
    checkpoint, so a later run takes new files only; ``curated/`` and ``reports/`` are
    replaced. Order of arrival doesn't matter: a late older version replaces nothing.
    A record whose newest name is blank is left out, and the run fails before it
    replaces anything if no record remains.
    """
    base = output_dir.rstrip("/")
    run_to_end(ingest_stream(spark, arrivals_path, f"{base}/arrived", available_now=True))
    known = read_raw(spark, raw_path)
    arrived = spark.read.schema(known.schema).parquet(f"{base}/arrived")
    # Written once, so that the gate and the curated write do not each shuffle all versions.
    newest = run_dir(spark, "newest_records")
    try:
        latest_records(known.unionByName(arrived)).write.parquet(newest)
        etl = run_etl(spark, newest, f"{base}/curated")
    finally:
        delete_own(spark, newest)
    write_reports(spark.read.parquet(etl.path), f"{base}/reports", rows=etl.check.rows_written)
    return etl
