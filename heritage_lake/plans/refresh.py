"""The whole batch chain: source check, curation, reports and size benchmark."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from heritage_lake.operators.limits import DEFAULT_LIMITS
from heritage_lake.plans.etl import run_etl
from heritage_lake.plans.reports import write_reports
from heritage_lake.sources.manifest import mark_source
from heritage_lake.sources.parquet import read_curated


def refresh_catalogue(spark: SparkSession, raw_path: str, output_dir: str, limit: int = 0,
                      limits: Sequence[int] = DEFAULT_LIMITS) -> DataFrame:
    """Run the batch chain into ``output_dir`` and return the long-form rankings.

    Layout: ``raw/`` holds the source manifest and its ready marker, ``curated/``
    the curated table, ``reports/`` the four report CSVs and ``benchmark.csv``. The
    manifest is written first, the ETL gate stops the run before the curated write,
    and the reports read the verified curated output, so every side output agrees
    with the same curated rows.
    """
    base = output_dir.rstrip("/")
    mark_source(spark, raw_path, f"{base}/raw")
    etl = run_etl(spark, raw_path, f"{base}/curated", limit)
    curated = read_curated(spark, etl.path)
    return write_reports(curated, f"{base}/reports", limits=limits, rows=etl.check.rows_written)
