"""Reports over the curated table: row count and rankings saved as CSV files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from heritage_lake.operators.counting import row_count
from heritage_lake.operators.limits import DEFAULT_LIMITS, size_sweep, sweep_of_count
from heritage_lake.operators.ranking import REPORT_KEYS, dimension_report, ranked_values
from heritage_lake.sources.csv import report_path, write_report, write_reports_together
from heritage_lake.sources.parquet import read_curated

# Report file names: the row count, one ranking per report key, the size benchmark.
SUMMARY_REPORT = "summary"
RANKING_REPORTS = {
    "museum_name": "top_museums",
    "typology_name": "top_typologies",
    "periodStr": "objects_by_period",
}
BENCHMARK_REPORT = "benchmark"


def write_reports(curated: DataFrame, outdir: str, ks: Mapping[str, int] = REPORT_KEYS,
                  limits: Sequence[int] | None = None, rows: int | None = None) -> DataFrame:
    """Write ``summary.csv`` and one ranking CSV per key; return the long-form rankings.

    The rankings of all keys come from one scan of the key columns. Their result, at
    most the sum of the k values in rows, is written once as ``<outdir>/_rankings``, so the CSV writes and the caller read it without scanning the
    table again and without recomputing it after an executor is lost. With
    ``limits``, the size benchmark is written as ``benchmark.csv`` too. The report
    files are written as concurrent jobs; only they are replaced in ``outdir``. A caller
    that has counted the table gives ``rows``, and it is not counted again.
    """
    spark = curated.sparkSession
    stored = f"{outdir.rstrip('/')}/_rankings"
    ranked_values(curated, ks).write.mode("overwrite").parquet(stored)
    ranked = spark.read.parquet(stored)
    counted = row_count(curated) if rows is None else spark.createDataFrame([(rows,)], "rows bigint")
    reports = [(counted, report_path(outdir, SUMMARY_REPORT))]
    reports += [(dimension_report(ranked, key), report_path(outdir, RANKING_REPORTS.get(key, f"top_{key}")))
                for key in ks]
    if limits is not None:
        sweep = size_sweep(curated, limits) if rows is None else sweep_of_count(counted, limits)
        reports.append((sweep, report_path(outdir, BENCHMARK_REPORT)))
    write_reports_together(reports)
    return ranked


def run_reports(spark: SparkSession, input_path: str, outdir: str,
                ks: Mapping[str, int] = REPORT_KEYS) -> DataFrame:
    """Reports of the curated table at ``input_path`` (the dataset or its folder)."""
    return write_reports(read_curated(spark, input_path), outdir, ks)


def write_size_sweep(df: DataFrame, outdir: str, limits: Sequence[int] = DEFAULT_LIMITS,
                     column: str = "museum_name") -> DataFrame:
    """Write the size benchmark (``limit, rows, rows_limited``) as ``benchmark.csv``."""
    sweep = size_sweep(df, limits, column)
    write_report(sweep, report_path(outdir, BENCHMARK_REPORT))
    return sweep
