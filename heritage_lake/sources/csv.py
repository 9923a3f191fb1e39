"""CSV reports: one file with a header, quotes doubled, values untrimmed."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from heritage_lake.sources.swap import staging_path, swap_in

# Writer and reader options for reports a spreadsheet or pandas can read: a header
# line, double quotes escaped by doubling them, no trimming, backslash as plain text.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def report_path(outdir: str, name: str) -> str:
    return f"{outdir.rstrip('/')}/{name}.csv"


def write_report(df: DataFrame, path: str) -> str:
    """Write a small report as one CSV file in the order of ``df``.

    Reports are top-k results or a few summary rows, so one task writes them. The
    report's own dataset at ``path`` is replaced once the new one is complete, so a failed
    run leaves the earlier report as it was; that one moves to ``_replaced`` beside it. An
    empty report still gets its header line.
    """
    staged = staging_path(path)
    df.coalesce(1).write.options(**CSV_OPTIONS).csv(staged)
    swap_in(df.sparkSession, staged, path)
    return path


def write_reports_together(reports: Sequence[tuple[DataFrame, str]]) -> list[str]:
    """Write several small reports as concurrent Spark jobs; the first failure is raised.

    Each report is its own job with its own commit, so they do not wait for each
    other's start-up and commit steps.
    """
    if not reports:
        return []
    with ThreadPoolExecutor(max_workers=len(reports)) as pool:
        futures = [pool.submit(write_report, df, path) for df, path in reports]
        return [future.result() for future in futures]


def read_report(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a report written by :func:`write_report`; quoted line breaks stay inside values."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", "true").csv(path)
