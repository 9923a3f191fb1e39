"""Readers and writers: Parquet layers, CSV reports and the source manifest."""

from heritage_lake.sources.csv import CSV_OPTIONS, read_report, report_path, write_report
from heritage_lake.sources.manifest import source_manifest, write_manifest
from heritage_lake.sources.parquet import (
    CURATED_DATASET,
    WriteCheck,
    curated_path,
    read_curated,
    read_raw,
    same_columns,
    verify_write,
    write_checked,
    write_curated,
)

__all__ = [
    "CSV_OPTIONS", "CURATED_DATASET", "curated_path", "read_curated", "read_raw", "read_report",
    "report_path", "same_columns", "source_manifest", "verify_write",
    "write_checked", "write_curated", "write_manifest", "write_report", "WriteCheck",
]
