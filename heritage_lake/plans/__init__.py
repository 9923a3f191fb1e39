"""End-to-end catalogue jobs: ETL, reports, the full refresh and per-table jobs."""

from heritage_lake.plans.etl import EtlResult, curate, run_etl
from heritage_lake.plans.refresh import refresh_catalogue
from heritage_lake.plans.reports import run_reports, write_reports, write_size_sweep
from heritage_lake.sources.parquet import WriteCheckError

__all__ = [
    "EtlResult", "WriteCheckError", "curate", "refresh_catalogue", "run_etl", "run_reports", "write_reports",
    "write_size_sweep",
]
