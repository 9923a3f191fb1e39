"""Curation and analysis of large museum catalogues stored as nested Parquet, on Spark.

Layers: ``sources`` (Parquet, CSV, manifests), ``functions`` (column predicates),
``operators`` (DataFrame-to-DataFrame steps), ``plans`` (ETL, reports, full refresh
and per-table jobs) and ``streaming`` (file arrivals and running counts). The main
entry points are importable from the package itself.
"""

__version__ = "0.1.0"

from heritage_lake.plans.etl import curate, run_etl
from heritage_lake.plans.refresh import refresh_catalogue
from heritage_lake.plans.reports import run_reports, write_size_sweep
from heritage_lake.session import build_session
from heritage_lake.sources.manifest import source_manifest, write_manifest
from heritage_lake.streaming.counts import museum_counts_stream
from heritage_lake.streaming.ingest import curate_stream, ingest_stream, run_to_end

__all__ = [
    "build_session", "curate", "curate_stream", "ingest_stream", "museum_counts_stream", "refresh_catalogue",
    "run_etl", "run_reports", "run_to_end", "source_manifest", "write_manifest", "write_size_sweep",
]
