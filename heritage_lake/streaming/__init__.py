"""Structured Streaming: file arrivals into the raw and curated layers, running counts."""

from heritage_lake.streaming.counts import (
    museum_counts,
    museum_counts_stream,
    snapshot_path,
    top_museum_counts,
    write_snapshots,
)
from heritage_lake.streaming.ingest import (
    append_parquet,
    checkpoint_path,
    curate_stream,
    infer_arrival_schema,
    ingest_stream,
    read_raw_stream,
    run_to_end,
)

__all__ = [
    "append_parquet", "checkpoint_path", "curate_stream", "infer_arrival_schema", "ingest_stream",
    "museum_counts", "museum_counts_stream", "read_raw_stream", "run_to_end", "snapshot_path",
    "top_museum_counts", "write_snapshots",
]
