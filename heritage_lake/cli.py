"""Command line: one subcommand per catalogue job.

    python -m heritage_lake.cli etl --input RAW --output CURATED_DIR --limit 0
    spark-submit --py-files heritage_lake.zip heritage_lake/cli.py reports --input CURATED --outdir OUT
"""

from __future__ import annotations

import argparse
import json
import sys

from heritage_lake.operators.limits import DEFAULT_LIMITS
from heritage_lake.session import build_session


def _limits(text: str) -> list[int]:
    return [int(part) for part in text.split(",") if part.strip()]


def parse_args(argv: list[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="heritage_lake", description="Museum catalogue jobs on Spark")
    jobs = parser.add_subparsers(dest="job", required=True)

    manifest = jobs.add_parser("manifest", help="list the source files with sizes and rows, mark it ready")
    manifest.add_argument("--input", required=True, help="raw catalogue: a Parquet file or folder")
    manifest.add_argument("--output", required=True, help="raw-layer folder for the marker")

    stream = jobs.add_parser("stream", help="append arriving raw files to a raw Parquet layer")
    stream.add_argument("--input_dir", required=True, help="folder where new Parquet files arrive")
    stream.add_argument("--output_dir", required=True, help="raw-layer Parquet folder (checkpoint inside)")
    stream.add_argument("--available_now", action="store_true", help="process the files present, then stop")
    stream.add_argument("--curate", action="store_true", help="write curated rows instead of raw rows")
    stream.add_argument("--trigger_interval", default=None, help="micro-batch interval, such as '1 minute'")

    etl = jobs.add_parser("etl", help="raw catalogue to <output>/curated.parquet")
    etl.add_argument("--input", required=True, help="raw catalogue: a Parquet file or folder")
    etl.add_argument("--output", required=True, help="folder that receives curated.parquet")
    etl.add_argument("--limit", type=int, default=0, help="row cap after the filter; 0 means all")

    reports = jobs.add_parser("reports", help="row count and rankings as CSV files")
    reports.add_argument("--input", required=True, help="curated.parquet or the folder that holds it")
    reports.add_argument("--outdir", required=True, help="folder for the report files")

    bench = jobs.add_parser("benchmark", help="row counts per limit as benchmark.csv")
    bench.add_argument("--input", required=True, help="a curated table or its folder, or a raw layer")
    bench.add_argument("--outdir", required=True, help="folder for benchmark.csv")
    bench.add_argument("--limits", type=_limits, default=list(DEFAULT_LIMITS), help="comma-separated limits")
    bench.add_argument("--column", default="museum_name", help="projected column")

    refresh = jobs.add_parser("refresh", help="manifest, uncapped ETL, reports and benchmark in one run")
    refresh.add_argument("--input", required=True, help="raw catalogue: a Parquet file or folder")
    refresh.add_argument("--output", required=True, help="folder for raw/, curated/ and reports/")
    refresh.add_argument("--limit", type=int, default=0, help="row cap after the filter; 0 means all")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> int:
    args = parse_args(argv)
    spark = build_session(f"heritage-lake-{args.job}")
    if args.job == "manifest":
        from heritage_lake.sources.manifest import mark_source
        print(mark_source(spark, args.input, args.output))
    elif args.job == "stream":
        from heritage_lake.streaming.ingest import append_parquet, read_raw_stream, run_to_end
        from heritage_lake.plans.etl import curate
        stream = read_raw_stream(spark, args.input_dir)
        if args.curate:
            stream = curate(stream)
        run_to_end(append_parquet(stream, args.output_dir, available_now=args.available_now,
                                  processing_time=args.trigger_interval))
    elif args.job == "etl":
        from heritage_lake.plans.etl import run_etl
        result = run_etl(spark, args.input, args.output, args.limit)
        print(json.dumps({"path": result.path, "rows_clean": result.rows_clean,
                          "rows_written": result.check.rows_written}))
    elif args.job == "reports":
        from heritage_lake.plans.reports import run_reports
        run_reports(spark, args.input, args.outdir)
        print(args.outdir)
    elif args.job == "benchmark":
        from heritage_lake.plans.reports import write_size_sweep
        from heritage_lake.sources.parquet import read_curated
        write_size_sweep(read_curated(spark, args.input, any_columns=True), args.outdir, args.limits, args.column)
        print(args.outdir)
    elif args.job == "refresh":
        from heritage_lake.plans.refresh import refresh_catalogue
        refresh_catalogue(spark, args.input, args.output, args.limit)
        print(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
