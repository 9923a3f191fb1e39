"""Catalogue jobs over a data folder that holds the catalogue tables.

Each job takes a session and the folder that holds ``museum_objects.parquet`` (raw
export), ``curated_objects.parquet`` (curated layer of an earlier load) and
``object_arrivals.parquet`` (arrived raw records), runs one step of the catalogue
chain over the whole tables and returns its result as a DataFrame. Jobs that write
(curated tables, reports, streams) write to a new folder below the cluster's shared
folder (``spark.checkpoint.dir``) and return what they read back from it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heritage_lake.operators.audits import arrival_audit, author_index, curated_changes, museum_quality
from heritage_lake.operators.counting import count_clean, curation_counts, require_rows, row_count, value_counts
from heritage_lake.operators.duplicates import duplicate_objects
from heritage_lake.operators.history import record_history
from heritage_lake.operators.limits import (
    DEFAULT_CAP,
    DEFAULT_LIMITS,
    bounded_count,
    cap_file_rows,
    count_then_limit,
    size_sweep,
    top_k,
)
from heritage_lake.operators.latest import latest_records
from heritage_lake.operators.measures import implausible_measures
from heritage_lake.operators.museums import museum_partners, museum_register
from heritage_lake.operators.profiling import schema_profile
from heritage_lake.operators.projection import flatten_structs, project_rename, to_curated
from heritage_lake.operators.ranking import (
    REPORT_KEYS,
    approx_distinct_values,
    objects_by_period,
    ranked_values,
    top_museums,
    top_typologies,
    top_values,
    value_distributions,
)
from heritage_lake.operators.search import catalogue_search
from heritage_lake.operators.timeline import objects_per_decade
from heritage_lake.functions.text import is_blank, is_nonblank
from heritage_lake.plans.etl import curate, run_etl
from heritage_lake.plans.refresh import refresh_catalogue
from heritage_lake.plans.reports import RANKING_REPORTS, SUMMARY_REPORT, run_reports, write_reports
from heritage_lake.plans.update import update_catalogue
from heritage_lake.session import run_dir
from heritage_lake.sources.csv import read_report, report_path, write_report
from heritage_lake.sources.manifest import MANIFEST_DATASET, mark_source
from heritage_lake.sources.parquet import read_curated, read_raw, verify_write, write_checked
from heritage_lake.streaming.counts import museum_counts_stream, snapshot_path
from heritage_lake.streaming.deliveries import delivery_log_stream, delivery_sessions, unique_records_stream
from heritage_lake.streaming.ingest import curate_stream, infer_arrival_schema, ingest_stream, run_to_end

RAW_TABLE = "museum_objects"
CURATED_TABLE = "curated_objects"
ARRIVALS_TABLE = "object_arrivals"
OFFICIAL_TABLE = "official_objects"

EXAMPLE_SEARCHES = (
    "портрет женщины в костюме",
    "серебряная монета",
    "чайник расписной",
    "вид улицы города",
    "надпись на обороте чернилами",
)

# Museum names are few beside the records, so the running counts need few state partitions.
STATE_PARTITIONS = 16


def folder(data_dir: str | os.PathLike) -> str:
    """A data folder given as text or path, without a trailing slash."""
    return os.fspath(data_dir).rstrip("/")


def table_path(data_dir: str | os.PathLike, table: str) -> str:
    return f"{folder(data_dir)}/{table}.parquet"


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, table_path(data_dir, RAW_TABLE))


def _curated(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_curated(spark, table_path(data_dir, CURATED_TABLE))


# Sources and sinks

def raw_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw nested catalogue as stored."""
    return _raw(spark, data_dir)


def curated_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The curated table as stored."""
    return _curated(spark, data_dir)


def check_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest of the raw source (file, size, rows), written with its ready marker."""
    raw_layer = run_dir(spark, "raw_layer")
    mark_source(spark, table_path(data_dir, RAW_TABLE), raw_layer)
    return spark.read.parquet(f"{raw_layer}/{MANIFEST_DATASET}")


def raw_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of the raw table with position, stored type and NULL count."""
    return schema_profile(_raw(spark, data_dir))


def curated_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of the curated table with position, stored type and NULL count."""
    return schema_profile(_curated(spark, data_dir))


def store_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """The curated table written to ``<output>/curated.parquet`` and read back."""
    check = write_checked(_curated(spark, data_dir), run_dir(spark, "curated_copy"))
    return spark.read.parquet(check.path)


def check_curated_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the curated table, read it back and report rows and schema."""
    return verify_write(_curated(spark, data_dir), run_dir(spark, "curated_check"))


def top_museums_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The museum ranking saved as a CSV report and read back from the file."""
    path = write_report(top_values(_curated(spark, data_dir), "museum_name", REPORT_KEYS["museum_name"]),
                        report_path(run_dir(spark, "report_csv"), RANKING_REPORTS["museum_name"]))
    return read_report(spark, path, "museum_name string, objects bigint")


# Filters and projections

def named_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records whose name is present and not blank, unchanged."""
    return _raw(spark, data_dir).where(is_nonblank("name"))


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, name`` of the raw records dropped for a missing or blank name."""
    return _raw(spark, data_dir).where(is_blank("name")).select("id", "name")


def renamed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw table projected onto the curated top-level columns."""
    return project_rename(_raw(spark, data_dir))


def flattened_structs(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id`` and the six lifted museum, typology and unit fields."""
    return flatten_structs(_raw(spark, data_dir))


# Counts

def curated_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the curated table, blank report keys included."""
    return row_count(_curated(spark, data_dir))


def clean_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records with a non-blank name, over the whole input."""
    return count_clean(_raw(spark, data_dir))


def clean_row_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ETL gate: the clean-row count, or an error when it is zero."""
    rows = require_rows(_raw(spark, data_dir))
    return spark.createDataFrame([(rows,)], "rows_clean bigint")


def curation_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows, clean rows and rows written under the default cap."""
    return curation_counts(_raw(spark, data_dir), DEFAULT_CAP)


def objects_per_museum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated rows per exact museum name, every group, NULL and blanks included."""
    return value_counts(_curated(spark, data_dir), "museum_name")


# Caps, limits and rankings

def capped_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """The curated table capped at the default number of rows, reading only the files needed."""
    return cap_file_rows(_curated(spark, data_dir), DEFAULT_CAP)


def top_museum_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 museum codes with the most curated rows; NULL competes as a code."""
    counts = value_counts(_curated(spark, data_dir), "museum_code")
    return top_k(counts, "objects", 20, tie_break=["museum_code"])


def count_then_limit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full row count, limited as a one-row result to the smallest benchmark limit."""
    return count_then_limit(_curated(spark, data_dir), DEFAULT_LIMITS[0])


def limit_then_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the museum-name column limited to the smallest benchmark limit."""
    return bounded_count(_curated(spark, data_dir), DEFAULT_LIMITS[0])


def top_museums_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 museum names with the most curated objects."""
    return top_museums(_curated(spark, data_dir))


def top_typologies_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most common typology names, obsolete ones included."""
    return top_typologies(_curated(spark, data_dir))


def objects_by_period_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 30 most common period labels."""
    return objects_by_period(_curated(spark, data_dir))


def ranked_report_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-form rankings of museums, typologies and periods in one pass."""
    return ranked_values(_curated(spark, data_dir), REPORT_KEYS)


def report_key_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every non-blank museum name, typology name and period label."""
    return value_distributions(_curated(spark, data_dir), list(REPORT_KEYS))


def approx_distinct_report_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated numbers of distinct non-blank values of the three report keys."""
    return approx_distinct_values(_curated(spark, data_dir), list(REPORT_KEYS))


def curated_size_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size benchmark over the curated table, written as ``benchmark.csv``."""
    sweep = size_sweep(_curated(spark, data_dir), DEFAULT_LIMITS, "museum_name")
    path = write_report(sweep, report_path(run_dir(spark, "size_sweep"), "benchmark"))
    return read_report(spark, path, "limit bigint, rows bigint, rows_limited bigint")


def raw_size_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size benchmark over the raw table, projecting the nested museum column."""
    return size_sweep(_raw(spark, data_dir), DEFAULT_LIMITS, "museum")


# End-to-end jobs

def curated_report_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four report CSVs of the curated table; returns the long-form rankings."""
    return run_reports(spark, table_path(data_dir, CURATED_TABLE), run_dir(spark, "reports"))


def curate_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """ETL of the whole raw table, no cap; returns the verified curated output."""
    etl = run_etl(spark, table_path(data_dir, RAW_TABLE), run_dir(spark, "curated"), limit=0)
    return spark.read.parquet(etl.path)


def curate_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """ETL with the default cap of 200,000 rows after the filter."""
    etl = run_etl(spark, table_path(data_dir, RAW_TABLE), run_dir(spark, "curated_extract"), limit=DEFAULT_CAP)
    return spark.read.parquet(etl.path)


def curate_and_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """ETL without a cap, then the report CSVs over the curated output."""
    out = run_dir(spark, "curate_and_report")
    etl = run_etl(spark, table_path(data_dir, RAW_TABLE), f"{out}/curated", limit=0)
    return write_reports(read_curated(spark, etl.path), f"{out}/reports", rows=etl.check.rows_written)


def refresh_catalogue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source check, ETL, reports and size benchmark in one run; returns the rankings."""
    return refresh_catalogue(spark, table_path(data_dir, RAW_TABLE), run_dir(spark, "refresh"))


def rank_catalogue(raw: DataFrame) -> DataFrame:
    """Long-form rankings of the curated rows of a raw table, without writing anything."""
    return ranked_values(curate(raw), REPORT_KEYS)


def latest_catalogue_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest version of every raw record, exact copies and older versions removed."""
    return latest_records(_raw(spark, data_dir))


def museum_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each museum has to correct in its raw catalogue records."""
    return museum_quality(_raw(spark, data_dir))


def catalogue_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Makers in the curated catalogue with their objects, museums and years."""
    return author_index(_curated(spark, data_dir))


def audit_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each arriving file checked against the raw catalogue."""
    return arrival_audit(spark.read.parquet(table_path(data_dir, ARRIVALS_TABLE)), _raw(spark, data_dir))


def changes_before_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a refresh from the raw catalogue adds to, removes from or changes in the curated table."""
    return curated_changes(_curated(spark, data_dir), to_curated(named_records(spark, data_dir)))


def report_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``report, text``: the four report files of the official catalogue, as written."""
    out = run_dir(spark, "report_texts")
    run_reports(spark, table_path(data_dir, OFFICIAL_TABLE), out)
    names = [SUMMARY_REPORT, *RANKING_REPORTS.values()]
    files = spark.read.text([report_path(out, name) for name in names], wholetext=True)
    report = F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+\.csv)/[^/]*$", 1)
    return files.select(report.alias("report"), F.col("value").alias("text"))


def repeated_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records that seem to describe one object under different ids, grouped for review."""
    return duplicate_objects(_raw(spark, data_dir))


def catalogue_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each record, from the raw catalogue and the arrivals, with the time it was valid."""
    raw = _raw(spark, data_dir)
    arrived = spark.read.parquet(table_path(data_dir, ARRIVALS_TABLE)).select(*raw.columns)
    return record_history(raw.unionByName(arrived))


def search_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best 20 curated records for each of :data:`EXAMPLE_SEARCHES`."""
    return catalogue_search(_curated(spark, data_dir), EXAMPLE_SEARCHES)


def register_of_museums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Museum codes with their usual and legal names, holdings and namesakes."""
    return museum_register(_curated(spark, data_dir), read_curated(spark, table_path(data_dir, OFFICIAL_TABLE)))


def collection_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many curated objects may date from each decade."""
    return objects_per_decade(_curated(spark, data_dir))


def doubtful_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated sizes and weights that are far from usual for their typology."""
    return implausible_measures(_curated(spark, data_dir))


def partners_by_makers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The museums that share most makers with each museum."""
    return museum_partners(_curated(spark, data_dir))


# Streams over the arrivals table. The arrivals table is watched for files,
# and each job runs the stream until the files present are done.

def _arrivals(data_dir: str) -> str:
    """A path pattern for the arrivals table that fits a single file as well as a folder of files."""
    return f"{folder(data_dir)}/{ARRIVALS_TABLE}.parque[t]"


def arrivals_stream_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every arrived row, streamed with the declared arrivals schema into a Parquet sink."""
    schema = infer_arrival_schema(spark, _arrivals(data_dir))
    out = run_dir(spark, "arrivals_source")
    run_to_end(ingest_stream(spark, _arrivals(data_dir), out, schema, available_now=True))
    return spark.read.parquet(out)


def ingest_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrived files appended unchanged to a checkpointed raw layer; returns that layer."""
    out = run_dir(spark, "raw_stream")
    run_to_end(ingest_stream(spark, _arrivals(data_dir), out, available_now=True))
    return spark.read.parquet(out)


def curate_arrivals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrived files curated micro-batch by micro-batch into an appended curated layer."""
    out = run_dir(spark, "curated_stream")
    run_to_end(curate_stream(spark, _arrivals(data_dir), out, available_now=True))
    return spark.read.parquet(out)


def arrival_museum_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running object counts per museum name over the arrived records."""
    out = run_dir(spark, "museum_counts")
    run_to_end(museum_counts_stream(spark, _arrivals(data_dir), out, available_now=True, state_partitions=STATE_PARTITIONS))
    return spark.read.parquet(snapshot_path(out))


def arrival_top_museums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live top-20 museums by object count over the arrived records."""
    out = run_dir(spark, "top_museums_stream")
    run_to_end(museum_counts_stream(spark, _arrivals(data_dir), out, available_now=True, state_partitions=STATE_PARTITIONS,
                                    k=REPORT_KEYS["museum_name"]))
    return spark.read.parquet(snapshot_path(out))


def ingest_then_curate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the arrived files into a raw layer, then run the batch ETL on it."""
    out = run_dir(spark, "stream_then_curate")
    run_to_end(ingest_stream(spark, _arrivals(data_dir), f"{out}/raw", available_now=True))
    etl = run_etl(spark, f"{out}/raw", f"{out}/curated", limit=0)
    return spark.read.parquet(etl.path)


def update_from_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The curated catalogue brought up to date with all arrived files, one row per record."""
    etl = update_catalogue(spark, table_path(data_dir, RAW_TABLE), _arrivals(data_dir), run_dir(spark, "catalogue_update"))
    return spark.read.parquet(etl.path)


def unique_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrived record versions, each once, in a checkpointed raw layer; returns that layer."""
    out = run_dir(spark, "unique_arrivals")
    run_to_end(unique_records_stream(spark, _arrivals(data_dir), out, available_now=True, state_partitions=STATE_PARTITIONS))
    return spark.read.parquet(out)


def deliveries_per_museum(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sessions in which each museum delivered records, from a streamed log of the arrivals."""
    out = run_dir(spark, "delivery_log")
    run_to_end(delivery_log_stream(spark, _arrivals(data_dir), out, available_now=True))
    return delivery_sessions(spark.read.parquet(out))
