"""Jobs return the column names and types of their layer, in order."""

import pytest

from heritage_lake.plans import jobs
from tests.compare import scale_folder

CURATED = [
    ("id", "bigint"), ("name", "string"), ("productionPlace", "string"), ("description", "string"),
    ("partsCount", "int"), ("regNumber", "bigint"), ("invNumber", "string"), ("gikNumber", "string"),
    ("type", "string"), ("statusId", "int"), ("museum_name", "string"), ("museum_code", "string"),
    ("typology_name", "string"), ("typology_code", "string"), ("typology_obsolete", "boolean"),
    ("periodStr", "string"), ("startDate", "date"), ("finishDate", "date"), ("date_precision", "string"),
    ("dimStr", "string"), ("dim_unit", "string"), ("width", "double"), ("length", "double"),
    ("height", "double"), ("weight", "double"), ("weightUnit", "string"), ("authors", "array<string>"),
    ("technologies", "array<string>"), ("findPlace", "string"), ("mainWords", "string"),
    ("provenance", "string"), ("extUrl", "string"), ("fund", "string"),
]

RAW = [
    ("id", "bigint"), ("name", "string"), ("productionPlace", "string"), ("description", "string"),
    ("partsCount", "int"), ("regNumber", "bigint"), ("invNumber", "string"), ("gikNumber", "string"),
    ("type", "string"), ("statusId", "int"), ("museum", "struct<name:string,code:string>"),
    ("typology", "struct<name:string,code:string,obsolete:boolean>"), ("periodStr", "string"),
    ("startDate", "date"), ("finishDate", "date"), ("precision", "string"), ("dimStr", "string"),
    ("dimUnit", "struct<name:string>"), ("width", "double"), ("length", "double"), ("height", "double"),
    ("weight", "double"), ("weightUnit", "string"), ("authors", "array<string>"),
    ("technologies", "array<string>"), ("findPlace", "string"), ("mainWords", "string"),
    ("provenance", "string"), ("extUrl", "string"), ("fund", "string"), ("modifiedAt", "timestamp"),
]

ARRIVALS = RAW + [("sourceFile", "string"), ("arrivedAt", "timestamp")]

LAYOUTS = {
    "curate_catalogue": CURATED, "curate_extract": CURATED, "capped_curated": CURATED,
    "curated_catalogue": CURATED, "store_curated": CURATED, "curate_arrivals_stream": CURATED,
    "ingest_then_curate": CURATED,
    "raw_catalogue": RAW, "named_records": RAW,
    "arrivals_stream_rows": ARRIVALS, "ingest_arrivals": ARRIVALS,
    "renamed_columns": [c for c in CURATED if c[0] not in (
        "museum_name", "museum_code", "typology_name", "typology_code", "typology_obsolete", "dim_unit")],
    "flattened_structs": [("id", "bigint"), ("museum_name", "string"), ("museum_code", "string"),
                          ("typology_name", "string"), ("typology_code", "string"),
                          ("typology_obsolete", "boolean"), ("dim_unit", "string")],
    "rejected_records": [("id", "bigint"), ("name", "string")],
    "ranked_report_keys": [("dimension", "string"), ("value", "string"), ("objects", "bigint"), ("rank", "int")],
    "report_key_distributions": [("dimension", "string"), ("value", "string"), ("objects", "bigint")],
    "approx_distinct_report_keys": [("dimension", "string"), ("distinct_values", "bigint")],
    "raw_schema_profile": [("position", "int"), ("column_name", "string"), ("column_type", "string"),
                           ("null_count", "bigint")],
    "check_source": [("file_path", "string"), ("size_bytes", "bigint"), ("rows", "bigint")],
    "check_curated_write": [("rows_expected", "bigint"), ("rows_written", "bigint"), ("schema_ok", "boolean")],
    "curation_row_counts": [("rows_raw", "bigint"), ("rows_clean", "bigint"), ("rows_written", "bigint")],
    "curated_size_sweep": [("limit", "bigint"), ("rows", "bigint"), ("rows_limited", "bigint")],
    "top_museums_csv": [("museum_name", "string"), ("objects", "bigint")],
    "arrival_museum_counts": [("museum_name", "string"), ("objects", "bigint")],
    "top_museum_codes": [("museum_code", "string"), ("objects", "bigint")],
}


@pytest.mark.parametrize("name", sorted(LAYOUTS))
def test_layout(spark, data_root, name):
    df = getattr(jobs, name)(spark, scale_folder(data_root, "odd"))
    assert df.dtypes == LAYOUTS[name]
