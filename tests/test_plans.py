"""Physical plans: pruned scans, pushed filters, shuffles only where needed, no Python."""

import contextlib
import io
import re

import pytest

from heritage_lake.functions.text import is_nonblank
from heritage_lake.operators.counting import count_clean
from heritage_lake.operators.ranking import approx_distinct_values, ranked_values, top_values
from heritage_lake.plans import jobs
from heritage_lake.plans.etl import curate
from tests.compare import scale_folder


def plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture
def sf(data_root):
    return scale_folder(data_root, "sf0.01")


def test_ranking_reads_one_column(spark, sf):
    text = plan(top_values(jobs.curated_catalogue(spark, sf), "museum_name", 20))
    assert "ReadSchema: struct<museum_name:string>" in text
    assert "TakeOrderedAndProject" in text
    assert "partial_count" in text


def test_ranked_values_scan_once_and_cut_before_shuffle(spark, sf):
    text = plan(ranked_values(jobs.curated_catalogue(spark, sf)))
    assert len(re.findall(r"^\(\d+\) Scan parquet", text, flags=re.M)) == 1
    assert "ReadSchema: struct<museum_name:string,typology_name:string,periodStr:string>" in text
    assert "WindowGroupLimit" in text and "Partial" in text


def test_uncapped_curation_has_no_shuffle(spark, sf):
    text = plan(curate(jobs.raw_catalogue(spark, sf)))
    assert "Exchange" not in text
    assert "PushedFilters: [IsNotNull(name)]" in text


def test_capped_curation_has_no_shuffle(spark, sf):
    text = plan(curate(jobs.raw_catalogue(spark, sf), 100))
    assert "Exchange" not in text and "GlobalLimit" not in text


def test_gate_reads_only_the_name(spark, sf):
    text = plan(count_clean(jobs.raw_catalogue(spark, sf)))
    assert "ReadSchema: struct<name:string>" in text


def test_curation_reads_only_needed_struct_fields(spark, sf):
    text = plan(jobs.raw_catalogue(spark, sf).where(is_nonblank("name")).select("museum.name"))
    assert "ReadSchema: struct<name:string,museum:struct<name:string>>" in text


def test_distinct_estimate_does_not_shuffle_keys(spark, sf):
    text = plan(approx_distinct_values(jobs.curated_catalogue(spark, sf)))
    assert "hashpartitioning" not in text


@pytest.mark.parametrize("name", ["top_museums_report", "ranked_report_keys", "report_key_distributions",
                                  "named_records", "curation_row_counts", "raw_size_sweep",
                                  "approx_distinct_report_keys", "objects_per_museum"])
def test_no_python_in_plans(spark, sf, name):
    text = plan(getattr(jobs, name)(spark, sf))
    assert "Python" not in text and "ArrowEval" not in text


def test_file_cap_prunes_at_the_scan_without_shuffle(spark, sf):
    from heritage_lake.operators.limits import cap_file_rows
    raw = jobs.raw_catalogue(spark, sf)
    capped = cap_file_rows(raw, 100, is_nonblank("name"))
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        capped.explain(mode="extended")
    text = out.getvalue()
    physical = text[text.index("== Physical Plan =="):]
    assert "Exchange" not in physical
    scan = next(line for line in physical.splitlines() if "FileScan parquet" in line)
    assert "file_path" in scan and "DataFilters" in scan
