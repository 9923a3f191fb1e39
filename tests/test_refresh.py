"""The full batch chain: every side output agrees with the same curated rows."""

import os

import pytest
from pyspark.sql import functions as F

from heritage_lake.plans.refresh import refresh_catalogue
from heritage_lake.plans.reports import RANKING_REPORTS
from heritage_lake.sources.csv import read_report
from tests.compare import scale_folder


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_side_outputs_agree(spark, data_root, scratch, scale):
    raw_path = f"{scale_folder(data_root, scale)}/museum_objects.parquet"
    ranked = refresh_catalogue(spark, raw_path, scratch).collect()
    raw_rows = spark.read.parquet(raw_path).count()
    curated = spark.read.parquet(f"{scratch}/curated/curated.parquet")
    curated_rows = curated.count()

    manifest = spark.read.parquet(f"{scratch}/raw/_manifest").collect()
    assert sum(r.rows for r in manifest) == raw_rows
    assert os.path.exists(f"{scratch}/raw/_SUCCESS")

    reports = f"{scratch}/reports"
    assert read_report(spark, f"{reports}/summary.csv", "rows bigint").first()["rows"] == curated_rows
    for key, name in RANKING_REPORTS.items():
        csv_rows = [tuple(r) for r in read_report(spark, f"{reports}/{name}.csv", f"{key} string, objects bigint")
                    .collect()]
        returned = [(r.value, r.objects) for r in sorted(ranked, key=lambda r: r["rank"]) if r.dimension == key]
        assert csv_rows == returned
        top = returned[0]
        assert curated.where(F.col(key) == top[0]).count() == top[1]
    sweep = read_report(spark, f"{reports}/benchmark.csv", "limit bigint, rows bigint, rows_limited bigint").collect()
    assert {r["limit"]: (r["rows"], r["rows_limited"]) for r in sweep} == {
        limit: (curated_rows, min(limit, curated_rows)) for limit in (50_000, 100_000, 200_000)}
