"""Rankings beyond the size that Spark cuts by itself, and reports that outlive a failed write."""

import pytest
from pyspark.sql import functions as F

from heritage_lake.operators.ranking import ranked_values
from heritage_lake.sources.csv import read_report, write_report


def test_large_rankings_cut_each_part_before_the_last_window(spark):
    values = spark.range(60_000).selectExpr("concat('v', id % 9000) as a", "concat('w', id % 7) as b")
    ranked = ranked_values(values, {"a": 5000, "b": 3})
    plan = ranked._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Window") >= 2 and "part" in plan
    rows = ranked.collect()
    expected = sorted((-(7 if i < 6000 else 6), f"v{i}") for i in range(9000))[:5000]
    assert [(-r.objects, r.value) for r in sorted((r for r in rows if r.dimension == "a"), key=lambda r: r["rank"])] == expected
    assert sum(r.dimension == "b" for r in rows) == 3


def test_a_failed_report_leaves_the_earlier_one(spark, scratch):
    path = write_report(spark.createDataFrame([("a", 1)], "name string, objects bigint"), f"{scratch}/top.csv")
    broken = spark.range(1).select(F.raise_error(F.lit("broken on purpose")).cast("string").alias("name"), F.col("id").alias("objects"))
    with pytest.raises(Exception, match="broken on purpose"):
        write_report(broken, path)
    assert [tuple(r) for r in read_report(spark, path, "name string, objects bigint").collect()] == [("a", 1)]
    write_report(spark.createDataFrame([("b", 2)], "name string, objects bigint"), path)
    assert [tuple(r) for r in read_report(spark, path, "name string, objects bigint").collect()] == [("b", 2)]
