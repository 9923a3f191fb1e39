"""Caps, limits, rankings and distributions against brute-force Python."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from heritage_lake.operators.limits import (
    bounded_count,
    cap_file_rows,
    cap_rows,
    count_then_limit,
    file_row_counts,
    size_sweep,
    top_k,
)
from heritage_lake.operators.counting import value_counts
from heritage_lake.operators.ranking import (
    approx_distinct_values,
    dimension_report,
    ranked_values,
    top_values,
    value_distributions,
)


def _spread(spark, scratch, n_files=5, rows_per_file=40):
    """A Parquet dataset of several files, so the scan has several partitions."""
    path = f"{scratch}/spread.parquet"
    rows = [(i, f"k{i % 7}", i % 3 == 0) for i in range(n_files * rows_per_file)]
    (spark.createDataFrame(rows, "id bigint, key string, odd boolean")
     .repartition(n_files).write.parquet(path))
    return spark.read.option("maxPartitionBytes", 1).parquet(path)


def test_cap_after_a_shuffle(spark):
    df = spark.range(3000).selectExpr("id", "id % 900 as k", "repeat('x', 200) as wide")
    for shuffled in (df.repartition("id"), df.groupBy("k").count(), df.select("k").distinct()):
        rows = shuffled.count()
        for n in (1, 777, rows - 1, rows, rows + 5):
            assert cap_rows(shuffled, n).count() == min(n, rows)


def test_file_counts_reach_the_driver_as_one_sum_per_range(spark, scratch):
    df = _spread(spark, scratch, n_files=40, rows_per_file=5)
    counts = file_row_counts(df)
    assert counts.count() == 40 and counts.agg(F.sum("rows")).first()[0] == 200
    assert counts.select("range").distinct().count() <= 256
    bounds = counts.groupBy("range").agg(F.min("file"), F.max("file")).orderBy("range").collect()
    assert all(a[2] < b[1] for a, b in zip(bounds, bounds[1:]))


@pytest.mark.parametrize("n", [1, 39, 40, 41, 123, 199, 200, 500])
def test_cap_takes_exactly_n_rows_over_partitions(spark, scratch, n):
    df = _spread(spark, scratch)
    assert df.rdd.getNumPartitions() > 1
    everything = Counter(df.collect())
    capped = cap_rows(df, n)
    got = Counter(capped.collect())
    assert sum(got.values()) == min(n, 200)
    assert not got - everything
    assert capped.columns == df.columns


def test_cap_after_a_filter_counts_passing_rows(spark, scratch):
    df = _spread(spark, scratch).where("odd")
    total = df.count()
    got = cap_rows(df, total - 3).collect()
    assert len(got) == total - 3 and all(r.odd for r in got)


def test_cap_zero_keeps_all_and_negative_fails(spark, scratch):
    df = _spread(spark, scratch)
    assert cap_rows(df, 0).count() == 200
    with pytest.raises(ValueError):
        cap_rows(df, -1)


def test_cap_with_order(spark, scratch):
    df = _spread(spark, scratch)
    assert [r.id for r in cap_rows(df, 5, order_by=["id"]).collect()] == [0, 1, 2, 3, 4]


def test_limits(spark, scratch):
    df = _spread(spark, scratch)
    assert count_then_limit(df, 1).collect()[0]["rows"] == 200
    assert count_then_limit(df, 50_000).collect()[0]["rows"] == 200
    assert count_then_limit(df, 0).collect() == []
    assert bounded_count(df, 0, "key").first()[0] == 0
    assert bounded_count(df, 17, "key").first()[0] == 17
    assert bounded_count(df, 1000, "key").first()[0] == 200
    sweep = {r["limit"]: (r["rows"], r["rows_limited"]) for r in size_sweep(df, [0, 50, 1000], "key").collect()}
    assert sweep == {0: (200, 0), 50: (200, 50), 1000: (200, 200)}


# Keys with ties, padding, case and Unicode forms; all made up for the tests.
KEYS = (["a"] * 5 + ["b"] * 3 + ["c"] * 3 + ["d"] * 3 + [" a"] * 4 + ["A"] * 4 + ["e"] * 2
        + ["\u00e9"] * 2 + ["e\u0301"] * 1 + [None] * 9 + [""] * 6 + [" "] * 6 + ["\t"] * 1)


def _keys(spark):
    rows = [(k, k, k) for k in KEYS]
    return spark.createDataFrame(rows, "museum_name string, typology_name string, periodStr string")


def _brute_top(k):
    counts = Counter(x for x in KEYS if x is not None and x.strip(" \xa0\u3000") != "")
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))
    return ranked[:k]


@pytest.mark.parametrize("k", [1, 2, 3, 4, 5, 20])
def test_top_values_breaks_ties_by_key(spark, k):
    got = [(r.museum_name, r.objects) for r in top_values(_keys(spark), "museum_name", k).collect()]
    assert got == _brute_top(k)


def test_top_k_lets_null_compete(spark):
    df = _keys(spark)
    got = top_k(value_counts(df, "museum_name"), "objects", 1, tie_break=["museum_name"]).collect()
    assert got[0].museum_name is None and got[0].objects == 9


def test_ranked_values_equal_single_rankings(spark):
    df = _keys(spark)
    ks = {"museum_name": 2, "typology_name": 4, "periodStr": 30}
    ranked = ranked_values(df, ks)
    for key, k in ks.items():
        rows = ranked.where(F.col("dimension") == key).orderBy("rank").collect()
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
        assert [(r.value, r.objects) for r in rows] == _brute_top(k)
        assert [tuple(r) for r in dimension_report(ranked, key).collect()] == _brute_top(k)


def test_distributions_cover_every_nonblank_value(spark):
    got = {(r.dimension, r.value): r.objects for r in value_distributions(_keys(spark)).collect()}
    expected = dict(_brute_top(100))
    for dim in ("museum_name", "typology_name", "periodStr"):
        assert {v: n for (d, v), n in got.items() if d == dim} == expected


def test_approx_distinct_within_ten_percent(spark):
    n = 5000
    rows = [(f"m{i}", f"t{i % 300}", None if i % 2 else f"p{i % 40}") for i in range(n)]
    df = spark.createDataFrame(rows, "museum_name string, typology_name string, periodStr string")
    got = {r.dimension: r.distinct_values for r in approx_distinct_values(df).collect()}
    for dim, exact in {"museum_name": n, "typology_name": 300, "periodStr": 20}.items():
        assert abs(got[dim] - exact) <= 0.1 * exact


def test_ranked_values_above_window_limit_threshold(spark):
    df = _keys(spark)
    ks = {"museum_name": 2, "typology_name": 4, "periodStr": 30}
    expected = {tuple(r) for r in ranked_values(df, ks).collect()}
    old = spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    spark.conf.set("spark.sql.optimizer.windowGroupLimitThreshold", "3")
    try:
        fallback = ranked_values(df, ks)
        assert {tuple(r) for r in fallback.collect()} == expected
        assert fallback.columns == ["dimension", "value", "objects", "rank"]
    finally:
        spark.conf.set("spark.sql.optimizer.windowGroupLimitThreshold", old)


def _in_file_order(df, passing_sql=None):
    """Rows of a file scan ordered by file path and row position (brute force)."""
    rows = df.select("*", "_metadata.file_path", "_metadata.row_index")
    if passing_sql:
        rows = rows.where(passing_sql)
    ordered = sorted(rows.collect(), key=lambda r: (r["file_path"], r["row_index"]))
    return [tuple(r)[:len(df.columns)] for r in ordered]


@pytest.mark.parametrize("n", [1, 3, 39, 40, 41, 66, 67, 133, 134, 199, 1000])
def test_file_cap_takes_first_rows_in_file_order(spark, scratch, n):
    df = _spread(spark, scratch)
    expected = _in_file_order(df, "odd")
    got = cap_file_rows(df, n, F.col("odd"))
    assert got.columns == df.columns
    assert Counter(tuple(r) for r in got.collect()) == Counter(expected[:n])


def test_file_cap_without_filter_and_with_zero(spark, scratch):
    df = _spread(spark, scratch)
    expected = _in_file_order(df)
    assert Counter(tuple(r) for r in cap_file_rows(df, 57).collect()) == Counter(expected[:57])
    assert cap_file_rows(df, 0).count() == 200
    assert cap_file_rows(df, 0, F.col("odd")).count() == len(_in_file_order(df, "odd"))
    with pytest.raises(ValueError):
        cap_file_rows(df, -1)


def test_file_cap_with_small_position_buckets(spark, scratch, monkeypatch):
    from heritage_lake.operators import limits
    monkeypatch.setattr(limits, "POSITION_BUCKETS", 3)
    df = _spread(spark, scratch)
    expected = _in_file_order(df, "odd")
    for n in (5, 17, 30):
        got = cap_file_rows(df, n, F.col("odd"))
        assert Counter(tuple(r) for r in got.collect()) == Counter(expected[:n])


def test_file_cap_reads_only_needed_files(spark, scratch):
    df = _spread(spark, scratch)
    first_file = sorted(r[0] for r in df.select("_metadata.file_path").distinct().collect())[0]
    got = cap_file_rows(df, 10)
    assert {r[0] for r in got.select("_metadata.file_path").distinct().collect()} == {first_file}
