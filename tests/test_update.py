"""The catalogue update over two runs against brute force."""

from pyspark.sql import functions as F

from heritage_lake.operators.projection import CURATED_COLUMNS
from heritage_lake.plans.update import update_catalogue
from tests.compare import scale_folder


def ordered(value):
    """A sort key for nested values, None being lowest."""
    if value is None:
        return (0,)
    return (1, tuple(map(ordered, value)) if isinstance(value, (list, tuple)) else value)


def test_update_takes_each_file_once_and_keeps_newest_versions(spark, data_root, scratch):
    data_dir = scale_folder(data_root, "odd")
    known = spark.read.parquet(f"{data_dir}/museum_objects.parquet")
    arrivals = spark.read.parquet(f"{data_dir}/object_arrivals.parquet")
    inbox, out = f"{scratch}/inbox", f"{scratch}/out"
    early = F.pmod(F.hash("sourceFile"), F.lit(2)) == 0
    for part in (arrivals.where(~early), arrivals.where(early)):
        part.coalesce(1).write.mode("append").parquet(inbox)
        result = update_catalogue(spark, f"{data_dir}/museum_objects.parquet", inbox, out)
    assert spark.read.parquet(f"{out}/arrived").count() == arrivals.count()

    newest = {}
    others = [c for c in known.columns if c not in ("id", "modifiedAt")]
    for row in known.collect() + arrivals.select(*known.columns).collect():
        rank = (ordered(row.modifiedAt), [ordered(row[c]) for c in others])
        if row.id not in newest or rank > newest[row.id][0]:
            newest[row.id] = rank, row
    expected = {}
    for key, (_, row) in newest.items():
        if (row.name or "").strip("\u0020\u00a0\u2003\u3000"):
            paths = [path.split(".") for _, path in CURATED_COLUMNS]
            expected[key] = tuple(row[p[0]] if len(p) == 1 else row[p[0]] and row[p[0]][p[1]] for p in paths)
    rows = spark.read.parquet(result.path).collect()
    assert len(rows) == len(expected) and {r.id: tuple(r) for r in rows} == expected
    summary = spark.read.option("header", True).csv(f"{out}/reports/summary.csv").first()
    assert int(summary[0]) == len(expected)
