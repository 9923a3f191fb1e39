"""Row caps, top-k and the two limit queries of the size benchmark."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heritage_lake.operators.counting import row_count
from heritage_lake.session import run_dir

# Row cap of a quick curated extract; 0 means no cap.
DEFAULT_CAP = 200_000

# Limits of the size benchmark.
DEFAULT_LIMITS = (50_000, 100_000, 200_000)

def cap_rows(df: DataFrame, n: int = DEFAULT_CAP, order_by: Sequence[str | Column] | None = None) -> DataFrame:
    """Keep exactly ``min(n, rows)`` rows of ``df``, unchanged; ``n = 0`` keeps all.

    Without ``order_by`` the rows are any rows, not a sample. They are written once to the
    shared folder and capped there by file (:func:`cap_file_rows`): another run of the same
    plan may deal rows to other partitions, but stored files stay as they are. A
    DataFrame read straight from files needs no copy; use :func:`cap_file_rows` for it.

    With ``order_by`` the first ``n`` rows in that order are kept (a top-n sort).
    """
    if n < 0:
        raise ValueError("the cap must be 0 (no cap) or positive")
    if n == 0:
        return df
    if order_by:
        return df.orderBy(*order_by).limit(n)
    path = run_dir(df.sparkSession, "capped")
    df.write.parquet(path)
    return cap_file_rows(df.sparkSession.read.schema(df.schema).parquet(path), n)


def _file() -> Column:
    return F.col("_metadata.file_path")


def _row() -> Column:
    return F.col("_metadata.row_index")


# A file's rows are located in at most this many row-position buckets when a cap
# ends inside it, so the search reads one file and holds a bounded number of rows.
POSITION_BUCKETS = 1024


# Files are counted in at most this many ranges of file paths.
PATH_RANGES = 256


def file_row_counts(scan: DataFrame, passing: Column | None = None) -> DataFrame:
    """``range, file, rows, kept`` for every non-empty file of a file scan, stored in the shared folder.

    ``kept`` counts the rows that are ``passing``, by default all. ``range`` numbers
    ascending ranges of file paths, so that the driver needs to see one sum per range
    and never one row per file.
    """
    kept = F.count_if(passing) if passing is not None else F.count(F.lit(1))
    counts = scan.groupBy(_file().alias("file")).agg(F.count(F.lit(1)).alias("rows"), kept.alias("kept"))
    path = run_dir(scan.sparkSession, "file-counts")
    (counts.repartitionByRange(PATH_RANGES, "file").select(F.spark_partition_id().alias("range"), "*")
     .write.parquet(path))
    return scan.sparkSession.read.parquet(path)


def _last_file(counts: DataFrame, n: int) -> tuple[str, int, int] | None:
    """``(path, rows, passing rows to keep)`` of the file in which the ``n``-th passing row lies.

    None when no more than ``n`` rows pass. Of the files, only one row reaches the driver.
    """
    taken = 0
    for row in sorted(counts.groupBy("range").agg(F.sum("kept").alias("kept")).collect()):
        if taken + row["kept"] > n:
            running = F.sum("kept").over(Window.partitionBy("range").orderBy("file"))
            last = (counts.where(F.col("range") == row["range"]).withColumn("running", running)
                    .where(F.col("running") > n - taken).orderBy("file").first())
            return last["file"], last["rows"], n - taken - (last["running"] - last["kept"])
        taken += row["kept"]
    return None


def _position_bound(scan: DataFrame, passing: Column | None, path: str, rows: int, need: int) -> int:
    """Row position just past the ``need``-th passing row of one file (``need`` > 0).

    A histogram of passing rows over at most ``POSITION_BUCKETS`` position buckets
    finds the bucket; a top-k over that one bucket finds the row.
    """
    in_file = scan.where(_file() == path)
    if passing is not None:
        in_file = in_file.where(passing)
    width = max(1, -(-rows // POSITION_BUCKETS))
    bucket = F.floor(_row() / F.lit(width)).cast("bigint")
    histogram = in_file.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("kept")).collect()
    taken = 0
    for row in sorted(histogram, key=lambda r: r["bucket"]):
        if taken + row["kept"] >= need:
            start = row["bucket"] * width
            within = (in_file.where((_row() >= start) & (_row() < start + width))
                      .select(_row().alias("position")).orderBy("position").limit(need - taken))
            return within.agg(F.max("position")).first()[0] + 1
        taken += row["kept"]
    raise ValueError(f"{path} holds fewer than {need} passing rows")


def cap_file_rows(scan: DataFrame, n: int = DEFAULT_CAP, passing: Column | None = None,
                  file_counts: DataFrame | None = None) -> DataFrame:
    """The first ``min(n, passing rows)`` passing rows of a Parquet scan, in file order.

    For DataFrames read straight from Parquet files. Rows are ordered by file path,
    then by position in the file; whole files are kept until the one where the cap
    ends, and that file is cut at a row position. The filter on the file path prunes
    the listing, so files past the cut are never opened: a small extract of a huge
    table reads only the files it needs. ``passing`` (such as a name test) is applied
    before counting; per-file counts may come from the caller (see
    :func:`file_row_counts`). ``n = 0`` keeps every passing row. The result is
    repeatable and each task filters its own split, so no row is funnelled into one
    partition.
    """
    if n < 0:
        raise ValueError("the cap must be 0 (no cap) or positive")
    kept = scan if passing is None else scan.where(passing)
    if n == 0:
        return kept
    last = _last_file(file_row_counts(scan, passing) if file_counts is None else file_counts, n)
    if last is None:
        return kept
    path, rows, need = last
    if need == 0:
        return kept.where(_file() < path)
    bound = _position_bound(scan, passing, path, rows, need)
    # The plain path bound is what prunes files; the position term cannot.
    return kept.where(_file() <= path).where((_file() < path) | (_row() < bound))


def top_k(counts: DataFrame, by: str, k: int, tie_break: Sequence[str] = ()) -> DataFrame:
    """The ``k`` rows with the highest ``by``, highest first; no "other" bucket.

    Ties are broken by ``tie_break`` ascending (NULL last) so the cut is repeatable.
    Spark plans this as a per-task top-k and a merge of k rows per task, not a sort.
    """
    if k < 0:
        raise ValueError("k must not be negative")
    return counts.orderBy(F.desc(by), *[F.asc_nulls_last(c) for c in tie_break]).limit(k)


def count_then_limit(df: DataFrame, n: int) -> DataFrame:
    """Count all rows, then limit the one-row result: any n > 0 gives the full count, 0 gives no row."""
    if n < 0:
        raise ValueError("the limit must not be negative")
    return row_count(df).limit(n)


def bounded_count(df: DataFrame, n: int, column: str = "museum_name",
                  name: str = "rows_limited") -> DataFrame:
    """Rows in ``column`` limited to ``n`` rows, NULLs counted: ``min(n, rows)``; 0 gives 0.

    Counting a limited projection counts ``min(n, rows)`` rows whatever the values, so
    this reads only row counts instead of moving up to ``n`` rows from every task into
    one partition. ``column`` must exist.
    """
    if n < 0:
        raise ValueError("the limit must not be negative")
    return df.select(column).agg(F.least(F.lit(n).cast("bigint"), F.count(F.lit(1))).alias(name))


def size_sweep(df: DataFrame, limits: Sequence[int] = DEFAULT_LIMITS,
               column: str = "museum_name") -> DataFrame:
    """One row per limit: ``limit``, ``rows`` (the full count) and ``rows_limited``.

    One count serves every limit; the limits become rows by exploding a literal array.
    """
    return sweep_of_count(df.select(column).agg(F.count(F.lit(1)).alias("rows")), limits)


def sweep_of_count(counted: DataFrame, limits: Sequence[int]) -> DataFrame:
    """The benchmark's rows from a one-row count ``rows``."""
    if not limits:
        raise ValueError("give at least one limit")
    if any(limit < 0 for limit in limits):
        raise ValueError("limits must not be negative")
    swept = counted.select(F.explode(F.array(*[F.lit(int(x)).cast("bigint") for x in limits])).alias("limit"),
                           "rows")
    return swept.select("limit", "rows", F.least(F.col("limit"), F.col("rows")).alias("rows_limited"))
