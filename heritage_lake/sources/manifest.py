"""Source manifest: the files of a Parquet dataset with their sizes and row counts."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from heritage_lake.sources.swap import set_aside

MANIFEST_DATASET = "_manifest"
READY_MARKER = "_SUCCESS"


def source_manifest(spark: SparkSession, path: str) -> DataFrame:
    """``file_path, size_bytes, rows`` for every data file of the dataset at ``path``.

    Sizes come from the file listing (``binaryFile`` without its ``content``); row
    counts come from the Parquet footers of a scan that selects no data column, so
    every file is opened and unreadable Parquet fails. The two sides meet on the
    file's URI as Spark reports it, and a file with no rows gets 0. Both sides hold
    one row per file, so the join stays small whatever the data size.
    A missing path or a dataset without data files raises ``FileNotFoundError``, a file
    of zero bytes ``ValueError``.
    """
    try:
        listing = spark.read.format("binaryFile").load(path)
        data = spark.read.parquet(path)
    except AnalysisException as error:
        condition = error.getCondition() or ""
        if condition == "PATH_NOT_FOUND":
            raise FileNotFoundError(f"source not found: {path}") from error
        if condition == "UNABLE_TO_INFER_SCHEMA":
            raise FileNotFoundError(f"no data files in {path}") from error
        raise
    # The listing leaves out files of no bytes, which a broken upload may have left.
    found = len(data._jdf.inputFiles())
    listed = listing.select("path").count()
    if found != listed:
        raise ValueError(f"{found - listed} data files in {path} are empty (0 bytes)")
    files = listing.select(F.col("_metadata.file_path").alias("file_path"),
                           F.col("length").alias("size_bytes"))
    rows = (data.select(F.col("_metadata.file_path").alias("file_path"))
            .groupBy("file_path").agg(F.count(F.lit(1)).alias("rows")))
    return (files.join(rows, "file_path", "left")
            .select("file_path", "size_bytes", F.coalesce("rows", F.lit(0).cast("bigint")).alias("rows")))


def write_manifest(manifest: DataFrame, output_dir: str) -> str:
    """Store the manifest in ``<output_dir>/_manifest`` and mark the source ready.

    The manifest is materialised first; an empty one (no data files) is an error and
    marks nothing. The ready marker ``<output_dir>/_SUCCESS`` is written last, through
    the cluster's file system, so readers can wait for it.
    """
    spark = manifest.sparkSession
    target = f"{output_dir.rstrip('/')}/{MANIFEST_DATASET}"
    observation = Observation("manifest_files")
    manifest.observe(observation, F.count(F.lit(1)).alias("files")).write.mode("overwrite").parquet(target)
    files = observation.get["files"]
    if files == 0:
        raise FileNotFoundError("the source holds no data files; nothing is marked ready")
    _write_marker(spark, f"{output_dir.rstrip('/')}/{READY_MARKER}", f"OK\n{files} files\n")
    return target


def mark_source(spark: SparkSession, path: str, output_dir: str) -> str:
    """Check the source at ``path`` and mark it ready in ``output_dir``; returns the manifest's path.

    An earlier ready marker is set aside first, so a failed check leaves none.
    """
    set_aside(spark, f"{output_dir.rstrip('/')}/{READY_MARKER}")
    return write_manifest(source_manifest(spark, path), output_dir)


def _write_marker(spark: SparkSession, path: str, text: str) -> None:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()
