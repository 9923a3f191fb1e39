"""Parquet layers: the raw catalogue, the curated table and checked writes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from heritage_lake.operators.projection import CURATED_NAMES
from heritage_lake.sources.swap import staging_path, swap_in

CURATED_DATASET = "curated.parquet"


def _missing_path(error: AnalysisException) -> bool:
    return (error.getCondition() or "") == "PATH_NOT_FOUND"


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """The raw nested catalogue with the schema stored in its Parquet files.

    Nothing is filtered or cast. A missing path raises ``FileNotFoundError``.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if _missing_path(error):
            raise FileNotFoundError(f"raw catalogue not found: {path}") from error
        raise


def curated_path(output_dir: str) -> str:
    return f"{output_dir.rstrip('/')}/{CURATED_DATASET}"


def read_curated(spark: SparkSession, path: str, any_columns: bool = False) -> DataFrame:
    """The curated table, given its own path or the folder that holds ``curated.parquet``.

    ``<path>/curated.parquet`` is read where it exists, so its sibling files add no rows.
    Otherwise ``path`` is the dataset itself; unless its name ends in ``.parquet`` it must hold the
    curated columns unless ``any_columns`` is set (as for a raw layer). Anything else
    raises ``FileNotFoundError``.
    """
    for target in (curated_path(path), path):
        try:
            table = spark.read.parquet(target)
        except AnalysisException as error:
            if (error.getCondition() or "") in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                continue
            raise
        named = target != path or path.rstrip("/").endswith(".parquet")
        if any_columns or named or set(CURATED_NAMES) <= set(table.columns):
            return table
    raise FileNotFoundError(f"curated table not found: {path}")


def write_curated(df: DataFrame, output_dir: str) -> str:
    """Write ``df`` to ``<output_dir>/curated.parquet`` and return that path.

    The table is written beside its place and moved there when complete; an earlier one
    goes to ``<output_dir>/_replaced``. A failed write leaves the earlier table as it was.
    """
    target = curated_path(output_dir)
    staged = staging_path(target)
    df.write.parquet(staged)
    swap_in(df.sparkSession, staged, target)
    return target


def same_columns(left: StructType, right: StructType) -> bool:
    """True when both schemas have the same column names, order and types.

    Type strings carry no nullability, which Parquet does not keep.
    """
    return [(f.name, f.dataType.simpleString()) for f in left.fields] == \
        [(f.name, f.dataType.simpleString()) for f in right.fields]


@dataclass(frozen=True)
class WriteCheck:
    """What a checked write gave and what was read back."""

    path: str
    rows_expected: int
    rows_written: int
    schema_ok: bool

    @property
    def ok(self) -> bool:
        return self.schema_ok and self.rows_expected == self.rows_written


class WriteCheckError(RuntimeError):
    """Raised when a table read back differs from what was written."""


def write_checked(df: DataFrame, output_dir: str, expected: int | None = None) -> WriteCheck:
    """Write ``df`` as ``<output_dir>/curated.parquet`` after reading the new data back and comparing.

    The rows given to the write are counted while writing (an observed metric), so
    the input is scanned once; the read-back count needs only row-group metadata. Rows
    or schema that differ, or a count other than ``expected``, raise
    ``WriteCheckError`` and leave an earlier table in its place.
    """
    spark, target = df.sparkSession, curated_path(output_dir)
    staged = staging_path(target)
    observation = Observation("rows_given")
    df.observe(observation, F.count(F.lit(1)).alias("rows")).write.parquet(staged)
    written = spark.read.parquet(staged)
    check = WriteCheck(target, observation.get["rows"], written.count(), same_columns(df.schema, written.schema))
    if not check.ok or expected not in (None, check.rows_written):
        raise WriteCheckError(
            f"curated output check failed: expected {check.rows_expected if expected is None else expected} rows, "
            f"gave {check.rows_expected}, read back {check.rows_written}, schema ok: {check.schema_ok}")
    swap_in(spark, staged, target)
    return check


def verify_write(df: DataFrame, output_dir: str) -> DataFrame:
    """Checked write as one row: ``rows_expected, rows_written, schema_ok``."""
    check = write_checked(df, output_dir)
    return df.sparkSession.createDataFrame(
        [(check.rows_expected, check.rows_written, check.schema_ok)],
        "rows_expected bigint, rows_written bigint, schema_ok boolean",
    )
