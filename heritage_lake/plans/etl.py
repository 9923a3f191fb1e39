"""The curation ETL: raw nested catalogue to the flat curated Parquet table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heritage_lake.functions.text import is_nonblank
from heritage_lake.operators.counting import NoCleanRowsError, require_rows
from heritage_lake.operators.limits import cap_file_rows, file_row_counts
from heritage_lake.operators.projection import to_curated
from heritage_lake.sources.parquet import WriteCheck, read_raw, write_checked


@dataclass(frozen=True)
class EtlResult:
    """Row accounting of one ETL run and the check of its output."""

    rows_clean: int
    check: WriteCheck

    @property
    def path(self) -> str:
        return self.check.path


def curate(raw: DataFrame, limit: int = 0) -> DataFrame:
    """Rows with a non-blank ``name``, flattened to the 33 curated columns, capped at ``limit``.

    ``limit = 0`` keeps every row; repeated rows and ids are kept as they occur. The
    filter and projection are narrow, so an uncapped curation has no shuffle. A cap
    needs a ``raw`` read straight from files.
    """
    return to_curated(cap_file_rows(raw, limit, is_nonblank("name")))


def run_etl(spark: SparkSession, input_path: str, output_dir: str, limit: int = 0) -> EtlResult:
    """Curate the raw catalogue at ``input_path`` into ``<output_dir>/curated.parquet``.

    Steps: read (a missing input fails); count the rows that pass the name test over
    the whole input and fail on zero before anything is written; write the curated
    columns with the cap applied after the filter; read the output back and check
    its row count and schema. The count reads one column. With a cap, the same
    action counts per file, and the write opens only the files the extract needs.
    """
    if limit < 0:
        raise ValueError("the cap must be 0 (no cap) or positive")
    raw = read_raw(spark, input_path)
    named = is_nonblank("name")
    if limit == 0:
        rows_clean = require_rows(raw)
        curated = to_curated(raw.where(named))
    else:
        counts = file_row_counts(raw, named)
        rows_clean = counts.agg(F.sum("kept")).first()[0] or 0
        if rows_clean == 0:
            raise NoCleanRowsError("no row has a non-blank name; nothing was written")
        curated = to_curated(cap_file_rows(raw, limit, named, counts))
    check = write_checked(curated, output_dir, expected=rows_clean if limit == 0 else min(limit, rows_clean))
    return EtlResult(rows_clean, check)
