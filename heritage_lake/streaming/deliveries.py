"""What arrives with the files: record versions without repeats, and when each museum delivered."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, FloatType, StructType, TimestampType

from heritage_lake.streaming.ingest import append_parquet, read_raw_stream, state_session

# Columns that tell how a row was delivered and not what it says.
DELIVERY_COLUMNS = ("sourceFile", "arrivedAt")
SESSION_GAP = "1 hour"


def version_digest(df: DataFrame, ignored: Sequence[str] = DELIVERY_COLUMNS) -> Column:
    """One digest for rows that are equal in all columns but ``ignored``; NULL equals NULL."""
    exact = []
    for field in df.schema:
        if field.name not in ignored:
            column = F.col(f"`{field.name}`")
            if isinstance(field.dataType, TimestampType):
                column = F.unix_micros(column)  # text would drop the microseconds
            elif isinstance(field.dataType, (DoubleType, FloatType)):
                column = column + F.lit(0.0)  # one zero instead of two
            exact.append(column.alias(field.name))
    return F.sha2(F.to_json(F.struct(*exact), {"ignoreNullFields": "false"}), 256)


def unique_records_stream(spark: SparkSession, input_dir: str, output_dir: str, schema: StructType | None = None,
                          path_glob: str | None = None, available_now: bool = False,
                          max_files_per_trigger: int | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Append every record version that arrives in ``input_dir`` to ``output_dir`` once, however often it is delivered.

    Copies are found however late they come, so there is no watermark, and the state keeps
    one digest for each version that ever arrived. For many millions of versions use
    Spark's RocksDB state store, which holds it on disk, and enough ``state_partitions``:
    their number is fixed when the checkpoint is created.
    """
    if state_partitions:
        spark = state_session(spark, state_partitions)
    stream = read_raw_stream(spark, input_dir, schema, path_glob, max_files_per_trigger)
    unique = stream.withColumn("_version", version_digest(stream)).dropDuplicates(["_version"]).drop("_version")
    return append_parquet(unique, output_dir, available_now)


def delivery_log_stream(spark: SparkSession, input_dir: str, output_dir: str, schema: StructType | None = None,
                        path_glob: str | None = None, available_now: bool = False) -> StreamingQuery:
    """Append ``museum_code, arrivedAt, id, sourceFile`` of every arriving row to ``output_dir``."""
    stream = read_raw_stream(spark, input_dir, schema, path_glob)
    return append_parquet(stream.select(F.col("museum.code").alias("museum_code"), "arrivedAt", "id", "sourceFile"),
                          output_dir, available_now)


def delivery_sessions(log: DataFrame, gap: str = SESSION_GAP) -> DataFrame:
    """``museum_code, started, ended, rows, records, files``: unbroken spells in which a museum delivered.

    A row that comes ``gap`` or more after the museum's last one begins a new session. Rows
    without a museum code form one museum. Sessions are found among the different arrival
    times, which are few beside the rows, and the rows are then counted by session; late
    rows can join two sessions, as the log is read whole.
    """
    times = log.select("museum_code", "arrivedAt").distinct()
    order = Window.partitionBy("museum_code").orderBy("arrivedAt")
    begins = F.coalesce(F.col("arrivedAt") >= F.lag("arrivedAt").over(order) + F.expr(f"interval {gap}"), F.lit(True))
    begun = times.withColumn("begin", F.when(begins, F.col("arrivedAt")))
    sessions = begun.withColumn("started", F.last("begin", ignorenulls=True).over(order)).alias("s")
    rows = log.alias("l").join(sessions, F.col("l.museum_code").eqNullSafe(F.col("s.museum_code"))
                               & (F.col("l.arrivedAt") == F.col("s.arrivedAt")))
    return rows.groupBy("l.museum_code", "started").agg(
        F.max("l.arrivedAt").alias("ended"), F.count("*").alias("rows"), F.count_distinct("id").alias("records"),
        F.count_distinct("sourceFile").alias("files"))
