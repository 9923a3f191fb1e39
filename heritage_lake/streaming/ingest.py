"""Streaming ingest: Parquet files arriving in a folder, appended to a Parquet layer."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from heritage_lake.plans.etl import curate

CHECKPOINTS = "_checkpoints"

# Spark forgets seen files, and passes over new ones, that are this much older than the newest.
MAX_FILE_AGE = "36500d"


def checkpoint_path(output_dir: str) -> str:
    """Progress of a stream is kept inside its output folder, so the two never part."""
    return f"{output_dir.rstrip('/')}/{CHECKPOINTS}"


def infer_arrival_schema(spark: SparkSession, input_dir: str, path_glob: str | None = None) -> StructType:
    """The schema stored in the Parquet files already in ``input_dir``, read once.

    An empty or missing folder has no schema to give and raises ``ValueError``.
    """
    reader = spark.read.option("pathGlobFilter", path_glob) if path_glob else spark.read
    try:
        schema = reader.parquet(input_dir).schema
    except AnalysisException as error:
        if (error.getCondition() or "") in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise ValueError(f"no Parquet files in {input_dir} and no schema given") from error
        raise
    if not schema.fields:
        raise ValueError(f"no Parquet files in {input_dir} and no schema given")
    return schema


def read_raw_stream(spark: SparkSession, input_dir: str, schema: StructType | None = None,
                    path_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """An unbounded stream of the rows of every Parquet file that arrives in ``input_dir``.

    The schema is the one given, or is inferred once from the files present. Every
    file is read once, when first seen; a rewritten file with a seen name is not read
    again. Names starting with ``_`` or ``.`` are not data. By default there is no
    rate limit: each micro-batch takes all new files. ``max_files_per_trigger`` bounds
    a micro-batch when a large backlog must be worked off in steps. ``path_glob``
    narrows the file names. A file's modification time plays no part; in return, the
    stream's record of seen files grows with every file that ever arrived.
    """
    if schema is None:
        schema = infer_arrival_schema(spark, input_dir, path_glob)
    reader = spark.readStream.format("parquet").schema(schema).option("maxFileAge", MAX_FILE_AGE)
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(input_dir)


def start_trigger(writer, available_now: bool = False, processing_time: str | None = None):
    """Bounded (available-now) run, a fixed micro-batch interval, or Spark's default trigger."""
    if available_now and processing_time:
        raise ValueError("choose either an available-now run or a processing-time interval")
    if available_now:
        return writer.trigger(availableNow=True)
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer


def append_parquet(stream: DataFrame, output_dir: str, available_now: bool = False,
                   query_name: str | None = None, processing_time: str | None = None) -> StreamingQuery:
    """Append every micro-batch of ``stream`` unchanged to the Parquet folder ``output_dir``.

    Progress is checkpointed in ``<output_dir>/_checkpoints`` and the sink's commit log
    in ``_spark_metadata``, so a restart resumes after the last committed batch,
    takes each file once and never rewrites committed files. The session writes in
    UTC. ``available_now`` processes the files present at start and stops; otherwise
    the query keeps waiting for new files, starting a micro-batch as soon as the last
    one ends or every ``processing_time`` (such as ``"1 minute"``).
    """
    stream.sparkSession.conf.set("spark.sql.session.timeZone", "UTC")
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_path(output_dir)))
    writer = start_trigger(writer, available_now, processing_time)
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start(output_dir.rstrip("/"))


def ingest_stream(spark: SparkSession, input_dir: str, output_dir: str, schema: StructType | None = None,
                  path_glob: str | None = None, available_now: bool = False,
                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Raw files arriving in ``input_dir`` appended unchanged to the raw layer ``output_dir``.

    No watermark, window, state or de-duplication: late and redelivered rows are
    appended like any other.
    """
    stream = read_raw_stream(spark, input_dir, schema, path_glob, max_files_per_trigger)
    return append_parquet(stream, output_dir, available_now)


def curate_stream(spark: SparkSession, input_dir: str, output_dir: str, schema: StructType | None = None,
                  path_glob: str | None = None, available_now: bool = False,
                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Curate arriving files continuously into the appended curated layer ``output_dir``.

    Each micro-batch drops blank names and flattens to the 33 curated columns, as the
    batch ETL does without a cap; the plan is stateless and narrow.
    """
    curated = curate(read_raw_stream(spark, input_dir, schema, path_glob, max_files_per_trigger))
    return append_parquet(curated, output_dir, available_now)


def state_session(spark: SparkSession, partitions: int) -> SparkSession:
    """A child session with the same settings, whose streams keep their state in ``partitions`` partitions."""
    child = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if child.conf.isModifiable(key):
            child.conf.set(key, value)
    child.conf.set("spark.sql.shuffle.partitions", str(partitions))
    return child


def run_to_end(query: StreamingQuery, timeout_seconds: float | None = None) -> None:
    """Wait for a bounded query to finish; raise its error, or on timeout stop it and fail."""
    finished = query.awaitTermination(timeout_seconds) if timeout_seconds else query.awaitTermination()
    if finished is False:
        query.stop()
        raise TimeoutError(f"streaming query {query.id} did not finish in {timeout_seconds} s")
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
