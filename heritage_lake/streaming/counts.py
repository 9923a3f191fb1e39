"""Running object counts per museum over arriving records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from heritage_lake.functions.text import is_nonblank
from heritage_lake.sources.swap import delete_own, staging_path, swap_in
from heritage_lake.streaming.ingest import checkpoint_path, read_raw_stream, start_trigger, state_session

SNAPSHOT = "snapshot"


def snapshot_path(output_dir: str) -> str:
    return f"{output_dir.rstrip('/')}/{SNAPSHOT}"


def museum_counts(arrivals: DataFrame) -> DataFrame:
    """``museum_name, objects`` over arrived rows with a non-blank name and museum name.

    Works on a stream or a batch. Keys match exactly; late and redelivered rows count
    like any other. In a stream, the state holds one count per museum name, and the
    partial count in each task keeps a museum with many rows from loading one task.
    """
    named = arrivals.where(is_nonblank("name")).select(F.col("museum.name").alias("museum_name"))
    return (named.where(is_nonblank("museum_name"))
            .groupBy("museum_name").agg(F.count(F.lit(1)).alias("objects")))


def top_museum_counts(counts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` museums with the most objects, ties by name; works on a stream in complete mode."""
    return counts.orderBy(F.desc("objects"), F.asc("museum_name")).limit(k)


def write_snapshots(aggregate: DataFrame, output_dir: str, available_now: bool = False,
                    processing_time: str | None = None) -> StreamingQuery:
    """Keep ``<output_dir>/snapshot`` equal to the latest complete result of ``aggregate``.

    The query runs in complete mode; each micro-batch replaces the snapshot with the
    whole current result. The state store and offsets live in
    ``<output_dir>/_checkpoints``, so a restart resumes the counts instead of counting
    files again, and a batch that is run again after a failure writes the same snapshot.
    A snapshot takes its place when it is complete; one of an earlier run is kept in
    ``<output_dir>/_replaced``.
    The snapshot has one file per state partition, so the state partition count (see
    :func:`museum_counts_stream`) also sets how many files each snapshot has.
    """
    target = snapshot_path(output_dir)

    own = []  # the snapshot that this run has put in place, if any

    def replace_snapshot(batch: DataFrame, _batch_id: int) -> None:
        staged = staging_path(target)
        batch.write.parquet(staged)
        earlier = swap_in(batch.sparkSession, staged, target)
        if earlier and own:
            delete_own(batch.sparkSession, earlier)
        own[:] = [target]

    aggregate.sparkSession.conf.set("spark.sql.session.timeZone", "UTC")
    writer = (aggregate.writeStream.outputMode("complete").foreachBatch(replace_snapshot)
              .option("checkpointLocation", checkpoint_path(output_dir)))
    return start_trigger(writer, available_now, processing_time).start()


def museum_counts_stream(spark: SparkSession, input_dir: str, output_dir: str,
                         schema: StructType | None = None, path_glob: str | None = None,
                         available_now: bool = False, k: int | None = None,
                         max_files_per_trigger: int | None = None,
                         state_partitions: int | None = None) -> StreamingQuery:
    """Start the running museum counts (or, with ``k``, the live top-k) over arriving files.

    The state store has one partition per shuffle partition, fixed when the
    checkpoint is created; streams get no adaptive coalescing. ``state_partitions``
    sizes it to the number of museum names rather than to the data, in a child
    session, so the caller's settings stay as they are. A restart must give the same
    number or leave it unset.
    """
    if state_partitions:
        spark = state_session(spark, state_partitions)
    counts = museum_counts(read_raw_stream(spark, input_dir, schema, path_glob, max_files_per_trigger))
    return write_snapshots(counts if k is None else top_museum_counts(counts, k), output_dir, available_now)
