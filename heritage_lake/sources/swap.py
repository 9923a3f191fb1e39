"""Replacing a dataset only once its successor is complete."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

REPLACED = "_replaced"


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def staging_path(target: str) -> str:
    """A new hidden name beside ``target``, where its successor can be written and checked."""
    parent, _, name = target.rstrip("/").rpartition("/")
    return f"{parent}/_{name}-{uuid.uuid4().hex[:12]}"


def set_aside(spark: SparkSession, target: str) -> str | None:
    """Move ``target``, if it exists, into the folder ``_replaced`` beside it; the new path or None.

    Nothing is deleted: earlier versions stay there until their owner clears them.
    """
    fs, path = _file_system(spark, target)
    if not fs.exists(path):
        return None
    parent, _, name = target.rstrip("/").rpartition("/")
    kept = f"{parent}/{REPLACED}/{name}-{uuid.uuid4().hex[:12]}"
    _, kept_path = _file_system(spark, kept)
    fs.mkdirs(kept_path.getParent())
    if not fs.rename(path, kept_path):
        raise OSError(f"cannot move {target} to {kept}")
    return kept


def swap_in(spark: SparkSession, staged: str, target: str) -> str | None:
    """Put the complete dataset ``staged`` in the place of ``target``; returns where the earlier one went.

    Two renames, so readers see the earlier or the new dataset, and none for the
    moment between them.
    """
    earlier = set_aside(spark, target)
    fs, path = _file_system(spark, staged)
    if not fs.rename(path, _file_system(spark, target)[1]):
        if earlier:
            fs.rename(_file_system(spark, earlier)[1], _file_system(spark, target)[1])
        raise OSError(f"cannot move {staged} to {target}")
    return earlier


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has written in this run."""
    fs, hadoop_path = _file_system(spark, path)
    fs.delete(hadoop_path, True)
