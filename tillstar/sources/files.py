"""File utilities for table storage on any Hadoop-compatible file system."""

from __future__ import annotations

import secrets
from uuid import uuid4

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def make_directory(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def list_directory(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def unique_attempt_options() -> dict[str, str]:
    """Return write options that stop an append from committing a killed application's files.

    Hadoop commits every finished task that it finds under the job's attempt id, which is always 0
    by default.
    """
    return {"mapreduce.job.application.attempt.id": str(secrets.randbits(31))}


def add_file(spark: SparkSession, directory: str, name: str, content: bytes) -> None:
    """Write a small file to a directory atomically, so Spark readers never see a partial file."""
    file_system, temp_path = resolve_hadoop_path(spark, f"{directory}/_{uuid4().hex}")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if not file_system.rename(temp_path, temp_path.getParent().suffix(f"/{name}")):
        raise OSError(f"could not add {name} to {directory}")
