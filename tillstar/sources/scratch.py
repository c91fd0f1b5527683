"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillstar.session import is_local_mode

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir
    if not shared_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="tillstar-")
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid4().hex}"


def durable(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory, so it survives executor loss."""
    get_shared_folder(df.sparkSession)
    # toDF assigns new expression IDs to the columns. Without them, Spark can fail to resolve a join
    # between the checkpoint and its source DataFrame.
    return df.toDF(*df.columns).checkpoint()
