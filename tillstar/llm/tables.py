"""Corpus table schemas and readers, and temporary storage for a job's intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstar.session import temporary_settings
from tillstar.sources.files import resolve_hadoop_path, make_directory
from tillstar.sources.scratch import new_scratch_path

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "benchmark": "item_id BIGINT, text STRING",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
}

# Upstream shuffle files are no longer needed once a table is written.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Rows can be megabytes wide. Small row groups limit writer and reader memory usage.
WIDE_ROW_OPTIONS = {
    "parquet.block.size": str(32 << 20),
    "parquet.page.size.row.check.min": "1",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new Parquet directory and read it back, truncating its lineage."""
    spark = df.sparkSession
    with temporary_settings(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.options(compression="zstd", **WIDE_ROW_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class TempWorkspace:
    """A temporary directory in shared scratch storage for one job's tables, deleted on exit."""

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._folder = new_scratch_path(spark, label)

    def __enter__(self) -> TempWorkspace:
        make_directory(self._spark, self._folder)
        return self

    def __exit__(self, *_) -> None:
        file_system, hadoop_path = resolve_hadoop_path(self._spark, self._folder)
        file_system.delete(hadoop_path, True)

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        return materialize(df, f"{self._folder}/{name}")
