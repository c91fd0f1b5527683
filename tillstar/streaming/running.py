"""Helpers for reading streaming sources and starting streaming queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillstar.schema import TableSchema
from tillstar.session import temporary_settings
from tillstar.sources.tables import create_landing_reader

# Late data is always accepted, so state is never evicted and must be kept on disk, not on the heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_landing_stream(
    spark: SparkSession,
    landing_path: str,
    schema: TableSchema,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a landing directory and its subdirectories.

    A multi-file delivery is processed in a single batch if its directory is moved in atomically
    and ``files_per_batch`` is not set.
    """
    reader = create_landing_reader(spark).schema(schema.ddl)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_path)


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query or resume it from ``checkpoint_path``, which must be on shared storage.

    By default the query processes the available input and stops. With a trigger ``interval``, such
    as '1 minute', it keeps running. State store settings on the session override the defaults.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    settings = {
        name: spark.conf.get(name, value)
        for name, value in STATE_STORE_SETTINGS.items()
    }
    with temporary_settings(spark, settings):
        return (
            writer.option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .start()
        )
