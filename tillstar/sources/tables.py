"""Readers and writers for plain Parquet tables, always read with an explicit schema."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tillstar.schema import Feed, TableSchema
from tillstar.star import Star

# Reads a feed on demand. Loads take a reader so they can record a run before accessing any input.
FeedReader = Callable[[Feed], DataFrame]


def read_table(spark: SparkSession, directory: str, schema: TableSchema) -> DataFrame:
    """Read ``<directory>/<name>.parquet``, which may be a single file or a directory of files."""
    return spark.read.schema(schema.ddl).parquet(f"{directory}/{schema.name}.parquet")


def read_star(spark: SparkSession, directory: str) -> Star:
    """Return a read-only star schema backed by the tables in one directory."""
    return Star(lambda table: read_table(spark, directory, table))


def feeds_in(spark: SparkSession, directory: str) -> FeedReader:
    """Return a reader for feeds stored in one directory."""
    return lambda feed: read_table(spark, directory, feed)


def feeds_at(spark: SparkSession, locations: Mapping[str, str]) -> FeedReader:
    """Return a reader for feeds stored at separate locations, keyed by feed name."""
    return lambda feed: spark.read.schema(feed.ddl).parquet(locations[feed.name])


def create_landing_reader(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that recursively reads a landing directory, regardless of file age.

    By default Spark silently skips a file that is a week older than the newest one it has seen.
    """
    return spark.readStream.options(recursiveFileLookup="true", maxFileAge="36500d")


def write_table(df: DataFrame, directory: str, *partition_by: str) -> DataFrame:
    """Write a DataFrame as Parquet to a directory that must not exist yet, and read it back."""
    df.write.parquet(directory, partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(directory)


def create_empty_df(spark: SparkSession, ddl: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can eliminate from joins and unions."""
    return spark.sql(
        f"SELECT blank.* FROM (SELECT CAST(NULL AS STRUCT<{ddl}>) AS blank) LIMIT 0"
    )


def create_df_from_records(
    spark: SparkSession, ddl: str, records: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame from a few job metadata records, without starting Python workers."""
    records_json = json.dumps(list(records), default=str)
    return spark.sql(
        f"SELECT inline(from_json(:text, 'ARRAY<STRUCT<{ddl}>>'))",
        {"text": records_json},
    )
