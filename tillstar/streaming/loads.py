"""Streaming loads. Pass the writers returned here to ``running.start``.

File sinks commit each batch exactly once. The warehouse loads may reprocess a batch after a
failure, but they are idempotent: the target tables are their state, so no watermark is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillstar.operators import dimensions
from tillstar.operators.cleaning import apply_rules
from tillstar.operators.keys import IS_RESOLVED, build_key_map, look_up_dimensions
from tillstar.operators.relational import aggregate
from tillstar.plans.loads import load_sales, merge_dimension
from tillstar.schema import CUSTOMERS, PRODUCTS, SALES_FEED, STORES, Feed
from tillstar.sources.csv_exports import stream_exports
from tillstar.sources.scratch import new_scratch_path
from tillstar.sources.tables import write_table
from tillstar.sources.warehouse import Warehouse
from tillstar.star import Star

_DIMENSION_ATTRIBUTES = {
    CUSTOMERS: ["loyalty_tier"],
    PRODUCTS: ["category"],
    STORES: ["channel"],
}


def append_to_table(stream_df: DataFrame, path: str) -> DataStreamWriter:
    """Append a stream's rows to a Parquet table."""
    return stream_df.writeStream.format("parquet").option("path", path)


def stage_exports(
    spark: SparkSession, landing_path: str, staging_path: str
) -> DataStreamWriter:
    """Stream CSV export records, including malformed ones, into a staging table."""
    return append_to_table(stream_exports(spark, landing_path), staging_path)


def summarize_staged_files(staged_df: DataFrame) -> DataFrame:
    """Return the valid and malformed record counts and total quantity for each staged file."""
    return aggregate(
        staged_df,
        ["file_name", "source_system"],
        "count_if(status = 'ok') AS ok_records",
        "count_if(status = 'malformed') AS malformed_records",
        "coalesce(sum(quantity), 0) AS total_quantity",
    )


def enriched_sales(lines_df: DataFrame, star: Star) -> DataFrame:
    """Return valid sales lines with their dimension keys, loyalty tier, category and channel.

    Duplicates are not removed. The dimensions are a snapshot from ``star``; restart the stream to
    pick up later loads. Each batch's progress report includes the observed metrics ``refused``
    (rejected lines) and ``unknown_ids`` (the subset with unresolved dimension IDs).
    """
    key_map_dir = new_scratch_path(lines_df.sparkSession, "key-maps")
    key_maps = {
        table: write_table(
            build_key_map(star.table(table), table, *columns),
            f"{key_map_dir}/{table.name}",
        )
        for table, columns in _DIMENSION_ATTRIBUTES.items()
    }
    validated_df = apply_rules(
        look_up_dimensions(lines_df, star, key_maps), SALES_FEED
    ).observe(
        "enriched_sales",
        F.expr("count(reason) AS refused"),
        F.expr(f"count_if(NOT ({IS_RESOLVED})) AS unknown_ids"),
    )
    return validated_df.filter("reason IS NULL").selectExpr(
        "arrival_seq",
        "transaction_id",
        "transaction_date",
        "time_key",
        "customer_key",
        "product_key",
        "store_key",
        "loyalty_tier",
        "category",
        "channel",
        "quantity",
        "net_revenue",
    )


def load_sales_deliveries(
    deliveries_df: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Load complete sales deliveries into the fact table, with one ledger run per batch."""

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        with warehouse.ledger.run("incremental") as run:
            load_sales(warehouse, batch_df, run, per_delivery=True)

    return deliveries_df.writeStream.foreachBatch(load_batch)


def upsert_master_deliveries(
    deliveries_df: DataFrame, feed: Feed, warehouse: Warehouse
) -> DataStreamWriter:
    """Upsert the latest valid records from complete master data deliveries into their dimension."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with warehouse.ledger.run("incremental") as run:
            run.add(rows_processed=batch_df.count())
            latest_df = dimensions.get_latest_valid_records(batch_df, feed)
            merge_dimension(warehouse, feed.target, latest_df, run, newer_only=True)

    return deliveries_df.writeStream.foreachBatch(upsert_batch)
