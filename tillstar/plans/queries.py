"""Entry points that run the batch jobs on a data directory's feeds against a trial warehouse.

The data directory is never modified. Each call uses its own warehouse in the shared directory.
"""

from __future__ import annotations

from dataclasses import asdict
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillstar.functions.literals import literal
from tillstar.functions.numbers import to_money
from tillstar.operators.facts import LINE_COLUMNS
from tillstar.operators.relational import union_all
from tillstar.plans import backlog, loads, publishing, quarantine
from tillstar.reports.queries import REPORT_DATES
from tillstar.reports.sales import monthly_channel_categories
from tillstar.schema import (
    CUSTOMER_FEED,
    DIMENSIONS,
    MASTER_FEEDS,
    PRODUCT_FEED,
    SALES_FEED,
    STORE_FEED,
    TILL_LINES,
    Feed,
)
from tillstar.session import run_concurrently
from tillstar.sources.scratch import new_scratch_path
from tillstar.sources.tables import (
    feeds_in,
    read_star,
    read_table,
    create_df_from_records,
)
from tillstar.sources.warehouse import Warehouse
from tillstar.star import Star

TRIAL_REPORTS_DATABASE = "tillstar_trial_reports"
TILL_HORIZON = date(2026, 12, 31)

# Revenue column names for reports that do not use total_net_revenue.
_REVENUE_COLUMNS = {"customer_status": "monetary_value", "rfm_segments": "monetary"}


def _build_star_from_feeds(spark: SparkSession, data_dir: str) -> Star:
    warehouse = Warehouse.trial(spark)
    loads.initial_load(warehouse, feeds_in(spark, data_dir))
    return warehouse.star()


def _upsert_dimension(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    warehouse = Warehouse.trial(spark, copy_of=data_dir)
    with warehouse.ledger.run("incremental") as run:
        loads.load_dimension(warehouse, feed, read_table(spark, data_dir, feed), run)
    return warehouse.dimension(feed.target).drop("last_batch_date")


def initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse from the four feeds; return its facts joined to their business keys."""
    star = _build_star_from_feeds(spark, data_dir)
    lines = star.sales
    for table in DIMENSIONS:
        lines = lines.join(
            star.table(table).select(table.key, *table.business_key), table.key
        )
    return lines.selectExpr(
        "transaction_id",
        "product_id",
        "customer_id",
        "store_id",
        "transaction_date",
        "full_date",
        *LINE_COLUMNS[LINE_COLUMNS.index("quantity") :],
    )


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales feed into a copy of the star schema; return all facts with an ``is_new`` flag."""
    warehouse = Warehouse.trial(spark, copy_of=data_dir)
    result = loads.incremental_load(warehouse, feeds_in(spark, data_dir))
    return warehouse.facts().selectExpr(
        "sale_key",
        *LINE_COLUMNS,
        f"sale_key > {result.batch.last_stored_key} AS is_new",
    )


def full_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial load on a copy of the star schema; return row counts for each table."""
    warehouse = Warehouse.trial(spark, copy_of=data_dir)
    results = loads.initial_load(warehouse, feeds_in(spark, data_dir))
    star_before = warehouse.base
    star_after = warehouse.star()
    return union_all(
        star_before.table(result.table)
        .selectExpr("false AS is_after")
        .union(star_after.table(result.table).selectExpr("true"))
        .selectExpr(
            f"{literal(result.table.name)} AS table_name",
            "count_if(NOT is_after) AS rows_before",
            f"{result.cleaning.original}L AS rows_processed",
            f"{result.inserted}L AS rows_inserted",
            f"{result.replaced}L AS rows_replaced",
            "count_if(is_after) AS rows_after",
        )
        for result in results
    )


def load_deliveries_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales feed one delivery at a time; return load statistics for each delivery."""
    warehouse = Warehouse.trial(spark, copy_of=data_dir)
    delivery_stats = backlog.load_backlog(
        warehouse, read_table(spark, data_dir, SALES_FEED)
    )
    return create_df_from_records(
        spark, backlog.DELIVERY_DDL, map(asdict, delivery_stats)
    )


def load_till_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price the till lines and load them into a copy of the star schema; return the new facts."""
    warehouse = Warehouse.trial(spark, copy_of=data_dir)
    till_lines = read_table(spark, data_dir, TILL_LINES)
    result = loads.load_till_lines(warehouse, till_lines, TILL_HORIZON).sales
    new_facts_df = warehouse.facts().filter(
        f"sale_key > {result.batch.last_stored_key}"
    )
    return new_facts_df.selectExpr(*LINE_COLUMNS)


def load_then_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse from the four feeds; return its sales by month, channel and category."""
    return monthly_channel_categories(_build_star_from_feeds(spark, data_dir))


def upsert_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the customer feed into a copy of the dimension; return every row and its outcome."""
    return _upsert_dimension(spark, data_dir, CUSTOMER_FEED)


def upsert_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the product feed into a copy of the dimension; return every row and its outcome."""
    return _upsert_dimension(spark, data_dir, PRODUCT_FEED)


def upsert_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the store feed into a copy of the dimension; return every row and its outcome."""
    return _upsert_dimension(spark, data_dir, STORE_FEED)


def rejected_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the sales lines that fail cleaning; return each with its rejection reason."""
    rejected_df = quarantine.quarantine_sales(
        read_table(spark, data_dir, SALES_FEED),
        read_star(spark, data_dir),
        new_scratch_path(spark, "quarantine"),
    )
    return rejected_df.selectExpr(
        "arrival_seq", "batch_date", "transaction_id", "product_id", "reason"
    )


def rejected_master_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the master data rows that cannot be loaded; return each with its rejection reason."""
    output_dir = new_scratch_path(spark, "quarantine")

    def quarantine_feed(feed: Feed) -> DataFrame:
        df = read_table(spark, data_dir, feed)
        return quarantine.quarantine_master_rows(
            df, feed, f"{output_dir}/{feed.name}"
        ).selectExpr(
            f"{literal(feed.name)} AS feed",
            "arrival_seq",
            f"{feed.key[0]} AS business_id",
            "reason",
        )

    return union_all(
        run_concurrently(
            spark, [partial(quarantine_feed, feed) for feed in MASTER_FEEDS]
        )
    )


def retry_orphan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine orphan lines, upsert the master feeds and retry; return each line's outcome."""
    warehouse = Warehouse.trial(spark, copy_of=data_dir)
    feeds = feeds_in(spark, data_dir)
    with warehouse.ledger.run("incremental") as run:
        quarantine.hold_orphans(warehouse, feeds(SALES_FEED))
        loads.load_master_data(warehouse, feeds, run)
        return quarantine.retry_held_lines(warehouse, run)


def refresh_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily summary, load the sales feed, then refresh and return the summary."""
    warehouse = Warehouse.trial(spark, copy_of=data_dir)
    publishing.refresh_daily_summary(warehouse)
    loads.incremental_load(warehouse, feeds_in(spark, data_dir))
    return publishing.refresh_daily_summary(warehouse)


def publish_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the twelve standard reports; return each table's row count and revenue."""
    warehouse = Warehouse.trial(spark, copy_of=data_dir)
    published_reports = publishing.publish_reports(
        warehouse, REPORT_DATES, TRIAL_REPORTS_DATABASE
    )

    def summarise_report(name: str, report_df: DataFrame) -> DataFrame:
        revenue_expr = to_money(
            f"sum({_REVENUE_COLUMNS.get(name, 'total_net_revenue')})"
        )
        return report_df.selectExpr(
            f"{literal(name)} AS report",
            "count(*) AS row_count",
            f"{revenue_expr} AS net_revenue",
        )

    return union_all(
        summarise_report(name, report_df)
        for name, report_df in published_reports.items()
    )
