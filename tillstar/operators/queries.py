"""Entry points that run the operators on the feeds and star schema in a data directory."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillstar.operators import (
    calendar,
    cleaning,
    dimensions,
    facts,
    keys,
    master_data,
    till,
)
from tillstar.operators.relational import union_all
from tillstar.schema import (
    CUSTOMER_FEED,
    FEEDS,
    PRODUCT_FEED,
    SALES_FEED,
    STORE_FEED,
    TILL_LINES,
    Feed,
)
from tillstar.sources.scratch import durable, new_scratch_path
from tillstar.sources.tables import read_star, read_table, write_table
from tillstar.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

CALENDAR_HORIZON = date(2031, 12, 31)
FALLBACK_TIME_KEY = 1
TRACKED_CUSTOMER_ATTRIBUTES = ("loyalty_tier", "region", "city", "is_active")


def _read_cleaned_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    raw_df = read_table(spark, data_dir, feed)
    cleaned_df = cleaning.clean(raw_df, feed, read_star(spark, data_dir))
    return cleaning.materialize_with_counts(feed.name, raw_df, cleaned_df).rows


def _read_till_lines(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return till.deduplicate_lines(read_table(spark, data_dir, TILL_LINES), *columns)


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate customers, fill missing contacts and validate tier, age group and date."""
    return _read_cleaned_feed(spark, data_dir, CUSTOMER_FEED)


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate products, fill missing suppliers and validate cost, price, margin and date."""
    return _read_cleaned_feed(spark, data_dir, PRODUCT_FEED)


def clean_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate stores, fill missing address and area, and validate type, channel and date."""
    return _read_cleaned_feed(spark, data_dir, STORE_FEED)


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate sales lines and validate dimension references, amounts, source and date."""
    return _read_cleaned_feed(spark, data_dir, SALES_FEED)


def cleaning_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the original, cleaned and removed row counts for each feed."""
    star = read_star(spark, data_dir)
    return union_all(
        cleaning.cleaning_stats(read_table(spark, data_dir, feed), feed, star)
        for feed in FEEDS
    )


def extend_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the rows that extend the calendar dimension to the planning horizon."""
    return calendar.generate_calendar_days(
        read_star(spark, data_dir).calendar, CALENDAR_HORIZON
    )


def price_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product feed row's price from its cost and markup."""
    return master_data.price_products(
        read_table(spark, data_dir, PRODUCT_FEED)
    ).selectExpr(
        "arrival_seq", "product_id", "unit_cost", "margin_pct", "computed_price"
    )


def label_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each product feed row's display name and subcategory label."""
    return master_data.label_products(
        read_table(spark, data_dir, PRODUCT_FEED)
    ).selectExpr("arrival_seq", "product_id", "product_label", "subcategory_label")


def conform_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize physical and online stores to a common format."""
    return master_data.conform_stores(read_table(spark, data_dir, STORE_FEED)).drop(
        "batch_date"
    )


def line_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each till line's price, discount, net revenue and gross profit."""
    lines_df = _read_till_lines(
        spark, data_dir, "product_id", "quantity", "discount_pct"
    )
    return till.add_amounts(lines_df, read_star(spark, data_dir).products).selectExpr(
        *lines_df.columns,
        "unit_price",
        "discount_amount",
        "net_revenue",
        "gross_profit",
    )


def attach_time_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each till line's transaction date and time key."""
    lines_df = _read_till_lines(spark, data_dir, "sold_at")
    enriched_df = till.add_time_key(
        lines_df, read_star(spark, data_dir).calendar, FALLBACK_TIME_KEY
    )
    return enriched_df.selectExpr(
        "line_id", "transaction_date", "time_key", "in_calendar"
    )


def attach_source_system(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each till line's source system from its store's channel."""
    lines_df = _read_till_lines(spark, data_dir, "store_id")
    enriched_df = till.add_source_system(lines_df, read_star(spark, data_dir).stores)
    return enriched_df.selectExpr("line_id", "store_id", "source_system")


def business_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each till line's transaction id and customer id."""
    lines_df = _read_till_lines(spark, data_dir, "sold_at", "receipt_no", "customer_no")
    return till.add_business_ids(lines_df).selectExpr(
        "line_id", "transaction_id", "customer_id"
    )


def till_to_sales_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert till lines to a sales feed and write it to a staging directory."""
    lines_df = read_table(spark, data_dir, TILL_LINES)
    feed_df = till.to_sales_feed(
        lines_df, read_star(spark, data_dir), FALLBACK_TIME_KEY
    )
    return write_table(feed_df, new_scratch_path(spark, "till-feed"))


def resolve_sales_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each sales line's surrogate keys and log the number of unresolved lines."""
    lines_df = keys.resolve_keys(
        read_table(spark, data_dir, SALES_FEED), read_star(spark, data_dir)
    )
    resolved_df = durable(
        lines_df.selectExpr(
            "arrival_seq",
            "transaction_id",
            "customer_key",
            "product_key",
            "store_key",
            f"{keys.IS_RESOLVED} AS is_resolved",
        )
    )
    log.info(
        "%d sales lines have unresolved keys",
        resolved_df.filter("NOT is_resolved").count(),
    )
    return resolved_df


def assign_sale_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each sales line's existing surrogate key, or assign the next one in arrival order."""
    lines_df = read_table(spark, data_dir, SALES_FEED)
    return facts.assign_sale_keys(
        lines_df, Warehouse.trial(spark, copy_of=data_dir).star()
    )


def resent_line_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return resent lines whose changes a load ignores because existing facts take precedence."""
    lines_df = read_table(spark, data_dir, SALES_FEED)
    return facts.find_resent_conflicts(
        lines_df, Warehouse.trial(spark, copy_of=data_dir).star()
    )


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the SCD Type 2 history of customer tier, location and active status."""
    history_df = dimensions.build_scd2_history(
        read_star(spark, data_dir).customers,
        read_table(spark, data_dir, CUSTOMER_FEED),
        CUSTOMER_FEED,
        TRACKED_CUSTOMER_ATTRIBUTES,
    )
    return write_table(history_df, new_scratch_path(spark, "customer-history"))
