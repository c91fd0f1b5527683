"""Entry points that run the reports on the star schema and run events in a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillstar.reports import runs, sales
from tillstar.reports.standard import ReportDates
from tillstar.schema import RUN_EVENTS
from tillstar.sources.ledger import get_run_states
from tillstar.sources.tables import read_star, read_table

REPORT_DATES = ReportDates(
    as_of=date(2025, 7, 1),
    start=date(2025, 1, 1),
    end=date(2025, 3, 31),
    day=date(2024, 12, 21),
)


def _read_run_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_run_states(read_table(spark, data_dir, RUN_EVENTS))


def revenue_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, profit, margin and average basket value for every store with sales."""
    return sales.revenue_by_store(read_star(spark, data_dir))


def monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales with average discount and month-over-month growth."""
    return sales.monthly_trends(read_star(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue."""
    return sales.top_products(read_star(spark, data_dir))


def promotion_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare discounted and full-price sales lines."""
    return sales.promotion_impact(read_star(spark, data_dir))


def customer_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top twenty customers by spend, with their activity status."""
    return sales.customer_status(read_star(spark, data_dir), REPORT_DATES.as_of)


def category_channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by category and channel, with its share of each category and channel total."""
    return sales.category_channel_mix(read_star(spark, data_dir))


def weekend_vs_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales by day of the week."""
    return sales.weekend_vs_weekday(read_star(spark, data_dir))


def store_revenue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by store for the reporting period."""
    return sales.store_revenue_summary(
        read_star(spark, data_dir), REPORT_DATES.start, REPORT_DATES.end
    )


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the RFM (recency, frequency, monetary) segment of every customer with purchases."""
    return sales.rfm_segments(read_star(spark, data_dir), REPORT_DATES.as_of)


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales totals and customer and store counts for the reporting day."""
    return sales.daily_summary(read_star(spark, data_dir), REPORT_DATES.day)


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product count, sales, margin and return rate per subcategory."""
    return sales.category_performance(read_star(spark, data_dir))


def channel_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sales channels over the reporting period."""
    return sales.channel_comparison(
        read_star(spark, data_dir), REPORT_DATES.start, REPORT_DATES.end
    )


def recent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recently started load runs."""
    return runs.recent_runs(_read_run_states(spark, data_dir))


def failed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all failed load runs."""
    return runs.failed_runs(_read_run_states(spark, data_dir))


def run_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average row count and duration of completed runs, per run mode."""
    return runs.run_performance(_read_run_states(spark, data_dir))
