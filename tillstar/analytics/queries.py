"""Entry points that run each analysis on the star schema in a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillstar.analytics import baskets, customers, estimates, revenue
from tillstar.sources.scratch import new_scratch_path
from tillstar.sources.tables import read_star, write_table

MIGRATION_FROM = date(2025, 1, 1)
MIGRATION_TO = date(2025, 7, 1)


def rfm_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise customer migration between RFM segments over six months."""
    return customers.rfm_migration(
        read_star(spark, data_dir), MIGRATION_FROM, MIGRATION_TO
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly customer retention, with cohorts defined by first purchase month."""
    return customers.cohort_retention(read_star(spark, data_dir))


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked by a shared email or phone number and total each group's spend."""
    return customers.identity_groups(read_star(spark, data_dir))


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales totals and all subtotals by year, channel and category."""
    return revenue.sales_rollup(read_star(spark, data_dir))


def product_revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by revenue, with their cumulative share of the total."""
    return revenue.product_revenue_ranking(read_star(spark, data_dir))


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of products bought together and compute their lift."""
    return baskets.basket_pairs(read_star(spark, data_dir))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets of any size from the products in each basket."""
    return baskets.frequent_product_sets(read_star(spark, data_dir))


def approx_channel_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers and transactions per channel and month from stored sketches."""
    sketches = estimates.build_daily_reach_sketches(read_star(spark, data_dir))
    return estimates.estimate_channel_reach(
        write_table(sketches, new_scratch_path(spark, "daily-reach"))
    )


def approx_basket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate basket value percentiles per source system and month."""
    return estimates.estimate_basket_quantiles(read_star(spark, data_dir).sales)


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent products (heavy hitters) in each source system's sales lines."""
    return estimates.estimate_best_sellers(read_star(spark, data_dir).sales)
