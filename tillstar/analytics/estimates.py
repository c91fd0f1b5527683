"""Approximate aggregations using mergeable sketches, where exact ones would shuffle too much."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.dates import month_start
from tillstar.operators.relational import aggregate
from tillstar.star import Star

# HyperLogLog with 2^14 registers has a standard error of 0.8%.
HLL_PRECISION = 14

# A percentile's rank error is at most 1 / QUANTILE_ACCURACY of the group size.
QUANTILE_ACCURACY = 2000

# Pre-aggregate frequent-items sketches into this many buckets so one task does not merge them all.
MERGE_BUCKETS = 256


def build_daily_reach_sketches(star: Star) -> DataFrame:
    """Build line counts and HLL sketches of customers and transactions per day and channel."""
    return aggregate(
        star.sales.join(star.stores, "store_key"),
        ["transaction_date", "channel"],
        "count(*) AS line_count",
        f"hll_sketch_agg(customer_key, {HLL_PRECISION}) AS customers",
        # Hash the ID first because hll_sketch_agg ignores empty strings.
        f"hll_sketch_agg(xxhash64(transaction_id), {HLL_PRECISION}) AS transactions",
    )


def estimate_channel_reach(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers and transactions by channel and month, by channel and overall."""
    monthly_sketches = aggregate(
        daily_sketches,
        ["channel", f"{month_start('transaction_date')} AS sale_month"],
        "sum(line_count) AS lines",
        "hll_union_agg(customers) AS customers",
        "hll_union_agg(transactions) AS transactions",
    )
    return (
        monthly_sketches.rollup("channel", "sale_month")
        .agg(
            F.expr("sum(lines) AS line_count"),
            F.expr("hll_sketch_estimate(hll_union_agg(customers)) AS approx_customers"),
            F.expr(
                "hll_sketch_estimate(hll_union_agg(transactions)) AS approx_transactions"
            ),
        )
        .filter("line_count > 0")
    )


def estimate_basket_quantiles(sales: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 basket value per source system and month."""
    baskets = aggregate(
        sales,
        [
            "source_system",
            f"{month_start('transaction_date')} AS sale_month",
            "transaction_id",
        ],
        "sum(net_revenue) AS value",
    )
    quantiles = aggregate(
        baskets,
        ["source_system", "sale_month"],
        "count(*) AS baskets",
        f"percentile_approx(value, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY}) AS at",
    )
    return quantiles.selectExpr(
        "*", "at[0] AS p50", "at[1] AS p90", "at[2] AS p99"
    ).drop("at")


def estimate_best_sellers(
    sales: DataFrame, share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Estimate line counts for products on at least ``share`` of a source system's sales lines.

    Regardless of row order, there are no false negatives, no product below ``share - error`` is
    returned, and each count is within ``error`` times the source's line count. A frequent-items
    sketch with m counters has an error of at most 3.5 / m. The sketch is sized for half the allowed
    error, and the cutoff is midway between ``share - error`` and ``share``.
    """
    if not 0 < error < share:
        raise ValueError("error must be positive and below share")
    n_counters = math.ceil(7 / error)
    cutoff = share - error / 2
    partial_sketches = aggregate(
        sales.selectExpr("*", f"spark_partition_id() % {MERGE_BUCKETS} AS lane"),
        ["source_system", "lane"],
        "count(*) AS lines",
        f"approx_top_k_accumulate(product_key, {n_counters}) AS sketch",
    )
    merged_sketches = aggregate(
        partial_sketches,
        ["source_system"],
        "sum(lines) AS source_lines",
        f"approx_top_k_combine(sketch, {n_counters}) AS sketch",
    )
    max_candidates = math.ceil(1 / (share - error))
    top_k = f"approx_top_k_estimate(sketch, {max_candidates})"
    return (
        merged_sketches.selectExpr(
            "*", f"inline({top_k}) AS (product_key, approx_lines)"
        )
        .filter(f"approx_lines >= {cutoff}D * source_lines")
        .select("source_system", "product_key", "approx_lines", "source_lines")
    )
