"""Forecast daily revenue for each store."""

from __future__ import annotations

import math
from datetime import date, timedelta

from pyspark.sql import DataFrame

from tillstar.functions.literals import literal
from tillstar.operators.relational import aggregate
from tillstar.sources.scratch import durable
from tillstar.star import Star

# Lookback windows for estimating a store's revenue level and the weekly seasonality.
LEVEL_WEEKS = 8
PATTERN_WEEKS = 52

# A 52-week lag preserves the weekday. Changes near TYPICAL_DRIFT count as drift, not seasonality.
YEAR_DAYS = 364
TYPICAL_DRIFT = 0.25


def _estimate_seasonal_factor(history_df: DataFrame, days: int) -> float:
    """Return the ratio of chain-wide daily revenue after vs. before the same cutoff a year ago.

    The ratio is shrunk toward 1. Its weight is proportional to the days of history before that
    cutoff, and grows with the size of the change relative to the typical drift.
    """
    level_days = 7 * LEVEL_WEEKS
    before_filter = (
        f"FILTER (WHERE age > {YEAR_DAYS} AND age <= {YEAR_DAYS + level_days})"
    )
    after_filter = f"FILTER (WHERE age > {YEAR_DAYS - days} AND age <= {YEAR_DAYS})"
    observed_days_sql = f"(max(age) {before_filter} - {YEAR_DAYS})"
    ratio_sql = f"try_divide(double(sum(revenue) {after_filter}) * {observed_days_sql}, sum(revenue) {before_filter} * {days})"
    observed_days, relative_change = history_df.selectExpr(
        f"coalesce({observed_days_sql}, 0)",
        f"greatest(coalesce({ratio_sql}, 1), 0) - 1",
    ).first()
    weight = (
        observed_days
        / level_days
        * (1 - math.exp(-((relative_change / TYPICAL_DRIFT) ** 2)))
    )
    return 1 + weight * relative_change


def _estimate_weekly_seasonality(history_df: DataFrame) -> DataFrame:
    """Return each weekday's ``share`` of chain-wide weekly revenue.

    Weeks are weighted equally so that peak weeks do not dominate.
    """
    daily_shares_df = aggregate(
        history_df.filter(f"weeks_back < {PATTERN_WEEKS}"),
        ["weeks_back", "weekday(transaction_date) AS weekday"],
        "double(greatest(sum(revenue), 0)) AS revenue",
    ).selectExpr(
        "weekday",
        "try_divide(revenue, sum(revenue) OVER (PARTITION BY weeks_back)) AS share",
    )
    weekdays_df = aggregate(daily_shares_df, ["weekday"], "sum(share) AS weight")
    return weekdays_df.selectExpr(
        "weekday", "try_divide(weight, sum(weight) OVER ()) AS share"
    )


def sales_forecast(star: Star, cutoff: date, days: int = 28) -> DataFrame:
    """Return forecast and actual daily revenue from ``cutoff`` for each store with earlier sales.

    The forecast is the store's recent weekly revenue, seasonally adjusted and allocated to days by
    chain-wide weekday shares. A single store's daily data is too noisy to estimate seasonality.
    """
    start_date = literal(cutoff)
    end_date = literal(cutoff + timedelta(days - 1))
    daily_revenue_df = durable(
        aggregate(
            star.sales.filter(f"transaction_date <= {end_date}"),
            ["store_key", "transaction_date"],
            "sum(net_revenue) AS revenue",
        ).join(star.stores.select("store_key", "store_id"), "store_key")
    )
    history_df = (
        daily_revenue_df.selectExpr(
            "*", f"datediff({start_date}, transaction_date) AS age"
        )
        .filter("age > 0")
        .selectExpr("*", "(age - 1) div 7 AS weeks_back")
    )
    seasonal_factor = literal(_estimate_seasonal_factor(history_df, days))
    recent_revenue = f"greatest(sum(IF(weeks_back < {LEVEL_WEEKS}, revenue, 0)), 0)"
    weeks_open = f"least(max(weeks_back) + 1, {LEVEL_WEEKS})"
    levels_df = aggregate(
        history_df,
        ["store_key", "store_id"],
        f"double({recent_revenue}) / {weeks_open} AS per_week",
    )
    actuals_df = daily_revenue_df.filter(
        f"transaction_date >= {start_date}"
    ).selectExpr("store_key", "transaction_date AS forecast_date", "revenue")
    return (
        levels_df.selectExpr(
            "*", f"explode(sequence({start_date}, {end_date})) AS forecast_date"
        )
        .selectExpr("*", "weekday(forecast_date) AS weekday")
        .join(_estimate_weekly_seasonality(history_df), "weekday", "left")
        .join(actuals_df, ["store_key", "forecast_date"], "left")
        .selectExpr(
            "store_id",
            "forecast_date",
            "coalesce(revenue, 0) AS actual_net_revenue",
            f"per_week * {seasonal_factor} * coalesce(share, 0) AS forecast_net_revenue",
        )
    )
