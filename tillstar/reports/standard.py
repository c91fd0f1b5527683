"""Registry of the twelve standard reports by name, for jobs that run any or all of them."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from tillstar.reports import sales
from tillstar.star import Star


@dataclass(frozen=True)
class ReportDates:
    """The as-of date for recency, the reporting date range, and the daily summary date."""

    as_of: date
    start: date
    end: date
    day: date


STANDARD_REPORTS: dict[str, Callable[[Star, ReportDates], DataFrame]] = {
    "revenue_by_store": lambda star, dates: sales.revenue_by_store(star),
    "monthly_trends": lambda star, dates: sales.monthly_trends(star),
    "top_products": lambda star, dates: sales.top_products(star),
    "promotion_impact": lambda star, dates: sales.promotion_impact(star),
    "customer_status": lambda star, dates: sales.customer_status(star, dates.as_of),
    "category_channel_mix": lambda star, dates: sales.category_channel_mix(star),
    "weekend_vs_weekday": lambda star, dates: sales.weekend_vs_weekday(star),
    "store_revenue_summary": lambda star, dates: sales.store_revenue_summary(
        star, dates.start, dates.end
    ),
    "rfm_segments": lambda star, dates: sales.rfm_segments(star, dates.as_of),
    "daily_summary": lambda star, dates: sales.daily_summary(star, dates.day),
    "category_performance": lambda star, dates: sales.category_performance(star),
    "channel_comparison": lambda star, dates: sales.channel_comparison(
        star, dates.start, dates.end
    ),
}


def register_views(star: Star, dates: ReportDates) -> None:
    """Register each standard report as a lazily evaluated temporary view of the same name."""
    for name, build_report in STANDARD_REPORTS.items():
        build_report(star, dates).createOrReplaceTempView(name)
