"""Generate and clean rows of the calendar dimension."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from tillstar.functions.dates import parse_date_prefix
from tillstar.functions.literals import literal
from tillstar.operators.relational import keep_first, with_columns

# Default calendar date range for a new warehouse.
CALENDAR_START_DATE = date(2020, 1, 1)
CALENDAR_END_DATE = date(2025, 12, 31)
DEFAULT_CALENDAR_DAYS = (CALENDAR_END_DATE - CALENDAR_START_DATE).days + 1


def generate_calendar_days(
    calendar_df: DataFrame, end_date: date, start_date: date = CALENDAR_START_DATE
) -> DataFrame:
    """Generate the rows that extend a calendar through ``end_date``, continuing its key sequence.

    An empty calendar begins on ``start_date`` with key 1. Weeks are ISO weeks, so the first days of
    January can fall in week 52 or 53. ``is_holiday`` is always false.
    """
    watermark_df = calendar_df.selectExpr(
        f"coalesce(max(full_date), date_sub({literal(start_date)}, 1)) AS last_date",
        "coalesce(max(time_key), 0) AS last_key",
    )
    missing_days = f"datediff({literal(end_date)}, last_date)"
    return (
        watermark_df.selectExpr(
            "*",
            f"explode(IF({missing_days} > 0, sequence(1, {missing_days}), NULL)) AS step",
        )
        .selectExpr(
            "last_key + step AS time_key", "date_add(last_date, step) AS full_date"
        )
        .selectExpr(
            "time_key",
            "full_date",
            "date_format(full_date, 'EEEE') AS day_name",
            "date_format(full_date, 'MMMM') AS month_name",
            "month(full_date) AS month_num",
            "quarter(full_date) AS quarter",
            "year(full_date) AS year",
            "weekday(full_date) >= 5 AS is_weekend",
            "false AS is_holiday",
            "weekofyear(full_date) AS week_of_year",
        )
    )


def clean_calendar(df: DataFrame) -> DataFrame:
    """Keep the first row per parseable ``full_date`` and renumber ``time_key`` in date order.

    Other columns are not validated. Rows are deduplicated first, so the unpartitioned window
    processes only one row per day regardless of input size.
    """
    parsed_df = with_columns(df, full_date=parse_date_prefix("full_date")).filter(
        "full_date IS NOT NULL"
    )
    deduplicated_df = keep_first(parsed_df, ["full_date"], "arrival_seq")
    return with_columns(
        deduplicated_df, time_key="bigint(row_number() OVER (ORDER BY full_date))"
    )
