"""Publish report tables for analysts and dashboards."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from tillstar.functions.literals import literal_list
from tillstar.operators.relational import aggregate_scalar, with_columns
from tillstar.reports.sales import summarise_days
from tillstar.reports.standard import STANDARD_REPORTS, ReportDates
from tillstar.schema import PERIOD_COLUMN, period_of
from tillstar.session import run_concurrently
from tillstar.sources import catalog
from tillstar.sources.warehouse import Warehouse

_DAILY_SUMMARY_DDL = (
    "time_key bigint, full_date date, day_name string, is_weekend boolean, "
    "total_transactions bigint, total_units_sold bigint, total_net_revenue decimal(22,2), "
    "total_gross_profit decimal(22,2), avg_discount_pct decimal(22,2), unique_customers bigint, "
    "active_stores bigint, new_lines bigint, last_sale_key bigint"
)


def publish_reports(
    warehouse: Warehouse, dates: ReportDates, database: str | None = None
) -> dict[str, DataFrame]:
    """Write the twelve standard reports as tables, replacing any previous versions.

    Each report is registered as a temp view of the same name and, if ``database`` is given, as a
    catalog table for other sessions. Readers see the old version until the new one is complete.
    """
    spark, star = warehouse.spark, warehouse.star()
    if database:
        catalog.create_database(spark, database, warehouse.root)

    def publish_report(name: str) -> DataFrame:
        report_df = STANDARD_REPORTS[name](star, dates)
        ddl = ", ".join(f"{column} {sql_type}" for column, sql_type in report_df.dtypes)
        table = warehouse.versioned(f"reports/{name}", ddl)
        table.replace(report_df)
        if database:
            catalog.register_external_table(
                spark, f"{database}.{name}", ddl, table.location()
            )
        published_df = table.read()
        published_df.createOrReplaceTempView(name)
        return published_df

    tables = run_concurrently(
        spark, [partial(publish_report, name) for name in STANDARD_REPORTS]
    )
    return dict(zip(STANDARD_REPORTS, tables, strict=True))


def refresh_daily_summary(warehouse: Warehouse) -> DataFrame:
    """Incrementally refresh the daily sales summary and return it.

    The highest sale key in the summary is the high-water mark. Only days with newer facts are
    recomputed, each from all its lines, so distinct counts stay exact and late-arriving lines
    update the correct day. ``new_lines`` counts each day's lines added since the previous refresh.
    """
    table = warehouse.versioned("daily_sales", _DAILY_SUMMARY_DDL)
    star, existing_df = warehouse.star(), table.read()
    high_water_mark = aggregate_scalar(existing_df, "max(last_sale_key)")
    if high_water_mark is None:
        is_new = day_filter = partition_filter = "true"
    else:
        is_new = f"sale_key > {high_water_mark}"
        new_sales_df = star.sales.filter(is_new).join(
            star.calendar, "time_key", "left_semi"
        )
        time_keys = aggregate_scalar(new_sales_df, "collect_set(time_key)")
        day_filter = (
            f"time_key IN ({literal_list(time_keys)})" if time_keys else "false"
        )
        partition_filter = (
            f"{PERIOD_COLUMN} IN ({', '.join(map(period_of, time_keys))})"
            if time_keys
            else "false"
        )

    recomputed_df = summarise_days(
        star.sales.filter(f"{partition_filter} AND {day_filter}"),
        star.calendar,
        f"count_if({is_new}) AS new_lines",
        "max(sale_key) AS last_sale_key",
    )
    unchanged_df = with_columns(
        existing_df.filter(f"NOT ({day_filter})"), new_lines="0L"
    )
    table.replace(recomputed_df.unionByName(unchanged_df))
    return table.read().drop("time_key", "last_sale_key")
