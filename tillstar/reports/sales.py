"""Sales reports.

Transaction and customer counts are exact distinct counts per group, so they are not additive
across rows. Returns are not deducted from units or revenue. Reports that group by a dimension key
aggregate the facts before joining, so a hot key contributes only one row to the join. Dimensions
have no broadcast hints; Spark chooses the join strategy based on their size.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.literals import literal, literal_list
from tillstar.functions.measures import (
    AVG_BASKET,
    AVG_DISCOUNT,
    PROFIT_MARGIN,
    RETURN_RATE,
    REVENUE,
    TOTAL_COLUMNS,
    TOTALS,
    UNIQUE_CUSTOMERS,
)
from tillstar.functions.numbers import percent, ratio
from tillstar.functions.segments import activity_status, rfm_segment
from tillstar.operators.relational import aggregate, broadcast_if_small
from tillstar.schema import CHANNELS, CUSTOMERS, PRODUCTS, Table
from tillstar.star import Star

_CUSTOMER_NAME = "concat(first_name, ' ', last_name) AS customer_name"


def _with_report_name(title: str, report: DataFrame) -> DataFrame:
    return report.selectExpr(f"{literal(title)} AS report_name", "*")


def _order_by_revenue(report: DataFrame, *tiebreakers: str) -> DataFrame:
    return report.orderBy(F.desc("total_net_revenue"), *tiebreakers)


def _filter_to_top_members(star: Star, table: Table, count: int) -> DataFrame:
    """Return the sales lines of the top ``count`` dimension members by revenue.

    Ranking needs only sums, which are partially aggregated before the shuffle. Selecting the top
    members first avoids the much larger shuffle needed to count distinct transactions for all.
    """
    members = star.table(table).select(table.key, *table.business_key)
    revenue = aggregate(star.sales, [table.key], REVENUE).join(members, table.key)
    top_keys = (
        _order_by_revenue(revenue, *table.business_key).limit(count).select(table.key)
    )
    return star.sales.join(broadcast_if_small(top_keys, count), table.key, "left_semi")


def _store_totals(sales: DataFrame, stores: DataFrame) -> DataFrame:
    report = (
        aggregate(sales, ["store_key"], *TOTALS)
        .join(stores, "store_key")
        .selectExpr(
            "store_id",
            "store_name",
            "store_type",
            "channel",
            "region",
            *TOTAL_COLUMNS,
            PROFIT_MARGIN,
            AVG_BASKET,
        )
    )
    return _order_by_revenue(report, "store_id")


def revenue_by_store(star: Star) -> DataFrame:
    """Return totals, margin and average basket per store with sales, highest revenue first."""
    return _with_report_name("Revenue by Store", _store_totals(star.sales, star.stores))


def store_revenue_summary(star: Star, start: date, end: date) -> DataFrame:
    """Return the ``revenue_by_store`` metrics from ``start`` to ``end``, inclusive."""
    return _store_totals(star.sales_between(start, end), star.stores)


def monthly_trends(star: Star) -> DataFrame:
    """Return monthly totals, newest first, with growth over the last prior month that had sales."""
    # Each month is labelled with the minimum month_name among its days with sales. min() on a
    # string would force a sort-based aggregation of all lines, so aggregate the name's rank instead
    # and join the name back afterwards.
    name_rank = (
        "row_number() OVER (PARTITION BY year, month_num ORDER BY month_name, time_key)"
    )
    ranked_days = star.calendar.selectExpr("*", f"{name_rank} AS name_rank")
    monthly_totals = aggregate(
        star.sales.join(ranked_days, "time_key"),
        ["year", "month_num"],
        *TOTALS,
        AVG_DISCOUNT,
        "min(name_rank) AS name_rank",
    ).join(ranked_days, ["year", "month_num", "name_rank"])
    report = monthly_totals.selectExpr(
        "*", "lag(total_net_revenue) OVER (ORDER BY year, month_num) AS revenue_before"
    ).selectExpr(
        "year",
        "month_name",
        "month_num",
        *TOTAL_COLUMNS,
        "avg_discount_pct",
        f"{percent('total_net_revenue - revenue_before', 'revenue_before')} AS mom_growth_pct",
    )
    return _with_report_name(
        "Monthly Sales Trends", report.orderBy(F.desc("year"), F.desc("month_num"))
    )


def top_products(star: Star, count: int = 10) -> DataFrame:
    """Return the top products by revenue with margin and return rate, breaking ties by ID."""
    top_product_sales = _filter_to_top_members(star, PRODUCTS, count)
    totals = aggregate(top_product_sales, ["product_key"], *TOTALS, RETURN_RATE)
    report = star.products.join(
        broadcast_if_small(totals, count), "product_key"
    ).selectExpr(
        "product_id",
        "product_name",
        "category",
        "brand",
        "total_transactions AS transaction_count",
        "total_units_sold",
        "total_net_revenue",
        "total_gross_profit",
        PROFIT_MARGIN,
        "return_rate_pct",
    )
    return _with_report_name(
        f"Top {count} Products", _order_by_revenue(report, "product_id").limit(count)
    )


def promotion_impact(star: Star) -> DataFrame:
    """Compare discounted and full-price lines. A transaction with both counts in both rows."""
    status = "IF(discount_pct > 0, 'Promoted', 'Non-Promoted') AS promotion_status"
    totals = aggregate(star.sales, [status], *TOTALS, AVG_DISCOUNT)
    report = totals.selectExpr("*", AVG_BASKET, PROFIT_MARGIN)
    return _with_report_name(
        "Promotion Impact", _order_by_revenue(report, "promotion_status")
    )


def compute_rfm_metrics(sales: DataFrame, as_of: date | None = None) -> DataFrame:
    """Compute recency, frequency and monetary value per customer key.

    Recency is measured relative to ``as_of`` (default: today). Sales are not filtered by that date.
    """
    as_of = as_of or date.today()
    return aggregate(
        sales,
        ["customer_key"],
        "count(DISTINCT transaction_id) AS frequency",
        "sum(net_revenue) AS monetary",
        "max(transaction_date) AS last_purchase_date",
        f"datediff({literal(as_of)}, max(transaction_date)) AS recency_days",
    )


def customer_status(
    star: Star, as_of: date | None = None, count: int = 20
) -> DataFrame:
    """Return the top customers by spend with their activity status, breaking ties by ID."""
    rfm_metrics = compute_rfm_metrics(
        _filter_to_top_members(star, CUSTOMERS, count), as_of
    )
    report = star.customers.join(
        broadcast_if_small(rfm_metrics, count), "customer_key"
    ).selectExpr(
        "customer_id",
        _CUSTOMER_NAME,
        "loyalty_tier",
        "region",
        "age_group",
        "frequency",
        "monetary AS monetary_value",
        f"{ratio('monetary', 'frequency')} AS avg_basket_value",
        "last_purchase_date",
        "recency_days AS days_since_last_purchase",
        f"{activity_status('recency_days')} AS customer_status",
    )
    ranked = report.orderBy(F.desc("monetary_value"), "customer_id").limit(count)
    return _with_report_name("Customer RFM Analysis", ranked)


def rfm_segments(star: Star, as_of: date | None = None) -> DataFrame:
    """Return the RFM segment of every customer with purchases, highest spend first."""
    return (
        compute_rfm_metrics(star.sales, as_of)
        .join(star.customers, "customer_key")
        .selectExpr(
            "customer_id",
            _CUSTOMER_NAME,
            "loyalty_tier",
            "frequency",
            "monetary",
            "recency_days",
            "last_purchase_date",
            f"{rfm_segment('recency_days', 'frequency', 'monetary')} AS rfm_segment",
        )
        .orderBy(F.desc("monetary"), "customer_id")
    )


def category_channel_mix(star: Star) -> DataFrame:
    """Return totals by category and store channel, with each row's revenue share of both."""
    enriched_sales = star.sales.join(star.products, "product_key").join(
        star.stores, "store_key"
    )
    totals = aggregate(enriched_sales, ["category", "channel"], *TOTALS)
    share_exprs = [
        percent(
            "total_net_revenue", f"sum(total_net_revenue) OVER (PARTITION BY {column})"
        )
        + f" AS {column}_share_pct"
        for column in ("category", "channel")
    ]
    channel_order = F.expr(
        f"array_position(array({literal_list(CHANNELS)}, channel), channel)"
    )
    report = totals.selectExpr("*", *share_exprs).orderBy(
        "category", channel_order, "channel"
    )
    return _with_report_name("Revenue by Category × Channel", report)


def weekend_vs_weekday(star: Star) -> DataFrame:
    """Return totals by day of the week, labelled as weekend or weekday."""
    totals = aggregate(
        star.sales.join(star.calendar, "time_key"),
        ["is_weekend", "day_name"],
        *TOTALS,
        AVG_DISCOUNT,
    )
    report = totals.selectExpr(
        "IF(is_weekend, 'Weekend', 'Weekday') AS day_type",
        "day_name",
        *TOTAL_COLUMNS,
        AVG_BASKET,
        "avg_discount_pct",
    )
    return _with_report_name(
        "Weekend vs Weekday", report.orderBy("day_type", "day_name")
    )


def summarise_days(
    sales: DataFrame, calendar: DataFrame, *extra_aggs: str
) -> DataFrame:
    """Return one row of totals per calendar day with sales, with any ``extra_aggs`` appended."""
    daily_totals = aggregate(
        sales,
        ["time_key"],
        *TOTALS,
        AVG_DISCOUNT,
        UNIQUE_CUSTOMERS,
        "count(DISTINCT store_key) AS active_stores",
        *extra_aggs,
    )
    date_attributes = calendar.select("time_key", "full_date", "day_name", "is_weekend")
    return date_attributes.join(daily_totals, "time_key")


def daily_summary(star: Star, day: date) -> DataFrame:
    """Return one day's totals with distinct customer and store counts; empty if it had no sales."""
    return summarise_days(star.sales_between(day, day), star.calendar).drop("time_key")


def category_performance(star: Star) -> DataFrame:
    """Return product count, totals, margin and return rate per subcategory.

    Subcategories without sales sort last, with zero transactions and null sales measures.
    """
    group_key = "struct(category, subcategory) AS shelf"
    enriched_sales = star.sales.join(star.products, "product_key")
    totals = aggregate(
        enriched_sales, ["category", "subcategory"], *TOTALS, RETURN_RATE
    )
    report = (
        aggregate(star.products, [group_key], "count(*) AS total_products")
        .join(
            totals.selectExpr(group_key, *TOTAL_COLUMNS, "return_rate_pct"),
            "shelf",
            "left",
        )
        .selectExpr(
            "shelf.*",
            "total_products",
            "coalesce(total_transactions, 0) AS total_transactions",
            "total_units_sold",
            "total_net_revenue",
            "total_gross_profit",
            PROFIT_MARGIN,
            "return_rate_pct",
        )
    )
    return _order_by_revenue(report, "category", "subcategory")


def channel_comparison(star: Star, start: date, end: date) -> DataFrame:
    """Compare sales by store channel from ``start`` to ``end``, inclusive."""
    totals = aggregate(
        star.sales_between(start, end).join(star.stores, "store_key"),
        ["channel"],
        "count(DISTINCT store_key) AS total_stores",
        *TOTALS,
        AVG_DISCOUNT,
        UNIQUE_CUSTOMERS,
    )
    report = totals.selectExpr(
        "channel",
        "total_stores",
        *TOTAL_COLUMNS,
        AVG_BASKET,
        "avg_discount_pct",
        "unique_customers",
    )
    return _order_by_revenue(report, "channel")


def monthly_channel_categories(star: Star) -> DataFrame:
    """Return totals, unique customers and margin by month, store channel and product category."""
    enriched_sales = (
        star.sales.join(star.products, "product_key")
        .join(star.stores, "store_key")
        .join(star.calendar, "time_key")
    )
    totals = aggregate(
        enriched_sales,
        ["year", "month_num", "channel", "category"],
        *TOTALS,
        UNIQUE_CUSTOMERS,
    )
    return totals.selectExpr("*", PROFIT_MARGIN)
