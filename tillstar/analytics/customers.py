"""Customer analytics: cohort retention, RFM segment migration and identity resolution."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from tillstar.functions.contacts import normalize_email, normalize_phone
from tillstar.functions.dates import month_start
from tillstar.functions.literals import literal
from tillstar.functions.numbers import money_sum, percent
from tillstar.functions.segments import rfm_segment
from tillstar.operators.components import connected_components
from tillstar.operators.relational import aggregate, aggregate_skew_safe
from tillstar.sources.scratch import durable
from tillstar.star import Star


def cohort_retention(star: Star) -> DataFrame:
    """Return monthly active customers, revenue and retention for each first-purchase cohort.

    Sales are pre-aggregated to one row per customer and month, which bounds the partition size of
    both window functions.
    """
    customer_months_df = aggregate(
        star.sales,
        ["customer_key", f"{month_start('transaction_date')} AS month"],
        "sum(net_revenue) AS revenue",
    ).selectExpr("*", "min(month) OVER (PARTITION BY customer_key) AS cohort_month")
    cohorts_df = aggregate(
        customer_months_df.join(star.customers.select("customer_key"), "customer_key"),
        ["cohort_month", "month"],
        "count(*) AS active_customers",
        f"{money_sum('revenue')} AS net_revenue",
    ).selectExpr(
        "*", "max(active_customers) OVER (PARTITION BY cohort_month) AS cohort_size"
    )
    return cohorts_df.selectExpr(
        "cohort_month",
        "int(months_between(month, cohort_month)) AS months_since",
        "cohort_size",
        "active_customers",
        "net_revenue",
        f"{percent('active_customers', 'cohort_size')} AS retention_pct",
    )


def rfm_migration(star: Star, start_date: date, end_date: date) -> DataFrame:
    """Return the customer count and period revenue for each RFM transition between two dates.

    A customer's segment at each date is based only on sales before that date. Both segments are
    computed in a single pass.
    """
    is_before_start = f"transaction_date < {literal(start_date)}"
    baskets_df = aggregate(
        star.sales.filter(f"transaction_date < {literal(end_date)}"),
        ["customer_key", "transaction_id"],
        f"max(IF({is_before_start}, transaction_date, NULL)) AS day_then",
        f"sum(IF({is_before_start}, net_revenue, 0)) AS spend_then",
        "max(transaction_date) AS day_now",
        "sum(net_revenue) AS spend_now",
    )

    def build_segment_expr(as_of: date, suffix: str) -> str:
        recency_expr = f"datediff({literal(as_of)}, max(day_{suffix}))"
        return rfm_segment(recency_expr, f"count(day_{suffix})", f"sum(spend_{suffix})")

    segments_df = aggregate(
        baskets_df,
        ["customer_key"],
        f"IF(count(day_then) = 0, 'None', {build_segment_expr(start_date, 'then')}) AS from_segment",
        f"{build_segment_expr(end_date, 'now')} AS to_segment",
        "sum(spend_now) - sum(spend_then) AS spend_between",
    )
    return aggregate(
        segments_df.join(star.customers.select("customer_key"), "customer_key"),
        ["from_segment", "to_segment"],
        "count(*) AS customers",
        f"{money_sum('spend_between')} AS period_net_revenue",
    )


def build_account_links(customers_df: DataFrame) -> DataFrame:
    """Return edges between accounts that share an email address or phone number.

    Each account is linked only to the lowest customer key sharing the contact. This yields the
    same connected components as linking all pairs, but with one edge per account and contact,
    regardless of how many accounts share it.
    """
    contacts_expr = f"array({normalize_email('email')}, {normalize_phone('phone')})"
    contacts_df = customers_df.selectExpr(
        "customer_key", f"explode({contacts_expr}) AS contact"
    ).filter("contact IS NOT NULL")
    shared_contacts_df = aggregate_skew_safe(
        contacts_df, ["contact"], "min(customer_key) AS lowest", "count(*) AS accounts"
    ).filter("accounts > 1")
    return contacts_df.join(shared_contacts_df, "contact").select(
        "customer_key", "lowest"
    )


def identity_groups(star: Star) -> DataFrame:
    """Assign each account to a group of accounts transitively connected by shared contacts."""
    components_df = connected_components(build_account_links(star.customers))
    revenue_df = aggregate(star.sales, ["customer_key"], "sum(net_revenue) AS revenue")
    accounts_df = durable(
        star.customers.join(
            components_df.withColumnRenamed("node", "customer_key"),
            "customer_key",
            "left",
        )
        .join(revenue_df, "customer_key", "left")
        .selectExpr("customer_id", "coalesce(root, customer_key) AS root", "revenue")
    )
    groups_df = aggregate_skew_safe(
        accounts_df,
        ["root"],
        "min(customer_id) AS group_id",
        "count(*) AS group_size",
        f"{money_sum('revenue')} AS group_net_revenue",
    )
    return accounts_df.join(groups_df, "root").drop("root", "revenue")
