"""Transform raw till lines into priced sales lines."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillstar.functions.literals import literal
from tillstar.functions.numbers import to_money
from tillstar.functions.text import format_business_id
from tillstar.operators.keys import build_key_map
from tillstar.operators.relational import keep_first, with_columns
from tillstar.schema import CALENDAR, PRODUCTS, SALES_FEED, STORES
from tillstar.star import Star

_SALE_DATE = "CAST(sold_at AS DATE)"

# A sale timestamp later than the upload timestamp means the till's clock is wrong.
SOLD_AFTER_UPLOAD = "sold_at > received_at"


def deduplicate_lines(till_lines: DataFrame, *columns: str) -> DataFrame:
    """Select ``line_id`` and the given columns, and deduplicate. Duplicates are exact copies."""
    return till_lines.selectExpr("line_id", *columns).distinct()


def add_business_ids(lines: DataFrame) -> DataFrame:
    """Add ``transaction_id`` from sale date and receipt, and ``customer_id`` from the loyalty card."""
    return with_columns(
        lines,
        transaction_id=format_business_id("transaction", "receipt_no", day=_SALE_DATE),
        customer_id=format_business_id("customer", "customer_no"),
    )


def add_time_key(
    lines: DataFrame, calendar: DataFrame, fallback_key: int | None = None
) -> DataFrame:
    """Add ``transaction_date``, its ``time_key`` and an ``in_calendar`` flag.

    Dates outside the calendar get ``fallback_key``. Without a fallback the key is null, so the load
    rejects the line rather than assigning it to the wrong date.
    """
    date_keys = build_key_map(calendar, CALENDAR).withColumnRenamed(
        "full_date", "transaction_date"
    )
    joined_df = with_columns(lines, transaction_date=_SALE_DATE).join(
        date_keys, "transaction_date", "left"
    )
    return with_columns(
        joined_df,
        in_calendar="time_key IS NOT NULL",
        time_key=f"coalesce(time_key, {literal(fallback_key)})",
    )


def add_source_system(lines: DataFrame, stores: DataFrame) -> DataFrame:
    """Add the channel of the line's store as ``source_system``; null for an unknown store."""
    channels = build_key_map(stores, STORES, "channel").selectExpr(
        "store_id", "channel AS source_system"
    )
    return lines.join(channels, "store_id", "left")


def add_amounts(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Calculate line amounts from product prices, dropping lines with unknown products.

    Discount, net revenue and gross profit are each rounded to cents before the next is calculated,
    so that a line's amounts reconcile. Product returns do not affect these amounts.
    """
    prices = build_key_map(products, PRODUCTS, "unit_price", "margin_pct").drop(
        PRODUCTS.key
    )
    return (
        lines.join(prices, "product_id")
        .selectExpr(
            "*",
            f"{to_money('unit_price * quantity * discount_pct * 0.01')} AS discount_amount",
        )
        .selectExpr(
            "*", f"{to_money('unit_price * quantity - discount_amount')} AS net_revenue"
        )
        .selectExpr(
            "*", f"{to_money('net_revenue * margin_pct * 0.01')} AS gross_profit"
        )
        .drop("margin_pct")
    )


def with_drop_reason(till_lines: DataFrame, star: Star) -> DataFrame:
    """Add ``drop_reason``: the first check that a till line fails, or null if it passes them all."""
    for table in (STORES, PRODUCTS):
        key_map = build_key_map(star.table(table), table)
        till_lines = till_lines.join(key_map, list(table.business_key), "left")
    reason_expr = f"""CASE WHEN sold_at IS NULL OR receipt_no IS NULL THEN 'incomplete'
                      WHEN {SOLD_AFTER_UPLOAD} THEN 'sold_after_upload'
                      WHEN store_key IS NULL THEN 'unknown_store'
                      WHEN product_key IS NULL THEN 'unknown_product' END"""
    return with_columns(till_lines, drop_reason=reason_expr).drop(
        STORES.key, PRODUCTS.key
    )


def to_sales_feed(
    till_lines: DataFrame, star: Star, fallback_key: int | None = None
) -> DataFrame:
    """Build the sales feed, keeping the lowest ``line_id`` per transaction and product.

    Lines with a missing timestamp or receipt, or an unknown store or product, are dropped. All
    other validation is left to the load, which uses ``line_id`` as the arrival order.
    """
    complete_df = add_source_system(add_business_ids(till_lines), star.stores).filter(
        "sold_at IS NOT NULL AND receipt_no IS NOT NULL AND source_system IS NOT NULL"
    )
    deduplicated_df = keep_first(complete_df, SALES_FEED.key, "line_id")
    priced_df = add_time_key(
        add_amounts(deduplicated_df, star.products), star.calendar, fallback_key
    )
    return priced_df.selectExpr(
        "line_id", *(field.name for field in SALES_FEED.stored_fields)
    )
