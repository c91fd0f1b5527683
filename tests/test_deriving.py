"""Tests for derived calendar rows, product prices and labels, store attributes and till lines."""

import math
from datetime import date, datetime
from decimal import Decimal

from tests.building import values
from tillstar.operators import calendar, master_data, till
from tillstar.schema import CALENDAR, PRODUCT_FEED, STORE_FEED, TILL_LINES


def test_empty_calendar_generates_full_date_range_with_attributes(build):
    days = values(
        calendar.generate_calendar_days(
            build.rows(CALENDAR), calendar.CALENDAR_END_DATE
        )
    )
    assert [key for key, *_ in days] == list(range(1, 2193))
    for _, full_date, *attributes in days:
        assert attributes == [
            f"{full_date:%A}",
            f"{full_date:%B}",
            full_date.month,
            math.ceil(full_date.month / 3),
            full_date.year,
            full_date.isoweekday() in (6, 7),
            False,
            full_date.isocalendar().week,
        ]


def test_calendar_extends_from_max_date_and_max_key(build):
    existing_df = build.rows(CALENDAR, {"time_key": 40}, {"time_key": 7})
    new_days_df = calendar.generate_calendar_days(existing_df, date(2025, 1, 4))
    assert values(new_days_df, "time_key", "day(full_date)") == [(41, 3), (42, 4)]
    assert calendar.generate_calendar_days(existing_df, date(2025, 1, 2)).isEmpty()
    assert calendar.generate_calendar_days(existing_df, date(2024, 1, 1)).isEmpty()


def test_price_is_cost_plus_markup(build):
    cost_margin_pairs = [
        (10.05, 50),
        (-2, 10),
        (math.nan, 10),
        (1, 1000),
        (99_999_999.99, 999.99),
    ]
    df = build.rows(
        PRODUCT_FEED, *({"unit_cost": c, "margin_pct": m} for c, m in cost_margin_pairs)
    )
    assert values(master_data.price_products(df), "computed_price") == [
        Decimal("15.08"),
        Decimal("-2.20"),
        None,
        None,
        Decimal("1099989999.89"),
    ]


def test_label_is_null_when_any_component_is_null(build):
    label_parts = {"brand": "acme", "style_word": "x-large", "category": "Hand Tools"}
    df = build.rows(
        PRODUCT_FEED, label_parts | {"price_tier": "Budget"}, {"style_word": None}
    )
    assert values(
        master_data.label_products(df), "product_label", "subcategory_label"
    ) == [
        ("acme X-Large Hand", "Hand Tools - Budget"),
        (None, "x - x"),
    ]


def test_online_stores_get_fixed_values_and_physical_stores_get_single_line_addresses(
    build,
):
    df = build.rows(
        STORE_FEED,
        {"store_id": "ECOM1", "is_active": False},
        {"store_id": "ecom2", "address": "1 Row\nTown", "square_footage": math.nan},
        {"store_id": None, "address": None},
    )
    conformed_df = master_data.conform_stores(df)
    assert values(
        conformed_df, "channel", "address", "square_footage", "is_active"
    ) == [
        ("E-commerce", "Online", 0, True),
        ("POS", "1 Row, Town", None, True),
        ("POS", None, 1, True),
    ]


def test_amounts_are_rounded_at_each_step(build):
    products_df = build.star(
        products=[{"unit_price": 19.99, "margin_pct": 40}]
    ).products
    lines_df = build.rows(
        TILL_LINES,
        {"quantity": 3, "discount_pct": 15},
        {"quantity": -3, "discount_pct": 15},
        {"discount_pct": None},
        {"product_id": "P9"},
    )
    priced_df = till.add_amounts(lines_df, products_df).orderBy("line_id")
    assert values(priced_df, "discount_amount", "net_revenue", "gross_profit") == [
        (Decimal("9.00"), Decimal("50.97"), Decimal("20.39")),
        (Decimal("-9.00"), Decimal("-50.97"), Decimal("-20.39")),
        (None, None, None),
    ]


def test_date_outside_calendar_uses_fallback_key_when_provided(build):
    timestamps = [datetime(2025, 1, 5, 23, 59), datetime(2019, 1, 1), None]
    lines_df = build.rows(TILL_LINES, *({"sold_at": ts} for ts in timestamps))
    calendar_df = build.star().calendar
    for fallback_key in (None, 1):
        result_df = till.add_time_key(lines_df, calendar_df, fallback_key).orderBy(
            "line_id"
        )
        expected = [(5, True), (fallback_key, False), (fallback_key, False)]
        assert values(result_df, "time_key", "in_calendar") == expected


def test_sales_feed_keeps_first_valid_line_per_receipt_and_product(build):
    lines_df = build.rows(
        TILL_LINES,
        {"store_id": "S9"},
        {"quantity": 2, "customer_no": None},
        {"line_id": 2, "quantity": 2, "customer_no": None},
        {"quantity": 5},
        {"receipt_no": None},
    )
    feed_df = till.to_sales_feed(lines_df, build.star())
    assert values(feed_df, "line_id", "transaction_id", "customer_id", "quantity") == [
        (2, "TXN2025010100000001", None, 2)
    ]
