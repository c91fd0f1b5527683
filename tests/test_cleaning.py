"""Tests for feed cleaning and schema conformance. All invalid values are synthetic."""

import logging
import math
from datetime import date
from decimal import Decimal

import pytest

from tests.building import values
from tillstar.operators import calendar, cleaning, dimensions
from tillstar.schema import CUSTOMER_FEED, PRODUCT_FEED, SALES_FEED, STORE_FEED


def get_rejection_reasons(df, feed, star=None, **options) -> dict:
    return dict(
        values(cleaning.rejected(df, feed, star, **options), "arrival_seq", "reason")
    )


def test_deduplicates_customers_and_fills_missing_contacts(build):
    df = build.rows(
        CUSTOMER_FEED,
        {"email": ""},
        {"email": None},
        {"customer_id": "C1", "first_name": None, "loyalty_tier": "tin"},
        {"is_active": False},
    )
    cleaned_df = cleaning.clean(df, CUSTOMER_FEED).orderBy("arrival_seq")
    assert values(cleaned_df, "customer_id", "email", "phone") == [
        ("C1", "", "000-000-0000"),
        ("C2", "unknown@example.com", "000-000-0000"),
        ("C4", "unknown@example.com", "000-000-0000"),
    ]
    stats_df = cleaning.cleaning_stats(df, CUSTOMER_FEED)
    assert values(stats_df) == [("customer_feed", 4, 3, 1, 1, 0)]


def test_drops_key_when_first_occurrence_is_invalid(build):
    df = build.rows(
        CUSTOMER_FEED,
        {"arrival_seq": 9, "customer_id": "C1"},
        {"arrival_seq": 5, "customer_id": "C1", "loyalty_tier": "Gold"},
    )
    assert cleaning.clean(df, CUSTOMER_FEED).isEmpty()
    assert get_rejection_reasons(df, CUSTOMER_FEED) == {
        5: "loyalty_tier",
        9: "duplicate",
    }


def test_null_ids_are_duplicates_but_padded_ids_are_distinct(build):
    ids = [None, None, "C1", "C1 ", "c1"]
    df = build.rows(
        CUSTOMER_FEED, *({"customer_id": customer_id} for customer_id in ids)
    )
    assert get_rejection_reasons(df, CUSTOMER_FEED) == {2: "duplicate"}
    assert get_rejection_reasons(df, CUSTOMER_FEED, must_fit=True) == {
        1: "does_not_fit",
        2: "duplicate",
    }


def test_products_require_valid_positive_prices(build):
    df = build.rows(
        PRODUCT_FEED,
        {"unit_cost": 0},
        {"unit_cost": None},
        {"unit_price": math.nan},
        {"margin_pct": -1, "introduced_date": "soon"},
        {"introduced_date": "soon"},
        {"margin_pct": 0, "category": "Toys", "subcategory": None, "supplier_id": None},
    )
    assert get_rejection_reasons(df, PRODUCT_FEED) == {
        1: "unit_cost",
        2: "unit_cost",
        3: "unit_price",
        4: "margin_pct",
        5: "introduced_date",
    }
    cleaned_df = cleaning.clean(df, PRODUCT_FEED)
    assert values(cleaned_df, "subcategory", "supplier_id") == [("Toys", "SUPP0000")]


def test_fills_missing_store_address_and_square_footage(build):
    df = build.rows(
        STORE_FEED,
        {"address": None, "square_footage": math.nan},
        {"store_type": "kiosk", "channel": "Fax"},
        {"channel": None},
    )
    cleaned_df = cleaning.clean(df, STORE_FEED)
    assert values(cleaned_df, "address", "square_footage") == [("Unknown Address", 0)]
    assert get_rejection_reasons(df, STORE_FEED) == {2: "store_type", 3: "channel"}


def test_sales_rules_reject_only_invalid_rows(build):
    invalid_rows_by_reason = {
        "customer_id": {"customer_id": "c1"},
        "product_id": {"product_id": None},
        "store_id": {"store_id": "S9"},
        "time_key": {"time_key": 999},
        "quantity": {"quantity": 0},
        "unit_price": {"unit_price": math.nan},
        "net_revenue": {"net_revenue": None},
        "gross_profit": {"gross_profit": -0.01},
        "discount_pct": {"discount_pct": -1},
        "return_quantity": {"return_quantity": -1},
        "returns_exceed_quantity": {"return_quantity": 2},
        "source_system": {"source_system": "pos"},
        "transaction_date": {"transaction_date": "2025-02-30"},
    }
    valid_rows = [
        {"net_revenue": 0},
        {"return_quantity": 1},
        {"discount_pct": 150},
        {"transaction_id": None, "discount_amount": math.nan},
    ]
    df = build.rows(SALES_FEED, *invalid_rows_by_reason.values(), *valid_rows)
    star = build.star()
    assert get_rejection_reasons(df, SALES_FEED, star) == dict(
        enumerate(invalid_rows_by_reason, 1)
    )
    cleaned_df = cleaning.clean(df, SALES_FEED, star).orderBy("arrival_seq")
    assert values(cleaned_df, "arrival_seq", "discount_amount") == [
        (14, 0),
        (15, 0),
        (16, 0),
        (17, None),
    ]


def test_duplicate_dimension_id_does_not_fan_out_sales_rows(build):
    star = build.star(customers=[{"customer_id": "C1"}, {"customer_id": "C1"}])
    df = build.rows(SALES_FEED, {}, {"quantity": 0})
    stats_df = cleaning.cleaning_stats(df, SALES_FEED, star)
    assert values(stats_df) == [("sales_feed", 2, 1, 1, 0, 1)]


def test_numeric_range_is_checked_after_rounding(build):
    costs = [2.675, 99_999_999.994, 99_999_999.995, math.inf]
    df = build.rows(PRODUCT_FEED, *({"unit_cost": cost} for cost in costs))
    validated_df = dimensions.deduplicate_and_validate(df, PRODUCT_FEED).orderBy(
        "arrival_seq"
    )
    assert values(validated_df, "unit_cost", "reason") == [
        (Decimal("2.68"), None),
        (Decimal("99999999.99"), None),
        (None, "does_not_fit"),
        (None, "does_not_fit"),
    ]
    areas = [-0.4, 2.5, 4_294_967_295.4, -0.5, 4_294_967_295.5]
    df = build.rows(STORE_FEED, *({"square_footage": area} for area in areas))
    validated_df = dimensions.deduplicate_and_validate(df, STORE_FEED).filter(
        "reason IS NULL"
    )
    assert sorted(values(validated_df, "square_footage")) == [0, 3, 4_294_967_295]


def test_length_limits_count_characters_not_bytes(build):
    df = build.rows(CUSTOMER_FEED, {"city": "🏠" * 100}, {"city": "x" * 101})
    assert get_rejection_reasons(df, CUSTOMER_FEED, must_fit=True) == {
        2: "does_not_fit"
    }


def test_missing_optional_columns_use_defaults(build):
    df = build.rows(CUSTOMER_FEED, {}).drop(
        "loyalty_tier", "country", "is_active", "phone"
    )
    cleaned_df = cleaning.clean(df, CUSTOMER_FEED)
    assert values(cleaned_df, "loyalty_tier", "country", "is_active", "phone") == [
        ("bronze", "USA", True, "000-000-0000")
    ]
    with pytest.raises(ValueError, match="lacks required columns: city"):
        cleaning.clean(df.drop("city"), CUSTOMER_FEED)


def test_require_parseable_dates_raises_on_malformed_date(build):
    cleaning.require_parseable_dates(
        build.rows(STORE_FEED, {}, {"opening_date": None}), STORE_FEED
    )
    malformed_df = build.rows(STORE_FEED, {"opening_date": "junk"})
    with pytest.raises(ValueError, match="unreadable opening_date: 'junk'"):
        cleaning.require_parseable_dates(malformed_df, STORE_FEED)


def test_counts_are_returned_and_logged(build, caplog):
    df = build.rows(STORE_FEED, {}, {"store_id": "S1"}, {})
    with caplog.at_level(logging.INFO, "tillstar"):
        cleaned_df, counts = cleaning.materialize_with_counts(
            "stores", df, cleaning.clean(df, STORE_FEED)
        )
    assert (counts.original, counts.cleaned, counts.removed) == (
        3,
        cleaned_df.count(),
        1,
    )
    assert "stores: 3 original, 2 cleaned, 1 removed" in caplog.text


def test_calendar_keeps_first_row_per_date_and_reassigns_keys(spark):
    df = spark.sql("""VALUES (1, '2020-01-03', 7, 'a'), (2, '2020-01-01 08:00', 8, 'b'),
                  (3, '2020-01-01', 9, 'c'), (4, 'junk', 1, 'd'), (5, NULL, 2, 'e')
           AS t(arrival_seq, full_date, time_key, day_name)""")
    calendar_df = calendar.clean_calendar(df)
    assert sorted(values(calendar_df, "time_key", "full_date", "day_name")) == [
        (1, date(2020, 1, 1), "b"),
        (2, date(2020, 1, 3), "a"),
    ]
