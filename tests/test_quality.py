"""Tests for the data quality checks, using synthetic invalid rows and empty inputs."""

import math

from tests.building import values
from tillstar.quality import feeds, integrity, reconciliation
from tillstar.schema import CUSTOMER_FEED, PRODUCT_FEED, SALES_FEED, STORES


def test_null_and_nan_count_as_missing_but_empty_string_does_not(build):
    feed_df = build.rows(
        PRODUCT_FEED, {"unit_cost": math.nan, "brand": ""}, {"unit_cost": None}
    )
    report_df = feeds.missing_values(feed_df, PRODUCT_FEED).filter("violations > 0")
    assert values(report_df) == [("product_feed", "unit_cost", 2, 2)]


def test_empty_feed_reports_zero_counts(build):
    empty_df = build.rows(SALES_FEED)
    star = build.star()
    missing_df = feeds.missing_values(empty_df, SALES_FEED)
    assert values(missing_df, "rows_checked", "violations") == [(0, 0)] * 14
    orphans_df = integrity.count_orphans(
        "sales_feed", empty_df, integrity.FEED_FOREIGN_KEYS, star
    )
    assert (
        values(orphans_df, "rows_checked", "violations", "missing_values")
        == [(0, 0, 0)] * 4
    )
    counts_df = reconciliation.reconcile_counts(empty_df, SALES_FEED, star)
    assert values(counts_df) == [("fact_sales", 0, 0, 0, 0, 0, 0)]


def test_domain_violations_report_type_and_first_row(build):
    feed_df = build.rows(
        SALES_FEED,
        {"unit_price": math.nan, "transaction_date": None, "source_system": None},
        {
            "unit_price": -math.inf,
            "net_revenue": -5,
            "quantity": -1,
            "discount_pct": 1000,
        },
        {
            "unit_price": 1e8,
            "store_id": "s" * 51,
            "transaction_date": "",
            "source_system": "pos",
        },
    )
    assert sorted(
        values(feeds.find_domain_violations(feed_df, SALES_FEED).drop("table_name"))
    ) == [
        ("discount_pct", "range", 1, 2),
        ("quantity", "range", 1, 2),
        ("source_system", "enum", 1, 3),
        ("store_id", "length", 1, 3),
        ("transaction_date", "date", 1, 3),
        ("unit_price", "range", 2, 2),
    ]


def test_duplicate_key_versions_distinguish_null_from_nan(build):
    costs = [None, None, math.nan, math.nan]
    feed_df = build.rows(
        PRODUCT_FEED, *({"product_id": None, "unit_cost": c} for c in costs), {}
    )
    report_df = feeds.find_duplicate_keys(feed_df, PRODUCT_FEED)
    assert values(report_df) == [("product_feed", None, None, 4, 2, 1, 4)]


def test_null_foreign_keys_are_violations_but_not_missing_values(build):
    feed_df = build.rows(
        SALES_FEED, *({"store_id": store_id} for store_id in ("S1", "S9", "S9", None))
    )
    report_df = integrity.count_orphans(
        "sales_feed", feed_df, integrity.FEED_FOREIGN_KEYS, build.star()
    )
    assert values(report_df.filter("violations > 0")) == [
        ("sales_feed", "store_id", 4, 3, 1)
    ]


def test_counts_table_constraint_violations(build):
    stores_df = build.rows(
        STORES, *[{"store_key": -1}] * 2, {"store_key": 63, "city": None}
    )
    report_df = integrity.count_constraint_violations(stores_df, STORES)
    expected = {"surrogate_key": 1, "business_key": 0, "columns": 1}
    assert dict(values(report_df, "check_name", "violations")) == expected


def test_orphan_fact_skips_only_checks_that_need_the_missing_dimension(build):
    star = build.star(
        [
            {},
            {"time_key": 999, "store_key": 9, "net_revenue": 1.01},
            {"time_key": 2, "source_system": "ERP", "discount_pct": 0.5},
        ]
    )
    assert sorted(
        values(integrity.find_inconsistent_facts(star), "sale_key", "check_name")
    ) == [
        (2, "net_revenue"),
        (3, "discount_amount"),
        (3, "source_system"),
        (3, "time_key"),
    ]


def test_reconcile_counts_is_case_sensitive_and_excludes_null_keys(build):
    ids = ["C1", "C1", "c2", None]
    feed_df = build.rows(
        CUSTOMER_FEED, *({"customer_id": customer_id} for customer_id in ids)
    )
    report_df = reconciliation.reconcile_counts(feed_df, CUSTOMER_FEED, build.star())
    assert values(report_df) == [("dim_customers", 4, 3, 2, 1, 1, 2)]
