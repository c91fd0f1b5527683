"""Tests for report edge cases that the sample tables do not cover."""

from datetime import datetime
from decimal import Decimal

import pytest

from tests.building import day, values
from tillstar.reports import runs, sales
from tillstar.reports.standard import STANDARD_REPORTS, ReportDates, register_views
from tillstar.schema import RUN_EVENTS
from tillstar.sources.ledger import get_run_states


def test_revenue_by_store_rounds_half_up_and_has_null_margin_for_zero_revenue(build):
    store_sales = [(1, 1), (1, 1.01), (2, 0), (9, 1)]
    star = build.star(
        [{"store_key": key, "net_revenue": amount} for key, amount in store_sales]
    )
    report_df = sales.revenue_by_store(star)
    assert values(report_df, "store_id", "profit_margin_pct", "avg_basket_value") == [
        ("S1", Decimal("99.50"), Decimal("1.01")),
        ("S2", None, Decimal("0.00")),
    ]


def test_monthly_growth_compares_with_previous_month_that_has_sales(build):
    star = build.star([{"net_revenue": 100}, {"time_key": 70, "net_revenue": 150}])
    report_df = sales.monthly_trends(star)
    assert values(report_df, "month_name", "mom_growth_pct") == [
        ("March", 50),
        ("January", None),
    ]


def test_monthly_trends_uses_min_month_name_of_days_with_sales(build):
    days = [{"month_name": name} for name in ("Jan", "Ene", "Aaa")]
    star = build.star([{"time_key": 1}, {"time_key": 2}], days=days)
    assert values(sales.monthly_trends(star), "month_name", "total_transactions") == [
        ("Ene", 2)
    ]


def test_top_products_breaks_ties_by_lowest_id_and_excludes_unknown_products(build):
    star = build.star(
        [{"product_key": key} for key in (1, 2, 3)]
        + [{"product_key": 9, "net_revenue": 50}],
        products=[{"product_id": product_id} for product_id in ("b", "a", "B")],
    )
    assert values(sales.top_products(star, 2), "product_id") == ["B", "a"]


def test_mixed_basket_counts_as_both_promoted_and_non_promoted(build):
    star = build.star(
        [{"discount_pct": 10}, {"transaction_id": "T1", "product_key": 2}]
    )
    report_df = sales.promotion_impact(star)
    expected = [("Non-Promoted", 1), ("Promoted", 1)]
    assert values(report_df, "promotion_status", "total_transactions") == expected


def test_as_of_date_does_not_filter_sales(build):
    star = build.star(
        [{"transaction_date": day(10)}, {"transaction_id": "T1", "product_key": 2}]
    )
    report_df = sales.customer_status(star, as_of=day(5))
    expected = [(1, -5, "Active")]
    assert (
        values(report_df, "frequency", "days_since_last_purchase", "customer_status")
        == expected
    )


def test_channels_sort_in_declared_order_with_unknown_channels_last(build):
    stores = [{"channel": name} for name in ("App", "E-commerce", "ERP", "POS")]
    star = build.star([{"store_key": key} for key in range(1, 5)], stores=stores)
    report_df = sales.category_channel_mix(star)
    assert values(report_df, "channel", "category_share_pct", "channel_share_pct") == [
        (channel, 25, 100) for channel in ("POS", "ERP", "E-commerce", "App")
    ]


def test_date_range_is_inclusive(build):
    star = build.star([{"time_key": key} for key in (1, 2, 4, 5)])
    assert values(
        sales.store_revenue_summary(star, day(2), day(4)), "total_transactions"
    ) == [2]


def test_date_range_filters_by_date_when_time_keys_are_out_of_order(build):
    days = [{"full_date": day(day_num)} for day_num in (1, 50, 2)]
    star = build.star([{"time_key": key} for key in (1, 2, 3)], days=days)
    assert sorted(values(star.sales_between(day(1), day(2)), "time_key")) == [1, 3]


def test_daily_summary_is_empty_for_day_without_sales_or_outside_calendar(build):
    star = build.star([{}])
    assert sales.daily_summary(star, day(2)).isEmpty()
    assert sales.daily_summary(star, day(999)).isEmpty()


def test_unsold_subcategories_sort_last_with_null_sums(build):
    products = [
        {"subcategory": None},
        {"subcategory": None},
        {"subcategory": "Display"},
    ]
    report_df = sales.category_performance(build.star([{}], products=products))
    columns = (
        "subcategory",
        "total_products",
        "total_transactions",
        "total_net_revenue",
    )
    assert values(report_df, *columns) == [(None, 2, 1, 1), ("Display", 1, 0, None)]


@pytest.mark.parametrize("name", STANDARD_REPORTS)
def test_empty_star_schema_produces_empty_report(build, name):
    star = build.star(customers=[], products=[], stores=[], days=[])
    assert STANDARD_REPORTS[name](
        star, ReportDates(day(9), day(1), day(9), day(1))
    ).isEmpty()


def test_reports_can_be_queried_as_views(spark, build):
    register_views(
        build.star([{"net_revenue": 5}]), ReportDates(day(9), day(1), day(9), day(1))
    )
    assert values(spark.sql("SELECT recency_days, monetary FROM rfm_segments")) == [
        (8, 5)
    ]


def test_latest_finish_event_overwrites_all_fields_of_earlier_one(build):
    failure = {"status": "failed", "rows_processed": 5, "error_message": "made up"}
    events_df = build.rows(
        RUN_EVENTS,
        {"event_type": "start", "run_mode": "initial"},
        {"event_type": "finish"} | failure,
        {"event_type": "finish", "status": "completed", "rows_processed": None},
        {"event_type": "start", "run_mode": "incremental"},
        {"run_id": 2, "event_type": "start", "run_mode": None},
        {"run_id": 3, "event_type": "finish"} | failure,
    )
    states_df = get_run_states(events_df)
    columns = ("run_id", "run_mode", "status", "rows_processed", "error_message")
    assert values(runs.recent_runs(states_df), *columns) == [
        (2, None, "running", 0, None),
        (1, "initial", "completed", 0, None),
    ]
    assert runs.failed_runs(states_df).isEmpty()


def test_mean_duration_uses_whole_seconds(build):
    events = []
    for run_id, (second, row_count) in enumerate([(1, 1), (1, 0), (0, 0)]):
        end_time = datetime(2025, 1, 1, 12, 0, second, 999_999)
        events.append({"run_id": run_id, "event_type": "start"})
        finish_fields = {
            "status": "completed",
            "event_time": end_time,
            "rows_processed": row_count,
        }
        events.append({"run_id": run_id, "event_type": "finish"} | finish_fields)
    report_df = runs.run_performance(get_run_states(build.rows(RUN_EVENTS, *events)))
    assert values(report_df) == [("x", Decimal("0.3333"), Decimal("0.6667"))]
