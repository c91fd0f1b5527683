"""Tests for the load jobs: table writes, run ledger entries and failure recovery."""

from datetime import datetime
from decimal import Decimal

import pytest

from tests.building import day, values
from tillstar import Warehouse
from tillstar.operators import dimensions, facts
from tillstar.plans import backlog, loads, publishing, quarantine
from tillstar.quality import reconciliation
from tillstar.reports.sales import summarise_days
from tillstar.schema import (
    CALENDAR,
    CUSTOMER_FEED,
    CUSTOMERS,
    FEEDS,
    PRODUCT_FEED,
    SALES,
    SALES_FEED,
    STORE_FEED,
    TILL_LINES,
)
from tillstar.session import run_concurrently
from tillstar.sources import files
from tillstar.sources.ledger import RunMetrics
from tillstar.sources.writers import WarehouseBusy


def sales_feed(build, *lines):
    return {SALES_FEED: build.rows(SALES_FEED, *lines)}.get


def ledger(warehouse) -> list[tuple]:
    runs_df = warehouse.ledger.runs().orderBy("run_id")
    return values(runs_df, "status", "rows_processed", "rows_inserted", "rows_updated")


def test_dimension_upsert_preserves_surrogate_keys_and_is_idempotent(build, warehouse):
    feed_df = build.rows(
        CUSTOMER_FEED,
        {"customer_id": "C2", "city": "Moved"},
        {"customer_id": "C7"},
        {"customer_id": "C3", "age_group": None},
    )
    for new_customer_outcome in ("inserted", "replaced"):
        loads.load_dimension(warehouse, CUSTOMER_FEED, feed_df, RunMetrics(1))
        stored_df = warehouse.dimension(CUSTOMERS).orderBy("customer_key")
        assert values(stored_df, "customer_key", "customer_id", "city", "outcome") == [
            (1, "C1", "x", "untouched"),
            (2, "C2", "Moved", "replaced"),
            (3, "C3", "x", "untouched"),
            (4, "C7", "x", new_customer_outcome),
        ]


def test_resent_line_with_different_date_does_not_overwrite_stored_line(
    build, warehouse
):
    loads.incremental_load(
        warehouse, sales_feed(build, {"quantity": 2, "net_revenue": 1.005})
    )
    resent_line = {"quantity": 9, "time_key": 100, "transaction_date": "2025-04-10"}
    loads.incremental_load(warehouse, sales_feed(build, resent_line, {}))

    stored_df = warehouse.facts().orderBy("sale_key")
    assert values(
        stored_df, "sale_key", "transaction_id", "quantity", "net_revenue"
    ) == [
        (1, "T1", 2, Decimal("1.01")),
        (2, "T2", 1, 1),
    ]
    assert ledger(warehouse) == [("completed", 1, 1, 0), ("completed", 2, 1, 0)]
    conflicts_df = facts.find_resent_conflicts(
        build.rows(SALES_FEED, resent_line), warehouse.star()
    )
    [changed_columns] = values(conflicts_df, "changed_columns")
    assert changed_columns == "transaction_date,time_key,quantity,net_revenue"


def test_index_deduplicates_after_failed_watermark_write_or_rebuild(
    spark, build, warehouse, monkeypatch
):
    def fail_on_watermark(
        spark, folder, name, content, original_add_file=files.add_file
    ):
        if name.startswith("through-"):
            raise OSError("an outage made up for the test")
        original_add_file(spark, folder, name, content)

    loads.incremental_load(warehouse, sales_feed(build, {}))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "add_file", fail_on_watermark)
        loads.incremental_load(warehouse, sales_feed(build, {}, {}))
    for num_buckets, batch_size in ((None, 2), (11, 3), (None, 4)):
        reopened = Warehouse(
            spark, warehouse.root, warehouse.base, index_buckets=num_buckets
        )
        result = loads.incremental_load(reopened, sales_feed(build, *[{}] * batch_size))
        assert result.batch.tally == {
            facts.ALREADY_STORED: batch_size - 1,
            facts.NEW: 1,
        }


def test_one_of_two_concurrent_loads_is_rejected(spark, build, warehouse):
    read_feed = sales_feed(build, *[{}] * 5)

    def try_load() -> str:
        try:
            loads.incremental_load(
                Warehouse(spark, warehouse.root, warehouse.base), read_feed
            )
        except WarehouseBusy:
            return "refused"
        return "loaded"

    assert sorted(run_concurrently(spark, [try_load, try_load])) == [
        "loaded",
        "refused",
    ]
    assert values(warehouse.facts(), "count(*)", "count(DISTINCT transaction_id)") == [
        (5, 5)
    ]
    assert ledger(warehouse) == [("completed", 5, 5, 0)]


def test_stale_writer_lock_blocks_loads_until_taken_over(spark, build, warehouse):
    with Warehouse(spark, warehouse.root).writing():
        with pytest.raises(WarehouseBusy, match="take over"):
            loads.incremental_load(warehouse, sales_feed(build, {}))
        warehouse.lock.take_over()
        assert loads.incremental_load(warehouse, sales_feed(build, {})).inserted == 1


def test_rerun_completes_partially_committed_load(build, warehouse, monkeypatch):
    read_feed = sales_feed(build, *[{}] * 6)
    original_append = warehouse.append_facts

    def fail_after_first_commit(df):
        if not warehouse.facts().isEmpty():
            raise OSError("an outage made up for the test")
        original_append(df)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(warehouse, "append_facts", fail_after_first_commit)
        loads.incremental_load(warehouse, read_feed, commits=3)
    loads.incremental_load(warehouse, read_feed)

    assert ledger(warehouse) == [("failed", 6, 2, 0), ("completed", 6, 4, 0)]
    [message] = values(warehouse.ledger.runs().filter("run_id = 1"), "error_message")
    assert "outage" in message
    count_exprs = (
        "count(*)",
        "count(DISTINCT sale_key)",
        "count(DISTINCT transaction_id)",
    )
    assert values(warehouse.facts(), *count_exprs) == [(6, 6, 6)]


def test_initial_load_accepts_only_sales_matching_its_dimension_feeds(build, warehouse):
    feed_dfs = {
        CUSTOMER_FEED: build.rows(CUSTOMER_FEED, {}, {"customer_id": "C8"}),
        PRODUCT_FEED: build.rows(PRODUCT_FEED, {}),
        STORE_FEED: build.rows(STORE_FEED, {}),
        SALES_FEED: build.rows(
            SALES_FEED, {}, {"customer_id": "C2"}, {"customer_id": "C8"}
        ),
    }
    results = loads.initial_load(warehouse, feed_dfs.get)
    assert [result.inserted for result in results] == [0, 1, 0, 0, 2]
    assert [result.replaced for result in results] == [0, 1, 1, 1, 0]
    assert sorted(values(warehouse.facts(), "customer_key")) == [1, 4]
    assert warehouse.star().calendar.count() == 120
    assert ledger(warehouse) == [("completed", 2192 + 7, 3, 3)]


def test_empty_feeds_load_only_the_calendar(spark, build, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    loads.initial_load(warehouse, {feed: build.rows(feed) for feed in FEEDS}.get)
    assert ledger(warehouse) == [("completed", 2192, 2192, 0)]
    assert warehouse.star().calendar.count() == 2192
    assert warehouse.facts().isEmpty()


def test_supplied_calendar_is_deduplicated_and_loaded_once(spark, build, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    days = [
        {"full_date": day(day_num), "is_holiday": day_num == 1} for day_num in (2, 1, 2)
    ]
    calendar_df = build.rows(CALENDAR, *days).selectExpr("*", "time_key AS arrival_seq")
    assert [
        loads.load_calendar(warehouse, RunMetrics(1), calendar_df).inserted
        for _ in range(2)
    ] == [2, 0]
    stored_rows = values(
        warehouse.star().calendar, "time_key", "full_date", "is_holiday"
    )
    assert sorted(stored_rows) == [(1, day(1), True), (2, day(2), False)]


def test_missing_input_records_failed_run_and_unknown_mode_records_no_run(
    warehouse, tmp_path
):
    with pytest.raises(ValueError, match="initial, incremental"):
        loads.run_load("partial", {}, warehouse)
    assert ledger(warehouse) == []
    assert not loads.run_load(
        "incremental", {"sales_feed": str(tmp_path / "absent")}, warehouse
    )
    assert ledger(warehouse) == [("failed", 0, 0, 0)]


def test_backlog_load_matches_loading_deliveries_sequentially(
    build, warehouse, many_tasks
):
    def make_line(batch_day: int, transaction_id: str, **overrides) -> dict:
        return {
            "batch_date": day(batch_day),
            "transaction_id": transaction_id,
        } | overrides

    feed_df = build.rows(
        SALES_FEED,
        make_line(2, "corrected", net_revenue=7),
        make_line(2, "resent", net_revenue=9),
        make_line(1, "corrected", quantity=0),
        make_line(1, "corrected"),
        make_line(1, "resent", net_revenue=2),
        make_line(3, "resent"),
    )
    delivery_stats = backlog.load_backlog(warehouse, feed_df)
    assert delivery_stats == [
        backlog.DeliveryStats(day(1), 1, 3, 2, 0, 1, Decimal(2), 1),
        backlog.DeliveryStats(day(2), 2, 2, 0, 1, 1, Decimal(7), 2),
        backlog.DeliveryStats(day(3), 3, 1, 0, 1, 0, Decimal(0), 2),
    ]
    stored_df = warehouse.facts().orderBy("sale_key")
    assert values(stored_df, "transaction_id") == ["resent", "corrected"]
    assert [inserted for _, _, inserted, _ in ledger(warehouse)] == [1, 1, 0]


def test_quarantined_lines_load_after_late_dimension_rows_arrive(build, warehouse):
    feed_df = build.rows(
        SALES_FEED,
        {"customer_id": "C8"},
        {"customer_id": "C8", "quantity": 0},
        {"customer_id": "C8", "store_id": None},
        {},
    )
    quarantine.hold_orphans(warehouse, feed_df)
    quarantine.hold_orphans(warehouse, feed_df)
    new_customer_df = build.rows(CUSTOMER_FEED, {"customer_id": "C8"})
    loads.load_dimension(warehouse, CUSTOMER_FEED, new_customer_df, RunMetrics(1))

    outcomes_df = quarantine.retry_held_lines(warehouse, RunMetrics(1)).orderBy(
        "arrival_seq"
    )
    assert values(outcomes_df, "outcome") == ["loaded", "invalid", "still_unknown"]
    assert values(
        quarantine.retry_held_lines(warehouse, RunMetrics(2)), "arrival_seq"
    ) == [3]
    assert values(warehouse.facts(), "transaction_id", "customer_key") == [("T1", 4)]


def test_till_lines_extend_calendar_only_for_plausible_timestamps(
    spark, build, tmp_path
):
    star = build.star(customers=[{"customer_id": "CUST000001"}])
    warehouse = Warehouse(spark, str(tmp_path), star)
    received_at = datetime(2025, 5, 3, 9)
    sale_times = [datetime(2025, 5, 2, 18), datetime(2019, 1, 1), datetime(2040, 1, 1)]
    till_df = build.rows(
        TILL_LINES, *({"sold_at": ts, "received_at": received_at} for ts in sale_times)
    )
    loads.load_till_lines(warehouse, till_df, horizon=day(365))
    assert values(warehouse.facts(), "time_key", "transaction_date") == [
        (122, day(122))
    ]
    assert warehouse.star().calendar.count() == 123


def test_till_load_accounts_for_every_input_row(spark, build, tmp_path):
    star = build.star(customers=[{"customer_id": "CUST000001"}])
    warehouse = Warehouse(spark, str(tmp_path), star)
    dropped_by_reason = {
        "repeated": {},
        "incomplete": {"receipt_no": None},
        "sold_after_upload": {"sold_at": datetime(2025, 1, 30)},
        "unknown_store": {"store_id": "S9"},
        "unknown_product": {"product_id": None},
    }
    future_upload = {"receipt_no": 2, "received_at": datetime(2999, 1, 1)}
    invalid_line = {"receipt_no": 3, "quantity": 0}
    till_df = build.rows(
        TILL_LINES, {}, *dropped_by_reason.values(), future_upload, invalid_line
    )
    assert loads.load_till_lines(warehouse, till_df, day(365)).dropped == dict.fromkeys(
        dropped_by_reason, 1
    )
    assert ledger(warehouse) == [("completed", 8, 2, 0)]
    assert warehouse.star().calendar.count() == 120


def test_incremental_summary_refresh_matches_full_recompute(build, warehouse):
    loads.incremental_load(warehouse, sales_feed(build, {}, {"time_key": 90}))
    publishing.refresh_daily_summary(warehouse)
    loads.incremental_load(warehouse, sales_feed(build, {"product_id": "P2"}))

    summary_df = publishing.refresh_daily_summary(warehouse).orderBy("full_date")
    assert values(summary_df, "total_transactions", "new_lines") == [(1, 1), (1, 0)]
    recomputed_df = summarise_days(warehouse.facts(), warehouse.star().calendar).drop(
        "time_key"
    )
    assert values(summary_df.drop("new_lines")) == sorted(values(recomputed_df))
    assert values(publishing.refresh_daily_summary(warehouse), "new_lines") == [0, 0]


def test_validate_load_detects_unexpected_fact_rows(build, warehouse):
    facts_before_df = warehouse.facts()
    result = loads.incremental_load(warehouse, sales_feed(build, {}))
    warehouse.append_facts(build.rows(SALES, {"store_key": 9, "gross_profit": 0}))
    checks_df = reconciliation.validate_load(
        facts_before_df, result.batch, warehouse.star()
    )
    assert sorted(values(checks_df.filter("NOT passed"), "check_name")) == [
        "duplicate_line",
        "duplicate_sale_key",
        "net_revenue",
        "orphan_store_key",
        "quantity",
        "row_count",
    ]


def test_scd2_history_adds_versions_only_for_tracked_column_changes(build):
    changes = [
        {"first_name": "Renamed"},
        {"city": "Away"},
        {"city": None},
        {"city": "x"},
    ]
    feed_rows = [
        {"customer_id": "C1", "batch_date": day(day_num)} | change
        for day_num, change in enumerate(changes, 1)
    ]
    history_df = dimensions.build_scd2_history(
        build.rows(CUSTOMERS, {}),
        build.rows(CUSTOMER_FEED, *feed_rows),
        CUSTOMER_FEED,
        ["city"],
    )
    assert values(history_df.orderBy("version_no")) == [
        ("C1", 1, "x", None, day(2), False),
        ("C1", 2, "Away", day(2), day(4), False),
        ("C1", 3, "x", day(4), None, True),
    ]
