"""Tests that streaming results match batch results across restarts, replays and late data."""

import os
import time
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from tests.building import day, values
from tillstar.reports import sales
from tillstar.schema import PRODUCT_FEED, PRODUCTS, SALES, SALES_FEED, TILL_LINES
from tillstar.sources.versions import AccumulatingTable
from tillstar.streaming import loads, summaries
from tillstar.streaming.running import STATE_STORE_SETTINGS, read_landing_stream, start


@pytest.fixture
def landing(tmp_path, configure):
    configure({"spark.sql.shuffle.partitions": "2"})
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    return landing_dir


@pytest.fixture
def drain(spark, tmp_path):
    """Return a function that starts or resumes a stream and waits for it to process all input."""

    def run_stream(writer):
        query = start(spark, writer, str(tmp_path / "checkpoint"))
        query.awaitTermination()
        return query

    return run_stream


def test_each_export_is_staged_exactly_once(spark, landing, drain, tmp_path):
    source_dir = landing / "source_system=ERP"
    staging_dir = str(tmp_path / "staging")
    source_dir.mkdir()
    for file_name in ("first.csv", "again.csv"):
        (source_dir / file_name).write_text(
            "T1,2025-01-01,1,C1,P1,S1,4,1,1,1\nnot a record\n"
        )
        drain(loads.stage_exports(spark, str(landing), staging_dir))
    assert sorted(
        values(loads.summarize_staged_files(spark.read.parquet(staging_dir)))
    ) == [
        ("again.csv", "ERP", 1, 1, 4),
        ("first.csv", "ERP", 1, 1, 4),
    ]


def test_file_with_old_modification_time_is_ingested(
    spark, build, landing, drain, tmp_path
):
    writer = loads.append_to_table(
        read_landing_stream(spark, str(landing), SALES), str(tmp_path / "output")
    )
    build.file(landing, SALES, {})
    drain(writer)
    build.file(landing / "delayed", SALES, {})
    for file in (landing / "delayed").iterdir():
        os.utime(file, (time.time() - 90 * 86_400,) * 2)
    drain(writer)
    assert spark.read.parquet(str(tmp_path / "output")).count() == 2


def test_enrichment_drops_invalid_rows_and_keeps_duplicates(
    spark, build, landing, drain, tmp_path
):
    enriched_df = loads.enriched_sales(
        read_landing_stream(spark, str(landing), SALES_FEED), build.star()
    )
    rows = [{"customer_id": "C2"}, {"store_id": "S9"}, {"quantity": None}]
    for _ in range(2):
        build.file(landing, SALES_FEED, *rows)
        [progress] = drain(
            loads.append_to_table(enriched_df, str(tmp_path / "output"))
        ).recentProgress
        assert progress.observedMetrics["enriched_sales"] == (2, 1)
    output_df = spark.read.parquet(str(tmp_path / "output"))
    assert (
        values(output_df, "customer_key", "loyalty_tier", "channel")
        == [(2, "gold", "POS")] * 2
    )


def test_sales_load_is_idempotent_and_accepts_late_rows(
    spark, build, warehouse, landing, drain
):
    writer = loads.load_sales_deliveries(
        read_landing_stream(spark, str(landing), SALES_FEED), warehouse
    )
    batch = [{"time_key": 100}, {"quantity": 0}]
    build.file(landing, SALES_FEED, *batch)
    drain(writer)
    build.file(landing, SALES_FEED, *batch)
    for batch_day, quantity in ((3, 8), (2, 5)):
        row = {
            "transaction_id": "T2",
            "batch_date": day(batch_day),
            "quantity": quantity,
        }
        build.file(landing, SALES_FEED, row)
    drain(writer)
    facts_df = warehouse.facts().orderBy("sale_key")
    assert values(facts_df, "transaction_id", "quantity") == [("T1", 1), ("T2", 5)]
    assert (
        values(warehouse.ledger.runs(), "status", "rows_inserted")
        == [("completed", 1)] * 2
    )


def test_product_upsert_keeps_latest_valid_record(
    spark, build, warehouse, landing, drain
):
    def make_product(batch_day: int, brand: str | None) -> dict:
        return {"product_id": "P9", "batch_date": day(batch_day), "brand": brand}

    stream_df = read_landing_stream(spark, str(landing), PRODUCT_FEED)
    writer = loads.upsert_master_deliveries(stream_df, PRODUCT_FEED, warehouse)
    build.file(
        landing,
        PRODUCT_FEED,
        make_product(1, "old"),
        make_product(2, "new"),
        make_product(3, None),
    )
    drain(writer)
    build.file(landing, PRODUCT_FEED, make_product(1, "old"))
    drain(writer)
    products_df = warehouse.dimension(PRODUCTS).orderBy("product_key")
    assert values(products_df, "product_key", "brand", "last_batch_date")[2:] == [
        (3, "x", None),
        (4, "new", day(2)),
    ]


def test_daily_sales_recover_from_crash_between_write_and_commit(
    spark, build, landing, drain, tmp_path, monkeypatch
):
    batches = [
        [
            {"transaction_id": "A"},
            {"transaction_id": "B", "time_key": 9, "discount_pct": 5},
        ],
        [
            {"transaction_id": "A", "customer_key": 2},
            {"transaction_id": "C", "time_key": 999},
        ],
        [
            {"transaction_id": "B", "store_key": 2},
            {"transaction_id": "A", "time_key": 9},
        ],
    ]
    for batch in batches:
        build.file(landing, SALES, *batch)
    table = summaries.DailySales(spark, str(tmp_path / "daily"))
    writer = table.follow(
        read_landing_stream(spark, str(landing), SALES, files_per_batch=1)
    )
    original_add = AccumulatingTable.add

    def add_then_crash(self, batch_id, df):
        original_add(self, batch_id, df)
        if batch_id == 1:
            raise OSError("a crash made up for the test")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(AccumulatingTable, "add", add_then_crash)
        drain(writer)
    drain(writer)

    star = build.star([row for batch in batches for row in batch])
    expected_df = sales.summarise_days(star.sales, star.calendar).drop("time_key")
    assert sorted(values(table.read(star))) == sorted(values(expected_df))
    assert all(spark.conf.get(name, None) is None for name in STATE_STORE_SETTINGS)


def test_transaction_split_across_batches_is_counted_once(
    spark, build, landing, drain, tmp_path
):
    table = summaries.CustomerSegments(spark, str(tmp_path / "customers"))
    for transaction_date in (day(9), day(2)):
        build.file(
            landing, SALES, {"transaction_date": transaction_date}, {"customer_key": 9}
        )
        drain(table.follow(read_landing_stream(spark, str(landing), SALES)))
    assert values(table.read(build.star(), day(10))) == [
        ("C1", 1, 2, day(9), 1, "New Customers")
    ]


def test_till_lines_are_deduplicated_across_price_changes(
    spark, build, landing, drain, tmp_path, configure
):
    table = summaries.HourlyStoreSales(spark, str(tmp_path / "hourly"))
    row = {"line_id": 1, "sold_at": datetime(2019, 1, 1, 8, 59), "quantity": 2}
    for price, rows in ((10, [row, row]), (100, [row, row | {"line_id": 2}])):
        star = build.star(products=[{"unit_price": price}])
        build.file(landing, TILL_LINES, *rows, {"line_id": 3, "quantity": 0})
        drain(
            table.follow(
                read_landing_stream(spark, str(landing), TILL_LINES),
                lambda star=star: star,
            )
        )
    assert values(table.read()) == [("S1", datetime(2019, 1, 1, 8), "POS", 2, 4, 220)]

    configure(STATE_STORE_SETTINGS)
    state_df = (
        spark.read.format("statestore")
        .load(str(tmp_path / "checkpoint"))
        .select("key.*")
    )
    assert state_df.columns == ["line_id"] and sorted(values(state_df)) == [1, 2]
