"""Tests for table storage, CSV export ingestion, catalog registration and SQL queries."""

import re
from pathlib import Path
from types import SimpleNamespace
from uuid import uuid4

import pytest

from tests.building import day, values
from tillstar import Warehouse
from tillstar.plans import loads, publishing
from tillstar.reports.standard import ReportDates
from tillstar.schema import SALES, SALES_FEED
from tillstar.sources import catalog, csv_exports, scratch
from tillstar.sources.versions import AccumulatingTable, VersionedTable
from tillstar.streaming.loads import stage_exports
from tillstar.streaming.running import start


def write_landing_file(
    landing_dir: Path, source_system: str, file_name: str, *lines: str
) -> None:
    path = landing_dir / f"source_system={source_system}" / file_name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


def make_erp_line(transaction_id: str = "T1", quantity: str | int = 1) -> str:
    return f"{transaction_id},2025-01-01,1,C1,P1,S1,{quantity},2.5,2.5,1"


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    assert table.read().isEmpty()
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="made up"):
        table.replace(
            spark.range(9).selectExpr("IF(id < 8, id, raise_error('made up')) AS id")
        )
    assert sorted(values(table.read())) == [0, 1]
    table.replace(table.read().selectExpr("id + 1 AS id"))
    assert sorted(values(table.read())) == [1, 2]


def test_fact_append_ignores_uncommitted_files_from_killed_application(
    build, warehouse
):
    # Hadoop's output committer stages completed task output here until the job commits.
    uncommitted_dir = Path(
        warehouse.fact_folder, "_temporary/0/task_1_0001_m_000000/sale_period=0"
    )
    build.file(uncommitted_dir / "transaction_month=2025-01-01", SALES, {})
    warehouse.append_facts(build.rows(SALES, {}))
    assert warehouse.facts().count() == 1


def test_run_ids_are_sequential_across_warehouse_instances(spark, tmp_path):
    ledger_a, ledger_b = (Warehouse(spark, str(tmp_path)).ledger for _ in range(2))
    assert [
        ledger.start("initial") for ledger in (ledger_a, ledger_b, ledger_b, ledger_a)
    ] == [1, 2, 3, 4]


def test_accumulating_table_is_idempotent_across_compactions(spark, tmp_path):
    def compute_total(df):
        return df.selectExpr("sum(n) AS n")

    table = AccumulatingTable(
        spark, str(tmp_path), "n bigint", compute_total, compact_every=2
    )
    for batch_id in (0, 1, 1, 2, 2, 3):
        table.add(batch_id, spark.sql(f"SELECT {10**batch_id}L AS n"))
    assert values(table.read()) == [1111]
    assert len(table.read().inputFiles()) == 2
    with pytest.raises(ValueError, match="another checkpoint"):
        table.add(0, spark.sql("SELECT 5L AS n"))


def test_cluster_without_checkpoint_dir_raises():
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(mock_spark)


def test_exports_are_parsed_with_source_system_layout(spark, tmp_path):
    header = ",".join(csv_exports.SOURCE_LAYOUTS["ERP"])
    # Synthetic lines that are intentionally malformed.
    malformed = [
        make_erp_line(quantity="two"),
        make_erp_line(quantity="1.5"),
        make_erp_line() + ",0",
        "END",
        " ",
    ]
    malformed += [make_erp_line() + "d", make_erp_line().replace("2.5", "$2.5")]
    write_landing_file(
        tmp_path,
        "ERP",
        "a b+%.csv",
        header,
        "",
        make_erp_line(quantity=""),
        header,
        *malformed,
    )
    write_landing_file(
        tmp_path,
        "E-commerce",
        "w.csv",
        f'"the ""blue"", door\\",{make_erp_line(" T2")},5,0.1',
    )
    write_landing_file(tmp_path, "Fax", "f.csv", make_erp_line())

    records_df = csv_exports.read_exports(spark, str(tmp_path)).orderBy("arrival_seq")
    columns = (
        "file_name",
        "transaction_id",
        "quantity",
        "discount_pct",
        "note",
        "raw_line",
    )
    assert values(records_df, *columns) == [
        ("a b+%.csv", "T1", None, None, None, None),
        *(("a b+%.csv", None, None, None, None, line) for line in malformed),
        ("w.csv", " T2", 1, 5, 'the "blue", door\\', None),
    ]


def test_arrival_order_is_preserved_across_input_splits(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "500",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    write_landing_file(
        tmp_path, "ERP", "b.csv", *(make_erp_line(quantity=n) for n in range(20, 120))
    )
    for part in range(2):
        lines = [make_erp_line(quantity=10 * part + n) for n in range(10)]
        write_landing_file(tmp_path, "ERP", f"file_name=a.csv/part-{part}", *lines)
    records_df = csv_exports.read_exports(spark, str(tmp_path))
    assert values(records_df.orderBy("arrival_seq"), "quantity") == list(range(120))


def test_consolidation_keeps_first_record_and_counts_source_systems(spark, tmp_path):
    write_landing_file(
        tmp_path,
        "POS",
        "b.csv",
        make_erp_line(quantity=7) + ",5,0.1,1",
        make_erp_line("T2") + ",,,",
    )
    write_landing_file(
        tmp_path, "ERP", "a.csv", make_erp_line(quantity=3), make_erp_line(quantity=4)
    )
    feed_df = csv_exports.consolidate_records(
        csv_exports.read_exports(spark, str(tmp_path))
    )
    columns = ("transaction_id", "quantity", "discount_pct", "source_system")
    assert sorted(values(feed_df, *columns, "copies", "source_count")) == [
        ("T1", 3, 0, "ERP", 3, 2),
        ("T2", 1, None, "POS", 1, 1),
    ]


def test_load_exports_skips_malformed_lines(warehouse, tmp_path):
    write_landing_file(
        tmp_path / "landing", "ERP", "a.csv", "not a record", make_erp_line()
    )
    loads.load_exports(warehouse, str(tmp_path / "landing"))
    assert values(warehouse.facts(), "source_system", "return_quantity") == [("ERP", 0)]
    assert values(warehouse.ledger.runs(), "rows_processed", "rows_inserted") == [
        (2, 1)
    ]


def test_read_load_and_restarted_stream_tolerate_corrupt_and_oversized_lines(
    spark, warehouse, tmp_path
):
    landing_dir = tmp_path / "landing"
    staging_dir = str(tmp_path / "staging")
    # Synthetic lines that are intentionally corrupt or oversized.
    commas = "," * 30_000
    header = ",".join(csv_exports.SOURCE_LAYOUTS["ERP"])
    notes = [commas, "a\rb", 'say ""x"",\uffff\0' * 9_000]
    lines_by_source = {
        "E-commerce": [
            f'"{note}",{make_erp_line(f"W{n}")},0,0' for n, note in enumerate(notes)
        ],
        "ERP": [commas, f'a"{commas}"', header + "\r", make_erp_line() + "\r"],
    }
    for source_system, lines in lines_by_source.items():
        write_landing_file(landing_dir, source_system, "a.csv", *lines)
        writer = stage_exports(spark, str(landing_dir), staging_dir)
        start(spark, writer, str(tmp_path / "checkpoint")).awaitTermination()

    expected = [("ok", note.replace('""', '"')) for note in notes] + [("ok", "")]
    expected += [("malformed", line) for line in lines_by_source["ERP"][:2]]
    for records_df in (
        csv_exports.read_exports(spark, str(landing_dir)),
        spark.read.parquet(staging_dir),
    ):
        assert sorted(
            values(records_df, "status", "coalesce(note, raw_line, '')")
        ) == sorted(expected)
    assert loads.load_exports(warehouse, str(landing_dir)).inserted == 4


def test_catalog_tables_stay_in_sync_with_warehouse(spark, build, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    database = f"test_{uuid4().hex}"

    def get_row_counts() -> list[int]:
        table_names = ("dim_stores", "fact_sales", "etl_control")
        return [spark.table(f"{database}.{name}").count() for name in table_names]

    catalog.create_tables(warehouse, database)
    assert get_row_counts() == [0, 0, 0]
    with warehouse.ledger.run("initial"):
        warehouse.bulk_load(build.star([{}, {"time_key": 99}]))
    assert get_row_counts() == [3, 2, 1]
    sales_df = build.rows(SALES_FEED, {}, {}, {"time_key": 50})
    loads.incremental_load(Warehouse(spark, str(tmp_path)), {SALES_FEED: sales_df}.get)
    assert get_row_counts() == [3, 3, 2]
    catalog.create_tables(warehouse, database)
    assert get_row_counts() == [3, 3, 2]
    with pytest.raises(ValueError, match="already holds facts"):
        warehouse.bulk_load(build.star())


def test_republishing_overwrites_reports(spark, build, warehouse):
    dates = ReportDates(day(9), day(1), day(9), day(1))
    database = f"test_{uuid4().hex}"
    publishing.publish_reports(warehouse, dates, database)
    assert spark.table(f"{database}.revenue_by_store").isEmpty()
    warehouse.append_facts(build.rows(SALES, {"net_revenue": 5}))
    publishing.publish_reports(warehouse, dates, database)
    for name in ("revenue_by_store", f"{database}.revenue_by_store"):
        assert values(spark.table(name), "total_net_revenue") == [5]


def test_bound_parameters_prevent_sql_injection(spark, build, tmp_path):
    # Synthetic SQL injection payload.
    payload = "x' OR '1'='1"
    warehouse = Warehouse(
        spark, str(tmp_path), build.star(products=[{}, {"category": payload}])
    )
    query = "SELECT product_id FROM DIM_PRODUCTS WHERE category = ?"
    assert values(catalog.run_sql(warehouse, query, [payload])) == ["P2"]


def test_ledger_keeps_latest_finish_status_and_ignores_unstarted_runs(warehouse):
    run_id = warehouse.ledger.start("incremental", "POS")
    query = "SELECT run_id, source_system, status, rows_inserted FROM etl_control"
    assert values(catalog.run_sql(warehouse, query)) == [(1, "POS", "running", 0)]
    warehouse.ledger.finish(run_id, "failed", error_message="made up")
    warehouse.ledger.finish(run_id, "completed", rows_inserted=4)
    warehouse.ledger.finish(77, "completed")
    with pytest.raises(ValueError, match="'done' is not one of"):
        warehouse.ledger.finish(run_id, "done")
    assert values(catalog.run_sql(warehouse, query)) == [(1, "POS", "completed", 4)]
