"""End-to-end CLI test, from an empty warehouse directory to a report."""

from tests.building import values
from tillstar.__main__ import main
from tillstar.schema import FEEDS


def test_load_report_query_and_audit(spark, build, tmp_path, capsys):
    for feed in FEEDS:
        build.file(tmp_path / "feeds" / f"{feed.name}.parquet", feed, {})

    def run_cli(*args: str) -> int:
        return main(["--warehouse", str(tmp_path / "warehouse"), *args])

    assert run_cli("load", "initial", "--feeds", str(tmp_path / "feeds")) == 0
    assert run_cli("load", "incremental", "--feeds", str(tmp_path / "absent")) == 1

    assert (
        run_cli("report", "revenue_by_store", "--output", str(tmp_path / "report")) == 0
    )
    report_df = spark.read.parquet(str(tmp_path / "report"))
    assert values(report_df, "store_id", "total_net_revenue") == [("S1", 1)]

    run_cli(
        "sql",
        "SELECT day_name FROM dim_time WHERE full_date = :d",
        "--bind",
        "d",
        "2020-01-01",
    )
    assert "Wednesday" in capsys.readouterr().out
    run_cli("runs", "failed")
    assert "absent" in capsys.readouterr().out
