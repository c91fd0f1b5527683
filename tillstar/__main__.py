"""CLI for running warehouse loads, reports and queries. See ``python -m tillstar --help``."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from tillstar.plans import loads, publishing
from tillstar.reports import runs
from tillstar.reports.standard import STANDARD_REPORTS, ReportDates
from tillstar.schema import FEEDS, RUN_MODES
from tillstar.session import build_session
from tillstar.sources import catalog
from tillstar.sources.warehouse import Warehouse

_AUDIT_REPORTS = {
    "recent": runs.recent_runs,
    "failed": runs.failed_runs,
    "performance": runs.run_performance,
}


def _resolve_report_dates(args: argparse.Namespace) -> ReportDates:
    end_date = args.end or args.as_of
    return ReportDates(
        args.as_of,
        args.start or end_date.replace(day=1),
        end_date,
        args.day or end_date,
    )


def _output_result(df: DataFrame, args: argparse.Namespace) -> bool:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.show, truncate=False)
    return True


def _handle_load(warehouse: Warehouse, args: argparse.Namespace) -> bool:
    if args.take_over:
        warehouse.lock.take_over()
    if args.database:
        catalog.create_tables(warehouse, args.database)
    if args.calendar_through:
        loads.extend_calendar(warehouse, args.calendar_through)
    feed_paths = {feed.name: f"{args.feeds}/{feed.name}.parquet" for feed in FEEDS}
    return loads.run_load(args.mode, feed_paths, warehouse)


def _handle_report(warehouse: Warehouse, args: argparse.Namespace) -> bool:
    return _output_result(
        STANDARD_REPORTS[args.name](warehouse.star(), _resolve_report_dates(args)), args
    )


def _handle_publish(warehouse: Warehouse, args: argparse.Namespace) -> bool:
    publishing.publish_reports(warehouse, _resolve_report_dates(args), args.database)
    return True


def _handle_sql(warehouse: Warehouse, args: argparse.Namespace) -> bool:
    return _output_result(catalog.run_sql(warehouse, args.text, dict(args.bind)), args)


def _handle_runs(warehouse: Warehouse, args: argparse.Namespace) -> bool:
    return _output_result(_AUDIT_REPORTS[args.audit](warehouse.ledger.runs()), args)


def _build_parser() -> argparse.ArgumentParser:
    date_kwargs = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    date_parser = argparse.ArgumentParser(add_help=False)
    date_parser.add_argument(
        "--as-of",
        default=date.today(),
        help="day that recency counts to",
        **date_kwargs,
    )
    date_parser.add_argument(
        "--start", help="first day of the range (default: the 1st)", **date_kwargs
    )
    date_parser.add_argument(
        "--end", help="last day of the range (default: --as-of)", **date_kwargs
    )
    date_parser.add_argument(
        "--day", help="day of the daily summary (default: --end)", **date_kwargs
    )
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    output_parser.add_argument(
        "--show", type=int, default=20, help="rows to print without --output"
    )
    database_parser = argparse.ArgumentParser(add_help=False)
    database_parser.add_argument(
        "--database", help="also declare the tables in this catalog database"
    )

    parser = argparse.ArgumentParser(
        prog="tillstar", description="A retail warehouse on Spark."
    )
    parser.add_argument("--warehouse", required=True, help="the warehouse's folder")
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler, help_text: str, *parents
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, parents=parents)
        subparser.set_defaults(action=handler)
        return subparser

    load_parser = add_command(
        "load", _handle_load, "load feeds into the warehouse", database_parser
    )
    load_parser.add_argument("mode", choices=RUN_MODES)
    load_parser.add_argument(
        "--feeds", required=True, help="the folder that holds <feed>.parquet"
    )
    load_parser.add_argument(
        "--calendar-through",
        help="first extend the calendar to this day",
        **date_kwargs,
    )
    load_parser.add_argument(
        "--take-over", action="store_true", help="the last writer was killed"
    )
    report_parser = add_command(
        "report", _handle_report, "run one standard report", date_parser, output_parser
    )
    report_parser.add_argument("name", choices=STANDARD_REPORTS)
    add_command(
        "publish",
        _handle_publish,
        "write all standard reports as tables",
        date_parser,
        database_parser,
    )
    sql_parser = add_command(
        "sql", _handle_sql, "run SQL over the warehouse's tables", output_parser
    )
    sql_parser.add_argument("text")
    sql_parser.add_argument(
        "--bind", nargs=2, action="append", default=[], metavar=("NAME", "VALUE")
    )
    add_command(
        "runs", _handle_runs, "audit the load runs", output_parser
    ).add_argument("audit", choices=_AUDIT_REPORTS)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code."""
    args = _build_parser().parse_args(argv)
    return 0 if args.action(Warehouse(build_session(), args.warehouse), args) else 1


if __name__ == "__main__":
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillstar").setLevel(logging.INFO)
    sys.exit(main())
