"""Audit reports on the load runs recorded in the run ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.dates import seconds_between
from tillstar.functions.numbers import ratio
from tillstar.operators.relational import aggregate


def _newest_first(runs: DataFrame) -> DataFrame:
    return runs.orderBy(F.desc("start_time"), F.desc("run_id"))


def _mean(expr: str) -> str:
    return ratio(f"sum(CAST({expr} AS DECIMAL(19,0)))", "count(*)", places=4)


def recent_runs(runs: DataFrame, count: int = 10) -> DataFrame:
    """Return the most recently started runs, regardless of status."""
    return _newest_first(runs).limit(count)


def failed_runs(runs: DataFrame) -> DataFrame:
    """Return all failed runs with their partial counts and errors, newest first."""
    return _newest_first(runs.filter("status = 'failed'"))


def run_performance(runs: DataFrame) -> DataFrame:
    """Return the average row count and duration of completed runs, per run mode."""
    return aggregate(
        runs.filter("status = 'completed'"),
        ["run_mode"],
        f"{_mean('rows_processed')} AS avg_rows",
        f"{_mean(seconds_between('start_time', 'end_time'))} AS avg_duration_sec",
    )
