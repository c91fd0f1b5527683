"""The ledger of load runs: an append-only event log, read as one row per run."""

from __future__ import annotations

import logging
import threading
import time
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from datetime import UTC, datetime
from io import BytesIO

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillstar.operators.relational import aggregate_scalar
from tillstar.schema import RUN_EVENTS, RUN_MODES, RUN_STATUSES, require_one_of
from tillstar.sources import files
from tillstar.sources.tables import create_empty_df

log = logging.getLogger(__name__)

LEDGER_NAME = "etl_control"

# Written in SQL rather than the DataFrame API because it also defines the ledger's catalog view.
RUN_STATES = """
    SELECT run_id,
           opened.run_mode,
           opened.event_time AS start_time,
           closed.event_time AS end_time,
           IF(closed IS NULL, 'running', closed.status) AS status,
           coalesce(closed.rows_processed, 0) AS rows_processed,
           coalesce(closed.rows_inserted, 0) AS rows_inserted,
           coalesce(closed.rows_updated, 0) AS rows_updated,
           closed.error_message,
           opened.source_system
    FROM (
        SELECT run_id,
               min_by(struct(run_mode, source_system, event_time), event_id)
                   FILTER (WHERE event_type = 'start') AS opened,
               max_by(struct(event_time, status, rows_processed, rows_inserted, rows_updated,
                             error_message), event_id)
                   FILTER (WHERE event_type = 'finish') AS closed
        FROM {events}
        GROUP BY run_id
    )
    WHERE opened IS NOT NULL
"""

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
_EVENT_SCHEMA = pa.schema(
    [(field.name, _ARROW_TYPES[field.type]) for field in RUN_EVENTS.fields]
)


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime, matching the warehouse's timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def _start_file_name(run_id: int) -> str:
    return f"run-{run_id}-start.parquet"


def get_run_states(events_df: DataFrame) -> DataFrame:
    """Return one row per started run, from its first start event and its last finish event."""
    return events_df.sparkSession.sql(RUN_STATES, events=events_df)


class RunMetrics:
    """Row counts for an active run. Steps add to them on commit, so they survive a failure."""

    def __init__(self, run_id: int):
        self.run_id = run_id
        self.counts = {"rows_processed": 0, "rows_inserted": 0, "rows_updated": 0}
        self._lock = threading.Lock()

    def add(self, **counts: int) -> None:
        with self._lock:
            for name, count in counts.items():
                self.counts[name] += count


class Ledger:
    """A warehouse's run log. Each run is wrapped in ``around_run``, which may reject it."""

    def __init__(
        self,
        spark: SparkSession,
        directory: str,
        around_run: Callable[[], AbstractContextManager],
    ):
        self.spark = spark
        self.folder = directory
        self._around_run = around_run
        self._last_run_id: int | None = None

    def events(self) -> DataFrame:
        if not files.exists(self.spark, self.folder):
            return create_empty_df(self.spark, RUN_EVENTS.ddl)
        return self.spark.read.schema(RUN_EVENTS.ddl).parquet(self.folder)

    def runs(self) -> DataFrame:
        """Return the latest state of each run."""
        return get_run_states(self.events())

    def import_events(self, events_df: DataFrame) -> None:
        """Append events that were logged elsewhere. Reimporting them does not change run states."""
        events_df.selectExpr(*RUN_EVENTS.columns).write.mode("append").parquet(
            self.folder
        )
        self._last_run_id = None

    def start(self, mode: str, source_system: str | None = "ALL") -> int:
        """Start a run and return its id."""
        require_one_of(RUN_MODES, mode)
        run_id = self._last_run_id = self._next_run_id()
        self._log_call(run_id, "start", run_mode=mode, source_system=source_system)
        return run_id

    def finish(
        self,
        run_id: int,
        status: str,
        rows_processed: int = 0,
        rows_inserted: int = 0,
        rows_updated: int = 0,
        error_message: str | None = None,
    ) -> None:
        """Record or correct a run's outcome. An id with no start event is omitted from ``runs``."""
        require_one_of(RUN_STATUSES, status)
        self._log_call(
            run_id,
            "finish",
            status=status,
            rows_processed=rows_processed,
            rows_inserted=rows_inserted,
            rows_updated=rows_updated,
            error_message=error_message,
        )

    @contextmanager
    def run(self, mode: str, source_system: str | None = "ALL") -> Iterator[RunMetrics]:
        """Record the enclosed block as one run. Exceptions are recorded and re-raised."""
        with self._around_run():
            metrics = RunMetrics(self.start(mode, source_system))
            try:
                yield metrics
            except BaseException as error:
                message = f"{type(error).__name__}: {error}"
                self.finish(
                    metrics.run_id, "failed", **metrics.counts, error_message=message
                )
                raise
            self.finish(metrics.run_id, "completed", **metrics.counts)
        log.info("%s run %d completed: %s", mode, metrics.run_id, metrics.counts)

    def _next_run_id(self) -> int:
        """Return the next run id.

        A stream starts many runs, so the log is only rescanned if another job has started one.
        """
        if self._last_run_id is not None:
            next_id = self._last_run_id + 1
            if not files.exists(
                self.spark, f"{self.folder}/{_start_file_name(next_id)}"
            ):
                return next_id
        return aggregate_scalar(self.events(), "coalesce(max(run_id), 0) + 1")

    def _log_call(self, run_id: int, event_type: str, **values) -> None:
        """Write an event without a Spark job, so it is recorded even after executor loss."""
        event_id = time.time_ns()
        event = dict(
            event_id=event_id,
            run_id=run_id,
            event_type=event_type,
            event_time=utc_now(),
        )
        buffer = BytesIO()
        pq.write_table(pa.Table.from_pylist([event | values], _EVENT_SCHEMA), buffer)
        file_name = (
            _start_file_name(run_id)
            if event_type == "start"
            else f"run-{run_id}-{event_id}.parquet"
        )
        files.add_file(self.spark, self.folder, file_name, buffer.getvalue())
