"""Load feeds into a warehouse.

Every step is idempotent: dimensions are upserted by business key and facts are appended only if
they are missing. After a failure at any point, rerunning the same load completes it.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame

from tillstar.functions.literals import literal
from tillstar.operators import calendar, dimensions, facts, till
from tillstar.operators.cleaning import (
    CONSTRAINT_VIOLATION,
    CleaningCounts,
    materialize_with_counts,
    log_cleaning_counts,
)
from tillstar.operators.fitting import as_stored, fits
from tillstar.operators.relational import aggregate
from tillstar.schema import (
    CALENDAR,
    MASTER_FEEDS,
    MASTER_TABLES,
    RUN_MODES,
    SALES,
    SALES_FEED,
    Feed,
    Table,
    require_one_of,
)
from tillstar.session import run_concurrently
from tillstar.sources import csv_exports
from tillstar.sources.ledger import RunMetrics, utc_now
from tillstar.sources.scratch import durable
from tillstar.sources.tables import FeedReader, feeds_at
from tillstar.sources.warehouse import Warehouse
from tillstar.star import Star

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TableLoadResult:
    """Row counts from loading one table."""

    table: Table
    cleaning: CleaningCounts
    inserted: int
    replaced: int


@dataclass(frozen=True)
class SalesLoadResult(TableLoadResult):
    """Row counts from loading the fact table, plus the outcome of each line."""

    batch: facts.ClassifiedBatch


@dataclass(frozen=True)
class TillLoadResult:
    """The result of loading till lines, with counts by reason of those ``dropped`` beforehand."""

    sales: SalesLoadResult
    dropped: Counter


def extend_calendar(warehouse: Warehouse, end_date: date) -> None:
    """Extend the calendar through ``end_date``, so sales on the new dates are no longer rejected."""
    with warehouse.writing():
        existing_df = warehouse.star().calendar
        extended_df = existing_df.union(
            calendar.generate_calendar_days(existing_df, end_date)
        )
        warehouse.dimension_versions(CALENDAR).replace(extended_df)


def load_calendar(
    warehouse: Warehouse, run: RunMetrics, source_df: DataFrame | None = None
) -> TableLoadResult:
    """Populate the calendar if it is empty; otherwise leave it unchanged.

    Uses the default date range unless ``source_df`` is given, for example to mark holidays. Its
    rows are cleaned and renumbered, and must have the calendar's columns and an ``arrival_seq``.
    """
    existing_df = warehouse.star().calendar
    if source_df is None:
        calendar_df = calendar.generate_calendar_days(
            existing_df, calendar.CALENDAR_END_DATE
        )
        counts = log_cleaning_counts(
            CALENDAR.name,
            calendar.DEFAULT_CALENDAR_DAYS,
            calendar.DEFAULT_CALENDAR_DAYS,
        )
    else:
        valid_df = calendar.clean_calendar(source_df).filter(fits(CALENDAR.fields))
        calendar_df, counts = materialize_with_counts(
            CALENDAR.name, source_df, valid_df
        )

    run.add(rows_processed=counts.original)
    if not existing_df.isEmpty():
        return TableLoadResult(CALENDAR, counts, 0, 0)
    calendar_df = calendar_df.selectExpr(*map(as_stored, CALENDAR.fields))
    warehouse.dimension_versions(CALENDAR).replace(calendar_df)
    run.add(rows_inserted=counts.cleaned)
    return TableLoadResult(CALENDAR, counts, counts.cleaned, 0)


def merge_dimension(
    warehouse: Warehouse,
    table: Table,
    batch_df: DataFrame,
    run: RunMetrics,
    *,
    newer_only: bool = False,
) -> Counter:
    """Upsert a batch into a dimension and return the batch's row counts by outcome."""
    existing_df = warehouse.dimension(table)
    merged_df, outcome_counts = dimensions.merge(
        existing_df, batch_df, table, newer_only=newer_only
    )
    warehouse.dimension_versions(table).replace(merged_df)
    run.add(
        rows_inserted=outcome_counts[dimensions.INSERTED],
        rows_updated=outcome_counts[dimensions.REPLACED],
    )
    return outcome_counts


def load_dimension(
    warehouse: Warehouse, feed: Feed, df: DataFrame, run: RunMetrics
) -> TableLoadResult:
    """Clean one batch of master data and upsert the rows that meet the dimension's constraints."""
    outcome_counts = merge_dimension(
        warehouse, feed.target, dimensions.deduplicate_and_validate(df, feed), run
    )
    run.add(rows_processed=outcome_counts.total())
    inserted = outcome_counts[dimensions.INSERTED]
    replaced = outcome_counts[dimensions.REPLACED]
    counts = log_cleaning_counts(
        feed.name,
        outcome_counts.total(),
        inserted + replaced + outcome_counts[CONSTRAINT_VIOLATION],
    )
    return TableLoadResult(feed.target, counts, inserted, replaced)


def append_new_facts(
    warehouse: Warehouse,
    batch: facts.ClassifiedBatch,
    run: RunMetrics,
    loaded_at: datetime | None = None,
    commits: int = 1,
) -> None:
    """Append a batch's new lines in key order. More ``commits`` mean less work lost on failure."""
    if commits < 1:
        raise ValueError("a load needs at least one commit")
    new_facts_df = facts.add_audit_timestamps(batch.new, loaded_at or utc_now())
    new_count = batch.tally[facts.NEW]
    key_bounds = {
        batch.last_stored_key + new_count * i // commits for i in range(commits + 1)
    }
    for low, high in pairwise(sorted(key_bounds)):
        warehouse.append_facts(
            new_facts_df.filter(f"sale_key > {low} AND sale_key <= {high}")
        )
        run.add(rows_inserted=high - low)


def load_sales(
    warehouse: Warehouse,
    lines: DataFrame,
    run: RunMetrics,
    *,
    star: Star | None = None,
    per_delivery: bool = False,
    loaded_at: datetime | None = None,
    commits: int = 1,
) -> SalesLoadResult:
    """Append the lines that pass cleaning, meet the table's constraints and are not yet stored.

    Late-arriving lines are accepted regardless of age. Lines are validated against ``star``, which
    defaults to the current warehouse state. With ``per_delivery``, the result is equivalent to
    loading each ``batch_date`` separately, oldest first.
    """
    star = star or warehouse.star()
    candidates = facts.deduplicate_candidates(
        facts.build_fact_candidates(lines, star), per_delivery=per_delivery
    )
    if per_delivery:
        candidates = facts.mark_cross_delivery_duplicates(candidates)
    batch = facts.classify_candidates(candidates, star, warehouse.last_sale_key())
    cleaned_count = sum(batch.tally[outcome] for outcome in facts.PASSED_CLEANING)
    counts = log_cleaning_counts(SALES_FEED.name, batch.tally.total(), cleaned_count)
    run.add(rows_processed=counts.original)

    append_new_facts(warehouse, batch, run, loaded_at, commits)
    return SalesLoadResult(SALES, counts, batch.tally[facts.NEW], 0, batch)


def load_master_data(
    warehouse: Warehouse, feeds: FeedReader, run: RunMetrics
) -> list[TableLoadResult]:
    """Upsert the customer, product and store feeds concurrently, as they are independent."""
    jobs = [
        partial(load_dimension, warehouse, feed, feeds(feed), run)
        for feed in MASTER_FEEDS
    ]
    return run_concurrently(warehouse.spark, jobs)


def _get_last_merged_star(warehouse: Warehouse) -> Star:
    """Return the star schema with only the customers, products and stores in the last upsert."""
    full_star = warehouse.star()

    def get_table(table: Table) -> DataFrame:
        if table in MASTER_TABLES:
            return warehouse.dimension(table).filter(
                f"outcome != '{dimensions.UNCHANGED}'"
            )
        return full_star.table(table)

    return Star(get_table, full_star.with_stored_keys)


def initial_load(warehouse: Warehouse, feeds: FeedReader) -> list[TableLoadResult]:
    """Load all four feeds in one run: dimensions first, then sales.

    The warehouse need not be empty. An initial load is treated as a full extract, so sales must
    reference customers, products and stores loaded in the same run.
    """
    with warehouse.ledger.run("initial") as run:
        dimension_loads = [
            partial(load_calendar, warehouse, run),
            partial(load_master_data, warehouse, feeds, run),
        ]
        calendar_result, master_results = run_concurrently(
            warehouse.spark, dimension_loads
        )
        sales_result = load_sales(
            warehouse, feeds(SALES_FEED), run, star=_get_last_merged_star(warehouse)
        )
        return [calendar_result, *master_results, sales_result]


def incremental_load(
    warehouse: Warehouse, feeds: FeedReader, commits: int = 1
) -> SalesLoadResult:
    """Load the sales feed against the existing dimensions in one run."""
    with warehouse.ledger.run("incremental") as run:
        return load_sales(warehouse, feeds(SALES_FEED), run, commits=commits)


def load_exports(
    warehouse: Warehouse, landing_dir: str, loaded_at: datetime | None = None
) -> SalesLoadResult:
    """Load all CSV exports in ``landing_dir`` in one run. Malformed lines are counted and skipped."""
    with warehouse.ledger.run("incremental") as run:
        # The records are read twice, and checkpointing is cheaper than parsing them again.
        records = csv_exports.read_exports(warehouse.spark, landing_dir)
        records = durable(records.drop("note", "raw_line"))
        malformed_count = records.filter("status = 'malformed'").count()
        log.info("%d malformed lines in %s", malformed_count, landing_dir)
        run.add(rows_processed=malformed_count)
        return load_sales(
            warehouse, csv_exports.as_sales_feed(records), run, loaded_at=loaded_at
        )


def load_till_lines(
    warehouse: Warehouse, till_lines: DataFrame, horizon: date
) -> TillLoadResult:
    """Price till lines and load them in one run, counting every input row as processed.

    The calendar is first extended to the latest upload date on or before ``horizon``, so a bad
    timestamp cannot extend it further. Rows are dropped for the reasons in ``till.with_drop_reason``
    or as duplicates ('repeated'). The rest are validated like any other sales lines.
    """
    with warehouse.ledger.run("incremental") as run:
        validated_df = till.with_drop_reason(till_lines, warehouse.star())
        upload_date_expr = "date(received_at)"
        last_upload_expr = f"max({upload_date_expr}) FILTER (WHERE {upload_date_expr} <= {literal(horizon)})"
        reason_stats = aggregate(
            validated_df, ["drop_reason"], "count(*)", last_upload_expr
        ).collect()
        if upload_dates := [day for _, _, day in reason_stats if day]:
            extend_calendar(warehouse, max(upload_dates))

        valid_timestamp_df = till_lines.filter(f"NOT ({till.SOLD_AFTER_UPLOAD})")
        lines = durable(till.to_sales_feed(valid_timestamp_df, warehouse.star()))
        drop_counts = Counter(
            {reason or "repeated": count for reason, count, _ in reason_stats}
        )
        drop_counts -= Counter(repeated=lines.count())
        log.info("till lines dropped: %s", dict(drop_counts))
        run.add(rows_processed=drop_counts.total())
        lines = lines.withColumnRenamed("line_id", "arrival_seq")
        return TillLoadResult(load_sales(warehouse, lines, run), drop_counts)


def run_load(mode: str, feed_paths: Mapping[str, str], warehouse: Warehouse) -> bool:
    """Run a load from the Parquet feeds at ``feed_paths`` and return whether it succeeded.

    Failures are logged and recorded in the ledger. An unknown mode raises before a run is started.
    """
    require_one_of(RUN_MODES, mode)
    load_fn = initial_load if mode == "initial" else incremental_load
    try:
        load_fn(warehouse, feeds_at(warehouse.spark, feed_paths))
    except Exception:
        log.exception("the %s load failed", mode)
        return False
    return True
