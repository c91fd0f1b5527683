"""Load a backlog of sales deliveries, recording one ledger run per delivery."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame

from tillstar.functions.literals import literal
from tillstar.operators import facts
from tillstar.operators.cleaning import log_cleaning_counts
from tillstar.operators.relational import aggregate, with_columns
from tillstar.session import run_concurrently
from tillstar.sources.ledger import RunMetrics, utc_now
from tillstar.sources.scratch import new_scratch_path
from tillstar.sources.tables import write_table
from tillstar.sources.warehouse import Warehouse

DELIVERY_DDL = (
    "batch_date date, run_id bigint, rows_processed bigint, rows_rejected bigint, "
    "rows_ignored bigint, rows_inserted bigint, inserted_net_revenue decimal(22,2), "
    "fact_rows_after bigint"
)


@dataclass(frozen=True)
class DeliveryStats:
    """Load statistics for one delivery. Each line is rejected, ignored as already stored, or inserted."""

    batch_date: date
    run_id: int
    rows_processed: int
    rows_rejected: int
    rows_ignored: int
    rows_inserted: int
    inserted_net_revenue: Decimal
    fact_rows_after: int


def _aggregate_by_delivery(df: DataFrame, agg_expr: str) -> dict:
    return dict(aggregate(df, ["batch_date"], agg_expr).collect())


class _BacklogPlan:
    """The new facts for each delivery, computed in one pass as if they were loaded in order."""

    def __init__(self, warehouse: Warehouse, lines: DataFrame):
        spark, star = warehouse.spark, warehouse.star()
        candidates = facts.deduplicate_candidates(
            facts.build_fact_candidates(lines, star), per_delivery=True
        )
        batch = facts.classify_candidates(
            facts.mark_cross_delivery_duplicates(candidates),
            star,
            warehouse.last_sale_key(),
            tally_by="struct(batch_date, outcome)",
        )
        self._warehouse = warehouse
        self._tally = batch.tally
        self._new = write_table(
            batch.new.hint("rebalance", "batch_date"),
            new_scratch_path(spark, "backlog"),
            "batch_date",
        )
        self._revenue, self._fact_rows = run_concurrently(
            spark,
            [
                lambda: _aggregate_by_delivery(self._new, "sum(net_revenue)"),
                star.sales.count,
            ],
        )
        # Surrogate keys were assigned across all deliveries, so offset each delivery's keys to
        # keep them above those of the previous delivery.
        self._key_lift = 0
        self._key_span = batch.tally.total()

    def commit(
        self, batch_date: date, rows_processed: int, run: RunMetrics
    ) -> DeliveryStats:
        """Append the next delivery's new facts."""
        inserted = self._tally[batch_date, facts.NEW]
        ignored = self._tally[batch_date, facts.ALREADY_STORED]
        cleaned_count = sum(
            self._tally[batch_date, outcome] for outcome in facts.PASSED_CLEANING
        )
        log_cleaning_counts(f"sales of {batch_date}", rows_processed, cleaned_count)
        if inserted:
            delivery_df = self._new.filter(f"batch_date = {literal(batch_date)}")
            rekeyed_df = with_columns(
                delivery_df, sale_key=f"sale_key + {self._key_lift}"
            )
            self._warehouse.append_facts(
                facts.add_audit_timestamps(rekeyed_df, utc_now())
            )
            run.add(rows_inserted=inserted)
            self._key_lift += self._key_span
            self._fact_rows += inserted
        return DeliveryStats(
            batch_date=batch_date,
            run_id=run.run_id,
            rows_processed=rows_processed,
            rows_rejected=rows_processed - ignored - inserted,
            rows_ignored=ignored,
            rows_inserted=inserted,
            inserted_net_revenue=self._revenue.get(batch_date, Decimal("0.00")),
            fact_rows_after=self._fact_rows,
        )


def load_backlog(warehouse: Warehouse, lines: DataFrame) -> list[DeliveryStats]:
    """Load each ``batch_date`` as a separate incremental run, oldest first.

    Deliveries are cleaned independently, so a line rejected in one can still load from a later one.
    Comparing against the stored facts is expensive, so the first run does it for all deliveries.
    """
    row_counts = _aggregate_by_delivery(lines, "count(*)")
    plan, delivery_stats = None, []
    with warehouse.writing():
        for batch_date, rows_processed in sorted(row_counts.items()):
            with warehouse.ledger.run("incremental") as run:
                run.add(rows_processed=rows_processed)
                plan = plan or _BacklogPlan(warehouse, lines)
                delivery_stats.append(plan.commit(batch_date, rows_processed, run))
    return delivery_stats
