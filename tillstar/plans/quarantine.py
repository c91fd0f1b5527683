"""Quarantine rejected rows for manual review, or for retry once late master data arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillstar.functions.literals import literal_list
from tillstar.operators import facts
from tillstar.operators.cleaning import rejected
from tillstar.operators.keys import IS_RESOLVED, resolve_keys
from tillstar.plans.loads import append_new_facts
from tillstar.schema import MASTER_TABLES, SALES_FEED, Feed
from tillstar.sources.ledger import RunMetrics
from tillstar.sources.tables import write_table
from tillstar.sources.versions import VersionedTable
from tillstar.sources.warehouse import Warehouse
from tillstar.star import Star

_BUSINESS_IDS = [name for table in MASTER_TABLES for name in table.business_key]
_IS_ORPHAN = f"coalesce(reason IN ({literal_list(_BUSINESS_IDS)}), false)"


def quarantine_sales(lines: DataFrame, star: Star, output_dir: str) -> DataFrame:
    """Write sales lines that fail cleaning to a new table, with all columns and the reason."""
    return write_table(rejected(lines, SALES_FEED, star), output_dir)


def quarantine_master_rows(df: DataFrame, feed: Feed, output_dir: str) -> DataFrame:
    """Write rows that fail cleaning or constraints to a new table, with all columns and the reason."""
    return write_table(rejected(df, feed, must_fit=True), output_dir)


def get_orphan_table(warehouse: Warehouse) -> VersionedTable:
    """Return the table of sales lines that reference an unknown customer, product or store."""
    return warehouse.versioned("held_sales", SALES_FEED.ddl)


def hold_orphans(warehouse: Warehouse, lines: DataFrame) -> None:
    """Add lines rejected for an unknown business key to the orphan table, without duplicates."""
    orphan_table = get_orphan_table(warehouse)
    orphans_df = rejected(lines, SALES_FEED, warehouse.star()).filter(_IS_ORPHAN)
    orphan_table.replace(
        orphans_df.selectExpr(*SALES_FEED.columns).union(orphan_table.read()).distinct()
    )


def retry_held_lines(warehouse: Warehouse, run: RunMetrics) -> DataFrame:
    """Load orphan lines whose business keys now resolve, and keep the rest in the orphan table.

    Returns each line's ``outcome``: 'still_unknown', 'invalid', 'already_stored' or 'loaded'.
    Facts are committed before the orphan table is updated, so a failure in between loses no data.
    """
    orphan_table = get_orphan_table(warehouse)
    star = warehouse.star()
    lines = orphan_table.read()
    resolved_df = facts.build_fact_candidates(lines, star, *_BUSINESS_IDS).filter(
        f"NOT {_IS_ORPHAN}"
    )
    candidates = facts.mark_cross_delivery_duplicates(resolved_df).selectExpr(
        "*", "1 AS copies"
    )
    batch = facts.classify_candidates(candidates, star, warehouse.last_sale_key())
    run.add(rows_processed=lines.count())

    append_new_facts(warehouse, batch, run)
    unresolved_df = resolve_keys(lines, star).filter(f"NOT ({IS_RESOLVED})")
    orphan_table.replace(unresolved_df.selectExpr(*SALES_FEED.columns))

    output_columns = ["arrival_seq", "transaction_id", *_BUSINESS_IDS]
    outcome_expr = f"""CASE outcome WHEN '{facts.NEW}' THEN 'loaded'
                               WHEN '{facts.ALREADY_STORED}' THEN 'already_stored'
                               ELSE 'invalid' END AS outcome"""
    remaining_df = orphan_table.read().selectExpr(
        *output_columns, "'still_unknown' AS outcome"
    )
    return batch.lines.selectExpr(*output_columns, outcome_expr).union(remaining_df)
