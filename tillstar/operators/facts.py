"""Validation, deduplication and surrogate key assignment for the sales fact table.

A sales line is identified by its transaction and product, regardless of its date.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from tillstar.functions.literals import literal
from tillstar.operators.cleaning import CONSTRAINT_VIOLATION, validate_rows
from tillstar.operators.fitting import as_stored
from tillstar.operators.keys import build_key_map
from tillstar.operators.numbering import get_max_key, number_rows
from tillstar.operators.relational import (
    aggregate,
    broadcast_if_small,
    deduplicate_with_counts,
    with_columns,
)
from tillstar.schema import ARRIVAL_COLUMNS, PRODUCTS, SALES, SALES_FEED
from tillstar.sources.scratch import durable
from tillstar.star import Star

LINE_KEY = list(SALES.business_key)

# Fact columns sourced from the sales line; the load generates the rest.
LINE_FIELDS = [
    field
    for field in SALES.fields
    if field.name not in ("sale_key", "created_at", "updated_at")
]
LINE_COLUMNS = [field.name for field in LINE_FIELDS]

# Load outcomes for lines that pass validation.
NEW = "new"
ALREADY_STORED = "already_stored"
PASSED_CLEANING = (NEW, ALREADY_STORED, CONSTRAINT_VIOLATION)


def build_fact_candidates(
    lines_df: DataFrame, star: Star, *extra_columns: str
) -> DataFrame:
    """Project every line to the fact schema, with its rejection ``reason``, if any."""
    return validate_rows(lines_df, SALES_FEED, star, must_fit=True).selectExpr(
        *ARRIVAL_COLUMNS, *extra_columns, *map(as_stored, LINE_FIELDS), "reason"
    )


def deduplicate_candidates(
    candidates_df: DataFrame, *, per_delivery: bool = False
) -> DataFrame:
    """Keep the first candidate per transaction and product, valid or not, with a ``copies`` count.

    Deduplicating on product key rather than product id lets the join with stored facts reuse the
    partitioning. The only extra lines it collapses are those that would be rejected anyway.
    """
    dedup_key = [*LINE_KEY, "batch_date"] if per_delivery else LINE_KEY
    return deduplicate_with_counts(candidates_df, dedup_key, "arrival_seq")


def mark_cross_delivery_duplicates(candidates_df: DataFrame) -> DataFrame:
    """Mark valid candidates as already stored if an earlier delivery has a valid copy.

    The input must already be deduplicated within each delivery.
    """
    prior_valid_count = (
        f"count_if(reason IS NULL) OVER (PARTITION BY {', '.join(LINE_KEY)} "
        "ORDER BY batch_date, arrival_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    return with_columns(
        candidates_df,
        reason=f"coalesce(reason, IF({prior_valid_count} > 0, '{ALREADY_STORED}', NULL))",
    )


@dataclass(frozen=True)
class ClassifiedBatch:
    """Checkpointed candidates with their final ``outcome``; new rows also have a ``sale_key``."""

    lines: DataFrame
    tally: Counter
    last_stored_key: int

    @property
    def new(self) -> DataFrame:
        return self.lines.filter(f"outcome = '{NEW}'")

    @property
    def acceptable(self) -> DataFrame:
        return self.lines.filter(f"outcome IN ('{NEW}', '{ALREADY_STORED}')")


def classify_candidates(
    candidates_df: DataFrame,
    star: Star,
    last_stored_key: int,
    tally_by: str = "outcome",
) -> ClassifiedBatch:
    """Classify candidates against the fact table and assign surrogate keys to the new ones.

    Existing facts take precedence. Each candidate carries a ``copies`` count, so the tally sums to
    the raw line count.
    """
    outcome_expr = f"coalesce(reason, IF(stored_key IS NULL, '{NEW}', '{ALREADY_STORED}')) AS outcome"
    classified_df, counts = number_rows(
        star.with_stored_keys(candidates_df).selectExpr(
            "* EXCEPT (reason, stored_key)", outcome_expr
        ),
        SALES.key,
        after=last_stored_key,
        where=f"outcome = '{NEW}'",
        tally_by=tally_by,
        copies="copies",
    )
    return ClassifiedBatch(classified_df, counts, last_stored_key)


def get_matching_facts(lines_df: DataFrame, line_count: int, star: Star) -> DataFrame:
    """Return the facts matching these lines. Small inputs are broadcast to avoid a fact shuffle."""
    keys_df = broadcast_if_small(lines_df.select(*LINE_KEY), line_count)
    return star.sales.join(keys_df, LINE_KEY, "left_semi")


def add_audit_timestamps(new_lines_df: DataFrame, loaded_at: datetime) -> DataFrame:
    """Return new lines as complete fact rows, with both audit timestamps set to the load time."""
    load_timestamp = literal(loaded_at)
    return new_lines_df.selectExpr(
        SALES.key,
        *LINE_COLUMNS,
        f"{load_timestamp} AS created_at",
        f"{load_timestamp} AS updated_at",
    )


def assign_sale_keys(lines_df: DataFrame, star: Star) -> DataFrame:
    """Look up each line's existing sale key, or assign the next gapless key in arrival order."""
    keyed_df = lines_df.filter("transaction_id IS NOT NULL").join(
        build_key_map(star.products, PRODUCTS), "product_id"
    )
    first_arrivals_df = aggregate(keyed_df, LINE_KEY, "min(arrival_seq) AS arrival_seq")
    numbered = number_rows(
        star.with_stored_keys(first_arrivals_df).orderBy("arrival_seq"),
        "next_key",
        after=get_max_key(star.sales, SALES.key),
        where="stored_key IS NULL",
    )
    return numbered.rows.selectExpr(
        "transaction_id",
        "product_key",
        "arrival_seq",
        "coalesce(stored_key, next_key) AS sale_key",
        "stored_key IS NULL AS is_new",
    )


def find_resent_conflicts(
    lines_df: DataFrame,
    star: Star,
    report_columns: Sequence[str] = ("quantity", "net_revenue"),
) -> DataFrame:
    """Return valid resent lines that differ from the stored fact but that a load would skip."""
    compare_columns = [name for name in LINE_COLUMNS if name not in LINE_KEY]
    incoming_df = deduplicate_candidates(
        build_fact_candidates(lines_df, star, "product_id")
    ).filter("reason IS NULL")
    incoming_df = durable(
        star.with_stored_keys(incoming_df).filter("stored_key IS NOT NULL")
    )
    stored_df = get_matching_facts(incoming_df, incoming_df.count(), star).selectExpr(
        "sale_key", *LINE_KEY, *(f"{name} AS stored_{name}" for name in compare_columns)
    )
    diff_exprs = ", ".join(
        f"IF({name} != stored_{name}, '{name}', NULL)" for name in compare_columns
    )
    return (
        incoming_df.join(stored_df, LINE_KEY)
        .selectExpr(
            "sale_key",
            "arrival_seq",
            "transaction_id",
            "product_id",
            f"concat_ws(',', {diff_exprs}) AS changed_columns",
            *(
                expr
                for name in report_columns
                for expr in (f"stored_{name}", f"{name} AS sent_{name}")
            ),
        )
        .filter("changed_columns != ''")
    )
