"""Dimension upserts and SCD Type 2 history."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillstar.operators.cleaning import validate_rows
from tillstar.operators.fitting import as_stored
from tillstar.operators.keys import build_key_map
from tillstar.operators.numbering import get_max_key, number_rows
from tillstar.operators.relational import (
    broadcast_if_small,
    deduplicate_with_counts,
    keep_first,
)
from tillstar.schema import ARRIVAL_COLUMNS, Feed, Table

# Row-level merge outcomes.
INSERTED = "inserted"
REPLACED = "replaced"
UNCHANGED = "untouched"
STALE = "outdated"


class MergeResult(NamedTuple):
    """The merged dimension and the batch's row counts by outcome or rejection reason."""

    dimension: DataFrame
    tally: Counter


def deduplicate_and_validate(
    df: DataFrame, feed: Feed, *, per_delivery: bool = False
) -> DataFrame:
    """Return the first row per business key, cast to the dimension's types.

    Each row includes its ``copies`` count and its rejection ``reason``, if any.
    """
    typed_df = validate_rows(df, feed, must_fit=True).selectExpr(
        *ARRIVAL_COLUMNS, *map(as_stored, feed.stored_fields), "reason"
    )
    dedup_key = [*feed.key, "batch_date"] if per_delivery else feed.key
    return deduplicate_with_counts(typed_df, dedup_key, "arrival_seq")


def get_latest_valid_records(df: DataFrame, feed: Feed) -> DataFrame:
    """Return the latest valid record per business key, cleaning each delivery independently."""
    valid_df = deduplicate_and_validate(df, feed, per_delivery=True).filter(
        "reason IS NULL"
    )
    return keep_first(valid_df, feed.key, "batch_date DESC")


def merge(
    target_df: DataFrame, batch_df: DataFrame, table: Table, *, newer_only: bool = False
) -> MergeResult:
    """Upsert a batch into a dimension by business key, leaving all other rows unchanged.

    ``batch_df`` must have one row per business key, as returned by ``deduplicate_and_validate``.
    Surrogate keys never change, so existing fact references stay valid; new keys continue from the
    current maximum. With ``newer_only``, updates older than the stored row's delivery are skipped.
    """
    key, attributes = table.key, table.columns[1:]
    is_stale = "batch_date < last_batch_date" if newer_only else "false"
    classified_df = batch_df.join(
        build_key_map(target_df, table, "last_batch_date"),
        list(table.business_key),
        "left",
    ).selectExpr(
        key,
        *attributes,
        f"""CASE WHEN reason IS NOT NULL THEN reason
                 WHEN {key} IS NULL THEN '{INSERTED}'
                 WHEN {is_stale} THEN '{STALE}'
                 ELSE '{REPLACED}' END AS outcome""",
        "batch_date",
        "copies",
    )
    classified_df, outcome_counts = number_rows(
        classified_df,
        "new_key",
        after=get_max_key(target_df, key),
        where=f"outcome = '{INSERTED}'",
        tally_by="outcome",
        copies="copies",
    )
    upserts_df = classified_df.filter(
        f"outcome IN ('{INSERTED}', '{REPLACED}')"
    ).selectExpr(
        f"coalesce({key}, new_key) AS {key}",
        *attributes,
        "outcome",
        "batch_date AS last_batch_date",
    )
    replaced_df = broadcast_if_small(
        classified_df.filter(f"outcome = '{REPLACED}'"), outcome_counts[REPLACED]
    )
    unchanged_df = target_df.join(replaced_df, key, "left_anti").selectExpr(
        *table.columns, f"'{UNCHANGED}' AS outcome", "last_batch_date"
    )
    return MergeResult(upserts_df.union(unchanged_df), outcome_counts)


def build_scd2_history(
    dimension_df: DataFrame,
    feed_df: DataFrame,
    feed: Feed,
    tracked_columns: Sequence[str],
) -> DataFrame:
    """Build SCD Type 2 history for ``tracked_columns`` from the dimension and later deliveries.

    A version starts at each business key's first record and at every change. ``valid_from`` is null
    for the stored record, and ``valid_to`` is exclusive. Each key has at most one record per
    delivery, which bounds the size of the window partitions.
    """
    [business_key] = feed.key
    valid_df = deduplicate_and_validate(feed_df, feed, per_delivery=True).filter(
        "reason IS NULL"
    )
    states_df = dimension_df.selectExpr(
        business_key, *tracked_columns, "CAST(NULL AS DATE) AS valid_from"
    ).union(valid_df.selectExpr(business_key, *tracked_columns, "batch_date"))
    window = f"OVER (PARTITION BY {business_key} ORDER BY valid_from NULLS FIRST)"
    state_expr = f"struct({', '.join(tracked_columns)})"
    return (
        states_df.selectExpr("*", f"lag({state_expr}) {window} AS state_before")
        .filter(f"{state_expr} IS DISTINCT FROM state_before")
        .selectExpr(
            business_key,
            f"row_number() {window} AS version_no",
            *tracked_columns,
            "valid_from",
            f"lead(valid_from) {window} AS valid_to",
            f"lead(false, 1, true) {window} AS is_current",
        )
    )
