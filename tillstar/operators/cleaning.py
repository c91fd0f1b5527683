"""Deduplicate, normalize and validate raw feeds.

Deduplication keeps the first row to arrive for each key and takes precedence over validation: if
that row is invalid, its key is dropped from the batch even if a later duplicate is valid.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillstar.functions.contacts import UNKNOWN_EMAIL, UNKNOWN_PHONE
from tillstar.functions.dates import parse_date_prefix
from tillstar.functions.literals import literal, literal_list
from tillstar.functions.numbers import nan_to_null
from tillstar.operators.fitting import fits, with_defaults
from tillstar.operators.keys import look_up_dimensions
from tillstar.operators.relational import (
    aggregate,
    aggregate_skew_safe,
    keep_first,
    with_columns,
)
from tillstar.schema import (
    AGE_GROUPS,
    CHANNELS,
    CUSTOMER_FEED,
    LOYALTY_TIERS,
    PRODUCT_FEED,
    SALES_FEED,
    STORE_FEED,
    STORE_TYPES,
    Feed,
)
from tillstar.sources.scratch import durable
from tillstar.star import Star

log = logging.getLogger(__name__)

# Rejection reasons that do not correspond to a rule in a cleaning policy.
DUPLICATE = "duplicate"
CONSTRAINT_VIOLATION = "does_not_fit"


@dataclass(frozen=True)
class CleaningPolicy:
    """A feed's named validation rules, in evaluation order, and its fill values for nulls."""

    rules: Mapping[str, str]
    fills: Mapping[str, str] = field(default_factory=dict)


AMOUNT_RULES = {
    "quantity": "quantity > 0",
    "unit_price": "unit_price > 0",
    "net_revenue": "net_revenue >= 0",
    "gross_profit": "gross_profit >= 0",
    "discount_pct": "discount_pct >= 0",
    "return_quantity": "return_quantity >= 0",
    "returns_exceed_quantity": "return_quantity <= quantity",
}

CLEANING_POLICIES = {
    CUSTOMER_FEED: CleaningPolicy(
        fills={"email": literal(UNKNOWN_EMAIL), "phone": literal(UNKNOWN_PHONE)},
        rules={
            "registration_date": "registration_date IS NOT NULL",
            "loyalty_tier": f"loyalty_tier IN ({literal_list(LOYALTY_TIERS)})",
            "age_group": f"age_group IN ({literal_list(AGE_GROUPS)})",
        },
    ),
    PRODUCT_FEED: CleaningPolicy(
        fills={
            "subcategory": "category",
            "supplier_id": "'SUPP0000'",
            "supplier_name": "'Unknown Supplier'",
        },
        rules={
            "unit_cost": "unit_cost > 0",
            "unit_price": "unit_price > 0",
            "margin_pct": "margin_pct >= 0",
            "introduced_date": "introduced_date IS NOT NULL",
        },
    ),
    STORE_FEED: CleaningPolicy(
        fills={"address": "'Unknown Address'", "square_footage": "0"},
        rules={
            "store_type": f"store_type IN ({literal_list(STORE_TYPES)})",
            "channel": f"channel IN ({literal_list(CHANNELS)})",
            "opening_date": "opening_date IS NOT NULL",
        },
    ),
    SALES_FEED: CleaningPolicy(
        rules={
            "customer_id": "customer_key IS NOT NULL",
            "product_id": "product_key IS NOT NULL",
            "store_id": "store_key IS NOT NULL",
            "time_key": "in_calendar",
            **AMOUNT_RULES,
            "source_system": f"source_system IN ({literal_list(CHANNELS)})",
            "transaction_date": "transaction_date IS NOT NULL",
        }
    ),
}


def normalize_values(df: DataFrame, feed: Feed) -> DataFrame:
    """Parse dates, convert NaN to null and apply the feed's fill values. No rows are dropped."""
    fills = CLEANING_POLICIES[feed].fills
    column_exprs = {}
    for stored_field in feed.stored_fields:
        expr = name = stored_field.name
        if stored_field.type == "date":
            expr = parse_date_prefix(expr)
        if feed.field(name).type == "double":
            expr = nan_to_null(expr)
        if name in fills:
            expr = f"coalesce({expr}, {fills[name]})"
        if expr != name:
            column_exprs[name] = expr
    return with_columns(df, **column_exprs)


def require_parseable_dates(df: DataFrame, feed: Feed) -> None:
    """Raise ``ValueError`` on an unparseable non-null date instead of letting cleaning drop it."""
    for stored_field in feed.stored_fields:
        if stored_field.type == "date":
            is_unparseable = f"{stored_field.name} IS NOT NULL AND {parse_date_prefix(stored_field.name)} IS NULL"
            if row := df.filter(is_unparseable).select(stored_field.name).first():
                raise ValueError(
                    f"{feed.name} has an unreadable {stored_field.name}: {row[0]!r}"
                )


def apply_rules(df: DataFrame, feed: Feed, *, must_fit: bool = False) -> DataFrame:
    """Normalize each row and add ``reason``: the first rule it fails, or null if it is valid.

    A rule that evaluates to null counts as failed.
    """
    rules = dict(CLEANING_POLICIES[feed].rules)
    if must_fit:
        rules[CONSTRAINT_VIOLATION] = fits(feed.stored_fields)
    cases = " ".join(
        f"WHEN ({rule}) IS NOT TRUE THEN '{name}'" for name, rule in rules.items()
    )
    return normalize_values(df, feed).selectExpr("*", f"CASE {cases} END AS reason")


def validate_rows(
    df: DataFrame, feed: Feed, star: Star | None = None, *, must_fit: bool = False
) -> DataFrame:
    """Run ``apply_rules`` on raw rows. The sales feed requires ``star`` for dimension lookups."""
    df = with_defaults(df, feed)
    if feed is SALES_FEED:
        if star is None:
            raise ValueError(
                "sales lines can only be cleaned against a star's dimensions"
            )
        df = look_up_dimensions(df, star)
    return apply_rules(df, feed, must_fit=must_fit)


def clean(df: DataFrame, feed: Feed, star: Star | None = None) -> DataFrame:
    """Keep the first row per key, normalize it, and drop it if it fails the feed's rules."""
    valid_df = validate_rows(
        keep_first(df, feed.key, "arrival_seq"), feed, star
    ).filter("reason IS NULL")
    return valid_df.selectExpr(
        "arrival_seq", *(stored_field.name for stored_field in feed.stored_fields)
    )


def rejected(
    df: DataFrame, feed: Feed, star: Star | None = None, *, must_fit: bool = False
) -> DataFrame:
    """Return the raw rows that ``clean`` removes, each with its rejection ``reason``.

    Duplicates are found by joining on the unique ``arrival_seq`` rather than with a window over
    the key, which avoids sending all duplicates of a hot key to a single task.
    """
    first_arrivals_df = aggregate(df, feed.key, "min(arrival_seq) AS arrival_seq")
    return (
        validate_rows(
            df.selectExpr("*", "struct(*) AS raw"), feed, star, must_fit=must_fit
        )
        .selectExpr("raw.*", "reason")
        .join(
            first_arrivals_df.selectExpr("arrival_seq", "true AS is_first"),
            "arrival_seq",
            "left",
        )
        .selectExpr(*df.columns, f"IF(is_first, reason, '{DUPLICATE}') AS reason")
        .filter("reason IS NOT NULL")
    )


def cleaning_stats(df: DataFrame, feed: Feed, star: Star | None = None) -> DataFrame:
    """Return one row with the input, output, duplicate and invalid row counts for ``clean``."""
    key_stats_df = aggregate_skew_safe(
        validate_rows(df, feed, star),
        feed.key,
        "count(*) AS copies",
        "min_by(reason IS NULL, arrival_seq) AS is_kept",
    )
    totals_df = key_stats_df.selectExpr(
        "coalesce(sum(copies), 0) AS original_count",
        "count_if(is_kept) AS cleaned_count",
        "count(*) AS key_count",
    )
    return totals_df.selectExpr(
        f"{literal(feed.name)} AS feed",
        "original_count",
        "cleaned_count",
        "original_count - cleaned_count AS removed_count",
        "original_count - key_count AS duplicate_count",
        "key_count - cleaned_count AS invalid_count",
    )


class CleaningCounts(NamedTuple):
    """Row counts before and after cleaning. Duplicates count as removed."""

    original: int
    cleaned: int

    @property
    def removed(self) -> int:
        return self.original - self.cleaned


class CleaningResult(NamedTuple):
    rows: DataFrame
    counts: CleaningCounts


def log_cleaning_counts(
    name: str, original_count: int, cleaned_count: int
) -> CleaningCounts:
    """Log and return the row counts of a cleaning step."""
    counts = CleaningCounts(original_count, cleaned_count)
    log.info("%s: %d original, %d cleaned, %d removed", name, *counts, counts.removed)
    return counts


def materialize_with_counts(
    name: str, raw_df: DataFrame, cleaned_df: DataFrame
) -> CleaningResult:
    """Materialize the cleaned rows, then log and return them with the raw and cleaned counts."""
    cleaned_df = durable(cleaned_df)
    return CleaningResult(
        cleaned_df, log_cleaning_counts(name, raw_df.count(), cleaned_df.count())
    )
