"""Pre-load data quality checks on raw feeds. Each check scans its feed once."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillstar.functions.contacts import email_status, phone_status
from tillstar.functions.dates import parse_date_prefix
from tillstar.functions.literals import literal
from tillstar.functions.numbers import nan_to_null
from tillstar.operators.cleaning import AMOUNT_RULES, normalize_values
from tillstar.operators.fitting import DomainConstraint, get_domain_constraint
from tillstar.operators.relational import aggregate, aggregate_to_rows
from tillstar.schema import ARRIVAL_COLUMNS, SALES_FEED, Feed


def _value_expr(feed: Feed, name: str) -> str:
    return nan_to_null(name) if feed.field(name).type == "double" else name


def missing_values(df: DataFrame, feed: Feed) -> DataFrame:
    """Count null or NaN values in each column that the warehouse requires."""
    return aggregate_to_rows(
        df,
        [
            {
                "table_name": literal(feed.name),
                "column_name": literal(field.name),
                "rows_checked": "count(*)",
                "violations": f"count_if({_value_expr(feed, field.name)} IS NULL)",
            }
            for field in feed.stored_fields
            if field.required
        ],
    )


def find_domain_violations(df: DataFrame, feed: Feed) -> DataFrame:
    """Return columns with domain violations, with the count and first offending ``arrival_seq``."""
    checks = []
    for field in feed.stored_fields:
        value = _value_expr(feed, field.name)
        constraint = get_domain_constraint(field, value)
        if field.type == "date":
            constraint = DomainConstraint(
                "date", f"({value} IS NULL OR {parse_date_prefix(value)} IS NOT NULL)"
            )
        if constraint:
            violation_seq = f"IF(NOT {constraint.condition}, arrival_seq, NULL)"
            checks.append(
                {
                    "table_name": literal(feed.name),
                    "column_name": literal(field.name),
                    "check_name": literal(constraint.kind),
                    "violations": f"count({violation_seq})",
                    "first_arrival_seq": f"min({violation_seq})",
                }
            )
    return aggregate_to_rows(df, checks).filter("violations > 0")


def find_duplicate_keys(df: DataFrame, feed: Feed) -> DataFrame:
    """Return duplicate business keys with their row count and number of distinct versions."""
    payload_columns = [name for name in feed.columns if name not in ARRIVAL_COLUMNS]
    versions = aggregate(
        df,
        payload_columns,
        "count(*) AS copies",
        "min(arrival_seq) AS first",
        "max(arrival_seq) AS last",
    )
    key_counts = aggregate(
        versions,
        feed.key,
        "sum(copies) AS copies",
        "count(*) AS versions",
        "min(first) AS first_arrival_seq",
        "max(last) AS last_arrival_seq",
    )
    key_1, key_2, *_ = (*feed.key, "string(NULL)")
    return key_counts.filter("copies > 1").selectExpr(
        f"{literal(feed.name)} AS table_name",
        f"{key_1} AS key_1",
        f"{key_2} AS key_2",
        "copies",
        "versions",
        "first_arrival_seq",
        "last_arrival_seq",
    )


def count_rule_violations(sales: DataFrame) -> DataFrame:
    """Count the sales lines that violate each quantity or amount rule, per batch date."""
    checks = [
        {
            "check_name": literal(name),
            "rows_checked": "count(*)",
            "violations": f"count_if(({rule}) IS NOT TRUE)",
        }
        for name, rule in AMOUNT_RULES.items()
    ]
    return aggregate_to_rows(
        normalize_values(sales, SALES_FEED), checks, by=["batch_date"]
    )


def validate_contacts(customers: DataFrame) -> DataFrame:
    """Classify each customer row's email and phone as missing, valid or invalid."""
    return customers.selectExpr(
        "arrival_seq",
        "customer_id",
        f"{email_status('email')} AS email_status",
        f"{phone_status('phone')} AS phone_status",
    )
