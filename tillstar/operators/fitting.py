"""Schema constraints and casts. Parquet enforces no constraints, so every load applies these."""

from __future__ import annotations

import re
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillstar.functions.literals import literal, literal_list
from tillstar.schema import MAX_COUNT, Feed, Field

_DECIMAL_PATTERN = re.compile(r"decimal\((\d+),(\d+)\)")


class DomainConstraint(NamedTuple):
    """A column's constraint type and the SQL predicate that valid values satisfy."""

    kind: str
    condition: str


def get_domain_constraint(
    field: Field, expr: str | None = None
) -> DomainConstraint | None:
    """Return the column's domain constraint, if any. Numeric bounds account for rounding."""
    expr = expr or field.name
    if field.allowed:
        return DomainConstraint("enum", f"{expr} IN ({literal_list(field.allowed)})")
    if field.max_length:
        return DomainConstraint("length", f"length({expr}) <= {field.max_length}")
    if field.is_count:
        return DomainConstraint(
            "range", f"({expr} > -0.5D AND {expr} < {MAX_COUNT}.5D)"
        )
    if decimal_match := _DECIMAL_PATTERN.fullmatch(field.type):
        precision, scale = map(int, decimal_match.groups())
        overflow_bound = f"{'9' * (precision - scale)}.{'9' * scale}5D"
        return DomainConstraint(
            "range", f"({expr} > -{overflow_bound} AND {expr} < {overflow_bound})"
        )
    return None


def fits(fields: Iterable[Field]) -> str:
    """Build a null-safe SQL predicate that checks a cleaned row against the fields' constraints."""
    conditions = []
    for field in fields:
        if constraint := get_domain_constraint(field):
            conditions.append(
                f"coalesce({constraint.condition}, {literal(not field.required)})"
            )
        elif field.required:
            conditions.append(f"{field.name} IS NOT NULL")
    return " AND ".join(conditions)


def as_stored(field: Field) -> str:
    """Build SQL that casts a column to its target type, rounding numbers half away from zero."""
    expr = f"round({field.name})" if field.is_count else field.name
    return f"try_cast({expr} AS {field.type}) AS {field.name}"


def with_defaults(df: DataFrame, feed: Feed) -> DataFrame:
    """Add missing columns using their defaults, or null for optional columns with no default."""
    existing_columns = set(df.columns)
    missing_fields = [
        field for field in feed.stored_fields if field.name not in existing_columns
    ]
    if missing_required := [
        field.name
        for field in missing_fields
        if field.required and field.default is None
    ]:
        raise ValueError(
            f"{feed.name} lacks required columns: {', '.join(missing_required)}"
        )
    default_exprs = [
        f"CAST({literal(field.default)} AS {feed.field(field.name).type}) AS {field.name}"
        for field in missing_fields
    ]
    if "batch_date" not in existing_columns:
        default_exprs.append("CAST(NULL AS DATE) AS batch_date")
    return df.selectExpr("*", *default_exprs) if default_exprs else df
