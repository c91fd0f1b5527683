"""Conversion of Python values to Spark SQL literals."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime


def literal(value: str | int | float | date | None) -> str:
    """Render a value as a SQL literal. Strings are escaped to prevent SQL injection."""
    match value:
        case None:
            return "NULL"
        case bool() | int():
            return str(value).lower()
        case float():
            return f"CAST('{float(value)}' AS DOUBLE)"
        case datetime():
            return f"TIMESTAMP_NTZ'{value.isoformat(sep=' ')}'"
        case date():
            return f"DATE'{value.isoformat()}'"
        case str():
            escaped = (
                value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
            )
            return f"'{escaped}'"
    raise TypeError(f"no SQL literal for a value of type {type(value).__name__}")


def literal_list(values: Iterable[str | int | float | date | None]) -> str:
    """Render values as a comma-separated list of SQL literals."""
    return ", ".join(map(literal, values))
