"""Date and time expressions that are independent of the session time zone."""

from __future__ import annotations


def parse_date_prefix(text: str) -> str:
    """Parse the first ten characters as a yyyy-MM-dd date; null if they are not a valid date."""
    matches_format = f"{text} RLIKE '^(?!0000)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}'"
    return f"IF({matches_format}, try_cast(left({text}, 10) AS DATE), NULL)"


def month_start(date: str) -> str:
    """Truncate a date to the first day of its month."""
    return f"trunc({date}, 'month')"


def hour_start(ts: str) -> str:
    """Truncate a TIMESTAMP_NTZ to the hour, avoiding the time zone conversion in ``date_trunc``."""
    return (
        f"CAST(CAST({ts} AS DATE) AS TIMESTAMP_NTZ) + make_dt_interval(0, hour({ts}))"
    )


def seconds_between(start: str, end: str) -> str:
    """Return the seconds from ``start`` to ``end``, truncated toward zero."""
    return f"CAST({end} - {start} AS BIGINT)"
