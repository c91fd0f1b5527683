"""Exact decimal arithmetic."""

from __future__ import annotations

MONEY_TYPE = "DECIMAL(22,2)"


def to_money(amount: str) -> str:
    """Round an amount to cents, half away from zero; null on overflow."""
    return f"try_cast({amount} AS {MONEY_TYPE})"


def money_sum(amount: str) -> str:
    """Sum an amount over a group, defaulting to 0.00 if there are no non-null values."""
    return f"CAST(coalesce(sum({amount}), 0) AS {MONEY_TYPE})"


def nan_to_null(number: str) -> str:
    """Replace NaN with null. Spark orders NaN above all numbers, so it would pass ``> 0``."""
    return f"nanvl({number}, NULL)"


def ratio(numerator: str, denominator: str, places: int = 2) -> str:
    """Divide counts or amounts, rounding once, half away from zero; null on division by zero.

    Spark's decimal division already rounds, and double rounding can change the last digit. To
    avoid this, the quotient is truncated exactly at one extra decimal place and then rounded.
    """
    scale_factor = 10 ** (places + 1)
    scaled = f"(CAST({numerator} AS DECIMAL(30,2)) * {scale_factor})"
    divisor = f"CAST({denominator} AS {MONEY_TYPE})"
    truncated = f"try_divide({scaled} - try_mod({scaled}, {divisor}), {divisor})"
    return f"CAST({truncated} / {scale_factor} AS DECIMAL({20 + places},{places}))"


def percent(part: str, total: str) -> str:
    """Return ``part`` as a percentage of ``total``, rounded to two decimal places."""
    return ratio(f"CAST({part} AS DECIMAL(24,2)) * 100", total)
