"""DuckDB expressions shared by the reference queries used in the tests."""

from __future__ import annotations

TOTALS = """count(DISTINCT transaction_id) AS total_transactions,
       sum(quantity)::BIGINT AS total_units_sold,
       sum(net_revenue)::DECIMAL(22,2) AS total_net_revenue,
       sum(gross_profit)::DECIMAL(22,2) AS total_gross_profit"""


def ratio(numerator: str, denominator: str, places: int = 2) -> str:
    """Divide and round half away from zero.

    Uses integer arithmetic because DuckDB divides decimals as doubles.
    """
    dividend = f"(({numerator}) * 100)::HUGEINT"
    divisor = f"nullif((({denominator}) * 100)::HUGEINT, 0)"
    magnitude = (
        f"(2 * {10**places} * abs({dividend}) + abs({divisor})) // (2 * abs({divisor}))"
    )
    unscaled = f"(sign({dividend}) * sign({divisor}) * ({magnitude}))::DECIMAL(30,0)"
    return f"({unscaled} * {10**-places:.{places}f})::DECIMAL({20 + places},{places})"


def parse_date_prefix(text: str) -> str:
    matches_format = f"regexp_matches({text}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {text} >= '0001'"
    return f"(CASE WHEN {matches_format} THEN TRY_CAST(left({text}, 10) AS DATE) END)"


def nan_to_null(value: str) -> str:
    """Replace NaN with null in a double expression."""
    return f"if(isnan({value}), NULL, {value})"


def to_decimal(value: str, precision: int, scale: int = 2) -> str:
    """Round a number to a decimal type via its shortest string representation; null on overflow."""
    return f"TRY_CAST({value}::VARCHAR AS DECIMAL({precision},{scale}))"


def rfm_segment(recency: str, frequency: str, monetary: str) -> str:
    return f"""CASE
        WHEN {recency} > 180 THEN 'Churned'
        WHEN {recency} > 90 THEN 'At Risk'
        WHEN {recency} <= 30 AND {frequency} >= 10 AND {monetary} >= 1000 THEN 'Champions'
        WHEN {recency} <= 60 AND {frequency} >= 5 AND {monetary} >= 500 THEN 'Loyal Customers'
        WHEN {frequency} >= 3 THEN 'Potential Loyalists'
        WHEN {recency} <= 30 THEN 'New Customers'
        ELSE 'Others' END"""


PROFIT_MARGIN = (
    f"{ratio('100 * sum(gross_profit)', 'sum(net_revenue)')} AS profit_margin_pct"
)
AVG_BASKET = (
    f"{ratio('sum(net_revenue)', 'count(DISTINCT transaction_id)')} AS avg_basket_value"
)
AVG_DISCOUNT = f"{ratio('sum(discount_pct)', 'count(*)')} AS avg_discount_pct"
RETURN_RATE = (
    f"{ratio('100 * sum(return_quantity)', 'sum(quantity)')} AS return_rate_pct"
)
SALE_MONTH = "date_trunc('month', transaction_date)::DATE"
