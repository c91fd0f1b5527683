"""Sales measure definitions shared across reports."""

from tillstar.functions.numbers import percent, ratio

# Aggregates over fact table rows.
TRANSACTIONS = "count(DISTINCT transaction_id) AS total_transactions"
UNITS = "sum(quantity) AS total_units_sold"
REVENUE = "sum(net_revenue) AS total_net_revenue"
PROFIT = "sum(gross_profit) AS total_gross_profit"
UNIQUE_CUSTOMERS = "count(DISTINCT customer_key) AS unique_customers"
AVG_DISCOUNT = f"{ratio('sum(discount_pct)', 'count(*)')} AS avg_discount_pct"
RETURN_RATE = f"{percent('sum(return_quantity)', 'sum(quantity)')} AS return_rate_pct"

TOTALS = (TRANSACTIONS, UNITS, REVENUE, PROFIT)
TOTAL_COLUMNS = (
    "total_transactions",
    "total_units_sold",
    "total_net_revenue",
    "total_gross_profit",
)

# Derived measures, computed from the aggregated totals.
PROFIT_MARGIN = (
    f"{percent('total_gross_profit', 'total_net_revenue')} AS profit_margin_pct"
)
AVG_BASKET = f"{ratio('total_net_revenue', 'total_transactions')} AS avg_basket_value"
