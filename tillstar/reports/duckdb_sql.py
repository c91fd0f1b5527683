"""What each report returns, stated independently in DuckDB SQL. The tests compare the two."""

from tillstar.functions.duckdb_sql import (
    AVG_BASKET,
    AVG_DISCOUNT,
    PROFIT_MARGIN,
    RETURN_RATE,
    TOTALS,
    ratio,
    rfm_segment,
)
from tillstar.sources.duckdb_sql import RUN_LEDGER

_RECENCY_DAYS = "(DATE '2025-07-01' - max(transaction_date))::INTEGER"
_IN_DATE_RANGE = "full_date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'"
_STORE_COLUMNS = "store_id, store_name, store_type, channel, region"

DAY_COLUMNS = f"""full_date, day_name, is_weekend, {TOTALS}, {AVG_DISCOUNT},
       count(DISTINCT customer_key) AS unique_customers,
       count(DISTINCT store_key) AS active_stores"""

REVENUE_BY_STORE = f"""
SELECT 'Revenue by Store' AS report_name, {_STORE_COLUMNS}, {TOTALS}, {PROFIT_MARGIN}, {AVG_BASKET}
FROM fact_sales JOIN dim_stores USING (store_key)
GROUP BY ALL
ORDER BY total_net_revenue DESC, store_id
"""

STORE_REVENUE_SUMMARY = f"""
SELECT {_STORE_COLUMNS}, {TOTALS}, {PROFIT_MARGIN}, {AVG_BASKET}
FROM fact_sales JOIN dim_stores USING (store_key) JOIN dim_time USING (time_key)
WHERE {_IN_DATE_RANGE}
GROUP BY ALL
ORDER BY total_net_revenue DESC, store_id
"""

MONTHLY_TRENDS = f"""
WITH months AS (
    SELECT year, min(month_name) AS month_name, month_num, {TOTALS}, {AVG_DISCOUNT}
    FROM fact_sales JOIN dim_time USING (time_key)
    GROUP BY ALL
), paired AS (
    SELECT *, lag(total_net_revenue) OVER (ORDER BY year, month_num) AS earlier FROM months
)
SELECT 'Monthly Sales Trends' AS report_name, * EXCLUDE (earlier),
       {ratio("100 * total_net_revenue - 100 * earlier", "earlier")} AS mom_growth_pct
FROM paired
ORDER BY year DESC, month_num DESC
"""

TOP_PRODUCTS = f"""
SELECT 'Top 10 Products' AS report_name, * RENAME (total_transactions AS transaction_count)
FROM (
    SELECT product_id, product_name, category, brand, {TOTALS}, {PROFIT_MARGIN}, {RETURN_RATE}
    FROM fact_sales JOIN dim_products USING (product_key)
    GROUP BY ALL
)
ORDER BY total_net_revenue DESC, product_id
LIMIT 10
"""

PROMOTION_IMPACT = f"""
SELECT 'Promotion Impact' AS report_name,
       if(discount_pct > 0, 'Promoted', 'Non-Promoted') AS promotion_status,
       {TOTALS}, {AVG_DISCOUNT}, {AVG_BASKET}, {PROFIT_MARGIN}
FROM fact_sales
GROUP BY ALL
ORDER BY total_net_revenue DESC, promotion_status
"""

CUSTOMER_STATUS = f"""
SELECT 'Customer RFM Analysis' AS report_name, customer_id,
       first_name || ' ' || last_name AS customer_name, loyalty_tier, region, age_group,
       count(DISTINCT transaction_id) AS frequency,
       sum(net_revenue)::DECIMAL(22,2) AS monetary_value, {AVG_BASKET},
       max(transaction_date) AS last_purchase_date, {_RECENCY_DAYS} AS days_since_last_purchase,
       CASE WHEN {_RECENCY_DAYS} > 180 THEN 'Churned' WHEN {_RECENCY_DAYS} > 90 THEN 'Lapsing'
            WHEN {_RECENCY_DAYS} > 30 THEN 'At Risk' ELSE 'Active' END AS customer_status
FROM fact_sales JOIN dim_customers USING (customer_key)
GROUP BY ALL
ORDER BY monetary_value DESC, customer_id
LIMIT 20
"""

RFM_SEGMENTS = f"""
SELECT *, {rfm_segment("recency_days", "frequency", "monetary")} AS rfm_segment
FROM (
    SELECT customer_id, first_name || ' ' || last_name AS customer_name, loyalty_tier,
           count(DISTINCT transaction_id) AS frequency, sum(net_revenue)::DECIMAL(22,2) AS monetary,
           {_RECENCY_DAYS} AS recency_days, max(transaction_date) AS last_purchase_date
    FROM fact_sales JOIN dim_customers USING (customer_key)
    GROUP BY ALL
)
ORDER BY monetary DESC, customer_id
"""

CATEGORY_CHANNEL_MIX = f"""
WITH cells AS (
    SELECT category, channel, {TOTALS}
    FROM fact_sales JOIN dim_products USING (product_key) JOIN dim_stores USING (store_key)
    GROUP BY ALL
), wholes AS (
    SELECT *, sum(total_net_revenue) OVER (PARTITION BY category) AS of_category,
           sum(total_net_revenue) OVER (PARTITION BY channel) AS of_channel
    FROM cells
)
SELECT 'Revenue by Category × Channel' AS report_name, * EXCLUDE (of_category, of_channel),
       {ratio("100 * total_net_revenue", "of_category")} AS category_share_pct,
       {ratio("100 * total_net_revenue", "of_channel")} AS channel_share_pct
FROM wholes
ORDER BY category, list_position(['POS', 'ERP', 'E-commerce'], channel) NULLS LAST, channel
"""

WEEKEND_VS_WEEKDAY = f"""
SELECT 'Weekend vs Weekday' AS report_name, if(is_weekend, 'Weekend', 'Weekday') AS day_type,
       day_name, {TOTALS}, {AVG_BASKET}, {AVG_DISCOUNT}
FROM fact_sales JOIN dim_time USING (time_key)
GROUP BY ALL
ORDER BY day_type, day_name
"""

DAILY_SUMMARY = f"""
SELECT {DAY_COLUMNS}
FROM fact_sales JOIN dim_time USING (time_key)
WHERE full_date = DATE '2024-12-21'
GROUP BY ALL
"""

CATEGORY_PERFORMANCE = f"""
SELECT category, subcategory, count(DISTINCT product_key) AS total_products, {TOTALS},
       {PROFIT_MARGIN}, {RETURN_RATE}
FROM dim_products LEFT JOIN fact_sales USING (product_key)
GROUP BY ALL
ORDER BY total_net_revenue DESC NULLS LAST, category, subcategory NULLS FIRST
"""

CHANNEL_COMPARISON = f"""
SELECT channel, count(DISTINCT store_key) AS total_stores, {TOTALS}, {AVG_BASKET}, {AVG_DISCOUNT},
       count(DISTINCT customer_key) AS unique_customers
FROM fact_sales JOIN dim_stores USING (store_key) JOIN dim_time USING (time_key)
WHERE {_IN_DATE_RANGE}
GROUP BY ALL
ORDER BY total_net_revenue DESC, channel
"""

RECENT_RUNS = (
    f"SELECT * FROM ({RUN_LEDGER}) ORDER BY start_time DESC, run_id DESC LIMIT 10"
)

FAILED_RUNS = f"""
SELECT * FROM ({RUN_LEDGER}) WHERE status = 'failed' ORDER BY start_time DESC, run_id DESC
"""

RUN_PERFORMANCE = f"""
SELECT run_mode, {ratio("sum(rows_processed)", "count(*)", 4)} AS avg_rows,
       {ratio("sum(seconds)", "count(*)", 4)} AS avg_duration_sec
FROM (SELECT *, (epoch_us(end_time) - epoch_us(start_time)) // 1000000 AS seconds
      FROM ({RUN_LEDGER}))
WHERE status = 'completed'
GROUP BY ALL
"""
