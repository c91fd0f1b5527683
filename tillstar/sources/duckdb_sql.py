"""What each query returns, stated independently in DuckDB SQL. The tests compare the two."""

from tillstar.functions.duckdb_sql import TOTALS

RUN_LEDGER = """
WITH opened AS (
    SELECT DISTINCT ON (run_id) * FROM run_events WHERE event_type = 'start' ORDER BY event_id
), closed AS (
    SELECT DISTINCT ON (run_id) * FROM run_events WHERE event_type = 'finish' ORDER BY event_id DESC
)
SELECT run_id, o.run_mode, o.event_time AS start_time, c.event_time AS end_time,
       if(c.event_id IS NULL, 'running', c.status) AS status,
       coalesce(c.rows_processed, 0) AS rows_processed,
       coalesce(c.rows_inserted, 0) AS rows_inserted,
       coalesce(c.rows_updated, 0) AS rows_updated, c.error_message, o.source_system
FROM opened o LEFT JOIN closed c USING (run_id)
"""

CREATE_WAREHOUSE = """
SELECT 'dim_time' AS table_name, count(*) AS row_count,
       min(time_key) AS min_key, max(time_key) AS max_key FROM dim_time
UNION ALL SELECT 'dim_customers', count(*), min(customer_key), max(customer_key) FROM dim_customers
UNION ALL SELECT 'dim_products', count(*), min(product_key), max(product_key) FROM dim_products
UNION ALL SELECT 'dim_stores', count(*), min(store_key), max(store_key) FROM dim_stores
UNION ALL SELECT 'fact_sales', count(*), min(sale_key), max(sale_key) FROM fact_sales
UNION ALL SELECT 'etl_control', 0, NULL, NULL
"""

SUPPLIER_SALES = f"""
SELECT supplier_id, count(DISTINCT product_key) AS products_sold, {TOTALS}
FROM fact_sales JOIN dim_products USING (product_key)
WHERE category = 'Kitchen & Dining'
  AND transaction_date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'
GROUP BY ALL
"""

KEY_MAPS = """
SELECT 'dim_time' AS table_name, full_date::VARCHAR AS business_key, time_key AS surrogate_key
FROM dim_time
UNION ALL SELECT 'dim_customers', customer_id, customer_key FROM dim_customers
UNION ALL SELECT 'dim_products', product_id, product_key FROM dim_products
UNION ALL SELECT 'dim_stores', store_id, store_key FROM dim_stores
"""
