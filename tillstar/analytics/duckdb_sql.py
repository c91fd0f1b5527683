"""Brute-force DuckDB reference queries used by the tests to verify each exact analysis."""

from tillstar.functions.duckdb_sql import (
    AVG_BASKET,
    PROFIT_MARGIN,
    SALE_MONTH,
    TOTALS,
    ratio,
    rfm_segment,
)


def _segments_as_of(as_of_date: str) -> str:
    recency = f"(DATE '{as_of_date}' - max(transaction_date))"
    return f"""(
    SELECT customer_key, sum(net_revenue) AS spend,
           {rfm_segment(recency, "count(DISTINCT transaction_id)", "sum(net_revenue)")} AS segment
    FROM fact_sales SEMI JOIN dim_customers USING (customer_key)
    WHERE transaction_date < DATE '{as_of_date}'
    GROUP BY customer_key)"""


RFM_MIGRATION = f"""
SELECT coalesce(earlier.segment, 'None') AS from_segment, later.segment AS to_segment,
       count(*) AS customers,
       sum(later.spend - coalesce(earlier.spend, 0))::DECIMAL(22,2) AS period_net_revenue
FROM {_segments_as_of("2025-07-01")} later
     LEFT JOIN {_segments_as_of("2025-01-01")} earlier USING (customer_key)
GROUP BY ALL
"""

COHORT_RETENTION = f"""
WITH lines AS (
    SELECT customer_key, net_revenue, transaction_date,
           min({SALE_MONTH}) OVER (PARTITION BY customer_key) AS cohort_month
    FROM fact_sales SEMI JOIN dim_customers USING (customer_key)
), sizes AS (
    SELECT cohort_month, count(DISTINCT customer_key) AS cohort_size FROM lines GROUP BY ALL
)
SELECT *, {ratio("100 * active_customers", "cohort_size")} AS retention_pct
FROM (
    SELECT cohort_month,
           date_diff('month', cohort_month, transaction_date)::INTEGER AS months_since,
           cohort_size, count(DISTINCT customer_key) AS active_customers,
           sum(net_revenue)::DECIMAL(22,2) AS net_revenue
    FROM lines JOIN sizes USING (cohort_month)
    GROUP BY ALL
)
"""

CUSTOMER_IDENTITY_GROUPS = """
WITH RECURSIVE contacts AS (
    SELECT customer_id, lower(trim(email, ' ')) AS contact FROM dim_customers
    WHERE contact LIKE '%@%' AND contact <> 'unknown@example.com'
    UNION ALL
    SELECT customer_id, regexp_replace(phone, '[^0-9]', '', 'g') AS contact FROM dim_customers
    WHERE length(contact) >= 7 AND trim(contact, '0') <> ''
), links AS (
    SELECT a.customer_id AS one, b.customer_id AS other
    FROM contacts a JOIN contacts b USING (contact)
), reached AS (
    SELECT customer_id, customer_id AS member FROM dim_customers
    UNION
    SELECT customer_id, other FROM reached JOIN links ON member = one
), accounts AS (
    SELECT customer_id, min(member) AS group_id FROM reached GROUP BY ALL
), spend AS (
    SELECT customer_id, sum(net_revenue) AS revenue
    FROM fact_sales JOIN dim_customers USING (customer_key) GROUP BY ALL
)
SELECT customer_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
       coalesce(sum(revenue) OVER (PARTITION BY group_id), 0)::DECIMAL(22,2) AS group_net_revenue
FROM accounts LEFT JOIN spend USING (customer_id)
"""

SALES_ROLLUP = f"""
SELECT year, channel, category, {TOTALS}, count(DISTINCT customer_key) AS unique_customers,
       {PROFIT_MARGIN}, {AVG_BASKET}
FROM fact_sales JOIN dim_time USING (time_key) JOIN dim_stores USING (store_key)
     JOIN dim_products USING (product_key)
GROUP BY CUBE (year, channel, category)
HAVING count(*) > 0
"""

PRODUCT_REVENUE_RANKING = f"""
WITH products AS (
    SELECT product_id, category, coalesce(sum(net_revenue), 0)::DECIMAL(22,2) AS total_net_revenue
    FROM dim_products LEFT JOIN fact_sales USING (product_key)
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (ORDER BY total_net_revenue DESC, product_id) AS overall_rank
    FROM products
), running AS (
    SELECT *, row_number() OVER (PARTITION BY category ORDER BY overall_rank) AS category_rank,
           sum(total_net_revenue) OVER (ORDER BY overall_rank) AS so_far,
           sum(total_net_revenue) OVER () AS whole
    FROM ranked
)
SELECT * EXCLUDE (so_far, whole), {ratio("100 * so_far", "whole")} AS cumulative_share_pct
FROM running
"""

_ITEMS_CTE = """items AS (
    SELECT DISTINCT transaction_id, product_id FROM fact_sales JOIN dim_products USING (product_key)
)"""
_BASKET_COUNT = "(SELECT count(DISTINCT transaction_id) FROM items)"

BASKET_PAIRS = f"""
WITH {_ITEMS_CTE}, counted AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM items
)
SELECT *, pair_baskets::DOUBLE * {_BASKET_COUNT} / (baskets_a * baskets_b) AS lift
FROM (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_baskets,
           a.baskets AS baskets_a, b.baskets AS baskets_b
    FROM counted a JOIN counted b USING (transaction_id)
    WHERE a.product_id < b.product_id
    GROUP BY ALL
    HAVING count(*) >= 5
)
"""

FREQUENT_PRODUCT_SETS = f"""
WITH RECURSIVE {_ITEMS_CTE}, grown AS (
    SELECT DISTINCT transaction_id, []::VARCHAR[] AS product_ids FROM items
    UNION ALL
    SELECT transaction_id, list_append(product_ids, product_id) AS larger
    FROM grown JOIN items USING (transaction_id)
    WHERE len(product_ids) = 0 OR product_id > product_ids[-1]
    QUALIFY count(*) OVER (PARTITION BY larger) >= greatest(5, {_BASKET_COUNT} / 1000)
)
SELECT product_ids, len(product_ids)::INTEGER AS set_size, count(*) AS baskets,
       count(*) / {_BASKET_COUNT} AS support
FROM grown
WHERE len(product_ids) > 0
GROUP BY product_ids
"""
