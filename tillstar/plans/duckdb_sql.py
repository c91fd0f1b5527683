"""Independent DuckDB reference queries that the tests compare with each batch job's output.

Surrogate keys generated by a job cannot be reproduced here, so they appear as null.
"""

from __future__ import annotations

from tillstar.functions.duckdb_sql import PROFIT_MARGIN, TOTALS
from tillstar.operators.duckdb_sql import (
    VALID_SALES,
    LOADABLE_STORES,
    VALIDATED_STORES,
    TILL_TO_SALES_FEED,
    clean_sales,
    loadable_customers,
    loadable_products,
    loadable_sales,
    validated_customers,
    validated_products,
    validated_sales,
    with_stored_keys,
)
from tillstar.reports import duckdb_sql as reports

_AMOUNT_COLUMNS = """quantity, unit_price, net_revenue, gross_profit, discount_pct, discount_amount,
       return_quantity, source_system"""
LINE_COLUMNS = f"""transaction_id, transaction_date, time_key, customer_key, product_key, store_key,
       {_AMOUNT_COLUMNS}"""

# The dimensions produced by an initial load.
DELIVERED_CTES = f"""
delivered_customers AS {loadable_customers()},
delivered_products AS {loadable_products()},
delivered_stores AS {LOADABLE_STORES},
delivered_time AS (
    SELECT range AS time_key, DATE '2019-12-31' + range::INTEGER AS full_date FROM range(1, 2193)
)"""
_DELIVERED_SALES = loadable_sales(clean_sales(validated_sales(dims="delivered")))

NEW_FACTS = f"""(
    SELECT * FROM {VALID_SALES} ANTI JOIN fact_sales USING (transaction_id, product_key))"""

_VALIDATED_PER_DELIVERY = validated_sales(key="transaction_id, product_id, batch_date")

# Valid lines when each delivery is cleaned independently; is_new flags the ones to insert.
DELIVERY_LINES = f"""(
    SELECT *, batch_date = min(batch_date) OVER (PARTITION BY transaction_id, product_key)
              AND NOT EXISTS (FROM fact_sales fact WHERE fact.transaction_id = line.transaction_id
                                                     AND fact.product_key = line.product_key)
              AS is_new
    FROM {with_stored_keys(loadable_sales(clean_sales(_VALIDATED_PER_DELIVERY)))} line
         JOIN (SELECT arrival_seq, batch_date FROM sales_feed) USING (arrival_seq))"""

INITIAL_LOAD = f"""
WITH {DELIVERED_CTES}
SELECT transaction_id, product_id, customer_id, store_id, transaction_date, full_date, {_AMOUNT_COLUMNS}
FROM {_DELIVERED_SALES} JOIN delivered_time USING (time_key)
"""

LOAD_THEN_REPORT = f"""
WITH {DELIVERED_CTES}
SELECT year(full_date)::INTEGER AS year, month(full_date)::INTEGER AS month_num, channel, category,
       {TOTALS}, count(DISTINCT customer_id) AS unique_customers, {PROFIT_MARGIN}
FROM {_DELIVERED_SALES} JOIN delivered_time USING (time_key)
     JOIN delivered_stores USING (store_id) JOIN delivered_products USING (product_id)
GROUP BY ALL
"""

INCREMENTAL_LOAD = f"""
SELECT sale_key, {LINE_COLUMNS}, false AS is_new FROM fact_sales
UNION ALL
SELECT NULL, {LINE_COLUMNS}, true FROM {NEW_FACTS}
"""

LOAD_TILL_LINES = f"""
WITH uploads AS (SELECT received_at::DATE AS upload FROM main.till_lines),
till_lines AS (FROM main.till_lines WHERE sold_at <= received_at),
extended_customers AS (FROM dim_customers),
extended_products AS (FROM dim_products),
extended_stores AS (FROM dim_stores),
calendar_end AS (
    SELECT coalesce(max(time_key), 0) AS last_key,
           coalesce(max(full_date), DATE '2019-12-31') AS last_date,
           (SELECT max(upload) FROM uploads WHERE upload <= DATE '2026-12-31') AS last_upload
    FROM dim_time
),
extended_time AS (
    SELECT time_key, full_date FROM dim_time
    UNION ALL
    SELECT last_key + step, last_date + step::INTEGER
    FROM (SELECT *, unnest(generate_series(1, last_upload - last_date)) AS step FROM calendar_end)
),
priced AS (
    SELECT line.* EXCLUDE (time_key), day.time_key, line_id AS arrival_seq, NULL AS batch_date
    FROM ({TILL_TO_SALES_FEED}) line JOIN extended_time day ON full_date = transaction_date
),
sent AS (SELECT * REPLACE (transaction_date::VARCHAR AS transaction_date) FROM priced)
SELECT {LINE_COLUMNS}
FROM {with_stored_keys(loadable_sales(clean_sales(validated_sales("sent", dims="extended"))))}
     ANTI JOIN fact_sales USING (transaction_id, product_key)
"""


def _upsert(entity: str, batch_sql: str) -> str:
    return f"""
    WITH batch AS (SELECT * EXCLUDE (arrival_seq) FROM {batch_sql})
    SELECT {entity}_key, batch.*, if({entity}_key IS NULL, 'inserted', 'replaced') AS outcome
    FROM batch LEFT JOIN dim_{entity}s USING ({entity}_id)
    UNION ALL
    SELECT *, 'untouched' FROM dim_{entity}s ANTI JOIN batch USING ({entity}_id)"""


UPSERT_CUSTOMERS = _upsert("customer", loadable_customers())
UPSERT_PRODUCTS = _upsert("product", loadable_products())
UPSERT_STORES = _upsert("store", LOADABLE_STORES)


def _merge_counts(entity: str, upsert_sql: str) -> str:
    return f"""
    SELECT 'dim_{entity}s', count({entity}_key), (SELECT count(*) FROM {entity}_feed),
           count(*) FILTER (outcome = 'inserted'), count(*) FILTER (outcome = 'replaced')
    FROM ({upsert_sql})"""


FULL_RELOAD = f"""
WITH {DELIVERED_CTES}
SELECT *, rows_before + rows_inserted AS rows_after FROM (
    SELECT 'dim_time' AS table_name, count(*) AS rows_before, 2192 AS rows_processed,
           if(count(*) = 0, 2192, 0) AS rows_inserted, 0 AS rows_replaced
    FROM dim_time
    UNION ALL {_merge_counts("customer", UPSERT_CUSTOMERS)}
    UNION ALL {_merge_counts("product", UPSERT_PRODUCTS)}
    UNION ALL {_merge_counts("store", UPSERT_STORES)}
    UNION ALL
    SELECT 'fact_sales', (SELECT count(*) FROM fact_sales), (SELECT count(*) FROM sales_feed),
           count(*), 0
    FROM {with_stored_keys(_DELIVERED_SALES)}
         ANTI JOIN fact_sales USING (transaction_id, product_key)
)
"""

LOAD_DELIVERIES_IN_ORDER = f"""
WITH deliveries AS (
    SELECT batch_date, count(*) AS rows_processed, count(*) - count(is_new) AS rows_rejected,
           count(*) FILTER (NOT is_new) AS rows_ignored, count(*) FILTER (is_new) AS rows_inserted,
           coalesce(sum(line.net_revenue) FILTER (is_new), 0)::DECIMAL(22,2) AS inserted_net_revenue
    FROM sales_feed LEFT JOIN {DELIVERY_LINES} line USING (arrival_seq, batch_date)
    GROUP BY ALL
)
SELECT batch_date, row_number() OVER (ORDER BY batch_date) AS run_id, * EXCLUDE (batch_date),
       ((SELECT count(*) FROM fact_sales) + sum(rows_inserted) OVER (ORDER BY batch_date))::BIGINT
           AS fact_rows_after
FROM deliveries
"""

REJECTED_SALES = f"""
SELECT arrival_seq, batch_date, transaction_id, product_id, reason
FROM {validated_sales()} WHERE reason IS NOT NULL
"""

REJECTED_MASTER_ROWS = " UNION ALL ".join(
    f"""
    SELECT '{entity}_feed' AS feed, arrival_seq, {entity}_id AS business_id,
           coalesce(reason, 'does_not_fit') AS reason
    FROM {validated_sql} ANTI JOIN {loadable_sql} USING (arrival_seq)"""
    for entity, validated_sql, loadable_sql in (
        ("customer", validated_customers(), loadable_customers()),
        ("product", validated_products(), loadable_products()),
        ("store", VALIDATED_STORES, LOADABLE_STORES),
    )
)

RETRY_ORPHAN_LINES = f"""
WITH merged_customers AS ({UPSERT_CUSTOMERS}),
merged_products AS ({UPSERT_PRODUCTS}),
merged_stores AS ({UPSERT_STORES}),
merged_time AS (FROM dim_time),
held AS (
    SELECT * EXCLUDE (reason) FROM {validated_sales()}
    WHERE reason IN ('customer_id', 'product_id', 'store_id')
),
retried AS {validated_sales("held", dims="merged")},
valid AS {loadable_sales(clean_sales("retried"))}
SELECT arrival_seq, transaction_id, customer_id, product_id, store_id,
       CASE WHEN reason IN ('customer_id', 'product_id', 'store_id') THEN 'still_unknown'
            WHEN arrival_seq NOT IN (SELECT arrival_seq FROM valid) THEN 'invalid'
            WHEN EXISTS (FROM fact_sales fact JOIN dim_products product USING (product_key)
                         WHERE fact.transaction_id = retried.transaction_id
                           AND product.product_id = retried.product_id) THEN 'already_stored'
            ELSE 'loaded' END AS outcome
FROM retried
"""

REFRESH_DAILY_SUMMARY = f"""
SELECT {reports.DAY_COLUMNS}, count(*) FILTER (is_new) AS new_lines
FROM ({INCREMENTAL_LOAD}) JOIN dim_time USING (time_key)
GROUP BY ALL
"""

PUBLISH_REPORTS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS report, count(*) AS row_count, sum({revenue_column})::DECIMAL(22,2) AS net_revenue
    FROM ({report_sql})"""
    for name, report_sql, revenue_column in (
        ("revenue_by_store", reports.REVENUE_BY_STORE, "total_net_revenue"),
        ("monthly_trends", reports.MONTHLY_TRENDS, "total_net_revenue"),
        ("top_products", reports.TOP_PRODUCTS, "total_net_revenue"),
        ("promotion_impact", reports.PROMOTION_IMPACT, "total_net_revenue"),
        ("customer_status", reports.CUSTOMER_STATUS, "monetary_value"),
        ("category_channel_mix", reports.CATEGORY_CHANNEL_MIX, "total_net_revenue"),
        ("weekend_vs_weekday", reports.WEEKEND_VS_WEEKDAY, "total_net_revenue"),
        ("store_revenue_summary", reports.STORE_REVENUE_SUMMARY, "total_net_revenue"),
        ("rfm_segments", reports.RFM_SEGMENTS, "monetary"),
        ("daily_summary", reports.DAILY_SUMMARY, "total_net_revenue"),
        ("category_performance", reports.CATEGORY_PERFORMANCE, "total_net_revenue"),
        ("channel_comparison", reports.CHANNEL_COMPARISON, "total_net_revenue"),
    )
)
