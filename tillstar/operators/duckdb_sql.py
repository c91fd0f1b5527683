"""What each operator returns, stated independently in DuckDB SQL. The tests compare the two."""

from __future__ import annotations

from tillstar.functions.duckdb_sql import to_decimal, parse_date_prefix, nan_to_null


def _validated_feed(feed: str, key: str, **rules: str) -> str:
    """A feed's rows, each with the first reason to refuse it."""
    failures = "\n".join(
        f"WHEN ({rule}) IS NOT TRUE THEN '{name}'" for name, rule in rules.items()
    )
    return f"""(
    SELECT *, CASE WHEN arrival_seq > min(arrival_seq) OVER (PARTITION BY {key}) THEN 'duplicate'
                   {failures} END AS reason
    FROM {feed})"""


def validated_customers(key: str = "customer_id") -> str:
    return _validated_feed(
        "customer_feed",
        key,
        registration_date=f"{parse_date_prefix('registration_date')} IS NOT NULL",
        loyalty_tier="loyalty_tier IN ('bronze', 'silver', 'gold', 'platinum')",
        age_group="age_group IN ('18-24', '25-34', '35-44', '45-54', '55-64', '65+')",
    )


def validated_products(key: str = "product_id") -> str:
    return _validated_feed(
        "product_feed",
        key,
        unit_cost=f"{nan_to_null('unit_cost')} > 0",
        unit_price=f"{nan_to_null('unit_price')} > 0",
        margin_pct=f"{nan_to_null('margin_pct')} >= 0",
        introduced_date=f"{parse_date_prefix('introduced_date')} IS NOT NULL",
    )


VALIDATED_STORES = _validated_feed(
    "store_feed",
    "store_id",
    store_type="store_type IN ('flagship', 'standard', 'outlet', 'online')",
    channel="channel IN ('POS', 'ERP', 'E-commerce')",
    opening_date=f"{parse_date_prefix('opening_date')} IS NOT NULL",
)

AMOUNT_RULES = {
    "quantity": "quantity > 0",
    "unit_price": f"{nan_to_null('unit_price')} > 0",
    "net_revenue": f"{nan_to_null('net_revenue')} >= 0",
    "gross_profit": f"{nan_to_null('gross_profit')} >= 0",
    "discount_pct": "discount_pct >= 0",
    "return_quantity": "return_quantity >= 0",
    "returns_exceed_quantity": "return_quantity <= quantity",
}


def validated_sales(
    feed: str = "sales_feed", key: str = "transaction_id, product_id", dims: str = "dim"
) -> str:
    """``dims`` is the prefix of the customer, product and store tables to check against."""
    return _validated_feed(
        feed,
        key,
        customer_id=f"customer_id IN (SELECT customer_id FROM {dims}_customers)",
        product_id=f"product_id IN (SELECT product_id FROM {dims}_products)",
        store_id=f"store_id IN (SELECT store_id FROM {dims}_stores)",
        time_key=f"time_key IN (SELECT time_key FROM {dims}_time)",
        **AMOUNT_RULES,
        source_system="source_system IN ('POS', 'ERP', 'E-commerce')",
        transaction_date=f"{parse_date_prefix('transaction_date')} IS NOT NULL",
    )


def clean_customers(judged: str) -> str:
    return f"""
    SELECT * EXCLUDE (batch_date, reason) REPLACE (
        coalesce(email, 'unknown@example.com') AS email, coalesce(phone, '000-000-0000') AS phone,
        {parse_date_prefix("registration_date")} AS registration_date)
    FROM {judged} WHERE reason IS NULL"""


def clean_products(judged: str) -> str:
    return f"""
    SELECT * EXCLUDE (batch_date, style_word, price_tier, reason) REPLACE (
        coalesce(subcategory, category) AS subcategory,
        coalesce(supplier_id, 'SUPP0000') AS supplier_id,
        coalesce(supplier_name, 'Unknown Supplier') AS supplier_name,
        {parse_date_prefix("introduced_date")} AS introduced_date)
    FROM {judged} WHERE reason IS NULL"""


def clean_sales(judged: str) -> str:
    return f"""
    SELECT * EXCLUDE (batch_date, reason) REPLACE (
        {parse_date_prefix("transaction_date")} AS transaction_date,
        {nan_to_null("discount_amount")} AS discount_amount)
    FROM {judged} WHERE reason IS NULL"""


CLEAN_CUSTOMERS = clean_customers(validated_customers())
CLEAN_PRODUCTS = clean_products(validated_products())
CLEAN_SALES = clean_sales(validated_sales())
CLEAN_STORES = f"""
SELECT * EXCLUDE (batch_date, reason) REPLACE (
    coalesce(address, 'Unknown Address') AS address,
    coalesce({nan_to_null("square_footage")}, 0) AS square_footage,
    {parse_date_prefix("opening_date")} AS opening_date)
FROM {VALIDATED_STORES} WHERE reason IS NULL
"""


def loadable_customers(cleaned: str = CLEAN_CUSTOMERS) -> str:
    return f"""(
    SELECT * FROM ({cleaned})
    WHERE length(customer_id) <= 50 AND length(first_name) <= 100 AND length(last_name) <= 100
      AND length(email) <= 255 AND length(phone) <= 50 AND length(region) <= 50
      AND length(city) <= 100 AND length(country) <= 50 AND is_active IS NOT NULL)"""


def loadable_products(cleaned: str = CLEAN_PRODUCTS) -> str:
    return f"""(
    SELECT * FROM (
        SELECT * REPLACE ({to_decimal("unit_cost", 10)} AS unit_cost,
                          {to_decimal("unit_price", 10)} AS unit_price,
                          {to_decimal("margin_pct", 5)} AS margin_pct)
        FROM ({cleaned}))
    WHERE length(product_id) <= 50 AND length(product_name) <= 255 AND length(category) <= 100
      AND length(subcategory) <= 100 AND length(brand) <= 100 AND length(supplier_id) <= 50
      AND length(supplier_name) <= 255 AND is_active IS NOT NULL
      AND unit_cost + unit_price + margin_pct IS NOT NULL)"""


LOADABLE_STORES = f"""(
    SELECT * REPLACE (round(square_footage)::BIGINT AS square_footage) FROM ({CLEAN_STORES})
    WHERE length(store_id) <= 50 AND length(store_name) <= 255 AND length(region) <= 50
      AND length(city) <= 100 AND length(address) <= 500 AND length(country) <= 50
      AND is_active IS NOT NULL AND round(square_footage) BETWEEN 0 AND 4294967295)"""


def loadable_sales(cleaned: str = CLEAN_SALES) -> str:
    return f"""(
    SELECT * FROM (
        SELECT * REPLACE ({to_decimal("unit_price", 10)} AS unit_price,
                          {to_decimal("net_revenue", 12)} AS net_revenue,
                          {to_decimal("gross_profit", 12)} AS gross_profit,
                          {to_decimal("discount_pct", 5)} AS discount_pct,
                          {to_decimal("discount_amount", 10)} AS discount_amount)
        FROM ({cleaned}))
    WHERE length(transaction_id) <= 100 AND quantity <= 4294967295
      AND unit_price + net_revenue + gross_profit + discount_pct + discount_amount IS NOT NULL)"""


def with_stored_keys(lines: str) -> str:
    return f"""(
    SELECT line.*, customer_key, product_key, store_key
    FROM {lines} line LEFT JOIN dim_customers USING (customer_id)
         LEFT JOIN dim_products USING (product_id) LEFT JOIN dim_stores USING (store_id))"""


VALID_SALES = with_stored_keys(loadable_sales())

CLEANING_STATS = " UNION ALL ".join(
    f"""
    SELECT '{feed}' AS feed, count(*) AS original_count,
           count(*) - count(reason) AS cleaned_count, count(reason) AS removed_count,
           count(*) FILTER (reason = 'duplicate') AS duplicate_count,
           count(*) FILTER (reason <> 'duplicate') AS invalid_count
    FROM {judged}"""
    for feed, judged in {
        "customer_feed": validated_customers(),
        "product_feed": validated_products(),
        "store_feed": VALIDATED_STORES,
        "sales_feed": validated_sales(),
    }.items()
)

EXTEND_CALENDAR = """
WITH days AS (
    SELECT unnest(generate_series(coalesce(max(full_date) + 1, DATE '2020-01-01'),
                                  DATE '2031-12-31', INTERVAL 1 DAY))::DATE AS d
    FROM dim_time
)
SELECT (SELECT coalesce(max(time_key), 0) FROM dim_time)
           + row_number() OVER (ORDER BY d) AS time_key,
       d AS full_date, dayname(d) AS day_name, monthname(d) AS month_name,
       month(d)::INTEGER AS month_num, quarter(d)::INTEGER AS quarter, year(d)::INTEGER AS year,
       isodow(d) > 5 AS is_weekend, false AS is_holiday, week(d)::INTEGER AS week_of_year
FROM days
"""

PRICE_PRODUCTS = f"""
SELECT *, round(unit_cost::DECIMAL(24,2) * (100 + margin_pct) * 0.01, 2)::DECIMAL(12,2)
          AS computed_price
FROM (SELECT arrival_seq, product_id, {to_decimal("unit_cost", 10)} AS unit_cost,
             {to_decimal("margin_pct", 5)} AS margin_pct
      FROM product_feed)
"""

LABEL_PRODUCTS = r"""
SELECT arrival_seq, product_id,
       brand || ' '
       || array_to_string([if(i > 1 AND regexp_matches(style_word[i - 1], '\p{L}'),
                              lower(style_word[i]), upper(style_word[i]))
                           FOR i IN range(1, length(style_word) + 1)], '')
       || ' ' || regexp_extract(category, '[^\s\p{Z}]+') AS product_label,
       category || ' - ' || price_tier AS subcategory_label
FROM product_feed
"""

CONFORM_STORES = f"""
SELECT * EXCLUDE (batch_date) REPLACE (
    'online' AS store_type, 'E-commerce' AS channel, 'Online' AS region, 'Online' AS city,
    'Online' AS address, 0::DOUBLE AS square_footage, true AS is_active)
FROM store_feed WHERE store_id LIKE 'ECOM%'
UNION ALL
SELECT * EXCLUDE (batch_date) REPLACE (
    replace(address, chr(10), ', ') AS address, {nan_to_null("square_footage")} AS square_footage)
FROM store_feed WHERE (store_id LIKE 'ECOM%') IS NOT TRUE
"""

_DISTINCT_TILL_LINES = "(SELECT DISTINCT * FROM till_lines)"

LINE_MEASURES = f"""
SELECT line_id, product_id, quantity, discount_pct, unit_price,
       round(unit_price::DECIMAL(19,2) * quantity * discount_pct * 0.01, 2)::DECIMAL(22,2)
           AS discount_amount,
       (unit_price * quantity - discount_amount)::DECIMAL(22,2) AS net_revenue,
       round(net_revenue * margin_pct * 0.01, 2)::DECIMAL(22,2) AS gross_profit
FROM {_DISTINCT_TILL_LINES} JOIN dim_products USING (product_id)
"""

ATTACH_TIME_KEY = f"""
SELECT line_id, sold_at::DATE AS transaction_date, coalesce(day.time_key, 1) AS time_key,
       day.time_key IS NOT NULL AS in_calendar
FROM {_DISTINCT_TILL_LINES} LEFT JOIN dim_time day ON full_date = sold_at::DATE
"""

ATTACH_SOURCE_SYSTEM = f"""
SELECT line_id, store_id, channel AS source_system
FROM {_DISTINCT_TILL_LINES} LEFT JOIN dim_stores USING (store_id)
"""

BUSINESS_IDS = f"""
SELECT line_id,
       'TXN' || strftime(sold_at, '%Y%m%d') || printf('%08d', receipt_no) AS transaction_id,
       'CUST' || printf('%06d', customer_no) AS customer_id
FROM {_DISTINCT_TILL_LINES}
"""

TILL_TO_SALES_FEED = f"""
SELECT DISTINCT ON (transaction_id, product_id)
       line_id, transaction_id, transaction_date, time_key, customer_id, product_id, store_id,
       quantity, unit_price, net_revenue, gross_profit, discount_pct, discount_amount,
       return_quantity, source_system
FROM ({LINE_MEASURES}) JOIN ({BUSINESS_IDS}) USING (line_id)
     JOIN ({ATTACH_TIME_KEY}) USING (line_id) JOIN ({ATTACH_SOURCE_SYSTEM}) USING (line_id)
     JOIN (SELECT line_id, return_quantity FROM {_DISTINCT_TILL_LINES}) USING (line_id)
WHERE transaction_id IS NOT NULL AND source_system IS NOT NULL
ORDER BY line_id
"""

RESOLVE_SALES_KEYS = f"""
SELECT arrival_seq, transaction_id, customer_key, product_key, store_key,
       customer_key + product_key + store_key IS NOT NULL AS is_resolved
FROM {with_stored_keys("sales_feed")}
"""

ASSIGN_SALE_KEYS = """
WITH lines AS (
    SELECT transaction_id, product_key, min(arrival_seq) AS arrival_seq
    FROM sales_feed JOIN dim_products USING (product_id)
    WHERE transaction_id IS NOT NULL
    GROUP BY ALL
), known AS (
    SELECT transaction_id, product_key, min(sale_key) AS stored_key FROM fact_sales GROUP BY ALL
)
SELECT transaction_id, product_key, arrival_seq,
       coalesce(stored_key, (SELECT coalesce(max(sale_key), 0) FROM fact_sales)
                + row_number() OVER (PARTITION BY stored_key IS NULL ORDER BY arrival_seq))
           AS sale_key,
       stored_key IS NULL AS is_new
FROM lines LEFT JOIN known USING (transaction_id, product_key)
"""

_CHANGED_COLUMNS = ", ".join(
    f"if(sent.{name} <> fact.{name}, '{name}', NULL)"
    for name in (
        "transaction_date time_key customer_key store_key quantity unit_price net_revenue "
        "gross_profit discount_pct discount_amount return_quantity source_system"
    ).split()
)

RESENT_LINE_CONFLICTS = f"""
SELECT sale_key, arrival_seq, transaction_id, product_id,
       concat_ws(',', {_CHANGED_COLUMNS}) AS changed_columns,
       fact.quantity AS stored_quantity, sent.quantity AS sent_quantity,
       fact.net_revenue AS stored_net_revenue, sent.net_revenue AS sent_net_revenue
FROM {VALID_SALES} sent JOIN fact_sales fact USING (transaction_id, product_key)
WHERE changed_columns <> ''
"""

CUSTOMER_HISTORY = f"""
WITH states AS (
    SELECT customer_id, loyalty_tier, region, city, is_active, NULL::DATE AS valid_from
    FROM dim_customers
    UNION ALL
    SELECT customer_id, loyalty_tier, region, city, is_active, batch_date
    FROM {loadable_customers(clean_customers(validated_customers("customer_id, batch_date")))}
         JOIN (SELECT arrival_seq, batch_date FROM customer_feed) USING (arrival_seq)
), versions AS (
    SELECT * FROM states
    QUALIFY (loyalty_tier, region, city, is_active) IS DISTINCT FROM
            lag((loyalty_tier, region, city, is_active))
                OVER (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
)
SELECT customer_id, (row_number() OVER w)::INTEGER AS version_no, loyalty_tier, region, city,
       is_active, valid_from, lead(valid_from) OVER w AS valid_to,
       lead(valid_from) OVER w IS NULL AS is_current
FROM versions
WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
"""
