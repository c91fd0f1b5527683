"""What each check returns, stated independently in DuckDB SQL. The tests compare the two."""

from __future__ import annotations

from tillstar.functions.duckdb_sql import (
    SALE_MONTH,
    to_decimal,
    parse_date_prefix,
    nan_to_null,
)
from tillstar.operators.duckdb_sql import VALID_SALES, AMOUNT_RULES
from tillstar.plans.duckdb_sql import INCREMENTAL_LOAD
from tillstar.schema import FEEDS, STAR_TABLES, Feed, Field, Table


def _value_expr(feed: Feed, field: Field) -> str:
    return (
        nan_to_null(field.name)
        if feed.field(field.name).type == "double"
        else field.name
    )


def _domain_check(field: Field) -> tuple[str, str] | None:
    name = field.name
    if field.allowed:
        return "enum", f"{name} IN {field.allowed}"
    if field.max_length:
        return "length", f"length({name}) <= {field.max_length}"
    if field.type == "date":
        return "date", f"{parse_date_prefix(name)} IS NOT NULL"
    if field.is_count:
        return "range", f"{to_decimal(name, 20, 0)} BETWEEN 0 AND 4294967295"
    if field.type.startswith("decimal"):
        return "range", f"TRY_CAST({name}::VARCHAR AS {field.type}) IS NOT NULL"
    return None


CHECK_REQUIRED = " UNION ALL ".join(
    f"""
    SELECT '{feed.name}' AS table_name, '{field.name}' AS column_name, count(*) AS rows_checked,
           count(*) - count({_value_expr(feed, field)}) AS violations
    FROM {feed.name}"""
    for feed in FEEDS
    for field in feed.stored_fields
    if field.required
)

CHECK_DOMAINS = " UNION ALL ".join(
    f"""
    SELECT '{feed.name}' AS table_name, '{field.name}' AS column_name, '{test[0]}' AS check_name,
           count(*) AS violations, min(arrival_seq) AS first_arrival_seq
    FROM {feed.name}
    WHERE {_value_expr(feed, field)} IS NOT NULL AND ({test[1]}) IS NOT TRUE
    HAVING count(*) > 0"""
    for feed in FEEDS
    for field in feed.stored_fields
    if (test := _domain_check(field))
)

CHECK_UNIQUE = " UNION ALL ".join(
    f"""
    SELECT '{feed}' AS table_name, {key_1} AS key_1, {key_2} AS key_2, count(*) AS copies,
           count(DISTINCT row(*COLUMNS(* EXCLUDE (arrival_seq, batch_date)))) AS versions,
           min(arrival_seq) AS first_arrival_seq, max(arrival_seq) AS last_arrival_seq
    FROM {feed} GROUP BY ALL HAVING copies > 1"""
    for feed, key_1, key_2 in (
        ("customer_feed", "customer_id", "NULL::VARCHAR"),
        ("product_feed", "product_id", "NULL::VARCHAR"),
        ("store_feed", "store_id", "NULL::VARCHAR"),
        ("sales_feed", "transaction_id", "product_id"),
    )
)


def _constraints_predicate(table: Table) -> str:
    tests = [f"{field.name} IS NOT NULL" for field in table.fields if field.required]
    for field in table.fields:
        if field.type != "date" and (test := _domain_check(field)):
            tests.append(f"({field.name} IS NULL OR {test[1]})")
    return " AND ".join(tests)


CHECK_STAR_CONSTRAINTS = " UNION ALL ".join(
    f"SELECT '{table.name}' AS table_name, '{name}' AS check_name, {count} AS violations "
    f"FROM {table.name}"
    for table in STAR_TABLES
    for name, count in {
        "surrogate_key": f"count(*) - count(DISTINCT {table.key})",
        "business_key": f"count(*) - count(DISTINCT ({', '.join(table.business_key)}))",
        "columns": f"count(*) FILTER (NOT ({_constraints_predicate(table)}))",
    }.items()
)

CHECK_RULES = " UNION ALL ".join(f"""
    SELECT batch_date, '{name}' AS check_name, count(*) AS rows_checked,
           count(*) - count(*) FILTER ({rule}) AS violations
    FROM sales_feed GROUP BY batch_date""" for name, rule in AMOUNT_RULES.items())

CHECK_CONTACTS = r"""
SELECT arrival_seq, customer_id,
       CASE WHEN email IS NULL OR email IN ('', 'unknown@example.com') THEN 'missing'
            WHEN NOT regexp_matches(email, '[\s\v]') AND len(parts) = 2 AND parts[1] <> ''
                 AND len(labels) > 1 AND NOT list_contains(labels, '') THEN 'valid'
            ELSE 'invalid' END AS email_status,
       CASE WHEN phone IS NULL OR phone IN ('', '000-000-0000') THEN 'missing'
            WHEN regexp_full_match(translate(regexp_replace(phone, 'x[0-9]+$', ''), ' +-().', ''),
                                   '[0-9]{7,15}') THEN 'valid'
            ELSE 'invalid' END AS phone_status
FROM (SELECT *, string_split(email, '@') AS parts, string_split(parts[2], '.') AS labels
      FROM customer_feed)
"""

_FACT_FOREIGN_KEYS = {
    "time_key": "dim_time",
    "customer_key": "dim_customers",
    "product_key": "dim_products",
    "store_key": "dim_stores",
}
_FEED_FOREIGN_KEYS = {
    "time_key": "dim_time",
    "customer_id": "dim_customers",
    "product_id": "dim_products",
    "store_id": "dim_stores",
}

CHECK_REFERENCES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name,
           (SELECT count(*) FROM {table}) AS rows_checked, count(*) AS violations,
           count(DISTINCT {column}) AS missing_values
    FROM {table} ANTI JOIN {dimension} USING ({column})"""
    for table, links in (
        ("fact_sales", _FACT_FOREIGN_KEYS),
        ("sales_feed", _FEED_FOREIGN_KEYS),
    )
    for column, dimension in links.items()
)

CHECK_FACT_CONSISTENCY = """
SELECT sale_key, 'discount_amount' AS check_name, transaction_id FROM fact_sales
WHERE discount_amount <> round(unit_price::DECIMAL(19,2) * quantity * discount_pct * 0.01, 2)
UNION ALL
SELECT sale_key, 'net_revenue', transaction_id FROM fact_sales
WHERE net_revenue + discount_amount <> unit_price * quantity
UNION ALL
SELECT sale_key, 'time_key', transaction_id FROM fact_sales JOIN dim_time USING (time_key)
WHERE full_date <> transaction_date
UNION ALL
SELECT sale_key, 'source_system', transaction_id FROM fact_sales JOIN dim_stores USING (store_key)
WHERE channel <> source_system
"""

RECONCILE_COUNTS = " UNION ALL ".join(
    f"""
    SELECT *, source_keys - matched_keys AS source_only_keys,
           target_rows - matched_keys AS target_only_rows
    FROM (
        WITH sent AS (FROM (SELECT DISTINCT {key} FROM {feed}) WHERE COLUMNS(*) IS NOT NULL)
        SELECT '{table}' AS target_table, (SELECT count(*) FROM {feed}) AS source_rows,
               (SELECT count(*) FROM {table}) AS target_rows,
               (SELECT count(*) FROM sent) AS source_keys, count(*) AS matched_keys
        FROM sent SEMI JOIN (FROM {table} {joined}) USING ({key}))"""
    for feed, table, joined, key in (
        ("customer_feed", "dim_customers", "", "customer_id"),
        ("product_feed", "dim_products", "", "product_id"),
        ("store_feed", "dim_stores", "", "store_id"),
        (
            "sales_feed",
            "fact_sales",
            "JOIN dim_products USING (product_key)",
            "transaction_id, product_id",
        ),
    )
)

_MONTHLY_TOTALS = f"""{SALE_MONTH} AS sale_month, source_system, count(*) AS lines,
           sum(quantity)::BIGINT AS units, sum(net_revenue)::DECIMAL(22,2) AS revenue,
           sum(gross_profit)::DECIMAL(22,2) AS profit"""

RECONCILE_TOTALS = f"""
WITH sent AS {VALID_SALES},
s AS (SELECT {_MONTHLY_TOTALS} FROM sent GROUP BY ALL),
t AS (
    SELECT {_MONTHLY_TOTALS} FROM ({INCREMENTAL_LOAD})
    SEMI JOIN sent USING (transaction_id, product_key)
    GROUP BY ALL
)
SELECT sale_month, source_system,
       coalesce(s.lines, 0) AS source_lines, coalesce(t.lines, 0) AS target_lines,
       coalesce(s.units, 0) AS source_units, coalesce(t.units, 0) AS target_units,
       coalesce(s.revenue, 0) AS source_net_revenue, coalesce(t.revenue, 0) AS target_net_revenue,
       coalesce(s.profit, 0) AS source_gross_profit, coalesce(t.profit, 0) AS target_gross_profit,
       (s.lines = t.lines AND s.units = t.units AND s.revenue = t.revenue AND s.profit = t.profit)
           IS TRUE AS is_equal
FROM s FULL JOIN t USING (sale_month, source_system)
"""

_ORPHAN_CHECKS = " UNION ALL ".join(
    f"SELECT 'orphan_{column}', 0, count(*) FROM loaded ANTI JOIN {dimension} USING ({column})"
    for column, dimension in _FACT_FOREIGN_KEYS.items()
)
_SUM_CHECKS = " UNION ALL ".join(
    f"SELECT '{column}', coalesce(sum({column}), 0)::DECIMAL(22,2) AS total, total FROM loaded"
    for column in ("quantity", "net_revenue", "gross_profit")
)

POST_LOAD_VALIDATION = f"""
WITH loaded AS ({INCREMENTAL_LOAD})
SELECT check_name, wanted::DECIMAL(22,2) AS expected, found::DECIMAL(22,2) AS actual,
       wanted = found AS passed
FROM (
    SELECT 'row_count' AS check_name, count(*) AS wanted, count(*) AS found FROM loaded
    UNION ALL {_SUM_CHECKS}
    UNION ALL SELECT 'duplicate_sale_key', 0, count(sale_key) - count(DISTINCT sale_key) FROM loaded
    UNION ALL
    SELECT 'duplicate_line', 0, count(*) - count(DISTINCT (transaction_id, product_key)) FROM loaded
    UNION ALL {_ORPHAN_CHECKS}
)
"""
