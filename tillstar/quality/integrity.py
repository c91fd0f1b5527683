"""Integrity checks that a database would enforce: unique keys, foreign keys and derived values."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tillstar.functions.literals import literal
from tillstar.operators.fitting import fits
from tillstar.operators.relational import aggregate, aggregate_to_rows, union_all
from tillstar.schema import CALENDAR, DIMENSIONS, MASTER_TABLES, SALES, Table
from tillstar.star import Star

# Foreign key column -> referenced dimension. The column has the same name in both tables.
FACT_FOREIGN_KEYS = {table.key: table for table in DIMENSIONS}
FEED_FOREIGN_KEYS = {CALENDAR.key: CALENDAR} | {
    table.business_key[0]: table for table in MASTER_TABLES
}


def count_orphans(
    table_name: str, df: DataFrame, foreign_keys: Mapping[str, Table], star: Star
) -> DataFrame:
    """Count rows with a null or unmatched value, and distinct unmatched values, per foreign key.

    Rows are pre-aggregated by column and value before joining to the dimensions, so the table is
    scanned once and a hot key contributes only one row to the join.
    """
    key_types = {table.field(column).type for column, table in foreign_keys.items()}
    common_type = key_types.pop() if len(key_types) == 1 else "string"
    cast_exprs = ", ".join(
        f"CAST({column} AS {common_type})" for column in foreign_keys
    )
    value_counts = aggregate(
        df.selectExpr(f"posexplode(array({cast_exprs})) AS (link, value)"),
        ["link", "value"],
        "count(*) AS uses",
    )
    dimension_keys = union_all(
        star.table(table).selectExpr(
            f"{fk_index} AS link", f"CAST({column} AS {common_type}) AS value"
        )
        for fk_index, (column, table) in enumerate(foreign_keys.items())
    )
    joined = value_counts.join(
        aggregate(dimension_keys, ["link", "value"], "true AS is_known"),
        ["link", "value"],
        "left",
    )
    checks = []
    for fk_index, column in enumerate(foreign_keys):
        fk_filter = f"FILTER (WHERE link = {fk_index})"
        orphan_filter = f"FILTER (WHERE link = {fk_index} AND is_known IS NULL)"
        checks.append(
            {
                "table_name": literal(table_name),
                "column_name": literal(column),
                "rows_checked": f"coalesce(sum(uses) {fk_filter}, 0)",
                "violations": f"coalesce(sum(uses) {orphan_filter}, 0)",
                "missing_values": f"count(value) {orphan_filter}",
            }
        )
    return aggregate_to_rows(joined, checks)


def count_duplicate_surrogate_keys(df: DataFrame, table: Table) -> DataFrame:
    """Return one row whose ``surplus`` counts the rows beyond the first per surrogate key.

    Keys are nearly consecutive, so they are packed into 64-bit bitmaps to reduce shuffle size.
    """
    bucket_counts = aggregate(
        df,
        [f"{table.key} >> 6"],
        f"count(*) - bit_count(bit_or(shiftleft(1L, int({table.key} & 63)))) AS surplus",
    )
    return bucket_counts.selectExpr("coalesce(sum(surplus), 0) AS surplus")


def count_duplicate_business_keys(df: DataFrame, table: Table) -> DataFrame:
    """Return one row whose ``surplus`` counts the rows beyond the first per business key."""
    key_counts = aggregate(df, table.business_key, "count(*) - 1 AS surplus")
    return key_counts.selectExpr("coalesce(sum(surplus), 0) AS surplus")


def count_constraint_violations(df: DataFrame, table: Table) -> DataFrame:
    """Count a stored table's surrogate key, business key and column constraint violations."""
    counts = {
        "surrogate_key": count_duplicate_surrogate_keys(df, table),
        "business_key": count_duplicate_business_keys(df, table),
        "columns": df.selectExpr(f"count_if(NOT ({fits(table.fields)})) AS surplus"),
    }
    return union_all(
        count_df.selectExpr(
            f"{literal(table.name)} AS table_name",
            f"{literal(name)} AS check_name",
            "surplus AS violations",
        )
        for name, count_df in counts.items()
    )


def find_inconsistent_facts(star: Star) -> DataFrame:
    """Return one row per fact and derived column whose value violates its derivation rule."""
    expected_discount = "round(unit_price * quantity * discount_pct * 0.01, 2)"
    mismatch_conditions = {
        "discount_amount": f"discount_amount != {expected_discount}",
        "net_revenue": "net_revenue != unit_price * quantity - discount_amount",
        "time_key": "transaction_date != full_date",
        "source_system": "source_system != channel",
    }
    failed_checks = ", ".join(
        f"IF({condition}, '{name}', NULL)"
        for name, condition in mismatch_conditions.items()
    )
    return (
        star.sales.join(star.calendar, "time_key", "left")
        .join(star.stores, "store_key", "left")
        .selectExpr(
            SALES.key,
            f"explode(array({failed_checks})) AS check_name",
            "transaction_id",
        )
        .filter("check_name IS NOT NULL")
    )
