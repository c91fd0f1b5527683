"""Queries that load a data directory's tables into a warehouse, a ledger or a SQL database."""

from __future__ import annotations

from contextlib import nullcontext
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillstar.functions.literals import literal
from tillstar.operators.relational import union_all
from tillstar.schema import DIMENSIONS, RUN_EVENTS, STAR_TABLES
from tillstar.sources import catalog
from tillstar.sources.ledger import LEDGER_NAME
from tillstar.sources.scratch import durable
from tillstar.sources.tables import read_star, read_table
from tillstar.sources.warehouse import Warehouse

JDBC_URL_SETTING = "spark.tillstar.jdbc.url"

SUPPLIER_SALES_SQL = """
    SELECT supplier_id,
           count(DISTINCT product_key) AS products_sold,
           count(DISTINCT transaction_id) AS total_transactions,
           sum(quantity) AS total_units_sold,
           sum(net_revenue) AS total_net_revenue,
           sum(gross_profit) AS total_gross_profit
    FROM fact_sales JOIN dim_products USING (product_key)
    WHERE category = :category AND transaction_date BETWEEN :first_day AND :last_day
      AND transaction_month BETWEEN trunc(:first_day, 'MM') AND :last_day
    GROUP BY supplier_id
"""
SUPPLIER_SALES_PARAMETERS = {
    "category": "Kitchen & Dining",
    "first_day": date(2025, 1, 1),
    "last_day": date(2025, 3, 31),
}


def create_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and bulk-load the tables, rerun the DDL, and return row counts and key ranges."""
    warehouse = Warehouse.trial(spark)
    database = f"tillstar_trial_{uuid4().hex}"
    catalog.create_tables(warehouse, database)
    warehouse.bulk_load(read_star(spark, data_dir))
    catalog.create_tables(warehouse, database)

    def get_table_stats(name: str, key: str) -> DataFrame:
        table_df = spark.table(f"{database}.{name}")
        table_df.createOrReplaceTempView(name)
        return table_df.selectExpr(
            f"{literal(name)} AS table_name",
            "count(*) AS row_count",
            f"min({key}) AS min_key",
            f"max({key}) AS max_key",
        )

    key_columns = {table.name: table.key for table in STAR_TABLES} | {
        LEDGER_NAME: "run_id"
    }
    return union_all(get_table_stats(name, key) for name, key in key_columns.items())


def build_run_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import start and finish events into a ledger and return each run's latest state."""
    ledger = Warehouse.trial(spark).ledger
    ledger.import_events(read_table(spark, data_dir, RUN_EVENTS))
    return ledger.runs()


def query_supplier_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales by supplier for one category and date range, using parameterized SQL."""
    warehouse = Warehouse.trial(spark, copy_of=data_dir)
    return catalog.run_sql(warehouse, SUPPLIER_SALES_SQL, SUPPLIER_SALES_PARAMETERS)
