"""Catalog and temporary view registration, so that tables can be queried by name in SQL."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame, SparkSession

from tillstar.functions.literals import literal
from tillstar.schema import DIMENSIONS, PARTITION_DDL, RUN_EVENTS, SALES, STAR_TABLES
from tillstar.sources import files
from tillstar.sources.ledger import LEDGER_NAME, RUN_STATES

if TYPE_CHECKING:
    from tillstar.sources.warehouse import Warehouse


def create_database(spark: SparkSession, database: str, root: str) -> None:
    """Create a catalog database for the external tables under ``root``, if it does not exist."""
    if not re.fullmatch(r"\w+", database, re.ASCII):
        raise ValueError(f"{database!r} is not a plain database name")
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {literal(f'{root}/catalog')}"
    )


def _create_table(
    spark: SparkSession, name: str, ddl: str, location: str, layout: str = ""
) -> None:
    files.make_directory(spark, location)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING parquet {layout} "
        f"LOCATION {literal(location)}"
    )


def _set_table_location(spark: SparkSession, name: str, location: str) -> None:
    spark.sql(f"ALTER TABLE {name} SET LOCATION {literal(location)}")


def register_external_table(
    spark: SparkSession, name: str, ddl: str, location: str
) -> None:
    """Create an external Parquet table, or point the existing one at ``location``."""
    if spark.catalog.tableExists(name):
        _set_table_location(spark, name, location)
    else:
        _create_table(spark, name, ddl, location)


def create_tables(warehouse: Warehouse, database: str) -> None:
    """Create the five star schema tables and the ledger in the session's catalog, if missing.

    This is idempotent. The tables are external, so dropping one deletes no data. Once registered,
    they are refreshed by every job that writes to the warehouse and shares the catalog.
    """
    if warehouse.base is not None:
        raise ValueError(
            "a copy that shares another star's files cannot be declared in a catalog"
        )
    spark = warehouse.spark
    create_database(spark, database, warehouse.root)
    for table in DIMENSIONS:
        versions = warehouse.dimension_versions(table)
        location = versions.location() or f"{versions.folder}/empty"
        _create_table(spark, f"{database}.{table.name}", table.ddl, location)
    _create_table(
        spark,
        f"{database}.{SALES.name}",
        SALES.ddl,
        warehouse.fact_folder,
        layout=f"PARTITIONED BY ({PARTITION_DDL})",
    )
    events_table = f"{database}.{RUN_EVENTS.name}"
    _create_table(spark, events_table, RUN_EVENTS.ddl, warehouse.ledger.folder)
    run_states_sql = RUN_STATES.format(events=events_table)
    spark.sql(f"CREATE VIEW IF NOT EXISTS {database}.{LEDGER_NAME} AS {run_states_sql}")
    if database not in files.list_directory(spark, f"{warehouse.root}/declared_in"):
        files.add_file(spark, f"{warehouse.root}/declared_in", database, b"")
    _refresh_database(warehouse, database)


def _refresh_database(warehouse: Warehouse, database: str) -> None:
    spark = warehouse.spark
    for table in DIMENSIONS:
        if location := warehouse.dimension_versions(table).location():
            _set_table_location(spark, f"{database}.{table.name}", location)
    spark.catalog.recoverPartitions(f"{database}.{SALES.name}")
    spark.catalog.refreshTable(f"{database}.{RUN_EVENTS.name}")


def refresh_tables(warehouse: Warehouse) -> None:
    """Refresh table metadata in each database that ``create_tables`` set up in this catalog."""
    for database in files.list_directory(
        warehouse.spark, f"{warehouse.root}/declared_in"
    ):
        if warehouse.spark.catalog.tableExists(f"{database}.{SALES.name}"):
            _refresh_database(warehouse, database)


def run_sql(
    warehouse: Warehouse, query: str, parameters: Mapping | Sequence | None = None
) -> DataFrame:
    """Run a SQL query against the six warehouse tables, without requiring a catalog.

    ``parameters`` are bound to ``:name`` or ``?`` markers as values; they are never parsed as SQL.
    ``fact_sales`` also exposes its partition columns. Filter on ``transaction_month`` (the first
    day of transaction_date's month) or on ``sale_period`` to prune partitions.
    """
    star = warehouse.star()
    tokens = set(re.findall(r"\w+", query.lower()))
    for table in STAR_TABLES:
        if table.name in tokens:
            star.table(table).createOrReplaceTempView(table.name)
    if LEDGER_NAME in tokens:
        warehouse.ledger.runs().createOrReplaceTempView(LEDGER_NAME)
    return warehouse.spark.sql(query, parameters)
