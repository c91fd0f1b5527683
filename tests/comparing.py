"""Helpers for comparing Spark results with DuckDB reference queries on the same tables."""

from __future__ import annotations

import math
from collections.abc import Callable

import duckdb
from pyspark.sql import DataFrame

from tillstar.schema import FEEDS, RUN_EVENTS, STAR_TABLES, TILL_LINES

TABLE_NAMES = [schema.name for schema in (*STAR_TABLES, *FEEDS, TILL_LINES, RUN_EVENTS)]

_DUCKDB_TO_SPARK_TYPES = {
    "varchar": "string",
    "varchar[]": "array<string>",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def connect(data_dir: str, *extra_tables: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in (*TABLE_NAMES, *extra_tables):
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other


def _sort_key(row: tuple) -> list[str]:
    return [
        f"{value:.6g}" if isinstance(value, float) else repr(value) for value in row
    ]


def assert_matches_sql(
    result_df: DataFrame,
    connection: duckdb.DuckDBPyConnection,
    sql: str,
    *,
    ordered: bool = False,
    prepare: Callable[[list[tuple]], list[tuple]] = list,
) -> None:
    """Assert that column names, types and rows match; with ``ordered``, also check row order."""
    relation = connection.sql(sql)
    types = [
        _DUCKDB_TO_SPARK_TYPES.get(str(dtype).lower(), str(dtype).lower())
        for dtype in relation.types
    ]
    expected_columns = list(zip(relation.columns, types, strict=True))
    assert (
        result_df.dtypes == expected_columns
    ), f"{result_df.dtypes} != {expected_columns}"

    actual = prepare([tuple(row) for row in result_df.collect()])
    expected = relation.fetchall()
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def mask_new_surrogate_keys(connection: duckdb.DuckDBPyConnection, table: str):
    """Return a ``prepare`` callback that masks newly assigned surrogate keys.

    The callback asserts that keys are unique and nulls out those above the table's maximum key.
    """
    [(max_key,)] = connection.sql(
        f"SELECT coalesce(max(#1), 0) FROM {table}"
    ).fetchall()

    def prepare(rows: list[tuple]) -> list[tuple]:
        assert len({key for key, *_ in rows}) == len(
            rows
        ), "a surrogate key occurs twice"
        return [(key if key <= max_key else None, *rest) for key, *rest in rows]

    return prepare
