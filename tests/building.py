"""Test data builders. Rows specify only the relevant columns; the rest get valid defaults."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstar import Star
from tillstar.schema import (
    CALENDAR,
    CUSTOMERS,
    PRODUCTS,
    SALES,
    STORES,
    Field,
    TableSchema,
    Table,
)

DEFAULT_DATE = date(2025, 1, 1)
DEFAULT_TIMESTAMP = datetime(2025, 1, 1, 12)

_DEFAULTS_BY_NAME = {
    "customer_id": "C1",
    "product_id": "P1",
    "store_id": "S1",
    "email": None,
    "phone": None,
    "loyalty_tier": "gold",
    "age_group": "25-34",
    "store_type": "standard",
    "channel": "POS",
    "source_system": "POS",
    "discount_pct": 0,
    "discount_amount": 0,
    "return_quantity": 0,
    "error_message": None,
}
_DEFAULTS_BY_TYPE = {
    "string": "x",
    "boolean": True,
    "date": DEFAULT_DATE,
    "timestamp_ntz": DEFAULT_TIMESTAMP,
}


def day(time_key: int) -> date:
    """Return the date for a time key in the builder's calendar dimension."""
    return DEFAULT_DATE + timedelta(time_key - 1)


def values(df: DataFrame, *expressions: str) -> list:
    """Collect rows in order, as scalars for a single column or tuples for multiple columns."""
    rows = (df.selectExpr(*expressions) if expressions else df).collect()
    return [row[0] if len(row) == 1 else tuple(row) for row in rows]


def _default_value(schema: TableSchema, field: Field, row_number: int):
    key_columns = (
        schema.business_key if isinstance(schema, Table) else getattr(schema, "key", ())
    )
    if field is schema.fields[0]:
        return row_number
    if field.name == "transaction_id":
        return f"T{row_number}"
    if field.name == "full_date":
        return day(row_number)
    if key_columns == (field.name,):
        return f"{field.name[0].upper()}{row_number}"
    if field.name.endswith("_date") and field.type == "string":
        return DEFAULT_DATE.isoformat()
    return _DEFAULTS_BY_NAME.get(field.name, _DEFAULTS_BY_TYPE.get(field.type, 1))


def _build_arrow_table(schema: TableSchema, rows: Iterable[Mapping]) -> pa.Table:
    records = []
    for row_number, overrides in enumerate(rows, 1):
        assert set(overrides) <= set(
            schema.columns
        ), f"not all columns of {schema.name}: {overrides}"
        record = {
            field.name: _default_value(schema, field, row_number)
            for field in schema.fields
        } | overrides
        for field in schema.fields:
            if field.type.startswith("decimal") and record[field.name] is not None:
                record[field.name] = Decimal(str(record[field.name]))
        records.append(record)
    return pa.Table.from_pylist(
        records, to_arrow_schema(StructType.fromDDL(schema.ddl))
    )


def _build_calendar_rows(num_days: int) -> list[dict]:
    return [
        {
            "day_name": f"{full_date:%A}",
            "month_name": f"{full_date:%B}",
            "month_num": full_date.month,
            "year": full_date.year,
            "is_weekend": full_date.weekday() >= 5,
        }
        for full_date in map(day, range(1, num_days + 1))
    ]


class DataFrameBuilder:
    """Builds test DataFrames with sequential keys and ids: customers C1, C2 and sales T1, T2."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    def rows(self, schema: TableSchema, *rows: Mapping) -> DataFrame:
        return self.spark.createDataFrame(_build_arrow_table(schema, rows), schema.ddl)

    def file(self, directory: Path, schema: TableSchema, *rows: Mapping) -> None:
        """Write the rows to a new Parquet file in the directory."""
        directory.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            _build_arrow_table(schema, rows), directory / f"{uuid4().hex}.parquet"
        )

    def star(
        self,
        sales=(),
        customers=({},) * 3,
        products=({},) * 3,
        stores=({},) * 3,
        days=None,
    ):
        """Build a star schema.

        Defaults to three rows per master dimension and a calendar of the first 120 days of 2025.
        """
        rows_by_table = {
            CALENDAR: _build_calendar_rows(120) if days is None else days,
            CUSTOMERS: customers,
            PRODUCTS: products,
            STORES: stores,
            SALES: sales,
        }
        return Star(lambda table: self.rows(table, *rows_by_table[table]))
