"""The star schema as five DataFrames."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import cache

from pyspark.sql import DataFrame

from tillstar.functions.literals import literal
from tillstar.operators.relational import aggregate
from tillstar.schema import (
    CALENDAR,
    CUSTOMERS,
    PERIOD_COLUMN,
    PRODUCTS,
    SALES,
    STORES,
    Table,
    period_of,
)


class Star:
    """The fact table and its four dimensions.

    Each table is a snapshot taken on first access and does not reflect later loads.
    """

    def __init__(
        self,
        load_table: Callable[[Table], DataFrame],
        indexed_lookup: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self.table = cache(load_table)
        self._indexed_lookup = indexed_lookup

    @property
    def calendar(self) -> DataFrame:
        return self.table(CALENDAR)

    @property
    def customers(self) -> DataFrame:
        return self.table(CUSTOMERS)

    @property
    def products(self) -> DataFrame:
        return self.table(PRODUCTS)

    @property
    def stores(self) -> DataFrame:
        return self.table(STORES)

    @property
    def sales(self) -> DataFrame:
        return self.table(SALES)

    def with_stored_keys(self, lines_df: DataFrame) -> DataFrame:
        """Add ``stored_key``, the existing sale key for each line's transaction and product, if any.

        A warehouse uses its index for the lookup. Plain tables have none and require a shuffle.
        """
        if self._indexed_lookup:
            return self._indexed_lookup(lines_df)
        stored_keys_df = aggregate(
            self.sales, SALES.business_key, "min(sale_key) AS stored_key"
        )
        return lines_df.join(stored_keys_df, list(SALES.business_key), "left")

    def sales_between(self, start_date: date, end_date: date) -> DataFrame:
        """Return the facts with a calendar date from ``start_date`` to ``end_date``, inclusive.

        The dates are first converted to a ``time_key`` range that is pushed down to the scan, so
        partitions and row groups outside it are pruned.
        """
        days_df = self.calendar.filter(
            f"full_date BETWEEN {literal(start_date)} AND {literal(end_date)}"
        )
        [(min_key, max_key, day_count)] = days_df.selectExpr(
            "min(time_key)", "max(time_key)", "count(*)"
        ).collect()
        if day_count == 0:
            return self.sales.filter("false")
        sales_df = self.sales.filter(f"time_key BETWEEN {min_key} AND {max_key}")
        if PERIOD_COLUMN in sales_df.columns:
            sales_df = sales_df.filter(
                f"{PERIOD_COLUMN} BETWEEN {period_of(min_key)} AND {period_of(max_key)}"
            )
        if day_count == max_key - min_key + 1:
            return sales_df
        return sales_df.join(days_df, "time_key", "left_semi")
