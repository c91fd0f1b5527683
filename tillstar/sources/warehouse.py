"""A writable star schema stored under one root directory.

    <root>/dim_*/<version>/                                    dimensions, as versioned snapshots
    <root>/fact_sales/sale_period=<n>/transaction_month=<d>/   facts, append-only
    <root>/line_index/                                         bucketed index of sales line keys
    <root>/run_events/                                         run ledger
    <root>/writers/                                            writer lock files

Any session can open the warehouse. Only one job can write at a time; a second writer is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.dates import month_start
from tillstar.schema import (
    DIMENSIONS,
    MONTH_COLUMN,
    PARTITION_DDL,
    PERIOD_COLUMN,
    SALES,
    Table,
    period_of,
)
from tillstar.session import run_concurrently
from tillstar.sources import catalog, files, scratch
from tillstar.sources.ledger import Ledger
from tillstar.sources.line_index import LineIndex
from tillstar.sources.tables import create_empty_df, read_star
from tillstar.sources.versions import VersionedTable
from tillstar.sources.writers import WriterLock
from tillstar.star import Star

# Audit columns stored alongside a dimension's declared columns: the outcome of the latest merge
# for the row, and the batch date of the delivery that supplied its values.
_AUDIT_DDL = "outcome string, last_batch_date date"


def _with_partition_columns(facts_df: DataFrame) -> DataFrame:
    month_expr = f"{month_start('transaction_date')} AS {MONTH_COLUMN}"
    return facts_df.selectExpr(
        *SALES.columns, f"{period_of('time_key')} AS {PERIOD_COLUMN}", month_expr
    )


class Warehouse:
    """Read and write access to the tables under ``root``.

    If ``base`` is given, the warehouse is a copy-on-write clone of that star schema: it starts with
    the base's rows, stores only changes and never modifies the base's files. Cloning copies no
    data, regardless of the fact table's size, and the first load indexes the inherited facts.

    ``index_buckets`` is the number of tasks used to match a batch against the stored facts.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        base: Star | None = None,
        index_buckets: int | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base
        self.lock = WriterLock(spark, f"{self.root}/writers")
        self.ledger = Ledger(spark, f"{self.root}/run_events", around_run=self.writing)
        self.fact_folder = f"{self.root}/{SALES.name}"
        self._index_buckets = index_buckets
        self._known_sale_key: int | None = None
        self._sale_key_is_current = False

    @classmethod
    def trial(cls, spark: SparkSession, copy_of: str | None = None) -> Warehouse:
        """Create a warehouse in shared scratch storage, either empty or cloned from ``copy_of``."""
        base = read_star(spark, copy_of) if copy_of else None
        return cls(spark, scratch.new_scratch_path(spark, "warehouse"), base)

    @contextmanager
    def writing(self) -> Iterator[None]:
        """Hold the writer lock and refresh the catalog tables on exit. Wraps every ledger run."""
        if self.lock.is_held:
            yield
            return
        with self.lock.hold():
            try:
                yield
            finally:
                self._sale_key_is_current = False
                catalog.refresh_tables(self)

    def versioned(self, name: str, ddl: str) -> VersionedTable:
        """Return the versioned table ``name`` in this warehouse."""
        return VersionedTable(self.spark, f"{self.root}/{name}", ddl)

    def dimension_versions(self, table: Table) -> VersionedTable:
        return self.versioned(table.name, f"{table.ddl}, {_AUDIT_DDL}")

    def dimension(self, table: Table) -> DataFrame:
        """Read a dimension's declared columns, followed by ``outcome`` and ``last_batch_date``."""
        versioned_table = self.dimension_versions(table)
        if self.base is None or versioned_table.location():
            return versioned_table.read()
        return self.base.table(table).selectExpr(
            *table.columns, "string(NULL) AS outcome", "date(NULL) AS last_batch_date"
        )

    def facts(self) -> DataFrame:
        """Read the fact table's declared columns, followed by the partition columns."""
        ddl = f"{SALES.ddl}, {PARTITION_DDL}"
        base_df = (
            _with_partition_columns(self.base.sales)
            if self.base
            else create_empty_df(self.spark, ddl)
        )
        if not files.exists(self.spark, self.fact_folder):
            return base_df
        return base_df.union(self.spark.read.schema(ddl).parquet(self.fact_folder))

    def last_sale_key(self) -> int:
        """Return the maximum stored sale key, or 0 if the fact table is empty.

        Later calls use the previous result as a lower bound, so streaming loads skip older files.
        """
        if not self._sale_key_is_current:
            keys_df = self.facts().select(SALES.key)
            if self._known_sale_key is not None:
                keys_df = keys_df.filter(f"sale_key >= {self._known_sale_key}")
            [self._known_sale_key] = keys_df.orderBy(F.desc(SALES.key)).first() or [
                None
            ]
            self._sale_key_is_current = self.lock.is_held
        return self._known_sale_key or 0

    def star(self) -> Star:
        def load_table(table: Table) -> DataFrame:
            if table is SALES:
                return self.facts()
            return self.dimension(table).drop("outcome", "last_batch_date")

        return Star(load_table, self._with_stored_keys)

    @cached_property
    def _line_index(self) -> LineIndex:
        return LineIndex(self.spark, f"{self.root}/line_index", self._index_buckets)

    def _with_stored_keys(self, lines_df: DataFrame) -> DataFrame:
        with self.writing():
            max_sale_key = self.last_sale_key()
            if self._known_sale_key is None:
                return lines_df.selectExpr("*", "bigint(NULL) AS stored_key")
            self._line_index.catch_up(self.facts(), max_sale_key)
            return self._line_index.look_up(lines_df)

    def append_facts(self, facts_df: DataFrame) -> None:
        """Append rows to the fact table. Their keys must be greater than all stored keys.

        Rebalancing splits skewed partitions across tasks and coalesces small ones.
        """
        rebalanced_df = (
            _with_partition_columns(facts_df)
            .hint("rebalance", PERIOD_COLUMN, MONTH_COLUMN)
            .sortWithinPartitions(PERIOD_COLUMN, MONTH_COLUMN, "time_key")
        )
        with self.writing():
            self._sale_key_is_current = False
            writer = rebalanced_df.write.options(**files.unique_attempt_options())
            writer.parquet(
                self.fact_folder,
                mode="append",
                partitionBy=[PERIOD_COLUMN, MONTH_COLUMN],
            )

    def bulk_load(self, star: Star) -> None:
        """Copy ``star`` into an empty warehouse without transforming or validating its rows."""

        def make_copy_task(table: Table):
            dimension_df = star.table(table).selectExpr(*table.columns)
            return lambda: self.dimension_versions(table).replace(dimension_df)

        with self.writing():
            if not self.facts().isEmpty():
                raise ValueError(f"the warehouse in {self.root} already holds facts")
            run_concurrently(self.spark, map(make_copy_task, DIMENSIONS))
            self.append_facts(star.sales)
