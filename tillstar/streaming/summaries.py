"""Incrementally updated summary tables that accept out-of-order and arbitrarily late sales lines.

Spark's state store tracks which values have been counted. Each batch adds only its own delta to an
accumulating table, so its cost scales with the batch size rather than the history. Distinct counts
are exact: a transaction or customer increments the count the first time it is seen.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tillstar.functions.dates import hour_start
from tillstar.functions.literals import literal
from tillstar.functions.measures import TOTAL_COLUMNS
from tillstar.functions.numbers import MONEY_TYPE, ratio
from tillstar.functions.segments import rfm_segment
from tillstar.operators.relational import aggregate
from tillstar.operators.till import add_amounts, add_source_system
from tillstar.session import temporary_settings
from tillstar.sources.versions import AccumulatingTable
from tillstar.star import Star


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears. Requires 'update' mode.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task, whereas an aggregation
    combines duplicates before the shuffle. A row is new if its first and last batch times match.
    """
    flagged_df = aggregate(
        stream_df.selectExpr("*", "current_timestamp() AS batch_time"),
        stream_df.columns,
        "min(batch_time) = max(batch_time) AS is_new",
    )
    return flagged_df.filter("is_new").drop("is_new")


def _with_distinct_counts(
    stream_df: DataFrame,
    group_key: str,
    measure_exprs: Sequence[str],
    distinct_columns: Mapping[str, str],
) -> DataFrame:
    """Return rows to aggregate by ``group_key``: line measures, plus a 1 per new distinct value."""
    value_exprs = ", ".join(f"string({column})" for column in distinct_columns.values())
    new_df = deduplicate_stream(
        stream_df.selectExpr(
            group_key, f"posexplode(array({value_exprs})) AS (kind, value)"
        )
    )
    increments_df = new_df.selectExpr(
        group_key,
        *(f"bigint(kind = {i}) AS {name}" for i, name in enumerate(distinct_columns)),
    )
    return stream_df.selectExpr(group_key, *measure_exprs).unionByName(
        increments_df, allowMissingColumns=True
    )


class _RunningAggregateTable:
    """Base class for running aggregates.

    Subclasses define ``KEYS`` (name to type) and ``MEASURES`` (name to aggregate function and type).
    """

    KEYS: Mapping[str, str]
    MEASURES: Mapping[str, tuple[str, str]]
    COMPACT_EVERY = 16

    def __init__(self, spark: SparkSession, path: str):
        column_types = {
            **self.KEYS,
            **{name: dtype for name, (_, dtype) in self.MEASURES.items()},
        }
        ddl = ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())
        self._totals = AccumulatingTable(
            spark, path, ddl, self._combine, self.COMPACT_EVERY
        )

    def _combine(self, df: DataFrame) -> DataFrame:
        agg_exprs = [
            f"CAST({agg_func}({name}) AS {dtype}) AS {name}"
            for name, (agg_func, dtype) in self.MEASURES.items()
        ]
        return aggregate(df, list(self.KEYS), *agg_exprs)

    def _writer(
        self,
        stream_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataStreamWriter:
        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Spark disables adaptive query execution for stateful streams. The stateful operators
            # are upstream of this point, and the lookups that follow need it to handle skewed keys.
            with temporary_settings(
                batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
            ):
                self._totals.add(batch_id, transform(batch_df))

        return stream_df.writeStream.outputMode("update").foreachBatch(write_batch)


class DailySales(_RunningAggregateTable):
    """Daily sales summary, computed from a stream of facts."""

    KEYS = {"time_key": "bigint"}
    MEASURES = {
        "total_transactions": ("sum", "bigint"),
        "total_units_sold": ("sum", "bigint"),
        "total_net_revenue": ("sum", MONEY_TYPE),
        "total_gross_profit": ("sum", MONEY_TYPE),
        "discount_points": ("sum", MONEY_TYPE),
        "line_count": ("sum", "bigint"),
        "unique_customers": ("sum", "bigint"),
        "active_stores": ("sum", "bigint"),
    }
    # With one row per day, the table is small enough to compact on every batch.
    COMPACT_EVERY = 1

    def follow(self, facts_df: DataFrame) -> DataStreamWriter:
        measure_exprs = [
            "quantity AS total_units_sold",
            "net_revenue AS total_net_revenue",
            "gross_profit AS total_gross_profit",
            "discount_pct AS discount_points",
            "1L AS line_count",
        ]
        distinct_columns = {
            "total_transactions": "transaction_id",
            "unique_customers": "customer_key",
            "active_stores": "store_key",
        }
        return self._writer(
            _with_distinct_counts(facts_df, "time_key", measure_exprs, distinct_columns)
        )

    def read(self, star: Star) -> DataFrame:
        daily_df = self._totals.read().join(star.calendar, "time_key")
        return daily_df.selectExpr(
            "full_date",
            "day_name",
            "is_weekend",
            *TOTAL_COLUMNS,
            f"{ratio('discount_points', 'line_count')} AS avg_discount_pct",
            "unique_customers",
            "active_stores",
        )


class CustomerSegments(_RunningAggregateTable):
    """Recency, frequency, monetary value and RFM segment per customer, from a stream of facts."""

    KEYS = {"customer_key": "bigint"}
    MEASURES = {
        "frequency": ("sum", "bigint"),
        "monetary": ("sum", MONEY_TYPE),
        "last_purchase_date": ("max", "date"),
    }

    def follow(self, facts_df: DataFrame) -> DataStreamWriter:
        measure_exprs = [
            "net_revenue AS monetary",
            "transaction_date AS last_purchase_date",
        ]
        distinct_columns = {"frequency": "transaction_id"}
        return self._writer(
            _with_distinct_counts(
                facts_df, "customer_key", measure_exprs, distinct_columns
            )
        )

    def read(self, star: Star, as_of: date) -> DataFrame:
        """Compute segments at read time, since recency changes even when no new data arrives."""
        recency_expr = f"datediff({literal(as_of)}, last_purchase_date)"
        customers_df = self._totals.read().join(star.customers, "customer_key")
        return customers_df.selectExpr(
            "customer_id",
            *self.MEASURES,
            f"{recency_expr} AS recency_days",
            f"{rfm_segment(recency_expr, 'frequency', 'monetary')} AS rfm_segment",
        )


class HourlyStoreSales(_RunningAggregateTable):
    """Sales per store and hour, from a stream of till captures that may contain duplicate lines."""

    KEYS = {"store_id": "string", "hour_start": "timestamp_ntz", "channel": "string"}
    MEASURES = {
        "line_count": ("sum", "bigint"),
        "units": ("sum", "bigint"),
        "net_revenue": ("sum", MONEY_TYPE),
    }
    _DETAILS = ("sold_at", "store_id", "product_id", "quantity", "discount_pct")

    def follow(
        self, captures_df: DataFrame, load_star: Callable[[], Star]
    ) -> DataStreamWriter:
        """Return a writer that deduplicates, prices and aggregates till captures.

        ``load_star`` is called for every batch, so lines use the prices in effect when they arrive.
        The state store holds only ``line_id``. The detail columns bypass it and are matched to
        their ``is_new`` flag within each batch.
        """

        def price_new_lines(batch_df: DataFrame) -> DataFrame:
            detail_exprs = (
                f"any_value({name}, true) AS {name}" for name in self._DETAILS
            )
            deduped_df = aggregate(
                batch_df, ["line_id"], "any(is_new) AS is_new", *detail_exprs
            )
            new_lines_df = deduped_df.filter("is_new")
            star = load_star()
            matched_df = add_source_system(new_lines_df, star.stores).filter(
                "source_system IS NOT NULL"
            )
            return add_amounts(matched_df, star.products).selectExpr(
                "store_id",
                f"{hour_start('sold_at')} AS hour_start",
                "source_system AS channel",
                "1L AS line_count",
                "quantity AS units",
                "net_revenue",
            )

        valid_df = captures_df.filter(
            "sold_at IS NOT NULL AND quantity > 0 AND discount_pct IS NOT NULL"
        )
        new_ids_df = deduplicate_stream(valid_df.select("line_id")).selectExpr(
            "line_id", "true AS is_new"
        )
        lines_df = valid_df.select("line_id", *self._DETAILS)
        return self._writer(
            lines_df.unionByName(new_ids_df, allowMissingColumns=True), price_new_lines
        )

    def read(self) -> DataFrame:
        return self._totals.read()
