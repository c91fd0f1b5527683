"""Skew-tolerant helpers for aggregation, deduplication and joins."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Row limit for explicitly broadcasting a narrow DataFrame (a few key and count columns).
MAX_BROADCAST_ROWS = 500_000

# Target number of narrow rows per task when explicitly repartitioning for a sort or aggregation.
ROWS_PER_TASK = 500_000


def aggregate(df: DataFrame, by: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Run ``groupBy().agg()`` with SQL expressions."""
    return df.groupBy(*map(F.expr, by)).agg(*map(F.expr, agg_exprs))


def aggregate_to_rows(
    df: DataFrame, row_specs: Iterable[Mapping[str, str]], by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate in one pass, emitting one row per group for each column-to-SQL mapping."""
    structs = [
        f"struct({', '.join(f'{expr} AS {name}' for name, expr in spec.items())})"
        for spec in row_specs
    ]
    aggregated_df = aggregate(df, by, f"array({', '.join(structs)}) AS results")
    return aggregated_df.selectExpr(*by, "inline(results)")


def aggregate_skew_safe(df: DataFrame, by: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Run ``aggregate`` safely just before or after a join on a potentially skewed key.

    Spark shares partitioning between a join and an aggregate on the same key, which prevents AQE
    from splitting skewed partitions. Wrapping the key in a struct hides the shared key from the
    planner. The leading hash does not affect grouping; it makes sorting by the struct key cheap.
    """
    struct_key = f"struct({', '.join(by)})"
    aggregated_df = aggregate(
        df,
        [f"xxhash64({struct_key}) AS key_hash", f"{struct_key} AS packed_key"],
        *agg_exprs,
    )
    return aggregated_df.selectExpr("packed_key.*", "* EXCEPT (key_hash, packed_key)")


def keep_first(
    df: DataFrame, key: Sequence[str], order_by: str, count: int = 1
) -> DataFrame:
    """Return the first ``count`` rows per key in the given order; null keys form one group.

    Spark applies this limit within each partition before the shuffle, so only a few rows of a
    heavily duplicated key are shuffled.
    """
    row_number_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY {order_by})"
    )
    ranked_df = df.selectExpr("*", f"{row_number_expr} AS copy_number")
    return ranked_df.filter(f"copy_number <= {count}").drop("copy_number")


def deduplicate_with_counts(
    df: DataFrame, key: Sequence[str], order_by: str
) -> DataFrame:
    """Return the first row per key with a ``copies`` count, using map-side partial aggregation."""
    non_key_columns = ", ".join(name for name in df.columns if name not in key)
    deduplicated_df = aggregate(
        df,
        key,
        f"min_by(struct({non_key_columns}), {order_by}) AS row",
        "count(*) AS copies",
    )
    return deduplicated_df.selectExpr(
        *(n if n in key else f"row.{n}" for n in df.columns), "copies"
    )


def with_columns(df: DataFrame, **exprs: str) -> DataFrame:
    """Add or replace columns using SQL expressions evaluated against the input row."""
    return df.withColumns({name: F.expr(expr) for name, expr in exprs.items()})


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def aggregate_scalar(df: DataFrame, agg_expr: str):
    """Return the value of a single aggregate over all rows."""
    return df.selectExpr(agg_expr).collect()[0][0]


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if it has at most ``MAX_BROADCAST_ROWS`` rows."""
    return F.broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df


def repartition_by_row_count(df: DataFrame, key: str, row_count: int) -> DataFrame:
    """Repartition a narrow DataFrame on a non-skewed key, sizing partitions by row count.

    AQE sizes partitions by compressed bytes. Rows of a few keys and counts compress so well that a
    task can receive millions of them and need roughly 30 times their compressed size in memory.
    """
    min_partitions = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(min_partitions, row_count // ROWS_PER_TASK + 1), key)


def join_skew_aware(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    uses: str,
    row_count: int,
    lookup_count: int,
) -> DataFrame:
    """Join a narrow DataFrame to a lookup whose ``uses`` column holds each key's count in ``df``.

    A small lookup is broadcast in full. For a large one, only hot keys (over a tenth of
    ``ROWS_PER_TASK``) are broadcast, and there are at most ten of those per task. The remaining
    rows are joined in partitions of bounded size.
    """
    if lookup_count <= MAX_BROADCAST_ROWS:
        return df.join(F.broadcast(lookup_df), key)
    hot_keys_df = F.broadcast(lookup_df.filter(f"{uses} > {ROWS_PER_TASK // 10}"))
    non_skewed_df = repartition_by_row_count(
        df.join(hot_keys_df, key, "left_anti"), key, row_count
    )
    return df.join(hot_keys_df, key).unionByName(non_skewed_df.join(lookup_df, key))
