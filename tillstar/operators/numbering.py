"""Distributed row numbering and ranking that avoids moving all rows to a single partition."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillstar.operators.relational import (
    aggregate,
    broadcast_if_small,
    aggregate_scalar,
    with_columns,
)
from tillstar.sources.scratch import durable
from tillstar.sources.tables import create_df_from_records

DUPLICATE_COPIES = "later_copies"


class NumberingResult(NamedTuple):
    rows: DataFrame
    tally: Counter


def get_max_key(df: DataFrame, key: str) -> int:
    """Return the maximum key, or 0 if the table is empty."""
    return aggregate_scalar(df, f"coalesce(max({key}), 0)")


def _compute_partition_offsets(
    partition_stats: list[Row], after: int
) -> Iterator[dict]:
    """Yield the offset to add to each partition's ids to form one contiguous sequence."""
    for row in sorted(partition_stats, key=lambda row: row.task):
        if row.high - row.low + 1 != row.run:
            raise RuntimeError(f"task {row.task} did not number its rows consecutively")
        yield {"numbering_task": row.task, "numbering_shift": after + 1 - row.low}
        after += row.run


def number_rows(
    df: DataFrame,
    id_column: str,
    *,
    after: int = 0,
    where: str = "true",
    tally_by: str = "true",
    copies: str = "1",
) -> NumberingResult:
    """Assign consecutive ids from ``after + 1`` to rows matching ``where``; other rows get null.

    Ids follow the order of ``df`` if it is sorted. Each partition is numbered independently, the
    result is checkpointed so that retries cannot change it, and per-partition offsets make the ids
    contiguous. The pass that computes the offsets also counts all rows by ``tally_by``. If a row
    represents several ``copies``, the extra ones are counted under ``DUPLICATE_COPIES``.
    """
    checkpointed_df = durable(
        df.selectExpr(
            "*",
            "spark_partition_id() AS numbering_task",
            f"IF({where}, monotonically_increasing_id(), NULL) AS {id_column}",
        )
    )
    count_aggs = ("count(*) AS size", f"sum({copies} - 1) AS later_copies")
    id_range_aggs = (
        f"count({id_column}) AS run",
        f"min({id_column}) AS low",
        f"max({id_column}) AS high",
    )
    summary = (
        checkpointed_df.selectExpr(
            "*", "numbering_task AS task", f"{tally_by} AS tallied"
        )
        .groupingSets([["task"], ["tallied"]], "task", "tallied")
        .agg(*map(F.expr, count_aggs + id_range_aggs))
        .collect()
    )
    counts = Counter({row.tallied: row.size for row in summary if row.task is None})
    counts += {
        DUPLICATE_COPIES: sum(row.later_copies for row in summary if row.task is None)
    }
    offsets = _compute_partition_offsets(
        [row for row in summary if row.task is not None and row.run], after
    )
    offsets_df = create_df_from_records(
        df.sparkSession, "numbering_task int, numbering_shift bigint", offsets
    )
    joined_df = checkpointed_df.join(
        broadcast_if_small(offsets_df, len(summary)), "numbering_task", "left"
    )
    numbered_df = with_columns(
        joined_df, **{id_column: f"{id_column} + numbering_shift"}
    )
    return NumberingResult(numbered_df.drop(*offsets_df.columns), counts)


def rank_rows(
    df: DataFrame,
    order_by: Sequence[str | Column],
    group_column: str,
    amount_column: str | None = None,
) -> DataFrame:
    """Add each row's ``overall_rank`` and its ``group_rank`` within ``group_column``.

    If ``amount_column`` is given, also add its ``running_total`` in rank order and ``grand_total``.
    ``order_by`` must produce no ties and ``group_column`` must not contain nulls.

    The sort range-partitions the rows, and each window over them spans a single partition
    (``stretch``). Offsets for preceding partitions come from a summary with one row per partition
    and group.
    """
    sorted_df = durable(
        df.orderBy(*order_by).selectExpr(
            "*",
            "spark_partition_id() AS stretch",
            "monotonically_increasing_id() AS place",
        )
    )
    amount_expr = amount_column or "0"
    summary_df = aggregate(
        sorted_df,
        ["stretch", group_column],
        "count(*) AS size",
        f"sum({amount_expr}) AS total",
    )
    partition_offsets_df = aggregate(
        summary_df, ["stretch"], "sum(size) AS size", "sum(total) AS total"
    ).selectExpr(
        "stretch",
        "sum(size) OVER (ORDER BY stretch) - size AS rows_before",
        "sum(total) OVER (ORDER BY stretch) - total AS total_before",
        "sum(total) OVER () AS grand_total",
    )
    group_offsets_df = summary_df.selectExpr(
        "stretch",
        group_column,
        f"sum(size) OVER (PARTITION BY {group_column} ORDER BY stretch) - size AS group_rows_before",
    ).join(partition_offsets_df, "stretch")

    partition_window = (
        "OVER (PARTITION BY stretch ORDER BY place ROWS UNBOUNDED PRECEDING)"
    )
    group_window = f"OVER (PARTITION BY stretch, {group_column} ORDER BY place)"
    total_exprs = [
        f"total_before + sum({amount_expr}) {partition_window} AS running_total",
        "grand_total",
    ]
    return sorted_df.join(group_offsets_df, ["stretch", group_column]).selectExpr(
        *df.columns,
        f"rows_before + row_number() {partition_window} AS overall_rank",
        f"group_rows_before + row_number() {group_window} AS group_rank",
        *(total_exprs if amount_column else []),
    )
