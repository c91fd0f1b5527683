"""Revenue analyses: the sales cube and the product revenue ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.measures import (
    AVG_BASKET,
    PROFIT,
    PROFIT_MARGIN,
    REVENUE,
    TOTAL_COLUMNS,
    UNITS,
)
from tillstar.functions.numbers import to_money, percent
from tillstar.operators.numbering import rank_rows
from tillstar.operators.relational import aggregate, broadcast_if_small, with_columns
from tillstar.sources.scratch import durable
from tillstar.star import Star

_CUBE_DIMENSIONS = ["year", "channel", "category"]


def _expand_grouping_sets(base_cells: DataFrame) -> DataFrame:
    """Expand each finest-grain cube cell into eight rows, one per grouping set."""
    expanded = base_cells.selectExpr(
        "*", f"struct({', '.join(_CUBE_DIMENSIONS)}) AS cell"
    )
    for dimension in _CUBE_DIMENSIONS:
        expanded = with_columns(
            expanded, **{dimension: f"explode(array({dimension}, NULL))"}
        )
    return expanded


def sales_rollup(star: Star) -> DataFrame:
    """Aggregate sales by every subset of year, channel and category; rolled-up columns are null.

    Distinct transaction and customer counts are exact at every level. A native cube with both
    counts would shuffle up to 16 rows per sales line. Instead, each output row is assigned one bit
    of a 64-bit word, each transaction and customer gets a bitmask of the rows it contributes to,
    and the set bits are counted. This shuffles about two rows per transaction.
    """
    sales_lines = (
        star.sales.join(star.products, "product_key")
        .join(star.stores, "store_key")
        .join(star.calendar, "time_key")
    )
    row_index = "dense_rank() OVER (PARTITION BY year ORDER BY channel, category) - 1"
    word_index = "dense_rank() OVER (ORDER BY year, place div 64)"
    expanded_cells = durable(
        _expand_grouping_sets(
            aggregate(sales_lines, _CUBE_DIMENSIONS, UNITS, REVENUE, PROFIT)
        )
        .selectExpr("*", f"{row_index} AS place")
        .selectExpr("*", f"{word_index} AS word", "place % 64 AS bit")
    )

    masks = aggregate(
        expanded_cells, ["cell", "word"], "bit_or(shiftleft(1L, bit)) AS mask"
    )
    masks = broadcast_if_small(
        masks.select("cell.*", "word", "mask"), expanded_cells.count()
    )
    line_masks = sales_lines.join(masks, _CUBE_DIMENSIONS).selectExpr(
        "word",
        "mask",
        "stack(2, transaction_id, NULL, NULL, customer_key) AS (basket, buyer)",
    )
    entity_masks = aggregate(
        line_masks, ["basket", "buyer", "word"], "bit_or(mask) AS mask"
    )
    mask_counts = aggregate(
        entity_masks,
        ["word", "mask"],
        "count(basket) AS baskets",
        "count(buyer) AS buyers",
    )
    distinct_counts = aggregate(
        mask_counts.selectExpr("*", "explode(sequence(0, 63)) AS bit").filter(
            "bit_get(mask, bit) = 1"
        ),
        ["word", "bit"],
        "sum(baskets) AS total_transactions",
        "sum(buyers) AS unique_customers",
    )

    totals = aggregate(
        expanded_cells,
        [*_CUBE_DIMENSIONS, "word", "bit"],
        "sum(total_units_sold) AS total_units_sold",
        f"{to_money('sum(total_net_revenue)')} AS total_net_revenue",
        f"{to_money('sum(total_gross_profit)')} AS total_gross_profit",
    )
    return totals.join(distinct_counts, ["word", "bit"]).selectExpr(
        *_CUBE_DIMENSIONS, *TOTAL_COLUMNS, "unique_customers", PROFIT_MARGIN, AVG_BASKET
    )


def product_revenue_ranking(star: Star) -> DataFrame:
    """Rank all products by revenue, overall and within category, with cumulative revenue share."""
    revenue = aggregate(star.sales, ["product_key"], "sum(net_revenue) AS revenue")
    products = star.products.join(revenue, "product_key", "left").selectExpr(
        "product_id", "category", "coalesce(revenue, 0) AS total_net_revenue"
    )
    ranked = rank_rows(
        products,
        [F.desc("total_net_revenue"), "product_id"],
        "category",
        "total_net_revenue",
    )
    return ranked.selectExpr(
        *products.columns,
        "overall_rank",
        "group_rank AS category_rank",
        f"{percent('running_total', 'grand_total')} AS cumulative_share_pct",
    )
