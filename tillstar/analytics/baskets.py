"""Market basket analysis. A basket is the set of known products in one transaction."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.literals import literal_list
from tillstar.operators.relational import (
    aggregate,
    aggregate_skew_safe,
    broadcast_if_small,
    aggregate_scalar,
    union_all,
)
from tillstar.session import run_concurrently
from tillstar.sources.scratch import durable
from tillstar.star import Star

# Baskets with more line items than this are large and are split into blocks of about this size.
BLOCK_SIZE = 64


def _get_basket_lines(star: Star) -> DataFrame:
    lines = star.sales.select("transaction_id", "product_key")
    return lines.join(star.products, "product_key", "left_semi")


def _checkpoint_and_maybe_broadcast(df: DataFrame) -> DataFrame:
    """Checkpoint a join input and broadcast it if its row count is small enough."""
    df = durable(df)
    return broadcast_if_small(df, df.count())


def _split_into_blocks(lines: DataFrame, block_size: int) -> DataFrame:
    """Hash-partition each basket's products into blocks, returning one row per non-empty block.

    The ``size`` column is the basket's line count, or null for a small, single-block basket.
    """
    num_blocks_expr = f"coalesce(ceil(size / {block_size}), 1)"
    block_id_expr = f"pmod(hash(product_key), {num_blocks_expr})"
    return aggregate_skew_safe(
        lines,
        [
            "transaction_id",
            "size",
            f"{num_blocks_expr} AS blocks",
            f"{block_id_expr} AS block",
        ],
        "collect_set(product_key) AS products",
    )


def _generate_pairs_within_blocks(blocks: DataFrame) -> DataFrame:
    return (
        blocks.filter("size(products) > 1")
        .selectExpr("explode(products) AS a", "products")
        .selectExpr("a", "explode(products) AS b")
        .filter("a < b")
    )


def _generate_large_basket_pairs(items_df: DataFrame, block_size: int) -> DataFrame:
    """Generate product pairs for each pair of blocks, distributing a large basket across tasks."""
    sizes_df = aggregate_skew_safe(items_df, ["transaction_id"], "count(*) AS size")
    blocks = _split_into_blocks(items_df.join(sizes_df, "transaction_id"), block_size)
    block_pairs_df = aggregate(
        blocks.selectExpr("*", "explode(sequence(0, blocks - 1)) AS other"),
        [
            "transaction_id",
            "least(block, other) AS low",
            "greatest(block, other) AS high",
        ],
        "min_by(products, block) AS low_products",
        "max_by(products, block) AS high_products",
        "count(*) AS blocks_present",
    ).filter("low = high OR blocks_present = 2")
    return (
        block_pairs_df.selectExpr(
            "low = high AS is_own", "explode(low_products) AS x", "high_products"
        )
        .selectExpr("is_own", "x", "explode(high_products) AS y")
        .filter("x < y OR NOT is_own")
        .selectExpr("least(x, y) AS a", "greatest(x, y) AS b")
    )


def _count_pairs(
    blocks: DataFrame,
    frequent_products_df: DataFrame,
    min_baskets: int,
    block_size: int,
) -> DataFrame:
    """Return exact counts for product pairs (``a`` < ``b``) in at least ``min_baskets`` baskets.

    The largest baskets are excluded from pair generation. Fewer than ``min_baskets`` are excluded,
    so every qualifying pair is still generated from another basket. Each product gets a bitmask of
    the excluded baskets that contain it, and the bits a pair has in common are added to its count.
    Pairs are pipelined into a single aggregation and filtered without being materialized.
    """
    large_items_df = (
        blocks.filter("size IS NOT NULL")
        .selectExpr("transaction_id", "size", "explode(products) AS product_key")
        .join(frequent_products_df, "product_key", "left_semi")
    )
    large_baskets_df = (
        blocks.filter("size IS NOT NULL").select("size", "transaction_id").distinct()
    )
    excluded_baskets = large_baskets_df.orderBy(F.desc("size"), "transaction_id").take(
        min(min_baskets - 1, 64)
    )
    excluded_ids_expr = f"CAST(array({literal_list(row.transaction_id for row in excluded_baskets)}) AS ARRAY<STRING>)"
    large_items_df = large_items_df.selectExpr(
        "*", f"int(array_position({excluded_ids_expr}, transaction_id)) - 1 AS bit"
    )
    mask_expr = "bit_or(shiftleft(1L, bit)) AS mask"
    masks_df = _checkpoint_and_maybe_broadcast(
        aggregate(large_items_df.filter("bit >= 0"), ["product_key"], mask_expr)
    )

    remaining_items_df = large_items_df.filter("bit < 0").select(
        "transaction_id", "product_key"
    )
    pairs_df = _generate_pairs_within_blocks(blocks.filter("size IS NULL")).union(
        _generate_large_basket_pairs(remaining_items_df, block_size)
    )
    return (
        aggregate(pairs_df, ["a", "b"], "count(*) AS formed")
        .join(masks_df.toDF("a", "mask_a"), "a", "left")
        .join(masks_df.toDF("b", "mask_b"), "b", "left")
        .selectExpr(
            "a", "b", "formed + coalesce(bit_count(mask_a & mask_b), 0) AS pair_baskets"
        )
        .filter(f"pair_baskets >= {min_baskets}")
    )


def basket_pairs(
    star: Star, min_baskets: int = 5, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_baskets`` baskets, with their lift.

    Lift is the ratio of observed co-occurrence to that expected if the products were independent.
    ``block_size`` only affects performance, never the result.
    """
    if min_baskets < 1:
        raise ValueError("min_baskets must be at least 1")
    sizes_df = aggregate(star.sales, ["transaction_id"], "count(*) AS size")
    large_baskets_df = _checkpoint_and_maybe_broadcast(
        sizes_df.filter(f"size > {block_size}")
    )
    lines = _get_basket_lines(star).join(large_baskets_df, "transaction_id", "left")
    blocks = durable(_split_into_blocks(lines, block_size))

    basket_count_expr = "count_if(size IS NULL) + count(DISTINCT IF(size IS NULL, NULL, transaction_id))"
    items_df = blocks.selectExpr("explode(products) AS product_key")
    frequent_products_df = aggregate_skew_safe(
        aggregate(items_df, ["product_key"], "count(*) AS baskets")
        .filter(f"baskets >= {min_baskets}")
        .join(star.products, "product_key"),
        ["product_key"],
        "min(struct(product_id, baskets)) AS product",
    )
    basket_count, products_df = run_concurrently(
        blocks.sparkSession,
        [
            lambda: aggregate_scalar(blocks, basket_count_expr),
            lambda: durable(frequent_products_df),
        ],
    )
    pairs_df = _count_pairs(blocks, products_df, min_baskets, block_size)
    return (
        pairs_df.join(products_df.toDF("a", "one"), "a")
        .join(products_df.toDF("b", "other"), "b")
        .selectExpr(
            "least(one, other).product_id AS product_a",
            "greatest(one, other).product_id AS product_b",
            "pair_baskets",
            "least(one, other).baskets AS baskets_a",
            "greatest(one, other).baskets AS baskets_b",
            f"double(pair_baskets) * {basket_count} / (double(one.baskets) * other.baskets) AS lift",
        )
    )


def _extend_prefixes(projected_df: DataFrame) -> DataFrame:
    """Extend each prefix with each non-final product in ``rest``, summing weights of equal rows."""
    exploded_df = projected_df.selectExpr("*", "posexplode(rest) AS (place, product)")
    return aggregate(
        exploded_df.filter("place + 1 < size(rest)"),
        [
            "array_append(prefix, product) AS prefix",
            "slice(rest, place + 2, size(rest)) AS rest",
        ],
        "sum(weight) AS weight",
    )


def frequent_product_sets(
    star: Star, min_baskets: int = 5, min_support: Fraction = Fraction(1, 1000)
) -> DataFrame:
    """Return frequent itemsets of any size that meet both ``min_baskets`` and ``min_support``.

    Itemsets grow one product at a time by prefix projection. Each projected row holds a frequent
    itemset (``prefix``), the products that follow it in some baskets (``rest``) and the number of
    those baskets (``weight``). Only frequent products are included, and there are at most
    (mean basket size / min_support) of them, regardless of data volume. MLlib's FP-growth is not
    used because a single basket of a thousand frequent products causes a stack overflow on the
    executor that holds its FP-tree.
    """
    lines = _get_basket_lines(star)
    basket_count = aggregate_scalar(lines, "count(DISTINCT transaction_id)")
    min_count = max(min_baskets, math.ceil(basket_count * min_support), 1)

    line_counts_df = aggregate(star.sales, ["product_key"], "count(*) AS lines")
    candidate_products_df = line_counts_df.filter(f"lines >= {min_count}").join(
        star.products, "product_key"
    )
    baskets_df = aggregate_skew_safe(
        star.sales.join(
            _checkpoint_and_maybe_broadcast(
                candidate_products_df.select("product_key", "product_id")
            ),
            "product_key",
        ),
        ["transaction_id"],
        "sort_array(collect_set(product_id)) AS rest",
    )
    empty_prefix_expr = "CAST(array() AS ARRAY<STRING>) AS prefix"
    projected_df = durable(
        aggregate(baskets_df, ["rest"], empty_prefix_expr, "count(*) AS weight")
    )

    def find_frequent_extensions(candidates_df: DataFrame) -> DataFrame:
        extensions_df = candidates_df.selectExpr(
            "prefix", "explode(rest) AS product", "weight"
        )
        counts_df = aggregate(
            extensions_df, ["prefix", "product"], "sum(weight) AS baskets"
        )
        return counts_df.filter(f"baskets >= {min_count}")

    itemsets_by_level = [find_frequent_extensions(projected_df)]
    while True:
        projected_df = durable(_extend_prefixes(projected_df))
        itemsets_df = durable(find_frequent_extensions(projected_df))
        itemset_count, prefix_count = itemsets_df.selectExpr(
            "count(*)", "count(DISTINCT prefix)"
        ).first()
        itemsets_by_level.append(itemsets_df)
        # A larger itemset requires two frequent itemsets that differ only in their last product.
        if itemset_count == prefix_count:
            break
        next_products_df = aggregate(
            itemsets_df, ["prefix"], "collect_list(product) AS onward"
        )
        projected_df = projected_df.join(
            broadcast_if_small(
                next_products_df.filter("size(onward) > 1"), itemset_count
            ),
            "prefix",
        ).selectExpr(
            "prefix", "filter(rest, p -> array_contains(onward, p)) AS rest", "weight"
        )

    return union_all(itemsets_by_level).selectExpr(
        "array_append(prefix, product) AS product_ids",
        "size(prefix) + 1 AS set_size",
        "baskets",
        f"try_divide(baskets, {basket_count}) AS support",
    )
