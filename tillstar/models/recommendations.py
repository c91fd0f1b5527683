"""Product recommendations for each customer.

A purchase is modelled as two choices: the customer picks a category by affinity, then a product by
its popularity within that category. Affinity is the category's share of the customer's purchased
products, smoothed toward the global share for customers with few purchases.

The ranking within a category is therefore the same for every customer, which avoids scoring each
customer against the whole catalogue. The exact top products are always among the most popular
unpurchased ones, either overall or in a category the customer has purchased from.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.literals import literal
from tillstar.operators.numbering import rank_rows
from tillstar.operators.relational import (
    aggregate,
    aggregate_skew_safe,
    broadcast_if_small,
    join_skew_aware,
    keep_first,
    repartition_by_row_count,
)
from tillstar.sources.scratch import durable
from tillstar.star import Star

# Smoothing strength: the global category shares count as this many of a customer's own products.
PRIOR_PRODUCTS = 20

# The `shelf` column identifies a popularity ranking and `place` is the zero-based rank within it.
# A customer's purchases are stored as one 64-bit bitmap (`taken`) per page of 64 ranks.
_PAGE_SIZE = 64
_POSITION_BITMASK = f"shiftleft(1L, int(place % {_PAGE_SIZE}))"
_SHELF_KEYS = ["customer_key", "shelf"]
_ALL_CATEGORIES = 0


def _build_product_rankings(ranked_df: DataFrame) -> DataFrame:
    """Return two rows per product: one for its category ranking and one for the overall ranking."""
    categories_df = aggregate_skew_safe(
        ranked_df,
        ["category"],
        "min(overall_rank) AS category_shelf",
        "sum(buyers) AS category_buyers",
    )
    return ranked_df.join(categories_df, "category").selectExpr(
        "product_key",
        "product_id",
        "buyers",
        "category_buyers",
        f"stack(2, {_ALL_CATEGORIES}L, overall_rank - 1, category_shelf, group_rank - 1)"
        " AS (shelf, place)",
    )


def _initial_rank_ranges(purchased_df: DataFrame) -> DataFrame:
    """Build the purchase bitmap for the first page of each customer's rankings.

    The first page nearly always contains enough unpurchased products.
    """
    bitmap_sql = f"bit_or(IF(place < {_PAGE_SIZE}, {_POSITION_BITMASK}, 0)) AS taken"
    return aggregate(
        purchased_df, _SHELF_KEYS, "0L AS page", "count(*) AS bought", bitmap_sql
    )


def _extended_rank_ranges(
    purchased_df: DataFrame, first_pages_df: DataFrame, count: int
) -> DataFrame:
    """Return additional pages where the first has fewer than ``count`` unpurchased ranks.

    With n purchases in a ranking, the top ``count`` unpurchased ranks lie in the first n + count.
    """
    overflow_df = first_pages_df.filter(f"bit_count(taken) + {count} > {_PAGE_SIZE}")
    overflow_count = overflow_df.count()
    if overflow_count == 0:
        return overflow_df.limit(0)
    last_page = f"(bought + {count} - 1) div {_PAGE_SIZE}"
    bitmaps_df = aggregate_skew_safe(
        purchased_df.join(
            broadcast_if_small(overflow_df, overflow_count), _SHELF_KEYS, "left_semi"
        ),
        [*_SHELF_KEYS, f"place div {_PAGE_SIZE} AS page"],
        f"bit_or({_POSITION_BITMASK}) AS taken",
    )
    candidate_pages_df = (
        overflow_df.selectExpr(
            *_SHELF_KEYS, f"explode(sequence(1, {last_page})) AS page", "bought"
        )
        .join(bitmaps_df, [*_SHELF_KEYS, "page"], "left")
        .fillna(0)
        .filter(f"bit_count(taken) < {_PAGE_SIZE}")
    )
    return keep_first(candidate_pages_df, _SHELF_KEYS, "page", count)


def _find_unpurchased_ranks(pages_df: DataFrame, count: int) -> DataFrame:
    """Return the first ``count`` unpurchased ranks of each page."""
    last_slot = f"least(bit_count(taken) + {count}, {_PAGE_SIZE}) - 1"
    unpurchased_before = "slot - bit_count(taken & ~shiftleft(-1L, slot))"
    return (
        pages_df.selectExpr("*", f"explode(sequence(0, {last_slot})) AS slot")
        .filter(f"bit_get(taken, slot) = 0 AND {unpurchased_before} < {count}")
        .selectExpr("*", f"page * {_PAGE_SIZE} + slot AS place")
    )


def _generate_candidates(
    purchased_df: DataFrame, rankings_df: DataFrame, category_count: int, count: int
) -> DataFrame:
    """Return the top unpurchased products in each customer's rankings, partitioned by customer.

    Every customer joins to the same top ranks, which would be hot keys in a shuffle. They take one
    page per ranking regardless of catalogue size, so they are broadcast. Few need later pages.
    """
    first_pages_df = durable(_initial_rank_ranges(purchased_df))
    join_keys = ["shelf", "place"]
    max_top_rows = (category_count + 1) * _PAGE_SIZE
    top_ranks_df = broadcast_if_small(
        rankings_df.filter(f"place < {_PAGE_SIZE}"), max_top_rows
    )
    extended_df = _find_unpurchased_ranks(
        _extended_rank_ranges(purchased_df, first_pages_df, count), count
    ).join(rankings_df, join_keys)
    candidates_df = (
        _find_unpurchased_ranks(first_pages_df, count)
        .join(top_ranks_df, join_keys)
        .unionByName(extended_df)
    )
    return repartition_by_row_count(
        candidates_df, "customer_key", count * first_pages_df.count()
    )


def product_recommendations(star: Star, cutoff: date, count: int = 5) -> DataFrame:
    """Return each customer's top ``count`` unpurchased products, based on sales before ``cutoff``.

    Within a customer, ``score`` is proportional to the probability of buying the product next.
    """
    interactions_df = durable(
        star.sales.filter(f"transaction_date < {literal(cutoff)}")
        .select("customer_key", "product_key")
        .distinct()
        .join(star.customers.select("customer_key"), "customer_key")
    )
    popularity_df = aggregate(
        interactions_df, ["product_key"], "count(*) AS buyers"
    ).join(star.products.select("product_key", "product_id", "category"), "product_key")
    ranked_df = durable(
        rank_rows(popularity_df, [F.desc("buyers"), "product_id"], "category")
    )
    product_count, category_count, interaction_count = ranked_df.selectExpr(
        "count(*)", "count_if(group_rank = 1)", "coalesce(sum(buyers), 1)"
    ).first()
    rankings_df = _build_product_rankings(ranked_df)

    purchased_df = join_skew_aware(
        interactions_df,
        rankings_df,
        "product_key",
        "buyers",
        interaction_count,
        2 * product_count,
    )
    candidates_df = _generate_candidates(
        purchased_df, rankings_df, category_count, count
    )
    affinity_sql = f"IF(shelf = {_ALL_CATEGORIES}, 0, bought) / category_buyers"
    # For a product in both rankings, max() keeps the category score, which is the correct one.
    scored_df = aggregate(
        candidates_df,
        ["customer_key", "product_id"],
        f"max(buyers * ({affinity_sql} + {PRIOR_PRODUCTS} / {interaction_count})) AS score",
    )
    rank_sql = (
        "row_number() OVER (PARTITION BY customer_key ORDER BY score DESC, product_id)"
    )
    return (
        scored_df.selectExpr("*", f"{rank_sql} AS rank")
        .filter(f"rank <= {count}")
        .join(star.customers, "customer_key")
        .select("customer_id", "rank", "product_id", "score")
    )
