"""Predict the probability that a sales line is returned."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from tillstar.functions.literals import literal
from tillstar.models.logistic import fit_logistic_regression
from tillstar.operators.relational import aggregate, broadcast_if_small
from tillstar.schema import CHANNELS
from tillstar.sources.scratch import durable
from tillstar.star import Star

# Model inputs. Numeric values are bucketed to limit the number of distinct combinations (profiles).
LINE_ATTRIBUTES = {
    "category": "category",
    "channel": "channel",
    "discount_band": "int(least(ceil(discount_pct / 10), 3))",
    "price_band": "int(log10(greatest(sale_price, 1)))",
    "is_single_unit": "quantity = 1",
}
FEATURES = (
    *(f"channel <=> {literal(channel)}" for channel in CHANNELS),
    *(f"discount_band = {band}" for band in (1, 2, 3)),
    *(f"price_band >= {band}" for band in (1, 2, 3)),
    "is_single_unit",
)

# Smoothing strength: the chain-wide return rate counts as this many lines in each category's rate.
PRIOR_LINES = 20


def _build_line_features(star: Star) -> DataFrame:
    return (
        star.sales.withColumnRenamed("unit_price", "sale_price")
        .join(star.products, "product_key")
        .join(star.stores, "store_key")
        .selectExpr(
            "sale_key",
            "transaction_date",
            "return_quantity > 0 AS was_returned",
            *(f"{expr} AS {name}" for name, expr in LINE_ATTRIBUTES.items()),
        )
    )


def return_risk(star: Star, cutoff: date) -> DataFrame:
    """Predict the return probability of each line from ``cutoff`` on, training on earlier lines.

    The category's smoothed return rate is adjusted by a regularized logistic regression on the
    other attributes. Lines with the same profile are aggregated into one weighted training row,
    which gives the same fit, so training scans the fact table only once.
    """
    lines_df = _build_line_features(star)
    is_before_cutoff = f"transaction_date < {literal(cutoff)}"
    profiles_df = aggregate(
        lines_df,
        list(LINE_ATTRIBUTES),
        f"count_if({is_before_cutoff} AND was_returned) AS returned",
        f"count_if({is_before_cutoff}) AS sold",
    )
    category_totals = (
        f"sum({name}) OVER (PARTITION BY category) AS category_{name}"
        for name in ("returned", "sold")
    )
    profiles_df = durable(profiles_df.selectExpr("*", *category_totals))
    profile_count, returned_count, sold_count = profiles_df.selectExpr(
        "count(*)", "coalesce(sum(returned), 0)", "coalesce(sum(sold), 0)"
    ).first()

    pseudo_returns = literal(PRIOR_LINES * returned_count / (sold_count + 1))
    smoothed_rate = (
        f"(category_returned + {pseudo_returns}) / (category_sold + {PRIOR_LINES})"
    )
    # Floor the prior at half a return across all training lines; lower rates are indistinguishable.
    prior = f"greatest({smoothed_rate}, {literal(0.5 / (sold_count + 1))})"
    train_df = profiles_df.filter("sold > 0")
    probability_sql = fit_logistic_regression(
        train_df, prior, FEATURES, "returned / sold", weight="sold"
    )
    scored_df = profiles_df.selectExpr(
        *LINE_ATTRIBUTES, f"{probability_sql} AS return_probability"
    )
    return (
        lines_df.filter(f"NOT {is_before_cutoff}")
        .join(broadcast_if_small(scored_df, profile_count), list(LINE_ATTRIBUTES))
        .select("sale_key", "was_returned", "return_probability")
    )
