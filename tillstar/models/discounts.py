"""Linear regression of sales line quantity on discount."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillstar.operators.relational import aggregate
from tillstar.star import Star

# Terms summed for the least-squares fit; x is the discount in basis points and y is the quantity.
_TERMS = ("x", "y", "xx", "xy", "yy")


def _scaled_covariance(a: str, b: str) -> str:
    """Return SQL for n times the sum of products of two variables' deviations from their means.

    To avoid catastrophic cancellation, it uses exact integer arithmetic and falls back to doubles
    only on overflow.
    """
    operands = ("n", f"sum_{a}{b}", f"sum_{a}", f"sum_{b}")
    exact_sql = "try_multiply({}, {}) - try_multiply({}, {})".format(*operands)
    approx_sql = "double({}) * {} - double({}) * {}".format(*operands)
    return f"coalesce(double({exact_sql}), {approx_sql}) AS s_{a}{b}"


def discount_response(star: Star) -> DataFrame:
    """Fit a least-squares regression of quantity on discount for each category.

    The slope is in extra units per percentage point of discount. Sales are pre-aggregated by
    product, discount and quantity, so popular products do not skew the product dimension join.
    """
    product_counts_df = aggregate(
        star.sales, ["product_key", "discount_pct", "quantity"], "count(*) AS lines"
    )
    observations_df = aggregate(
        product_counts_df.join(star.products, "product_key"),
        ["category", "discount_pct", "quantity"],
        "CAST(sum(lines) AS DECIMAL(19,0)) AS lines",
    ).selectExpr(
        "category", "lines", "bigint(discount_pct * 100) AS x", "quantity AS y"
    )
    sums_df = aggregate(
        observations_df,
        ["category"],
        "sum(lines) AS n",
        "min(x) < max(x) AS x_varies",
        "min(y) < max(y) AS y_varies",
        *(f"sum(lines * {' * '.join(term)}) AS sum_{term}" for term in _TERMS),
    )
    return (
        sums_df.selectExpr(
            "*",
            _scaled_covariance("x", "x"),
            _scaled_covariance("x", "y"),
            _scaled_covariance("y", "y"),
        )
        .selectExpr(
            "*", "IF(x_varies, IF(y_varies, try_divide(s_xy, s_xx), 0), NULL) AS rise"
        )
        .selectExpr(
            "category",
            "bigint(n) AS line_count",
            "(sum_y - rise * sum_x) / n AS intercept",
            "rise * 100 AS slope",
            "IF(x_varies AND y_varies, try_divide(s_xy * s_xy, s_xx * s_yy), NULL) AS r_squared",
        )
    )
