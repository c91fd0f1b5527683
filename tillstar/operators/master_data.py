"""Derived columns for product and store master data."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillstar.functions.literals import literal
from tillstar.functions.numbers import nan_to_null
from tillstar.functions.text import ID_FORMATS, first_word, title_case
from tillstar.operators.relational import with_columns
from tillstar.schema import PRODUCTS

# Fixed attribute values for online stores, which have no physical location.
ONLINE_STORE_VALUES = {
    "store_type": "online",
    "channel": "E-commerce",
    "region": "Online",
    "city": "Online",
    "address": "Online",
    "square_footage": 0,
    "is_active": True,
}


def price_products(products_df: DataFrame) -> DataFrame:
    """Add ``computed_price``: the cost marked up by ``margin_pct`` percent, in exact decimals.

    Cost and margin are first cast to their target types; values that fail the cast become null.
    """
    decimal_casts = {
        name: f"try_cast({name} AS {PRODUCTS.field(name).type})"
        for name in ("unit_cost", "margin_pct")
    }
    price_expr = "CAST(unit_cost * (1 + margin_pct * 0.01) AS DECIMAL(12,2))"
    return with_columns(products_df, **decimal_casts).selectExpr(
        "*", f"{price_expr} AS computed_price"
    )


def label_products(products_df: DataFrame) -> DataFrame:
    """Add a display name like 'Acme X-Large Hand' and a label like 'Hand Tools - Budget'."""
    return products_df.selectExpr(
        "*",
        f"concat(brand, ' ', {title_case('style_word')}, ' ', {first_word('category')})"
        " AS product_label",
        "concat(category, ' - ', price_tier) AS subcategory_label",
    )


def conform_stores(stores_df: DataFrame) -> DataFrame:
    """Standardize stores with single-line addresses and fixed values for online stores."""
    is_online_store = f"startswith(store_id, {literal(ID_FORMATS['web_shop'][0])})"
    physical_store_exprs = {
        "address": "replace(address, '\\n', ', ')",
        "square_footage": nan_to_null("square_footage"),
    }
    conformed_exprs = {
        name: f"IF({is_online_store}, {literal(value)}, {physical_store_exprs.get(name, name)})"
        for name, value in ONLINE_STORE_VALUES.items()
    }
    return with_columns(stores_df, **conformed_exprs)
