"""Dimension lookups by business key."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tillstar.operators.relational import aggregate_skew_safe
from tillstar.schema import MASTER_TABLES, Table
from tillstar.star import Star

KeyMaps = Mapping[Table, DataFrame]

IS_RESOLVED = " AND ".join(f"{table.key} IS NOT NULL" for table in MASTER_TABLES)


def build_key_map(dimension_df: DataFrame, table: Table, *attributes: str) -> DataFrame:
    """Return one row per business key, with its surrogate key and the requested attributes.

    Duplicate business keys resolve to the lowest surrogate key, so a lookup join never fans out.
    The map grows with the dimension: Spark broadcasts it while it is small, otherwise shuffles it.
    """
    return aggregate_skew_safe(
        dimension_df,
        table.business_key,
        f"min({table.key}) AS {table.key}",
        *(f"min_by({name}, {table.key}) AS {name}" for name in attributes),
    )


def resolve_keys(
    lines_df: DataFrame, star: Star, key_maps: KeyMaps | None = None
) -> DataFrame:
    """Add each sales line's customer, product and store surrogate keys, or null if unmatched.

    Pass precomputed ``key_maps`` to reuse them across batches.
    """
    for table in MASTER_TABLES:
        key_map_df = (
            key_maps[table] if key_maps else build_key_map(star.table(table), table)
        )
        lines_df = lines_df.join(key_map_df, list(table.business_key), "left")
    return lines_df


def look_up_dimensions(
    lines_df: DataFrame, star: Star, key_maps: KeyMaps | None = None
) -> DataFrame:
    """Apply ``resolve_keys`` and add ``in_calendar``, true if ``time_key`` is in the calendar."""
    calendar_df = star.calendar.selectExpr("time_key", "true AS in_calendar")
    return resolve_keys(lines_df, star, key_maps).join(calendar_df, "time_key", "left")
