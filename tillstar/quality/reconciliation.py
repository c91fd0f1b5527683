"""Source-to-target reconciliation between the feeds and the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillstar.functions.dates import month_start
from tillstar.functions.literals import literal
from tillstar.functions.measures import TOTALS
from tillstar.functions.numbers import to_money, money_sum
from tillstar.operators.facts import (
    ALREADY_STORED,
    LINE_KEY,
    NEW,
    ClassifiedBatch,
    get_matching_facts,
)
from tillstar.operators.relational import aggregate, aggregate_to_rows, union_all
from tillstar.quality import integrity
from tillstar.schema import SALES, SALES_FEED, Feed
from tillstar.star import Star

_MONTH_AND_SOURCE = (
    f"{month_start('transaction_date')} AS sale_month",
    "source_system",
)
_SUM_COLUMNS = ("quantity", "net_revenue", "gross_profit")
_COMPARED_MEASURES = {
    "lines": "1",
    "units": "quantity",
    "net_revenue": "net_revenue",
    "gross_profit": "gross_profit",
}


def _union_source_and_target(
    source: DataFrame, target: DataFrame, *columns: str
) -> DataFrame:
    """Union both tables, tagged by ``side``. Aggregating the result avoids a full outer join."""
    return source.selectExpr("'source' AS side", *columns).union(
        target.selectExpr("'target' AS side", *columns)
    )


def compute_control_totals(facts: DataFrame) -> DataFrame:
    """Compute line counts, distinct key counts and sums per month and source system.

    These totals expose duplicated or missing lines.
    """
    return aggregate(
        facts,
        _MONTH_AND_SOURCE,
        "count(*) AS line_count",
        "count(DISTINCT sale_key) AS distinct_sale_keys",
        *TOTALS,
    )


def reconcile_counts(source: DataFrame, feed: Feed, star: Star) -> DataFrame:
    """Return one row comparing the row and business key counts of a raw feed and its target."""
    target = star.table(feed.target)
    if feed is SALES_FEED:
        product_ids = star.products.select("product_key", "product_id")
        target = target.join(product_ids, "product_key", "left")
    key_counts = aggregate(
        _union_source_and_target(source, target, *feed.key),
        feed.key,
        "count_if(side = 'source') AS in_source",
        "count_if(side = 'target') AS in_target",
    )
    is_source_key = " AND ".join(
        ["in_source > 0", *(f"{name} IS NOT NULL" for name in feed.key)]
    )
    return key_counts.selectExpr(
        f"{literal(feed.target.name)} AS target_table",
        "coalesce(sum(in_source), 0) AS source_rows",
        "coalesce(sum(in_target), 0) AS target_rows",
        f"count_if({is_source_key}) AS source_keys",
        f"count_if({is_source_key} AND in_target > 0) AS matched_keys",
    ).selectExpr(
        "*",
        "source_keys - matched_keys AS source_only_keys",
        "target_rows - matched_keys AS target_only_rows",
    )


def reconcile_totals(batch: ClassifiedBatch, star: Star) -> DataFrame:
    """Compare the totals of a batch's valid lines with those of the matching facts after the load.

    Totals differ when a line was resent with changes and the existing row was kept. Each side is
    grouped by its own month and source system.
    """
    source = batch.acceptable
    target = get_matching_facts(
        source, batch.tally[NEW] + batch.tally[ALREADY_STORED], star
    )
    totals = aggregate(
        _union_source_and_target(
            source, target, "transaction_date", "source_system", *_SUM_COLUMNS
        ),
        _MONTH_AND_SOURCE,
        *(
            f"sum(IF(side = '{side}', {value}, 0)) AS {side}_{name}"
            for name, value in _COMPARED_MEASURES.items()
            for side in ("source", "target")
        ),
    )
    is_equal = " AND ".join(
        f"source_{name} = target_{name}" for name in _COMPARED_MEASURES
    )
    return totals.selectExpr("*", f"{is_equal} AS is_equal")


def validate_load(
    facts_before: DataFrame, batch: ClassifiedBatch, star: Star
) -> DataFrame:
    """Run ten post-load checks on the full fact table: row count, sums, uniqueness, foreign keys.

    The expected inserts are recomputed from the pre-load facts rather than taken from the load or
    its index, so wrongly skipped or duplicated lines are detected.
    """
    expected_inserts = batch.acceptable.join(facts_before, LINE_KEY, "left_anti")
    expected_facts = facts_before.select(*_SUM_COLUMNS).union(
        expected_inserts.select(*_SUM_COLUMNS)
    )
    totals = aggregate_to_rows(
        _union_source_and_target(
            expected_facts, star.sales, "1 AS row_count", *_SUM_COLUMNS
        ),
        [
            {
                "check_name": literal(name),
                "expected": money_sum(f"IF(side = 'source', {name}, NULL)"),
                "actual": money_sum(f"IF(side = 'target', {name}, NULL)"),
            }
            for name in ("row_count", *_SUM_COLUMNS)
        ],
    )
    integrity_checks = union_all(
        [
            integrity.count_duplicate_surrogate_keys(star.sales, SALES).selectExpr(
                "'duplicate_sale_key' AS check_name", "surplus AS found"
            ),
            integrity.count_duplicate_business_keys(star.sales, SALES).selectExpr(
                "'duplicate_line' AS check_name", "surplus AS found"
            ),
            integrity.count_orphans(
                SALES.name, star.sales, integrity.FACT_FOREIGN_KEYS, star
            ).selectExpr(
                "'orphan_' || column_name AS check_name", "violations AS found"
            ),
        ]
    ).selectExpr(
        "check_name", f"{to_money('0')} AS expected", f"{to_money('found')} AS actual"
    )
    return totals.union(integrity_checks).selectExpr("*", "actual = expected AS passed")
