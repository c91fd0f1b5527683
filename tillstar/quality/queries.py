"""Entry points that run the quality checks on the feeds and star schema in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstar.operators.relational import union_all
from tillstar.plans.loads import incremental_load
from tillstar.quality import feeds, integrity, reconciliation
from tillstar.schema import CUSTOMER_FEED, FEEDS, SALES, SALES_FEED, STAR_TABLES
from tillstar.sources.tables import feeds_in, read_star, read_table
from tillstar.sources.warehouse import Warehouse


def check_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in every feed column that the warehouse requires."""
    return union_all(
        feeds.missing_values(read_table(spark, data_dir, f), f) for f in FEEDS
    )


def check_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed values that violate the warehouse's type, enum, length or range constraints."""
    return union_all(
        feeds.find_domain_violations(read_table(spark, data_dir, f), f) for f in FEEDS
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate business keys in each feed."""
    return union_all(
        feeds.find_duplicate_keys(read_table(spark, data_dir, f), f) for f in FEEDS
    )


def check_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of the quantity, amount and return rules in each sales batch."""
    return feeds.count_rule_violations(read_table(spark, data_dir, SALES_FEED))


def check_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the format of each incoming customer's email and phone."""
    return feeds.validate_contacts(read_table(spark, data_dir, CUSTOMER_FEED))


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored facts and incoming sales lines with no matching dimension row."""
    star = read_star(spark, data_dir)
    sales_feed = read_table(spark, data_dir, SALES_FEED)
    fact_orphans = integrity.count_orphans(
        SALES.name, star.sales, integrity.FACT_FOREIGN_KEYS, star
    )
    return fact_orphans.union(
        integrity.count_orphans(
            SALES_FEED.name, sales_feed, integrity.FEED_FOREIGN_KEYS, star
        )
    )


def check_star_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored rows that violate key uniqueness or column constraints."""
    star = read_star(spark, data_dir)
    return union_all(
        integrity.count_constraint_violations(star.table(t), t) for t in STAR_TABLES
    )


def check_fact_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored facts with inconsistent amounts, time key or source system."""
    return integrity.find_inconsistent_facts(read_star(spark, data_dir))


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row and key counts between each feed and its warehouse table."""
    star = read_star(spark, data_dir)
    return union_all(
        reconciliation.reconcile_counts(read_table(spark, data_dir, feed), feed, star)
        for feed in FEEDS
    )


def reconcile_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales feed into a copy of the star schema and compare source and target totals."""
    warehouse = Warehouse.trial(spark, copy_of=data_dir)
    load = incremental_load(warehouse, feeds_in(spark, data_dir))
    return reconciliation.reconcile_totals(load.batch, warehouse.star())


def post_load_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales feed into a copy of the star schema and validate the written fact table."""
    warehouse = Warehouse.trial(spark, copy_of=data_dir)
    facts_before = warehouse.facts()
    load = incremental_load(warehouse, feeds_in(spark, data_dir))
    return reconciliation.validate_load(facts_before, load.batch, warehouse.star())
