"""Scalability tests for partition pruning, skew handling and correctness under task retries."""

import re
from collections import Counter

import pytest
from pyspark import TaskContext

from tests.building import day, values
from tillstar import Star, Warehouse, read_star
from tillstar.functions.literals import literal
from tillstar.models.recommendations import product_recommendations
from tillstar.operators import cleaning, keys, relational
from tillstar.operators.numbering import number_rows
from tillstar.operators.relational import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    keep_first,
    with_columns,
)
from tillstar.reports import sales
from tillstar.reports.queries import REPORT_DATES
from tillstar.reports.standard import STANDARD_REPORTS
from tillstar.schema import CUSTOMERS, PRODUCTS, SALES, SALES_FEED
from tillstar.sources import catalog
from tillstar.sources.queries import SUPPLIER_SALES_SQL


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return explain


@pytest.fixture
def as_if_large(configure):
    """Simulate large inputs by disabling auto-broadcast and lowering the AQE skew thresholds."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )


@pytest.mark.parametrize("name", STANDARD_REPORTS)
def test_report_plans_avoid_slow_operators_and_prune_columns(
    spark, data_dir, plan_of, name
):
    plan = plan_of(STANDARD_REPORTS[name](read_star(spark, data_dir), REPORT_DATES))
    assert not re.search("Python|Cartesian|NestedLoop|SortAggregate|created_at", plan)


def test_date_range_prunes_partitions_and_row_groups(spark, build, plan_of, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.bulk_load(build.star([{"time_key": key} for key in (1, 40, 100)]))
    plan = plan_of(sales.daily_summary(warehouse.star(), day(40)))
    assert re.search(r"PartitionFilters: \[[^\]]*sale_period#\d+L <= 1\)", plan)
    assert "LessThanOrEqual(time_key,40)" in plan


def test_keep_first_partially_deduplicates_before_shuffle(spark, plan_of):
    plan = plan_of(
        keep_first(spark.range(100).selectExpr("id", "id % 3 AS key"), ["key"], "id")
    )
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)


def test_key_lookup_uses_skew_join_for_hot_customer(spark, plan_of, as_if_large):
    customer_id_expr = "string(IF(id % 3 = 0, 0, id % 997)) AS customer_id"
    sales_df = spark.range(60_000).selectExpr("id", customer_id_expr)
    dim_df = spark.range(997).selectExpr(
        "id AS customer_key", "string(id) AS customer_id"
    )
    joined_df = sales_df.join(
        keys.build_key_map(dim_df, CUSTOMERS), "customer_id", "left"
    )
    totals_df = joined_df.selectExpr("count(customer_key)", "sum(id)")
    assert totals_df.collect()[0][0] == 60_000
    assert "skew=true" in plan_of(totals_df)


@pytest.mark.parametrize(
    "job", [cleaning.clean, cleaning.cleaning_stats, cleaning.rejected]
)
def test_cleaning_uses_skew_join_for_hot_product(
    spark, build, plan_of, as_if_large, many_tasks, job
):
    template = build.rows(SALES_FEED, {}).first().asDict()
    columns = {name: literal(value) for name, value in template.items()} | {
        "arrival_seq": "id",
        "transaction_id": "md5(string(id))",
        "product_id": "'P' || IF(id % 3 = 0, 1, id % 500 + 1)",
    }
    sales_df = with_columns(spark.range(30_000), **columns)
    star = build.star(products=[{}] * 500)
    hinted_star = Star(
        lambda t: star.table(t) if t is PRODUCTS else star.table(t).hint("broadcast")
    )
    result = job(sales_df, SALES_FEED, hinted_star)
    result.collect()
    assert re.search(r"skew=true\) \[product_id", plan_of(result))


def test_report_uses_skew_join_for_hot_product(spark, build, plan_of, as_if_large):
    star = build.star(products=[{}] * 500, stores=[{}] * 50)
    sales_df = spark.range(60_000).selectExpr(
        "string(id) AS transaction_id",
        "IF(id % 3 = 0, 1, id % 500) AS product_key",
        "id % 50 AS store_key",
        "id AS quantity",
        "CAST(id AS DECIMAL(12,2)) AS net_revenue",
        "CAST(id AS DECIMAL(12,2)) AS gross_profit",
    )
    report_df = sales.category_channel_mix(
        Star(lambda t: sales_df if t is SALES else star.table(t))
    )
    assert report_df.collect()
    assert re.search(r"skew=true\) \[product_key", plan_of(report_df))


def test_broadcast_if_small_respects_row_threshold(spark, plan_of, as_if_large):
    df = spark.range(10)
    for row_count, is_broadcast in (
        (MAX_BROADCAST_ROWS, True),
        (MAX_BROADCAST_ROWS + 1, False),
    ):
        plan = plan_of(spark.range(100).join(broadcast_if_small(df, row_count), "id"))
        assert ("BroadcastHashJoin" in plan) == is_broadcast


@pytest.mark.parametrize("buckets", [4, 32, 50])
def test_late_arriving_row_lookup_does_not_shuffle_or_sort_bucketed_keys(
    spark, data_dir, plan_of, as_if_large, tmp_path, buckets
):
    star = Warehouse(spark, str(tmp_path), read_star(spark, data_dir), buckets).star()
    oldest_sale = star.sales.orderBy("transaction_date").first()
    incoming_df = spark.range(1000).selectExpr(
        f"IF(id = 0, {literal(oldest_sale.transaction_id)}, 'TXN2027' || id) AS transaction_id",
        f"{oldest_sale.product_key} + id AS product_key",
    )
    result = star.with_stored_keys(incoming_df)
    assert [row.stored_key for row in result.collect() if row.stored_key] == [
        oldest_sale.sale_key
    ]
    plan = plan_of(result)
    assert (
        "Bucketed: true" in plan and plan.count("Exchange") == 1 and "Sort" not in plan
    )


def test_sql_date_filter_prunes_partitions_and_keeps_rows_with_mismatched_time_key(
    spark, build, plan_of, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    key_day_pairs = [(1, 1), (40, 40), (1, 41), (40, 100)]
    warehouse.bulk_load(
        build.star(
            [{"time_key": k, "transaction_date": day(d)} for k, d in key_day_pairs]
        )
    )
    parameters = {"category": "x", "first_day": day(35), "last_day": day(45)}
    result = catalog.run_sql(warehouse, SUPPLIER_SALES_SQL, parameters)
    assert values(result, "total_transactions") == [2]
    assert re.search(
        r"PartitionFilters: \[[^\]]*_month#\d+ >= 2025-02-01", plan_of(result)
    )


def test_top_recommendation_candidates_are_broadcast_regardless_of_product_count(
    build, plan_of, as_if_large, monkeypatch
):
    monkeypatch.setattr(relational, "MAX_BROADCAST_ROWS", 200)
    sales_rows = [
        {"customer_key": key % 50 + 1, "product_key": key} for key in range(1, 301)
    ]
    result = product_recommendations(
        build.star(sales_rows, [{}] * 50, [{}] * 300), day(9)
    )
    assert len(result.collect()) == 250
    assert not re.search(r"hashpartitioning\(shelf", plan_of(result))


def max_partition_row_count(df) -> int:
    return max(Counter(values(df, "spark_partition_id()")).values())


def test_recommendation_partition_size_stays_bounded_as_customers_grow(
    spark, build, monkeypatch
):
    num_customers = 50 * spark.sparkContext.defaultParallelism
    sales_rows = [
        {"customer_key": n + 1, "product_key": n % 40 % 25 + 1}
        for n in range(num_customers)
    ]
    sales_rows += [{"customer_key": key, "product_key": key} for key in range(26, 41)]
    star = build.star(sales_rows, [{}] * num_customers, [{}] * 40)
    expected = sorted(values(product_recommendations(star, day(9))))
    assert len(expected) == 5 * num_customers

    monkeypatch.setattr(relational, "ROWS_PER_TASK", 100)
    monkeypatch.setattr(relational, "MAX_BROADCAST_ROWS", 50)
    result = product_recommendations(star, day(9))
    assert max_partition_row_count(result) <= 150
    assert sorted(values(result)) == expected


def test_skew_aware_join_matches_inner_join_and_bounds_partition_size(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(relational, "ROWS_PER_TASK", 100)
    monkeypatch.setattr(relational, "MAX_BROADCAST_ROWS", 50)
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 50 > 0 THEN id % 997 END AS key"
    df = spark.range(6000, numPartitions=30).selectExpr("id", key_expr)
    counts_df = df.groupBy("key").count().filter("NOT key <=> 7")
    lookup_df = counts_df.selectExpr(
        "*", "explode(IF(key < 3, array(1, 1), array(2))) AS label"
    )
    joined_df = relational.join_skew_aware(
        df, lookup_df, "key", "count", 6000, lookup_df.count()
    )
    assert sorted(values(joined_df)) == sorted(values(df.join(lookup_df, "key")))
    assert max_partition_row_count(joined_df) <= 200


def test_row_numbers_stay_consecutive_after_task_retries(spark, many_tasks):
    def fail_on_first_attempt(batches):
        yield from batches
        context = TaskContext.get()
        if context.attemptNumber() == 0 and context.partitionId() % 2:
            raise OSError("a lost executor, made up for the test")

    df = spark.range(1000).repartition(4).mapInArrow(fail_on_first_attempt, "id bigint")
    numbered_df, counts = number_rows(
        df, "key", after=50, where="id >= 100", tally_by="id >= 100"
    )
    assert sorted(values(numbered_df.filter("key IS NOT NULL"), "key")) == list(
        range(51, 951)
    )
    assert counts == {True: 900, False: 100}


def test_row_numbers_are_stable_after_shuffle_output_loss(spark, many_tasks):
    numbered_df = number_rows(spark.range(500).repartition(5), "key").rows
    expected = sorted(values(numbered_df))
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(values(numbered_df)) == expected


def test_row_numbers_follow_sort_order_across_partitions(spark, many_tasks):
    sorted_df = (
        spark.range(500).selectExpr("id * 7919 % 500 AS position").orderBy("position")
    )
    numbered_df = number_rows(sorted_df, "number").rows
    assert values(numbered_df, "count_if(number = position + 1)") == [500]
