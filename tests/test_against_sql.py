"""Tests each exact-result query against an independent DuckDB SQL implementation."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import assert_matches_sql, mask_new_surrogate_keys
from tillstar.plans import duckdb_sql as plans_sql
from tillstar.plans import queries as plans
from tillstar.reports import duckdb_sql as reports_sql
from tillstar.reports import queries as reports
from tillstar.sources.scratch import durable

SORTED_RESULTS = {
    reports.revenue_by_store: reports_sql.REVENUE_BY_STORE,
    reports.monthly_trends: reports_sql.MONTHLY_TRENDS,
    reports.top_products: reports_sql.TOP_PRODUCTS,
    reports.promotion_impact: reports_sql.PROMOTION_IMPACT,
    reports.customer_status: reports_sql.CUSTOMER_STATUS,
    reports.category_channel_mix: reports_sql.CATEGORY_CHANNEL_MIX,
    reports.weekend_vs_weekday: reports_sql.WEEKEND_VS_WEEKDAY,
    reports.store_revenue_summary: reports_sql.STORE_REVENUE_SUMMARY,
    reports.rfm_segments: reports_sql.RFM_SEGMENTS,
    reports.daily_summary: reports_sql.DAILY_SUMMARY,
    reports.category_performance: reports_sql.CATEGORY_PERFORMANCE,
    reports.channel_comparison: reports_sql.CHANNEL_COMPARISON,
    reports.recent_runs: reports_sql.RECENT_RUNS,
    reports.failed_runs: reports_sql.FAILED_RUNS,
}

RESULTS_WITH_NEW_KEYS = {
    plans.incremental_load: (plans_sql.INCREMENTAL_LOAD, "fact_sales"),
    plans.upsert_customers: (plans_sql.UPSERT_CUSTOMERS, "dim_customers"),
    plans.upsert_products: (plans_sql.UPSERT_PRODUCTS, "dim_products"),
    plans.upsert_stores: (plans_sql.UPSERT_STORES, "dim_stores"),
}


def parametrize_queries(queries):
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)


@pytest.fixture(scope="module")
def result_of(request, spark, data_dir):
    """Run the selected queries concurrently, since a single query leaves most cores idle."""
    tests = [test for test in request.session.items if test.module is request.module]
    with ThreadPoolExecutor(4) as pool:
        futures = {
            query: pool.submit(lambda query=query: durable(query(spark, data_dir)))
            for query in (test.callspec.params["query"] for test in tests)
        }
        yield lambda query: futures[query].result()
        pool.shutdown(cancel_futures=True)


@parametrize_queries(SORTED_RESULTS)
def test_report_matches_sql_including_row_order(result_of, duck, query):
    assert_matches_sql(result_of(query), duck, SORTED_RESULTS[query], ordered=True)


@parametrize_queries(RESULTS_WITH_NEW_KEYS)
def test_load_matches_sql_and_assigns_unique_higher_surrogate_keys(
    result_of, duck, query
):
    sql, table = RESULTS_WITH_NEW_KEYS[query]
    assert_matches_sql(
        result_of(query), duck, sql, prepare=mask_new_surrogate_keys(duck, table)
    )
