"""Tests exact analytics against brute force on edge cases, and estimates against error bounds."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction
from itertools import combinations, product

import pytest

from tests.building import day, values
from tillstar.analytics import baskets, customers, estimates, queries, revenue
from tillstar.operators.components import connected_components


def build_basket_star(build, transactions: list[list[int]], num_products: int):
    lines = [
        {"transaction_id": f"T{index}", "product_key": key}
        for index, basket in enumerate(transactions)
        for key in basket
    ]
    return build.star(lines, products=[{}] * num_products)


def count_itemsets(transactions: list[list[int]], num_products: int, sizes) -> Counter:
    valid_baskets = [
        sorted({f"P{key}" for key in basket if key <= num_products})
        for basket in transactions
    ]
    return Counter(
        itemset
        for basket in valid_baskets
        for n in sizes
        for itemset in combinations(basket, n)
    )


@pytest.mark.parametrize(("min_baskets", "block_size"), [(3, 4), (1, 2), (5, 64)])
def test_pairs_match_brute_force_with_large_baskets(
    build, many_tasks, min_baskets, block_size
):
    rng = random.Random(min_baskets)
    transactions = [
        rng.choices(range(1, 33), k=rng.choice([1, 2, 4, 9, 25])) for _ in range(40)
    ]
    counts = count_itemsets(transactions, 30, (1, 2))
    basket_count = sum(min(basket) <= 30 for basket in transactions)

    star = build_basket_star(build, transactions, 30)
    actual = values(baskets.basket_pairs(star, min_baskets, block_size))
    assert sorted(row[:3] for row in actual) == sorted(
        (*pair, count)
        for pair, count in counts.items()
        if len(pair) == 2 and count >= min_baskets
    )
    for a, b, pair_count, count_a, count_b, lift in actual:
        assert (count_a, count_b) == (counts[a,], counts[b,])
        assert lift == pytest.approx(pair_count * basket_count / (count_a * count_b))


def test_very_large_basket_is_counted_without_pair_explosion(build):
    star = build_basket_star(build, [list(range(1, 30_001))] + [[1, 2]] * 4, 30_000)
    assert values(
        baskets.basket_pairs(star), "product_a", "product_b", "pair_baskets"
    ) == [("P1", "P2", 5)]


def test_many_large_baskets_are_counted_exactly_without_materializing_pairs(
    build, monkeypatch
):
    def checked_durable(df, original_durable=baskets.durable):
        assert not {"a", "b"} <= set(df.columns)
        return original_durable(df)

    monkeypatch.setattr(baskets, "durable", checked_durable)
    rng = random.Random(5)
    transactions = [rng.sample(range(1, 2001), 200) for _ in range(60)]
    actual = values(baskets.basket_pairs(build_basket_star(build, transactions, 2000)))
    counts = count_itemsets(transactions, 2000, [2])
    assert {row[:2]: row[2] for row in actual} == {
        pair: n for pair, n in counts.items() if n >= 5
    }


def test_frequent_itemsets_match_brute_force(build, many_tasks):
    rng = random.Random(4)
    transactions = [rng.choices(range(1, 14), k=rng.randint(1, 9)) for _ in range(60)]
    transactions += [[2, 3, 5, 7, 11]] * 6
    basket_count = sum(min(basket) <= 12 for basket in transactions)
    itemsets_df = baskets.frequent_product_sets(
        build_basket_star(build, transactions, 12), 2, Fraction(1, 12)
    )
    assert sorted(values(itemsets_df)) == sorted(
        (list(items), len(items), count, count / basket_count)
        for items, count in count_itemsets(transactions, 12, range(1, 10)).items()
        if count * 12 >= basket_count
    )


def test_connected_components_handles_long_chains_and_hubs(spark, many_tasks):
    shuffled = random.Random(2).sample(range(100, 300), 200)
    edges = [(n, n + 1) for n in range(60)] + list(
        zip(shuffled, shuffled[1:], strict=False)
    )
    edges += [(999, n) for n in range(500, 600)] + [(7000, 7000)]
    edges_df = spark.sql(f"VALUES {', '.join(map(str, edges))} AS t(one, other)")
    expected = dict.fromkeys(range(1, 61), 0) | dict.fromkeys(range(101, 300), 100)
    expected |= dict.fromkeys([*range(501, 600), 999], 500)
    assert sorted(values(connected_components(edges_df))) == sorted(expected.items())


def test_accounts_link_transitively_but_not_through_placeholder_contacts(build):
    # Synthetic contact details.
    accounts = [
        {"customer_id": "d", "email": " Ann@Mail.test "},
        {"customer_id": "b", "email": "ann@mail.test", "phone": "555-0100"},
        {"customer_id": "c", "phone": "(555) 01.00"},
        *[{"email": "Unknown@example.com", "phone": "000-000-0000"}] * 2,
        *[{"email": "none", "phone": "555-010"}] * 2,
    ]
    star = build.star(
        [{"net_revenue": 2}, {"customer_key": 3, "net_revenue": 5}], accounts
    )
    assert sorted(values(customers.identity_groups(star))) == [
        *((f"C{key}", f"C{key}", 1, 0) for key in range(4, 8)),
        *((customer_id, "b", 3, 7) for customer_id in "bcd"),
    ]


def test_rollup_counts_are_exact_when_groups_exceed_one_bitmask_word(build):
    rng = random.Random(3)
    lines = [
        {"transaction_id": f"T{rng.randrange(60)}", "customer_key": rng.randrange(20)}
        | {"time_key": rng.randint(1, 2), "store_key": rng.randint(1, 2)}
        | {"product_key": rng.randint(1, 70)}
        for _ in range(300)
    ]
    star = build.star(
        lines,
        products=[{"category": str(key)} for key in range(1, 71)],
        stores=[{"channel": "1"}, {"channel": "2"}],
        days=[{"year": 1}, {"year": 2}],
    )
    sales_by_group = defaultdict(list)
    for line in lines:
        cell = (line["time_key"], str(line["store_key"]), str(line["product_key"]))
        for group_key in product(*((value, None) for value in cell)):
            sales_by_group[group_key].append(
                (line["transaction_id"], line["customer_key"])
            )

    count_columns = ("total_units_sold", "total_transactions", "unique_customers")
    actual = values(
        revenue.sales_rollup(star), "year", "channel", "category", *count_columns
    )
    assert Counter(actual) == Counter(
        (*group_key, len(sales), *(len(set(ids)) for ids in zip(*sales, strict=True)))
        for group_key, sales in sales_by_group.items()
    )


def test_ranks_and_cumulative_shares_are_correct_across_partitions(build, many_tasks):
    amounts = {key: key * 7 % 10 for key in range(1, 41)}
    star = build.star(
        [
            {"product_key": key, "net_revenue": amount}
            for key, amount in amounts.items()
            if amount
        ],
        products=[{"category": str(key % 3)} for key in amounts],
    )
    ranking = values(revenue.product_revenue_ranking(star).orderBy("overall_rank"))
    sorted_keys = sorted(amounts, key=lambda key: (-amounts[key], f"P{key}"))
    category_ranks, running_total = Counter(), 0
    for rank, (key, row) in enumerate(zip(sorted_keys, ranking, strict=True), 1):
        category_ranks[key % 3] += 1
        running_total += amounts[key]
        assert row[:5] == (
            f"P{key}",
            str(key % 3),
            amounts[key],
            rank,
            category_ranks[key % 3],
        )
        assert float(row[5]) == pytest.approx(
            100 * running_total / sum(amounts.values()), abs=0.005
        )


@pytest.mark.parametrize(
    "analysis",
    [
        baskets.basket_pairs,
        baskets.frequent_product_sets,
        customers.cohort_retention,
        customers.identity_groups,
        revenue.sales_rollup,
        revenue.product_revenue_ranking,
        lambda star: estimates.estimate_channel_reach(
            estimates.build_daily_reach_sketches(star)
        ),
        lambda star: estimates.estimate_best_sellers(star.sales),
    ],
)
def test_empty_star_schema_returns_no_rows(build, analysis):
    assert analysis(build.star(customers=[], products=[])).isEmpty()


def test_reach_counts_customer_once_across_days_and_channels(build):
    sales = [("", 1, 1), ("", 2, 1), ("T", 2, 40), ("t", 9, 1)]
    lines = [
        {
            "transaction_id": transaction_id,
            "store_key": store_key,
            "transaction_date": day(day_number),
        }
        for transaction_id, store_key, day_number in sales
    ]
    star = build.star(lines, stores=[{"channel": "POS"}, {"channel": "pos"}])
    assert set(
        values(
            estimates.estimate_channel_reach(estimates.build_daily_reach_sketches(star))
        )
    ) == {
        ("POS", day(1), 1, 1, 1),
        ("pos", day(1), 1, 1, 1),
        ("pos", day(32), 1, 1, 1),
        ("POS", None, 1, 1, 1),
        ("pos", None, 2, 1, 2),
        (None, None, 3, 1, 2),
    }


def test_quantiles_include_zero_and_negative_baskets(build):
    amounts = [
        ("A", -5),
        ("A", 2),
        ("B", 0),
        ("C", 9_999_999_999.99),
        ("C", 9_999_999_999.98),
    ]
    star = build.star(
        [
            {"transaction_id": txn_id, "net_revenue": amount}
            for txn_id, amount in amounts
        ]
    )
    max_total = Decimal("19999999999.97")
    quantiles_df = estimates.estimate_basket_quantiles(star.sales)
    assert values(quantiles_df) == [("POS", day(1), 3, 0, max_total, max_total)]


def test_reach_is_within_five_percent(spark, data_dir, duck):
    exact = duck.sql(
        """SELECT channel, date_trunc('month', transaction_date)::DATE AS month, count(*),
                  count(DISTINCT customer_key), count(DISTINCT transaction_id)
           FROM fact_sales JOIN dim_stores USING (store_key) GROUP BY ROLLUP (channel, month)"""
    ).fetchall()
    approx = {
        row[:2]: row[2:]
        for row in values(queries.approx_channel_reach(spark, data_dir))
    }
    assert len(approx) == len(exact)
    for channel, month, line_count, *distinct_counts in exact:
        assert approx[channel, month][0] == line_count
        assert approx[channel, month][1:] == pytest.approx(
            distinct_counts, rel=0.05, abs=2
        )


def test_quantiles_are_observed_values_within_rank_error(spark, data_dir, duck):
    exact = duck.sql("""SELECT source_system, month, list(value ORDER BY value)
           FROM (SELECT source_system, date_trunc('month', transaction_date)::DATE AS month,
                        transaction_id, sum(net_revenue) AS value FROM fact_sales GROUP BY ALL)
           GROUP BY ALL""").fetchall()
    approx = {
        row[:2]: row[2:]
        for row in values(queries.approx_basket_quantiles(spark, data_dir))
    }
    assert len(approx) == len(exact)
    for source, month, amounts in exact:
        count, *percentiles = approx[source, month]
        assert count == len(amounts)
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            assert value in amounts
            assert bisect_right(amounts, value) >= (quantile - 0.005) * count - 1
            assert bisect_left(amounts, value) <= (quantile + 0.005) * count + 1


def test_best_sellers_are_within_error_bounds_on_sample_data(spark, data_dir, duck):
    exact = duck.sql("""SELECT source_system, product_key, count(*),
                  sum(count(*)) OVER (PARTITION BY source_system)
           FROM fact_sales GROUP BY source_system, product_key""").fetchall()
    approx = {
        row[:2]: row[2:] for row in values(queries.approx_best_sellers(spark, data_dir))
    }
    for source, key, line_count, source_line_count in exact:
        if (source, key) in approx:
            assert line_count >= 0.004 * source_line_count
            expected_count = pytest.approx(line_count, abs=0.001 * source_line_count)
            assert approx.pop((source, key)) == (expected_count, source_line_count)
        else:
            assert line_count < 0.005 * source_line_count
    assert not approx


def test_best_sellers_are_within_error_bounds_when_products_far_exceed_counters(spark):
    # Per 1000 lines, product -1 has 300, -2 has 5 (exactly the threshold), and -3 has 3.
    key_expr = """CASE WHEN id % 1000 < 300 THEN -1 WHEN id % 1000 < 305 THEN -2
                  WHEN id % 1000 < 308 THEN -3 ELSE id END AS product_key"""
    sales_df = spark.range(400_000).selectExpr("'POS' AS source_system", key_expr)
    best_sellers_df = estimates.estimate_best_sellers(sales_df)
    assert dict(
        values(best_sellers_df, "product_key", "approx_lines")
    ) == pytest.approx({-1: 120_000, -2: 2000}, abs=400)
