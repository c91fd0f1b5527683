"""Tests that the models match or beat simple baselines on holdout data, without data leakage."""

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from tests.building import day, values
from tests.comparing import connect
from tillstar import Star, read_star
from tillstar.functions.literals import literal_list
from tillstar.models import (
    churn,
    clusters,
    discounts,
    forecast,
    queries,
    recommendations,
    returns,
)
from tillstar.operators.relational import with_columns
from tillstar.schema import SALES


@pytest.fixture(scope="module")
def large_dir(samples) -> str:
    """Return the larger sample's directory; accuracy tests need more rows than other tests."""
    return f"{samples}/sf0.1"


@pytest.fixture(scope="module")
def large_duck(large_dir):
    with connect(large_dir) as connection:
        yield connection


def to_pandas(df) -> pd.DataFrame:
    return pd.DataFrame(values(df), columns=df.columns)


def auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_clusters_are_compact_and_converged(spark, data_dir):
    clusters_pdf = to_pandas(queries.rfm_clusters(spark, data_dir))
    spend = clusters_pdf.monetary.astype(float).clip(lower=0)
    features = np.column_stack(
        [clusters_pdf.recency_days, np.log1p(clusters_pdf.frequency), np.log1p(spend)]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[clusters_pdf.cluster_id == n].mean(axis=0) for n in range(5)]
    )
    sq_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)

    assert (
        sq_distances[np.arange(len(clusters_pdf)), clusters_pdf.cluster_id].sum()
        <= 0.5 * (features**2).sum()
    )
    assert (sq_distances.argmin(axis=1) == clusters_pdf.cluster_id).mean() >= 0.95


def test_churn_beats_recency_baseline_and_is_calibrated(spark, large_dir):
    scores_pdf = to_pandas(queries.churn_scores(spark, large_dir))
    assert scores_pdf.churn_probability.between(0, 1).all()
    assert auc(scores_pdf.churn_probability, scores_pdf.churned) >= auc(
        scores_pdf.recency_days, scores_pdf.churned
    )
    assert scores_pdf.churn_probability.mean() == pytest.approx(
        scores_pdf.churned.mean(), abs=0.15
    )


def test_churn_label_respects_horizon_boundaries(build):
    visits = {1: (9, 10), 2: (1, 99), 3: (5, 100), 4: (10,)}
    lines = [
        {"customer_key": c, "transaction_date": day(d)}
        for c in visits
        for d in visits[c]
    ]
    scores = churn.churn_scores(build.star(lines, customers=[{}] * 4), cutoff=day(10))
    scores = values(scores.orderBy("customer_id"))
    assert [row[:3] for row in scores] == [
        ("C1", 1, False),
        ("C2", 9, False),
        ("C3", 5, True),
    ]
    assert 0 < scores[0][3] < scores[2][3] < scores[1][3] < 1


def replace_sales_table(star: Star, sales_df) -> Star:
    return Star(lambda table: sales_df if table is SALES else star.table(table))


@pytest.mark.parametrize("first_day", ["2024-11-01", "2025-01-01", "2025-03-01"])
def test_churn_meets_accuracy_thresholds_with_short_history(
    spark, large_dir, first_day
):
    star = read_star(spark, large_dir)
    recent_star = replace_sales_table(
        star, star.sales.where(f"transaction_date >= DATE '{first_day}'")
    )
    scores_pdf = to_pandas(churn.churn_scores(recent_star, queries.TRAINING_CUTOFF))
    recency_auc = auc(scores_pdf.recency_days, scores_pdf.churned)
    assert auc(scores_pdf.churn_probability, scores_pdf.churned) >= recency_auc - 0.03
    assert scores_pdf.churn_probability.mean() == pytest.approx(
        scores_pdf.churned.mean(), abs=0.15
    )


@pytest.mark.parametrize("earlier_returns", [0, 1, 9])
def test_return_risk_learns_from_very_few_returns(spark, large_dir, earlier_returns):
    star = read_star(spark, large_dir)
    is_train = "transaction_date < DATE '2025-04-01'"
    lines_df = star.sales.join(
        star.products.select("product_key", "category"), "product_key"
    )
    lines_df = lines_df.selectExpr("*", "category = 'Kitchen & Dining' AS is_risky")
    train_returns_df = lines_df.where(
        f"is_risky AND return_quantity > 0 AND {is_train}"
    ).orderBy("sale_key")
    selected_keys = literal_list(
        [-1, *values(train_returns_df.limit(earlier_returns), "sale_key")]
    )
    keep_return = f"sale_key IN ({selected_keys}) OR is_risky AND NOT {is_train}"
    sales_df = with_columns(
        lines_df, return_quantity=f"IF({keep_return}, return_quantity, 0)"
    ).drop("category")

    scores_df = returns.return_risk(
        replace_sales_table(star, sales_df), queries.TRAINING_CUTOFF
    )
    scores_pdf = to_pandas(
        scores_df.join(lines_df.select("sale_key", "is_risky"), "sale_key")
    )
    category_auc = auc(scores_pdf.is_risky * earlier_returns, scores_pdf.was_returned)
    assert (
        auc(scores_pdf.return_probability, scores_pdf.was_returned)
        >= category_auc - 0.03
    )
    assert scores_pdf.return_probability.mean() == pytest.approx(
        scores_pdf.was_returned.mean(), abs=0.02
    )


def test_return_risk_beats_category_baseline_and_is_calibrated(
    spark, large_dir, large_duck
):
    baseline_pdf = large_duck.sql("""SELECT sale_key,
                  avg(if(transaction_date < DATE '2025-04-01', sign(return_quantity), NULL))
                      OVER (PARTITION BY category) AS share
           FROM fact_sales JOIN dim_products USING (product_key) JOIN dim_stores USING (store_key)
           QUALIFY transaction_date >= DATE '2025-04-01'""").df()
    scores_pdf = to_pandas(queries.return_risk(spark, large_dir))
    assert sorted(scores_pdf.sale_key) == sorted(baseline_pdf.sale_key)
    scores_pdf = scores_pdf.merge(baseline_pdf)
    assert auc(scores_pdf.return_probability, scores_pdf.was_returned) >= auc(
        scores_pdf.share, scores_pdf.was_returned
    )
    assert scores_pdf.return_probability.mean() == pytest.approx(
        scores_pdf.was_returned.mean(), abs=0.02
    )


def test_forecast_beats_constant_baseline(spark, large_dir, large_duck):
    [(baseline,)] = large_duck.sql(
        """SELECT sum(net_revenue) / 56 FROM fact_sales SEMI JOIN dim_stores USING (store_key)
           WHERE DATE '2025-06-01' - transaction_date BETWEEN 1 AND 56"""
    ).fetchall()
    forecast_pdf = to_pandas(queries.sales_forecast(spark, large_dir))
    assert (forecast_pdf.groupby("store_id").size() == 28).all()
    daily_pdf = (
        forecast_pdf.drop(columns="store_id")
        .groupby("forecast_date")
        .sum()
        .astype(float)
    )
    abs_error = (
        (daily_pdf.forecast_net_revenue - daily_pdf.actual_net_revenue).abs().sum()
    )
    assert abs_error <= 0.8 * (baseline - daily_pdf.actual_net_revenue).abs().sum()


def test_forecast_covers_known_stores_with_history_and_includes_actuals(build):
    sales = [(1, 1, 70), (1, 8, 3), (1, 8, 4), (1, 36, 9), (2, 8, 1), (9, 1, 1)]
    lines = [
        {"store_key": s, "transaction_date": day(d), "net_revenue": r}
        for s, d, r in sales
    ]
    assert sorted(values(forecast.sales_forecast(build.star(lines), day(8)))) == [
        ("S1", day(day_num), 7 if day_num == 8 else 0, 70 if day_num % 7 == 1 else 0)
        for day_num in range(8, 36)
    ]


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_return_risk_scores_unseen_category(build, configure, adaptive):
    configure({"spark.sql.adaptive.enabled": adaptive})
    train_lines = [
        {"product_key": 1, "return_quantity": int(n < 20)} for n in range(30)
    ]
    train_lines += [
        {"product_key": 2, "return_quantity": int(n < 1)} for n in range(30)
    ]
    outlier_fields = {"transaction_date": day(9), "unit_price": -1, "discount_pct": 999}
    holdout_lines = [{"product_key": key} | outlier_fields for key in (1, 2, 3, 9)]
    star = build.star(
        train_lines + holdout_lines, products=[{"category": name} for name in "abc"]
    )
    scores_df = returns.return_risk(star, day(9)).orderBy("sale_key")
    high_risk, low_risk, unseen = values(scores_df, "return_probability")
    assert 0 < low_risk < unseen < high_risk < 1


def test_forecast_applies_prior_year_seasonality(build):
    lines = [
        {
            "transaction_date": day(-days_ago),
            "net_revenue": 30 if 336 < days_ago <= 364 else 10,
        }
        for days_ago in range(1, 430)
    ]
    predictions = values(
        forecast.sales_forecast(build.star(lines), day(0)), "forecast_net_revenue"
    )
    assert predictions == pytest.approx([30] * 28)


def test_forecast_is_stable_under_small_changes_in_history_length_or_peak(build):
    def forecast_first_day(extra_history_days: int, peak: float) -> float:
        lines = [
            {
                "transaction_date": day(-days_ago),
                "net_revenue": peak if 336 < days_ago <= 364 else 10,
            }
            for days_ago in range(1, 365 + extra_history_days)
        ]
        return (
            forecast.sales_forecast(build.star(lines), day(0))
            .first()
            .forecast_net_revenue
        )

    assert 1 < forecast_first_day(48, 20) / forecast_first_day(47, 20) < 1.02
    assert 1 < forecast_first_day(56, 12.05) / forecast_first_day(56, 11.95) < 1.02


def test_forecast_is_never_negative_or_null(build):
    star = build.star(
        [{"net_revenue": -5}, {"store_key": 2, "transaction_date": day(-900)}]
    )
    assert set(
        values(forecast.sales_forecast(star, day(9)), "forecast_net_revenue")
    ) == {0}


def test_recommendation_hit_rate_is_comparable_to_popularity_baseline(
    spark, data_dir, duck
):
    purchases = {True: defaultdict(set), False: defaultdict(set)}
    for customer, product, is_train in duck.sql(
        """SELECT customer_id, product_id, transaction_date < DATE '2025-04-01' FROM fact_sales
           JOIN dim_customers USING (customer_key) JOIN dim_products USING (product_key)"""
    ).fetchall():
        purchases[is_train][customer].add(product)
    train, holdout = purchases[True], purchases[False]
    buyer_counts = Counter(
        product for products in train.values() for product in products
    )
    popular = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline_hits = sum(
        len(
            holdout[customer].intersection(
                [p for p in popular if p not in purchased][:5]
            )
        )
        for customer, purchased in train.items()
    )

    recommended = values(
        queries.product_recommendations(spark, data_dir), "customer_id", "product_id"
    )
    assert not any(product in train[customer] for customer, product in recommended)
    assert Counter(customer for customer, _ in recommended) == +Counter(
        {
            customer: min(5, len(buyer_counts) - len(purchased))
            for customer, purchased in train.items()
        }
    )
    assert (
        sum(product in holdout[customer] for customer, product in recommended)
        >= 0.8 * baseline_hits
    )


def test_recommendations_match_brute_force_scoring(build, many_tasks):
    catalogue = range(1, 301)
    purchases = {
        1: set(catalogue),
        2: set(catalogue) - {7, 299},
        3: {key for key in catalogue if key % 29},
        4: {3, 6, 9, 10},
        5: {1},
    }
    star = build.star(
        [
            {"customer_key": c, "product_key": key}
            for c in purchases
            for key in purchases[c]
        ],
        customers=[{}] * 5,
        products=[{"category": str(key % 3)} for key in catalogue],
    )
    buyer_counts = Counter(key for purchased in purchases.values() for key in purchased)
    category_totals = Counter(key % 3 for key in buyer_counts.elements())
    prior = recommendations.PRIOR_PRODUCTS / buyer_counts.total()

    expected = []
    for customer, purchased in purchases.items():
        affinity = Counter(key % 3 for key in purchased)
        scores = sorted(
            (
                -buyer_counts[key]
                * (affinity[key % 3] / category_totals[key % 3] + prior),
                f"P{key}",
            )
            for key in set(catalogue) - purchased
        )
        expected += [
            (f"C{customer}", rank, product_id, -s)
            for rank, (s, product_id) in enumerate(scores[:5], 1)
        ]
    assert (
        sorted(values(recommendations.product_recommendations(star, day(9))))
        == expected
    )


@pytest.mark.parametrize(
    ("model", "key", "output"),
    [
        (churn.churn_scores, "customer_id", "churn_probability"),
        (returns.return_risk, "sale_key", "return_probability"),
        (forecast.sales_forecast, "store_id || forecast_date", "forecast_net_revenue"),
        (recommendations.product_recommendations, "customer_id || product_id", "score"),
    ],
)
def test_holdout_data_does_not_leak_into_model(spark, samples, model, key, output):
    star = read_star(spark, f"{samples}/sf0.001")
    cutoff = queries.TRAINING_CUTOFF
    overrides = {
        column: f"IF(transaction_date < DATE '{cutoff}', {column}, 1)"
        for column in ("customer_key", "net_revenue", "return_quantity")
    }
    perturbed_star = replace_sales_table(star, with_columns(star.sales, **overrides))
    expected = dict(values(model(star, cutoff), key, output))
    assert len(set(expected.values())) > 1
    assert dict(values(model(perturbed_star, cutoff), key, output)) == pytest.approx(
        expected, rel=1e-6
    )


@pytest.mark.parametrize(
    "model",
    [
        churn.churn_scores,
        clusters.rfm_clusters,
        forecast.sales_forecast,
        recommendations.product_recommendations,
        returns.return_risk,
    ],
)
def test_empty_sales_produce_empty_result(build, model):
    assert model(build.star(), day(9)).isEmpty()


def test_identical_customers_share_a_cluster_in_small_dataset(build):
    lines = [
        {"customer_key": 1},
        {"customer_key": 2},
        {"customer_key": 3, "net_revenue": 90},
    ]
    clusters_df = clusters.rfm_clusters(
        build.star([*lines, {"transaction_date": day(9)}]), day(9)
    )
    assert sorted(values(clusters_df)) == [
        ("C1", 8, 1, 1, 1),
        ("C2", 8, 1, 1, 1),
        ("C3", 8, 1, 90, 0),
    ]


def test_discount_response_edge_cases(build):
    observations = {
        1: [(0, 4_000_000_000), (10, 4_000_000_001), (20, 4_000_000_002)],
        2: [(0.1, 1), (0.1, 2), (0.1, 9)],
        3: [(0, 3), (5, 3)],
    }
    lines = [
        {"product_key": key, "discount_pct": discount, "quantity": quantity}
        for key in observations
        for discount, quantity in observations[key]
    ]
    star = build.star(lines, products=[{"category": name} for name in "abc"])
    assert sorted(values(discounts.discount_response(star))) == [
        ("a", 3, 4_000_000_000, pytest.approx(0.1), pytest.approx(1)),
        ("b", 3, None, None, None),
        ("c", 2, 3, 0, None),
    ]
