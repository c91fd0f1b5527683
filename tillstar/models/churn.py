"""Predict each customer's probability of making no purchase within a given horizon."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame

from tillstar.functions.literals import literal, literal_list
from tillstar.models.logistic import fit_logistic_regression
from tillstar.operators.relational import aggregate, aggregate_scalar
from tillstar.schema import LOYALTY_TIERS
from tillstar.sources.scratch import durable
from tillstar.star import Star

# Decay time constant for the prior: a visit's weight falls by a factor of e over this many days.
MEMORY_DAYS = 180

# Counts use fixed-length windows so they are comparable between the training and scoring cutoffs.
FEATURES = (
    "log1p(recency_days)",
    "sqrt(recency_days)",
    "log1p(visits_in_quarter)",
    "log1p(visits_in_year)",
    "log1p(greatest(spend_in_year, 0))",
    "log1p(least(tenure_days, 365))",
    f"array_position(array({literal_list(LOYALTY_TIERS)}), loyalty_tier)",
)


def _get_visits(star: Star, before: date) -> DataFrame:
    return aggregate(
        star.sales.filter(f"transaction_date < {literal(before)}"),
        ["customer_key", "transaction_date"],
        "sum(net_revenue) AS spend",
    )


def _build_customer_histories(
    visits_df: DataFrame, star: Star, horizons: Mapping[date, int]
) -> DataFrame:
    """Build features and the ``churned`` label per cutoff for customers with earlier purchases."""
    horizon_map_args = literal_list(
        value for entry in horizons.items() for value in entry
    )
    visit_ages_df = visits_df.selectExpr(
        "*", f"explode(map({horizon_map_args})) AS (cutoff, horizon)"
    ).selectExpr("*", "datediff(cutoff, transaction_date) AS age")
    histories_df = aggregate(
        visit_ages_df,
        ["customer_key", "cutoff", "horizon"],
        "min(IF(age > 0, age, NULL)) AS recency_days",
        "max(age) AS tenure_days",
        "count_if(age BETWEEN 1 AND 90) AS visits_in_quarter",
        "count_if(age BETWEEN 1 AND 365) AS visits_in_year",
        "double(sum(IF(age BETWEEN 1 AND 365, spend, 0))) AS spend_in_year",
        f"sum(IF(age > 0, exp(-age / {MEMORY_DAYS}), 0)) AS remembered_visits",
        "NOT any(age <= 0 AND age > -horizon) AS churned",
    )
    customers_df = star.customers.select("customer_key", "customer_id", "loyalty_tier")
    return histories_df.filter("recency_days IS NOT NULL").join(
        customers_df, "customer_key"
    )


def _churn_prior_sql(histories_df: DataFrame) -> str:
    """Return SQL for the probability of no visit within the horizon, given a constant visit rate.

    Uses a gamma-Poisson model: the population rate is updated with the customer's repeat visits.
    Visit weights decay exponentially, so the probability rises with each day of inactivity.
    """
    first_visit_weight = f"exp(-tenure_days / {MEMORY_DAYS})"
    repeat_visits = f"(remembered_visits - {first_visit_weight})"
    exposure_days = f"{MEMORY_DAYS} * (1 - {first_visit_weight})"
    mean_interval = aggregate_scalar(
        histories_df,
        f"(sum({exposure_days}) + max(horizon)) / (sum({repeat_visits}) + 1)",
    )
    return f"pow(1 + horizon / ({literal(mean_interval)} + {exposure_days}), -1 - {repeat_visits})"


def churn_scores(star: Star, cutoff: date, horizon_days: int = 90) -> DataFrame:
    """Return each customer's probability of no purchase in the ``horizon_days`` from ``cutoff``.

    A prior based on the customer's visits is adjusted by a logistic regression trained at an
    earlier cutoff, whose labels are fully observed by ``cutoff``. The training horizon is
    ``horizon_days``, shortened if that would leave fewer than half of the visits for features.
    Sales on or after ``cutoff`` do not leak into the scores. ``churned`` is the actual outcome.
    """
    visits_df = durable(_get_visits(star, cutoff + timedelta(horizon_days)))
    age_sql = f"datediff({literal(cutoff)}, transaction_date) AS age"
    ages_df = visits_df.selectExpr(age_sql).filter("age > 0")
    train_horizon_days = aggregate_scalar(
        ages_df, f"int(least(median(age), {horizon_days}))"
    )
    train_cutoff = cutoff - timedelta(train_horizon_days)
    histories_df = durable(
        _build_customer_histories(
            visits_df, star, {train_cutoff: train_horizon_days, cutoff: horizon_days}
        )
    )
    train_df, scoring_df = (
        histories_df.filter(f"cutoff = {literal(day)}")
        for day in (train_cutoff, cutoff)
    )
    probability_sql = fit_logistic_regression(
        train_df, _churn_prior_sql(scoring_df), FEATURES, "churned"
    )
    return scoring_df.selectExpr(
        "customer_id",
        "recency_days",
        "churned",
        f"{probability_sql} AS churn_probability",
    )
