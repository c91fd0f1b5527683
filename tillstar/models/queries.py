"""Entry points that run each model on the star schema in a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillstar.models import (
    churn,
    clusters,
    discounts,
    forecast,
    recommendations,
    returns,
)
from tillstar.sources.tables import read_star

# Models train on sales before their cutoff date; later sales are held out for evaluation.
TRAINING_CUTOFF = date(2025, 4, 1)
FORECAST_START = date(2025, 6, 1)
SEGMENTS_AS_OF = date(2025, 7, 1)


def rfm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value."""
    return clusters.rfm_clusters(read_star(spark, data_dir), SEGMENTS_AS_OF)


def churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's probability of making no purchase in the next 90 days."""
    return churn.churn_scores(read_star(spark, data_dir), TRAINING_CUTOFF)


def sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's forecast and actual daily revenue over four weeks."""
    return forecast.sales_forecast(read_star(spark, data_dir), FORECAST_START)


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five products that each customer has not yet purchased."""
    return recommendations.product_recommendations(
        read_star(spark, data_dir), TRAINING_CUTOFF
    )


def return_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the return probability of each sales line on or after the training cutoff."""
    return returns.return_risk(read_star(spark, data_dir), TRAINING_CUTOFF)


def discount_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress sales line quantity on discount for each category."""
    return discounts.discount_response(read_star(spark, data_dir))
