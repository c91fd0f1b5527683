"""Customer segmentation by k-means on recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.literals import literal
from tillstar.reports.sales import compute_rfm_metrics
from tillstar.sources.scratch import durable
from tillstar.star import Star

# Log transforms keep a few outlier customers from dominating the scale.
CLUSTER_FEATURES = (
    "double(recency_days)",
    "log1p(frequency)",
    "log1p(greatest(monetary, 0))",
)


def rfm_clusters(
    star: Star, as_of: date, num_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Assign each customer to a k-means cluster based on sales before ``as_of``.

    Features are standardized to mean 0 and variance 1. Clusters are numbered by descending spend,
    so cluster IDs keep their meaning across runs.
    """
    rfm_df = compute_rfm_metrics(
        star.sales.filter(f"transaction_date < {literal(as_of)}"), as_of
    )
    customers_df = durable(
        rfm_df.join(star.customers, "customer_key").select(
            "customer_id", "recency_days", "frequency", "monetary"
        )
    )
    feature_stats = customers_df.selectExpr(
        *(
            f"struct(min({x}) < max({x}), avg({x}), stddev_pop({x}))"
            for x in CLUSTER_FEATURES
        )
    ).first()
    scaled_features = [
        f"({x} - {literal(mean)}) / {literal(stddev)}"
        for x, (has_variance, mean, stddev) in zip(
            CLUSTER_FEATURES, feature_stats, strict=True
        )
        if has_variance
    ]
    if not scaled_features:
        return customers_df.selectExpr("*", "0 AS cluster_id")

    feature_vector = array_to_vector(F.expr(f"array({', '.join(scaled_features)})"))
    features_df = customers_df.select(feature_vector.alias("features"))
    model = KMeans(k=num_clusters, seed=seed, maxIter=50, tol=0.01).fit(features_df)
    centroids = sorted(
        (centroid.tolist() for centroid in model.clusterCenters()), key=lambda c: -c[-1]
    )
    distances_sql = ", ".join(
        " + ".join(
            f"pow({x} - {literal(coord)}, 2)"
            for x, coord in zip(scaled_features, centroid, strict=True)
        )
        for centroid in centroids
    )
    return customers_df.selectExpr(
        "*", f"array({distances_sql}) AS distances"
    ).selectExpr(
        *customers_df.columns,
        "int(array_position(distances, array_min(distances))) - 1 AS cluster_id",
    )
