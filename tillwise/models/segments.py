"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer, StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.analytics.customers import compute_rfm_metrics
from tillwise.models.registry import load_model, publish_model
from tillwise.shop import Shop
from tillwise.sources.store import TableStore

MODEL_NAME = "customer_clusters"
RFM_COLUMNS = ("recency_days", "n_orders", "revenue")


def customer_clusters(
    store: TableStore, shop: Shop, k: int = 5, seed: int = 1
) -> DataFrame:
    """Assign each buyer to one of `k` clusters and publish the fitted scaler and k-means model.

    Features are log-transformed so that a few outlier fleet accounts do not form their own
    clusters, and scaled to unit variance so that each feature has equal weight.
    """
    rfm = compute_rfm_metrics(shop)
    log_features = [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))
        for name in RFM_COLUMNS
    ]
    features = rfm.withColumn("point", array_to_vector(F.array(*log_features)))
    if rfm.select(*log_features).distinct().limit(2).count() < 2:
        # There are fewer than two distinct points, and MLlib cannot fit a single centroid.
        model = PipelineModel(
            [SQLTransformer(statement="SELECT *, 0 AS cluster_id FROM __THIS__")]
        )
    else:
        scaler = StandardScaler(inputCol="point", outputCol="features")
        k_means = KMeans(
            k=k, seed=seed, maxIter=50, tol=0.01, predictionCol="cluster_id"
        )
        model = Pipeline(stages=[scaler, k_means]).fit(features)
    publish_model(store, MODEL_NAME, model)
    return (
        load_model(store, MODEL_NAME)
        .transform(features)
        .select(*rfm.columns, "cluster_id")
    )
