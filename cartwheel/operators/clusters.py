"""Clustering purchasing users on recency, frequency and monetary value.

Uses Spark MLlib's distributed k-means (k-means|| initialisation). Frequency
and monetary value are heavy-tailed, so both are log-scaled before all three
features are standardised; the centres are reported back in original units
as the mean of each cluster's members.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.session import cut_lineage

DEFAULT_K = 4
DEFAULT_SEED = 7


def rfm_features(rfm: DataFrame) -> DataFrame:
    return rfm.select(
        "user_id",
        "recency",
        "frequency",
        "monetary",
        F.col("recency").cast("double").alias("_r"),
        F.log1p(F.col("frequency").cast("double")).alias("_f"),
        F.log1p(F.col("monetary").cast("double")).alias("_m"),
    )


def rfm_kmeans(rfm: DataFrame, k: int = DEFAULT_K, seed: int = DEFAULT_SEED, max_iter: int = 20) -> DataFrame:
    """user_id, recency, frequency, monetary, cluster, and the cluster's size and mean R, F and M."""
    # k-means makes several passes over its input: read it from a checkpoint, not the raw lineage.
    features = cut_lineage(rfm_features(rfm))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=["_r", "_f", "_m"], outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
            KMeans(featuresCol="_features", predictionCol="cluster", k=k, seed=seed, maxIter=max_iter),
        ]
    )
    assigned = pipeline.fit(features).transform(features).select(
        "user_id", "recency", "frequency", "monetary", F.col("cluster").cast("int")
    )
    centres = assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("cluster_users"),
        F.avg("recency").alias("centre_recency"),
        F.avg("frequency").alias("centre_frequency"),
        F.avg(F.col("monetary").cast("double")).alias("centre_monetary"),
    )
    # One row per cluster: at most k rows, so the broadcast is bounded by k.
    return assigned.join(F.broadcast(centres), "cluster").select(
        "user_id", "recency", "frequency", "monetary", "cluster",
        "cluster_users", "centre_recency", "centre_frequency", "centre_monetary",
    )
