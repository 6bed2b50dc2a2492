"""K-means clustering with a silhouette score and stored centres."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.sql import DataFrame


def kmeans(k: int = 6, seed: int = 1, iters: int = 25, features: str = "features") -> KMeans:
    return KMeans(k=k, seed=seed, maxIter=iters, featuresCol=features, predictionCol="segment")


def silhouette(clustered: DataFrame, features: str = "features") -> float:
    """Mean silhouette (squared Euclidean) of a clustering."""
    return float(ClusteringEvaluator(featuresCol=features, predictionCol="segment").evaluate(clustered))


def centres(model: KMeansModel, spark) -> DataFrame:
    """The cluster centres as rows ``segment, centre``."""
    return spark.createDataFrame([(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())],
                                 "segment int, centre array<double>")
