"""Cluster wearers by their mean daily features with Spark ML's k-means."""

from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearily.catalog import PROFILE_FEATURES
from wearily.frames import create_small_df
from wearily.functions.arrays import array_sum
from wearily.functions.columns import lookup
from wearily.models.spec import ModelInputs
from wearily.sources.folders import checkpoint_dataframe


class Clusters(NamedTuple):
    """Cluster assignments with cluster_no and distance, and each cluster's n_members and centre."""

    members: DataFrame
    centres: DataFrame


def compute_wearer_feature_means(
    scaled_days: DataFrame, model: ModelInputs, min_days: int = 7
) -> DataFrame:
    """Average daily features into a ``point`` for each wearer with enough complete days."""
    daily_feature_indices = [
        pos for pos, name in enumerate(model.features) if name not in PROFILE_FEATURES
    ]
    points = scaled_days.groupBy("userid").agg(
        F.count("*").alias("n_days"),
        F.array(*(F.avg(F.col("values")[pos]) for pos in daily_feature_indices)).alias(
            "point"
        ),
    )
    return points.where(F.col("n_days") >= min_days)


def cluster_points(
    points: DataFrame, k: int = 5, n_init: int = 2, seed: int = 0
) -> Clusters:
    """Assign points to at most ``k`` clusters, keeping the lowest-cost of ``n_init`` runs.

    The centroids are the exact means of their members, and distances are Euclidean.
    """
    training_data = checkpoint_dataframe(points).withColumn(
        "features", array_to_vector("point")
    )
    min_point, max_point = training_data.agg(F.min("point"), F.max("point")).first()
    if min_point == max_point:
        # Spark ML fails unless there are at least two distinct points.
        assignments = training_data.withColumn("cluster_no", F.lit(0))
    else:
        kmeans = KMeans(k=k, predictionCol="cluster_no", maxIter=300, tol=1e-4)
        models = [
            kmeans.setSeed(seed + run).fit(training_data) for run in range(n_init)
        ]
        assignments = min(
            models, key=lambda model: model.summary.trainingCost
        ).transform(training_data)
    mean = F.array(*(F.avg(F.col("point")[i]) for i in range(len(min_point or []))))
    aggregations = F.count("*").alias("n_members"), mean.alias("centre")
    centroids = [
        row.asDict()
        for row in assignments.groupBy("cluster_no").agg(*aggregations).collect()
    ]
    centroid_by_cluster = {
        centroid["cluster_no"]: F.lit(centroid["centre"]) for centroid in centroids
    }
    assigned_centroid = (
        lookup(F.col("cluster_no"), centroid_by_cluster)
        if centroids
        else F.col("point")
    )
    squared_diffs = F.zip_with(
        "point", assigned_centroid, lambda x, c: (x - c) * (x - c)
    )
    return Clusters(
        assignments.withColumn("distance", F.sqrt(array_sum(squared_diffs))).drop(
            "point", "features"
        ),
        create_small_df(
            points.sparkSession,
            centroids,
            "cluster_no int, n_members bigint, centre array<double>",
        ),
    )
