"""Cluster stations by seasonal flow profile to find donor stations for sites with short records."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    col,
    count,
    element_at,
    get,
    lit,
    sqrt,
    transform,
    when,
    zip_with,
)

from gaugeflow import scratch

_MONTHS = range(1, 13)


def compute_seasonal_profiles(flows: DataFrame) -> DataFrame:
    """Compute each station's ``profile``: its mean daily flow by month, normalised to sum to 1.

    Normalising removes the effect of river size. Stations are dropped unless they have all twelve
    months and a positive sum.
    """
    means = array(
        *(F.mean(when(F.month("date") == month, col("flow"))) for month in _MONTHS)
    )

    def normalise(mean: Column) -> Column:
        # Round so that floating-point summation order cannot make identical profiles differ.
        return F.round(mean / col("total"), 12)

    return (
        flows.groupBy("station_id")
        .agg(count("*").alias("day_count"), means.alias("means"))
        .withColumn("total", aggregate("means", lit(0.0), lambda acc, x: acc + x))
        .filter(col("total") > 0)
        .select(
            "station_id",
            "day_count",
            transform("means", normalise).alias("profile"),
        )
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 4, num_restarts: int = 3
) -> DataFrame:
    """Assign each station a ``cluster_id`` and its Euclidean ``distance`` from the centroid.

    Clusters are numbered from 0 in order of their minimum station id, so the numbering does not
    depend on k-means initialisation. ``num_clusters`` is capped at the number of distinct profiles.
    """
    profiles = scratch.snapshot(profiles)
    num_clusters = profiles.select("profile").distinct().limit(num_clusters).count()
    if num_clusters > 1:
        features = profiles.withColumn("features", array_to_vector(col("profile")))
        assignments = _fit_best_kmeans(features, num_clusters, num_restarts).transform(
            features
        )
    else:
        assignments = profiles.withColumn("prediction", lit(0))

    mean_profile = array(*(F.mean(element_at("profile", month)) for month in _MONTHS))
    summaries = (
        assignments.groupBy("prediction")
        .agg(F.min("station_id"), mean_profile)
        .collect()
    )
    summaries.sort(key=lambda cluster: cluster[1])
    labels = lit([label for label, _, _ in summaries]).cast("array<int>")
    centroids = lit([centroid for _, _, centroid in summaries]).cast(
        "array<array<double>>"
    )

    cluster_id = (array_position(labels, col("prediction")) - 1).cast("int")
    squared_diffs = zip_with(
        "profile", get(centroids, cluster_id), lambda x, y: (x - y) ** 2
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return assignments.select(
        "station_id",
        "day_count",
        cluster_id.alias("cluster_id"),
        distance.alias("distance"),
    )


def _fit_best_kmeans(
    features: DataFrame, num_clusters: int, num_restarts: int
) -> KMeansModel:
    """Return the k-means model with the fewest empty clusters, then the lowest training cost.

    Several seeds are tried because k-means only finds a local optimum.
    """

    def rank_model(model: KMeansModel) -> tuple[int, float]:
        num_non_empty = sum(size > 0 for size in model.summary.clusterSizes)
        return num_clusters - num_non_empty, model.summary.trainingCost

    estimator = KMeans(k=num_clusters, initSteps=num_clusters, maxIter=100, tol=1e-6)
    return min(
        (estimator.setSeed(seed).fit(features) for seed in range(num_restarts)),
        key=rank_model,
    )
