"""Cluster zones by their hour-of-day pickup profiles."""

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    desc,
    element_at,
    expr,
    lit,
)

from tripmill.errors import ConvergenceError
from tripmill.functions.clock import HOURS_PER_DAY, hour_number, hour_of_day
from tripmill.schemas import PICKUP, PICKUP_ZONE
from tripmill.sources.tables import read_clean_trips
from tripmill.sources.workspace import checkpoint

_MAX_ITERATIONS = 300
_CONVERGENCE_TOLERANCE = 1e-12


def daily_profiles(trips: DataFrame, min_trips: int = HOURS_PER_DAY) -> DataFrame:
    """Return ``trips`` and a ``profile`` of 24 hourly shares for each zone with enough trips."""
    pickup_hours = trips.select(
        col(PICKUP_ZONE).alias("zone_id"),
        hour_of_day(hour_number(PICKUP)).alias("hour"),
    )
    shares_sql = ", ".join(
        f"count_if(hour = {hour}) / count(*)" for hour in range(HOURS_PER_DAY)
    )
    profiles = pickup_hours.groupBy("zone_id").agg(
        count("*").alias("trips"), expr(f"array({shares_sql})").alias("profile")
    )
    return profiles.filter(col("trips") >= min_trips)


def cluster_zones(trips: DataFrame, clusters: int = 4, seed: int = 0) -> DataFrame:
    """Cluster zone profiles with k-means and report each zone's ``distance`` to its centroid.

    Each ``cluster`` is labelled with its smallest zone id. Spark's k-means may stop early or leave
    a cluster empty, so the centroids are refined until each is the mean of its assigned zones.
    An empty cluster is reseeded with the zone farthest from its centroid.
    """
    profiles = checkpoint(daily_profiles(trips))
    if profiles.isEmpty():
        return _label_clusters(
            _assign_nearest_centroid(profiles, [[0.0] * HOURS_PER_DAY]), [0]
        )
    kmeans = KMeans(
        k=clusters, seed=seed, maxIter=_MAX_ITERATIONS, tol=_CONVERGENCE_TOLERANCE
    )
    model = kmeans.fit(profiles.select(array_to_vector("profile").alias("features")))
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    mean_profile = expr(
        f"array({', '.join(f'avg(profile[{hour}])' for hour in range(HOURS_PER_DAY))})"
    )
    for _ in range(_MAX_ITERATIONS):
        assignments = _assign_nearest_centroid(profiles, centroids)
        cluster_stats = (
            assignments.groupBy("nearest").agg(mean_profile, F.min("zone_id")).collect()
        )
        _, new_centroids, labels = map(list, zip(*sorted(cluster_stats), strict=True))
        if len(new_centroids) < clusters:
            farthest_zone = assignments.orderBy(desc("distance"), "zone_id").first()
            if farthest_zone.distance > _CONVERGENCE_TOLERANCE:
                new_centroids.append(farthest_zone.profile)
        if _centroids_match(new_centroids, centroids):
            return _label_clusters(assignments, labels)
        centroids = new_centroids
    raise ConvergenceError(f"clusters still change after {_MAX_ITERATIONS} steps")


def _distance_to(centre: Sequence[float]) -> Column:
    centroid_sql = ", ".join(f"{share!r}D" for share in centre)
    squared_diffs_sql = (
        f"zip_with(profile, array({centroid_sql}), (a, b) -> (a - b) * (a - b))"
    )
    return expr(
        f"sqrt(aggregate({squared_diffs_sql}, 0D, (total, square) -> total + square))"
    )


def _assign_nearest_centroid(
    profiles: DataFrame, centroids: Sequence[Sequence[float]]
) -> DataFrame:
    with_distances = profiles.withColumn(
        "distances", array(*map(_distance_to, centroids))
    )
    min_distance = array_min("distances")
    return with_distances.withColumns(
        {
            "distance": min_distance,
            "nearest": array_position("distances", min_distance).cast("int"),
        }
    )


def _centroids_match(
    first: Sequence[Sequence[float]], second: Sequence[Sequence[float]]
) -> bool:
    return len(first) == len(second) and all(
        math.dist(a, b) <= _CONVERGENCE_TOLERANCE
        for a, b in zip(first, second, strict=True)
    )


def _label_clusters(assignments: DataFrame, labels: list[int]) -> DataFrame:
    cluster = element_at(lit(labels).cast("array<bigint>"), col("nearest"))
    return assignments.select("zone_id", "trips", cluster.alias("cluster"), "distance")


def zone_demand_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the pickup zones in ``raw_trips`` into four clusters by daily demand profile."""
    return cluster_zones(read_clean_trips(spark, data_dir))
