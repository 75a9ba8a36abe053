"""Cluster stations by their 24-hour noise profile, independent of overall level."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sonolake.functions.acoustics import energy_mean
from sonolake.functions.clock import LOCAL_ZONE, local_clock_hour
from sonolake.scratch import ScratchDir

_RESTARTS = 3


class Clustering(NamedTuple):
    """Cluster assignments and centroids.

    ``members`` has each station's ``swing``, ``cluster`` and ``distance``; ``centres`` has each cluster's mean profile.
    """

    members: DataFrame
    centres: DataFrame


def day_profiles(readings: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Return a mean-centred ``profile`` of hourly levels for each station with readings in all 24 clock hours."""
    levels = F.sort_array(F.collect_list(F.struct("hour", "leq")))["leq"]
    return (
        readings.groupBy("station_id", local_clock_hour("ts_utc", zone).alias("hour"))
        .agg(energy_mean("db_level").alias("leq"))
        .groupBy("station_id")
        .agg(levels.alias("levels"), F.avg("leq").alias("mean"))
        .filter(F.size("levels") == 24)
        .selectExpr("station_id", "transform(levels, level -> level - mean) AS profile")
    )


def _fit_best_model(distinct_profiles: DataFrame, k: int) -> KMeansModel:
    """Return the lowest-cost model of several k-means restarts, since one run can converge to a poor local optimum."""
    kmeans = KMeans(k=k, weightCol="count", initSteps=k, tol=1e-6, maxIter=300)
    vectors = distinct_profiles.withColumn("features", array_to_vector("shape"))
    models = (kmeans.setSeed(seed).fit(vectors) for seed in range(_RESTARTS))
    return min(models, key=lambda model: model.summary.trainingCost)


def cluster_profiles(
    profiles: DataFrame, scratch: ScratchDir, k: int = 4
) -> Clustering:
    """Group the output of ``day_profiles`` into ``k`` clusters, or fewer if there are fewer distinct profiles.

    Profiles that differ only by rounding error are deduplicated into one weighted point, so they share a cluster.
    """
    profiles = scratch.keep(
        profiles.withColumn(
            "shape", F.expr("transform(profile, x -> rint(x * 1e9) / 1e9)")
        )
    )
    distinct_profiles = scratch.keep(profiles.groupBy("shape").count())
    k = min(k, distinct_profiles.count())
    if k < 2:
        assigned = profiles.withColumn("cluster", F.lit(0))
    else:
        model = _fit_best_model(distinct_profiles, k).setPredictionCol("cluster")
        assigned = model.transform(
            profiles.withColumn("features", array_to_vector("shape"))
        )
    mean_profile = F.expr(
        f"array({', '.join(f'avg(profile[{hour}])' for hour in range(24))}) AS mean_profile"
    )
    centres = scratch.keep(
        assigned.groupBy("cluster").agg(F.count("*").alias("n_stations"), mean_profile)
    )
    members = assigned.join(centres, "cluster").selectExpr(
        "station_id",
        "array_max(profile) - array_min(profile) AS swing",
        "cluster",
        "sqrt(aggregate(zip_with(profile, mean_profile, (a, b) -> a - b), 0D, (sum, d) -> sum + d * d)) AS distance",
    )
    return Clustering(members, centres)
