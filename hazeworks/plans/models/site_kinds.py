"""K-means clustering of stations into site types by pollutant profile."""

import warnings

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    collect_list,
    lit,
    log,
    struct,
    transform,
    when,
)

from hazeworks.plans.reports.totals import PM10, PM25, filter_by_pollutant
from hazeworks.plans.trends.levels import MASS_UNITS
from hazeworks.sources.scratch import checkpoint
from hazeworks.sources.tables import write_table

CLUSTER_CENTRES = "cluster_centres"

PROFILE_FEATURES = {
    f"log_{pollutant}": pollutant for pollutant in (PM25, PM10, "no2", "so2")
}

_MAX_STARTS = 10
_MAX_ITERATIONS = 100


def build_station_profiles(facts: DataFrame) -> DataFrame:
    """Compute the mean log level of each profile pollutant per station.

    Only stations that report every profile pollutant in micrograms per cubic metre are included.
    """
    microgram_units = [units for units, factor in MASS_UNITS.items() if factor == 1]
    mean_log_levels = [
        avg(when(col("pollutant") == pollutant, log("value"))).alias(name)
        for name, pollutant in PROFILE_FEATURES.items()
    ]
    return (
        filter_by_pollutant(facts, *PROFILE_FEATURES.values())
        .filter((col("value") > 0) & col("units").isin(microgram_units))
        .groupBy("location_id")
        .agg(*mean_log_levels)
        .dropna()
    )


def assign_clusters(profiles: DataFrame, centroids: DataFrame) -> DataFrame:
    """Assign each profile, including unseen ones, to the `cluster` of the nearest centroid."""

    def distance_sort_key(centroid: Column) -> Column:
        squared_distance = sum(
            F.pow(col(name) - centroid[name], 2) for name in PROFILE_FEATURES
        )
        return struct(
            squared_distance.alias("distance"), centroid["cluster"].alias("cluster")
        )

    centroid_array = centroids.agg(
        collect_list(struct("cluster", *PROFILE_FEATURES))
    ).scalar()
    nearest = array_min(transform("centres", distance_sort_key))
    return profiles.withColumn("centres", centroid_array).select(
        *profiles.columns, nearest["cluster"].alias("cluster")
    )


def _fit_predict_kmeans(profiles: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    """Fit k-means and add a `cluster` column, capping k at the number of distinct profiles."""
    num_clusters = (
        profiles.select(*PROFILE_FEATURES).distinct().limit(num_clusters).count()
    )
    if num_clusters < 2:
        return profiles.withColumn("cluster", lit(0))
    features_df = profiles.withColumn(
        "features", array_to_vector(array(*PROFILE_FEATURES))
    )
    kmeans = KMeans(
        k=num_clusters, maxIter=_MAX_ITERATIONS, solver="row", predictionCol="cluster"
    )
    # A poor initialisation can leave a cluster empty, so retry with a new seed and more init steps.
    for attempt in range(_MAX_STARTS):
        model = (
            kmeans.setSeed(seed + attempt).setInitSteps(2 + attempt).fit(features_df)
        )
        if all(model.summary.clusterSizes):
            break
    else:
        warnings.warn(
            f"A cluster was still empty after {_MAX_STARTS} starts.", stacklevel=3
        )
    if model.summary.numIter >= _MAX_ITERATIONS:
        warnings.warn(
            f"The clusters had not settled after {_MAX_ITERATIONS} passes.",
            stacklevel=3,
        )
    return model.transform(features_df)


def cluster_stations(
    facts: DataFrame, output: str, num_clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Cluster station profiles with k-means, save the centroids and return the assignments."""
    profiles = checkpoint(build_station_profiles(facts))
    assignments = _fit_predict_kmeans(profiles, num_clusters, seed)
    centroids = assignments.groupBy("cluster").agg(
        *(avg(name).alias(name) for name in PROFILE_FEATURES)
    )
    return assign_clusters(profiles, write_table(centroids, output, CLUSTER_CENTRES))
