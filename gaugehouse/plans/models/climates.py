"""Cluster stations by climate so that each can be compared with its peers."""

import math

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.functions.numbers import deterministic_mean
from gaugehouse.schemas import FACTS
from gaugehouse.session import materialize
from gaugehouse.sources.warehouse import Warehouse

FEATURES = ("mean_temperature", "sd_temperature", "mean_wind_speed", "mean_humidity")

STATIONS_PER_TASK = 250_000
MAX_STARTS = 10

# Iteration limits to try in order. A fit that does not converge is retried with the next and fails after the last.
ITERATION_BUDGETS = (300, 3_000)

# Convergence tolerance for centroid movement per iteration, in standard deviations.
TOLERANCE = 0.005


def cluster_station_climates(
    spark: SparkSession, data_dir: str, *, clusters: int = 5
) -> DataFrame:
    """Cluster stations by k-means on standardised temperature mean and stddev, mean wind speed and mean humidity.

    If there are at most `clusters` distinct feature vectors, each is assigned its own cluster.
    """
    features_df = materialize(_climate_features(Warehouse(spark, data_dir).read(FACTS)))
    scaled_df = _with_standardised_features(features_df)
    distinct_points = [
        row.point for row in scaled_df.select("point").distinct().take(clusters + 1)
    ]
    if len(distinct_points) <= clusters:
        centroids = F.lit(sorted(distinct_points)).cast("array<array<double>>")
        clustered_df = scaled_df.withColumn(
            "cluster_id", (F.array_position(centroids, F.col("point")) - 1).cast("int")
        )
    else:
        clustered_df = _assign_clusters(
            scaled_df,
            clusters,
            tasks=math.ceil(features_df.count() / STATIONS_PER_TASK),
        )
    return clustered_df.drop("point")


def _climate_features(facts_df: DataFrame) -> DataFrame:
    """Compute climate features per station, dropping stations with any missing feature."""
    features_df = facts_df.groupBy("station_sk").agg(
        deterministic_mean("temperature").alias("mean_temperature"),
        F.stddev_pop("temperature").alias("sd_temperature"),
        deterministic_mean("wind_speed").alias("mean_wind_speed"),
        deterministic_mean("humidity").alias("mean_humidity"),
    )
    return features_df.dropna()


def _with_standardised_features(features_df: DataFrame) -> DataFrame:
    """Add a `point` array of the features scaled to zero mean and unit variance. Constant features become 0."""
    moments = features_df.select(
        *(F.array(F.avg(name), F.stddev_pop(name)) for name in FEATURES)
    ).first()
    # Round to remove floating-point noise caused by summation order.
    z_scores = [
        (
            F.round((F.col(name) - mean) / stddev, 6)
            if stddev and stddev > 1e-9
            else F.lit(0.0)
        )
        for name, (mean, stddev) in zip(FEATURES, moments)
    ]
    return features_df.withColumn("point", F.array(*z_scores))


def _assign_clusters(points_df: DataFrame, clusters: int, tasks: int) -> DataFrame:
    """Assign cluster IDs using the first k-means seed that produces no empty clusters."""
    points_df = points_df.withColumn("point", array_to_vector("point"))
    # Initial centroids are sampled per partition, so a seed is reproducible only with fixed partitioning and row order.
    partitioned_df = points_df.repartition(tasks, "station_sk").sortWithinPartitions(
        "station_sk"
    )
    k_means = KMeans(
        featuresCol="point", predictionCol="cluster_id", k=clusters, tol=TOLERANCE
    )
    for seed in range(MAX_STARTS):
        model = _fit_until_converged(k_means.setSeed(seed), partitioned_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == clusters:
            return model.transform(points_df)
    raise RuntimeError(
        f"None of {MAX_STARTS} starts of k-means filled all {clusters} clusters."
    )


def _fit_until_converged(k_means: KMeans, points_df: DataFrame) -> KMeansModel:
    """Fit k-means with increasing iteration limits and return the first model that converges."""
    for max_iter in ITERATION_BUDGETS:
        model = k_means.setMaxIter(max_iter).fit(points_df)
        if model.summary.numIter < max_iter:
            return model
    raise RuntimeError(
        f"The centres of k-means have not settled after {ITERATION_BUDGETS[-1]} iterations."
    )
