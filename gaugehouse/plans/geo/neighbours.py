"""Nearest-neighbour search, outlier detection, interpolation and imputation using nearby stations.

Distances are great-circle, in whole metres. Stations without valid coordinates are excluded.
"""

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugehouse.clock import DEFAULT_AS_OF
from gaugehouse.functions.numbers import deterministic_mean, weighted_mean
from gaugehouse.functions.sphere import (
    AXES,
    EARTH_RADIUS_M,
    chord_to_arc_metres,
    chord_distance,
    position,
)
from gaugehouse.operators.periods import measured
from gaugehouse.operators.ranks import union_values_at_ranks
from gaugehouse.operators.spatial import (
    find_nearest_neighbours,
    to_station_points,
    collect_values_within_radius,
)
from gaugehouse.plans.insights.temperature import last_week_averages
from gaugehouse.schemas import DATE, FACTS, EVENT_TIME, STATIONS
from gaugehouse.session import materialize
from gaugehouse.sources.warehouse import Warehouse

# Grid points per degree, and the distance below which a station's weight is capped.
GRID_DENSITY = 2
MIN_WEIGHT_DISTANCE_M = 1_000

# Added to the variance of a neighbour's temperature difference, in squared degrees, so that a small sample with
# near-zero variance cannot dominate the weights.
MIN_NEIGHBOUR_VARIANCE = 0.1


def _station_points_with_averages(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Return the stations that have valid coordinates and an average temperature for last week."""
    averages = last_week_averages(warehouse.read(FACTS), as_of).where(
        "avg_temperature IS NOT NULL"
    )
    stations = to_station_points(warehouse.read(STATIONS)).select(
        "station_sk", "latitude", "longitude", *AXES
    )
    return stations.join(averages, "station_sk")


def nearest_stations(
    spark: SparkSession, data_dir: str, *, count: int = 3
) -> DataFrame:
    """Return each station's `count` nearest neighbours, with no distance limit, as fallbacks for missing data."""
    stations = to_station_points(Warehouse(spark, data_dir).read(STATIONS))
    return find_nearest_neighbours(stations, "station_sk", count).withColumnRenamed(
        "neighbour", "neighbour_sk"
    )


def neighbour_temperature_check(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    distance_m: int = 50_000,
    min_neighbours: int = 3,
    tolerance: int = 5,
) -> DataFrame:
    """Flag stations whose weekly average differs from their neighbours' median by more than `tolerance` degrees.

    Stations at the same position share the same values, including their own, so the middle values are computed once
    per position. A station's own value is then excluded by using the next rank for any value at or above it.
    """
    stations = materialize(
        _station_points_with_averages(Warehouse(spark, data_dir), as_of)
    )
    lower_rank = "total div 2"
    upper_rank = "(total + 1) div 2"
    ranks = {
        "lower": lower_rank,
        "after_lower": f"{lower_rank} + 1",
        "upper": upper_rank,
        "after_upper": f"{upper_rank} + 1",
    }
    values_in_hundredths = collect_values_within_radius(
        stations, F.expr("int(avg_temperature * 100)"), distance_m
    )
    degree_columns = {
        name: F.expr(f"CAST({name} AS decimal(5,0)) * 0.01") for name in ranks
    }
    median_candidates = union_values_at_ranks(
        *values_in_hundredths, AXES, **ranks
    ).withColumns(degree_columns)
    middle_sum_excluding_self = " + ".join(
        f"IF({rank} < avg_temperature, {rank}, after_{rank})"
        for rank in ("lower", "upper")
    )
    median_sql = f"IF(total > {max(min_neighbours, 1)}, CAST(({middle_sum_excluding_self}) / 2 AS decimal(6,3)), NULL)"
    return (
        stations.join(materialize(median_candidates), list(AXES))
        .selectExpr(
            "station_sk",
            "avg_temperature",
            "total - 1 AS neighbours",
            f"{median_sql} AS neighbour_median",
        )
        .withColumn("deviation", F.expr("avg_temperature - neighbour_median"))
        .withColumn("suspect", F.coalesce(F.abs("deviation") > tolerance, F.lit(False)))
    )


def temperature_grid(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    distance_m: int = 50_000,
) -> DataFrame:
    """Interpolate last week's average temperature onto a half-degree grid using inverse squared distance weighting.

    Each station is exploded into the grid points in the bounding box of its search radius, avoiding a spatial join.
    """
    stations = _station_points_with_averages(Warehouse(spark, data_dir), as_of)
    grid_columns = ("grid_latitude", "grid_longitude")
    weight = F.pow(F.greatest("distance_m", F.lit(MIN_WEIGHT_DISTANCE_M)), -2)
    return (
        _with_grid_points(stations, distance_m)
        .withColumns(position(*grid_columns, prefix="other_"))
        .withColumn("distance_m", chord_to_arc_metres(chord_distance()))
        .where(F.col("distance_m") <= distance_m)
        .groupBy(
            *(F.col(name).cast("decimal(4,1)").alias(name) for name in grid_columns)
        )
        .agg(
            F.count("*").alias("stations"),
            weighted_mean(F.col("avg_temperature"), weight).alias("temperature"),
        )
    )


def _with_grid_points(stations: DataFrame, distance_m: int) -> DataFrame:
    """Explode each station into one row per grid point in the bounding box of its `distance_m` radius."""
    angular_radius = (distance_m + 1) / EARTH_RADIUS_M
    half_height = F.lit(math.degrees(angular_radius))
    half_width = F.degrees(
        F.asin(math.sin(angular_radius) / F.cos(F.radians("latitude")))
    )

    def get_grid_indexes(centre_column: str, half_extent: Column) -> Column:
        lower = F.col(centre_column) - half_extent
        upper = F.col(centre_column) + half_extent
        return F.sequence(F.floor(lower * GRID_DENSITY), F.floor(upper * GRID_DENSITY))

    # A circle that contains a pole intersects every meridian.
    all_meridians = F.sequence(F.lit(1), F.lit(360 * GRID_DENSITY))
    contains_pole = F.abs("latitude") + half_height >= 90
    meridians = F.when(contains_pole, all_meridians).otherwise(
        get_grid_indexes("longitude", half_width)
    )
    return (
        stations.withColumn(
            "parallel", F.explode(get_grid_indexes("latitude", half_height))
        )
        .withColumn("grid_latitude", F.col("parallel") / GRID_DENSITY)
        .where(F.abs("grid_latitude") < 90)
        .withColumn("meridian", F.explode(meridians))
        .withColumn(
            "grid_longitude",
            F.pmod(F.col("meridian") / GRID_DENSITY + 180, F.lit(360)) - 180,
        )
    )


def estimate_silent_days(
    spark: SparkSession, data_dir: str, *, count: int = 3, min_shared_days: int = 3
) -> DataFrame:
    """Impute a station's missing daily mean temperatures from its nearest neighbours.

    Each neighbour's estimate is its daily mean plus the average difference between the two stations, computed over at
    least `min_shared_days` days when both reported. Estimates are weighted by the inverse variance of that difference.
    """
    daily_means = materialize(
        measured(Warehouse(spark, data_dir).read(FACTS), "temperature")
        .groupBy("station_sk", F.to_date(EVENT_TIME).alias(DATE))
        .agg(deterministic_mean("temperature").alias("own_mean"))
    )
    neighbour_daily_means = daily_means.withColumnsRenamed(
        {"station_sk": "neighbour_sk", "own_mean": "neighbour_mean"}
    )
    # Each station pair has one row per date, so the window partition size is bounded by the number of days.
    pair_window = Window.partitionBy("station_sk", "neighbour_sk")
    difference = F.col("own_mean") - F.col("neighbour_mean")
    estimate_columns = {
        "shared_days": F.count(difference).over(pair_window),
        "offer": F.col("neighbour_mean") + F.avg(difference).over(pair_window),
        "weight": 1
        / (F.var_pop(difference).over(pair_window) + MIN_NEIGHBOUR_VARIANCE),
    }
    return (
        nearest_stations(spark, data_dir, count=count)
        .join(neighbour_daily_means, "neighbour_sk")
        .join(daily_means, ["station_sk", DATE], "left")
        .withColumns(estimate_columns)
        .where(F.isnull("own_mean") & (F.col("shared_days") >= min_shared_days))
        .groupBy("station_sk", DATE)
        .agg(
            F.count("*").alias("stand_ins"),
            weighted_mean(F.col("offer"), F.col("weight")).alias(
                "estimated_temperature"
            ),
        )
    )
