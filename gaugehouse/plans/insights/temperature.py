"""Average temperatures by calendar week. Facts are aggregated by key before joining the station dimension."""

import math
from datetime import datetime

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugehouse.clock import DEFAULT_AS_OF
from gaugehouse.functions.numbers import (
    exact_sum,
    mean_of_hundredths,
    rounded_mean,
    rounded_ratio,
    deterministic_mean,
)
from gaugehouse.functions.times import containing_week_starts
from gaugehouse.operators.periods import filter_previous_week, measured
from gaugehouse.plans.ingest.planning import StationIds
from gaugehouse.plans.insights.selection import join_station_attributes, select_stations
from gaugehouse.schemas import FACTS, EVENT_TIME, STATIONS
from gaugehouse.sources.warehouse import Warehouse


def last_week_averages(facts: DataFrame, as_of: datetime) -> DataFrame:
    """Return last week's rounded `avg_temperature` per station with readings, or null if all values are null."""
    return (
        filter_previous_week(facts, as_of)
        .groupBy("station_sk")
        .agg(rounded_mean("temperature").alias("avg_temperature"))
    )


def weekly_totals(readings: DataFrame) -> DataFrame:
    """Return the count and exact sum of temperatures per station and week."""
    return (
        readings.withColumn("week_start", F.explode(containing_week_starts(EVENT_TIME)))
        .groupBy("station_sk", "week_start")
        .agg(
            F.count("temperature").alias("temperature_readings"),
            exact_sum("temperature").alias("temperature_sum"),
        )
    )


def weekly_averages(totals: DataFrame) -> DataFrame:
    """Replace the sum in the weekly totals with the rounded mean."""
    mean = rounded_ratio(F.col("temperature_sum"), F.col("temperature_readings"))
    return totals.select(
        "station_sk",
        "week_start",
        "temperature_readings",
        mean.alias("avg_temperature"),
    )


def avg_temperature_last_week(
    spark: SparkSession,
    data_dir: str,
    *,
    station_ids: StationIds = None,
    as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return each requested station's average temperature for the previous calendar week, rounded to two decimals."""
    selection = select_stations(Warehouse(spark, data_dir), station_ids)
    return join_station_attributes(
        last_week_averages(selection.facts, as_of), selection.stations, "station_name"
    )


def avg_temperature_last_week_all(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return every station's unrounded average temperature for the previous calendar week."""
    warehouse = Warehouse(spark, data_dir)
    last_week_facts = filter_previous_week(warehouse.read(FACTS), as_of)
    averages = last_week_facts.groupBy("station_sk").agg(
        deterministic_mean("temperature").alias("avg_temperature")
    )
    return join_station_attributes(averages, warehouse.read(STATIONS), "station_name")


def weekly_temperature_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly averages per station with the week-over-week change, which is null after a missing week."""
    warehouse = Warehouse(spark, data_dir)
    station_window = Window.partitionBy("station_sk").orderBy("week_start")
    is_consecutive_week = (
        F.datediff("week_start", F.lag("week_start").over(station_window)) == 7
    )
    change = F.when(
        is_consecutive_week,
        F.col("avg_temperature") - F.lag("avg_temperature").over(station_window),
    )
    history = weekly_averages(weekly_totals(warehouse.read(FACTS))).withColumn(
        "change_from_previous", change
    )
    return join_station_attributes(history, warehouse.read(STATIONS))


def clipped_avg_temperature(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    sigmas: int = 3
) -> DataFrame:
    """Return last week's mean per station, iteratively dropping outliers beyond `sigmas` standard deviations.

    Readings are first aggregated into a histogram per station. Temperature has fewer than 200,000 possible values,
    so the histogram stays small regardless of row count, and sigma clipping needs no further scan of the facts.
    """
    last_week_facts = measured(
        filter_previous_week(Warehouse(spark, data_dir).read(FACTS), as_of),
        "temperature",
    )
    histograms = (
        last_week_facts.groupBy("station_sk", "temperature")
        .count()
        .groupBy("station_sk")
        .agg(
            F.expr(
                "collect_list(struct(int(temperature * 100) AS hundredths, count)) AS bins"
            )
        )
    )

    @F.pandas_udf("readings bigint, kept bigint, total bigint, rounds int")
    def sigma_clip(values: pd.Series, counts: pd.Series) -> pd.DataFrame:
        clipped_stats = [
            _clip_histogram(*histogram, sigmas) for histogram in zip(values, counts)
        ]
        return pd.DataFrame(
            clipped_stats, columns=["readings", "kept", "total", "rounds"]
        )

    return (
        histograms.select(
            "station_sk", sigma_clip("bins.hundredths", "bins.count").alias("clip")
        )
        .select("station_sk", "clip.*")
        .withColumn("clipped_avg", mean_of_hundredths(F.col("total"), F.col("kept")))
        .selectExpr(
            "station_sk",
            "readings",
            "readings - kept AS dropped",
            "rounds",
            "clipped_avg",
        )
    )


def _clip_histogram(
    values: np.ndarray, counts: np.ndarray, sigmas: int
) -> tuple[int, int, int, int]:
    """Sigma-clip a histogram, using arbitrary-precision integers so comparisons at the threshold are exact.

    Returns the input count, retained count, retained sum, and number of iterations that removed outliers.
    """
    values = values.astype(object)
    counts = counts.astype(object)
    input_count, iterations = counts.sum(), 0
    while True:
        retained_count = counts.sum()
        total = counts @ values
        sum_of_squares = counts @ values**2
        is_inlier = abs(values * retained_count - total) <= math.isqrt(
            sigmas**2 * (retained_count * sum_of_squares - total**2)
        )
        if is_inlier.all():
            return input_count, retained_count, total, iterations
        values = values[is_inlier]
        counts = counts[is_inlier]
        iterations = iterations + 1
