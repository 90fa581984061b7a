"""Per-station harmonic regression that separates the daily temperature cycle from the trend."""

import math
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.clock import micros
from gaugehouse.functions.times import hour_bit
from gaugehouse.operators.least_squares import ols_aggregate
from gaugehouse.operators.periods import measured
from gaugehouse.schemas import FACTS, EVENT_TIME
from gaugehouse.sources.warehouse import Warehouse

# Origin of the time axis. Any midnight gives the same trend and amplitude.
TIME_ORIGIN = datetime(2024, 1, 1, tzinfo=UTC)


def fit_daily_temperature_cycle(
    spark: SparkSession, data_dir: str, *, min_readings: int = 24, min_hours: int = 4
) -> DataFrame:
    """Decompose each station's temperature into a linear trend and a daily sinusoid to detect sensor drift.

    Fits a + b*d + c*cos(2*pi*d) + s*sin(2*pi*d) by ordinary least squares, where d is the time in days.
    A station needs at least `min_readings` readings, three distinct dates and `min_hours` distinct hours of the day.
    """
    elapsed_days = (
        F.unix_micros(EVENT_TIME) - F.unix_micros(F.lit(TIME_ORIGIN))
    ) / micros(timedelta(days=1))
    features = {
        "days": elapsed_days,
        "cosine": F.cos(math.tau * elapsed_days),
        "sine": F.sin(math.tau * elapsed_days),
    }
    trend, cos_weight, sin_weight = (
        F.col("fit.weights")[i] for i in range(len(features))
    )
    return (
        measured(Warehouse(spark, data_dir).read(FACTS), "temperature")
        .withColumns(features)
        .groupBy("station_sk")
        .agg(
            F.count("*").alias("readings"),
            F.bit_count(F.bit_or(hour_bit(EVENT_TIME))).alias("hours"),
            _has_three_distinct_values(F.floor("days")).alias("has_three_dates"),
            ols_aggregate(list(features), "temperature").alias("fit"),
        )
        .where(
            (F.col("readings") >= min_readings)
            & (F.col("hours") >= min_hours)
            & F.col("has_three_dates")
        )
        .select(
            "station_sk",
            "readings",
            trend.alias("trend_per_day"),
            F.hypot(cos_weight, sin_weight).alias("daily_amplitude"),
            "fit.rmse",
        )
    )


def _has_three_distinct_values(column: Column) -> Column:
    """Return an aggregate that checks for at least three distinct integers, avoiding a distinct count's shuffle.

    The product (x - min) * (max - x) is positive only for values strictly between the min and max. Its sum is
    expanded algebraically so that it can be computed in the same pass as the min and max.
    """
    min_value = F.min(column)
    max_value = F.max(column)
    return (min_value + max_value) * F.sum(column) - F.sum(
        column * column
    ) - min_value * max_value * F.count("*") > 0
