"""Stages that compute the temperature and wind insights from the fact table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.clock import DEFAULT_AS_OF
from gaugehouse.functions.numbers import exact_sum, rounded_mean, deterministic_mean
from gaugehouse.operators.periods import (
    filter_previous_week,
    measured,
    filter_lookback_window,
)
from gaugehouse.plans.ingest.planning import StationIds
from gaugehouse.plans.insights.selection import join_station_attributes, select_stations
from gaugehouse.plans.insights.wind import (
    max_wind_speed_deltas,
    wind_series,
    wind_speed_deltas,
)
from gaugehouse.schemas import DATE, FACT_KEY, FACTS, STATION_REQUESTS, STATIONS
from gaugehouse.sources.warehouse import Warehouse


def station_filter(
    spark: SparkSession, data_dir: str, *, station_ids: StationIds = None
) -> DataFrame:
    """Return the stored stations that match the requested IDs (case-sensitive)."""
    return select_stations(Warehouse(spark, data_dir), station_ids).stations


def fact_dim_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join facts to the station dimension to add the station ID and name."""
    warehouse = Warehouse(spark, data_dir)
    return join_station_attributes(
        warehouse.read(FACTS).drop(DATE), warehouse.read(STATIONS), "station_name"
    )


def previous_week_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bounds of the calendar week preceding each request."""
    current_week_start = "date_trunc('week', requested_at)"
    requests_df = (
        Warehouse(spark, data_dir)
        .read(STATION_REQUESTS)
        .select("request_id", "requested_at")
        .distinct()
    )
    return requests_df.selectExpr(
        "*",
        f"{current_week_start} - INTERVAL 7 DAYS AS week_start",
        f"{current_week_start} AS week_end",
    )


def week_range_join(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the input facts for the weekly average. The week bounds are literals, allowing predicate pushdown."""
    return filter_previous_week(Warehouse(spark, data_dir).read(FACTS), as_of).drop(
        DATE
    )


def avg_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's unrounded all-time average temperature, as a baseline for the weekly average."""
    warehouse = Warehouse(spark, data_dir)
    averages_df = (
        warehouse.read(FACTS)
        .groupBy("station_sk")
        .agg(deterministic_mean("temperature").alias("avg_temperature"))
    )
    return join_station_attributes(
        averages_df, warehouse.read(STATIONS), "station_name"
    )


def round_decimal(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return each station's rounded weekly average with the exact sum and count used to compute it."""
    previous_week_df = filter_previous_week(
        Warehouse(spark, data_dir).read(FACTS), as_of
    )
    return previous_week_df.groupBy("station_sk").agg(
        exact_sum("temperature").alias("temperature_sum"),
        F.count("temperature").alias("temperature_readings"),
        rounded_mean("temperature").alias("avg_temperature"),
    )


def trailing_days_filter(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return facts from seven days before `as_of` onwards."""
    return filter_lookback_window(Warehouse(spark, data_dir).read(FACTS), as_of).drop(
        DATE
    )


def not_null_filter(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the input facts for the wind insight: those in the seven-day lookback with a non-null wind speed."""
    return measured(trailing_days_filter(spark, data_dir, as_of=as_of), "wind_speed")


def lag_previous_reading(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return each wind reading in the lookback window with the previous one, which is null for a station's first."""
    return wind_series(trailing_days_filter(spark, data_dir, as_of=as_of)).rows


def decimal_delta(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the signed wind speed deltas from which the wind insight selects the largest."""
    return wind_speed_deltas(trailing_days_filter(spark, data_dir, as_of=as_of)).select(
        *FACT_KEY, "change"
    )


def max_delta_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's all-time largest wind speed delta, as a baseline for the seven-day value."""
    warehouse = Warehouse(spark, data_dir)
    return join_station_attributes(
        max_wind_speed_deltas(warehouse.read(FACTS)),
        warehouse.read(STATIONS),
        "station_name",
    )
