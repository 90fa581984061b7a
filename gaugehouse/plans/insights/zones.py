"""Reports grouped by time zone or by each station's local time."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugehouse.clock import DEFAULT_AS_OF
from gaugehouse.functions.numbers import exact_sum, rounded_mean, rounded_ratio
from gaugehouse.functions.times import timezone_or_utc, resolve_timezone_alias
from gaugehouse.operators.periods import filter_previous_week, filter_lookback_window
from gaugehouse.plans.insights.temperature import last_week_averages
from gaugehouse.plans.insights.wind import max_wind_speed_deltas
from gaugehouse.schemas import DATE, FACTS, EVENT_TIME, STATIONS
from gaugehouse.sources.warehouse import Warehouse


def local_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return extremes and averages per station and local date, using UTC if the time zone is missing or invalid."""
    warehouse = Warehouse(spark, data_dir)
    stations = warehouse.read(STATIONS).withColumn(
        "zone_used", timezone_or_utc("station_timezone")
    )
    local_date = F.to_date(
        F.from_utc_timestamp(EVENT_TIME, resolve_timezone_alias("zone_used"))
    ).alias("local_date")
    return (
        warehouse.read(FACTS)
        .join(stations, "station_sk")
        .groupBy("station_id", local_date, "zone_used")
        .agg(
            F.count("*").alias("readings"),
            F.min("temperature").alias("min_temperature"),
            F.max("temperature").alias("max_temperature"),
            rounded_mean("temperature").alias("avg_temperature"),
            F.max("wind_speed").alias("max_wind_speed"),
            rounded_mean("humidity").alias("avg_humidity"),
        )
    )


def zone_week_rollup(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Aggregate last week's readings by time zone and UTC date, with subtotals and a grand total marked by `level`.

    The cube expands its input fourfold, so facts are pre-aggregated to one row per station and date.
    """
    warehouse = Warehouse(spark, data_dir)
    station_daily_totals = (
        filter_previous_week(warehouse.read(FACTS), as_of)
        .groupBy("station_sk", DATE)
        .agg(
            F.count("*").alias("readings"),
            F.count("temperature").alias("temperatures"),
            exact_sum("temperature").alias("temperature_sum"),
            F.max("wind_speed").alias("max_wind_speed"),
        )
    )
    return (
        station_daily_totals.join(warehouse.read(STATIONS), "station_sk")
        .cube("station_timezone", DATE)
        .agg(
            F.expr("array('zone_day', 'zone', 'day', 'all')[grouping_id()] AS level"),
            F.count_distinct("station_sk").alias("stations"),
            F.sum("readings").alias("readings"),
            rounded_ratio(F.sum("temperature_sum"), F.sum("temperatures")).alias(
                "avg_temperature"
            ),
            F.max("max_wind_speed").alias("max_wind_speed"),
        )
        .select(
            "level",
            "station_timezone",
            DATE,
            "stations",
            "readings",
            "avg_temperature",
            "max_wind_speed",
        )
    )


def top_stations_by_zone(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    top_n: int = 5
) -> DataFrame:
    """Return the `top_n` stations per time zone by highest and lowest average temperature and by maximum wind delta.

    Ties are broken by `station_sk`.
    """
    warehouse = Warehouse(spark, data_dir)
    facts = warehouse.read(FACTS)
    temperature_metrics = last_week_averages(facts, as_of).selectExpr(
        "station_sk",
        "explode(array('warmest', 'coldest')) AS board",
        "avg_temperature AS value",
    )
    wind_metrics = max_wind_speed_deltas(
        filter_lookback_window(facts, as_of)
    ).selectExpr(
        "station_sk", "'wind_change' AS board", "max_wind_speed_change AS value"
    )
    rank_window = Window.partitionBy("board", "station_timezone").orderBy(
        F.expr("IF(board = 'coldest', value, -value)"), "station_sk"
    )
    return (
        temperature_metrics.union(wind_metrics)
        .where("value IS NOT NULL")
        .join(warehouse.read(STATIONS), "station_sk")
        .withColumn("place", F.row_number().over(rank_window))
        # Spark applies this limit in each task before the shuffle, so a large time zone is never shuffled in full.
        .where(F.col("place") <= top_n)
        .select("board", "station_id", "station_timezone", "place", "value")
    )
