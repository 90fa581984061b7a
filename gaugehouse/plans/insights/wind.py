"""Wind speed deltas between consecutive readings. Readings with a null wind speed are skipped."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.clock import DEFAULT_AS_OF, LOOKBACK
from gaugehouse.operators.periods import measured, filter_lookback_window
from gaugehouse.operators.series import Series
from gaugehouse.plans.ingest.planning import StationIds
from gaugehouse.plans.insights.selection import join_station_attributes, select_stations
from gaugehouse.schemas import FACTS, EVENT_TIME, STATIONS
from gaugehouse.sources.warehouse import Warehouse


def wind_series(readings: DataFrame) -> Series:
    """Return readings with a non-null wind speed, each with the previous reading's timestamp and speed."""
    series = Series.of(measured(readings, "wind_speed"))
    return series.with_neighbours(
        {"previous_at": EVENT_TIME, "previous_speed": "wind_speed"}
    )


def wind_speed_deltas(readings: DataFrame) -> DataFrame:
    """Return one row per pair of consecutive wind readings, with their exact signed delta as `change`."""
    pairs = wind_series(readings).rows.where("previous_speed IS NOT NULL")
    return pairs.withColumn("change", F.expr("wind_speed - previous_speed"))


def max_wind_speed_deltas(readings: DataFrame) -> DataFrame:
    """Return the maximum signed delta per station with at least two wind readings; negative if speed only fell."""
    return (
        wind_speed_deltas(readings)
        .groupBy("station_sk")
        .agg(F.max("change").alias("max_wind_speed_change"))
    )


def max_wind_speed_change(
    spark: SparkSession,
    data_dir: str,
    *,
    station_ids: StationIds = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Return each requested station's maximum signed delta in the last seven days, e.g. 15.5 for 50, 10, 25.5."""
    selection = select_stations(Warehouse(spark, data_dir), station_ids)
    return join_station_attributes(
        max_wind_speed_deltas(filter_lookback_window(selection.facts, as_of)),
        selection.stations,
        "station_name",
    )


def max_wind_speed_change_all(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return every station's maximum signed wind speed delta in the last seven days."""
    warehouse = Warehouse(spark, data_dir)
    return join_station_attributes(
        max_wind_speed_deltas(filter_lookback_window(warehouse.read(FACTS), as_of)),
        warehouse.read(STATIONS),
        "station_name",
    )


def largest_wind_swing(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return each station's largest delta by magnitude in the last seven days, breaking ties by earliest time."""
    warehouse = Warehouse(spark, data_dir)
    delta_struct_expr = f"""struct(-abs(change) AS smallness, previous_at AS from_at, {EVENT_TIME} AS to_at,
                       previous_speed AS from_speed, wind_speed AS to_speed, change)"""
    deltas = wind_speed_deltas(filter_lookback_window(warehouse.read(FACTS), as_of))
    largest_deltas = (
        deltas.groupBy("station_sk")
        .agg(F.expr(f"min({delta_struct_expr}) AS swing"))
        .select("station_sk", "swing.*")
    )
    return join_station_attributes(
        largest_deltas.drop("smallness"), warehouse.read(STATIONS)
    )


def wind_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's seven-day maximum wind speed delta as of every midnight.

    A delta applies to each report date whose lookback window contains both of its readings. Deltas with the same
    first and last report date are pre-aggregated before being exploded into one row per date.
    """
    warehouse = Warehouse(spark, data_dir)
    first_report_date = F.expr(
        f"date_add(to_date({EVENT_TIME} - INTERVAL 1 MICROSECOND), 1) AS first_report"
    )
    last_report_date = F.expr(
        f"date_add(to_date(previous_at), {LOOKBACK.days}) AS last_report"
    )
    history = (
        wind_speed_deltas(warehouse.read(FACTS))
        .groupBy("station_sk", first_report_date, last_report_date)
        .agg(F.count("*").alias("steps"), F.max("change").alias("change"))
        .where("first_report <= last_report")
        .withColumn("report_date", F.explode(F.sequence("first_report", "last_report")))
        .groupBy("station_sk", "report_date")
        .agg(
            F.sum("steps").alias("steps"),
            F.max("change").alias("max_wind_speed_change"),
        )
    )
    return join_station_attributes(history, warehouse.read(STATIONS))


def high_wind_episodes(
    spark: SparkSession,
    data_dir: str,
    *,
    min_speed: int = 50,
    max_gap: timedelta = timedelta(hours=6),
) -> DataFrame:
    """Sessionize each station's high-wind readings into episodes and report the peak of each.

    An episode ends when the speed drops below `min_speed` or the gap between readings exceeds `max_gap`.
    """
    is_same_episode = (F.col("previous_speed") >= min_speed) & (
        F.col(EVENT_TIME) - F.col("previous_at") <= max_gap
    )
    high_wind_series = (
        wind_series(Warehouse(spark, data_dir).read(FACTS))
        .where(F.col("wind_speed") >= min_speed)
        .with_running(
            "max",
            {"started_at": F.when(is_same_episode, None).otherwise(F.col(EVENT_TIME))},
        )
    )
    return high_wind_series.rows.groupBy("station_sk", "started_at").agg(
        F.max(EVENT_TIME).alias("ended_at"),
        F.count("*").alias("readings"),
        F.max("wind_speed").alias("peak_wind_speed"),
        F.expr(f"min_by({EVENT_TIME}, struct(-wind_speed, {EVENT_TIME})) AS peak_at"),
    )
