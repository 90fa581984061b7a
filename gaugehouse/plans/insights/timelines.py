"""Per-station time series reports: latest values, rolling averages, and hourly resampling."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.clock import DEFAULT_AS_OF, micros
from gaugehouse.functions.numbers import mean_of_hundredths
from gaugehouse.functions.times import micros_between
from gaugehouse.operators.periods import filter_time_range, measured
from gaugehouse.operators.series import Series
from gaugehouse.schemas import FACTS, EVENT_TIME, MEASUREMENTS, STATIONS
from gaugehouse.sources.warehouse import Warehouse


def latest_conditions(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return each station's latest non-null temperature, wind speed and humidity up to `as_of`, with timestamps."""
    warehouse = Warehouse(spark, data_dir)
    agg_exprs = {}
    for name in MEASUREMENTS:
        measured_at = f"IF({name} IS NULL, NULL, {EVENT_TIME})"
        agg_exprs |= {
            name: f"max_by({name}, {measured_at})",
            f"{name}_at": f"max({measured_at})",
        }
    facts = filter_time_range(warehouse.read(FACTS), end=as_of)
    conditions = facts.groupBy("station_sk").agg(
        *(F.expr(expr).alias(name) for name, expr in agg_exprs.items())
    )
    return (
        warehouse.read(STATIONS)
        .join(conditions, "station_sk", "left")
        .select("station_id", *agg_exprs)
    )


def rolling_week_temperature(
    spark: SparkSession, data_dir: str, *, period: timedelta = timedelta(hours=168)
) -> DataFrame:
    """Return the station's trailing average over `period` at each reading, and the reading's deviation from it.

    A sliding window frame would recompute the sum for every row. Instead, each temperature is added to a running
    total at its event time and subtracted just after `period`, so cost per row is independent of the reporting rate.
    """
    add_remove_events_expr = f"""stack(2,
        {EVENT_TIME}, true, int(temperature IS NOT NULL), hundredths,
        timestamp_micros(unix_micros({EVENT_TIME}) + {micros(period) + 1}), false, -1, -hundredths
    ) AS ({EVENT_TIME}, is_reading, count_change, sum_change)"""
    events = (
        Warehouse(spark, data_dir)
        .read(FACTS)
        .withColumn("hundredths", F.expr("bigint(temperature * 100)"))
        .selectExpr("station_sk", "temperature", add_remove_events_expr)
        .where("is_reading OR temperature IS NOT NULL")
    )
    running_totals = Series.of(events, order=(EVENT_TIME, "is_reading")).with_running(
        "sum", {"window_readings": "count_change", "window_sum": "sum_change"}
    )
    return (
        running_totals.rows.where("is_reading")
        .withColumn(
            "rolling_avg",
            mean_of_hundredths(F.col("window_sum"), F.col("window_readings")),
        )
        .selectExpr(
            "station_sk",
            EVENT_TIME,
            "window_readings",
            "rolling_avg",
            "temperature - rolling_avg AS departure",
        )
    )


def hourly_temperature_series(
    spark: SparkSession, data_dir: str, *, max_gap: timedelta = timedelta(hours=6)
) -> DataFrame:
    """Resample each station's temperature to whole UTC hours, linearly interpolating gaps of at most `max_gap`.

    Each reading generates the hours in (previous event time, event time]. Values are never extrapolated.
    """
    series = Series.of(measured(Warehouse(spark, data_dir).read(FACTS), "temperature"))
    pairs = series.with_neighbours(
        {"previous_at": EVENT_TIME, "previous": "temperature"}
    ).rows
    hour_micros = micros(timedelta(hours=1))
    event_micros = F.unix_micros(EVENT_TIME)
    gap_micros = micros_between("previous_at", EVENT_TIME)
    start_micros = F.when(
        gap_micros <= micros(max_gap), F.unix_micros("previous_at") + 1
    ).otherwise(event_micros)
    previous_value = F.col("previous").cast("double")
    current_value = F.col("temperature").cast("double")
    interpolated_value = (
        previous_value
        + (current_value - previous_value)
        * micros_between("previous_at", "hour_at")
        / gap_micros
    )
    is_interpolated = F.col("hour_at") < F.col(EVENT_TIME)
    return (
        pairs.withColumn(
            "first_hour", start_micros + F.pmod(-start_micros, F.lit(hour_micros))
        )
        .where(F.col("first_hour") <= event_micros)
        .withColumn(
            "hour",
            F.explode(F.sequence("first_hour", event_micros, F.lit(hour_micros))),
        )
        .withColumn("hour_at", F.timestamp_micros("hour"))
        .select(
            "station_sk",
            "hour_at",
            F.when(is_interpolated, interpolated_value)
            .otherwise(current_value)
            .alias("temperature"),
            is_interpolated.alias("interpolated"),
        )
    )
