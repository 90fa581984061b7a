"""Temperature sensor fault detection within each station's time series. Null temperatures are skipped."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.clock import micros
from gaugehouse.functions.times import micros_between
from gaugehouse.operators.periods import measured
from gaugehouse.operators.series import Series
from gaugehouse.schemas import FACT_KEY, FACTS, EVENT_TIME
from gaugehouse.sources.warehouse import Warehouse

_LAG_COLUMNS = {"previous_at": EVENT_TIME, "previous_temperature": "temperature"}
_LEAD_COLUMNS = {"next_at": EVENT_TIME, "next_temperature": "temperature"}


def temperature_spikes(
    spark: SparkSession,
    data_dir: str,
    *,
    min_jump: int = 10,
    max_gap: timedelta = timedelta(hours=6)
) -> DataFrame:
    """Return readings more than `min_jump` degrees above both neighbours or below both, each within `max_gap`."""
    series = Series.of(measured(Warehouse(spark, data_dir).read(FACTS), "temperature"))
    delta_above = F.col("temperature") - F.greatest(
        "previous_temperature", "next_temperature"
    )
    delta_below = F.least("previous_temperature", "next_temperature") - F.col(
        "temperature"
    )
    return (
        series.with_neighbours(_LAG_COLUMNS, _LEAD_COLUMNS)
        .rows.where(micros_between("previous_at", EVENT_TIME) <= micros(max_gap))
        .where(micros_between(EVENT_TIME, "next_at") <= micros(max_gap))
        .where(F.greatest(delta_above, delta_below) > min_jump)
        .select(*FACT_KEY, "temperature", "previous_temperature", "next_temperature")
    )


def stuck_sensor_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    min_readings: int = 6,
    min_duration: timedelta = timedelta(hours=12)
) -> DataFrame:
    """Return each station's runs of identical temperatures that reach both `min_readings` and `min_duration`.

    Only repeated values are aggregated, which avoids a second shuffle of healthy series. The first reading of
    each run is added to the count afterwards.
    """
    is_repeat = F.expr("temperature <=> previous_temperature")
    runs = (
        Series.of(measured(Warehouse(spark, data_dir).read(FACTS), "temperature"))
        .with_neighbours({"previous_temperature": "temperature"})
        .with_running("max", {"started_at": F.when(~is_repeat, F.col(EVENT_TIME))})
    )
    return (
        runs.rows.where(is_repeat)
        .groupBy("station_sk", "started_at", "temperature")
        .agg(F.max(EVENT_TIME).alias("ended_at"), (F.count("*") + 1).alias("readings"))
        .where(
            (F.col("readings") >= min_readings)
            & (micros_between("started_at", "ended_at") >= micros(min_duration))
        )
        .select("station_sk", "started_at", "ended_at", "temperature", "readings")
    )
