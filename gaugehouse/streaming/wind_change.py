"""Maximum wind speed change per station, updated incrementally from staged readings that may arrive out of order."""

from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gaugehouse.clock import DEFAULT_AS_OF
from gaugehouse.operators.periods import filter_lookback_window
from gaugehouse.plans.insights.wind import wind_series
from gaugehouse.schemas import DATE, FACTS, EVENT_TIME, MEASUREMENT_TYPE, TableSpec
from gaugehouse.sources.warehouse import Warehouse
from gaugehouse.streaming.runner import DEFAULT_SLICES, for_each_batch, replay
from gaugehouse.streaming.staged_feed import STAGED_FEED, record_new_readings

PROCESSED_WIND_READINGS = replace(FACTS, name="wind_change_readings", must_exist=False)
_WIND_METRIC_COLUMNS = {
    "wind_readings": "bigint",
    "max_wind_speed_change": "decimal(6,2)",
}
DAILY_WIND_STATS = TableSpec(
    "wind_change_days",
    {
        "station_sk": "bigint",
        DATE: "date",
        "opening": MEASUREMENT_TYPE,
        "closing": MEASUREMENT_TYPE,
        **_WIND_METRIC_COLUMNS,
    },
    partition=DATE,
    key=("station_sk",),
)
WIND_CHANGES = TableSpec(
    "wind_changes", {"station_sk": "bigint", **_WIND_METRIC_COLUMNS}
)


def wind_change_stream(
    warehouse: Warehouse, staged: DataFrame, as_of: datetime = DEFAULT_AS_OF
) -> DataStreamWriter:
    """Maintain each station's maximum wind speed change since seven days before `as_of`, allowing out-of-order data.

    A late reading splits one change into two, so the maximum can decrease and a running max would be wrong. Instead,
    the first speed, last speed and maximum change are stored per station and day. Each batch recomputes the affected
    days, and the result is rolled up from the daily stats. The window does not slide: processed readings never expire.
    """

    def update_wind_changes(batch: DataFrame, label: str) -> None:
        daily_table = warehouse.table(DAILY_WIND_STATS)
        affected = record_new_readings(
            warehouse, PROCESSED_WIND_READINGS, batch, label
        ).where("wind_speed IS NOT NULL")
        dates = daily_table.dates_of(affected)
        affected = affected.select("station_sk", DATE).distinct()
        readings = (
            warehouse.table(PROCESSED_WIND_READINGS)
            .read(dates)
            .join(affected, affected.columns, "left_semi")
        )
        unchanged = daily_table.read(dates).join(
            affected, affected.columns, "left_anti"
        )
        daily_table.replace_dates(
            unchanged.unionByName(_aggregate_daily_wind(readings)), label
        )
        warehouse.table(WIND_CHANGES).overwrite(
            _roll_up_daily_wind(daily_table.read()), label
        )

    return for_each_batch(
        filter_lookback_window(staged, as_of),
        warehouse,
        "wind_change",
        update_wind_changes,
    )


def stream_max_wind_speed_change(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    slices: int = DEFAULT_SLICES,
) -> DataFrame:
    """Incrementally update each station's maximum wind speed change as readings arrive out of order.

    Replays the staged readings through `wind_change_stream` and returns the stations with at least two wind readings.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    replay(
        warehouse,
        "wind_change",
        [STAGED_FEED],
        partial(wind_change_stream, warehouse, as_of=as_of),
        slices,
    )
    return warehouse.read(WIND_CHANGES).where("wind_readings >= 2")


def _aggregate_daily_wind(readings: DataFrame) -> DataFrame:
    """Compute the first and last wind speed, reading count and maximum intraday change per station and day."""
    intraday_change = f"IF(to_date(previous_at) = to_date({EVENT_TIME}), wind_speed - previous_speed, NULL)"
    return (
        wind_series(readings)
        .rows.groupBy("station_sk", F.to_date(EVENT_TIME).alias(DATE))
        .agg(
            F.min_by("wind_speed", EVENT_TIME).alias("opening"),
            F.max_by("wind_speed", EVENT_TIME).alias("closing"),
            F.count("*").alias("wind_readings"),
            F.max(F.expr(intraday_change)).alias("max_wind_speed_change"),
        )
    )


def _roll_up_daily_wind(daily_stats: DataFrame) -> DataFrame:
    """Compute each station's total reading count and maximum change, including changes across day boundaries."""
    cross_day_change = F.col("opening") - F.lag("closing").over(
        Window.partitionBy("station_sk").orderBy(DATE)
    )
    return (
        daily_stats.withColumn(
            "step", F.greatest("max_wind_speed_change", cross_day_change)
        )
        .groupBy("station_sk")
        .agg(
            F.sum("wind_readings").alias("wind_readings"),
            F.max("step").alias("max_wind_speed_change"),
        )
    )
