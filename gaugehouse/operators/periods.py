"""Time filters on readings that also enable date partition pruning on stored tables."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugehouse.clock import to_utc, lookback_start, previous_week_bounds
from gaugehouse.schemas import DATE, EVENT_TIME


def filter_time_range(
    readings: DataFrame, start: datetime | None = None, end: datetime | None = None
) -> DataFrame:
    """Return the readings from `start` to `end`, inclusive. Either bound may be omitted."""
    for bound, comparison in ((start, ">="), (end, "<=")):
        if bound:
            readings = readings.where(
                f"{EVENT_TIME} {comparison} TIMESTAMP '{to_utc(bound)}'"
            )
            if DATE in readings.columns:
                readings = readings.where(
                    f"{DATE} {comparison} DATE '{to_utc(bound).date()}'"
                )
    return readings


def filter_previous_week(readings: DataFrame, as_of: datetime) -> DataFrame:
    """Return the previous calendar week's readings, from Monday 00:00 to the next Monday 00:00, inclusive."""
    return filter_time_range(readings, *previous_week_bounds(as_of))


def filter_lookback_window(readings: DataFrame, as_of: datetime) -> DataFrame:
    """Return the readings from seven days before `as_of` onwards, including any after `as_of`."""
    return filter_time_range(readings, lookback_start(as_of))


def measured(readings: DataFrame, measurement: str) -> DataFrame:
    """Select the station key, event time and `measurement` from readings where that measurement is not null."""
    return readings.where(F.isnotnull(measurement)).select(
        "station_sk", EVENT_TIME, measurement
    )
