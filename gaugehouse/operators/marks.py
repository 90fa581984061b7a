"""Per-station watermarks: the latest loaded event time, from which the next incremental load resumes.

These are stored in a column of the station dimension and are not Structured Streaming watermarks. A streaming
watermark is shared by all keys, so a fast station would cause a slow station's readings to be treated as late data.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugehouse.clock import WATERMARK_INCREMENT, lookback_start, micros
from gaugehouse.schemas import EVENT_TIME, WATERMARK


def after_mark(watermark_column: str = WATERMARK) -> Column:
    """Return the first timestamp to request when resuming from a watermark, or null if there is no watermark."""
    return F.expr(
        f"{watermark_column} + INTERVAL {micros(WATERMARK_INCREMENT)} MICROSECONDS"
    )


def window_start(as_of: datetime) -> Column:
    """Return the next load's start: one second after the watermark, however old, or else seven days before `as_of`."""
    return F.coalesce(after_mark(), F.lit(lookback_start(as_of)))


def latest_reading_keys(readings: DataFrame) -> DataFrame:
    """Return the key of each station's latest reading."""
    return readings.groupBy("station_sk").agg(F.max(EVENT_TIME).alias(EVENT_TIME))


def advance_watermarks(stations: DataFrame, readings: DataFrame) -> DataFrame:
    """Advance each station's watermark to its latest reading. Watermarks never move backwards."""
    latest = latest_reading_keys(readings).withColumnRenamed(EVENT_TIME, "_newest")
    return (
        stations.join(latest, "station_sk", "left")
        .withColumn(WATERMARK, F.greatest(WATERMARK, "_newest"))
        .drop("_newest")
    )


def get_watermark_updates(stations: DataFrame, readings: DataFrame) -> DataFrame:
    """Like `advance_watermarks`, but return only the stations whose watermark changes."""
    stale = stations.join(latest_reading_keys(readings), "station_sk").where(
        f"{WATERMARK} IS NULL OR {WATERMARK} < {EVENT_TIME}"
    )
    return stale.withColumn(WATERMARK, F.col(EVENT_TIME)).drop(EVENT_TIME)
