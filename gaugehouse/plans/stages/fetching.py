"""Stages that build requests from raw station IDs and fetch the service's responses."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.clock import DEFAULT_AS_OF, to_utc, lookback_start
from gaugehouse.functions.text import clean_id, observations_url, station_url
from gaugehouse.operators.marks import after_mark, window_start
from gaugehouse.plans.ingest.live import replay_service_as_of
from gaugehouse.plans.ingest.planning import (
    DEFAULT_BASE_URL,
    StationIds,
    plan_requests,
    requested_ids,
    with_time_range,
)
from gaugehouse.schemas import WATERMARK, STATION_REQUESTS, STATIONS
from gaugehouse.session import materialize
from gaugehouse.sources.service import fetch
from gaugehouse.sources.warehouse import Warehouse


def station_id_strip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's raw and cleaned station ID. A null cleaned ID means the request is dropped."""
    requests_df = (
        Warehouse(spark, data_dir)
        .read(STATION_REQUESTS)
        .select("request_id", "raw_id")
        .distinct()
    )
    return requests_df.withColumn("requested_id", clean_id("raw_id"))


def request_url(
    spark: SparkSession, data_dir: str, *, base_url: str = DEFAULT_BASE_URL
) -> DataFrame:
    """Return the URLs that a run requests, one row per requested ID and resource."""
    url_cols = [
        F.col("station_url").alias("station"),
        F.col("observations_url").alias("observations"),
    ]
    return plan_requests(spark, data_dir, base_url=base_url).unpivot(
        "requested_id", url_cols, "resource", "url"
    )


def interval_shift(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return both candidate start times for a station's next load: just after its watermark, and seven days back."""
    start_cols = {
        "after_mark": after_mark(),
        "lookback_start": F.lit(lookback_start(as_of)),
    }
    return (
        Warehouse(spark, data_dir)
        .read(STATIONS)
        .select("station_sk", WATERMARK)
        .withColumns(start_cols)
    )


def fetch_window(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return each stored station's next load window. The window is empty if the watermark is after `as_of`."""
    bounds = window_start(as_of).alias("window_start"), F.lit(to_utc(as_of)).alias(
        "window_end"
    )
    return Warehouse(spark, data_dir).read(STATIONS).select("station_sk", *bounds)


def iso_timestamp_format(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return each stored station's next load window as the ISO 8601 strings sent to the service."""
    ranges_df = with_time_range(Warehouse(spark, data_dir).read(STATIONS), as_of)
    return ranges_df.select("station_sk", "range_start", "range_end")


def partitioned_fetch(
    spark: SparkSession,
    data_dir: str,
    *,
    station_ids: StationIds = None,
    as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Fetch both endpoints for each requested ID from the replay service and return the responses after retries."""
    warehouse = Warehouse(spark, data_dir)
    endpoints = F.explode(
        F.array(station_url("requested_id"), observations_url("requested_id"))
    )
    requests_df = requested_ids(warehouse, station_ids).withColumn(
        "endpoint", endpoints
    )
    return materialize(
        fetch(requests_df, replay_service_as_of(warehouse, as_of)).drop("failed_tries")
    )
