"""Select the stations for a run, then plan, send and record their service requests."""

from collections.abc import Sequence
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.clock import DEFAULT_AS_OF, to_utc
from gaugehouse.functions.text import clean_id, observations_url, station_url
from gaugehouse.functions.times import format_timestamp
from gaugehouse.operators.marks import window_start
from gaugehouse.schemas import (
    WATERMARK,
    SERVICE_REPLIES,
    STATION_REQUESTS,
    STATIONS,
    TableSpec,
)
from gaugehouse.sources.service import (
    FAILED_ATTEMPTS_TYPE,
    OUTCOME_COLUMNS,
    RecordedService,
    RetryPolicy,
    Service,
    fetch,
)
from gaugehouse.sources.warehouse import Warehouse

DEFAULT_BASE_URL = "https://stations.example/"

# Raw station ids: a single id, a list, or a DataFrame with a `raw_id` column. None uses the station requests table.
StationIds = str | Sequence[str] | DataFrame | None

_CALL_COLUMNS = {"call_id": "bigint", "requested_id": "string", "url": "string"}
FETCHED_CALLS = TableSpec(
    "fetched_calls",
    {**_CALL_COLUMNS, **OUTCOME_COLUMNS, "failed_tries": FAILED_ATTEMPTS_TYPE},
)
FAILED_CALLS = TableSpec(
    "failed_calls",
    {
        **_CALL_COLUMNS,
        "attempts": "int",
        "http_status": "int",
        "cause": "string",
        "message": "string",
    },
    warning="Requests failed on every try",
)


def requested_ids(warehouse: Warehouse, station_ids: StationIds = None) -> DataFrame:
    """Return the run's distinct station ids as `requested_id`, trimmed and with blanks dropped."""
    if station_ids is None:
        raw_ids = warehouse.read(STATION_REQUESTS)
    elif isinstance(station_ids, DataFrame):
        raw_ids = station_ids
    else:
        id_list = [station_ids] if isinstance(station_ids, str) else station_ids
        raw_ids = warehouse.spark.createDataFrame(
            pa.table({"raw_id": pa.array(id_list, pa.string())})
        )
    return raw_ids.select(clean_id("raw_id").alias("requested_id")).dropna().distinct()


def with_time_range(watermarks: DataFrame, as_of: datetime) -> DataFrame:
    """Add the time range to fetch after each watermark, formatted as the service expects."""
    bounds = {"range_start": window_start(as_of), "range_end": F.lit(to_utc(as_of))}
    return watermarks.withColumns(
        {name: format_timestamp(bound) for name, bound in bounds.items()}
    )


def plan_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    station_ids: StationIds = None,
    as_of: datetime = DEFAULT_AS_OF,
    base_url: str = DEFAULT_BASE_URL,
) -> DataFrame:
    """Return each requested id's station and observations URLs, and the time range to fetch after its watermark."""
    warehouse = Warehouse(spark, data_dir)
    watermarks = requested_ids(warehouse, station_ids).join(
        warehouse.read(STATIONS), F.expr("requested_id = station_id"), "left"
    )
    return with_time_range(watermarks, as_of).select(
        "requested_id",
        station_url("requested_id", base_url).alias("station_url"),
        observations_url("requested_id", base_url).alias("observations_url"),
        F.isnull(WATERMARK).alias("is_first_load"),
        "range_start",
        "range_end",
    )


def fetch_and_record_calls(
    warehouse: Warehouse,
    calls: DataFrame,
    service: Service,
    policy: RetryPolicy = RetryPolicy(),
    label: str = "",
) -> DataFrame:
    """Execute the calls once and store their outcomes with `record_calls`."""
    return record_calls(warehouse, fetch(calls, service, policy), label)


def record_calls(
    warehouse: Warehouse, responses: DataFrame, label: str = ""
) -> DataFrame:
    """Store and return call outcomes. Calls that never succeeded also go to `failed_calls` with their last error."""
    fetched_calls = warehouse.table(FETCHED_CALLS).append(responses, label)
    last_attempt = F.element_at("failed_tries", -1)
    failed_calls = fetched_calls.where("NOT succeeded").withColumns(
        {"cause": last_attempt["cause"], "message": last_attempt["message"]}
    )
    warehouse.table(FAILED_CALLS).append(failed_calls, label)
    return fetched_calls


def recorded_calls(replies: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Rebuild the calls from recorded replies so they can be resent."""
    calls = replies.groupBy("call_id").agg(F.min("endpoint").alias("endpoint"))
    url = F.concat(F.lit(base_url.rstrip("/")), "endpoint")
    return calls.withColumns(
        {"requested_id": F.expr("split_part(endpoint, '/', 3)"), "url": url}
    )


def fetch_with_retry(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    service: Service | None = None,
    base_url: str = DEFAULT_BASE_URL,
    policy: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Send every recorded call with retries and backoff, and land the responses.

    Replays the recorded replies unless another `service` is given, such as `HttpService()` for `base_url`.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    replies = warehouse.read(SERVICE_REPLIES)
    fetched_calls = fetch_and_record_calls(
        warehouse,
        recorded_calls(replies, base_url),
        service or RecordedService(replies),
        policy,
    )
    return fetched_calls.select("call_id", *OUTCOME_COLUMNS)
