"""Ingestion jobs that fetch their input from the service instead of reading landed responses."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.clock import DEFAULT_AS_OF, to_utc
from gaugehouse.functions.text import observations_url, range_query, station_url
from gaugehouse.operators.merge import assign_surrogate_keys, latest_per_key
from gaugehouse.operators.station_documents import parse_distinct_stations
from gaugehouse.plans.ingest.planning import (
    DEFAULT_BASE_URL,
    StationIds,
    fetch_and_record_calls,
    requested_ids,
    with_time_range,
)
from gaugehouse.plans.ingest.runs import ingest, with_insights
from gaugehouse.schemas import (
    OBSERVATION_RESPONSES,
    SERVICE_EXCHANGES,
    SERVICE_REPLIES,
    STATION_RESPONSES,
    STATIONS,
    TableSpec,
)
from gaugehouse.sources.service import (
    FAILED_ATTEMPT_COLUMNS,
    HttpService,
    RecordedService,
    Service,
)
from gaugehouse.sources.warehouse import Warehouse

FAILED_ATTEMPTS = TableSpec(
    "failed_tries",
    {
        "requested_id": "string",
        "resource": "string",
        **FAILED_ATTEMPT_COLUMNS,
        "recovered": "boolean",
        "run": "int",
    },
)

# A call id is the poll time in epoch seconds, followed by this many bits that number the calls within the poll.
_CALL_NUMBER_BITS = 31


def resolve_as_of(base_url: str | None, as_of: datetime | None) -> datetime:
    """Return `as_of` in UTC, defaulting to now for a live service and to `DEFAULT_AS_OF` for a recorded one."""
    return to_utc(as_of or (datetime.now(UTC) if base_url else DEFAULT_AS_OF))


def service_at(warehouse: Warehouse, base_url: str | None) -> Service:
    """Return the live service if `base_url` is set, else a replay of recorded exchanges keyed by URL and time range."""
    if base_url:
        http_service = HttpService.from_settings(warehouse.spark)
        http_service.check_available(base_url)
        return http_service
    exchanges = warehouse.read(SERVICE_EXCHANGES).withColumn(
        "call", F.array("url", "range_start", "range_end")
    )
    return RecordedService(exchanges, key="call", order="exchange_id")


def replay_service_as_of(warehouse: Warehouse, as_of: datetime) -> Service:
    """Return a service that replays each endpoint's latest call up to `as_of`, ignoring the requested time range."""
    replies = warehouse.read(SERVICE_REPLIES)
    sent_calls = replies.where(F.col("sent_at") <= to_utc(as_of)).select(
        "endpoint", "sent_at", "call_id"
    )
    latest_calls = latest_per_key(sent_calls, ["endpoint"], ["sent_at", "call_id"])
    return RecordedService(
        replies.join(latest_calls, ["endpoint", "call_id"], "left_semi"), key="endpoint"
    )


def request_key_columns(endpoint_url: Column, with_range: bool = False) -> list[Column]:
    """Build the columns that identify a request: the full `url`, and `call`, an array of URL and range bounds."""
    bounds = [
        F.col(name) if with_range else F.lit(None).cast("string")
        for name in ("range_start", "range_end")
    ]
    url = F.concat(endpoint_url, range_query(*bounds)) if with_range else endpoint_url
    return [url.alias("url"), F.array(endpoint_url, *bounds).alias("call")]


class ServiceClient:
    """Fetches the station and observation responses for a run. Call each method once per run.

    A call that exhausts its retries yields a response with no body. Runs must be at least one second apart. With a
    `label`, a rerun does not resend requests that already have a response.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        service: Service,
        base_url: str,
        as_of: datetime,
        label: str = "",
    ):
        self.warehouse = warehouse
        self.service = service
        self.base_url = base_url
        self.label = label
        self.as_of = to_utc(as_of)

    def stations(self, ids: DataFrame) -> DataFrame:
        """Fetch the station document for each `requested_id`."""
        return self._call(
            STATION_RESPONSES, ids, station_url("requested_id"), with_range=False
        )

    def observations(self, watermarks: DataFrame) -> DataFrame:
        """Fetch the readings for each `requested_id` since its watermark."""
        requests = with_time_range(watermarks, self.as_of)
        return self._call(
            OBSERVATION_RESPONSES,
            requests,
            observations_url("requested_id"),
            with_range=True,
        )

    def _call(
        self, spec: TableSpec, requests: DataFrame, endpoint: Column, with_range: bool
    ) -> DataFrame:
        key_columns = request_key_columns(
            F.concat(F.lit(self.base_url.rstrip("/")), endpoint), with_range
        )
        calls = requests.select(
            F.expr("bigint(NULL) AS call_id"),
            "requested_id",
            endpoint.alias("endpoint"),
            *key_columns,
        )
        id_offset = int(self.as_of.timestamp()) << _CALL_NUMBER_BITS | with_range << (
            _CALL_NUMBER_BITS - 1
        )
        calls = assign_surrogate_keys(calls, "call_id", "requested_id", id_offset)
        responses = fetch_and_record_calls(
            self.warehouse,
            calls,
            self.service,
            label=self.label and f"{self.label}_{spec.name}",
        )
        return responses.withColumns(
            {"response_id": F.col("call_id"), "fetched_at": F.lit(self.as_of)}
        )


def poll(
    warehouse: Warehouse,
    ids: DataFrame,
    service: Service,
    base_url: str,
    as_of: datetime,
    label: str = "",
) -> DataFrame:
    """Fetch, land and load the station document and new readings for each id, and return the `ingest` outcomes.

    A call that exhausts its retries fails its station, just like an unparseable response.
    """
    client = ServiceClient(warehouse, service, base_url, as_of, label)

    def land_observations(station_keys: DataFrame) -> DataFrame:
        return warehouse.table(OBSERVATION_RESPONSES).append(
            client.observations(station_keys), label
        )

    station_responses = warehouse.table(STATION_RESPONSES).append(
        client.stations(ids), label
    )
    return ingest(warehouse, ids, station_responses, land_observations, as_of, label)


def fetch_and_report(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    station_ids: StationIds = None,
    as_of: datetime | None = None,
    base_url: str | None = None,
    service: Service | None = None,
) -> DataFrame:
    """Fetch each requested station and its new readings from the service at `base_url`, load them, and report.

    With `base_url`, `as_of` defaults to now and the job fails before writing anything if the service is down.
    Without it, the job runs offline against the recorded exchanges or the given `service`.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    as_of = resolve_as_of(base_url, as_of)
    ids = requested_ids(warehouse, station_ids)
    service = service or service_at(warehouse, base_url)
    outcomes = poll(warehouse, ids, service, base_url or DEFAULT_BASE_URL, as_of)
    return with_insights(warehouse, outcomes, station_ids, as_of)


def fetch_failure_causes(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    station_ids: StationIds = None,
    as_of: datetime | None = None,
    base_url: str | None = None,
) -> DataFrame:
    """Make the same calls as `fetch_and_report` without loading anything, and return each failed attempt's cause.

    The cause is `http`, `timeout`, `dns`, `tls`, `connection` or `unknown`. An attempt is `recovered` if a retry of
    the same call succeeded. The `failed_tries` table keeps the failed attempts and error messages of all runs.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    service = service_at(warehouse, base_url)
    client = ServiceClient(
        warehouse, service, base_url or DEFAULT_BASE_URL, resolve_as_of(base_url, as_of)
    )
    station_calls = client.stations(requested_ids(warehouse, station_ids))
    # Readings are fetched by requested id, but the watermark is looked up by the station id in the document.
    resolved_ids = (
        parse_distinct_stations(station_calls)
        .where("reason IS NULL")
        .select("requested_id", "station_id")
    )
    observation_calls = client.observations(
        resolved_ids.join(warehouse.read(STATIONS), "station_id", "left")
    )
    calls = station_calls.withColumn("resource", F.lit("station")).union(
        observation_calls.withColumn("resource", F.lit("observations"))
    )
    failed_attempts = calls.select(
        "requested_id",
        "resource",
        F.inline("failed_tries"),
        F.col("succeeded").alias("recovered"),
    )
    return (
        warehouse.table(FAILED_ATTEMPTS)
        .append_run(failed_attempts)
        .drop("message", "run")
    )
