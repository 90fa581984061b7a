"""Table definitions and column limits for the star schema and its input feeds."""

from dataclasses import dataclass


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's schema and storage layout.

    Attributes:
        columns: Mapping of column name to SQL type.
        partition: The date partition column, if any.
        dated_by: The timestamp column whose UTC date populates `partition`. If unset, writers supply the date.
        key: The columns that identify a row. Files are sorted by them.
        must_exist: Whether reading a missing table is an error. Otherwise it reads as empty.
        warning: The message to log whenever rows are written, for tables that record problems.
    """

    name: str
    columns: dict[str, str]
    partition: str | None = None
    dated_by: str | None = None
    key: tuple[str, ...] = ()
    must_exist: bool = False
    warning: str | None = None

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.columns.items()
        )


# Column types and limits of the star schema. Lengths are in code points.
MEASUREMENT_TYPE = "decimal(5,2)"
COORDINATE_TYPE = "decimal(12,8)"
MAX_ID_LENGTH = 100
MAX_TEXT_LENGTH = 500

EVENT_TIME = "observation_timestamp"
DATE = "observation_date"
WATERMARK = "last_observation_at"
FACT_KEY = ("station_sk", EVENT_TIME)
MEASUREMENTS = ("temperature", "wind_speed", "humidity")

READING_COLUMNS = {
    "station_sk": "bigint",
    EVENT_TIME: "timestamp",
    **dict.fromkeys(MEASUREMENTS, MEASUREMENT_TYPE),
}
STATION_ATTRIBUTES = {
    "station_name": "string",
    "station_timezone": "string",
    "latitude": COORDINATE_TYPE,
    "longitude": COORDINATE_TYPE,
}
RESPONSE_ENVELOPE = {
    "response_id": "bigint",
    "requested_id": "string",
    "fetched_at": "timestamp",
}
WARNING_COLUMNS = {
    "run": "int",
    "requested_id": "string",
    "warning": "string",
    "occurrences": "bigint",
}

# Sort keys that define the arrival order of each feed.
RESPONSE_ORDER = ("fetched_at", "response_id")
STAGED_ORDER = ("received_at", "staged_id")
UPDATE_ORDER = ("updated_at", "update_id")

STATIONS = TableSpec(
    "dim_station",
    {
        "station_sk": "bigint",
        "station_id": "string",
        **STATION_ATTRIBUTES,
        WATERMARK: "timestamp",
    },
    key=("station_sk",),
    must_exist=True,
)
FACTS = TableSpec(
    "fact_observation",
    {**READING_COLUMNS, DATE: "date"},
    partition=DATE,
    dated_by=EVENT_TIME,
    key=FACT_KEY,
    must_exist=True,
)

# Feeds have at-least-once delivery, so any row may arrive again as an exact duplicate, including its key.
STATION_REQUESTS = TableSpec(
    "station_requests",
    {"request_id": "bigint", "raw_id": "string", "requested_at": "timestamp"},
    key=("request_id",),
    must_exist=True,
)
STATION_RESPONSES = TableSpec(
    "station_responses",
    {**RESPONSE_ENVELOPE, "body": "string"},
    key=("response_id",),
    must_exist=True,
)
OBSERVATION_RESPONSES = TableSpec(
    "observation_responses",
    {**RESPONSE_ENVELOPE, "body": "string"},
    key=("response_id",),
    must_exist=True,
)
STAGED = TableSpec(
    "staged_observations",
    {
        "staged_id": "bigint",
        "station_sk": "bigint",
        EVENT_TIME: "timestamp",
        **dict.fromkeys(MEASUREMENTS, "decimal(9,2)"),
        "received_at": "timestamp",
    },
    key=("staged_id",),
    must_exist=True,
)
STATION_UPDATES = TableSpec(
    "station_updates",
    {
        "update_id": "bigint",
        "station_sk": "bigint",
        "updated_at": "timestamp",
        "set_fields": "array<string>",
        **STATION_ATTRIBUTES,
        WATERMARK: "timestamp",
    },
    key=("update_id",),
    must_exist=True,
)
SERVICE_REPLIES = TableSpec(
    "service_replies",
    {
        "call_id": "bigint",
        "attempt": "int",
        "endpoint": "string",
        "sent_at": "timestamp",
        "http_status": "int",
        "elapsed_ms": "int",
        "body": "string",
    },
    key=("call_id", "attempt"),
    must_exist=True,
)
SERVICE_EXCHANGES = TableSpec(
    "service_exchanges",
    {
        "exchange_id": "bigint",
        "url": "string",
        "range_start": "string",
        "range_end": "string",
        "attempt": "int",
        "http_status": "int",
        "error": "string",
        "body": "string",
    },
    key=("exchange_id",),
    must_exist=True,
)
