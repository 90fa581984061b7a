"""Streaming ingestion of observation and station responses as they land."""

from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gaugehouse.clock import DEFAULT_AS_OF, lookback_start
from gaugehouse.operators.merge import latest_per_key
from gaugehouse.operators.observation_documents import (
    accepted_readings,
    parse_observations,
)
from gaugehouse.operators.station_documents import (
    parse_distinct_stations,
    filter_valid_stations,
)
from gaugehouse.operators.succession import resolve_unblocked_windows
from gaugehouse.plans.ingest.observations import (
    advance_marks,
    station_key_lookup,
    quarantine_rejected_observations,
)
from gaugehouse.plans.ingest.stations import (
    quarantine_rejected_stations,
    upsert_stations,
)
from gaugehouse.schemas import (
    FACTS,
    EVENT_TIME,
    OBSERVATION_RESPONSES,
    READING_COLUMNS,
    RESPONSE_ENVELOPE,
    RESPONSE_ORDER,
    STATION_ATTRIBUTES,
    STATION_RESPONSES,
    STATIONS,
    TableSpec,
)
from gaugehouse.session import run_concurrently, materialize, spread
from gaugehouse.sources.warehouse import Warehouse
from gaugehouse.streaming.runner import (
    DEFAULT_SLICES,
    Feed,
    for_each_batch,
    read_feed,
    replay,
    run_at_interval,
)

# Stream state: the latest document per station, since the dimension does not record the source of its attributes.
LATEST_DOCUMENTS = TableSpec(
    "newest_station_documents",
    {**RESPONSE_ENVELOPE, "station_id": "string", **STATION_ATTRIBUTES},
)


def ingest_stream(
    warehouse: Warehouse,
    responses: DataFrame,
    as_of: datetime = DEFAULT_AS_OF,
    name: str = "ingest",
) -> DataStreamWriter:
    """Load observation responses that arrive in fetch order, each from its station's current watermark.

    The watermark advances after every response, even within a batch, so batch boundaries do not affect the result.
    Event time has no upper bound, because a response is never reprocessed. `as_of` only sets the start for stations
    without a watermark. Progress is checkpointed under `name`, so each source needs a unique name.
    """

    def process_batch(batch_df: DataFrame, label: str) -> None:
        new_readings, _ = run_concurrently(
            warehouse.spark,
            lambda: materialize(
                _filter_by_running_watermark(batch_df, warehouse.read(STATIONS), as_of)
            ),
            lambda: quarantine_rejected_observations(warehouse, batch_df, label),
        )
        warehouse.table(FACTS).append_missing(new_readings, label)
        advance_marks(warehouse, new_readings, label)

    return for_each_batch(
        responses,
        warehouse,
        name,
        process_batch,
        lambda df: parse_observations(spread(df)),
    )


def _filter_by_running_watermark(
    parsed_df: DataFrame, stations: DataFrame, as_of: datetime
) -> DataFrame:
    """Return each accepted response's readings that are newer than the watermark set by earlier responses."""
    response_summaries = (
        parsed_df.where("accepted")
        .select(
            "requested_id",
            *RESPONSE_ORDER,
            F.array_max(f"readings.{EVENT_TIME}").alias("newest_at"),
        )
        .join(station_key_lookup(stations), "requested_id")
        .drop("requested_id")
    )
    windows = resolve_unblocked_windows(response_summaries, lookback_start(as_of))
    readings = accepted_readings(parsed_df.join(windows, "response_id"))
    return readings.where(f"{EVENT_TIME} >= window_start").select(*READING_COLUMNS)


def station_upsert_stream(
    warehouse: Warehouse, responses: DataFrame
) -> DataStreamWriter:
    """Upsert station documents that may arrive out of order. An older document never overwrites a newer one."""

    def process_batch(batch_df: DataFrame, label: str) -> None:
        state_table = warehouse.table(LATEST_DOCUMENTS)
        candidates = state_table.read().unionByName(filter_valid_stations(batch_df))
        latest_df, _ = run_concurrently(
            warehouse.spark,
            lambda: state_table.overwrite(
                latest_per_key(candidates, ["station_id"], RESPONSE_ORDER), label
            ),
            lambda: quarantine_rejected_stations(warehouse, batch_df, label),
        )
        upsert_stations(
            warehouse, latest_df.join(batch_df, "response_id", "left_semi"), label
        )

    return for_each_batch(
        responses,
        warehouse,
        "station_upsert",
        process_batch,
        lambda df: parse_distinct_stations(spread(df)),
    )


def ingest_forever(
    spark: SparkSession,
    data_dir: str,
    *,
    landing_dir: str,
    output_dir: str | None = None,
    as_of: datetime | None = None,
    interval: timedelta = timedelta(minutes=1),
    max_batch_bytes: int = 16 << 30,
) -> DataFrame:
    """Load observation responses as their Parquet files appear in `landing_dir`, until the query is stopped.

    A backlog is processed in batches of `max_batch_bytes`, in file arrival order. `as_of` defaults to the job's
    start time. Returns the station dimension with its updated watermarks.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    responses = read_feed(spark, OBSERVATION_RESPONSES, landing_dir, max_batch_bytes)
    run_at_interval(
        ingest_stream(warehouse, responses, as_of or datetime.now(UTC), name="landing"),
        interval,
    )
    return warehouse.read(STATIONS)


def stream_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    slices: int = DEFAULT_SLICES,
) -> DataFrame:
    """Load observation responses as a stream, each from its station's watermark, exactly once across restarts.

    Replays the landed observation responses through `ingest_stream` and returns all facts it has appended.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    feed = Feed(OBSERVATION_RESPONSES, "fetched_at")
    replay(
        warehouse,
        "ingest",
        [feed],
        partial(ingest_stream, warehouse, as_of=as_of),
        slices,
    )
    return warehouse.table(FACTS).written_by("ingest").select(*READING_COLUMNS)


def stream_station_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    slices: int = DEFAULT_SLICES,
) -> DataFrame:
    """Upsert a stream of station documents into the station dimension.

    Replays the landed station documents through `station_upsert_stream` and returns the final dimension.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    feed = Feed(STATION_RESPONSES, "fetched_at")
    replay(
        warehouse,
        "station_upsert",
        [feed],
        partial(station_upsert_stream, warehouse),
        slices,
    )
    return warehouse.read(STATIONS)
