"""Poll the service periodically, fetching each station incrementally from its watermark."""

import logging
import time
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gaugehouse.plans.ingest.live import (
    resolve_as_of,
    poll,
    replay_service_as_of,
    service_at,
)
from gaugehouse.plans.ingest.planning import DEFAULT_BASE_URL, StationIds, requested_ids
from gaugehouse.schemas import WATERMARK, STATIONS, TableSpec
from gaugehouse.sources.service import ServiceUnavailableError
from gaugehouse.sources.warehouse import Warehouse
from gaugehouse.streaming.runner import (
    run_available_now,
    for_each_batch,
    run_at_interval,
)

log = logging.getLogger(__name__)

LIVE_INTERVAL = timedelta(minutes=15)
REPLAY_INTERVAL = timedelta(hours=12)
REPLAY_POLLS = 2

POLL_LOG = TableSpec(
    "poll_log",
    {
        "polled_at": "timestamp",
        "requested_id": "string",
        "status": "string",
        "station_id": "string",
        "loaded_rows": "bigint",
        WATERMARK: "timestamp",
    },
)


def polling_stream(
    warehouse: Warehouse,
    base_url: str | None,
    station_ids: StationIds = None,
    as_of: datetime | None = None,
) -> DataStreamWriter:
    """Fetch, land and load all requested stations once per trigger, logging each one's outcome and new watermark.

    The stream's source only triggers the polls. Each poll re-reads the requested ids and, unless `as_of` is set, the
    current time. A poll retried after a failure does not resend requests whose responses have landed. Polls are
    skipped while the service is down; the next one catches up from the watermarks.
    """

    def process_batch(batch_df: DataFrame, label: str) -> None:
        poll_time = resolve_as_of(base_url, as_of)
        try:
            service = (
                service_at(warehouse, base_url)
                if base_url
                else replay_service_as_of(warehouse, poll_time)
            )
        except ServiceUnavailableError as error:
            log.warning("Skipping the poll of %s: %s", poll_time, error)
            return
        ids = requested_ids(warehouse, station_ids)
        outcomes = poll(
            warehouse, ids, service, base_url or DEFAULT_BASE_URL, poll_time, label
        )
        with_watermarks = outcomes.join(warehouse.read(STATIONS), "station_id", "left")
        warehouse.table(POLL_LOG).append(
            with_watermarks.withColumn("polled_at", F.lit(poll_time)), label
        )

    ticks = (
        warehouse.spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    return for_each_batch(ticks, warehouse, "poll", process_batch)


def stream_poll_service(
    spark: SparkSession,
    data_dir: str,
    *,
    base_url: str | None = None,
    output_dir: str | None = None,
    station_ids: StationIds = None,
    polls: int | None = None,
    interval: timedelta | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Poll the service at `base_url` for all requested stations until stopped, then return the poll log.

    Live polls use the current time and run `interval` apart (default 15 minutes); `polls` limits how many are run.
    Without `base_url`, recorded replies are replayed on a simulated clock: by default two polls 12 hours apart,
    ending at `as_of`. Simulated polls at or before the latest logged poll are skipped.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    if not base_url:
        for remaining_polls in reversed(
            range(REPLAY_POLLS if polls is None else polls)
        ):
            poll_time = resolve_as_of(None, as_of) - remaining_polls * (
                interval or REPLAY_INTERVAL
            )
            if (
                warehouse.read(POLL_LOG)
                .where(F.col("polled_at") >= poll_time)
                .isEmpty()
            ):
                run_available_now(
                    polling_stream(warehouse, None, station_ids, poll_time)
                )
    elif polls is None:
        run_at_interval(
            polling_stream(warehouse, base_url, station_ids), interval or LIVE_INTERVAL
        )
    else:
        for poll_index in range(polls):
            time.sleep((interval or LIVE_INTERVAL).total_seconds() if poll_index else 0)
            run_available_now(polling_stream(warehouse, base_url, station_ids))
    return warehouse.read(POLL_LOG)
