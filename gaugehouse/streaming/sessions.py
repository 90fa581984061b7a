"""Sessionization of each station's readings by arrival time."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gaugehouse.clock import micros
from gaugehouse.schemas import TableSpec
from gaugehouse.sources.warehouse import Warehouse
from gaugehouse.streaming.runner import (
    DEFAULT_SLICES,
    deduplicate_deliveries,
    for_each_batch,
    replay,
)
from gaugehouse.streaming.staged_feed import (
    STAGED_FEED,
    delivered_arrivals_spec,
    keyed_arrivals,
)

_SESSION_COLUMNS = {
    "station_sk": "bigint",
    "first_received_at": "timestamp",
    "last_received_at": "timestamp",
    "staged_rows": "bigint",
}
SESSIONS = TableSpec(
    "reporting_sessions",
    {**_SESSION_COLUMNS, "last_date": "date"},
    partition="last_date",
    dated_by="last_received_at",
)
PROCESSED_SESSION_ARRIVALS = delivered_arrivals_spec("reporting_session_arrivals")


def reporting_session_stream(
    warehouse: Warehouse, staged: DataFrame, max_pause: timedelta = timedelta(hours=7)
) -> DataStreamWriter:
    """Group each station's readings into sessions with gaps of at most `max_pause` between arrivals.

    Spark's session windows emit a session only after it closes, and process all of a station's rows in one task.
    This job instead pre-aggregates rows into one interval per station and `max_pause`-sized time bucket, then merges
    them with the stored sessions that end late enough to be affected. Rows may arrive out of order.
    """

    def update_sessions(batch: DataFrame, label: str) -> None:
        arrivals = deduplicate_deliveries(
            warehouse, PROCESSED_SESSION_ARRIVALS, batch, label
        )
        intervals = arrivals.groupBy(
            "station_sk", F.floor(F.unix_micros("received_at") / micros(max_pause))
        ).agg(
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
            F.count("*").alias("staged_rows"),
        )
        table = warehouse.table(SESSIONS)
        min_epoch_day = batch.agg(
            F.unix_date(F.to_date(F.min("received_at") - max_pause))
        ).first()[0]
        existing = table.read().where(
            f"last_date >= date_from_unix_date({min_epoch_day})"
        )
        merged = _merge_sessions(
            existing.select(*_SESSION_COLUMNS).union(
                intervals.select(*_SESSION_COLUMNS)
            ),
            max_pause,
        )
        table.replace_dates(merged, label, emptied=table.dates_of(existing))

    return for_each_batch(
        keyed_arrivals(staged), warehouse, "reporting_sessions", update_sessions
    )


def _merge_sessions(intervals: DataFrame, max_pause: timedelta) -> DataFrame:
    """Merge each station's intervals that overlap or are at most `max_pause` apart.

    The number of intervals per station is bounded by the time range covered.
    """
    window = Window.partitionBy("station_sk").orderBy("first_received_at")
    max_prior_end = F.max("last_received_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "session",
            F.count_if(F.col("first_received_at") - max_prior_end > max_pause).over(
                window
            ),
        )
        .groupBy("station_sk", "session")
        .agg(
            F.min("first_received_at").alias("first_received_at"),
            F.max("last_received_at").alias("last_received_at"),
            F.sum("staged_rows").alias("staged_rows"),
        )
    )


def stream_reporting_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    slices: int = DEFAULT_SLICES,
) -> DataFrame:
    """Track each station's reporting sessions to detect when it stops sending data.

    Replays the staged readings through `reporting_session_stream` and returns all sessions, including open ones.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    replay(
        warehouse,
        "reporting_sessions",
        [STAGED_FEED],
        partial(reporting_session_stream, warehouse),
        slices,
    )
    return warehouse.read(SESSIONS).select(*_SESSION_COLUMNS)
