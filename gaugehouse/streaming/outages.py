"""Monitor the station service's failure rate over sliding windows."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gaugehouse.functions.text import endpoint_resource_type
from gaugehouse.schemas import SERVICE_REPLIES, TableSpec
from gaugehouse.sources.http import FAILURE_STATUSES
from gaugehouse.sources.warehouse import Warehouse
from gaugehouse.streaming.runner import (
    DEFAULT_SLICES,
    Feed,
    deduplicate_deliveries,
    for_each_batch,
    replay,
)

FAILURE_WINDOWS = TableSpec(
    "fetch_failure_windows",
    {
        "window_start": "timestamp",
        "resource": "string",
        "tries": "bigint",
        "failures": "bigint",
        "alert": "boolean",
        "window_date": "date",
    },
    partition="window_date",
    dated_by="window_start",
    key=("window_start", "resource"),
)
PROCESSED_ATTEMPTS = TableSpec(
    "fetch_failure_tries",
    {
        "resource": "string",
        **{
            name: SERVICE_REPLIES.columns[name]
            for name in ("sent_at", "call_id", "attempt", "http_status")
        },
        "sent_date": "date",
    },
    partition="sent_date",
    dated_by="sent_at",
    key=("resource", "sent_at", "call_id", "attempt"),
)


def failure_alert_stream(
    warehouse: Warehouse,
    replies: DataFrame,
    length: str = "1 hour",
    step: str = "15 minutes",
) -> DataStreamWriter:
    """Count attempts and failures per resource in sliding windows, alerting when the failure rate exceeds 50%.

    Windows are written on every update, so ongoing outages are visible. Late-arriving attempts are never dropped.
    """
    is_failure = F.isnull("http_status") | F.col("http_status").between(
        FAILURE_STATUSES[0], FAILURE_STATUSES[-1]
    )
    attempts = replies.select(
        "sent_at",
        "call_id",
        "attempt",
        endpoint_resource_type("endpoint").alias("resource"),
        "http_status",
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        new_counts = (
            deduplicate_deliveries(warehouse, PROCESSED_ATTEMPTS, batch_df, label)
            .groupBy(F.window("sent_at", length, step), "resource")
            .agg(F.count("*").alias("tries"), F.count_if(is_failure).alias("failures"))
            .selectExpr("window.start AS window_start", "resource", "tries", "failures")
        )
        table = warehouse.table(FAILURE_WINDOWS)
        windows = (
            table.read(table.dates_of(new_counts))
            .select(new_counts.columns)
            .union(new_counts)
            .groupBy(*FAILURE_WINDOWS.key)
        )
        totals = windows.agg(
            F.sum("tries").alias("tries"), F.sum("failures").alias("failures")
        )
        table.replace_dates(
            totals.withColumn("alert", F.expr("2 * failures > tries")), label
        )

    return for_each_batch(attempts, warehouse, "failure_alerts", process_batch)


def stream_fetch_failure_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    slices: int = DEFAULT_SLICES
) -> DataFrame:
    """Monitor the service's failure rate over sliding windows and alert on outages.

    Replays the service's replies through `failure_alert_stream` and returns all windows, including open ones.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    feed = Feed(SERVICE_REPLIES, "sent_at").without("body")
    replay(
        warehouse,
        "failure_alerts",
        [feed],
        partial(failure_alert_stream, warehouse),
        slices,
    )
    return warehouse.read(FAILURE_WINDOWS).drop("window_date")
