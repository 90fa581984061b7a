"""Detection of load requests with no landed response within the timeout."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gaugehouse.functions.text import clean_id
from gaugehouse.operators.series import Series
from gaugehouse.schemas import OBSERVATION_RESPONSES, STATION_REQUESTS, TableSpec
from gaugehouse.sources.warehouse import Warehouse
from gaugehouse.streaming.runner import DEFAULT_SLICES, Feed, for_each_batch, replay

RESPONSE_TIMES = TableSpec(
    "response_times",
    {"requested_id": "string", "event_at": "timestamp", "event_date": "date"},
    partition="event_date",
    dated_by="event_at",
)
REQUEST_OUTCOMES = TableSpec(
    "request_outcomes",
    {
        "request_id": "bigint",
        **RESPONSE_TIMES.columns,
        "answered_at": "timestamp",
        "reschedule": "boolean",
    },
    partition="event_date",
    dated_by="event_at",
    key=("request_id",),
)


def unanswered_request_stream(
    warehouse: Warehouse,
    requests: DataFrame,
    responses: DataFrame,
    patience: timedelta = timedelta(minutes=30),
) -> DataStreamWriter:
    """Match each request to the first response for its id within the `patience` timeout, or flag it for rescheduling.

    A stream-stream join would pair each request for a busy station with every response in the time range, and delay
    the latest requests until the watermark passed them. Instead, the streams are unioned into one series per id, in
    which each request looks ahead to the next response. Each batch rematches only the requests it could answer,
    so a flag is cleared if a matching response is delivered late.
    """
    request_events = requests.select(
        "request_id",
        clean_id("raw_id").alias("requested_id"),
        F.expr("requested_at AS event_at"),
    )
    response_events = responses.selectExpr(
        "bigint(NULL) AS request_id", "requested_id", "fetched_at AS event_at"
    )

    def update_outcomes(batch: DataFrame, label: str) -> None:
        response_table = warehouse.table(RESPONSE_TIMES)
        outcome_table = warehouse.table(REQUEST_OUTCOMES)
        response_table.append(batch.where("request_id IS NULL").distinct(), label)

        # The batch can only affect the outcomes of requests in this time range.
        start_us, end_us = batch.agg(
            F.unix_micros(F.min("event_at") - patience),
            F.unix_micros(F.max("event_at")),
        ).first()
        start = F.timestamp_micros(F.lit(start_us))
        end = F.timestamp_micros(F.lit(end_us))
        in_range = F.col("event_at").between(start, end)
        existing = outcome_table.read().where(
            F.col("event_date").between(F.to_date(start), F.to_date(end))
        )
        affected_requests = (
            existing.where(in_range)
            .select(*batch.columns)
            .union(batch.where("request_id IS NOT NULL"))
        )
        candidate_responses = response_table.read().where(
            F.col("event_date").between(F.to_date(start), F.to_date(end + patience))
            & F.col("event_at").between(start, end + patience)
        )
        updated = _match_first_responses(
            affected_requests.distinct(),
            candidate_responses.drop("event_date"),
            patience,
        )
        outcome_table.replace_dates(
            existing.where(~in_range).drop("event_date").unionByName(updated), label
        )

    return for_each_batch(
        request_events.dropna().union(response_events),
        warehouse,
        "unanswered_requests",
        update_outcomes,
    )


def stream_unanswered_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    slices: int = DEFAULT_SLICES
) -> DataFrame:
    """Flag requests with no response within 30 minutes for rescheduling.

    Replays requests and responses through `unanswered_request_stream` and returns each request's outcome.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    feeds = [
        Feed(STATION_REQUESTS, "requested_at"),
        Feed(OBSERVATION_RESPONSES, "fetched_at").without("body"),
    ]
    replay(
        warehouse,
        "unanswered_requests",
        feeds,
        partial(unanswered_request_stream, warehouse),
        slices,
    )
    return warehouse.read(REQUEST_OUTCOMES).select(
        "request_id", "requested_id", "answered_at", "reschedule"
    )


def _match_first_responses(
    requests: DataFrame, responses: DataFrame, patience: timedelta
) -> DataFrame:
    """Add `answered_at` (the first response time for the id within `patience`) and `reschedule` to each request."""
    events = requests.unionByName(responses, allowMissingColumns=True).withColumn(
        "is_response", F.isnull("request_id")
    )
    answered_at = F.when(
        F.col("next_at") - F.col("event_at") <= patience, F.col("next_at")
    )
    return (
        Series.of(events, "requested_id", ("event_at", "is_response", "request_id"))
        .with_running(
            "min",
            {"next_at": F.when(F.col("is_response"), F.col("event_at"))},
            backwards=True,
        )
        .rows.where("NOT is_response")
        .select(
            *requests.columns,
            answered_at.alias("answered_at"),
            answered_at.isNull().alias("reschedule")
        )
    )
