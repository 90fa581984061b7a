"""Replay a backlog of polls as successive runs, each resuming from the previous run's watermark."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.clock import LOOKBACK
from gaugehouse.operators.observation_documents import accepted_readings
from gaugehouse.operators.succession import follow_marks
from gaugehouse.plans.ingest.observations import (
    read_landed_observations,
    marks_to_follow,
    station_key_lookup,
    quarantine_rejected_observations,
    recover_pending_watermarks,
)
from gaugehouse.schemas import (
    FACT_KEY,
    FACTS,
    EVENT_TIME,
    WATERMARK,
    RESPONSE_ORDER,
    STATIONS,
)
from gaugehouse.session import run_concurrently, materialize
from gaugehouse.sources.warehouse import Warehouse


def replay_successive_runs(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Replay each landed observation response as a separate strict run, as of its fetch time.

    A run is `rejected` if its response is invalid, `empty` if its window has no readings, and `duplicate` if any
    reading in its window is already stored. Otherwise it is `loaded` in full and advances the watermark. The
    report exposes stations that are stuck on `duplicate` because their watermark lags their stored facts.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    recover_pending_watermarks(warehouse)
    facts = warehouse.table(FACTS)
    responses = materialize(
        read_landed_observations(warehouse).join(
            station_key_lookup(warehouse.read(STATIONS)), "requested_id"
        )
    )
    readings = accepted_readings(responses).where(f"{EVENT_TIME} <= fetched_at")

    # Earlier runs load nothing beyond the watermark, so only facts stored before the replay can block a run.
    existing_facts = facts.read_beside(readings).select(
        *FACT_KEY, F.col(EVENT_TIME).alias("stored_at")
    )
    max_event_times = (
        readings.join(existing_facts, list(FACT_KEY), "left")
        .groupBy("response_id")
        .agg(
            F.max(EVENT_TIME).alias("newest_at"), F.max("stored_at").alias("blocked_at")
        )
    )
    default_window_start = (F.col("fetched_at") - LOOKBACK).alias("first_start")
    runs = responses.select(
        "station_sk", *RESPONSE_ORDER, WATERMARK, "accepted", default_window_start
    )
    outcome = """CASE WHEN NOT accepted THEN 'rejected'
                      WHEN newest_at IS NULL OR newest_at < window_start THEN 'empty'
                      WHEN blocked_at >= window_start THEN 'duplicate'
                      ELSE 'loaded' END"""
    replayed_runs = follow_marks(
        materialize(runs.join(max_event_times, "response_id", "left"))
    )
    replayed_runs, _ = run_concurrently(
        spark,
        lambda: materialize(replayed_runs.withColumn("outcome", F.expr(outcome))),
        lambda: quarantine_rejected_observations(warehouse, responses),
    )

    load_windows = replayed_runs.where("outcome = 'loaded'").select(
        "response_id", "window_start"
    )
    new_readings = readings.join(load_windows, "response_id").where(
        f"{EVENT_TIME} >= window_start"
    )
    new_watermarks = replayed_runs.where("outcome = 'loaded'").selectExpr(
        "station_sk", f"mark_after AS {EVENT_TIME}"
    )
    with marks_to_follow(warehouse, new_watermarks):
        facts.append(new_readings)
    return replayed_runs.join(
        new_readings.groupBy("response_id").count(), "response_id", "left"
    ).selectExpr(
        "response_id",
        "station_sk",
        "window_start",
        "outcome",
        "coalesce(count, 0) AS loaded_rows",
        "mark_after",
    )
