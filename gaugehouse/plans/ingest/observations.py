"""Incremental load of landed readings into the fact table.

Facts are written before watermarks. Existing facts are skipped but still count towards the watermark, so a load
that failed between the two writes can be recovered by rerunning it.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.clock import DEFAULT_AS_OF
from gaugehouse.operators.documents import distinct_responses
from gaugehouse.operators.marks import (
    latest_reading_keys,
    advance_watermarks,
    get_watermark_updates,
    window_start,
)
from gaugehouse.operators.merge import earliest_per_key
from gaugehouse.operators.observation_documents import (
    accepted_readings,
    validate_observations,
    observation_warnings,
    parse_observations,
    explode_valid_readings,
)
from gaugehouse.operators.periods import filter_time_range
from gaugehouse.schemas import (
    FACT_KEY,
    FACTS,
    EVENT_TIME,
    WATERMARK,
    MEASUREMENTS,
    OBSERVATION_RESPONSES,
    READING_COLUMNS,
    RESPONSE_ENVELOPE,
    RESPONSE_ORDER,
    STATIONS,
    WARNING_COLUMNS,
    TableSpec,
)
from gaugehouse.session import run_concurrently, materialize
from gaugehouse.sources.warehouse import Warehouse

# Duplicate responses share a fetch time, so a batch only scans its own date partitions for earlier deliveries.
REJECTED_OBSERVATIONS = TableSpec(
    "rejected_observation_responses",
    {
        **RESPONSE_ENVELOPE,
        "faults": "array<struct<position: int, reason: string>>",
        "body": "string",
        "fetched_date": "date",
    },
    partition="fetched_date",
    dated_by="fetched_at",
    key=("requested_id", "response_id"),
    warning="Observation responses were rejected",
)
OBSERVATION_WARNINGS = TableSpec(
    "observation_warnings", WARNING_COLUMNS, warning="Readings lack measurements"
)
PENDING_MARKS = TableSpec(
    "pending_marks", {"station_sk": "bigint", EVENT_TIME: "timestamp"}
)


@dataclass(frozen=True)
class LoadResult:
    """Parsed responses (`collections`), in-window readings flagged with `is_new` (`due`) and new facts (`appended`)."""

    collections: DataFrame
    due: DataFrame
    appended: DataFrame


def read_landed_observations(
    warehouse: Warehouse, fetched_since: datetime | None = None
) -> DataFrame:
    """Read and parse the landed observation responses."""
    return parse_observations(
        warehouse.read_responses(OBSERVATION_RESPONSES, fetched_since)
    )


def station_key_lookup(stations: DataFrame) -> DataFrame:
    """Return each station's surrogate key and watermark, with `station_id` aliased to the join key `requested_id`."""
    return stations.select(
        F.col("station_id").alias("requested_id"), "station_sk", WATERMARK
    )


def with_station_keys(
    responses: DataFrame, station_keys: DataFrame, how: str = "left"
) -> DataFrame:
    """Add `station_sk` and the watermark to parsed responses by joining `station_keys` on `requested_id`."""
    return responses.join(
        station_keys.select("requested_id", "station_sk", WATERMARK),
        "requested_id",
        how,
    )


def get_readings_in_window(
    responses: DataFrame, station_keys: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the accepted readings between their station's window start and `as_of`, inclusive."""
    return _filter_to_load_window(
        with_station_keys(responses, station_keys, "inner"), as_of
    )


def _filter_to_load_window(keyed_responses: DataFrame, as_of: datetime) -> DataFrame:
    readings = accepted_readings(keyed_responses.where("station_sk IS NOT NULL"))
    return filter_time_range(readings, end=as_of).where(
        F.col(EVENT_TIME) >= window_start(as_of)
    )


def _deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate readings by station and event time, keeping the one from the earliest response."""
    versions = readings.select(*READING_COLUMNS, *RESPONSE_ENVELOPE)
    return earliest_per_key(versions, FACT_KEY, RESPONSE_ORDER).drop(*RESPONSE_ORDER)


def quarantine_rejected_observations(
    warehouse: Warehouse, responses: DataFrame, label: str = ""
) -> None:
    """Quarantine rejected responses with their bodies and all validation errors, skipping duplicates."""
    table = warehouse.table(REJECTED_OBSERVATIONS)
    rejected = responses.where("NOT accepted")
    table.append(
        table.missing(distinct_responses(rejected), source=rejected),
        label,
        rebalance=False,
    )


def append_readings(
    warehouse: Warehouse, keyed_responses: DataFrame, as_of: datetime, label: str = ""
) -> LoadResult:
    """Quarantine rejected responses, record warnings and append new facts. This is the first step of a load.

    Expects the output of `with_station_keys`. Responses with no matching station load nothing. Duplicate responses
    are allowed, because the readings are deduplicated by key.
    """
    responses = materialize(keyed_responses)
    facts = warehouse.table(FACTS)

    def get_candidate_readings() -> DataFrame:
        readings = _filter_to_load_window(responses, as_of)
        existing_keys = facts.read_beside(readings).select(
            *FACT_KEY, F.lit(False).alias("is_new")
        )
        if (batch_facts := facts.written_under(label)) is not None:
            # A rerun of a batch still reports the rows it appended the first time as new.
            existing_keys = existing_keys.join(batch_facts, list(FACT_KEY), "left_anti")
        return materialize(
            _deduplicate_readings(readings)
            .join(existing_keys, list(FACT_KEY), "left")
            .fillna(True, "is_new")
        )

    candidate_readings, _, _ = run_concurrently(
        warehouse.spark,
        get_candidate_readings,
        lambda: quarantine_rejected_observations(warehouse, responses, label),
        lambda: warehouse.table(OBSERVATION_WARNINGS).append_run(
            observation_warnings(responses), label
        ),
    )
    return LoadResult(
        responses,
        candidate_readings,
        facts.append(candidate_readings.where("is_new"), label),
    )


def advance_marks(warehouse: Warehouse, readings: DataFrame, label: str = "") -> None:
    """Advance watermarks to the latest readings, writing only those that change. This is the second step of a load."""
    table = warehouse.table(STATIONS)
    table.amend(
        get_watermark_updates(table.read(), readings), label and f"{label}_marks"
    )


@contextmanager
def marks_to_follow(warehouse: Warehouse, readings: DataFrame) -> Iterator[None]:
    """Advance watermarks after the `with` block stores `readings`, for jobs that would not see them again on rerun.

    The watermarks are saved as pending first, so `recover_pending_watermarks` can apply them after an interruption.
    """
    pending_table = warehouse.table(PENDING_MARKS)
    pending_watermarks = pending_table.overwrite(latest_reading_keys(readings))
    yield
    advance_marks(warehouse, pending_watermarks)
    pending_table.overwrite(pending_table.empty())


def recover_pending_watermarks(warehouse: Warehouse) -> None:
    """Apply the pending watermarks of an interrupted job, but only those whose facts were written."""
    pending_table = warehouse.table(PENDING_MARKS)
    if (
        pending_table.exists()
        and not (pending_watermarks := pending_table.read()).isEmpty()
    ):
        advance_marks(
            warehouse,
            pending_watermarks.join(
                warehouse.table(FACTS).read_beside(pending_watermarks),
                list(FACT_KEY),
                "left_semi",
            ),
        )
        pending_table.overwrite(pending_table.empty())


def append_landed_readings(
    warehouse: Warehouse, as_of: datetime, fetched_since: datetime | None = None
) -> LoadResult:
    """Run `append_readings` on the landed responses, matching them to stations by requested id."""
    responses = validate_observations(
        warehouse.read_responses(OBSERVATION_RESPONSES, fetched_since)
    )
    return append_readings(
        warehouse,
        with_station_keys(responses, station_key_lookup(warehouse.read(STATIONS))),
        as_of,
    )


def get_station_fact_stats(warehouse: Warehouse) -> DataFrame:
    """Return the station dimension with each station's fact count and its earliest and latest event times."""
    fact_stats = (
        warehouse.read(FACTS)
        .groupBy("station_sk")
        .agg(
            F.count("*").alias("fact_rows"),
            F.min(EVENT_TIME).alias("first_observation_at"),
            F.max(EVENT_TIME).alias("newest_fact_at"),
        )
    )
    return (
        warehouse.read(STATIONS)
        .join(fact_stats, "station_sk", "left")
        .fillna(0, "fact_rows")
    )


def load_observations(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    fetched_since: datetime | None = None,
) -> DataFrame:
    """Append each station's landed readings since its watermark, advance the watermarks, and return the new facts.

    A response with any validation error loads nothing. A rerun appends nothing. Routine runs can pass
    `fetched_since` to avoid reparsing responses that earlier runs have processed.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    load_result = append_landed_readings(warehouse, as_of, fetched_since)
    advance_marks(warehouse, load_result.due)
    return load_result.appended.select(*READING_COLUMNS)


def resume_load(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Resume an interrupted load, and return each station's fact statistics and watermark.

    The tables are the only state needed from the earlier run. They end up the same as after an uninterrupted load.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    advance_marks(warehouse, append_landed_readings(warehouse, as_of).due)
    return get_station_fact_stats(warehouse).select(
        "station_sk", "fact_rows", "newest_fact_at", WATERMARK
    )


def load_summary(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Summarize `load_observations` per station: response, rejection and row counts, and the old and new watermarks.

    Nothing is written, so this also serves as a dry run.
    """
    warehouse = Warehouse(spark, data_dir)
    station_keys = station_key_lookup(warehouse.read(STATIONS))
    responses = materialize(read_landed_observations(warehouse).drop("body"))
    candidate_keys = materialize(
        get_readings_in_window(responses, station_keys, as_of)
        .select(*FACT_KEY)
        .distinct()
    )
    response_counts = responses.groupBy("requested_id").agg(
        F.count("*").alias("responses"),
        F.count_if(~F.col("accepted")).alias("rejected_responses"),
    )
    new_keys = warehouse.table(FACTS).missing(candidate_keys)
    load_stats = new_keys.groupBy("station_sk").agg(
        F.count("*").alias("loaded_rows"), F.max(EVENT_TIME).alias("newest_loaded_at")
    )
    count_columns = ["responses", "rejected_responses", "loaded_rows"]
    return (
        advance_watermarks(
            station_keys.withColumn("old_mark", F.col(WATERMARK)), candidate_keys
        )
        .join(load_stats, "station_sk", "left")
        .join(response_counts, "requested_id", "left")
        .fillna(0, count_columns)
        .selectExpr(
            "station_sk",
            *count_columns,
            "loaded_rows > 0 AS loaded",
            "newest_loaded_at",
            "old_mark",
            f"{WATERMARK} AS new_mark",
        )
    )


def flatten_observation_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every valid landed reading as a typed row, including valid readings from rejected responses."""
    readings = explode_valid_readings(
        read_landed_observations(Warehouse(spark, data_dir))
    )
    return readings.selectExpr(
        "response_id",
        "position",
        "requested_id",
        EVENT_TIME,
        *MEASUREMENTS,
        "accepted AS response_ok",
    )


def observation_violations(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid observation responses, and return every validation error with its position.

    A malformed body is reported at position -1. An invalid element gets the first matching reason: no_properties,
    no_timestamp, bad_timestamp, not_a_number, overflow or repeated_instant.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    quarantine_rejected_observations(warehouse, read_landed_observations(warehouse))
    violations = warehouse.read(REJECTED_OBSERVATIONS).select(
        "response_id", "requested_id", F.inline("faults")
    )
    return violations.select("response_id", "position", "requested_id", "reason")
