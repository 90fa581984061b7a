"""Audit service responses for issues that ingestion silently ignores."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.clock import DEFAULT_AS_OF, to_utc
from gaugehouse.functions.json import as_text, json_type, get_field
from gaugehouse.operators.documents import distinct_responses, document
from gaugehouse.operators.marks import window_start
from gaugehouse.operators.merge import any_column_differs
from gaugehouse.operators.observation_documents import (
    TIMESTAMP_FIELD,
    MEASUREMENT_FIELDS,
    observation_warnings,
    parse_observations,
    explode_valid_readings,
    with_features,
)
from gaugehouse.operators.station_documents import station_warnings
from gaugehouse.plans.ingest.observations import (
    read_landed_observations,
    station_key_lookup,
)
from gaugehouse.plans.ingest.stations import read_landed_stations
from gaugehouse.schemas import (
    FACT_KEY,
    FACTS,
    EVENT_TIME,
    MEASUREMENTS,
    OBSERVATION_RESPONSES,
    RESPONSE_ENVELOPE,
    STATIONS,
)
from gaugehouse.session import materialize
from gaugehouse.sources.warehouse import Warehouse


def optional_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each optional field is missing from accepted documents, per requested ID."""
    warehouse = Warehouse(spark, data_dir)
    return station_warnings(read_landed_stations(warehouse)).union(
        observation_warnings(read_landed_observations(warehouse))
    )


def truncated_response_audit(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """List accepted responses that have a next-page link, which ingestion never follows.

    If such a response does not cover the start of its station's load window, advancing the watermark may
    permanently skip the readings in between.
    """
    warehouse = Warehouse(spark, data_dir)
    # Filter before parsing: a body can only have the field if it contains the literal name or a Unicode escape.
    may_have_pagination = F.col("body").contains("pagination") | F.col("body").contains(
        "\\u"
    )
    candidates_df = warehouse.read_responses(OBSERVATION_RESPONSES).where(
        may_have_pagination
    )
    parsed_df = parse_observations(
        candidates_df.withColumn(
            "next_url", as_text(get_field(document(), ".pagination.next"))
        )
    )
    return (
        parsed_df.where("accepted AND next_url <> ''")
        .join(station_key_lookup(warehouse.read(STATIONS)), "requested_id", "left")
        .select(
            "response_id",
            "requested_id",
            "next_url",
            F.size("readings").cast("bigint").alias("readings"),
            F.array_min(f"readings.{EVENT_TIME}").alias("oldest_at"),
            window_start(as_of).alias("window_start"),
        )
        .withColumn(
            "may_skip_readings", F.expr("coalesce(oldest_at > window_start, true)")
        )
    )


def document_schema_drift(
    spark: SparkSession, data_dir: str, *, fetched_since: datetime | None = None
) -> DataFrame:
    """Profile the fields and JSON types observed in readings to detect schema drift before it breaks a load."""

    def extract_field_types(feature: Column) -> Column:
        entries = F.coalesce(
            F.map_entries(get_field(feature, ".properties", "map<string,variant>")),
            F.array(),
        )
        return F.transform(
            entries,
            lambda e: F.struct(
                e.key.alias("field"), json_type(e.value).alias("json_type")
            ),
        )

    return (
        with_features(
            Warehouse(spark, data_dir).read_responses(
                OBSERVATION_RESPONSES, fetched_since
            )
        )
        .select(
            *RESPONSE_ENVELOPE,
            F.flatten(F.transform("features", extract_field_types)).alias("members"),
        )
        .transform(distinct_responses)
        .select("requested_id", "fetched_at", F.inline("members"))
        .groupBy("field", "json_type")
        .agg(
            F.count("*").alias("occurrences"),
            F.count_distinct("requested_id").alias("requested_ids"),
            F.min("fetched_at").alias("first_seen_at"),
            F.max("fetched_at").alias("last_seen_at"),
        )
        .withColumn(
            "is_loaded",
            F.col("field").isin(TIMESTAMP_FIELD, *MEASUREMENT_FIELDS.values()),
        )
    )


def reconcile_landed_readings(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Reconcile valid landed readings against the fact table, counting them by requested ID and load status.

    `too_late` and `stored_different` are the late arrivals and corrections that watermark-based loading misses.
    `new` readings will be appended by the next load.
    """
    warehouse = Warehouse(spark, data_dir)
    responses_df = read_landed_observations(warehouse).join(
        station_key_lookup(warehouse.read(STATIONS)), "requested_id", "left"
    )
    readings_df = materialize(
        explode_valid_readings(responses_df).drop(
            "response_id", "fetched_at", "position"
        )
    )
    existing_df = (
        warehouse.table(FACTS)
        .read_beside(readings_df)
        .select(*FACT_KEY, F.struct(*MEASUREMENTS).alias("stored"))
    )
    load_status = (
        F.when(~F.col("accepted"), "rejected")
        .when(F.isnull("station_sk"), "unknown_station")
        .when(
            F.isnotnull("stored") & any_column_differs(MEASUREMENTS, "stored."),
            "stored_different",
        )
        .when(F.isnotnull("stored"), "stored_same")
        .when(F.col(EVENT_TIME) < window_start(as_of), "too_late")
        .when(F.col(EVENT_TIME) > F.lit(to_utc(as_of)), "future")
        .otherwise("new")
    )
    return (
        readings_df.join(existing_df, list(FACT_KEY), "left")
        .groupBy("requested_id", load_status.alias("fate"))
        .agg(
            F.count("*").alias("readings"),
            F.count_distinct(EVENT_TIME).alias("instants"),
        )
    )
