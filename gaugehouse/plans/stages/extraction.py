"""Stages that parse landed response bodies into typed rows. Every stage deduplicates redelivered responses."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.functions.json import as_text, json_type, get_field
from gaugehouse.functions.numbers import to_measurement
from gaugehouse.functions.times import parse_timestamp
from gaugehouse.operators.documents import distinct_responses, with_document
from gaugehouse.operators.observation_documents import (
    TIMESTAMP_FIELD,
    MEASUREMENT_FIELDS,
    accepted_readings,
    with_features,
)
from gaugehouse.operators.station_documents import (
    STATION_JSON_FIELDS,
    filter_valid_stations,
)
from gaugehouse.plans.ingest.observations import read_landed_observations
from gaugehouse.plans.ingest.stations import read_landed_stations
from gaugehouse.schemas import (
    EVENT_TIME,
    MEASUREMENTS,
    OBSERVATION_RESPONSES,
    RESPONSE_ENVELOPE,
    STATION_RESPONSES,
)
from gaugehouse.sources.warehouse import Warehouse


def station_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each station response: whether its body is a JSON object, and its `properties` and `geometry` types."""
    documents_df = with_document(
        Warehouse(spark, data_dir).read_responses(STATION_RESPONSES)
    )
    type_cols = [
        json_type(get_field("document", f".{name}")).alias(f"{name}_type")
        for name in ("properties", "geometry")
    ]
    return documents_df.select(
        *RESPONSE_ENVELOPE, F.isnotnull("document").alias("is_object"), *type_cols
    ).distinct()


def observation_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each observation response: whether its body is a JSON object, and how many features it contains."""
    collections_df = with_features(
        Warehouse(spark, data_dir).read_responses(OBSERVATION_RESPONSES)
    )
    profile_exprs = [
        "document IS NOT NULL AS is_object",
        "coalesce(array_size(features), 0) AS elements",
    ]
    return collections_df.selectExpr(*RESPONSE_ENVELOPE, *profile_exprs).distinct()


def station_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the ID, name and time zone from each valid station document."""
    return filter_valid_stations(
        read_landed_stations(Warehouse(spark, data_dir))
    ).select("response_id", *STATION_JSON_FIELDS)


def station_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the location from each valid station document. Fewer than two coordinates means no location."""
    valid_df = read_landed_stations(Warehouse(spark, data_dir)).where("reason IS NULL")
    return valid_df.select(
        "response_id", "station_id", "has_coordinates", "longitude", "latitude"
    )


def _explode_features(
    warehouse: Warehouse, transform_fn: Callable[[Column], Column]
) -> DataFrame:
    """Explode `features` into one row per feature, with its position and the result of `transform_fn` as `element`."""
    collections_df = with_features(warehouse.read_responses(OBSERVATION_RESPONSES))
    elements_df = collections_df.select(
        "response_id", F.transform("features", transform_fn).alias("elements")
    )
    return distinct_responses(elements_df).select(
        "response_id", F.posexplode("elements").alias("position", "element")
    )


def features_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per feature, valid or not, with its JSON type."""
    return _explode_features(Warehouse(spark, data_dir), json_type).withColumnRenamed(
        "element", "json_type"
    )


def iso_timestamp_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw timestamp string with its parsed timestamp, which is null if parsing fails."""

    def extract_timestamp_text(feature: Column) -> Column:
        return as_text(get_field(feature, f".properties.{TIMESTAMP_FIELD}"))

    raw_df = (
        _explode_features(Warehouse(spark, data_dir), extract_timestamp_text)
        .dropna()
        .withColumnRenamed("element", "sent_text")
    )
    return raw_df.withColumn(EVENT_TIME, parse_timestamp(F.col("sent_text")))


def round_measurement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw numeric measurement with its rounded storage value, which is null on overflow."""
    field_names = list(MEASUREMENT_FIELDS.values())

    def extract_numeric_values(feature: Column) -> Column:
        values = {
            name: get_field(feature, f".properties.{name}.value")
            for name in field_names
        }
        return F.struct(
            *(
                F.when(json_type(v) == "number", v.cast("double")).alias(n)
                for n, v in values.items()
            )
        )

    return (
        _explode_features(Warehouse(spark, data_dir), extract_numeric_values)
        .select("response_id", "position", "element.*")
        .unpivot(["response_id", "position"], field_names, "measurement", "sent_value")
        .dropna()
        .withColumn("stored_value", to_measurement(F.col("sent_value")))
    )


def observation_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract typed readings from accepted responses, before the station lookup and time window filter."""
    readings_df = accepted_readings(
        read_landed_observations(Warehouse(spark, data_dir))
    )
    return readings_df.select(
        "response_id", "position", "requested_id", EVENT_TIME, *MEASUREMENTS
    )


def mandatory_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validation errors for station and observation responses. Position -1 marks a document-level error."""
    warehouse = Warehouse(spark, data_dir)
    invalid_stations_df = read_landed_stations(warehouse).where("reason IS NOT NULL")
    id_cols = ["response_id", "requested_id"]
    return invalid_stations_df.selectExpr(
        "'station' AS resource", *id_cols, "-1 AS position", "reason"
    ).union(
        read_landed_observations(warehouse).selectExpr(
            "'observations'", *id_cols, "inline(faults)"
        )
    )
