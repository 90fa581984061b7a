"""Parsing and validation of observation collections. Only these JSON fields are used:

{"features": [{"properties": {"timestamp": "2024-01-30T12:00:00+01:00", "temperature": {"value": 2.675},
                              "windSpeed": {"value": 14}, "relativeHumidity": {"value": null}}}]}
"""

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugehouse.functions.json import (
    as_text,
    has_type_mismatch,
    get_field,
    parse_with_schema,
)
from gaugehouse.functions.numbers import to_measurement
from gaugehouse.functions.times import parse_timestamp
from gaugehouse.operators.documents import (
    any_of,
    count_warnings,
    distinct_responses,
    with_document,
)
from gaugehouse.schemas import EVENT_TIME

# Maps each stored column to its source field in an element's `properties`.
MEASUREMENT_FIELDS = {
    "temperature": "temperature",
    "wind_speed": "windSpeed",
    "humidity": "relativeHumidity",
}
TIMESTAMP_FIELD = "timestamp"

# The smallest magnitude that overflows a measurement column after rounding.
MEASUREMENT_OVERFLOW = 999.995


def parse_observations(responses: DataFrame, as_sent: bool = False) -> DataFrame:
    """Run `validate_observations` and deduplicate to one row per response."""
    return distinct_responses(validate_observations(responses, as_sent))


def validate_observations(responses: DataFrame, as_sent: bool = False) -> DataFrame:
    """Add `readings`, `faults` and `accepted` to observation responses, without shuffling or deduplicating.

    `readings` holds the valid elements, typed and rounded. `faults` holds the position and reason for each invalid one
    (position -1 for a malformed body). A response is `accepted` if it has no faults; only rejected ones retain `body`.
    With `as_sent`, each reading also has `sent`: the unrounded `value` and the `unit_code` of each measurement.

    Nearly all bodies pass when parsed with the declared schema. Only the rest are validated element by element.
    """
    parsed = responses.withColumn("declared", _parse_readings_with_schema(as_sent))
    prechecked = parsed.withColumn(
        "passed", _all_distinct(F.col(f"declared.{EVENT_TIME}"))
    )
    validated = _with_validation_results(
        prechecked.withColumn("body", F.expr("IF(passed, NULL, body)")), as_sent
    )
    return validated.selectExpr(
        *(name for name in responses.columns if name != "body"),
        "IF(size(faults) = 0, NULL, body) AS body",
        "IF(passed, declared, salvaged) AS readings",
        "faults",
        "size(faults) = 0 AS accepted",
    )


def explode_valid_readings(parsed_responses: DataFrame) -> DataFrame:
    """Explode parsed responses into one row per valid reading, retaining the other response columns."""
    return parsed_responses.select("*", F.inline("readings")).drop(
        "readings", "faults", "body"
    )


def accepted_readings(parsed_responses: DataFrame) -> DataFrame:
    """Return the readings from responses with no validation errors. Only these are ever loaded."""
    return explode_valid_readings(parsed_responses.where("accepted"))


def observation_warnings(parsed_responses: DataFrame) -> DataFrame:
    """Count missing measurements in accepted readings per requested id. Duplicate responses count once."""
    null_counts = [
        f"size(filter(readings.{name}, v -> v IS NULL)) AS {name}"
        for name in MEASUREMENT_FIELDS
    ]
    per_response = (
        parsed_responses.where("accepted")
        .selectExpr("response_id", "requested_id", *null_counts)
        .distinct()
    )
    return count_warnings(
        per_response, {source: name for name, source in MEASUREMENT_FIELDS.items()}
    )


def with_features(responses: DataFrame) -> DataFrame:
    """Add `document` and its `features` array, which is null if that field is not an array."""
    return with_document(responses).withColumn(
        "features", get_field("document", ".features", "array<variant>")
    )


@cache
def _parse_readings_with_schema(as_sent: bool) -> Column:
    """Parse a `body` that matches the declared schema into readings. Invalid elements get a null event time.

    Fields that are not in the schema are skipped without being parsed.
    """
    measurement_type = (
        "struct<value: double, unitCode: variant>"
        if as_sent
        else "struct<value: double>"
    )
    measurements_ddl = ", ".join(
        f"{source}: {measurement_type}" for source in MEASUREMENT_FIELDS.values()
    )
    schema = f"features: array<struct<properties: struct<{TIMESTAMP_FIELD}: string, {measurements_ddl}>>>"

    def parse_feature(feature: Column, position: Column) -> Column:
        properties = feature["properties"]
        values = {
            name: properties[source]["value"]
            for name, source in MEASUREMENT_FIELDS.items()
        }
        reading = _build_reading(
            position, F.when(~_overflows(values), properties[TIMESTAMP_FIELD]), values
        )
        return (
            _with_raw_measurements(
                reading, values, lambda source: properties[source]["unitCode"]
            )
            if as_sent
            else reading
        )

    return F.transform(
        parse_with_schema(F.col("body"), schema)["features"], parse_feature
    )


def _all_distinct(timestamps: Column) -> Column:
    """Check that an array contains no nulls or duplicates."""
    return F.size(F.array_distinct(F.array_compact(timestamps))) == F.array_size(
        timestamps
    )


def _with_validation_results(prechecked: DataFrame, as_sent: bool) -> DataFrame:
    """Add validation errors (`faults`) and valid readings (`salvaged`) for the bodies not marked as `passed`."""
    # Valid elements sort first, by event time and position, so duplicates directly follow the first occurrence.
    is_duplicate = f"get(elements, i - 1).reading.{EVENT_TIME} = e.reading.{EVENT_TIME}"
    result_sql = f"struct(e.reading, coalesce(e.reason, IF({is_duplicate}, 'repeated_instant', NULL)) AS reason)"
    errors_sql = """CASE WHEN passed THEN array()
                     WHEN malformed THEN array(struct(-1 AS position, 'malformed' AS reason))
                     ELSE transform(filter(verdicts, e -> e.reason IS NOT NULL),
                                    e -> struct(e.reading.position AS position, e.reason AS reason)) END"""
    return (
        with_features(prechecked)
        .withColumns(_validate_collection(as_sent))
        .selectExpr("*", f"transform(elements, (e, i) -> {result_sql}) AS verdicts")
        .selectExpr(
            "*",
            "filter(verdicts, e -> e.reason IS NULL).reading AS salvaged",
            f"{errors_sql} AS faults",
        )
    )


@cache
def _validate_collection(as_sent: bool) -> dict[str, Column]:
    """Build the document-level `malformed` flag and `elements`, the validated and sorted `features`."""
    not_an_array = F.isnull("features") & has_type_mismatch(
        get_field("document", ".features"), "array"
    )
    elements = F.transform(
        "features",
        lambda feature, position: _validate_element(feature, position, as_sent),
    )
    return {
        "malformed": F.isnull("document") | not_an_array,
        "elements": F.coalesce(F.sort_array(elements), F.array()),
    }


def _validate_element(feature: Column, position: Column, as_sent: bool) -> Column:
    """Return an element's first validation error as `reason`, with a best-effort parse as `reading`."""
    raw_timestamp = get_field(feature, f".properties.{TIMESTAMP_FIELD}", "string")
    paths = {
        name: f".properties.{source}" for name, source in MEASUREMENT_FIELDS.items()
    }
    values = {
        name: get_field(feature, f"{path}.value", "double")
        for name, path in paths.items()
    }
    num_properties = F.array_size(
        F.map_keys(get_field(feature, ".properties", "map<string,variant>"))
    )
    not_a_number = any_of(
        has_type_mismatch(get_field(feature, path), "object")
        | has_type_mismatch(get_field(feature, f"{path}.value"), "number")
        for path in paths.values()
    )
    reason = (
        F.when(F.zeroifnull(num_properties) == 0, "no_properties")
        .when(F.coalesce(raw_timestamp, F.lit("")) == "", "no_timestamp")
        .when(parse_timestamp(raw_timestamp).isNull(), "bad_timestamp")
        .when(not_a_number, "not_a_number")
        .when(_overflows(values), "overflow")
    )
    reading = _build_reading(position, raw_timestamp, values)
    if as_sent:
        reading = _with_raw_measurements(
            reading,
            values,
            lambda source: get_field(feature, f".properties.{source}.unitCode"),
        )
    return F.struct(reason.alias("reason"), reading.alias("reading"))


def _build_reading(
    position: Column, raw_timestamp: Column, values: dict[str, Column]
) -> Column:
    """Build one `readings` struct: event time, position in the response and rounded measurements."""
    rounded = [to_measurement(value).alias(name) for name, value in values.items()]
    return F.struct(
        parse_timestamp(raw_timestamp).alias(EVENT_TIME),
        position.alias("position"),
        *rounded,
    )


def _with_raw_measurements(
    reading: Column, values: dict[str, Column], get_unit: Callable[[str], Column]
) -> Column:
    """Add the raw measurements as the `sent` field. A missing or non-string unit code becomes an empty string."""
    codes = {
        name: F.coalesce(as_text(get_unit(source)), F.lit(""))
        for name, source in MEASUREMENT_FIELDS.items()
    }
    raw = (
        F.struct(values[name].alias("value"), code.alias("unit_code")).alias(name)
        for name, code in codes.items()
    )
    return reading.withField("sent", F.struct(*raw))


def _overflows(values: dict[str, Column]) -> Column:
    """Check whether any value is too large to store. Never returns null."""
    return F.greatest(F.lit(0.0), *map(F.abs, values.values())) >= MEASUREMENT_OVERFLOW
