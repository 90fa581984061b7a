"""Parsing and validation of station documents. The following JSON fields are used:

{"properties": {"stationIdentifier": "RIDGE01", "name": "Ridge", "timeZone": "Europe/Zurich"},
 "geometry": {"coordinates": [8.5, 47.4]}}
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugehouse.functions.json import has_type_mismatch, get_field
from gaugehouse.operators.documents import (
    any_of,
    count_warnings,
    distinct_responses,
    with_document,
)
from gaugehouse.schemas import (
    COORDINATE_TYPE,
    MAX_ID_LENGTH,
    MAX_TEXT_LENGTH,
    RESPONSE_ENVELOPE,
    STATION_ATTRIBUTES,
)

# Maps each output column to its source field in `properties`.
STATION_JSON_FIELDS = {
    "station_id": "stationIdentifier",
    "station_name": "name",
    "station_timezone": "timeZone",
}

# Array index of each coordinate in `geometry.coordinates`.
COORDINATE_INDEXES = {"longitude": 0, "latitude": 1}


def parse_distinct_stations(responses: DataFrame) -> DataFrame:
    """Apply `parse_station_responses` and deduplicate to one row per distinct response."""
    return distinct_responses(parse_station_responses(responses))


def parse_station_responses(responses: DataFrame) -> DataFrame:
    """Parse and validate each station response into one typed row, without a shuffle.

    `reason` is the first validation error, or null if the document is valid. `body` is retained only for
    invalid documents. `has_coordinates` indicates whether at least two coordinates were present.
    """
    parsed = (
        with_document(responses)
        .withColumns(_extract_station_fields())
        .withColumns(_cast_and_validate_station_fields())
    )
    output_columns = [
        *RESPONSE_ENVELOPE,
        "station_id",
        *STATION_ATTRIBUTES,
        "has_coordinates",
        "reason",
    ]
    return parsed.selectExpr(*output_columns, "IF(reason IS NULL, NULL, body) AS body")


def filter_valid_stations(documents: DataFrame) -> DataFrame:
    """Return the parsed station documents that passed validation."""
    return documents.where("reason IS NULL").select(
        *RESPONSE_ENVELOPE, "station_id", *STATION_ATTRIBUTES
    )


def station_warnings(documents: DataFrame) -> DataFrame:
    """Count valid documents with missing optional fields, per requested id."""
    missing_field_conditions = {
        "name_or_timezone": "coalesce(station_name, '') = '' OR coalesce(station_timezone, '') = ''",
        "coordinates": "NOT has_coordinates",
    }
    return count_warnings(documents.where("reason IS NULL"), missing_field_conditions)


@cache
def _extract_station_fields() -> dict[str, Column]:
    """Return expressions that extract the station fields from `document` as variants, keyed by column name."""
    coordinates = get_field("document", ".geometry.coordinates")
    has_coordinates = get_field(coordinates, "[1]").isNotNull()
    return {
        "coordinates": coordinates,
        "has_coordinates": has_coordinates,
        **{
            name: get_field("document", f".properties.{source}")
            for name, source in STATION_JSON_FIELDS.items()
        },
        **{
            name: F.when(has_coordinates, get_field(coordinates, f"[{index}]"))
            for name, index in COORDINATE_INDEXES.items()
        },
    }


@cache
def _cast_and_validate_station_fields() -> dict[str, Column]:
    """Return expressions that cast the extracted fields and set `reason` to the first validation error."""
    text_fields = {name: F.col(name).cast("string") for name in STATION_JSON_FIELDS}
    coordinates = {name: F.col(name).try_cast("double") for name in COORDINATE_INDEXES}
    rounded_coordinates = {
        name: value.try_cast(COORDINATE_TYPE) for name, value in coordinates.items()
    }
    expected_types = (
        dict.fromkeys(text_fields, "string")
        | dict.fromkeys(coordinates, "number")
        | {"coordinates": "array"}
    )
    max_lengths = dict.fromkeys(text_fields, MAX_TEXT_LENGTH) | {
        "station_id": MAX_ID_LENGTH
    }
    reason = (
        F.when(F.isnull("document"), "malformed")
        .when(F.coalesce(text_fields["station_id"], F.lit("")) == "", "missing_id")
        .when(
            any_of(
                has_type_mismatch(F.col(name), expected)
                for name, expected in expected_types.items()
            ),
            "wrong_type",
        )
        .when(
            any_of(
                F.length(text_fields[name]) > limit
                for name, limit in max_lengths.items()
            ),
            "too_long",
        )
        .when(
            any_of(
                coordinates[name].isNotNull() & rounded_coordinates[name].isNull()
                for name in coordinates
            ),
            "overflow",
        )
    )
    return text_fields | rounded_coordinates | {"reason": reason}
