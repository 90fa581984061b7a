"""Auditing and conversion of source measurement units. The load itself assumes standard units and never converts."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.functions.numbers import to_measurement
from gaugehouse.operators.observation_documents import (
    MEASUREMENT_FIELDS,
    accepted_readings,
    parse_observations,
)
from gaugehouse.schemas import EVENT_TIME, MEASUREMENTS, OBSERVATION_RESPONSES
from gaugehouse.sources.warehouse import Warehouse


class UnitConversion(NamedTuple):
    """A unit conversion, applied as (value + shift) * factor."""

    shift: float
    factor: float


# Unit code that the load assumes for each measurement: Celsius, km/h and percent.
STANDARD_UNITS = {
    "temperature": "wmoUnit:degC",
    "wind_speed": "wmoUnit:km_h-1",
    "humidity": "wmoUnit:percent",
}

# Conversions to the standard units from Fahrenheit, Kelvin, metres per second and knots.
CONVERSIONS = {
    "temperature": {
        "wmoUnit:degF": UnitConversion(-32, 5 / 9),
        "wmoUnit:K": UnitConversion(-273.15, 1),
    },
    "wind_speed": {
        "wmoUnit:m_s-1": UnitConversion(0, 3.6),
        "wmoUnit:kt": UnitConversion(0, 1.852),
    },
    "humidity": {},
}


def extract_raw_readings(responses_df: DataFrame) -> DataFrame:
    """Extract readings from accepted responses, each measurement as a struct of unrounded `value` and `unit_code`.

    `unit_code` is an empty string if the response omits it.
    """
    readings_df = accepted_readings(parse_observations(responses_df, as_sent=True))
    return readings_df.select(
        "response_id", "position", "requested_id", EVENT_TIME, "sent.*"
    )


def unit_code_audit(
    spark: SparkSession, data_dir: str, *, fetched_since: datetime | None = None
) -> DataFrame:
    """Count accepted values by requested ID, measurement and source unit, and flag whether the unit is standard."""
    measurement_cols = [
        F.col(name)
        .withField("assumed", F.lit(STANDARD_UNITS[name]))
        .alias(source_field)
        for name, source_field in MEASUREMENT_FIELDS.items()
    ]
    return (
        extract_raw_readings(
            Warehouse(spark, data_dir).read_responses(
                OBSERVATION_RESPONSES, fetched_since
            )
        )
        .unpivot("requested_id", measurement_cols, "measurement", "sent")
        .where("sent.value IS NOT NULL")
        .groupBy("requested_id", "measurement", "sent.unit_code", "sent.assumed")
        .agg(F.count("*").alias("value_count"))
        .withColumn("as_assumed", F.expr("nullif(unit_code, '') = assumed"))
        .drop("assumed")
    )


def readings_in_standard_units(
    spark: SparkSession, data_dir: str, *, fetched_since: datetime | None = None
) -> DataFrame:
    """Convert all accepted landed readings to Celsius, km/h and percent.

    Values without a unit are not converted, and values in an unknown unit become null. `foreign_units` flags
    readings that the load stores incorrectly; to fix them, stage them and run `merge_corrections`.
    """
    readings_df = extract_raw_readings(
        Warehouse(spark, data_dir).read_responses(OBSERVATION_RESPONSES, fetched_since)
    )
    is_nonstandard = F.greatest(
        *(
            F.col(name)["value"].isNotNull() & ~_has_standard_unit(name)
            for name in MEASUREMENTS
        )
    )
    return readings_df.withColumns(
        {name: _to_standard_unit(name) for name in MEASUREMENTS}
        | {"foreign_units": is_nonstandard}
    )


def _has_standard_unit(measurement: str) -> Column:
    return F.col(measurement)["unit_code"].isin("", STANDARD_UNITS[measurement])


def _to_standard_unit(measurement: str) -> Column:
    """Convert a raw measurement to its standard unit, with the same rounding as the load."""
    value = F.col(measurement)["value"]
    unit_code = F.col(measurement)["unit_code"]
    converted = F.when(_has_standard_unit(measurement), value)
    for code, (shift, factor) in CONVERSIONS[measurement].items():
        converted = converted.when(unit_code == code, (value + shift) * factor)
    return to_measurement(converted)
