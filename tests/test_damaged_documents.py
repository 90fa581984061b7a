"""Fuzz tests comparing the Spark parsers with a pure-Python reference on thousands of corrupted documents.

All documents are synthetic and deliberately corrupted.
"""

import json
import random
import re
from datetime import UTC, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
from pyspark.sql import functions as F

from gaugehouse.operators.observation_documents import (
    parse_observations,
    explode_valid_readings,
)
from gaugehouse.operators.station_documents import (
    parse_distinct_stations,
    filter_valid_stations,
)
from gaugehouse.schemas import EVENT_TIME, MEASUREMENTS
from tests.support import at, rows

NUM_DOCUMENTS = 6_000

EDGE_CASE_VALUES = [
    *(
        "null",
        "true",
        "false",
        '""',
        '" "',
        '"3.2"',
        '"NaN"',
        '"Infinity"',
        '"null"',
        "NaN",
        "-Infinity",
    ),
    *(
        "[]",
        "[1]",
        "[{}]",
        "[null, null]",
        "{}",
        '{"value": 1}',
        '{"Value": "x"}',
        '"\\u00e9\\ud83c\\udf27"',
    ),
    *(
        "0",
        "-0.0",
        "1E2",
        "1e-400",
        "1e400",
        "999.995",
        "999.9949999999999",
        "1" + "0" * 40,
        "0." + "3" * 45,
    ),
]
TIMESTAMP_STRINGS = [
    *(
        f"2024-01-30T{hour:02}:00:00{zone}"
        for hour in range(12)
        for zone in ("", "Z", "+01:00", ".5-03:30")
    ),
    *(
        "2024-02-30T00:00:00Z",
        "2024-01-30T00:00:60Z",
        "2024-01-30T00:00:00+01:60",
        "2024-01-30T00:00:00+24:00",
    ),
    *(
        "2024-01-30T00:00:00+18:00",
        "2024-01-30T00:00:00-18:01",
        "2024-01-30t00:00:00z",
        "1582-10-10T00:00:00",
    ),
]


class JsonFuzzer:
    """Generates JSON with randomly dropped, replaced or duplicated members and mutated characters."""

    def __init__(self, seed: int):
        self.rng = random.Random(seed)

    def value(self, text: str) -> str:
        return self.rng.choice(EDGE_CASE_VALUES) if self.rng.random() < 0.03 else text

    def object(self, **members: str) -> str:
        pairs = [
            f'"{name}": {self.value(text)}'
            for name, text in members.items()
            for _ in range(self.rng.choices([0, 1, 2], [2, 90, 8])[0])
        ]
        return "{" + ", ".join(self.rng.sample(pairs, len(pairs))) + "}"

    def array(self, *elements: str) -> str:
        return "[" + ",".join(map(self.value, elements)) + "]"

    def scratch(self, text: str) -> str:
        if self.rng.random() < 0.85:
            return text
        position = self.rng.choice([0, len(text), self.rng.randrange(len(text))])
        inserted = self.rng.choice(["", *"{}[],:'\"\\0.e \n", "]}", ",{}", '],"x":[1'])
        return text[:position] + inserted + text[position + self.rng.randrange(2) :]

    def collection(self) -> str:
        def make_feature() -> str:
            names = ("temperature", "windSpeed", "relativeHumidity")
            measurements = {
                name: self.object(value=str(self.rng.randrange(-9999, 9999) / 200))
                for name in names
            }
            return self.object(
                properties=self.object(
                    timestamp=f'"{self.rng.choice(TIMESTAMP_STRINGS)}"', **measurements
                )
            )

        return self.scratch(
            self.object(
                features=self.array(
                    *(make_feature() for _ in range(self.rng.randrange(4)))
                )
            )
        )

    def station(self) -> str:
        identifier, name = (
            json.dumps("é" * self.rng.choice([1] * 8 + [limit, limit + 1]))
            for limit in (100, 500)
        )
        degrees = (
            f"{self.rng.uniform(-10_500, 10_500):.9f}"
            for _ in range(self.rng.choice([1, 2, 2, 2, 3]))
        )
        properties = self.object(
            stationIdentifier=identifier, name=name, timeZone='"UTC"'
        )
        return self.scratch(
            self.object(
                properties=properties,
                geometry=self.object(coordinates=self.array(*degrees)),
            )
        )


def parse_json_object(text: str) -> dict | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_int=float, parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def get_nested(value, *keys: str):
    for key in keys:
        value = value.get(key) if isinstance(value, dict) else None
    return value


def parse_timestamp(value) -> datetime | None:
    pattern = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)?"
    try:
        timestamp = datetime.fromisoformat(re.fullmatch(pattern, value)[0])
    except (TypeError, ValueError):
        return None
    timestamp = timestamp.replace(tzinfo=timestamp.tzinfo or UTC)
    return timestamp if abs(timestamp.utcoffset()) <= timedelta(hours=18) else None


def validate_element(element, seen_timestamps: set) -> str | tuple:
    """Return the element's rejection reason, or its timestamp and rounded values if it is valid."""
    properties = get_nested(element, "properties")
    if not (isinstance(properties, dict) and properties):
        return "no_properties"
    if properties.get("timestamp") in (None, ""):
        return "no_timestamp"
    if not (timestamp := parse_timestamp(properties["timestamp"])):
        return "bad_timestamp"
    measurements = [
        properties.get(name)
        for name in ("temperature", "windSpeed", "relativeHumidity")
    ]
    values = [get_nested(measurement, "value") for measurement in measurements]
    if not all(
        isinstance(m, dict | None) and isinstance(v, float | None)
        for m, v in zip(measurements, values)
    ):
        return "not_a_number"
    if any(abs(value or 0) >= 999.995 for value in values):
        return "overflow"
    if timestamp in seen_timestamps:
        return "repeated_instant"
    seen_timestamps.add(timestamp)
    return timestamp, *(
        None if value is None else Decimal(f"{value:.2f}") for value in values
    )


def validate_station(document: dict | None) -> str | tuple:
    """Return the station document's rejection reason, or the values to store if it is valid."""
    if document is None:
        return "malformed"
    texts = [
        get_nested(document, "properties", name)
        for name in ("stationIdentifier", "name", "timeZone")
    ]
    coordinates = get_nested(document, "geometry", "coordinates")
    lon_lat = (
        coordinates[:2]
        if isinstance(coordinates, list) and len(coordinates) >= 2
        else [None, None]
    )
    if texts[0] in (None, ""):
        return "missing_id"
    type_checks = [
        *((text, str) for text in texts),
        (coordinates, list),
        *((value, float) for value in lon_lat),
    ]
    if not all(
        isinstance(value, expected_type | None) for value, expected_type in type_checks
    ):
        return "wrong_type"
    if any(len(text or "") > limit for text, limit in zip(texts, (100, 500, 500))):
        return "too_long"
    if any(abs(value or 0) >= 9999.999999995 for value in lon_lat):
        return "overflow"
    return *texts, *(
        None if v is None else Decimal(repr(v)).quantize(Decimal("1e-8"), ROUND_HALF_UP)
        for v in lon_lat
    )


def make_responses_df(spark, bodies: list[str]):
    table = pa.table({"response_id": range(len(bodies)), "body": bodies})
    return spark.createDataFrame(table).withColumns(
        {"requested_id": F.lit("A"), "fetched_at": F.lit(at("01-30"))}
    )


def test_observation_parser_matches_reference_on_fuzzed_documents(spark):
    fuzzer = JsonFuzzer(seed=11)
    bodies = [fuzzer.collection() for _ in range(NUM_DOCUMENTS)]
    expected = {}
    for index, body in enumerate(bodies):
        document, seen = parse_json_object(body), set()
        if document is None or not isinstance(document.get("features"), list | None):
            expected[index, -1] = "malformed"
        else:
            expected |= {
                (index, n): validate_element(e, seen)
                for n, e in enumerate(document.get("features") or ())
            }

    parsed_df = parse_observations(make_responses_df(spark, bodies))
    errors = rows(parsed_df.select("response_id", F.inline("faults")))
    readings = rows(
        explode_valid_readings(parsed_df),
        "response_id",
        "position",
        EVENT_TIME,
        *MEASUREMENTS,
    )
    actual = {row[:2]: row[2] for row in errors} | {
        row[:2]: row[2:] for row in readings
    }
    assert [
        (bodies[key[0]], key, result)
        for key, result in actual.items() ^ expected.items()
    ] == []
    assert len(errors) + len(readings) == len(expected)
    assert len({reason for _, _, reason in errors}) == 7


def test_station_parser_matches_reference_on_fuzzed_documents(spark):
    fuzzer = JsonFuzzer(seed=12)
    bodies = [fuzzer.station() for _ in range(NUM_DOCUMENTS)]
    expected = {
        index: validate_station(parse_json_object(body))
        for index, body in enumerate(bodies)
    }

    parsed_df = parse_distinct_stations(make_responses_df(spark, bodies))
    errors = dict(rows(parsed_df.where("reason IS NOT NULL"), "response_id", "reason"))
    columns = (
        "station_id",
        "station_name",
        "station_timezone",
        "longitude",
        "latitude",
    )
    actual = errors | {
        row[0]: row[1:]
        for row in rows(filter_valid_stations(parsed_df), "response_id", *columns)
    }
    assert [
        (bodies[key], actual.get(key), expected[key])
        for key, _ in actual.items() ^ expected.items()
    ] == []
    assert len(set(errors.values())) == 5
