"""Small versions of all input tables, covering boundary values, ties, nulls, duplicates and invalid records.

All data is synthetic, including the deliberately malformed documents.
"""

import json
import random
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

from gaugehouse import schemas
from tests.support import at, collection_body, feature, station_body, write_table

HOT_STATION_KEY = 1
UNKNOWN_KEYS = [41, 42, 9_999]

_NAMES = ["Ridge", "Ridge", "", None, ' "Two"\nlines ', "Zürich 🌧", "🌧" * 500]
_ZONES = [
    "UTC",
    "Asia/Kolkata",
    "America/St_Johns",
    "Pacific/Kiritimati",
    "EST",
    "europe/paris",
    "+02:00",
    "",
    None,
]
_COORDINATES = [
    *[(0, 0)] * 6,
    *[(48 + step * 0.04, 11) for step in range(7)],
    *[(-17, 179.99), (-17, -179.99), (-17.01, 180), (-17.2, -180)],
    *[(90, 0), (90, 120), (89.8, -60), (89.6, 10), (-89.99, 5)],
    *[(None, 3), (91, 0), (0, 180.5), (None, None), (-48, -169)],
]
_TIME_BOUNDARIES = [
    at(day) for day in ("01-15", "01-22", "01-24", "01-29", "01-30", "01-31")
]
_MALFORMED_BODIES = [
    None,
    "",
    "<html>Bad gateway</html>",
    "[]",
    "null",
    '{"features": [',
    "{} trailing",
    "{},{}",
]
_MALFORMED_ELEMENTS = [
    None,
    7,
    {"properties": {}},
    {"properties": ["timestamp"]},
    {"properties": {"timestamp": ""}},
    {"properties": {"timestamp": None}},
    {"properties": {"timestamp": 1706572800}},
    {"properties": {"timestamp": "2024-02-30T00:00:00Z"}},
    {"properties": {"timestamp": "2024-01-30"}},
    {"properties": {"timestamp": "2024-01-30T01:00:00Z", "temperature": 3}},
    feature("01-30 01:00", "3.2"),
    feature("01-30 01:00", 1, True),
    feature("01-30 01:00", 1, 2, 999.995),
]


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> None:
    rng = random.Random(seed)
    stations = _generate_stations(rng)
    facts = _generate_facts(rng, [row[0] for row in stations])
    station_ids = [row[1] for row in stations] + ["NEW1", "NEW2", "s3", "OLD"]
    tables = {
        schemas.STATION_REQUESTS: _generate_requests(rng, station_ids),
        schemas.STATION_RESPONSES: _generate_station_responses(rng, station_ids),
        schemas.OBSERVATION_RESPONSES: _generate_observation_responses(
            rng, station_ids
        ),
        schemas.STAGED: _generate_staged_readings(rng, facts),
        schemas.STATION_UPDATES: _updates(rng),
        schemas.SERVICE_REPLIES: _generate_replies(rng, station_ids),
    }
    write_table(data_dir, schemas.STATIONS, stations)
    write_table(data_dir, schemas.FACTS, rng.sample(facts, len(facts)))
    for spec, records in tables.items():
        with_duplicates = records + rng.choices(records, k=len(records) // 5)
        write_table(data_dir, spec, rng.sample(with_duplicates, len(with_duplicates)))


def _skewed_choice(rng: random.Random, values: list):
    """Return the first value a third of the time, and a uniformly random value otherwise."""
    return values[0] if rng.random() < 1 / 3 else rng.choice(values)


def _timestamp_near_boundary(
    rng: random.Random, boundaries: list[datetime] = _TIME_BOUNDARIES
) -> datetime:
    offsets = [
        0,
        0,
        1e-6,
        -1e-6,
        0.4,
        0.8,
        1,
        1.2,
        1800,
        3600,
        6 * 3600,
        7 * 3600,
        7 * 3600 + 1e-6,
        -1800,
    ]
    return rng.choice(boundaries) + timedelta(seconds=rng.choice(offsets))


def _generate_stations(rng: random.Random) -> list[tuple]:
    watermarks = [
        None,
        at("01-02"),
        at("01-30"),
        at("01-30"),
        at("01-30 00:00:00.4"),
        at("02-02"),
    ]
    base_stations = [
        (
            key,
            f"S{key}",
            rng.choice(_NAMES),
            rng.choice(_ZONES),
            *coords,
            rng.choice(watermarks) if key > 1 else at("01-29"),
        )
        for key, coords in enumerate(_COORDINATES, start=HOT_STATION_KEY)
    ]
    return [
        *base_stations,
        (-3, "S1 ", "x" * 501, None, 48, 11.01),
        (39, "S2 "),
        (40, "L" * 101),
    ]


def _generate_facts(rng: random.Random, station_keys: list[int]) -> list[tuple]:
    facts = {}
    for key in [*station_keys[:-2], *station_keys[-1:], *UNKNOWN_KEYS[:2]]:
        event_time, temperature = at("01-21 12:00"), 5
        gaps = (
            [0.25, 60, 900, 3600]
            if key == HOT_STATION_KEY
            else [3600, 3 * 3600, 6 * 3600, 6 * 3600 + 1, 20 * 3600]
        )
        for _ in range(
            600 if key == HOT_STATION_KEY else rng.choice([1, 2, 40, 40, 40])
        ):
            event_time += timedelta(seconds=rng.choice(gaps))
            if rng.random() < (0.02 if key == HOT_STATION_KEY else 0.5):
                temperature = rng.choice(
                    [-0.01, 0, 0.01, 5, 5.55, 15, 15.01, rng.randint(-2000, 3000) / 100]
                )
            reported_temp = rng.choice(
                [temperature] * 30
                + [None] * 3
                + ([] if key == HOT_STATION_KEY else [999.99, -80])
            )
            facts[key, event_time] = (
                reported_temp,
                rng.choice([None, 0, 10, 49.99, 50, 75, 75]),
                rng.choice([None, 40, 80.5]),
            )
        for _ in range(rng.choice([0, 6])):
            facts[key, _timestamp_near_boundary(rng)] = (
                rng.choice([None, 1, 2.68]),
                rng.choice([None, 2]),
                None,
            )
    facts[2, datetime(1969, 12, 31, 22, 30, tzinfo=UTC)] = (1, 60, 1)
    facts[2, datetime(1970, 1, 1, 0, 30, tzinfo=UTC)] = (3, 55, 1)
    return [(*key, *values) for key, values in facts.items()]


def _generate_requests(rng: random.Random, station_ids: list[str]) -> list[tuple]:
    padding = ["", "", " ", "\t", "\n", "\u00a0", "\u3000"]
    padded_ids = [
        rng.choice(padding) + _skewed_choice(rng, station_ids) + rng.choice(padding)
        for _ in range(120)
    ]
    return [
        (n, raw_id, _timestamp_near_boundary(rng, _TIME_BOUNDARIES[-2:]))
        for n, raw_id in enumerate([*padded_ids, None, "", " \n", "NO SUCH"])
    ]


def _generate_station_responses(
    rng: random.Random, station_ids: list[str]
) -> list[tuple]:
    coordinates = [
        (11, 48),
        (11, 48),
        (1.000000005, -1.000000005, 9),
        (None, 4),
        (5,),
        (),
        None,
        (200, -95),
    ]
    invalid_bodies = [
        *_MALFORMED_BODIES,
        '{"properties": 5}',
        station_body(""),
        station_body(12),
        station_body("S2", name=["x"]),
        station_body("S2", coordinates=("1", 2)),
        station_body("S2", coordinates={"east": 1}),
        station_body("S2", zone="z" * 501),
        station_body("S2", coordinates=(9999.999999995, 0)),
    ]
    responses = []
    for index in range(220):
        requested_id = _skewed_choice(rng, station_ids)
        returned_id = {"s3": "S3", "OLD": "s3", "S5": rng.choice(["S5", "S6"])}.get(
            requested_id, requested_id
        )
        body = station_body(
            returned_id,
            _skewed_choice(rng, _NAMES),
            _skewed_choice(rng, _ZONES[:2]),
            _skewed_choice(rng, coordinates),
        )
        responses.append(
            (
                index,
                requested_id,
                _timestamp_near_boundary(rng),
                invalid_bodies[index] if index < len(invalid_bodies) else body,
            )
        )
    return responses


def _generate_observation_responses(
    rng: random.Random, station_ids: list[str]
) -> list[tuple]:
    def make_feature(event_time: datetime) -> dict:
        zone = timezone(timedelta(minutes=rng.choice([0, 330, -210])))
        observation = feature(
            event_time.astimezone(zone),
            rng.choice([None, 1, 2.675, 2.68, 0.125, 999.994]),
            2,
        )
        observation["properties"] |= rng.choice(
            [{}, {}, {"windSpeed": None}, {"battery": [1]}, {"battery": False}]
            + [
                {"windSpeed": {"value": 0, "unitCode": code}}
                for code in ("wmoUnit:km_h-1", "wmoUnit:m_s-1", 4)
            ]
        )
        return observation

    def make_valid_features() -> list[dict]:
        return [
            make_feature(event_time)
            for event_time in sorted(
                {_timestamp_near_boundary(rng) for _ in range(rng.randrange(5))}
            )
        ]

    bodies = [*_MALFORMED_BODIES, "{}", '{"features": null}', '{"features": {}}']
    bodies += [
        collection_body(*make_valid_features(), malformed, *make_valid_features())
        for malformed in _MALFORMED_ELEMENTS
    ]
    bodies += [collection_body(*(make_feature(at("01-30 02:00")) for _ in range(3)))]
    bodies += [
        collection_body(
            *make_valid_features(), pagination={"next": rng.choice(["page/2", "", 2])}
        )
        for _ in range(20)
    ]
    bodies += [collection_body(*make_valid_features()) for _ in range(110)]
    responses = [
        (
            n,
            rng.choice(station_ids[1:]),
            _timestamp_near_boundary(rng, _TIME_BOUNDARIES[-2:]),
            body,
        )
        for n, body in enumerate(bodies)
    ]

    event_time = at("01-30 03:00")
    for response_id in range(1000, 1080):
        previous_time, event_time = event_time, event_time + timedelta(
            seconds=rng.choice([0.3, 0.4, 0.7, 1])
        )
        fetched_at = event_time + timedelta(seconds=rng.choice([0, 0, 1]))
        responses.append(
            (
                response_id,
                "S1",
                fetched_at,
                collection_body(make_feature(event_time), make_feature(previous_time)),
            )
        )
    return responses


def _generate_staged_readings(rng: random.Random, facts: list[tuple]) -> list[tuple]:
    station_keys = [*range(HOT_STATION_KEY, 15), None, *UNKNOWN_KEYS]
    values = [None, 0, 1, 2, 2.68, 30, -999.99, 999.99] * 3 + [1000, -1000]
    readings = [
        (
            _skewed_choice(rng, station_keys),
            _timestamp_near_boundary(rng),
            *rng.choices(values, k=3),
        )
        for _ in range(350)
    ]
    readings += [row for row in rng.sample(facts, 40) if row[0] < 17] + [
        (17, None, 1, 1, 1)
    ]
    readings += [
        (key, at("01-30 11:11") + timedelta(hours=n), n, n, None)
        for key in range(15, 25)
        for n in range(3)
    ]
    return [
        (index, *reading, _timestamp_near_boundary(rng, _TIME_BOUNDARIES[-3:]))
        for index, reading in enumerate(readings)
    ]


def _updates(rng: random.Random) -> list[tuple]:
    column_names = [
        *schemas.STATION_ATTRIBUTES,
        schemas.WATERMARK,
        "Station_Name",
        "station_id",
        None,
    ]
    return [
        (
            update_id,
            _skewed_choice(rng, [*range(HOT_STATION_KEY, 12), None, *UNKNOWN_KEYS]),
            rng.choice(_TIME_BOUNDARIES),
            rng.choices(column_names, k=rng.randrange(4)) if update_id % 20 else None,
            rng.choice([*_NAMES, "x" * 501]),
            rng.choice([*_ZONES, " " * 501]),
            *rng.choice(_COORDINATES),
            rng.choice([None, *_TIME_BOUNDARIES]),
        )
        for update_id in range(120)
    ]


def _generate_replies(rng: random.Random, station_ids: list[str]) -> list[tuple]:
    replies = []
    for call_id in range(120):
        station_id = _skewed_choice(rng, station_ids)
        sent_at = _timestamp_near_boundary(rng, _TIME_BOUNDARIES[-2:])
        endpoint, body = rng.choice(
            [
                (f"/stations/{station_id}", station_body(station_id)),
                (
                    f"/stations/{station_id}/observations/",
                    collection_body(feature(sent_at, 1, 2, 3)),
                ),
            ]
        )
        for attempt in rng.choice([[1], [1, 2], [1, 2, 3, 4], [2], [1, 3], [4, 5]]):
            status = rng.choice([200, 200, 200, 304, 399, 400, 404, 599, 600, None])
            response_body = (
                rng.choice([body, body, body, None])
                if status == 200
                else json.dumps({"status": status})
            )
            attempted_at = sent_at + timedelta(minutes=15 * (attempt - 1))
            replies.append(
                (
                    call_id,
                    attempt,
                    endpoint,
                    attempted_at,
                    status,
                    call_id,
                    response_body,
                )
            )
    return replies
