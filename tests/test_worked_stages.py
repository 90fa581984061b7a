"""Tests for individual load and insight stages, with hand-computed results covering both sides of each boundary.

All documents are synthetic, and some are intentionally malformed.
"""

from decimal import Decimal

from gaugehouse.schemas import (
    FACT_KEY,
    FACTS,
    EVENT_TIME,
    WATERMARK,
    OBSERVATION_RESPONSES,
    STAGED,
    STATION_REQUESTS,
    STATION_RESPONSES,
    STATIONS,
)
from tests.support import at, collection_body, feature, station_body


def stations_with_watermarks(**watermarks: str | None) -> list[tuple]:
    return [
        (key, name, None, None, None, None, ts)
        for key, (name, ts) in enumerate(watermarks.items(), start=1)
    ]


def duplicated_request_rows(*raw_ids: str | None) -> list[tuple]:
    return [
        (request_id, raw_id, "01-30")
        for request_id, raw_id in enumerate(raw_ids, start=1)
    ] * 2


def duplicated_response_rows(*bodies: str | None) -> list[tuple]:
    return [
        (response_id, "A", "01-30", body)
        for response_id, body in enumerate(bodies, start=1)
    ] * 2


def test_station_position_requires_at_least_two_coordinates_with_longitude_first(
    result,
):
    bodies = (
        station_body("A", "", None, (1.5, -2, 99)),
        station_body("B", coordinates=(1,)),
        "[]",
        '{"geometry": 1}',
    )
    tables = {STATION_RESPONSES: duplicated_response_rows(*bodies)}
    assert result("station_source", tables, "response_id", "is_object") == [
        (1, True),
        (2, True),
        (3, False),
        (4, True),
    ]
    assert result("station_extract", tables) == [
        (1, "A", "", None),
        (2, "B", "Somewhere", "UTC"),
    ]
    assert result("station_coordinates", tables) == [
        (1, "A", True, 1.5, -2),
        (2, "B", False, None, None),
    ]


def test_explodes_all_features_but_extracts_readings_only_from_valid_responses(result):
    bodies = (
        collection_body(feature("01-29", 1, 0)),
        collection_body(feature("01-29"), 7),
        collection_body(),
        "{",
    )
    tables = {
        OBSERVATION_RESPONSES: duplicated_response_rows(*bodies),
        STATION_RESPONSES: duplicated_response_rows(None),
    }
    element_counts = result(
        "observation_source", tables, "response_id", "is_object", "elements"
    )
    assert element_counts == [(1, True, 1), (2, True, 2), (3, True, 0), (4, False, 0)]
    assert result("features_explode", tables) == [
        (1, 0, "object"),
        (2, 0, "object"),
        (2, 1, "number"),
    ]
    assert result("observation_extract", tables) == [
        (1, 0, "A", at("01-29"), 1, 0, None)
    ]
    assert result("mandatory_fields", tables) == [
        ("observations", 2, "A", 1, "no_properties"),
        ("observations", 4, "A", -1, "malformed"),
        ("station", 1, "A", -1, "malformed"),
    ]


def test_timestamp_parsing_applies_utc_offset_and_returns_null_for_invalid_dates(
    result,
):
    raw_timestamps = (
        "2024-01-29T00:30:00-05:30",
        "2024-02-29T00:00:00.000001Z",
        "2024-02-30T00:00:00Z",
    )
    body = collection_body(
        *({"properties": {"timestamp": ts}} for ts in raw_timestamps)
    )
    actual = result(
        "iso_timestamp_parse",
        {OBSERVATION_RESPONSES: duplicated_response_rows(body)},
        "position",
        EVENT_TIME,
    )
    assert actual == [
        (0, at("01-29 06:00")),
        (1, at("02-29 00:00:00.000001")),
        (2, None),
    ]


def test_measurement_is_rounded_as_binary_float_before_range_check(result):
    body = collection_body(
        *(
            feature("01-29", value)
            for value in (2.675, 0.125, 0.375, -999.994, 999.996, "3", None)
        )
    )
    actual = result(
        "round_measurement",
        {OBSERVATION_RESPONSES: duplicated_response_rows(body)},
        "position",
        "stored_value",
    )
    assert actual == list(
        enumerate([*map(Decimal, ("2.67", "0.12", "0.38", "-999.99")), None])
    )


def test_station_id_is_trimmed_and_case_is_preserved(result):
    tables = {
        STATION_REQUESTS: duplicated_request_rows("\t A \n", "b", " ", None),
        STATIONS: stations_with_watermarks(A=None, B=None),
        FACTS: [],
    }
    stripped = result("station_id_strip", tables, "request_id", "requested_id")
    assert stripped == [(1, "A"), (2, "b"), (3, None), (4, None)]
    assert result("station_filter", tables, "station_id") == [("A",)]
    paths = [
        url.partition("/stations/")[2] for [url] in result("request_url", tables, "url")
    ]
    assert paths == ["A", "A/observations/", "b", "b/observations/"]


def test_fetch_window_starts_one_second_after_watermark_or_defaults_to_seven_day_lookback(
    result,
):
    tables = {
        STATIONS: stations_with_watermarks(A="01-02 00:00:00.25", B=None, C="02-05")
    }
    past_start = at("01-02 00:00:01.25")
    future_start = at("02-05 00:00:01")
    week_ago = at("01-24")
    now = at("01-31")
    starts = result(
        "interval_shift", tables, "station_sk", "after_mark", "lookback_start"
    )
    assert starts == [
        (1, past_start, week_ago),
        (2, None, week_ago),
        (3, future_start, week_ago),
    ]
    assert result("fetch_window", tables) == [
        (1, past_start, now),
        (2, week_ago, now),
        (3, future_start, now),
    ]
    assert result("iso_timestamp_format", tables)[:2] == [
        (1, "2024-01-02T00:00:01.250000+00:00", "2024-01-31T00:00:00+00:00"),
        (2, "2024-01-24T00:00:00+00:00", "2024-01-31T00:00:00+00:00"),
    ]


def test_fetch_window_is_inclusive_and_only_in_window_readings_advance_watermark(
    result,
):
    timestamps = (
        "01-29 00:00:00.999999",
        "01-29 00:00:01",
        "01-31",
        "01-31 00:00:00.000001",
    )
    body = collection_body(*map(feature, timestamps))
    responses = [
        (response_id, station_id, "01-31", body)
        for response_id, station_id in enumerate("ABZ")
    ]
    tables = {
        STATIONS: stations_with_watermarks(A="01-29", B="01-31", C=None),
        OBSERVATION_RESPONSES: responses,
    }
    assert result("incremental_filter", tables, *FACT_KEY) == [
        (1, at("01-29 00:00:01")),
        (1, at("01-31")),
    ]
    assert result("advance_watermark", tables, "station_sk", WATERMARK) == [
        (1, at("01-31")),
        (2, at("01-31")),
        (3, None),
    ]


def test_key_conflict_rejects_all_station_rows_and_dry_run_leaves_table_unchanged(
    result,
):
    readings = [(1, "01-02"), (1, "01-03"), (2, "01-02"), (9, "01-02")]
    staged = [(row_id, *key, 1, 1, 1, "01-30") for row_id, key in enumerate(readings)]
    tables = {
        STATIONS: stations_with_watermarks(A=None, B=None),
        FACTS: [(1, "01-01"), (1, "01-02")],
        STAGED: staged,
    }
    assert result("append_returning", tables) == [(2, at("01-02"))]
    station_stats = result(
        "table_scan",
        {},
        "station_id",
        "fact_rows",
        "first_observation_at",
        "newest_fact_at",
    )
    assert station_stats == [("A", 2, at("01-01"), at("01-02")), ("B", 0, None, None)]


def test_week_bounds_are_inclusive_and_average_rounds_half_away_from_zero(result):
    facts = [
        (1, "01-21 23:59:59.999999", 3),
        (1, "01-22", -0.01),
        (1, "01-25"),
        (1, "01-29", 0),
    ]
    facts += [(1, "01-29 00:00:00.000001", 5.01), (9, "01-25")]
    tables = {STATIONS: stations_with_watermarks(A=None, B=None), FACTS: facts}
    expected_keys = [
        (1, at("01-22")),
        (1, at("01-25")),
        (1, at("01-29")),
        (9, at("01-25")),
    ]
    assert result("week_range_join", tables, *FACT_KEY) == expected_keys
    assert result("round_decimal", tables) == [
        (1, Decimal("-0.01"), 2, Decimal("-0.01")),
        (9, None, 0, None),
    ]
    assert result("fact_dim_join", tables, "station_id") == [("A",)] * 5
    assert result("avg_by_station", tables, "station_id", "avg_temperature") == [
        ("A", 2)
    ]


def test_wind_deltas_skip_nulls_and_apply_only_lower_time_bound(result):
    speeds = {
        "01-23 23:59:59.999999": 0,
        "01-24": 50,
        "01-25": None,
        "01-26": 10,
        "02-09": 25.5,
    }
    tables = {
        STATIONS: stations_with_watermarks(A=None),
        FACTS: [(1, ts, None, speed) for ts, speed in speeds.items()],
    }
    assert result("trailing_days_filter", tables, EVENT_TIME) == [
        (at(ts),) for ts in list(speeds)[1:]
    ]
    assert result("not_null_filter", tables, "wind_speed") == [(10,), (25.5,), (50,)]
    previous_speeds = result(
        "lag_previous_reading", tables, EVENT_TIME, "previous_speed"
    )
    assert previous_speeds == [
        (at("01-24"), None),
        (at("01-26"), 50),
        (at("02-09"), 10),
    ]
    assert result("decimal_delta", tables) == [
        (1, at("01-26"), -40),
        (1, at("02-09"), 15.5),
    ]
    assert result("max_delta_by_station", tables) == [("A", None, 50)]


def test_previous_week_bounds_roll_over_at_start_of_monday(result):
    requests = [(1, "A", "01-28 23:59:59.999999"), (2, "A", "01-29")]
    bounds = result(
        "previous_week_bounds",
        {STATION_REQUESTS: requests},
        "request_id",
        "week_start",
        "week_end",
    )
    assert bounds == [(1, at("01-15"), at("01-22")), (2, at("01-22"), at("01-29"))]


def test_station_id_resolves_from_latest_document_or_falls_back_to_requested_id(result):
    tables = {
        STATION_REQUESTS: duplicated_request_rows("old", "A", "Z"),
        STATION_RESPONSES: [
            (2, "old", "01-10", station_body("B")),
            (1, "old", "01-20", station_body("A")),
        ],
        STATIONS: stations_with_watermarks(A=None, B=None),
        FACTS: [(1, "01-25", 1, 10), (1, "01-26", 2, 4), (2, "01-25", 30)],
    }
    columns = "requested_id", "station_id", "avg_temperature", "max_wind_speed_change"
    assert result("insights_under_any_id", tables, *columns) == [
        ("A", "A", 1.5, -6),
        ("Z", "Z", None, None),
        ("old", "A", 1.5, -6),
    ]
