"""Audit and lookup tests with hand-computed results. All documents, including malformed ones, are synthetic."""

from gaugehouse.schemas import (
    FACTS,
    OBSERVATION_RESPONSES,
    STAGED,
    STATION_REQUESTS,
    STATION_RESPONSES,
    STATION_UPDATES,
    STATIONS,
)
from tests.support import at, collection_body, feature, station_body


def duplicated_response_rows(*responses: tuple) -> list[tuple]:
    """Build response rows with sequential IDs from 1, duplicating each to simulate redelivery."""
    return [
        (response_id, *response)
        for response_id, response in enumerate(responses, start=1)
    ] * 2


def request_rows(*raw_ids: str | None) -> list[tuple]:
    return [(request_id, raw_id, "01-30") for request_id, raw_id in enumerate(raw_ids)]


def station_with_watermark(station_sk: int, station_id: str, watermark: str) -> tuple:
    return station_sk, station_id, None, None, None, None, watermark


def test_domain_check_accepts_boundary_values_and_reports_each_violation_once(result):
    tables = {
        STAGED: [
            (1, 1, "01-01", 999.99, -999.99),
            *[(2, None, None, -1000, None, 1000)] * 2,
        ],
        STATION_UPDATES: [(3, None, "01-01", [], "🙂" * 500, "x" * 500 + " ")],
        STATIONS: [(4, "é" * 100), (5, "é" * 101, "x" * 501)],
    }
    assert result("column_domain_check", tables) == [
        ("dim_station", 5, "station_id", "length"),
        ("dim_station", 5, "station_name", "length"),
        ("staged_observations", 2, "humidity", "range"),
        ("staged_observations", 2, "observation_timestamp", "not_null"),
        ("staged_observations", 2, "station_sk", "not_null"),
        ("staged_observations", 2, "temperature", "range"),
        ("station_updates", 3, "station_sk", "not_null"),
        ("station_updates", 3, "station_timezone", "length"),
    ]


def test_foreign_key_check_counts_orphans_per_table_excluding_duplicates_and_null_keys(
    result,
):
    tables = {
        STATIONS: [(1, "A")],
        FACTS: [(1, "01-01"), (7, "01-02"), (7, "01-05")],
        STAGED: [(1, 7), (1, 7), (2, 7), (3, None, "01-01")],
        STATION_UPDATES: [(1, 8, "01-03"), (1, 8, "01-03"), (2, 1, "01-04")],
    }
    assert result("foreign_key_check", tables) == [
        ("fact_observation", 7, 2, at("01-02"), at("01-05")),
        ("staged_observations", 7, 2, None, None),
        ("station_updates", 8, 1, at("01-03"), at("01-03")),
    ]


def test_schema_drift_uses_last_duplicate_json_key_and_includes_invalid_responses(
    result,
):
    body = '{"features": [null, {"properties": []}, {"properties": {"gust": 1, "gust": null, "timestamp": true}}]}'
    responses = duplicated_response_rows(
        ("A", "01-01", body),
        (
            "B",
            "01-02",
            collection_body({"properties": {"gust": None, "Timestamp": []}}),
        ),
        ("C", "01-03", body[:-1]),
    )
    assert result("document_schema_drift", {OBSERVATION_RESPONSES: responses}) == [
        ("Timestamp", "array", 1, 1, at("01-02"), at("01-02"), False),
        ("gust", "null", 2, 2, at("01-01"), at("01-02"), False),
        ("timestamp", "boolean", 1, 1, at("01-01"), at("01-01"), True),
    ]


def test_optional_field_audit_accepts_zero_and_whitespace_and_skips_rejected_responses(
    result,
):
    documents = duplicated_response_rows(
        ("A", "01-01", station_body("A", "", None, [1])),
        ("B", "01-01", station_body("B", " ")),
    )
    valid = ("A", "01-30", collection_body(feature("01-01", 0, None, 5)))
    collections = duplicated_response_rows(
        valid, valid, ("B", "01-30", collection_body(feature("01-01"), None))
    )
    assert result(
        "optional_field_audit",
        {STATION_RESPONSES: documents, OBSERVATION_RESPONSES: collections},
    ) == [
        ("A", "coordinates", 1),
        ("A", "name_or_timezone", 1),
        ("A", "windSpeed", 2),
    ]


def test_unit_code_audit_checks_expected_unit_per_measurement(result):
    reading = feature("01-01", 1, 2, 3)
    for name, unit in {
        "temperature": "wmoUnit:degC",
        "windSpeed": "wmoUnit:degC",
        "relativeHumidity": 7,
    }.items():
        reading["properties"][name]["unitCode"] = unit
    responses = duplicated_response_rows(
        ("A", "01-30", collection_body(reading, feature("01-02", 0)))
    )
    assert result("unit_code_audit", {OBSERVATION_RESPONSES: responses}) == [
        ("A", "relativeHumidity", "", 1, None),
        ("A", "temperature", "", 1, None),
        ("A", "temperature", "wmoUnit:degC", 1, True),
        ("A", "windSpeed", "wmoUnit:degC", 1, False),
    ]


def test_truncated_response_has_no_gap_if_it_reaches_window_start(result):
    def make_page(next_page, *timestamps: str) -> str:
        return collection_body(
            *map(feature, timestamps), pagination={"next": next_page}
        )

    responses = duplicated_response_rows(
        ("A", "01-30", make_page("p", "01-29", "01-28 00:00:01")),
        ("A", "01-30", make_page("q", "01-28 00:00:01.000001")),
        ("a", "01-30", make_page("r")),
        ("A", "01-30", make_page("", "01-29")),
        ("A", "01-30", make_page(2, "01-29")),
    )
    tables = {
        OBSERVATION_RESPONSES: responses,
        STATIONS: [station_with_watermark(1, "A", "01-28")],
    }
    assert result("truncated_response_audit", tables) == [
        (1, "A", "p", 2, at("01-28 00:00:01"), at("01-28 00:00:01"), False),
        (2, "A", "q", 1, at("01-28 00:00:01.000001"), at("01-28 00:00:01"), True),
        (3, "a", "r", 0, None, at("01-24"), True),
    ]


def test_request_window_starts_one_second_after_watermark_even_if_in_future(result):
    tables = {
        STATION_REQUESTS: request_rows("A", " A\n", "a b", " ", None),
        STATIONS: [station_with_watermark(1, "A", "02-01 00:00:00.5")],
    }
    base_url = "https://stations.example/stations/"
    now = "2024-01-31T00:00:00+00:00"
    assert result("plan_requests", tables) == [
        (
            "A",
            f"{base_url}A",
            f"{base_url}A/observations/",
            False,
            "2024-02-01T00:00:01.500000+00:00",
            now,
        ),
        (
            "a b",
            f"{base_url}a b",
            f"{base_url}a b/observations/",
            True,
            "2024-01-24T00:00:00+00:00",
            now,
        ),
    ]


def test_station_key_lookup_uses_only_latest_document(result):
    responses = duplicated_response_rows(
        ("A", "01-02", station_body("A")),
        ("A", "01-01", "<html>"),
        ("a", "01-01", station_body("A")),
        ("B", "01-01", station_body("B")),
        ("B", "01-01", "<html>"),
        ("N", "01-01", station_body("N")),
    )
    tables = {
        STATION_REQUESTS: request_rows(*"AaBNX"),
        STATION_RESPONSES: responses,
        STATIONS: [station_with_watermark(1, "A", "01-28")],
    }
    assert result("station_key_lookup", tables) == [
        ("A", "same_id", "A", 1, at("01-28")),
        ("B", "invalid_document", None, None, None),
        ("N", "same_id", "N", None, None),
        ("X", "no_document", None, None, None),
        ("a", "other_id", "A", 1, at("01-28")),
    ]


def test_upsert_compares_at_eight_decimal_places_and_distinguishes_null_from_empty(
    result,
):
    responses = duplicated_response_rows(
        ("A", "01-01", station_body("A", "Ridge", "UTC", (10.000000004, 50))),
        ("B", "01-01", station_body("B", None, "", ())),
        ("N", "01-01", station_body("N")),
    )
    stations = [(1, "A", "Ridge", "UTC", 50, 10), (2, "B", "Harbour", None, 50)]
    assert result(
        "station_upsert_changes", {STATION_RESPONSES: responses, STATIONS: stations}
    ) == [
        ("A", 1, "unchanged", "", 0),
        ("B", 2, "update", "station_name,station_timezone,latitude", 2),
        ("N", None, "insert", "", 0),
    ]


def test_as_of_join_uses_latest_document_at_event_time_and_preserves_nulls(result):
    responses = duplicated_response_rows(
        ("A", "01-02", station_body("A", "First")),
        ("a", "01-02", station_body("A", "Second")),
        ("A", "01-04", station_body("A", None, "UTC", ())),
    )
    facts = [
        (1, "01-01 23:59:59.999999", 1),
        (1, "01-02", 2),
        (1, "01-09", 3),
        (9, "01-09", 4),
    ]
    tables = {
        STATION_RESPONSES: responses,
        FACTS: facts,
        STATIONS: [(1, "A", "Stored")],
    }
    assert result("readings_with_station_as_of", tables) == [
        (1, at("01-01 23:59:59.999999"), 1, None, None, None, None),
        (1, at("01-02"), 2, at("01-02"), "Second", 50, 10),
        (1, at("01-09"), 3, at("01-04"), None, None, None),
    ]


def test_alias_chains_and_cycles_are_grouped_under_latest_id(result):
    edges = [
        ("A", "01-01", "B"),
        ("B", "01-03", "C"),
        ("C", "01-03", "A"),
        ("a", "01-02", "B"),
        ("S", "01-01", "S"),
    ]
    responses = duplicated_response_rows(
        *((src, ts, station_body(dst)) for src, ts, dst in edges), ("X", "01-09", "[]")
    )
    assert result("station_alias_groups", {STATION_RESPONSES: responses}) == [
        ("A", "A", 4),
        ("B", "A", 4),
        ("C", "A", 4),
        ("S", "S", 1),
        ("a", "A", 4),
    ]
