"""Job tests with hand-computed results, covering both sides of each boundary."""

from datetime import date
from decimal import Decimal

import pytest

from gaugehouse.schemas import FACTS, OBSERVATION_RESPONSES, STATION_RESPONSES, STATIONS
from tests.support import at, collection_body, feature, station_body

HOUR_US = 3_600_000_000


def test_rolling_week_window_spans_exactly_168_hours(result):
    facts = [
        (1, "01-01", -10),
        (1, "01-08", -0.01),
        (1, "01-08 00:00:00.000001", 2.02),
        (1, "01-09"),
        (2, "01-09"),
    ]
    assert result("rolling_week_temperature", {FACTS: facts}) == [
        (1, at("01-01"), 1, -10, 0),
        (1, at("01-08"), 2, Decimal("-5.01"), 5),
        (1, at("01-08 00:00:00.000001"), 2, Decimal("1.01"), Decimal("1.01")),
        (1, at("01-09"), 2, Decimal("1.01"), None),
        (2, at("01-09"), 0, None, None),
    ]


def test_hourly_series_interpolates_gaps_of_at_most_six_hours(result):
    facts = [
        (1, "01-01 00:30", 0),
        (1, "01-01 03:00"),
        (1, "01-01 06:30", 12),
        (1, "01-01 12:30:00.000001", 1),
    ]
    actual = result(
        "hourly_temperature_series",
        {FACTS: [*facts, (1, "01-01 13:00", 5), (2, "01-01 00:30", 9)]},
    )
    assert actual == [
        *(
            (1, at(f"01-01 0{hour}:00"), pytest.approx(2 * hour - 1), True)
            for hour in range(1, 7)
        ),
        (1, at("01-01 13:00"), 5, False),
    ]


def test_wind_change_history_requires_both_readings_in_lookback_window(result):
    facts = [
        (1, "01-01", None, 10),
        (1, "01-03"),
        (1, "01-07", None, 30),
        (1, "01-08 00:00:00.000001", None, 25),
    ]
    tables = {
        FACTS: [*facts, (9, "01-01", None, 1), (9, "01-02", None, 2)],
        STATIONS: [(1, "A")],
    }
    assert result("wind_change_history", tables) == [
        *(("A", date(2024, 1, day), 1, 20) for day in (7, 8)),
        *(("A", date(2024, 1, day), 1, -5) for day in range(9, 15)),
    ]


def test_reporting_gap_must_exceed_three_times_lower_median_interval(result):
    # The intervals are 1, 1, 3 and just over 3 hours.
    times = ["00:00", "01:00", "02:00", "05:00", "08:00:00.000001"]
    facts = [
        *((1, f"01-01 {time}") for time in times),
        (2, "01-01"),
        (3, "01-01"),
        (3, "01-20"),
    ]
    assert result("reporting_gaps", {FACTS: facts}) == [
        (1, at("01-01 05:00"), at("01-01 08:00:00.000001"), HOUR_US)
    ]


def test_station_history_creates_version_for_each_change_including_reverts(result):
    names = [
        ("01-01", "Old"),
        ("01-02", "Old"),
        ("01-03", "Tied"),
        ("01-03", None),
        ("01-04", None),
        ("01-05", "Old"),
    ]
    responses = [
        (response_id, "a", day, station_body("A", name))
        for response_id, (day, name) in enumerate(names)
    ]
    tables = {STATION_RESPONSES: [*responses, responses[0], (9, "a", "01-06", "{")]}
    assert result(
        "station_history",
        tables,
        "station_id",
        "version",
        "station_name",
        "valid_from",
        "valid_to",
    ) == [
        ("A", 1, "Old", at("01-01"), at("01-03")),
        ("A", 2, None, at("01-03"), at("01-05")),
        ("A", 3, "Old", at("01-05"), None),
    ]


def test_load_summary_counts_only_new_readings_in_fetch_window(result):
    def make_body(*timestamps: str) -> str:
        return collection_body(*map(feature, timestamps))

    response = (
        1,
        "A",
        "01-31",
        make_body(
            "01-30 00:00:00.999999", "01-30 00:00:01", "01-31", "01-31 00:00:00.000001"
        ),
    )
    no_watermark_response = (3, "B", "01-31", make_body("01-23 23:59:59", "01-24"))
    tables = {
        STATIONS: [(1, "A", None, None, None, None, "01-30"), (2, "B"), (3, "C")],
        FACTS: [(2, "01-24")],
        OBSERVATION_RESPONSES: [
            response,
            response,
            (2, "A", "01-31", "["),
            no_watermark_response,
        ],
    }
    assert result("load_summary", tables) == [
        (1, 2, 1, 2, True, at("01-31"), at("01-30"), at("01-31")),
        (2, 1, 0, 0, False, None, None, at("01-24")),
        (3, 0, 0, 0, False, None, None, None),
    ]


def test_local_daily_summary_handles_timezone_unsupported_by_java(result):
    tables = {
        STATIONS: [(1, "A", None, "ROC"), (2, "B", None, "roc")],
        FACTS: [(1, "01-01 15:59:59.999999"), (1, "01-01 16:00"), (2, "01-01 16:00")],
    }
    assert result(
        "local_daily_summary",
        tables,
        "station_id",
        "local_date",
        "zone_used",
        "readings",
    ) == [
        ("A", date(2024, 1, 1), "ROC", 1),
        ("A", date(2024, 1, 2), "ROC", 1),
        ("B", date(2024, 1, 1), "UTC", 1),
    ]


@pytest.mark.parametrize(
    ("job", "spec", "sound"),
    [
        ("station_violations", STATION_RESPONSES, station_body("A")),
        (
            "observation_violations",
            OBSERVATION_RESPONSES,
            collection_body(feature("01-30")),
        ),
    ],
)
def test_trailing_content_after_json_object_is_malformed(result, job, spec, sound):
    # These suffixes are crafted to mimic the JSON envelope that wraps a body during parsing.
    suffixes = [
        " \n",
        ', {"_end_of_text": true}]} garbage',
        f'], "_values": [{sound}',
        f", {sound}",
        "]}",
        ", null",
    ]
    responses = [
        (response_id, "A", "01-30", sound + suffix)
        for response_id, suffix in enumerate(suffixes)
    ]
    assert result(job, {spec: responses}, "response_id", "reason") == [
        (n, "malformed") for n in range(1, len(suffixes))
    ]
