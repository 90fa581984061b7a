"""Tests for reports over stored readings, with hand-computed results covering both sides of each boundary."""

from datetime import date
from decimal import Decimal

from gaugehouse.schemas import FACTS, STATIONS
from tests.support import at


def wind_rows(station_sk: int, speeds: dict) -> list[tuple]:
    return [(station_sk, ts, None, speed) for ts, speed in speeds.items()]


def temperatures(station_sk: int, readings: dict) -> list[tuple]:
    return [(station_sk, *reading) for reading in readings.items()]


def test_high_wind_episode_ends_on_speed_below_fifty_or_gap_over_six_hours(result):
    speeds = {
        "01-01 00:00": 50,
        "01-01 03:00": None,
        "01-01 06:00": 70,
        "01-01 07:00": 70,
    }
    speeds |= {"01-01 13:00:00.000001": 60, "01-01 14:00": 49.99, "01-01 15:00": 51}
    after_gap_ts = at("01-01 13:00:00.000001")
    assert result("high_wind_episodes", {FACTS: wind_rows(1, speeds)}) == [
        (1, at("01-01 00:00"), at("01-01 07:00"), 3, 70, at("01-01 06:00")),
        (1, after_gap_ts, after_gap_ts, 1, 60, after_gap_ts),
        (1, at("01-01 15:00"), at("01-01 15:00"), 1, 51, at("01-01 15:00")),
    ]


def test_largest_wind_swing_preserves_sign_and_breaks_ties_by_earliest_time(result):
    facts = wind_rows(
        1,
        {
            "01-23 23:59:59.999999": 200,
            "01-24": 40,
            "01-25": None,
            "01-26": 10,
            "01-27": 40,
        },
    )
    facts += wind_rows(2, {"01-30": 5, "02-09": 5}) + wind_rows(
        3, {"01-23": 1, "01-25": 9}
    )
    facts += wind_rows(9, {"01-25": 1, "01-26": 9})
    assert result(
        "largest_wind_swing", {FACTS: facts, STATIONS: enumerate("ABC", start=1)}
    ) == [
        ("A", at("01-24"), at("01-26"), 40, 10, -30),
        ("B", at("01-30"), at("02-09"), 5, 5, 0),
    ]


def test_latest_conditions_tracks_timestamp_per_measurement_and_excludes_future_readings(
    result,
):
    facts = [(1, "01-01", 1, 2), (1, "01-31", 3), (1, "01-31 00:00:00.000001", 9, 9, 9)]
    assert result(
        "latest_conditions", {FACTS: facts, STATIONS: enumerate("AB", start=1)}
    ) == [
        ("A", 3, at("01-31"), 2, at("01-01"), None, None),
        ("B", None, None, None, None, None, None),
    ]


def test_stuck_sensor_run_requires_at_least_six_readings_and_twelve_hours(result):
    first_five = {f"01-01 0{hour}:00": 7 for hour in range(5)}
    facts = temperatures(
        1, first_five | {"01-01 08:00": None, "01-01 12:00": 7, "01-02": 8, "01-03": 7}
    )
    facts += temperatures(2, first_five | {"01-01 11:59:59.999999": 7})
    facts += temperatures(3, first_five | {"01-01 04:00": None, "01-09": 7})
    facts += temperatures(4, first_five | {"01-01 08:00": 7.01, "01-01 12:00": 7})
    assert result("stuck_sensor_runs", {FACTS: facts}) == [
        (1, at("01-01"), at("01-01 12:00"), 7, 6)
    ]


def test_spike_differs_by_over_ten_degrees_from_both_neighbours_within_six_hours(
    result,
):
    facts = temperatures(
        1, {"01-01": 0, "01-01 06:00": 10.01, "01-01 07:00": None, "01-01 12:00": 0}
    )
    facts += temperatures(1, {"01-01 13:00": 20})
    facts += temperatures(2, {"01-01": 0, "01-01 01:00": 10, "01-01 02:00": -5})
    facts += temperatures(
        3, {"01-01": 0, "01-01 06:00:00.000001": 30, "01-01 07:00": 0}
    )
    facts += temperatures(4, {"01-01": 0, "01-01 01:00": 20, "01-01 02:00": 40})
    assert result("temperature_spikes", {FACTS: facts}) == [
        (1, at("01-01 06:00"), Decimal("10.01"), 0, 0),
        (1, at("01-01 12:00"), 0, Decimal("10.01"), 20),
    ]


def test_weekly_completeness_counts_upper_bound_reading_but_excludes_it_from_coverage(
    result,
):
    facts = temperatures(
        1,
        {
            "01-21 23:59:59.999999": 1,
            "01-22": 1,
            "01-22 00:59": 1,
            "01-22 01:00": 1,
            "01-29": 1,
        },
    )
    facts += [(1, "01-25", None, 3), (1, "01-29 00:00:00.000001", 1)]
    assert result(
        "weekly_completeness", {FACTS: facts, STATIONS: enumerate("AB", start=1)}
    ) == [
        ("A", 5, 1, 4, 5, 1, 2),
        ("B", 0, 0, 0, 0, 0, 0),
    ]


def test_weekly_history_counts_monday_midnight_in_both_weeks_and_compares_only_consecutive_weeks(
    result,
):
    facts = temperatures(
        1, {"01-03": -1.01, "01-08": -1, "01-23": 4, "01-30": None}
    ) + [(9, "01-03", 1)]
    assert result(
        "weekly_temperature_history", {FACTS: facts, STATIONS: [(1, "A")]}
    ) == [
        ("A", date(2024, 1, 1), 2, Decimal("-1.01"), None),
        ("A", date(2024, 1, 8), 1, -1, Decimal("0.01")),
        ("A", date(2024, 1, 22), 1, 4, None),
        ("A", date(2024, 1, 29), 0, None, None),
    ]


def test_rollup_distinguishes_null_and_empty_timezones_from_subtotals(result):
    facts = [
        (1, "01-22", 1, 5),
        (1, "01-29", 1.01),
        (2, "01-22", 10),
        (2, "01-29 00:00:01", 99),
        (9, "01-22", 99),
    ]
    week_start = date(2024, 1, 22)
    week_end = date(2024, 1, 29)
    assert result(
        "zone_week_rollup", {FACTS: facts, STATIONS: [(1, "A", None, ""), (2, "B")]}
    ) == [
        ("all", None, None, 2, 3, 4, 5),
        ("day", None, week_start, 2, 2, Decimal("5.5"), 5),
        ("day", None, week_end, 1, 1, Decimal("1.01"), None),
        ("zone", "", None, 1, 2, Decimal("1.01"), 5),
        ("zone", None, None, 1, 1, 10, None),
        ("zone_day", "", week_start, 1, 1, 1, 5),
        ("zone_day", "", week_end, 1, 1, Decimal("1.01"), None),
        ("zone_day", None, week_start, 1, 1, 10, None),
    ]
