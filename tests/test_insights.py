"""Tests for the temperature and wind insights against hand-calculated results."""

from datetime import datetime, timedelta
from decimal import Decimal
from zoneinfo import ZoneInfo

import pytest

from gaugehouse.clock import previous_week_bounds
from gaugehouse.plans.insights.report import insight_report
from gaugehouse.plans.insights.temperature import (
    avg_temperature_last_week,
    avg_temperature_last_week_all,
    clipped_avg_temperature,
)
from gaugehouse.plans.insights.wind import (
    max_wind_speed_change,
    max_wind_speed_change_all,
)
from gaugehouse.schemas import FACTS, STATIONS
from tests.support import at, rows, write_table

ALL_IDS = ["AAA", "BBB", "CCC", "DDD", "EEE"]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    directory = tmp_path_factory.mktemp("insights")
    write_table(
        directory,
        STATIONS,
        zip(range(1, 6), ALL_IDS, ["Alpha", None, "Gamma", "Delta", "Empty"]),
    )
    facts = [
        (1, "01-21 23:59:59", 99, None),
        (1, "01-22 00:00:00", 10, None),
        (1, "01-23 23:59:59", None, 0),
        (1, "01-24 00:00:00", 20, 50),
        (1, "01-25 00:00:00", None, 10),
        (1, "01-26 00:00:00", None, None),
        (1, "01-29 00:00:00", 30.01, 25.5),
        (1, "01-29 00:00:01", 99, 26),
        (2, "01-24 00:00:00", -0.01, 30),
        (2, "01-25 06:00:00", 0, 27),
        (2, "01-26 06:00:00", None, 17),
        (3, "01-25 00:00:00", None, 5),
        (4, "01-30 00:00:00", 5, 1),
        (4, "02-02 00:00:00", 5, 9),
    ]
    write_table(directory, FACTS, facts)
    return directory


def test_weekly_average_includes_both_boundaries_and_rounds_half_away_from_zero(
    spark, data_dir
):
    assert rows(avg_temperature_last_week(spark, data_dir, station_ids=ALL_IDS)) == [
        ("AAA", "Alpha", Decimal("20.00")),
        ("BBB", None, Decimal("-0.01")),
        ("CCC", "Gamma", None),
    ]
    unrounded = dict(
        rows(
            avg_temperature_last_week_all(spark, data_dir),
            "station_id",
            "avg_temperature",
        )
    )
    assert unrounded == {"AAA": 6001 / 300, "BBB": -0.005, "CCC": None}


def test_wind_speed_changes_are_signed_skip_nulls_and_have_no_upper_time_bound(
    spark, data_dir
):
    assert rows(max_wind_speed_change_all(spark, data_dir)) == [
        ("AAA", "Alpha", Decimal("15.50")),
        ("BBB", None, Decimal("-3.00")),
        ("DDD", "Delta", Decimal("8.00")),
    ]


def test_station_ids_are_trimmed_and_case_sensitive(spark, data_dir):
    assert rows(
        max_wind_speed_change(spark, data_dir, station_ids="\tAAA\u00a0"), "station_id"
    ) == [("AAA",)]
    assert rows(max_wind_speed_change(spark, data_dir, station_ids=["aaa", " "])) == []


def test_as_of_shifts_both_time_windows(spark, data_dir):
    job_kwargs = {"station_ids": ["DDD"], "as_of": at("02-07")}
    assert rows(avg_temperature_last_week(spark, data_dir, **job_kwargs)) == [
        ("DDD", "Delta", 5)
    ]
    assert rows(max_wind_speed_change(spark, data_dir, **job_kwargs)) == []


def test_week_bounds_use_utc_regardless_of_input_timezone():
    sunday_evening = datetime(2024, 1, 28, 19, tzinfo=ZoneInfo("America/New_York"))
    assert previous_week_bounds(sunday_evening) == (at("01-22"), at("01-29"))
    assert previous_week_bounds(sunday_evening - timedelta(microseconds=1)) == (
        at("01-15"),
        at("01-22"),
    )


def test_report_distinguishes_null_from_missing_result(spark, data_dir):
    assert [
        row[2:]
        for row in rows(insight_report(spark, data_dir, station_ids=["BBB", "CCC"]))
    ] == [
        (True, "Station ID: BBB, Station Name: None, Average Temperature: -0.01"),
        (True, "Station ID: BBB, Station Name: None, Max Wind Speed Change: -3.00"),
        (True, "Station ID: CCC, Station Name: Gamma, Average Temperature: None"),
        (False, "No insights found for station ID: CCC"),
    ]


def test_average_is_rounded_only_once(spark, tmp_path):
    write_table(tmp_path, STATIONS, [(1, "AAA")])
    facts = [
        (1, at("01-22") + timedelta(minutes=n), 0.01 if n < 5_040 else 0)
        for n in range(10_081)
    ]
    write_table(tmp_path, FACTS, facts)
    assert rows(
        avg_temperature_last_week(spark, tmp_path, station_ids="AAA"), "avg_temperature"
    ) == [(0,)]


def test_sigma_clipping_iterates_and_keeps_value_at_exactly_three_sigma(
    spark, tmp_path
):
    series = {1: [0.1] * 9 + [0.7], 2: [1] * 20 + [30, 900], 3: [4]}
    facts = [
        (key, at("01-23") + timedelta(hours=n), v)
        for key in series
        for n, v in enumerate(series[key])
    ]
    write_table(tmp_path, FACTS, facts)
    assert rows(clipped_avg_temperature(spark, tmp_path)) == [
        (1, 10, 0, 0, Decimal("0.16")),
        (2, 22, 2, 2, 1),
        (3, 1, 0, 0, 4),
    ]
