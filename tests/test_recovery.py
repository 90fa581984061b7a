"""Test recovery of data that regular loads drop or corrupt. The malformed records are synthetic."""

import random
from datetime import timedelta
from decimal import Decimal

from gaugehouse.operators.ranges import merge_ranges
from gaugehouse.plans.ingest.observations import load_observations
from gaugehouse.plans.maintenance.recovery import (
    plan_refetch_requests,
    salvage_rejected_readings,
)
from gaugehouse.plans.quality.units import readings_in_standard_units
from gaugehouse.schemas import (
    FACTS,
    EVENT_TIME,
    WATERMARK,
    OBSERVATION_RESPONSES,
    STATIONS,
)
from gaugehouse.sources.warehouse import Warehouse
from tests.support import at, collection_body, feature, rows, run, write_table

MINUTE = timedelta(minutes=1)


def test_merge_ranges_matches_sequential_merge_per_key(spark, cut_series):
    rng = random.Random(6)
    starts = [
        (rng.choice("AAAB"), at("01-01") + rng.randrange(3_000) * MINUTE)
        for _ in range(400)
    ]
    ranges = [
        (key, start, start + rng.choice([0, 1, 1, 2, 5, 40]) * MINUTE)
        for key, start in starts
    ]
    expected = []
    for key, start, end in sorted(ranges):
        if (
            expected
            and expected[-1][0] == key
            and start <= expected[-1][2] + 2 * MINUTE
        ):
            _, merged_start, merged_end, count = expected.pop()
            expected.append((key, merged_start, max(merged_end, end), count + 1))
        else:
            expected.append((key, start, end, 1))
    ranges_df = spark.createDataFrame(
        ranges, "name string, start_at timestamp, end_at timestamp"
    )
    assert rows(merge_ranges(ranges_df, "name", 2 * MINUTE)) == expected


def test_nearby_outage_and_truncated_response_merge_into_one_refetch_request(
    spark, tmp_path
):
    write_table(tmp_path, STATIONS, [(1, "A", None, None, None, None, "01-30 09:00")])
    write_table(
        tmp_path, FACTS, [(1, f"01-30 {hour:02}:00") for hour in (0, 1, 2, 8, 9)]
    )
    truncated_body = collection_body(
        feature("01-30 20:00"), pagination={"next": "page/2"}
    )
    write_table(
        tmp_path, OBSERVATION_RESPONSES, [(1, "A", "01-30 21:00", truncated_body)]
    )
    query = (
        "start=2024-01-30T02%3A00%3A00%2B00%3A00&end=2024-01-30T20%3A00%3A00%2B00%3A00"
    )
    assert rows(plan_refetch_requests(spark, tmp_path), "holes", "url") == [
        (2, f"https://stations.example/stations/A/observations/?{query}")
    ]
    assert plan_refetch_requests(spark, tmp_path, bridge=60 * MINUTE).count() == 2


def test_salvage_is_idempotent_and_skips_readings_pending_load(spark, tmp_path):
    write_table(tmp_path, STATIONS, [(1, "A", None, None, None, None, "01-30 01:00")])
    write_table(tmp_path, FACTS, [(1, "01-30 01:00", 1)])
    rejected = collection_body(
        None,
        *(feature(f"01-30 0{hour}:00", 9) for hour in (1, 2, 3)),
        feature("02-01", 9),
    )
    accepted = collection_body(feature("01-30 02:00", 2))
    write_table(
        tmp_path,
        OBSERVATION_RESPONSES,
        [(1, "A", "01-30 04:00", rejected), (2, "A", "01-30 05:00", accepted)],
    )
    warehouse = Warehouse(spark, tmp_path, tmp_path)

    assert rows(run(salvage_rejected_readings, warehouse), EVENT_TIME) == [
        (at("01-30 03:00"),)
    ]
    assert rows(run(salvage_rejected_readings, warehouse)) == []
    assert rows(warehouse.read(STATIONS), WATERMARK) == [(at("01-30 01:00"),)]
    run(load_observations, warehouse)
    assert rows(warehouse.read(FACTS), "temperature") == [(1,), (2,), (9,)]


def test_units_are_converted_before_rounding(spark, tmp_path):
    def make_observation(hour: int, temperature: tuple, wind_speed: tuple) -> dict:
        observation = feature(f"01-30 0{hour}:00")
        for name, (value, unit) in {
            "temperature": temperature,
            "windSpeed": wind_speed,
        }.items():
            observation["properties"][name] = {
                "value": value,
                "unitCode": unit and f"wmoUnit:{unit}",
            }
        return observation

    body = collection_body(
        make_observation(1, (212, "degF"), (10.004, "m_s-1")),
        make_observation(2, (273.15, "K"), (10, "kt")),
        make_observation(3, (2.675, None), (None, "m_s-1")),
        make_observation(4, (5, "made_up"), (900, "m_s-1")),
    )
    write_table(tmp_path, OBSERVATION_RESPONSES, [(1, "A", "01-30", body)] * 2)
    converted_df = readings_in_standard_units(spark, tmp_path)
    assert rows(
        converted_df, "position", "temperature", "wind_speed", "foreign_units"
    ) == [
        (0, 100, Decimal("36.01"), True),
        (1, 0, Decimal("18.52"), True),
        (2, Decimal("2.67"), None, False),
        (3, None, None, True),
    ]
