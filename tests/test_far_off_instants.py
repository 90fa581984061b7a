"""Tests that valid readings with UTC timestamps in the years 0 and 10000 are processed normally."""

import shutil

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugehouse.catalog import jobs
from gaugehouse.schemas import (
    DATE,
    FACTS,
    EVENT_TIME,
    OBSERVATION_RESPONSES,
    STAGED,
    STATIONS,
)
from gaugehouse.sources.warehouse import Warehouse
from tests.support import collection_body, rows, run, write_table

EARLY = "0001-01-01T00:00:00+01:00"
USUAL = "2024-01-30T00:00:00Z"
LATE = "9999-12-31T23:59:59-05:00"
ALL_YEARS = [(0,), (2024,), (10000,)]


@pytest.fixture(scope="module")
def far_off_dir(spark, tmp_path_factory):
    """Write tables where the three timestamps are pending for station 1, and both stored and staged for station 2."""
    directory = tmp_path_factory.mktemp("far_off")
    write_table(directory, STATIONS, [(1, "A"), (2, "B"), (3, "C")])
    features = [
        {"properties": {"timestamp": timestamp}} for timestamp in (EARLY, USUAL, LATE)
    ]
    responses = [
        (1, "A", "01-31", collection_body(*features)),
        (2, "C", "01-31", collection_body(None, *features)),
    ]
    write_table(directory, OBSERVATION_RESPONSES, responses)
    readings_df = spark.range(6).selectExpr(
        "id AS staged_id",
        "id div 3 + 1 AS station_sk",
        f"timestamp(array('{EARLY}', '{USUAL}', '{LATE}')[int(id % 3)]) AS {EVENT_TIME}",
        *(f"id AS {name}" for name in ("temperature", "wind_speed", "humidity")),
        "timestamp_seconds(id) AS received_at",
    )
    warehouse = Warehouse(spark, directory, directory)
    warehouse.table(STAGED).append(readings_df)
    warehouse.table(FACTS).append(
        readings_df.where("station_sk = 2").withColumn("humidity", F.lit(99))
    )
    return directory


def collect_years(df: DataFrame, time_column: str, *other_columns: str) -> list[tuple]:
    return rows(df.select(F.year(time_column), *other_columns))


@pytest.mark.parametrize(
    ("name", "columns", "expected"),
    [
        ("stream_ingest", [EVENT_TIME], ALL_YEARS[1:]),
        ("append_station_batches", [EVENT_TIME], ALL_YEARS),
        ("unique_key_check", [EVENT_TIME], ALL_YEARS),
        ("backfill_late_readings", [EVENT_TIME], ALL_YEARS[:1]),
        ("salvage_rejected_readings", [EVENT_TIME], ALL_YEARS[:2]),
        ("stream_deduplicate_readings", [EVENT_TIME], ALL_YEARS),
        (
            "stream_weekly_temperature",
            ["week_start"],
            [(year,) for year in (0, 0, 2024, 2024, 9999, 9999)],
        ),
        (
            "refresh_daily_summary",
            [DATE, "new_readings"],
            [(*year, new) for year in ALL_YEARS for new in (0, 1)],
        ),
        (
            "merge_corrections",
            [EVENT_TIME, "action"],
            [(*year, a) for year in ALL_YEARS for a in ("inserted", "updated")],
        ),
    ],
)
def test_jobs_return_extreme_timestamps(spark, far_off_dir, name, columns, expected):
    assert collect_years(jobs()[name](spark, far_off_dir), *columns) == expected


def test_reports_account_for_extreme_timestamps(spark, far_off_dir):
    outcome_counts = dict(
        rows(
            jobs()["reconcile_landed_readings"](spark, far_off_dir), "fate", "readings"
        )
    )
    assert outcome_counts["too_late"] == outcome_counts["future"] == 1
    replayed_df = jobs()["replay_successive_runs"](spark, far_off_dir)
    assert rows(replayed_df, "outcome", "loaded_rows") == [
        ("loaded", 1),
        ("rejected", 0),
    ]
    assert rows(
        jobs()["stream_max_wind_speed_change"](spark, far_off_dir),
        "max_wind_speed_change",
    ) == [(1,), (1,)]


def test_compaction_handles_extreme_partition_dates(spark, far_off_dir, tmp_path):
    directory = shutil.copytree(far_off_dir, tmp_path / "tables")
    warehouse = Warehouse(spark, directory, directory)
    run(jobs()["append_station_batches"], warehouse)
    partition_stats_df = run(jobs()["compact_facts"], warehouse)
    assert collect_years(partition_stats_df, DATE, "fact_rows", "data_files") == [
        (*year, 2, 1) for year in ALL_YEARS
    ]
