"""Tests for table state after load jobs, including reruns."""

from decimal import Decimal

import pytest

from gaugehouse.catalog import jobs
from gaugehouse.catalog import load_equivalent_sql
from gaugehouse.plans.ingest.backlog import replay_successive_runs
from gaugehouse.plans.ingest.observations import (
    OBSERVATION_WARNINGS,
    REJECTED_OBSERVATIONS,
    load_observations,
)
from gaugehouse.plans.ingest.runs import first_load, ingest_and_report
from gaugehouse.plans.ingest.stations import (
    REJECTED_STATIONS,
    STATION_WARNINGS,
    load_stations,
)
from gaugehouse.plans.stages.storage import surrogate_keys
from gaugehouse.schemas import (
    FACT_KEY,
    FACTS,
    WATERMARK,
    OBSERVATION_RESPONSES,
    STATION_RESPONSES,
    STATIONS,
)
from gaugehouse.sources.warehouse import Warehouse
from tests.support import (
    at,
    collection_body,
    feature,
    rows,
    run,
    run_duckdb_query,
    station_body,
    write_table,
)


@pytest.fixture
def warehouse(spark, tmp_path):
    """Station A is up to date, B's watermark lags behind its facts, and N is new. Invalid bodies are synthetic."""
    write_table(
        tmp_path,
        STATIONS,
        [(1, "A", "Old name", "UTC", 1, 1, "01-30 12:00"), (5, "B", "Beta")],
    )
    write_table(tmp_path, FACTS, [(1, "01-30 12:00", 1, 10), (5, "01-25", 7, 1)])
    station_responses = [
        ("A", "01-30", station_body("A", name="Outdated")),
        ("A", "01-30", station_body("A", name=None)),
        ("B", "01-29", station_body("B", name="Beta")),
        ("B", "01-30", "<html>"),
        ("n", "01-30", station_body("N")),
    ]
    write_table(
        tmp_path,
        STATION_RESPONSES,
        [(n, *row) for n, row in enumerate(station_responses)],
    )
    near_watermark = [
        feature(f"01-30 {time}", 2.675, 14, 50)
        for time in ("12:00:01", "12:00:00.5", "12:00", "11:00")
    ]
    observation_responses = [
        ("A", "01-30 13:00", collection_body(*near_watermark)),
        (
            "A",
            "01-30 12:30",
            collection_body(feature("01-30 12:20", 1, 1, 1), {"properties": {}}),
        ),
        ("B", "01-30 13:00", collection_body(feature("01-25", 8, 2))),
        (
            "n",
            "01-30 13:00",
            collection_body(
                feature("01-24", 3, 3, 3), feature("01-23 23:59:59", 3, 3, 3)
            ),
        ),
    ]
    write_table(
        tmp_path,
        OBSERVATION_RESPONSES,
        [(n, *row) for n, row in enumerate(observation_responses)],
    )
    return Warehouse(spark, tmp_path, tmp_path)


def test_station_upsert_overwrites_with_null_preserves_keys_and_is_idempotent(
    warehouse,
):
    first_run_df = run(load_stations, warehouse)
    stations = rows(
        first_run_df, "station_id", "station_sk", "station_name", WATERMARK, "is_new"
    )
    new_key = stations[2][1]
    assert new_key > 5
    assert stations == [
        ("A", 1, None, at("01-30 12:00"), False),
        ("B", 5, "Beta", None, False),
        ("N", new_key, "Somewhere", None, True),
    ]
    run(load_stations, warehouse)
    assert rows(warehouse.read(STATIONS)) == rows(first_run_df.drop("is_new"))
    assert rows(warehouse.read(REJECTED_STATIONS), "response_id", "reason", "body") == [
        (3, "malformed", "<html>")
    ]
    assert rows(warehouse.read(STATION_WARNINGS)) == [
        (run_id, "A", "name_or_timezone", 1) for run_id in (1, 2)
    ]


def test_observation_load_resumes_one_second_after_watermark_and_repairs_stale_watermark(
    warehouse,
):
    assert rows(run(load_observations, warehouse)) == [
        (1, at("01-30 12:00:01"), Decimal("2.67"), 14, 50)
    ]
    assert rows(run(load_observations, warehouse)) == []
    assert rows(warehouse.read(FACTS), "station_sk", "temperature") == [
        (1, 1),
        (1, Decimal("2.67")),
        (5, 7),
    ]
    assert rows(warehouse.read(STATIONS), "station_sk", WATERMARK) == [
        (1, at("01-30 12:00:01")),
        (5, at("01-25")),
    ]
    assert rows(warehouse.read(REJECTED_OBSERVATIONS), "response_id", "faults") == [
        (1, [{"position": 1, "reason": "no_properties"}])
    ]
    assert rows(warehouse.read(OBSERVATION_WARNINGS)) == [
        (run_id, "B", "relativeHumidity", 1) for run_id in (1, 2)
    ]


def test_incremental_load_skips_responses_before_fetched_since(warehouse):
    appended_df = run(load_observations, warehouse, fetched_since=at("01-30 13:00"))
    assert rows(appended_df, *FACT_KEY) == [(1, at("01-30 12:00:01"))]
    assert rows(warehouse.read(REJECTED_OBSERVATIONS)) == []


def test_strict_replay_does_not_advance_stale_watermark(warehouse):
    outcomes = rows(
        run(replay_successive_runs, warehouse), "response_id", "outcome", "loaded_rows"
    )
    assert outcomes == [(0, "loaded", 1), (1, "rejected", 0), (2, "duplicate", 0)]
    assert rows(warehouse.read(STATIONS), "station_sk", WATERMARK) == [
        (1, at("01-30 12:00:01")),
        (5, None),
    ]
    assert warehouse.read(FACTS).count() == 3


def test_failed_station_does_not_block_other_stations(warehouse):
    assert rows(
        run(ingest_and_report, warehouse, station_ids=["A", "B", " n\n", "Z"])
    ) == [
        ("A", "ok", "A", 1, None, 4),
        ("B", "station_failed", None, 0, None, None),
        ("Z", "station_failed", None, 0, None, None),
        ("n", "ok", "N", 1, None, None),
    ]
    [(new_key, watermark)] = rows(
        warehouse.read(STATIONS).where("station_id = 'N'"), "station_sk", WATERMARK
    )
    assert (new_key, watermark) in rows(warehouse.read(FACTS), *FACT_KEY)


def test_first_load_ignores_existing_dimension_and_fact_tables(spark, warehouse):
    loaded_df = first_load(spark, warehouse.data_dir)
    assert rows(loaded_df.drop("station_sk")) == [
        ("A", None, 4, at("01-30 11:00"), at("01-30 12:00:01")),
        ("B", "Beta", 1, at("01-25"), at("01-25")),
        ("N", "Somewhere", 0, None, None),
    ]
    assert len({key for (key,) in rows(loaded_df, "station_sk") if key > 0}) == 3


def test_station_load_matches_scd1_upsert_on_edge_case_tables(spark, awkward_dir):
    existing = {
        row[1]: row for row in rows(run_duckdb_query("FROM dim_station", awkward_dir))
    }
    upserted = {
        row[1]: row[:-1]
        for row in rows(
            run_duckdb_query(load_equivalent_sql()["upsert_scd1"], awkward_dir)
        )
    }
    loaded = rows(load_stations(spark, awkward_dir))
    assert {
        row[1]: (None if row[-1] else row[0], *row[1:-1]) for row in loaded
    } == existing | upserted
    assert len({row[0] for row in loaded}) == len(loaded)
    assert rows(surrogate_keys(spark, awkward_dir)) == sorted(
        (row[1], row[0]) for row in loaded if row[-1]
    )


@pytest.mark.parametrize("name", ["load_stations", "stream_station_upsert"])
def test_new_surrogate_key_does_not_collide_with_keys_in_fact_table(warehouse, name):
    write_table(warehouse.data_dir, FACTS, [(key, "01-10") for key in range(3000)])
    run(jobs()[name], warehouse)
    assert dict(rows(warehouse.read(STATIONS), "station_id", "station_sk"))["N"] >= 3000
