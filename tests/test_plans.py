"""Test that physical plans include the optimizations needed for large tables."""

import contextlib
import io
import re

import pytest

from gaugehouse.catalog import load_equivalent_sql
from gaugehouse.operators import narrowing
from gaugehouse.plans.ingest.observations import flatten_observation_documents
from gaugehouse.plans.ingest.runs import ingest_and_report
from gaugehouse.plans.ingest.stations import flatten_station_documents
from gaugehouse.plans.insights.temperature import avg_temperature_last_week_all
from gaugehouse.plans.insights.wind import (
    max_wind_speed_change,
    max_wind_speed_change_all,
)
from gaugehouse.plans.insights.zones import local_daily_summary, top_stations_by_zone
from gaugehouse.schemas import FACTS, STATIONS
from gaugehouse.sources import table
from gaugehouse.sources.warehouse import Warehouse
from tests.support import assert_same_rows, rows, run_duckdb_query


def explain_plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@pytest.fixture(scope="module")
def stored_dir(spark, small_dir, tmp_path_factory):
    """Write the star schema with the date partitioning used by the load jobs and return its directory."""
    output_dir = tmp_path_factory.mktemp("stored")
    for spec in (STATIONS, FACTS):
        Warehouse(spark, output_dir, output_dir).table(spec).overwrite(
            Warehouse(spark, small_dir).read(spec)
        )
    return output_dir


def test_weekly_average_prunes_partitions_and_columns(spark, stored_dir):
    plan = explain_plan(avg_temperature_last_week_all(spark, stored_dir))
    assert re.search(r"PartitionFilters: .*>= 2024-01-22.*<= 2024-01-29", plan)
    assert "GreaterThanOrEqual(observation_timestamp" in plan
    assert (
        "ReadSchema: struct<station_sk:bigint,observation_timestamp:timestamp,temperature:decimal(5,2)>"
        in plan
    )


def test_single_station_filter_is_pushed_down(spark, stored_dir):
    key, station_id = Warehouse(spark, stored_dir).read(STATIONS).first()[:2]
    assert f"EqualTo(station_sk,{key})" in explain_plan(
        max_wind_speed_change(spark, stored_dir, station_ids=station_id)
    )


def test_long_series_windows_are_partitioned_by_segment(spark, stored_dir, cut_series):
    plan = explain_plan(max_wind_speed_change_all(spark, stored_dir))
    assert re.search(
        r"windowspecdefinition\(station_sk#\w+, _segment#\w+, observation_timestamp",
        plan,
    )
    assert not re.search(
        r"windowspecdefinition\(station_sk#\w+, observation_timestamp", plan
    )


@pytest.mark.parametrize(
    ("job", "parsers"),
    [(flatten_station_documents, 1), (flatten_observation_documents, 2)],
)
def test_json_parsing_is_not_duplicated_and_uses_no_python_udfs(
    spark, small_dir, job, parsers
):
    """Collections use a second, fallback parser for bodies that do not match the declared schema."""
    plan = explain_plan(job(spark, small_dir))
    assert plan.count("from_json(") == parsers
    assert "Python" not in plan and "Arrow" not in plan


def test_station_filter_too_large_to_broadcast_gives_same_result(
    spark, stored_dir, monkeypatch
):
    ids_df = (
        Warehouse(spark, stored_dir)
        .read(STATIONS)
        .where("station_sk < 12")
        .selectExpr("station_id AS raw_id")
    )
    prefiltered_df = max_wind_speed_change(spark, stored_dir, station_ids=ids_df)
    monkeypatch.setattr(narrowing, "MAX_BROADCAST_BYTES", 0)
    full_scan_df = max_wind_speed_change(spark, stored_dir, station_ids=ids_df)
    assert explain_plan(full_scan_df).count("LeftSemi") < explain_plan(
        prefiltered_df
    ).count("LeftSemi")
    assert rows(full_scan_df) == rows(prefiltered_df) != []


def test_ingest_and_report_works_with_broadcast_disabled(
    spark, awkward_dir, setting, monkeypatch
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(narrowing, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(table, "MAX_BROADCAST_SPANS", 0)
    expected = run_duckdb_query(load_equivalent_sql()["ingest_and_report"], awkward_dir)
    assert_same_rows(ingest_and_report(spark, awkward_dir), expected)


def test_top_n_limit_is_applied_before_shuffle(spark, stored_dir):
    assert re.search(
        r"row_number\(\), 5, Partial",
        explain_plan(top_stations_by_zone(spark, stored_dir)),
    )


def test_shuffle_join_splits_skewed_station_partition(spark, tmp_path, setting):
    stations = spark.range(500).selectExpr(
        "id AS station_sk", "string(id) AS station_id"
    )
    facts = spark.range(0, 90_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id % 500) AS station_sk",
        "timestamp_seconds(id) AS observation_timestamp",
    )
    stations.write.parquet(f"{tmp_path}/{STATIONS.name}.parquet")
    facts.write.parquet(f"{tmp_path}/{FACTS.name}.parquet")
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.shuffle.partitions", 50)
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    summary = local_daily_summary(spark, tmp_path)
    assert sum(row.readings for row in summary.collect()) == 90_000
    assert "skew=true" in explain_plan(summary)
