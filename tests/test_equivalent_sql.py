"""Tests that each job with an equivalent SQL query returns exactly the same rows as that query."""

import pytest

from gaugehouse import schemas
from gaugehouse.catalog import load_equivalent_sql, jobs
from tests.support import assert_same_rows, run_duckdb_query, write_table

STATEMENTS = load_equivalent_sql()

# MAIN_JOBS are also tested on the sample tables, and EAGER_JOBS on empty tables.
MAIN_JOBS = [
    "ingest_and_report",
    "load_observations",
    "avg_temperature_last_week",
    "avg_temperature_last_week_all",
    "max_wind_speed_change",
    "max_wind_speed_change_all",
    "insight_report",
]
EAGER_JOBS = [
    "cluster_station_climates",
    "colocated_station_groups",
    "compact_facts",
    "forecast_next_day_temperature",
    "impute_missing_humidity",
    "ingest_and_report",
    "merge_corrections",
    "publish_to_database",
    "refresh_daily_summary",
    "stream_ingest",
]


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_sql_on_edge_case_tables(spark, awkward_dir, cut_series, name):
    expected = run_duckdb_query(STATEMENTS[name], awkward_dir)
    assert expected.num_rows, "the comparison would be empty"
    assert_same_rows(jobs()[name](spark, awkward_dir), expected)


@pytest.mark.parametrize("name", MAIN_JOBS)
def test_job_matches_sql_on_sample_tables(spark, medium_dir, name):
    assert_same_rows(
        jobs()[name](spark, medium_dir), run_duckdb_query(STATEMENTS[name], medium_dir)
    )


@pytest.mark.parametrize("name", EAGER_JOBS)
def test_job_returns_no_rows_on_empty_tables(spark, tmp_path, name):
    for spec in vars(schemas).values():
        if isinstance(spec, schemas.TableSpec):
            write_table(tmp_path, spec, [])
    assert jobs()[name](spark, tmp_path).collect() == []
