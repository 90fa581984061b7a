"""Tests for running jobs from the command line."""

import logging
from pathlib import Path

import pytest

from gaugehouse.__main__ import main
from gaugehouse.catalog import jobs
from gaugehouse.schemas import FACTS, OBSERVATION_RESPONSES, STATIONS
from tests.support import rows, write_table


@pytest.fixture(autouse=True)
def restore_log_level():
    yield
    logging.getLogger("gaugehouse").setLevel(logging.NOTSET)


@pytest.fixture
def data_dir(tmp_path):
    write_table(tmp_path, STATIONS, [(1, "A", "Alpha")])
    write_table(tmp_path, FACTS, [(1, "03-05", 7.5)])
    write_table(tmp_path, OBSERVATION_RESPONSES, [])
    return str(tmp_path)


def test_report_accepts_station_ids_and_as_of(spark, data_dir, capsys):
    main(
        [
            "insight_report",
            data_dir,
            "--station-id",
            " A",
            "--station-id",
            "B",
            "--as-of",
            "2024-03-13T00:00Z",
        ]
    )
    output = capsys.readouterr().out
    assert "Station ID: A, Station Name: Alpha, Average Temperature: 7.50" in output
    assert "No insights found for station ID: B" in output


def test_as_of_defaults_to_now_and_save_writes_results(spark, data_dir):
    main(["station_freshness", data_dir, "--save", f"{data_dir}/result"])
    assert rows(
        spark.read.parquet(f"{data_dir}/result"), "station_id", "freshness"
    ) == [("A", "silent")]


def test_job_parameters_are_cli_options_and_fail_if_sets_exit_code(spark, data_dir):
    command = [
        "station_freshness",
        data_dir,
        "--as-of",
        "2024-03-06",
        "--fail-if",
        "freshness <> 'current'",
    ]
    assert main(command) == 0
    assert (
        main(
            [
                *command,
                "--overdue-after",
                "6h",
                "--save",
                f"{data_dir}/result",
                "--format",
                "csv",
            ]
        )
        == 1
    )
    assert rows(
        spark.read.csv(f"{data_dir}/result", header=True), "station_id", "freshness"
    ) == [("A", "overdue")]


def test_custom_query_can_reference_tables_and_as_of(spark, data_dir, capsys):
    query = """SELECT concat_ws(' ', station_name, temperature, (SELECT count(*) FROM rejected_station_responses))
               FROM fact_observation JOIN dim_station USING (station_sk) WHERE observation_timestamp < :as_of"""
    main(["run_sql", data_dir, "--query", query])
    assert "Alpha 7.50 0" in capsys.readouterr().out


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(jobs()) <= set(capsys.readouterr().out.split())


def test_guide_lists_every_job():
    guide = (Path(__file__).parent.parent / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in jobs() if f"| `{name}`" not in guide] == []
