import os
from pathlib import Path

import pytest

from gaugehouse.catalog import jobs
from gaugehouse.operators.series import MAX_ROWS_SETTING
from gaugehouse.session import start_session
from tests.awkward_tables import write_edge_case_tables
from tests.support import rows, write_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "3g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
    }
    session = start_session("gaugehouse tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


def sample_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def result(spark, tmp_path):
    """Return a helper that writes input tables, runs a job on them and collects its rows."""

    def run_job(job_name: str, tables: dict, *columns: str) -> list[tuple]:
        for spec, records in tables.items():
            write_table(tmp_path, spec, records)
        return rows(jobs()[job_name](spark, tmp_path), *columns)

    return run_job


@pytest.fixture
def setting(spark):
    """Yield a helper that overrides a Spark config value for the duration of one test."""
    original_values = {}

    def set_conf(key: str, value) -> None:
        original_values.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def cut_series(setting):
    """Lower the row threshold so that even small series are split into segments."""
    setting(MAX_ROWS_SETTING, 25)
