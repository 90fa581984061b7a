"""Tests for atomic writes to Parquet tables and the shared directory for intermediate results."""

import shutil
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from gaugehouse.plans.maintenance.compaction import (
    compact_facts,
    compact_table,
    superseded_folders,
)
from gaugehouse.schemas import FACTS, OBSERVATION_RESPONSES, STATIONS
from gaugehouse.session import run_concurrently, materialize, temporary_results
from gaugehouse.sources import table as table_module
from gaugehouse.sources.commits import CommitLog, to_epoch_day
from gaugehouse.sources.table import ConcurrentWriteError
from gaugehouse.sources.warehouse import Warehouse
from tests.support import at, rows, write_table


def make_facts_df(spark, *keys_and_days):
    values = ", ".join(
        f"({key}, TIMESTAMP '{at(day)}', NULL, NULL, NULL)"
        for key, day in keys_and_days
    )
    return spark.sql(f"VALUES {values}").toDF(*list(FACTS.columns)[:5])


def keys(df):
    return [key for (key,) in rows(df, "station_sk")]


@pytest.fixture
def table(spark, tmp_path):
    write_table(tmp_path, FACTS, [(1, "01-01"), (2, "01-02")])
    return Warehouse(spark, tmp_path, tmp_path).table(FACTS)


def test_append_replace_and_overwrite_apply_in_commit_order(spark, table):
    snapshot_df = table.read()
    table.append(make_facts_df(spark, (3, "01-02"), (4, "01-03")))
    table.replace_dates(make_facts_df(spark, (5, "01-02")))
    table.append(make_facts_df(spark, (6, "01-02")))
    assert keys(table.read()) == [1, 4, 5, 6]
    assert keys(
        table.read([to_epoch_day("2024-01-01"), to_epoch_day("2024-01-03")])
    ) == [1, 4]
    table.overwrite(table.read().where("station_sk > 4"))
    assert keys(table.read()) == [5, 6]
    assert keys(snapshot_df) == [1, 2]


def test_failed_write_leaves_table_unchanged(spark, table):
    with pytest.raises(SparkRuntimeException):
        table.overwrite(
            table.read().withColumn("humidity", F.raise_error("made to fail"))
        )
    uncommitted_path = (
        f"{table.location}/commit=000001.overwrite..stopped/observation_date=2024-01-05"
    )
    make_facts_df(spark, (9, "01-05")).write.parquet(uncommitted_path)
    assert keys(table.read()) == [1, 2]
    table.append(make_facts_df(spark, (3, "01-03")))
    assert keys(table.read()) == [1, 2, 3]


def test_concurrent_write_conflict_commits_nothing(spark, tmp_path, table):
    stale_df = table.read()
    Warehouse(spark, tmp_path, tmp_path).table(FACTS).append(
        make_facts_df(spark, (3, "01-03"))
    )
    with pytest.raises(ConcurrentWriteError):
        table.overwrite(stale_df.where("station_sk > 1"))
    assert keys(table.read()) == [1, 2, 3]
    assert keys(table.overwrite(table.read().where("station_sk > 1"))) == [2, 3]


def test_removing_superseded_folders_preserves_table_contents(
    spark, tmp_path, tmp_path_factory, table
):
    assert rows(superseded_folders(spark, tmp_path)) == []
    table.append(make_facts_df(spark, (3, "01-03")))
    table.overwrite(table.read())
    table.replace_dates(make_facts_df(spark, (4, "01-02"), (5, "01-04")))
    table.replace_dates(make_facts_df(spark, (6, "01-04")))
    superseded = {
        Path(urlparse(uri).path) for _, uri in rows(superseded_folders(spark, tmp_path))
    }
    assert len(superseded) == 3

    pruned_dir = tmp_path_factory.mktemp("pruned") / "tables"
    shutil.copytree(
        tmp_path,
        pruned_dir,
        ignore=lambda path, names: [n for n in names if Path(path, n) in superseded],
    )
    assert (
        keys(Warehouse(spark, pruned_dir).read(FACTS))
        == keys(table.read())
        == [1, 3, 4, 6]
    )


def test_labelled_write_is_idempotent(spark, table):
    table.append(make_facts_df(spark, (3, "01-03")), "job_0")
    assert keys(table.append(make_facts_df(spark, (4, "01-03")), "job_0")) == [3]
    assert keys(table.read()) == [1, 2, 3]
    assert keys(table.written_by("job")) == [3]


@pytest.mark.parametrize(
    ("budget", "searched"), [(0, [1, 2, 3, 4]), (1, [1, 2, 4]), (3, [1, 2])]
)
def test_finds_existing_keys_with_and_without_broadcast(
    spark, table, monkeypatch, budget, searched
):
    monkeypatch.setattr(table_module, "MAX_BROADCAST_SPANS", budget)
    table.append(make_facts_df(spark, (3, "01-01"), (4, "01-02"), (5, "01-03")))
    batch_df = make_facts_df(spark, (1, "01-01"), (2, "01-02"), (6, "01-02"))
    assert keys(table.read_beside(batch_df)) == searched
    assert keys(table.missing(batch_df)) == [6]


def test_table_copy_reads_source_without_modifying_it(spark, tmp_path, table):
    table.append(make_facts_df(spark, (3, "01-02"), (4, "01-03")))
    table_copy = Warehouse(spark, tmp_path).table(FACTS)
    table_copy.replace_dates(make_facts_df(spark, (5, "01-02")))
    assert keys(table_copy.read()) == [1, 4, 5]
    assert keys(table.read()) == [1, 2, 3, 4]
    assert table_copy.location.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_create_star_schema_creates_only_missing_tables(spark, tmp_path, table):
    warehouse = Warehouse(spark, tmp_path, tmp_path)
    with pytest.raises(FileNotFoundError):
        warehouse.read(STATIONS)
    warehouse.create_star_schema()
    assert warehouse.read(STATIONS).dtypes == list(STATIONS.columns.items())
    assert keys(warehouse.read(STATIONS)) == []
    assert keys(warehouse.read(FACTS)) == [1, 2]


def test_temporary_results_deletes_only_results_created_in_context(spark):
    def materialize_and_get_path() -> Path:
        return Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)

    retained_path = materialize_and_get_path()
    with temporary_results(spark):
        temp_paths = run_concurrently(
            spark, materialize_and_get_path, materialize_and_get_path
        )
    assert retained_path.exists() and retained_path.is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert not any(path.exists() for path in temp_paths)


def test_read_includes_files_added_after_compaction(spark, tmp_path):
    data_dir = tmp_path / "a folder"
    warehouse = Warehouse(spark, data_dir, data_dir)
    for row_id in (1, 2, 3):
        response_df = spark.createDataFrame(
            [(row_id, "A", at("01-30"), "{}")], OBSERVATION_RESPONSES.ddl
        )
        response_df.write.mode("append").parquet(
            f"{data_dir}/{OBSERVATION_RESPONSES.name}.parquet"
        )
        fact_df = make_facts_df(spark, (row_id, "01-02")).select(*FACTS.key)
        fact_df.write.mode("append").parquet(f"{data_dir}/{FACTS.name}.parquet")
        response_ids = [row[0] for row in rows(warehouse.read(OBSERVATION_RESPONSES))]
        assert response_ids == keys(warehouse.read(FACTS)) == list(range(1, row_id + 1))
        compact_table(
            spark, data_dir, name=OBSERVATION_RESPONSES.name, output_dir=data_dir
        )
        compact_facts(spark, data_dir, output_dir=data_dir)


def test_read_does_not_check_commits_before_last_rewrite(spark, table, monkeypatch):
    for key in range(3, 9):
        table.append(make_facts_df(spark, (key, f"01-0{key}")))
    table.replace_dates(make_facts_df(spark, (9, "01-08")))
    is_finished, checked = CommitLog._is_finished, []
    monkeypatch.setattr(
        CommitLog,
        "_is_finished",
        lambda *args: checked.append(args[1].kind) or is_finished(*args),
    )
    partition_df = table.read([to_epoch_day("2024-01-04")])
    assert checked == ["replace"] and keys(partition_df) == [4]
    assert sum("commit=" in file for file in partition_df.inputFiles()) == 2


def test_read_of_append_only_table_opens_bounded_number_of_commits(
    spark, table, monkeypatch
):
    monkeypatch.setattr(table_module, "MAX_UNLISTED_WRITES", 3)
    for key in range(3, 11):
        table.append(make_facts_df(spark, (key, f"01-{key:02}")))
    assert (
        sum(
            "commit=" in file
            for file in table.read([to_epoch_day("2024-01-04")]).inputFiles()
        )
        == 1 + 2
    )
    assert keys(table.read()) == list(range(1, 11)) and table.superseded() == []


def test_amend_writes_only_changed_rows_until_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(table_module, "MAX_AMENDMENTS", 2)
    write_table(tmp_path, STATIONS, [(1, "A", "old"), (2, "B", "old")])
    stations = Warehouse(spark, tmp_path, tmp_path).table(STATIONS)
    for name in ("second", "first", "third"):
        stations.amend(
            stations.read()
            .where("station_sk = 2")
            .withColumn("station_name", F.lit(name))
        )
        assert rows(stations.read(), "station_sk", "station_name") == [
            (1, "old"),
            (2, name),
        ]
    commit_row_counts = [
        (commit.kind, spark.read.parquet(commit.path).count())
        for commit in stations.commits()
    ]
    assert commit_row_counts == [("amend", 1), ("amend", 1), ("overwrite", 2)]
