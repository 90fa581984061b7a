"""Tests for table state after maintenance jobs, including reruns."""

from datetime import date, timedelta
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gaugehouse.operators import merge
from gaugehouse.plans.maintenance import compaction
from gaugehouse.plans.maintenance.compaction import compact_facts, compact_table
from gaugehouse.plans.maintenance.dimension import (
    REJECTED_UPDATES,
    keyed_update,
    rebuild_marks,
)
from gaugehouse.plans.maintenance.publishing import EXPORT, export_observations
from gaugehouse.plans.maintenance.staged import (
    REJECTED_BATCHES,
    UNUSABLE_READINGS,
    append_station_batches,
    backfill_late_readings,
    merge_corrections,
)
from gaugehouse.plans.maintenance.summary import DAILY_SUMMARY, refresh_daily_summary
from gaugehouse.schemas import (
    DATE,
    FACT_KEY,
    FACTS,
    WATERMARK,
    STAGED,
    STATION_UPDATES,
    STATIONS,
)
from gaugehouse.sources.commits import to_epoch_day
from gaugehouse.sources.table import Table
from gaugehouse.sources.warehouse import Warehouse
from tests.support import assert_same_rows, at, rows, run, write_table


def january_epoch_days(*days: int) -> set[int]:
    return {to_epoch_day(date(2024, 1, day)) for day in days}


@pytest.fixture
def warehouse(spark, tmp_path):
    write_table(
        tmp_path,
        STATIONS,
        [(1, "A", "Alpha", None, None, None, "01-20"), (2, "B", ""), (3, "C")],
    )
    write_table(
        tmp_path, FACTS, [(1, "01-10", 1, 1), (1, "01-20", 2, 2), (2, "01-05", 3, 3)]
    )
    staged = [
        (1, "01-20", 9, None),
        (1, "01-15", 4, 4),
        (2, "01-30", 5, 5),
        (3, "01-30", 1000, 6),
        (8, "01-30", 7, 7),
    ]
    write_table(
        tmp_path, STAGED, [(n, *row, None, "01-30") for n, row in enumerate(staged)] * 2
    )
    return Warehouse(spark, tmp_path, tmp_path)


def test_invalid_batches_are_rejected_in_full_with_reasons(warehouse):
    assert rows(run(append_station_batches, warehouse, returning=FACT_KEY)) == [
        (2, at("01-30"))
    ]
    assert rows(warehouse.read(REJECTED_BATCHES)) == [
        (1, "unique:already_stored", 1),
        (3, "range:temperature", 1),
        (8, "foreign_key:station_sk", 1),
    ]
    assert rows(run(append_station_batches, warehouse)) == []
    assert warehouse.read(FACTS).count() == 4


def test_backfill_inserts_late_readings_once_and_preserves_watermarks(warehouse):
    stations = rows(warehouse.read(STATIONS))
    assert rows(run(backfill_late_readings, warehouse), *FACT_KEY) == [(1, at("01-15"))]
    assert rows(run(backfill_late_readings, warehouse)) == []
    assert rows(warehouse.read(FACTS), "temperature") == [(1,), (2,), (3,), (4,)]
    assert rows(warehouse.read(UNUSABLE_READINGS), "staged_id") == [(3,), (4,)]
    assert rows(warehouse.read(STATIONS)) == stations


def test_merge_rewrites_only_affected_partitions_and_never_regresses_watermarks(
    warehouse,
):
    fact_table = warehouse.table(FACTS)
    merged_df = run(merge_corrections, warehouse, update_columns=["temperature"])
    assert (1, at("01-20"), 9, 2, None, "updated") in rows(merged_df)
    assert fact_table.dates_written_after(0) == january_epoch_days(15, 20, 30)
    assert rows(warehouse.read(STATIONS), "station_sk", WATERMARK) == [
        (1, at("01-20")),
        (2, at("01-30")),
        (3, None),
    ]
    assert set(
        rows(
            run(merge_corrections, warehouse, update_columns=["temperature"]), "action"
        )
    ) == {("kept",)}
    assert_same_rows(fact_table.read().drop(DATE), merged_df.drop("action"))


def test_merge_shuffles_rewritten_partitions_once(warehouse, setting, monkeypatch):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    original_write = Table._write_files
    shuffle_counts = []

    def count_exchanges(df) -> int:
        return df._jdf.queryExecution().executedPlan().toString().count("Exchange")

    def count_shuffles_and_write(table, df, path, rebalance):
        if table.spec is FACTS:
            shuffle_counts.append(count_exchanges(df) + rebalance)
        original_write(table, df, path, rebalance)

    monkeypatch.setattr(Table, "_write_files", count_shuffles_and_write)
    assert count_exchanges(run(merge_corrections, warehouse)) == 0
    assert shuffle_counts == [1]
    assert warehouse.read(FACTS).columns == list(FACTS.columns)


def test_merge_splits_skewed_station_day_across_tasks(warehouse, monkeypatch):
    monkeypatch.setattr(merge, "ROWS_PER_RANGE", 100)
    timestamps = [at("01-01") + timedelta(minutes=n) for n in range(330)]
    write_table(
        warehouse.data_dir, FACTS, [(1, timestamp, 1) for timestamp in timestamps[:300]]
    )
    staged = {n: 1 if n % 2 else None for n in range(0, 330, 5)}
    write_table(
        warehouse.data_dir,
        STAGED,
        [(n, 1, timestamps[n], staged[n], None, None, "01-30") for n in staged],
    )
    expected = [
        (
            timestamps[n],
            staged.get(n, 1),
            "inserted" if n >= 300 else "kept" if n % 10 else "updated",
        )
        for n in sorted({*range(300), *staged})
    ]
    assert (
        rows(run(merge_corrections, warehouse), FACT_KEY[1], "temperature", "action")
        == expected
    )
    assert (
        warehouse.table(FACTS)
        .read(with_files=True)
        .select("file_path")
        .distinct()
        .count()
        == 4
    )


@pytest.mark.parametrize(
    ("stops_in", "mark"), [("amend", at("01-30")), ("replace_dates", None)]
)
def test_rerun_after_failure_advances_watermarks_for_committed_facts(
    warehouse, monkeypatch, stops_in, mark
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Table, stops_in, lambda *args: 1 / 0)
        run(merge_corrections, warehouse)
    write_table(warehouse.data_dir, STAGED, [])
    run(merge_corrections, warehouse)
    assert rows(warehouse.read(STATIONS), "station_sk", WATERMARK) == [
        (1, at("01-20")),
        (2, mark),
        (3, None),
    ]


def test_keyed_update_applies_valid_updates_and_records_rejections(warehouse):
    updates = [
        (1, 1, "01-30", ["station_name"], None),
        (2, 2, "01-30", ["station_name", WATERMARK], "x" * 501),
    ]
    write_table(warehouse.data_dir, STATION_UPDATES, updates)
    run(keyed_update, warehouse)
    assert rows(warehouse.read(STATIONS), "station_sk", "station_name") == [
        (1, None),
        (2, ""),
        (3, None),
    ]
    assert rows(warehouse.read(REJECTED_UPDATES), "update_id", "reason") == [
        (2, "length:station_name")
    ]


def test_rebuilt_watermarks_are_all_ok_on_rerun(warehouse):
    assert rows(run(rebuild_marks, warehouse), "station_sk", "state") == [
        (1, "ok"),
        (2, "behind"),
        (3, "ok"),
    ]
    assert set(rows(run(rebuild_marks, warehouse), "state")) == {("ok",)}


def test_summary_refreshes_only_changed_partitions_without_double_counting(warehouse):
    summary_table = warehouse.table(DAILY_SUMMARY)
    first_run_rows = rows(run(refresh_daily_summary, warehouse))
    assert summary_table.dates_written_after(
        summary_table.last_commit() - 1
    ) == january_epoch_days(15, 30)
    assert rows(run(refresh_daily_summary, warehouse)) == first_run_rows

    run(merge_corrections, warehouse)
    refreshed_rows = rows(
        run(refresh_daily_summary, warehouse),
        DATE,
        "readings",
        "new_readings",
        "avg_temperature",
    )
    assert [row[1:] for row in refreshed_rows] == [
        (1, 0, temperature) for temperature in (3, 1, 4, 9, 5)
    ]


def test_export_overwrites_previous_export(warehouse):
    first_run_rows = rows(run(export_observations, warehouse))
    run(export_observations, warehouse)
    export_table = warehouse.table(EXPORT)
    assert rows(export_table.read()) == first_run_rows
    assert len(export_table.dates_written_after(export_table.last_commit() - 1)) == 3


def test_compaction_splits_large_partition_into_files_with_disjoint_key_ranges(
    spark, tmp_path
):
    readings = [
        (n % 3, at("01-01") + timedelta(seconds=n), n % 100) for n in range(20_000)
    ]
    write_table(tmp_path, FACTS, [*readings, (1, "01-02")])
    warehouse = Warehouse(spark, tmp_path, tmp_path)
    partition_stats = rows(
        run(compact_facts, warehouse, target_file_bytes=40_000),
        DATE,
        "fact_rows",
        "data_files",
    )
    assert [row[1] for row in partition_stats] == [20_000, 1]
    assert partition_stats[0][2] > partition_stats[1][2] == 1
    by_file = (
        warehouse.table(FACTS)
        .read(january_epoch_days(1), with_files=True)
        .groupBy("file_path")
    )
    ranges = sorted(
        row[1:]
        for row in by_file.agg(
            F.min(F.struct(*FACT_KEY)), F.max(F.struct(*FACT_KEY))
        ).collect()
    )
    assert all(
        previous[1] < current[0] for previous, current in zip(ranges, ranges[1:])
    )


def test_compaction_preserves_rows_in_one_sorted_file_per_partition(spark, tmp_path):
    readings = [
        (n % 7, at("01-01") + timedelta(minutes=n), n % 100, n % 3)
        for n in range(2 * 1440)
    ]
    write_table(tmp_path / "source", FACTS, readings)
    source_df = Warehouse(spark, tmp_path / "source").read(FACTS)
    warehouse = Warehouse(spark, tmp_path, tmp_path)
    fact_table = warehouse.table(FACTS)
    for speed in range(3):
        fact_table.append(source_df.where(F.col("wind_speed") == speed))

    partition_stats = rows(run(compact_facts, warehouse))
    assert [(row[1], row[-1]) for row in partition_stats] == [(1440, 1), (1440, 1)]
    assert_same_rows(fact_table.read(), source_df)
    for file_uri in fact_table.read().inputFiles():
        file_keys = pq.ParquetFile(unquote(urlparse(file_uri).path)).read(
            list(FACT_KEY)
        )
        assert file_keys == file_keys.sort_by(
            [(name, "ascending") for name in FACT_KEY]
        )
    assert rows(run(compact_facts, warehouse)) == partition_stats
    assert len(fact_table.commits()) == 4


def test_compaction_writes_each_small_partition_in_separate_task(spark, tmp_path):
    write_table(
        tmp_path,
        FACTS,
        [(n % 2, at("01-01") + timedelta(hours=n)) for n in range(31 * 24)],
    )
    warehouse = Warehouse(spark, tmp_path, tmp_path)
    assert (
        rows(run(compact_facts, warehouse), "fact_rows", "data_files") == [(24, 1)] * 31
    )
    task_id = F.regexp_extract("file_path", r"/part-(\d+)", 1)
    assert (
        warehouse.table(FACTS).read(with_files=True).select(task_id).distinct().count()
        == 31
    )


def test_compaction_splits_partition_exceeding_max_rows_per_file(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(compaction, "MAX_ROWS_PER_FILE", 100)
    write_table(
        tmp_path, FACTS, [(1, at("01-01") + timedelta(seconds=n)) for n in range(250)]
    )
    partition_stats_df = run(compact_facts, Warehouse(spark, tmp_path, tmp_path))
    assert rows(partition_stats_df, "fact_rows", "stations", "data_files") == [
        (250, 1, 3)
    ]


def test_unpartitioned_table_is_compacted_in_full(warehouse):
    assert rows(run(compact_table, warehouse, name=UNUSABLE_READINGS.name)) == []
    staging_table = warehouse.table(STAGED)
    staging_table.append(staging_table.read())
    original_rows = rows(staging_table.read())
    assert rows(run(compact_table, warehouse, name=STAGED.name), "table_rows") == [
        (20,)
    ]
    assert rows(staging_table.read()) == original_rows
