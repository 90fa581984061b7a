"""Tests that streaming results are independent of micro-batch boundaries and failures between writes."""

import os
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from gaugehouse.catalog import load_equivalent_sql, jobs
from gaugehouse.plans.ingest.stations import (
    REJECTED_STATIONS,
    load_stations,
    station_violations,
)
from gaugehouse.schemas import (
    FACTS,
    WATERMARK,
    OBSERVATION_RESPONSES,
    SERVICE_REPLIES,
    STAGED,
    STATION_REQUESTS,
    STATION_RESPONSES,
    STATIONS,
)
from gaugehouse.sources.table import Table
from gaugehouse.sources.warehouse import Warehouse
from gaugehouse.streaming.loads import (
    ingest_forever,
    station_upsert_stream,
    stream_station_upsert,
)
from gaugehouse.streaming.runner import run_available_now, for_each_batch, read_feed
from gaugehouse.streaming.unanswered import REQUEST_OUTCOMES, unanswered_request_stream
from tests.support import (
    assert_same_rows,
    at,
    collection_body,
    feature,
    rows,
    run,
    run_duckdb_query,
    station_body,
    write_table,
)

# Maps each job to the table where a failure is injected, right after the second micro-batch writes to it.
FAILS_AFTER = {
    "stream_ingest": "fact_observation",
    "stream_deduplicate_readings": "clean_readings",
    "stream_weekly_temperature": "weekly_temperature_readings",
    "stream_max_wind_speed_change": "wind_change_days",
    "stream_reporting_sessions": "reporting_session_arrivals",
    "stream_late_arrivals": "newest_arrivals",
    "stream_fetch_failure_alerts": "fetch_failure_windows",
    "stream_unanswered_requests": "response_times",
}


@pytest.mark.parametrize("name", FAILS_AFTER)
def test_job_recovers_from_mid_batch_failure(spark, awkward_dir, monkeypatch, name):
    original_write = Table._write
    write_counter = count(1)

    def write_and_fail(table, kind, df, label, *options):
        written = original_write(table, kind, df, label, *options)
        if table.spec.name == FAILS_AFTER[name] and next(write_counter) == 2:
            raise OSError("made to fail")
        return written

    warehouse = Warehouse(spark, awkward_dir)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made to fail"
    ):
        patch.setattr(Table, "_write", write_and_fail)
        run(jobs()[name], warehouse, slices=3)
    assert_same_rows(
        run(jobs()[name], warehouse, slices=1),
        run_duckdb_query(load_equivalent_sql()[name], awkward_dir),
    )


@pytest.mark.parametrize(
    "name",
    [
        "stream_reporting_sessions",
        "stream_late_arrivals",
        "stream_fetch_failure_alerts",
    ],
)
def test_old_late_and_redelivered_rows_are_counted_exactly_once(spark, tmp_path, name):
    epoch = datetime(1970, 1, 1, tzinfo=UTC)
    ordered_events = [
        (1, epoch),
        (2, at("01-10 20:00")),
        (3, at("01-11 10:00")),
        (4, at("01-20")),
    ]
    # Row 5 merges the sessions of rows 2 and 3 across midnight, with exactly the maximum session gap on each side.
    late_events = [(1, epoch), (5, at("01-11 03:00")), (6, at("01-19 16:59:59.999999"))]
    write_table(tmp_path, STATIONS, [(1, "A", None, None, None, None, "01-30")])
    warehouse = Warehouse(spark, tmp_path)
    spec = SERVICE_REPLIES if "fetch" in name else STAGED
    for events in (ordered_events, ordered_events + late_events):
        write_table(
            tmp_path,
            STAGED,
            [(row_id, 1, "01-01", 0, 0, 0, ts) for row_id, ts in events],
        )
        write_table(
            tmp_path,
            SERVICE_REPLIES,
            [(row_id, 1, "/stations/A", ts, 500, 1) for row_id, ts in events],
        )
        result_df = run(jobs()[name], warehouse, slices=1)
        assert_same_rows(
            result_df, run_duckdb_query(load_equivalent_sql()[name], tmp_path)
        )
        [inbox_dir] = Path(warehouse.output_dir).glob(f"inbox/*/{spec.name}")
        shutil.copy(tmp_path / f"{spec.name}.parquet", inbox_dir / "sent_again.parquet")


def test_backlog_is_processed_oldest_first_in_size_limited_batches(spark, tmp_path):
    for i, station_id in enumerate("cab"):
        write_table(
            tmp_path / "landing" / station_id,
            STATION_REQUESTS,
            [(i, station_id, "01-30")],
        )
        os.utime(
            tmp_path / "landing" / station_id / f"{STATION_REQUESTS.name}.parquet",
            (i, i),
        )
    batches = []
    stream_df = read_feed(
        spark, STATION_REQUESTS, f"{tmp_path}/landing", max_batch_bytes=1
    )
    run_available_now(
        for_each_batch(
            stream_df,
            Warehouse(spark, tmp_path),
            "job",
            lambda df, _: batches.append(rows(df)),
        )
    )
    assert [[station_id for _, station_id, _ in batch] for batch in batches] == [
        ["c"],
        ["a"],
        ["b"],
    ]


def test_streaming_station_upsert_matches_batch_load(spark, awkward_dir):
    warehouse = Warehouse(spark, awkward_dir)
    streamed_df = run(stream_station_upsert, warehouse, slices=3)
    batch_df = load_stations(spark, awkward_dir)
    assert_same_rows(
        streamed_df.drop("station_sk"), batch_df.drop("station_sk", "is_new")
    )
    keys = rows(streamed_df, "station_sk", "station_id")
    assert len(dict(keys)) == len(keys)
    assert set(rows(batch_df.where("NOT is_new"), "station_sk", "station_id")) < set(
        keys
    )
    rejected_df = warehouse.read(REJECTED_STATIONS).select(
        "response_id", "requested_id", "reason"
    )
    assert_same_rows(rejected_df, station_violations(spark, awkward_dir))


def test_station_upsert_ignores_late_arriving_stale_document(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path, tmp_path)
    warehouse.create_star_schema()
    history = []
    for response_id, (day, name) in enumerate(
        [("01-20", "Newer"), ("01-10", "Older"), ("01-30", None)]
    ):
        write_table(
            tmp_path / "landing" / day,
            STATION_RESPONSES,
            [(response_id, "A", day, station_body("A", name))],
        )
        run_available_now(
            station_upsert_stream(
                warehouse, read_feed(spark, STATION_RESPONSES, f"{tmp_path}/landing")
            )
        )
        history += rows(warehouse.read(STATIONS), "station_sk", "station_name")
    station_sk = history[0][0]
    assert history == [(station_sk, "Newer"), (station_sk, "Newer"), (station_sk, None)]


def test_ingest_forever_processes_new_files_using_wall_clock_time(spark, tmp_path):
    write_table(tmp_path, STATIONS, [(1, "A")])
    write_table(tmp_path, FACTS, [])
    (tmp_path / "landing").mkdir()
    warehouse = Warehouse(spark, tmp_path, tmp_path)
    now = datetime.now(UTC)
    with ThreadPoolExecutor(1) as pool:
        options = {
            "landing_dir": f"{tmp_path}/landing",
            "interval": timedelta(seconds=1),
        }
        future = pool.submit(run, ingest_forever, warehouse, **options)
        try:
            for response_id, ts in enumerate([now - timedelta(days=6), now]):
                response = (
                    response_id,
                    "A",
                    now,
                    collection_body(feature(ts, 1), feature(now - timedelta(days=8))),
                )
                response_df = spark.createDataFrame(
                    [response], OBSERVATION_RESPONSES.ddl
                )
                response_df.write.parquet(f"{tmp_path}/landing/{response_id}")
                deadline = time.monotonic() + 120
                while rows(warehouse.read(STATIONS), WATERMARK) != [(ts,)]:
                    assert not future.done() and time.monotonic() < deadline
                    time.sleep(0.2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert rows(future.result(), WATERMARK) == [(now,)]
    assert warehouse.read(FACTS).count() == 2


def test_job_still_writes_after_checkpoint_loss(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path, tmp_path)
    warehouse.create_star_schema()
    for i, name in enumerate("AB"):
        write_table(
            tmp_path / "landing" / name,
            STATION_RESPONSES,
            [(i, name, "01-30", station_body(name))],
        )
        writer = station_upsert_stream(
            warehouse, read_feed(spark, STATION_RESPONSES, f"{tmp_path}/landing")
        )
        run_available_now(
            writer.option("checkpointLocation", f"{tmp_path}/progress_{i}")
        )
    assert rows(warehouse.read(STATIONS), "station_id") == [("A",), ("B",)]


@pytest.mark.parametrize("order", ["requests_first", "responses_first"])
def test_request_matches_response_across_midnight_in_either_arrival_order(
    spark, tmp_path, order
):
    inputs = [
        (
            STATION_REQUESTS,
            [
                (1, "A", "01-29 23:45"),
                (2, "A", "01-29 23:44:59.999999"),
                (3, "A", "01-29 08:00"),
            ],
        ),
        (OBSERVATION_RESPONSES, [(1, "A", "01-30 00:15")]),
    ]
    warehouse = Warehouse(spark, tmp_path, tmp_path)
    landing_dirs = {spec: tmp_path / "landing" / spec.name for spec, _ in inputs}
    for landing_dir in landing_dirs.values():
        landing_dir.mkdir(parents=True)
    for spec, records in inputs if order == "requests_first" else reversed(inputs):
        write_table(landing_dirs[spec], spec, records)
        run_available_now(
            unanswered_request_stream(
                warehouse,
                *(read_feed(spark, s, str(d)) for s, d in landing_dirs.items()),
            )
        )
    outcomes = rows(warehouse.read(REQUEST_OUTCOMES), "request_id", "answered_at")
    assert outcomes == [(1, at("01-30 00:15")), (2, None), (3, None)]
