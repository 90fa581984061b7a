"""Test fetching and polling with a mocked network. All URLs and responses are synthetic."""

import shutil
import socket
import ssl
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime, timedelta
from unittest.mock import Mock
from urllib.parse import parse_qs, urlparse

import pytest

from gaugehouse.catalog import render_sql
from gaugehouse.plans.ingest.live import fetch_and_report, poll, replay_service_as_of
from gaugehouse.plans.ingest.planning import (
    FAILED_CALLS,
    FETCHED_CALLS,
    fetch_with_retry,
    requested_ids,
)
from gaugehouse.schemas import (
    FACTS,
    EVENT_TIME,
    WATERMARK,
    OBSERVATION_RESPONSES,
    SERVICE_REPLIES,
    STATION_REQUESTS,
    STATION_RESPONSES,
    STATIONS,
)
from gaugehouse.sources import http, service
from gaugehouse.sources.http import Reply
from gaugehouse.sources.service import (
    HttpService,
    RetryPolicy,
    Transport,
    fetch,
    send_with_retry,
)
from gaugehouse.sources.warehouse import Warehouse
from gaugehouse.streaming.polling import POLL_LOG, polling_stream, stream_poll_service
from gaugehouse.streaming.runner import run_available_now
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


@pytest.mark.parametrize(
    ("statuses", "outcome", "waits"),
    [
        ([200], (1, 0, True, 200, "body"), []),
        ([None, 503, 200], (3, 3, True, 200, "body"), [1, 2]),
        ([404, 404, 404, 200], (3, 3, False, 404, None), [1, 2]),
    ],
)
def test_retries_back_off_one_then_two_seconds(statuses, outcome, waits):
    actual_waits = []
    transport = Transport(
        lambda request, attempt: Reply(statuses[attempt - 1], "body"),
        actual_waits.append,
    )
    assert send_with_retry({}, transport, RetryPolicy())[:5] == outcome
    assert actual_waits == waits


def mock_connections(monkeypatch, responses: list) -> list[Mock]:
    """Mock connections to replay errors and (status, body, location) tuples in order. Return the opened connections."""
    connections = []

    def get_response() -> Mock:
        if isinstance(response := responses.pop(0), Exception):
            raise response
        return Mock(
            status=response[0],
            reason=None,
            read=response[1].encode,
            getheader=lambda name: response[2],
        )

    def connect(parsed_url, timeout_seconds) -> Mock:
        connections.append(
            Mock(getresponse=get_response, target=(parsed_url.netloc, timeout_seconds))
        )
        return connections[-1]

    monkeypatch.setattr(http, "connect", connect)
    return connections


def test_failures_are_returned_as_replies_with_cause(monkeypatch):
    errors = [
        TimeoutError("slow"),
        socket.gaierror(),
        ssl.SSLCertVerificationError(),
        ConnectionRefusedError(),
    ]
    mock_connections(monkeypatch, [*errors, (429, "", None)])
    replies = [
        HttpService().transport.send({"url": "https://stations.example/"}, 1)
        for _ in range(5)
    ]
    assert [reply.cause for reply in replies] == [
        "timeout",
        "dns",
        "tls",
        "connection",
        "http",
    ]
    assert replies[0].message == "TimeoutError: slow" and not any(
        reply.succeeded for reply in replies
    )


def test_executors_reject_non_http_urls(spark):
    responses_df = fetch(
        spark.sql("SELECT 'file:///made/up' AS url"),
        HttpService(),
        RetryPolicy(attempts=1),
    )
    assert "no web address" in responses_df.first().failed_tries[0].message


def test_connection_is_reused_across_requests_and_redirects_until_server_closes_it(
    monkeypatch,
):
    responses = [
        (301, "", "/stations/B"),
        (200, "Zürich", None),
        ConnectionResetError(),
        (200, "again", None),
    ]
    connections = mock_connections(monkeypatch, responses)
    send = HttpService().transport.send
    request = {"url": "https://stations.example/stations/A B?start=00%3A00"}
    assert [send(request, 1), send(request, 1)] == [
        Reply(200, "Zürich"),
        Reply(200, "again"),
    ]
    assert [connection.target for connection in connections] == [
        ("stations.example", 30)
    ] * 2
    requested_paths = [call.args[1] for call in connections[0].request.call_args_list]
    assert requested_paths == [
        "/stations/A%20B?start=00%3A00",
        "/stations/B",
        "/stations/A%20B?start=00%3A00",
    ]


def test_requests_run_concurrently_within_connection_limit(spark, setting):
    def send(request, attempt):
        started_at = time.time()
        time.sleep(0.05)
        return Reply(200, f"{started_at} {time.time()}")

    setting(service.CONNECTIONS_SETTING, 11)
    http_service = HttpService.from_settings(spark)
    http_service.transport = http_service.transport._replace(send=send)
    responses = rows(fetch(spark.range(100), http_service), "id", "body")
    intervals = [tuple(map(float, body.split())) for _, body in responses]
    peak_concurrency = max(
        sum(start <= timestamp < end for start, end in intervals)
        for timestamp, _ in intervals
    )
    assert [request_id for request_id, _ in responses] == list(range(100))
    assert http_service.tasks < peak_concurrency <= 11


def make_fake_service(log_file) -> HttpService:
    """Build a fake service that logs every URL and serves only station A, with one reading at the end of any range."""
    document = station_body("A")
    collection = collection_body({"properties": {"timestamp": "END"}})

    def send(request, attempt):
        with open(log_file, "a") as log:
            print(request["url"], file=log)
        parsed_url = urlparse(request["url"])
        if parsed_url.path == "/stations/A/observations/":
            return Reply(
                200, collection.replace("END", parse_qs(parsed_url.query)["end"][0])
            )
        return Reply(200, document) if parsed_url.path == "/stations/A" else Reply(404)

    fake_service = HttpService(connections=2)
    fake_service.transport = Transport(send, lambda seconds: None)
    return fake_service


def test_poll_resumes_from_watermark_and_rerun_sends_no_requests(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path, tmp_path)
    log = tmp_path / "addresses.log"
    ids = requested_ids(warehouse, ["A", "B"])
    poll_times = [at("01-30"), at("01-30 06:00:00.25")]
    for i in (0, 1, 1):
        outcomes = poll(
            warehouse,
            ids,
            make_fake_service(log),
            "https://stations.example/",
            poll_times[i],
            f"poll_{i}",
        )
        assert rows(outcomes.drop("reported_sk")) == [
            ("A", "ok", "A", 1),
            ("B", "station_failed", None, 0),
        ]

    urls = log.read_text().split()
    assert urls.count("https://stations.example/stations/B") == 2 * 3
    ranges = [parse_qs(urlparse(url).query) for url in urls if "?" in url]
    assert ranges == [
        {"start": ["2024-01-23T00:00:00+00:00"], "end": ["2024-01-30T00:00:00+00:00"]},
        {
            "start": ["2024-01-30T00:00:01+00:00"],
            "end": ["2024-01-30T06:00:00.250000+00:00"],
        },
    ]
    assert rows(warehouse.read(FACTS), EVENT_TIME) == [
        (polled_at,) for polled_at in poll_times
    ]
    assert rows(warehouse.read(STATIONS), WATERMARK) == [(poll_times[1],)]
    assert (
        rows(warehouse.read(FAILED_CALLS), "requested_id", "http_status")
        == [("B", 404)] * 2
    )
    assert len(set(rows(warehouse.read(FETCHED_CALLS), "call_id"))) == 6


@pytest.fixture
def recording(spark, tmp_path):
    def make_reply(call_id: int, path: str, sent_at: datetime, body: str) -> tuple:
        return call_id, 1, f"/stations/A{path}", sent_at, 200, 5, body

    morning = at("01-30 09:00")
    evening = at("01-30 21:00")
    replies = [
        make_reply(1, "", morning, station_body("A")),
        make_reply(
            2, "/observations/", morning, collection_body(feature(morning, 1, 10))
        ),
        make_reply(
            3,
            "/observations/",
            evening,
            collection_body(feature(morning, 1, 10), feature(evening, 2, 16)),
        ),
    ]
    write_table(tmp_path, SERVICE_REPLIES, replies)
    write_table(tmp_path, STATION_REQUESTS, [(1, " A", morning), (2, "B", morning)])
    return Warehouse(spark, tmp_path, tmp_path)


def test_responses_are_fetched_once_across_repeated_reads(spark, tmp_path):
    write_table(tmp_path, SERVICE_REPLIES, [(1, 1, "/stations/A", "01-30", 500, 5)])
    responses_df = fetch_with_retry(
        spark, tmp_path, service=make_fake_service(tmp_path / "addresses.log")
    )
    assert (
        rows(responses_df)
        == rows(responses_df)
        == [(1, 1, 0, True, 200, station_body("A"))]
    )
    assert (tmp_path / "addresses.log").read_text().split() == [
        "https://stations.example/stations/A"
    ]


def test_fetch_and_report_end_to_end_from_empty_warehouse(recording):
    assert rows(
        run(
            fetch_and_report,
            recording,
            service=replay_service_as_of(recording, at("01-31")),
        )
    ) == [
        ("A", "ok", "A", 2, None, 6),
        ("B", "station_failed", None, 0, None, None),
    ]


def test_fetch_and_report_matches_batch_load_of_landed_responses(
    spark, awkward_dir, tmp_path
):
    for spec in (STATIONS, FACTS, STATION_REQUESTS, SERVICE_REPLIES):
        shutil.copy(f"{awkward_dir}/{spec.name}.parquet", tmp_path)
    warehouse = Warehouse(spark, tmp_path)
    report = run(
        fetch_and_report,
        warehouse,
        service=replay_service_as_of(warehouse, at("01-31")),
    ).toArrow()
    landed = {
        spec: rows(warehouse.read(spec))
        for spec in (STATION_RESPONSES, OBSERVATION_RESPONSES)
    }
    for spec, responses in landed.items():
        write_table(tmp_path, spec, responses)

    assert_same_rows(
        report, run_duckdb_query(render_sql("ingest_and_report"), tmp_path)
    )
    assert set(rows(report, "status")) == {
        ("ok",),
        ("station_failed",),
        ("observations_failed",),
    }
    expected = set(
        rows(
            run_duckdb_query(render_sql("partitioned_fetch"), tmp_path),
            "requested_id",
            "body",
        )
    )
    assert {
        (row[1], row[3]) for responses in landed.values() for row in responses
    } <= expected


def test_polling_continues_across_restarts(recording):
    poll_log_df = run(stream_poll_service, recording, interval=timedelta(hours=12))
    assert rows(
        poll_log_df.where("requested_id = 'A'"), "polled_at", "loaded_rows", WATERMARK
    ) == [
        (at("01-30 12:00"), 1, at("01-30 09:00")),
        (at("01-31"), 1, at("01-30 21:00")),
    ]
    assert recording.read(OBSERVATION_RESPONSES).count() == 2
    assert_same_rows(run(stream_poll_service, recording), poll_log_df)


def test_live_polling_uses_wall_clock_time_until_stopped(spark, tmp_path, monkeypatch):
    fake_service = make_fake_service(tmp_path / "addresses.log")
    started_at = datetime.now(UTC)
    fake_service.check_available = lambda base_url: None
    monkeypatch.setattr(HttpService, "from_settings", lambda spark: fake_service)
    warehouse = Warehouse(spark, tmp_path, tmp_path)
    with ThreadPoolExecutor(1) as pool:
        options = {
            "base_url": "https://live.example",
            "station_ids": "A",
            "interval": timedelta(seconds=1),
        }
        future = pool.submit(run, stream_poll_service, warehouse, **options)
        try:
            while warehouse.table(POLL_LOG).last_commit() < 3:
                assert not future.done() and datetime.now(UTC) < started_at + timedelta(
                    minutes=5
                )
                time.sleep(0.05)
        finally:
            for query in spark.streams.active:
                query.stop()
    polls = rows(future.result(), "polled_at", "loaded_rows", WATERMARK)
    assert len(polls) >= 3 and all(
        started_at < ts == watermark and loaded == 1 for ts, loaded, watermark in polls
    )
    assert {
        urlparse(url).netloc for url in (tmp_path / "addresses.log").read_text().split()
    } == {"live.example"}


def test_outage_fails_batch_run_and_skips_poll_without_writing_data(
    spark, tmp_path, monkeypatch
):
    unavailable_service = HttpService()
    unavailable_service.transport = Transport(
        lambda request, attempt: Reply(503), lambda seconds: None
    )
    monkeypatch.setattr(HttpService, "from_settings", lambda spark: unavailable_service)
    warehouse = Warehouse(spark, tmp_path, tmp_path)
    with pytest.raises(service.ServiceUnavailableError, match="503"):
        run(
            fetch_and_report,
            warehouse,
            station_ids="A",
            base_url="https://stations.example/",
        )
    run_available_now(polling_stream(warehouse, "https://stations.example/", "A"))
    assert [path.name for path in tmp_path.iterdir()] == ["progress"]
