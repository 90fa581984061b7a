"""Tests for pagination and failure reporting using recorded HTTP exchanges. All URLs and responses are synthetic."""

from decimal import Decimal
from types import SimpleNamespace

import pytest

from gaugehouse.operators import chains
from gaugehouse.plans.ingest import paging
from gaugehouse.plans.ingest.live import (
    FAILED_ATTEMPTS,
    fetch_and_report,
    fetch_failure_causes,
    service_at,
)
from gaugehouse.plans.ingest.paging import UNFINISHED_CHAINS, load_all_pages
from gaugehouse.plans.ingest.planning import FAILED_CALLS, FETCHED_CALLS
from gaugehouse.schemas import (
    FACTS,
    WATERMARK,
    SERVICE_EXCHANGES,
    STATION_REQUESTS,
    STATIONS,
)
from gaugehouse.sources.warehouse import Warehouse
from tests.support import (
    at,
    collection_body,
    feature,
    rows,
    run,
    station_body,
    write_table,
)

STATIONS_URL = "https://stations.example/stations/"


def observations_request(
    station_id: str, start: str = "2024-01-24T00:00:00+00:00"
) -> tuple:
    return (
        f"{STATIONS_URL}{station_id}/observations/",
        start,
        "2024-01-31T00:00:00+00:00",
    )


def request_without_range(url: str) -> tuple:
    return url, None, None


def page(request: tuple, next_url, *features, attempt: int = 1) -> tuple:
    return (
        *request,
        attempt,
        200,
        None,
        collection_body(*features, pagination={"next": next_url}),
    )


@pytest.fixture
def recorded(spark, tmp_path):
    def make_warehouse(
        requested_ids: str, stations: list[tuple], exchanges: list[tuple]
    ) -> Warehouse:
        write_table(
            tmp_path,
            STATION_REQUESTS,
            [(n, raw_id, "01-30") for n, raw_id in enumerate(requested_ids)],
        )
        write_table(tmp_path, STATIONS, stations)
        write_table(tmp_path, FACTS, [(1, "01-30", 50)])
        write_table(
            tmp_path,
            SERVICE_EXCHANGES,
            [(n, *exchange) for n, exchange in enumerate(exchanges)] * 2,
        )
        return Warehouse(spark, tmp_path, tmp_path)

    return make_warehouse


@pytest.mark.parametrize("page_by_page", [False, True])
def test_only_complete_page_chains_load_and_advance_watermarks(
    recorded, monkeypatch, page_by_page
):
    exchanges = [
        page(
            observations_request("A", start="2024-01-01T00:00:00+00:00"),
            None,
            feature("01-29", 99),
        ),
        page(
            observations_request("A"),
            "a2",
            feature("01-31 00:00:01", 9),
            feature("01-30", 9),
            feature("01-29", 2.675),
        ),
        (*request_without_range("a2"), 1, 503),
        page(request_without_range("a2"), "a3", attempt=2),
        page(
            request_without_range("a3"),
            "",
            feature("01-29", 9),
            feature("01-24", 1),
            feature("01-23", 9),
        ),
        page(observations_request("B"), "b2", feature("01-29", 1)),
        page(request_without_range("b2"), None, attempt=4),
        page(observations_request("C"), "c2", feature("01-29", 1)),
        page(request_without_range("c2"), "c2", None),
        page(observations_request("D"), "d2", feature("01-29", 1)),
        page(request_without_range("d2"), "d3"),
        page(request_without_range("d3"), "d2"),
        page(observations_request("E", start="2024-01-28T00:00:01+00:00"), 7),
    ]
    stations = [
        *enumerate("ABCD", start=1),
        (5, "E", None, None, None, None, "01-28"),
        (6, "F"),
    ]
    warehouse = recorded("ABCDEX", stations, exchanges)
    if page_by_page:
        recorded_service = service_at(warehouse, None)
        service_proxy = SimpleNamespace(
            transport=recorded_service.transport, prepare=recorded_service.prepare
        )
        monkeypatch.setattr(paging, "service_at", lambda *_: service_proxy)
    assert rows(run(load_all_pages, warehouse)) == [
        ("A", "complete", 3, 2, Decimal("3.67"), at("01-30")),
        ("B", "fetch_failed", 1, 0, None, None),
        ("C", "rejected", 2, 0, None, None),
        ("D", "loop", 3, 0, None, None),
        ("E", "complete", 1, 0, None, at("01-28")),
    ]
    assert rows(warehouse.read(FACTS), "station_sk", "temperature") == [
        (1, 1),
        (1, Decimal("2.67")),
        (1, 50),
    ]
    watermarks_df = warehouse.read(STATIONS).select("station_sk", WATERMARK).dropna()
    assert rows(watermarks_df) == [(1, at("01-30")), (5, at("01-28"))]
    unfinished_chains = rows(warehouse.read(UNFINISHED_CHAINS), "url", "outcome")
    assert unfinished_chains == [
        ("b2", "fetch_failed"),
        ("c2", "rejected"),
        ("d3", "loop"),
    ]
    fetched_urls = rows(warehouse.read(FETCHED_CALLS), "url")
    assert len(fetched_urls) == len(set(fetched_urls)) == 11


def test_long_merging_and_cyclic_page_chains_need_few_materializations(
    recorded, monkeypatch
):
    exchanges = [
        page(request_without_range(f"line{n}"), f"line{n + 1}" if n < 999 else None)
        for n in range(1000)
    ]
    exchanges += [
        page(request_without_range(f"ring{n}"), f"ring{n + 1 if n < 99 else 93}")
        for n in range(100)
    ]
    exchanges += [page(request_without_range("self"), "self")]
    start_urls = {
        "A": "line0",
        "B": "line990",
        "C": "ring0",
        "D": "ring95",
        "E": "self",
        "F": "nowhere",
    }
    exchanges += [
        page(observations_request(station_id), url)
        for station_id, url in start_urls.items()
    ]
    materialized_dfs = []
    original_materialize = chains.materialize
    monkeypatch.setattr(
        chains,
        "materialize",
        lambda df: materialized_dfs.append(df) or original_materialize(df),
    )
    outcomes_df = run(
        load_all_pages,
        recorded("ABCDEF", list(enumerate(start_urls, start=1)), exchanges),
    )
    assert rows(outcomes_df, "requested_id", "outcome", "pages") == [
        ("A", "complete", 1001),
        ("B", "complete", 11),
        ("C", "loop", 101),
        ("D", "loop", 8),
        ("E", "loop", 2),
        ("F", "fetch_failed", 1),
    ]
    assert len(materialized_dfs) < 25


def test_failed_attempts_are_classified_and_persisted_per_run(recorded):
    incremental_request = observations_request("a", start="2024-01-28T00:00:01+00:00")
    exchanges = [
        (*request_without_range(STATIONS_URL + "a"), 1, None, "dns"),
        (*request_without_range(STATIONS_URL + "a"), 1, 200, None, station_body("A")),
        (*request_without_range(STATIONS_URL + "a"), 2, 200, None, station_body("A")),
        (*request_without_range(STATIONS_URL + "a"), 3, 500),
        (*incremental_request, 1, 429, "timeout", "Slow down"),
        (*incremental_request, 2, None, "TLS"),
        page(incremental_request, None, attempt=4),
        (*request_without_range(STATIONS_URL + "B"), 1, 200, None, "<html>"),
        (*observations_request("B"), 1, 500),
        (*request_without_range(STATIONS_URL + "N"), 1, 200, None, station_body("N")),
        page(observations_request("N"), None, feature("01-25", 4)),
    ]
    warehouse = recorded("aBN", [(1, "A", None, None, None, None, "01-28")], exchanges)
    for _ in range(2):
        assert rows(run(fetch_failure_causes, warehouse)) == [
            ("a", "observations", 1, 429, "http", 1, False),
            ("a", "observations", 2, None, "unknown", 2, False),
            ("a", "observations", 3, None, "unknown", None, False),
            ("a", "station", 1, None, "dns", 1, True),
        ]
    assert rows(
        warehouse.read(FAILED_ATTEMPTS).where("cause = 'http'"), "run", "message"
    ) == [
        (1, "Slow down"),
        (2, "Slow down"),
    ]
    assert set(rows(warehouse.read(FAILED_CALLS), "requested_id", "cause")) == {
        ("a", "unknown")
    }
    assert rows(
        run(fetch_and_report, warehouse), "requested_id", "status", "avg_temperature"
    ) == [
        ("B", "station_failed", None),
        ("N", "ok", 4),
        ("a", "observations_failed", None),
    ]
