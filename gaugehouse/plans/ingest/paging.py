"""Paginated load that follows every next-page link, so watermarks never advance past unfetched readings."""

from collections.abc import Iterator
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.functions.json import as_text, get_field
from gaugehouse.functions.numbers import exact_sum
from gaugehouse.functions.text import observations_url
from gaugehouse.operators.chains import traverse_chains
from gaugehouse.operators.documents import document
from gaugehouse.operators.observation_documents import validate_observations
from gaugehouse.plans.ingest.live import request_key_columns, resolve_as_of, service_at
from gaugehouse.plans.ingest.observations import (
    advance_marks,
    append_readings,
    station_key_lookup,
    with_station_keys,
)
from gaugehouse.plans.ingest.planning import (
    DEFAULT_BASE_URL,
    StationIds,
    record_calls,
    requested_ids,
    with_time_range,
)
from gaugehouse.schemas import (
    EVENT_TIME,
    WATERMARK,
    RESPONSE_ENVELOPE,
    STATIONS,
    TableSpec,
)
from gaugehouse.session import materialize
from gaugehouse.sources.service import RecordedService, Service, fetch
from gaugehouse.sources.warehouse import Warehouse

UNFINISHED_CHAINS = TableSpec(
    "unfinished_page_chains",
    {
        "run": "int",
        "requested_id": "string",
        "outcome": "string",
        "page": "int",
        "url": "string",
        "next_url": "string",
    },
    warning="Some stations' pages could not be followed to their end",
)


def load_all_pages(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    station_ids: StationIds = None,
    as_of: datetime | None = None,
    base_url: str | None = None,
) -> DataFrame:
    """For each requested station in the dimension, fetch every page of its load window and load all pages or none.

    A page chain ends as `complete`, or stops early as `fetch_failed`, `rejected` (an invalid page) or `loop`. Only
    complete chains are loaded, and duplicate readings are taken from the earliest page. Incomplete chains keep
    their watermarks and are recorded in `unfinished_page_chains`. With `base_url`, the live service is used and
    `as_of` defaults to now; otherwise the recorded exchanges are replayed.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    as_of = resolve_as_of(base_url, as_of)
    service = service_at(warehouse, base_url)
    station_keys = materialize(
        station_key_lookup(warehouse.read(STATIONS)).join(
            requested_ids(warehouse, station_ids), "requested_id"
        )
    )
    endpoint_url = observations_url("requested_id", base_url or DEFAULT_BASE_URL)
    first_calls = with_time_range(station_keys, as_of).select(
        "requested_id", *request_key_columns(endpoint_url, with_range=True)
    )
    pages = reduce(DataFrame.union, _paginate(first_calls, service, as_of))

    record_calls(
        warehouse,
        pages.withColumns(
            {"call_id": F.col("response_id"), "body": F.col("whole_body")}
        ),
    )
    last_pages = pages.where("outcome IS NOT NULL").selectExpr(
        "requested_id",
        "outcome",
        "page",
        "bigint(page - int(NOT succeeded)) AS pages",
        "url",
        "next_url",
    )
    chains = materialize(station_keys.join(last_pages, "requested_id"))
    warehouse.table(UNFINISHED_CHAINS).append_run(chains.where("outcome <> 'complete'"))

    responses = pages.select(
        *RESPONSE_ENVELOPE, "body", "readings", "faults", "accepted"
    )
    load_result = append_readings(
        warehouse,
        with_station_keys(responses, chains.where("outcome = 'complete'")),
        as_of,
    )
    advance_marks(warehouse, load_result.due)
    load_stats = load_result.due.groupBy("requested_id").agg(
        F.count_if("is_new").alias("loaded_rows"),
        exact_sum("IF(is_new, temperature, NULL)")
        .cast("decimal(20,2)")
        .alias("temperature_sum"),
        F.max(EVENT_TIME).alias("newest_at"),
    )
    return chains.join(load_stats, "requested_id", "left").selectExpr(
        "requested_id",
        "outcome",
        "pages",
        "zeroifnull(loaded_rows) AS loaded_rows",
        "temperature_sum",
        f"coalesce(newest_at, {WATERMARK}) AS mark_after",
    )


def _paginate(
    first_calls: DataFrame, service: Service, as_of: datetime
) -> Iterator[DataFrame]:
    """Yield the first page of every chain, then the remaining pages. Each is fetched and materialized once.

    A live service returns one next-page URL at a time, so all chains advance one page per iteration. A recorded
    service has all its URLs up front, so one more step is enough. Only a chain's last page has an `outcome`.
    """
    pages = materialize(_fetch_pages(_init_pagination(first_calls), service, as_of))
    yield pages
    if isinstance(service, RecordedService):
        yield materialize(
            _fetch_pages(
                _recorded_next_page_calls(pages, service, as_of), service, as_of
            )
        )
        return
    while not (pages_with_next := pages.where("outcome IS NULL")).isEmpty():
        visited_urls = F.array_append("followed", F.col("next_url")).alias("followed")
        calls = pages_with_next.select(
            "requested_id",
            *request_key_columns(F.col("next_url")),
            F.expr("page + 1 AS page"),
            visited_urls,
        )
        pages = materialize(_fetch_pages(calls, service, as_of))
        yield pages


def _recorded_next_page_calls(
    first_pages: DataFrame, recorded_service: RecordedService, as_of: datetime
) -> DataFrame:
    """Return only the calls reachable from the first pages. A failed or rejected page ends its chain."""
    urls = (
        recorded_service.replies.where("range_start IS NULL AND range_end IS NULL")
        .select("url")
        .distinct()
    )
    probe_calls = _init_pagination(
        urls.select(F.lit("").alias("requested_id"), *request_key_columns(F.col("url")))
    )
    links = materialize(
        _fetch_pages(probe_calls, recorded_service, as_of).select(
            "url", "next_url", "outcome"
        )
    ).where("outcome IS NULL")
    start_nodes = first_pages.where("outcome IS NULL").select(
        "requested_id", "next_url"
    )
    return traverse_chains(start_nodes, links.drop("outcome")).select(
        F.col("chain").alias("requested_id"),
        *request_key_columns(F.col("node")),
        F.expr("position + 2 AS page"),
        F.expr("array_compact(array(returns_to)) AS followed"),
    )


def _init_pagination(calls: DataFrame) -> DataFrame:
    return calls.selectExpr(
        "*", "1 AS page", "CAST(array() AS array<string>) AS followed"
    )


def _fetch_pages(calls: DataFrame, service: Service, as_of: datetime) -> DataFrame:
    """Fetch and validate pages. A page whose `next_url` is already in `followed` is flagged as a loop."""
    outcome_expr = """CASE WHEN NOT succeeded THEN 'fetch_failed'
                      WHEN NOT accepted THEN 'rejected'
                      WHEN next_url IS NULL THEN 'complete'
                      WHEN array_contains(followed, next_url) THEN 'loop' END"""
    page_columns = {
        "response_id": F.xxhash64(F.lit(as_of), "requested_id", "page"),
        # Deduplication keeps the earliest response, so offset each page by a microsecond to preserve page order.
        "fetched_at": F.timestamp_add("MICROSECOND", F.col("page") - 1, F.lit(as_of)),
        "whole_body": F.col("body"),
        "next_url": get_field(document(), ".pagination.next"),
    }
    next_url = F.nullif(as_text(F.col("next_url")), F.lit(""))
    responses = (
        fetch(calls, service).withColumns(page_columns).withColumn("next_url", next_url)
    )
    return validate_observations(responses).withColumn("outcome", F.expr(outcome_expr))
