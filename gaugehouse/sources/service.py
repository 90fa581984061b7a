"""Fetch from the station service, turning a DataFrame of requests into a DataFrame of responses.

Requests are sent by the executors. The same retry loop runs against the live service and against recorded replies.
"""

import math
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gaugehouse.sources.http import HttpClient, Reply

# Spark config keys for the live service, and their defaults.
TIMEOUT_SETTING = "spark.gaugehouse.service.timeoutSeconds"
CONNECTIONS_SETTING = "spark.gaugehouse.service.connections"
DEFAULT_TIMEOUT_SECONDS = 30
DEFAULT_CONNECTIONS = 16

# Requests are I/O-bound, so each task sends several concurrently.
CONNECTIONS_PER_TASK = 8

# Cap the rows per output batch, because responses are much larger than requests.
RESPONSES_PER_BATCH = 256

# Error bodies are truncated to this length when stored as a failed attempt's message.
MAX_MESSAGE_LENGTH = 1000

OUTCOME_COLUMNS = {
    "attempts": "int",
    "wait_seconds": "int",
    "succeeded": "boolean",
    "http_status": "int",
    "body": "string",
}
FAILED_ATTEMPT_COLUMNS = {
    "attempt": "int",
    "http_status": "int",
    "cause": "string",
    "retry_in_seconds": "int",
    "message": "string",
}
FAILED_ATTEMPTS_TYPE = (
    f"array<struct<{', '.join(map(' '.join, FAILED_ATTEMPT_COLUMNS.items()))}>>"
)


class ServiceUnavailableError(RuntimeError):
    """Raised when the health check against the service's base URL fails."""


class RequestOutcome(NamedTuple):
    """The final result of a request, in `OUTCOME_COLUMNS` order, followed by its failed attempts."""

    attempts: int
    wait_seconds: int
    succeeded: bool
    http_status: int | None
    body: str | None
    failed_tries: list[tuple]


@dataclass(frozen=True)
class RetryPolicy:
    """Exponential backoff settings. Defaults to three attempts in total, with delays of one and two seconds."""

    attempts: int = 3
    first_wait_seconds: int = 1
    backoff: int = 2

    def waits(self) -> list[int]:
        """Return the delay in seconds before each attempt."""
        return [
            0,
            *(
                self.first_wait_seconds * self.backoff**retry
                for retry in range(self.attempts - 1)
            ),
        ]


class Transport(NamedTuple):
    """The callables a task uses to send one attempt and to wait between attempts, plus its thread count."""

    send: Callable[[dict, int], Reply]
    wait: Callable[[int], None]
    threads: int = 1


class Service(Protocol):
    """Interface for a backend that serves a DataFrame of requests."""

    transport: Transport

    def prepare(self, requests: DataFrame, policy: RetryPolicy) -> DataFrame:
        """Return the requests in the format the transport expects, partitioned for sending."""


class HttpService:
    """The live service. Requests need a `url` column; at most `connections` requests are in flight at a time."""

    def __init__(
        self,
        timeout_seconds: float = DEFAULT_TIMEOUT_SECONDS,
        connections: int = DEFAULT_CONNECTIONS,
    ):
        self.tasks = math.ceil(connections / CONNECTIONS_PER_TASK)
        self.transport = Transport(
            HttpClient(timeout_seconds), time.sleep, threads=connections // self.tasks
        )

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "HttpService":
        """Create a service with the timeout and connection limit from the Spark session config."""
        timeout = spark.conf.get(TIMEOUT_SETTING, str(DEFAULT_TIMEOUT_SECONDS))
        connections = spark.conf.get(CONNECTIONS_SETTING, str(DEFAULT_CONNECTIONS))
        return cls(float(timeout), int(connections))

    def check_available(
        self, base_url: str, policy: RetryPolicy = RetryPolicy()
    ) -> None:
        """Fail fast if the base URL is unavailable, so an outage does not exhaust the retries for every station."""
        outcome = send_with_retry({"url": base_url}, self.transport, policy)
        if not outcome.succeeded:
            _, status, cause, _, message = outcome.failed_tries[-1]
            raise ServiceUnavailableError(
                f"{base_url} is not available ({cause}: {status or message})."
            )

    def prepare(self, requests: DataFrame, policy: RetryPolicy) -> DataFrame:
        """Repartition the requests evenly across a fixed number of tasks to enforce the connection limit."""
        return requests.repartition(self.tasks)


class RecordedService:
    """A stub service backed by recorded replies, for replays and dry runs. Retry delays are skipped.

    Attempt n of a request gets the reply with the same `key` and `attempt` n; if several match, the first by `order`
    is used. Replies reach the executors through a join, so the recording can be of any size.
    """

    def __init__(
        self, replies: DataFrame, key: str = "call_id", order: str = "attempt"
    ):
        self.replies = (
            replies
            if "error" in replies.columns
            else replies.selectExpr("*", "string(NULL) AS error")
        )
        self.key = key
        self.order = order
        self.transport = Transport(_recorded_reply, lambda seconds: None)

    def prepare(self, requests: DataFrame, policy: RetryPolicy) -> DataFrame:
        """Add a `recorded` array column to the requests, with one reply element per attempt."""
        reply_template = f"min_by(struct(http_status, body, error), IF(attempt = {{}}, {self.order}, NULL))"
        reply_exprs = ", ".join(
            map(reply_template.format, range(1, policy.attempts + 1))
        )
        grouped = self.replies.where(
            F.col("attempt").between(1, policy.attempts)
        ).groupBy(self.key)
        return requests.join(
            grouped.agg(F.expr(f"array({reply_exprs}) AS recorded")), self.key, "left"
        )


def _recorded_reply(request: dict, attempt: int) -> Reply:
    recorded = request["recorded"] and request["recorded"][attempt - 1]
    return Reply(*recorded.values(), message=recorded["error"]) if recorded else Reply()


def send_with_retry(
    request: dict, transport: Transport, policy: RetryPolicy
) -> RequestOutcome:
    """Send a request, retrying until it succeeds or the attempts are exhausted."""
    delays, failed_attempts = policy.waits(), []
    for attempt, (delay, next_delay) in enumerate(
        zip(delays, [*delays[1:], None]), start=1
    ):
        if delay:
            transport.wait(delay)
        reply = transport.send(request, attempt)
        if reply.succeeded:
            break
        message = reply.body[:MAX_MESSAGE_LENGTH] if reply.body else reply.message
        failed_attempts.append(
            (attempt, reply.status, reply.cause, next_delay, message)
        )
    body = reply.body if reply.succeeded else None
    return RequestOutcome(
        attempt,
        sum(delays[:attempt]),
        reply.succeeded,
        reply.status,
        body,
        failed_attempts,
    )


def fetch(
    requests: DataFrame, service: Service, policy: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Send the requests, adding `OUTCOME_COLUMNS` and `failed_tries`, an array of `FAILED_ATTEMPT_COLUMNS` structs.

    Bodies are not validated, so a malformed one does not trigger a retry. Every Spark action on the result resends
    the requests, so write it once and read it back.
    """
    outcome_types = OUTCOME_COLUMNS | {"failed_tries": FAILED_ATTEMPTS_TYPE}
    outcome_schema = StructType.fromDDL(
        ", ".join(f"{name} {sql_type}" for name, sql_type in outcome_types.items())
    )
    arrow_schema = to_arrow_schema(outcome_schema)
    send = partial(send_with_retry, transport=service.transport, policy=policy)
    threads = service.transport.threads
    request_cols = requests.columns

    def send_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(threads) as pool:
            map_fn = pool.map if threads > 1 else map
            for batch in _slice_batches(batches, RESPONSES_PER_BATCH):
                outcomes = map_fn(send, batch.to_pylist())
                output_batch = batch.select(request_cols)
                for field, values in zip(arrow_schema, zip(*outcomes)):
                    output_batch = output_batch.append_column(
                        field, pa.array(values, field.type)
                    )
                yield output_batch

    return service.prepare(requests, policy).mapInArrow(
        send_batches, StructType([*requests.schema.toNullable(), *outcome_schema])
    )


def _slice_batches(
    batches: Iterator[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), max_rows):
            yield batch.slice(start, max_rows)
