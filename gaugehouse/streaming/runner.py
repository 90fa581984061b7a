"""Helpers for running streaming jobs and replaying stored feeds through them.

A streaming job is a function that takes a warehouse and streaming DataFrames and returns a `DataStreamWriter`.
In production, it can use any source and trigger:

    responses = read_feed(spark, OBSERVATION_RESPONSES, input_dir)
    ingest_stream(warehouse, responses).trigger(processingTime="1 minute").start()

Checkpoints are stored under the warehouse's output directory. Every write is tagged with its micro-batch's label,
so when Spark retries a batch after a failure, only the incomplete writes are repeated.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import timedelta
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gaugehouse.schemas import TableSpec
from gaugehouse.session import hadoop_path, materialize, temporary_results
from gaugehouse.sources.warehouse import Warehouse

# By default, a feed is replayed in at least DEFAULT_SLICES slices, with more added as needed to keep each within
# MAX_SLICE_ROWS. The job is restarted between slices.
DEFAULT_SLICES = 2
MAX_SLICE_ROWS = 50_000_000

# On a local disk, the default checkpoint file manager spawns several shell commands for every file rename.
_LOCAL_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


class Feed(NamedTuple):
    """An append-only table and its arrival timestamp column."""

    spec: TableSpec
    arrival: str

    def without(self, column: str) -> "Feed":
        """Return a copy of the feed without an unused column, so that the column need not be delivered."""
        remaining_columns = {
            name: sql_type
            for name, sql_type in self.spec.columns.items()
            if name != column
        }
        return Feed(replace(self.spec, columns=remaining_columns), self.arrival)


def read_feed(
    spark: SparkSession,
    spec: TableSpec,
    input_dir: str,
    max_batch_bytes: int | None = None,
) -> DataFrame:
    """Recursively read the Parquet files under `input_dir` as a stream with the declared schema.

    If `max_batch_bytes` is set, a backlog is processed in batches of that size, oldest files first.
    """
    reader = spark.readStream.schema(spec.ddl).option("recursiveFileLookup", "true")
    return (
        reader.option("maxBytesPerTrigger", max_batch_bytes)
        if max_batch_bytes
        else reader
    ).parquet(input_dir)


def deduplicate_deliveries(
    warehouse: Warehouse, state_spec: TableSpec, batch: DataFrame, label: str
) -> DataFrame:
    """Append the batch's previously unseen rows to the state table and return them.

    A watermark could bound the deduplication state only by dropping late rows. The state is instead a table
    partitioned by arrival date. Duplicates share that date, so a batch reads only the partitions it touches.
    """
    state_table = warehouse.table(state_spec)
    return state_table.append(
        state_table.missing(batch.distinct(), source=batch), label
    )


def for_each_batch(
    stream: DataFrame,
    warehouse: Warehouse,
    job_name: str,
    handler: Callable[[DataFrame, str], None],
    preprocess: Callable[[DataFrame], DataFrame] = lambda batch: batch,
) -> DataStreamWriter:
    """Return a writer that calls `handler` with each non-empty micro-batch and the label for its writes.

    Each batch is passed through `preprocess`, materialized once, and moved to the warehouse's session, because the
    stream's own session may have adaptive query execution disabled and so be unable to split skewed joins.
    """
    spark = warehouse.spark
    checkpoint_dir = f"{warehouse.output_dir}/progress/{job_name}"
    file_system, _ = hadoop_path(spark, checkpoint_dir)
    if file_system.getScheme() == "file":
        for setting, value in _LOCAL_DISK_DEFAULTS.items():
            spark.conf.set(setting, spark.conf.get(setting, value))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with temporary_results(spark):
            prepared_batch = materialize(preprocess(batch), spark)
            if not prepared_batch.isEmpty():
                handler(prepared_batch, _batch_label(spark, job_name, batch_id))

    return stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint_dir
    )


def _batch_label(spark: SparkSession, job_name: str, batch_id: int) -> str:
    """Return the label for the current micro-batch's writes, which is stable across retries.

    If a job loses its checkpoint, batch ids restart at zero. The job also gets a new query id, which prevents its
    batches from being mistaken for ones that were already committed.
    """
    query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    return f"{job_name}_{query_id[:8]}-{batch_id}"


def run_available_now(writer: DataStreamWriter) -> None:
    """Resume a job from its checkpoint, process all available input, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def run_at_interval(writer: DataStreamWriter, interval: timedelta) -> None:
    """Resume a job from its checkpoint and trigger a batch every `interval` (at least one second) until stopped."""
    writer.trigger(
        processingTime=f"{max(1, round(interval.total_seconds()))} seconds"
    ).start().awaitTermination()


def replay(
    warehouse: Warehouse,
    job_name: str,
    feeds: Sequence[Feed],
    job: Callable[..., DataStreamWriter],
    slices: int,
) -> None:
    """Append stored feeds to a job's inbox in at least `slices` slices, in arrival order, running the job after each.

    `job` takes one stream per feed. Replaying again into the same output directory delivers only new rows.
    """
    inboxes, pending_dfs = [], []
    for spec, _ in feeds:
        inboxes.append(
            warehouse.table(TableSpec(f"inbox/{job_name}/{spec.name}", spec.columns))
        )
        pending_dfs.append(
            warehouse.read(spec).join(inboxes[-1].read(), list(spec.key), "left_anti")
        )

    arrivals = (
        df.select(F.unix_micros(feed.arrival).alias("arrival"))
        for df, feed in zip(pending_dfs, feeds)
    )
    for lower_bound, upper_bound in pairwise(
        [None, *_cuts(reduce(DataFrame.union, arrivals), slices), None]
    ):
        for df, inbox, feed in zip(pending_dfs, inboxes, feeds):
            for bound, comparison in ((lower_bound, ">"), (upper_bound, "<=")):
                df = (
                    df
                    if bound is None
                    else df.where(
                        f"{feed.arrival} {comparison} timestamp_micros({bound})"
                    )
                )
            inbox.append(df)
        run_available_now(
            job(
                *(
                    read_feed(warehouse.spark, inbox.spec, inbox.location)
                    for inbox in inboxes
                )
            )
        )


def _cuts(arrivals: DataFrame, slices: int) -> list[int]:
    """Return the timestamps that split rows into consecutive slices of similar size, keeping ties together."""
    slices = max(slices, math.ceil(arrivals.count() / MAX_SLICE_ROWS))
    probs = [index / slices for index in range(1, slices)]
    quantiles = (
        arrivals.agg(F.percentile_approx("arrival", probs, 1000 + 10 * slices)).first()[
            0
        ]
        if probs
        else None
    )
    return sorted(set(quantiles or ()))
