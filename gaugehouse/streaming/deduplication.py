"""Streaming validation and deduplication of staged readings."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from gaugehouse.operators.constraints import of_known_stations
from gaugehouse.plans.maintenance.staged import (
    deduplicate_staged_readings,
    quarantine_unusable_readings,
)
from gaugehouse.schemas import DATE, FACTS, STATIONS
from gaugehouse.session import run_concurrently
from gaugehouse.sources.warehouse import Warehouse
from gaugehouse.streaming.runner import DEFAULT_SLICES, for_each_batch, replay
from gaugehouse.streaming.staged_feed import STAGED_FEED

CLEAN_READINGS = replace(
    FACTS,
    name="clean_readings",
    columns=FACTS.columns | {"staged_id": "bigint", "station_id": "string"},
    must_exist=False,
)


def deduplication_stream(warehouse: Warehouse, staged: DataFrame) -> DataStreamWriter:
    """Quarantine invalid readings, and emit the first valid reading for each key not already in the fact table."""

    def process_batch(batch_df: DataFrame, label: str) -> None:
        clean_table = warehouse.table(CLEAN_READINGS)
        deduplicated_df = of_known_stations(
            deduplicate_staged_readings(batch_df), warehouse.read(STATIONS)
        )
        new_df = clean_table.missing(
            warehouse.table(FACTS).missing(deduplicated_df, source=batch_df),
            source=batch_df,
        )
        run_concurrently(
            warehouse.spark,
            lambda: clean_table.append(new_df, label),
            lambda: quarantine_unusable_readings(warehouse, batch_df, label),
        )

    return for_each_batch(staged, warehouse, "deduplication", process_batch)


def stream_deduplicate_readings(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    slices: int = DEFAULT_SLICES
) -> DataFrame:
    """Deduplicate staged readings as they arrive, emitting each new (station, timestamp) pair exactly once.

    Replays the staged readings through `deduplication_stream` and returns all readings it has emitted.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    replay(
        warehouse,
        "deduplication",
        [STAGED_FEED],
        partial(deduplication_stream, warehouse),
        slices,
    )
    return warehouse.read(CLEAN_READINGS).drop(DATE)
