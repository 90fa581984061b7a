"""Weekly average temperatures, updated incrementally as staged readings arrive."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gaugehouse.plans.insights.temperature import weekly_averages, weekly_totals
from gaugehouse.schemas import FACTS, TableSpec
from gaugehouse.sources.warehouse import Warehouse
from gaugehouse.streaming.runner import DEFAULT_SLICES, for_each_batch, replay
from gaugehouse.streaming.staged_feed import STAGED_FEED, record_new_readings

PROCESSED_TEMPERATURE_READINGS = replace(
    FACTS, name="weekly_temperature_readings", must_exist=False
)
WEEKLY_TOTALS = TableSpec(
    "weekly_temperature_totals",
    {
        "station_sk": "bigint",
        "week_start": "date",
        "temperature_readings": "bigint",
        "temperature_sum": "decimal(18,2)",
    },
    partition="week_start",
    key=("station_sk",),
)


def weekly_temperature_stream(
    warehouse: Warehouse, staged: DataFrame
) -> DataStreamWriter:
    """Maintain exact temperature counts and sums per station and week, overwriting only the affected partitions."""

    def update_totals(batch: DataFrame, label: str) -> None:
        table = warehouse.table(WEEKLY_TOTALS)
        batch_totals = weekly_totals(
            record_new_readings(warehouse, PROCESSED_TEMPERATURE_READINGS, batch, label)
        )
        grouped = (
            table.read(table.dates_of(batch_totals))
            .unionByName(batch_totals)
            .groupBy("station_sk", "week_start")
        )
        sum_exprs = (
            F.sum(column).alias(column)
            for column in ("temperature_readings", "temperature_sum")
        )
        table.replace_dates(grouped.agg(*sum_exprs), label)

    return for_each_batch(staged, warehouse, "weekly_temperature", update_totals)


def stream_weekly_temperature(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    slices: int = DEFAULT_SLICES
) -> DataFrame:
    """Incrementally update each station's weekly average temperature, including late readings.

    Replays the staged readings through `weekly_temperature_stream` and returns the average per station and week.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    replay(
        warehouse,
        "weekly_temperature",
        [STAGED_FEED],
        partial(weekly_temperature_stream, warehouse),
        slices,
    )
    return weekly_averages(warehouse.read(WEEKLY_TOTALS))
