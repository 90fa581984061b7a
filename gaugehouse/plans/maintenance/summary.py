"""Summary table per station and UTC day, refreshed incrementally by date partition."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.functions.numbers import rounded_mean
from gaugehouse.operators.constraints import of_known_stations
from gaugehouse.plans.maintenance.staged import deduplicate_staged_readings
from gaugehouse.schemas import (
    DATE,
    FACTS,
    EVENT_TIME,
    MEASUREMENT_TYPE,
    READING_COLUMNS,
    STAGED,
    STATIONS,
    TableSpec,
)
from gaugehouse.session import run_concurrently, materialize
from gaugehouse.sources.warehouse import Warehouse

_METRICS = ("min_temperature", "max_temperature", "avg_temperature", "max_wind_speed")
DAILY_SUMMARY = TableSpec(
    "daily_summary",
    {
        "station_sk": "bigint",
        DATE: "date",
        "readings": "bigint",
        "new_readings": "bigint",
        **dict.fromkeys(_METRICS, MEASUREMENT_TYPE),
        # The latest fact table commit reflected in the row.
        "facts_commit": "int",
    },
    partition=DATE,
    key=("station_sk",),
)


def _summarise(
    existing_df: DataFrame, new_df: DataFrame, facts_commit: int
) -> DataFrame:
    """Aggregate existing and new readings into one summary row per station and date."""
    readings_df = existing_df.selectExpr(*READING_COLUMNS, "false AS is_new").union(
        new_df.selectExpr(*READING_COLUMNS, "true")
    )
    return readings_df.groupBy("station_sk", F.to_date(EVENT_TIME).alias(DATE)).agg(
        F.count("*").alias("readings"),
        F.count_if("is_new").alias("new_readings"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        rounded_mean("temperature").alias("avg_temperature"),
        F.max("wind_speed").alias("max_wind_speed"),
        F.lit(facts_commit).alias("facts_commit"),
    )


def refresh_daily_summary(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Refresh the daily summary from stored facts and new staged readings, creating the table if needed.

    Only dates with new staged readings, or with facts written since the last refresh, are processed. Each is
    recomputed in full, so the refresh is idempotent. `new_readings` counts the valid staged readings that are
    not yet in the fact table.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    fact_table = warehouse.table(FACTS)
    summary_table = warehouse.table(DAILY_SUMMARY)
    facts_commit = fact_table.last_commit()

    def get_stale_dates_or_initialise() -> set[int]:
        if summary_table.exists():
            return fact_table.dates_written_after(
                summary_table.read().agg(F.max("facts_commit")).first()[0] or 0
            )
        summary_table.overwrite(
            _summarise(fact_table.read(), fact_table.empty(), facts_commit)
        )
        return set()

    staged_df = warehouse.read(STAGED)
    valid_df = of_known_stations(
        deduplicate_staged_readings(staged_df), warehouse.read(STATIONS)
    ).select(*READING_COLUMNS)
    stale_dates, new_df = run_concurrently(
        spark,
        get_stale_dates_or_initialise,
        lambda: materialize(fact_table.missing(valid_df, source=staged_df)),
    )
    if refresh_dates := stale_dates.union(fact_table.dates_of(new_df)):
        summary_table.replace_dates(
            _summarise(fact_table.read(refresh_dates), new_df, facts_commit)
        )
    return summary_table.read().drop("facts_commit")
