"""Integrity checks of stored and pending rows against the star schema's key and column constraints."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.operators.constraints import (
    READING_RULES,
    STATION_RULES,
    TEXT_RULES,
    domain_violations,
    key_conflicts,
    not_null,
    orphans,
)
from gaugehouse.schemas import (
    FACT_KEY,
    FACTS,
    EVENT_TIME,
    MEASUREMENTS,
    STAGED,
    STATION_UPDATES,
    STATIONS,
    TableSpec,
)
from gaugehouse.sources.warehouse import Warehouse


def unique_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged keys that are duplicated in staging or already exist in the fact table.

    A `versions` count of 1 indicates harmless duplicates; a higher count indicates conflicting values.
    """
    warehouse = Warehouse(spark, data_dir)
    staged_df = warehouse.read(STAGED).dropna(subset=list(FACT_KEY))
    existing_df = warehouse.table(FACTS).read_beside(staged_df)
    conflicts_df = key_conflicts(
        staged_df.distinct(), existing_df, FACT_KEY, MEASUREMENTS
    )
    return conflicts_df.withColumnRenamed("batch_rows", "staged_rows")


def foreign_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return station keys referenced by facts, staged readings or updates but missing from the dimension."""
    warehouse = Warehouse(spark, data_dir)
    stations_df = warehouse.read(STATIONS)

    def aggregate_by_station(
        spec: TableSpec, df: DataFrame, time_col: str
    ) -> DataFrame:
        return df.groupBy(F.lit(spec.name).alias("source_table"), "station_sk").agg(
            F.count("*").alias("orphan_rows"),
            F.min(time_col).alias("first_at"),
            F.max(time_col).alias("last_at"),
        )

    def summarize_feed_orphans(
        spec: TableSpec, id_col: str, time_col: str
    ) -> DataFrame:
        feed_df = warehouse.read(spec).select(id_col, "station_sk", time_col)
        return aggregate_by_station(
            spec, orphans(feed_df, stations_df, "station_sk").distinct(), time_col
        )

    # Facts need no deduplication, so aggregate them to one row per key before joining to the dimension.
    return (
        orphans(
            aggregate_by_station(FACTS, warehouse.read(FACTS), EVENT_TIME),
            stations_df,
            "station_sk",
        )
        .unionByName(summarize_feed_orphans(STAGED, "staged_id", EVENT_TIME))
        .unionByName(summarize_feed_orphans(STATION_UPDATES, "update_id", "updated_at"))
        .select("source_table", "station_sk", "orphan_rows", "first_at", "last_at")
    )


def column_domain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all column constraint violations: null keys, text over the length limit and out-of-range numbers."""
    warehouse = Warehouse(spark, data_dir)
    checks = [
        (STAGED, "staged_id", READING_RULES),
        (STATION_UPDATES, "update_id", (not_null("station_sk"), *TEXT_RULES)),
        (STATIONS, "station_sk", STATION_RULES),
    ]
    violation_dfs = [
        domain_violations(warehouse.read(spec), id_col, rules).select(
            F.lit(spec.name).alias("source_table"), "*"
        )
        for spec, id_col, rules in checks
    ]
    return reduce(DataFrame.union, violation_dfs)
