"""Completeness and freshness checks for each station's stored readings."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.clock import DEFAULT_AS_OF, to_utc, previous_week_bounds
from gaugehouse.functions.times import hour_bit, micros_between
from gaugehouse.operators.periods import filter_time_range, filter_previous_week
from gaugehouse.operators.series import Series
from gaugehouse.schemas import (
    DATE,
    FACT_KEY,
    FACTS,
    EVENT_TIME,
    MEASUREMENTS,
    OBSERVATION_RESPONSES,
    STATIONS,
)
from gaugehouse.sources.warehouse import Warehouse


def station_freshness(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    overdue_after: timedelta = timedelta(hours=48),
    silent_after: timedelta = timedelta(hours=168),
) -> DataFrame:
    """Classify each station as `current`, `overdue`, `silent` or `never` by its latest fact; add its last poll time."""
    warehouse = Warehouse(spark, data_dir)
    as_of_utc = to_utc(as_of)
    latest_facts_df = (
        filter_time_range(warehouse.read(FACTS), end=as_of_utc)
        .groupBy("station_sk")
        .agg(F.max(EVENT_TIME).alias("newest_fact_at"))
    )
    latest_polls_df = (
        warehouse.read(OBSERVATION_RESPONSES)
        .where(F.col("fetched_at") <= as_of_utc)
        .groupBy(F.col("requested_id").alias("station_id"))
        .agg(F.max("fetched_at").alias("last_polled_at"))
    )
    freshness = (
        F.when(F.isnull("newest_fact_at"), "never")
        .when(F.col("newest_fact_at") >= as_of_utc - overdue_after, "current")
        .when(F.col("newest_fact_at") >= as_of_utc - silent_after, "overdue")
        .otherwise("silent")
    )
    return (
        warehouse.read(STATIONS)
        .join(latest_facts_df, "station_sk", "left")
        .join(latest_polls_df, "station_id", "left")
        .select(
            "station_id",
            "newest_fact_at",
            freshness.alias("freshness"),
            "last_polled_at",
        )
    )


def weekly_completeness(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count the readings, missing values, and days and hours covered for each station's weekly average."""
    warehouse = Warehouse(spark, data_dir)
    counts_as_coverage = F.isnotnull("temperature") & (
        F.col(EVENT_TIME) < previous_week_bounds(as_of)[1]
    )
    count_aggs = {"readings": F.count("*")} | {
        f"missing_{name}": F.count_if(F.isnull(name)) for name in MEASUREMENTS
    }
    completeness_df = (
        filter_previous_week(warehouse.read(FACTS), as_of)
        .groupBy("station_sk", DATE)
        .agg(
            *(count.alias(name) for name, count in count_aggs.items()),
            F.bit_or(F.when(counts_as_coverage, hour_bit(EVENT_TIME))).alias("hours"),
        )
        .groupBy("station_sk")
        .agg(
            *(F.sum(name).alias(name) for name in count_aggs),
            F.count("hours").cast("int").alias("days_covered"),
            F.sum(F.bit_count("hours")).cast("int").alias("hours_covered"),
        )
    )
    stations_df = warehouse.read(STATIONS).select("station_sk", "station_id")
    return (
        stations_df.join(completeness_df, "station_sk", "left")
        .drop("station_sk")
        .fillna(0)
    )


def reporting_gaps(spark: SparkSession, data_dir: str, *, factor: int = 3) -> DataFrame:
    """Return gaps longer than `factor` times each station's typical reporting interval, as time ranges to refetch.

    The typical interval is the exact lower median. It is computed from a histogram that stays small even for the
    busiest station, because n distinct intervals span at least n(n+1)/2 microseconds.
    """
    intervals = (
        Series.of(Warehouse(spark, data_dir).read(FACTS).select(*FACT_KEY))
        .with_neighbours({"gap_start": EVENT_TIME})
        .with_columns({"interval_us": micros_between("gap_start", EVENT_TIME)})
        .with_lower_median("usual_interval_us", "interval_us")
    )
    gaps_df = intervals.rows.where(
        F.col("interval_us") > factor * F.col("usual_interval_us")
    )
    return gaps_df.selectExpr(
        "station_sk", "gap_start", f"{EVENT_TIME} AS gap_end", "usual_interval_us"
    )
