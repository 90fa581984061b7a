"""Approximate quantiles and distinct counts using mergeable sketches, which keep shuffles small."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.functions.text import endpoint_resource_type
from gaugehouse.schemas import DATE, FACTS, MEASUREMENTS, SERVICE_REPLIES, TableSpec
from gaugehouse.sources.table import date_filter_sql
from gaugehouse.sources.warehouse import Warehouse

# KLL quantile sketch size (k). This gives a rank error of about 0.1%.
QUANTILE_SKETCH_SIZE = 2_000

# 2^14 HyperLogLog registers give a standard error below 1% in about 16 KB.
SKETCH_BITS = 14

STATION_SKETCHES = TableSpec(
    "daily_station_sketches",
    # `facts_commit` is the latest fact table commit reflected in the row.
    {DATE: "date", "readings": "bigint", "stations": "binary", "facts_commit": "int"},
)


def _quantile_sketch_agg(values: Column) -> Column:
    """Aggregate the non-null values into a struct of their `value_count` and a KLL quantile `sketch`."""
    sketch = F.kll_sketch_agg_double(values.cast("double"), QUANTILE_SKETCH_SIZE)
    return F.struct(F.count(values).alias("value_count"), sketch.alias("sketch"))


def _estimate_quantile(sketch_col: str, probability: float) -> Column:
    """Estimate a quantile from a column built by `_quantile_sketch_agg`. Returns null for an empty sketch."""
    estimate = F.kll_sketch_get_quantile_double(
        F.col(sketch_col)["sketch"], F.lit(probability)
    )
    return F.when(F.col(sketch_col)["value_count"] > 0, estimate)


def approx_measurement_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of each measurement per UTC day, across all stations.

    These help set plausible limits for the measurements, and a sudden shift indicates a change in the feed.
    """
    facts_df = Warehouse(spark, data_dir).read(FACTS)
    percentiles = [
        _estimate_quantile("spread", percent / 100).alias(f"p{percent:02}")
        for percent in (5, 50, 95)
    ]
    return (
        facts_df.groupBy(DATE)
        .agg(*(_quantile_sketch_agg(F.col(name)).alias(name) for name in MEASUREMENTS))
        .unpivot(DATE, list(MEASUREMENTS), "measurement", "spread")
        .where("spread.value_count > 0")
        .select(DATE, "measurement", "spread.value_count", *percentiles)
    )


def approx_reporting_stations(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct reporting stations per day and over a trailing seven-day window.

    One HyperLogLog sketch is stored per day. Seven-day counts union these sketches without rescanning the facts.
    """
    daily_sketches_df = _refresh_station_sketches(
        Warehouse(spark, data_dir, output_dir)
    )
    return (
        daily_sketches_df.withColumn("age", F.expr("explode(sequence(0, 6))"))
        .groupBy(F.date_add(DATE, "age").alias(DATE))
        .agg(
            F.expr("max(readings) FILTER (WHERE age = 0) AS readings"),
            F.expr(
                "max(hll_sketch_estimate(stations)) FILTER (WHERE age = 0) AS stations_that_day"
            ),
            F.expr("hll_sketch_estimate(hll_union_agg(stations)) AS stations_7_days"),
        )
        .where("readings IS NOT NULL")
    )


def _refresh_station_sketches(warehouse: Warehouse) -> DataFrame:
    """Write and return one sketch per date. After the first run, only changed date partitions are read."""
    fact_table = warehouse.table(FACTS)
    sketch_table = warehouse.table(STATION_SKETCHES)
    facts_commit = fact_table.last_commit()
    existing_sketches_df = sketch_table.read()
    facts_df = fact_table.read()
    if sketch_table.exists():
        changed_dates = fact_table.dates_written_after(
            existing_sketches_df.agg(F.max("facts_commit")).first()[0] or 0
        )
        existing_sketches_df = existing_sketches_df.where(
            f"NOT {date_filter_sql(DATE, changed_dates)}"
        )
        facts_df = fact_table.read(changed_dates)
    new_sketches_df = facts_df.groupBy(DATE).agg(
        F.count("*").alias("readings"),
        F.hll_sketch_agg("station_sk", SKETCH_BITS).alias("stations"),
        F.lit(facts_commit).alias("facts_commit"),
    )
    return sketch_table.overwrite(existing_sketches_df.unionByName(new_sketches_df))


def approx_fetch_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the service's p50 and p95 latency per hour and resource, along with retry and timeout counts."""
    responses_df = Warehouse(spark, data_dir).read(SERVICE_REPLIES)
    latency_ms = F.when(F.isnotnull("http_status"), F.col("elapsed_ms").cast("double"))
    return (
        responses_df.withColumn("resource", endpoint_resource_type("endpoint"))
        .drop("endpoint", "body")
        .distinct()
        .groupBy(F.date_trunc("hour", "sent_at").alias("hour_at"), "resource")
        .agg(
            F.count("*").alias("tries"),
            F.count_if(F.col("attempt") > 1).alias("retries"),
            F.count_if(F.isnull("http_status")).alias("timeouts"),
            _quantile_sketch_agg(latency_ms).alias("spread"),
        )
        .withColumns(
            {
                "p50_ms": _estimate_quantile("spread", 0.5),
                "p95_ms": _estimate_quantile("spread", 0.95),
            }
        )
        .drop("spread")
    )
