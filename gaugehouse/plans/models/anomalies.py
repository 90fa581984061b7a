"""Daily anomaly scores for detecting faulty temperature sensors."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugehouse.functions.numbers import deterministic_mean
from gaugehouse.operators.periods import measured
from gaugehouse.operators.series import Series
from gaugehouse.operators.spatial import find_nearest_neighbours, to_station_points
from gaugehouse.schemas import DATE, FACTS, EVENT_TIME, STATIONS
from gaugehouse.session import run_concurrently, materialize
from gaugehouse.sources.warehouse import Warehouse

# Scale factor from median absolute deviation (MAD) to standard deviation for normally distributed values.
MAD_TO_SIGMA = 1.4826

# Standard deviation floor per signal, so low-variance stations are not flagged for minor deviations. In degrees
# for the daily mean and its offset from the neighbours, and on a log scale for the daily range.
MIN_SIGMA = {"mean_temperature": 3.0, "offset": 1.0, "log_range": 0.3}

# Typical persistent offset between a healthy station and its neighbours, due to altitude and exposure.
BIAS_SIGMA = 2.0

# Minimum reading count and time span for a day's mean and range to be treated as representative when scoring.
MIN_READINGS = 4
MIN_HOURS = 12

MIN_NEIGHBOURS = 2


def sensor_anomaly_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    neighbours: int = 6,
    distance_m: int = 150_000,
    threshold: float = 4.0,
) -> DataFrame:
    """Compute an anomaly score and rank for each station-day using robust z-scores.

    Baselines use medians, so they are robust to a minority of faulty days or neighbours. The score is the
    maximum of the following signals, and `signal` identifies which one:

    - `shift`: the daily mean has an unusual offset from the neighbours' (weather affects all, a fault only one);
    - `bias`: the station has a large offset from its neighbours on most days, e.g. from using the wrong unit;
    - `level`: the daily mean is unusual for the station and no neighbour comparison is available;
    - `spiky` or `flat`: the daily range is unusually wide or narrow for the station. A constant value scores
      higher the longer it lasts and the wider the station's typical range is.
    """
    warehouse = Warehouse(spark, data_dir)
    daily_df, neighbours_df = run_concurrently(
        spark,
        lambda: materialize(_daily_temperature_stats(warehouse.read(FACTS))),
        lambda: find_nearest_neighbours(
            to_station_points(warehouse.read(STATIONS)), "station_sk", neighbours
        ),
    )
    neighbour_medians_df = (
        neighbours_df.where(F.col("distance_m") <= distance_m)
        .join(
            daily_df.where("is_full").withColumnRenamed("station_sk", "neighbour"),
            "neighbour",
        )
        .groupBy("station_sk", DATE)
        .agg(
            F.when(F.count("*") >= MIN_NEIGHBOURS, F.median("mean_temperature")).alias(
                "neighbour_temperature"
            )
        )
    )
    offsets_df = daily_df.join(
        neighbour_medians_df, ["station_sk", DATE], "left"
    ).withColumn("offset", F.expr("mean_temperature - neighbour_temperature"))
    # Equivalent z-score for a stuck value, assuming the hourly repeat probability falls as the typical range grows.
    stuck_score_sql = "IF(log_range = 0, sqrt(2 * hours * (1 + usual_log_range)), 0)"
    signals_sql = f"""array(
        struct(IF(is_full, abs(offset_score), NULL) AS score, 'shift' AS signal),
        struct(abs(usual_offset) / {BIAS_SIGMA} AS score, 'bias' AS signal),
        struct(IF(is_full AND offset IS NULL, abs(mean_temperature_score), NULL) AS score, 'level' AS signal),
        struct(log_range_score AS score, 'spiky' AS signal),
        struct(IF(is_full, {stuck_score_sql} - log_range_score, NULL) AS score, 'flat' AS signal),
        struct(0D AS score, 'none' AS signal))"""
    scored_df = materialize(
        _with_robust_scores(offsets_df)
        .withColumn("strongest", F.expr(f"array_max({signals_sql})"))
        .selectExpr(
            "station_sk",
            DATE,
            "readings",
            "mean_temperature",
            "neighbour_temperature",
            "round(strongest.score, 4) AS anomaly_score",
            "strongest.signal",
        )
    )
    return _with_rank(scored_df).withColumn(
        "suspect", F.col("anomaly_score") > threshold
    )


def _daily_temperature_stats(facts_df: DataFrame) -> DataFrame:
    """Compute the temperature mean, log range and a sufficient-coverage flag per station and UTC day."""
    is_full_sql = f"count(*) >= {MIN_READINGS} AND max({EVENT_TIME}) - min({EVENT_TIME}) >= INTERVAL {MIN_HOURS} HOURS"
    return (
        measured(facts_df, "temperature")
        .groupBy("station_sk", F.to_date(EVENT_TIME).alias(DATE))
        .agg(
            F.count("*").alias("readings"),
            F.expr(
                f"(unix_seconds(max({EVENT_TIME})) - unix_seconds(min({EVENT_TIME}))) / 3600 AS hours"
            ),
            F.expr(is_full_sql).alias("is_full"),
            deterministic_mean("temperature").alias("mean_temperature"),
            F.expr("log1p(max(temperature) - min(temperature)) AS log_range"),
        )
    )


def _with_robust_scores(daily_df: DataFrame) -> DataFrame:
    """Add each signal's median over the station's `is_full` days as `usual_*`, and its robust z-score as `*_score`."""

    def station_median(value: Column) -> Column:
        return F.median(F.when(F.col("is_full"), value)).over(
            Window.partitionBy("station_sk")
        )

    deviations = {name: F.col(name) - F.col(f"usual_{name}") for name in MIN_SIGMA}
    return daily_df.withColumns(
        {f"usual_{name}": station_median(F.col(name)) for name in MIN_SIGMA}
    ).withColumns(
        {
            f"{name}_score": deviation
            / F.greatest(
                MAD_TO_SIGMA * station_median(F.abs(deviation)), F.lit(MIN_SIGMA[name])
            )
            for name, deviation in deviations.items()
        }
    )


def _with_rank(scored_df: DataFrame) -> DataFrame:
    """Add a global rank by descending score. High-cardinality scores are range-partitioned with per-range offsets."""
    score_counts_df = (
        scored_df.groupBy("anomaly_score")
        .count()
        .selectExpr("*", "0 AS everything", "-anomaly_score AS lowness")
    )
    cumulative_counts = Series.of(
        score_counts_df, "everything", ["lowness"]
    ).with_running("sum", {"higher": "count"}, inclusive=False)
    ranks_df = materialize(
        cumulative_counts.rows.selectExpr(
            "anomaly_score", "zeroifnull(higher) + 1 AS anomaly_rank"
        )
    )
    return scored_df.join(ranks_df, "anomaly_score").select(
        *scored_df.columns, "anomaly_rank"
    )
