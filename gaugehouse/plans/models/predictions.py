"""Linear models that predict temperature and humidity.

Models are trained on facts before `train_until` and evaluated on the rest. Each model's RMSE is written to the
`model_errors` table along with that of a naive baseline.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugehouse.clock import DEFAULT_AS_OF, to_utc, previous_week_bounds
from gaugehouse.functions.numbers import clamp, deterministic_mean
from gaugehouse.operators.least_squares import COEFFICIENT_DIGITS, fit_linear_model
from gaugehouse.operators.periods import measured
from gaugehouse.schemas import (
    DATE,
    FACT_KEY,
    FACTS,
    EVENT_TIME,
    MEASUREMENTS,
    TableSpec,
)
from gaugehouse.session import materialize
from gaugehouse.sources.warehouse import Warehouse

# Window length, in days, of a station's rolling mean.
LEVEL_DAYS = 14

# Forecast features are clamped to plus or minus this many degrees to limit the influence of outliers.
MAX_FEATURE_DEGREES = 15.0

# A temperature more than SPIKE_SIGMAS standard deviations from its station's mean is treated as a spike. The
# standard deviation is floored at MIN_SIGMA_DEGREES.
SPIKE_SIGMAS = 3.5
MIN_SIGMA_DEGREES = 3.0

# Weight of the global slope as a prior for each station's slope, in squared degrees of temperature variation.
PRIOR_SLOPE_WEIGHT = 100

# Default estimate when the training data has no humidity values.
FALLBACK_HUMIDITY = 50.0

FORECAST_FEATURES = ("departure_1", "departure_2", "departure_3", "evening_change")
HUMIDITY_FEATURES = ("warmth", "own_response", "windiness")

MODEL_ERRORS = TableSpec(
    "model_errors",
    {
        "model": "string",
        "test_rows": "bigint",
        "rmse": "double",
        "baseline_rmse": "double",
    },
)


def forecast_next_day_temperature(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    train_until: datetime | None = None,
) -> DataFrame:
    """Forecast each station's daily mean temperature from the preceding days, for dates from `train_until` onward.

    A single global model predicts the day-over-day change. Its features are the last three days' deviations from
    the station's rolling mean and the change between the last two days' final readings. The baseline is a
    persistence forecast (the previous day's mean). The training cutoff defaults to the start of the previous week.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    examples_df = materialize(_forecast_examples(warehouse.read(FACTS)))
    is_training = F.col("forecast_date") < _training_cutoff(as_of, train_until).date()
    predicted_change = fit_linear_model(
        examples_df.where(is_training), FORECAST_FEATURES, "change"
    )
    forecasts_df = examples_df.where(~is_training).select(
        "station_sk",
        "forecast_date",
        "previous_mean",
        "actual",
        (F.col("previous_mean") + predicted_change).alias("forecast"),
    )
    _record_model_errors(
        warehouse,
        "next_day_temperature",
        forecasts_df,
        "actual",
        "forecast",
        "previous_mean",
    )
    return forecasts_df


def _forecast_examples(facts_df: DataFrame) -> DataFrame:
    """Build the daily mean, `change` label and lagged features for each station-day with data for the day before."""
    date_window = Window.partitionBy("station_sk").orderBy(F.unix_date("forecast_date"))

    def lagged_mean(column: str, from_days_ago: int, to_days_ago: int) -> Column:
        return F.avg(F.col(column).cast("double")).over(
            date_window.rangeBetween(-from_days_ago, -to_days_ago)
        )

    deviations = [
        lagged_mean("actual", lag, lag) - lagged_mean("actual", LEVEL_DAYS, 1)
        for lag in (1, 2, 3)
    ]
    evening_change = lagged_mean("closing", 1, 1) - lagged_mean("closing", 2, 2)
    features = {
        name: clamp(F.zeroifnull(value), -MAX_FEATURE_DEGREES, MAX_FEATURE_DEGREES)
        for name, value in zip(
            FORECAST_FEATURES, [*deviations, evening_change], strict=True
        )
    }
    return (
        measured(facts_df, "temperature")
        .groupBy("station_sk", F.to_date(EVENT_TIME).alias("forecast_date"))
        .agg(
            deterministic_mean("temperature").alias("actual"),
            F.max_by("temperature", EVENT_TIME).alias("closing"),
        )
        .withColumns(features | {"previous_mean": lagged_mean("actual", 1, 1)})
        .where("previous_mean IS NOT NULL")
        .withColumn("change", F.col("actual") - F.col("previous_mean"))
    )


def impute_missing_humidity(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    train_until: datetime | None = None,
) -> DataFrame:
    """Estimate humidity where it is missing and, for evaluation, for all readings from `train_until` onward.

    Relative humidity falls as temperature rises. A single global model predicts a reading's deviation from its
    station's mean humidity from its temperature and wind speed deviations, using a per-station slope where there
    is enough history. The baseline is the station's mean humidity. The training cutoff defaults to the start of
    the previous week. The fact table is not modified.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    facts_df = warehouse.read(FACTS)
    cutoff = _training_cutoff(as_of, train_until)
    is_training = (F.col(EVENT_TIME) < cutoff) & (F.col(DATE) <= cutoff.date())

    examples_df = _humidity_examples(
        facts_df, materialize(_station_baselines(facts_df, is_training))
    )
    predicted_deviation = fit_linear_model(
        examples_df.where(is_training & F.isnotnull("humidity")),
        HUMIDITY_FEATURES,
        "departure",
    )
    estimates_df = examples_df.withColumn(
        "estimated_humidity", clamp(F.col("baseline") + predicted_deviation, 0.0, 100.0)
    )
    test_df = estimates_df.where(
        (F.col(EVENT_TIME) >= cutoff) & (F.col(DATE) >= cutoff.date())
    )
    _record_model_errors(
        warehouse, "humidity", test_df, "humidity", "estimated_humidity", "baseline"
    )
    return estimates_df.where(~is_training | F.isnull("humidity")).select(
        *FACT_KEY, "humidity", "estimated_humidity"
    )


def _station_baselines(facts_df: DataFrame, is_training: Column) -> DataFrame:
    """Compute per-station baseline statistics and the regression sums for the slope of humidity on temperature.

    Uses training rows only, except that a station with no training temperatures gets its overall mean temperature.
    """
    training_columns = {
        f"earlier_{name}": F.when(is_training, F.col(name)) for name in MEASUREMENTS
    }
    baseline_aggs = {
        "usual_temperature": F.coalesce(
            deterministic_mean("earlier_temperature"), deterministic_mean("temperature")
        ),
        "usual_wind_speed": deterministic_mean("earlier_wind_speed"),
        "usual_humidity": deterministic_mean("earlier_humidity"),
        "temperature_sigma": F.stddev_pop("earlier_temperature"),
        "squares": F.zeroifnull(F.regr_sxx("earlier_humidity", "earlier_temperature")),
        "products": F.zeroifnull(F.regr_sxy("earlier_humidity", "earlier_temperature")),
    }
    rounded_aggs = [
        F.round(value, COEFFICIENT_DIGITS).alias(name)
        for name, value in baseline_aggs.items()
    ]
    humidity_count = F.count("earlier_humidity").alias("humidities")
    return (
        facts_df.withColumns(training_columns)
        .groupBy("station_sk")
        .agg(humidity_count, *rounded_aggs)
    )


def _humidity_examples(facts_df: DataFrame, baselines_df: DataFrame) -> DataFrame:
    """Return the facts with a non-null temperature, adding the `baseline`, the `departure` label and the features."""
    global_humidity_expr = F.try_divide(
        F.expr("sum(usual_humidity * humidities)"), F.sum("humidities")
    )
    global_slope_expr = F.try_divide(F.sum("products"), F.sum("squares"))
    global_humidity, global_slope = baselines_df.select(
        F.round(
            F.coalesce(global_humidity_expr, F.lit(FALLBACK_HUMIDITY)),
            COEFFICIENT_DIGITS,
        ),
        F.round(F.zeroifnull(global_slope_expr), COEFFICIENT_DIGITS),
    ).first()

    # Shrink towards the global slope, which dominates for stations with little history or a stuck sensor.
    slope = (F.col("products") + PRIOR_SLOPE_WEIGHT * global_slope) / (
        F.col("squares") + PRIOR_SLOPE_WEIGHT
    )
    max_deviation = SPIKE_SIGMAS * F.greatest(
        "temperature_sigma", F.lit(MIN_SIGMA_DEGREES)
    )
    temperature_deviation = clamp(
        F.zeroifnull(F.col("temperature") - F.col("usual_temperature")),
        -max_deviation,
        max_deviation,
    )
    baseline = F.coalesce("usual_humidity", F.lit(global_humidity))
    return (
        facts_df.where("temperature IS NOT NULL")
        .join(
            baselines_df.withColumn("slope", F.round(slope, COEFFICIENT_DIGITS)),
            "station_sk",
        )
        .withColumns(
            {
                "baseline": baseline,
                "departure": F.col("humidity") - baseline,
                "warmth": temperature_deviation,
                "own_response": F.zeroifnull(F.col("slope") * temperature_deviation),
                "windiness": F.zeroifnull(
                    F.col("wind_speed") - F.col("usual_wind_speed")
                ),
            }
        )
    )


def _training_cutoff(as_of: datetime, train_until: datetime | None) -> datetime:
    return to_utc(train_until) if train_until else previous_week_bounds(as_of)[0]


def _record_model_errors(
    warehouse: Warehouse,
    model_name: str,
    test_df: DataFrame,
    label_col: str,
    prediction_col: str,
    baseline_col: str,
) -> None:
    """Append a row to `model_errors` with the RMSE of a model and of its baseline."""

    def rmse(column: str) -> Column:
        return F.sqrt(F.avg(F.pow(F.col(column) - F.col(label_col), 2)))

    errors_df = test_df.where(F.isnotnull(label_col)).agg(
        F.lit(model_name).alias("model"),
        F.count("*").alias("test_rows"),
        rmse(prediction_col).alias("rmse"),
        rmse(baseline_col).alias("baseline_rmse"),
    )
    warehouse.table(MODEL_ERRORS).append(errors_df)
