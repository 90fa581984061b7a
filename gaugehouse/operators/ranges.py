"""Time range operations."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugehouse.operators.series import Series
from gaugehouse.session import materialize


def merge_ranges(
    ranges: DataFrame, key: str, max_gap: timedelta = timedelta(0)
) -> DataFrame:
    """Merge each key's ranges (`start_at` to `end_at`) that overlap or are at most `max_gap` apart.

    The `ranges` column counts the input ranges in each result. A new merged range begins when a range starts more
    than `max_gap` after the running maximum of earlier end times, so no self-join is needed.
    """
    by_start = ranges.groupBy(key, "start_at").agg(
        F.max("end_at").alias("end_at"), F.count("*").alias("ranges")
    )
    within_gap = F.col("start_at") - F.col("reached") <= max_gap
    series = (
        Series.of(materialize(by_start), key, ["start_at"])
        .with_running("max", {"reached": "end_at"}, inclusive=False)
        .with_running(
            "max",
            {"merged_start": F.when(within_gap, None).otherwise(F.col("start_at"))},
        )
    )
    return series.rows.groupBy(key, F.col("merged_start").alias("start_at")).agg(
        F.max("end_at").alias("end_at"), F.sum("ranges").alias("ranges")
    )
