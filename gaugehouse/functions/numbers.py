"""Exact arithmetic on measurements.

Two rounding modes apply. A measurement arrives as a float and is rounded half-even on its binary value. From then
on it is a decimal, and means are rounded once, half away from zero.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugehouse.schemas import MEASUREMENT_TYPE


def to_measurement(value: Column) -> Column:
    """Round a double to two decimal places by its exact binary value, so 2.675 gives 2.67. Returns null on overflow.

    `round`, `bround` and a cast all use the double's shortest decimal representation, and would give 2.68.
    """
    return F.call_function("format_number", value, F.lit("0.00")).try_cast(
        MEASUREMENT_TYPE
    )


def exact_sum(measurement_col: str) -> Column:
    """Sum a measurement using the widest decimal type that Spark still aggregates as an unscaled long."""
    return F.expr(f"sum(CAST({measurement_col} AS decimal(8,2)))")


def mean_of_hundredths(total_hundredths: Column, count: Column) -> Column:
    """Compute a mean from a sum in integer hundredths, rounded once to two places. Returns null if `count` is zero.

    Integer division truncates towards zero, so half the divisor is first added away from zero.
    """
    rounding_offset = F.when(total_hundredths < 0, -count).otherwise(count)
    rounded = F.call_function(
        "div", 2 * total_hundredths + rounding_offset, F.when(count > 0, 2 * count)
    )
    return (rounded.cast("int") * Decimal("0.01")).cast(MEASUREMENT_TYPE)


def rounded_ratio(total: Column, count: Column) -> Column:
    """Compute a mean from an exact decimal sum, rounded once to two places. Returns null if `count` is zero."""
    return mean_of_hundredths((total * 100).cast("bigint"), count)


def rounded_mean(measurement_col: str) -> Column:
    """Compute a measurement's mean, rounded once. `avg` rounds to six places first, risking double-rounding errors."""
    return rounded_ratio(exact_sum(measurement_col), F.count(measurement_col))


def deterministic_mean(measurement_col: str) -> Column:
    """Compute a measurement's mean as a double, independent of row order."""
    return F.try_divide(
        (exact_sum(measurement_col) * 100).cast("double"),
        F.count(measurement_col) * 100,
    )


def weighted_mean(value: Column, weight: Column) -> Column:
    """Compute a weighted mean. Weights must be positive."""
    return F.sum(weight * value) / F.sum(weight)


def clamp(
    value: Column, lower_bound: Column | float, upper_bound: Column | float
) -> Column:
    """Clamp a non-null value to the given bounds."""
    return F.greatest(F.least(value, F.lit(upper_bound)), F.lit(lower_bound))
