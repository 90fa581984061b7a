"""Timestamp parsing and formatting, calendar weeks and time zones. Assumes a UTC session time zone."""

from functools import cache
from zoneinfo import available_timezones

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stricter than Spark's cast, which also accepts date-only strings, single-digit fields and time zone names.
_ISO_TIMESTAMP_PATTERN = (
    r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?\z"
)

# IANA time zone names that Java does not support, mapped to equivalent zones.
_TIMEZONE_ALIASES = {"ROC": "Asia/Taipei"}


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp in UTC or with an offset of up to 18 hours. Returns null for any other input."""
    return F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def format_timestamp(timestamp: Column | str) -> Column:
    """ISO 8601 text such as `2024-01-24T00:00:00+00:00`, with six digits of fraction unless they are all zero."""
    return F.replace(
        F.date_format(timestamp, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"), F.lit(".000000")
    )


def micros_between(start_col: str, end_col: str) -> Column:
    """Return the elapsed microseconds between two timestamp columns."""
    return F.expr(f"unix_micros({end_col}) - unix_micros({start_col})")


def hour_bit(timestamp_col: str) -> Column:
    """Encode the hour of day in a 24-bit mask, so `bit_or` can collect a set of hours without a distinct count."""
    return F.expr(f"shiftleft(1, hour({timestamp_col}))")


def containing_week_starts(timestamp_col: str) -> Column:
    """Return the starting Monday of each week containing a timestamp. Bounds are inclusive: Monday 00:00 is in two."""
    monday = F.date_sub(F.to_date(timestamp_col), F.weekday(timestamp_col))
    is_week_boundary = F.col(timestamp_col) == monday.cast("timestamp")
    return F.when(is_week_boundary, F.array(F.date_sub(monday, 7), monday)).otherwise(
        F.array(monday)
    )


@cache
def _timezone_names_sql() -> str:
    return ", ".join(f"'{name}'" for name in sorted(available_timezones() | {"UTC"}))


def resolve_timezone_alias(tz_col: str) -> Column:
    """Replace aliases in a time zone column with names that Spark recognizes."""
    cases = " ".join(
        f"WHEN '{alias}' THEN '{canonical}'"
        for alias, canonical in _TIMEZONE_ALIASES.items()
    )
    return F.expr(f"CASE {tz_col} {cases} ELSE {tz_col} END")


def timezone_or_utc(tz_col: str) -> Column:
    """Return the time zone if it exactly matches an IANA name that Spark supports, otherwise 'UTC'."""
    is_supported = F.try_make_timestamp(
        *map(F.lit, (2000, 1, 1, 0, 0, 0)), resolve_timezone_alias(tz_col)
    ).isNotNull()
    return F.when(
        F.expr(f"{tz_col} IN ({_timezone_names_sql()})") & is_supported, F.col(tz_col)
    ).otherwise("UTC")
