"""A run's as-of time and the time windows derived from it, all in UTC."""

from datetime import UTC, datetime, timedelta

# Fixed default as-of time for jobs on stored tables, so that runs are reproducible. Jobs on a live source and the CLI
# default to the current time instead.
DEFAULT_AS_OF = datetime(2024, 1, 31, tzinfo=UTC)

# Lookback window for a station's initial load and for the wind insight.
LOOKBACK = timedelta(days=7)

# An incremental load resumes this long after the station's watermark (its latest loaded timestamp).
WATERMARK_INCREMENT = timedelta(seconds=1)


def to_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be UTC already."""
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def lookback_start(as_of: datetime) -> datetime:
    """Return the start of the trailing seven-day window."""
    return to_utc(as_of) - LOOKBACK


def previous_week_bounds(as_of: datetime) -> tuple[datetime, datetime]:
    """Return the start and end of the calendar week before the one containing `as_of`, both Monday 00:00."""
    midnight = to_utc(as_of).replace(hour=0, minute=0, second=0, microsecond=0)
    monday = midnight - timedelta(days=midnight.weekday())
    return monday - timedelta(weeks=1), monday


def micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the resolution of all timestamps."""
    return duration // timedelta(microseconds=1)
