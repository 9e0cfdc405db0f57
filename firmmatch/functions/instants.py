"""Date and timestamp arithmetic in UTC, independent of the session time zone."""

from collections.abc import Iterable
from datetime import date, timedelta

_MICROSECOND = timedelta(microseconds=1)


def to_micros(duration: timedelta) -> str:
    """Convert a duration to a bigint literal in microseconds."""
    return f"{duration // _MICROSECOND}L"


def floor_timestamp(timestamp: str, interval: timedelta) -> str:
    """Round the timestamp down to the start of its epoch-aligned interval."""
    epoch_micros = f"unix_micros({timestamp})"
    return f"timestamp_micros({epoch_micros} - pmod({epoch_micros}, {to_micros(interval)}))"


def utc_day(timestamp: str) -> str:
    """Return the UTC date of the timestamp."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"


def utc_month(timestamp: str) -> str:
    """Return the first day of the timestamp's month in UTC."""
    return f"trunc({utc_day(timestamp)}, 'month')"


def utc_day_start(day: date) -> str:
    """Return a timestamp literal for the start of the day in UTC."""
    return f"TIMESTAMP_LTZ '{day.isoformat()}T00:00:00Z'"


def is_in_dates(date_expr: str, dates: Iterable[date]) -> str:
    """Check whether the date is in ``dates``, which must not be empty."""
    literals = ", ".join(f"DATE '{day.isoformat()}'" for day in sorted(dates))
    return f"({date_expr} IN ({literals}))"


def micros_between(start: str, end: str) -> str:
    """Return the elapsed microseconds, unaffected by daylight saving time."""
    return f"(unix_micros({end}) - unix_micros({start}))"
