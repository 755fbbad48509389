"""UTC calendar arithmetic on epoch microseconds, independent of the session's time zone."""

from datetime import UTC, datetime, timedelta
from zoneinfo import ZoneInfo

from gallerypulse.functions.expressions import floor_div

SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
# 1970-01-01 was a Thursday.
EPOCH_DAYS_AFTER_MONDAY = 3


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def timestamp_literal(dt: datetime) -> str:
    """Format a timezone-aware datetime as a timestamp literal."""
    return f"timestamp_micros({to_micros(dt - _EPOCH)})"


def add_interval(timestamp: str, duration: timedelta) -> str:
    """Add a fixed duration to a timestamp."""
    return f"timestamp_micros(unix_micros({timestamp}) + {to_micros(duration)})"


def micros_between(start: str, end: str) -> str:
    """Return the microseconds from `start` to `end`."""
    return f"(unix_micros({end}) - unix_micros({start}))"


def seconds_between(start: str, end: str) -> str:
    """Return the whole seconds from `start` to `end`, rounded down."""
    return floor_div(micros_between(start, end), to_micros(SECOND))


def time_bucket_index(timestamp: str, width: timedelta) -> str:
    """Return the index of the fixed-width, epoch-aligned bucket containing the timestamp."""
    return floor_div(f"unix_micros({timestamp})", to_micros(width))


def time_bucket_start(timestamp: str, width: timedelta) -> str:
    """Round the timestamp down to a multiple of the bucket width."""
    return (
        f"timestamp_micros({time_bucket_index(timestamp, width)} * {to_micros(width)})"
    )


def date(timestamp: str) -> str:
    """Return the UTC date."""
    return f"date_from_unix_date(CAST({time_bucket_index(timestamp, DAY)} AS INT))"


def hour_of_day(timestamp: str) -> str:
    """Return the UTC hour, from 0 to 23."""
    return f"CAST(pmod({time_bucket_index(timestamp, HOUR)}, 24) AS INT)"


def week_start(timestamp: str) -> str:
    """Return the Monday of the UTC week."""
    return f"trunc({date(timestamp)}, 'WEEK')"


def midnight(day: str) -> str:
    """Return the timestamp at the start of the given date in UTC."""
    return f"timestamp_micros(unix_date({day}) * {to_micros(DAY)})"


def to_local_time(timestamp: str, zone: ZoneInfo) -> str:
    """Shift the timestamp by the zone's offset, so this module's functions return local fields."""
    return f"from_utc_timestamp({timestamp}, '{zone.key}')"
