"""UTC date and time arithmetic. Uses epoch offsets, so results are independent of the session time zone."""

from datetime import UTC, date, datetime, time

SECONDS_PER_MINUTE = 60
SECONDS_PER_HALF_HOUR = 1_800
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

# Streaming aggregations accept swaps up to two hours late. Later arrivals are handled by the batch jobs.
ARRIVED_IN_TIME = f"(unix_micros(ingested_at) - unix_micros(evt_block_time) <= {2 * SECONDS_PER_HOUR * MICROS_PER_SECOND})"


def period_index(timestamp: str, seconds: int | str) -> str:
    """Return the number of complete periods of the given length between the epoch and the timestamp."""
    return f"floor(unix_seconds({timestamp}) / {seconds})"


def time_bucket(
    timestamp: str = "evt_block_time", seconds: int | str = SECONDS_PER_HALF_HOUR
) -> str:
    """Return the inclusive start of the time bucket containing the timestamp."""
    return f"timestamp_seconds({period_index(timestamp, seconds)} * {seconds})"


def event_day(timestamp: str = "evt_block_time") -> str:
    """Return the UTC date of the timestamp."""
    return f"date_from_unix_date(int({period_index(timestamp, SECONDS_PER_DAY)}))"


def hour_of_day(timestamp: str) -> str:
    """Return the UTC hour, from 0 to 23."""
    return f"int(pmod({period_index(timestamp, SECONDS_PER_HOUR)}, 24))"


def is_weekend(timestamp: str) -> str:
    """Check whether the timestamp falls on a Saturday or Sunday in UTC."""
    return f"(weekday({event_day(timestamp)}) >= 5)"


def week_start(day: str) -> str:
    """Truncate a date to the Monday of its week."""
    return f"trunc({day}, 'week')"


def micros_between(start: str, end: str) -> str:
    """Return the exact signed duration from ``start`` to ``end`` in microseconds."""
    return f"(unix_micros({end}) - unix_micros({start}))"


def start_of_day(day: date) -> datetime:
    """Return midnight UTC at the start of the given date."""
    return datetime.combine(day, time(), UTC)
