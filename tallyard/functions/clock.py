"""TIMESTAMP_NTZ arithmetic that is independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    convert_timezone,
    expr,
    floor,
    from_utc_timestamp,
    lit,
    pmod,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)

from tallyard.functions import ColumnOrName, as_column

# Counting from year 1 keeps differences positive, so truncation always rounds down.
_YEAR_ONE = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_SECONDS_BEFORE_EPOCH = int((datetime(1970, 1, 1) - datetime(1, 1, 1)).total_seconds())


def _epoch_seconds(timestamp: ColumnOrName) -> Column:
    return (as_column(timestamp) - expr(_YEAR_ONE)).cast(
        "bigint"
    ) - _SECONDS_BEFORE_EPOCH


def to_tick(timestamp: ColumnOrName, step_seconds: int) -> Column:
    """Convert a timestamp to a tick: the number of whole time steps since the Unix epoch."""
    return floor(_epoch_seconds(timestamp) / step_seconds)


def from_tick(tick: ColumnOrName, step_seconds: int) -> Column:
    """Return the start timestamp of the time step with index `tick`."""
    return expr(_EPOCH) + expr(f"INTERVAL {step_seconds} SECONDS") * as_column(tick)


def to_utc_time(timestamp: ColumnOrName) -> Column:
    """Convert a TIMESTAMP to TIMESTAMP_NTZ in UTC; a cast would use the session time zone."""
    return expr(_EPOCH) + expr("INTERVAL 1 MICROSECOND") * unix_micros(timestamp)


def to_local_time(utc_time: ColumnOrName, time_zone: str) -> Column:
    """Convert a UTC timestamp to local time in `time_zone`."""
    return convert_timezone(lit("UTC"), lit(time_zone), utc_time)


def local_step_start(
    utc_time: ColumnOrName, time_zone: str, step_seconds: int
) -> Column:
    """Convert a UTC timestamp to local time and floor it to the start of its time step.

    `from_utc_timestamp` resolves the time zone once per task, whereas `convert_timezone` does so
    for every row and takes five times as long.
    """
    local_time = from_utc_timestamp(
        timestamp_seconds(_epoch_seconds(utc_time)), time_zone
    )
    return from_tick(floor(unix_seconds(local_time) / step_seconds), step_seconds)


def utc_step_start(utc_time: ColumnOrName, time_zone: str, step_seconds: int) -> Column:
    """Return the UTC start of the local time step (an hour or less) that contains `utc_time`.

    Unlike local timestamps, the results have no gaps or overlaps at DST transitions.
    """
    utc_seconds = _epoch_seconds(utc_time)
    local_seconds = unix_seconds(
        from_utc_timestamp(timestamp_seconds(utc_seconds), time_zone)
    )
    return from_tick(utc_seconds - pmod(local_seconds, step_seconds), 1)
