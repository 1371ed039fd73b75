"""Date helpers for epoch-millisecond timestamps, independent of the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    lit,
    timestamp_millis,
    to_utc_timestamp,
    unix_millis,
)

_DAY_MS = 86_400_000
_EPOCH = date(1970, 1, 1)


def parse_date(value: str | date) -> date:
    """Parse a year-month-day date with optional zero padding, such as ``2015-5-3``."""
    return (
        value
        if isinstance(value, date)
        else datetime.strptime(value, "%Y-%m-%d").date()
    )


def epoch_ms_to_date(epoch_ms_col: str, time_zone: str = "UTC") -> Column:
    """Convert epoch milliseconds to a date in ``time_zone`` (a region id or UTC offset)."""
    local_ms = unix_millis(
        from_utc_timestamp(timestamp_millis(epoch_ms_col), time_zone)
    )
    return date_from_unix_date(floor(local_ms / _DAY_MS).cast("int"))


def in_date_range(
    epoch_ms_col: str,
    start_date: str | date,
    end_date: str | date,
    time_zone: str = "UTC",
) -> Column:
    """Check whether a timestamp falls between ``start_date`` and ``end_date`` (inclusive) in ``time_zone``.

    The bounds are constant-folded and compared with the raw column, which allows predicate pushdown.
    """

    def start_of_day_ms(day: str | date, offset_days: int = 0) -> Column:
        local_ms = ((parse_date(day) - _EPOCH).days + offset_days) * _DAY_MS
        return unix_millis(to_utc_timestamp(timestamp_millis(lit(local_ms)), time_zone))

    return (col(epoch_ms_col) >= start_of_day_ms(start_date)) & (
        col(epoch_ms_col) < start_of_day_ms(end_date, offset_days=1)
    )
