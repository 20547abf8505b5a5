"""UTC date and timestamp helpers that are independent of the session time zone."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

_MICROSECOND = timedelta(microseconds=1)
DAY_MICROS = timedelta(days=1) // _MICROSECOND


def to_epoch_day(timestamp_col: str) -> Column:
    """Convert a timestamp to the number of UTC days since 1970-01-01."""
    micros = unix_micros(timestamp_col)
    return ((micros - pmod(micros, lit(DAY_MICROS))) / DAY_MICROS).cast("int")


def to_utc_date(timestamp_col: str) -> Column:
    return date_from_unix_date(to_epoch_day(timestamp_col))


def epoch_day_to_timestamp(epoch_day: Column) -> Column:
    """Return the timestamp of midnight UTC on an epoch day."""
    return timestamp_micros(epoch_day.cast("bigint") * DAY_MICROS)


def date_to_utc_timestamp(day: date) -> Column:
    """Return the timestamp of midnight UTC on a calendar date."""
    return epoch_day_to_timestamp(lit((day - date(1970, 1, 1)).days))


def is_late(
    event_time_col: str, arrival_time_col: str, allowed_lateness: timedelta
) -> Column:
    """Return true when a row arrived more than ``allowed_lateness`` after its event time."""
    return (
        unix_micros(arrival_time_col) - unix_micros(event_time_col)
        > allowed_lateness // _MICROSECOND
    )
