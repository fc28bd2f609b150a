"""Arithmetic on timestamps without a time zone (``TIMESTAMP_NTZ``).

Spark's ``date_format``, ``date_trunc`` and ``timestampdiff`` convert these values through the session time zone
and give incorrect results around daylight-saving transitions. These helpers do not depend on that time zone.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartferry.functions.columns import ColumnOrName, as_column

# The legacy shop stores UTC; the new shop stores local time at a fixed offset ahead of UTC.
LOCAL_OFFSET_HOURS = 8

# The end of year 9999.
LAST_STORABLE_TIME = datetime.max


def timestamp_ntz_literal(time: datetime) -> Column:
    """Build a ``TIMESTAMP_NTZ`` literal. ``F.lit`` would interpret the value in the system time zone."""
    return F.expr(f"TIMESTAMP_NTZ '{time.isoformat()}'")


def hours_interval(hours: int) -> Column:
    return F.expr(f"INTERVAL {hours:d} HOURS")


def local_time(time: ColumnOrName) -> Column:
    """Convert a legacy UTC timestamp to local time. The result may exceed :data:`LAST_STORABLE_TIME`."""
    return as_column(time) + hours_interval(LOCAL_OFFSET_HOURS)


def null_if_time_overflows(time: ColumnOrName) -> Column:
    """Replace timestamps after year 9999 with null, since the new shop cannot store them."""
    time = as_column(time)
    return F.when(time <= timestamp_ntz_literal(LAST_STORABLE_TIME), time)


def stored_local_time(time: ColumnOrName) -> Column:
    """Convert a legacy timestamp to the new shop's local time, or null if the result is after year 9999."""
    return null_if_time_overflows(local_time(time))


def overflows_when_shifted(time: ColumnOrName) -> Column:
    """Check whether a legacy timestamp would fall after year 9999 in local time."""
    return as_column(time) > timestamp_ntz_literal(
        LAST_STORABLE_TIME - timedelta(hours=LOCAL_OFFSET_HOURS)
    )


def time_text(time: ColumnOrName) -> Column:
    """Format a timestamp as ``YYYY-MM-DD HH:MM:SS``, dropping fractional seconds."""
    return F.substring_index(as_column(time).cast("string"), ".", 1)


def month_text(time: ColumnOrName) -> Column:
    """Format a timestamp as ``YYYY-MM``."""
    return F.ltrim(
        F.substring_index(as_column(time).cast("date").cast("string"), "-", 2),
        F.lit("+"),
    )


def start_of_hour(time: ColumnOrName) -> Column:
    midnight = as_column(time).cast("date").cast("timestamp_ntz")
    return midnight + F.make_dt_interval(hours=F.hour(time))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of seconds from ``start`` to ``end``, truncated to an integer."""
    return (as_column(end) - as_column(start)).cast("bigint")
