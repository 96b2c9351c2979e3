"""Helpers for wall-clock dates and timestamps.

Timestamps are ``timestamp_ntz``. Spark's ``date_trunc``, ``timestampdiff`` and ``timestamp_micros`` use the session
time zone and shift values around daylight-saving transitions; these expressions are time zone independent.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import expr, hour, make_dt_interval, regexp_extract


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime. This is the default clock for all jobs."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return ``timestamp`` as a ``timestamp_ntz`` literal."""
    return expr(f"timestamp_ntz '{timestamp.isoformat(' ')}'")


def from_epoch_micros(micros: Column) -> Column:
    return timestamp_ntz_literal(datetime(1970, 1, 1)) + micros * expr(
        "interval 1 microsecond"
    )


def time_key(timestamp_col: str) -> Column:
    """Return the time of day as an HHMM integer."""
    return expr(f"hour({timestamp_col}) * 100 + minute({timestamp_col})")


def start_of_hour(timestamp: Column) -> Column:
    return timestamp.cast("date").cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def minutes_between(start_col: str, end_col: str) -> Column:
    """Count the minute boundaries crossed: 10:00:59 to 10:01:01 is 1, and 10:00:01 to 10:00:59 is 0."""
    # For timestamp_ntz, unix_timestamp is a plain division, but it rounds fractional seconds up before 1970.
    epoch_minute_sql = "floor((unix_timestamp({0}) - int({0} < timestamp_ntz '1970-01-01' AND date_part('s', {0}) % 1 > 0)) / 60)"
    return expr(
        f"{epoch_minute_sql.format(end_col)} - {epoch_minute_sql.format(start_col)}"
    )


def parse_date_prefix(text: Column) -> Column:
    """Parse the leading date of an ISO timestamp, ignoring its zone offset. Return null if there is no valid date."""
    return regexp_extract(text, r"^\d{4}-\d{2}-\d{2}", 0).try_cast("date")
