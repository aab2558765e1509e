"""Time expressions. None of them depends on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shape of an event time: date, 'T' or space, time, optional
# fraction, optional 'Z' or +hh:mm / -hh:mm offset.
# (\z is the very end of the text: a trailing line break does not match.)
EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?\z"
OFFSET_PATTERN = r"(Z|[+-]\d{2}:\d{2})\z"

_MICROS_PER_DAY = 86_400_000_000


def parse_event_time(c: Column | str) -> Column:
    """Parse event-time text to TIMESTAMP.

    Text without an offset is UTC; 'Z' and numeric offsets are honoured. Any
    other text, including an impossible date, gives NULL.
    """
    c = F.col(c) if isinstance(c, str) else c
    with_zone = F.when(c.rlike(OFFSET_PATTERN), c).otherwise(F.concat(c, F.lit("Z")))
    return F.when(c.rlike(EVENT_TIME_PATTERN), with_zone.try_cast("timestamp"))


def utc_date(c: Column | str) -> Column:
    """Calendar date of a timestamp in UTC; NULL stays NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(_MICROS_PER_DAY)).cast("int"))


def run_date_literal(run_date: str | dt.date) -> Column:
    """A logical run date as a DATE literal."""
    if isinstance(run_date, str):
        run_date = dt.date.fromisoformat(run_date)
    return F.lit(run_date)


def timestamp_literal(value: str | dt.datetime) -> Column:
    """A UTC instant as a TIMESTAMP literal, e.g. '2026-03-29 00:00:00'."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    micros = int(value.timestamp() * 1_000_000)
    return F.timestamp_micros(F.lit(micros))


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from start to end (negative when end is earlier), truncated toward zero."""
    diff = F.unix_micros(end) - F.unix_micros(start)
    return F.when(diff >= 0, F.floor(diff / 1_000_000)).otherwise(F.ceil(diff / 1_000_000)).cast("long")
