"""Shared parameters and helpers of the named queries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curato.functions.time import timestamp_literal
from curato.sources.tables import read_table

# Default parameters of the daily workload.
DEFAULT_RUN_DATE = "2026-03-14"
DEFAULT_AS_OF = "2026-03-29 00:00:00"
DEFAULT_START = "2026-03-01"
DEFAULT_END = "2026-03-28"


def table(spark: SparkSession, root: str, name: str, spread: bool = False) -> DataFrame:
    return read_table(spark, root, name, spread)


def as_of_literal(as_of: str | dt.datetime) -> Column:
    return timestamp_literal(as_of)


def now_column(now: str | dt.datetime | None) -> Column:
    """The run clock: one value for the whole run."""
    return F.current_timestamp() if now is None else timestamp_literal(now)


def date_range(start: str | dt.date, end: str | dt.date) -> list[dt.date]:
    s = dt.date.fromisoformat(str(start))
    e = dt.date.fromisoformat(str(end))
    return [s + dt.timedelta(days=i) for i in range((e - s).days + 1)]
