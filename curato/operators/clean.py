"""Row filters and cleaning rules."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curato.functions.text import strip_spaces


def filter_not_null(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop rows with a NULL in any listed column (an empty string is not NULL)."""
    cond: Column | None = None
    for c in cols:
        part = F.col(c).isNotNull()
        cond = part if cond is None else cond & part
    return df if cond is None else df.filter(cond)


def filter_non_blank_key(df: DataFrame, key: str) -> DataFrame:
    """Drop rows whose key is NULL or empty; run after trimming."""
    return df.filter(F.col(key).isNotNull() & (F.col(key) != F.lit("")))


def clean_customers(df: DataFrame) -> DataFrame:
    """Trim customer text, lower-case e-mail, upper-case country, drop unusable keys.

    Only U+0020 spaces are stripped. Key case is kept. Cleaning twice equals
    cleaning once.
    """
    cleaned = df.withColumns({
        "customer_id": strip_spaces("customer_id"),
        "name": strip_spaces("name"),
        "email": F.lower(strip_spaces("email")),
        "country": F.upper(strip_spaces("country")),
    })
    return filter_non_blank_key(cleaned, "customer_id")


def filter_run_date(df: DataFrame, date_col: str, run_date) -> DataFrame:
    """Select one logical batch; on a table partitioned by ``date_col`` this prunes folders."""
    from curato.functions.time import run_date_literal
    return df.filter(F.col(date_col) == run_date_literal(run_date))


def add_audit_columns(df: DataFrame, now: Column, run_date=None,
                      run_date_col: str = "ingestion_date") -> DataFrame:
    """Add ``processed_at`` (one value for the whole run) and optionally the run date."""
    from curato.functions.time import run_date_literal
    cols = {"processed_at": now}
    if run_date is not None:
        cols[run_date_col] = run_date_literal(run_date)
    return df.withColumns(cols)
