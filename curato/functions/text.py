"""Text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and no-break spaces stay."""
    c = F.col(c) if isinstance(c, str) else c
    return F.trim(c, F.lit(" "))


def customer_key_from_number(c: Column | str) -> Column:
    """Customer table key of an event's numeric customer id: 'C' plus its decimal text."""
    c = F.col(c) if isinstance(c, str) else c
    return F.concat(F.lit("C"), c.cast("string"))
