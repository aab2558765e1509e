"""Column expressions shared by the jobs. All are built-in Spark expressions."""

from curato.functions.text import customer_key_from_number, strip_spaces
from curato.functions.time import parse_event_time, run_date_literal, utc_date

__all__ = ["customer_key_from_number", "strip_spaces", "parse_event_time",
           "run_date_literal", "utc_date"]
