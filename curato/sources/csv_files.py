"""CSV reader for raw customer deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Reading options that keep every value: quoted fields may hold commas,
# quotes and line breaks; white space is kept. The parser reports an unquoted
# empty field as ``nullValue`` and a quoted one as ``emptyValue``; a NUL
# character as ``nullValue`` (which no text field holds) keeps the two apart,
# so an unquoted empty field is NULL and "" is the empty string.
CSV_READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\u0000",
    "emptyValue": "",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}


def scan_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV with a header using a declared schema, never inferring types."""
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)
