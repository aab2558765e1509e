"""Column presence and schema checks."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class MissingColumnsError(ValueError):
    """A batch lacks columns the job needs."""

    def __init__(self, missing: list[str]):
        self.missing = missing
        super().__init__(f"Missing required columns: {missing}")


def require_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Return ``df`` unchanged, or raise listing every missing column in sorted order.

    Names compare case-sensitively; extra columns are allowed.
    """
    missing = sorted(set(names) - set(df.columns))
    if missing:
        raise MissingColumnsError(missing)
    return df


def sql_type_name(dtype: T.DataType) -> str:
    """SQL name of a Spark type, e.g. BIGINT, STRING, STRUCT<a: STRING>."""
    return dtype.simpleString().upper() if not isinstance(dtype, T.StructType) else (
        "STRUCT<" + ", ".join(f"{f.name}: {sql_type_name(f.dataType)}" for f in dtype.fields) + ">")


def schema_problems(spark: SparkSession, actual: T.StructType, expected: T.StructType) -> DataFrame:
    """One row per expected column that is missing or has another type.

    Columns: column_name, expected_type, actual_type (NULL when missing), problem
    ('missing' or 'type'). Extra columns are not reported.
    """
    found = {f.name: f.dataType for f in actual.fields}
    rows = []
    for field in expected.fields:
        if field.name not in found:
            rows.append((field.name, sql_type_name(field.dataType), None, "missing"))
        elif found[field.name] != field.dataType:
            rows.append((field.name, sql_type_name(field.dataType), sql_type_name(found[field.name]), "type"))
    schema = "column_name string, expected_type string, actual_type string, problem string"
    return spark.createDataFrame(rows, schema)
