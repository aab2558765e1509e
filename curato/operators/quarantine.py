"""Route invalid rows aside with the names of the rules they broke.

Each rule is a Boolean column that is true when a row breaks it (NULL counts
as not broken). Every row lands on exactly one side: valid rows have no
broken rule, quarantined rows have at least one, listed in alphabetical order.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUTE_COL = "route"
# Files that a task keeps open at once. Without this, Spark sorts all rows of a task by route before it writes them.
OPEN_FILES = 4


def failed_rules(rules: Mapping[str, Column]) -> Column:
    """Array of the names of broken rules, alphabetical; empty when none broke."""
    flags = [F.when(F.coalesce(rules[name], F.lit(False)), F.lit(name)) for name in sorted(rules)]
    return F.array_compact(F.array(*flags)) if flags else F.array().cast("array<string>")


def tag_rules(df: DataFrame, rules: Mapping[str, Column], col: str = "failed_rules") -> DataFrame:
    """Add the broken-rule list to every row."""
    return df.withColumn(col, failed_rules(rules))


def quarantine_split(df: DataFrame, rules: Mapping[str, Column],
                     col: str = "failed_rules") -> tuple[DataFrame, DataFrame]:
    """(valid, quarantined): valid rows keep their columns; quarantined rows add ``col``."""
    tagged = tag_rules(df, rules, col)
    valid = tagged.filter(F.size(col) == 0).drop(col)
    invalid = tagged.filter(F.size(col) > 0)
    return valid, invalid


def write_split(df: DataFrame, rules: Mapping[str, Column], path: str,
                col: str = "failed_rules", extra_partitions: tuple[str, ...] = (),
                drop: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Write valid and quarantined rows in one pass, to ``path/route=valid`` and ``path/route=quarantine``.

    Returns both sides as read back; a side without rows is empty. Both come
    from a single scan of the input; the quarantine keeps each raw row with its
    broken-rule names.
    """
    tagged = tag_rules(df, rules, col).drop(*drop).withColumn(
        ROUTE_COL, F.when(F.size(col) > 0, F.lit("quarantine")).otherwise(F.lit("valid")))
    spark, setting = df.sparkSession, "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(OPEN_FILES))
    try:
        tagged.write.mode("overwrite").partitionBy(ROUTE_COL, *extra_partitions).parquet(path)
    finally:
        spark.conf.set(setting, before)
    written = spark.read.schema(tagged.schema).parquet(path)
    valid = written.filter(F.col(ROUTE_COL) == "valid").drop(ROUTE_COL, col)
    return valid, written.filter(F.col(ROUTE_COL) == "quarantine").drop(ROUTE_COL)
