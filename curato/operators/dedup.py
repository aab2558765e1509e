"""Deduplication: one row per key, newest version per key, exact-copy removal."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def deal_out(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deal scanned rows out by key, so that what a task combines is one shuffle partition and not its whole scan.

    A scan task of well compressed files reads millions of wide rows, and
    combining them there holds all of them in memory. The scan task is part of
    the key: many copies of one row stay spread over as many partitions as
    tasks read them, and each partition shrinks them before they meet.
    """
    return df.repartition(*[F.col(f"`{k}`") for k in keys], F.spark_partition_id())


def dedup_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one whole row per key: the greatest by its other columns, compared in their order.

    The choice depends on the rows alone, not on how they are partitioned, so
    a backfill keeps the same rows as the daily runs it stands for. The
    aggregate combines map-side before the shuffle, so a resend storm on one
    key shrinks to one row per task first.
    """
    rest = [f for f in df.schema.fields if f.name not in keys]
    if not rest:
        return df.distinct()
    row = F.struct(*[F.col(f"`{f.name}`") for f in rest])
    # Maps have no order of their own.
    has_map = any("map<" in f.dataType.simpleString() for f in rest)
    best = F.max_by(row, F.to_json(row)) if has_map else F.max(row)
    chosen = df.groupBy(*keys).agg(best.alias("_row"))
    return chosen.select(*[F.col(f"`{c}`") if c in keys else F.col(f"_row.`{c}`").alias(c) for c in df.columns])


def distinct_rows(df: DataFrame) -> DataFrame:
    """Remove exact repeated rows; NULL equals NULL, struct fields included."""
    return deal_out(df, df.columns).distinct()


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str,
                   tiebreak: Sequence[str] = ()) -> DataFrame:
    """Keep the row with the greatest ``order_col`` per key; NULL ranks below every value.

    ``tiebreak`` columns (descending) settle ties. The ``== 1`` filter next to
    the window lets Spark keep only the top row per key inside each task
    before the shuffle, so a key with many versions does not pile up.
    """
    order: list[Column] = [F.col(order_col).desc_nulls_last()]
    order += [F.col(c).desc_nulls_last() for c in tiebreak]
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_version_rank", F.row_number().over(w))
              .filter(F.col("_version_rank") == 1)
              .drop("_version_rank"))
