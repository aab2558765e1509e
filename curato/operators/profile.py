"""Profiles of a table: heavy keys, distinct counts, delay quantiles.

Exact profiles combine map-side before their shuffle; the approximate ones
use mergeable sketches (frequent items, HyperLogLog++, quantile summaries),
so each is a single pass whose state does not grow with the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def key_skew_topk(df: DataFrame, key: str, k: int) -> DataFrame:
    """The ``k`` heaviest keys (NULL is one key): key, rows, share of all rows, rank.

    Ties go to the smaller key, NULL after every value. The top-k is taken
    per task and merged, so no full sort of the per-key counts is needed.
    """
    total = df.agg(F.count(F.lit(1))).scalar()
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    top = counts.orderBy(F.col("rows").desc(), F.col(key).asc_nulls_last()).limit(k)
    w = Window.orderBy(F.col("rows").desc(), F.col(key).asc_nulls_last())
    return top.select(
        key, "rows", (F.col("rows") / total).cast("double").alias("share"),
        F.row_number().over(w).cast("int").alias("rank"))


def approx_heavy_keys(df: DataFrame, key: str, threshold: float,
                      max_items_tracked: int = 100_000) -> DataFrame:
    """Keys estimated to hold at least ``threshold`` of the rows, in one pass.

    A frequent-items sketch tracks the candidates; its count error is bounded
    by a small fraction of the total (well under a tenth of ``threshold`` with
    the default sketch size). A key is reported when its estimated share is
    at least ``0.9 * threshold``, so every key above the threshold is kept
    and none far below it. Columns: key, est_rows, est_share.
    """
    k = int(1 / (0.9 * threshold)) + 1
    summary = df.agg(
        F.count(F.lit(1)).alias("_total"),
        F.expr(f"approx_top_k(`{key}`, {k}, {max_items_tracked})").alias("_top"))
    items = summary.select("_total", F.explode("_top").alias("_item"))
    return (items.select(F.col("_item.item").alias(key),
                         F.col("_item.count").cast("long").alias("est_rows"),
                         (F.col("_item.count") / F.col("_total")).cast("double").alias("est_share"))
            .filter(F.col("est_share") >= F.lit(0.9 * threshold)))


def approx_distinct_per_group(df: DataFrame, by: Sequence[str], col: str, rsd: float = 0.01) -> DataFrame:
    """Exact row count and HyperLogLog++ estimate of distinct non-NULL ``col`` per group."""
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(col, rsd).alias("est_distinct"))


def approx_quantiles_per_group(df: DataFrame, by: Sequence[str], value: Column,
                               quantiles: Sequence[float], accuracy: int = 10_000) -> DataFrame:
    """Row count and approximate quantiles of ``value`` per group.

    Each quantile is a value of the group whose rank is within
    ``n / accuracy`` of the exact rank. Rows with a NULL value are skipped by
    the aggregates themselves (no filter before them, which the optimizer
    would push below any redistribution and so evaluate ``value`` twice); a
    group with no value at all gives no row.
    """
    v = df.select(*by, value.alias("_v"))
    agg = v.groupBy(*by).agg(
        F.count("_v").alias("n"),
        F.percentile_approx("_v", list(quantiles), accuracy).alias("_q"))
    return (agg.filter(F.col("n") > 0)
            .select(*by, "n", *[F.col("_q")[i].alias(f"q{i}") for i in range(len(quantiles))]))
