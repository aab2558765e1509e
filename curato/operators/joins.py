"""Join strategies for a large, skewed event side against smaller tables.

* ``bounded_broadcast``: broadcast a side only after checking its row count.
* ``join_dimension``: broadcast the dimension when its size is proven small,
  otherwise a shuffle join (adaptive execution splits skewed partitions).
* ``join_salted``: spread each hot key of the large side over ``n`` tasks and
  replicate only the hot keys of the other side ``n`` times.
* ``join_preaggregated``: aggregate the large side per key before joining.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Row bound under which a side may be broadcast.
DEFAULT_BROADCAST_MAX_ROWS = 1_000_000
# Bound on the stored (compressed Parquet) size of a materialized side to broadcast.
DEFAULT_BROADCAST_MAX_BYTES = 64 * 1024 * 1024


def materialize_at(df: DataFrame, name: str = "side") -> tuple[DataFrame, str]:
    """As ``materialize``, also returning the folder written."""
    from curato.session import new_work_dir
    path = f"{new_work_dir(df.sparkSession, name)}/data"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path), path


def materialize(df: DataFrame, name: str = "side") -> DataFrame:
    """Compute a derived side once into a Parquet folder under the shared checkpoint folder.

    A size check and the join that follows then both read the stored rows
    instead of recomputing, for example, a newest-version window over a
    whole feed; the row count comes from Parquet metadata. (A reliable RDD
    checkpoint would compute the plan twice, once to count and once to save.)
    """
    return materialize_at(df, name)[0]


def row_count_at_most(df: DataFrame, max_rows: int) -> bool:
    """True if ``df`` has at most ``max_rows`` rows; counted in the tasks, for stored tables from their metadata."""
    return df.count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_MAX_ROWS,
                      derived: bool = False,
                      max_bytes: int = DEFAULT_BROADCAST_MAX_BYTES) -> tuple[DataFrame, bool]:
    """(df with a broadcast hint, True) when its size is proven small, else (df, False).

    ``derived`` marks a side computed by aggregations or windows; it is
    materialized first so that checking its size does not compute it twice,
    and then its stored bytes are bounded as well as its rows.
    """
    if derived:
        from curato.sources import fs
        df, path = materialize_at(df)
        if fs.total_bytes(df.sparkSession, path) > max_bytes:
            return df, False
    if row_count_at_most(df, max_rows):
        return F.broadcast(df), True
    return df, False


def join_dimension(large: DataFrame, dim: DataFrame, on, how: str = "inner",
                   max_rows: int = DEFAULT_BROADCAST_MAX_ROWS) -> DataFrame:
    """Join a large side to a dimension, broadcasting the dimension only behind a size check."""
    side, _ = bounded_broadcast(dim, max_rows)
    return large.join(side, on, how)


def hot_keys(df: DataFrame, key: Column, min_share: float) -> DataFrame:
    """Keys holding at least ``min_share`` of the rows, found in one pass with a frequent-items sketch.

    At most ``1 / min_share`` keys can qualify, so the result is small by
    construction and safe to broadcast.
    """
    k = int(1 / min_share) + 1
    summary = df.select(key.alias("_hk")).agg(
        F.count(F.lit(1)).alias("_total"),
        F.expr(f"approx_top_k(_hk, {k}, {max(100_000, 10 * k)})").alias("_top"))
    return (summary.select("_total", F.explode("_top").alias("_item"))
            .filter(F.col("_item.count") >= F.col("_total") * F.lit(min_share))
            .select(F.col("_item.item").alias("_hot_key")))


def salted_sides(large: DataFrame, small: DataFrame, large_key: Column, small_key: Column,
                 n: int, min_share: float | None = None) -> tuple[DataFrame, DataFrame]:
    """The two inputs of a salted join, with join keys ``_jk``/``_sk`` and salts ``_salt_l``/``_salt_r``.

    A hot key is one with at least ``min_share`` of the large side's rows
    (default ``1 / (4 n)``, so at most ``4 n`` keys qualify and the hot-key
    list is small by construction). Its large-side rows get a salt in
    ``[0, n)`` from its position, so even exact copies spread and no other
    column is read; its small-side rows are replicated ``n`` times. Other keys use
    salt 0 and are not replicated.
    """
    share = min_share if min_share is not None else 1.0 / (4 * n)
    # At most 1 / share keys can hold a share of the rows: bounded by construction.
    hot = F.broadcast(hot_keys(large, large_key, share))
    big = (large.withColumn("_jk", large_key)
           .join(hot, F.col("_jk").eqNullSafe(F.col("_hot_key")), "left")
           .withColumn("_salt_l", F.when(
               F.col("_hot_key").isNotNull(),
               F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(n))).otherwise(F.lit(0)).cast("int"))
           .drop("_hot_key"))
    rep = (small.withColumn("_sk", small_key)
           .join(hot, F.col("_sk").eqNullSafe(F.col("_hot_key")), "left")
           .withColumn("_salt_r", F.explode(F.when(F.col("_hot_key").isNotNull(),
                                                   F.sequence(F.lit(0), F.lit(n - 1)))
                                            .otherwise(F.array(F.lit(0)))))
           .drop("_hot_key"))
    return big, rep


def join_salted(large: DataFrame, small: DataFrame, large_key: Column, small_key: Column,
                n: int, how: str = "inner", min_share: float | None = None) -> DataFrame:
    """Equi-join in which the rows of each hot key of ``large`` are spread over ``n`` tasks.

    The shuffle is on (key, salt), so a hot key's rows land in up to ``n``
    partitions. The result equals the plain join; no helper column is
    returned.
    """
    big, rep = salted_sides(large, small, large_key, small_key, n, min_share)
    cond = (F.col("_jk") == F.col("_sk")) & (F.col("_salt_l") == F.col("_salt_r"))
    return big.join(rep, cond, how).drop("_jk", "_sk", "_salt_l", "_salt_r")


def join_preaggregated(facts: DataFrame, dim: DataFrame, key: str, aggs: Sequence[Column],
                       dim_key: str | None = None, how: str = "inner") -> DataFrame:
    """Aggregate ``facts`` per ``key`` first (one row per key), then join to ``dim``."""
    per_key = facts.groupBy(key).agg(*aggs)
    right = dim if dim_key is None else dim.withColumnRenamed(dim_key, key)
    return per_key.join(right, key, how)
