"""Parquet tables by name under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def spread_small_input(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer splits than the cluster has cores.

    A small table stored as one row group scans in a single task, so all
    per-row work up to the first shuffle runs serially. Such an input is
    redistributed evenly (Spark sorts before a round-robin shuffle, so
    retries see the same rows). Filters and column pruning still apply to the
    scan below. Large inputs, with at least as many splits as cores, are
    returned unchanged and never pay an extra shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def read_table(spark: SparkSession, root: str, name: str, spread: bool = False) -> DataFrame:
    """Read ``<root>/<name>.parquet``; the schema comes from the files.

    ``spread`` asks for ``spread_small_input``, worth it when heavy per-row
    work (parsing, rule evaluation) follows the scan.
    """
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    return spread_small_input(df) if spread else df


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a refined batch folder, restoring its partition columns from folder names."""
    return spark.read.parquet(path)
