"""Writers of refined batches, staging and curated table layouts.

Every writer replaces its output folder and returns the path; callers read it
back with ``spark.read.parquet``. None of them writes over a folder that the
same plan reads from.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curato.functions.time import utc_date
from curato.sources import fs


def write_partitioned(df: DataFrame, path: str, partition_cols: Sequence[str] = (),
                      rebalance: bool = True) -> str:
    """Overwrite ``path`` with Parquet partitioned by ``partition_cols``.

    With ``rebalance``, rows are grouped by the partition columns but adaptive
    execution splits a large day or country over several tasks, so a one-day
    batch is not written by a single task.
    """
    out = df.hint("rebalance", *partition_cols) if (rebalance and partition_cols) else df
    writer = out.write.mode("overwrite")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(path)
    return path


def write_by_date(df: DataFrame, path: str, date_col: str = "event_date") -> str:
    """Refined events: Parquet partitioned by their event date."""
    return write_partitioned(df, path, (date_col,))


def write_by_country(df: DataFrame, path: str, country_col: str = "country") -> str:
    """Refined customers: Parquet partitioned by country (an empty country reads back as NULL)."""
    return write_partitioned(df, path, (country_col,))


def load_staging(df: DataFrame, path: str) -> str:
    """Replace the whole staging folder with one batch."""
    return write_partitioned(df, path, (), rebalance=False)


def load_staging_date(df: DataFrame, path: str, date_col: str) -> str:
    """Add one batch to a many-date staging table, replacing only that date's rows."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(date_col).parquet(path))
    return path


def with_day(df: DataFrame, ts_col: str, day_col: str) -> DataFrame:
    """Add the UTC calendar day of ``ts_col`` (NULL for NULL)."""
    return df.withColumn(day_col, utc_date(ts_col))


def write_by_day(df: DataFrame, ts_col: str, path: str, day_col: str) -> str:
    """Store a curated table partitioned by the UTC day of a timestamp.

    A filter on ``day_col`` then reads only that day's folder.
    """
    return write_partitioned(with_day(df, ts_col, day_col), path, (day_col,))


def write_clustered(df: DataFrame, ts_col: str, cluster_cols: Sequence[str], path: str,
                    day_col: str) -> str:
    """As ``write_by_day``, with every file's rows ordered by ``cluster_cols``.

    Range partitioning on (day, first cluster column) gives each file a
    narrow, contiguous key range, so Parquet min/max statistics skip files;
    a day is still split over several tasks.
    """
    dayed = with_day(df, ts_col, day_col)
    order = [F.col(day_col).asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in cluster_cols]
    (dayed.repartitionByRange(F.col(day_col).asc_nulls_first(), F.col(cluster_cols[0]).asc_nulls_first())
          .sortWithinPartitions(*order)
          .write.mode("overwrite").partitionBy(day_col).parquet(path))
    return path


def compact_files(df: DataFrame, path: str, partition_col: str, max_files: int) -> str:
    """Rewrite rows into at most ``max_files`` files per ``partition_col`` folder.

    Each row gets a bucket in ``[0, max_files)`` from a hash of its content and
    position; rows are distributed by (partition value, bucket), so each
    folder is written by at most ``max_files`` tasks, one file each. No row is
    added, lost or changed.
    """
    bucket = F.pmod(F.xxhash64(F.monotonically_increasing_id(), *[F.col(c) for c in df.columns]),
                    F.lit(max_files))
    (df.withColumn("_bucket", bucket)
       .repartition(F.col(partition_col), F.col("_bucket"))
       .drop("_bucket")
       .write.mode("overwrite").option("maxRecordsPerFile", 0)
       .partitionBy(partition_col).parquet(path))
    return path


def repartition_by_key(df: DataFrame, n: int, keys: Sequence[str]) -> DataFrame:
    """Hash-redistribute rows into ``n`` partitions so that equal keys (NULL included) sit together."""
    return df.repartition(n, *keys)


def expired_partitions(spark: SparkSession, path: str, col: str, oldest_kept) -> list[str]:
    """Folders of a date-partitioned table older than ``oldest_kept`` (the NULL folder is kept)."""
    import datetime as dt
    keep = dt.date.fromisoformat(str(oldest_kept))
    return [folder for value, folder in sorted(partition_folders(spark, path, col).items())
            if value != "__HIVE_DEFAULT_PARTITION__" and dt.date.fromisoformat(value) < keep]


def partition_folders(spark: SparkSession, path: str, col: str) -> dict[str, str]:
    """Partition value -> folder for a table partitioned by ``col``."""
    out = {}
    for d in fs.list_dirs(spark, path):
        name = d.rstrip("/").split("/")[-1]
        if name.startswith(f"{col}="):
            out[name.split("=", 1)[1]] = d
    return out


def count_files(spark: SparkSession, folder: str) -> int:
    """Number of data files in a folder (hidden and marker files excluded)."""
    return len([p for p in fs.glob(spark, f"{folder.rstrip('/')}/*")
                if not p.rstrip("/").split("/")[-1].startswith(("_", "."))])
