"""Named queries over the arrival log of raw files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curato.plans.common import DEFAULT_AS_OF, as_of_literal, table


def late_files_after_marker_query(spark: SparkSession, root: str) -> DataFrame:
    """Files that landed after their folder's completion marker, with whole minutes late."""
    bf = table(spark, root, "batch_files")
    late = bf.filter(F.col("marker_at").isNotNull() & (F.col("arrived_at") > F.col("marker_at")))
    minutes = F.floor((F.unix_micros("arrived_at") - F.unix_micros("marker_at")) / F.lit(60_000_000))
    return late.select("file_id", "source", "batch_date", "file_path", minutes.cast("long").alias("minutes_late"))


LATE_FILES_AFTER_MARKER_SQL = """
SELECT file_id, source, batch_date, file_path,
       CAST(floor((epoch_us(arrived_at) - epoch_us(marker_at)) / 60000000) AS BIGINT) AS minutes_late
FROM batch_files WHERE marker_at IS NOT NULL AND arrived_at > marker_at
"""


def incomplete_batches_query(spark: SparkSession, root: str, cutoff: str = DEFAULT_AS_OF) -> DataFrame:
    """Source folders without a completion marker by ``cutoff``, with files and bytes landed so far."""
    c = as_of_literal(cutoff)
    bf = table(spark, root, "batch_files")
    landed = F.col("arrived_at") <= c
    folders = bf.groupBy("source", "batch_date").agg(
        F.count_if(F.col("marker_at") <= c).alias("_markers"),
        F.count_if(landed).alias("files"),
        F.coalesce(F.sum(F.when(landed, F.col("n_bytes"))), F.lit(0)).cast("long").alias("bytes"))
    return folders.filter(F.col("_markers") == 0).drop("_markers")


INCOMPLETE_BATCHES_SQL = """
SELECT source, batch_date,
       CAST(count_if(arrived_at <= TIMESTAMPTZ '2026-03-29 00:00:00+00') AS BIGINT) AS files,
       CAST(COALESCE(sum(CASE WHEN arrived_at <= TIMESTAMPTZ '2026-03-29 00:00:00+00' THEN n_bytes END), 0)
            AS BIGINT) AS bytes
FROM batch_files GROUP BY source, batch_date
HAVING count_if(COALESCE(marker_at <= TIMESTAMPTZ '2026-03-29 00:00:00+00', false)) = 0
"""
