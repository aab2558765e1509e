"""Intermediate tables and the package's own code, shared with every executor."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curato.session import new_work_dir
from curato.sources.fs import delete_own

_shipped: set[str] = set()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    What follows starts from the files: an executor lost later costs no recomputation, and steps that
    use the table twice do not run its plan twice.
    """
    return stored_at(df, name)[0]


def stored_at(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """As ``stored``, with the folder, for callers that drop the table when a newer one replaces it."""
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    # Once the table is written, nothing reads the shuffles that led to it.
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(setting, before)
    return spark.read.schema(df.schema).parquet(path), path


def drop_stored(spark: SparkSession, path: str) -> None:
    """Remove a table that ``stored_at`` wrote in this run."""
    delete_own(spark, path)


def ship_package(spark: SparkSession) -> None:
    """Let Python workers import this library, once per Spark application.

    Workers started elsewhere, or on machines without the library, get it as a zip file.
    """
    app = spark.sparkContext.applicationId
    if app not in _shipped:
        package = Path(__file__).resolve().parent.parent
        archive = shutil.make_archive(f"{tempfile.mkdtemp(prefix='curato-package-')}/{package.name}", "zip",
                                      package.parent, package.name)
        spark.sparkContext.addPyFile(archive)
        _shipped.add(app)


def bounded_sample(df: DataFrame, rows: int) -> DataFrame:
    """Up to ``rows`` rows of ``df``, chosen by a hash of their values in its first column.

    Rows that cannot be among them are left out before the sort, so the sort stays small for any table.
    """
    draw = F.xxhash64(df.columns[0])
    share = min(1.0, 2 * rows / max(1, df.count()))
    return df.where(draw.cast("double") <= 2.0**64 * share - 2.0**63).orderBy(draw, *df.columns).limit(rows)
