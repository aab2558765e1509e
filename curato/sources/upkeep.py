"""Keep a stored table fast to read after many small writes: merge small files and leave full ones alone.

The table is a folder of Parquet files below ``<column>=<value>`` folders. Files are never removed or written into it.
Each upkeep writes merged files and a new list of the files that make up the table into a state folder of its own; the
list counts once it is complete. A stopped run therefore leaves the former list in force and loses or repeats no row.
Files that a list has replaced may be deleted when nobody reads older lists any more.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curato.sources import fs

# Each clustering column is cut into 2 ** CURVE_BITS ranges of about equally many rows.
CURVE_BITS = 5
LIST_SCHEMA = "path string, bytes long, folder string, live boolean"


def _lists(spark: SparkSession, state: str) -> list[str]:
    return [p for p in sorted(fs.list_dirs(spark, f"{state}/lists")) if fs.exists(spark, f"{p}/_SUCCESS")]


def _stored_files(spark: SparkSession, path: str, day_col: str) -> DataFrame:
    """Parquet files under ``path`` with their sizes; only their names are read."""
    if not fs.exists(spark, path):
        return spark.createDataFrame([], LIST_SCHEMA)
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet") \
        .load(path).select("path", F.col("length").alias("bytes"),
                           F.regexp_extract("path", f"/{day_col}=([^/]+)/", 1).alias("folder"), F.lit(True).alias("live"))


def table_files(spark: SparkSession, path: str, state: str, day_col: str) -> DataFrame:
    """All files known of the table: those of the latest list and those written to ``path`` since.

    ``live`` files make up the table; the others were merged into newer ones.
    """
    found, lists = _stored_files(spark, path, day_col), _lists(spark, state)
    if not lists:
        return found
    known = spark.read.schema(LIST_SCHEMA).parquet(lists[-1])
    return known.unionByName(found.join(known.select("path"), "path", "left_anti"))


def read_files(spark: SparkSession, files: DataFrame, schema: T.StructType, day_col: str) -> DataFrame:
    """The rows of the live ``files``, with the date of their folder; filter ``files`` on ``folder`` to read a few days."""
    paths = [r.path for r in files.where("live").select("path").collect()]  # Spark plans every scan from such a list
    if not paths:
        return spark.createDataFrame([], T.StructType([*schema.fields, T.StructField(day_col, T.DateType())]))
    day = F.regexp_extract("_metadata.file_path", f"/{day_col}=([^/]+)/", 1)
    rows = spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(*paths)
    return rows.withColumn(day_col, day.try_cast("date"))


def curve_position(df: DataFrame, columns: Sequence[str]) -> Column:
    """Place of a row on a Z-order curve through ``columns``: rows close on it are close in each of them.

    The columns' ranges hold about equally many rows each, but for very frequent values, which have one of their own; so
    uneven values still spread over the curve. NULL belongs to the first range.
    """
    cuts = [i / 2**CURVE_BITS for i in range(1, 2**CURVE_BITS)]
    bounds = df.agg(*[F.percentile_approx(F.col(c).cast("double"), cuts).alias(c) for c in columns]).first()

    def place_in(column: str) -> Column:
        value, edges = F.col(column).cast("double"), sorted(set(bounds[column] or []))
        below = F.size(F.filter(F.array(*[F.lit(b) for b in edges]).cast("array<double>"), lambda b: b < value))
        return F.when(value.isNull(), 0).otherwise(F.floor(below * 2**CURVE_BITS / (len(edges) + 1)).cast("int"))

    places = [place_in(c) for c in columns]
    bits = [F.shiftleft(F.shiftright(place, bit).bitwiseAND(F.lit(1)), bit * len(columns) + at)
            for bit in range(CURVE_BITS) for at, place in enumerate(places)]
    return reduce(Column.bitwiseOR, bits)


def _merge(spark: SparkSession, small: DataFrame, schema: T.StructType, day_col: str, cluster_cols: Sequence[str],
           path: str) -> None:
    """Rewrite the files of ``small`` into ``outputs`` files for each folder, clustered and about equal in rows."""
    rows = read_files(spark, small, schema, day_col)
    spot = F.xxhash64("_metadata.file_path", "_metadata.row_index")  # spreads rows of one place over several files
    rows = rows.select("*", F.coalesce(F.col(day_col).cast("string"), F.lit("")).alias("_day"),
                       curve_position(rows, cluster_cols).alias("_place"), (F.pmod(spot, F.lit(1 << 20)) / (1 << 20)).alias("_part"))
    along = Window.partitionBy("_day").orderBy("_place")
    places = rows.groupBy("_day", "_place").count().select(
        "_day", "_place", "count", (F.sum("count").over(along) - F.col("count")).alias("_before"),
        F.sum("count").over(Window.partitionBy("_day")).alias("_all"))
    outputs = small.groupBy(F.coalesce(F.col("folder").try_cast("date").cast("string"), F.lit("")).alias("_day")).agg(F.max("outputs").alias("_outputs"))
    number = F.floor(F.col("_outputs") * (F.col("_before") + F.col("_part") * F.col("count")) / F.col("_all"))
    rows.join(places.join(outputs, "_day"), ["_day", "_place"]) \
        .withColumn("file_no", number).repartition(day_col, "file_no").sortWithinPartitions(day_col, "file_no", "_place", *cluster_cols) \
        .select(*schema.fieldNames(), day_col, "file_no").write.option("maxRecordsPerFile", 0).partitionBy(day_col, "file_no").parquet(path)


def merge_small_files(spark: SparkSession, path: str, state: str, schema: T.StructType, day_col: str,
                      cluster_cols: Sequence[str], target_bytes: int) -> DataFrame:
    """Merge each folder's files below half of ``target_bytes`` into files of about that size.

    At most one smaller file remains in a folder, so a second run changes nothing. Rows of new files are placed along a
    curve through ``cluster_cols``; a filter on any of them skips files. ``schema`` has the columns stored in the files.
    Returns, for each folder, its files and bytes before and after.
    """
    def sizes(name: str) -> DataFrame:
        live = table_files(spark, path, state, day_col).where("live")
        return live.groupBy("folder").agg(F.count("path").alias(f"files_{name}"), F.sum("bytes").alias(f"bytes_{name}"))

    before = spark.createDataFrame(sizes("before").collect(), "folder string, files_before long, bytes_before long")
    # Merged rows take less space than before, so the new files may be small again; each turn at least halves their number.
    while True:
        files = table_files(spark, path, state, day_col)
        small = files.where(F.col("live") & (F.col("bytes") * 2 < target_bytes))
        work = small.groupBy("folder").agg(F.count("path").alias("n"), F.sum("bytes").alias("b")).where("n > 1").select(
            "folder", F.greatest(F.lit(1), F.floor(F.col("b") / target_bytes)).alias("outputs"))
        small = small.join(work, "folder")
        if small.isEmpty():
            return before.join(sizes("after"), "folder")
        merged = f"{state}/merged/{uuid.uuid4().hex[:12]}"
        _merge(spark, small, schema, day_col, cluster_cols, merged)
        replaced = small.select("path", F.lit(True).alias("replaced"))
        listed = files.join(replaced, "path", "left").select(
            "path", "bytes", "folder", (F.col("live") & F.col("replaced").isNull()).alias("live"))
        # Stopped runs count too, so that no name is used twice.
        number = len(fs.list_dirs(spark, f"{state}/lists"))
        listed.unionByName(_stored_files(spark, merged, day_col)).write.parquet(f"{state}/lists/{number:06d}")
