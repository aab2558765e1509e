"""Incremental processing of raw files as they arrive.

* ``dedup_stream``: a file stream of raw events, deduplicated on event_id with
  state kept for the whole stream (RocksDB state store), appended to Parquet.
* ``publish_completed_folders``: two file streams, one over the data files and
  one over completion markers, small JSON files (folder, batch_date, marker_at)
  that an upstream writes when a dated folder is complete. Streaming state
  counts each folder's files until its marker has come and every file that lies
  in it has been seen; ``foreachBatch`` then takes the whole folder as one unit.
  A file that lands later brings its folder up again. Every micro-batch writes a
  new table version whose name carries the batch id, built from the last version
  of an earlier batch, so a replayed batch after a failure rebuilds the same
  version. Steps must give the same table in whatever order folders complete.
* ``partner_streams``: the partner channel's files as a stream of lines,
  split into a deduplicated refined sink and a quarantine sink.

Files are taken in modification-time order. The bytes of its files bound a
micro-batch, so many small files do not make many micro-batches. Streams run with ``availableNow`` so a call drains what has
landed and stops; calling again resumes from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curato.sources import fs
from curato.sources.json_files import folder_date, relative_path
from curato.sources.text_files import whole_lines

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Raw files that one micro-batch takes, unless it is bounded by their number.
BATCH_BYTES = 1024 ** 3

MARKER_SCHEMA = T.StructType([
    T.StructField("folder", T.StringType()),
    T.StructField("batch_date", T.DateType()),
    T.StructField("marker_at", T.TimestampType()),
])


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large streaming state off the JVM heap (set before a stateful query first starts).

    Changelog checkpointing uploads only the changed keys at each commit
    instead of state snapshots.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")


@contextmanager
def state_partitions(spark: SparkSession, count: int) -> Iterator[None]:
    """Streams that first start in this block keep their state in ``count`` partitions, for good.

    Every micro-batch opens and commits each of them, however few rows it has.
    """
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(count))
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def file_stream(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None = None,
                fmt: str = "json", options: dict | None = None) -> DataFrame:
    """A file stream in modification-time order, ``max_files`` files or else ``BATCH_BYTES`` per micro-batch."""
    bound = ("maxFilesPerTrigger", max_files) if max_files else ("maxBytesPerTrigger", BATCH_BYTES)
    reader = (spark.readStream.schema(schema).format(fmt)
              .option(*bound)
              .option("latestFirst", "false")
              .option("maxFileAge", "365000d"))  # however old a file is when it lands, it counts
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load(path)


def dedup_stream(spark: SparkSession, files: str, root: str, schema: T.StructType, sink: str,
                 checkpoint: str, key: str = "event_id", max_files: int | None = None) -> None:
    """Stream raw files, drop NULL keys and emit each key once for the whole stream.

    Rows get ``batch_date`` (their folder date) and ``file_path`` (relative to
    ``root``). Seen keys never expire, so a resend days later is dropped.
    """
    use_rocksdb_state(spark)
    rows = (file_stream(spark, files, schema, max_files)
            .withColumns({"batch_date": folder_date(), "file_path": relative_path(root)})
            .filter(F.col(key).isNotNull()))
    with state_partitions(spark, spark.sparkContext.defaultParallelism):
        query = (rows.dropDuplicates([key]).writeStream.format("parquet").outputMode("append")
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(sink))
    query.awaitTermination()


@dataclass
class VersionedTable:
    """Versions of a curated table under ``root/versions``; the initial table is ``initial``.

    A version folder is named by the micro-batch that wrote it and counts
    only once its ``_SUCCESS`` marker exists.
    """

    spark: SparkSession
    root: str
    initial: DataFrame

    def _versions(self) -> list[tuple[int, str]]:
        out = []
        for path in fs.list_dirs(self.spark, f"{self.root}/versions"):
            name = path.rstrip("/").split("/")[-1]
            if name.startswith("v") and fs.exists(self.spark, f"{path}/_SUCCESS"):
                out.append((int(name[1:]), path))
        return sorted(out)

    def before(self, batch_id: int) -> DataFrame:
        """The table as left by the last batch earlier than ``batch_id``."""
        earlier = [v for v in self._versions() if v[0] < batch_id]
        return self.spark.read.parquet(earlier[-1][1]) if earlier else self.initial

    def current(self) -> DataFrame:
        versions = self._versions()
        return self.spark.read.parquet(versions[-1][1]) if versions else self.initial

    def path_for(self, batch_id: int) -> str:
        return f"{self.root}/versions/v{batch_id:012d}"


# Applies the completed folders of one micro-batch, in date order, to the
# current table: (spark, [(folder, batch_date)], current table, work folder,
# output folder) -> gate report rows. It writes the new table to the output
# folder (the current table unchanged when every folder fails its gate).
BatchStep = Callable[[SparkSession, list, DataFrame, str, str], list[dict]]


def folder_states(spark: SparkSession, files: str, markers: str, max_files: int, max_folders: int) -> DataFrame:
    """What is known of each dated folder: files seen, and its path and marker time once the marker has come.

    Only the names of data files are read here. State is a few numbers for each folder.
    """
    names = T.StructType([T.StructField("path", T.StringType()), T.StructField("modificationTime", T.TimestampType()),
                          T.StructField("length", T.LongType()), T.StructField("content", T.BinaryType())])
    landed = file_stream(spark, files, names, max_files, fmt="binaryFile").select(
        folder_date("path").alias("batch_date"), F.lit(1).alias("file"), F.lit(None).cast("string").alias("folder"),
        F.lit(None).cast("timestamp").alias("marker_at"))
    marked = file_stream(spark, markers, MARKER_SCHEMA, max_folders).select(
        "batch_date", F.lit(0).alias("file"), "folder", "marker_at")
    return landed.union(marked).where(F.col("batch_date").isNotNull()).groupBy("batch_date").agg(
        F.sum("file").alias("files"), F.max("folder").alias("folder"), F.max("marker_at").alias("marker_at"))


def publish_completed_folders(spark: SparkSession, files: str, markers: str, table: VersionedTable, step: BatchStep,
                              checkpoint: str, work: str, max_files: int = 100_000, max_folders: int = 1) -> list[dict]:
    """Take every dated folder once its marker and all its files have come, and apply it to the table.

    ``files`` is a glob of data files in dated folders. A micro-batch sees up
    to ``max_files`` new files and ``max_folders`` new markers. Of the files only
    names are taken there, so many fit; every micro-batch that completes a folder
    rewrites the table. The checkpoint
    holds which files and markers were seen: a restart neither skips nor
    repeats one. Returns the report rows of this call.
    """
    log: list[dict] = []

    def apply(batch: DataFrame, batch_id: int) -> None:
        known = batch.where(F.col("folder").isNotNull()).orderBy("batch_date").collect()  # folders that changed
        units = [(r["folder"], r["batch_date"]) for r in known if r["files"] >= fs.count_files(spark, r["folder"])]
        if not units:
            return
        report = step(spark, units, table.before(batch_id), f"{work}/b{batch_id:012d}", table.path_for(batch_id))
        log.append({"batch_id": batch_id, "folders": units, "report": report})

    # One row for each folder needs few state partitions; their number is fixed when the stream first starts.
    with state_partitions(spark, 4):
        query = (folder_states(spark, files, markers, max_files, max_folders).writeStream.outputMode("update")
                 .foreachBatch(apply).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return log


def partner_lines_stream(spark: SparkSession, files: str, root: str, max_files: int | None = None) -> DataFrame:
    """Partner files as a stream of (file_path, line_no, batch_date, line)."""
    texts = file_stream(spark, files, T.StructType([T.StructField("value", T.StringType())]), max_files,
                        fmt="text", options={"wholetext": "true"})
    return whole_lines(texts, root)


def partner_streams(spark: SparkSession, files: str, root: str, refined_sink: str, quarantine_sink: str,
                    checkpoint: str, max_files: int | None = None) -> None:
    """Refine and quarantine partner lines as they arrive; each event_id is emitted once overall."""
    from curato.functions.time import utc_date
    from curato.plans.partner import REFINED_PARTNER_COLUMNS, parse_partner_lines
    use_rocksdb_state(spark)
    parsed = parse_partner_lines(partner_lines_stream(spark, files, root, max_files))
    refined = (parsed.filter(F.col("reason").isNull()).withColumn("event_date", utc_date("event_timestamp"))
               .select(*REFINED_PARTNER_COLUMNS).dropDuplicates(["event_id"]))
    quarantine = parsed.filter(F.col("reason").isNotNull()).select("file_path", "line_no", "batch_date", "line",
                                                                   "reason")
    with state_partitions(spark, spark.sparkContext.defaultParallelism):
        q1 = (refined.writeStream.format("parquet").outputMode("append").partitionBy("event_date")
              .option("checkpointLocation", f"{checkpoint}/refined").trigger(availableNow=True).start(refined_sink))
    q2 = (quarantine.writeStream.format("parquet").outputMode("append")
          .option("checkpointLocation", f"{checkpoint}/quarantine").trigger(availableNow=True).start(quarantine_sink))
    q1.awaitTermination()
    q2.awaitTermination()
