"""The event pipeline: refine a raw batch, stage it, gate it, upsert it.

refine:  require columns -> drop incomplete rows -> one row per event_id ->
         parse event time -> event_date, processed_at -> Parquet by event_date
publish: stage the refined batch -> five checks -> upsert by event_id into a
         new table folder -> check the result is not empty
backfill: refine every date of a range in one job, gate each date, and
         upsert the latest passing version of every event_id at once; this
         equals replaying the daily job date by date.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import logging
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curato.functions.time import parse_event_time, run_date_literal, utc_date
from curato.operators.clean import add_audit_columns, filter_not_null
from curato.operators.dedup import dedup_by_key, latest_per_key
from curato.operators.merge import MergeCounts, MergeSpec, SourceKeyError, require_unique_keys, upsert
from curato.operators.quality import (QualityGateError, collect_report, event_gate_report,
                                      event_gate_with_key_stats, gate_passed)
from curato.operators.validate import require_columns
from curato.schemas import CURATED_EVENT_COLUMNS, REQUIRED_EVENT_COLUMNS
from curato.sources.sinks import load_staging, write_partitioned

log = logging.getLogger(__name__)

EVENT_MERGE = MergeSpec(
    key="event_id",
    columns=CURATED_EVENT_COLUMNS,
    update_cols=("customer_id", "event_type", "event_timestamp"),
    insert_cols=("customer_id", "event_type", "event_timestamp"),
)

# Columns that tell where a curated row's values come from: the latest run date that published the event, the file its
# kept row was read from, and how many run dates of the job published it.
TRACE_COLUMNS = ("last_batch", "file_path", "publish_count")

EVENT_TRACED_MERGE = dataclasses.replace(
    EVENT_MERGE, columns=(*CURATED_EVENT_COLUMNS, *TRACE_COLUMNS), not_before="last_batch",
    update_cols=(*EVENT_MERGE.update_cols, *TRACE_COLUMNS), insert_cols=(*EVENT_MERGE.insert_cols, *TRACE_COLUMNS))

# Columns of a refined batch, in order.
REFINED_EVENT_COLUMNS = ("event_id", "customer_id", "event_type", "event_timestamp", "payload",
                         "user_agent", "batch_date", "file_path", "event_date", "processed_at")


class EmptyTableError(RuntimeError):
    """A table that must hold rows is empty."""


def refine_events(raw: DataFrame, now: Column, batch_cols: Sequence[str] = ()) -> DataFrame:
    """Refine raw events (lazily).

    Rows with a NULL event_id, customer_id or event_timestamp are dropped; one
    whole row per event_id (per ``batch_cols`` group) is kept; the event time
    is parsed (unparsable text gives NULL and the row stays); event_date is
    its UTC day; processed_at is the run clock. Other columns pass through.
    """
    require_columns(raw, REQUIRED_EVENT_COLUMNS)
    complete = filter_not_null(raw, ("event_id", "customer_id", "event_timestamp"))
    one_per_id = dedup_by_key(complete, (*batch_cols, "event_id"))
    parsed = one_per_id.withColumn("event_timestamp", parse_event_time("event_timestamp"))
    return add_audit_columns(parsed.withColumn("event_date", utc_date("event_timestamp")), now)


def ordered(df: DataFrame, first: Sequence[str]) -> DataFrame:
    """Put ``first`` columns first (in order), keeping the rest after them."""
    rest = [c for c in df.columns if c not in first]
    return df.select(*[c for c in first if c in df.columns], *rest)


def write_refined_events(refined: DataFrame, path: str, extra_partitions: Sequence[str] = ()) -> str:
    """Write a refined batch as Parquet partitioned by event_date, replacing ``path``."""
    return write_partitioned(refined, path, (*extra_partitions, "event_date"))


def read_refined_events(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a refined batch written with ``schema``; a batch without rows has no files and is empty."""
    return ordered(spark.read.schema(schema).parquet(path), REFINED_EVENT_COLUMNS)


def refine_events_job(spark: SparkSession, raw: DataFrame, path: str, now: Column) -> DataFrame:
    """Refine one run date's raw batch, write it to ``path`` and return the written table."""
    refined = refine_events(raw, now)
    write_refined_events(refined, path)
    return read_refined_events(spark, path, refined.schema)


@dataclass
class PublishResult:
    """Outcome of publishing one batch: the curated table afterwards and the gate report."""

    table: DataFrame
    report: list[dict]
    published: bool
    path: str | None = None
    failed_dates: list = field(default_factory=list)
    counts: dict = field(default_factory=dict)


def curated_events(df: DataFrame) -> DataFrame:
    return df.select(*CURATED_EVENT_COLUMNS)


def quarantine_rules(as_of: Column) -> dict[str, Column]:
    """Rules that a refined event must not break; one such row would block its whole batch."""
    return {"null_event_type": F.col("event_type").isNull(), "future_event": F.col("event_timestamp") > as_of}


def publish_events(spark: SparkSession, refined: DataFrame, target: DataFrame, work: str,
                   as_of: Column, raise_on_failure: bool = False) -> PublishResult:
    """Stage a refined batch, gate it and upsert it into ``target`` if every check passes.

    Staging is replaced by the batch. The merged table goes to a new folder
    under ``work``; the folder being read is never overwritten. On a failed
    gate the result is ``target`` unchanged (or ``QualityGateError``).
    """
    staging = load_staging(refined, f"{work}/staging")
    staged = spark.read.schema(refined.schema).parquet(staging)
    report, stats = event_gate_with_key_stats(staged, as_of)
    if not gate_passed(report):
        if raise_on_failure:
            raise QualityGateError(report)
        return PublishResult(target, report, False)
    if stats["null_keys"] or stats["repeated_rows"]:
        raise SourceKeyError(f"staged batch has {stats['null_keys']} NULL and {stats['repeated_rows']} repeated keys")
    source = curated_events(staged)
    observed = MergeCounts()
    merged = upsert(target, source, EVENT_MERGE, source_rows=stats["rows"], counts=observed)
    out = f"{work}/curated"
    merged.write.mode("overwrite").parquet(out)
    result = spark.read.parquet(out)
    if result.isEmpty():
        raise EmptyTableError(f"curated table at {out} is empty after the merge")
    return PublishResult(result, report, True, out, counts=observed.get())


def merge_events(spark: SparkSession, source: DataFrame, target: DataFrame,
                 path: str) -> tuple[DataFrame, dict[str, int]]:
    """Upsert a refined batch by event_id without a gate; reject NULL or repeated keys first.

    Returns the merged table and its inserted, updated, untouched and
    result_rows counts.
    """
    source = curated_events(source)
    stats = require_unique_keys(source, EVENT_MERGE.key)
    observed = MergeCounts()
    upsert(target, source, EVENT_MERGE, source_rows=stats["rows"], counts=observed) \
        .write.mode("overwrite").parquet(path)
    counts = observed.get()
    log.info("merge into %s: %s", path, counts)
    return spark.read.parquet(path), counts


def run_events_daily(spark: SparkSession, raw: DataFrame, target: DataFrame, work: str,
                     as_of: Column, now: Column, raise_on_failure: bool = True) -> PublishResult:
    """Refine one run date's raw batch into ``work/refined`` and publish it into ``target``."""
    refined = refine_events_job(spark, raw, f"{work}/refined", now)
    return publish_events(spark, refined, target, work, as_of, raise_on_failure=raise_on_failure)


def traced_events(target: DataFrame) -> DataFrame:
    """Curated events with their trace columns; a table that never had them starts with NULLs."""
    types = {"last_batch": "date", "file_path": "string", "publish_count": "bigint"}
    return target.select(*CURATED_EVENT_COLUMNS, *[
        F.col(c) if c in target.columns else F.lit(None).cast(t).alias(c) for c, t in types.items()])


def last_published(refined: DataFrame) -> DataFrame:
    """One row per event over several refined batches: the values of the latest batch, with their trace."""
    values = [c for c in CURATED_EVENT_COLUMNS if c != "event_id"] + ["file_path"]
    chosen = refined.groupBy("event_id").agg(F.max_by(F.struct(*values), "batch_date").alias("_row"),
                                             F.max("batch_date").alias("last_batch"),
                                             F.count(F.lit(1)).alias("publish_count"))
    return chosen.select("event_id", *[F.col(f"_row.{c}").alias(c) for c in values], "last_batch", "publish_count")


def backfill_events(spark: SparkSession, raw: DataFrame, target: DataFrame, work: str,
                    dates: Sequence[dt.date], as_of: Column, now: Column, out: str | None = None,
                    traced: bool = False) -> PublishResult:
    """Reprocess the run dates ``dates`` in one job; equal to running them one by one in order.

    Every date is refined into its own batch_date folder (event_date stays a
    column there, so a range does not explode into date x date folders) and
    gated separately; the
    dates that pass contribute, for each event_id, the row of the latest such
    date, which is then upserted once.

    With ``traced``, the table carries ``TRACE_COLUMNS``, and a row written by
    a later run date than any of ``dates`` keeps its values, so that dates may
    be processed in any order.
    """
    lit_dates = [run_date_literal(d) for d in dates]
    in_range = raw.filter(F.col("batch_date").isin(*lit_dates))
    refined = refine_events(in_range, now, ("batch_date",))
    refined_path = write_partitioned(refined, f"{work}/refined", ("batch_date",))
    refined = read_refined_events(spark, refined_path, refined.schema)
    report = collect_report(event_gate_report(refined, as_of, ("batch_date",)))
    passed = {r["batch_date"] for r in report if r["check"] == "gate" and r["passed"]}
    failed = sorted(set(dates) - passed)
    target = traced_events(target) if traced else curated_events(target)
    merged = target
    if passed:
        chosen = refined.filter(F.col("batch_date").isin(*[run_date_literal(d) for d in sorted(passed)]))
        latest = last_published(chosen) if traced else curated_events(latest_per_key(chosen, ("event_id",), "batch_date"))
        # Written once so the key check and both sides of the upsert read it, not recompute it.
        latest.write.mode("overwrite").parquet(f"{work}/source")
        latest = spark.read.parquet(f"{work}/source")
        stats = require_unique_keys(latest, EVENT_MERGE.key)
        merged = upsert(target, latest, EVENT_TRACED_MERGE if traced else EVENT_MERGE, source_rows=stats["rows"])
    out = out or f"{work}/curated"
    merged.write.mode("overwrite").parquet(out)
    return PublishResult(spark.read.parquet(out), report, bool(passed), out, failed)
