"""The customer pipelines.

basic:  all raw records -> require columns -> drop NULL keys -> newest version
        per untrimmed key -> processed_at -> Parquet by country
full:   one ingestion date -> count guard -> clean -> newest version per
        trimmed key (seq settles ties) -> audit columns -> count guard ->
        Parquet by country
publish: staging keeps every loaded date; the run date's rows are gated and
        upserted (name, email, updated_at; a new key gets a NULL country).
backfill: every date refined and gated in one job; the latest passing date of
        each key wins, which equals replaying the dates in order.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curato.functions.time import run_date_literal
from curato.operators.clean import add_audit_columns, clean_customers, filter_not_null
from curato.operators.dedup import latest_per_key
from curato.operators.merge import MergeCounts, MergeSpec, require_unique_keys, upsert
from curato.operators.quality import (QualityGateError, collect_report, customer_gate_report,
                                      gate_passed)
from curato.operators.validate import require_columns
from curato.plans.events import PublishResult
from curato.schemas import CURATED_CUSTOMER_COLUMNS, REQUIRED_CUSTOMER_COLUMNS
from curato.sources.sinks import load_staging_date, write_by_country

log = logging.getLogger(__name__)

CUSTOMER_MERGE = MergeSpec(
    key="customer_id", columns=CURATED_CUSTOMER_COLUMNS,
    update_cols=("name", "email", "updated_at"), insert_cols=("name", "email", "updated_at"))
CUSTOMER_MERGE_BASIC = MergeSpec(
    key="customer_id", columns=CURATED_CUSTOMER_COLUMNS,
    update_cols=("name", "email"), insert_cols=("name", "email"))
CUSTOMER_MERGE_IF_NEWER = dataclasses.replace(CUSTOMER_MERGE, newer_col="updated_at")
# Also remembers the ingestion date that last wrote each row, so that dates may be published in any order.
CUSTOMER_TRACED_MERGE = dataclasses.replace(
    CUSTOMER_MERGE, columns=(*CURATED_CUSTOMER_COLUMNS, "last_batch"), not_before="last_batch",
    update_cols=(*CUSTOMER_MERGE.update_cols, "last_batch"), insert_cols=(*CUSTOMER_MERGE.insert_cols, "last_batch"))

REFINED_CUSTOMER_COLUMNS = ("customer_id", "name", "email", "country", "updated_at",
                            "ingestion_date", "processed_at")
REFINED_CUSTOMER_SCHEMA = ("customer_id string, name string, email string, updated_at timestamp, "
                           "ingestion_date date, processed_at timestamp, country string")
BASIC_CUSTOMER_COLUMNS = ("customer_id", "name", "email", "country", "updated_at", "ingestion_date",
                          "seq", "processed_at")
BASIC_CUSTOMER_SCHEMA = ("customer_id string, name string, email string, updated_at timestamp, "
                         "ingestion_date date, seq bigint, processed_at timestamp, country string")


class GuardError(RuntimeError):
    """Input or output of a refine job has no rows; nothing was written."""


def latest_customers(feed: DataFrame, tiebreak: bool = True) -> DataFrame:
    """Cleaned customers, newest version per cleaned key (ties settled by seq)."""
    return latest_per_key(clean_customers(feed), ("customer_id",), "updated_at",
                          ("seq",) if tiebreak else ())


def refine_customers(batch: DataFrame, run_date, now: Column, by: Sequence[str] = ()) -> DataFrame:
    """Clean one batch and keep the newest version per trimmed key (lazily)."""
    latest = latest_per_key(clean_customers(batch), (*by, "customer_id"), "updated_at", ("seq",))
    date = run_date_literal(run_date) if run_date is not None else F.col("ingestion_date")
    return latest.select("customer_id", "name", "email", "country", "updated_at",
                         date.alias("ingestion_date"), now.alias("processed_at"))


def guard_counts(batch: DataFrame) -> tuple[int, int]:
    """(input rows, output rows) of refining ``batch``, from one aggregation."""
    from curato.functions.text import strip_spaces
    key = strip_spaces("customer_id")
    row = batch.agg(F.count(F.lit(1)).alias("i"),
                    F.count_distinct(F.when(key != "", key)).alias("o")).collect()[0]
    return int(row["i"]), int(row["o"])


def read_refined_customers(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(REFINED_CUSTOMER_SCHEMA).parquet(path).select(*REFINED_CUSTOMER_COLUMNS)


def refine_customers_job(spark: SparkSession, batch: DataFrame, run_date, path: str,
                         now: Column) -> tuple[DataFrame, tuple[int, int]]:
    """Refine one ingestion date, guard the counts, write by country and read back."""
    counts = guard_counts(batch)
    log.info("refine_customers %s: input rows %d, output rows %d", run_date, counts[0], counts[1])
    if counts[0] == 0 or counts[1] == 0:
        raise GuardError(f"refine_customers {run_date}: input rows {counts[0]}, output rows {counts[1]}")
    write_by_country(refine_customers(batch, run_date, now), path)
    return read_refined_customers(spark, path), counts


def refine_customers_basic(feed: DataFrame, now: Column) -> DataFrame:
    """Basic job: keys untrimmed, NULL keys dropped, newest version per key, processed_at added."""
    require_columns(feed, REQUIRED_CUSTOMER_COLUMNS)
    kept = filter_not_null(feed, ("customer_id",))
    tiebreak = ("seq",) if "seq" in feed.columns else ()
    return add_audit_columns(latest_per_key(kept, ("customer_id",), "updated_at", tiebreak), now)


def refine_customers_basic_job(spark: SparkSession, feed: DataFrame, path: str, now: Column) -> DataFrame:
    write_by_country(refine_customers_basic(feed, now), path)
    return spark.read.schema(BASIC_CUSTOMER_SCHEMA).parquet(path).select(*BASIC_CUSTOMER_COLUMNS)


def _write_merged(spark: SparkSession, merged: DataFrame, path: str) -> DataFrame:
    merged.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def curated(df: DataFrame, traced: bool = False) -> DataFrame:
    """The published columns; with ``traced`` also ``last_batch``, NULL if the table never had it."""
    known = F.col("last_batch") if "last_batch" in df.columns else F.lit(None).cast("date").alias("last_batch")
    return df.select(*CURATED_CUSTOMER_COLUMNS, *([known] if traced else []))


def publish_customers(spark: SparkSession, staging: DataFrame, run_date, target: DataFrame, work: str,
                      raise_on_failure: bool = False, spec: MergeSpec = CUSTOMER_MERGE) -> PublishResult:
    """Gate the run date's staging rows and upsert them into ``target`` into a new folder."""
    batch = staging.filter(F.col("ingestion_date") == run_date_literal(run_date))
    report = collect_report(customer_gate_report(batch))
    if not gate_passed(report):
        if raise_on_failure:
            raise QualityGateError(report)
        return PublishResult(target, report, False)
    source = batch.select("customer_id", "name", "email", "country", "updated_at")
    # A passing gate has proven the keys non-NULL and unique; its row count sizes the merge.
    rows = next(r["observed"] for r in report if r["check"] == "row_count")
    observed = MergeCounts()
    merged = upsert(target, source, spec, source_rows=rows, counts=observed)
    out = f"{work}/curated"
    return PublishResult(_write_merged(spark, merged, out), report, True, out, counts=observed.get())


def merge_customers(spark: SparkSession, source: DataFrame, target: DataFrame, path: str,
                    spec: MergeSpec) -> DataFrame:
    """Upsert without a gate; NULL or repeated source keys are rejected before writing."""
    stats = require_unique_keys(source, spec.key)
    return _write_merged(spark, upsert(target, source, spec, source_rows=stats["rows"]), path)


def run_customers_daily(spark: SparkSession, batch: DataFrame, run_date, staging_path: str,
                        target: DataFrame, work: str, now: Column,
                        raise_on_failure: bool = True, refined_path: str | None = None) -> PublishResult:
    """Refine one date, load it into staging (replacing that date only), gate it and publish it."""
    refined, counts = refine_customers_job(spark, batch, run_date, refined_path or f"{work}/refined", now)
    load_staging_date(refined, staging_path, "ingestion_date")
    staging = spark.read.schema(REFINED_CUSTOMER_SCHEMA).parquet(staging_path)
    result = publish_customers(spark, staging, run_date, target, work, raise_on_failure)
    result.counts = {"input_rows": counts[0], "refined_rows": counts[1], **result.counts}
    return result


def load_staging_dates(spark: SparkSession, feed: DataFrame, dates: Sequence[dt.date] | Column, path: str,
                       now: Column) -> DataFrame:
    """Refine several ingestion dates in one job into a staging table partitioned by date.

    ``dates`` is a list of dates or a predicate on ``ingestion_date``.
    Staging is read one date at a time, so the date is its only partition
    column; a date's rows are spread over several files by adaptive
    rebalancing rather than written by one task.
    """
    chosen = dates if isinstance(dates, Column) else F.col("ingestion_date").isin(
        *[run_date_literal(d) for d in dates])
    in_range = feed.filter(chosen)
    refined = refine_customers(in_range, None, now, by=("ingestion_date",))
    (refined.hint("rebalance", "ingestion_date").write.mode("overwrite")
     .partitionBy("ingestion_date").parquet(path))
    return spark.read.schema(REFINED_CUSTOMER_SCHEMA).parquet(path).select(*REFINED_CUSTOMER_COLUMNS)


def backfill_customers(spark: SparkSession, feed: DataFrame, target: DataFrame, work: str,
                       dates: Sequence[dt.date], now: Column, out: str | None = None,
                       traced: bool = False) -> PublishResult:
    """Reprocess ingestion dates in one job; equal to running the daily job for each date in order.

    With ``traced``, the table carries ``last_batch``, and a row written by a
    later ingestion date than any of ``dates`` keeps its values.
    """
    target = curated(target, traced)
    refined = load_staging_dates(spark, feed, dates, f"{work}/refined", now)
    report = collect_report(customer_gate_report(refined, ("ingestion_date",)))
    passed = {r["ingestion_date"] for r in report if r["check"] == "gate" and r["passed"]}
    failed = sorted(set(dates) - passed)
    if passed:
        chosen = refined.filter(F.col("ingestion_date").isin(*[run_date_literal(d) for d in sorted(passed)]))
        latest = latest_per_key(chosen, ("customer_id",), "ingestion_date")
        # Written once so the key check and both sides of the upsert read it, not recompute it.
        latest.select(*CURATED_CUSTOMER_COLUMNS, F.col("ingestion_date").alias("last_batch")).write.mode("overwrite") \
            .parquet(f"{work}/source")
        source = spark.read.parquet(f"{work}/source")
        stats = require_unique_keys(source, "customer_id")
        merged = upsert(target, source, CUSTOMER_TRACED_MERGE if traced else CUSTOMER_MERGE, source_rows=stats["rows"])
    else:
        merged = target
    out = out or f"{work}/curated"
    return PublishResult(_write_merged(spark, merged, out), report, bool(passed), out, failed)
