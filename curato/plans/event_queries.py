"""Named queries over the raw and curated event tables.

Each ``*_query`` function takes a session and the folder holding the tables
and returns a DataFrame. Where a query's result can be stated exactly in
SQL, the statement sits beside it as a ``*_SQL`` constant (DuckDB dialect,
tables registered as views under their names); tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curato.functions.time import parse_event_time, run_date_literal, utc_date
from curato.operators import profile, quality
from curato.operators.dedup import deal_out, dedup_by_key, distinct_rows
from curato.operators.merge import merge_change_counts
from curato.operators.quarantine import write_split
from curato.plans import events as ev
from curato.plans.common import (DEFAULT_AS_OF, DEFAULT_END, DEFAULT_RUN_DATE, DEFAULT_START,
                                 as_of_literal, date_range, now_column, table)
from curato.session import new_work_dir
from curato.sources import sinks

# DuckDB form of the event-time parse: text without offset is UTC, 'Z' and
# +hh:mm/-hh:mm honoured, anything else NULL; result is a UTC TIMESTAMP.
EVENT_TIME_SQL = (
    r"CASE WHEN regexp_full_match(event_timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') "
    r"THEN (TRY_CAST(CASE WHEN regexp_matches(event_timestamp, '(Z|[+-]\d{2}:\d{2})$') "
    r"THEN event_timestamp ELSE event_timestamp || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC') END")

EVENT_FEED_COLUMNS = ("event_id", "customer_id", "event_type", "event_timestamp", "payload",
                      "user_agent", "batch_date", "file_path")


def event_feed(spark: SparkSession, root: str, spread: bool = False) -> DataFrame:
    """The raw events; ``spread`` when event-time parsing or rule checks follow the scan."""
    return table(spark, root, "event_feed", spread)


def raw_batch(spark: SparkSession, root: str, run_date) -> DataFrame:
    """Raw events of one logical run date."""
    return event_feed(spark, root).filter(F.col("batch_date") == run_date_literal(run_date))


def raw_batches(spark: SparkSession, root: str, start, end) -> DataFrame:
    """Raw events of the run dates ``start``..``end``, dealt out for keeping one row per event_id."""
    dates = F.col("batch_date").between(run_date_literal(start), run_date_literal(end))
    return deal_out(event_feed(spark, root).filter(dates), ("event_id",))


# ---------------------------------------------------------------- volumes

def count_events_per_batch_query(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows per batch date: the input volume of every run."""
    return event_feed(spark, root).groupBy("batch_date").agg(F.count(F.lit(1)).alias("rows"))


COUNT_EVENTS_PER_BATCH_SQL = """
SELECT batch_date, count(*) AS rows FROM event_feed GROUP BY batch_date
"""


def null_counts_per_column_query(spark: SparkSession, root: str) -> DataFrame:
    """NULLs per column and batch date, from one aggregation over the raw events."""
    df = event_feed(spark, root)
    wide = df.groupBy("batch_date").agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n_{c}") for c in EVENT_FEED_COLUMNS])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col("_rows").alias("rows"),
                              F.col(f"_n_{c}").alias("nulls")) for c in EVENT_FEED_COLUMNS])
    return wide.select("batch_date", F.inline(rows))


NULL_COUNTS_PER_COLUMN_SQL = " UNION ALL ".join(
    f"SELECT batch_date, '{c}' AS column_name, count(*) AS rows, "
    f"CAST(count_if({c} IS NULL) AS BIGINT) AS nulls FROM event_feed GROUP BY batch_date"
    for c in EVENT_FEED_COLUMNS)


def duplicate_event_ids_query(spark: SparkSession, root: str) -> DataFrame:
    """event_id values (NULL as one group) seen more than once, with batches and versions.

    Two narrow aggregations instead of one with two distinct counts: rows and
    batches come from (event_id, batch_date) counts (a two-column scan), and
    versions from distinct (event_id, version) pairs. Both end hash-partitioned
    by event_id, so the NULL-safe join between them needs no further shuffle.
    """
    df = event_feed(spark, root)
    version = F.struct("customer_id", "event_type", "event_timestamp", "payload")
    by_batch = (df.groupBy("event_id", "batch_date").agg(F.count(F.lit(1)).alias("_n"))
                .groupBy("event_id").agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("batches"))
                .filter(F.col("rows") > 1).alias("b"))
    by_version = (df.select("event_id", version.alias("_v")).distinct()
                  .groupBy("event_id").agg(F.count(F.lit(1)).alias("versions")).alias("v"))
    joined = by_batch.join(by_version, F.col("b.event_id").eqNullSafe(F.col("v.event_id")))
    return joined.select(F.col("b.event_id").alias("event_id"), F.col("rows").cast("long").alias("rows"),
                         "batches", "versions")


DUPLICATE_EVENT_IDS_SQL = """
SELECT event_id, count(*) AS rows, count(DISTINCT batch_date) AS batches,
       count(DISTINCT (customer_id, event_type, event_timestamp, payload)) AS versions
FROM event_feed GROUP BY event_id HAVING count(*) > 1
"""


def distinct_event_rows_query(spark: SparkSession, root: str) -> DataFrame:
    """Raw events without exact repeated rows."""
    return distinct_rows(event_feed(spark, root))


DISTINCT_EVENT_ROWS_SQL = "SELECT DISTINCT * FROM event_feed"


def dedup_events_by_id_query(spark: SparkSession, root: str) -> DataFrame:
    """One whole raw row per non-NULL event_id over every batch."""
    df = event_feed(spark, root).filter(F.col("event_id").isNotNull())
    return dedup_by_key(deal_out(df, ("event_id",)), ("event_id",))


def resent_events_query(spark: SparkSession, root: str) -> DataFrame:
    """Events sent in two or more batches, with first and last batch dates."""
    df = event_feed(spark, root).filter(F.col("event_id").isNotNull())
    return (df.groupBy("event_id").agg(
                F.min("batch_date").alias("first_batch"),
                F.max("batch_date").alias("last_batch"),
                F.count_distinct("batch_date").alias("batches"),
                F.count(F.lit(1)).alias("rows"))
            .filter(F.col("batches") >= 2))


RESENT_EVENTS_SQL = """
SELECT event_id, min(batch_date) AS first_batch, max(batch_date) AS last_batch,
       count(DISTINCT batch_date) AS batches, count(*) AS rows
FROM event_feed WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(DISTINCT batch_date) >= 2
"""


# ---------------------------------------------------------------- skew

def customer_key_skew_query(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k heaviest customer_id keys of the raw events and their share of rows."""
    return profile.key_skew_topk(event_feed(spark, root), "customer_id", k)


CUSTOMER_KEY_SKEW_SQL = """
WITH c AS (SELECT customer_id, count(*) AS rows FROM event_feed GROUP BY customer_id),
     r AS (SELECT customer_id, rows, rows / (SELECT count(*) FROM event_feed) AS share,
                  CAST(row_number() OVER (ORDER BY rows DESC, customer_id ASC NULLS LAST) AS INTEGER) AS rank
           FROM c)
SELECT * FROM r WHERE rank <= 10
"""


def approx_customer_key_skew_query(spark: SparkSession, root: str, threshold: float = 0.01) -> DataFrame:
    """Hot customer keys (share >= threshold) estimated in one pass with a frequent-items sketch."""
    return profile.approx_heavy_keys(event_feed(spark, root), "customer_id", threshold)


def approx_distinct_events_per_batch_query(spark: SparkSession, root: str) -> DataFrame:
    """Exact rows and HyperLogLog estimate of distinct event_ids per raw batch."""
    est = profile.approx_distinct_per_group(event_feed(spark, root), ("batch_date",), "event_id", 0.01)
    return est.select("batch_date", "rows", F.col("est_distinct").cast("long").alias("est_distinct_ids"),
                      (F.lit(1.0) - F.col("est_distinct") / F.col("rows")).alias("est_repeat_ratio"))


def approx_event_lag_quantiles_query(spark: SparkSession, root: str) -> DataFrame:
    """Median, 90th and 99th percentile of the delay from event time to the end of its batch day."""
    df = event_feed(spark, root, spread=True).withColumn("_ts", parse_event_time("event_timestamp"))
    batch_end_micros = (F.unix_date("batch_date").cast("long") + 1) * F.lit(86_400_000_000)
    diff = batch_end_micros - F.unix_micros("_ts")
    lag = F.when(diff >= 0, F.floor(diff / 1_000_000)).otherwise(F.ceil(diff / 1_000_000)).cast("long")
    # Rank error at most n / 1000, a tenth of the 1% allowed.
    q = profile.approx_quantiles_per_group(df, ("batch_date",), lag, (0.5, 0.9, 0.99), accuracy=1000)
    return q.select("batch_date", "n", F.col("q0").alias("p50"), F.col("q1").alias("p90"),
                    F.col("q2").alias("p99"))


# ---------------------------------------------------------------- time

def late_arrival_report_query(spark: SparkSession, root: str) -> DataFrame:
    """Rows per batch date by days between the event's own UTC date and the batch date."""
    # Unparsable times fall in a NULL lag group whose count of times is 0; dropping it after the
    # aggregation keeps the parse from being duplicated below the input spread.
    df = event_feed(spark, root, spread=True).withColumn("_ts", parse_event_time("event_timestamp"))
    counted = (df.withColumn("lag_days", F.datediff("batch_date", utc_date("_ts")).cast("int"))
               .groupBy("batch_date", "lag_days").agg(F.count("_ts").alias("rows")))
    return counted.filter(F.col("rows") > 0)


LATE_ARRIVAL_REPORT_SQL = f"""
WITH p AS (SELECT batch_date, {EVENT_TIME_SQL} AS ts FROM event_feed)
SELECT batch_date, CAST(batch_date - CAST(ts AS DATE) AS INTEGER) AS lag_days, count(*) AS rows
FROM p WHERE ts IS NOT NULL GROUP BY ALL
"""


def event_quality_metrics_query(spark: SparkSession, root: str) -> DataFrame:
    """Per raw batch: rows, NULL percentages, repeated event_ids and newest parsable event time.

    One shuffle: rows are first combined per (batch, event_id), then per batch.
    """
    df = event_feed(spark, root, spread=True).withColumn("_ts", parse_event_time("event_timestamp"))
    per_id = df.groupBy("batch_date", "event_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("customer_id").isNull()).alias("_nc"),
        F.count_if(F.col("event_type").isNull()).alias("_nt"),
        F.count_if(F.col("event_timestamp").isNull()).alias("_nts"),
        F.max("_ts").alias("_newest"))
    per_batch = per_id.groupBy("batch_date").agg(
        F.sum("_n").alias("rows"),
        F.sum(F.when(F.col("event_id").isNull(), F.col("_n")).otherwise(0)).alias("_nid"),
        F.sum("_nc").alias("_nc"), F.sum("_nt").alias("_nt"), F.sum("_nts").alias("_nts"),
        F.count_if(F.col("event_id").isNotNull() & (F.col("_n") > 1)).alias("repeated_event_ids"),
        F.max("_newest").alias("newest_event_time"))
    def pct(c: str):
        return (F.lit(100.0) * F.col(c) / F.col("rows")).cast("double")

    return per_batch.select(
        "batch_date", F.col("rows").cast("long").alias("rows"),
        pct("_nid").alias("null_event_id_pct"), pct("_nc").alias("null_customer_id_pct"),
        pct("_nt").alias("null_event_type_pct"), pct("_nts").alias("null_event_timestamp_pct"),
        "repeated_event_ids", "newest_event_time")


EVENT_QUALITY_METRICS_SQL = f"""
WITH r AS (SELECT *, {EVENT_TIME_SQL} AS ts FROM event_feed),
     k AS (SELECT batch_date, event_id, count(*) AS n FROM r GROUP BY batch_date, event_id)
SELECT b.batch_date, b.rows, b.null_event_id_pct, b.null_customer_id_pct, b.null_event_type_pct,
       b.null_event_timestamp_pct, COALESCE(d.repeated, 0) AS repeated_event_ids, b.newest_event_time
FROM (SELECT batch_date, count(*) AS rows,
             100.0 * count_if(event_id IS NULL) / count(*) AS null_event_id_pct,
             100.0 * count_if(customer_id IS NULL) / count(*) AS null_customer_id_pct,
             100.0 * count_if(event_type IS NULL) / count(*) AS null_event_type_pct,
             100.0 * count_if(event_timestamp IS NULL) / count(*) AS null_event_timestamp_pct,
             max(ts) AS newest_event_time
      FROM r GROUP BY batch_date) b
LEFT JOIN (SELECT batch_date, count(*) AS repeated FROM k WHERE event_id IS NOT NULL AND n > 1
           GROUP BY batch_date) d USING (batch_date)
"""


def batch_reconciliation_query(spark: SparkSession, root: str) -> DataFrame:
    """Per batch: raw rows, rows dropped as incomplete, rows merged away by dedup, refined rows."""
    df = event_feed(spark, root, spread=True)
    complete = (F.col("event_id").isNotNull() & F.col("customer_id").isNotNull()
                & F.col("event_timestamp").isNotNull())
    unparsable = complete & parse_event_time("event_timestamp").isNull()
    per_id = df.groupBy("batch_date", "event_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(complete).alias("_complete"),
        F.count_if(unparsable).alias("_unparsable"))
    per_batch = per_id.groupBy("batch_date").agg(
        F.sum("_n").cast("long").alias("raw_rows"),
        F.sum("_complete").cast("long").alias("complete_rows"),
        F.count_if(F.col("_complete") > 0).alias("refined_rows"),
        F.sum("_unparsable").cast("long").alias("unparsable_time"))
    return per_batch.select(
        "batch_date", "raw_rows",
        (F.col("raw_rows") - F.col("complete_rows")).alias("dropped_incomplete"),
        "complete_rows", "refined_rows",
        (F.col("complete_rows") - F.col("refined_rows")).alias("duplicates_removed"),
        "unparsable_time")


BATCH_RECONCILIATION_SQL = f"""
WITH c AS (SELECT *, (event_id IS NOT NULL AND customer_id IS NOT NULL AND event_timestamp IS NOT NULL) AS ok
           FROM event_feed)
SELECT batch_date, count(*) AS raw_rows,
       CAST(count_if(NOT ok) AS BIGINT) AS dropped_incomplete,
       CAST(count_if(ok) AS BIGINT) AS complete_rows,
       count(DISTINCT CASE WHEN ok THEN event_id END) AS refined_rows,
       CAST(count_if(ok) - count(DISTINCT CASE WHEN ok THEN event_id END) AS BIGINT) AS duplicates_removed,
       CAST(count_if(ok AND ({EVENT_TIME_SQL}) IS NULL) AS BIGINT) AS unparsable_time
FROM c GROUP BY batch_date
"""


# ---------------------------------------------------------------- checks on raw events

def check_allowed_event_types_query(spark: SparkSession, root: str) -> DataFrame:
    """Raw event_type values outside the active allowed set, with row counts (exact comparison)."""
    allowed = table(spark, root, "event_types").filter(F.col("is_active"))
    return quality.values_outside(event_feed(spark, root), "event_type", allowed, "event_type")


CHECK_ALLOWED_EVENT_TYPES_SQL = """
SELECT event_type, count(*) AS rows FROM event_feed
WHERE event_type IS NOT NULL
  AND event_type NOT IN (SELECT event_type FROM event_types WHERE is_active)
GROUP BY event_type
"""


def check_event_type_distribution_query(spark: SparkSession, root: str,
                                        tolerance: float = 0.02) -> DataFrame:
    """Observed share of each expected event type against its expected share."""
    return quality.share_drift(event_feed(spark, root), "event_type", table(spark, root, "event_types"),
                               "event_type", "expected_share", tolerance)


CHECK_EVENT_TYPE_DISTRIBUTION_SQL = """
WITH c AS (SELECT event_type, count(*) AS n FROM event_feed WHERE event_type IS NOT NULL GROUP BY event_type),
     t AS (SELECT sum(n) AS total FROM c)
SELECT e.event_type, e.expected_share,
       COALESCE(c.n / t.total, 0.0) AS observed_share,
       abs(COALESCE(c.n / t.total, 0.0) - e.expected_share) <= 0.02 AS passed
FROM event_types e LEFT JOIN c USING (event_type), t
"""


# ---------------------------------------------------------------- curated events

def event_target(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "event_target")


def check_event_freshness_query(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                                max_age_hours: int = 24) -> DataFrame:
    """Whether the curated events hold an event no older than ``max_age_hours`` before ``as_of``."""
    return quality.freshness(event_target(spark, root), "event_timestamp", as_of_literal(as_of),
                             max_age_hours * 3600)


CHECK_EVENT_FRESHNESS_SQL = """
WITH n AS (SELECT max(CASE WHEN event_timestamp <= TIMESTAMPTZ '2026-03-29 00:00:00+00'
                           THEN event_timestamp END) AS newest FROM event_target)
SELECT newest AT TIME ZONE 'UTC' AS newest,
       CAST(floor(epoch(TIMESTAMPTZ '2026-03-29 00:00:00+00') - epoch(newest)) AS BIGINT) AS age_seconds,
       COALESCE(newest >= TIMESTAMPTZ '2026-03-28 00:00:00+00', false) AS passed
FROM n
"""


def daily_event_counts_query(spark: SparkSession, root: str) -> DataFrame:
    """Curated events per UTC event date and event type."""
    return (event_target(spark, root).withColumn("event_date", utc_date("event_timestamp"))
            .groupBy("event_date", "event_type").agg(F.count(F.lit(1)).alias("events")))


DAILY_EVENT_COUNTS_SQL = """
SELECT CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) AS event_date, event_type, count(*) AS events
FROM event_target GROUP BY ALL
"""


def sort_curated_events_query(spark: SparkSession, root: str) -> DataFrame:
    """Curated events in one global order (event time, NULL first, then event_id) with positions.

    The sort is range-partitioned, so partition ``p`` holds the ``p``-th slice
    of the order and, after sorting within partitions, each row's generated
    id carries its partition and its place inside it. That ranged table is
    written once; positions are then each partition's offset (from one small
    count per partition) plus the place inside it, with no step gathering the
    table into one task. The ordered table is written so its files, read in
    order, give rows in order.
    """
    from pyspark.sql import Window
    work = new_work_dir(spark, "sorted-events")
    order = [F.col("event_timestamp").asc_nulls_first(), F.col("event_id").asc()]
    row_id = F.monotonically_increasing_id()
    ranged = (event_target(spark, root).repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("_id", row_id)
              .withColumns({"_part": F.shiftright("_id", 33),
                            "_local": F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))}))
    ranged.drop("_id").write.mode("overwrite").parquet(f"{work}/ranged")
    stable = spark.read.parquet(f"{work}/ranged")
    counts = stable.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    # One row per partition of the range sort: bounded by the partition count.
    numbered = stable.join(F.broadcast(offsets), "_part").withColumn(
        "position", (F.col("_offset") + F.col("_local") + 1).cast("long"))
    out = numbered.select("event_id", "customer_id", "event_type", "event_timestamp", "position")
    out.orderBy("position").write.mode("overwrite").parquet(f"{work}/sorted")
    return spark.read.parquet(f"{work}/sorted")


SORT_CURATED_EVENTS_SQL = """
SELECT event_id, customer_id, event_type, event_timestamp AT TIME ZONE 'UTC' AS event_timestamp,
       row_number() OVER (ORDER BY event_timestamp ASC NULLS FIRST, event_id) AS position
FROM event_target
"""


def expire_event_partitions_query(spark: SparkSession, root: str, as_of: str = "2026-03-28",
                                  keep_days: int = 7) -> DataFrame:
    """Store the curated events by event date, then drop day folders older than the window.

    The table is written to a folder of this run; whole folders of expired
    days are removed and the rest stay untouched. Rows with a NULL date are
    kept.
    """
    work = new_work_dir(spark, "events-by-date")
    path = sinks.write_by_day(event_target(spark, root), "event_timestamp", f"{work}/events", "event_date")
    import datetime as dt
    cutoff = dt.date.fromisoformat(as_of) - dt.timedelta(days=keep_days - 1)
    from curato.sources import fs
    for folder in sinks.expired_partitions(spark, path, "event_date", cutoff):
        fs.delete_own(spark, folder)
    out = spark.read.schema("event_id bigint, customer_id bigint, event_type string, "
                            "event_timestamp timestamp, event_date date").parquet(path)
    return out


EXPIRE_EVENT_PARTITIONS_SQL = """
SELECT event_id, customer_id, event_type, event_timestamp AT TIME ZONE 'UTC' AS event_timestamp,
       CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) AS event_date
FROM event_target
WHERE event_timestamp IS NULL OR CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) >= DATE '2026-03-22'
"""


# ---------------------------------------------------------------- layout

def compact_event_files_query(spark: SparkSession, root: str, max_files: int = 4) -> DataFrame:
    """Rewrite raw events into at most ``max_files`` files per batch_date folder; read back."""
    work = new_work_dir(spark, "compacted-events")
    path = sinks.compact_files(event_feed(spark, root), f"{work}/events", "batch_date", max_files)
    return spark.read.parquet(path).select(*EVENT_FEED_COLUMNS)


COMPACT_EVENT_FILES_SQL = "SELECT * FROM event_feed"


def repartition_events_by_customer_query(spark: SparkSession, root: str, n: int = 200) -> DataFrame:
    """Raw events hash-distributed by customer_id into ``n`` partitions, tagged with the partition."""
    return (sinks.repartition_by_key(event_feed(spark, root), n, ("customer_id",))
            .withColumn("partition_id", F.spark_partition_id().cast("int")))


# ---------------------------------------------------------------- quarantine

def event_rules():
    """Row rules of raw events; each is true when broken."""
    ts = F.col("event_timestamp")
    return {
        "missing_event_id": F.col("event_id").isNull(),
        "missing_customer_id": F.col("customer_id").isNull(),
        "missing_event_type": F.col("event_type").isNull(),
        "missing_timestamp": ts.isNull(),
        "bad_timestamp": ts.isNotNull() & parse_event_time(ts).isNull(),
    }


def quarantine_events_query(spark: SparkSession, root: str) -> DataFrame:
    """Raw events that break a row rule, with the rule names; valid rows are written beside them."""
    work = new_work_dir(spark, "event-quarantine")
    _, quarantine = write_split(event_feed(spark, root, spread=True), event_rules(), f"{work}/split")
    return quarantine.select(*EVENT_FEED_COLUMNS, "failed_rules")


QUARANTINE_EVENTS_SQL = f"""
WITH r AS (SELECT *, list_filter([
    CASE WHEN event_timestamp IS NOT NULL AND ({EVENT_TIME_SQL}) IS NULL THEN 'bad_timestamp' END,
    CASE WHEN customer_id IS NULL THEN 'missing_customer_id' END,
    CASE WHEN event_id IS NULL THEN 'missing_event_id' END,
    CASE WHEN event_type IS NULL THEN 'missing_event_type' END,
    CASE WHEN event_timestamp IS NULL THEN 'missing_timestamp' END], lambda x: x IS NOT NULL) AS failed_rules
  FROM event_feed)
SELECT * FROM r WHERE len(failed_rules) > 0
"""


# ---------------------------------------------------------------- pipeline queries

def refine_events_query(spark: SparkSession, root: str, run_date: str = DEFAULT_RUN_DATE,
                        now=None) -> DataFrame:
    """Refine one run date's raw events and return the written refined batch."""
    work = new_work_dir(spark, f"refined-events-{run_date}")
    return ev.refine_events_job(spark, raw_batch(spark, root, run_date), f"{work}/refined", now_column(now))


def refined_batch_view(spark: SparkSession, root: str, run_date) -> DataFrame:
    """The refined batch of a run date, computed lazily (not written)."""
    return ev.refine_events(raw_batch(spark, root, run_date), F.current_timestamp())


def event_quality_gate_query(spark: SparkSession, root: str, run_date: str = DEFAULT_RUN_DATE,
                             as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The five pre-merge checks and the gate row for one run date's refined batch."""
    return quality.event_gate_report(refined_batch_view(spark, root, run_date), as_of_literal(as_of))


def event_quality_gate_all_dates_query(spark: SparkSession, root: str,
                                       as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The pre-merge checks of every batch date at once, one row per (batch_date, check).

    Dates whose refined batch is empty still get their rows (row_count fails).
    """
    raw = event_feed(spark, root, spread=True)
    refined = ev.refine_events(deal_out(raw, ("event_id",)), F.current_timestamp(), ("batch_date",))
    wide = quality.event_checks(refined, as_of_literal(as_of), ("batch_date",))
    dates = raw.select("batch_date").distinct()
    full = dates.join(wide, "batch_date", "left")
    return quality._report(full, ("batch_date",), quality.EVENT_CHECKS)


def merge_events_query(spark: SparkSession, root: str, run_date: str = "2026-03-07") -> DataFrame:
    """Upsert one run date's refined batch into the curated events without a gate."""
    work = new_work_dir(spark, f"merge-events-{run_date}")
    refined = ev.refine_events_job(spark, raw_batch(spark, root, run_date), f"{work}/refined",
                                   F.current_timestamp())
    merged, _ = ev.merge_events(spark, refined, event_target(spark, root), f"{work}/curated")
    return merged


def merge_change_summary_query(spark: SparkSession, root: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Rows an event upsert would insert, update and leave untouched, and the resulting row count."""
    source = refined_batch_view(spark, root, run_date)
    return merge_change_counts(event_target(spark, root), source, "event_id")


MERGE_CHANGE_SUMMARY_SQL = """
WITH s AS (SELECT DISTINCT event_id FROM event_feed
           WHERE batch_date = DATE '2026-03-14' AND event_id IS NOT NULL AND customer_id IS NOT NULL
             AND event_timestamp IS NOT NULL),
     j AS (SELECT s.event_id AS s_id, t.event_id AS t_id FROM s FULL OUTER JOIN event_target t USING (event_id))
SELECT CAST(count_if(t_id IS NULL) AS BIGINT) AS inserted,
       CAST(count_if(s_id IS NOT NULL AND t_id IS NOT NULL) AS BIGINT) AS updated,
       CAST(count_if(s_id IS NULL) AS BIGINT) AS untouched,
       count(*) AS result_rows
FROM j
"""


def publish_events_query(spark: SparkSession, root: str, run_date: str = DEFAULT_RUN_DATE,
                         as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Stage, gate and upsert one run date's refined batch; the curated table afterwards."""
    work = new_work_dir(spark, f"publish-events-{run_date}")
    refined = ev.refine_events_job(spark, raw_batch(spark, root, run_date), f"{work}/refined",
                                   F.current_timestamp())
    result = ev.publish_events(spark, refined, event_target(spark, root), work, as_of_literal(as_of))
    return result.table


def run_events_daily_query(spark: SparkSession, root: str, run_date: str = DEFAULT_RUN_DATE,
                           as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The daily event job for one run date; the curated table afterwards (unchanged if gated out)."""
    work = new_work_dir(spark, f"events-daily-{run_date}")
    result = ev.run_events_daily(spark, raw_batch(spark, root, run_date), event_target(spark, root), work,
                                 as_of_literal(as_of), F.current_timestamp(), raise_on_failure=False)
    return result.table


def run_events_daily_quarantined_query(spark: SparkSession, root: str, run_date: str = "2026-03-07",
                                       as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Daily event run that quarantines rows with a NULL type or a future time, then publishes the rest."""
    work = new_work_dir(spark, f"events-daily-q-{run_date}")
    refined = ev.refine_events_job(spark, raw_batch(spark, root, run_date), f"{work}/refined",
                                   F.current_timestamp())
    as_of_col = as_of_literal(as_of)
    valid, _ = write_split(refined.withColumn("run_date", run_date_literal(run_date)),
                           ev.quarantine_rules(as_of_col), f"{work}/split")
    return ev.publish_events(spark, valid, event_target(spark, root), work, as_of_col).table


def backfill_events_query(spark: SparkSession, root: str, start: str = DEFAULT_START,
                          end: str = DEFAULT_END, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Reprocess run dates ``start``..``end`` in one job; the curated table afterwards."""
    work = new_work_dir(spark, "backfill-events")
    result = ev.backfill_events(spark, raw_batches(spark, root, start, end), event_target(spark, root), work,
                                date_range(start, end), as_of_literal(as_of), F.current_timestamp())
    return result.table


def curated_event_lineage_query(spark: SparkSession, root: str, start: str = DEFAULT_START,
                                end: str = DEFAULT_END, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Where each curated event has its values from after reprocessing run dates ``start``..``end``.

    One row per event: ``last_batch`` (the run date whose values it carries, NULL if it is still as before),
    ``publish_count`` (run dates that published it), ``in_target_before`` and ``file_path`` (the file of the raw row
    that was kept for ``last_batch``). The trace travels with the rows through deduplication, gate and merge.
    """
    target = event_target(spark, root)
    result = ev.backfill_events(spark, raw_batches(spark, root, start, end), target, new_work_dir(spark, "event-lineage"),
                                date_range(start, end), as_of_literal(as_of), F.current_timestamp(), traced=True)
    before = target.select("event_id", F.lit(True).alias("in_target_before"))
    return result.table.join(before, "event_id", "left").select(
        "event_id", "last_batch", F.coalesce("publish_count", F.lit(0)).alias("publish_count"),
        F.coalesce("in_target_before", F.lit(False)).alias("in_target_before"), "file_path")


# White space to remove when normalising an event type: all of \s and the no-break space.
TYPE_SPACE_PATTERN = r"[\s\x{00A0}]+"


def normalised_event_type(c):
    """Candidate canonical form of a raw event type: no white space, lower case, '-' as '_'."""
    return F.regexp_replace(F.lower(F.regexp_replace(c, TYPE_SPACE_PATTERN, "")), "-", "_")


def event_type_variants_query(spark: SparkSession, root: str) -> DataFrame:
    """Raw event_type values that are not a known type, with the known type they normalise to.

    One row per distinct non-NULL raw value absent from event_types: the
    value, its row count, and canonical (NULL when no known type matches, as
    for unknown values). Counting happens before the lookup, so the lookup
    sees one row per distinct value.
    """
    types = table(spark, root, "event_types").select("event_type")
    counts = quality.values_outside(event_feed(spark, root), "event_type", types, "event_type")
    from curato.operators.joins import bounded_broadcast
    canon, _ = bounded_broadcast(types.select(F.col("event_type").alias("canonical")), 10_000)
    return (counts.withColumn("_norm", normalised_event_type(F.col("event_type")))
            .join(canon, F.col("_norm") == F.col("canonical"), "left")
            .select("event_type", "rows", "canonical"))


EVENT_TYPE_VARIANTS_SQL = r"""
WITH c AS (SELECT event_type, count(*) AS rows FROM event_feed
           WHERE event_type IS NOT NULL AND event_type NOT IN (SELECT event_type FROM event_types)
           GROUP BY event_type)
SELECT c.event_type, c.rows, t.event_type AS canonical
FROM c LEFT JOIN event_types t
  ON replace(lower(regexp_replace(c.event_type, '[\s\x{00A0}]+', '', 'g')), '-', '_') = t.event_type
"""


def event_backfill_preview_query(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per batch date: would its refined batch pass the gate, which checks fail, and how many
    curated rows would it insert and update if published on its own.

    Every date is refined once; the gate figures and the key lookup against
    the curated table both come from that one refined frame (the lookup
    reads only the target's key column).
    """
    raw = event_feed(spark, root, spread=True)
    refined = ev.refine_events(deal_out(raw, ("event_id",)), F.current_timestamp(), ("batch_date",))
    wide = quality.event_checks(refined, as_of_literal(as_of), ("batch_date",))
    report = quality._report(raw.select("batch_date").distinct().join(wide, "batch_date", "left"),
                             ("batch_date",), quality.EVENT_CHECKS)
    verdict = report.groupBy("batch_date").agg(
        F.max(F.when(F.col("check") == "gate", F.col("passed"))).alias("gate_passed"),
        F.array_sort(F.collect_list(F.when(~F.col("passed") & (F.col("check") != "gate"), F.col("check"))))
         .alias("failed_checks"))
    in_target = event_target(spark, root).select("event_id", F.lit(True).alias("_in_target"))
    changes = (refined.select("batch_date", "event_id").join(in_target, "event_id", "left")
               .groupBy("batch_date").agg(F.count(F.lit(1)).alias("rows"),
                                          F.count_if(F.col("_in_target").isNull()).alias("would_insert"),
                                          F.count_if(F.col("_in_target")).alias("would_update")))
    return (verdict.join(changes, "batch_date", "left")
            .select("batch_date", "gate_passed", "failed_checks",
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("rows", "would_insert", "would_update")]))


def event_merge_value_changes_query(spark: SparkSession, root: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Of the curated rows a publish of ``run_date`` would update, how many change value, per column.

    An upsert counts a matched key as updated even when the source repeats
    the target's values (a resend); this report separates real changes.
    NULLs compare as equal. The refined batch is broadcast when its stored
    size is proven small, so the curated table streams through unshuffled.
    """
    from curato.operators.joins import bounded_broadcast
    cols = ("customer_id", "event_type", "event_timestamp")
    source = refined_batch_view(spark, root, run_date).select(
        "event_id", *[F.col(c).alias(f"_s_{c}") for c in cols])
    source, _ = bounded_broadcast(source, derived=True)
    matched = event_target(spark, root).join(source, "event_id", "inner")
    differs = {c: ~F.col(c).eqNullSafe(F.col(f"_s_{c}")) for c in cols}
    any_change = differs["customer_id"] | differs["event_type"] | differs["event_timestamp"]
    return matched.agg(
        F.count(F.lit(1)).alias("updated_keys"),
        F.count_if(any_change).alias("changed_rows"),
        F.count_if(~any_change).alias("unchanged_rows"),
        *[F.count_if(differs[c]).alias(f"changed_{c}") for c in cols])


def event_publish_diff_query(spark: SparkSession, root: str, run_date: str = DEFAULT_RUN_DATE,
                             as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Difference between the curated events before and after publishing ``run_date``.

    Inserted, deleted (always 0 for an upsert), changed and unchanged keys; a
    publish held back by its gate shows no change.
    """
    from curato.operators.merge import table_diff
    before = event_target(spark, root)
    after = publish_events_query(spark, root, run_date, as_of)
    return table_diff(before, after, "event_id", ("customer_id", "event_type", "event_timestamp"))
