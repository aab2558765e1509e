"""Keep the daily event counts right after every publish, from what the publish changed.

A publish withdraws an event from the group it was in and adds it to its new one. Only the net changes of each group are
kept, so a refresh costs as much as the batch, however large the curated table is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curato.functions.time import parse_event_time, run_date_literal, utc_date
from curato.operators.quality import collect_report, event_gate_report
from curato.plans.common import DEFAULT_AS_OF, DEFAULT_END, DEFAULT_START, as_of_literal, table
from curato.plans.event_queries import EVENT_TIME_SQL
from curato.session import new_work_dir

GROUP = ("event_date", "event_type")
REPORT = ("event_date", "event_type", "events", "last_change")


def event_states(events: DataFrame, run_date: str | None = None) -> DataFrame:
    """The count group of each event, with the run date that puts it there (NULL: it was there before)."""
    date = F.lit(None).cast("date") if run_date is None else F.col(run_date)
    return events.select("event_id", date.alias("run_date"), utc_date("event_timestamp").alias("event_date"), "event_type")


def count_changes(states: DataFrame) -> DataFrame:
    """Net change of each group's events on each run date.

    ``states`` holds every published state of the events concerned, from one run date or many, and their state before
    the first (see ``event_states``). Publishing a state that an event is in already changes nothing.
    """
    order = Window.partitionBy("event_id").orderBy(F.col("run_date").asc_nulls_first())
    group = F.struct(*GROUP)
    moved = states.select("run_date", group.alias("new"), F.lag(group).over(order).alias("old")) \
        .where(F.col("run_date").isNotNull() & ~F.col("new").eqNullSafe(F.col("old")))
    sides = F.array(F.struct(F.col("new").alias("group"), F.lit(1).alias("n")), F.struct(F.col("old").alias("group"), F.lit(-1).alias("n")))
    return moved.select("run_date", F.explode(sides).alias("side")).where("side.group is not null") \
        .groupBy("run_date", *[F.col(f"side.group.{c}").alias(c) for c in GROUP]).agg(F.sum("side.n").alias("change")).where("change <> 0")


def refreshed_counts(report: DataFrame, changes: DataFrame) -> DataFrame:
    """The report after the changes: groups without events go, ``last_change`` is the latest date that changed a group."""
    rows = report.select(*REPORT).unionByName(changes.select(*GROUP, F.col("change").alias("events"), F.col("run_date").alias("last_change")))
    return rows.groupBy(*GROUP).agg(F.sum("events").alias("events"), F.max("last_change").alias("last_change")).where("events > 0")


def first_counts(curated: DataFrame) -> DataFrame:
    """The report of a curated table that has none yet; the only time that the whole table is counted."""
    return event_states(curated).groupBy(*GROUP).agg(F.count(F.lit(1)).alias("events"), F.lit(None).cast("date").alias("last_change"))


def batch_versions(raw: DataFrame) -> DataFrame:
    """One version of each event in each batch: the latest by event time, then the greatest event type."""
    complete = raw.where("event_id is not null and customer_id is not null and event_timestamp is not null")
    best = F.max(F.struct(parse_event_time("event_timestamp").alias("event_timestamp"), "event_type", "customer_id"))
    return complete.groupBy("batch_date", "event_id").agg(best.alias("v")).select("batch_date", "event_id", "v.*")


def refresh_daily_event_counts_query(spark: SparkSession, root: str, start: str = DEFAULT_START, end: str = DEFAULT_END,
                                     as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Daily event counts of the curated events after publishing run dates ``start``..``end``, refreshed from changes.

    Dates whose gate fails change nothing. ``last_change`` is the latest run date that changed a group's number.
    """
    work, target = new_work_dir(spark, "event-counts"), table(spark, root, "event_target")
    first_counts(target).write.parquet(f"{work}/before")
    raw = table(spark, root, "event_feed", spread=True).where(F.col("batch_date").between(run_date_literal(start), run_date_literal(end)))
    batch_versions(raw).write.parquet(f"{work}/versions")
    versions = spark.read.parquet(f"{work}/versions")
    report = collect_report(event_gate_report(versions, as_of_literal(as_of), ("batch_date",)))
    passed = [run_date_literal(r["batch_date"]) for r in report if r["check"] == "gate" and r["passed"]]
    published = versions.where(F.col("batch_date").isin(*passed)) if passed else versions.limit(0)
    # Only events that a batch touches can move.
    touched = target.join(published.select("event_id").distinct(), "event_id", "left_semi")
    changes = count_changes(event_states(touched).unionByName(event_states(published, "batch_date")))
    refreshed_counts(spark.read.parquet(f"{work}/before"), changes).write.parquet(f"{work}/after")
    return spark.read.parquet(f"{work}/after").select(*REPORT)


REFRESH_DAILY_EVENT_COUNTS_SQL = f"""
WITH parsed AS (
  SELECT batch_date, event_id, event_type, {EVENT_TIME_SQL} AS happened FROM event_feed
  WHERE event_id IS NOT NULL AND customer_id IS NOT NULL AND event_timestamp IS NOT NULL
    AND batch_date BETWEEN DATE '2026-03-01' AND DATE '2026-03-28'),
versions AS (
  SELECT * FROM parsed QUALIFY row_number() OVER (
    PARTITION BY batch_date, event_id ORDER BY happened DESC NULLS LAST, event_type DESC NULLS LAST) = 1),
blocked AS (
  SELECT batch_date FROM versions WHERE event_type IS NULL OR happened > TIMESTAMP '2026-03-29 00:00:00'),
states AS (
  SELECT event_id, batch_date AS run_date, CAST(happened AS DATE) AS event_date, event_type
  FROM versions WHERE batch_date NOT IN (SELECT batch_date FROM blocked)
  UNION ALL SELECT event_id, NULL, CAST(event_timestamp AS DATE), event_type FROM event_target),
moves AS (
  SELECT run_date, event_date, event_type,
         lag(event_date) OVER w AS old_date, lag(event_type) OVER w AS old_type, row_number() OVER w AS place,
         row_number() OVER (PARTITION BY event_id ORDER BY run_date DESC NULLS LAST) AS from_last
  FROM states WINDOW w AS (PARTITION BY event_id ORDER BY run_date NULLS FIRST)),
net AS (
  SELECT run_date, event_date, event_type FROM (
    SELECT run_date, event_date, event_type, 1 AS n FROM moves WHERE run_date IS NOT NULL
    UNION ALL SELECT run_date, old_date, old_type, -1 FROM moves WHERE run_date IS NOT NULL AND place > 1) s
  GROUP BY ALL HAVING sum(n) <> 0),
counted AS (SELECT event_date, event_type, count(*) AS events FROM moves WHERE from_last = 1 GROUP BY ALL)
SELECT c.event_date, c.event_type, c.events, max(n.run_date) AS last_change
FROM counted c LEFT JOIN net n ON c.event_date IS NOT DISTINCT FROM n.event_date AND c.event_type IS NOT DISTINCT FROM n.event_type
GROUP BY ALL
"""
