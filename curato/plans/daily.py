"""A whole day over all sources: customers, then main events, then partner events.

Each source is read from the folder of the run date, refined, gated and published on its own. Event rows that would fail
the gate are set aside first. A source that fails leaves its curated table as it was, and the others still run.
"""

from __future__ import annotations

import dataclasses
import logging
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from curato.functions.time import run_date_literal, timestamp_literal
from curato.operators.merge import SourceKeyError
from curato.operators.quality import QualityGateError
from curato.operators.quarantine import write_split
from curato.operators.validate import MissingColumnsError
from curato.plans import customers as cu
from curato.plans import events as ev
from curato.plans.partner import refine_partner_job
from curato.schemas import CUSTOMER_FEED, RAW_EVENT, REQUIRED_CUSTOMER_COLUMNS, REQUIRED_EVENT_COLUMNS
from curato.sources.json_files import scan_json_inferred, scan_run_date
from curato.sources.text_files import whole_lines

log = logging.getLogger(__name__)

# What makes a daily job fail; unreadable or missing folders come as AnalysisException.
FAILURES = (QualityGateError, MissingColumnsError, SourceKeyError, cu.GuardError, ev.EmptyTableError, AnalysisException)
SOURCES = ("customers", "events", "partner")


@dataclass
class SourceDay:
    """What one source did on a run date. If published, refined rows are quarantined, inserted or updated."""

    source: str
    input_rows: int = 0
    refined_rows: int = 0
    quarantined_rows: int = 0
    published: bool = False
    inserted: int = 0
    updated: int = 0
    curated_rows: int = 0
    error: str | None = None
    path: str | None = None
    report: list[dict] = field(default_factory=list)

    def published_as(self, result: ev.PublishResult) -> None:
        self.published, self.path, self.report = result.published, result.path, result.report
        if result.published:
            self.inserted, self.updated = result.counts["inserted"], result.counts["updated"]


@dataclass
class DayFolders:
    """Where a day's files lie: raw batches in ``<raw>/<source>/<run date>/``, everything written elsewhere."""

    raw: str
    refined: str
    staging: str
    output: str


def read_events(spark: SparkSession, root: str, run_date: str) -> DataFrame:
    """Main events of a run date, after a look at which columns the files have.

    A declared schema fills missing columns with NULL, so the files' own columns are checked first.
    """
    scan_json_inferred(spark, f"{root}/{run_date}", REQUIRED_EVENT_COLUMNS)
    return scan_run_date(spark, root, run_date, RAW_EVENT, relative_to=root).withColumn("batch_date", run_date_literal(run_date))


def read_customers(spark: SparkSession, root: str, run_date: str) -> DataFrame:
    """Customer records of a run date with a declared schema."""
    return (spark.read.schema(CUSTOMER_FEED).json(f"{root}/{run_date}")
            .withColumn("ingestion_date", run_date_literal(run_date)).select(*CUSTOMER_FEED.fieldNames()))


def publish_sound_events(spark: SparkSession, refined: DataFrame, target: DataFrame, work: str, as_of: Column,
                         day: SourceDay) -> DataFrame:
    """Set aside rows that break a rule, then gate and publish the rest; the curated table afterwards."""
    valid, aside = write_split(refined, ev.quarantine_rules(as_of), f"{work}/split")
    day.quarantined_rows = aside.count()
    day.refined_rows = valid.count() + day.quarantined_rows
    result = ev.publish_events(spark, valid, target, work, as_of, raise_on_failure=True)
    day.published_as(result)
    return result.table


def run_customers_basic(spark: SparkSession, root: str, run_date: str, target: DataFrame, refined_path: str, output: str,
                        now: Column) -> DataFrame:
    """Basic customer job of one date: newest version of each untrimmed key, merged by name and email without a gate."""
    scan_json_inferred(spark, f"{root}/{run_date}", REQUIRED_CUSTOMER_COLUMNS)  # before anything is written
    refined = cu.refine_customers_basic_job(spark, read_customers(spark, root, run_date), refined_path, now)
    return cu.merge_customers(spark, refined, target, f"{output}/curated", cu.CUSTOMER_MERGE_BASIC)


def run_day(spark: SparkSession, run_date: str, folders: DayFolders, customers: DataFrame, events: DataFrame,
            as_of: str, now: Column, sources: tuple[str, ...] = SOURCES) -> tuple[list[SourceDay], DataFrame, DataFrame]:
    """Run the chosen sources in order; what each did, and the curated customers and events afterwards."""
    moment = timestamp_literal(as_of)
    tables = {"customers": customers, "events": events}

    def of_customers(day: SourceDay, work: str) -> None:
        result = cu.run_customers_daily(spark, read_customers(spark, f"{folders.raw}/customers", run_date), run_date,
                                        f"{folders.staging}/customers", tables["customers"], work, now,
                                        refined_path=f"{folders.refined}/customers/{run_date}")
        day.input_rows, day.refined_rows = result.counts["input_rows"], result.counts["refined_rows"]
        day.published_as(result)
        tables["customers"] = result.table

    def of_events(day: SourceDay, work: str) -> None:
        seen = Observation()
        raw = read_events(spark, f"{folders.raw}/events", run_date).observe(seen, F.count(F.lit(1)).alias("rows"))
        refined = ev.refine_events_job(spark, raw, f"{folders.refined}/events/{run_date}", now)
        day.input_rows = seen.get["rows"]
        tables["events"] = publish_sound_events(spark, refined, tables["events"], work, moment, day)

    def of_partner(day: SourceDay, work: str) -> None:
        lines = whole_lines(spark.read.text(f"{folders.raw}/partner/{run_date}", wholetext=True), folders.raw)
        day.input_rows = lines.count()
        refined, _ = refine_partner_job(spark, lines, f"{folders.refined}/partner/{run_date}")
        tables["events"] = publish_sound_events(spark, refined, tables["events"], work, moment, day)

    steps: dict[str, Callable[[SourceDay, str], None]] = {"customers": of_customers, "events": of_events, "partner": of_partner}
    days = []
    for source, step in steps.items():
        if source in sources:
            day = SourceDay(source)
            try:
                step(day, f"{folders.output}/{source}")
            except FAILURES as failure:
                log.error("%s %s failed: %s", source, run_date, failure)
                day.error = str(failure)
            day.curated_rows = tables["customers" if source == "customers" else "events"].count()
            days.append(day)
    return days, tables["customers"], tables["events"]


def day_report(spark: SparkSession, days: list[SourceDay]) -> DataFrame:
    """One row for each source that ran."""
    columns = {f.name: f.type for f in dataclasses.fields(SourceDay) if f.name not in ("error", "path", "report")}
    kinds = {"str": "string", "int": "long", "bool": "boolean"}
    return spark.createDataFrame([tuple(getattr(d, c) for c in columns) for d in days],
                                 ", ".join(f"{c} {kinds[t]}" for c, t in columns.items()))
