"""Command-line entry points of the daily jobs.

    python -m curato.cli events-daily --raw-root R --refined-root F --target T --output O --run-date D
    python -m curato.cli customers-daily --raw-root R --refined-root F --staging S --target T --output O --run-date D
    python -m curato.cli customers-basic-daily --raw-root R --refined-root F --target T --output O --run-date D
    python -m curato.cli all-daily --raw-root R --refined-root F --staging S --customer-target C --event-target E --output O --run-date D
    python -m curato.cli events-backfill --raw-root R --target T --output O --start D1 --end D2
    python -m curato.cli customers-backfill --raw-root R --target T --output O --start D1 --end D2
    python -m curato.cli events-incremental --raw-root R --markers M --target T --state S
    python -m curato.cli customers-incremental --raw-root R --markers M --target T --state S

Raw batches are JSON Lines under ``<raw-root>/<run-date>/`` (for ``all-daily``
under ``<raw-root>/<source>/<run-date>/``). The curated
table is read from ``--target`` and the new table is written to ``--output``
(never over the folder being read). The incremental jobs take dated folders in
whatever order their markers come; their tables also hold ``last_batch``, the
batch date that last wrote each row. A failed column check, count guard or
quality gate exits with code 1 and writes no new curated table.
"""

from __future__ import annotations

import argparse
import dataclasses
import json
import logging
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from curato.functions.time import timestamp_literal
from curato.plans import customers as cu
from curato.plans import daily
from curato.plans import events as ev
from curato.schemas import CUSTOMER_FEED, RAW_EVENT
from curato.session import build_session

log = logging.getLogger("curato")


def events_daily(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Refine, gate and publish one date; with ``--quarantine``, rows that would block the batch are set aside first."""
    raw = daily.read_events(spark, args.raw_root, args.run_date)
    target = spark.read.parquet(args.target)
    refined = ev.refine_events_job(spark, raw, f"{args.refined_root}/{args.run_date}", F.current_timestamp())
    as_of = timestamp_literal(args.as_of)
    if args.quarantine:
        day = daily.SourceDay("events")
        daily.publish_sound_events(spark, refined, target, args.output, as_of, day)
        return {"published": day.published, "path": day.path, "report": day.report, "quarantined_rows": day.quarantined_rows,
                "changes": {"inserted": day.inserted, "updated": day.updated}}
    result = ev.publish_events(spark, refined, target, args.output, as_of, raise_on_failure=True)
    return {"published": result.published, "path": result.path, "report": result.report,
            "changes": result.counts}


def customers_daily(spark: SparkSession, args: argparse.Namespace) -> dict:
    raw = daily.read_customers(spark, args.raw_root, args.run_date)
    result = cu.run_customers_daily(spark, raw, args.run_date, args.staging, spark.read.parquet(args.target), args.output,
                                    F.current_timestamp(), refined_path=f"{args.refined_root}/{args.run_date}")
    return {"published": result.published, "path": result.path, "report": result.report, "counts": result.counts}


def customers_basic_daily(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Refine one date without cleaning and merge name and email, without a gate."""
    daily.run_customers_basic(spark, args.raw_root, args.run_date, spark.read.parquet(args.target),
                              f"{args.refined_root}/{args.run_date}", args.output, F.current_timestamp())
    return {"path": f"{args.output}/curated"}


class SourcesFailed(RuntimeError):
    """Some sources of a day failed; the others were published."""


def all_daily(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Customers, events and partner events of one date; fails at the end if any source failed."""
    folders = daily.DayFolders(args.raw_root, args.refined_root, args.staging, args.output)
    days, _, _ = daily.run_day(spark, args.run_date, folders, spark.read.parquet(args.customer_target),
                               spark.read.parquet(args.event_target), args.as_of, F.current_timestamp(), tuple(args.sources))
    outcome = [dataclasses.asdict(d) for d in days]
    if any(d.error for d in days):
        raise SourcesFailed(json.dumps(outcome, default=str))
    return {"sources": outcome}


def _dated_folders(root: str, start: str, end: str) -> list[str]:
    from curato.plans.common import date_range
    return [f"{root.rstrip('/')}/{d}" for d in date_range(start, end)]


def _existing(spark: SparkSession, folders: list[str]) -> list[str]:
    from curato.sources import fs
    return [f for f in folders if fs.exists(spark, f)]


def events_backfill(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Refine, gate and upsert a range of run dates in one job; failed dates are listed, not applied."""
    from curato.plans.common import date_range
    from curato.sources.json_files import scan_json_declared
    from curato.sources.json_files import folder_date
    folders = _existing(spark, _dated_folders(args.raw_root, args.start, args.end))
    if not folders:
        raise cu.GuardError(f"no raw folders between {args.start} and {args.end}")
    raw = scan_json_declared(spark, folders, RAW_EVENT, root=args.raw_root).withColumn("batch_date", folder_date())
    result = ev.backfill_events(spark, raw, spark.read.parquet(args.target), f"{args.output}/work",
                                date_range(args.start, args.end), timestamp_literal(args.as_of),
                                F.current_timestamp(), out=f"{args.output}/curated")
    return {"path": result.path, "failed_dates": result.failed_dates}


def customers_backfill(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Refine, gate and upsert a range of ingestion dates in one job; failed dates are listed, not applied."""
    from curato.plans.common import date_range
    from curato.sources.json_files import folder_date
    folders = _existing(spark, _dated_folders(args.raw_root, args.start, args.end))
    if not folders:
        raise cu.GuardError(f"no raw folders between {args.start} and {args.end}")
    raw = spark.read.schema(CUSTOMER_FEED).json(folders).withColumn("ingestion_date", folder_date())
    result = cu.backfill_customers(spark, raw, spark.read.parquet(args.target), f"{args.output}/work",
                                   date_range(args.start, args.end), F.current_timestamp(),
                                   out=f"{args.output}/curated")
    return {"path": result.path, "failed_dates": result.failed_dates}


def _incremental(spark: SparkSession, args: argparse.Namespace, step) -> dict:
    from curato.streaming import incremental
    table = incremental.VersionedTable(spark, f"{args.state}/curated", spark.read.parquet(args.target))
    log_rows = incremental.publish_completed_folders(
        spark, f"{args.raw_root}/*/*", args.markers, table, step, f"{args.state}/checkpoint", f"{args.state}/work",
        max_folders=args.folders_per_batch)
    failed = [r for entry in log_rows for r in entry["report"] if r["check"] == "gate" and not r["passed"]]
    return {"micro_batches": len(log_rows), "failed_folders": len(failed), "state": args.state}


def events_incremental(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Apply every newly completed event folder once, resuming from the state folder's checkpoint."""
    from curato.streaming import units
    as_of = timestamp_literal(args.as_of) if args.as_of else F.current_timestamp()
    return _incremental(spark, args, units.event_folders_step(args.raw_root, as_of, F.current_timestamp()))


def customers_incremental(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Apply every newly completed customer folder once, resuming from the state folder's checkpoint."""
    from curato.streaming import units
    return _incremental(spark, args, units.customer_folders_step(F.current_timestamp()))


JOBS = {"events-daily": events_daily, "customers-daily": customers_daily,
        "customers-basic-daily": customers_basic_daily, "all-daily": all_daily,
        "events-backfill": events_backfill, "customers-backfill": customers_backfill,
        "events-incremental": events_incremental, "customers-incremental": customers_incremental}


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="curato")
    sub = p.add_subparsers(dest="job", required=True)
    for name in ("events-daily", "customers-daily", "customers-basic-daily", "all-daily"):
        s = sub.add_parser(name)
        s.add_argument("--raw-root", required=True)
        s.add_argument("--refined-root", required=True)
        s.add_argument("--output", required=True)
        s.add_argument("--run-date", required=True)
        s.add_argument("--as-of", default=None)
        if name == "all-daily":
            s.add_argument("--customer-target", required=True)
            s.add_argument("--event-target", required=True)
            s.add_argument("--sources", nargs="+", choices=daily.SOURCES, default=list(daily.SOURCES))
        else:
            s.add_argument("--target", required=True)
        if name in ("customers-daily", "all-daily"):
            s.add_argument("--staging", required=True)
        if name == "events-daily":
            s.add_argument("--quarantine", action="store_true", help="set aside rows that would block the batch")
    for name in ("events-backfill", "customers-backfill"):
        s = sub.add_parser(name)
        s.add_argument("--raw-root", required=True)
        s.add_argument("--target", required=True)
        s.add_argument("--output", required=True)
        s.add_argument("--start", required=True)
        s.add_argument("--end", required=True)
        s.add_argument("--as-of", default=None)
    for name in ("events-incremental", "customers-incremental"):
        s = sub.add_parser(name)
        s.add_argument("--raw-root", required=True)
        s.add_argument("--markers", required=True)
        s.add_argument("--target", required=True, help="curated table before the first micro-batch")
        s.add_argument("--state", required=True, help="checkpoint, table versions and work folders")
        s.add_argument("--folders-per-batch", type=int, default=1)
        s.add_argument("--as-of", default=None)
    return p


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = parser().parse_args(argv)
    last_date = getattr(args, "run_date", None) or getattr(args, "end", None)
    if args.as_of is None and last_date is not None:
        import datetime as dt
        args.as_of = str(dt.date.fromisoformat(last_date) + dt.timedelta(days=1)) + " 00:00:00"
    session = spark or build_session(f"curato-{args.job}")
    try:
        outcome = JOBS[args.job](session, args)
    except (*daily.FAILURES, SourcesFailed) as err:
        log.error("%s %s failed: %s", args.job, last_date, err)
        print(json.dumps({"job": args.job, "date": last_date, "error": str(err)}, default=str))
        return 1
    print(json.dumps({"job": args.job, "date": last_date, **outcome}, default=str))
    return 0


if __name__ == "__main__":
    sys.exit(main())
