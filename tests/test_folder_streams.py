"""Folder streams: any order of markers and any number of folders at once give the table of an ordered backfill."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from curato.functions.time import timestamp_literal
from curato.plans import customers as cu
from curato.schemas import CUSTOMER_FEED
from curato.streaming import incremental, units

AS_OF = "2026-04-01 00:00:00"
DAYS = [dt.date(2026, 3, d) for d in range(1, 8)]
EVENTS = "event_id long, customer_id long, event_type string, event_timestamp timestamp"
CUSTOMERS = "customer_id string, name string, email string, country string, updated_at timestamp"


def write(path, rows):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.writelines(json.dumps(r) + "\n" for r in rows)


def mark(root, day, at):
    """A completion marker that appeared ``at`` seconds after the first."""
    path = f"{root}/markers/{day}.json"
    write(path, [{"folder": f"{root}/raw/{day}", "batch_date": str(day), "marker_at": f"2026-03-20T00:00:{at:02d}+00:00"}])
    os.utime(path, (1000 + at, 1000 + at))


def event(i, day, kind="click"):
    return {"event_id": i, "customer_id": 1, "event_type": kind and f"{kind} {day}", "event_timestamp": "2026-03-01 10:00:00"}


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.fixture
def landed(tmp_path):
    """Seven folders of two files; each event is resent on some later days, and 2026-03-04 fails its gate."""
    for n, day in enumerate(DAYS, 1):
        for part in range(2):
            found = [event(i, day) for i in range(part, 30, 2) if i % n == 0]
            write(f"{tmp_path}/raw/{day}/{part}.jsonl", found + ([event(99, day, None)] if n == 4 else []))
    return str(tmp_path)


def test_folders_wait_for_marker_and_files_and_are_taken_once(spark, landed):
    before = spark.createDataFrame([], EVENTS)
    table = incremental.VersionedTable(spark, f"{landed}/curated", before)
    step = units.event_folders_step(landed, timestamp_literal(AS_OF), F.current_timestamp())

    def run():
        log = incremental.publish_completed_folders(spark, f"{landed}/raw/*/*", f"{landed}/markers", table, step,
                                                    f"{landed}/ckpt", f"{landed}/work", max_files=3)
        return [d for entry in log for _, d in entry["folders"]]

    os.makedirs(f"{landed}/markers")
    assert run() == [] and table.current().count() == 0
    mark(landed, DAYS[1], 1)
    assert run() == [DAYS[1]]
    assert run() == []
    # A file that lands after its folder was taken brings the whole folder up again.
    write(f"{landed}/raw/{DAYS[1]}/late.jsonl", [event(500, DAYS[1])])
    mark(landed, DAYS[0], 2)
    assert sorted(run()) == DAYS[:2]
    got = {r["event_id"]: (r["event_type"], r["last_batch"]) for r in table.current().collect()}
    assert got[500] == (f"click {DAYS[1]}", DAYS[1]) and got[2][1] == DAYS[1] and got[1][1] == DAYS[0]
    assert run() == []


@pytest.mark.parametrize("at_once", [1, 3])
def test_late_customer_folders_do_not_overwrite_newer_ones(spark, tmp_path, at_once):
    root = str(tmp_path)
    for day in DAYS[:3]:
        write(f"{root}/raw/{day}/a.jsonl", [{"customer_id": f"C{i}", "name": f"{day}", "seq": i} for i in range(day.day)])
    for at, day in enumerate([DAYS[2], DAYS[0], DAYS[1]]):
        mark(root, day, at)
    before = spark.createDataFrame([("C0", "old", None, "US", None), ("C9", "old", None, None, None)], CUSTOMERS)
    table = incremental.VersionedTable(spark, f"{root}/curated", before)
    incremental.publish_completed_folders(spark, f"{root}/raw/*/*", f"{root}/markers", table,
                                          units.customer_folders_step(F.current_timestamp()), f"{root}/ckpt", f"{root}/work",
                                          max_folders=at_once)
    feed = spark.read.schema(CUSTOMER_FEED).json(f"{root}/raw/*").withColumn("ingestion_date", incremental.folder_date())
    whole = cu.backfill_customers(spark, feed, before, f"{root}/whole", DAYS[:3], F.current_timestamp()).table
    assert rows(cu.curated(table.current())) == rows(whole)
