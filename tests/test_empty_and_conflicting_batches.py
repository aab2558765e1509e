"""Batches without rows, rows that all break a rule, and versions of one event that differ."""

import datetime as dt

from pyspark.sql import functions as F

from curato.functions.time import timestamp_literal
from curato.operators.dedup import dedup_by_key
from curato.operators.quarantine import write_split
from curato.plans import events as ev
from curato.plans.partner import parse_partner_lines, refine_partner_job
from curato.session import new_work_dir

EVENT = ("event_id long, customer_id long, event_type string, event_timestamp string, payload struct<page: string>, "
         "batch_date date, file_path string")
AS_OF = "2026-04-01 00:00:00"


def events(spark, rows):
    return spark.createDataFrame([(i, 1, kind, "2026-03-01 10:00:00", None, dt.date(2026, 3, day), "f") for i, kind, day in rows], EVENT)


def curated(spark, rows=((1, "old"), (9, "other"))):
    return spark.createDataFrame([(i, 1, t, None) for i, t in rows],
                                 "event_id long, customer_id long, event_type string, event_timestamp timestamp")


def test_surviving_version_does_not_depend_on_partitions(spark):
    raw = events(spark, [(i % 50, f"type {i % 7}", 1) for i in range(500)])
    kept = [sorted(map(str, dedup_by_key(raw.repartition(n), ["event_id"]).collect())) for n in (1, 3, 8)]
    assert kept[0] == kept[1] == kept[2] and len(kept[0]) == 50
    maps = raw.withColumn("extra", F.create_map(F.lit("a"), F.col("event_type")))
    assert dedup_by_key(maps, ["event_id"]).columns == maps.columns


def test_backfill_equals_daily_runs_with_conflicting_versions(spark):
    raw = events(spark, [(i % 20, f"type {i % 9}", 1 + i % 3) for i in range(300)])
    work, table = new_work_dir(spark, "replay"), curated(spark)
    dates = [dt.date(2026, 3, d) for d in (1, 2, 3)]
    for date in dates:
        day = raw.filter(F.col("batch_date") == F.lit(date)).repartition(date.day)
        table = ev.run_events_daily(spark, day, table, f"{work}/{date}", timestamp_literal(AS_OF), F.current_timestamp()).table
    whole = ev.backfill_events(spark, raw.repartition(5), curated(spark), f"{work}/all", dates, timestamp_literal(AS_OF), F.current_timestamp()).table
    assert sorted(map(str, whole.collect())) == sorted(map(str, table.collect()))


def test_a_day_without_events_leaves_the_table_as_it_was(spark):
    result = ev.run_events_daily(spark, events(spark, []), curated(spark), new_work_dir(spark, "none"), timestamp_literal(AS_OF),
                                 F.current_timestamp(), raise_on_failure=False)
    assert not result.published and sorted(r.event_type for r in result.table.collect()) == ["old", "other"]
    merged, _ = ev.merge_events(spark, ev.refine_events_job(spark, events(spark, []), new_work_dir(spark, "none"), F.current_timestamp()),
                                curated(spark), new_work_dir(spark, "merged"))
    assert merged.count() == 2


def test_a_side_of_the_quarantine_may_be_empty(spark):
    rows = events(spark, [(1, "a", 1), (2, "b", 1)])
    for broken, sizes in ((F.lit(False), (2, 0)), (F.lit(True), (0, 2))):
        sides = write_split(rows, {"rule": broken}, new_work_dir(spark, "split"))
        assert tuple(s.count() for s in sides) == sizes
        assert sides[1].columns == [*rows.columns, "failed_rules"]


def test_partner_lines_that_are_no_events(spark):
    line = '{"event_id": 1, "customer_id": 2, "event_type": "x", "event_timestamp": %s}'
    bad = [line % "1e14", line % "1e300", line % '"NaN"', line % "1772359200" + " trailing", line % "1772359200" + ',{"a": 1}']
    lines = spark.createDataFrame([("f", i, t) for i, t in enumerate([*bad, line % "1772359200"])], "file_path string, line_no int, line string")
    reasons = {r.line_no: r.reason for r in parse_partner_lines(lines).collect()}
    assert reasons == {0: "bad_timestamp", 1: "bad_timestamp", 2: "bad_timestamp", 3: "not_json_object", 4: "not_json_object", 5: None}
    refined, quarantine = refine_partner_job(spark, lines.limit(0), new_work_dir(spark, "partner"))
    assert refined.count() == quarantine.count() == 0


def test_split_is_written_without_sorting_its_rows(spark, monkeypatch):
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    rows, before, during = spark.range(10), spark.conf.get(setting), []
    writer = type(rows.write)
    write = writer.parquet
    monkeypatch.setattr(writer, "parquet", lambda *a, **k: (during.append(int(spark.conf.get(setting))), write(*a, **k)))
    valid, aside = write_split(rows, {"odd": F.col("id") % 2 == 1}, new_work_dir(spark, "split"))
    assert during[0] >= 2 and spark.conf.get(setting) == before
    assert sorted(r.id for r in valid.collect()) == [0, 2, 4, 6, 8]
    assert sorted((r.id, *r.failed_rules) for r in aside.collect()) == [(i, "odd") for i in (1, 3, 5, 7, 9)]
