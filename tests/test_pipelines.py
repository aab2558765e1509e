"""Whole jobs on small hand-built batches: refine, gate, publish, replay and layouts."""

import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from curato.functions.time import timestamp_literal
from curato.operators.quality import QualityGateError
from curato.plans import customers as cu
from curato.plans import events as ev
from curato.plans import partner
from curato.schemas import CUSTOMER_FEED
from curato.sources import sinks

RAW = ("event_id long, customer_id long, event_type string, event_timestamp string, "
       "payload struct<page:string,amount:double,currency:string,device:string>, user_agent string, "
       "batch_date date, file_path string")
TARGET = "event_id long, customer_id long, event_type string, event_timestamp timestamp"


def as_of():
    return timestamp_literal("2026-03-29 00:00:00")


def now():
    return timestamp_literal("2026-03-29 02:00:00")


def d(s):
    return dt.date.fromisoformat(s)


def raw_row(eid, cid, etype, ets, day, f="f1"):
    return (eid, cid, etype, ets, None, "ua", d(day), f"raw/events/{day}/{f}.jsonl")


@pytest.fixture
def raw(spark):
    rows = [
        raw_row(1, 10, "click", "2026-03-01 10:00:00", "2026-03-01"),
        raw_row(1, 10, "click", "2026-03-01 10:00:00", "2026-03-01"),
        raw_row(2, 11, "purchase", "2026-03-01T23:30:00-05:00", "2026-03-01"),
        raw_row(3, None, "click", "2026-03-01 11:00:00", "2026-03-01"),
        raw_row(None, 12, "click", "2026-03-01 11:00:00", "2026-03-01"),
        raw_row(4, 12, "click", "nope", "2026-03-01"),
        raw_row(5, 13, "login", None, "2026-03-01"),
        raw_row(2, 11, "refund", "2026-03-02 08:00:00", "2026-03-02"),
        raw_row(6, 14, None, "2026-03-02 09:00:00", "2026-03-02"),
        raw_row(7, 15, "click", "2026-03-03 09:00:00", "2026-03-03"),
        raw_row(1, 16, "logout", "2026-03-03 09:30:00Z", "2026-03-03"),
    ]
    return spark.createDataFrame(rows, RAW)


@pytest.fixture
def target(spark):
    rows = [(1, 10, "stale", dt.datetime(2026, 2, 1)), (100, 1, "click", None)]
    return spark.createDataFrame(rows, TARGET)


def batch(raw, day):
    return raw.filter(F.col("batch_date") == d(day))


def test_refine_events_one_day(spark, raw, tmp_path):
    out = ev.refine_events_job(spark, batch(raw, "2026-03-01"), str(tmp_path / "r"), now())
    got = {r["event_id"]: r for r in out.collect()}
    assert set(got) == {1, 2, 4}
    assert got[2]["event_date"] == d("2026-03-02")
    assert got[4]["event_timestamp"] is None and got[4]["event_date"] is None
    assert list(out.columns) == list(ev.REFINED_EVENT_COLUMNS)
    assert {r["processed_at"] for r in got.values()} == {dt.datetime(2026, 3, 29, 2, 0)}


def test_refine_events_fails_on_missing_columns(spark, raw, tmp_path):
    with pytest.raises(ValueError, match="event_type"):
        ev.refine_events_job(spark, raw.drop("event_type"), str(tmp_path / "r"), now())
    assert not (tmp_path / "r").exists()


def test_publish_events_gate_failure_leaves_target(spark, raw, target, tmp_path):
    refined = ev.refine_events_job(spark, batch(raw, "2026-03-02"), str(tmp_path / "r"), now())
    res = ev.publish_events(spark, refined, target, str(tmp_path / "w"), as_of())
    assert not res.published
    assert sorted(map(tuple, res.table.collect())) == sorted(map(tuple, target.collect()))
    with pytest.raises(QualityGateError):
        ev.publish_events(spark, refined, target, str(tmp_path / "w2"), as_of(), raise_on_failure=True)


def test_publish_events_upserts_and_is_idempotent(spark, raw, target, tmp_path):
    refined = ev.refine_events_job(spark, batch(raw, "2026-03-01"), str(tmp_path / "r"), now())
    once = ev.publish_events(spark, refined, target, str(tmp_path / "w1"), as_of())
    assert once.published
    got = {r["event_id"]: tuple(r) for r in once.table.collect()}
    assert set(got) == {1, 2, 4, 100}
    assert got[1] == (1, 10, "click", dt.datetime(2026, 3, 1, 10, 0))
    assert got[4][3] is None
    twice = ev.publish_events(spark, refined, once.table, str(tmp_path / "w2"), as_of())
    assert sorted(map(tuple, twice.table.collect())) == sorted(got.values())


def test_backfill_events_equals_daily_replay(spark, raw, target, tmp_path):
    days = [d("2026-03-01"), d("2026-03-02"), d("2026-03-03")]
    current = target
    for i, day in enumerate(days):
        res = ev.run_events_daily(spark, batch(raw, str(day)), current, str(tmp_path / f"day{i}"), as_of(), now(),
                                  raise_on_failure=False)
        current = res.table
    replay = sorted(map(tuple, current.collect()))
    one_job = ev.backfill_events(spark, raw, target, str(tmp_path / "bf"), days, as_of(), now())
    assert sorted(map(tuple, one_job.table.collect())) == replay
    assert one_job.failed_dates == [d("2026-03-02")]


CUST = [
    (" C1 ", "A", "A@X.COM ", " us", dt.datetime(2026, 3, 1), d("2026-03-01"), 1),
    ("C1", "B", "b@x.com", "FR", dt.datetime(2026, 3, 1), d("2026-03-01"), 2),
    ("C2", "C", None, "", None, d("2026-03-01"), 3),
    ("  ", "D", None, None, None, d("2026-03-01"), 4),
    ("C1", "E", "e@x.com", "DE", dt.datetime(2026, 1, 1), d("2026-03-02"), 5),
    ("C3", "F", "f@x.com", "01", dt.datetime(2026, 3, 2), d("2026-03-02"), 6),
]


@pytest.fixture
def feed(spark):
    return spark.createDataFrame(CUST, CUSTOMER_FEED)


@pytest.fixture
def cust_target(spark):
    return spark.createDataFrame([("C1", "old", "o@x", "US", dt.datetime(2026, 6, 1)),
                                  ("X9", "x", None, None, None)],
                                 "customer_id string, name string, email string, country string, updated_at timestamp")


def test_refine_customers_one_date(spark, feed, tmp_path):
    out, counts = cu.refine_customers_job(spark, feed.filter(F.col("ingestion_date") == d("2026-03-01")),
                                          "2026-03-01", str(tmp_path / "r"), now())
    got = {r["customer_id"]: r for r in out.collect()}
    assert counts == (4, 2)
    assert set(got) == {"C1", "C2"}
    assert got["C1"]["name"] == "B"
    assert got["C2"]["country"] is None


def test_refine_customers_guard_on_empty_input(spark, feed, tmp_path):
    with pytest.raises(cu.GuardError):
        cu.refine_customers_job(spark, feed.filter(F.lit(False)), "2026-03-09", str(tmp_path / "r"), now())
    assert not (tmp_path / "r").exists()


def test_country_partition_round_trip(spark, feed, tmp_path):
    out, _ = cu.refine_customers_job(spark, feed.filter(F.col("ingestion_date") == d("2026-03-02")),
                                     "2026-03-02", str(tmp_path / "r"), now())
    got = {r["customer_id"]: r["country"] for r in out.collect()}
    assert got == {"C1": "DE", "C3": "01"}


def test_basic_job_keeps_untrimmed_keys(spark, feed, tmp_path):
    out = cu.refine_customers_basic_job(spark, feed, str(tmp_path / "b"), now())
    got = {r["customer_id"]: r for r in out.collect()}
    assert sorted(got) == sorted([" C1 ", "C1", "C2", "  ", "C3"])
    assert got[" C1 "]["country"] == " us" and got["C3"]["country"] == "01" and got["C2"]["country"] is None


def test_customer_backfill_equals_daily_replay(spark, feed, cust_target, tmp_path):
    days = [d("2026-03-01"), d("2026-03-02"), d("2026-03-03")]
    current = cust_target
    for i, day in enumerate(days):
        try:
            current = cu.run_customers_daily(spark, feed.filter(F.col("ingestion_date") == day), day,
                                             str(tmp_path / "staging"), current, str(tmp_path / f"d{i}"), now()).table
        except cu.GuardError:
            pass
    replay = sorted(map(tuple, current.collect()), key=str)
    bf = cu.backfill_customers(spark, feed, cust_target, str(tmp_path / "bf"), days, now())
    assert sorted(map(tuple, bf.table.collect()), key=str) == replay
    assert bf.failed_dates == [d("2026-03-03")]
    got = {r["customer_id"]: r for r in bf.table.collect()}
    assert got["C1"]["name"] == "E" and got["C1"]["country"] == "US"
    assert got["C3"]["country"] is None


def test_staging_load_replaces_only_its_date(spark, feed, tmp_path):
    staging = str(tmp_path / "staging")
    for day in ("2026-03-01", "2026-03-02", "2026-03-01"):
        refined, _ = cu.refine_customers_job(spark, feed.filter(F.col("ingestion_date") == d(day)), day,
                                             str(tmp_path / f"r{day}"), now())
        sinks.load_staging_date(refined, staging, "ingestion_date")
    counts = {r[0]: r[1] for r in spark.read.parquet(staging).groupBy("ingestion_date").count().collect()}
    assert counts == {d("2026-03-01"): 2, d("2026-03-02"): 2}


def test_compact_files_limits_files_per_folder(spark, tmp_path):
    df = spark.range(0, 5000, numPartitions=16).select(
        F.col("id"), F.date_add(F.lit(d("2026-03-01")), (F.col("id") % 3).cast("int")).alias("batch_date"))
    path = sinks.compact_files(df, str(tmp_path / "c"), "batch_date", 4)
    for folder in sinks.partition_folders(spark, path, "batch_date").values():
        assert 1 <= sinks.count_files(spark, folder) <= 4
    assert spark.read.parquet(path).count() == 5000


def test_clustered_files_are_sorted(spark, tmp_path):
    rows = [(f"C{i % 50}", None if i % 7 == 0 else f"c{i % 3}", dt.datetime(2026, 3, 1 + i % 2)) for i in range(300)]
    df = spark.createDataFrame(rows, "customer_id string, country string, updated_at timestamp")
    path = sinks.write_clustered(df, "updated_at", ("customer_id", "country"), str(tmp_path / "cl"), "updated_date")
    files = list(tmp_path.glob("cl/updated_date=*/*.parquet"))
    assert files
    for f in files:
        t = pq.read_table(f).to_pylist()
        keys = [(r["customer_id"], r["country"] is not None, r["country"] or "") for r in t]
        assert keys == sorted(keys)
    assert spark.read.parquet(path).count() == 300


def test_partner_lines_validation(spark):
    # Made-up partner channel lines for this test, some deliberately broken.
    lines = [
        '{"event_id": 1, "customer_id": 7, "event_type": "click", "event_timestamp": "2026-03-01 10:00:00"}',
        '{"event_id": 2, "customer_id": "8", "event_timestamp": 1772359200}',
        '{"event_id": "3", "customer_id": 9, "event_timestamp": "2026-03-01 10:00:00"}',
        '{"event_id": 4, "customer_id": "9x", "event_timestamp": "2026-03-01 10:00:00"}',
        '{"event_id": 5, "customer_id": 9, "event_timestamp": "1772359200"}',
        '{broken', '',
        '{"event_id": 1, "customer_id": 7, "event_type": "click", "event_timestamp": "2026-03-01 10:00:00"}',
    ]
    df = spark.createDataFrame([("f", i + 1, line) for i, line in enumerate(lines)],
                               "file_path string, line_no int, line string")
    refined, quarantine = partner.refine_partner_lines(df)
    got = {r["event_id"]: r for r in refined.collect()}
    assert set(got) == {1, 2}
    assert got[2]["customer_id"] == 8 and got[2]["event_type"] is None
    assert got[2]["event_timestamp"] == dt.datetime(2026, 3, 1, 10, 0)
    reasons = {r["line_no"]: r["reason"] for r in quarantine.collect()}
    assert reasons == {3: "bad_event_id", 4: "bad_customer_id", 5: "bad_timestamp",
                       6: "not_json_object", 7: "not_json_object"}


def test_merge_events_counts_and_rejects_bad_keys(spark, raw, target, tmp_path):
    from curato.operators.merge import SourceKeyError
    refined = ev.refine_events_job(spark, batch(raw, "2026-03-01"), str(tmp_path / "r"), now())
    merged, counts = ev.merge_events(spark, refined, target, str(tmp_path / "m"))
    assert counts == {"inserted": 2, "updated": 1, "untouched": 1, "result_rows": 4}
    assert merged.count() == 4
    with pytest.raises(SourceKeyError):
        ev.merge_events(spark, refined.unionByName(refined), target, str(tmp_path / "m2"))
    assert not (tmp_path / "m2").exists()


def test_refined_batch_with_only_unparsable_times_keeps_date_type(spark, tmp_path):
    raw = spark.createDataFrame([raw_row(9, 1, "click", "nope", "2026-03-09")], RAW)
    out = ev.refine_events_job(spark, raw, str(tmp_path / "r"), now())
    assert dict(out.dtypes)["event_date"] == "date"
    assert out.collect()[0]["event_date"] is None


def test_partner_batch_publishes_through_event_gate(spark, target, tmp_path):
    # Made-up partner channel lines for this test.
    lines = ['{"event_id": 1, "customer_id": "10", "event_type": "click", "event_timestamp": "2026-03-01 10:00:00"}',
             '{"event_id": 5, "customer_id": 12, "event_type": "login", "event_timestamp": 1772359200}',
             '{"event_id": 5, "customer_id": 12, "event_type": "login", "event_timestamp": 1772359200}']
    df = spark.createDataFrame([("p", i + 1, line) for i, line in enumerate(lines)],
                               "file_path string, line_no int, line string")
    refined, _ = partner.refine_partner_job(spark, df, str(tmp_path / "p"))
    res = ev.publish_events(spark, refined, target, str(tmp_path / "w"), as_of())
    assert res.published
    got = {r["event_id"]: (r["customer_id"], r["event_type"]) for r in res.table.collect()}
    assert got == {1: (10, "click"), 5: (12, "login"), 100: (1, "click")}
    assert res.counts == {"inserted": 1, "updated": 1, "untouched": 1, "result_rows": 3}


def test_republishing_a_batch_changes_nothing(spark, raw, target, tmp_path):
    from curato.operators.merge import table_diff
    refined = ev.refine_events_job(spark, batch(raw, "2026-03-01"), str(tmp_path / "r"), now())
    once = ev.publish_events(spark, refined, target, str(tmp_path / "w1"), as_of()).table
    twice = ev.publish_events(spark, refined, once, str(tmp_path / "w2"), as_of()).table
    r = table_diff(once, twice, "event_id", ("customer_id", "event_type", "event_timestamp")).collect()[0]
    assert (r["inserted"], r["deleted"], r["changed"]) == (0, 0, 0)
    assert r["unchanged"] == once.count()
