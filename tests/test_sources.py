"""Readers, writers and streams on small files written by the tests."""

import datetime as dt
import json
import os

import pytest
from curato.schemas import CUSTOMER_FEED, RAW_EVENT
from curato.sources.csv_files import scan_csv
from curato.streaming import incremental


def write_lines(path, lines, mtime=None):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("".join(f"{line}\n" for line in lines))
    if mtime is not None:
        os.utime(path, (mtime, mtime))


def ev(eid, cid=1, etype="click", ts="2026-03-01 10:00:00"):
    return json.dumps({"event_id": eid, "customer_id": cid, "event_type": etype, "event_timestamp": ts})


def test_csv_round_trip_keeps_every_value(spark, tmp_path):
    # Made-up customer rows exercising CSV quoting rules.
    path = tmp_path / "c.csv"
    path.write_text(
        "customer_id,name,email,country,updated_at,ingestion_date,seq\n"
        '" C1 ","Doe, Jane","a""b@x",,2026-03-01T10:00:00.000000+00:00,2026-03-01,1\n'
        '"C2\t","multi\nline","",us,,2026-03-02,2\n'
        'C3,Jörg ,x@y,"",2026-03-01T23:00:00.000000-05:00,2026-03-02,3\n', encoding="utf-8")
    rows = {r["seq"]: r for r in scan_csv(spark, str(path), CUSTOMER_FEED).collect()}
    assert (rows[1]["customer_id"], rows[1]["name"], rows[1]["email"], rows[1]["country"]) == (" C1 ", "Doe, Jane", 'a"b@x', None)
    assert (rows[2]["customer_id"], rows[2]["name"], rows[2]["email"], rows[2]["updated_at"]) == ("C2\t", "multi\nline", "", None)
    assert (rows[3]["name"], rows[3]["country"]) == ("Jörg ", "")
    assert rows[3]["updated_at"] == dt.datetime(2026, 3, 2, 4, 0)


def test_dedup_stream_survives_restart(spark, tmp_path):
    root = str(tmp_path)
    files = f"{root}/raw/events/*/*.jsonl"
    sink, ckpt = f"{root}/out", f"{root}/ckpt"
    write_lines(f"{root}/raw/events/2026-03-01/a.jsonl", [ev(1), ev(1), ev(2), ev(None)], mtime=1_000)
    write_lines(f"{root}/raw/events/2026-03-02/a.jsonl", [ev(2, etype="late"), ev(3)], mtime=2_000)
    incremental.dedup_stream(spark, files, root, RAW_EVENT, sink, ckpt, max_files=1)
    write_lines(f"{root}/raw/events/2026-03-20/a.jsonl", [ev(1, etype="resend"), ev(4)], mtime=3_000)
    incremental.dedup_stream(spark, files, root, RAW_EVENT, sink, ckpt, max_files=1)
    rows = {r["event_id"]: r for r in spark.read.parquet(sink).collect()}
    assert sorted(rows) == [1, 2, 3, 4]
    assert rows[1]["event_type"] == "click" and rows[2]["event_type"] == "click"
    assert rows[4]["batch_date"] == dt.date(2026, 3, 20)


def test_small_files_share_a_micro_batch(spark, tmp_path):
    root = str(tmp_path)
    for day in range(1, 7):
        write_lines(f"{root}/raw/events/2026-03-0{day}/a.jsonl", [ev(day), ev(day + 1)], mtime=1_000 * day)
    files = f"{root}/raw/events/*/*.jsonl"
    incremental.dedup_stream(spark, files, root, RAW_EVENT, f"{root}/out", f"{root}/ckpt")
    incremental.partner_streams(spark, files, root, f"{root}/r", f"{root}/q", f"{root}/c")
    for checkpoint, sink in ((f"{root}/ckpt", f"{root}/out"), (f"{root}/c/refined", f"{root}/r")):
        assert [f for f in os.listdir(f"{checkpoint}/commits") if f.isdigit()] == ["0"]
        assert len(os.listdir(f"{checkpoint}/state/0")) <= spark.sparkContext.defaultParallelism + 1  # with its metadata
        assert sorted(r["event_id"] for r in spark.read.parquet(sink).collect()) == list(range(1, 8))


def test_folder_stream_applies_each_folder_once(spark, tmp_path):
    root = str(tmp_path)
    markers = f"{root}/markers"
    target = spark.createDataFrame([(1, "t")], "k long, v string")
    table = incremental.VersionedTable(spark, f"{root}/curated", target)
    applied = []

    def step(spark_, units, current, work, out):
        for folder, batch_date in units:
            applied.append(batch_date)
            src = spark_.read.json(folder).select("k", "v")
            current = current.join(src, "k", "left_anti").unionByName(src)
        current.write.mode("overwrite").parquet(out)
        return [{"check": "gate", "passed": True}]

    def add(day, rows, mtime):
        write_lines(f"{root}/raw/{day}/a.jsonl", [json.dumps(r) for r in rows])
        write_lines(f"{markers}/{day}.json",
                    [json.dumps({"folder": f"{root}/raw/{day}", "batch_date": day,
                                 "marker_at": f"{day}T05:00:00+00:00"})], mtime=mtime)

    add("2026-03-01", [{"k": 1, "v": "a"}, {"k": 2, "v": "a"}], 1_000)
    incremental.publish_completed_folders(spark, f"{root}/raw/*/*", markers, table, step, f"{root}/ckpt", f"{root}/work")
    add("2026-03-02", [{"k": 2, "v": "b"}], 2_000)
    incremental.publish_completed_folders(spark, f"{root}/raw/*/*", markers, table, step, f"{root}/ckpt", f"{root}/work")
    incremental.publish_completed_folders(spark, f"{root}/raw/*/*", markers, table, step, f"{root}/ckpt", f"{root}/work")
    assert applied == [dt.date(2026, 3, 1), dt.date(2026, 3, 2)]
    assert sorted(map(tuple, table.current().collect())) == [(1, "a"), (2, "b")]


def test_folders_of_many_files_are_published_at_once(spark, tmp_path):
    def step(spark, units, current, work, out):
        applied.append([str(day) for _, day in units])
        current.write.parquet(out)
        return []

    root, applied = str(tmp_path), []
    for day in ("2026-03-01", "2026-03-02"):
        for i in range(550):
            write_lines(f"{root}/raw/{day}/{i}.jsonl", ["{}"], mtime=1_000 * int(day[-1]))
        write_lines(f"{root}/markers/{day}.json", [json.dumps({"folder": f"{root}/raw/{day}", "batch_date": day,
                                                               "marker_at": f"{day}T05:00:00+00:00"})])
    table = incremental.VersionedTable(spark, f"{root}/table", spark.range(1))
    incremental.publish_completed_folders(spark, f"{root}/raw/*/*", f"{root}/markers", table, step, f"{root}/ckpt",
                                          f"{root}/work", max_folders=2)
    assert applied == [["2026-03-01", "2026-03-02"]]


def test_partner_stream_lines_and_quarantine(spark, tmp_path):
    root = str(tmp_path)
    # Made-up partner lines for this test, one deliberately broken.
    write_lines(f"{root}/raw/partner/2026-03-01/p.jsonl", [ev(1), "{broken", "", ev(2)], mtime=1_000)
    write_lines(f"{root}/raw/partner/2026-03-02/p.jsonl", [ev(2), ev(3, ts="nope")], mtime=2_000)
    incremental.partner_streams(spark, f"{root}/raw/partner/*/*.jsonl", root, f"{root}/r", f"{root}/q", f"{root}/c",
                                max_files=1)
    refined = spark.read.parquet(f"{root}/r").collect()
    assert sorted(r["event_id"] for r in refined) == [1, 2]
    assert {(r["event_id"], r["line_no"]) for r in refined} >= {(1, 1)}
    q = {(r["file_path"], r["line_no"]): r["reason"] for r in spark.read.parquet(f"{root}/q").collect()}
    assert q == {("raw/partner/2026-03-01/p.jsonl", 2): "not_json_object",
                 ("raw/partner/2026-03-01/p.jsonl", 3): "not_json_object",
                 ("raw/partner/2026-03-02/p.jsonl", 2): "bad_timestamp"}


def test_declared_customer_read_keeps_rows_with_bad_values(spark, tmp_path):
    from curato.schemas import RAW_CUSTOMER
    # Made-up customer records for this test, one deliberately broken.
    write_lines(str(tmp_path / "c.jsonl"), ['{"customer_id": 7, "name": "a", "updated_at": "nope"}',
                                           '{"customer_id": "C8", "updated_at": "2026-03-01T10:00:00Z"}',
                                           "{broken"])
    rows = spark.read.schema(RAW_CUSTOMER).json(str(tmp_path / "c.jsonl")).collect()
    assert len(rows) == 3
    assert (rows[0]["customer_id"], rows[0]["name"], rows[0]["updated_at"]) == ("7", "a", None)
    assert rows[1]["updated_at"] == dt.datetime(2026, 3, 1, 10, 0)
    assert all(v is None for v in rows[2])


def test_partner_stream_restart_neither_loses_nor_repeats(spark, tmp_path):
    root = str(tmp_path)
    args = (f"{root}/raw/partner/*/*.jsonl", root, f"{root}/r", f"{root}/q", f"{root}/c", 1)
    # Made-up partner lines for this test, one deliberately broken.
    write_lines(f"{root}/raw/partner/2026-03-01/p.jsonl", [ev(1), ev(2), "{broken"], mtime=1_000)
    incremental.partner_streams(spark, *args)
    write_lines(f"{root}/raw/partner/2026-03-05/p.jsonl", [ev(2), ev(3), ""], mtime=2_000)
    incremental.partner_streams(spark, *args)
    incremental.partner_streams(spark, *args)
    refined = sorted(r["event_id"] for r in spark.read.parquet(f"{root}/r").collect())
    assert refined == [1, 2, 3]
    quarantined = sorted((r["file_path"][-20:], r["line_no"]) for r in spark.read.parquet(f"{root}/q").collect())
    assert len(quarantined) == 2
