"""The daily entry points: exit codes, outputs and an untouched target on failure."""

import json
import os

from curato import cli


def write_lines(path, rows):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write("".join(json.dumps(r) + "\n" for r in rows))


def test_events_daily_publishes_and_fails_cleanly(spark, tmp_path):
    root = str(tmp_path)
    target = f"{root}/curated/v0"
    spark.createDataFrame([(1, 10, "stale", None)],
                          "event_id long, customer_id long, event_type string, event_timestamp timestamp") \
        .write.parquet(target)
    write_lines(f"{root}/raw/2026-03-01/a.jsonl", [
        {"event_id": 1, "customer_id": 10, "event_type": "click", "event_timestamp": "2026-03-01 10:00:00"},
        {"event_id": 2, "customer_id": 11, "event_type": "login", "event_timestamp": "2026-03-01T10:00:00Z"}])
    write_lines(f"{root}/raw/2026-03-02/a.jsonl", [
        {"event_id": 3, "customer_id": 12, "event_timestamp": "2026-03-02 10:00:00"},
        {"event_id": 4, "customer_id": 12, "event_type": "login", "event_timestamp": "2026-03-02 10:00:00"}])
    write_lines(f"{root}/raw/2026-03-03/a.jsonl", [
        {"event_id": 5, "customer_id": 12, "event_timestamp": "2026-03-03 10:00:00"}])
    args = ["events-daily", "--raw-root", f"{root}/raw", "--refined-root", f"{root}/refined", "--target", target]
    assert cli.main(args + ["--output", f"{root}/curated/v1", "--run-date", "2026-03-01"], spark) == 0
    got = sorted((r["event_id"], r["event_type"]) for r in spark.read.parquet(f"{root}/curated/v1/curated").collect())
    assert got == [(1, "click"), (2, "login")]
    assert cli.main(args + ["--output", f"{root}/curated/v2", "--run-date", "2026-03-02"], spark) == 1
    assert not os.path.exists(f"{root}/curated/v2/curated")
    assert os.path.exists(f"{root}/refined/2026-03-02")
    # A batch in which no event has a required column is refused before it is refined.
    assert cli.main(args + ["--output", f"{root}/curated/v3", "--run-date", "2026-03-03"], spark) == 1
    assert not os.path.exists(f"{root}/refined/2026-03-03")
    assert [r["event_type"] for r in spark.read.parquet(target).collect()] == ["stale"]


def test_customers_daily_guard_failure_exits_1(spark, tmp_path):
    root = str(tmp_path)
    target = f"{root}/curated/v0"
    spark.createDataFrame([("C1", "a", None, "US", None)],
                          "customer_id string, name string, email string, country string, updated_at timestamp") \
        .write.parquet(target)
    write_lines(f"{root}/raw/2026-03-01/a.jsonl", [{"customer_id": "  ", "name": "x", "seq": 1}])
    write_lines(f"{root}/raw/2026-03-02/a.jsonl", [{"customer_id": " C2 ", "name": "y", "seq": 2}])
    base = ["customers-daily", "--raw-root", f"{root}/raw", "--refined-root", f"{root}/refined",
            "--staging", f"{root}/staging", "--target", target]
    assert cli.main(base + ["--output", f"{root}/out1", "--run-date", "2026-03-01"], spark) == 1
    assert cli.main(base + ["--output", f"{root}/out2", "--run-date", "2026-03-02"], spark) == 0
    got = sorted((r["customer_id"], r["country"]) for r in spark.read.parquet(f"{root}/out2/curated").collect())
    assert got == [("C1", "US"), ("C2", None)]


def test_events_backfill_skips_failing_dates(spark, tmp_path, capsys):
    root = str(tmp_path)
    target = f"{root}/curated/v0"
    spark.createDataFrame([(1, 10, "stale", None)],
                          "event_id long, customer_id long, event_type string, event_timestamp timestamp") \
        .write.parquet(target)
    write_lines(f"{root}/raw/2026-03-01/a.jsonl", [
        {"event_id": 1, "customer_id": 10, "event_type": "click", "event_timestamp": "2026-03-01 10:00:00"}])
    write_lines(f"{root}/raw/2026-03-02/a.jsonl", [
        {"event_id": 2, "customer_id": 11, "event_timestamp": "2026-03-02 10:00:00"}])
    write_lines(f"{root}/raw/2026-03-03/a.jsonl", [
        {"event_id": 1, "customer_id": 10, "event_type": "logout", "event_timestamp": "2026-03-03 10:00:00"}])
    args = ["events-backfill", "--raw-root", f"{root}/raw", "--target", target, "--output", f"{root}/bf",
            "--start", "2026-03-01", "--end", "2026-03-03"]
    assert cli.main(args, spark) == 0
    out = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert out["failed_dates"] == ["2026-03-02"]
    got = sorted((r["event_id"], r["event_type"]) for r in spark.read.parquet(f"{root}/bf/curated").collect())
    assert got == [(1, "logout")]


def test_events_incremental_resumes(spark, tmp_path, capsys):
    root = str(tmp_path)
    target = f"{root}/curated/v0"
    spark.createDataFrame([(1, 10, "stale", None)],
                          "event_id long, customer_id long, event_type string, event_timestamp timestamp") \
        .write.parquet(target)

    def complete(day, rows, mtime):
        write_lines(f"{root}/raw/{day}/a.jsonl", rows)
        write_lines(f"{root}/markers/{day}.json", [{"folder": f"{root}/raw/{day}", "batch_date": day,
                                                   "marker_at": f"{day}T05:00:00+00:00"}])
        os.utime(f"{root}/markers/{day}.json", (mtime, mtime))

    args = ["events-incremental", "--raw-root", f"{root}/raw", "--markers", f"{root}/markers",
            "--target", target, "--state", f"{root}/state", "--as-of", "2026-03-29 00:00:00"]
    complete("2026-03-01", [{"event_id": 1, "customer_id": 10, "event_type": "click",
                             "event_timestamp": "2026-03-01 10:00:00"}], 1000)
    assert cli.main(args, spark) == 0
    complete("2026-03-02", [{"event_id": 2, "customer_id": 11, "event_type": "login",
                             "event_timestamp": "2026-03-02 10:00:00"}], 2000)
    assert cli.main(args, spark) == 0
    assert cli.main(args, spark) == 0
    out = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert out["micro_batches"] == 0
    from curato.streaming.incremental import VersionedTable
    table = VersionedTable(spark, f"{root}/state/curated", spark.read.parquet(target)).current()
    assert sorted((r["event_id"], r["event_type"]) for r in table.collect()) == [(1, "click"), (2, "login")]


def test_customers_backfill_applies_dates_in_order(spark, tmp_path, capsys):
    root = str(tmp_path)
    target = f"{root}/curated/v0"
    spark.createDataFrame([("C1", "a", None, "US", None)],
                          "customer_id string, name string, email string, country string, updated_at timestamp") \
        .write.parquet(target)
    write_lines(f"{root}/raw/2026-03-01/a.jsonl", [
        {"customer_id": " C1 ", "name": "first", "updated_at": "2026-03-01T00:00:00Z", "seq": 1},
        {"customer_id": "C2", "name": "new", "seq": 2}])
    write_lines(f"{root}/raw/2026-03-03/a.jsonl", [
        {"customer_id": "C1", "name": "older but later", "updated_at": "2025-01-01T00:00:00Z", "seq": 3}])
    args = ["customers-backfill", "--raw-root", f"{root}/raw", "--target", target, "--output", f"{root}/bf",
            "--start", "2026-03-01", "--end", "2026-03-03"]
    assert cli.main(args, spark) == 0
    out = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert out["failed_dates"] == ["2026-03-02"]
    got = {r["customer_id"]: (r["name"], r["country"]) for r in spark.read.parquet(f"{root}/bf/curated").collect()}
    assert got == {"C1": ("older but later", "US"), "C2": ("new", None)}


EVENTS = "event_id long, customer_id long, event_type string, event_timestamp timestamp"
CUSTOMERS = "customer_id string, name string, email string, country string, updated_at timestamp"


def event(i, kind, at="2026-03-01 10:00:00"):
    return {"event_id": i, "customer_id": 1, "event_type": kind, "event_timestamp": at}


def last_line(capsys):
    return json.loads(capsys.readouterr().out.strip().splitlines()[-1])


def test_quarantined_run_publishes_the_rest_two_days_in_a_row(spark, tmp_path, capsys):
    root = str(tmp_path)
    spark.createDataFrame([(1, 1, "old", None)], EVENTS).write.parquet(f"{root}/v0/curated")
    write_lines(f"{root}/raw/2026-03-01/a.jsonl", [event(1, "click"), event(2, None), event(3, "x", "2099-01-01 00:00:00")])
    write_lines(f"{root}/raw/2026-03-02/a.jsonl", [event(2, "login"), event(4, None)])
    for n in (1, 2):
        args = ["events-daily", "--raw-root", f"{root}/raw", "--refined-root", f"{root}/refined", "--target", f"{root}/v{n - 1}/curated",
                "--output", f"{root}/v{n}", "--run-date", f"2026-03-0{n}"]
        assert cli.main(args, spark) == 1 and not os.path.exists(f"{root}/v{n}/curated")
        assert cli.main([*args, "--quarantine"], spark) == 0
        assert last_line(capsys)["quarantined_rows"] == 3 - n
    assert sorted((r.event_id, r.event_type) for r in spark.read.parquet(f"{root}/v2/curated").collect()) == [(1, "click"), (2, "login")]


def test_basic_customer_run_merges_name_and_email_only(spark, tmp_path):
    root = str(tmp_path)
    spark.createDataFrame([("C1", "a", "a@x", "US", None), ("C3", "c", "c@x", "FR", None)], CUSTOMERS).write.parquet(f"{root}/v0/curated")
    whole = {"email": None, "country": "DE", "updated_at": "2026-03-01T00:00:00Z"}
    write_lines(f"{root}/raw/2026-03-01/a.jsonl", [
        {"customer_id": "C1", "name": "new", **whole}, {"customer_id": "C1", "name": "older", **whole, "updated_at": "2025-03-01T00:00:00Z"},
        {"customer_id": " C1", "name": "untrimmed", **whole}, {"customer_id": None, "name": "no key", **whole, "email": "e"}])
    write_lines(f"{root}/raw/2026-03-02/a.jsonl", [{"customer_id": "C2", "name": "second", **whole, "email": "s@x"}])
    write_lines(f"{root}/raw/2026-03-03/a.jsonl", [{"customer_id": "C2", "name": "no other column"}])

    def run(n):
        return cli.main(["customers-basic-daily", "--raw-root", f"{root}/raw", "--refined-root", f"{root}/refined", "--target",
                         f"{root}/v{n - 1}/curated", "--output", f"{root}/v{n}", "--run-date", f"2026-03-0{n}"], spark)

    assert [run(1), run(2), run(3)] == [0, 0, 1]
    assert not os.path.exists(f"{root}/refined/2026-03-03") and os.path.exists(f"{root}/refined/2026-03-01/country=DE")
    assert {tuple(r) for r in spark.read.parquet(f"{root}/v2/curated").collect()} == {
        ("C1", "new", None, "US", None), (" C1", "untrimmed", None, None, None), ("C2", "second", "s@x", None, None), ("C3", "c", "c@x", "FR", None)}


def test_whole_days_publish_all_sources_and_survive_a_failing_one(spark, tmp_path, capsys):
    root = str(tmp_path)
    spark.createDataFrame([(1, 1, "old", None)], EVENTS).write.parquet(f"{root}/events0")
    spark.createDataFrame([("C1", "a", None, "US", None)], CUSTOMERS).write.parquet(f"{root}/customers0")
    for day in ("2026-03-01", "2026-03-02"):
        write_lines(f"{root}/raw/customers/{day}/a.jsonl", [{"customer_id": " C1 ", "name": day, "seq": 1}, {"customer_id": f"C{day}", "seq": 2}])
        write_lines(f"{root}/raw/partner/{day}/a.jsonl", [event(7, f"partner {day}"), event(8, None), {"event_id": None}])
    write_lines(f"{root}/raw/events/2026-03-01/a.jsonl", [event(1, "click"), event(1, "click"), event(7, "main"), event(9, None)])

    def run(day, customers, events, *more):
        code = cli.main(["all-daily", "--raw-root", f"{root}/raw", "--refined-root", f"{root}/refined", "--staging", f"{root}/staging",
                         "--customer-target", customers, "--event-target", events, "--output", f"{root}/out/{day}", "--run-date", day, *more], spark)
        out = last_line(capsys)
        return code, {s["source"]: s for s in out.get("sources") or json.loads(out["error"])}

    code, first = run("2026-03-01", f"{root}/customers0", f"{root}/events0")
    figures = ("input_rows", "refined_rows", "quarantined_rows", "inserted", "updated", "curated_rows")
    assert code == 0 and {k: tuple(s[f] for f in figures) for k, s in first.items()} == {
        "customers": (2, 2, 0, 1, 1, 2), "events": (4, 3, 1, 1, 1, 2), "partner": (3, 2, 1, 0, 1, 2)}
    # The second day has no folder of main events; the other sources are published all the same.
    code, second = run("2026-03-02", first["customers"]["path"], first["partner"]["path"])
    assert code == 1 and {k: s["published"] for k, s in second.items()} == {"customers": True, "events": False, "partner": True}
    assert second["events"]["error"] and second["events"]["curated_rows"] == 2
    assert {(r.event_id, r.event_type) for r in spark.read.parquet(second["partner"]["path"]).collect()} == {(1, "click"), (7, "partner 2026-03-02")}
    assert {r.customer_id for r in spark.read.parquet(second["customers"]["path"]).collect()} == {"C1", "C2026-03-01", "C2026-03-02"}
    assert os.path.exists(f"{root}/refined/customers/2026-03-02")
    code, chosen = run("2026-03-02", f"{root}/customers0", f"{root}/events0", "--sources", "customers")
    assert code == 0 and list(chosen) == ["customers"]
