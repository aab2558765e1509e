"""Queries whose exact rows are open (survivor choice, sketches), checked against their laws
or a brute-force computation on the sf0.01 tables."""

import json
import re

import pandas as pd
from pyspark.sql import functions as F

from curato.plans import customer_queries as cq
from curato.plans import event_queries as eq
from curato.plans import partner


def feed(spark, sf001):
    return spark.read.parquet(f"{sf001}/event_feed.parquet")


def test_dedup_events_by_id_keeps_whole_input_rows(spark, sf001):
    out = eq.dedup_events_by_id_query(spark, sf001)
    raw = feed(spark, sf001)
    assert out.count() == out.select("event_id").distinct().count()
    assert out.count() == raw.filter("event_id IS NOT NULL").select("event_id").distinct().count()
    assert out.subtract(raw).count() == 0


def test_latest_customer_version_has_newest_time(spark, sf001):
    any_tie = cq.latest_customer_version_query(spark, sf001)
    exact = cq.latest_customer_version_tiebreak_query(spark, sf001)
    assert any_tie.count() == exact.count() == any_tie.select("customer_id").distinct().count()
    a = any_tie.select("customer_id", "updated_at")
    b = exact.select("customer_id", "updated_at")
    assert a.exceptAll(b).count() == 0


def test_refine_events_counts(spark, sf001):
    out = eq.refine_events_query(spark, sf001)
    raw = feed(spark, sf001).filter("batch_date = DATE'2026-03-14'")
    complete = raw.filter("event_id IS NOT NULL AND customer_id IS NOT NULL AND event_timestamp IS NOT NULL")
    assert out.count() == complete.select("event_id").distinct().count()
    assert out.select("processed_at").distinct().count() == 1
    assert out.filter(F.col("event_date").isNull() != F.col("event_timestamp").isNull()).count() == 0


def test_event_gate_equals_brute_force_on_refined_batch(spark, sf001):
    from curato.functions.time import timestamp_literal
    from curato.operators.quality import event_gate_report
    refined = eq.refine_events_query(spark, sf001)
    report = {r["check"]: r["observed"] for r in
              event_gate_report(refined, timestamp_literal("2026-03-29 00:00:00")).collect()}
    pdf = refined.select("event_id", "customer_id", "event_type", "event_timestamp").toPandas()
    as_of = pd.Timestamp("2026-03-29 00:00:00")
    assert report["row_count"] == len(pdf)
    assert report["null_customer_id"] == int(pdf["customer_id"].isna().sum())
    assert report["null_event_type"] == int(pdf["event_type"].isna().sum())
    assert report["future_event"] == int((pdf["event_timestamp"] > as_of).sum())
    assert report["duplicate_event_id"] == int((pdf["event_id"].value_counts(dropna=False) > 1).sum())


def test_approx_key_skew_bounds(spark, sf001):
    raw = feed(spark, sf001)
    total = raw.count()
    exact = {r["customer_id"]: r["count"] for r in raw.groupBy("customer_id").count().collect()}
    est = {r["customer_id"]: r for r in eq.approx_customer_key_skew_query(spark, sf001).collect()}
    for key, n in exact.items():
        if n / total >= 0.01:
            assert key in est
        if n / total < 0.008:
            assert key not in est
    for key, r in est.items():
        assert abs(r["est_rows"] - exact[key]) <= 0.05 * exact[key]
        assert abs(r["est_share"] - exact[key] / total) <= 0.05 * exact[key] / total


def test_approx_distinct_within_five_percent(spark, sf001):
    exact = {r["batch_date"]: (r["rows"], r["d"]) for r in feed(spark, sf001).groupBy("batch_date").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("event_id").alias("d")).collect()}
    for r in eq.approx_distinct_events_per_batch_query(spark, sf001).collect():
        rows, d = exact[r["batch_date"]]
        assert r["rows"] == rows
        assert abs(r["est_distinct_ids"] - d) <= 0.05 * d


def test_lag_quantile_ranks(spark, sf001):
    from curato.functions.time import parse_event_time
    df = feed(spark, sf001).withColumn("_ts", parse_event_time("event_timestamp")).filter("_ts IS NOT NULL")
    lag = (F.unix_micros(F.to_timestamp(F.date_add("batch_date", 1))) - F.unix_micros("_ts"))
    lags = df.select("batch_date", F.when(lag >= 0, F.floor(lag / 1e6)).otherwise(F.ceil(lag / 1e6))
                     .cast("long").alias("lag")).toPandas()
    for r in eq.approx_event_lag_quantiles_query(spark, sf001).collect():
        values = sorted(lags.loc[lags["batch_date"] == r["batch_date"], "lag"])
        n = len(values)
        assert r["n"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert got in values
            lo = values.index(got) + 1
            hi = n - values[::-1].index(got)
            assert lo - 0.01 * n <= q * n + 1 and hi + 0.01 * n >= q * n - 1


def test_repartition_by_customer(spark, sf001):
    out = eq.repartition_events_by_customer_query(spark, sf001)
    assert out.groupBy("customer_id").agg(F.count_distinct("partition_id").alias("p")).filter("p > 1").count() == 0
    assert out.filter("customer_id IS NULL").select("partition_id").distinct().count() <= 1
    raw = feed(spark, sf001)
    assert out.drop("partition_id").exceptAll(raw).count() == 0 and raw.exceptAll(out.drop("partition_id")).count() == 0
    assert out.agg(F.min("partition_id"), F.max("partition_id")).collect()[0][1] < 200


def test_merge_events_laws(spark, sf001):
    merged = eq.merge_events_query(spark, sf001)
    target = spark.read.parquet(f"{sf001}/event_target.parquet")
    source = (feed(spark, sf001).filter("batch_date = DATE'2026-03-07' AND event_id IS NOT NULL "
                                        "AND customer_id IS NOT NULL AND event_timestamp IS NOT NULL")
              .select("event_id").distinct())
    keys = target.select("event_id").union(source).distinct()
    assert merged.count() == keys.count() == merged.select("event_id").distinct().count()
    untouched = target.join(source, "event_id", "left_anti")
    assert untouched.exceptAll(merged).count() == 0


def test_quarantined_run_splits_refined_batch(spark, sf001):
    out = eq.run_events_daily_quarantined_query(spark, sf001)
    assert out.count() == out.select("event_id").distinct().count()
    assert out.filter("event_type IS NULL").join(
        spark.read.parquet(f"{sf001}/event_target.parquet").filter("event_type IS NULL"), "event_id",
        "left_anti").count() == 0


PATTERN = re.compile(r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?$")


def _usable(line):
    try:
        obj = json.loads(line)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    eid, cid, ts = obj.get("event_id"), obj.get("customer_id"), obj.get("event_timestamp")
    if not (isinstance(eid, int) and not isinstance(eid, bool)) or not -2**63 <= eid < 2**63:
        return None
    if not ((isinstance(cid, int) and not isinstance(cid, bool)) or (isinstance(cid, str) and cid.isascii()
                                                                      and cid.isdigit())):
        return None
    if isinstance(ts, bool) or not (isinstance(ts, (int, float)) or (isinstance(ts, str) and _valid_time(ts))):
        return None
    return eid


def _valid_time(text):
    if not PATTERN.match(text):
        return False
    import datetime as dt
    try:
        dt.datetime.fromisoformat(text.replace("Z", "+00:00")[:19])
    except ValueError:
        return False
    return True


def test_partner_refine_equals_python_parse(spark, sf001):
    out = partner.refine_partner_events_query(spark, sf001)
    lines = spark.read.parquet(f"{sf001}/event_lines.parquet").filter("batch_date = DATE'2026-03-14'").toPandas()
    usable = {e for e in (_usable(x) for x in lines["line"]) if e is not None}
    got = [r["event_id"] for r in out.collect()]
    assert len(got) == len(set(got))
    assert set(got) == usable


def test_backfill_preview_agrees_with_gate_and_refine(spark, sf001):
    # Compared on figures that do not depend on which version of a repeated id survives.
    preview = {r["batch_date"]: r for r in eq.event_backfill_preview_query(spark, sf001).collect()}
    gates = eq.event_quality_gate_all_dates_query(spark, sf001).collect()
    assert len(preview) == 28
    for g in gates:
        p = preview[g["batch_date"]]
        if g["check"] in ("row_count", "duplicate_event_id", "null_customer_id"):
            assert (g["check"] in p["failed_checks"]) == (not g["passed"])
        if g["check"] == "row_count":
            assert p["rows"] == g["observed"] == p["would_insert"] + p["would_update"]
        if g["check"] == "gate":
            assert p["gate_passed"] == (len(p["failed_checks"]) == 0)


def test_publish_partner_events_follows_its_gate(spark, sf001):
    from curato.functions.time import timestamp_literal
    from curato.operators.quality import collect_report, event_gate_report, gate_passed
    out = partner.publish_partner_events_query(spark, sf001)
    target = spark.read.parquet(f"{sf001}/event_target.parquet")
    refined = partner.refine_partner_events_query(spark, sf001)
    passed = gate_passed(collect_report(event_gate_report(refined, timestamp_literal("2026-03-29 00:00:00"))))
    if passed:
        keys = target.select("event_id").union(refined.select("event_id")).distinct()
        assert out.count() == keys.count() == out.select("event_id").distinct().count()
    else:
        assert out.exceptAll(target).count() == 0 and target.exceptAll(out).count() == 0


def test_merge_value_changes_partition_the_updated_keys(spark, sf001):
    out = eq.event_merge_value_changes_query(spark, sf001).collect()[0]
    summary = eq.merge_change_summary_query(spark, sf001).collect()[0]
    assert out["updated_keys"] == summary["updated"]
    assert out["changed_rows"] + out["unchanged_rows"] == out["updated_keys"]
    for c in ("changed_customer_id", "changed_event_type", "changed_event_timestamp"):
        assert 0 <= out[c] <= out["changed_rows"]
    assert max(out["changed_customer_id"], out["changed_event_type"], out["changed_event_timestamp"]) \
        <= out["changed_rows"] <= out["changed_customer_id"] + out["changed_event_type"] + out["changed_event_timestamp"]


def test_publish_diff_agrees_with_change_summary(spark, sf001):
    diff = eq.event_publish_diff_query(spark, sf001).collect()[0]
    summary = eq.merge_change_summary_query(spark, sf001).collect()[0]
    target_rows = spark.read.parquet(f"{sf001}/event_target.parquet").count()
    assert diff["deleted"] == 0
    if diff["inserted"] or diff["changed"]:
        assert diff["inserted"] == summary["inserted"]
        assert diff["changed"] + diff["unchanged"] == target_rows
        assert diff["changed"] <= summary["updated"]
    else:
        assert diff["unchanged"] == target_rows
