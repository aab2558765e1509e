"""Operator behaviour on small hand-built inputs, including NULLs, blanks, ties and copies."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from curato.functions.text import customer_key_from_number, strip_spaces
from curato.functions.time import parse_event_time, timestamp_literal, utc_date
from curato.operators import profile, quality
from curato.operators.clean import clean_customers, filter_not_null
from curato.operators.dedup import dedup_by_key, latest_per_key
from curato.operators.joins import join_salted
from curato.operators.merge import MergeSpec, SourceKeyError, merge_change_counts, require_unique_keys, upsert
from curato.operators.quarantine import quarantine_split
from curato.operators.validate import MissingColumnsError, require_columns, schema_problems
from curato.schemas import RAW_CUSTOMER

UTC = dt.timezone.utc


def ts(s):
    return dt.datetime.fromisoformat(s)


def test_require_columns_lists_missing_sorted(spark):
    df = spark.createDataFrame([(1, "x")], "customer_id long, event_timestamp string")
    with pytest.raises(MissingColumnsError) as err:
        require_columns(df, ["event_type", "event_id", "customer_id"])
    assert err.value.missing == ["event_id", "event_type"]


def test_require_columns_is_case_sensitive(spark):
    df = spark.createDataFrame([(1,)], "Event_ID long")
    with pytest.raises(MissingColumnsError):
        require_columns(df, ["event_id"])


def test_strip_spaces_keeps_tabs_and_no_break_spaces(spark):
    df = spark.createDataFrame([("  a  ",), ("\tb\t",), (" c ",), (None,)], "s string")
    out = [r[0] for r in df.select(strip_spaces("s")).collect()]
    assert out == ["a", "\tb\t", " c ", None]


def test_clean_customers_sample_row_and_blank_keys(spark):
    rows = [(" C001 ", " John ", "JOHN@EXAMPLE.COM ", "us", None),
            ("  ", "a", None, None, None), ("", "b", None, None, None), (None, "c", None, None, None),
            ("\t", "d", None, None, None), ("c7", "e", None, " gb ", None)]
    df = spark.createDataFrame(rows, RAW_CUSTOMER)
    out = {r["customer_id"]: r for r in clean_customers(df).collect()}
    assert set(out) == {"C001", "\t", "c7"}
    assert (out["C001"]["name"], out["C001"]["email"], out["C001"]["country"]) == ("John", "john@example.com", "US")
    assert out["c7"]["country"] == "GB"
    twice = clean_customers(clean_customers(df)).collect()
    assert sorted(map(tuple, twice), key=str) == sorted(map(tuple, clean_customers(df).collect()), key=str)


def test_parse_event_time_formats_and_offsets(spark):
    vals = ["2024-01-01T23:30:00-05:00", "2026-03-28 23:55:38", "2026-03-11T01:59:03.948Z",
            "2026-03-01T15:27:37+01:00", "", "nope", "2026-02-30 10:00:00", "2026-03-01", None,
            "2026-03-01 10:00:00 UTC", "2026-03-01T10:00:00Z\n", " 2026-03-01 10:00:00"]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    out = df.select(parse_event_time("s").alias("t")).select("t", utc_date("t").alias("d")).collect()
    assert out[0]["d"] == dt.date(2024, 1, 2)
    assert out[1]["t"] == ts("2026-03-28 23:55:38")
    assert out[2]["t"] == ts("2026-03-11 01:59:03.948000")
    assert out[3]["t"] == ts("2026-03-01 14:27:37")
    assert all(r["t"] is None and r["d"] is None for r in out[4:])


def test_utc_date_ignores_session_zone(spark):
    df = spark.createDataFrame([("2026-03-01T23:30:00Z",)], "s string")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        d = df.select(utc_date(parse_event_time("s"))).collect()[0][0]
        t = df.select(parse_event_time(F.lit("2026-03-01 23:30:00")).alias("t"))
        micros = t.select(F.unix_micros("t")).collect()[0][0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert d == dt.date(2026, 3, 1)
    assert micros == int(dt.datetime(2026, 3, 1, 23, 30, tzinfo=UTC).timestamp() * 1e6)


def test_customer_key_from_number(spark):
    df = spark.createDataFrame([(7,), (-1,), (None,)], "n long")
    assert [r[0] for r in df.select(customer_key_from_number("n")).collect()] == ["C7", "C-1", None]


def test_filter_not_null_keeps_empty_strings(spark):
    df = spark.createDataFrame([(1, ""), (2, None)], "a long, b string")
    assert [r[0] for r in filter_not_null(df, ["a", "b"]).collect()] == [1]


def test_dedup_keeps_one_whole_row(spark):
    df = spark.createDataFrame([(1, "a", 1.0), (1, "b", 2.0), (2, "c", 3.0)], "id long, t string, v double")
    out = dedup_by_key(df, ["id"]).collect()
    assert sorted(r["id"] for r in out) == [1, 2]
    assert {(r["t"], r["v"]) for r in out if r["id"] == 1} <= {("a", 1.0), ("b", 2.0)}


def test_latest_per_key_null_ranks_last_and_tiebreak(spark):
    rows = [("k1", None, 5), ("k1", ts("2024-01-01 00:00:00"), 1),
            ("k2", None, 1), ("k2", None, 2),
            ("k3", ts("2024-01-01 00:00:00"), 1), ("k3", ts("2024-01-01 00:00:00"), 2)]
    df = spark.createDataFrame(rows, "k string, u timestamp, seq long")
    out = {r["k"]: r for r in latest_per_key(df, ["k"], "u", ["seq"]).collect()}
    assert out["k1"]["seq"] == 1
    assert out["k2"]["seq"] == 2
    assert out["k3"]["seq"] == 2


def test_latest_per_key_plan_limits_before_shuffle(spark):
    df = spark.range(100).select((F.col("id") % 3).alias("k"), F.col("id").alias("v"))
    plan = latest_per_key(df, ["k"], "v")._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


EVENT_SPEC = MergeSpec(key="id", columns=("id", "a", "b"), update_cols=("a", "b"), insert_cols=("a", "b"))


@pytest.mark.parametrize("broadcast_rows", [None, 10])
def test_upsert_overwrites_with_nulls_inserts_and_keeps(spark, broadcast_rows):
    target = spark.createDataFrame([(1, "t1", "x"), (2, "t2", "y")], "id long, a string, b string")
    source = spark.createDataFrame([(2, None, "s2"), (3, "s3", None)], "id long, a string, b string")
    out = upsert(target, source, EVENT_SPEC, source_rows=broadcast_rows)
    got = sorted(tuple(r) for r in out.collect())
    assert got == [(1, "t1", "x"), (2, None, "s2"), (3, "s3", None)]
    again = upsert(out, source, EVENT_SPEC, source_rows=broadcast_rows)
    assert sorted(tuple(r) for r in again.collect()) == got


def test_upsert_partial_columns_and_newer_rule(spark):
    spec = MergeSpec(key="k", columns=("k", "name", "country", "u"), update_cols=("name", "u"),
                     insert_cols=("name", "u"), newer_col="u")
    target = spark.createDataFrame(
        [("a", "old", "US", ts("2026-01-01 00:00:00")), ("b", "old", "FR", None), ("c", "old", "DE", ts("2026-05-01 00:00:00"))],
        "k string, name string, country string, u timestamp")
    source = spark.createDataFrame(
        [("a", "new", "XX", ts("2026-02-01 00:00:00")), ("b", "new", "XX", ts("2026-02-01 00:00:00")),
         ("c", "new", "XX", ts("2026-02-01 00:00:00")), ("d", "new", "XX", ts("2026-02-01 00:00:00"))],
        "k string, name string, country string, u timestamp")
    for rows in (None, 100):
        got = {r["k"]: (r["name"], r["country"]) for r in upsert(target, source, spec, source_rows=rows).collect()}
        assert got == {"a": ("new", "US"), "b": ("new", "FR"), "c": ("old", "DE"), "d": ("new", None)}


def test_upsert_broadcast_plan_does_not_shuffle_target(spark):
    target = spark.range(1000).select(F.col("id"), F.lit("t").alias("a"), F.lit("t").alias("b"))
    source = spark.createDataFrame([(5, "s", "s")], "id long, a string, b string")
    plan = upsert(target, source, EVENT_SPEC, source_rows=1)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_require_unique_keys_rejects_null_and_repeats(spark):
    with pytest.raises(SourceKeyError):
        require_unique_keys(spark.createDataFrame([(1,), (1,)], "id long"), "id")
    with pytest.raises(SourceKeyError):
        require_unique_keys(spark.createDataFrame([(1,), (None,)], "id long"), "id")
    assert require_unique_keys(spark.createDataFrame([(1,), (2,)], "id long"), "id")["rows"] == 2


def test_merge_change_counts(spark):
    target = spark.createDataFrame([(1,), (2,), (3,)], "id long")
    source = spark.createDataFrame([(3,), (4,), (4,)], "id long")
    r = merge_change_counts(target, source, "id").collect()[0]
    assert (r["inserted"], r["updated"], r["untouched"], r["result_rows"]) == (1, 1, 2, 4)


def _report(df):
    return {r["check"]: (r["observed"], r["passed"]) for r in df.collect()}


def test_event_gate_on_empty_batch_fails_row_count_only(spark):
    empty = spark.createDataFrame([], "event_id long, customer_id long, event_type string, event_timestamp timestamp")
    rep = _report(quality.event_gate_report(empty, timestamp_literal("2024-01-30 00:00:00")))
    assert rep["row_count"] == (0, False)
    assert all(rep[c][1] for c in ("null_customer_id", "duplicate_event_id", "future_event", "null_event_type"))
    assert rep["gate"] == (1, False)


def test_event_gate_counts(spark):
    as_of = "2024-01-30 00:00:00"
    rows = [(1, 10, "a", ts(as_of)), (1, 10, "a", ts("2024-02-01 00:00:00")), (1, None, None, None),
            (None, 1, "b", None), (None, 1, "b", None), (2, 3, "c", None)]
    df = spark.createDataFrame(rows, "event_id long, customer_id long, event_type string, event_timestamp timestamp")
    rep = _report(quality.event_gate_report(df, timestamp_literal(as_of)))
    assert rep["row_count"] == (6, True)
    assert rep["null_customer_id"] == (1, False)
    assert rep["duplicate_event_id"] == (2, False)
    assert rep["future_event"] == (1, False)
    assert rep["null_event_type"] == (1, False)
    assert rep["gate"] == (4, False)


def test_quarantine_split_partitions_every_row(spark):
    df = spark.createDataFrame([(1, "a"), (None, "b"), (3, None), (None, None)], "id long, t string")
    rules = {"missing_t": F.col("t").isNull(), "missing_id": F.col("id").isNull()}
    valid, bad = quarantine_split(df, rules)
    assert valid.count() + bad.count() == df.count()
    got = {tuple(r["failed_rules"]) for r in bad.collect()}
    assert got == {("missing_id",), ("missing_t",), ("missing_id", "missing_t")}


def test_salted_join_equals_plain_join(spark):
    big = spark.createDataFrame([(1, i) for i in range(200)] + [(2, 0), (3, 1), (None, 5), (1, 0)],
                                "k long, v long")
    small = spark.createDataFrame([(1, "one"), (2, "two"), (4, "four")], "k2 long, name string")
    plain = big.join(small, big["k"] == small["k2"]).select("k", "v", "name")
    salted = join_salted(big, small, F.col("k"), F.col("k2"), 8).select("k", "v", "name")
    assert sorted(map(tuple, plain.collect())) == sorted(map(tuple, salted.collect()))


def test_key_skew_topk_ties_and_null(spark):
    df = spark.createDataFrame([(None,)] * 3 + [(5,)] * 3 + [(2,)] * 3 + [(9,)], "k long")
    out = [(r["k"], r["rows"], r["rank"]) for r in profile.key_skew_topk(df, "k", 3).orderBy("rank").collect()]
    assert out == [(2, 3, 1), (5, 3, 2), (None, 3, 3)]


def test_approx_heavy_keys_reports_hot_keys(spark):
    rows = [(1,)] * 500 + [(2,)] * 100 + [(i,) for i in range(10, 410)]
    df = spark.createDataFrame(rows, "k long")
    out = {r["k"]: r["est_rows"] for r in profile.approx_heavy_keys(df, "k", 0.01).collect()}
    assert out == {1: 500, 2: 100}


def test_freshness(spark):
    df = spark.createDataFrame([(ts("2026-03-28 12:00:00"),), (ts("2027-01-01 00:00:00"),), (None,)], "t timestamp")
    r = quality.freshness(df, "t", timestamp_literal("2026-03-29 00:00:00"), 86400).collect()[0]
    assert (r["age_seconds"], r["passed"]) == (43200, True)
    empty = spark.createDataFrame([], "t timestamp")
    r = quality.freshness(empty, "t", timestamp_literal("2026-03-29 00:00:00"), 86400).collect()[0]
    assert (r["newest"], r["age_seconds"], r["passed"]) == (None, None, False)


def test_schema_problems(spark):
    from pyspark.sql import types as T
    actual = T.StructType([T.StructField("event_id", T.LongType()), T.StructField("customer_id", T.StringType())])
    expected = T.StructType([T.StructField("event_id", T.LongType()), T.StructField("customer_id", T.LongType()),
                             T.StructField("event_type", T.StringType())])
    got = {tuple(r) for r in schema_problems(spark, actual, expected).collect()}
    assert got == {("customer_id", "BIGINT", "STRING", "type"), ("event_type", "STRING", None, "missing")}


def test_single_pass_gate_matches_report_and_key_stats(spark):
    as_of = "2024-01-30 00:00:00"
    rows = [(1, 10, "a", ts(as_of)), (1, 10, "a", ts("2024-02-01 00:00:00")), (1, None, None, None),
            (None, 1, "b", None), (None, 1, "b", None), (2, 3, "c", None)]
    df = spark.createDataFrame(rows, "event_id long, customer_id long, event_type string, event_timestamp timestamp")
    report, stats = quality.event_gate_with_key_stats(df, timestamp_literal(as_of))
    assert report == quality.collect_report(quality.event_gate_report(df, timestamp_literal(as_of)))
    assert stats == {"rows": 6, "null_keys": 2, "repeated_rows": 3}
    empty = df.filter(F.lit(False))
    report, stats = quality.event_gate_with_key_stats(empty, timestamp_literal(as_of))
    assert [(r["check"], r["passed"]) for r in report][0] == ("row_count", False)
    assert stats == {"rows": 0, "null_keys": 0, "repeated_rows": 0}


def test_merge_change_counts_both_strategies(spark):
    target = spark.createDataFrame([(1,), (2,), (3,)], "id long")
    source = spark.createDataFrame([(3,), (4,), (4,), (5,)], "id long")
    for bound in (0, 100):
        r = merge_change_counts(target, source, "id", broadcast_max_rows=bound).collect()[0]
        assert (r["inserted"], r["updated"], r["untouched"], r["result_rows"]) == (2, 1, 2, 5)


@pytest.mark.parametrize("broadcast_rows", [None, 10])
def test_upsert_observes_change_counts(spark, broadcast_rows):
    from curato.operators.merge import MergeCounts
    target = spark.createDataFrame([(1, "t1", "x"), (2, "t2", "y"), (4, "t4", "z")], "id long, a string, b string")
    source = spark.createDataFrame([(2, None, "s2"), (3, "s3", None)], "id long, a string, b string")
    counts = MergeCounts()
    out = upsert(target, source, EVENT_SPEC, source_rows=broadcast_rows, counts=counts)
    out.write.format("noop").mode("overwrite").save()
    assert counts.get() == {"inserted": 1, "updated": 1, "untouched": 2, "result_rows": 4}


def test_bounded_broadcast_checks_rows_and_stored_bytes(spark):
    from curato.operators.joins import bounded_broadcast
    small = spark.range(10).withColumn("v", F.lit("x"))
    _, ok = bounded_broadcast(small, max_rows=10)
    assert ok
    _, ok = bounded_broadcast(small, max_rows=9)
    assert not ok
    wide = spark.range(2000).withColumn("v", F.repeat(F.col("id").cast("string"), 200))
    _, ok = bounded_broadcast(wide.groupBy("id").agg(F.max("v").alias("v")), max_rows=10_000, derived=True,
                              max_bytes=1024)
    assert not ok
    side, ok = bounded_broadcast(small.groupBy("id").count(), max_rows=100, derived=True)
    assert ok and side.count() == 10


def test_table_diff_counts(spark):
    from curato.operators.merge import table_diff
    old = spark.createDataFrame([(1, "a", None), (2, "b", "x"), (3, "c", "y")], "id long, a string, b string")
    new = spark.createDataFrame([(1, "a", None), (2, "b", "z"), (4, "d", None)], "id long, a string, b string")
    r = table_diff(old, new, "id", ("a", "b")).collect()[0]
    assert (r["inserted"], r["deleted"], r["changed"], r["unchanged"]) == (1, 1, 1, 1)
