"""Upkeep of stored tables: small files are merged, full ones stay, and filters on clustered columns skip files."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from curato.functions.time import utc_date
from curato.sources import upkeep

TARGET = 20_000


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """Two days and rows without a day, written in nine small publishes and a large one."""
    path = str(tmp_path_factory.mktemp("table") / "events")
    start = F.lit(dt.datetime(2026, 3, 1))
    rows = spark.range(40_000).select(
        F.col("id").alias("event_id"),
        F.when(F.col("id") % 3 == 0, 1).otherwise(F.pmod(F.xxhash64("id"), F.lit(5000))).alias("customer_id"),
        F.when(F.col("id") % 50 > 0, start + F.make_dt_interval(secs=F.pmod(F.xxhash64("id", F.lit(1)), F.lit(172_800)))).alias("event_timestamp"))
    dayed = rows.withColumn("event_date", utc_date("event_timestamp"))
    dayed.where("event_id < 20000").coalesce(1).write.partitionBy("event_date").parquet(path)
    for n in range(1, 10):
        dayed.where(f"event_id >= 20000 and event_id % 9 = {n - 1}").coalesce(1).write.mode("append").partitionBy("event_date").parquet(path)
    return path, rows


def test_small_files_are_merged_and_full_ones_stay(spark, stored, tmp_path):
    path, rows = stored
    args = (spark, path, str(tmp_path), rows.schema, "event_date", ("customer_id", "event_timestamp"), TARGET)
    old = {r.path: r.bytes for r in upkeep.table_files(spark, path, str(tmp_path), "event_date").collect()}
    report = {r.folder: r for r in upkeep.merge_small_files(*args).collect()}
    files = upkeep.table_files(spark, path, str(tmp_path), "event_date")
    live = [r for r in files.collect() if r.live]
    assert {p for p, size in old.items() if 2 * size >= TARGET} <= {r.path for r in live}
    assert len(report) == 3
    for folder, r in report.items():
        own = [f.bytes for f in live if f.folder == folder]
        assert (r.files_before, r.files_after, r.bytes_after) == (10, len(own), sum(own))
        assert sum(2 * b < TARGET for b in own) <= 1
    back = upkeep.read_files(spark, files, rows.schema, "event_date")
    expected = rows.withColumn("event_date", utc_date("event_timestamp"))
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0
    # Again, nothing is left to do; a later publish joins the table.
    names = sorted(r.path for r in live)
    upkeep.merge_small_files(*args)
    assert sorted(r.path for r in upkeep.table_files(spark, path, str(tmp_path), "event_date").where("live").collect()) == names


def test_filters_on_either_column_skip_new_files(spark, stored, tmp_path):
    path, rows = stored
    upkeep.merge_small_files(spark, path, str(tmp_path), rows.schema, "event_date", ("customer_id", "event_timestamp"), 10**9)
    whole = upkeep.read_files(spark, upkeep.table_files(spark, path, str(tmp_path), "event_date"), rows.schema, "event_date")
    place = upkeep.curve_position(whole, ("customer_id", "event_timestamp"))
    # Sixteen equal pieces of the curve, as sixteen files would hold them.
    pieces = whole.where("customer_id > 1").select("*", F.ntile(16).over(upkeep.Window.orderBy(place)).alias("piece"))
    spans = pieces.groupBy("piece").agg(*[f(F.col(c).cast("double")).alias(f"{c}_{n}") for c in ("customer_id", "event_timestamp")
                                         for n, f in (("low", F.min), ("high", F.max))]).collect()
    noon = dt.datetime(2026, 3, 1, 12, tzinfo=dt.timezone.utc).timestamp()
    for column, values in (("customer_id", range(500, 5000, 500)), ("event_timestamp", [noon + 7200 * i for i in range(12)])):
        read = [sum(r[f"{column}_low"] is not None and r[f"{column}_low"] <= v <= r[f"{column}_high"] for r in spans) for v in values]
        assert min(read) > 0 and sum(read) / len(read) <= 8


def test_a_stopped_run_changes_nothing(spark, stored, tmp_path, monkeypatch):
    path, rows = stored
    before = upkeep.table_files(spark, path, str(tmp_path), "event_date").orderBy("path").collect()

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(upkeep, "_stored_files", lambda *a, real=upkeep._stored_files: stop() if "merged" in a[1] else real(*a))
        with pytest.raises(RuntimeError):
            upkeep.merge_small_files(spark, path, str(tmp_path), rows.schema, "event_date", ("customer_id",), TARGET)
    assert upkeep.table_files(spark, path, str(tmp_path), "event_date").orderBy("path").collect() == before


def test_upkeep_of_nothing(spark, tmp_path):
    schema = "event_id long, customer_id long"
    from pyspark.sql.types import _parse_datatype_string
    report = upkeep.merge_small_files(spark, str(tmp_path / "none"), str(tmp_path / "state"), _parse_datatype_string(schema),
                                      "event_date", ("customer_id",), TARGET)
    assert report.count() == 0
