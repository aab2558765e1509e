"""Physical properties the jobs promise: broadcasts, pruning, spreading and file layout."""

import datetime as dt

from pyspark.sql import functions as F

from curato.functions.text import customer_key_from_number
from curato.operators.dedup import deal_out
from curato.operators.joins import salted_sides
from curato.plans import customer_queries as cq
from curato.plans import customers
from curato.plans import event_queries as eq
from curato.plans import join_queries as jq
from curato.sources import sinks


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_type_join_broadcasts_and_keeps_events_in_place(spark, sf001):
    plan = plan_of(jq.events_with_type_broadcast_query(spark, sf001))
    assert "BroadcastHashJoin" in plan
    assert "Exchange hashpartitioning" not in plan and "RoundRobin" not in plan


def test_upsert_broadcasts_by_the_size_of_rows_not_of_files(spark, tmp_path, monkeypatch):
    merged = []
    monkeypatch.setattr(customers, "_write_merged", lambda spark, df, path: merged.append(df))
    target = spark.createDataFrame([], "customer_id string, name string, email string, country string, updated_at timestamp")
    for width in (10, 50_000):  # the long names take 75 MB as rows, but little on disk
        feed = spark.range(1500).select(
            F.concat(F.lit("C"), "id").alias("customer_id"), F.repeat(F.lit("x"), F.lit(width)).alias("name"),
            F.lit("a@b.c").alias("email"), F.lit("DE").alias("country"), F.lit(dt.datetime(2026, 3, 1)).alias("updated_at"),
            F.lit(dt.date(2026, 3, 1)).alias("ingestion_date"), F.col("id").alias("seq"))
        customers.backfill_customers(spark, feed, target, f"{tmp_path}/{width}", [dt.date(2026, 3, 1)], F.current_timestamp())
    assert ["ResolvedHint (strategy=broadcast)" in df._jdf.queryExecution().analyzed().toString() for df in merged] == [True, False]


def test_hot_customer_is_spread_over_n_salts(spark, sf001):
    events = spark.read.parquet(f"{sf001}/event_feed.parquet").filter("customer_id IS NOT NULL")
    customers = cq.current_customers(spark, sf001).select(F.col("customer_id").alias("k"), "country")
    big, rep = salted_sides(events, customers, customer_key_from_number("customer_id"), F.col("k"), 32)
    hot = big.filter("customer_id = 1")
    assert hot.select("_salt_l").distinct().count() == 32
    assert rep.filter("k = 'C1'").count() == 32
    from curato.operators.joins import hot_keys
    hot_set = [r[0] for r in hot_keys(events, customer_key_from_number("customer_id"), 1 / 128).collect()]
    assert "C1" in hot_set
    cold = big.filter(~F.col("_jk").isin(hot_set)).select("_salt_l").distinct().collect()
    assert [r[0] for r in cold] == [0]


def test_filter_on_day_reads_one_folder(spark, sf001):
    df = cq.curated_customers_by_day_query(spark, sf001)
    day = df.filter("updated_date IS NOT NULL").select("updated_date").first()[0]
    one = df.filter(F.col("updated_date") == F.lit(day))
    plan = plan_of(one)
    assert "PartitionFilters: [isnotnull(updated_date" in plan
    assert f"(updated_date#" in plan and f"= {day})" in plan
    paths = {r[0].rsplit("/", 2)[1] for r in one.select(F.col("_metadata.file_path")).collect()}
    assert paths == {f"updated_date={day}"}


def test_compaction_leaves_at_most_four_files_per_date(spark, sf001):
    df = eq.compact_event_files_query(spark, sf001)
    folders = {}
    for f in df.inputFiles():
        folders.setdefault(f.rsplit("/", 1)[0], []).append(f)
    assert len(folders) == 28
    assert max(len(v) for v in folders.values()) <= 4


def test_clustered_layout_orders_each_file(spark, sf001):
    import pyarrow.parquet as pq
    df = cq.curated_customers_clustered_query(spark, sf001)
    for f in df.inputFiles()[:50]:
        rows = pq.read_table(f.replace("file:", "")).to_pylist()
        keys = [(r["customer_id"].encode(), r["country"] is not None, (r["country"] or "").encode()) for r in rows]
        assert keys == sorted(keys)


def test_sorted_events_files_read_in_order(spark, sf001):
    import pyarrow.parquet as pq
    df = eq.sort_curated_events_query(spark, sf001)
    positions = []
    for f in sorted(df.inputFiles()):
        positions += pq.read_table(f.replace("file:", ""), columns=["position"]).column(0).to_pylist()
    assert positions == list(range(1, len(positions) + 1))
    assert sinks.count_files(spark, f.rsplit("/", 1)[0]) >= 1


def test_staging_date_selection_prunes_partitions(spark, sf001, tmp_path):
    from curato.plans import customers as cu
    from curato.plans.common import date_range
    feed = spark.read.parquet(f"{sf001}/customer_feed.parquet")
    staging = cu.load_staging_dates(spark, feed, date_range("2026-03-01", "2026-03-05"), str(tmp_path / "stg"),
                                    F.current_timestamp())
    one = staging.filter(F.col("ingestion_date") == F.lit("2026-03-03").cast("date"))
    plan = plan_of(one)
    assert "PartitionFilters: [isnotnull(ingestion_date" in plan
    assert {r[0] for r in one.select("ingestion_date").distinct().collect()} == {dt.date(2026, 3, 3)}


def combined_after_dealing_out(df) -> bool:
    """Whether the scanned rows are dealt out before the first aggregate or sort holds them."""
    below = plan_of(df).rsplit("Aggregate(", 1)[1]
    return "REPARTITION_BY_COL" in below


def test_distinct_rows_are_not_held_by_scan_tasks(spark, sf001):
    assert combined_after_dealing_out(eq.distinct_event_rows_query(spark, sf001))


def test_events_of_all_batches_are_not_held_by_scan_tasks(spark, sf001):
    assert combined_after_dealing_out(eq.dedup_events_by_id_query(spark, sf001))


def test_copies_of_one_row_are_dealt_to_many_partitions(spark):
    copies = spark.range(0, 4000, 1, 8).select(F.lit(1).alias("id"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        parts = deal_out(copies, ["id"]).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(parts) > 1 and sum(p["count"] for p in parts) == 4000
