"""Counts refreshed after each publish equal a full recount."""

import datetime as dt
import random

from pyspark.sql import functions as F

from curato.plans import count_upkeep as up

SCHEMA = "event_id long, event_type string, event_timestamp timestamp, batch_date date"


def test_refreshing_after_each_publish_equals_recounting(spark):
    rng = random.Random(3)
    curated = {i: (rng.choice("ab"), None) for i in range(30)}

    def frame(events, day=None):
        return spark.createDataFrame([(i, kind, at, day) for i, (kind, at) in events.items()], SCHEMA)

    def counts(report):
        return {(r.event_date, r.event_type): (r.events, r.last_change) for r in report.collect()}

    report = up.first_counts(frame(curated))
    for n in range(1, 5):
        day = dt.date(2026, 3, n)
        batch = {rng.randrange(60): (rng.choice("abc"), rng.choice([None, dt.datetime(2026, 3, rng.randrange(1, 4), 23)])) for _ in range(25)}
        before = counts(up.first_counts(frame(curated)))
        for again in range(2):  # running a date again changes nothing
            states = up.event_states(frame(curated)).unionByName(up.event_states(frame(batch, day), "batch_date"))
            rows = up.refreshed_counts(report, up.count_changes(states)).collect()
            report = spark.createDataFrame(rows, report.schema)
            curated |= batch
            found = counts(report)
            recount = counts(up.first_counts(frame(curated)))
            assert {k: v[0] for k, v in found.items()} == {k: v[0] for k, v in recount.items()}
            for group, (events, changed) in found.items():
                assert (changed == day) == (before.get(group, (0,))[0] != events)


def test_counts_of_nothing(spark):
    none = spark.createDataFrame([], SCHEMA)
    changes = up.count_changes(up.event_states(none, "batch_date"))
    assert up.refreshed_counts(up.first_counts(none), changes).count() == 0
    assert up.batch_versions(none.withColumn("customer_id", F.lit(1)).withColumn("event_timestamp", F.lit(""))).count() == 0
