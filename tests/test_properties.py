"""Property tests on random small tables: upsert strategies agree and are idempotent,
quarantine splits cover the input, newest-version selection matches a Python model."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from curato.operators.dedup import latest_per_key
from curato.operators.merge import MergeSpec, upsert
from curato.operators.quarantine import quarantine_split

SPEC = MergeSpec(key="k", columns=("k", "a", "c", "u"), update_cols=("a", "u"), insert_cols=("a", "u"))
NEWER = MergeSpec(key="k", columns=("k", "a", "c", "u"), update_cols=("a", "u"), insert_cols=("a", "u"),
                  newer_col="u")
SCHEMA = "k long, a string, c string, u timestamp"

times = st.one_of(st.none(), st.integers(0, 5).map(lambda d: dt.datetime(2026, 3, 1) + dt.timedelta(days=d)))
row = st.tuples(st.integers(0, 12), st.one_of(st.none(), st.sampled_from(["x", "y", ""])),
                st.one_of(st.none(), st.sampled_from(["US", "FR"])), times)


def unique_by_key(rows):
    seen = {}
    for r in rows:
        seen.setdefault(r[0], r)
    return list(seen.values())


def model(target, source, newer):
    out = {r[0]: r for r in target}
    for k, a, c, u in source:
        if k in out:
            t = out[k]
            wins = (not newer) or (u is not None and (t[3] is None or u > t[3]))
            out[k] = (k, a, t[2], u) if wins else t
        else:
            out[k] = (k, a, None, u)
    return sorted(out.values(), key=str)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, max_size=8).map(unique_by_key), st.lists(row, max_size=8).map(unique_by_key),
       st.booleans())
def test_upsert_matches_model_in_both_strategies(spark, target_rows, source_rows, newer):
    spec = NEWER if newer else SPEC
    target = spark.createDataFrame(target_rows, SCHEMA)
    source = spark.createDataFrame(source_rows, SCHEMA)
    expected = model(target_rows, source_rows, newer)
    for rows in (None, 100):
        once = upsert(target, source, spec, source_rows=rows)
        assert sorted(map(tuple, once.collect()), key=str) == expected
        twice = upsert(once, source, spec, source_rows=rows)
        assert sorted(map(tuple, twice.collect()), key=str) == expected


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, max_size=15))
def test_quarantine_split_covers_input(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    valid, bad = quarantine_split(df, {"no_a": F.col("a").isNull(), "empty_a": F.col("a") == "",
                                       "no_u": F.col("u").isNull()})
    back = valid.unionByName(bad.drop("failed_rules"))
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
    for r in bad.collect():
        assert list(r["failed_rules"]) == sorted(r["failed_rules"]) and r["failed_rules"]


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 4), times, st.integers(0, 1000)), max_size=20,
                unique_by=lambda r: r[2]))
def test_latest_per_key_matches_model(spark, rows):
    df = spark.createDataFrame(rows, "k long, u timestamp, seq long")
    got = sorted(tuple(r) for r in latest_per_key(df, ["k"], "u", ["seq"]).collect())
    best = {}
    for k, u, seq in rows:
        rank = (u is not None, u or dt.datetime.min, seq)
        if k not in best or rank > best[k][0]:
            best[k] = (rank, (k, u, seq))
    assert got == sorted(v[1] for v in best.values())


text = st.one_of(st.none(), st.text(alphabet=st.sampled_from(list("aBcß É\t @.-")), max_size=6))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(text, text, text, text), max_size=12))
def test_cleaning_is_idempotent_and_keeps_key_case(spark, rows):
    from curato.operators.clean import clean_customers
    df = spark.createDataFrame([(*r, None) for r in rows],
                               "customer_id string, name string, email string, country string, updated_at timestamp")
    once = clean_customers(df)
    twice = clean_customers(once)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)
    expected_keys = sorted(k.strip(" ") for k, *_ in rows if k is not None and k.strip(" ") != "")
    assert sorted(r["customer_id"] for r in once.collect()) == expected_keys
