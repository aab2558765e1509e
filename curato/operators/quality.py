"""Data-quality checks.

A check report has one row per check: ``check STRING, observed BIGINT,
passed BOOLEAN``, plus a final ``gate`` row whose observed value is the number
of failed checks. Row-level checks of one batch share a single two-level
aggregation: first per key (which also folds repeats map-side), then per
batch, so the batch is read once however many checks run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class QualityGateError(RuntimeError):
    """A batch failed its quality gate; ``report`` holds the check rows."""

    def __init__(self, report: list[dict]):
        self.report = report
        failed = [r["check"] for r in report if not r["passed"] and r["check"] != "gate"]
        super().__init__(f"Quality gate failed: {failed}")


# Checks that pass when the observed value is above zero; all others pass at zero.
_POSITIVE_CHECKS = {"row_count"}


def _report(wide: DataFrame, by: Sequence[str], checks: Sequence[str]) -> DataFrame:
    """Turn one wide row of observed values per group into check rows plus the gate row."""
    observed = {c: F.coalesce(F.col(c), F.lit(0)).cast("long") for c in checks}
    passed = {c: (observed[c] > 0) if c in _POSITIVE_CHECKS else (observed[c] == 0) for c in checks}
    failed = sum((F.when(passed[c], 0).otherwise(1) for c in checks), F.lit(0)).cast("long")
    rows = [F.struct(F.lit(c).alias("check"), observed[c].alias("observed"), passed[c].alias("passed"))
            for c in checks]
    rows.append(F.struct(F.lit("gate").alias("check"), failed.alias("observed"), (failed == 0).alias("passed")))
    return wide.select(*by, F.inline(F.array(*rows)))


def _key_then_batch(df: DataFrame, by: Sequence[str], key: str, counted: dict[str, Column],
                    dup_name: str) -> DataFrame:
    """Aggregate per (batch, key) then per batch: sums of ``counted`` and keys seen twice."""
    per_key = df.groupBy(*by, key).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(cond).alias(name) for name, cond in counted.items()])
    return per_key.groupBy(*by).agg(
        F.sum("_rows").alias("row_count"),
        *[F.sum(name).alias(name) for name in counted],
        F.count_if(F.col("_rows") > 1).alias(dup_name))


EVENT_CHECKS = ("row_count", "null_customer_id", "duplicate_event_id", "future_event", "null_event_type")


def event_checks(refined: DataFrame, as_of: Column, by: Sequence[str] = ()) -> DataFrame:
    """Observed values of the five pre-merge event checks, one row per group of ``by``.

    row_count > 0; no NULL customer_id; no event_id (NULL as one value) seen
    twice; no event_timestamp strictly after ``as_of``; no NULL event_type.
    """
    return _key_then_batch(refined, by, "event_id", {
        "null_customer_id": F.col("customer_id").isNull(),
        "future_event": F.col("event_timestamp") > as_of,
        "null_event_type": F.col("event_type").isNull(),
    }, "duplicate_event_id")


def event_gate_report(refined: DataFrame, as_of: Column, by: Sequence[str] = ()) -> DataFrame:
    """Check rows (and the gate row) of the event checks, per group of ``by``."""
    return _report(event_checks(refined, as_of, by), by, EVENT_CHECKS)


CUSTOMER_CHECKS = ("row_count", "null_customer_id", "duplicate_customer_id")


def customer_gate_report(batch: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Check rows of the three pre-merge customer checks, per group of ``by``."""
    wide = _key_then_batch(batch, by, "customer_id", {
        "null_customer_id": F.col("customer_id").isNull(),
    }, "duplicate_customer_id")
    return _report(wide, by, CUSTOMER_CHECKS)


def event_gate_with_key_stats(refined: DataFrame, as_of: Column) -> tuple[list[dict], dict[str, int]]:
    """The one-batch event gate report plus the merge-key figures, from a single aggregation.

    The key figures (rows, NULL event_ids, surplus rows of repeated ids) are
    what an upsert needs to check its source, so the batch is not read again.
    """
    per_key = refined.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("customer_id").isNull()).alias("null_customer_id"),
        F.count_if(F.col("event_timestamp") > as_of).alias("future_event"),
        F.count_if(F.col("event_type").isNull()).alias("null_event_type"))
    wide = per_key.agg(
        F.sum("_rows").alias("row_count"),
        *[F.sum(c).alias(c) for c in ("null_customer_id", "future_event", "null_event_type")],
        F.count_if(F.col("_rows") > 1).alias("duplicate_event_id"),
        F.sum(F.when(F.col("event_id").isNull(), F.col("_rows"))).alias("_null_keys"),
        F.sum(F.when(F.col("_rows") > 1, F.col("_rows") - 1)).alias("_surplus"))
    cols = list(EVENT_CHECKS) + ["_null_keys", "_surplus"]
    values = wide.select(*[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols]).collect()[0].asDict()
    stats = {"rows": values["row_count"], "null_keys": values["_null_keys"], "repeated_rows": values["_surplus"]}
    return report_rows(values, EVENT_CHECKS), stats


def report_rows(values: dict, checks: Sequence[str]) -> list[dict]:
    """Check rows (and the gate row) from observed values, by the same rules as the report DataFrame."""
    rows = []
    for c in checks:
        observed = int(values.get(c) or 0)
        rows.append({"check": c, "observed": observed,
                     "passed": observed > 0 if c in _POSITIVE_CHECKS else observed == 0})
    failed = sum(1 for r in rows if not r["passed"])
    rows.append({"check": "gate", "observed": failed, "passed": failed == 0})
    return rows


def collect_report(report: DataFrame) -> list[dict]:
    """Bring a small check report to the driver."""
    return [r.asDict() for r in report.collect()]


def gate_passed(rows: list[dict]) -> bool:
    return all(r["passed"] for r in rows if r["check"] == "gate")


def enforce_gate(report: DataFrame) -> list[dict]:
    """Collect a one-batch report and raise ``QualityGateError`` if its gate failed."""
    rows = collect_report(report)
    if not gate_passed(rows):
        raise QualityGateError(rows)
    return rows


def check_non_empty(df: DataFrame, name: str = "row_count") -> DataFrame:
    """One check row: the table has rows."""
    wide = df.agg(F.count(F.lit(1)).alias(name))
    return _report(wide, (), (name,)).filter(F.col("check") == name)


def count_nulls(df: DataFrame, col: str) -> Column:
    """Aggregate expression: rows with a NULL in ``col`` (0 on empty input)."""
    return F.count_if(F.col(col).isNull())


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys occurring more than once with their row counts; NULL keys form one group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 1)


def values_outside(df: DataFrame, col: str, allowed: DataFrame, allowed_col: str) -> DataFrame:
    """Distinct non-NULL values of ``col`` absent from ``allowed``, with their row counts.

    Values compare exactly. The count runs first (combined map-side), so the
    anti-join sees one row per distinct value.
    """
    counts = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
    return counts.join(allowed.select(F.col(allowed_col).alias(col)), col, "left_anti")


def freshness(df: DataFrame, col: str, as_of: Column, max_age_seconds: int) -> DataFrame:
    """One row: newest value not after ``as_of``, its age in seconds, and whether it is recent enough.

    An empty table, or one with only future or NULL times, fails.
    """
    newest = df.agg(F.max(F.when(F.col(col) <= as_of, F.col(col))).alias("newest"))
    age = (F.unix_micros(as_of) - F.unix_micros(F.col("newest")))
    return newest.select(
        "newest",
        F.floor(age / 1_000_000).cast("long").alias("age_seconds"),
        (F.col("newest").isNotNull() & (age <= F.lit(max_age_seconds * 1_000_000))).alias("passed"))


def share_drift(df: DataFrame, col: str, expected: DataFrame, expected_col: str,
                share_col: str, tolerance: float) -> DataFrame:
    """Observed share of each expected category against its expected share.

    The denominator is every row with a non-NULL ``col``; values outside the
    expected set count only there. One row per expected category.
    """
    counts = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n")).scalar()
    exp = expected.select(F.col(expected_col).alias(col), F.col(share_col).alias("expected_share"))
    joined = exp.join(counts, col, "left")
    observed = F.coalesce(F.col("_n") / total, F.lit(0.0)).cast("double")
    return joined.select(
        F.col(col), F.col("expected_share"), observed.alias("observed_share"),
        (F.abs(observed - F.col("expected_share")) <= F.lit(tolerance)).alias("passed"))


def orphan_keys(child: DataFrame, child_key: Column, parent_keys: DataFrame, parent_col: str,
                group_col: str, broadcast_max_rows: int = 1_000_000) -> DataFrame:
    """Child key values with no parent, with their child row counts (NULL child keys are not judged).

    The child side is first counted per key (combined map-side, so a hot key
    becomes one row); the anti-join then sees one row per distinct key. The
    parent keys are broadcast only when their count is within the bound.
    """
    from curato.operators.joins import bounded_broadcast
    counts = (child.filter(F.col(group_col).isNotNull())
              .groupBy(group_col).agg(F.count(F.lit(1)).alias("rows"))
              .withColumn("_child_key", child_key))
    parents, _ = bounded_broadcast(parent_keys.select(F.col(parent_col).alias("_parent_key")).distinct(),
                                   broadcast_max_rows, derived=True)
    return (counts.join(parents, F.col("_child_key") == F.col("_parent_key"), "left_anti")
            .select(group_col, "rows"))
