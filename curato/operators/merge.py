"""Upserts on plain Parquet tables.

A matched row takes the update columns from the source unconditionally (NULLs
included) unless ``newer_col`` asks for a newer-only rule; a new key is
inserted; a target-only row is kept; nothing is deleted. Applying the same
source twice gives the same table as applying it once.

Two physical strategies give the same result:

* ``broadcast``: when the source has a checked, bounded row count, the target
  is streamed through a broadcast hash join with the source and never
  shuffled; new keys are found by a semi-join of the target's key column
  (read alone thanks to column pruning) against the broadcast source keys.
* ``shuffle``: otherwise a full outer join on the key.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

# Largest source (rows) that an upsert broadcasts. A curated-table update row
# is a handful of columns, so this keeps the broadcast well under 100 MB.
DEFAULT_BROADCAST_MAX_ROWS = 1_000_000
# Its size must stay under this bound too.
DEFAULT_BROADCAST_MAX_BYTES = 64 * 1024 * 1024


class SourceKeyError(ValueError):
    """The source of an upsert holds NULL or repeated keys."""


@dataclass(frozen=True)
class MergeSpec:
    """How a source batch is applied to a curated table.

    key: merge key. columns: output columns in order (the target's).
    update_cols: columns a matched row takes from the source.
    insert_cols: columns a new row takes from the source; the rest are NULL.
    newer_col: if set, a matched row is updated only when the source value of
    this column is strictly later, or the target's is NULL and the source's not.
    not_before: if set, a matched row keeps its values where its own value of
    this column is later than the source's, so batches may come in any order.
    """

    key: str
    columns: Sequence[str]
    update_cols: Sequence[str]
    insert_cols: Sequence[str]
    newer_col: str | None = None
    not_before: str | None = None
    extra: dict = field(default_factory=dict)


def source_key_stats(source: DataFrame, key: str) -> dict[str, int]:
    """Row count, NULL keys and surplus rows of repeated keys, in one aggregation."""
    row = source.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(key).isNull()).alias("null_keys"),
        F.count_distinct(F.col(key)).alias("distinct_keys"),
    ).collect()[0]
    rows, nulls, distinct = int(row["rows"]), int(row["null_keys"]), int(row["distinct_keys"])
    return {"rows": rows, "null_keys": nulls, "repeated_rows": rows - nulls - distinct}


def require_unique_keys(source: DataFrame, key: str) -> dict[str, int]:
    """Raise before any write if the source holds a NULL or repeated key."""
    stats = source_key_stats(source, key)
    if stats["null_keys"] or stats["repeated_rows"]:
        raise SourceKeyError(
            f"Source keys on {key!r} are not unique and non-NULL: "
            f"{stats['null_keys']} NULL, {stats['repeated_rows']} repeated rows")
    return stats


def _source_wins(spec: MergeSpec) -> Column:
    wins = F.lit(True)
    if spec.newer_col is not None:
        s, t = F.col(f"_s_{spec.newer_col}"), F.col(f"_t_{spec.newer_col}")
        wins = (s > t) | (t.isNull() & s.isNotNull())
    if spec.not_before is not None:
        s, t = F.col(f"_s_{spec.not_before}"), F.col(f"_t_{spec.not_before}")
        wins = wins & F.coalesce(s >= t, F.lit(True))
    return wins


def _merged_columns(spec: MergeSpec, types: dict[str, str], with_new_keys: bool) -> list[Column]:
    """Output expressions over a joined frame with ``_t_*``/``_s_*`` columns and presence flags.

    A target-only row keeps its values; a matched row takes the update
    columns from the source when the source wins; with ``with_new_keys`` a
    source-only row takes the insert columns (others NULL).
    """
    wins = _source_wins(spec)
    out = []
    for c in spec.columns:
        t_val = F.col(f"_t_{c}")
        if c == spec.key:
            out.append(F.coalesce(F.col(f"_s_{c}"), t_val).alias(c))
            continue
        matched = F.when(wins, F.col(f"_s_{c}")).otherwise(t_val) if c in spec.update_cols else t_val
        expr = F.when(F.col("_s_present").isNull(), t_val)
        if with_new_keys:
            new = F.col(f"_s_{c}") if c in spec.insert_cols else F.lit(None).cast(types[c])
            expr = expr.when(F.col("_t_present").isNull(), new)
        out.append(expr.otherwise(matched).alias(c))
    return out


class MergeCounts:
    """Inserted, updated and untouched rows of an upsert, observed while its result is written.

    The counts come from the join's presence flags in the same pass that
    produces the merged rows (Spark observations), so they cost no extra
    scan. Read them with ``get()`` after the first action on the result.
    """

    def __init__(self) -> None:
        self._kept = Observation("merge_kept")
        self._new = Observation("merge_new")
        self.broadcast = False

    def get(self) -> dict[str, int]:
        kept = self._kept.get
        inserted = self._new.get["inserted"] if self.broadcast else kept["inserted"]
        out = {"inserted": int(inserted or 0), "updated": int(kept["updated"] or 0),
               "untouched": int(kept["untouched"] or 0)}
        out["result_rows"] = out["inserted"] + out["updated"] + out["untouched"]
        return out


def _flags() -> tuple[Column, Column]:
    return F.col("_t_present").isNotNull(), F.col("_s_present").isNotNull()


def measured_bytes(df: DataFrame) -> int:
    """Size of the rows of ``df`` as text, an upper bound of what a broadcast of them takes."""
    return int(df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0)


def upsert(target: DataFrame, source: DataFrame, spec: MergeSpec,
           source_rows: int | None = None,
           broadcast_max_rows: int = DEFAULT_BROADCAST_MAX_ROWS,
           counts: MergeCounts | None = None,
           broadcast_max_bytes: int = DEFAULT_BROADCAST_MAX_BYTES) -> DataFrame:
    """Apply ``source`` to ``target`` by ``spec.key`` and return the merged table.

    ``source`` must already have unique non-NULL keys (see
    ``require_unique_keys``, which also yields ``source_rows``). The source
    is broadcast only when its row count and its size are within the bounds.
    The size is that of its rows, as a broadcast passes through Spark's driver;
    stored files can be many times smaller. With ``counts``, the change counts
    are observed during the first action.
    """
    types = {f.name: f.dataType.simpleString() for f in target.schema.fields}
    src_cols = sorted({spec.key, *spec.update_cols, *spec.insert_cols}
                      | ({spec.newer_col, spec.not_before} - {None}))
    t = target.select(*[F.col(c).alias(f"_t_{c}") for c in spec.columns],
                      F.lit(True).alias("_t_present"))
    s = source.select(*[F.col(c).alias(f"_s_{c}") for c in src_cols],
                      F.lit(True).alias("_s_present"))
    on = F.col(f"_t_{spec.key}") == F.col(f"_s_{spec.key}")
    small = source_rows is not None and source_rows <= broadcast_max_rows
    if small:
        small = measured_bytes(source.select(*src_cols)) <= broadcast_max_bytes
    if small:
        kept_joined = t.join(F.broadcast(s), on, "left")
        if counts is not None:
            counts.broadcast = True
            _, has_s = _flags()
            kept_joined = kept_joined.observe(
                counts._kept, F.lit(0).alias("inserted"), F.count_if(has_s).alias("updated"),
                F.count_if(~has_s).alias("untouched"))
        kept = kept_joined.select(*_merged_columns(spec, types, with_new_keys=False))
        matched_keys = (target.select(F.col(spec.key).alias("_m_key"))
                        .join(F.broadcast(source.select(F.col(spec.key).alias("_k"))),
                              F.col("_m_key") == F.col("_k"), "left_semi"))
        new_rows = s.join(matched_keys, F.col(f"_s_{spec.key}") == F.col("_m_key"), "left_anti")
        if counts is not None:
            new_rows = new_rows.observe(counts._new, F.count(F.lit(1)).alias("inserted"))
        inserted = new_rows.select(*[
            (F.col(f"_s_{c}") if (c == spec.key or c in spec.insert_cols)
             else F.lit(None).cast(types[c])).alias(c) for c in spec.columns])
        return kept.unionByName(inserted)
    joined = t.join(s, on, "full_outer")
    if counts is not None:
        has_t, has_s = _flags()
        joined = joined.observe(counts._kept, F.count_if(has_s & ~has_t).alias("inserted"),
                                F.count_if(has_s & has_t).alias("updated"),
                                F.count_if(has_t & ~has_s).alias("untouched"))
    return joined.select(*_merged_columns(spec, types, with_new_keys=True))


def merge_change_counts(target: DataFrame, source: DataFrame, key: str,
                        broadcast_max_rows: int = DEFAULT_BROADCAST_MAX_ROWS) -> DataFrame:
    """One row: inserted, updated, untouched and result_rows of upserting ``source`` by ``key``.

    An updated row counts even when its values do not change. When the
    source's distinct keys are proven few, the target's key column streams
    through a broadcast join once (no target shuffle); otherwise the key
    columns are full-outer joined.
    """
    from curato.operators.joins import bounded_broadcast
    src, small = bounded_broadcast(source.select(F.col(key).alias("_k")).distinct().withColumn("_s", F.lit(True)),
                                   broadcast_max_rows, derived=True)
    tgt = target.select(F.col(key).alias("_k"))
    if small:
        sides = tgt.join(src, "_k", "left").agg(
            F.count(F.lit(1)).alias("_target_rows"), F.count_if(F.col("_s")).alias("updated"))
        src_rows = src.agg(F.count(F.lit(1))).scalar()
        counts = sides.select((src_rows - F.col("updated")).alias("inserted"), "updated",
                              (F.col("_target_rows") - F.col("updated")).alias("untouched"))
    else:
        j = tgt.withColumn("_t", F.lit(True)).join(src, "_k", "full_outer")
        counts = j.agg(
            F.count_if(F.col("_s") & F.col("_t").isNull()).alias("inserted"),
            F.count_if(F.col("_s") & F.col("_t")).alias("updated"),
            F.count_if(F.col("_t") & F.col("_s").isNull()).alias("untouched"))
    return counts.withColumn("result_rows", F.col("inserted") + F.col("updated") + F.col("untouched"))


def table_diff(old: DataFrame, new: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """One row comparing two versions of a keyed table: inserted, deleted, changed and unchanged keys.

    A key in both versions is changed when any of ``columns`` differs, NULLs
    comparing as equal. Both versions are shuffled once on the key.
    """
    o = old.select(F.col(key).alias("_k"), *[F.col(c).alias(f"_o_{c}") for c in columns],
                   F.lit(True).alias("_in_old"))
    n = new.select(F.col(key).alias("_k"), *[F.col(c).alias(f"_n_{c}") for c in columns],
                   F.lit(True).alias("_in_new"))
    j = o.join(n, "_k", "full_outer")
    both = F.col("_in_old").isNotNull() & F.col("_in_new").isNotNull()
    differs = F.lit(False)
    for c in columns:
        differs = differs | ~F.col(f"_o_{c}").eqNullSafe(F.col(f"_n_{c}"))
    return j.agg(
        F.count_if(F.col("_in_old").isNull()).alias("inserted"),
        F.count_if(F.col("_in_new").isNull()).alias("deleted"),
        F.count_if(both & differs).alias("changed"),
        F.count_if(both & ~differs).alias("unchanged"))
