"""Connected components of a graph whose edges do not fit in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curato.llm.work import drop_stored, stored_at


def _hook(pairs: DataFrame, keep_larger: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest of them and the node itself."""
    lowest = pairs.groupBy("node").agg(F.min("other").alias("low"))
    lowest = lowest.select("node", F.least("node", "low").alias("low"))
    linked = pairs.join(lowest, "node")
    if keep_larger:
        return linked.where("other > node").select(F.col("other").alias("a"), F.col("low").alias("b"))
    ends = F.explode(F.array("node", "other"))
    return linked.select(ends.alias("a"), F.col("low").alias("b")).where("a <> b")


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (smallest id reachable) of every id in ``edges``, two columns of longs.

    Alternates large-star and small-star steps until all edges point from a node to its component's
    smallest id. Each step is an aggregation and a join, so a node with very many edges is combined
    before the shuffle and split after it; edges never leave the executors. An edge with a NULL end or
    equal ends links nothing.
    """
    a, b = edges.columns
    edges = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct()
    spark, before = edges.sparkSession, None
    edges, path = stored_at(edges, "edges")
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        before = state
        both = edges.select(F.col("a").alias("node"), F.col("b").alias("other"))
        both = both.union(both.select("other", "node"))
        larger = _hook(both, keep_larger=True).distinct()
        smaller = _hook(larger.select(F.col("a").alias("node"), F.col("b").alias("other")), keep_larger=False)
        edges, newer = stored_at(smaller.distinct(), "edges")
        drop_stored(spark, path)
        path = newer
