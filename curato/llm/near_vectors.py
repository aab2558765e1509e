"""Near-duplicate embeddings: small-world graphs per shard, every shard queried, links joined to components.

Only vectors with the same label are compared. Equal vectors are one entry. The entries of a label are spread
over shards of bounded size; each shard gets a graph, and the vectors of every other shard of the label search it.
Pairs are confirmed by their cosine in double precision where they are found. Only counts per vector and the edges
that join components leave a task, never the pairs of a large group.
"""

from __future__ import annotations

import io

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curato.llm import small_world
from curato.llm.components import connected_components
from curato.llm.work import ship_package, stored

SHARD_ROWS = 4096

_SHARD_SCHEMA = ("label long, width int, shard int, shards int, ids array<long>, copies array<long>, "
                 "links array<long>, roots array<long>, graph binary")


def _comparable(vector: Column) -> Column:
    """Whether a vector has a direction: all components finite and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return finite & F.exists(vector, lambda x: x != 0)


def _join_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the components of a[i] and b[i]; ``root`` names one node of each component."""
    while (root[a] != root[b]).any():
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        np.minimum.at(root, high, low)
        while (root != root[root]).any():
            root = root[root]
    return root


def _build(least: float):
    """A shard's graph, and the links and components within the shard."""
    def build(table: pa.Table) -> pa.Table:
        order = np.random.default_rng(0).permutation(len(table))
        ids, copies = (table[c].to_numpy()[order] for c in ("id", "copies"))
        vectors = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        vectors = vectors.reshape(len(ids), -1)[order].astype(np.float64)
        vectors /= np.abs(vectors).max(1, keepdims=True)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        graph = small_world.build(vectors)
        a, b = small_world.within(graph, vectors, least, own=True)
        links = np.bincount(a, copies[b], len(ids)).astype(np.int64)
        root = _join_roots(np.arange(len(ids)), a, b)
        smallest = ids.copy()
        np.minimum.at(smallest, root, ids)
        packed = io.BytesIO()
        np.savez(packed, vectors=vectors, top=graph.top, **{f"layer{i}": x for i, x in enumerate(graph.layers)})
        row = {c: table[c][0].as_py() for c in ("label", "width", "shard", "shards")}
        row |= {"ids": ids, "copies": copies, "links": links, "roots": smallest[root], "graph": packed.getvalue()}
        return pa.Table.from_pylist([row], schema=pa.schema([
            ("label", pa.int64()), ("width", pa.int32()), ("shard", pa.int32()), ("shards", pa.int32()),
            *((c, pa.list_(pa.int64())) for c in ("ids", "copies", "links", "roots")), ("graph", pa.binary())]))
    return build


def _search(least: float):
    """Links between two shards: counts for the vectors of both, and the components that they join."""
    def search(table: pa.Table) -> pa.Table:
        row = table.slice(0, 1).to_pylist()[0]
        with np.load(io.BytesIO(row["graph"])) as x:
            layers = [x[f"layer{i}"] for i in range(len(x.files) - 2)]
            graph = small_world.Graph(x["vectors"].astype(np.float32), x["vectors"], layers, int(x["top"]))
        with np.load(io.BytesIO(row["other_graph"])) as x:
            queries = x["vectors"]
        a, b = small_world.within(graph, queries, least)
        ids, copies, roots = (np.array(row[c]) for c in ("ids", "copies", "roots"))
        other_ids, other_copies, other_roots = (np.array(row[f"other_{c}"]) for c in ("ids", "copies", "roots"))
        for_other = np.bincount(a, copies[b], len(other_ids)).astype(np.int64)
        for_own = np.bincount(b, other_copies[a], len(ids)).astype(np.int64)
        joined = np.unique(np.stack([other_roots[a], roots[b]], 1), axis=0)
        none = np.zeros(len(joined), np.int64)
        return pa.table({"id": np.concatenate([ids[for_own > 0], other_ids[for_other > 0], joined[:, 0]]),
                         "links": np.concatenate([for_own[for_own > 0], for_other[for_other > 0], none]),
                         "root": pa.array(np.concatenate([ids[for_own > 0], other_ids[for_other > 0], joined[:, 1]]))})
    return search


def near_vectors(vectors: DataFrame, least: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding",
                 label_col: str = "label", shard_rows: int = SHARD_ROWS) -> DataFrame:
    """One row per row of ``vectors``: ``vec_id``, ``n_links``, ``component_id``, ``kept``.

    Vectors of the same label (an integer) and length are linked at a cosine of ``least`` or more. A vector that
    is NULL, all zero or holds NULL, NaN or infinite components links with nothing, nor does one without label or
    id; it is its own component and kept. Repeated rows count as vectors of their own. An empty table gives an
    empty result; other columns are ignored.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).cast("long").alias("label"),
                          F.col(vector_col).alias("vector"))
    usable = rows.where(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & _comparable(F.col("vector")))
    entries = stored(usable.groupBy("label", "vector").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies")).withColumn("width", F.size("vector")), "vectors")
    sizes = entries.groupBy("label", "width").agg(F.ceil(F.count("*") / shard_rows).cast("int").alias("shards"))
    dealt = entries.join(sizes, ["label", "width"]).withColumn(
        "shard", F.pmod(F.xxhash64("id"), F.col("shards")).cast("int"))
    shards = stored(dealt.groupBy("label", "width", "shard", "shards").applyInArrow(_build(least), _SHARD_SCHEMA), "shards")

    # Links work both ways, so each pair of shards is searched once.
    asking = shards.where("shard < shards - 1").select(
        "label", "width", *[F.col(c).alias(f"other_{c}") for c in ("shard", "ids", "copies", "roots", "graph")],
        F.explode(F.sequence(F.col("shard") + 1, F.col("shards") - 1)).alias("shard"))
    across = stored(asking.join(shards, ["label", "width", "shard"]).groupBy(
        "label", "width", "shard", "other_shard").applyInArrow(_search(least), "id long, links long, root long"), "links")
    inside = shards.select(F.explode(F.arrays_zip("ids", "links", "roots")).alias("x")).select(
        F.col("x.ids").alias("id"), F.col("x.links").alias("links"), F.col("x.roots").alias("root"))
    found = inside.union(across)
    components = connected_components(found.select("id", "root"))
    counts = found.groupBy("id").agg(F.sum("links").alias("links")).join(components, "id", "left")
    known = entries.join(counts, "id").select("label", "vector", F.coalesce("component", "id").alias("component"),
                                              (F.col("links") + F.col("copies") - 1).alias("n_links"))
    known = rows.join(known, ["label", "vector"], "left")
    own = F.when(F.col("vec_id").isNotNull(), F.coalesce("component", "vec_id"))
    return known.select("vec_id", F.when(F.col("vec_id").isNull(), 0).otherwise(F.coalesce("n_links", F.lit(0))).cast(
        "long").alias("n_links"), own.alias("component_id"), F.coalesce(F.col("vec_id") == own, F.lit(True)).alias("kept"))
