"""Shards of nearly equal bytes by sampled splitters.

A sample of keys, drawn in proportion to record sizes, gives the quantiles that cut the key space into many
ranges of similar bytes. The key is a hash of the text, so equal texts stay together. A range that one
key overfills is divided among its documents. The ranges' exact sizes are then counted, and ranges are dealt
to shards, largest first, each to the shard with the fewest bytes so far.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curato.llm.work import ship_package, stored

# Ranges for each shard, sampled keys for each range, and rows that one range should hold at most.
RANGES, SAMPLES, RANGE_ROWS = 64, 32, 2_000_000


def _unit(*columns: str):
    """A number from 0 to 1 that depends on the columns' values alone."""
    return F.shiftrightunsigned(F.xxhash64(*columns, F.lit("draw")), 11) * F.lit(2.0**-53)


def shards_of_equal_bytes(docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    ``size`` is the text's UTF-8 bytes plus 1 (a NULL text has none and the checksum of an empty one). Slots
    number the rows of a shard from 0 without gaps. Equal texts share a shard unless they hold more bytes than
    half a shard. NULL ids and repeated rows are placed like all others; an empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = stored(docs.select(
        F.col(id_col).alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("key")), "sizes")
    total, count = rows.agg(F.coalesce(F.sum("size"), F.lit(1)), F.count("*")).first()
    ranges = max(shards * RANGES, math.ceil(count / RANGE_ROWS))
    keys = rows.where(_unit("key", "doc_id") < F.col("size") * (ranges * SAMPLES / total)).select("key").toPandas()["key"]
    splitters = np.unique(np.quantile(keys, np.arange(1, ranges) / ranges, method="nearest")) if len(keys) else np.zeros(0)
    splitters = splitters.astype(np.int64)
    # No more than ``ranges`` keys can each hold such a share of all bytes.
    heavy = rows.groupBy("key").agg(F.sum("size").alias("bytes")).where(F.col("bytes") > total / ranges).toPandas()
    parts = np.where(heavy["bytes"] > total / shards / 2, np.ceil(heavy["bytes"] * ranges / total), 1).astype(np.int64)
    order = np.argsort(heavy["key"].to_numpy())
    heavy_keys, heavy_parts = heavy["key"].to_numpy(np.int64)[order], parts[order]
    first_range = len(splitters) + 1 + np.concatenate([[0], np.cumsum(heavy_parts)])

    def range_of(key: pd.Series, tie: pd.Series) -> pd.Series:
        found = np.searchsorted(splitters, key.to_numpy(), "left")
        if len(heavy_keys):
            at = np.minimum(np.searchsorted(heavy_keys, key), len(heavy_keys) - 1)
            found = np.where(heavy_keys[at] == key, first_range[at] + tie.to_numpy() % heavy_parts[at], found)
        return pd.Series(found.astype(np.int32))

    ranged = stored(rows.withColumn("range", F.pandas_udf(range_of, "int")(
        "key", F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(2**31)))), "ranges")
    sizes = ranged.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).toPandas()
    sizes = sizes.sort_values(["bytes", "range"], ascending=[False, True])
    load, used, dealt = [(0, s) for s in range(shards)], [0] * shards, []
    for number, size, n in sizes.itertuples(index=False):
        filled, shard = heapq.heappop(load)
        dealt.append((int(number), shard, used[shard]))
        used[shard] += int(n)
        heapq.heappush(load, (filled + int(size), shard))
    places = docs.sparkSession.createDataFrame(dealt, "range int, shard int, before long")
    return ranged.selectExpr("*", "row_number() OVER (PARTITION BY range ORDER BY key, doc_id) - 1 AS place").join(
        F.broadcast(places), "range").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("place")).alias("slot"))
