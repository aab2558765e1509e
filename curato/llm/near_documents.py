"""Near-duplicate documents by SetSketch registers.

1. Every document becomes the set of its runs of five words and a sketch of that set: 256 registers, each
   the smallest of exponentially spaced values drawn for the set's members. Sketches of parts merge by
   taking each register's extreme, and equal registers are the likelier the more two sets share.
2. Documents with equal sets are one entry from here on, so thousands of copies cost no comparisons.
3. Entries that agree on all seven registers of one of 36 bands meet. A pair with a similarity of 0.8 misses
   every band once in 5,000 times, one with 0.85 once in a million.
4. Where entries meet, the likelihood of their registers gives an estimate of their similarity. Pairs near or
   above the threshold are confirmed on the full sets, best first, unless confirmed links join them already.
   Bands and estimates together miss a pair right at a threshold of 0.8 once in 4,700 times, at 0.85 once in 850,000.
5. Confirmed links form the components; the smallest doc_id of each is kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curato.llm import text_arrays
from curato.llm.components import connected_components
from curato.llm.work import ship_package, stored

REGISTERS, BAND = 256, 7
# Register values count steps of this base; the rate keeps all of them above zero.
STEP_BASE, RATE = 1.001, 20.0
# How far an estimate may fall short of the threshold and still be confirmed: about five standard errors.
MARGIN = 0.12
# Entries that meet are compared in blocks of at most this many sets and this many members of sets.
BLOCK_SETS, BLOCK_MEMBERS = 2048, 4_000_000

_SKETCH_SCHEMA = "doc_id long, text_hash long, n_shingles long, set_high long, set_low long, sketch binary"


def sketches(texts: np.ndarray, members: np.ndarray, n_texts: int) -> np.ndarray:
    """Registers (uint16) of each text's set; ``members[i]`` belongs to text ``texts[i]``.

    The j-th value of a member lies in the j-th of m intervals that an exponential variable falls in with
    equal probability, and goes to the j-th register of the member's own order. So a register that has
    a value after j rounds keeps it, and large sets are done after a round or two.
    """
    m = REGISTERS
    lowest = np.full(n_texts * m, np.inf)
    first, odd = members & np.uint64(m - 1), (members >> np.uint64(20)) | np.uint64(1)
    done, width = 0, 1
    while done < m and len(texts):
        for j in range(done, min(m, done + width)):
            register = ((first + odd * np.uint64(j)) & np.uint64(m - 1)).astype(np.int64)
            part = text_arrays.mix(members + np.uint64((j + 1) * 0x9E3779B97F4A7C15 % 2**64))
            np.minimum.at(lowest, texts * m + register, (j + (part >> np.uint64(11)) * 2.0**-53) / m)
        done, width = done + width, width * 2
        open_texts = np.isinf(lowest.reshape(-1, m)).any(1)[texts]
        texts, first, odd, members = texts[open_texts], first[open_texts], odd[open_texts], members[open_texts]
    with np.errstate(divide="ignore"):
        value = -np.log1p(-np.minimum(lowest, 1 - 2.0**-53)) / RATE
        steps = np.floor(1 - np.log(value) / np.log(STEP_BASE))
    return np.clip(steps, 0, 65535).astype(np.uint16).reshape(n_texts, m)


def similarity(sketch: np.ndarray, size: int, others: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of one set to others, given registers and set sizes.

    Closed form of the joint maximum likelihood for a base close to 1.
    """
    more, less = (sketch > others).sum(1), (sketch < others).sum(1)
    u, v = size / (size + sizes), sizes / (size + sizes)
    a, b = u * u * (REGISTERS - more), v * v * (REGISTERS - less)
    return (a + b - np.sqrt((a - b) ** 2 + 4.0 * more * less * (u * v) ** 2)) / (2 * REGISTERS * u * v)


def _sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, hashes, texts = batch.columns
        for start, stop in text_arrays.groups(texts):
            n = stop - start
            text, member = text_arrays.shingles(text_arrays.words(texts[start:stop]))
            registers = sketches(text, member, n)
            edges = np.searchsorted(text, np.arange(n + 1))
            sets = [np.unique(member[a:b]) for a, b in zip(edges[:-1], edges[1:])]
            sums = [np.array([text_arrays.mix(s ^ np.uint64(salt)).sum() for s in sets], np.uint64).view(np.int64)
                    for salt in (1, 2)]
            yield pa.RecordBatch.from_arrays(
                [ids[start:stop], hashes[start:stop], pa.array([len(s) for s in sets], pa.int64()),
                 *(pa.array(s) for s in sums), pa.array([r.tobytes() for r in registers], pa.binary())],
                names=["doc_id", "text_hash", "n_shingles", "set_high", "set_low", "sketch"])


def _links_in_block(percent: int):
    """Links that join the sets of one block, found as the module's fourth step says."""
    def links(table: pa.Table) -> pa.Table:
        ids = table["doc_id"].to_numpy()
        found = text_arrays.shingles(text_arrays.words(table["text"]))
        edges = np.searchsorted(found[0], np.arange(len(ids) + 1))
        sets = [np.unique(found[1][a:b]) for a, b in zip(edges[:-1], edges[1:])]
        sizes = np.array([len(s) for s in sets])
        registers = np.array([np.frombuffer(s, np.uint16) for s in table["sketch"].to_pylist()])
        pairs = []
        for i in range(len(ids) - 1):
            near = similarity(registers[i], sizes[i], registers[i + 1:], sizes[i + 1:])
            fits = 100 * np.minimum(sizes[i], sizes[i + 1:]) >= percent * np.maximum(sizes[i], sizes[i + 1:])
            hits = np.flatnonzero(fits & (near >= percent / 100 - MARGIN))
            pairs.append(np.stack([near[hits], np.full(len(hits), i), hits + i + 1], 1))
        pairs = np.concatenate(pairs) if pairs else np.zeros((0, 3))
        root, out = list(range(len(ids))), []

        def top(x: int) -> int:
            while root[x] != x:
                root[x] = root[root[x]]
                x = root[x]
            return x

        for _, i, j in pairs[np.argsort(-pairs[:, 0], kind="stable")]:
            i, j = int(i), int(j)
            if top(i) != top(j):
                shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * shared >= percent * (sizes[i] + sizes[j] - shared):
                    root[top(j)] = top(i)
                    out.append((ids[i], ids[j]))
        a, b = zip(*out) if out else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
    return links


def near_documents(docs: DataFrame, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``.

    Two documents are linked if they share at least ``percent`` of their joint five-word runs. A text of fewer
    than five words counts as one run; a NULL or blank text is linked with nothing. Rows that repeat a
    doc_id and its text get the same values. A row without doc_id is compared with nothing and has a NULL
    component and ``kept`` true. An empty table gives an empty result; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).select(
        "doc_id", F.xxhash64("text").alias("text_hash"), "text")
    sketched = stored(source.mapInArrow(_sketch_batches, _SKETCH_SCHEMA), "sketches")
    sets = stored(sketched.where("n_shingles > 0 and doc_id is not null").groupBy("set_high", "set_low").agg(
        F.min(F.struct("doc_id", "text_hash")).alias("entry"), F.first("n_shingles").alias("n_shingles"),
        F.first("sketch").alias("sketch")), "sets")
    links = _meetings(sets).join(source, ["doc_id", "text_hash"]).groupBy("band", "low", "high").applyInArrow(
        _links_in_block(percent), "a long, b long")
    components = connected_components(links)
    first = sets.select("set_high", "set_low", F.col("entry.doc_id").alias("id")).join(components, "id", "left")
    first = first.select("set_high", "set_low", F.coalesce("component", "id").alias("component"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return sketched.join(first, ["set_high", "set_low"], "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def _meetings(sets: DataFrame) -> DataFrame:
    """Entries that agree on a band, with the band and the pair of blocks they are compared in."""
    width = 2 * BAND
    bands = F.array(*[F.xxhash64(F.lit(i), F.substring("sketch", 1 + i * width, width))
                      for i in range(REGISTERS // BAND)])
    banded = sets.select("entry", "n_shingles", F.explode(bands).alias("band"))
    met = banded.groupBy("band").agg(
        F.count("*").alias("n"), F.sum("n_shingles").alias("members"),
        F.sum(F.xxhash64("entry").cast("decimal(20,0)")).alias("who")).where("n > 1")
    # Where the same entries meet in several bands, one comparison is enough.
    met = met.groupBy("n", "who").agg(F.min("band").alias("band"), F.first("members").alias("members"))
    blocks = F.greatest(F.ceil(F.col("n") / BLOCK_SETS), F.ceil(F.col("members") / BLOCK_MEMBERS)).cast("int")
    own = F.pmod(F.xxhash64("entry"), F.col("blocks")).cast("int")
    pairs = banded.join(met.select("band", blocks.alias("blocks")), "band").select(
        "band", "entry", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    pairs = pairs.select("band", "entry", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    return pairs.join(sets.select("entry", "sketch"), "entry").select(
        "entry.doc_id", "entry.text_hash", "sketch", "band", "low", "high")


def without_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without near duplicates: one document of each component stays, in all its columns.

    Rows that repeat both doc_id and text are one document. Documents without doc_id stay.
    """
    later = near_documents(docs, percent).where("not kept").select("doc_id").distinct()
    mark = "text_hash"
    while mark in docs.columns:
        mark += "_"
    left = docs.join(later, "doc_id", "left_anti").withColumn(mark, F.xxhash64("text"))
    return left.dropDuplicates(["doc_id", mark]).select(docs.columns)
