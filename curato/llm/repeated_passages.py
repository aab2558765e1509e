"""Repeated passages: winnowed line hashes, joined by position and extended word by word.

A passage seldom starts where a line does, so a line here is any stretch of ``LINE`` words. The smallest hash in every
window of lines is a fingerprint; two documents that share ``MIN_WORDS`` words in a row always share one. Each
fingerprint is joined with the first document and place that holds it, and the match is extended both ways as far as
the words agree. Where that first holder does not share the whole window, a later document may: such windows are joined
among themselves, whole. Runs of ``MIN_WORDS`` words or more are deleted, and their first occurrence stays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curato.llm import text_arrays
from curato.llm.work import ship_package, stored

MIN_WORDS, LINE = 50, 20
# Words compared at once on either side of all places; longer matches are then followed one by one.
NEAR = 64


def _slide(x: np.ndarray, width: int, smaller: Callable) -> np.ndarray:
    """The smallest (or largest) of every ``width`` neighbours."""
    span = 1
    while 2 * span <= width:
        x, span = smaller(x[:-span], x[span:]), 2 * span
    rest = width - span
    return smaller(x[:len(x) - rest], x[rest:]) if rest else x


def fingerprints(found: text_arrays.Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and word positions (over all texts) of the smallest line in each window."""
    window = MIN_WORDS - LINE + 1
    lines = text_arrays.rolled(found.hashes, LINE)
    if len(lines) < window:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    lowest = _slide(lines, window, np.minimum)
    start = np.arange(len(lowest))
    lowest[start + MIN_WORDS > found.first[1:][found.owners()[:len(lowest)]]] = 0  # it would cross into the next text
    around = _slide(np.pad(lowest, window - 1), window, np.maximum)
    chosen = np.flatnonzero((around == lines) & (lines > 0))
    return lines[chosen], chosen


def _fingerprint_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, texts = batch.columns
        for start, stop in text_arrays.groups(texts):
            found = text_arrays.words(texts[start:stop])
            value, at = fingerprints(found)
            owner = found.owners()[at] if len(at) else at
            yield pa.RecordBatch.from_arrays(
                [pa.array(value.view(np.int64)), ids.take(pa.array(owner + start)),
                 pa.array((at - found.first[owner]).astype(np.int32))], names=["line", "doc_id", "place"])


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many words two stretches have in common from their beginning."""
    n, done, step = min(len(a), len(b)), 0, 64
    while done < n:
        differ = np.flatnonzero(a[done:min(n, done + step)] != b[done:min(n, done + step)])
        if len(differ):
            return done + int(differ[0])
        done, step = done + step, step * 2
    return n


def _near(words: np.ndarray, others: np.ndarray, at: np.ndarray, other: np.ndarray, step: int) -> np.ndarray:
    """How many of the next ``NEAR`` words agree from each pair of places on, forwards or backwards."""
    ahead = np.arange(NEAR) * step
    i, j = at[:, None] + ahead, other[:, None] + ahead
    same = (i >= 0) & (i < len(words)) & (j >= 0) & (j < len(others))
    same[same] = words[i[same]] == others[j[same]]
    return np.where(same.all(1), NEAR, same.argmin(1))


def shared_stretches(words: np.ndarray, others: np.ndarray, at: np.ndarray, other: np.ndarray) -> np.ndarray:
    """For each pair of matching places of two texts, the place in the first and the words around it that agree."""
    out = []
    for k in range(0, len(at), 4096):
        here, there = at[k:k + 4096], other[k:k + 4096]
        before, after = _near(words, others, here - 1, there - 1, -1), _near(words, others, here, there, 1)
        start, stop, last = here - before, here + after, {}
        for i in np.flatnonzero((before == NEAR) | (after == NEAR)):
            x, y = int(here[i]), int(there[i])
            low, high = last.get(x - y, (0, 0))
            if not low <= x < high:
                low, high = x - _agreeing(words[:x][::-1], others[:y][::-1]), x + _agreeing(words[x:], others[y:])
                last[x - y] = low, high
            start[i], stop[i] = low, high
        out.append(np.stack([here, start, stop], 1))
    return np.concatenate(out) if out else np.zeros((0, 3), np.int64)


def unsettled_windows(words: np.ndarray, stretches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows of ``MIN_WORDS`` words, as hashes and places, that no first holder of a fingerprint holds.

    Each stretch alone is asked: a window that only several of them cover together may be the first of its kind.
    """
    at, start, stop = stretches.T
    reach, last = MIN_WORDS - LINE, len(words) - MIN_WORDS
    part = (start > np.maximum(0, at - reach)) | (stop < np.minimum(at, last) + MIN_WORDS)
    if last < 0 or not part.any():
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    held = np.zeros(len(words) + 1, np.int64)  # how far a stretch reaches that begins at a word or before it
    np.maximum.at(held, start, stop)
    held = np.maximum.accumulate(held)
    at = at[part, None]
    lines = text_arrays.rolled(words, LINE)
    lowest = _slide(lines, reach + 1, np.minimum)
    place = at - np.arange(reach + 1)
    inside = np.clip(place, 0, last)
    unsettled = (place == inside) & (held[inside] < inside + MIN_WORDS) & (lowest[inside] == lines[at])
    places = np.unique(place[unsettled])
    return text_arrays.rolled(words, MIN_WORDS)[places].view(np.int64), places


def joined_runs(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and stops of the stretches that ``runs`` cover together.

    Each earlier text that shares a passage gives a run of its own; joined, they are never more than the text has room for.
    """
    if not len(runs):
        return runs[:, 0], runs[:, 1]
    start, stop = runs[np.argsort(runs[:, 0], kind="stable")].T
    reach = np.maximum.accumulate(stop)
    apart = np.flatnonzero(start[1:] > reach[:-1])
    return start[np.append(0, apart + 1)], reach[np.append(apart, len(reach) - 1)]


def _lists(rows: list[tuple[np.ndarray, np.ndarray]], names: list[str], types: list[pa.DataType]) -> pa.Array:
    """One list of structs for each pair of arrays."""
    ends = np.cumsum([0, *(len(row[0]) for row in rows)])
    columns = [pa.array(np.concatenate([row[i] for row in rows])).cast(kind) for i, kind in enumerate(types)]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(columns, names))


def _match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, hashes, texts, sources = batch.columns
        runs, unsettled = [], []
        for i in range(len(texts)):
            matched = sources[i].values
            found = text_arrays.words(pa.concat_arrays([texts.slice(i, 1), matched.field("text")]))
            own, *others = np.split(found.hashes, found.first[1:-1])
            stretches = []
            for places, other in zip(matched.field("places"), others):
                at, there = (places.values.field(name).to_numpy().astype(np.int64) for name in ("place", "first_place"))
                # Where rows share an id, some places belong to the other row's words.
                inside = (at + LINE <= len(own)) & (there + LINE <= len(other))
                stretches.append(shared_stretches(own, other, at[inside], there[inside]))
            stretches = np.concatenate(stretches)
            runs.append(joined_runs(stretches[stretches[:, 2] - stretches[:, 1] >= MIN_WORDS, 1:]))
            unsettled.append(unsettled_windows(own, stretches))
        if len(texts):
            yield pa.RecordBatch.from_arrays(
                [ids, hashes, _lists(runs, ["start", "stop"], [pa.int32()] * 2),
                 _lists(unsettled, ["window", "place"], [pa.int64(), pa.int32()])],
                names=["doc_id", "text_hash", "runs", "unsettled"])


def cut_runs(texts: pa.Array, runs: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The texts without the words of their ``runs``, and how many words and separate passages each text lost."""
    found, count = text_arrays.words(texts), len(texts)
    text = np.repeat(np.arange(count), runs.value_lengths().to_numpy())
    turns = np.zeros(len(found.hashes) + 1, np.int64)
    for name, turn in (("start", 1), ("stop", -1)):
        np.add.at(turns, found.first[text] + runs.flatten().field(name).to_numpy(), turn)
    owner = found.owners()
    gone = np.flatnonzero(np.cumsum(turns)[:-1] > 0)
    # A word goes with the white space after it, but not with that before the next text.
    ends = np.minimum(np.append(found.starts, len(found.data))[1:], found.offsets[1:][owner])
    edges = np.zeros(len(found.data) + 1, np.int64)
    np.add.at(edges, found.starts[gone], 1)
    np.add.at(edges, ends[gone], -1)
    kept = np.cumsum(edges)[:-1] == 0
    offsets = np.append(0, np.cumsum(kept))[found.offsets].astype(np.int32)
    left = pa.Array.from_buffers(pa.string(), count, [None, pa.py_buffer(offsets), pa.py_buffer(found.data[kept])])
    begins = (np.diff(gone, prepend=-2) > 1) | (np.diff(owner[gone], prepend=-1) > 0)
    return left, np.bincount(owner[gone], minlength=count), np.bincount(owner[gone[begins]], minlength=count)


def _cut_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        others, texts, runs = batch.columns
        for start, stop in text_arrays.groups(texts):
            left, *lost = cut_runs(texts[start:stop], runs[start:stop])
            yield pa.RecordBatch.from_arrays([others[start:stop], left, *(pa.array(x, pa.int64()) for x in lost)],
                                             names=["others", "text", "removed_words", "removed_runs"])


def _later_holders(held: DataFrame, key: str, place: list[str], name: str) -> DataFrame:
    """Rows whose ``key`` an earlier place holds too, with that place as ``first``."""
    first = held.groupBy(key).agg(F.min(F.struct(*place)).alias("first"), F.count("*").alias("n"))
    # As a table of its own, so that Spark can split a key that very many documents hold over several tasks.
    first = stored(first.where("n > 1").select(key, "first"), name)
    return held.join(first, key).where(F.struct(*place) != F.col("first"))


def without_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with later repeats cut from their texts, plus ``removed_words`` and ``removed_runs``.

    Documents are in the order of their ids. The first of several copies stays whole, later ones lose all
    that they repeat and may end up empty. A NULL text stays NULL; a row without id is left as it is and no
    source for others. Rows that repeat an id are cut by their own text. An empty table gives an empty result. The two
    added columns replace columns of the same names.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("removed_words", "removed_runs")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    texts = texts.where("doc_id is not null and text is not null")
    lines = stored(texts.mapInArrow(_fingerprint_batches, "line long, doc_id long, place int"), "lines")
    places = _later_holders(lines, "line", ["doc_id", "place"], "first-lines").groupBy(
        F.col("doc_id").alias("later_id"), F.col("first.doc_id").alias("first_id")).agg(
        F.collect_list(F.struct("place", F.col("first.place").alias("first_place"))).alias("places"))
    # Both joins below take the same columns and rows of the texts, so Spark shuffles these once.
    sources = places.join(texts, places["first_id"] == texts["doc_id"]).groupBy("later_id").agg(
        F.collect_list(F.struct("text", "places")).alias("sources"))
    matches = stored(texts.join(sources, texts["doc_id"] == sources["later_id"]).select(
        "doc_id", F.xxhash64("text").alias("text_hash"), "text", "sources").mapInArrow(
        _match_batches, "doc_id long, text_hash long, runs array<struct<start int, stop int>>, "
                        "unsettled array<struct<window long, place int>>"), "matches")
    windows = matches.select("doc_id", "text_hash", F.inline("unsettled"))
    late = _later_holders(windows, "window", ["doc_id", "text_hash", "place"], "first-windows")
    runs = matches.select("doc_id", "text_hash", F.inline("runs")).union(
        late.select("doc_id", "text_hash", "place", F.col("place") + MIN_WORDS)).groupBy("doc_id", "text_hash").agg(
        F.collect_set(F.struct("start", "stop")).alias("runs"))
    runs = stored(runs, "runs")
    others = [f for f in docs.schema.fields if f.name != text_col]
    kind = ", ".join(f"`{f.name}`: {f.dataType.simpleString()}" for f in others)
    rows = docs.where(F.col(id_col).isNotNull()).select(
        F.struct(*[F.col(f"`{f.name}`") for f in others]).alias("others"), F.col(text_col).alias("text"),
        F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text_col).alias("text_hash"))
    # Only texts with runs go through Python. Both joins take the same rows, so Spark shuffles them once.
    cut = rows.join(runs, ["doc_id", "text_hash"]).select("others", "text", "runs").mapInArrow(
        _cut_batches, f"others struct<{kind}>, text string, removed_words long, removed_runs long")
    whole = rows.join(runs, ["doc_id", "text_hash"], "left_anti").select("others", "text", *[
        F.lit(0).cast("long").alias(c) for c in ("removed_words", "removed_runs")])
    cut = cut.union(whole).select(
        *[F.col("text").alias(c) if c == text_col else F.col(f"others.`{c}`").alias(c) for c in docs.columns],
        "removed_words", "removed_runs")
    nothing = F.lit(0).cast("long")
    return cut.union(docs.where(F.col(id_col).isNull()).withColumns({"removed_words": nothing, "removed_runs": nothing}))
