"""Draw the documents most like a target: importance resampling over hashed runs of one to three words.

An Aho-Corasick automaton holds the distinct words of a group of texts, each between two blanks, with the word's CRC-32
and length. One scan of the texts gives these for every word in order. The CRC of a run of words follows from those of
its words and their lengths, so no run is ever written out as a string. Buckets of the CRC are counted over the corpus
and over the target; a document weighs the more, the more of its runs are commoner in the target.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from operator import itemgetter
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curato.llm.text_arrays import groups
from curato.llm.work import ship_package, stored

# Words in a row that make a feature, at most, and the buckets they are counted in.
RUN, BUCKETS = 3, 10_000
# Bytes of text for which one automaton is built; a longer text is scanned in pieces of this size, cut between words.
SCAN_BYTES = 1 << 21

# Every byte that ends a word becomes a blank, and A to Z become a to z. Bytes beyond ASCII belong to words.
_FOLD = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def _zero_byte_tables(powers: int = 40) -> np.ndarray:
    """For each power of two, what that many zero bytes make of a CRC register, by the register's four bytes."""
    one = np.array([[zlib.crc32(b"\0", (b << 8 * i) ^ 0xFFFFFFFF) ^ 0xFFFFFFFF for b in range(256)] for i in range(4)], np.uint32)
    # zlib inverts the register before and after; undone here, the step is linear.
    tables = [one]
    for _ in range(powers - 1):
        tables.append(_through(tables[-1], tables[-1]))
    return np.stack(tables)


def _through(table: np.ndarray, register: np.ndarray) -> np.ndarray:
    return (table[0][register & 255] ^ table[1][register >> 8 & 255] ^ table[2][register >> 16 & 255] ^ table[3][register >> 24])


_ZEROS = _zero_byte_tables()


def joined_crc(left: np.ndarray, right: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of two strings put together, from their CRCs and the length of the right one."""
    out = left.copy()
    for power in range(int(length.max(initial=0)).bit_length()):
        at = np.flatnonzero(length >> power & 1)
        out[at] = _through(_ZEROS[power], out[at])
    return out ^ right


class Scan(NamedTuple):
    """CRC and bytes of every word, in order; ``first[i]`` to ``first[i + 1]`` are the words of text ``i``."""

    crcs: np.ndarray
    lengths: np.ndarray
    first: np.ndarray


def _pieces(text: bytes) -> Iterator[str]:
    """The text in pieces of bounded size that begin and end with a blank; only a longer word makes a longer piece."""
    start = 0
    while start < len(text) - 1:
        stop = len(text) - 1
        if stop - start > SCAN_BYTES:
            stop = text.rfind(b" ", start + 1, start + SCAN_BYTES)
            stop = stop if stop > 0 else text.find(b" ", start + 1)
        yield text[start:stop + 1].decode("latin-1")
        start = stop


def scan(texts: pa.Array) -> Scan:
    """All words of the texts."""
    raw = [b"" if t is None else t.encode() for t in texts.to_pylist()]
    text = (b" " + b" ".join(raw) + b" ").translate(_FOLD)
    crcs, lengths = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
    for piece in _pieces(text):
        words = list(set(piece.split(" ")) - {""})
        if not words:
            continue
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for i, word in enumerate(words):
            automaton.add_word(f" {word} ", i)
        automaton.make_automaton()
        found = np.fromiter(map(itemgetter(1), automaton.iter(piece)), np.int64)
        crcs.append(np.array([zlib.crc32(w.encode("latin-1")) for w in words], np.uint32)[found])
        lengths.append(np.array([len(w) for w in words])[found])
    data = np.frombuffer(text, np.uint8)
    starts = np.flatnonzero((data[1:] != 32) & (data[:-1] == 32)) + 1
    edges = 1 + np.cumsum([0, *(len(t) + 1 for t in raw)])
    return Scan(np.concatenate(crcs), np.concatenate(lengths), np.searchsorted(starts, edges))


def features(found: Scan) -> tuple[np.ndarray, np.ndarray]:
    """Texts and buckets of all runs of one to three words joined by a blank, repeats included."""
    owner = np.repeat(np.arange(len(found.first) - 1), np.diff(found.first))
    texts, buckets, crcs = [owner], [found.crcs % BUCKETS], found.crcs
    # A blank before each word, so that a run grows by one join.
    blank = np.full(len(found.crcs), zlib.crc32(b" "), np.uint32)
    spaced = joined_crc(blank, found.crcs, found.lengths)
    for more in range(1, RUN):
        crcs = joined_crc(crcs[:-1], spaced[more:], found.lengths[more:] + 1)
        own = owner[:len(crcs)] == owner[more:]
        texts.append(owner[:len(crcs)][own])
        buckets.append(crcs[own] % BUCKETS)
    return np.concatenate(texts), np.concatenate(buckets)


def bucket_counts(texts: DataFrame, text_col: str = "text") -> np.ndarray:
    """How many features of all texts fall in each bucket; tasks count their own texts first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for start, stop in groups(batch.column(0), SCAN_BYTES):
                total += np.bincount(features(scan(batch.column(0)[start:stop]))[1], minlength=BUCKETS)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["bucket", "features"])

    out = np.zeros(BUCKETS, np.int64)
    for row in texts.select(F.col(text_col).alias("text")).mapInArrow(count, "bucket long, features long") \
            .groupBy("bucket").agg(F.sum("features").alias("features")).collect():
        out[row.bucket] = row.features
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm by which each bucket is commoner in the target, rounded down; each count is one higher."""
    ratio = (target + 1) * float(corpus.sum() + BUCKETS) / ((corpus + 1) * float(target.sum() + BUCKETS))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def document_weights(docs: DataFrame, gains: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight``, the gains of all its features together."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.columns
            for start, stop in groups(texts, SCAN_BYTES):
                found = scan(texts[start:stop])
                text, bucket = features(found)
                total = np.bincount(text, gains[bucket], stop - start).astype(np.int64)  # whole numbers, so exact
                yield pa.RecordBatch.from_arrays(
                    [ids[start:stop], pa.array(np.diff(found.first)), pa.array(np.bincount(text, minlength=stop - start)),
                     pa.array(total)], names=["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")) \
        .mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def ranked(rows: DataFrame, *order: Column) -> DataFrame:
    """``rows`` with ``rank`` from 1 in the given order, over all tasks.

    The rows are range-sorted and written once; each task's share then starts where the ones before it end, so no task
    sees more than its own rows.
    """
    spark = rows.sparkSession
    place = stored(rows.orderBy(*order).withColumn("place", F.monotonically_increasing_id()), "ranked") \
        .withColumns({"task": F.shiftright("place", 33), "place": F.col("place").bitwiseAND((1 << 33) - 1)})
    sizes = place.groupBy("task").count().orderBy("task").collect()  # one row for each task
    starts = np.cumsum([0, *(r["count"] for r in sizes)]).tolist()
    before = spark.createDataFrame([(r["task"], s) for r, s in zip(sizes, starts)], "task long, before long")
    return place.join(F.broadcast(before), "task").withColumn("rank", F.col("before") + F.col("place") + 1) \
        .select(*rows.columns, "rank")


def resampled(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42,
              id_col: str = "doc_id", text_col: str = "text", target_col: str = "text") -> DataFrame:
    """Every document with its weight, and the ``rank`` of those drawn.

    Of the documents with ``least_words`` words or more, ``percent`` in a hundred are drawn without replacement, with
    chances in proportion to exp(weight / 1000): each weight gets noise that depends on ``seed`` and the id alone, and
    the highest ``score`` wins; ties go to the smaller id. Returns ``doc_id``, ``n_features``, ``weight``, ``score`` and
    ``rank`` (NULL: not drawn).

    NULL and empty texts have no features and weigh 0. A NULL id has no score and is drawn last. Repeated rows count and
    compete like others. An empty target or corpus is like one in which all buckets are equally common. Other columns
    are ignored.
    """
    ship_package(docs.sparkSession)
    gains = bucket_gains(bucket_counts(docs, text_col), bucket_counts(target, target_col))
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((draw.cast("double") + 0.5) / 4294967296.0)))
    scored = stored(document_weights(docs, gains, id_col, text_col).withColumn("score", F.col("weight") + noise), "weights")
    able = F.col("n_words") >= least_words
    kept = scored.where(able).count() * percent // 100
    drawn = ranked(scored.where(able), F.col("score").desc_nulls_last(), F.col("doc_id").asc_nulls_last())
    rank = F.when(F.col("rank") <= kept, F.col("rank"))
    columns = ["doc_id", "n_features", "weight", "score"]
    return drawn.select(*columns, rank.alias("rank")).unionByName(
        scored.where(~able).select(*columns, F.lit(None).cast("long").alias("rank")))
