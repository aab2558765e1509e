"""Quality grades: ordinal cumulative-link regression on hashed text.

One set of weights gives every text a position on a scale, and ordered thresholds cut the scale into grades. So
ratings with any number of grades train one model, which gives each text an expected grade and the probability of
reaching a wanted grade. Features are the text's byte sequences of one to four bytes, hashed and taken as shares
of the text, which covers spelling, punctuation and layout in any language. Words that repeat the one before them
have a feature of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curato.llm import text_arrays
from curato.llm.work import bounded_sample, ship_package, stored

# Hashed features; rated documents to learn from at most; passes over them; documents for each update; learning rate.
FEATURES, TRAINING_ROWS, PASSES, BATCH, RATE = 1 << 17, 5_000, 8, 32, 0.5
LONGEST, REPEATED = 4, 0
# Bytes of text scored at once; each takes about 170 bytes of memory.
SCORED_BYTES = 1 << 17


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers of all texts, where each text's begin, and each text's number of features (1 at least)."""
    data, offsets = text_arrays.utf8(texts)
    value, out = np.zeros(len(data), np.uint32), np.empty((len(data), LONGEST), np.int32)
    for n in range(LONGEST):
        # A sequence that would begin before its text repeats the shorter one.
        fits = np.ones(len(data), bool)
        for i in range(n):
            at = offsets[:-1] + i
            fits[at[at < offsets[1:]]] = False
        shifted = np.zeros(len(data), np.uint32)
        shifted[n:] = data[:len(data) - n]
        value = np.where(fits, value | (shifted << np.uint32(8 * n)), value)
        out[:, n] = ((value + np.uint32(n)) * np.uint32(0x9E3779B1)) >> np.uint32(32 - 17)
    found = text_arrays.words(texts)
    again = np.flatnonzero(found.hashes[1:] == found.hashes[:-1]) + 1
    edges = np.zeros(len(data) + 1, np.int32)
    edges[found.starts[again]] += 1
    edges[found.ends[again]] -= 1
    out[np.cumsum(edges[:-1]) > 0, 0] = REPEATED
    return out.ravel(), offsets * LONGEST, np.maximum(np.diff(offsets) * LONGEST, 1)


def positions(weights: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Where texts stand on the scale."""
    feature, edges, n = features(texts)
    total = np.concatenate([[0], np.cumsum(weights[feature], dtype=np.float64)])
    return np.diff(total[edges]) / np.sqrt(n)


def tails(position: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Probability of each grade above the lowest, or a better one."""
    return 1 / (1 + np.exp(-np.clip(position[:, None] - thresholds, -30, 30)))


def train(texts: pa.Array, grades: np.ndarray, levels: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds that make the given grades (0 to ``levels`` - 1) most likely."""
    weights, squares = np.zeros(FEATURES), np.full(FEATURES, 1e-6)
    thresholds, steps = np.arange(levels - 1) - (levels - 2) / 2, np.full(levels - 1, 1e-6)
    order = np.random.default_rng(0)
    for _ in range(PASSES):
        shuffled = order.permutation(len(texts))
        for start in range(0, len(texts), BATCH):
            rows = shuffled[start:start + BATCH]
            feature, edges, n = features(texts.take(pa.array(rows)))
            owner, share = np.repeat(np.arange(len(rows)), np.diff(edges)), 1 / np.sqrt(n)
            position = np.bincount(owner, weights[feature], len(rows)) * share
            tail = np.pad(tails(position, thresholds), ((0, 0), (1, 1)), constant_values=((0, 0), (1, 0)))
            at, grade = np.arange(len(rows)), grades[rows]
            above, below = tail[at, grade], tail[at, grade + 1]
            # Slopes of the negative log-likelihood along the scale and the thresholds.
            slope = above + below - 1
            likely = np.maximum(above - below, 1e-9)
            bounds = np.bincount(grade, above * (1 - above) / likely, levels)[1:] - np.bincount(
                grade, below * (1 - below) / likely, levels)[:-1]
            gradient = np.bincount(feature, (slope * share)[owner], FEATURES) / len(rows)
            squares += gradient ** 2
            weights -= RATE * gradient / np.sqrt(squares)
            steps += (bounds / len(rows)) ** 2
            thresholds = np.maximum.accumulate(thresholds - RATE * bounds / len(rows) / np.sqrt(steps))
    return weights, thresholds


def _train_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found = list(batches)
    texts, grades = (pa.chunked_array([b.column(i) for b in found], t).combine_chunks() for i, t in enumerate((pa.string(), pa.int64())))
    levels, grades = np.unique(grades.to_numpy(zero_copy_only=False), return_inverse=True)
    weights, thresholds = train(texts, grades, len(levels)) if len(levels) > 1 else (np.zeros(FEATURES), np.zeros(0))
    yield pa.RecordBatch.from_arrays(
        [pa.array([x.tolist()]) for x in (weights.astype(np.float32), thresholds, levels)], schema=pa.schema([
            ("weights", pa.list_(pa.float32())), ("thresholds", pa.list_(pa.float64())), ("levels", pa.list_(pa.int64()))]))


def quality_model(docs: DataFrame, ratings: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  grade_col: str = "quality", rows: int = TRAINING_ROWS) -> DataFrame:
    """One row with ``weights``, ``thresholds`` and grades (``levels``), learnt from up to ``rows`` rated documents.

    Grades are integers, higher being better; NULL ones are left out. The sample depends on the ids alone, and one task
    learns from it.
    """
    ship_package(docs.sparkSession)
    sample = bounded_sample(ratings.where(F.col(grade_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(grade_col).cast("long").alias("grade")), rows)
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return stored(texts.join(F.broadcast(sample), "id").orderBy("id", F.xxhash64("text")).select("text", "grade").coalesce(1).mapInArrow(
        _train_batches, "weights array<float>, thresholds array<double>, levels array<long>"), "quality-model")


def _grades(texts: Column, model: DataFrame, least: int | None) -> Column:
    """Expected grade and probability of grade ``least`` or better, as a struct."""
    learnt = model.first()
    levels, thresholds = (np.array(learnt[c] if learnt else [], float) for c in ("levels", "thresholds"))
    wanted = len(levels) - 1 if least is None else int(np.searchsorted(levels, least))
    weights = np.array(learnt["weights"] if learnt else np.zeros(FEATURES), np.float32)
    shared = model.sparkSession.sparkContext.broadcast(weights)

    def grade(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for series in batches:
            values = pa.array(series, pa.string())
            position = np.concatenate([np.zeros(0), *(positions(shared.value, values[a:b]) for a, b in text_arrays.groups(values, SCORED_BYTES))])
            tail = tails(position, thresholds)
            expected = levels[0] + tail @ np.diff(levels) if len(levels) else np.full(len(position), np.nan)
            reached = tail[:, wanted - 1] if 0 < wanted < len(levels) else np.full(len(position), float(wanted <= 0))
            yield pd.DataFrame({"expected_grade": expected, "probability": reached})

    return F.pandas_udf(grade, "expected_grade double, probability double")(texts)


def document_grades(docs: DataFrame, model: DataFrame, least: int | None = None, probability: float = 0.5,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``expected_grade``, the ``probability`` of grade ``least`` or better (the best
    grade unless given), and ``selected``: whether that reaches the wanted probability.

    NULL and blank texts are graded as texts without features. A model that saw fewer than two grades selects every
    document, with probability 1. NULL ids and repeated rows are graded like all others.
    """
    ship_package(docs.sparkSession)
    found = docs.select(F.col(id_col).alias("doc_id"), _grades(F.col(text_col), model, least).alias("x"))
    return found.select("doc_id", "x.expected_grade", "x.probability", (F.col("x.probability") >= probability).alias("selected"))


def of_good_quality(docs: DataFrame, model: DataFrame, least: int | None = None, probability: float = 0.5,
                    text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``document_grades`` selects, in all their columns."""
    ship_package(docs.sparkSession)
    return docs.where(_grades(F.col(text_col), model, least)["probability"] >= probability)
