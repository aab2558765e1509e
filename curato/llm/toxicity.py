"""Toxicity scores: FTRL-proximal logistic regression over hashed words, word pairs and skip-grams.

Every feature has its own learning rate, and L1 regularisation leaves only the features that tell the classes apart,
so the model is small enough to send to every executor. Features are the presence of words, of words' beginnings
(which cover inflected forms), of neighbouring words and of words with one between them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curato.llm import text_arrays
from curato.llm.work import bounded_sample, ship_package, stored

# Hashed features; labelled documents to learn from at most; passes over them; documents for each update.
FEATURES, TRAINING_ROWS, PASSES, BATCH = 1 << 20, 20_000, 8, 16
# Learning rate, its smoothing, and the L1 and L2 penalties.
ALPHA, BETA, L1, L2 = 3.0, 1.0, 5.0, 0.0


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Texts and feature numbers, repeats included."""
    found = text_arrays.words(texts, signs=False)
    h, owner, last = found.hashes, found.owners(), found.first[1:]
    place = np.arange(len(h))
    apart = text_arrays.mix(h[:-2] + np.uint64(3) * h[2:]) if len(h) > 2 else h[:0]
    text, feature = [owner, owner], [h, text_arrays.mix(found.stems)]
    for length, value in ((2, text_arrays.chained(h, 2)), (3, apart)):
        own = place[:len(value)] + length <= last[owner[:len(value)]]
        text.append(owner[:len(value)][own])
        feature.append(value[own])
    return np.concatenate(text), (np.concatenate(feature) >> np.uint64(44)).astype(np.int64)


def _distinct(text: np.ndarray, feature: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    both = np.unique(text * FEATURES + feature)
    return both // FEATURES, both % FEATURES


def train(texts: list[tuple[np.ndarray, int]]) -> np.ndarray:
    """Weights from documents' distinct features and labels; the last weight is the intercept."""
    z, n = np.zeros(FEATURES + 1), np.zeros(FEATURES + 1)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - L1, 0)
        return -shrunk / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    order = np.random.default_rng(0)
    for _ in range(PASSES):
        shuffled = order.permutation(len(texts))
        for start in range(0, len(texts), BATCH):
            part = [texts[i] for i in shuffled[start:start + BATCH]]
            at = np.concatenate([np.append(x, FEATURES) for x, _ in part])
            owner = np.repeat(np.arange(len(part)), [len(x) + 1 for x, _ in part])
            used, place = np.unique(at, return_inverse=True)
            w = weights(used)
            score = 1 / (1 + np.exp(-np.clip(np.bincount(owner, w[place]), -30, 30)))
            gradient = np.bincount(place, (score - [y for _, y in part])[owner])
            rate = (np.sqrt(n[used] + gradient ** 2) - np.sqrt(n[used])) / ALPHA
            z[used] += gradient - rate * w
            n[used] += gradient ** 2
    return weights(slice(None))


def _train_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    documents = []
    for batch in batches:
        texts, labels = batch.columns
        for start, stop in text_arrays.groups(texts):
            text, feature = _distinct(*features(texts[start:stop]))
            edges = np.searchsorted(text, np.arange(stop - start + 1))
            documents += [(feature[a:b].astype(np.int32), y) for a, b, y in
                          zip(edges[:-1], edges[1:], labels[start:stop].to_pylist())]
    weights = train(documents) if documents else np.zeros(0)
    kept = np.flatnonzero(weights)
    yield pa.RecordBatch.from_arrays([pa.array(kept), pa.array(weights[kept])], names=["feature", "weight"])


def toxicity_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", rows: int = TRAINING_ROWS) -> DataFrame:
    """``feature`` and ``weight`` of a model learnt from the texts of up to ``rows`` labelled documents.

    Labels other than 0 and 1 are left out. The sample depends on the ids alone, and one task learns from it.
    """
    ship_package(docs.sparkSession)
    sample = bounded_sample(labels.where(F.col(label_col).isin(0, 1)).select(
        F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")), rows)
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return stored(texts.join(F.broadcast(sample), "id").orderBy("id", F.xxhash64("text")).select("text", "label").coalesce(1).mapInArrow(
        _train_batches, "feature long, weight double"), "toxicity-model")


def toxicity_scores(docs: DataFrame, model: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id`` and ``score`` from 0 to 1, higher where the text is likelier toxic.

    Whole texts count. NULL and blank texts get the model's base rate, and so does every text if the model is
    empty (0.5 then). NULL ids and repeated rows are scored like all others; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    learnt = model.toPandas()  # at most FEATURES rows; L1 leaves a few thousand
    weights = np.zeros(FEATURES + 1, np.float32)
    weights[learnt["feature"]] = learnt["weight"]
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = shared.value
        for batch in batches:
            ids, texts = batch.columns
            for start, stop in text_arrays.groups(texts):
                text, feature = features(texts[start:stop])
                telling = weights[feature] != 0
                text, feature = _distinct(text[telling], feature[telling])
                total = np.bincount(text, weights[feature], stop - start) + weights[-1]
                yield pa.RecordBatch.from_arrays([ids[start:stop], pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))],
                                                 names=["doc_id", "score"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")) \
        .mapInArrow(score, "doc_id long, score double")
