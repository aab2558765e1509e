"""Whitened embeddings: principal components from exactly added squares.

Entries become whole numbers, so every total is exact whatever the order of the rows. No products of two dimensions
are added up: the squares of each dimension and of each sum of two dimensions are, after centring, and since
``var(a + b) = var(a) + var(b) + 2 cov(a, b)`` they give all covariances. Tasks add up their own rows first. Only
totals reach the driver, one for each pair of dimensions, however many rows there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curato.llm.work import ship_package, stored

# Rows worked on at once; with whole numbers below NARROW their squares add up within 64 bits.
ROWS, NARROW = 4096, 1 << 23
# Totals travel as two decimals, so that they never overflow one.
_PART = 10**19


def whole_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", steps: int = 256) -> DataFrame:
    """``vec_id`` and ``x``, the entries times ``steps`` rounded down, of all rows whose vector is whole and finite.

    Shorter vectors are filled up with zeros, so all have the length of the longest.
    """
    vector = F.transform(vector_col, lambda c: c.cast("double"))
    finite = F.forall("v", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    usable = vectors.select(F.col(id_col).cast("long").alias("vec_id"), vector.alias("v")).where(finite)
    width = usable.agg(F.max(F.size("v"))).first()[0] or 0
    whole = F.transform("v", lambda c: F.floor(c * steps))
    return usable.select("vec_id", F.concat(whole, F.array_repeat(F.lit(0).cast("long"), width - F.size("v"))).alias("x"))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """First column and matrix of the last one, a bounded number of rows at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            part = batch.slice(start, ROWS)
            yield part.column(0), part.column(part.num_columns - 1).flatten().to_numpy().reshape(part.num_rows, -1)


def _centred(x: np.ndarray, centre: list[int]) -> np.ndarray:
    """Exact differences; large numbers become Python's own, which cannot overflow."""
    largest = max(int(x.max(initial=0)), -int(x.min(initial=0)), *map(abs, centre))
    kind = np.int64 if largest < NARROW else object
    return x.astype(kind) - np.array(centre, kind)


def _totals(vectors: DataFrame, terms: Callable[[np.ndarray], np.ndarray]) -> list[int]:
    """Exact totals of ``terms`` over all rows; it maps a matrix of rows to the sums of its terms."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for _, x in _blocks(batches):
            found = terms(x).astype(object)
            total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(total))),
                 *(pa.array(part.tolist(), pa.decimal128(38, 0)) for part in (total // _PART, total % _PART))],
                names=["term", "high", "low"])

    rows = vectors.mapInArrow(add, "term long, high decimal(38,0), low decimal(38,0)") \
        .groupBy("term").agg(F.sum("high").alias("high"), F.sum("low").alias("low")).orderBy("term").collect()
    return [int(r.high) * _PART + int(r.low) for r in rows]


def _squares(y: np.ndarray) -> np.ndarray:
    """Added squares of every dimension (on the diagonal) and of every sum of two dimensions (above it)."""
    width = y.shape[1]
    out = np.zeros((width, width), object)
    for i in range(width):
        pairs = y[:, i:] + y[:, i:i + 1]
        pairs[:, 0] = y[:, i]
        out[i, i:] = (pairs * pairs).sum(axis=0)
    return out.ravel()


def _covariance(squares: list[int], left: list[int], n: int) -> np.ndarray:
    """Covariances with divisor ``n`` from added squares; ``left`` is each dimension's sum after centring."""
    width = len(left)
    sums = np.array(left, object)
    both = np.add.outer(sums, sums)
    np.fill_diagonal(both, sums)
    variance = n * np.array(squares, object).reshape(width, width) - both * both  # times n squared, still exact
    own = variance.diagonal()
    cross = (variance - np.add.outer(own, own)) // 2
    np.fill_diagonal(cross, own)
    upper = np.triu((cross / n**2).astype(float))
    return upper + np.triu(upper, 1).T


def whitened_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                     components: int = 4, steps: int = 256) -> DataFrame:
    """Each usable vector on the leading components of all distinct ones, scaled to unit variance.

    Returns ``vec_id``, ``component`` (1 explains most), ``n`` (distinct vectors), ``deviation`` (decimal: added squares
    of n times the distance from the mean; NULL beyond 38 digits), ``whitened``, ``explained`` (share of the variance)
    and ``identity_error`` (how far the covariance of all whitened distinct vectors is from the identity).

    Vectors that are NULL or hold NULL, NaN or infinite entries give no rows; repeated rows and NULL ids are treated like
    others. Components without variance are left out, so a table with fewer than two distinct vectors gives no rows.
    Other columns are ignored.
    """
    ship_package(vectors.sparkSession)
    rows = whole_vectors(vectors, id_col, vector_col, steps)
    fit = stored(rows.select("x").distinct(), "distinct-vectors")
    n, *sums = _totals(fit, lambda x: np.append(len(x), _centred(x, [0]).sum(axis=0))) or [0]
    centre = [s // n for s in sums]
    left = [s - n * c for s, c in zip(sums, centre)]
    base = np.zeros((0, 0))
    values = np.zeros(0)
    if sums:
        base = _covariance(_totals(fit, lambda x: _squares(_centred(x, centre))), left, n)
        values, axes = np.linalg.eigh(base)
        values, axes = values[::-1], axes[:, ::-1]
    keep = int((values[:components] > len(sums) * np.finfo(float).eps * max(values, default=0)).sum())
    if not keep:
        return vectors.sparkSession.createDataFrame([], "vec_id long, component int, n long, deviation decimal(38,0), "
                                                        "whitened double, explained double, identity_error double")
    scaled = axes[:, :keep] / np.sqrt(values[:keep])
    rest = np.array([r / n for r in left])

    def project(y: np.ndarray) -> pa.Array:
        flat = ((y.astype(float) - rest) @ scaled).ravel()
        return pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, keep, np.int32)), pa.array(flat))

    def project_fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, x in _blocks(batches):
            yield pa.RecordBatch.from_arrays([project(_centred(x, centre))], names=["w"])

    def project_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        remainder = np.array(left, object)
        for ids, x in _blocks(batches):
            y = _centred(x, centre)
            deviation = n * n * (y * y).sum(axis=1).astype(object) - 2 * n * (y.astype(object) @ remainder) + remainder @ remainder
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array([d if d < 10**38 else None for d in deviation], pa.decimal128(38, 0)), project(y)],
                names=["vec_id", "deviation", "w"])

    pairs = [(i, j) for i in range(keep) for j in range(i, keep)]
    found = fit.mapInArrow(project_fit, "w array<double>").agg(
        *[F.covar_pop(F.col("w")[i], F.col("w")[j]).alias(f"c{i}_{j}") for i, j in pairs]).first()
    error = max(abs(c - (i == j)) for c, (i, j) in zip(found, pairs))
    share = F.array(*[F.lit(float(v)) for v in values[:keep] / np.trace(base)])
    return rows.mapInArrow(project_rows, "vec_id long, deviation decimal(38,0), w array<double>") \
        .select("vec_id", "deviation", F.posexplode("w").alias("at", "whitened")) \
        .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                share[F.col("at")].alias("explained"), F.lit(float(error)).alias("identity_error"))
