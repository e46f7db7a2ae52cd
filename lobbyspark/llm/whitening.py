"""Whitening of embeddings by shifted Cholesky QR.

The centred vectors are the rows of a tall matrix X.  A pass over them sums up the
small matrix X'X; its Cholesky factor R makes the rows of X R^-1 nearly orthogonal.
Two more passes do the same to the result and repair the rounding of the first, so
the product of the factors has the precision of a QR of X itself.  The singular
vectors and values of that product are the components and their deviations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lobbyspark.llm.vectors import integer_rows, usable

#: Added to every entry, in units of 1/1024.
OFFSET = 100_000
PASSES = 3
EPSILON = float(np.finfo(float).eps)


class Centre(NamedTuple):
    """The exact mean of n integer vectors: ``whole + rest / n``."""

    n: int
    whole: np.ndarray
    rest: np.ndarray


class Whitening(NamedTuple):
    """Components in columns, by falling variance, and the share of each in the total."""

    centre: Centre
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def apply(self, rows: np.ndarray) -> np.ndarray:
        """Centred rows along the components, each scaled to a variance of 1; 0 along one without variance."""
        scale = np.sqrt(self.variances, out=np.full(len(self.variances), np.inf), where=self.variances > 0)
        return rows @ self.components / scale


def _matrix(column: pa.Array, dimension: int) -> np.ndarray:
    return integer_rows(column, dimension) + OFFSET


def _centred(column: pa.Array, centre: Centre) -> np.ndarray:
    """Rows minus the mean.  Integers are subtracted first, so only the last step rounds."""
    return (_matrix(column, len(centre.whole)) - centre.whole) - centre.rest / centre.n


def _sum_cells(vectors: DataFrame, size: int, cells: Callable[[pa.Array], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all batches of an array of ``size`` numbers.

    Each task adds up its own; Spark adds the tasks' arrays, place by place.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((cells(batch.column(0)) for batch in batches if len(batch)), start=np.zeros(size, np.int64 if kind == "bigint" else float))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], ["cell", "value"])

    out = np.zeros(size, object if kind == "bigint" else float)
    for row in vectors.select("embedding").mapInArrow(add, f"cell bigint, value {kind}").groupBy("cell").agg(F.sum("value").alias("value")).collect():
        out[row.cell] = row.value
    return out


def find_centre(vectors: DataFrame) -> Centre:
    """The mean of all usable vectors, exact."""
    n, dimension = vectors.agg(F.count("*"), F.max(F.size("embedding"))).first()
    sums = _sum_cells(vectors, dimension or 0, lambda column: _matrix(column, dimension).sum(0), "bigint")
    return Centre(n, np.array([s // n for s in sums], np.int64), np.array([s % n for s in sums], np.int64))


def fit_whitening(vectors: DataFrame, k: int) -> Whitening:
    """The first ``k`` components of the covariance of all usable vectors, with divisor n.

    Each pass sends one small square matrix to the driver.
    """
    centre = find_centre(vectors)
    d = len(centre.whole)
    factors: list[np.ndarray] = []
    shift = 11 * (centre.n + d + 1) * EPSILON
    for _ in range(PASSES if d else 0):
        def products(column: pa.Array) -> np.ndarray:
            rows = _centred(column, centre).T
            for factor in factors:
                rows = np.linalg.solve(factor.T, rows)
            return (rows @ rows.T).ravel()

        gram = _sum_cells(vectors, d * d, products, "double").reshape(d, d)
        if not gram.any():  # all vectors are the same
            return Whitening(centre, np.eye(d)[:, :k], np.zeros(min(k, d)), np.zeros(min(k, d)))
        # The shift lets columns depend on each other.  The first pass needs the most; later ones
        # see nearly orthogonal columns, where a slight one only scales all variances by 1 + shift.
        factors.append(np.linalg.cholesky((gram + gram.T) / 2 + shift * np.trace(gram) * np.eye(d)).T)
        shift = d * EPSILON
    product = np.eye(d)
    for factor in factors:
        product = factor @ product
    _, deviations, components = np.linalg.svd(product)
    variances = deviations ** 2 / max(centre.n, 1)
    explained = variances / max(variances.sum(), np.finfo(float).tiny)
    real = np.where(explained > d * EPSILON, 1.0, 0.0)
    return Whitening(centre, components.T[:, :k], (variances * real)[:k], (explained * real)[:k])


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, in its worst entry.

    Components without variance do not count.
    """
    k = len(model.variances)

    def moments(column: pa.Array) -> np.ndarray:
        rows = model.apply(_centred(column, model.centre))
        return np.concatenate([(rows.T @ rows).ravel(), rows.sum(0)])

    sums = _sum_cells(vectors, k * k + k, moments, "double") / max(model.centre.n, 1)
    means = sums[k * k:]
    error = sums[:k * k].reshape(k, k) - np.outer(means, means) - np.diag((model.variances > 0).astype(float))
    return float(np.abs(error).max(initial=0))


def whiten(docs: DataFrame, k: int = 8) -> DataFrame:
    """Vectors along the first ``k`` components of their covariance, scaled to a variance of 1.

    One row per usable row of ``docs`` (vec_id, embedding) and component, from 1:
    vec_id, component, n, deviation, whitened, explained, identity_error.  Entries
    count as ``floor(1024 * entry)``; a vector is usable if neither it nor an entry
    is null or not finite, and shorter ones are filled up with zeros.  ``deviation``
    is n * n times the squared distance of the vector from the mean, exact.
    Repeated rows count as often as they occur.  ``whitened`` and ``explained`` are 0
    for components without variance; vectors have at most as many components as
    entries.
    """
    vectors = docs.where(usable()).select("vec_id", "embedding")
    model = fit_whitening(vectors, k)
    error, centre, k = identity_error(vectors, model), model.centre, len(model.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            m = len(batch)
            apart = _matrix(batch.column(1), len(centre.whole)) - centre.whole
            squares, mixed = (apart ** 2).sum(1).astype(object), (apart @ centre.rest).astype(object)
            deviation = centre.n ** 2 * squares - 2 * centre.n * mixed + sum(int(r) ** 2 for r in centre.rest)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(np.repeat(np.arange(m), k))), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), m)),
                 pa.array([Decimal(x) for x in np.repeat(deviation, k)], pa.decimal128(38, 0)),
                 pa.array(model.apply(apart - centre.rest / max(centre.n, 1)).ravel()), pa.array(np.tile(model.explained, m))],
                ["vec_id", "component", "deviation", "whitened", "explained"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    out = vectors.mapInArrow(project, f"vec_id {kind}, component int, deviation decimal(38,0), whitened double, explained double")
    return out.select("vec_id", "component", F.lit(centre.n).cast("bigint").alias("n"), "deviation", "whitened", "explained",
                      F.lit(error).alias("identity_error"))
