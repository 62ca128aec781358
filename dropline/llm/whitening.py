"""Whitening of vectors by Golub-Kahan-Lanczos bidiagonalisation.

The centred rows Y of a table of vectors stay where they are.  Every step of the bidiagonalisation is
one pass over them that computes both products, ``Y g`` and then its transpose product, and returns
one number per dimension.  A left vector is as long as the table, so it's never stored: it is kept as
the combination ``c`` of columns with ``u = Y c``, and its inner products with new vectors follow from
``Y' u``.  Both sides are therefore orthogonalised in full against all earlier vectors, and the singular
values of the small bidiagonal matrix are those of Y.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropline.llm.storage import written

#: Steps of the grid per unit, and the value of a zero entry.
STEPS, ZERO = 64, 1_000_000
#: Grid values end here on both sides; entries farther out take the last one.
FARTHEST = 2_000_000_000
#: Vectors handled at once.
BLOCK = 16_384
_EPS = np.finfo(float).eps


@dataclass(frozen=True)
class Whitening:
    """What the fit found; ``sums`` and ``n`` give the exact mean, columns of ``components`` are unit vectors."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float

    def project(self, grid: np.ndarray) -> np.ndarray:
        """Whitened coordinates of rows of grid values."""
        return _centred(grid, self.sums, self.n) @ self.components / np.sqrt(self.variances)


def on_grid(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``(key, x)`` with the grid values ``x`` of every vector that has entries, all of them finite."""
    cell = lambda c: F.floor(F.greatest(F.least(c.cast("double") * STEPS, F.lit(float(FARTHEST - ZERO))),  # a clamp
                                        F.lit(float(-FARTHEST)))) + ZERO
    sound = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))))
    return vectors.where(F.size(vector) > 0).where(sound).select(
        key, F.transform(vector, lambda c: cell(c).cast("int")).alias("x"))


def _rows(column: pa.Array) -> np.ndarray:
    """The equally long lists of a column as a matrix."""
    sizes = np.unique(np.diff(column.offsets.to_numpy()))
    if len(sizes) > 1:
        raise ValueError(f"vectors of {sizes.tolist()} dimensions can't be whitened together")
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            yield _rows(batch.column("x").slice(at, BLOCK))


def _centred(grid: np.ndarray, sums: np.ndarray, n: int) -> np.ndarray:
    """Rows minus their mean: whole steps are subtracted as integers, so large offsets cost no digits."""
    whole = sums // n
    return (grid - whole).astype(np.float64) - (sums - whole * n) / n


def _summed(fit: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum over all blocks of ``fit`` of a measured array; a task returns one array, Spark adds them up."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for block in _blocks(batches):
            part = measure(block)
            total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)],
                                             names=["at", "part"])

    parts = fit.mapInArrow(run, f"at int, part {kind}").groupBy("at").agg(F.sum("part").alias("total"))
    return np.array([total for _, total in sorted(parts.collect())])


def _orthogonal(v: np.ndarray, basis: list[np.ndarray]) -> np.ndarray:
    """``v`` without its parts along ``basis``, subtracted twice against rounding."""
    for _ in range(2 if basis else 0):
        known = np.array(basis)
        v = v - known.T @ (known @ v)
    return v


def bidiagonalise(product: Callable[[np.ndarray], tuple[np.ndarray, float]], dimensions: int, k: int
                  ) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest singular values of Y and its right singular vectors as columns.

    ``product(g)`` returns ``Y' Y g`` and the squared length of ``Y g``.  Steps go on until the leading
    vectors no longer change at double precision, or all dimensions are used up.
    """
    random = np.random.default_rng(5)
    right: list[np.ndarray] = []          # v
    left: list[np.ndarray] = []           # c, with u = Y c
    back: list[np.ndarray] = []           # Y' u
    alphas: list[float] = []
    betas: list[float] = []
    v, largest = random.normal(size=dimensions), 0.0
    v /= np.linalg.norm(v)
    while True:
        g = v
        for _ in range(2 if left else 0):
            g = g - np.array(left).T @ (np.array(back) @ g)
        turned, square = product(g)
        alpha = float(np.sqrt(square))
        largest = max(largest, alpha)
        if alpha <= largest * dimensions * _EPS:       # nothing new to the left: v adds no variance
            alpha, c, z = 0.0, np.zeros(dimensions), np.zeros(dimensions)
        else:
            c, z = g / alpha, turned / alpha
        right.append(v)
        left.append(c)
        back.append(z)
        alphas.append(alpha)
        following = _orthogonal(z, right)
        beta = float(np.linalg.norm(following))
        p, values, q = np.linalg.svd(np.diag(alphas) + np.diag(betas, 1))
        settled = len(alphas) >= k and np.all(beta * np.abs(p[-1, :k]) <= values[0] * _EPS)
        if len(right) == dimensions or (settled and beta > largest * dimensions * _EPS):
            return values[:k], (np.array(right).T @ q.T)[:, :k]
        if beta <= largest * dimensions * _EPS:        # a closed part: go on from a new direction
            beta, following = 0.0, _orthogonal(random.normal(size=dimensions), right)
        betas.append(beta)
        v = following / np.linalg.norm(following)


def fit_whitening(grid: DataFrame, k: int = 16) -> Whitening | None:
    """The ``k`` directions of largest variance over the distinct rows of ``grid(x)``, or as many as vary.

    Repeated vectors count once.  Returns None if no two vectors differ.
    """
    fit = written(grid.select("x").distinct(), "whitening").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counted = _summed(fit, lambda x: np.append(x.sum(axis=0, dtype=np.int64), len(x)), "long")
        if not len(counted) or counted[-1] < 2:
            return None
        sums, n = counted[:-1], int(counted[-1])

        def product(g: np.ndarray) -> tuple[np.ndarray, float]:
            def measure(x: np.ndarray) -> np.ndarray:
                y = _centred(x, sums, n)
                u = y @ g
                return np.append(u @ y, u @ u)
            total = _summed(fit, measure)
            return total[:-1], total[-1]

        values, vectors = bidiagonalise(product, len(sums), min(k, len(sums)))
        kept = values > values[0] * len(sums) * _EPS * 16
        variances, components = values[kept] ** 2 / n, vectors[:, kept]

        def spread(x: np.ndarray) -> np.ndarray:
            y = _centred(x, sums, n)
            w = y @ components / np.sqrt(variances)
            return np.concatenate([(w.T @ w).ravel(), w.sum(axis=0), [np.square(y).sum()]])

        total, m = _summed(fit, spread) / n, len(variances)
        mean = total[m * m:-1]
        error = np.abs(total[:m * m].reshape(m, m) - np.outer(mean, mean) - np.eye(m)).max()
        return Whitening(n, sums, components, variances, variances / total[-1], float(error))
    finally:
        fit.unpersist()


def whiten(vectors: DataFrame, k: int = 16, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Every vector's whitened coordinates, one row per component from the largest variance down.

    Returns ``key``, ``component`` (from 1), ``n`` (distinct vectors fitted), ``deviation`` (the exact sum of
    ``(n * x - sums)^2`` over the dimensions of the grid values x, as a decimal), ``whitened``, ``explained``
    (share of all variance) and ``identity_error`` (how far the fitted vectors' covariance is from the identity
    after whitening).

    Null or empty vectors and those with a null or an entry that isn't finite take no part; a null key is kept.
    Repeated rows are returned as often as they come.  All vectors must have the same dimensions.  If no two
    vectors differ, or the table is empty, there's no component and the result is empty.
    """
    grid = on_grid(vectors, key, vector)
    model = fit_whitening(grid, k)
    kind = vectors.schema[key].dataType.simpleString()
    schema = (f"`{key}` {kind}, component int, n long, deviation decimal(38,0), whitened double, explained double, "
              "identity_error double")
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema)
    m = len(model.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                x = _rows(part.column("x"))
                apart = x * np.int64(model.n) - model.sums
                if float(np.abs(apart).max()) ** 2 * apart.shape[1] >= 2.0 ** 62:
                    apart = apart.astype(object)        # Python's integers don't overflow
                deviations = pa.array([Decimal(int(d)) for d in (apart * apart).sum(axis=1)], pa.decimal128(38, 0))
                each = pa.array(np.repeat(np.arange(len(x)), m))
                yield pa.RecordBatch.from_arrays([
                    part.column(key).take(each), pa.array(np.tile(np.arange(1, m + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(each), model.n)), deviations.take(each),
                    pa.array(model.project(x).ravel()), pa.array(np.tile(model.explained, len(x))),
                    pa.array(np.full(len(each), model.identity_error))], schema=_arrow(part.schema.field(key).type, key))
    return grid.mapInArrow(run, schema)


def _arrow(kind: pa.DataType, key: str) -> pa.Schema:
    return pa.schema([(key, kind), ("component", pa.int32()), ("n", pa.int64()), ("deviation", pa.decimal128(38, 0)),
                      ("whitened", pa.float64()), ("explained", pa.float64()), ("identity_error", pa.float64())])
