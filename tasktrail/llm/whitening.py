"""Whitening of vectors along their strongest directions.

The directions are right singular vectors of the centred table X of vectors, found by
Golub-Kahan-Lanczos bidiagonalisation.  A step multiplies X by the newest right vector v and
the result u by X transposed, in one pass over the partitions that adds up a few numbers per
dimension.  Both sides are kept orthogonal to all earlier vectors.  The long vectors u are
never stored: each is X times known short vectors, so a task works out its own rows of them.
The small bidiagonal matrix that the steps leave has the singular values of X.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasktrail.session import new_run_dir

_ROWS = 8192


@dataclass
class Whitening:
    """What `fit_whitening` learnt from n vectors: sums per dimension, directions, variances."""

    n: int
    sums: list[int]
    directions: np.ndarray  # one column per component
    variances: np.ndarray
    total_variance: float
    identity_error: float

    @property
    def means(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])


def _blocks(batches, column: str = "vector"):
    """(rows, matrix) of bounded size; the matrix has one row per vector."""
    for batch in batches:
        for first in range(0, batch.num_rows, _ROWS):
            part = batch.slice(first, _ROWS)
            values = part.column(column).flatten().to_numpy(zero_copy_only=False)
            yield part, values.reshape(part.num_rows, -1)


def _summed(vectors: DataFrame, size: int, compute) -> np.ndarray:
    """The sum of compute(matrix), an array of `size` numbers, over all blocks of all partitions."""
    def run(batches):
        total = np.zeros(size)
        for _, matrix in _blocks(batches):
            total += compute(matrix)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size, dtype=np.int32)), pa.array(total)], ["i", "x"])

    rows = vectors.select("vector").mapInArrow(run, "i int, x double").groupBy("i").agg(F.sum("x").alias("x")).collect()
    out = np.zeros(size)
    for row in rows:
        out[row.i] = row.x
    return out


def _orthogonal(v: np.ndarray, basis: np.ndarray) -> np.ndarray:
    for _ in range(2):
        v = v - basis @ (basis.T @ v)
    return v


def _bidiagonal(alphas: list[float], betas: list[float]) -> np.ndarray:
    return np.diag(alphas) + np.diag(betas[:len(alphas) - 1], 1)


def _singular_directions(vectors: DataFrame, means: np.ndarray, total: float,
                         components: int) -> tuple[np.ndarray, np.ndarray]:
    """The first right singular vectors of the centred vectors, and the squared singular values."""
    dims = len(means)
    rng = np.random.default_rng(11)
    start = rng.normal(size=dims)
    right = (start / np.linalg.norm(start))[:, None]
    back = np.zeros((dims, 0))   # X'u of every left vector u so far
    upper = np.zeros((0, 0))     # X * right = left * upper
    alphas: list[float] = []
    betas: list[float] = []
    while True:
        known = back.T @ right[:, -1]

        def products(matrix, right=right, upper=upper, known=known):
            rows = matrix - means
            ahead = rows @ right
            left = np.linalg.solve(upper.T, ahead[:, :-1].T).T if len(upper) else ahead[:, :0]
            new = ahead[:, -1] - left @ known
            return np.concatenate([[new @ new], left.T @ new, new @ rows])

        sums = _summed(vectors, 1 + len(known) + dims, products)
        rest, gathered = sums[1:1 + len(known)], sums[1 + len(known):]
        alpha = float(np.sqrt(max(sums[0] - rest @ rest, 0)))
        tiny = 1e-13 * np.sqrt(total)
        if alpha <= tiny:  # X adds nothing new in this direction
            alphas.append(0.0)
            break
        alphas.append(alpha)
        gathered = (gathered - back @ rest) / alpha
        upper = np.block([[upper, (known + rest)[:, None]], [np.zeros((1, len(upper))), np.array([[alpha]])]])
        back = np.column_stack([back, gathered])
        if right.shape[1] == dims:
            break
        new = _orthogonal(gathered - alpha * right[:, -1], right)
        beta = float(np.linalg.norm(new))
        _, values, turned = np.linalg.svd(_bidiagonal(alphas, betas))
        if len(values) >= components:
            # A direction still unseen has at most the variance that the seen ones leave over.
            settled = beta * np.abs(turned[:components, -1]).max() <= 1e-15 * values[0]
            if settled and total - (values ** 2).sum() < values[components - 1] ** 2 * 0.99:
                break
        if beta <= tiny:  # the steps closed early; go on from a fresh direction
            new, beta = _orthogonal(rng.normal(size=dims), right), 0.0
        betas.append(beta)
        right = np.column_stack([right, _orthogonal(new / np.linalg.norm(new), right)])
        right[:, -1] /= np.linalg.norm(right[:, -1])
    _, values, turned = np.linalg.svd(_bidiagonal(alphas, betas))
    return (right[:, :len(alphas)] @ turned.T)[:, :components], values[:components] ** 2


def finite_vectors(rows: DataFrame, vector: str) -> DataFrame:
    """Vectors without gaps: not null or empty, all entries finite."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c.cast("double"))
                      & (F.abs(c.cast("double")) != float("inf")))
    return rows.where(F.col(vector).isNotNull() & (F.size(vector) > 0)).where(finite)


def fit_whitening(rows: DataFrame, vector: str, components: int = 8) -> Whitening | None:
    """Directions of largest variance of the integer vectors in column `vector` (array<bigint>).

    Sums are exact.  Null and empty vectors, those with a null entry and those of another
    length than the most frequent one (ties: the longest) are left out.  Repeated rows count each time.
    Directions without variance are not components, so there may be fewer than asked for, and
    none if all vectors are equal.  Without any vector the result is None.
    """
    spark = rows.sparkSession
    folder = new_run_dir(spark, "whitening")
    whole = finite_vectors(rows, vector).select(F.col(vector).cast("array<bigint>").alias("vector"))
    whole.write.parquet(f"{folder}/vectors")
    vectors = spark.read.parquet(f"{folder}/vectors")
    lengths = vectors.groupBy(F.size("vector").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    if lengths is None:
        return None
    dims, n = lengths["dims"], lengths["count"]
    vectors = vectors.where(F.size("vector") == dims)

    def exact(batches):
        total = np.zeros(dims, np.int64)
        for _, matrix in _blocks(batches):
            total += matrix.sum(0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(dims, dtype=np.int32)), pa.array(total)], ["i", "x"])

    sums = vectors.mapInArrow(exact, "i int, x bigint").groupBy("i").agg(F.sum(F.col("x").cast("decimal(38,0)")).alias("x"))
    sums = [int(r.x) for r in sums.orderBy("i").collect()]
    means = np.array([s / n for s in sums])
    total = float(_summed(vectors, 1, lambda m: np.array([((m - means) ** 2).sum()]))[0])
    if total == 0:
        return Whitening(n, sums, np.zeros((dims, 0)), np.zeros(0), 0.0, 0.0)
    directions, squares = _singular_directions(vectors, means, total, min(components, dims))
    kept = squares > 1e-20 * total
    directions, variances = directions[:, kept], squares[kept] / n

    def moments(matrix):
        white = (matrix - means) @ directions / np.sqrt(variances)
        return np.concatenate([white.sum(0), (white.T @ white).ravel()])

    k = len(variances)
    found = _summed(vectors, k + k * k, moments) / n
    covariance = found[k:].reshape(k, k) - np.outer(found[:k], found[:k])
    return Whitening(n, sums, directions, variances, total / n, float(np.abs(covariance - np.eye(k)).max()))


def whiten(rows: DataFrame, vector: str, model: Whitening) -> DataFrame:
    """`rows` that the model can whiten, with `deviation` and `whitened`.

    `whitened` has one number per component: the centred vector along the component's
    direction, over its standard deviation.  `deviation` (decimal) is the exact sum over all
    dimensions of (n * x - sum) squared.  Rows that fitting would leave out are dropped.
    Input columns of these two names are replaced.
    """
    dims, n = len(model.sums), model.n
    sums, means = np.array(model.sums, object), model.means
    turn = model.directions / np.sqrt(model.variances)
    kept = [c for c in rows.columns if c.lower() not in ("deviation", "whitened")]
    usable = finite_vectors(rows.select(*(F.col(f"`{c}`") for c in kept)), vector).where(F.size(vector) == dims)
    usable = usable.withColumn(vector, F.col(vector).cast("array<bigint>"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in usable.schema)

    def run(batches):
        for part, matrix in _blocks(batches, vector):
            away = np.abs(matrix - means).max(initial=0) * n + 1
            if away * away * dims < 2 ** 62 and np.abs(matrix).max(initial=0) * float(n) < 2 ** 62:
                squares = ((matrix * n - sums.astype(np.int64)) ** 2).sum(1)
                deviation = pa.array(squares).cast(pa.decimal128(38, 0))
            else:
                squares = ((matrix.astype(object) * n - sums) ** 2).sum(1)
                deviation = pa.array([int(s) for s in squares], pa.decimal128(38, 0))
            white = (matrix - means) @ turn
            bounds = np.arange(len(white) + 1, dtype=np.int32) * white.shape[1]
            yield pa.RecordBatch.from_arrays(
                [*part.columns, deviation, pa.ListArray.from_arrays(bounds, white.ravel())],
                [*part.schema.names, "deviation", "whitened"])

    return usable.mapInArrow(run, f"{schema}, deviation decimal(38,0), whitened array<double>")
