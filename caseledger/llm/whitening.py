"""Whitening of embeddings by the leading components of their covariance.

The covariance is never built.  Spark multiplies it with a few vectors at a time: every task
centres its embeddings, multiplies them twice and adds up, and only sums as long as a few
vectors reach the driver.  A block Jacobi-Davidson iteration finds the components:

* Rayleigh-Ritz in the current subspace gives approximate components and their residuals;
* components whose residual has reached double precision are locked, largest first;
* for the others, MINRES solves the correction equation, projected away from locked and
  current components, for all of them at once, so that one pass over the data serves all;
* the corrections extend the subspace, which shrinks to its best part when it grows long.

Whatever runs on the driver has the size of a few vectors, not of the data.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from caseledger.session import materialize

SCALE, OFFSET = 1024, 100_000  # entries become whole numbers: floor(SCALE * c) + OFFSET
LARGEST = 2.0**42  # of an entry, so that its whole number is exact as a double
PRECISION = 64 * np.finfo(float).eps  # of a residual, relative to the largest eigenvalue
INNER_STEPS = 4  # of MINRES before the subspace is extended
SPARE = 2  # components sought beyond those wanted, which guard against missing one


@dataclass
class Whitening:
    """Exact column sums, and the components with their eigenvalues, largest first."""

    n: int
    sums: list[int]
    vectors: np.ndarray  # one column for each component
    values: np.ndarray
    trace: float
    identity_error: float


def whole_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``x``, the whole-number vector, of rows with finite vectors of the usual length."""
    vector = F.col(vector_col).cast("array<double>")
    usable = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c) <= LARGEST)) & (F.size(vector) > 0)
    whole = F.transform(vector, lambda c: F.floor(c * SCALE) + OFFSET)
    found = materialize(rows.where(usable).select(F.col(id_col).alias("id"), whole.alias("x")), "whole-vectors")
    sizes = found.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return found.where(F.size("x") == (sizes["size"] if sizes else 0))


def matrix(column: pa.Array) -> np.ndarray:
    """The vectors of an Arrow batch as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def exact_sums(x: np.ndarray) -> np.ndarray:
    """Column sums without overflow."""
    safe = not len(x) or float(np.abs(x).max()) * len(x) < 2**62
    return x.sum(axis=0) if safe else x.sum(axis=0, dtype=object)


def summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> list:
    """The sum over all batches of the flat array that ``part`` gives for a batch's vectors."""

    def run(batches):
        total = 0
        for batch in batches:
            if len(batch):
                total = total + part(matrix(batch.column(0)))
        if np.ndim(total):
            values = [int(v) for v in total] if kind.startswith("decimal") else total
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(values)), pa.int32()), pa.array(values, to_arrow_schema(schema).field(1).type)], names=["at", "value"]
            )

    schema = StructType.fromDDL(f"at int, value {kind}")
    sums = vectors.select("x").mapInArrow(run, schema).groupBy("at").agg(F.sum("value").alias("value"))
    return [r["value"] for r in sorted(sums.collect())]


def orthonormal(block: np.ndarray, against: np.ndarray) -> np.ndarray:
    """Orthonormal columns that extend those of ``against`` by ``block``, as far as there is room.

    Columns that add nothing are replaced by what rounding leaves of them: any other direction.
    """
    for _ in range(3):  # repeated, since rounding leaves a part of what is taken away
        lengths = np.linalg.norm(block, axis=0)
        block = block[:, lengths > 0] / lengths[lengths > 0]
        block = block - against @ (against.T @ block)
        block = np.linalg.svd(block, full_matrices=False)[0][:, : len(block) - against.shape[1]]
    return block


def corrections(
    product: Callable[[np.ndarray], np.ndarray], found: np.ndarray, values: np.ndarray, residuals: np.ndarray, locked: np.ndarray
) -> np.ndarray:
    """MINRES on ``(I - QQ')(A - value)(I - QQ') t = -residual``, one column for each component.

    ``Q`` holds the locked components and the column's own.  All columns step together.
    """

    def project(t: np.ndarray) -> np.ndarray:
        t = t - locked @ (locked.T @ t)
        return t - found * (found * t).sum(axis=0)

    rest = project(-residuals)
    beta = np.linalg.norm(rest, axis=0)
    safe = lambda x: np.where(x == 0, 1.0, x)
    v, before = rest / safe(beta), np.zeros_like(rest)
    eta, solution = beta.copy(), np.zeros_like(rest)
    old, older = np.zeros_like(rest), np.zeros_like(rest)  # search directions
    c, c_old, s, s_old = np.ones_like(beta), np.ones_like(beta), np.zeros_like(beta), np.zeros_like(beta)
    beta = np.zeros_like(beta)
    for _ in range(INNER_STEPS):
        image = project(product(v) - values * v)
        alpha = (v * image).sum(axis=0)
        image = image - alpha * v - beta * before
        following = np.linalg.norm(image, axis=0)
        # The new column of the tridiagonal matrix, turned by the two last rotations and a new one.
        third, middle = s_old * beta, c_old * c * beta + s * alpha
        diagonal = c * alpha - c_old * s * beta
        length = np.hypot(diagonal, following)
        step = (v - middle * old - third * older) / safe(length)
        c_old, s_old, c, s = c, s, diagonal / safe(length), following / safe(length)
        solution = solution + np.where(length == 0, 0, c * eta) * step
        eta, older, old = -s * eta, old, step
        before, v, beta = v, image / safe(following), following
    return project(solution)


def leading_components(
    product: Callable[[np.ndarray], np.ndarray], size: int, wanted: int, rounds: int = 500
) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a symmetric matrix and their unit eigenvectors.

    ``product`` multiplies the matrix with the columns of an array.  Raises if residuals are
    still above double precision after so many ``rounds``.
    """
    wanted = min(wanted, size)
    block = min(wanted + SPARE, size)
    locked, values = np.empty((size, 0)), np.empty(0)
    basis = orthonormal(np.random.default_rng(11).standard_normal((size, block)), locked)
    images = product(basis)
    for _ in range(rounds):
        inner = basis.T @ images
        ritz, turn = np.linalg.eigh((inner + inner.T) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        basis, images = basis @ turn, images @ turn
        residuals = images - basis * ritz
        residuals = residuals - locked @ (locked.T @ residuals)
        largest = max([*values, *ritz, 0.0])
        done = np.linalg.norm(residuals, axis=0) <= PRECISION * largest
        ready = min(int(np.argmin(done)) if not done.all() else len(done), wanted - len(values))
        locked, values = np.hstack([locked, basis[:, :ready]]), np.append(values, ritz[:ready])
        if len(values) == wanted:
            order = np.argsort(-values, kind="stable")
            return locked[:, order], values[order]
        basis, images, ritz, residuals = basis[:, ready:], images[:, ready:], ritz[ready:], residuals[:, ready:]
        sought = min(wanted - len(values) + SPARE, basis.shape[1])
        if basis.shape[1] > 5 * block:
            basis, images = basis[:, : 2 * block], images[:, : 2 * block]
        new = corrections(product, basis[:, :sought], ritz[:sought], residuals[:, :sought], locked)
        new = orthonormal(new, np.hstack([locked, basis]))
        # Without room for more, rounding in the images is all that is left to mend.
        images = np.hstack([images, product(new)]) if new.shape[1] else product(basis)
        basis = np.hstack([basis, new])
    raise RuntimeError(f"{wanted - len(values)} components did not reach double precision in {rounds} rounds")


def fit_whitening(vectors: DataFrame, wanted: int = 8) -> Whitening | None:
    """The leading components of ``whole_vectors``; None without vectors.

    Components without variance can't be scaled and are left out.
    """
    n = vectors.count()
    if not n:
        return None
    sums = [int(s) for s in summed(vectors, exact_sums, "decimal(38,0)")]
    mean = np.array([s // n + s % n / n for s in sums])
    product = lambda block: np.reshape(
        summed(vectors, lambda x: ((x - mean).T @ ((x - mean) @ block)).ravel(), "double"), block.shape
    ) / n
    trace = sum(summed(vectors, lambda x: ((x - mean) ** 2).sum(axis=0), "double")) / n
    if not trace:
        return Whitening(n, sums, np.empty((len(sums), 0)), np.empty(0), 0.0, 0.0)
    found, values = leading_components(product, len(sums), wanted)
    varied = values > PRECISION * len(sums) * values[0]
    found, values = found[:, varied], values[varied]
    scaled = found / np.sqrt(values)
    error = np.abs(scaled.T @ product(scaled) - np.eye(len(values))).max()
    return Whitening(n, sums, found, values, trace, float(error))


def deviations(x: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """Per vector the exact sum of ``(n * x - sum) ** 2``; null where it doesn't fit a long."""
    reach = max(n * (int(np.abs(x).max()) + 1) + max(map(abs, sums)), 1)
    if reach < 2**62:
        apart = n * x - np.array(sums)
        if float(np.abs(apart).max()) ** 2 * x.shape[1] < 2**62:
            return (apart**2).sum(axis=1).tolist()
    exact = ((n * x.astype(object) - np.array(sums, object)) ** 2).sum(axis=1)
    return [v if v < 2**63 else None for v in exact]


def whitened(rows: DataFrame, wanted: int = 8, id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, Whitening | None]:
    """Per usable row: id, ``deviation`` and ``whitened``, its coordinates along the components; and the fit.

    Rows take no part where the vector is null or empty, holds null, non-finite or huge
    entries (beyond ``LARGEST``), or has another length than most vectors.  Repeated rows
    count each.  Rows without an id take part.
    """
    vectors = whole_vectors(rows, id_col, vector_col)
    fit = fit_whitening(vectors, wanted)
    schema = StructType(
        [
            StructField(id_col, vectors.schema["id"].dataType),
            StructField("deviation", LongType()),
            StructField("whitened", ArrayType(DoubleType())),
        ]
    )
    if fit is None:
        return rows.sparkSession.createDataFrame([], schema), None
    arrow = to_arrow_schema(schema)
    mean = np.array([s // fit.n + s % fit.n / fit.n for s in fit.sums])
    scaled = fit.vectors / np.sqrt(fit.values)

    def run(batches):
        for batch in batches:
            if len(batch):
                x = matrix(batch.column(1))
                found = pa.array(list((x - mean) @ scaled), arrow.field(2).type)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(deviations(x, fit.n, fit.sums), pa.int64()), found], schema=arrow)

    return vectors.mapInArrow(run, schema), fit
