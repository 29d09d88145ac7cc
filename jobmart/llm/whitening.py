"""Whitening of embeddings: projection on the principal components, each scaled to variance 1.

The components are eigenvectors of the covariance matrix, found by the Jacobi-Davidson
method.  The matrix is never formed.  Spark multiplies it with a few vectors at a time, in
one pass over the centred rows, and the driver only holds vectors as long as a row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from jobmart.llm.vectors import finite_vectors, matrix
from jobmart.storage import TableStore

COMPONENTS = 8
#: A component is final when |Vu - eu| is at most this share of the largest eigenvalue e.
RESIDUAL = 1e-14
#: Steps of the inner solver for each correction, and directions searched beside those wanted.
INNER_STEPS, GUARDS = 3, 4
#: The search space shrinks to its best directions when it has this many for each one wanted.
SPACE_PER_COMPONENT = 16
#: Rounds after which the search gives up; some ten are usual.
MAX_ROUNDS = 200

Product = Callable[[np.ndarray], np.ndarray]


def _orthonormal(block: np.ndarray, against: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what the columns of `block` add to those of `against`."""
    length = np.linalg.norm(block, axis=0)
    block = block[:, length > 0] / length[length > 0]
    for _ in range(3):  # repeated, as one projection leaves rounding errors
        block = block - against @ (against.T @ block)
        u, size, _ = np.linalg.svd(block, full_matrices=False)
        block = u[:, size > 1e-10]
    return block


def _ratio(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.divide(a, b, out=np.zeros(np.broadcast(a, b).shape), where=b != 0)


def minres(product: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of symmetric systems, one for each column of `right`.

    `product` maps column j by the matrix of system j, so all systems advance together
    and one step needs one product.
    """
    beta = np.linalg.norm(right, axis=0)
    v, v_before = _ratio(right, beta), np.zeros_like(right)
    w = w_before = x = np.zeros_like(right)
    c = c_before = np.ones_like(beta)
    s = s_before = beta_before = np.zeros_like(beta)
    left_over = beta
    for _ in range(steps):
        z = product(v) - v_before * beta_before
        alpha = np.sum(v * z, axis=0)
        z -= v * alpha
        beta = np.linalg.norm(z, axis=0)
        # The new column of the tridiagonal matrix, turned by the last two rotations.
        far, near = s_before * beta_before, c_before * c * beta_before + s * alpha
        here = c * alpha - c_before * s * beta_before
        size = np.hypot(here, beta)
        c_before, s_before, c, s = c, s, _ratio(here, size), _ratio(beta, size)
        w, w_before = _ratio(v - w_before * far - w * near, size), w
        x = x + w * (c * left_over)
        left_over = -s * left_over
        v, v_before, beta_before = _ratio(z, beta), v, beta
    return x


def largest_eigenpairs(product: Product, size: int, wanted: int, inner_steps: int = INNER_STEPS,
                       residual: float = RESIDUAL) -> tuple[np.ndarray, np.ndarray]:
    """The `wanted` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors.

    `product` multiplies the matrix with a block of columns.  Each round takes the best
    approximations from the search space (Rayleigh-Ritz), locks those that are final, and
    widens the space by a correction for each of the others.  A correction solves the
    eigenvalue equation projected on what is orthogonal to all approximations.
    """
    wanted = min(wanted, size)
    random = np.random.default_rng(1)
    space = _orthonormal(random.standard_normal((size, min(size, wanted + GUARDS))), np.zeros((size, 0)))
    image = product(space)
    locked, values = np.zeros((size, 0)), np.zeros(0)
    for _ in range(MAX_ROUNDS):
        small = space.T @ image
        ritz, turn = np.linalg.eigh((small + small.T) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        space, image = space @ turn, image @ turn
        open_ = wanted - len(values)
        error = image[:, :open_] - space[:, :open_] * ritz[:open_]
        error -= locked @ (locked.T @ error)
        largest = max(abs(values).max(initial=0), abs(ritz).max())
        final = np.linalg.norm(error, axis=0) <= residual * np.sqrt(size) * largest
        done = open_ if final.all() else int(np.argmin(final))
        locked, values = np.hstack([locked, space[:, :done]]), np.append(values, ritz[:done])
        if len(values) == wanted:
            order = np.argsort(-values, kind="stable")
            return values[order], locked[:, order]
        space, image, ritz, error = space[:, done:], image[:, done:], ritz[done:], error[:, done:]
        open_ -= done
        if space.shape[1] > SPACE_PER_COMPONENT * wanted:
            space, image = space[:, : 2 * wanted + GUARDS], image[:, : 2 * wanted + GUARDS]
        known = np.hstack([locked, space[:, :open_]])

        def projected(x: np.ndarray, known: np.ndarray = known, shift: np.ndarray = ritz[:open_]) -> np.ndarray:
            x = x - known @ (known.T @ x)
            x = product(x) - x * shift
            return x - known @ (known.T @ x)

        basis = np.hstack([locked, space])
        new = _orthonormal(minres(projected, -error, inner_steps), basis)
        if not new.shape[1]:
            new = _orthonormal(random.standard_normal((size, open_)), basis)
        space, image = np.hstack([space, new]), np.hstack([image, product(new)])
    raise RuntimeError(f"{wanted - len(values)} of {wanted} components are not final after {MAX_ROUNDS} rounds")


@dataclass
class Whitening:
    """A fitted projection: component j is column j of `directions`, with variance `values[j]`."""

    n: int
    sums: np.ndarray
    trace: float
    values: np.ndarray
    directions: np.ndarray
    identity_error: float


def usable_vectors(rows: DataFrame, vector: str = "embedding") -> DataFrame:
    """Rows with finite vectors of the most frequent length (of equally frequent ones, the longest)."""
    rows = finite_vectors(rows, vector)
    lengths = rows.groupBy(F.size(vector).alias("length")).agg(F.count("*").alias("n"))
    length = lengths.agg(F.max_by("length", F.struct("n", "length"))).first()[0]
    return rows.filter(F.size(vector) == F.lit(length))


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            x = matrix(batch.column(0), np.int64)
            yield pa.RecordBatch.from_pydict({
                "n": [len(x)], "sums": [x.sum(axis=0)],
                "entries": pa.array([x.astype(np.int32 if abs(x).max() < 1 << 31 else np.int64).tobytes()], pa.binary()),
            })


def _centred(block: pa.RecordBatch, mean: np.ndarray) -> Iterator[np.ndarray]:
    for n, entries in zip(block.column(0).to_pylist(), block.column(1), strict=True):
        data = entries.as_buffer()
        kind = np.int32 if data.size == 4 * n * len(mean) else np.int64
        yield np.frombuffer(data, kind).reshape(n, len(mean)) - mean


def _summed(blocks: DataFrame, mean: np.ndarray, share: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of `share(centred rows)` over all blocks, as a flat array."""

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0)
        for batch in batches:
            for rows in _centred(batch, mean):
                part = share(rows).ravel()
                total = total + part if len(total) else part
        yield pa.RecordBatch.from_pydict({"place": np.arange(len(total)), "value": total})

    parts = blocks.select("n", "entries").mapInArrow(of_task, "place long, value double")
    total = parts.groupBy("place").agg(F.sum("value").alias("value")).toArrow().sort_by("place")
    return total.column("value").to_numpy()


def fit_whitening(rows: DataFrame, store: TableStore, vector: str = "embedding",
                  components: int = COMPONENTS) -> Whitening | None:
    """The leading principal components of vectors of whole numbers, or None without vectors.

    Fractions are given as multiples of a small unit, so that the mean is exact.  The
    vectors are packed once in the shared folder of `store`, which every pass reads.
    Components without variance are left out.
    """
    blocks = store.write(
        rows.select(F.col(vector).cast("array<long>")).mapInArrow(_pack, "n long, sums array<long>, entries binary"),
        "vectors",
    )
    each = blocks.select("n", F.posexplode("sums").alias("dimension", "total"))
    totals = each.groupBy("dimension").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).orderBy("dimension").collect()
    if not totals:
        return None
    n, sums = totals[0]["n"], np.array([r["total"] for r in totals])
    mean = sums / n
    trace = float(_summed(blocks, mean, lambda c: np.sum(c * c, keepdims=True))[0]) / n

    def covariance_times(x: np.ndarray) -> np.ndarray:
        return _summed(blocks, mean, lambda c: c.T @ (c @ x)).reshape(x.shape) / n

    if trace <= len(mean) * np.finfo(float).eps * float(mean @ mean):
        return Whitening(n, sums, 0.0, np.zeros(0), np.zeros((len(mean), 0)), 0.0)
    values, directions = largest_eigenpairs(covariance_times, len(mean), components)
    varied = values > len(mean) * np.finfo(float).eps * values[0]
    values, directions = values[varied], directions[:, varied]
    scaled = directions / np.sqrt(values)
    covariance = _summed(blocks, mean, lambda c: (c @ scaled).T @ (c @ scaled)).reshape(len(values), -1) / n
    error = float(abs(covariance - np.eye(len(values))).max())
    return Whitening(n, sums, trace, values, directions, error)


WHITENED_SCHEMA = (
    "id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
)


def whiten(rows: DataFrame, store: TableStore, id_col: str = "vec_id", vector: str = "embedding",
           components: int = COMPONENTS) -> DataFrame:
    """One row per usable vector of whole numbers and component, numbered from 1 by falling variance.

    `whitened` is the vector's coordinate, with mean 0 and variance 1 over all vectors,
    and `deviation` the exact square of n times its distance from the mean.  `explained`
    is the component's share of the whole variance, and `identity_error` how far the
    covariance of all coordinates departs from the identity.

    Vectors that are null, empty or not finite, or that have another length than most,
    take no part; those that repeat, with or without an id, count as often as they occur.
    Without any variance (one vector, or equal ones) there is no component and no row.
    """
    usable = usable_vectors(rows, vector)
    fitted = fit_whitening(usable, store, vector, components)
    if fitted is None or not len(fitted.values):
        return rows.sparkSession.createDataFrame([], WHITENED_SCHEMA).withColumnRenamed("id", id_col)
    n, k = fitted.n, len(fitted.values)
    mean, scaled = fitted.sums / n, fitted.directions / np.sqrt(fitted.values)
    near_mean = np.rint(mean).astype(np.int64)
    rest = fitted.sums - n * near_mean
    rest_squares = sum(int(r) ** 2 for r in rest)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x = matrix(batch.column(1), np.int64)
            y = x - near_mean
            # (n*x - sums)^2 summed over the dimensions, from whole numbers that stay small.
            exact = [n * (n * int(a) - 2 * int(b)) + rest_squares for a, b in zip(np.sum(y * y, axis=1), y @ rest, strict=True)]
            yield pa.RecordBatch.from_pydict({
                "id": batch.column(0).take(pa.array(np.repeat(np.arange(len(x)), k))),
                "component": pa.array(np.tile(np.arange(1, k + 1), len(x)), pa.int32()),
                "n": np.full(len(x) * k, n),
                "deviation": pa.array([v for v in exact for _ in range(k)], pa.decimal128(38, 0)),
                "whitened": ((x - mean) @ scaled).ravel(),
                "explained": np.tile(fitted.values / fitted.trace, len(x)),
                "identity_error": np.full(len(x) * k, fitted.identity_error),
            })

    vectors = usable.select(F.col(id_col).cast("long"), F.col(vector).cast("array<long>"))
    return vectors.mapInArrow(project, WHITENED_SCHEMA).withColumnRenamed("id", id_col)
