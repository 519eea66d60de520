"""Whiten embeddings: project them on their leading principal components, each scaled to variance one.

The components are eigenvectors of the covariance of all distinct vectors.  That
matrix is never formed.  Spark multiplies it with a few vectors at a time, in one
pass over the centred embeddings, and the Jacobi-Davidson method needs nothing
else:

1. The best approximations within a small search space come from its own small
   eigenproblem (Rayleigh-Ritz).
2. Each one's correction solves an equation projected away from what is already
   known, by a few steps of MINRES.  Corrections widen the search space.
3. Components whose residual is down to rounding error are locked, and the rest
   goes on without them.

All components advance in the same passes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weblens.sources.workspace import checkpoint_dir

# A residual of so many units of rounding, relative to the largest eigenvalue, counts as none.
ROUNDING = 100 * np.finfo(float).eps
# Corrections are solved in at most this many passes.
INNER_STEPS = 8
# Directions kept in the search space, per component.
SEARCH_WIDTH = 6
# After this many corrections the result is taken as it is.
OUTER_STEPS = 100
# A task of a pass reads about this many bytes.
TASK_BYTES = 128 << 20
# More than this many bytes of the tasks' sums are added up in so many groups before they reach the driver.
DRIVER_BYTES, SUM_GROUPS = 64 << 20, 8

Product = Callable[[np.ndarray], np.ndarray]


def orthonormal(new: np.ndarray, *known: np.ndarray) -> np.ndarray:
    """An orthonormal basis of ``new``, orthogonal to the columns of ``known`` too."""
    for _ in range(2):  # once more for what rounding leaves
        for q in known:
            new = new - q @ (q.T @ new)
        new = np.linalg.qr(new)[0]
    return new


def minres(product: Product, right: np.ndarray, steps: int, reduction: float) -> np.ndarray:
    """Approximate solutions of ``product(x) = right``, a column each, for a symmetric ``product``.

    Ends once all residuals are reduced to that share of ``right``.
    """
    dot = lambda a, b: (a * b).sum(0)
    share = lambda a, b: a / np.where(b > 0, b, 1)
    x, residual, goal = np.zeros_like(right), right, reduction * np.linalg.norm(right, axis=0)
    direction, image = right, product(right)
    before: list[tuple[np.ndarray, np.ndarray]] = []
    for step in range(1, steps + 1):
        by = share(dot(residual, image), dot(image, image))
        x, residual = x + by * direction, residual - by * image
        if step == steps or (np.linalg.norm(residual, axis=0) <= goal).all():
            break
        before = [(direction, image), *before[:1]]
        direction, image = image, product(image)
        for d, i in before:
            by = share(dot(image, i), dot(i, i))
            direction, image = direction - by * d, image - by * i
    return x


def leading_eigenpairs(product: Product, size: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and their eigenvectors as columns.

    ``product`` multiplies a symmetric matrix of ``size`` rows, without negative
    eigenvalues, with the columns of its argument.
    """
    noise = np.random.default_rng(0)
    basis = orthonormal(noise.standard_normal((size, min(size, 2 * wanted))))
    images, locked, values = product(basis), np.zeros((size, 0)), np.zeros(0)
    for outer in range(OUTER_STEPS + 1):
        ritz, turn = np.linalg.eigh(basis.T @ images)
        ritz, basis, images = ritz[::-1], basis @ turn[:, ::-1], images @ turn[:, ::-1]
        active = min(wanted - len(values), basis.shape[1])
        residuals = images[:, :active] - basis[:, :active] * ritz[:active]
        residuals -= locked @ (locked.T @ residuals)
        room = size - locked.shape[1] - basis.shape[1]
        exact = np.linalg.norm(residuals, axis=0) <= ROUNDING * max([ritz[0], *values])
        done = active if not room or outer == OUTER_STEPS else int(np.append(exact, False).argmin())
        locked, values = np.column_stack([locked, basis[:, :done]]), np.append(values, ritz[:done])
        if len(values) == wanted:
            break
        basis, images, ritz, residuals = basis[:, done:], images[:, done:], ritz[done:], residuals[:, done:]
        near, shift = basis[:, :active - done], ritz[:active - done]
        if basis.shape[1] + near.shape[1] > SEARCH_WIDTH * wanted:
            basis, images = basis[:, :2 * wanted], images[:, :2 * wanted]

        def outside(v: np.ndarray) -> np.ndarray:
            return v - locked @ (locked.T @ v) - near @ (near.T @ v)

        found = minres(lambda v: outside(product(v) - shift * v), -outside(residuals), INNER_STEPS, 0.5 ** outer)
        length = np.linalg.norm(found, axis=0)
        found = np.where(length > 0, found / np.where(length > 0, length, 1), noise.standard_normal(found.shape))
        found = orthonormal(found[:, :size - locked.shape[1] - basis.shape[1]], locked, basis)
        basis, images = np.column_stack([basis, found]), np.column_stack([images, product(found)])
    order = np.argsort(-values, kind="stable")
    return values[order], locked[:, order]


def blocks_of(vectors: DataFrame) -> DataFrame:
    """The vectors in ``x`` as doubles, a batch of them in each ``block``."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.record_batch([pa.array([batch.column(0).flatten().to_numpy().astype(float).tobytes()])], ["block"])

    return vectors.select("x").mapInArrow(pack, "block binary")


@dataclass
class CentredVectors:
    """Vectors less their mean, in the ``blocks`` of so many tasks."""

    blocks: DataFrame
    mean: np.ndarray
    tasks: int

    def summed(self, part: Product, columns: int) -> np.ndarray:
        """The sum of ``part(block)``, an array with a row per dimension and ``columns``, over all blocks."""
        mean = self.mean

        def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield from packed(part(np.frombuffer(block.as_buffer()).reshape(-1, len(mean)) - mean)
                              for batch in batches for block in batch.column(0))

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield from packed(np.frombuffer(p.as_buffer()) for batch in batches for p in batch.column(0))

        def packed(parts: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
            total = None
            for found in parts:
                total = found if total is None else total + found
            if total is not None:
                yield pa.record_batch([pa.array([total.tobytes()])], ["part"])

        parts = self.blocks.mapInArrow(measure, "part binary")
        if 8 * len(mean) * columns * self.tasks > DRIVER_BYTES:
            parts = parts.repartition(SUM_GROUPS).mapInArrow(add, "part binary")
        return sum(np.frombuffer(r.part) for r in parts.collect()).reshape(len(mean), columns)


@dataclass
class Whitening:
    """The principal components of ``n`` distinct vectors, as columns, with their eigenvalues."""

    n: int
    sums: list[int]  # over the distinct vectors, per dimension
    values: np.ndarray
    components: np.ndarray
    trace: float  # the variance over all dimensions
    identity_error: float  # how far the whitened vectors' covariance is from the identity, at most

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])


def learn_whitening(vectors: DataFrame, wanted: int = 4) -> Whitening:
    """The leading components of ``vectors`` (``x``, arrays of whole numbers, all of one length).

    Each distinct vector counts once.  Components without variance are left out,
    so there may be fewer than ``wanted``, and none for less than two vectors.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    distinct = vectors.select("x").distinct().checkpoint()
    sums = distinct.select(F.posexplode("x").alias("i", "x")).groupBy("i").agg(
        F.sum(F.col("x").cast("decimal(38,0)")).alias("sum"), F.count(F.lit(1)).alias("n")).orderBy("i").collect()
    if not sums:
        return Whitening(0, [], np.zeros(0), np.zeros((0, 0)), 0.0, 0.0)
    n, size = sums[0].n, len(sums)
    model = Whitening(n, [int(r["sum"]) for r in sums], np.zeros(0), np.zeros((size, 0)), 0.0, 0.0)
    tasks = max(spark.sparkContext.defaultParallelism, 8 * n * size // TASK_BYTES)
    blocks = blocks_of(distinct).coalesce(tasks).persist()
    centred = CentredVectors(blocks, model.mean, tasks)

    def product(w: np.ndarray) -> np.ndarray:
        return centred.summed(lambda x: x.T @ (x @ w), w.shape[1]) / n

    try:
        model.trace = float(centred.summed(lambda x: (x * x).sum(0), 1).sum() / n)
        if model.trace > 0:
            values, components = leading_eigenpairs(product, size, min(wanted, size))
            varied = values > size * ROUNDING * model.trace
            model.values, model.components = values[varied], components[:, varied]
            scaled = model.components / np.sqrt(model.values)
            model.identity_error = float(np.abs(scaled.T @ product(scaled) - np.eye(len(model.values))).max())
    finally:
        blocks.unpersist()
    return model


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``(vec_id, deviation, whitened)`` for every row of ``vectors`` (``vec_id``, ``x``), repeated ones too.

    ``whitened`` has a value for each component.  ``deviation`` is the exact squared
    distance from the mean, times ``n`` squared; null beyond 38 digits.
    """
    mean, scaled = model.mean, model.components / np.sqrt(model.values)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(1).flatten().to_numpy().reshape(batch.num_rows, len(mean))
            found = ((x - mean) @ scaled).reshape(-1)
            ends = np.arange(batch.num_rows + 1, dtype="int32") * scaled.shape[1]
            yield pa.record_batch([*batch.columns, pa.ListArray.from_arrays(pa.array(ends), pa.array(found))],
                                  ["vec_id", "x", "whitened"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    whole = lambda c: c.cast("decimal(38,0)")
    sums = F.array(*[F.lit(str(s)).cast("decimal(38,0)") for s in model.sums])
    apart = F.zip_with("x", sums, lambda x, s: F.try_subtract(F.try_multiply(F.lit(model.n).cast("decimal(19,0)"), x.cast("decimal(19,0)")), s))
    total = F.aggregate(apart, whole(F.lit(0)), lambda total, a: whole(F.try_add(total, F.try_multiply(a, a))))
    return vectors.select("vec_id", "x").mapInArrow(project, f"vec_id {kind}, x array<long>, whitened array<double>").select(
        "vec_id", total.alias("deviation"), "whitened")
