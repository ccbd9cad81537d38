"""Whitening embeddings along the leading components of their covariance.

The covariance is never built: a product with it is a pass over the vectors,
each centred before it is multiplied, and takes a few directions at once.
Jacobi-Davidson finds the components from such products.  The best vectors of
a growing subspace (Rayleigh-Ritz) are corrected by solving, for all that are
still open and by a few steps of MINRES each, the equation that makes them
exact to first order; the corrections extend the subspace.  A component whose
residual has reached double precision is locked and costs no more products.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarlake.session import reliable_checkpoint

#: Steps of MINRES for a correction, and the residual, relative to the largest eigenvalue, that counts as double precision.
INNER_STEPS, PRECISION = 4, 2e-15
#: Further vectors that are corrected along with the wanted ones: a pass over the data costs the same, and close
#: eigenvalues need far fewer passes.  The subspace is cut back beyond so many times the vectors corrected.
COMPANIONS, MOST_BLOCKS = 12, 8
#: Vectors that make one row of the packed fit list.
PACKED = 1024
Product = Callable[[np.ndarray], np.ndarray]


def _corrections(product: Product, shifts: np.ndarray, ritz: np.ndarray, residuals: np.ndarray) -> np.ndarray:
    """MINRES for ``P (A - shift) P t = -residual`` on all columns at once, ``P`` projecting out the vectors ``ritz``."""
    project = lambda x: x - ritz @ (ritz.T @ x)
    right = project(-residuals)
    norm = np.linalg.norm(right, axis=0)
    basis, steps = [right / np.maximum(norm, 1e-300)], INNER_STEPS
    band = np.zeros((len(shifts), steps + 1, steps))
    for k in range(steps):
        image = project(product(basis[k]) - basis[k] * shifts)
        for i in range(k, -1, -1):  # beyond the last two only rounding is left to remove
            part = (image * basis[i]).sum(axis=0)
            image = image - part * basis[i]
            band[:, i, k] = part if i >= k - 1 else 0
        size = np.linalg.norm(image, axis=0)
        band[:, k + 1, k] = size
        basis.append(image / np.maximum(size, 1e-300))
    found = np.zeros_like(right)
    for c in range(len(shifts)):
        target = np.append(norm[c], np.zeros(steps))
        weights = np.linalg.lstsq(band[c], target, rcond=1e-14)[0]
        found[:, c] = sum(w * basis[k][:, c] for k, w in enumerate(weights))
    return found


def _orthonormal(vectors: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """The directions of ``vectors`` that ``basis`` lacks."""
    vectors = vectors / np.maximum(np.linalg.norm(vectors, axis=0), 1e-300)
    for _ in range(3):
        vectors = vectors - basis @ (basis.T @ vectors)
        left, sizes, _ = np.linalg.svd(vectors, full_matrices=False)
        vectors = left[:, sizes > 1e-10]
    return vectors


def leading_components(product: Product, dimension: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a symmetric non-negative matrix, falling, and their unit eigenvectors."""
    width = min(wanted + COMPANIONS, dimension)
    basis = np.linalg.qr(np.random.default_rng(0).normal(size=(dimension, width)))[0]
    images, best, confirmed, again = product(basis), np.inf, True, 0
    while True:
        small = basis.T @ images
        values, weights = np.linalg.eigh((small + small.T) / 2)
        order = np.argsort(-values)
        values, weights = values[order], weights[:, order]
        ritz = basis @ weights[:, :width]
        residuals = images @ weights[:, :width] - ritz * values[:width]
        sizes = np.linalg.norm(residuals, axis=0)
        bound, largest = PRECISION * values[0], sizes[:wanted].max()
        # Rounding in the products may keep a residual just above the bound; it then stops falling.
        done = largest <= bound or best / 2 < largest <= 100 * bound or basis.shape[1] == dimension
        if done and (confirmed or again == 2):
            return values[:wanted], ritz[:, :wanted]
        if done:  # once more with fresh products, free of what has added up
            basis, confirmed, best, again = np.linalg.qr(ritz)[0], True, np.inf, again + 1
            images = product(basis)
            continue
        best = min(best, largest)
        if basis.shape[1] + width > MOST_BLOCKS * width:
            basis, images = basis @ weights[:, : 2 * width], images @ weights[:, : 2 * width]
        unlocked = sizes > bound
        more = _orthonormal(_corrections(product, values[:width][unlocked], ritz, residuals[:, unlocked]), basis)
        if not more.shape[1]:
            return values[:wanted], ritz[:, :wanted]
        basis, images, confirmed = np.hstack([basis, more]), np.hstack([images, product(more)]), False


def _packed(fit: DataFrame, dimension: int) -> DataFrame:
    """The vectors ``x`` as rows of many: ``n``, their bytes, and their exact sums per dimension."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, PACKED):
                block = batch.column(0).slice(start, PACKED).flatten().to_numpy().reshape(-1, dimension)
                exact = block if np.abs(block.astype(float)).max() < 2**50 else block.astype(object)
                yield pa.RecordBatch.from_pydict({"n": [len(block)], "block": [block.tobytes()], "sums": [[str(s) for s in exact.sum(axis=0)]]})

    return reliable_checkpoint(fit.mapInArrow(pack, "n bigint, block binary, sums array<string>"), "whitening_fit")


def _summed(fit: DataFrame, dimension: int, of_block: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all vectors of what ``of_block`` gives for a matrix of them, added up on the executors."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for block in batch.column(0):
                part = of_block(np.frombuffer(block.as_buffer(), np.int64).reshape(-1, dimension).astype(float)).ravel()
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_pydict({"at": np.arange(len(total)), "value": total})

    parts = fit.select("block").mapInArrow(add_up, "at bigint, value double")
    return np.array([r["value"] for r in parts.groupBy("at").agg(F.sum("value").alias("value")).orderBy("at").collect()])


def _whitened(vectors: DataFrame, dimension: int, components: int) -> DataFrame:
    """Whiten the vectors of one length."""
    fit = _packed(vectors.select("x").distinct(), dimension)
    exact = F.sum(F.col("sum").cast("decimal(38,0)"))
    sums = [int(r["s"]) for r in fit.select(F.posexplode("sums").alias("at", "sum")).groupBy("at").agg(exact.alias("s")).orderBy("at").collect()]
    n = fit.agg(F.sum("n")).first()[0]
    mean = np.array([s / n for s in sums])

    def product(directions: np.ndarray) -> np.ndarray:
        def of_block(block: np.ndarray) -> np.ndarray:
            block = block - mean
            return block.T @ (block @ directions)

        return _summed(fit, dimension, of_block).reshape(directions.shape) / n

    values, vectors_of = leading_components(product, dimension, min(components, dimension))
    trace = _summed(fit, dimension, lambda block: np.square(block - mean).sum(keepdims=True))[0] / n
    varies = values > 1e-13 * values[0]
    scaled = np.where(varies, vectors_of / np.sqrt(np.where(varies, values, 1)), 0)
    wide = scaled[:, varies]

    def moments(block: np.ndarray) -> np.ndarray:
        white = (block - mean) @ wide
        return np.vstack([white.T @ white, white.sum(axis=0)])

    error = None
    if varies.any():
        second = _summed(fit, dimension, moments).reshape(-1, wide.shape[1]) / n
        error = float(np.abs(second[:-1] - np.outer(second[-1], second[-1]) - np.eye(wide.shape[1])).max())
    k = len(values)
    explained = np.where(varies, values / trace if trace else 0.0, 0.0)

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = batch.column(1).flatten().to_numpy().reshape(-1, dimension)
            largest = n * float(np.abs(x.astype(float)).max()) + max(map(abs, sums))
            deviation = n * x.astype(object if largest**2 * dimension >= 2**63 else np.int64) - np.array(sums, object if largest**2 * dimension >= 2**63 else np.int64)
            square = [int(s) if s < 2**63 else None for s in (deviation * deviation).sum(axis=1)]
            white = (deviation.astype(float) / n) @ scaled
            rows = np.repeat(np.arange(len(x)), k)
            component = np.tile(np.arange(k), len(x))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(rows)), pa.array((component + 1).astype(np.int32)), pa.array(np.full(len(rows), n)),
                pa.array(square, pa.int64()).take(pa.array(rows)), pa.array(white.ravel(), mask=~varies[component]),
                pa.array(explained[component]), pa.array([error] * len(rows), pa.float64()),
            ], names=["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    id_type = vectors.schema["id"].dataType.simpleString()
    return vectors.mapInArrow(whiten, f"id {id_type}, component int, {_RESULT}")


_RESULT = "n bigint, deviation bigint, whitened double, explained double, identity_error double"


def whiten_vectors(
    embeddings: DataFrame, components: int = 4, scale: int = 256, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """Each vector along the leading components of the covariance, with unit variance.

    Entries count in whole steps of 1 / ``scale``, rounded down.  The
    components are fitted on the distinct vectors, each counted once.  Returns a row per
    vector and component: ``component`` from 1 by falling variance, ``n``
    distinct vectors, ``deviation``, the exact squared distance from their
    mean times ``n`` squared (NULL beyond 63 bits), ``whitened``, the share of
    all variance ``explained``, and ``identity_error``, how far the covariance
    of the whitened vectors is from the identity.  A component without variance
    has a NULL in ``whitened``.

    Vectors that are NULL, empty or hold NULL or non-finite entries have no
    rows.  Vectors of different lengths are fitted apart.  Repeated rows are
    returned as often as they come; other columns are ignored.
    """
    number = lambda e: e.cast("double")
    finite = lambda e: F.coalesce(F.abs(number(e)) < float("inf"), F.lit(False))
    usable = embeddings.select(F.col(id_column).alias("id"), F.col(vector_column).alias("v")).where(F.forall("v", finite) & (F.size("v") > 0))
    vectors = usable.select("id", F.transform("v", lambda e: F.floor(number(e) * scale)).alias("x"))
    lengths = sorted(r[0] for r in vectors.select(F.size("x")).distinct().collect())
    id_type = vectors.schema["id"].dataType.simpleString()
    found = embeddings.sparkSession.createDataFrame([], f"id {id_type}, component int, {_RESULT}")
    for length in lengths:
        found = found.unionByName(_whitened(vectors.where(F.size("x") == length), length, components))
    return found.withColumnRenamed("id", id_column)
