"""Whitening of embeddings by refined eigenvectors of their covariance.

Entries are quantised to whole numbers first, so that sums over any number of partitions are
exact.  Spark sums the covariance; only the matrix itself, whose size depends on
the number of dimensions alone, reaches the driver.  Its eigenvectors are computed in single
precision and corrected in double precision by the iteration of Ogita and Aishima, which
consists of matrix products.  Eigenvalues that lie too close together for a correction pair by
pair are separated by an eigenproblem of their own size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 64
OFFSET = 1_000_000
# Quantised entries are held within this distance of the offset.
_LARGEST = 2.0**40
_BLOCK = 4096
# Eigenvalues closer than this share of the largest one are always separated by their own eigenproblem,
# since rounding errors grow with the inverse of their distance.
_CLOSEST = 2.0**-26


def refine_eigenvectors(matrix: np.ndarray, vectors: np.ndarray, steps: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (falling) and eigenvectors (columns) of a symmetric matrix, corrected from
    approximate eigenvectors until a step changes nothing beyond rounding."""
    norm = np.linalg.norm(matrix, 2)
    if norm == 0:
        return np.zeros(len(matrix)), np.eye(len(matrix))
    a, x = matrix / norm, vectors.astype(np.float64)
    before = np.inf
    for _ in range(steps):
        lack = np.eye(len(a)) - x.T @ x
        product = x.T @ a @ x
        values = np.diag(product) / (1 - np.diag(lack))
        order = np.argsort(-values, kind="stable")
        x, values = x[:, order], values[order]
        lack, product = lack[np.ix_(order, order)], product[np.ix_(order, order)]
        close = 2 * (np.linalg.norm(product - np.diag(values), 2) + np.linalg.norm(lack, 2))
        close = max(close, _CLOSEST)
        gap = values[None, :] - values[:, None]
        apart = np.abs(gap) > close
        change = np.where(apart, (product + values[None, :] * lack) / np.where(apart, gap, 1), lack / 2)
        x = x + x @ change
        ends = np.flatnonzero(np.append(values[:-1] - values[1:] > close, True)) + 1
        for start, end in zip(np.append(0, ends[:-1]), ends):
            if end - start > 1:  # a cluster: solve for the directions within its span
                own = np.linalg.qr(x[:, start:end])[0]
                middle = values[start:end].mean()
                inner = own.T @ (a @ own - middle * own)
                x[:, start:end] = own @ np.linalg.eigh((inner + inner.T) / 2)[1][:, ::-1]
        size = np.abs(change).max()
        if size < 1e-15 or (size < 1e-12 and size >= before / 2):
            break
        before = size
    x = x + x @ (np.eye(len(a)) - x.T @ x) / 2
    values = np.einsum("ij,ij->j", x, a @ x)
    order = np.argsort(-values, kind="stable")
    return values[order] * norm, x[:, order]


def principal_components(covariance: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues that differ from zero, and their unit eigenvectors as columns.
    The entry of a vector with the largest size is positive."""
    norm = np.abs(covariance).max(initial=0)
    if norm == 0:
        return np.zeros(0), np.zeros((len(covariance), 0))
    rough = np.linalg.eigh((covariance / norm).astype(np.float32))[1]
    values, vectors = refine_eigenvectors(covariance, rough)
    kept = values > values[0] * len(values) * 2.0**-48
    values, vectors = values[kept][:components], vectors[:, kept][:, :components]
    signs = np.sign(vectors[np.abs(vectors).argmax(0), np.arange(len(values))])
    return values, vectors * signs


def _matrices(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Other columns and the vectors of a batch as matrices of bounded height."""
    for at in range(0, batch.num_rows, _BLOCK):
        part = batch.slice(at, _BLOCK)
        vectors = part.column(part.num_columns - 1)
        yield part.column(0), vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _summed(rows: DataFrame, measure: Callable[[np.ndarray], np.ndarray], dimensions: int) -> np.ndarray:
    """Sum over all vectors of the matrix that ``measure`` gives for a block of them.

    Each partition sends one matrix, row by row; each row is then added up by one task."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for _, block in _matrices(batch):
                found = measure(block)
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_pydict({"line": range(len(total)), "sums": list(total)}, schema)

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for line, (_, sums) in zip(batch.column(0).to_pylist(), _rows(batch)):
                totals[line] = totals.get(line, 0) + sums
        yield pa.RecordBatch.from_pydict({"line": list(totals), "sums": list(totals.values())}, schema)

    def _rows(batch: pa.RecordBatch) -> Iterator[tuple[None, np.ndarray]]:
        for _, block in _matrices(batch):
            yield from ((None, line) for line in block)

    schema = pa.schema([("line", pa.int32()), ("sums", pa.list_(pa.float64()))])
    lines = rows.select("vector").mapInArrow(measured, "line int, sums array<double>")
    found = lines.repartition("line").mapInArrow(added, "line int, sums array<double>").collect()
    return np.array([r.sums for r in sorted(found, key=lambda r: r.line)]).reshape(-1, dimensions)


def _with_ones(block: np.ndarray) -> np.ndarray:
    return np.hstack([block, np.ones((len(block), 1))])


def _covariance(rows: DataFrame, dimensions: int, centred: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Covariance (divisor n) of vectors that ``centred`` brings close to mean zero."""

    def products(block: np.ndarray) -> np.ndarray:
        block = _with_ones(centred(block))
        return block.T @ block

    total = _summed(rows, products, dimensions + 1)
    n, mean = total[-1, -1], total[-1, :-1] / total[-1, -1]
    return total[:-1, :-1] / n - np.outer(mean, mean)


def whiten(
    vectors: DataFrame, components: int = 32, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """One row per usable vector: ``vec_id``, ``n`` (vectors fitted), ``deviation``, ``whitened``,
    ``explained`` and ``identity_error``.

    An entry c becomes x = floor(64 c) + 1000000.  ``whitened`` holds the vector's coordinates along
    the strongest components, each scaled to variance one, ``explained`` the share of the
    total variance of each component, and ``deviation`` the exact sum of (n x - S)^2 over the
    dimensions, with S the sum of x over all vectors.  ``identity_error`` is the largest difference
    between the covariance of all whitened vectors and the identity.

    Left out are vectors that are null, empty, hold null, NaN or infinite entries, or
    have another length than most (of equally frequent lengths the largest counts).  Entries beyond
    2^40 / 64 in size count as that size.  Components without variance are left out, so
    equal vectors alone give empty arrays.  Repeated rows and rows with a null id count like any
    other.  An empty table gives no rows; other columns are ignored.
    """
    finite = F.forall(vector_col, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    usable = vectors.where(F.col(vector_col).isNotNull() & (F.size(vector_col) > 0) & finite)
    usable = usable.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    lengths = usable.groupBy(F.size("vector").alias("length")).count()
    common = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    dimensions, n = (common["length"], common["count"]) if common else (0, 0)
    usable = usable.where(F.size("vector") == dimensions)

    def steps(block: np.ndarray) -> np.ndarray:
        """Quantised entries without the offset, which cancels wherever a mean is taken off."""
        return np.clip(np.floor(block * SCALE), -_LARGEST, _LARGEST)

    if n:
        sums = _summed(usable, lambda block: steps(block).sum(0, keepdims=True), dimensions)[0]
        centre = np.rint(sums / n)
        rest = (sums - n * centre) / n  # of the mean, below one
        covariance = _covariance(usable, dimensions, lambda block: steps(block) - centre)
        values, axes = principal_components(covariance, components)
        project = lambda block: (steps(block) - centre - rest) @ (axes / np.sqrt(values))
        explained = (values / np.trace(covariance)).tolist() if len(values) else []
        error = 0.0
        if len(values):
            error = float(np.abs(_covariance(usable, len(values), project) - np.eye(len(values))).max())

    def whitened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, block in _matrices(batch):
                found = [ids, pa.array(_deviations(steps(block), sums, n), pa.decimal128(38, 0))]
                found.append(pa.array(list(project(block)), pa.list_(pa.float64())))
                yield pa.RecordBatch.from_arrays(found, ["vec_id", "deviation", "whitened"])

    kind = usable.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {kind}, deviation decimal(38,0), whitened array<double>"
    rows = usable.mapInArrow(whitened, schema) if n else vectors.sparkSession.createDataFrame([], schema)
    return rows.select(
        "vec_id",
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.lit(explained if n else []).cast("array<double>").alias("explained"),
        F.lit(error if n else None).cast("double").alias("identity_error"),
    )


def _deviations(block: np.ndarray, sums: np.ndarray, n: int) -> list[Decimal]:
    """Exact sums of (n x - S)^2 for each row, by whole numbers as long as necessary."""
    reach = n * np.abs(block).max(initial=0) + np.abs(sums).max(initial=0)
    kind = np.int64 if reach**2 * block.shape[1] < 2.0**62 else object
    whole = lambda x: x.astype(np.int64).astype(kind)
    return [Decimal(int(d)) for d in ((whole(block) * n - whole(sums)) ** 2).sum(1)]
