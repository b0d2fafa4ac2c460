"""Whiten embeddings: project them on their leading principal components and give each unit variance.

The components come from Chebyshev-filtered subspace iteration. A block of vectors is multiplied by the covariance in
passes over the distributed rows; between passes a polynomial recurrence damps the part of the spectrum that isn't wanted.
Only tables of one row a dimension and one column a block vector leave the tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlens.llm.common import stored, table

COMPONENTS = 8
SCALE, SHIFT = 1024, 100_000
LARGEST = 1 << 40
BOUND_STEPS = 8
DEGREE = 8
CYCLES_A_BLOCK = 8


@dataclass
class Whitening:
    """``basis`` has one unit vector a column, ``variances`` the variance along each; ``sums`` are exact."""

    n: int
    sums: np.ndarray
    basis: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float


def fixed_point(vectors: DataFrame, column: str, scale: int = SCALE, shift: int = SHIFT) -> DataFrame:
    """Replace ``column`` by ``point``, its entries as whole numbers ``floor(scale * entry) + shift``.

    Sums of whole numbers don't depend on their order. Rows are left out if the vector is null or empty, holds a null,
    a NaN or an entry beyond 2**40 in size, or differs in length from most vectors (of equally common lengths the longest).
    """
    entry = lambda c: F.floor(c.cast("double") * scale) + shift
    usable = lambda c: F.coalesce(F.abs(c.cast("double")) * scale < LARGEST, F.lit(False))
    whole = vectors.where(F.col(column).isNotNull() & (F.size(column) > 0)).where(F.forall(column, usable))
    points = stored(whole.withColumn("point", F.transform(column, entry)).drop(column))
    lengths = points.groupBy(F.size("point").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).head(2)
    return points.where(F.size("point") == lengths[0]["length"]) if len(lengths) > 1 else points


def _rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _sum_over_rows(points: DataFrame, part: Callable[[np.ndarray], np.ndarray], width: int, kind: str) -> np.ndarray:
    """Sum of ``part`` over blocks of rows; it gives a table of one row a dimension and ``width`` columns."""
    names = [f"c{j}" for j in range(width)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                own = part(_rows(batch.column(0)))
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), *map(pa.array, total.T.copy())], ["place", *names])

    parts = points.select("point").mapInArrow(run, ", ".join(["place long", *[f"{c} {kind}" for c in names]]))
    found = parts.groupBy("place").agg(*[F.sum(c).alias(c) for c in names]).orderBy("place").toArrow()
    return np.array([found.column(c).to_numpy() for c in names]).T.reshape(-1, width)


def _centred(points: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    return (n * points - sums) / n


def _covariance_times(n: int, sums: np.ndarray, block: np.ndarray, points: np.ndarray) -> np.ndarray:
    """The rows' share of the covariance times ``block``; the last column is their share of each dimension's variance."""
    rows = _centred(points, n, sums)
    return np.column_stack([rows.T @ (rows @ block), (rows * rows).sum(axis=0)]) / n


def _lower_end(times: Callable[[np.ndarray], np.ndarray], start: np.ndarray) -> float:
    """About where the spectrum starts, by a few Lanczos steps. A wrong bound costs passes, not correctness."""
    basis, diagonal, beside = [start / np.linalg.norm(start)], [], []
    for _ in range(min(BOUND_STEPS, len(start))):
        image = times(basis[-1][:, None])[:, 0]
        diagonal.append(image @ basis[-1])
        for _ in range(2):
            image -= np.array(basis).T @ (np.array(basis) @ image)
        beside.append(np.linalg.norm(image))
        if beside[-1] <= 1e-9 * abs(diagonal[0]):
            break
        basis.append(image / beside[-1])
    values, vectors = np.linalg.eigh(np.diag(diagonal) + np.diag(beside[:-1], 1) + np.diag(beside[:-1], -1))
    return max(0.0, values[0] - beside[-1] * abs(vectors[-1, 0]))


def leading_components(
    times: Callable[[np.ndarray], np.ndarray], dimensions: int, wanted: int, seed: int = 7
) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` greatest eigenvalues, falling, and their unit vectors, of the matrix that ``times`` multiplies by.

    Each cycle multiplies the block by a Chebyshev polynomial of the matrix that stays small between the spectrum's lower
    end and the block's least value and grows fast above it. It ends when the residuals are down to rounding errors.
    A block that isn't certified within some cycles is doubled; one as wide as the matrix is exact.
    """
    random = np.random.default_rng(seed)
    low = _lower_end(times, random.normal(size=dimensions))
    block, cycles = np.linalg.qr(random.normal(size=(dimensions, min(dimensions, 4 * wanted))))[0], 0
    while True:
        image = times(block)
        values, turn = np.linalg.eigh((block.T @ image + image.T @ block) / 2)
        values, block, image = values[::-1], block @ turn[:, ::-1], image @ turn[:, ::-1]
        top = max(values[0], np.finfo(float).tiny)
        residual = np.linalg.norm((image - block * values)[:, :wanted], axis=0).max() / top
        if residual <= 2e-15 * np.sqrt(dimensions) or block.shape[1] == dimensions:
            return values[:wanted], block[:, :wanted]
        cycles += 1
        half = max(values[-1] - low, 0.01 * top) / 2
        middle = values[-1] - half
        # More steps than this would drown the lesser components in rounding errors of the greatest one.
        steps = min(DEGREE, int(np.log(2e12 / residual) / np.arccosh(max(1.01, (top - middle) / half))))
        before, block = block, (image - middle * block) / half
        for _ in range(steps - 1):
            before, block = block, 2 * (times(block) - middle * block) / half - before
        if cycles % CYCLES_A_BLOCK == 0:
            more = min(dimensions - block.shape[1], block.shape[1])
            block = np.column_stack([block / np.linalg.norm(block, axis=0), random.normal(size=(dimensions, more))])
        block = np.linalg.qr(block)[0]


def fit_whitening(points: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on all rows of ``points``, which must be stored, as each pass reads them. None for a table without rows.

    Directions without variance are no components, so equal vectors have none and few vectors fewer than asked for.
    """
    totals = _sum_over_rows(points, lambda x: np.column_stack([x.sum(axis=0), np.full(x.shape[1], len(x))]), 2, "long")
    if not len(totals):
        return None
    sums, n = totals[:, 0], int(totals[0, 1])
    variances = []

    def times(block: np.ndarray) -> np.ndarray:
        out = _sum_over_rows(points, partial(_covariance_times, n, sums, block), block.shape[1] + 1, "double")
        variances.append(out[:, -1])
        return out[:, :-1]

    values, basis = leading_components(times, len(sums), min(components, len(sums)))
    total = float(variances[0].sum())
    real = values > 1e-12 * total
    values, basis = values[real], basis[:, real]
    if not len(values):
        return Whitening(n, sums, basis, values, total, 0.0)
    unit = basis / np.sqrt(values)
    error = np.abs(unit.T @ times(unit) - np.eye(len(values))).max()
    return Whitening(n, sums, basis, values, total, float(error))


def _deviations(points: np.ndarray, n: int, sums: np.ndarray) -> pa.Array:
    off = n * points - sums
    if float(np.abs(off).max(initial=0)) ** 2 * off.shape[1] < 2**62:
        return pa.array((off * off).sum(axis=1))
    exact = (off.astype(object) ** 2).sum(axis=1)
    return pa.array([v if v < 2**63 else None for v in exact], pa.int64())


def whiten(points: DataFrame, fit: Whitening) -> DataFrame:
    """Add ``whitened``, one value a component, and ``deviation``, to the rows of ``points``.

    ``deviation`` is the exact squared distance of ``n`` times the point from the sum of all points; null beyond a long.
    """
    unit = fit.basis / np.sqrt(fit.variances)
    n, sums = fit.n, fit.sums

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                rows = _rows(batch.column("point"))
                whitened = pa.array(list(_centred(rows, n, sums) @ unit), pa.list_(pa.float64()))
                columns = [*batch.columns, whitened, _deviations(rows, n, sums)]
                yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "whitened", "deviation"])

    points = points.drop("whitened", "deviation")
    added = [T.StructField("whitened", T.ArrayType(T.DoubleType())), T.StructField("deviation", T.LongType())]
    return points.mapInArrow(run, T.StructType([*points.schema.fields, *added]))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every usable embedding along each of the leading components, one row for each, with the fit's own measures."""
    points = fixed_point(table(spark, sf_dir, "embeddings").select("vec_id", "embedding"), "embedding")
    fit = fit_whitening(points)
    shares = [] if fit is None or not len(fit.variances) else (fit.variances / fit.total_variance).tolist()
    rows = whiten(points, fit) if shares else points.limit(0).selectExpr("*", "array(0D) AS whitened", "0L AS deviation")
    explained = F.array(*map(F.lit, shares)) if shares else F.array(F.lit(0.0))
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("_place", "whitened")).select(
        "vec_id",
        (F.col("_place") + 1).alias("component"),
        F.lit(fit.n if fit else 0).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("_place")).alias("explained"),
        F.lit(fit.identity_error if fit else 0.0).alias("identity_error"),
    )
