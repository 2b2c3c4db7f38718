"""Whitened embeddings: uncorrelated components of unit variance, found by contour integration.

Spark adds up the covariance of all distinct vectors; what reaches the driver
is one matrix of dimension x dimension.  Its largest eigenvalues are cut into
intervals.  For each, complex shifted solves along a circle around the interval
keep only the directions that belong to it (the FEAST method), and a
Rayleigh-Ritz step reads the components off.  The inertia of the shifted
covariance says how many there must be, so none is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millstone.llm.common import stored
from millstone.session import load_table

COMPONENTS = 16
#: Entries are counted in steps of 1/64, from -1,000,000 steps on.
STEPS, SHIFT = 64, 1_000_000
#: Entries beyond this size count as this size, so that steps fit a long.
LARGEST = 2.0 ** 55
#: Solves along half a circle; the other half holds their complex conjugates.
NODES = 8
#: Eigenvalues looked for together.
TOGETHER = 8


def inertia(matrix: np.ndarray) -> Callable[[float], int]:
    """A function that counts the eigenvalues of a symmetric matrix below a number.

    Reflections bring the matrix to three diagonals once; the signs of the
    pivots of that form, shifted, give the count (Sylvester's law).
    """
    a = matrix.copy()
    for i in range(len(a) - 2):
        v = a[i + 1:, i].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        if (size := np.linalg.norm(v)) > 0:
            v /= size
            a[i + 1:] -= 2 * np.outer(v, v @ a[i + 1:])
            a[:, i + 1:] -= 2 * np.outer(a[:, i + 1:] @ v, v)
    main, side = np.diag(a).tolist(), [0.0, *(np.diag(a, 1) ** 2).tolist()]
    least = np.finfo(float).tiny ** 0.5

    def below(shift: float) -> int:
        count, pivot = 0, 1.0
        for m, s in zip(main, side):
            pivot = m - shift - s / pivot
            if abs(pivot) < least:
                pivot = -least
            count += pivot < 0
        return count
    return below


def _gap(below: Callable[[float], int], low: float, high: float) -> float:
    """A number between the two, in the widest gap between eigenvalues around their middle."""
    grid = np.linspace(low + (high - low) / 4, high - (high - low) / 4, 65)
    counts = np.array([below(x) for x in grid])
    turns = np.flatnonzero(np.r_[True, counts[1:] != counts[:-1], True])
    widest = np.argmax(np.diff(turns))
    return float((grid[turns[widest]] + grid[turns[widest + 1] - 1]) / 2)


def _intervals(below: Callable[[float], int], low: float, high: float, wanted: int) -> Iterator[tuple[float, float, int]]:
    """Intervals (low, high, eigenvalues inside) from the top down that hold the ``wanted`` largest."""
    inside = below(high) - below(low)
    if inside <= TOGETHER or high - low <= 1e-12 * abs(high):
        if inside:
            yield low, high, inside
        return
    middle = _gap(below, low, high)
    above = below(high) - below(middle)
    yield from _intervals(below, middle, high, wanted)
    if above < wanted:
        yield from _intervals(below, low, middle, wanted - above)


def _project(matrix: np.ndarray, low: float, high: float, inside: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``inside`` eigenvalues between low and high, and their unit eigenvectors."""
    size, width = len(matrix), min(len(matrix), 2 * inside + 4)
    centre, radius = (low + high) / 2, (high - low) / 2
    points, weights = np.polynomial.legendre.leggauss(NODES)
    turn = np.exp(0.5j * np.pi * (1 - points))
    scale = np.linalg.norm(matrix)
    while True:
        basis = np.random.default_rng(0).standard_normal((size, width))
        for _ in range(30):
            # The integral of the resolvent along the circle leaves only what belongs to the eigenvalues inside.
            basis = sum(w * (radius * t * np.linalg.solve((centre + radius * t) * np.eye(size) - matrix, basis)).real
                        for w, t in zip(weights / 2, turn))
            basis = np.linalg.qr(basis)[0]
            values, mix = np.linalg.eigh(basis.T @ matrix @ basis)
            basis = basis @ mix
            found = (low <= values) & (values < high)
            error = np.linalg.norm(matrix @ basis[:, found] - basis[:, found] * values[found])
            if found.sum() == inside and error <= 1e-14 * size * scale:
                return values[found], basis[:, found]
        if width == size:
            raise ArithmeticError(f"{found.sum()} of {inside} eigenvalues found between {low} and {high}")
        width = min(size, 2 * width)


def top_components(covariance: np.ndarray, wanted: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit eigenvectors as columns.

    Directions without variance are left out, so there may be fewer than
    ``wanted``.
    """
    top = np.abs(covariance).sum(axis=0).max(initial=0)
    if not top > 0:
        return np.empty(0), np.empty((len(covariance), 0))
    scaled = covariance / top
    parts = [_project(scaled, *part) for part in _intervals(inertia(scaled), 1e-13 * len(scaled), 1.0 + 1e-9, wanted)]
    values, vectors = np.concatenate([v for v, _ in parts]), np.hstack([v for _, v in parts])
    order = np.argsort(-values, kind="stable")[:wanted]
    return values[order] * top, vectors[:, order]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _added(vectors: DataFrame, cells: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of ``cells`` over all vectors; every task sends one row a cell."""
    def add(batches):
        total = 0
        for batch in batches:
            if batch.num_rows:
                total = total + cells(_matrix(batch.column("x"))).ravel()
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["cell", "part"])

    sums = vectors.select("x").mapInArrow(add, f"cell long, part {kind}").groupBy("cell").agg(F.sum("part").alias("part"))
    return np.array([r.part for r in sums.orderBy("cell").collect()])


def _deviations(x: np.ndarray, n: int, sums: np.ndarray) -> list[Decimal | None]:
    """Exact squared length of n * x - sums per row, with whole numbers of any size where longs are too short."""
    mean = (sums // n).astype(np.int64)
    rest = sums - mean * n
    most = int(np.abs(x - mean).max()) * n + n
    kind = np.int64 if most * most * x.shape[1] < 2 ** 63 else object
    away = (x - mean).astype(kind) * n - rest.astype(kind)
    return [Decimal(int(v)) if v < 10 ** 38 else None for v in (away * away).sum(axis=1)]


def whiten(spark: SparkSession, embeddings: DataFrame, components: int = COMPONENTS, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """Per row and component: id, component (from 1), n, deviation, whitened, explained, identity_error.

    Vectors are counted in steps of 1/64, and each distinct one is fitted
    once, so that copies carry no extra weight.  ``n`` is how many there are,
    ``deviation`` the exact squared distance from their mean times n squared,
    ``whitened`` the component over its standard deviation, ``explained`` its
    share of all variance, ``identity_error`` how far the covariance of the
    whitened vectors is from the identity at most.

    Rows are left out if their vector is null or empty, or holds null or
    non-finite entries, or has another length than most.  Repeated rows are
    returned as often as they come; ids may be null.  There are fewer
    components if vectors are shorter or vary in fewer directions, and no rows
    at all if all vectors are equal or the table is empty.  Memory on the driver
    grows with the square of the vectors' length, not with their number.
    Entries beyond 2^55 count as 2^55; a deviation of over 38 digits is null.
    """
    rows = embeddings.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    rows = rows.where("size(v) > 0 and forall(v, c -> c is not null and not isnan(c) and abs(c) < double('infinity'))")
    lengths = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    kind = rows.schema["id"].dataType.simpleString()
    out = f"{id_col} {kind}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    if lengths is None:
        return spark.createDataFrame([], out)
    steps = rows.where(F.size("v") == lengths.n).select(
        "id", F.transform("v", lambda c: F.floor(F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), c)) * STEPS) + SHIFT).alias("x"))
    fitted = stored(spark, steps.select("x").distinct(), "distinct-vectors")
    n = fitted.count()
    # Upper and lower halves of the entries are added apart, so that no sum outgrows a long.
    upper, lower = _added(fitted, lambda x: np.array([(x >> 32).sum(axis=0), (x & 0xFFFFFFFF).sum(axis=0)]), "long").reshape(2, -1)
    sums = upper.astype(object) * 2 ** 32 + lower
    mean, rest = (sums // n).astype(np.int64), (sums % n / n).astype(float)

    def centred(x: np.ndarray) -> np.ndarray:
        return (x - mean) - rest

    covariance = _added(fitted, lambda x: centred(x).T @ centred(x)).reshape(lengths.n, -1) / n
    values, vectors = top_components(covariance, components)
    if not len(values):
        return spark.createDataFrame([], out)
    project = vectors / np.sqrt(values)
    spread = _added(fitted, lambda x: (centred(x) @ project).T @ (centred(x) @ project)).reshape(len(values), -1) / n
    error = float(np.abs(spread - np.eye(len(values))).max())
    explained, k = values / np.trace(covariance), len(values)

    def apply(batches):
        for batch in batches:
            for first in range(0, batch.num_rows, 2000):
                part = batch.slice(first, 2000)
                x = _matrix(part.column("x"))
                each = np.repeat(np.arange(len(x)), k)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                     pa.array(np.full(len(each), n)), pa.array(_deviations(x, n, sums), pa.decimal128(38, 0)).take(pa.array(each)),
                     pa.array((centred(x) @ project).ravel()), pa.array(np.tile(explained, len(x))), pa.array(np.full(len(each), error))],
                    names=[id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return steps.mapInArrow(apply, out)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 16 strongest whitened components of every embedding; a deviation beyond a long is null."""
    return whiten(spark, load_table(spark, folder, "embeddings")).withColumn("deviation", F.expr("try_cast(deviation as long)"))
