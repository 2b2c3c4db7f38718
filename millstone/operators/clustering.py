"""K-means fitting, assignment to centres and clustering cost.

Centres are few (k is a small parameter), so assignment is a single
projection: each centre becomes literal coordinates in a JVM expression
and the nearest one is an ``array_min`` over k distances.  No join, no
shuffle, whole-stage codegen throughout.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.mllib.clustering import KMeansModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from millstone.operators.neighbours import SpaceTree

#: Points that first centres are drawn from.
SEED_POINTS = 10_000
#: Weighted points that a summary consists of, at most.
SUMMARY = 20_000
#: From so many centres on, rows are compared only with those around them, found by a tree with so many centres a leaf.
MANY_CENTRES, LEAF_CENTRES = 256, 8
#: With more columns than this, too many leaves lie around a row.
TREE_COLUMNS = 4
#: With more columns than this, a summary's cells are too coarse.
SUMMARY_COLUMNS = 4


def _distances(cols: list[str], centres: list[tuple]) -> Column:
    return F.array(*[
        F.sqrt(sum((F.col(c) - F.lit(float(v))) ** 2 for c, v in zip(cols, centre)))
        for centre in centres])


def nearest(cols: list[str], centres: list[tuple]) -> tuple[Column, Column]:
    """(centre number, distance) of the nearest centre; ties go to the lower number."""
    d = _distances(cols, centres)
    best = F.array_min(d)
    return (F.array_position(d, best) - 1).cast("int"), best


def assign_clusters(points: DataFrame, centres: list[tuple], cols: list[str] = ("x", "y")) -> DataFrame:
    """Every point labelled with its nearest centre and the distance to it."""
    centre, dist = nearest(list(cols), centres)
    return points.withColumn("centre", centre).withColumn("distance", dist)


def cluster_cost(points: DataFrame, centres: list[tuple], cols: list[str] = ("x", "y")) -> DataFrame:
    """One row: number of points, sum of distances and of squared distances."""
    _, dist = nearest(list(cols), centres)
    return points.agg(F.count(F.lit(1)).alias("points"), F.sum(dist).alias("cost"),
                      F.sum(dist * dist).alias("squared_cost"))


def first_centres(pool: np.ndarray, k: int, init: str, rng: np.random.Generator) -> np.ndarray:
    """k distinct points to start from: at random, or each far from those before (k-means++)."""
    if init == "random" or k >= len(pool):
        return pool[rng.permutation(len(pool))[:k]]
    chosen = [pool[rng.integers(len(pool))]]
    far = ((pool - chosen[0]) ** 2).sum(1)
    while len(chosen) < k:
        chosen.append(pool[rng.choice(len(pool), p=far / far.sum())])
        far = np.minimum(far, ((pool - chosen[-1]) ** 2).sum(1))
    return np.array(chosen)


def _near(rows: np.ndarray, centres: np.ndarray):
    """Blocks of rows with the number of each row's nearest centre and the distance to it."""
    step = max(1, 1_000_000 // len(centres))  # bounds the table of distances
    for at in range(0, len(rows), step):
        part = rows[at:at + step]
        squared = sum((part[:, i, None] - centres[None, :, i]) ** 2 for i in range(rows.shape[1]))
        near = squared.argmin(1)
        yield part, near, np.sqrt(squared[np.arange(len(part)), near])


class _ManyCentres:
    """Finds the same nearest centres as ``_near``, but compares a row only with the centres around it."""

    def __init__(self, centres: np.ndarray):
        self.tree = SpaceTree(centres, int(np.log2(len(centres) / LEAF_CENTRES)))
        leaf = self.tree.leaf(centres)
        self.number = np.argsort(leaf, kind="stable")
        self.centres = centres[self.number]
        self.size = np.bincount(leaf, minlength=1 << self.tree.depth)
        self.start = self.size.cumsum() - self.size

    def _compare(self, rows: np.ndarray, row: np.ndarray, leaf: np.ndarray):
        """Squared distances from rows to all centres of the given leaves: (first of each row, centres, distances)."""
        size = self.size[leaf]
        first = size.cumsum() - size
        centre = np.arange(size.sum()) + np.repeat(self.start[leaf] - first, size)
        each = np.repeat(row, size)
        squared = sum((rows[each, i] - self.centres[centre, i]) ** 2 for i in range(rows.shape[1]))
        return first[np.searchsorted(row, np.arange(len(rows)))], centre, squared

    def near(self, rows: np.ndarray):
        for at in range(0, len(rows), 4096):
            part = rows[at:at + 4096]
            first, _, squared = self._compare(part, np.arange(len(part)), self.tree.leaf(part))
            row, leaf = self.tree.within(part, np.sqrt(np.minimum.reduceat(squared, first)) * (1 + 1e-9))
            held = self.size[leaf] > 0
            row, leaf = row[held], leaf[held]
            order = np.argsort(row, kind="stable")
            first, centre, squared = self._compare(part, row[order], leaf[order])
            least = np.minimum.reduceat(squared, first)
            tied = ~(squared > np.repeat(least, np.diff(np.r_[first, len(squared)])))
            # Ties go to the lower number.
            yield part, np.minimum.reduceat(np.where(tied, self.number[centre], len(self.number)), first), np.sqrt(least)


def _finder(centres: np.ndarray):
    """A function like ``_near`` for these centres, to be made once per task."""
    if len(centres) > MANY_CENTRES and centres.shape[1] <= TREE_COLUMNS:
        return _ManyCentres(centres).near
    return lambda rows: _near(rows, centres)


def label_points(points: DataFrame, centres: list[tuple], cols: list[str]) -> DataFrame:
    """Points with ``cluster``, the number of the nearest centre; for centres too many to write into an expression."""
    table = np.array(centres, float)

    def label(batches):
        nearest_to = _finder(table)
        for batch in batches:
            rows = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False) for c in cols])
            near = [n for _, n, _ in nearest_to(rows)] or [np.zeros(0)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(near).astype("int32"))],
                                             names=[*batch.schema.names, "cluster"])

    return points.mapInArrow(label, StructType([*points.schema.fields, StructField("cluster", IntegerType())]))


def _totals(points: DataFrame, centres: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """Per fit and centre, in one pass: number of points, summed distance, summed coordinates."""
    dims = len(points.columns)
    names = ["n", "far"] + [f"s{i}" for i in range(dims)]

    def add_up(batches):
        totals = {f: np.zeros((len(c), 2 + dims)) for f, c in centres.items()}
        finders = {f: _finder(c) for f, c in centres.items()}
        for batch in batches:
            rows = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            for f, c in centres.items():
                for part, near, far in finders[f](rows):
                    for j, w in enumerate([None, far, *part.T]):
                        totals[f][:, j] += np.bincount(near, w, len(c))
        fit = np.repeat(list(totals), [len(t) for t in totals.values()])
        centre = np.concatenate([np.arange(len(t)) for t in totals.values()])
        table = np.concatenate(list(totals.values()))
        yield pa.RecordBatch.from_arrays([pa.array(fit), pa.array(centre)] + [pa.array(c) for c in table.T.copy()],
                                         names=["fit", "centre", *names])

    schema = "fit long, centre long, " + ", ".join(f"{n} double" for n in names)
    summed = points.mapInArrow(add_up, schema).groupBy("fit", "centre").agg(*[F.sum(n).alias(n) for n in names])
    out = {f: np.zeros((len(c), 2 + dims)) for f, c in centres.items()}
    for r in summed.collect():  # one row per centre
        out[r.fit][r.centre] = r[2:]
    return out


def fit_kmeans_many(points: DataFrame, ks: list[int], cols: list[str] = ("x", "y"), max_iter: int = 300,
                    restarts: int = 10, init: str = "k-means++", seed: int = 1) -> dict[int, tuple[list[tuple], float]]:
    """Best of ``restarts`` k-means fits for each k, judged by the unsquared cost: {k: (centres, cost)}.

    All fits for all k advance together: an iteration is one pass over the
    points.  A fit ends when its centres rest.  First centres come from
    SEED_POINTS distinct points (ten per centre, if that is more); fewer
    distinct points than k give fewer centres.
    """
    points = points.select(*[F.col(c).cast("double") for c in cols]).cache()
    pool = points.distinct().orderBy(F.xxhash64(*cols), *cols).limit(max(SEED_POINTS, 10 * max(ks)))
    pool = np.array([tuple(r) for r in pool.collect()], float).reshape(-1, len(cols))
    if not len(pool):
        points.unpersist()
        return {k: ([], 0.0) for k in ks}
    tasks = [(k, r) for k in ks for r in range(restarts)]
    centres = {i: first_centres(pool, k, init, np.random.default_rng([seed, k, r])) for i, (k, r) in enumerate(tasks)}
    moving = set(centres)
    for _ in range(max_iter):
        for f, total in _totals(points, {f: centres[f] for f in moving}).items():
            new = np.where(total[:, :1] > 0, total[:, 2:] / np.maximum(total[:, :1], 1), centres[f])
            if np.allclose(new, centres[f], rtol=1e-9, atol=0):
                moving.discard(f)
            centres[f] = new
        if not moving:
            break
    costs = {f: t[:, 1].sum() for f, t in _totals(points, centres).items()}
    points.unpersist()
    best = {k: min((f for f, t in enumerate(tasks) if t[0] == k), key=lambda f: (costs[f], f)) for k in ks}
    return {k: ([tuple(map(float, c)) for c in centres[f]], float(costs[f])) for k, f in best.items()}


def summarise(points: DataFrame, size: int = SUMMARY) -> tuple[np.ndarray, np.ndarray]:
    """About ``size`` weighted points that stand for all: (weights, means), in two passes.

    Each column is cut into ranges of equal counts, and the points of one cell
    become their mean.  Cells are small where points are dense, and tasks'
    sums add up, whatever the number of points.
    """
    sides = max(2, round(size ** (1 / len(points.columns))))
    found = points.select(*[F.percentile_approx(c, [i / sides for i in range(1, sides)], 100 * sides).alias(c) for c in points.columns]).first()
    if found[0] is None:
        return np.empty(0), np.empty((0, len(points.columns)))
    cuts = [np.unique(np.array(c)) for c in found]
    names = ["n", *(f"s{i}" for i in range(len(cuts)))]

    def add_up(batches):
        totals = np.zeros((sides ** len(cuts), len(names)))
        for batch in batches:
            rows = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            cell = 0
            for row, cut in zip(rows, cuts):
                cell = cell * sides + np.searchsorted(cut, row, side="right")
            for j, weight in enumerate([None, *rows]):
                totals[:, j] += np.bincount(cell, weight, len(totals)) if len(rows[0]) else 0
        held = np.flatnonzero(totals[:, 0])
        yield pa.RecordBatch.from_arrays([pa.array(held), *(pa.array(c) for c in totals[held].T.copy())], names=["cell", *names])

    summed = points.mapInArrow(add_up, "cell long, " + ", ".join(f"{n} double" for n in names))
    cells = summed.groupBy("cell").agg(*[F.sum(n).alias(n) for n in names]).orderBy("cell").drop("cell").collect()
    table = np.array([tuple(r) for r in cells])
    return table[:, 0], table[:, 1:] / table[:, :1]


def _fit_weighted(rows: np.ndarray, weights: np.ndarray, centres: np.ndarray, max_iter: int) -> tuple[np.ndarray, float]:
    """K-means of weighted points from given first centres: (centres, unsquared cost)."""
    for last in (*[False] * max_iter, True):
        near, far = (np.concatenate(x) for x in zip(*((n, f) for _, n, f in _near(rows, centres))))
        if last:
            break
        total = np.column_stack([np.bincount(near, weights * w, len(centres)) for w in (np.ones(len(rows)), *rows.T)])
        new = np.where(total[:, :1] > 0, total[:, 1:] / np.maximum(total[:, :1], 1e-300), centres)
        if np.allclose(new, centres, rtol=1e-6, atol=0):
            break
        centres = new
    return centres, float((far * weights).sum())


def fit_kmeans_curve(points: DataFrame, ks: list[int], cols: list[str] = ("x", "y"), restarts: int = 10, passes: int = 3,
                     seed: int = 1, max_iter: int = 100) -> dict[int, tuple[list[tuple], float]]:
    """K-means for many small k in a handful of passes over the points: {k: (centres, unsquared cost)}.

    All restarts for all k are fitted to a weighted summary of the points, side
    by side in Spark tasks.  The best for each k then moves on over all points,
    until it rests or for ``passes`` passes, and its cost is taken over all
    points.  Meant for k far below the summary's 20,000 points; costs come
    within one per cent of full fits from the same number of restarts.
    """
    spark = points.sparkSession
    points = points.select(*[F.col(c).cast("double") for c in cols]).cache()
    weights, rows = summarise(points)
    if not len(rows):
        points.unpersist()
        return {k: ([], 0.0) for k in ks}

    def fit(batches):
        for batch in batches:
            for k, r in zip(batch.column("k").to_pylist(), batch.column("r").to_pylist()):
                centres, cost = _fit_weighted(rows, weights, first_centres(rows, k, "k-means++", np.random.default_rng([seed, k, r])), max_iter)
                yield pa.RecordBatch.from_pydict({"k": pa.array([k], pa.int32()), "r": pa.array([r], pa.int32()), "cost": [cost],
                                                  "centres": [centres.ravel().tolist()]})

    tasks = spark.createDataFrame([(k, r) for r in range(restarts) for k in ks], "k int, r int")
    fits = tasks.mapInArrow(fit, "k int, r int, cost double, centres array<double>")
    best = fits.groupBy("k").agg(F.min_by("centres", F.struct("cost", "r")).alias("centres")).collect()
    centres = {r.k: np.array(r.centres).reshape(-1, len(cols)) for r in best}
    moving = set(centres)
    for _ in range(passes):
        for k, total in _totals(points, {k: centres[k] for k in moving}).items():
            new = np.where(total[:, :1] > 0, total[:, 2:] / np.maximum(total[:, :1], 1), centres[k])
            if np.allclose(new, centres[k], rtol=1e-9, atol=0):
                moving.discard(k)
            centres[k] = new
        if not moving:
            break
    costs = {k: t[:, 1].sum() for k, t in _totals(points, centres).items()}
    points.unpersist()
    return {k: ([tuple(map(float, c)) for c in centres[k]], float(costs[k])) for k in ks}


def fit_kmeans(points: DataFrame, k: int, cols: list[str] = ("x", "y"), **settings) -> tuple[list[tuple], float]:
    """Best of several k-means fits: (centres, cost).  Settings as for ``fit_kmeans_many``."""
    return fit_kmeans_many(points, [k], cols, **settings)[k]


def save_centres(spark: SparkSession, centres: list[tuple], path: str) -> None:
    """Save as a model that ``pyspark.mllib.clustering.KMeansModel.load`` reads."""
    KMeansModel([list(c) for c in centres]).save(spark.sparkContext, path)


def elbow(costs: dict[int, float], ratio: float = 0.05) -> int:
    """Smallest k >= 2 with |c[k] - c[k-1]| <= ratio * |c[1] - c[2]|, else the largest k."""
    ks = sorted(costs)
    if 1 in costs and 2 in costs:
        limit = ratio * abs(costs[1] - costs[2])
        for k in ks:
            if k >= 2 and k - 1 in costs and abs(costs[k] - costs[k - 1]) <= limit:
                return k
    return ks[-1]
