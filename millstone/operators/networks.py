"""Small two-class networks fitted to tables of any length in few passes.

``pyspark.ml`` fits a network by some hundred gradient steps, each of them a
pass over all rows.  Most steps only find the neighbourhood of the best
weights, which some thousand rows show as well as millions.  So these steps
run on a part of the rows, and all rows then correct the weights by damped
Gauss-Newton steps, of which a few are enough.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millstone.operators.models import mlp

#: Rows that a task looks at together.
CHUNK = 4096


def slopes(x: np.ndarray, layers: list[int], weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds of class 1 for each row of ``x``, and their derivatives by each weight.

    Weights lie as in ``pyspark.ml``: for each layer the matrix by columns, then the intercepts.
    """
    matrices, at = [], 0
    for n, m in zip(layers, layers[1:]):
        matrices.append((weights[at:at + n * m].reshape(n, m), weights[at + n * m:at + n * m + m]))
        at += n * m + m
    inputs = [x]
    for w, b in matrices[:-1]:
        inputs.append(0.5 + 0.5 * np.tanh(0.5 * (inputs[-1] @ w + b)))
    w, b = matrices[-1]
    odds = inputs[-1] @ (w[:, 1] - w[:, 0]) + b[1] - b[0]
    delta, found = np.tile([-1.0, 1.0], (len(x), 1)), []
    for i in reversed(range(len(matrices))):
        found[:0] = [(inputs[i][:, :, None] * delta[:, None, :]).reshape(len(x), -1), delta]
        if i:
            delta = (delta @ matrices[i][0].T) * inputs[i] * (1 - inputs[i])
    return odds, np.hstack(found)


def _totals(rows: DataFrame, layers: list[int], weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Mean loss over all rows (x, label), its gradient and its Gauss-Newton matrix."""
    size = len(weights)

    def add_up(batches):
        total = np.zeros(2 + size + size * size)
        for batch in batches:
            label = batch.column("label").to_numpy()
            x = batch.column("x").flatten().to_numpy().reshape(-1, layers[0])
            for i in range(0, len(label), CHUNK):
                y = label[i:i + CHUNK]
                odds, by_weight = slopes(x[i:i + CHUNK], layers, weights)
                p = 0.5 + 0.5 * np.tanh(0.5 * odds)
                total[0] += len(y)
                total[1] += (np.logaddexp(0, odds) - y * odds).sum()
                total[2:2 + size] += (p - y) @ by_weight
                total[2 + size:] += (by_weight.T @ (by_weight * (p * (1 - p))[:, None])).ravel()
        yield pa.RecordBatch.from_arrays([pa.array([total.tolist()])], names=["totals"])

    sums = rows.mapInArrow(add_up, "totals array<double>").select(Summarizer.sum(array_to_vector("totals"))).first()[0].toArray()
    mean = sums[1:] / sums[0]
    return mean[0], mean[1:1 + size], mean[1 + size:].reshape(size, size)


def improve(rows: DataFrame, layers: list[int], weights: np.ndarray, passes: int = 1000, tolerance: float = 1e-5) -> np.ndarray:
    """Weights with the least loss over all rows (x, label) near the given ones.

    Ends when two steps in a row lower the mean loss by less than ``tolerance``,
    or when no step lowers it.
    """
    damping, failed, small = 1e-4, False, 0
    loss, gradient, matrix = _totals(rows, layers, weights)
    for _ in range(passes):
        tried = weights - np.linalg.solve(matrix + damping * np.eye(len(weights)), gradient)
        found = _totals(rows, layers, tried)
        if found[0] < loss:
            small = small + 1 if loss - found[0] < tolerance else 0
            weights, (loss, gradient, matrix) = tried, found
            damping, failed = damping if failed else max(damping / 10, 1e-9), False
        else:
            damping, failed = damping * 10, True
        if small == 2 or damping > 1e4:
            break
    return weights


def fit_network(rows: DataFrame, layers: list[int], order: str, first: int = 20_000):
    """A two-class network fitted to all ``rows`` (features, label).

    ``order`` is a column of random numbers from 0 to 1; the ``first`` rows by
    it give the starting weights.  No more rows than that are fitted at once.
    """
    total = rows.count()
    if total <= first:
        return mlp(layers).fit(rows)
    part = rows.where(F.col(order) < first / total).select("features", "label").repartition(1)
    if part.isEmpty():  # the order says nothing, as all rows have the same number
        return mlp(layers).fit(rows)
    start = mlp(layers).fit(part).weights.toArray()
    best = improve(rows.select(vector_to_array("features").alias("x"), "label"), layers, start)
    return mlp(layers, max_iter=0, initialWeights=Vectors.dense(best)).fit(part)
