"""A two-class linear model fitted from totals that add up.

Per label, the number of rows, the mean of each feature and the sums of
products of their deviations say all that a linear discriminant needs.  Totals
of two sets of rows merge into those of both, so a model over years of batches
is refitted from the last batch and one small record.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The columns that totals are stored in, one row per label.
TOTALS = "label double, n long, mean array<double>, spread array<double>"


@dataclass
class Totals:
    """Rows of one label: how many, their mean, and the summed products of deviations from it."""
    n: int
    mean: np.ndarray
    spread: np.ndarray

    def __add__(self, other: Totals) -> Totals:
        n = self.n + other.n
        apart = other.mean - self.mean
        return Totals(n, self.mean + apart * (other.n / n),
                      self.spread + other.spread + np.outer(apart, apart) * (self.n * other.n / n))


def count_totals(rows: DataFrame, cols: list[str], label: str = "label") -> dict[float, Totals]:
    """The totals of each label, in one pass."""
    k = len(cols)
    products = [F.covar_pop(a, b) for a in cols for b in cols]
    found = rows.groupBy(label).agg(F.count(F.lit(1)).alias("n"), F.array(*[F.avg(c) for c in cols]).alias("mean"), F.array(*products).alias("p"))
    return {float(r[label]): Totals(r.n, np.array(r["mean"]), np.array(r.p).reshape(k, k) * r.n) for r in found.collect()}


def merge(a: dict[float, Totals], b: dict[float, Totals]) -> dict[float, Totals]:
    return {label: a[label] + b[label] if label in a and label in b else a.get(label) or b[label] for label in {*a, *b}}


def to_rows(totals: dict[float, Totals]) -> list[tuple]:
    return [(label, t.n, t.mean.tolist(), t.spread.ravel().tolist()) for label, t in sorted(totals.items())]


def from_rows(rows: list) -> dict[float, Totals]:
    return {r.label: Totals(r.n, np.array(r["mean"]), np.array(r.spread).reshape(len(r["mean"]), -1)) for r in rows}


def fit(totals: dict[float, Totals]) -> tuple[list[float], float]:
    """(weights, intercept) of the log odds of label 1 against label 0; needs rows of both.

    Both labels share one covariance, pooled over them; features that do not
    vary get weight 0.
    """
    no, yes = totals[0.0], totals[1.0]
    pooled = (no.spread + yes.spread) / (no.n + yes.n)
    size = np.sqrt(np.diag(pooled))
    size = np.where(size > 0, size, 1.0)
    weights = np.linalg.pinv(pooled / np.outer(size, size), rcond=1e-10) @ ((yes.mean - no.mean) / size) / size
    return weights.tolist(), float(np.log(yes.n / no.n) - weights @ (yes.mean + no.mean) / 2)


def probability(cols: list[str], weights: list[float], intercept: float) -> Column:
    """The probability of label 1."""
    odds = sum((F.col(c) * w for c, w in zip(cols, weights)), F.lit(intercept))
    return 1 / (1 + F.exp(-odds))
