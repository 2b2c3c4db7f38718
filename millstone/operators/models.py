"""Estimators used by the jobs, and helpers to score with them.

Fitting is done by ``pyspark.ml``; these helpers only fix the settings
the jobs compare and pull one continuous positive-class score out of a
fitted model's output, so that ranking metrics can use it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier, LinearSVC,
                                       LogisticRegression, MultilayerPerceptronClassifier,
                                       NaiveBayes, RandomForestClassifier)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def naive_bayes(model_type: str = "multinomial", smoothing: float = 1.0, **kw):
    """Naive Bayes; 'gaussian' accepts signed features, 'multinomial' counts."""
    return NaiveBayes(modelType=model_type, smoothing=smoothing, **kw)


def logistic(max_iter: int = 100, intercept: bool = True, **kw):
    return LogisticRegression(maxIter=max_iter, fitIntercept=intercept, **kw)


def linear_svm(reg: float = 0.01, max_iter: int = 100, **kw):
    return LinearSVC(regParam=reg, maxIter=max_iter, **kw)


def tree(impurity: str = "gini", depth: int = 5, bins: int = 60, seed: int = 42, **kw):
    return DecisionTreeClassifier(impurity=impurity, maxDepth=depth, maxBins=bins, seed=seed, **kw)


def forest(trees: int = 15, depth: int = 5, bins: int = 50, seed: int = 42, **kw):
    return RandomForestClassifier(numTrees=trees, maxDepth=depth, maxBins=bins, seed=seed, **kw)


def boosted(iterations: int = 5, depth: int = 3, step: float = 0.1, seed: int = 42, **kw):
    return GBTClassifier(maxIter=iterations, maxDepth=depth, stepSize=step, seed=seed, **kw)


def least_squares(intercept: bool = False, max_iter: int = 100, reg: float = 0.0,
                  elastic: float = 0.0, **kw):
    """Linear least squares; elastic 1 is lasso, 0 with reg > 0 is ridge."""
    return LinearRegression(fitIntercept=intercept, maxIter=max_iter, regParam=reg,
                            elasticNetParam=elastic, **kw)


def mlp(layers: list[int], max_iter: int = 1000, block: int = 128, seed: int = 1234, **kw):
    return MultilayerPerceptronClassifier(layers=layers, maxIter=max_iter, blockSize=block,
                                          seed=seed, **kw)


def run_parallel(fn, tasks: list, parallelism: int = 4) -> list:
    """Apply ``fn`` to each task from a small thread pool, keeping task order.

    Spark schedules jobs from several driver threads concurrently, so
    independent model fits overlap instead of queueing one by one.
    """
    from concurrent.futures import ThreadPoolExecutor
    if parallelism <= 1 or len(tasks) <= 1:
        return [fn(t) for t in tasks]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return list(pool.map(fn, tasks))


def positive_score(model: Transformer) -> Column:
    """A continuous score that ranks rows by the model's belief in class 1."""
    last = model.stages[-1] if isinstance(model, PipelineModel) else model
    if type(last).__name__ == "LinearSVCModel":
        return vector_to_array("rawPrediction")[1]
    if hasattr(last, "numClasses"):
        return vector_to_array("probability")[1]
    return F.col("prediction").cast("double")


def usable_features(rows: DataFrame, feature: str, keep_zero: bool = True) -> DataFrame:
    """Rows whose ``feature`` is a number and not negative; without ``keep_zero``, above 0."""
    value = F.col(feature)
    return rows.where(value.isNotNull() & ~F.isnan(value) & ((value >= 0) if keep_zero else (value > 0)))
