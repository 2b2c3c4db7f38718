import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from millstone.operators import networks


def test_many_rows_are_fitted_in_few_passes(spark, monkeypatch):
    rows = spark.range(12_000).select(F.rand(1).alias("x"), F.rand(2).alias("_order"), F.rand(3).alias("u")).withColumn(
        "label", (F.col("u") < F.col("x")).cast("double"))
    rows = VectorAssembler(inputCols=["x"], outputCol="features").transform(rows).cache()
    passes, totals = [], networks._totals
    monkeypatch.setattr(networks, "_totals", lambda *a: passes.append(a[0].count()) or totals(*a))

    model, p = networks.fit_network(rows, [1, 4, 5, 2], "_order", first=1000), vector_to_array("probability")[1]
    loss = lambda q: F.avg(-F.log(F.when(F.col("label") == 1, q).otherwise(1 - q)))
    found = model.transform(rows).agg(loss(p).alias("loss"), loss(F.col("x")).alias("least"), F.avg(p).alias("p"), F.avg("label").alias("label")).first()
    assert found.loss < found.least + 0.003
    assert abs(found.p - found.label) < 0.002  # holds for the rows that a network was fitted to
    assert set(passes) == {12_000} and len(passes) < 60


def test_slopes_are_those_of_the_log_odds():
    layers, draw = [2, 4, 5, 2], np.random.default_rng(0)
    weights, x = draw.normal(size=49), draw.normal(size=(3, 2))
    _, slopes = networks.slopes(x, layers, weights)
    for i, step in enumerate(1e-6 * np.eye(49)):
        up, down = (networks.slopes(x, layers, weights + s)[0] for s in (step, -step))
        assert np.allclose((up - down) / 2e-6, slopes[:, i], atol=1e-6)
