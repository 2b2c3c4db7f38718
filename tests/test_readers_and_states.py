"""Files of any size, post lines as other tools write them, word characters, and hot chain states."""

import hashlib
import tempfile

from pyspark.sql import functions as F

from millstone.functions.text import word_runs
from millstone.operators import chains, models


def test_numbers_that_are_no_digits_part_words(spark):
    text = spark.createDataFrame([("½cup Ⅳb ٣x a_1 é²",)], "text string")
    assert text.select(word_runs(F.col("text"), [])).first()[0] == ["cup", "b", "٣x", "a_1", "é"]


def test_a_hot_state_has_the_same_probabilities(spark):
    rows = [(".", f"w{i}", i % 7 + 1) for i in range(3000)] + [("a", "b", 1), ("a", "c", 3)]
    edges = chains.transition_probabilities(spark.createDataFrame(rows, "src string, dst string, n long")).collect()
    total = sum(n for s, _, n in rows if s == ".")
    assert len(edges) == len(rows)
    assert all(r.probability == r.n / (total if r.src == "." else 4) for r in edges)


def test_usable_features(spark):
    rows = spark.createDataFrame([(1.0,), (0.0,), (-1.0,), (float("nan"),), (None,)], "a double")
    assert [r.a for r in models.usable_features(rows, "a").collect()] == [1.0, 0.0]
    assert [r.a for r in models.usable_features(rows, "a", keep_zero=False).collect()] == [1.0]
