"""Fraud models on separable cards, sentiment, cost curves, word vectors and the post table."""

import tempfile
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from millstone.operators import pairs
from millstone.operators.joins import join_spread
from millstone.plans import books, points, questions, reviews


@pytest.fixture(scope="module")
def cards(spark):
    """Cards made up for these tests: every fifth is fraud, mostly told by v1; the rest is noise."""
    noise = [f"abs(hash(id, {i})) % 1000 / 1000.0 - 0.3 AS v{i}" for i in range(2, 29)]
    rows = spark.range(600).selectExpr(
        "id AS txn_id", "id * 1.0 AS time", "IF(id % 5 = 0, 1.0, 0.0) + abs(hash(id)) % 1100 / 1000.0 AS v1", *noise,
        "id % 90 + 1.0 AS amount", "IF(id % 5 = 0, 1, 0) AS label")
    folder = tempfile.mkdtemp(prefix="millstone-cards-")
    rows.write.parquet(f"{folder}/card_txns.parquet")
    return folder


def test_sentiment_beats_the_larger_class(spark, sf_small):
    rows = [r for r in reviews.classify_reviews(spark, sf_small, min_doc_freq=5).collect() if r.split == "test"]
    total = sum(r.n for r in rows)
    larger = max(sum(r.n for r in rows if r.label == c) for c in (0, 1))
    assert sum(r.n for r in rows if r.label == r.prediction) > larger and total > 50


def test_costs_start_at_the_spread_around_the_mean(spark, sf_tiny):
    costs = {r.k: r.cost for r in points.points_cost_curve(spark, sf_tiny, ks=[1, 2, 6], restarts=2).collect()}
    pts = points.valid_points(spark, sf_tiny)
    x, y = pts.agg(F.avg("x"), F.avg("y")).first()
    spread = pts.agg(F.sum(F.sqrt((F.col("x") - x) ** 2 + (F.col("y") - y) ** 2))).first()[0]
    assert costs[1] == pytest.approx(spread) and costs[1] > costs[2] > costs[6] > 0


def test_clusters_of_new_points_are_predicted(spark, sf_tiny):
    rows = points.cluster_then_classify(spark, sf_tiny, k=4).collect()
    assert len(rows) == 16 and sum(r.n for r in rows if r.label == r.prediction) > 0.8 * sum(r.n for r in rows)


def test_every_word_has_one_vector(spark, sf_tiny):
    rows = questions.fit_question_word_vectors(spark, sf_tiny).collect()
    words = questions.normalized_sides(spark, sf_tiny).select(F.explode("words").alias("w")).distinct().collect()
    assert sorted(r.word for r in rows) == sorted(r.w for r in words) and {len(r.vector) for r in rows} == {3}


def test_a_hot_word_joins_like_any_other(spark):
    rows = spark.range(3000).selectExpr("id", "IF(id % 3 = 0, 'the', concat('w', id % 50)) AS word")
    table = rows.groupBy("word").count().where("word <> 'w7'")
    for how in ("inner", "left"):
        assert sorted(join_spread(rows, table, "word", how).select("id", "word", "count").collect(), key=lambda r: r.id) == \
            sorted(rows.join(table, "word", how).select("id", "word", "count").collect(), key=lambda r: r.id)


def test_no_table_of_states_goes_through_the_driver(spark, capsys, tmp_path):
    # Files this small would have Spark broadcast whatever is counted from them.
    spark.createDataFrame([(1, 1, "one two three. four five six.")], "book_id long, line_no long, text string").write.parquet(f"{tmp_path}/book_lines.parquet")
    chain = books.second_order_chain(spark, str(tmp_path))
    chain.explain()
    assert "BroadcastExchange" not in capsys.readouterr().out
    assert chain.count() == 8


def test_small_word_tables_are_not_dealt_out(spark, capsys, monkeypatch):
    docs = spark.createDataFrame([(1, ["a", "b", "a", "unknown"]), (2, [])], "id long, words array<string>")
    vectors = spark.createDataFrame([("a", [1.0, 2.0]), ("b", [4.0, 0.0])], "word string, vector array<double>")
    weights = spark.createDataFrame([("a", 0.5)], "token string, weight double")
    at_once = pairs.embed(docs, vectors, ["id"], dim=2, weights=weights)
    at_once.explain()
    assert "_place" not in capsys.readouterr().out
    monkeypatch.setattr(pairs, "BROADCAST_BYTES", 0)
    dealt = pairs.embed(docs, vectors, ["id"], dim=2, weights=weights)
    assert sorted(map(tuple, at_once.collect())) == sorted(map(tuple, dealt.collect())) == [(1, [1.0, 2.0], [0.25, 0.5]), (2, [0.0, 0.0], [0.0, 0.0])]


def test_long_word_vectors_add_up(spark):
    rng = np.random.default_rng(8)
    table = {w: rng.normal(size=20) for w in "abcde"}
    texts = {i: [str(w) for w in rng.choice(list("abcdex"), i % 9)] for i in range(60)}
    docs = spark.createDataFrame(list(texts.items()), "id long, words array<string>")
    vectors = spark.createDataFrame([(w, v.tolist()) for w, v in table.items()], "word string, vector array<double>")
    got = {r.id: r for r in pairs.embed(docs, vectors, ["id"], dim=None).collect()}
    for i, words in texts.items():
        total = sum((table[w] for w in words if w in table), np.zeros(20))
        assert np.allclose(got[i].sum_vec, total) and np.allclose(got[i].mean_vec, total / max(len(words), 1))
    assert len(got) == 60
