"""Term weights of reviews against plain counting."""

import math
from collections import Counter

import pytest

from millstone.operators import reviews


@pytest.fixture(scope="module")
def texts():
    # Made-up token strings: two words in most reviews, the others in one or two; some reviews have no token.
    return {i: " ".join(["good"] * (i % 3) + ["film"] * (i % 4 > 0) + [f"word{i // 2}"] * (i % 5 > 0)) for i in range(60)} | {60: ""}


def weights(texts, least):
    df = Counter(t for text in texts.values() for t in set(text.split()))
    return [(i, t, n, df[t], pytest.approx(n * math.log((len(texts) + 1) / (df[t] + 1)) if df[t] >= least else 0.0))
            for i, text in texts.items() for t, n in Counter(text.split()).items()]


@pytest.mark.parametrize("frequent", [1, 20, 50_000])
def test_weights_equal_plain_counts(spark, monkeypatch, texts, frequent):
    monkeypatch.setattr(reviews, "FREQUENT_TERMS", frequent, raising=False)
    docs = spark.createDataFrame(list(texts.items()), "review_id long, tokens string")
    got = [tuple(r) for r in reviews.tfidf(docs, min_doc_freq=2).select("review_id", "term", "tf", "df", "weight").collect()]
    assert sorted(got) == sorted(weights(texts, 2), key=lambda r: r[:2])
    assert reviews.tfidf(docs.limit(0)).count() == 0


def test_only_rows_of_rare_terms_are_shuffled(spark, monkeypatch, texts):
    shuffled, join = [], reviews.join_spread
    monkeypatch.setattr(reviews, "FREQUENT_TERMS", 20, raising=False)
    monkeypatch.setattr(reviews, "join_spread", lambda rows, *a, **b: shuffled.append(rows) or join(rows, *a, **b))
    reviews.tfidf(spark.createDataFrame(list(texts.items()), "review_id long, tokens string"))
    terms = {r.term for r in shuffled[0].select("term").distinct().collect()}
    assert terms == {t for text in texts.values() for t in text.split()} - {"good", "film"}


def test_repeated_and_odd_reviews(spark):
    rows = [(1, "9", "A fine film"), (1, "9", "A fine film"), (None, "7", "fine"), (2, "x", "fine"), (3, "4", None), (4, "4", " "), (5, "2", "the"), (6, None, "film")]
    clean = reviews.clean_reviews(spark.createDataFrame(rows, "review_id long, score string, text string"))[0]
    got = {(r.review_id, r.term): (r.tf, r.df, r.weight) for r in reviews.tfidf(clean, min_doc_freq=1).collect()}
    # Three reviews are valid; one of them holds a stop word only.
    assert got == {(1, "fine"): (1, 2, math.log(4 / 3)), (1, "film"): (1, 1, math.log(4 / 2)), (None, "fine"): (1, 2, math.log(4 / 3))}
