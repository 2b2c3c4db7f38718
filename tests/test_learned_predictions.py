"""Jobs that apply a learnt model to rows without a label.  All reviews and questions here are made up."""

from pyspark.sql import functions as F

from millstone.plans import questions, reviews
from tests.helpers import table_folder

PAIRS = "id long, qid1 long, qid2 long, question1 string, question2 string, is_duplicate int"
REVIEWS = ("review_id long, product_id string, user_id string, profile_name string, helpfulness_numerator long, "
           "helpfulness_denominator long, score string, review_time long, summary string, text string")


def duplicate_tables(spark, labels):
    words = ["tea", "sun", "map", "cat", "dog", "sea"]
    rows = []
    for i in range(120):
        a, b, c = words[i % 6], words[(i + 1) % 6], words[(i + 2) % 6]
        same = labels[i % len(labels)]
        rows.append((i, 2 * i, 2 * i + 1, f"what is {a} {b}", f"what is {b} {a}" if same else f"where was {c}", same))
    tests = [(1, "what is tea sun", "what is sun tea?"), (2, "what is tea sun", "where was map"), (3, "where was map", "what is tea sun"),
             (4, None, "tea"), (5, "tea", " \t"), (6, "unknown words", "other things"), (7, "?!", "tea")]
    vectors = spark.createDataFrame([(w, [float(i), 1.0, float(i * i % 5)]) for i, w in enumerate([*words, "what", "is", "where", "was"])],
                                    "word string, vector array<double>")
    return table_folder(spark, question_pairs=(rows, PAIRS), question_tests=(tests, "test_id long, question1 string, question2 string")), vectors


def test_duplicates_among_unlabelled_pairs(spark):
    folder, vectors = duplicate_tables(spark, [0, 1])
    got = {r.test_id: r for r in questions.predict_question_duplicates(spark, folder, vectors).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5, 6, 7]
    assert (got[1].prediction, got[2].prediction) == (1, 0) and got[1].jaccard == 1 and abs(got[1].cosine - 1) < 1e-9
    assert tuple(got[2])[1:] == tuple(got[3])[1:]
    assert tuple(got[4])[1:] == tuple(got[5])[1:] == (None,) * 4
    assert got[6].cosine == got[6].jaccard == got[7].cosine == got[7].jaccard == 0
    for only in (0, 1):
        folder, vectors = duplicate_tables(spark, [only])
        assert {r.prediction for r in questions.predict_question_duplicates(spark, folder, vectors).collect()} == {only, None}


def test_features_equal_those_the_model_learns_from(spark, sf_tiny):
    docs = questions.normalized_sides(spark, sf_tiny)
    vectors = docs.select(F.explode("words").alias("word")).distinct().select("word", F.array(*[
        (F.pmod(F.hash("word", F.lit(i)), F.lit(1000)) / 500 - 1) for i in range(3)]).alias("vector"))
    known = {r.id: (r.h, r.g) for r in questions.pair_features(spark, sf_tiny, vectors).collect()}
    weights = questions.pairs.rarity_weights(docs, "words")
    got = questions._weighted_features(docs, weights, vectors, "id").collect()
    assert len(got) == len(known) and all(abs(r.h - known[r.id][0]) < 1e-9 and abs(r.g - known[r.id][1]) < 1e-12 for r in got)


def review_rows(scores):
    texts = {"8": "lovely tasty cake", "2": "horrid stale cake", "N/A": "tasty lovely cake", None: "stale horrid cake", "ten": " "}
    return [(i, f"p{i % 3}", "u", None, 0, 0, s, 0, "", texts[s]) for i, s in enumerate(scores * 60)]


def test_unrated_reviews_are_judged_by_their_text(spark):
    rows = review_rows(["8", "2", "N/A", None, "ten"])
    got = {r.product_id: tuple(r)[1:] for r in reviews.product_sentiment(spark, table_folder(spark, reviews=(rows + rows[:7], REVIEWS))).collect()}
    expected = {}
    for _, product, *_, score, _, _, _ in rows:
        count = expected.setdefault(product, [0] * 4)
        for i, hit in enumerate([score in ("8", "2"), score == "8", score in ("N/A", None), score == "N/A"]):
            count[i] += hit
    assert got == {p: (*c, (c[1] + c[3]) / (c[0] + c[2])) for p, c in expected.items()}


def test_one_kind_of_rating_is_always_predicted(spark):
    folder = table_folder(spark, reviews=(review_rows(["2", "N/A"]), REVIEWS))
    assert {r.positive_share for r in reviews.product_sentiment(spark, folder).collect()} == {0.0}
    folder = table_folder(spark, reviews=(review_rows(["N/A"]), REVIEWS))
    assert {(r.rated, r.unrated_positive) for r in reviews.product_sentiment(spark, folder).collect()} == {(0, 0)}
