"""Worked examples and edge cases on rows the tests build."""

import math

from pyspark.sql import functions as F

from millstone.functions.text import normalize_text
from millstone.operators import clustering, pairs
from millstone.plans import books, points
from millstone.sources.points import read_points
from millstone.streaming.txns import parse_lines
from tests.helpers import table_folder


def test_bigram_and_chain_example(spark):
    folder = table_folder(spark, book_lines=([(0, "writer_a", 1, "A b. A c.")],
                                             "book_id long, author string, line_no long, text string"))
    counts = {(r.src, r.dst): r.n for r in books.bigram_counts(spark, folder).collect()}
    assert counts == {("a", "b"): 1, ("b", "."): 1, (".", "a"): 2, ("a", "c"): 1, ("c", "."): 1}
    probs = {(r.src, r.dst): r.probability for r in books.word_chain(spark, folder).collect()}
    assert probs[("a", "b")] == 0.5 and probs[(".", "a")] == 1.0


def test_sentences_span_lines_and_drop_empty_pieces(spark):
    rows = [(0, "writer_b", 1, "CHAPTER 1"), (0, "writer_b", 2, "The cat"), (0, "writer_b", 3, "sat! Then..."),
            (0, "writer_b", 4, ""), (0, "writer_b", 5, "Éclair, done?")]
    folder = table_folder(spark, book_lines=(rows, "book_id long, author string, line_no long, text string"))
    got = [r.words for r in books.book_sentences(spark, folder).orderBy("sentence_no").collect()]
    assert got == [["chapter", "1", "the", "cat", "sat", "."], ["then", "."], ["éclair,", "done", "."]]


def test_fixed_centre_cost_example(spark):
    df = spark.createDataFrame([(0.0, 0.0), (6.0, 8.0)], "x double, y double")
    r = clustering.cluster_cost(df, [(3.0, 4.0)]).first()
    assert (r.points, r.cost, r.squared_cost) == (2, 10.0, 50.0)


def test_elbow_golden_curve():
    curve = [38.281, 24.883, 17.055, 11.606, 9.014, 7.759, 7.149, 6.898, 6.660]
    assert clustering.elbow({k + 1: c for k, c in enumerate(curve)}, 0.05) == 7


def test_normalize_text_example(spark):
    df = spark.createDataFrame([("Été, OK_1!",), ("plain Text",), ("",)], "q string")
    got = [r[0] for r in df.select(normalize_text(F.col("q"))).collect()]
    assert got == ["201t233 ok_1", "plain text", ""]


def test_jaccard_words_and_chars(spark):
    df = spark.createDataFrame([("ab c", "ba c"), ("", "")], "a string, b string")
    w = df.select(pairs.jaccard(pairs.units(F.col("a")), pairs.units(F.col("b")))).collect()
    c = df.select(pairs.jaccard(pairs.units(F.col("a"), "char"), pairs.units(F.col("b"), "char"))).collect()
    assert abs(w[0][0] - 1 / 3) < 1e-12 and w[1][0] == 0.0 and c[0][0] == 1.0


def test_point_lines_parsing(spark):
    lines = ["(1, 2)", " ( -1.5e7 ,\t3. ) ", "(1, 2, 3)", "(1)", "1, 2", "(a, 2)", "", "(NaN, 1)", "(.5,+2)"]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "line_no long, line string")
    got = {r.line_no: (r.x, r.y) for r in read_points(df).collect()}
    assert got == {0: (1.0, 2.0), 1: (-1.5e7, 3.0), 8: (0.5, 2.0)}


def test_transaction_line_parsing(spark):
    good = ["7.25 0.0 0.31 ", "3.1 1.0 -0.2 9"]
    bad = ["4.0  0.0  1.5", "12.5 0.0", "abc 0.0 1.2", "NaN 0.0 1.0", "", "1.0 2.0 3.0", "1,0 0.0 1.0"]
    df = spark.createDataFrame([(s,) for s in good + bad], "line string")
    valid, rejected = parse_lines(df)
    assert sorted(r.x0 for r in valid.collect()) == [3.1, 7.25]
    assert rejected.count() == len(bad)


def test_assignment_ties_go_to_lower_centre(spark):
    df = spark.createDataFrame([(0.0, 0.0)], "x double, y double")
    r = clustering.assign_clusters(df, [(1.0, 0.0), (-1.0, 0.0)]).first()
    assert r.centre == 0 and r.distance == 1.0


def test_neighbours_match_brute_force_with_repeats(spark):
    import random
    rnd = random.Random(5)
    lines = []
    for i in range(400):
        x, y = rnd.gauss(0, 1e6) + (5e7 if i % 2 else 0), rnd.gauss(0, 1e6)
        lines.append(("f", i, f"({x}, {y})"))
    lines += [("g", i, "(12.0, 34.0)") for i in range(6)]  # one spot repeated
    folder = table_folder(spark, point_lines=(lines, "file_name string, line_no long, line string"))
    centres = [(0.0, 0.0), (5e7, 0.0)]
    got = points.neighbours_in_cluster(spark, folder, centres=centres)
    pts = points.assign_fixed_centres(spark, folder, centres).join(
        points.read_points(spark, folder), ["file_name", "line_no"]).collect()
    want = []
    for p in pts:
        others = sorted((math.dist((p.x, p.y), (q.x, q.y)), q.file_name, q.line_no)
                        for q in pts if q.centre == p.centre and (q.file_name, q.line_no) != (p.file_name, p.line_no))
        want += [(p.file_name, p.line_no, r + 1, o[1], o[2]) for r, o in enumerate(others[:3])]
    assert sorted(tuple(r)[:5] for r in got.collect()) == sorted(want)
