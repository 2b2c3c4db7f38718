"""Properties the jobs promise: idempotence, disjoint splits, partition independence."""

import time

from pyspark.sql import functions as F

from millstone.functions.hashing import hash_unit
from millstone.operators import chains
from millstone.plans import books, reviews


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_hash_split_is_disjoint_complete_and_order_free(spark, sf_tiny):
    a = reviews.review_hash_split(spark, sf_tiny)
    b = reviews.review_hash_split(spark, sf_tiny).repartition(7)
    assert _rows(a) == _rows(b)
    ids = spark.read.parquet(f"{sf_tiny}/reviews.parquet").select("review_id").distinct().count()
    assert a.count() == ids and a.select("review_id").distinct().count() == ids


def test_smaller_sample_is_subset(spark, sf_tiny):
    big = {r.review_id for r in reviews.review_sample(spark, sf_tiny, fraction=0.3).collect()}
    small = {r.review_id for r in reviews.review_sample(spark, sf_tiny, fraction=0.1).collect()}
    assert small <= big


def test_chain_probabilities_sum_to_one(spark, sf_tiny):
    edges = books.word_chain(spark, sf_tiny)
    sums = edges.groupBy("src").agg(F.sum("probability").alias("s")).collect()
    assert all(abs(r.s - 1) < 1e-9 for r in sums)
    vertices = {r.word for r in books.book_vocabulary(spark, sf_tiny).collect()}
    assert {r.src for r in sums} == vertices


def test_walk_steps_are_edges_and_partition_free(spark, sf_tiny):
    edges = books.word_chain(spark, sf_tiny).cache()
    pairs_ = {(r.src, r.dst) for r in edges.collect()}
    seeds = chains.busiest_sources(edges, 5)
    a = {r.walk: r.text for r in chains.random_walks(edges, seeds, 42, 3, 50).collect()}
    b = {r.walk: r.text for r in chains.random_walks(edges.repartition(5), seeds, 42, 3, 50).collect()}
    assert a == b and len(a) == 5
    for text in a.values():
        words = text.split(" ")
        assert all((x, y) in pairs_ for x, y in zip(words, words[1:]))


def test_tfidf_unit_rows_have_unit_length(spark, sf_tiny):
    df = reviews.review_tfidf_unit(spark, sf_tiny)
    norms = df.groupBy("review_id").agg(F.sum(F.col("weight") ** 2).alias("s")).collect()
    assert norms and all(abs(r.s - 1) < 1e-9 for r in norms)


def test_hash_unit_is_in_unit_interval(spark):
    df = spark.range(1000).select(hash_unit(F.lit("42:"), F.col("id").cast("string")).alias("u"))
    r = df.agg(F.min("u"), F.max("u")).first()
    assert 0 <= r[0] and r[1] < 1


def test_block_files_hold_contiguous_sorted_height_ranges(spark, sf_small):
    import glob
    import tempfile

    import pyarrow.parquet as pq

    from millstone.plans import ledger
    out = tempfile.mkdtemp(prefix="millstone-blocks-") + "/ordered"
    back = ledger.order_blocks(spark, sf_small, out_dir=out)
    ranges = []
    for f in sorted(glob.glob(f"{out}/*.parquet")):
        heights = pq.read_table(f, columns=["height"]).column("height").to_pylist()
        if heights:
            assert heights == sorted(heights)
            ranges.append((heights[0], heights[-1]))
    ranges.sort()
    assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))
    assert _rows(back) == _rows(ledger.group_block_transactions(spark, sf_small))


def test_long_chains_and_hubs_form_one_group_each(spark):
    from millstone.operators.groups import connected_ids
    chain = [(i, i + 1) for i in range(100, 300)]
    hub = [(1000, 1000 + i) for i in range(1, 200)] + [(1005, 1000), (2000, 2000)]
    found = {r.id: r.group_id for r in connected_ids(spark, spark.createDataFrame(chain + hub, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 301)} | {i: 1000 for i in range(1000, 1200)}


def test_duplicate_classifiers_are_tested_on_the_same_pairs(spark, sf_tiny):
    from millstone.plans import questions
    rows = questions.duplicate_pair_classifier(spark, sf_tiny, sets={"C": ["c"], "G": ["g"]}).collect()
    assert len(rows) == 8
    assert len({r.tn + r.fp + r.fn + r.tp for r in rows}) == 1
    assert all(abs(r.accuracy - (r.tn + r.tp) / (r.tn + r.fp + r.fn + r.tp)) < 1e-12 for r in rows)
