import os
import random

import numpy as np
import pytest

from millstone.llm.whitening import inertia, top_components, whiten, whitened_embeddings


def test_components_of_random_and_degenerate_matrices():
    rng = np.random.default_rng(1)
    for size in (1, 2, 5, 20, 64):
        for rows in (max(2, size // 2), 3 * size):
            x = rng.standard_normal((rows, size)) * rng.random(size) ** 3
            x -= x.mean(axis=0)
            matrix = x.T @ x / rows
            want = np.linalg.eigvalsh(matrix)[::-1]
            values, vectors = top_components(matrix)
            assert len(values) == min(16, size, rows - 1)
            assert np.allclose(values, want[:len(values)], rtol=0, atol=1e-13 * want[0])
            assert np.allclose(matrix @ vectors, vectors * values, atol=1e-13 * want[0])
            cuts = rng.random(5) * want[0]
            assert [inertia(matrix)(c) for c in cuts] == [(want < c).sum() for c in cuts]
    values, vectors = top_components(np.eye(40) * 3)
    assert np.allclose(values, 3) and np.allclose(vectors.T @ vectors, np.eye(16))
    assert len(top_components(np.zeros((4, 4)))[0]) == 0


def plain(rows, most):
    """Whitening by the textbook: an eigen-decomposition of all distinct vectors at once."""
    good = [(i, [int(np.floor(64 * np.float64(c))) + 1_000_000 for c in v]) for i, v in rows
            if v is not None and all(c is not None and np.isfinite(c) for c in v)]
    x = np.array(sorted({tuple(v) for _, v in good}))
    n, sums = len(x), [int(s) for s in x.sum(axis=0)]
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    order = np.argsort(-values)[:most]
    mean = x.mean(axis=0)
    return [(i, c + 1, n, sum((n * a - s) ** 2 for a, s in zip(v, sums)), abs((np.array(v) - mean) @ vectors[:, j] / values[j] ** 0.5),
             values[j] / values.sum()) for i, v in good for c, j in enumerate(order)]


@pytest.mark.parametrize("scale", [0.3, 1e9])
def test_rows_against_the_textbook(spark, scale):
    rng = random.Random(4)
    vector = lambda: [rng.gauss(0, scale) * (k + 1) for k in range(6)]
    rows = [(i, vector()) for i in range(60)]
    rows += [(100, None), (101, [None] * 6), (102, [float("nan")] * 6), (103, [1.0] * 5 + [float("-inf")]), (None, vector())] + [(7, rows[8][1])] * 40
    docs = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<double>, component int")
    got = sorted(whiten(spark, docs, components=4).collect(), key=lambda r: (r.vec_id is None, r.vec_id, r.deviation, r.component))
    want = sorted(plain(rows, 4), key=lambda r: (r[0] is None, r[0], r[3], r[1]))
    assert len(got) == len(want) == 101 * 4
    for g, w in zip(got, want):
        assert (g.vec_id, g.component, g.n, int(g.deviation)) == w[:4]
        assert abs(abs(g.whitened) - w[4]) < 1e-9 and abs(g.explained - w[5]) < 1e-9 and g.identity_error < 1e-9


def test_odd_tables(spark):
    table = lambda rows: spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert whiten(spark, table([])).count() == whiten(spark, table([(1, None), (2, [])])).count() == 0
    assert whiten(spark, table([(1, [0.5, 1.0])] * 3)).count() == 0
    mixed = whiten(spark, table([(1, [0.5, 1.0]), (2, [0.5, 2.0]), (3, [1.0]), (4, [3e38, 0.0])])).collect()
    assert {r.vec_id for r in mixed} == {1, 2, 4} and {r.component for r in mixed} <= {1, 2}


def test_whole_table(spark, sf_small):
    rows = whitened_embeddings(spark, sf_small)
    assert dict(rows.dtypes)["deviation"] == "bigint"
    first = rows.where("component = 1").collect()
    assert len(first) == spark.read.parquet(os.path.join(sf_small, "embeddings.parquet")).count()
    assert first[0].identity_error < 1e-9
