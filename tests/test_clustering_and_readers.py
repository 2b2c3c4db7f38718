import numpy as np
import pytest

from millstone.operators import clustering
from millstone.operators.reviews import hashed_counts
from millstone.plans import points
from millstone.plans.reviews import auto_model


def test_k_means_is_never_cut_to_fewer_centres(spark):
    pts = spark.range(1500).selectExpr("id * 1.0 AS x", "(id % 7) * 1.0 AS y")
    centres, cost = clustering.fit_kmeans(pts, 1200, max_iter=2, restarts=1, init="random")
    assert len(centres) == 1200 and cost < 1500


def test_centres_are_the_means_of_their_points(spark, sf_tiny):
    rows = points.cluster_points(spark, sf_tiny, restarts=3).collect()
    pts = points.valid_points(spark, sf_tiny)
    assert sum(r["size"] for r in rows) == pts.count() and len(rows) == 7
    labelled = clustering.assign_clusters(pts, [(r.x, r.y) for r in sorted(rows, key=lambda r: r.centre)])
    means = {r.centre: r for r in labelled.groupBy("centre").agg({"x": "avg", "y": "avg"}).collect()}
    for r in rows:
        assert means[r.centre]["avg(x)"] == pytest.approx(r.x, rel=1e-6)
        assert means[r.centre]["avg(y)"] == pytest.approx(r.y, rel=1e-6)


def test_a_cost_curve_from_a_summary_is_close_to_full_fits(spark, sf_tiny):
    pts = points.valid_points(spark, sf_tiny)
    ks = [1, 2, 5, 7, 9]
    curve, full = clustering.fit_kmeans_curve(pts, ks), clustering.fit_kmeans_many(pts, ks)
    assert all(len(curve[k][0]) == k and abs(curve[k][1] / full[k][1] - 1) < 0.01 for k in ks)
    assert curve[1][1] == pytest.approx(full[1][1], rel=1e-9)
    few = spark.createDataFrame([(1.0, 2.0)] * 50 + [(3.0, 4.0)] * 9, "x double, y double")
    assert {k: c for k, (_, c) in clustering.fit_kmeans_curve(few, [2, 5]).items()} == {2: 0.0, 5: 0.0}
    assert clustering.fit_kmeans_curve(few.limit(0), [2]) == {2: ([], 0.0)}


def test_chosen_k_follows_the_listed_costs(spark, sf_tiny):
    rows = points.select_clusters(spark, sf_tiny, max_k=9, restarts=2).collect()
    costs = {r.k: r.sample_cost for r in rows}
    assert sorted(costs) == list(range(1, 10))
    assert [r.k for r in rows if r.chosen] == [clustering.elbow(costs)] == [r.k for r in rows if r.full_cost is not None]


def test_terms_fall_into_the_usual_hash_buckets(spark):
    docs = spark.createDataFrame([(1, "tea coffee tea"), (2, "")], "review_id long, tokens string")
    assert {tuple(r) for r in hashed_counts(docs).collect()} == {(1, 36797, 2), (1, 945644, 1)}


def test_any_number_can_be_a_label(spark, tmp_path):
    rows = [(i, [1.0, 7.5, 9.0][i % 3], i % 3 + 0.0, 1.0) for i in range(300)]
    spark.createDataFrame(rows, "review_id long, score double, a double, b double").write.json(f"{tmp_path}/in.json")
    out = auto_model(spark, f"{tmp_path}/in.json", "classification", ["score", "a", "b"], out_dir=f"{tmp_path}/out").first()
    assert out.metric_name == "accuracy" and out.metric_value > 0.6
    with pytest.raises(ValueError, match="unknown column"):
        auto_model(spark, f"{tmp_path}/in.json", "classification", ["score", "nothing"])


def test_model_selection_passes_over_all_points_with_one_fit_per_k(spark, tmp_path, monkeypatch):
    spots = [(0, 0), (100, 0), (0, 100)]
    spark.createDataFrame([(float(x + i % 7), float(y + i % 5)) for x, y in spots for i in range(200)], "a double, b double").write.json(f"{tmp_path}/in.json")
    fits, totals = [], clustering._totals
    monkeypatch.setattr(clustering, "_totals", lambda points, centres: fits.append(len(centres)) or totals(points, centres))
    out = auto_model(spark, f"{tmp_path}/in.json", "clustering", ["a", "b"], key=None, out_dir=f"{tmp_path}/out", max_k=6).first()
    assert (out["k"], out["rows"]) == (4, 600) and max(fits) == 6
    assert out["metric_value"] < 600 * 2.8


@pytest.mark.parametrize("columns", [1, 3])
def test_nearest_of_very_many_centres(columns):
    rng = np.random.default_rng(6)
    centres, rows = np.round(rng.normal(size=(5000, columns)), 2), np.round(rng.normal(size=(3000, columns)) * 1.5, 2)
    search = clustering._ManyCentres(centres)
    compared, compare = [], search._compare
    search._compare = lambda *args: compared.append(compare(*args)) or compared[-1]
    for got, expected in zip(zip(*search.near(rows)), zip(*clustering._near(rows, centres))):
        assert (np.concatenate(got) == np.concatenate(expected)).all()
    assert sum(len(centre) for _, centre, _ in compared) < len(rows) * len(centres) / 20
