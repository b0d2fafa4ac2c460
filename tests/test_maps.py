"""The customer map keeps neighbours, and its clusters are compact."""

import numpy as np

from cardlens.operators.features import median_fill, robust_scale
from cardlens.plans import maps as job
from tests.conftest import sf_dir

BASE = sf_dir("0.01")


def squared_distances(points):
    d = ((points[:, None] - points[None]) ** 2).sum(axis=2)
    np.fill_diagonal(d, np.inf)
    return d


def test_robust_scale(spark):
    rows = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0), (5.0, 6.0), (None, 5.0)], "a double, b double")
    got = robust_scale(rows, ["a", "b"]).collect()
    assert [r.a for r in got] == [-1.5 / 1.75, -0.5 / 1.75, 0.5 / 1.75, 2.5 / 1.75, None]
    assert [r.b for r in got] == [0, 0, 0, 1, 0]


def test_infinities_become_zero_before_the_median(spark):
    rows = spark.createDataFrame([(1, float("inf")), (2, float("-inf")), (3, 4.0), (4, None), (5, 6.0), (6, 8.0)], "i int, a double")
    assert [r.a for r in median_fill(rows, ["a"]).orderBy("i").collect()] == [0, 0, 4, 4, 6, 8]


def test_customer_similarity_map(spark):
    rows = job.customer_similarity_map(spark, BASE).collect()
    features = np.array([[r[c] for c in job.MAP_FEATURES] for r in rows])
    places, clusters = np.array([(r.x, r.y) for r in rows]), np.array([r.cluster for r in rows])
    n, k = len(rows), 15
    assert len({r.customer_id for r in rows}) == n > 300
    # Trustworthiness: how far neighbours on the map are from being neighbours by their features.
    ranks = squared_distances(features).argsort(axis=1).argsort(axis=1) + 1
    near = squared_distances(places).argsort(axis=1)[:, :k]
    excess = np.maximum(np.take_along_axis(ranks, near, axis=1) - k, 0).sum()
    assert 1 - 2 / (n * k * (2 * n - 3 * k - 1)) * excess >= 0.95
    assert set(clusters) == set(range(45))
    means = np.array([places[clusters == c].mean(axis=0) for c in range(45)])
    nearest = ((places[:, None] - means[None]) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == clusters).mean() >= 0.99


def test_profile_covers_all_customers(spark):
    rows = job.map_cluster_profile(spark, BASE).collect()
    assert sum(r.customers for r in rows) == job.map_features(spark, BASE).count()
    assert abs(sum(r.share for r in rows) - 1) < 1e-9
