"""Whitening compared with a full decomposition of the exact covariance."""

import numpy as np
import pytest

from cardlens.llm import whitening
from tests.conftest import sf_dir


@pytest.mark.parametrize(
    "spectrum",
    [
        [1.0] * 40,
        [1e6, 1e3, 1.0, *np.linspace(0.5, 0.4, 60)],
        [5.0, 4.0, 3.0] + [0.0] * 60,
        [0.0] * 20,
        [2.0, 1.0],
        [3.0 - 0.001 * k for k in range(150)],
    ],
)
def test_components_equal_a_full_decomposition(spectrum):
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(len(spectrum), len(spectrum))))[0]
    matrix = turn * spectrum @ turn.T
    values, basis = whitening.leading_components(lambda block: matrix @ block, len(spectrum), min(8, len(spectrum)))
    assert values == pytest.approx(sorted(spectrum, reverse=True)[: len(values)], abs=1e-12 * max(spectrum) + 1e-12)
    assert np.abs(matrix @ basis - basis * values).max() <= 1e-12 * max(spectrum)
    assert np.abs(basis.T @ basis - np.eye(len(values))).max() < 1e-12


def test_whitened_embeddings_equal_exact_covariance(spark):
    vectors = {r.vec_id: r.embedding for r in spark.read.parquet(f"{sf_dir()}/embeddings.parquet").collect()}
    points = np.floor(1024 * np.array(list(vectors.values()), float)).astype(int) + 100_000
    off = len(points) * points - points.sum(axis=0)
    values, basis = np.linalg.eigh(np.cov((off / len(points)).T, bias=True))
    values, basis = values[::-1][:8], basis[:, ::-1][:, :8]
    want = off / len(points) @ basis / np.sqrt(values)
    got = np.zeros_like(want)
    place = {key: i for i, key in enumerate(vectors)}
    rows = whitening.whitened_embeddings(spark, sf_dir()).collect()
    assert len(rows) == want.size
    for r in rows:
        got[place[r.vec_id], r.component - 1] = r.whitened
        assert r.deviation == (off[place[r.vec_id]] ** 2).sum() and r.n == len(points)
        assert r.explained == pytest.approx(values[r.component - 1] / off.var(axis=0).sum() * len(points) ** 2)
        assert r.identity_error < 1e-10
    assert np.abs(got * np.sign((got * want).sum(axis=0)) - want).max() < 1e-9


def test_unusable_vectors_are_left_out(spark):
    nan = float("nan")
    vectors = [[1.0, 2.0], [1.0, None], None, [], [nan, 1.0], [float("inf"), 1.0], [1e30, 1.0], [3.0], [2.0, -7.5], [2.0, -7.5]]
    rows = spark.createDataFrame([(i, v, 0.5) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, whitened double")
    points = whitening.fixed_point(rows, "embedding")
    assert {r.vec_id: r.point for r in points.collect()} == {
        0: [101024, 102048], 8: [102048, 92320], 9: [102048, 92320]
    }
    fit = whitening.fit_whitening(points)
    assert len(fit.variances) == 1 and fit.n == 3
    values = [r.whitened[0] for r in whitening.whiten(points, fit).orderBy("vec_id").collect()]
    assert np.var(values) == pytest.approx(1) and values[1] == values[2]
    same = whitening.fixed_point(rows.where("vec_id > 7"), "embedding")
    assert len(whitening.fit_whitening(same).variances) == 0
    assert whitening.fit_whitening(whitening.fixed_point(rows.limit(0), "embedding")) is None
