"""Searches of the vector index compared with all distances."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardlens.operators import vectorindex
from cardlens.operators.vectorindex import build_index, search


@pytest.fixture(scope="module")
def rows():
    random = np.random.default_rng(0)
    points = np.concatenate([random.normal(c, 1, (300, 6)) for c in (0, 4, 30)] + [np.ones((300, 6)), np.full((1, 6), 1e4)])
    return np.round(points, 2)


def frame(spark, rows, start=0):
    return spark.createDataFrame([(f"{i + start:05}", r.tolist()) for i, r in enumerate(rows)], "id string, vector array<double>")


def brute(rows, queries, k):
    squares = ((queries[:, None] - rows[None]) ** 2).sum(axis=2)
    return np.argsort(squares, axis=1, kind="stable")[:, :k]


def test_exact_answers_equal_all_distances(spark, rows, monkeypatch):
    monkeypatch.setattr(vectorindex, "BLOCK", 64)  # more than one block a cell
    queries = np.concatenate([rows[::20], [[15.0] * 6, [1.0] * 6]])
    found = search(build_index(frame(spark, rows), 7), frame(spark, queries), 7, probes=1).orderBy("query", "rank").collect()
    assert [int(r.neighbour) for r in found] == brute(rows, queries, 7).ravel().tolist()
    assert found[0].distance == 0 and [r.rank for r in found[:7]] == list(range(1, 8))


def test_fast_answers_find_nine_of_ten(spark, rows):
    index = build_index(frame(spark, rows), 5)
    found = search(index, frame(spark, rows[::7]), 5, exact=False).collect()
    want = {(q, n) for q, own in enumerate(brute(rows, rows[::7], 5).tolist()) for n in own}
    assert len({(int(r.query), int(r.neighbour)) for r in found} & want) >= 0.9 * len(want)


def test_small_tables(spark, rows):
    index = build_index(frame(spark, rows[:3]), 5)
    assert search(index, frame(spark, rows[:2]), 5).groupBy("query").count().where(F.col("count") == 3).count() == 2
    empty = build_index(frame(spark, rows).limit(0), 5)
    assert search(empty, frame(spark, rows[:2]), 5).count() == 0
    assert search(index, frame(spark, rows).limit(0), 5).count() == 0
    with pytest.raises(ValueError):
        search(index, frame(spark, rows[:2]), 6)
