import os
import time

import numpy as np
from pyspark.sql import functions as F

from cardlens.operators.neighbours import _linked_cells, density_clusters, knn, majority_vote
from cardlens.plans import models as job
from tests.conftest import DATA_ROOT, sf_dir
from tests.oracle import assert_same


def _brute_knn(train, test, k):
    out = {}
    for qid, q in test:
        d = sorted((float(np.sum((np.array(p) - np.array(q)) ** 2)), nid, lab) for nid, p, lab in train)
        out[qid] = [(nid, lab) for _, nid, lab in d[:k]]
    return out


def test_knn_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    train = []
    for i in range(300):
        p = tuple(float(x) for x in rng.normal(size=2))
        train.append((f"t{i:04d}", p, int(rng.integers(0, 2))))
    # Repeated positions and far outliers.
    train += [(f"d{i:04d}", (0.5, 0.5), i % 2) for i in range(20)]
    train += [("far1", (40.0, -30.0), 1), ("far2", (-25.0, 60.0), 0)]
    test = [(f"q{i:03d}", tuple(float(x) for x in rng.normal(size=2) * 3)) for i in range(60)]
    test += [("qdup", (0.5, 0.5)), ("qfar", (100.0, 100.0))]
    tr = spark.createDataFrame([(i, lab, p[0], p[1]) for i, p, lab in train], "id string, label int, a double, b double")
    te = spark.createDataFrame([(i, p[0], p[1]) for i, p in test], "id string, a double, b double")
    got = knn(tr, te, ["a", "b"], 5, "id", "label")
    rows = got.collect()
    mine = {}
    for r in sorted(rows, key=lambda r: (r["id"], r["rank"])):
        mine.setdefault(r["id"], []).append((r["neighbour"], r["label"]))
    assert mine == _brute_knn(train, test, 5)
    votes = {r["id"]: r["predicted"] for r in majority_vote(got, "id", "label").collect()}
    for qid, nb in mine.items():
        pos = sum(lab for _, lab in nb)
        assert votes[qid] == (1 if 2 * pos >= len(nb) else 0)


def _brute_dbscan(pts, eps, min_pts):
    xy = np.array([p for _, p in pts])
    d2 = ((xy[:, None, :] - xy[None, :, :]) ** 2).sum(-1)
    near = d2 <= eps * eps + 1e-15
    core = near.sum(1) >= min_pts
    comp = -np.ones(len(pts), dtype=int)
    c = 0
    for i in range(len(pts)):
        if core[i] and comp[i] < 0:
            stack = [i]
            comp[i] = c
            while stack:
                j = stack.pop()
                for m in np.nonzero(near[j] & core)[0]:
                    if comp[m] < 0:
                        comp[m] = c
                        stack.append(m)
            c += 1
    return core, comp, near


def test_density_clusters_match_brute_force(spark):
    rng = np.random.default_rng(3)
    pts = []
    for cx, cy in [(0.2, 0.2), (0.7, 0.6), (0.45, 0.9)]:
        for _ in range(60):
            pts.append((cx + rng.normal() * 0.02, cy + rng.normal() * 0.02))
    pts += [tuple(rng.uniform(size=2)) for _ in range(80)]
    pts += [(0.95, 0.05)] * 12  # one position repeated: core on its own
    pts = [(f"c{i:04d}", (float(x), float(y))) for i, (x, y) in enumerate(pts)]
    df = spark.createDataFrame([(i, x, y) for i, (x, y) in pts], "id string, x double, y double")
    got = {r["id"]: (r["cluster"], r["is_core"]) for r in density_clusters(df, "id", "x", "y", 0.03, 5).collect()}
    core, comp, near = _brute_dbscan(pts, 0.03, 5)
    assert len(got) == len(pts)
    ids = [i for i, _ in pts]
    assert {i for i, c in zip(ids, core) if c} == {i for i, v in got.items() if v[1]}
    # Core partition equal up to renaming.
    pairs = {(int(comp[n]), got[i][0]) for n, i in enumerate(ids) if core[n]}
    assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})
    for n, i in enumerate(ids):
        if core[n]:
            continue
        linked = {int(comp[m]) for m in np.nonzero(near[n] & core)[0]}
        if not linked:
            assert got[i][0] == -1
        else:
            mine_to_ref = {b: a for a, b in pairs}
            assert mine_to_ref[got[i][0]] in linked


def test_linked_cells_match_brute_force(spark, monkeypatch):
    # No comparisons of single points until the parts can't be halved any more.
    monkeypatch.setattr("cardlens.operators.neighbours.COMPARISONS_A_POINT", 0)
    rng = np.random.default_rng(11)
    eps, side = 0.25, 0.25 / 2**0.5
    lattice = [(i / 8, j / 8) for i in range(5) for j in range(5)]  # many pairs exactly eps apart
    pts = np.array(sorted({*lattice, *map(tuple, rng.uniform(-1, 2, size=(60, 2)).tolist())}))
    near = ((pts[:, None, :] - pts[None, :, :]) ** 2).sum(-1) <= eps * eps
    cells = [tuple(c) for c in np.floor(pts / side).astype(int).tolist()]
    want = {frozenset((cells[i], cells[j])) for i, j in zip(*np.nonzero(near)) if cells[i] != cells[j]}
    found = _linked_cells(spark.createDataFrame(pts.tolist(), "x double, y double"), side, eps).collect()
    assert {frozenset((tuple(r["a"]), tuple(r["b"]))) for r in found} == want


def test_density_clusters_of_dense_cells(spark):
    # Two neighbouring cells with 100,000 positions each: comparing them all would take 10 billion distances.
    unit = lambda seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
    pts = spark.range(200_000).select("id", (unit(1) * 0.04).alias("x"), (unit(2) * 0.02).alias("y"))
    begun = time.monotonic()
    found = density_clusters(pts, "id", "x", "y", 0.03, 5).groupBy("cluster", "is_core").count().collect()
    assert [tuple(r) for r in found] == [(0, True, 200_000)]
    assert time.monotonic() - begun < 120


def test_knn_classify_job(spark):
    rows = job.knn_classify(spark, sf_dir("0.01")).collect()
    assert rows and len({r["customer_id"] for r in rows}) == len(rows)
    assert all(r["customer_id"][-1] in "01" and r["predicted"] in (0, 1) for r in rows)
    assert assert_same(job.knn_classify(spark, sf_dir("0.01")), sf_dir("0.01"), job.KNN_CLASSIFY_SQL, ["customer_id"]) > 0


def test_density_clusters_job(spark):
    rows = job.density_clusters(spark, sf_dir("0.01")).collect()
    assert rows and all(r["cluster"] >= -1 for r in rows)
    assert all(r["cluster"] >= 0 for r in rows if r["is_core"])



def test_jobs_on_tables_with_nulls_and_repeats(spark):
    odd = os.path.join(DATA_ROOT, "odd")
    knn_rows = job.knn_classify(spark, odd).collect()
    assert len({r["customer_id"] for r in knn_rows}) == len(knn_rows)
    assert assert_same(job.knn_classify(spark, odd), odd, job.KNN_CLASSIFY_SQL, ["customer_id"]) > 0
    db = job.density_clusters(spark, odd).collect()
    assert len({r["customer_id"] for r in db}) == len(db)
    assert all((r["cluster"] >= 0) or not r["is_core"] for r in db)
