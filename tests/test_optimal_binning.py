import itertools
import math

from cardlens.operators.binning import best_merge, iv_term
from cardlens.plans import scores as job
from tests.conftest import sf_dir


def _brute(stats, te, tn, min_count, max_bins, trend):
    best = (float("-inf"), [])
    p = len(stats)
    for r in range(0, min(max_bins, p)):
        for cut in itertools.combinations(range(1, p), r):
            bounds = [0, *cut, p]
            segs = [(bounds[i], bounds[i + 1] - 1) for i in range(len(bounds) - 1)]
            sums = [(sum(s[0] for s in stats[a:b + 1]), sum(s[1] for s in stats[a:b + 1])) for a, b in segs]
            if any(e + n < min_count for e, n in sums):
                continue
            rates = [e / (e + n) for e, n in sums]
            if any((x > y) if trend == "ascending" else (x < y) for x, y in zip(rates, rates[1:])):
                continue
            iv = sum(iv_term(e, n, te, tn)[1] for e, n in sums)
            if iv > best[0] + 1e-12:
                best = (iv, segs)
    return best


def test_merge_matches_exhaustive_search():
    # Made-up pre-bin counts (events, non-events), some empty.
    stats = [(3, 40), (0, 25), (9, 31), (12, 20), (2, 50), (15, 10), (0, 0), (7, 7), (20, 5)]
    te, tn = sum(s[0] for s in stats), sum(s[1] for s in stats)
    for trend in ("ascending", "descending"):
        for max_bins, min_count in ((3, 20), (5, 10), (9, 1)):
            iv, cuts = best_merge(stats, te, tn, min_count, max_bins, trend)
            want = _brute(stats, te, tn, min_count, max_bins, trend)
            assert math.isclose(iv, want[0], rel_tol=1e-9, abs_tol=1e-12)


def test_optimal_binning_job(spark):
    rows = job.optimal_binning(spark, sf_dir("0.01")).collect()
    pop = job.referral_population(spark, sf_dir("0.01"))
    assert sum(r["count"] for r in rows) == pop.count()
    assert sum(r["events"] for r in rows) == pop.where("label = 1").count()
    bins = sorted((r for r in rows if r["bin"] >= 0), key=lambda r: r["bin"])
    assert bins[0]["lower"] == float("-inf") and bins[-1]["upper"] == float("inf")
    assert all(a["upper"] == b["lower"] for a, b in zip(bins, bins[1:]))
    rates = [r["event_rate"] for r in bins]
    trend = rows[0]["trend"]
    if trend == "ascending":
        assert rates == sorted(rates)
    elif trend == "descending":
        assert rates == sorted(rates, reverse=True)
    assert math.isclose(rows[0]["total_iv"], sum(r["iv"] for r in rows), rel_tol=1e-9)
