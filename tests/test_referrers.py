"""Segments and rules of referrers against SQL, every cut and counts by hand."""

import itertools
import math
import random

import pytest

from cardlens.operators.binning import best_category_cut, category_groups
from cardlens.operators.rules import association_rules
from cardlens.plans import referrers
from tests.conftest import sf_dir
from tests.oracle import assert_same


def value(groups, events, others):
    return sum((n / others - e / events) * math.log(n / others / (e / events)) for e, n in groups if e and n)


def test_category_cut_is_the_best_of_all():
    pick = random.Random(1)
    for _ in range(40):
        counts = [(pick.choice([0, 1, 5, 9]), pick.randint(1, 30)) for _ in range(8)]
        counts.sort(key=lambda c: c[0] / sum(c))
        events, others = (max(1, sum(c[k] for c in counts)) for k in (0, 1))
        least = 0.15 * sum(map(sum, counts))
        best = -1
        for cuts in itertools.chain.from_iterable(itertools.combinations(range(1, 8), k) for k in range(8)):
            parts = [counts[a:b] for a, b in zip((0, *cuts), (*cuts, 8))]
            groups = [tuple(map(sum, zip(*p))) for p in parts]
            if all(sum(g) >= least for g in groups):
                best = max(best, value(groups, events, others))
        chosen = best_category_cut(counts, least)
        groups = [tuple(map(sum, zip(*[c for c, g in zip(counts, chosen) if g == k]))) for k in sorted(set(chosen))]
        assert value(groups, events, others) == pytest.approx(best) and all(sum(g) >= least for g in groups)
        assert chosen == sorted(chosen) and chosen[0] == 1
    assert best_category_cut([], 5) == []


def test_missing_categories_and_very_many(spark):
    rows = [(None, 1)] * 5 + [(f"c{i:05}", i % 3 // 2) for i in range(3000)] + [("big", i % 2) for i in range(1000)]
    got = category_groups(spark.createDataFrame(rows, "c string, y int"), "c", "y").collect()
    assert len(got) == 3002 and {r.group for r in got if r.category is None} == {0}
    for group in {r.group for r in got} - {0}:
        own = [r for r in got if r.group == group]
        assert sum(r.rows for r in own) >= 200
        assert own[0].group_rate == pytest.approx(sum(r.events for r in own) / sum(r.rows for r in own))


def test_segments_equal_sql(spark):
    got = referrers.referral_segmentation(spark, sf_dir())
    assert_same(got.drop("group", "group_rate"), sf_dir(), referrers.REFERRAL_SEGMENTATION_SQL, ["code"])
    rows = sorted(got.collect(), key=lambda r: r.rate)
    assert [r.group for r in rows] == sorted(r.group for r in rows)
    each = referrers.referral_segments(spark, sf_dir()).groupBy("code", "group").count().collect()
    assert {(r.code, r.group, r["count"]) for r in each} == {(r.code, r.group, r.customers) for r in rows}


def test_rules_equal_counts_by_hand(spark):
    pick = random.Random(5)
    rows = [([t for t in "abcdef" if pick.random() < 0.5], pick.random() < 0.3) for _ in range(500)]
    frame = spark.createDataFrame([(t, int(y)) for t, y in rows], "traits array<string>, y int")
    got = {r.conditions: r for r in association_rules(frame, "traits", "y", min_support=0.03, min_confidence=0.25).collect()}
    hits, want = sum(y for _, y in rows), {}
    for size in (1, 2, 3):
        for rule in itertools.combinations("abcdef", size):
            own = [y for t, y in rows if set(rule) <= set(t)]
            if sum(own) >= 15 and sum(own) / len(own) >= max(0.25, hits / 500):
                want[" & ".join(rule)] = (size, len(own), sum(own) / 500, sum(own) / len(own), sum(own) / len(own) * 500 / hits)
    assert got.keys() == want.keys() and any(s == 3 for s, *_ in want.values())
    assert all(tuple(got[k])[1:] == pytest.approx(v) for k, v in want.items())


def test_rules_of_referrers(spark):
    rows = referrers.referrer_profile_rules(spark, sf_dir()).collect()
    assert {r["size"] for r in rows} == {1, 2, 3} and all(r.lift >= 1 and r.support >= 0.01 for r in rows)
    assert not any("unknown" in r.conditions for r in rows)
