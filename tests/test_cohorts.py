"""Cohorts, churn profiles and uplift audiences: SQL and the laws of their shares."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cardlens.operators.features import one_hot
from cardlens.plans import audience, cohorts
from cardlens.plans.journeys import monthly_churn_base
from tests.conftest import sf_dir
from tests.oracle import assert_same


def test_cohorts_equal_sql(spark):
    assert assert_same(cohorts.cohort_activity(spark, sf_dir()), sf_dir(), cohorts.COHORT_ACTIVITY_SQL, ["cohort", "age"]) > 100


def test_churn_profiles(spark):
    rows = cohorts.churn_profile_study(spark, sf_dir()).collect()
    sizes, shares, active = defaultdict(int), defaultdict(float), {}
    for r in rows:
        sizes[r.group, r.field] += r.customers
        shares[r.group, r.field] += r.share
        if r.group == "active":
            active[r.field, r.value] = r.share
    assert all(s == pytest.approx(1) for s in shares.values()) and len(shares) == 28
    assert any(r.field == "age_band" and r.value == "unknown" for r in rows)  # births are missing at times
    assert all(r.difference == pytest.approx(r.share - active.get((r.field, r.value), 0)) for r in rows)
    for month, group in (("2023-12-01", "churned"), ("2022-12-01", "churned year before")):
        assert sizes[group, "state"] == monthly_churn_base(spark, sf_dir(), [month]).count()
    assert cohorts.churn_profile_combinations(spark, sf_dir()).where("lift < 1.1").count() == 0


def test_indicators_of_all_values(spark):
    rows = spark.createDataFrame([("x", 1, "b"), (None, 2, "a"), ("y", 3, "a")], "s string, n int, t string")
    spread, names = one_hot(rows)
    assert names == ["s=x", "s=y", "t=a", "t=b"]
    assert [tuple(r)[3:] for r in spread.orderBy("n").collect()] == [(1, 0, 0, 1), (0, 0, 1, 0), (0, 1, 1, 0)]
    with pytest.raises(ValueError):
        one_hot(rows, most=1)


def test_uplift_audience(spark):
    effects = audience.audience_effects(spark, sf_dir(), trees=10)
    rows = sorted(audience.uplift_audience_profile(spark, sf_dir(), trees=10).collect())
    members = {tuple(r) for r in effects.groupBy("state", "band").count().collect()}
    assert {(r.value, r.band, r.members) for r in rows if r.field == "state"} == members
    by_value, by_band = defaultdict(float), defaultdict(float)
    for r in rows:
        by_value[r.field, r.value] += r.value_share
        by_band[r.field, r.band] += r.band_share
    assert all(s == pytest.approx(1) for s in [*by_value.values(), *by_band.values()])
    assert rows == sorted(audience.uplift_audience_profile(spark, sf_dir(), trees=10).collect())
    assert effects.where(~F.col("effect").between(-1, 1)).count() == 0
