import math

from cardlens.plans import models as job
from tests.conftest import sf_dir
from tests.oracle import rows_of_spark

BASE = sf_dir("0.01")


def test_kmeans_family(spark):
    a = rows_of_spark(job.kmeans_segments(spark, BASE))
    b = rows_of_spark(job.kmeans_segments(spark, BASE))
    assert sorted(map(str, a)) == sorted(map(str, b))
    assert {r["cluster"] for r in a} == set(range(5))
    bis = rows_of_spark(job.bisecting_clusters(spark, BASE))
    assert len({r["cluster"] for r in bis}) <= 8 and len(bis) == len(a)
    elbow = {r["k"]: r["wcss"] for r in rows_of_spark(job.elbow_curve(spark, BASE))}
    n = len(a)
    # Standardised features: the total sum of squares is (n - 1) per feature.
    assert math.isclose(elbow[1], (n - 1) * len(job.SEGMENT_FEATURES), rel_tol=1e-9)
    assert all(0 <= v <= elbow[1] + 1e-6 for v in elbow.values()) and len(elbow) == 10


def test_pca_and_profile(spark):
    pcs = rows_of_spark(job.pca_components(spark, BASE))
    assert len(pcs) == 7 and math.isclose(pcs[-1]["cumulative"], 1.0, rel_tol=1e-9)
    assert all(x["explained"] >= y["explained"] - 1e-12 for x, y in zip(pcs, pcs[1:]))
    prof = rows_of_spark(job.cluster_profile(spark, BASE))
    assert math.isclose(sum(r["share"] for r in prof), 1.0, rel_tol=1e-9)


def test_forest_and_silhouette(spark):
    rows = rows_of_spark(job.cluster_explain_forest(spark, BASE))
    imp = [r["value"] for r in rows if r["kind"] == "importance"]
    assert math.isclose(sum(imp), 1.0, rel_tol=1e-6) and all(v >= 0 for v in imp)
    assert all(0 <= r["value"] <= 1 for r in rows if r["kind"] == "accuracy")
    s = rows_of_spark(job.silhouette_score(spark, BASE))[0]
    assert -1 <= s["silhouette"] <= 1 and s["rows"] > 0


def test_coefficient_tables(spark):
    logit = {r["term"]: r for r in rows_of_spark(job.logit_coefficients(spark, BASE))}
    assert set(logit) == set(job.LOGIT_FEATURES) | {"(Intercept)"}
    for r in logit.values():
        assert math.isclose(r["z"], r["coef"] / r["std_err"], rel_tol=1e-12) and 0 <= r["p_value"] <= 1
    ols = {r["term"]: r for r in rows_of_spark(job.ols_open_rate_calendar(spark, BASE))}
    assert "weekday_Monday" not in ols and "hour_morning" not in ols and len(ols) == 9
    assert all(r["kept"] == (1 if r["p_value"] <= 0.05 else 0) for r in ols.values())


def test_tree_rules_partition_rows(spark):
    rows = rows_of_spark(job.decision_tree_rules(spark, BASE))
    n = len(rows_of_spark(job.logit_rows(spark, BASE)))
    for d in (2, 3, 4):
        leaves = [r for r in rows if r["depth"] == d]
        assert sum(r["rows"] for r in leaves) == n
        assert all(math.isclose(r["rate"], r["positives"] / r["rows"]) for r in leaves)


def test_classifiers_and_scores(spark):
    cmp = rows_of_spark(job.linear_classifier_compare(spark, BASE))
    assert {r["model"] for r in cmp} == {"logistic", "linear_svm", "mlp"}
    assert all(0 <= r["accuracy"] <= 1 and 0 <= r["macro_f1"] <= 1 for r in cmp)
    scored = rows_of_spark(job.referral_propensity_model(spark, BASE))
    assert all(0 <= r["probability"] <= 1 for r in scored)
    assert len({r["customer_id"] for r in scored}) == len(scored)
    bands = rows_of_spark(job.propensity_band_report(spark, BASE))
    test = [r for r in scored if r["split"] == "test"]
    assert sum(r["customers"] for r in bands) == len(test)
    assert sum(r["referrers"] for r in bands) == sum(r["label"] for r in test)
    grid = rows_of_spark(job.grid_search_cv(spark, BASE))
    assert len(grid) == 4 and sum(r["best"] for r in grid) == 1


def test_regressor_and_uplift(spark):
    reg = rows_of_spark(job.spend_regressor(spark, BASE))
    assert {r["split"] for r in reg} == {"train", "test"} and all(r["r2"] <= 1 and (r["mape"] or 0) >= 0 for r in reg)
    up = rows_of_spark(job.uplift_single_model(spark, BASE))
    for r in up:
        assert 0 <= r["p0"] <= 1 and 0 <= r["p1"] <= 1 and r["effect"] == r["p1"] - r["p0"]
    bands = rows_of_spark(job.uplift_effect_bands(spark, BASE))
    assert math.isclose(sum(r["share"] for r in bands), 1.0, rel_tol=1e-9)


def test_stratified_folds_keep_class_mix(spark):
    rows = job.stratified_fold_f1(spark, BASE).collect()
    n = job.logit_rows(spark, BASE).count()
    assert len(rows) == 5 and sum(r["test_rows"] for r in rows) == n
    sizes = [r["test_rows"] for r in rows]
    assert max(sizes) - min(sizes) <= 2
    assert all(0 <= r["macro_f1"] <= 1 for r in rows)
    mean = sum(r["macro_f1"] for r in rows) / 5
    assert abs(rows[0]["mean_f1"] - mean) < 1e-12


def test_numbers_of_clusters_are_fitted_side_by_side(spark, monkeypatch):
    from threading import Barrier
    from types import SimpleNamespace

    both = Barrier(2, timeout=60)

    class Fit:
        def __init__(self, k, **_):
            self.k = k

        def fit(self, rows):
            both.wait()
            return SimpleNamespace(summary=SimpleNamespace(trainingCost=self.k))

    monkeypatch.setattr(job, "KMeans", Fit)
    found = {r["k"]: r["wcss"] for r in job.elbow_curve(spark, BASE, k_max=3).collect()}
    assert (found[2], found[3]) == (2.0, 3.0) and found[1] > 0


def test_uplift_is_scored_without_joining_members_again(spark):
    plan = job.uplift_single_model(spark, BASE, trees=2)._jdf.queryExecution().optimizedPlan().toString()
    assert "InMemoryRelation" in plan and "Join" not in plan.split("InMemoryRelation")[0]
