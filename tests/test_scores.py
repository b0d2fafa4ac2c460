import math

import pytest

from cardlens.plans import scores as job
from tests.conftest import sf_dir
from tests.oracle import assert_same, rows_of_spark

BASE = sf_dir("0.01")


@pytest.mark.parametrize(
    "fn, sql, keys",
    [
        (job.binning_table, job.BINNING_TABLE_SQL, ["bin"]),
        (job.target_encoded_bins, job.TARGET_ENCODED_BINS_SQL, ["customer_id"]),
        (job.population_stability_index, job.POPULATION_STABILITY_INDEX_SQL, ["score_month"]),
        (job.score_band_table, job.SCORE_BAND_TABLE_SQL, ["band"]),
        (job.roc_threshold_choice, job.ROC_THRESHOLD_CHOICE_SQL, ["rule"]),
        (job.classification_report, job.CLASSIFICATION_REPORT_SQL, ["class"]),
        (job.score_label_association_rules, job.SCORE_LABEL_ASSOCIATION_RULES_SQL, ["antecedent", "consequent"]),
    ],
)
def test_matches_reference_sql(spark, fn, sql, keys):
    assert assert_same(fn(spark, BASE), BASE, sql, keys) > 0


def test_net_information_value_shape(spark):
    rows = rows_of_spark(job.net_information_value(spark, BASE))
    bins = [r for r in rows if r["bin"] != "total"]
    total = [r for r in rows if r["bin"] == "total"][0]
    assert len(bins) == 10
    assert math.isclose(total["niv"], sum(r["niv"] for r in bins), rel_tol=1e-9)
    assert all(r["niv"] >= -1e-12 for r in bins)  # (a - b) * ln(a / b) is never negative


def test_similar_bands_and_dominance(spark):
    sim = rows_of_spark(job.cluster_similar_bands(spark, BASE))
    assert all(r["seg_a"] < r["seg_b"] and r["p_value"] > 0.05 for r in sim)
    dom = rows_of_spark(job.cluster_dominance(spark, BASE))
    assert dom and all(r["dominant"] <= r["cells"] <= 8 for r in dom)
