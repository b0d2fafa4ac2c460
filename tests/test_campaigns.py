import pytest

from cardlens.functions.dist import t_two_sided
from cardlens.plans import campaigns as job
from tests.conftest import sf_dir
from tests.oracle import assert_same, rows_of_spark

BASE = sf_dir("0.01")


@pytest.mark.parametrize(
    "fn, sql, keys",
    [
        (job.daily_customer_spend, job.DAILY_CUSTOMER_SPEND_SQL, ["customer_id", "day"]),
        (job.campaign_conversion, job.CAMPAIGN_CONVERSION_SQL, ["campaign_id", "customer_id", "group_name"]),
        (job.campaign_lift_by_segment, job.CAMPAIGN_LIFT_BY_SEGMENT_SQL, ["campaign_id", "segment"]),
        (job.campaign_pre_period_bands, job.CAMPAIGN_PRE_PERIOD_BANDS_SQL, ["campaign_id", "group_name", "band_kind", "band"]),
        (job.campaign_recency_bands, job.CAMPAIGN_RECENCY_BANDS_SQL, ["campaign_id", "group_name", "recency_band"]),
        (job.pre_post_segment, job.PRE_POST_SEGMENT_SQL, ["movement"]),
    ],
)
def test_matches_reference_sql(spark, fn, sql, keys):
    n = assert_same(fn(spark, BASE), BASE, sql, keys)
    assert n > 0


def test_lift_test_statistics(spark):
    df = job.campaign_lift_test(spark, BASE)
    assert_same(df, BASE, job.CAMPAIGN_LIFT_T_SQL, ["campaign_id", "metric"],
                ["n_target", "n_control", "mean_target", "mean_control", "lift_pct", "t"])
    for r in rows_of_spark(df):
        if r["t"] is None:
            assert r["p_value"] is None
        else:
            expect = t_two_sided(r["t"], r["n_target"] + r["n_control"] - 2)
            assert abs(r["p_value"] - expect) < 1e-12
            assert 0.0 <= r["p_value"] <= 1.0


def test_t_distribution_known_values():
    # Two-sided p of t = 2.0 with 10 degrees of freedom is 0.07338803...
    assert abs(t_two_sided(2.0, 10) - 0.0733880347) < 1e-8
    assert abs(t_two_sided(0.0, 5) - 1.0) < 1e-12
    # Large df approaches the normal: t = 1.96 gives about 0.05.
    assert abs(t_two_sided(1.959963985, 1e7) - 0.05) < 1e-5


def test_paired_test_equals_sql(spark):
    columns = ["n_members", "n_kept", "kept_share", "mean_before", "mean_after", "change_pct", "t"]
    df = job.pre_post_paired_test(spark, BASE)
    assert assert_same(df, BASE, job.PRE_POST_PAIRED_TEST_SQL, ["campaign_id"], columns) > 20
    for r in rows_of_spark(df):
        assert r["p_value"] is None if r["t"] is None else abs(r["p_value"] - t_two_sided(r["t"], r["n_kept"] - 1)) < 1e-12
