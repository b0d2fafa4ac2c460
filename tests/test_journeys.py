import pytest

from cardlens.plans import journeys as job
from tests.conftest import sf_dir
from tests.oracle import assert_same, rows_of_spark, rows_of_sql

BASE = sf_dir("0.01")


@pytest.mark.parametrize(
    "fn, sql, keys",
    [
        (job.channel_reach, job.CHANNEL_REACH_SQL, ["channel", "last_month"]),
        (job.email_proposal_match, job.EMAIL_PROPOSAL_MATCH_SQL, ["send_id"]),
        (job.inactive_without_contact, job.INACTIVE_WITHOUT_CONTACT_SQL, ["customer_id"]),
        (job.prev_month_book_join, job.PREV_MONTH_BOOK_JOIN_SQL, ["transaction_id"]),
        (job.uplift_monthly_flags, job.UPLIFT_MONTHLY_FLAGS_SQL, ["customer_id", "month"]),
        (job.monthly_churn_base, job.MONTHLY_CHURN_BASE_SQL, ["month", "customer_id"]),
        (job.churn_pattern_labels, job.CHURN_PATTERN_LABELS_SQL, ["customer_id"]),
        (job.profile_enrichment, job.PROFILE_ENRICHMENT_SQL, ["customer_id"]),
        (job.customer_feature_base, job.CUSTOMER_FEATURE_BASE_SQL, ["customer_id"]),
        (job.rate_by_band, job.RATE_BY_BAND_SQL, ["band_kind", "band"]),
        (job.target_profile, job.TARGET_PROFILE_SQL, ["kind", "feature", "category", "outcome"]),
    ],
)
def test_matches_reference_sql(spark, fn, sql, keys):
    assert assert_same(fn(spark, BASE), BASE, sql, keys) > 0


def test_send_conversion_window_full_outer(spark):
    got = sorted((r["customer_id"], r["send_id"] or -1, r["transaction_id"] or "") for r in rows_of_spark(job.send_conversion_window(spark, BASE)))
    want = sorted((r["customer_id"], r["send_id"] or -1, r["transaction_id"] or "") for r in rows_of_sql(BASE, job.SEND_CONVERSION_WINDOW_SQL))
    assert got == want and len(got) > 0


def test_email_subject_rates_at_larger_scale(spark):
    base = sf_dir("0.1")
    assert assert_same(job.email_subject_rates(spark, base), base, job.EMAIL_SUBJECT_RATES_SQL, ["subject"]) > 0
