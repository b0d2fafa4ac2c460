import pytest
from pyspark.sql import functions as F

from cardlens.plans import profiles as job
from tests.conftest import sf_dir
from tests.oracle import assert_same, rows_of_spark, rows_of_sql

BASE = sf_dir("0.01")


@pytest.mark.parametrize(
    "fn, sql, keys",
    [
        (job.null_counts, job.NULL_COUNTS_SQL, ["column_name"]),
        (job.value_counts, job.VALUE_COUNTS_SQL, ["category"]),
        (job.describe_numeric, job.DESCRIBE_NUMERIC_SQL, ["column_name"]),
        (job.quartile_discretise, job.QUARTILE_DISCRETISE_SQL, ["customer_id"]),
        (job.trim_outliers, job.TRIM_OUTLIERS_SQL, ["customer_id", "snapshot_date"]),
        (job.impute_mode_median, job.IMPUTE_MODE_MEDIAN_SQL, ["proposal_id"]),
        (job.correlation_pairs, job.CORRELATION_PAIRS_SQL, ["feature_a", "feature_b"]),
        (job.crosstab_state_risk, job.CROSSTAB_STATE_RISK_SQL, ["state", "risk_type"]),
        (job.approval_time_distribution, job.APPROVAL_TIME_DISTRIBUTION_SQL, ["measure", "days"]),
    ],
)
def test_matches_reference_sql(spark, fn, sql, keys):
    assert assert_same(fn(spark, BASE), BASE, sql, keys) > 0


def test_approx_distinct_within_five_percent(spark):
    got = {(r["month"], r["source"]): r["customers"] for r in rows_of_spark(job.approx_distinct_customers(spark, BASE))}
    exact = rows_of_sql(BASE, """
        SELECT date_trunc('month', CAST(timezone('UTC', authorised_at) AS DATE)) AS month, source,
               count(DISTINCT regexp_replace(customer_id, '^\\s+|\\s+$', '', 'g')) AS n
        FROM card_auths GROUP BY 1, 2""")
    assert len(exact) == len(got)
    for r in exact:
        g = got[(r["month"].date() if hasattr(r["month"], "date") else r["month"], r["source"])]
        assert abs(g - r["n"]) <= 0.05 * r["n"]


def test_approx_median_rank_error(spark):
    got = {r["customer_id"]: r for r in rows_of_spark(job.approx_median_available_limit(spark, BASE))}
    vals = rows_of_sql(BASE, """
        SELECT lpad(trim(customer_id), 11, '0') AS c, list(available_limit ORDER BY available_limit) AS v
        FROM card_auths WHERE source = 'credit' AND available_limit IS NOT NULL GROUP BY 1""")
    assert len(vals) == len(got)
    for r in vals:
        v = r["v"]
        g = got[r["c"]]
        assert g["rows"] == len(v)
        true_rank = (len(v) - 1) / 2
        ranks = [i for i, x in enumerate(v) if x == g["median_limit"]]
        assert ranks, "median must be one of the values"
        tol = max(1, 0.01 * len(v))
        assert min(abs(i - true_rank) for i in ranks) <= tol + 0.5


def test_data_quality_profile(spark):
    rows = {r["column_name"]: r for r in rows_of_spark(job.data_quality_profile(spark, BASE))}
    assert "proposal_id" not in rows and "email" not in rows
    ref = rows_of_sql(BASE, """
        SELECT count(*) AS rows, count(*) FILTER (WHERE declared_income IS NULL OR isnan(declared_income)) AS nulls,
               count(DISTINCT declared_income) FILTER (WHERE NOT isnan(declared_income)) AS d,
               min(declared_income) AS mn, max(declared_income) AS mx, avg(declared_income) AS mean,
               quantile_cont(declared_income, 0.5) AS med, stddev_samp(declared_income) AS sd,
               quantile_cont(declared_income, [0.25, 0.75]) AS q
        FROM proposals WHERE NOT isnan(declared_income) OR declared_income IS NULL""")[0]
    r = rows["declared_income"]
    assert r["nulls"] == ref["nulls"] and r["distinct"] == ref["d"]
    assert abs(r["median"] - ref["med"]) < 1e-6 and abs(r["mean"] - ref["mean"]) < 1e-6
    assert abs(r["skew"] - 3 * (ref["mean"] - ref["med"]) / ref["sd"]) < 1e-9
    g = rows["gender"]
    assert g["min"] is None and g["outliers"] is None and g["rows"] == r["rows"]


def test_spearman_average_ranks(spark):
    # x ties at 2: average ranks 1, 2.5, 2.5, 4 against y = 1..4.
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (2.0, 3.0), (5.0, 4.0), (None, 9.0)], "x double, y double")
    out = job._spearman(df.withColumn("_rid", F.monotonically_increasing_id()), [("x", "y")]).collect()[0]
    import numpy as np

    expect = np.corrcoef([1, 2.5, 2.5, 4], [1, 2, 3, 4])[0, 1]
    assert abs(out["rho"] - expect) < 1e-12
