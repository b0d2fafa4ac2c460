"""Campaign jobs: conversion, lift tests, bands, before/after, whole report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.functions.dist import t_p_value
from cardlens.operators import campaign as ops
from cardlens.operators.bands import quartile_edges
from cardlens.operators.frames import with_scalars
from cardlens.operators.members import clean_members, member_keys
from cardlens.operators.purchases import (
    approved_purchases,
    daily_spend,
    purchase_calendar,
)
from cardlens.plans.sqlparts import CONVERSION, LATEST_AUTHS, MEMBERS, PURCHASES, pad, trim, with_ctes
from cardlens.sources.tables import read_table

DAILY_CUSTOMER_SPEND_SQL = with_ctes(LATEST_AUTHS, PURCHASES) + """
SELECT customer_id, day, sum(amount) AS spend, count(DISTINCT transaction_id) AS transactions
FROM purchases
WHERE day BETWEEN DATE '2023-01-01' AND DATE '2023-12-31'
GROUP BY customer_id, day
"""

CAMPAIGN_CONVERSION_SQL = with_ctes(LATEST_AUTHS, PURCHASES, MEMBERS, CONVERSION) + """
SELECT campaign_id, customer_id, group_name, converted, spend, transactions FROM conversion
"""

# Means, lift and t of the lift test (the p-value needs a t distribution, which
# the SQL engine lacks, so it is checked separately).
CAMPAIGN_LIFT_T_SQL = with_ctes(LATEST_AUTHS, PURCHASES, MEMBERS, CONVERSION) + """,
long AS (
  SELECT campaign_id, group_name, 'conversion' AS metric, CAST(converted AS DOUBLE) AS v FROM conversion
  UNION ALL SELECT campaign_id, group_name, 'spend', spend FROM conversion
  UNION ALL SELECT campaign_id, group_name, 'transactions', CAST(transactions AS DOUBLE) FROM conversion
),
s AS (
  SELECT campaign_id, metric,
    count(*) FILTER (WHERE group_name = 'target') AS n_target,
    count(*) FILTER (WHERE group_name = 'control') AS n_control,
    avg(v) FILTER (WHERE group_name = 'target') AS mean_target,
    avg(v) FILTER (WHERE group_name = 'control') AS mean_control,
    var_samp(v) FILTER (WHERE group_name = 'target') AS vt,
    var_samp(v) FILTER (WHERE group_name = 'control') AS vc
  FROM long GROUP BY campaign_id, metric
)
SELECT campaign_id, metric, n_target, n_control, mean_target, mean_control,
  CASE WHEN mean_control <> 0 THEN 100 * (mean_target / mean_control - 1) END AS lift_pct,
  CASE WHEN n_target >= 2 AND n_control >= 2
        AND ((n_target - 1) * vt + (n_control - 1) * vc) / (n_target + n_control - 2) > 0
       THEN (mean_target - mean_control) / sqrt(((n_target - 1) * vt + (n_control - 1) * vc)
            / (n_target + n_control - 2) * (1.0 / n_target + 1.0 / n_control)) END AS t
FROM s
"""

CAMPAIGN_LIFT_BY_SEGMENT_SQL = with_ctes(LATEST_AUTHS, PURCHASES) + f""",
seg_members AS (
  SELECT DISTINCT campaign_id, {pad('customer_id')} AS customer_id, lower({trim('group_name')}) AS group_name,
         {trim('segment')} AS segment
  FROM campaign_members WHERE lower({trim('group_name')}) IN ('target', 'control')
),
conv AS (
  SELECT m.campaign_id, m.segment, m.group_name,
         CASE WHEN count(p.transaction_id) > 0 THEN 1 ELSE 0 END AS converted
  FROM seg_members m JOIN campaigns c USING (campaign_id)
  LEFT JOIN purchases p ON p.customer_id = m.customer_id AND p.day BETWEEN c.start_date AND c.end_date
  GROUP BY m.campaign_id, m.customer_id, m.segment, m.group_name
),
s AS (
  SELECT campaign_id, segment,
    count(*) FILTER (WHERE group_name = 'target') AS n_target,
    count(*) FILTER (WHERE group_name = 'control') AS n_control,
    coalesce(sum(converted) FILTER (WHERE group_name = 'target'), 0) AS xt,
    coalesce(sum(converted) FILTER (WHERE group_name = 'control'), 0) AS xc
  FROM conv GROUP BY campaign_id, segment
),
r AS (
  SELECT *, CASE WHEN n_target > 0 THEN xt / n_target END AS rate_target,
            CASE WHEN n_control > 0 THEN xc / n_control END AS rate_control,
            (xt + xc) / (n_target + n_control) AS pooled
  FROM s
)
SELECT campaign_id, segment, n_target, n_control, rate_target, rate_control,
  CASE WHEN rate_control <> 0 THEN 100 * (rate_target / rate_control - 1) END AS lift_pct,
  CASE WHEN n_target > 0 AND n_control > 0 AND pooled > 0 AND pooled < 1
       THEN (rate_target - rate_control) / sqrt(pooled * (1 - pooled) * (1.0 / n_target + 1.0 / n_control)) END AS z
FROM r
"""

CAMPAIGN_PRE_PERIOD_BANDS_SQL = with_ctes(LATEST_AUTHS, PURCHASES, MEMBERS) + """,
m AS (
  SELECT mb.campaign_id, mb.customer_id, mb.group_name,
    count(DISTINCT p.transaction_id) FILTER (WHERE p.day BETWEEN c.start_date - 15 AND c.start_date - 1) AS pre_tx,
    coalesce(sum(p.amount) FILTER (WHERE p.day BETWEEN c.start_date - 15 AND c.start_date - 1), 0) AS pre_spend,
    CASE WHEN count(p.transaction_id) FILTER (WHERE p.day BETWEEN c.start_date AND c.end_date) > 0 THEN 1 ELSE 0 END AS converted
  FROM members mb JOIN campaigns c USING (campaign_id)
  LEFT JOIN purchases p ON p.customer_id = mb.customer_id
  GROUP BY ALL
),
b AS (
  SELECT campaign_id, group_name, converted, 'frequency' AS band_kind,
         CASE WHEN pre_tx > 5 THEN '>5' ELSE CAST(pre_tx AS VARCHAR) END AS band FROM m
  UNION ALL
  SELECT campaign_id, group_name, converted, 'spend',
         CASE WHEN pre_tx = 0 THEN 'none' WHEN pre_spend < 50 THEN '<50' WHEN pre_spend < 200 THEN '50-200'
              WHEN pre_spend < 500 THEN '200-500' WHEN pre_spend < 1000 THEN '500-1000' ELSE '>=1000' END FROM m
)
SELECT campaign_id, group_name, band_kind, band, count(*) AS members, sum(converted) AS converters,
       sum(converted) / count(*) AS rate
FROM b GROUP BY ALL
"""

CAMPAIGN_RECENCY_BANDS_SQL = with_ctes(LATEST_AUTHS, PURCHASES, MEMBERS) + """,
m AS (
  SELECT mb.campaign_id, mb.group_name,
    c.start_date - max(p.day) FILTER (WHERE p.day < c.start_date) AS days_since,
    CASE WHEN count(p.transaction_id) FILTER (WHERE p.day BETWEEN c.start_date AND c.end_date) > 0 THEN 1 ELSE 0 END AS converted
  FROM members mb JOIN campaigns c USING (campaign_id)
  LEFT JOIN purchases p ON p.customer_id = mb.customer_id
  GROUP BY mb.campaign_id, mb.customer_id, mb.group_name, c.start_date, c.end_date
)
SELECT campaign_id, group_name,
  CASE WHEN days_since IS NULL THEN 'no purchase' WHEN days_since < 30 THEN '<30' WHEN days_since < 90 THEN '30-90'
       WHEN days_since < 180 THEN '90-180' WHEN days_since < 360 THEN '180-360' ELSE '>=360' END AS recency_band,
  count(*) AS members, sum(converted) AS converters, sum(converted) / count(*) AS rate
FROM m GROUP BY ALL
"""

PRE_POST_SEGMENT_SQL = with_ctes(LATEST_AUTHS, PURCHASES) + """,
c AS (
  SELECT customer_id,
    coalesce(sum(amount) FILTER (WHERE day BETWEEN DATE '2023-07-01' - 90 AND DATE '2023-07-01' - 1), 0) AS b,
    coalesce(sum(amount) FILTER (WHERE day BETWEEN DATE '2023-07-01' AND DATE '2023-07-01' + 89), 0) AS a
  FROM purchases GROUP BY customer_id
),
k AS (
  SELECT CASE WHEN b = 0 THEN 'only after' WHEN a = 0 THEN 'only before' WHEN a >= b THEN 'up' ELSE 'down' END AS movement
  FROM c WHERE b > 0 OR a > 0
)
SELECT movement, count(*) AS customers, count(*) / sum(count(*)) OVER () AS share FROM k GROUP BY movement
"""


def purchase_calendar_of(spark: SparkSession, base: str) -> DataFrame:
    return purchase_calendar(daily_spend(approved_purchases(read_table(spark, base, "card_auths"))))


def _base(spark: SparkSession, base: str, members: DataFrame) -> DataFrame:
    return ops.members_with_calendar(members, read_table(spark, base, "campaigns"), purchase_calendar_of(spark, base))


def daily_customer_spend(spark: SparkSession, base: str, start: str = "2023-01-01", end: str = "2023-12-31") -> DataFrame:
    """Approved purchase spend and transactions per customer and UTC day."""
    p = approved_purchases(read_table(spark, base, "card_auths"), start=start, end=end)
    return daily_spend(p).select("customer_id", "day", "spend", "transactions")


def campaign_conversion(spark: SparkSession, base: str) -> DataFrame:
    """Each campaign member with spend, transactions and a 0/1 conversion in the window."""
    members = member_keys(read_table(spark, base, "campaign_members"))
    return ops.conversion(_base(spark, base, members))


def campaign_lift_test(spark: SparkSession, base: str) -> DataFrame:
    """Target versus control per campaign and metric with pooled t and p-value."""
    return ops.lift_test(campaign_conversion(spark, base))


def campaign_lift_by_segment(spark: SparkSession, base: str) -> DataFrame:
    """Conversion test per campaign and member segment (null segment kept as a group)."""
    m = clean_members(read_table(spark, base, "campaign_members")).select(
        "campaign_id", "customer_id", "group_name", "segment"
    ).distinct()
    return ops.lift_by_segment(_base(spark, base, m))


def campaign_pre_period_bands(spark: SparkSession, base: str, days_before: int = 15) -> DataFrame:
    """Conversion by pre-period purchase frequency and spend band."""
    members = member_keys(read_table(spark, base, "campaign_members"))
    return ops.pre_period_bands(_base(spark, base, members), days_before)


def campaign_recency_bands(spark: SparkSession, base: str) -> DataFrame:
    """Conversion by days since the last purchase before the campaign."""
    members = member_keys(read_table(spark, base, "campaign_members"))
    return ops.recency_bands(_base(spark, base, members))


def pre_post_paired_test(spark: SparkSession, base: str, days: int = 30, k: float = 5.0) -> DataFrame:
    """Paired before/after spend test of target members around each campaign start."""
    members = member_keys(read_table(spark, base, "campaign_members")).where(F.col("group_name") == "target")
    ba = ops.before_after(_base(spark, base, members), days)
    return paired_summary(ba, ["campaign_id"], k)


PRE_POST_PAIRED_TEST_SQL = with_ctes(LATEST_AUTHS, PURCHASES, MEMBERS) + """,
v AS (
  SELECT m.campaign_id, m.customer_id, coalesce(sum(amount) FILTER (day < start_date), 0) AS before,
         coalesce(sum(amount) FILTER (day >= start_date), 0) AS after
  FROM members m JOIN campaigns c USING (campaign_id)
  LEFT JOIN purchases p ON p.customer_id = m.customer_id AND day BETWEEN start_date - 30 AND start_date + 29
  WHERE group_name = 'target' GROUP BY 1, 2),
q AS (SELECT campaign_id, quantile_cont(before, [0.25, 0.75]) AS b, quantile_cont(after, [0.25, 0.75]) AS a, count(*) AS n FROM v GROUP BY 1),
k AS (SELECT v.* FROM v JOIN q USING (campaign_id) WHERE before > 0 AND before < 6 * b[2] - 5 * b[1] AND after > 0 AND after < 6 * a[2] - 5 * a[1])
SELECT q.campaign_id, any_value(n) AS n_members, count(before) AS n_kept, count(before) / any_value(n) AS kept_share,
  avg(before) AS mean_before, avg(after) AS mean_after, 100 * (avg(after) / avg(before) - 1) AS change_pct,
  CASE WHEN count(before) > 1 THEN avg(after - before) / (nullif(stddev_samp(after - before), 0) / sqrt(count(before))) END AS t
FROM q LEFT JOIN k USING (campaign_id) GROUP BY 1
"""


def paired_summary(ba: DataFrame, keys: list[str], k: float = 5.0) -> DataFrame:
    """Trim both columns to 0 < x < p75 + k*IQR (per key) and test after - before."""
    q = quartile_edges(ba, ["before", "after"], keys)
    fences = q.groupBy(*keys).pivot("column_name", ["before", "after"]).agg(
        F.first(F.col("q3") + F.lit(k) * (F.col("q3") - F.col("q1")))
    ).withColumnRenamed("before", "fence_before").withColumnRenamed("after", "fence_after")
    rows = ba.join(fences, keys, "left")
    kept = (F.col("before") > 0) & (F.col("before") < F.col("fence_before")) & \
        (F.col("after") > 0) & (F.col("after") < F.col("fence_after"))
    diff = F.col("after") - F.col("before")
    s = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_members"),
        F.count(F.when(kept, 1)).alias("n_kept"),
        F.avg(F.when(kept, F.col("before"))).alias("mean_before"),
        F.avg(F.when(kept, F.col("after"))).alias("mean_after"),
        F.avg(F.when(kept, diff)).alias("_md"),
        F.stddev_samp(F.when(kept, diff)).alias("_sd"),
    )
    t = F.when((F.col("n_kept") >= 2) & (F.col("_sd") > 0), F.col("_md") / (F.col("_sd") / F.sqrt(F.col("n_kept"))))
    return s.select(
        *keys, "n_members", "n_kept",
        (F.col("n_kept") / F.col("n_members")).alias("kept_share"),
        "mean_before", "mean_after",
        F.when(F.col("mean_before") != 0, 100.0 * (F.col("mean_after") / F.col("mean_before") - 1)).alias("change_pct"),
        t.alias("t"),
        t_p_value(t, F.col("n_kept") - 1).alias("p_value"),
    )


def pre_post_segment(spark: SparkSession, base: str, pivot: str = "2023-07-01", days: int = 90) -> DataFrame:
    """Customers by movement of spend before versus after a date: only after,
    only before, up or down."""
    p = F.to_date(F.lit(pivot))
    cal = purchase_calendar_of(spark, base)
    before = ops.window_totals(F.col("days"), F.date_sub(p, days), F.date_sub(p, 1))["spend"]
    after = ops.window_totals(F.col("days"), p, F.date_add(p, days - 1))["spend"]
    c = cal.select(before.alias("b"), after.alias("a")).where((F.col("b") > 0) | (F.col("a") > 0))
    movement = (
        F.when(F.col("b") == 0, "only after")
        .when(F.col("a") == 0, "only before")
        .when(F.col("a") >= F.col("b"), "up")
        .otherwise("down")
    )
    counts = c.groupBy(movement.alias("movement")).agg(F.count(F.lit(1)).alias("customers"))
    total = counts.agg(F.sum("customers").alias("_all"))
    return with_scalars(counts, total).select(
        "movement", "customers", (F.col("customers") / F.col("_all")).alias("share")
    )


def campaign_report(spark: SparkSession, base: str) -> DataFrame:
    """Whole campaign report in one plan, as one long table.

    report names the part (lift, segment_lift, pre_period, recency,
    before_after, limit); dimension/label/metric identify the cell; value holds the
    number. All parts but the limit bands share one members-to-calendar join.
    """
    from cardlens.plans.studies import campaign_limit_bands

    members = clean_members(read_table(spark, base, "campaign_members")).select(
        "campaign_id", "customer_id", "group_name", "segment"
    ).distinct()
    b = _base(spark, base, members)
    keys = b.select("campaign_id", "customer_id", "group_name", "start_date", "end_date", "days").distinct()
    conv = ops.conversion(keys)
    lift = ops.lift_test(conv)
    seg = ops.lift_by_segment(b)
    pre = ops.pre_period_bands(keys)
    rec = ops.recency_bands(keys)
    ba = ops.before_after(keys).where(F.col("group_name") == "target")
    pp = paired_summary(ba, ["campaign_id"])

    def long(df: DataFrame, report: str, dim: F.Column, label: F.Column, metrics: list[str]) -> DataFrame:
        return df.select(
            F.lit(report).alias("report"), "campaign_id", dim.alias("dimension"), label.alias("label"),
            F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])).alias("_m"),
        ).select("report", "campaign_id", "dimension", "label", "_m.metric", "_m.value")

    parts = [
        long(lift, "lift", F.col("metric"), F.lit(None).cast("string"),
             ["n_target", "n_control", "mean_target", "mean_control", "lift_pct", "t", "p_value"]),
        long(seg, "segment_lift", F.lit("segment"), F.col("segment"),
             ["n_target", "n_control", "rate_target", "rate_control", "lift_pct", "z"]),
        long(pre, "pre_period", F.concat_ws(":", "group_name", "band_kind"), F.col("band"), ["members", "converters", "rate"]),
        long(rec, "recency", F.col("group_name"), F.col("recency_band"), ["members", "converters", "rate"]),
        long(pp, "before_after", F.lit("target"), F.lit(None).cast("string"),
             ["n_members", "n_kept", "kept_share", "mean_before", "mean_after", "change_pct", "t", "p_value"]),
        long(campaign_limit_bands(spark, base), "limit", F.lit("target"), F.col("limit_band"),
             ["members", "converters", "rate", "total_spend", "total_transactions", "mean_spend", "mean_transactions"]),
    ]
    out = parts[0]
    for p_ in parts[1:]:
        out = out.unionByName(p_)
    return out
