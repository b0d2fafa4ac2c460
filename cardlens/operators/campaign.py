"""Campaign measurement: conversion in the window, target-versus-control tests,
pre-period and recency bands, before/after comparisons.

All measures come from one equi-join of members to the purchase calendar
(:func:`cardlens.operators.purchases.purchase_calendar`), so each campaign member
costs one row whatever the number of purchases of the customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.functions.dist import t_p_value
from cardlens.functions.tests_stats import lift_pct, pooled_t, two_proportion_z
from cardlens.operators.bands import band_left_closed
from cardlens.operators.purchases import last_day_before, window_totals

CALENDAR_TYPE = "array<struct<day:date,spend:double,transactions:bigint>>"


def empty_days() -> F.Column:
    return F.array().cast(CALENDAR_TYPE)


def members_with_calendar(members: DataFrame, campaigns: DataFrame, calendar: DataFrame) -> DataFrame:
    """Members joined to their campaign dates and purchase calendar (empty when none)."""
    camps = campaigns.select("campaign_id", "start_date", "end_date")
    return (
        members.join(camps, "campaign_id", "inner")
        .join(calendar, "customer_id", "left")
        .withColumn("days", F.coalesce(F.col("days"), empty_days()))
    )


def conversion(base: DataFrame) -> DataFrame:
    """campaign_id, customer_id, group_name, converted, spend, transactions in
    start_date..end_date; zero when no purchase."""
    tot = window_totals(F.col("days"), F.col("start_date"), F.col("end_date"))
    return base.select(
        "campaign_id", "customer_id", "group_name",
        tot["spend"].alias("spend"), tot["transactions"].alias("transactions"),
    ).select(
        "campaign_id", "customer_id", "group_name",
        F.when(F.col("transactions") > 0, 1).otherwise(0).cast("int").alias("converted"),
        "spend", "transactions",
    )


def _group_stats(value: str) -> list:
    out = []
    for g, tag in (("target", "t"), ("control", "c")):
        v = F.when(F.col("group_name") == g, F.col(value).cast("double"))
        out += [
            F.count(v).alias(f"n_{tag}"),
            F.avg(v).alias(f"m_{tag}"),
            F.var_samp(v).alias(f"v_{tag}"),
        ]
    return out


def lift_test(conv: DataFrame) -> DataFrame:
    """Per campaign and metric (conversion, spend, transactions): group sizes and
    means, lift_pct and the pooled two-sample t with its two-sided p-value."""
    long = conv.select(
        "campaign_id", "group_name",
        F.explode(F.array(
            F.struct(F.lit("conversion").alias("metric"), F.col("converted").cast("double").alias("value")),
            F.struct(F.lit("spend").alias("metric"), F.col("spend").cast("double").alias("value")),
            F.struct(F.lit("transactions").alias("metric"), F.col("transactions").cast("double").alias("value")),
        )).alias("m"),
    ).select("campaign_id", "group_name", "m.metric", "m.value")
    s = long.groupBy("campaign_id", "metric").agg(*_group_stats("value"))
    t = pooled_t(F.col("n_t"), F.col("m_t"), F.col("v_t"), F.col("n_c"), F.col("m_c"), F.col("v_c"))
    return s.select(
        "campaign_id", "metric",
        F.col("n_t").alias("n_target"), F.col("n_c").alias("n_control"),
        F.col("m_t").alias("mean_target"), F.col("m_c").alias("mean_control"),
        lift_pct(F.col("m_t"), F.col("m_c")).alias("lift_pct"),
        t.alias("t"),
        t_p_value(t, F.col("n_t") + F.col("n_c") - 2).alias("p_value"),
    )


def lift_by_segment(base: DataFrame) -> DataFrame:
    """Conversion test per (campaign, segment): rates, lift_pct and pooled z."""
    tot = window_totals(F.col("days"), F.col("start_date"), F.col("end_date"))
    conv = base.select(
        "campaign_id", "segment", "group_name",
        F.when(tot["transactions"] > 0, 1).otherwise(0).alias("converted"),
    )
    s = conv.groupBy("campaign_id", "segment").agg(
        F.sum(F.when(F.col("group_name") == "target", 1).otherwise(0)).cast("bigint").alias("n_target"),
        F.sum(F.when(F.col("group_name") == "control", 1).otherwise(0)).cast("bigint").alias("n_control"),
        F.sum(F.when(F.col("group_name") == "target", F.col("converted")).otherwise(0)).alias("x_t"),
        F.sum(F.when(F.col("group_name") == "control", F.col("converted")).otherwise(0)).alias("x_c"),
    )
    rate_t = F.when(F.col("n_target") > 0, F.col("x_t") / F.col("n_target"))
    rate_c = F.when(F.col("n_control") > 0, F.col("x_c") / F.col("n_control"))
    return s.select(
        "campaign_id", "segment", "n_target", "n_control",
        rate_t.alias("rate_target"), rate_c.alias("rate_control"),
        lift_pct(rate_t, rate_c).alias("lift_pct"),
        two_proportion_z(F.col("x_t"), F.col("n_target"), F.col("x_c"), F.col("n_control")).alias("z"),
    )


FREQUENCY_LABELS = ["0", "1", "2", "3", "4", "5", ">5"]
SPEND_EDGES = [50.0, 200.0, 500.0, 1000.0]
SPEND_LABELS = ["<50", "50-200", "200-500", "500-1000", ">=1000"]
RECENCY_EDGES = [30, 90, 180, 360]
RECENCY_LABELS = ["<30", "30-90", "90-180", "180-360", ">=360"]


def pre_period_bands(base: DataFrame, days_before: int = 15) -> DataFrame:
    """Conversion per band of purchase frequency and spend in the ``days_before``
    days before the campaign start."""
    pre = window_totals(F.col("days"), F.date_sub("start_date", days_before), F.date_sub("start_date", 1))
    win = window_totals(F.col("days"), F.col("start_date"), F.col("end_date"))
    rows = base.select(
        "campaign_id", "group_name",
        pre["transactions"].alias("pre_tx"), pre["spend"].alias("pre_spend"),
        F.when(win["transactions"] > 0, 1).otherwise(0).alias("converted"),
    )
    freq = F.when(F.col("pre_tx") > 5, ">5").otherwise(F.col("pre_tx").cast("string"))
    spend = F.when(F.col("pre_tx") == 0, "none").otherwise(band_left_closed(F.col("pre_spend"), SPEND_EDGES, SPEND_LABELS))
    long = rows.select(
        "campaign_id", "group_name", "converted",
        F.explode(F.array(
            F.struct(F.lit("frequency").alias("kind"), freq.alias("band")),
            F.struct(F.lit("spend").alias("kind"), spend.alias("band")),
        )).alias("b"),
    )
    return long.groupBy("campaign_id", "group_name", F.col("b.kind").alias("band_kind"), F.col("b.band").alias("band")).agg(
        F.count(F.lit(1)).alias("members"),
        F.sum("converted").cast("bigint").alias("converters"),
    ).withColumn("rate", F.col("converters") / F.col("members"))


def recency_bands(base: DataFrame) -> DataFrame:
    """Conversion per band of days since the last purchase before the start."""
    last = last_day_before(F.col("days"), F.col("start_date"))
    win = window_totals(F.col("days"), F.col("start_date"), F.col("end_date"))
    rows = base.select(
        "campaign_id", "group_name",
        F.datediff("start_date", last).alias("days_since"),
        F.when(win["transactions"] > 0, 1).otherwise(0).alias("converted"),
    )
    band = F.when(F.col("days_since").isNull(), "no purchase").otherwise(
        band_left_closed(F.col("days_since"), RECENCY_EDGES, RECENCY_LABELS)
    )
    return rows.groupBy("campaign_id", "group_name", band.alias("recency_band")).agg(
        F.count(F.lit(1)).alias("members"),
        F.sum("converted").cast("bigint").alias("converters"),
    ).withColumn("rate", F.col("converters") / F.col("members"))


def before_after(base: DataFrame, days: int = 30) -> DataFrame:
    """Spend in the ``days`` days before the start and the ``days`` days from it."""
    before = window_totals(F.col("days"), F.date_sub("start_date", days), F.date_sub("start_date", 1))
    after = window_totals(F.col("days"), F.col("start_date"), F.date_add("start_date", days - 1))
    return base.select(
        "campaign_id", "customer_id", "group_name",
        before["spend"].alias("before"), after["spend"].alias("after"),
    )
