"""Customers over time: how long cohorts stay active, and who stops buying."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.functions.dates import month_start
from cardlens.operators.bands import band_right_closed
from cardlens.operators.customers import first_opened, latest_proposal_rows, proposal_profile, whole_years
from cardlens.operators.frames import with_scalars, with_share
from cardlens.operators.purchases import approved_purchases
from cardlens.operators.rules import association_rules, known_traits
from cardlens.plans.journeys import AGE_EDGES, AGE_LABELS, monthly_churn_base
from cardlens.plans.sqlparts import LATEST_AUTHS, PURCHASES, pad, utc_day as sql_day, with_ctes
from cardlens.session import checkpoint_dir
from cardlens.sources.tables import read_table


def cohort_activity(spark: SparkSession, base: str) -> DataFrame:
    """For each account-opening month and later month with purchases: customers who still buy, their share and spend."""
    checkpoint_dir(spark)
    opened = first_opened(read_table(spark, base, "proposals")).where("opened_day IS NOT NULL").select("customer_id", month_start("opened_day").alias("cohort"))
    bought = approved_purchases(read_table(spark, base, "card_auths")).groupBy("customer_id", month_start("day").alias("month")).agg(F.sum("amount").alias("spend")).checkpoint()
    sizes = with_scalars(opened.groupBy("cohort").agg(F.count("*").alias("customers")), bought.agg(F.min("month").alias("_from"), F.max("month").alias("_to")))
    start = F.greatest("cohort", "_from")
    months = F.when(start <= F.col("_to"), F.sequence(start, F.greatest(start, "_to"), F.expr("INTERVAL 1 MONTH")))
    spine = sizes.select("cohort", "customers", F.explode(months).alias("month"))
    active = bought.join(opened, "customer_id").groupBy("cohort", "month").agg(F.count("*").alias("active"), F.sum("spend").alias("spend"))
    return spine.join(active, ["cohort", "month"], "left").select(
        "cohort", F.months_between("month", "cohort").cast("int").alias("age"), "customers", F.coalesce("active", F.lit(0)).cast("long").alias("active"),
        (F.coalesce("active", F.lit(0)) / F.col("customers")).alias("retention"), F.coalesce("spend", F.lit(0.0)).alias("spend"))


COHORT_ACTIVITY_SQL = with_ctes(LATEST_AUTHS, PURCHASES, f"""o AS (
  SELECT {pad('customer_id')} AS id, date_trunc('month', min({sql_day('account_opened_at')})) AS cohort FROM proposals
  GROUP BY 1 HAVING cohort IS NOT NULL)""", """c AS (SELECT cohort, count(*) AS customers FROM o GROUP BY 1)""", """m AS (
  SELECT unnest(generate_series(min(date_trunc('month', day)), max(date_trunc('month', day)), INTERVAL 1 MONTH)) AS month FROM purchases)""", """a AS (
  SELECT cohort, date_trunc('month', day) AS month, count(DISTINCT id) AS active, sum(amount) AS spend
  FROM purchases JOIN o ON id = customer_id GROUP BY 1, 2)""") + """
SELECT CAST(cohort AS DATE) AS cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS age, customers,
  coalesce(active, 0) AS active, coalesce(active, 0) / customers AS retention, coalesce(spend, 0) AS spend
FROM c JOIN m ON month >= cohort LEFT JOIN a USING (cohort, month)
"""

CHURN_FIELDS = ["gender", "marital_status", "state", "schooling", "occupation", "age_band", "tenure"]


def churn_groups(spark: SparkSession, base: str, month: str = "2023-12-01") -> DataFrame:
    """Customers who churned in the month, the month before or a year before, and active ones, with their profile.

    Active customers bought in the month and had an account before it. A customer may be in several groups. Age and tenure
    are those of the month's first day; missing values are ``unknown``."""
    first = dt.date.fromisoformat(month)
    before = (first - dt.timedelta(days=1)).replace(day=1)
    names = {first: "churned", before: "churned month before", first.replace(year=first.year - 1): "churned year before"}
    churned = monthly_churn_base(spark, base, [m.isoformat() for m in names])
    named = F.create_map(*[F.lit(x) for pair in names.items() for x in pair])
    proposals = read_table(spark, base, "proposals")
    opened = first_opened(proposals)
    last = (first + dt.timedelta(days=31)).replace(day=1) - dt.timedelta(days=1)
    buyers = approved_purchases(read_table(spark, base, "card_auths"), start=first, end=last).select("customer_id").distinct()
    active = buyers.join(opened.where(F.col("opened_day") < F.lit(first)), "customer_id", "left_semi")
    members = churned.select(F.element_at(named, F.col("month")).alias("group"), "customer_id").union(active.select(F.lit("active"), "customer_id"))
    years = whole_years(F.col("birth_date"), F.lit(first))
    age = latest_proposal_rows(proposals).select("customer_id", F.when(years.isNotNull(), band_right_closed(years, AGE_EDGES, AGE_LABELS)).alias("age_band"))
    tenure = opened.select("customer_id", whole_years(F.col("opened_day"), F.lit(first)).cast("string").alias("tenure"))
    rows = members.join(proposal_profile(proposals, "schooling", "occupation"), "customer_id", "left").join(age, "customer_id", "left").join(tenure, "customer_id", "left")
    return rows.select("group", "customer_id", *[F.when(F.col(c) != "", F.col(c)).otherwise("unknown").alias(c) for c in CHURN_FIELDS])


def churn_profile_study(spark: SparkSession, base: str, month: str = "2023-12-01") -> DataFrame:
    """Shares of each profile value among customers who stopped buying, and how far they are from those of active ones."""
    checkpoint_dir(spark)
    fields = F.explode(F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("value")) for c in CHURN_FIELDS])).alias("_")
    counts = churn_groups(spark, base, month).select("group", fields).groupBy("group", "_.field", "_.value").agg(F.count("*").alias("customers"))
    shares = with_share(counts, "customers", "share", ["group", "field"]).checkpoint()
    active = shares.where(F.col("group") == "active").select("field", "value", F.col("share").alias("_active"))
    return shares.join(active, ["field", "value"], "left").select(
        "group", "field", "value", "customers", "share", (F.col("share") - F.coalesce("_active", F.lit(0.0))).alias("difference"))


def churn_profile_combinations(spark: SparkSession, base: str, month: str = "2023-12-01", min_support: float = 0.01, min_lift: float = 1.1) -> DataFrame:
    """Combinations of up to three profile values that are over-represented among the month's churned customers.

    Compared with churned and active customers together; see :func:`cardlens.operators.rules.association_rules`."""
    checkpoint_dir(spark)
    rows = churn_groups(spark, base, month).where(F.col("group").isin("churned", "active"))
    traits = rows.select((F.col("group") == "churned").cast("int").alias("churned"), known_traits(CHURN_FIELDS).alias("traits")).checkpoint()
    return association_rules(traits, "traits", "churned", 3, min_support, 0.0, min_lift)
