"""Who refers friends: segments of customers and the traits that go with it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.functions.dates import utc_day
from cardlens.functions.keys import lower_trim, pad_id
from cardlens.operators.binning import category_groups
from cardlens.operators.customers import first_opened, proposal_profile
from cardlens.operators.frames import with_scalars
from cardlens.operators.purchases import approved_purchases
from cardlens.operators.ranking import exact_quantiles
from cardlens.operators.rules import association_rules, known_traits
from cardlens.plans.sqlparts import LATEST_AUTHS, PURCHASES, pad, trim, utc_day as sql_day, with_ctes
from cardlens.session import checkpoint_dir
from cardlens.sources.tables import read_table

UNTIL = dt.date(2023, 12, 31)
TENURE_DAYS = (150, 600)


def referral_codes(spark: SparkSession, base: str, until: dt.date = UNTIL) -> DataFrame:
    """Customers with a book row and an account opened by ``until``: their four letters and whether they shared a referral.

    ``access``: days with app events other than logins, A up to the lower quartile, B up to the upper, else C. ``tenure``: days
    since the first account, A up to 150, B up to 600, else C. ``offers``: A if they ever viewed offers, else B. ``activity``: B if
    purchases are above the median, C if the greatest monthly transfers are, D if both, A if neither.
    """
    checkpoint_dir(spark)
    key = pad_id("customer_id").alias("customer_id")
    books = read_table(spark, base, "monthly_books").groupBy(key).agg(F.max(F.col("transfers_in") + F.col("transfers_out")).cast("double").alias("transfers"))
    opened = first_opened(read_table(spark, base, "proposals")).where(F.col("opened_day") <= F.lit(until))
    events = read_table(spark, base, "app_events").select(key, lower_trim("event_name").alias("event"), utc_day("event_ts").alias("day"))
    used = events.where("event IS NOT NULL").groupBy("customer_id").agg(
        F.count_distinct(F.when(F.col("event") != "login", F.col("day"))).alias("days"),
        F.max((F.col("event") == "view_offers").cast("int")).alias("viewed"),
        F.max((F.col("event") == "referral_share").cast("int")).alias("referrer"))
    spent = approved_purchases(read_table(spark, base, "card_auths")).groupBy("customer_id").agg(F.sum("amount").alias("spend"))
    rows = books.join(opened, "customer_id").join(used, "customer_id", "left").join(spent, "customer_id", "left").fillna(
        0, ["days", "viewed", "referrer"]).fillna(0.0, ["spend", "transfers"]).checkpoint()
    # Days are few different numbers, so their percentiles need no ordering of the rows.
    edges = with_scalars(rows, rows.agg(F.percentile("days", F.array(F.lit(0.25), F.lit(0.75))).alias("quartiles")))
    for name in ("spend", "transfers"):
        edges = with_scalars(edges, exact_quantiles(rows, [], name, [0.5], [f"{name}_median"]).select(f"{name}_median"))
    three = lambda value, low, high: F.when(value <= low, "A").when(value <= high, "B").otherwise("C")
    buys, moves = F.col("spend") > F.col("spend_median"), F.col("transfers") > F.col("transfers_median")
    return edges.select(
        "customer_id",
        three(F.col("days"), F.col("quartiles")[0], F.col("quartiles")[1]).alias("access"),
        three(F.date_diff(F.lit(until), "opened_day"), *map(F.lit, TENURE_DAYS)).alias("tenure"),
        F.when(F.col("viewed") == 1, "A").otherwise("B").alias("offers"),
        F.when(buys & moves, "D").when(moves, "C").when(buys, "B").otherwise("A").alias("activity"),
        "referrer")


def _with_code(rows: DataFrame) -> DataFrame:
    return rows.withColumn("code", F.concat("access", "tenure", "offers", "activity"))


def referral_segmentation(spark: SparkSession, base: str, until: dt.date = UNTIL, min_share: float = 0.05) -> DataFrame:
    """Customers and referral rate of each code (see :func:`referral_codes`), and the group it belongs to.

    Groups join codes of neighbouring rates, hold at least ``min_share`` of the customers and differ as much as possible."""
    groups = category_groups(_with_code(referral_codes(spark, base, until)), "code", "referrer", min_share)
    return groups.select(
        F.col("category").alias("code"), F.col("rows").alias("customers"), F.col("events").alias("referrers"), "rate", "group", "group_rate")


def referral_segments(spark: SparkSession, base: str, until: dt.date = UNTIL, min_share: float = 0.05) -> DataFrame:
    """Every customer with its code and group of :func:`referral_segmentation`."""
    rows = _with_code(referral_codes(spark, base, until)).checkpoint()
    groups = category_groups(rows, "code", "referrer", min_share).select(F.col("category").alias("code"), "group")
    return rows.select("customer_id", "code", "referrer").join(F.broadcast(groups), "code").select("customer_id", "code", "group", "referrer")  # 72 codes


REFERRAL_SEGMENTATION_SQL = with_ctes(LATEST_AUTHS, PURCHASES, f"""b AS (
  SELECT {pad('customer_id')} AS id, max(transfers_in + transfers_out) AS transfers FROM monthly_books GROUP BY 1)""", f"""o AS (
  SELECT {pad('customer_id')} AS id, min({sql_day('account_opened_at')}) AS opened FROM proposals GROUP BY 1)""", f"""e AS (
  SELECT {pad('customer_id')} AS id, lower({trim('event_name')}) AS event, {sql_day('event_ts')} AS day FROM app_events)""", """u AS (
  SELECT id, count(DISTINCT day) FILTER (event <> 'login') AS days, bool_or(event = 'view_offers') AS viewed,
         bool_or(event = 'referral_share') AS referrer FROM e WHERE event IS NOT NULL GROUP BY 1)""", """s AS (
  SELECT customer_id AS id, sum(amount) AS spend FROM purchases GROUP BY 1)""", """r AS (
  SELECT id, coalesce(days, 0) AS days, DATE '2023-12-31' - opened AS age, coalesce(viewed, false) AS viewed,
         coalesce(referrer, false) AS referrer, coalesce(spend, 0) AS spend, coalesce(transfers, 0) AS transfers
  FROM b JOIN o USING (id) LEFT JOIN u USING (id) LEFT JOIN s USING (id) WHERE opened <= DATE '2023-12-31')""", """q AS (
  SELECT quantile_cont(days, 0.25) AS d1, quantile_cont(days, 0.75) AS d3, median(spend) AS ms, median(transfers) AS mt FROM r)""") + """
SELECT (CASE WHEN days <= d1 THEN 'A' WHEN days <= d3 THEN 'B' ELSE 'C' END)
    || (CASE WHEN age <= 150 THEN 'A' WHEN age <= 600 THEN 'B' ELSE 'C' END) || (CASE WHEN viewed THEN 'A' ELSE 'B' END)
    || (CASE WHEN spend > ms AND transfers > mt THEN 'D' WHEN transfers > mt THEN 'C' WHEN spend > ms THEN 'B' ELSE 'A' END) AS code,
  count(*) AS customers, count(*) FILTER (referrer) AS referrers, count(*) FILTER (referrer) / count(*) AS rate
FROM r, q GROUP BY 1
"""


def referrer_profile_rules(spark: SparkSession, base: str, most: int = 3, min_support: float = 0.01,
                           min_confidence: float = 0.1, min_lift: float = 1.0) -> DataFrame:
    """Combinations of up to ``most`` customer traits that go with referring friends.

    Traits are the four letters of :func:`referral_codes` and fields of the latest proposal; unknown values are none."""
    profile = proposal_profile(read_table(spark, base, "proposals"), "occupation", "origin", "risk_type", "approval_type")
    rows = referral_codes(spark, base).join(profile, "customer_id", "left")
    fields = [c for c in rows.columns if c not in ("customer_id", "referrer")]
    traits = rows.select("referrer", known_traits(fields).alias("traits")).checkpoint()
    return association_rules(traits, "traits", "referrer", most, min_support, min_confidence, min_lift)
