"""Journey jobs: sends and conversions, month spines, churn bases, silent
customers, book look-ups and the referral feature base."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.functions.dates import date_to_year_month, utc_day, utc_month
from cardlens.functions.keys import collapse_ws, lower_trim, pad_id
from cardlens.operators.bands import band_right_closed
from cardlens.operators.campaign import empty_days
from cardlens.operators.customers import (
    book_of_month,
    first_opened,
    latest_proposal_rows,
    share_of_wallet,
    whole_years,
)
from cardlens.operators.frames import latest_by, with_scalars
from cardlens.operators.purchases import (
    approved_purchases,
    daily_spend,
    last_day_before,
    purchase_calendar,
    window_totals,
)
from cardlens.operators.timejoins import forward_window_full_outer, forward_window_pairs
from cardlens.plans.sqlparts import LATEST_AUTHS, PURCHASES, pad, trim, utc_day as sql_day, with_ctes
from cardlens.sources import sinks
from cardlens.sources.tables import read_table


def _delivered_sends(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "email_sends").where(
        (F.col("status") == "delivered") & F.col("customer_id").isNotNull()
    ).withColumn("customer_id", pad_id("customer_id"))


def channel_reach(spark: SparkSession, base: str) -> DataFrame:
    """Distinct customers per channel by month of their last delivered send, plus
    customers reached by every channel ('all') and by any ('any')."""
    s = _delivered_sends(spark, base)
    last = s.groupBy("customer_id", F.col("kind").alias("channel")).agg(F.max("sent_at").alias("last_at"))
    per = last.groupBy("channel", utc_month("last_at").alias("last_month")).agg(F.count(F.lit(1)).alias("customers"))
    n_channels = s.select("kind").distinct().agg(F.count(F.lit(1)).alias("k"))
    by_cust = last.groupBy("customer_id").agg(F.count(F.lit(1)).alias("c"))
    all_ = with_scalars(by_cust, n_channels).where(F.col("c") == F.col("k")).agg(
        F.count(F.lit(1)).alias("customers")
    ).select(F.lit("all").alias("channel"), F.lit(None).cast("date").alias("last_month"), "customers")
    any_ = by_cust.agg(F.count(F.lit(1)).alias("customers")).select(
        F.lit("any").alias("channel"), F.lit(None).cast("date").alias("last_month"), "customers"
    )
    return per.unionByName(all_).unionByName(any_)


CHANNEL_REACH_SQL = f"""
WITH s AS (SELECT {pad('customer_id')} AS customer_id, kind, sent_at FROM email_sends WHERE status = 'delivered' AND customer_id IS NOT NULL),
l AS (SELECT customer_id, kind AS channel, max(sent_at) AS last_at FROM s GROUP BY 1, 2),
c AS (SELECT customer_id, count(*) AS k FROM l GROUP BY 1)
SELECT channel, CAST(date_trunc('month', {sql_day('last_at')}) AS DATE) AS last_month, count(*) AS customers FROM l GROUP BY 1, 2
UNION ALL SELECT 'all', NULL, count(*) FROM c WHERE k = (SELECT count(DISTINCT kind) FROM s)
UNION ALL SELECT 'any', NULL, count(*) FROM c
"""


def email_subject_rates(spark: SparkSession, base: str, min_sent: int = 100) -> DataFrame:
    """Open and click rates per normalised e-mail subject with at least min_sent messages."""
    s = read_table(spark, base, "email_sends").where(
        (F.col("kind") == "email") & (F.col("status") == "delivered") & F.col("subject").isNotNull()
    )
    g = s.groupBy(F.lower(collapse_ws("subject")).alias("subject")).agg(
        F.sum("messages").alias("sent"), F.sum("opens").alias("opens"), F.sum("clicks").alias("clicks")
    )
    return g.where(F.col("sent") >= min_sent).select(
        "subject", "sent", "opens", "clicks",
        F.when(F.col("sent") > 0, F.col("opens") / F.col("sent")).alias("open_rate"),
        F.when(F.col("opens") > 0, F.col("clicks") / F.col("opens")).alias("click_rate"),
    )


EMAIL_SUBJECT_RATES_SQL = f"""
SELECT lower({trim("regexp_replace(subject, '\\s+', ' ', 'g')")}) AS subject, CAST(sum(messages) AS BIGINT) AS sent,
  CAST(sum(opens) AS BIGINT) AS opens, CAST(sum(clicks) AS BIGINT) AS clicks,
  sum(opens) / sum(messages) AS open_rate, CASE WHEN sum(opens) > 0 THEN sum(clicks) / sum(opens) END AS click_rate
FROM email_sends WHERE kind = 'email' AND status = 'delivered' AND subject IS NOT NULL
GROUP BY 1 HAVING sum(messages) >= 100
"""


def email_proposal_match(spark: SparkSession, base: str) -> DataFrame:
    """Each send linked to the latest proposal with its e-mail address, falling
    back to the latest proposal of its customer id."""
    sends = read_table(spark, base, "email_sends").select(
        "send_id", lower_trim("email").alias("ekey"), pad_id("customer_id").alias("cid")
    )
    props = read_table(spark, base, "proposals").select(
        lower_trim("email").alias("ekey"), pad_id("customer_id").alias("pcid"), "created_at", "proposal_id"
    )
    by_email = latest_by(props.where(F.col("ekey").isNotNull() & (F.col("ekey") != "")), ["ekey"],
                         ["created_at", "proposal_id"]).select("ekey", F.col("pcid").alias("by_email"))
    by_id = latest_by(props.drop("ekey"), ["pcid"], ["created_at", "proposal_id"]).select(
        F.col("pcid").alias("cid"), F.col("pcid").alias("by_id")
    )
    j = sends.join(by_email, "ekey", "left").join(by_id, "cid", "left")
    return j.select(
        "send_id",
        F.when(F.col("by_email").isNotNull(), "email").when(F.col("by_id").isNotNull(), "id").otherwise("none").alias("matched_by"),
        F.coalesce("by_email", "by_id").alias("proposal_customer_id"),
    )


EMAIL_PROPOSAL_MATCH_SQL = f"""
WITH p AS (SELECT lower({trim('email')}) AS ekey, {pad('customer_id')} AS pcid, created_at, proposal_id FROM proposals),
e AS (SELECT ekey, pcid FROM p WHERE ekey IS NOT NULL AND ekey <> ''
      QUALIFY row_number() OVER (PARTITION BY ekey ORDER BY created_at DESC, proposal_id DESC) = 1),
i AS (SELECT pcid FROM p GROUP BY pcid),
s AS (SELECT send_id, lower({trim('email')}) AS ekey, {pad('customer_id')} AS cid FROM email_sends)
SELECT s.send_id, CASE WHEN e.pcid IS NOT NULL THEN 'email' WHEN i.pcid IS NOT NULL THEN 'id' ELSE 'none' END AS matched_by,
       coalesce(e.pcid, i.pcid) AS proposal_customer_id
FROM s LEFT JOIN e ON e.ekey = s.ekey LEFT JOIN i ON i.pcid = s.cid
"""


def inactive_without_contact(spark: SparkSession, base: str, start: str = "2023-10-01", end: str = "2023-12-31") -> DataFrame:
    """Proposal customers with neither app events nor contacts in the period
    ('silent', anti joins) and with both ('both', semi joins)."""
    from cardlens.functions.dates import in_utc_days

    cust = read_table(spark, base, "proposals").select(pad_id("customer_id").alias("customer_id")).distinct()
    app = read_table(spark, base, "app_events").where(in_utc_days("event_ts", start, end)).select(
        pad_id("customer_id").alias("customer_id")
    )
    con = read_table(spark, base, "contacts").where(
        in_utc_days("opened_at", start, end) & F.col("customer_id").isNotNull()
    ).select(pad_id("customer_id").alias("customer_id"))
    silent = cust.join(app, "customer_id", "left_anti").join(con, "customer_id", "left_anti").withColumn("status", F.lit("silent"))
    both = cust.join(app, "customer_id", "left_semi").join(con, "customer_id", "left_semi").withColumn("status", F.lit("both"))
    return silent.unionByName(both)


INACTIVE_WITHOUT_CONTACT_SQL = f"""
WITH c AS (SELECT DISTINCT {pad('customer_id')} AS customer_id FROM proposals),
a AS (SELECT DISTINCT {pad('customer_id')} AS customer_id FROM app_events WHERE {sql_day('event_ts')} BETWEEN DATE '2023-10-01' AND DATE '2023-12-31'),
k AS (SELECT DISTINCT {pad('customer_id')} AS customer_id FROM contacts WHERE customer_id IS NOT NULL AND {sql_day('opened_at')} BETWEEN DATE '2023-10-01' AND DATE '2023-12-31')
SELECT customer_id, 'silent' AS status FROM c WHERE customer_id NOT IN (SELECT customer_id FROM a) AND customer_id NOT IN (SELECT customer_id FROM k)
UNION ALL
SELECT customer_id, 'both' FROM c WHERE customer_id IN (SELECT customer_id FROM a) AND customer_id IN (SELECT customer_id FROM k)
"""


def prev_month_book_join(spark: SparkSession, base: str, year: int = 2023) -> DataFrame:
    """Each 2023 purchase with the customer's latest book row of the previous month."""
    p = approved_purchases(read_table(spark, base, "card_auths"), start=f"{year}-01-01", end=f"{year}-12-31")
    p = p.withColumn("book_month", F.trunc(F.add_months("day", -1), "month")).withColumn(
        "year_month", date_to_year_month("book_month")
    )
    books = book_of_month(read_table(spark, base, "monthly_books"), None).select(
        "customer_id", "year_month", "current_limit", "days_past_due"
    )
    return p.join(books, ["customer_id", "year_month"], "left").select(
        "transaction_id", "customer_id", "authorised_at", "book_month", "current_limit", "days_past_due"
    )


PREV_MONTH_BOOK_JOIN_SQL = with_ctes(LATEST_AUTHS, PURCHASES) + f""",
b AS (SELECT {pad('customer_id')} AS cid, year_month, current_limit, days_past_due FROM monthly_books
      QUALIFY row_number() OVER (PARTITION BY {pad('customer_id')}, year_month ORDER BY snapshot_date DESC) = 1),
p AS (SELECT *, CAST(date_trunc('month', day - INTERVAL 1 MONTH) AS DATE) AS book_month FROM purchases WHERE year(day) = 2023)
SELECT p.transaction_id, p.customer_id, p.authorised_at, p.book_month, b.current_limit, b.days_past_due
FROM p LEFT JOIN b ON b.cid = p.customer_id AND b.year_month = year(p.book_month) * 100 + month(p.book_month)
"""


def send_conversion_window(spark: SparkSession, base: str, lo: int = 1, hi: int = 7) -> DataFrame:
    """Full outer match of delivered sends and approved purchases with the
    purchase lo..hi UTC days after the send."""
    sends = _delivered_sends(spark, base).select("customer_id", "send_id", "sent_at", utc_day("sent_at").alias("sday"))
    purch = approved_purchases(read_table(spark, base, "card_auths")).select(
        "customer_id", "transaction_id", "authorised_at", "amount", F.col("day").alias("pday")
    )
    out = forward_window_full_outer(sends, purch, "customer_id", "sday", "pday", "send_id", "transaction_id", lo, hi)
    return out.select("customer_id", "send_id", "transaction_id", "sent_at", "authorised_at", "amount")


SEND_CONVERSION_WINDOW_SQL = with_ctes(LATEST_AUTHS, PURCHASES) + f""",
s AS (SELECT {pad('customer_id')} AS customer_id, send_id, sent_at, {sql_day('sent_at')} AS sday FROM email_sends
      WHERE status = 'delivered' AND customer_id IS NOT NULL)
SELECT coalesce(s.customer_id, p.customer_id) AS customer_id, s.send_id, p.transaction_id, s.sent_at, p.authorised_at, p.amount
FROM s FULL OUTER JOIN purchases p ON p.customer_id = s.customer_id AND p.day - s.sday > 0 AND p.day - s.sday <= 7
"""


def uplift_monthly_flags(spark: SparkSession, base: str, year: int = 2023) -> DataFrame:
    """Customer x month flags: treated (campaign send), converted within 1-7 days
    of such a send, contacted (any send) and uplift = treated * converted."""
    sends = _delivered_sends(spark, base).withColumn("sday", utc_day("sent_at")).where(F.year("sday") == year)
    purch = approved_purchases(read_table(spark, base, "card_auths"))
    months = [_dt.date(year, m, 1) for m in range(1, 13)]
    custs = sends.select("customer_id").unionByName(
        purch.where(F.year("day") == year).select("customer_id")
    ).distinct()
    spine = custs.select("customer_id", F.explode(F.array(*[F.lit(m) for m in months])).alias("month"))
    per_month = sends.groupBy("customer_id", F.trunc("sday", "month").alias("month")).agg(
        F.max(F.when(F.col("campaign_id").isNotNull(), 1).otherwise(0)).alias("treated"),
        F.lit(1).alias("contacted"),
    )
    treated_sends = sends.where(F.col("campaign_id").isNotNull()).select("customer_id", "send_id", "sday")
    pairs = forward_window_pairs(treated_sends, purch.select("customer_id", F.col("day").alias("pday")),
                                 "customer_id", "sday", "pday", 1, 7)
    conv = pairs.select("customer_id", F.trunc("sday", "month").alias("month")).distinct().withColumn("converted", F.lit(1))
    out = spine.join(per_month, ["customer_id", "month"], "left").join(conv, ["customer_id", "month"], "left")
    t = F.coalesce("treated", F.lit(0)).cast("int")
    c = F.coalesce("converted", F.lit(0)).cast("int")
    return out.select("customer_id", "month", t.alias("treated"), c.alias("converted"),
                      F.coalesce("contacted", F.lit(0)).cast("int").alias("contacted"), (t * c).alias("uplift"))


UPLIFT_MONTHLY_FLAGS_SQL = with_ctes(LATEST_AUTHS, PURCHASES) + f""",
s AS (SELECT {pad('customer_id')} AS customer_id, send_id, campaign_id, {sql_day('sent_at')} AS sday FROM email_sends
      WHERE status = 'delivered' AND customer_id IS NOT NULL AND year({sql_day('sent_at')}) = 2023),
c AS (SELECT customer_id FROM s UNION SELECT customer_id FROM purchases WHERE year(day) = 2023),
m AS (SELECT CAST(range AS DATE) AS month FROM range(DATE '2023-01-01', DATE '2024-01-01', INTERVAL 1 MONTH)),
f AS (
  SELECT c.customer_id, m.month,
    CAST(EXISTS (SELECT 1 FROM s WHERE s.customer_id = c.customer_id AND date_trunc('month', s.sday) = m.month AND s.campaign_id IS NOT NULL) AS INTEGER) AS treated,
    CAST(EXISTS (SELECT 1 FROM s JOIN purchases p ON p.customer_id = s.customer_id AND p.day - s.sday BETWEEN 1 AND 7
                 WHERE s.customer_id = c.customer_id AND date_trunc('month', s.sday) = m.month AND s.campaign_id IS NOT NULL) AS INTEGER) AS converted,
    CAST(EXISTS (SELECT 1 FROM s WHERE s.customer_id = c.customer_id AND date_trunc('month', s.sday) = m.month) AS INTEGER) AS contacted
  FROM c CROSS JOIN m
)
SELECT customer_id, month, treated, converted, contacted, treated * converted AS uplift FROM f
"""


def _calendar(spark: SparkSession, base: str) -> DataFrame:
    return purchase_calendar(daily_spend(approved_purchases(read_table(spark, base, "card_auths"))))


def monthly_churn_base(spark: SparkSession, base: str, months: list[str] | None = None) -> DataFrame:
    """Per month: customers active before it, with no purchase in it, an account
    opened before it and at most 30 days past due in its latest book."""
    ms = [_dt.date.fromisoformat(m) for m in months] if months else [_dt.date(2023, k, 1) for k in range(1, 13)]
    cal = _calendar(spark, base)
    per = cal.select("customer_id", "days", F.explode(F.array(*[F.lit(m) for m in ms])).alias("month"))
    m_end = F.last_day("month")
    per = per.select(
        "customer_id", "month",
        last_day_before(F.col("days"), F.col("month")).alias("last_purchase_day"),
        window_totals(F.col("days"), F.col("month"), m_end)["transactions"].alias("tx_in_month"),
        F.col("days")[0]["day"].alias("first_day"),
    ).where(F.col("last_purchase_day").isNotNull() & (F.col("tx_in_month") == 0))
    opened = first_opened(read_table(spark, base, "proposals"))
    books = book_of_month(read_table(spark, base, "monthly_books"), None).select(
        "customer_id", "year_month", "days_past_due"
    )
    j = per.withColumn("year_month", date_to_year_month("month")).join(opened, "customer_id", "inner").where(
        F.col("opened_day") < F.col("month")
    ).join(books, ["customer_id", "year_month"], "left").where(
        F.col("days_past_due").isNull() | (F.col("days_past_due") <= 30)
    )
    return j.select(
        "month", "customer_id", "last_purchase_day",
        (F.months_between(F.col("month"), F.trunc("first_day", "month"))).cast("int").alias("months_since_first_purchase"),
    )


MONTHLY_CHURN_BASE_SQL = with_ctes(LATEST_AUTHS, PURCHASES) + f""",
m AS (SELECT CAST(range AS DATE) AS month FROM range(DATE '2023-01-01', DATE '2024-01-01', INTERVAL 1 MONTH)),
o AS (SELECT {pad('customer_id')} AS customer_id, min({sql_day('account_opened_at')}) AS opened FROM proposals GROUP BY 1),
b AS (SELECT {pad('customer_id')} AS cid, year_month, days_past_due FROM monthly_books
      QUALIFY row_number() OVER (PARTITION BY {pad('customer_id')}, year_month ORDER BY snapshot_date DESC) = 1),
c AS (
  SELECT m.month, p.customer_id, max(p.day) FILTER (WHERE p.day < m.month) AS last_purchase_day,
         count(*) FILTER (WHERE p.day >= m.month AND p.day < m.month + INTERVAL 1 MONTH) AS inside, min(p.day) AS first_day
  FROM m CROSS JOIN purchases p GROUP BY 1, 2
)
SELECT c.month, c.customer_id, c.last_purchase_day,
  CAST((year(c.month) - year(c.first_day)) * 12 + month(c.month) - month(c.first_day) AS INTEGER) AS months_since_first_purchase
FROM c JOIN o ON o.customer_id = c.customer_id
LEFT JOIN b ON b.cid = c.customer_id AND b.year_month = year(c.month) * 100 + month(c.month)
WHERE c.last_purchase_day IS NOT NULL AND c.inside = 0 AND o.opened < c.month AND (b.days_past_due IS NULL OR b.days_past_due <= 30)
"""


def churn_pattern_labels(spark: SparkSession, base: str, m1: str = "2023-10-01") -> DataFrame:
    """Churn pattern over three months from monthly no-purchase flags."""
    first = F.to_date(F.lit(m1))
    cal = _calendar(spark, base).where(last_day_before(F.col("days"), first).isNotNull())
    flags = []
    for k in range(3):
        start = F.add_months(first, k)
        flags.append(F.when(window_totals(F.col("days"), start, F.last_day(start))["transactions"] > 0, 0).otherwise(1).cast("int").alias(f"churn_{k + 1}"))
    f = cal.select("customer_id", *flags)
    c1, c2, c3 = F.col("churn_1"), F.col("churn_2"), F.col("churn_3")
    pattern = (
        F.when((c1 == 1) & (c2 == 1) & (c3 == 1), "churned")
        .when((c1 == 1) & ((c2 == 0) | (c3 == 0)), "returned")
        .when((c1 == 0) & (c2 == 1) & (c3 == 1), "late churn")
        .when((c1 == 0) & ((c2 + c3) == 1), "intermittent")
        .when((c1 == 0) & (c2 == 0) & (c3 == 0), "active")
    )
    return f.withColumn("pattern", pattern)


CHURN_PATTERN_LABELS_SQL = with_ctes(LATEST_AUTHS, PURCHASES) + """,
f AS (
  SELECT customer_id,
    CAST(count(*) FILTER (WHERE day >= DATE '2023-10-01' AND day < DATE '2023-11-01') = 0 AS INTEGER) AS churn_1,
    CAST(count(*) FILTER (WHERE day >= DATE '2023-11-01' AND day < DATE '2023-12-01') = 0 AS INTEGER) AS churn_2,
    CAST(count(*) FILTER (WHERE day >= DATE '2023-12-01' AND day < DATE '2024-01-01') = 0 AS INTEGER) AS churn_3
  FROM purchases GROUP BY customer_id HAVING count(*) FILTER (WHERE day < DATE '2023-10-01') > 0
)
SELECT *, CASE WHEN churn_1 = 1 AND churn_2 = 1 AND churn_3 = 1 THEN 'churned'
  WHEN churn_1 = 1 AND (churn_2 = 0 OR churn_3 = 0) THEN 'returned'
  WHEN churn_1 = 0 AND churn_2 = 1 AND churn_3 = 1 THEN 'late churn'
  WHEN churn_1 = 0 AND churn_2 + churn_3 = 1 THEN 'intermittent'
  WHEN churn_1 = 0 AND churn_2 = 0 AND churn_3 = 0 THEN 'active' END AS pattern
FROM f
"""

AGE_EDGES = [24, 34, 44, 54]
AGE_LABELS = ["<25", "25-34", "35-44", "45-54", "55+"]


def profile_enrichment(spark: SparkSession, base: str, ref_date: str = "2023-12-31") -> DataFrame:
    """Campaign customers with latest proposal profile and 90/360-day purchase features."""
    ref = F.to_date(F.lit(ref_date))
    cust = read_table(spark, base, "campaign_members").select(pad_id("customer_id").alias("customer_id")).distinct()
    lp = latest_proposal_rows(read_table(spark, base, "proposals")).select(
        "customer_id", "proposal_id", "origin", "state", whole_years(F.col("birth_date"), ref).alias("age")
    )
    cal = _calendar(spark, base)
    j = cust.join(lp, "customer_id", "left").join(cal, "customer_id", "left").withColumn(
        "days", F.coalesce("days", empty_days())
    )
    w90 = window_totals(F.col("days"), F.date_sub(ref, 89), ref)
    w360 = window_totals(F.col("days"), F.date_sub(ref, 359), ref)
    last = last_day_before(F.col("days"), F.date_add(ref, 1))
    age_band = (
        F.when(F.col("proposal_id").isNull(), F.lit(None).cast("string"))
        .when(F.col("age").isNull(), "unknown")
        .otherwise(band_right_closed(F.col("age"), AGE_EDGES, AGE_LABELS))
    )
    return j.select(
        "customer_id", "origin", "state",
        age_band.alias("age_band"),
        w90["spend"].alias("spend_90d"), w360["spend"].alias("spend_360d"),
        w90["transactions"].alias("tx_90d"), w360["transactions"].alias("tx_360d"),
        F.datediff(ref, last).alias("recency_days"),
    )


PROFILE_ENRICHMENT_SQL = with_ctes(LATEST_AUTHS, PURCHASES) + f""",
c AS (SELECT DISTINCT {pad('customer_id')} AS customer_id FROM campaign_members),
lp AS (SELECT {pad('customer_id')} AS cid, proposal_id, origin, state, birth_date FROM proposals
       QUALIFY row_number() OVER (PARTITION BY {pad('customer_id')} ORDER BY created_at DESC, proposal_id DESC) = 1),
a AS (SELECT cid, proposal_id, origin, state,
        CASE WHEN birth_date IS NULL OR birth_date < DATE '1901-01-01' THEN NULL ELSE
          year(DATE '2023-12-31') - year(birth_date) - CASE WHEN month(DATE '2023-12-31') < month(birth_date)
          OR (month(DATE '2023-12-31') = month(birth_date) AND day(DATE '2023-12-31') < day(birth_date)) THEN 1 ELSE 0 END END AS age
      FROM lp),
t AS (SELECT customer_id,
        coalesce(sum(amount) FILTER (WHERE day BETWEEN DATE '2023-12-31' - 89 AND DATE '2023-12-31'), 0) AS spend_90d,
        coalesce(sum(amount) FILTER (WHERE day BETWEEN DATE '2023-12-31' - 359 AND DATE '2023-12-31'), 0) AS spend_360d,
        count(*) FILTER (WHERE day BETWEEN DATE '2023-12-31' - 89 AND DATE '2023-12-31') AS tx_90d,
        count(*) FILTER (WHERE day BETWEEN DATE '2023-12-31' - 359 AND DATE '2023-12-31') AS tx_360d,
        CAST(DATE '2023-12-31' - max(day) FILTER (WHERE day <= DATE '2023-12-31') AS INTEGER) AS recency_days
      FROM purchases GROUP BY 1)
SELECT c.customer_id, a.origin, a.state,
  CASE WHEN a.proposal_id IS NULL THEN NULL WHEN a.age IS NULL THEN 'unknown' WHEN a.age <= 24 THEN '<25'
       WHEN a.age <= 34 THEN '25-34' WHEN a.age <= 44 THEN '35-44' WHEN a.age <= 54 THEN '45-54' ELSE '55+' END AS age_band,
  coalesce(t.spend_90d, 0.0) AS spend_90d, coalesce(t.spend_360d, 0.0) AS spend_360d,
  coalesce(t.tx_90d, 0) AS tx_90d, coalesce(t.tx_360d, 0) AS tx_360d, t.recency_days
FROM c LEFT JOIN a ON a.cid = c.customer_id LEFT JOIN t ON t.customer_id = c.customer_id
"""


def customer_feature_base(spark: SparkSession, base: str, ref_date: str = "2023-09-30", out: str | None = None) -> DataFrame:
    """One referral-study feature row per proposal customer, from per-customer
    pre-aggregates joined once each; written as a table and read back."""
    ref = F.to_date(F.lit(ref_date))
    props = read_table(spark, base, "proposals").withColumn("customer_id", pad_id("customer_id"))
    cust = props.groupBy("customer_id").agg(F.max(utc_day("account_opened_at")).alias("opened_day"))
    books = read_table(spark, base, "monthly_books").withColumn("customer_id", pad_id("customer_id"))
    upto = books.where(F.col("snapshot_date") <= ref)
    latest = latest_by(upto.select("customer_id", "snapshot_date", "current_limit", "used_own", "used_market"),
                       ["customer_id"], ["snapshot_date"]).select(
        "customer_id", F.col("current_limit").alias("cur_limit"),
        share_of_wallet(F.col("used_own"), F.col("used_market")).alias("share_of_wallet"),
    )
    first23 = books.where(F.year("snapshot_date") == 2023).groupBy("customer_id").agg(
        F.min_by("current_limit", "snapshot_date").alias("first_limit")
    )
    spend = approved_purchases(read_table(spark, base, "card_auths"),
                               start=_dt.date.fromisoformat(ref_date) - _dt.timedelta(days=89), end=ref_date
                               ).groupBy("customer_id").agg(F.sum("amount").alias("spend_90d"))
    from cardlens.functions.dates import in_utc_days

    rd = _dt.date.fromisoformat(ref_date)
    app = read_table(spark, base, "app_events").where(in_utc_days("event_ts", rd - _dt.timedelta(days=89), rd)).groupBy(
        pad_id("customer_id").alias("customer_id")).agg(F.countDistinct(utc_day("event_ts")).alias("app_days_90d"))
    con = read_table(spark, base, "contacts").where(
        F.col("customer_id").isNotNull() & in_utc_days("opened_at", rd - _dt.timedelta(days=179), rd)
    ).groupBy(pad_id("customer_id").alias("customer_id")).agg(F.count(F.lit(1)).alias("contacts_180d"))
    ref_ = read_table(spark, base, "referrals").where(
        in_utc_days("referred_at", rd + _dt.timedelta(days=1), rd + _dt.timedelta(days=90))
    ).select(pad_id("customer_id").alias("customer_id")).distinct().withColumn("referred", F.lit(1))
    j = cust.join(latest, "customer_id", "left").join(first23, "customer_id", "left").join(spend, "customer_id", "left") \
        .join(app, "customer_id", "left").join(con, "customer_id", "left").join(ref_, "customer_id", "left")
    result = j.select(
        "customer_id",
        F.datediff(ref, "opened_day").alias("tenure_days"),
        (F.col("cur_limit") - F.col("first_limit")).alias("limit_gain"),
        "share_of_wallet",
        F.coalesce("spend_90d", F.lit(0.0)).alias("spend_90d"),
        F.coalesce("app_days_90d", F.lit(0)).cast("bigint").alias("app_days_90d"),
        F.coalesce("contacts_180d", F.lit(0)).cast("bigint").alias("contacts_180d"),
        F.coalesce("referred", F.lit(0)).cast("int").alias("referred"),
    )
    return sinks.write_table(result, out or sinks.default_output(spark, "customer_feature_base"))


CUSTOMER_FEATURE_BASE_SQL = with_ctes(LATEST_AUTHS, PURCHASES) + f""",
c AS (SELECT {pad('customer_id')} AS customer_id, max({sql_day('account_opened_at')}) AS opened FROM proposals GROUP BY 1),
b AS (SELECT {pad('customer_id')} AS cid, * FROM monthly_books),
l AS (SELECT cid, current_limit AS cur, CASE WHEN used_own + coalesce(used_market, 0) = 0 THEN 0.0
             ELSE used_own / (used_own + coalesce(used_market, 0)) END AS sow FROM b WHERE snapshot_date <= DATE '2023-09-30'
      QUALIFY row_number() OVER (PARTITION BY cid ORDER BY snapshot_date DESC) = 1),
f AS (SELECT cid, current_limit AS first_limit FROM b WHERE year(snapshot_date) = 2023
      QUALIFY row_number() OVER (PARTITION BY cid ORDER BY snapshot_date) = 1),
s AS (SELECT customer_id, sum(amount) AS spend FROM purchases WHERE day BETWEEN DATE '2023-09-30' - 89 AND DATE '2023-09-30' GROUP BY 1),
a AS (SELECT {pad('customer_id')} AS cid, count(DISTINCT {sql_day('event_ts')}) AS n FROM app_events
      WHERE {sql_day('event_ts')} BETWEEN DATE '2023-09-30' - 89 AND DATE '2023-09-30' GROUP BY 1),
k AS (SELECT {pad('customer_id')} AS cid, count(*) AS n FROM contacts WHERE customer_id IS NOT NULL
      AND {sql_day('opened_at')} BETWEEN DATE '2023-09-30' - 179 AND DATE '2023-09-30' GROUP BY 1),
r AS (SELECT DISTINCT {pad('customer_id')} AS cid FROM referrals
      WHERE {sql_day('referred_at')} BETWEEN DATE '2023-09-30' + 1 AND DATE '2023-09-30' + 90)
SELECT c.customer_id, CAST(DATE '2023-09-30' - c.opened AS INTEGER) AS tenure_days, l.cur - f.first_limit AS limit_gain,
  l.sow AS share_of_wallet, coalesce(s.spend, 0.0) AS spend_90d, coalesce(a.n, 0) AS app_days_90d,
  coalesce(k.n, 0) AS contacts_180d, CAST(CASE WHEN r.cid IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS referred
FROM c LEFT JOIN l ON l.cid = c.customer_id LEFT JOIN f ON f.cid = c.customer_id LEFT JOIN s ON s.customer_id = c.customer_id
LEFT JOIN a ON a.cid = c.customer_id LEFT JOIN k ON k.cid = c.customer_id LEFT JOIN r ON r.cid = c.customer_id
"""

TENURE_EDGES = [90, 365, 730]
TENURE_LABELS = ["<=90", "91-365", "366-730", ">730"]
SOW_EDGES = [0.25, 0.5, 0.75]
SOW_LABELS = ["a <=25%", "b <=50%", "c <=75%", "d <=100%"]


def rate_by_band(spark: SparkSession, base: str, year_month: int = 202306, ref_date: str = "2023-06-30",
                 label_start: str = "2023-07-01", label_end: str = "2023-09-30") -> DataFrame:
    """Referral rate per band of account tenure and per band of share of wallet."""
    from cardlens.operators.customers import referral_flag

    b = book_of_month(read_table(spark, base, "monthly_books"), year_month)
    opened = first_opened(read_table(spark, base, "proposals"))
    flag = referral_flag(read_table(spark, base, "referrals"), label_start, label_end)
    j = b.join(opened, "customer_id", "left").join(flag, "customer_id", "left")
    tenure = F.datediff(F.to_date(F.lit(ref_date)), "opened_day")
    t_band = F.when(tenure.isNull(), "unknown").otherwise(band_right_closed(tenure, TENURE_EDGES, TENURE_LABELS))
    s_band = band_right_closed(share_of_wallet(F.col("used_own"), F.col("used_market")), SOW_EDGES, SOW_LABELS)
    long = j.select(F.coalesce("label", F.lit(0)).alias("flag"), F.explode(F.array(
        F.struct(F.lit("tenure").alias("band_kind"), t_band.alias("band")),
        F.struct(F.lit("share_of_wallet").alias("band_kind"), s_band.alias("band")),
    )).alias("_b")).select("flag", "_b.*")
    return long.groupBy("band_kind", "band").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("flag").cast("bigint").alias("referrers")
    ).withColumn("rate", F.col("referrers") / F.col("customers"))


def target_profile(spark: SparkSession, base: str) -> DataFrame:
    """Bot resolution profile of chat contacts: feature means by outcome and
    outcome rate by topic and queue."""
    c = read_table(spark, base, "contacts").where(F.col("channel") == "chat")
    means = c.select("bot_resolved", F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).alias("v")) for f in ("wait_seconds", "handle_seconds", "satisfaction")
    ])).alias("_f")).select("bot_resolved", "_f.*").groupBy("feature", "bot_resolved").agg(
        F.avg("v").alias("value"), F.count("v").alias("n")
    ).select(F.lit("mean").alias("kind"), "feature", F.lit(None).cast("string").alias("category"),
             F.col("bot_resolved").cast("int").alias("outcome"), "value", "n")
    rates = c.select("bot_resolved", F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.coalesce(F.col(f), F.lit("null")).alias("category")) for f in ("topic_1", "queue")
    ])).alias("_f")).select("bot_resolved", "_f.*").groupBy("feature", "category").agg(
        F.avg("bot_resolved").alias("value"), F.count(F.lit(1)).alias("n")
    ).select(F.lit("rate").alias("kind"), "feature", "category", F.lit(None).cast("int").alias("outcome"), "value", "n")
    return means.unionByName(rates)


TARGET_PROFILE_SQL = """
WITH c AS (SELECT * FROM contacts WHERE channel = 'chat')
SELECT 'mean' AS kind, 'wait_seconds' AS feature, NULL AS category, bot_resolved AS outcome, avg(wait_seconds) AS value, count(wait_seconds) AS n FROM c GROUP BY bot_resolved
UNION ALL SELECT 'mean', 'handle_seconds', NULL, bot_resolved, avg(handle_seconds), count(handle_seconds) FROM c GROUP BY bot_resolved
UNION ALL SELECT 'mean', 'satisfaction', NULL, bot_resolved, avg(satisfaction), count(satisfaction) FROM c GROUP BY bot_resolved
UNION ALL SELECT 'rate', 'topic_1', coalesce(topic_1, 'null'), NULL, avg(bot_resolved), count(*) FROM c GROUP BY 3
UNION ALL SELECT 'rate', 'queue', coalesce(queue, 'null'), NULL, avg(bot_resolved), count(*) FROM c GROUP BY 3
"""

RATE_BY_BAND_SQL = f"""
WITH b AS (SELECT {pad('customer_id')} AS cid, * FROM monthly_books WHERE year_month = 202306
           QUALIFY row_number() OVER (PARTITION BY {pad('customer_id')} ORDER BY snapshot_date DESC) = 1),
o AS (SELECT {pad('customer_id')} AS cid, min({sql_day('account_opened_at')}) AS opened FROM proposals GROUP BY 1),
r AS (SELECT DISTINCT {pad('customer_id')} AS cid FROM referrals WHERE {sql_day('referred_at')} BETWEEN DATE '2023-07-01' AND DATE '2023-09-30'),
j AS (SELECT CASE WHEN r.cid IS NULL THEN 0 ELSE 1 END AS flag, DATE '2023-06-30' - o.opened AS tenure,
        CASE WHEN used_own + coalesce(used_market, 0) = 0 THEN 0.0 ELSE used_own / (used_own + coalesce(used_market, 0)) END AS sow
      FROM b LEFT JOIN o ON o.cid = b.cid LEFT JOIN r ON r.cid = b.cid),
l AS (
  SELECT flag, 'tenure' AS band_kind, CASE WHEN tenure IS NULL THEN 'unknown' WHEN tenure <= 90 THEN '<=90'
         WHEN tenure <= 365 THEN '91-365' WHEN tenure <= 730 THEN '366-730' ELSE '>730' END AS band FROM j
  UNION ALL
  SELECT flag, 'share_of_wallet', CASE WHEN sow <= 0.25 THEN 'a <=25%' WHEN sow <= 0.5 THEN 'b <=50%'
         WHEN sow <= 0.75 THEN 'c <=75%' ELSE 'd <=100%' END FROM j
)
SELECT band_kind, band, count(*) AS customers, sum(flag) AS referrers, sum(flag) / count(*) AS rate FROM l GROUP BY 1, 2
"""
