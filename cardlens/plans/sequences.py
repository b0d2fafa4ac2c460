"""Event-sequence jobs: the app events of a customer in the days before each
service contact, their frequencies, n-gram shifts, entropy and frequent
sequential patterns (PrefixSpan)."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.functions.dates import utc_day
from cardlens.functions.keys import lower_trim, pad_id
from cardlens.operators.frames import with_share
from cardlens.operators.timejoins import forward_window_pairs
from cardlens.plans.sqlparts import pad, trim, utc_day as sql_day
from cardlens.sources.tables import read_table

NOISE_EVENTS = ["login", "logout"]


def clean_events(spark: SparkSession, base: str) -> DataFrame:
    """App events once each, names lower-cased and trimmed, nameless rows dropped."""
    ev = read_table(spark, base, "app_events").dropDuplicates()
    return ev.select(pad_id("customer_id").alias("customer_id"), "event_ts",
                     lower_trim("event_name").alias("event_name")).where(F.col("event_name").isNotNull())


def contact_anchors(spark: SparkSession, base: str) -> DataFrame:
    c = read_table(spark, base, "contacts").where(F.col("customer_id").isNotNull())
    return c.select(
        pad_id("customer_id").alias("customer_id"), utc_day("opened_at").alias("contact_day"),
        F.coalesce(lower_trim("topic_1"), F.lit("none")).alias("topic"),
    ).distinct()


def contact_event_sequences(spark: SparkSession, base: str, days: int = 15) -> DataFrame:
    """For each (customer, contact day, topic), the customer's app events of the
    ``days`` days before the contact day, in time order."""
    anchors = contact_anchors(spark, base)
    ev = clean_events(spark, base).withColumn("event_day", utc_day("event_ts"))
    pairs = forward_window_pairs(anchors, ev, "customer_id", "contact_day", "event_day", -days, -1)
    seq = pairs.groupBy("customer_id", "contact_day", "topic").agg(
        F.array_sort(F.collect_list(F.struct("event_ts", "event_name"))).alias("_e")
    )
    return seq.select("customer_id", "contact_day", "topic",
                      F.transform("_e", lambda x: x["event_name"]).alias("sequence"),
                      F.size("_e").cast("int").alias("length"))


def collapse_and_drop(seq: F.Column, drop: list[str] = NOISE_EVENTS) -> F.Column:
    """Consecutive repeats collapsed to one, then the ``drop`` names removed."""
    collapsed = F.filter(seq, lambda x, i: (i == 0) | (x != F.element_at(seq, i)))
    noise = F.array(*[F.lit(d) for d in drop])
    return F.filter(collapsed, lambda x: ~F.array_contains(noise, x))


def collapsed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Event sequences before contacts with ``seq``: repeats collapsed, logins and logouts left out; empty ones dropped."""
    s = contact_event_sequences(spark, base)
    return s.withColumn("seq", collapse_and_drop(F.col("sequence"))).where(F.size("seq") > 0)


def sequence_frequency(spark: SparkSession, base: str) -> DataFrame:
    """Anchors per topic, contact month and collapsed sequence text."""
    s = collapsed_sequences(spark, base)
    return s.groupBy("topic", F.trunc("contact_day", "month").alias("month"),
                     F.array_join("seq", " | ").alias("sequence")).agg(F.count(F.lit(1)).alias("anchors"))


def sequence_ngrams_before_after(spark: SparkSession, base: str, change: str = "2023-01-01", n: int = 2) -> DataFrame:
    """Shares of event n-grams in sequences before versus after a change date."""
    s = collapsed_sequences(spark, base).withColumn(
        "period", F.when(F.col("contact_day") < F.to_date(F.lit(change)), "before").otherwise("after")
    )
    size = F.size("seq")
    idx = F.when(size >= n, F.sequence(F.lit(0), size - n)).otherwise(F.array().cast("array<int>"))
    grams = s.select("period", F.explode(F.transform(idx, lambda i: F.array_join(F.slice("seq", i + 1, n), " | "))).alias("ngram"))
    counts = grams.groupBy("period", "ngram").agg(F.count(F.lit(1)).alias("c"))
    shares = with_share(counts, "c", "s", ["period"])
    wide = shares.groupBy("ngram").agg(
        F.sum(F.when(F.col("period") == "before", F.col("c")).otherwise(0)).cast("bigint").alias("count_before"),
        F.sum(F.when(F.col("period") == "after", F.col("c")).otherwise(0)).cast("bigint").alias("count_after"),
        F.sum(F.when(F.col("period") == "before", F.col("s")).otherwise(0.0)).alias("share_before"),
        F.sum(F.when(F.col("period") == "after", F.col("s")).otherwise(0.0)).alias("share_after"),
    )
    return wide.withColumn("diff", F.col("share_after") - F.col("share_before"))


def sequence_entropy(spark: SparkSession, base: str) -> DataFrame:
    """Shannon entropy (bits) of each customer's event names."""
    ev = clean_events(spark, base)
    per = ev.groupBy("customer_id", "event_name").agg(F.count(F.lit(1)).alias("c"))
    tot = per.groupBy("customer_id").agg(F.sum("c").alias("events"))
    j = per.join(tot, "customer_id").withColumn("p", F.col("c") / F.col("events"))
    return j.groupBy("customer_id", "events").agg(
        (-F.sum(F.col("p") * F.log2("p")) + F.lit(0.0)).alias("entropy")
    ).select("customer_id", F.col("events").cast("bigint"), F.abs("entropy").alias("entropy"))


def frequent_event_patterns(spark: SparkSession, base: str, min_support: float = 0.05, max_length: int = 5) -> DataFrame:
    """Frequent (not necessarily adjacent) ordered event patterns with PrefixSpan."""
    s = collapsed_sequences(spark, base).select(F.transform("seq", lambda x: F.array(x)).alias("sequence"))
    total = s.count()
    ps = PrefixSpan(minSupport=min_support, maxPatternLength=max_length, sequenceCol="sequence")
    pats = ps.findFrequentSequentialPatterns(s)
    return pats.select(
        F.array_join(F.transform("sequence", lambda x: x[0]), " | ").alias("pattern"),
        F.col("freq").alias("sequences"),
        (F.col("freq") / F.lit(total)).alias("support"),
    )


_EVENTS = f"""ev AS (
  SELECT DISTINCT {pad('customer_id')} AS customer_id, event_ts, lower({trim('event_name')}) AS event_name
  FROM (SELECT DISTINCT * FROM app_events) WHERE event_name IS NOT NULL
)"""
_ANCHORS = f"""an AS (
  SELECT DISTINCT {pad('customer_id')} AS customer_id, {sql_day('opened_at')} AS contact_day,
         coalesce(lower({trim('topic_1')}), 'none') AS topic FROM contacts WHERE customer_id IS NOT NULL
)"""
_SEQ = f"""sq AS (
  SELECT a.customer_id, a.contact_day, a.topic, list(e.event_name ORDER BY e.event_ts, e.event_name) AS sequence,
         CAST(count(*) AS INTEGER) AS length
  FROM an a JOIN (SELECT *, {sql_day('event_ts')} AS eday FROM (SELECT customer_id, event_ts, event_name FROM ev)) e
    ON e.customer_id = a.customer_id AND e.eday >= a.contact_day - 15 AND e.eday < a.contact_day
  GROUP BY 1, 2, 3
)"""

CONTACT_EVENT_SEQUENCES_SQL = f"WITH {_EVENTS},\n{_ANCHORS},\n{_SEQ}\nSELECT * FROM sq"

_COLLAPSED = """cs AS (
  SELECT *, list_filter(list_filter(sequence, lambda x, i: i = 1 OR x <> sequence[i - 1]),
                        lambda x: x NOT IN ('login', 'logout')) AS seq FROM sq
)"""

SEQUENCE_FREQUENCY_SQL = f"""WITH {_EVENTS},\n{_ANCHORS},\n{_SEQ},\n{_COLLAPSED}
SELECT topic, CAST(date_trunc('month', contact_day) AS DATE) AS month, array_to_string(seq, ' | ') AS sequence, count(*) AS anchors
FROM cs WHERE len(seq) > 0 GROUP BY 1, 2, 3
"""

SEQUENCE_ENTROPY_SQL = f"""WITH ev AS (
  SELECT {pad('customer_id')} AS customer_id, lower({trim('event_name')}) AS event_name
  FROM (SELECT DISTINCT * FROM app_events) WHERE event_name IS NOT NULL
),
c AS (SELECT customer_id, event_name, count(*) AS c FROM ev GROUP BY 1, 2),
t AS (SELECT customer_id, sum(c) AS events FROM c GROUP BY 1)
SELECT customer_id, CAST(events AS BIGINT) AS events, abs(-sum(c / events * log2(c / events))) AS entropy
FROM c JOIN t USING (customer_id) GROUP BY customer_id, events
"""
