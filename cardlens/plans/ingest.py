"""Ingest and export jobs: validated, de-duplicated, partitioned tables with a
quarantine of bad rows; long feature exports and per-account JSON documents.

Each job writes its outputs (overwrite) under ``out`` (default: a folder named
after the job in ``<spark.checkpoint.dir>/tables``) and returns the written
table read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.functions.dates import utc_day, utc_month
from cardlens.functions.keys import collapse_ws, lower_trim, pad_id, strip_ws
from cardlens.operators.customers import book_of_month
from cardlens.operators.purchases import latest_version
from cardlens.sources import sinks
from cardlens.sources.tables import read_table


def _out(spark: SparkSession, out: str | None, name: str) -> str:
    return out or sinks.default_output(spark, name)


def validate_auths(raw: DataFrame) -> DataFrame:
    """Add ``reason``: the first failed rule, null for a good row."""
    cid = strip_ws("customer_id")
    return raw.withColumn(
        "reason",
        F.when(cid.isNull() | ~cid.rlike(r"^[0-9]{1,11}$"), "bad customer_id")
        .when(F.col("authorised_at").isNull(), "missing authorised_at")
        .when(F.col("amount").isNull() | F.isnan("amount"), "missing amount")
        .when(~F.coalesce(F.col("source").isin("credit", "prepaid"), F.lit(False)), "unknown source"),
    )


def clean_auths(good: DataFrame) -> DataFrame:
    latest = latest_version(good.drop("reason"))
    return latest.select(
        "transaction_id", pad_id("customer_id").alias("customer_id"), "account_id", "source", "authorised_at",
        "loaded_at", "amount", "available_limit", lower_trim("category").alias("category"),
        collapse_ws("merchant").alias("merchant"), "merchant_city", "is_withdrawal", "is_cancelled", "is_topup",
        "txn_type", lower_trim("status").alias("status"), "return_code", "brand",
        utc_month("authorised_at").alias("month"),
    )


def ingest_card_auths(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Validate raw authorisations, quarantine bad rows with a reason, keep the
    latest version of each transaction and write it partitioned by month."""
    root = _out(spark, out, "ingest_card_auths")
    checked = validate_auths(read_table(spark, base, "card_auths"))
    sinks.write_table(checked.where(F.col("reason").isNotNull()), os.path.join(root, "quarantine"))
    clean = clean_auths(checked.where(F.col("reason").isNull()))
    return sinks.write_table(clean, os.path.join(root, "clean"), partition_by=["month"])


def app_events_ingest(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Normalise event names, quarantine nameless rows, drop repeats and write
    the log partitioned by UTC event day."""
    root = _out(spark, out, "app_events_ingest")
    ev = read_table(spark, base, "app_events").select(
        pad_id("customer_id").alias("customer_id"), "event_ts", lower_trim("event_name").alias("event_name"),
        "session_id", "platform",
    )
    bad = ev.where(F.col("event_name").isNull() | (F.col("event_name") == ""))
    sinks.write_table(bad.withColumn("reason", F.lit("missing event_name")), os.path.join(root, "quarantine"))
    good = ev.where(F.col("event_name").isNotNull() & (F.col("event_name") != "")).dropDuplicates() \
        .withColumn("event_day", utc_day("event_ts"))
    return sinks.write_table(good, os.path.join(root, "events"), partition_by=["event_day"])


# Exported book features with their descriptions and time-to-live in days.
EXPORT_FEATURES = [
    ("current_limit", "credit limit", 90),
    ("used_own", "own usage", 90),
    ("utilisation", "limit utilisation", 90),
    ("days_past_due", "days past due", 30),
]


def number_text(c: F.Column) -> F.Column:
    """Plain decimal text with all digits ('.' point, no exponent); empty when null or NaN."""
    d = c.cast("double")
    text = F.regexp_replace(d.cast("string"), r"\.0(?=E|$)", "")
    parts = [F.regexp_extract(text, r"^(-?)(\d)\.?(\d*)E(-?\d+)$", k) for k in range(1, 5)]
    sign, first, rest = parts[:3]
    exponent = F.coalesce(parts[3].try_cast("int"), F.lit(0))
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), first, rest)
    padded = F.concat(rest, F.repeat(F.lit("0"), exponent - F.length(rest)))
    large = F.concat(sign, first, F.regexp_replace(F.concat(F.substr(padded, F.lit(1), exponent), F.lit("."), F.substr(padded, exponent + 1)), r"\.$", ""))
    plain = F.when(~text.contains("E"), text).when(exponent < 0, small).otherwise(large)
    return F.when(d.isNull() | F.isnan(d), F.lit("")).otherwise(plain)


def export_book_features_long(spark: SparkSession, base: str, year_month: int = 202312, out: str | None = None) -> DataFrame:
    """Latest book features per customer as long rows, written as one headed ';' file."""
    b = book_of_month(read_table(spark, base, "monthly_books"), year_month, pad=False)
    items = [
        F.struct(F.lit(n).alias("feature"), number_text(F.col(n)).alias("value"), F.lit(d).alias("description"),
                 F.lit(t).alias("ttl_days"))
        for n, d, t in EXPORT_FEATURES
    ]
    long = b.select("customer_id", F.col("snapshot_date").alias("updated"), F.explode(F.array(*items)).alias("_f")).select(
        "customer_id", "_f.feature", "_f.value", "_f.description", "updated", F.col("_f.ttl_days").cast("int").alias("ttl_days")
    )
    path = _out(spark, out, "export_book_features_long")
    sinks.write_delimited(long, path, sep=";", single_file=True)
    return spark.read.option("header", True).option("sep", ";").schema(long.schema).csv(path).select(
        "customer_id", "feature", F.coalesce("value", F.lit("")).alias("value"), "description", "updated", "ttl_days"
    )


def customer_score_documents(spark: SparkSession, base: str, latest_model: str = "behaviour_v2",
                             out: str | None = None) -> DataFrame:
    """One JSON document per account: its monthly score records in month order
    and a time-to-live that depends on the latest model."""
    s = read_table(spark, base, "score_history").dropDuplicates()
    docs = s.groupBy("account_id").agg(
        F.array_sort(F.collect_list(F.struct("score_month", "model_name", "score"))).alias("records")
    ).withColumn(
        "ttl_days", F.when(F.element_at("records", -1)["model_name"] == latest_model, 30).otherwise(90).cast("int")
    ).withColumn("document", F.to_json(F.struct("account_id", "records", "ttl_days"), {"ignoreNullFields": "false"}))
    path = _out(spark, out, "customer_score_documents")
    sinks.write_text(docs.select("document"), path)
    return docs
