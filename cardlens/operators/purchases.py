"""Authorisations to purchases.

The raw extract re-sends a transaction when its status is corrected, so every
purchase measure starts from the latest version of each ``transaction_id``.
The latest version is picked with an aggregate (``max_by``) rather than a window,
so repeats are combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.functions.dates import in_utc_days, utc_day
from cardlens.functions.keys import lower_trim, pad_id

PURCHASE_COLUMNS = [
    "transaction_id", "customer_id", "account_id", "source", "authorised_at", "loaded_at",
    "amount", "category", "merchant", "merchant_city", "is_withdrawal", "is_cancelled",
    "is_topup", "txn_type", "status",
]


def latest_version(df: DataFrame, key: str = "transaction_id", order: str = "loaded_at") -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` value.

    Rows that tie on (key, order) must be copies, which the extract promises.
    """
    cols = [c for c in df.columns]
    packed = F.struct(*[F.col(c) for c in cols])
    return (
        df.groupBy(key)
        .agg(F.max_by(packed, F.struct(order)).alias("_row"))
        .select("_row.*")
    )


def is_approved_purchase() -> F.Column:
    """Approved purchase rule on the latest version of a transaction."""
    credit_ok = (
        (F.col("source") == "credit")
        & (F.col("is_withdrawal") == F.lit(False))
        & (F.col("is_cancelled") == F.lit(False))
        & (F.col("is_topup") == F.lit(False))
    )
    prepaid_ok = (F.col("source") == "prepaid") & (F.col("txn_type") == "purchase")
    return (
        (lower_trim("status") == "approved")
        & F.col("amount").isNotNull()
        & (F.col("amount") > 0)
        & F.coalesce(credit_ok | prepaid_ok, F.lit(False))
    )


def approved_purchases(card_auths: DataFrame, extra: list[str] | None = None,
                       start=None, end=None) -> DataFrame:
    """Approved purchases, one row per transaction: transaction_id, customer_id
    (zero-padded), authorised_at, day (UTC), amount and any ``extra`` columns.

    ``start``/``end`` restrict to UTC days after the latest version is chosen.
    """
    extra = [c for c in extra or [] if c not in ("transaction_id", "customer_id", "authorised_at", "amount")]
    purchase = F.struct("customer_id", "authorised_at", "amount", *extra)
    # Approval is decided row by row before the shuffle: a version that is no purchase travels without its columns.
    versions = card_auths.select(
        "transaction_id", "loaded_at", F.when(is_approved_purchase(), purchase).alias("purchase"))
    newest = F.max_by("purchase", F.struct("loaded_at")).alias("purchase")
    latest = versions.groupBy("transaction_id").agg(newest).where(F.col("purchase").isNotNull()).select(
        "transaction_id", "purchase.*")
    if start is not None and end is not None:
        latest = latest.where(in_utc_days("authorised_at", start, end))
    return latest.select(
        "transaction_id",
        pad_id("customer_id").alias("customer_id"),
        "authorised_at",
        utc_day("authorised_at").alias("day"),
        "amount",
        *extra,
    )


def daily_spend(purchases: DataFrame) -> DataFrame:
    """Stage two of the spend aggregate: spend and transactions per customer and day.

    Each transaction has one row and one day, so a row count is the distinct
    transaction count; the aggregate combines map-side, which keeps a customer
    holding a large share of rows from landing whole in one shuffle task.
    """
    return purchases.groupBy("customer_id", "day").agg(
        F.sum("amount").alias("spend"),
        F.count(F.lit(1)).alias("transactions"),
    )


def purchase_calendar(daily: DataFrame) -> DataFrame:
    """Per customer, the sorted array of (day, spend, transactions).

    The array holds at most one entry per calendar day, so its size is bounded
    by the length of the history, not by the number of transactions. Window
    measures around any date (campaign windows, pre-periods, recency) then come
    from one equi-join on customer_id plus higher-order functions, with no range
    join and no fan-out over days.
    """
    return daily.groupBy("customer_id").agg(
        F.array_sort(F.collect_list(F.struct("day", "spend", "transactions"))).alias("days")
    )


def window_totals(days: F.Column, start: F.Column, end: F.Column) -> F.Column:
    """struct(spend, transactions) of calendar entries with start <= day <= end."""
    inside = F.filter(days, lambda x: (x["day"] >= start) & (x["day"] <= end))
    zero = F.struct(F.lit(0.0).alias("spend"), F.lit(0).cast("bigint").alias("transactions"))
    return F.aggregate(
        inside,
        zero,
        lambda acc, x: F.struct(
            (acc["spend"] + x["spend"]).alias("spend"),
            (acc["transactions"] + x["transactions"]).alias("transactions"),
        ),
    )


def last_day_before(days: F.Column, before: F.Column) -> F.Column:
    """Latest calendar day strictly before ``before`` (null when none)."""
    prior = F.filter(days, lambda x: x["day"] < before)
    return F.array_max(F.transform(prior, lambda x: x["day"]))
