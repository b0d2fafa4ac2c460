"""Customer-level building blocks: latest proposal, books snapshots, ages."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.functions.dates import utc_day
from cardlens.functions.keys import lower_trim, pad_id, upper_trim
from cardlens.operators.frames import latest_by

GENDER_LABELS = {"F": "female", "M": "male"}
# Marital status codes and their labels.
MARITAL_LABELS = {"S": "single", "C": "married", "D": "divorced", "V": "widowed", "U": "stable union"}
EARLIEST_BIRTH = _dt.date(1901, 1, 1)


def decode(col: Column, mapping: dict[str, str], default: str = "unknown") -> Column:
    expr = None
    for code, label in mapping.items():
        expr = (F.when(col == code, label) if expr is None else expr.when(col == code, label))
    return expr.otherwise(default)


def latest_proposal_rows(proposals: DataFrame) -> DataFrame:
    """Latest proposal per zero-padded customer (greatest created_at, then proposal_id)."""
    p = proposals.withColumn("customer_id", pad_id("customer_id"))
    return latest_by(p, ["customer_id"], ["created_at", "proposal_id"])


def proposal_profile(proposals: DataFrame, *fields: str) -> DataFrame:
    """Gender, marital status and state of each customer's latest proposal, decoded, and ``fields`` of it in lower case."""
    return latest_proposal_rows(proposals).select(
        "customer_id", decode(upper_trim("gender"), GENDER_LABELS).alias("gender"),
        decode(upper_trim("marital_status"), MARITAL_LABELS).alias("marital_status"), upper_trim("state").alias("state"),
        *[lower_trim(c).alias(c) for c in fields])


def whole_years(birth: Column, on: Column) -> Column:
    """Completed years from ``birth`` to ``on``; null for missing or placeholder births."""
    before_birthday = (F.month(on) < F.month(birth)) | (
        (F.month(on) == F.month(birth)) & (F.dayofmonth(on) < F.dayofmonth(birth))
    )
    years = F.year(on) - F.year(birth) - F.when(before_birthday, 1).otherwise(0)
    return F.when(birth.isNotNull() & (birth >= F.lit(EARLIEST_BIRTH)), years.cast("int"))


def first_opened(proposals: DataFrame) -> DataFrame:
    """customer_id, opened_day = earliest UTC day of account_opened_at (null if never)."""
    return proposals.groupBy(pad_id("customer_id").alias("customer_id")).agg(
        F.min(utc_day("account_opened_at")).alias("opened_day")
    )


def book_of_month(books: DataFrame, year_month: int | None = None, pad: bool = True) -> DataFrame:
    """One books row per customer and year_month: the greatest snapshot_date."""
    b = books
    if year_month is not None:
        b = b.where(F.col("year_month") == year_month)
    if pad:
        b = b.withColumn("customer_id", pad_id("customer_id"))
    return latest_by(b, ["customer_id", "year_month"], ["snapshot_date"])


def share_of_wallet(own: Column, market: Column) -> Column:
    den = own + F.coalesce(market, F.lit(0.0))
    return F.when(den == 0, F.lit(0.0)).otherwise(own / den)


def referral_flag(referrals: DataFrame, start: str, end: str) -> DataFrame:
    """customer_id of referrers with a referral on a UTC day in [start, end]."""
    d = utc_day("referred_at")
    return referrals.where((d >= F.lit(start).cast("date")) & (d <= F.lit(end).cast("date"))).select(
        pad_id("customer_id").alias("customer_id")
    ).distinct().withColumn("label", F.lit(1))


def state_key(col: Column) -> Column:
    return upper_trim(col)
