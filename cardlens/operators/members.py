"""Campaign membership cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.functions.keys import lower_trim, pad_id, strip_ws

GROUPS = ("target", "control")


def clean_members(members: DataFrame) -> DataFrame:
    """campaign_id, customer_id (zero-padded), group_name (target/control),
    segment (trimmed), score; repeated rows once."""
    return (
        members.select(
            "campaign_id",
            pad_id("customer_id").alias("customer_id"),
            lower_trim("group_name").alias("group_name"),
            strip_ws("segment").alias("segment"),
            "score",
        )
        .where(F.col("group_name").isin(*GROUPS))
        .dropDuplicates(["campaign_id", "customer_id", "group_name", "segment", "score"])
    )


def member_keys(members: DataFrame) -> DataFrame:
    """Distinct (campaign_id, customer_id, group_name) of clean members."""
    return clean_members(members).select("campaign_id", "customer_id", "group_name").distinct()


def latest_segment(members: DataFrame) -> DataFrame:
    """customer_id, segment from the member row of the greatest campaign_id. Customers
    without a segment there are left out; ties go to the alphabetically smallest."""
    m = members.select(
        pad_id("customer_id").alias("customer_id"),
        "campaign_id",
        strip_ws("segment").alias("segment"),
    )
    latest = m.groupBy("customer_id").agg(
        F.min_by("segment", F.struct(-F.col("campaign_id"), F.col("segment").isNull(), "segment")).alias("segment")
    )
    return latest.where(F.col("segment").isNotNull())
