"""Merchant name jobs: normalisation, fuzzy pairs, canonical names, spend.

Fuzzy pairs are exact: all names meet, and only pairs that share too few
characters to reach the similarity threshold are left out before the comparison
(see :func:`cardlens.functions.similarity.similar_names`).
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.functions.keys import fold_accents, strip_ws
from cardlens.functions.similarity import similar_names
from cardlens.operators.purchases import approved_purchases
from cardlens.session import checkpoint_dir
from cardlens.sources.tables import read_table

BLOCK_NAMES, LEAST_BLOCKS = 2_000, 8
PREFIX = r"^([A-Z]+) ?\*"


def normalise_name(raw: F.Column, city: F.Column) -> tuple[F.Column, F.Column]:
    """(norm, processor) of a raw merchant name given its city."""
    up = F.regexp_replace(fold_accents(F.upper(strip_ws(raw))), r"\s+", " ")
    processor = F.regexp_extract(up, PREFIX, 1)
    t = F.regexp_replace(up, PREFIX, "")
    t = F.regexp_replace(t, r"[^A-Z0-9\s]", " ")
    t = F.regexp_replace(t, r"\bLTDA\b", " ")
    t = F.trim(F.regexp_replace(t, r"\s+", " "))
    c = F.trim(F.regexp_replace(F.regexp_replace(fold_accents(F.upper(city)), r"[^A-Z0-9\s]", " "), r"\s+", " "))
    first = F.regexp_extract(t, r"^(\S+)", 1)
    rest = F.substr(t, F.length(first) + 1)
    pat = F.concat(F.lit(r"(?<![A-Z0-9])\Q"), c, F.lit(r"\E(?![A-Z0-9])"))
    letters = F.length(F.regexp_replace(c, r"[^A-Z]", ""))
    rest2 = F.when(c.isNotNull() & (letters > 3), F.regexp_replace(rest, pat, " ")).otherwise(rest)
    norm = F.trim(F.regexp_replace(F.concat(first, rest2), r"\s+", " "))
    return norm, F.when(processor != "", processor)


def merchant_name_normalise(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct raw merchant with its most frequent city and normalised name."""
    a = read_table(spark, base, "card_auths").where(F.col("merchant").isNotNull())
    cities = a.groupBy("merchant", "merchant_city").agg(F.count(F.lit(1)).alias("n"))
    top = cities.groupBy("merchant").agg(
        F.min_by("merchant_city", F.struct(F.col("merchant_city").isNull(), -F.col("n"), F.col("merchant_city"))).alias("merchant_city")
    )
    norm, proc = normalise_name(F.col("merchant"), F.col("merchant_city"))
    return top.select("merchant", "merchant_city", norm.alias("norm"), proc.alias("processor"))


def fuzzy_pairs(names: DataFrame, threshold: float = 0.85) -> DataFrame:
    """All unordered pairs (name_a < name_b) of distinct names with Jaro >= threshold.

    The names are dealt into blocks, and every two blocks meet in one group, so no group outgrows two blocks."""
    checkpoint_dir(names.sparkSession)
    n = names.select(F.col("norm").alias("name")).where(F.col("name").isNotNull() & (F.col("name") != "")).distinct().checkpoint()
    blocks = max(LEAST_BLOCKS, math.ceil(n.count() / BLOCK_NAMES))

    def compare(group: tuple[int, int], met: pd.DataFrame) -> pd.DataFrame:
        left, right = (met.loc[met["block"] == block, "name"].tolist() for block in group)
        found = [(min(a, b), max(a, b), sim) for a, b, sim in similar_names(left, right, threshold) if group[0] != group[1] or a < b]
        return pd.DataFrame(found, columns=["name_a", "name_b", "sim"])

    dealt = n.withColumn("block", F.pmod(F.xxhash64("name"), F.lit(blocks)).cast("int"))
    meets = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    groups = meets.groupBy(F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    return groups.applyInPandas(compare, "name_a string, name_b string, sim double")


def merchant_fuzzy_pairs(spark: SparkSession, base: str, threshold: float = 0.85) -> DataFrame:
    """Pairs of distinct normalised merchant names with Jaro similarity >= threshold."""
    return fuzzy_pairs(merchant_name_normalise(spark, base), threshold)


def canonical_map(pairs: DataFrame, strict_sim: float = 0.98, min_letters: int = 4) -> DataFrame:
    """name -> canonical from fuzzy pairs: the shorter name (then alphabetically
    smaller) is proposed for the other; below ``strict_sim`` it must be a
    substring; canonicals need ``min_letters`` letters; shortest canonical, then
    highest similarity, then alphabetical wins."""
    la, lb = F.length("name_a"), F.length("name_b")
    a_is_canon = (la < lb) | ((la == lb) & (F.col("name_a") < F.col("name_b")))
    prop = pairs.select(
        F.when(a_is_canon, F.col("name_b")).otherwise(F.col("name_a")).alias("name"),
        F.when(a_is_canon, F.col("name_a")).otherwise(F.col("name_b")).alias("canonical"),
        "sim",
    )
    prop = prop.where(
        ((F.col("sim") >= strict_sim) | F.col("name").contains(F.col("canonical")))
        & (F.length(F.regexp_replace("canonical", r"[^A-Z]", "")) >= min_letters)
    )
    return prop.groupBy("name").agg(
        F.min_by("canonical", F.struct(F.length("canonical"), -F.col("sim"), F.col("canonical"))).alias("canonical")
    )


def merchant_canonical_map(spark: SparkSession, base: str, threshold: float = 0.85) -> DataFrame:
    """Each raw merchant with its normalised and canonical name (map applied twice)."""
    names = merchant_name_normalise(spark, base)
    m = canonical_map(fuzzy_pairs(names, threshold)).checkpoint()  # read twice
    first = names.join(m.withColumnRenamed("name", "norm").withColumnRenamed("canonical", "c1"), "norm", "left") \
        .withColumn("c1", F.coalesce("c1", "norm"))
    second = first.join(m.withColumnRenamed("name", "c1").withColumnRenamed("canonical", "c2"), "c1", "left")
    return second.select("merchant", "norm", F.coalesce("c2", "c1").alias("canonical"))


def merchant_spend_by_canonical(spark: SparkSession, base: str) -> DataFrame:
    """Approved spend, transactions and customers per canonical merchant."""
    p = approved_purchases(read_table(spark, base, "card_auths"), extra=["merchant"]).where(F.col("merchant").isNotNull())
    bought = p.groupBy("merchant", "customer_id").agg(F.sum("amount").alias("spend"), F.count(F.lit(1)).alias("transactions"))
    return bought.join(merchant_canonical_map(spark, base), "merchant").groupBy("canonical").agg(
        F.sum("spend").alias("spend"), F.sum("transactions").cast("bigint").alias("transactions"),
        F.countDistinct("customer_id").alias("customers"))
