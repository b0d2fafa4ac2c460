"""Sampling jobs: stratified, simple, sized by a margin of error, weighted by
cohort, with replacement, train/test split and minority oversampling."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.functions.dates import utc_day, utc_month
from cardlens.functions.dist import normal_quantile
from cardlens.functions.keys import pad_id
from cardlens.operators.customers import book_of_month
from cardlens.operators.frames import with_scalars
from cardlens.operators.ranking import row_number_within
from cardlens.operators.sampling import draw_with_replacement, hash_unit, sample_n_per_group
from cardlens.plans.scores import referral_population
from cardlens.sources.tables import read_table


def stratified_sample(spark: SparkSession, base: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """At most n customers per referral-flag stratum (1, 0 and unknown)."""
    books = book_of_month(read_table(spark, base, "monthly_books"), 202306).select("customer_id")
    refs = read_table(spark, base, "referrals").select(pad_id("customer_id").alias("customer_id"), utc_day("referred_at").alias("d"))
    per = refs.groupBy("customer_id").agg(
        F.max(F.when((F.col("d") >= F.lit("2023-07-01").cast("date")) & (F.col("d") <= F.lit("2023-09-30").cast("date")), 1).otherwise(0)).alias("inside")
    )
    pop = books.join(per, "customer_id", "left").select(
        "customer_id",
        F.when(F.col("inside").isNull(), 0).when(F.col("inside") == 1, 1).otherwise(F.lit(None)).cast("int").alias("flag"),
    )
    return sample_n_per_group(pop.withColumn("_stratum", F.coalesce(F.col("flag"), F.lit(-1))), ["_stratum"], ["customer_id"], n, seed) \
        .select("customer_id", "flag")


def simple_random_sample(spark: SparkSession, base: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """min(n, rows) chat messages chosen uniformly without replacement."""
    m = read_table(spark, base, "chat_messages")
    return sample_n_per_group(m, [], ["message_id"], n, seed).select("message_id", "issue_id", "sent_at", "sender", "text")


def finite_sample_size(population: int, margin: float = 0.005, confidence: float = 0.99, sigma: float = 0.5) -> int:
    z = normal_quantile(1 - (1 - confidence) / 2)
    n0 = z * z * sigma * sigma / (margin * margin)
    return int(math.ceil(n0 / (1 + (n0 - 1) / population))) if population > 0 else 0


def sample_size_then_sample(spark: SparkSession, base: str, margin: float = 0.005, confidence: float = 0.99,
                            sigma: float = 0.5, seed: int = 42) -> DataFrame:
    """Finite-population sample size for the margin and confidence, then that
    many chat contacts drawn uniformly."""
    chats = read_table(spark, base, "contacts").where(F.col("channel") == "chat").select("issue_id")
    big_n = chats.count()
    n = finite_sample_size(big_n, margin, confidence, sigma)
    return sample_n_per_group(chats, [], ["issue_id"], n, seed).select(
        "issue_id", F.lit(big_n).cast("bigint").alias("population"), F.lit(n).cast("bigint").alias("sample_size")
    )


def cohort_weighted_sample(spark: SparkSession, base: str, weights: dict[str, float] | None = None,
                           total: int | None = None, seed: int = 42) -> DataFrame:
    """Proposals sampled so each monthly cohort gets floor(weight share * N), capped at its size."""
    p = read_table(spark, base, "proposals").select("proposal_id", utc_month("created_at").alias("cohort"))
    sizes = p.groupBy("cohort").agg(F.count(F.lit(1)).alias("size"))
    if weights:
        w = spark.createDataFrame([(k, float(v)) for k, v in weights.items()], "cohort string, w double") \
            .select(F.to_date("cohort").alias("cohort"), "w")
        sizes = sizes.join(F.broadcast(w), "cohort", "left").fillna(0.0, ["w"])
    else:
        sizes = sizes.withColumn("w", F.lit(1.0))
    tot = p.agg(F.count(F.lit(1)).alias("_rows"))
    sw = sizes.agg(F.sum("w").alias("_sw"))
    big_n = F.lit(total) if total is not None else F.floor(F.col("_rows") * 0.1)
    quota = with_scalars(with_scalars(sizes, tot), sw).select(
        "cohort", F.least(F.col("size"), F.floor(F.col("w") / F.col("_sw") * big_n)).cast("bigint").alias("quota")
    )
    rows = p.join(quota, "cohort")
    return sample_n_per_group(rows, ["cohort"], ["proposal_id"], F.col("quota"), seed).select("proposal_id", "cohort")


def entity_sample_with_replacement(spark: SparkSession, base: str, k: int = 100, seed: int = 42) -> DataFrame:
    """k customer ids drawn with replacement; every row of each drawn customer
    once, with the number of times it was drawn."""
    a = read_table(spark, base, "card_auths")
    drawn = draw_with_replacement(a, "customer_id", k, seed)
    return a.join(drawn, "customer_id").select("transaction_id", "customer_id", "loaded_at", "amount", "draws")


def train_test_split(spark: SparkSession, base: str, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Each distinct books customer in 'train' or 'test' by a seeded hash."""
    c = read_table(spark, base, "monthly_books").select("customer_id").distinct()
    return c.select("customer_id", F.when(hash_unit(seed, "customer_id") < test_share, "test").otherwise("train").alias("split"))


def oversample_minority(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    """All majority rows once plus minority rows repeated (each at least once)
    until both classes have the majority count."""
    pop = referral_population(spark, base).select("customer_id", "label")
    counts = pop.groupBy("label").agg(F.count(F.lit(1)).alias("c"))
    stats = counts.agg(F.max_by("label", F.struct("c", "label")).alias("major"), F.max("c").alias("nmax"),
                       F.min("c").alias("nmin"), F.count(F.lit(1)).alias("classes"))
    j = with_scalars(pop, stats)
    major = j.where((F.col("label") == F.col("major")) | (F.col("classes") < 2)).select("customer_id", "label")
    minor = j.where((F.col("label") != F.col("major")) & (F.col("classes") == 2))
    ranked = row_number_within(minor.withColumn("_u", hash_unit(seed, "customer_id")), [], ["_u", "customer_id"], out="_pos")
    # Copy c of minority row at position p (1..nmin) exists for slots p + c*nmin <= nmax:
    # every row once, the first (nmax mod nmin) rows once more than the rest.
    copies = F.floor((F.col("nmax") - F.col("_pos")) / F.col("nmin")) + 1
    extra = ranked.select("customer_id", "label", F.explode(F.sequence(F.lit(1), copies.cast("int"))).alias("_c"))
    return major.unionByName(extra.select("customer_id", "label"))
