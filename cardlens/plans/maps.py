"""The customer map of the referral study: positions, clusters and their profile."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.functions.dates import utc_day
from cardlens.functions.keys import lower_trim, nan_to_null, pad_id
from cardlens.operators.features import assemble, robust_scale
from cardlens.operators.frames import with_scalars
from cardlens.sources.tables import read_table

MAP_FEATURES = ["referral", "tenure", "institutions", "wallet"]
SEED = 42


def map_features(spark: SparkSession, base: str, until: dt.date = dt.date(2023, 12, 31)) -> DataFrame:
    """Customers with a book row and an account opened by ``until``: whether they shared a referral, months since
    the first account, most institutions, and the own share of the used limits."""
    books = read_table(spark, base, "monthly_books").groupBy(pad_id("customer_id").alias("customer_id")).agg(
        F.max("institutions").cast("double").alias("institutions"),
        F.coalesce(F.sum(nan_to_null("used_own")), F.lit(0.0)).alias("own"),
        F.coalesce(F.sum(nan_to_null("used_market")), F.lit(0.0)).alias("market"))
    opened = read_table(spark, base, "proposals").groupBy(pad_id("customer_id").alias("customer_id")).agg(
        F.min(utc_day("account_opened_at")).alias("opened")).where(F.col("opened") <= F.lit(until))
    shared = read_table(spark, base, "app_events").where(lower_trim("event_name") == "referral_share").select(
        pad_id("customer_id").alias("customer_id"), F.lit(1.0).alias("referral")).distinct()
    total = F.col("own") + F.col("market")
    return books.join(opened, "customer_id").join(shared, "customer_id", "left").select(
        "customer_id", F.coalesce("referral", F.lit(0.0)).alias("referral"),
        (F.date_diff(F.lit(until), "opened") / 30).alias("tenure"), "institutions",
        F.when(total == 0, 0.0).otherwise(F.col("own") / total).alias("wallet"))


def place_on_map(scaled: DataFrame) -> DataFrame:
    """Add the position (x, y): customers lie close together if all four scaled features are alike.

    Referral and institutions take few values, so each pair of them gets its own field. Inside a field, tenure runs
    along x and the wallet share along y. Every second field is mirrored, so that its edge meets customers of alike
    tenure in the next. A customer's place needs only the ranges of the features: no pairs are compared. Missing
    institutions count as the median."""
    number = F.coalesce(F.round("institutions", 6), F.lit(0.0))
    # The number of institutions bounds this list, not the number of customers.
    values = scaled.select(F.array_sort(F.collect_set(number)).alias("values"))
    ranges = scaled.agg(F.min("tenure").alias("first"), (F.max("tenure") - F.min("tenure")).alias("width"),
                        (F.max("wallet") - F.min("wallet")).alias("height"))
    placed = with_scalars(with_scalars(scaled, ranges), values).withColumn("field", F.array_position("values", number) - 1)
    along = F.col("tenure") - F.col("first")
    x = F.when(F.col("field") % 2 == 0, along).otherwise(F.col("width") - along) + F.col("field") * (F.col("width") + 0.3)
    y = F.col("wallet") + F.col("referral") * (F.col("height") + 1.0)
    return placed.select(*scaled.columns, x.alias("x"), y.alias("y"))


def customer_similarity_map(spark: SparkSession, base: str, k: int = 45, seed: int = SEED) -> DataFrame:
    """All customers of the referral study with their scaled features, position on the map and k-means cluster of it."""
    placed = assemble(place_on_map(robust_scale(map_features(spark, base), MAP_FEATURES)), ["x", "y"])
    model = KMeans(k=k, seed=seed, maxIter=200, tol=1e-8).fit(placed)
    return model.transform(placed).select(
        "customer_id", *MAP_FEATURES, "x", "y", F.col("prediction").cast("int").alias("cluster"))


def map_cluster_profile(spark: SparkSession, base: str) -> DataFrame:
    """Customers, their share of all and the unscaled feature means of each cluster of the map."""
    clusters = customer_similarity_map(spark, base).select("customer_id", "cluster")
    groups = clusters.join(map_features(spark, base), "customer_id").groupBy("cluster").agg(
        F.count(F.lit(1)).alias("customers"), *[F.avg(c).alias(c) for c in MAP_FEATURES])
    total = groups.agg(F.sum("customers").alias("total"))
    return with_scalars(groups, total).select(
        "cluster", "customers", (F.col("customers") / F.col("total")).alias("share"), *MAP_FEATURES)
