"""Whom campaigns help: uplift by customer profile."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.operators.customers import proposal_profile
from cardlens.operators.features import assemble, one_hot
from cardlens.operators.frames import with_share
from cardlens.operators.members import clean_members
from cardlens.operators.rules import association_rules, known_traits
from cardlens.plans.models import BOOK_NUMERIC, SEED, effect_band, uplift_rows
from cardlens.session import checkpoint_dir
from cardlens.sources.tables import read_table

AUDIENCE_FIELDS = ["gender", "marital_status", "state", "occupation", "origin", "risk_type", "approval_type", "segment"]
# Trees are drawn per partition, so the number of partitions is part of the result: the same on every cluster.
TRAIN_PARTITIONS = 8


def audience_effects(spark: SparkSession, base: str, trees: int = 200, seed: int = SEED) -> DataFrame:
    """Campaign members with their profile, and the ``effect`` and ``band`` that a forest with all profile values gives them."""
    checkpoint_dir(spark)
    key = ["campaign_id", "customer_id", "group_name"]
    segments = clean_members(read_table(spark, base, "campaign_members")).groupBy(*key).agg(F.min("segment").alias("segment"))
    profile = proposal_profile(read_table(spark, base, "proposals"), "occupation", "origin", "risk_type", "approval_type")
    rows = uplift_rows(spark, base).join(segments, key, "left").join(profile, "customer_id", "left")
    known = {c: F.when(F.col(c) != "", F.col(c)).otherwise("unknown") for c in AUDIENCE_FIELDS}
    rows = rows.withColumns(known).repartition(TRAIN_PARTITIONS, *key).sortWithinPartitions(*key).checkpoint()
    spread, indicators = one_hot(rows, AUDIENCE_FIELDS)
    data = spread.withColumns({"_is": F.col("treated").cast("double"), "_on": F.lit(1.0), "_off": F.lit(0.0), "label": F.col("converted").cast("double")})
    for treated in ("_is", "_on", "_off"):
        data = assemble(data, [treated, *BOOK_NUMERIC, *indicators], f"features{treated}")
    forest = RandomForestClassifier(numTrees=trees, seed=seed, maxDepth=5, featuresCol="features_is").fit(data.where("split = 'train'"))
    forest.setPredictionCol("").setRawPredictionCol("")
    scored = data
    for treated in ("_on", "_off"):
        scored = forest.setFeaturesCol(f"features{treated}").setProbabilityCol(f"p{treated}").transform(scored)
    effect = vector_to_array("p_on")[1] - vector_to_array("p_off")[1]
    return scored.select(*key, *AUDIENCE_FIELDS, effect.alias("effect")).withColumn("band", effect_band(F.col("effect"))).checkpoint()


def uplift_audience_profile(spark: SparkSession, base: str, trees: int = 200, seed: int = SEED) -> DataFrame:
    """Members of each profile value by uplift band, as shares of the value and of the band, with their mean effect."""
    fields = F.explode(F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("value")) for c in AUDIENCE_FIELDS])).alias("_")
    counts = audience_effects(spark, base, trees, seed).select("band", "effect", fields).groupBy("_.field", "_.value", "band").agg(
        F.count("*").alias("members"), F.round(F.avg("effect"), 12).alias("mean_effect"))  # sums differ in their last digits
    shares = with_share(with_share(counts, "members", "value_share", ["field", "value"]), "members", "band_share", ["field", "band"])
    return shares.select("field", "value", "band", "members", "value_share", "band_share", "mean_effect")


def uplift_audience_combinations(spark: SparkSession, base: str, min_support: float = 0.01, min_lift: float = 1.2, trees: int = 200) -> DataFrame:
    """Combinations of up to three profile values that are over-represented in each uplift band."""
    rows = audience_effects(spark, base, trees).select("band", known_traits(AUDIENCE_FIELDS).alias("traits")).checkpoint()
    out = None
    for band in ("worse", "indifferent", "slight", "strong"):
        own = rows.withColumn("hit", (F.col("band") == band).cast("int"))
        found = association_rules(own, "traits", "hit", 3, min_support, 0.0, min_lift).select(F.lit(band).alias("band"), "*")
        out = found if out is None else out.union(found)
    return out
