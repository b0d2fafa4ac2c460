"""Mix sources to target weights: hash order within a source, prefix sums, a cut at the exact budget."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlens.llm.common import running_total, stored, table, word_count

MAX_EPOCHS = 3
WORD = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Target size of each source from ``source`` and ``source_size``, one row per source.

    Sources in code point order, null last, weigh 1, 2, 3, 1, ... and share the total.
    A source stops at ``max_epochs`` times its size; the others share the rest by weight. The
    share per unit of weight rises along the order in which sources stop, so running
    sums in that order give it without repeating.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = sizes.select(
        "source",
        "source_size",
        ((F.row_number().over(named) - 1) % 3 + 1).cast("double").alias("_weight"),
        (F.col("source_size") * max_epochs).cast("double").alias("_most"),
    )
    everything = Window.partitionBy()
    stopping = everything.orderBy(F.col("_most") / F.col("_weight"), F.col("source").asc_nulls_last())
    earlier = stopping.rowsBetween(Window.unboundedPreceding, -1)
    stopped = F.coalesce(F.sum("_most").over(earlier), F.lit(0.0))
    open_weight = F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(earlier), F.lit(0.0))
    share = (F.sum("source_size").over(everything) - stopped) / open_weight
    weighed = weighed.withColumns({"_share": share, "_place": F.row_number().over(stopping)})
    # The first source in stopping order that stays below its limit fixes the share of all later ones.
    free = F.when(F.col("_share") * F.col("_weight") <= F.col("_most"), F.struct("_place", "_share"))
    weighed = weighed.withColumn("_share", F.min(free).over(everything)["_share"])
    target = F.least("_most", F.coalesce(F.col("_share") * F.col("_weight"), F.col("_most")))
    return weighed.select("source", "source_size", target.alias("target"))


def mix_sources(docs: DataFrame, size: Column, max_epochs: int = MAX_EPOCHS, seed: int = 17) -> DataFrame:
    """Add to each row of ``docs`` how much of it the mix takes.

    New columns: ``size``, ``source_size``, ``target`` and ``taken``; they replace columns of the same name. A source is taken whole
    as often as its target holds its size; the rest comes from the rows first in hash
    order, the last of them in part, so the taken sizes of a source sum to its target
    rounded down. Empty texts have size 0 and nothing taken. Repeated rows count each
    for itself. An empty table gives an empty result. The result is the same on every run.
    """
    keys = {"size": size, "_order": F.xxhash64(F.lit(seed), "doc_id"), "_tie": F.xxhash64(*docs.columns)}
    sized = stored(docs.withColumns(keys).drop("source_size", "target", "taken"))
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), max_epochs)
    placed = running_total(sized, "source", ["_order", "_tie"], "size", sized.count(), targets)
    budget = F.floor("target")
    epochs = F.expr("floor(target) div greatest(source_size, 1)")
    rest = F.greatest(F.lit(0), F.least(F.col("size"), budget - epochs * F.col("source_size") - F.col("before")))
    return placed.withColumn("taken", (epochs * F.col("size") + rest).cast("long")).drop("_order", "_tie", "before")


def mixed_texts(mixed: DataFrame) -> DataFrame:
    """The texts of the mix: one row per repeat, the last one cut after the words it may give."""
    whole = F.expr("taken div greatest(size, 1)")
    part = F.col("taken") % F.greatest("size", F.lit(1))
    repeats = F.sequence(F.lit(1), whole + F.when(part > 0, 1).otherwise(0))
    rows = mixed.where("taken > 0").withColumn("_repeat", F.explode(repeats))
    cut = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(f"({WORD})")), 1, part.cast("int")), "")
    text = F.when(F.col("_repeat") > whole, cut).otherwise(F.col("text"))
    return rows.withColumn("text", text).drop("_repeat", "size", "source_size", "target", "taken")


def document_source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that a balanced mix of the sources takes from each document."""
    docs = table(spark, sf_dir, "documents")
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("words"))
    mixed = mix_sources(sized, F.col("words"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")
