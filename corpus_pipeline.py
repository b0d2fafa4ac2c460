"""From raw documents to training shards.

Each stage takes the session, the documents that the stage before kept and the folder of the other tables. It
works on all of them; its result is written and read again before the next stage starts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.llm.common import broadcast_if_small, stored, table, word_count
from cardlens.llm.decontaminate import find_items
from cardlens.llm.near_duplicates import near_duplicate_groups
from cardlens.llm.quality import fit_quality, score_quality
from cardlens.llm.shards import shard_documents
from cardlens.llm.source_mix import mix_sources, mixed_texts
from cardlens.session import checkpoint_dir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier scores at one half or more."""
    network = fit_quality(docs, table(spark, sf_dir, "labels"))
    return score_quality(docs.select(COLUMNS), network).where("score >= 0.5").select(COLUMNS)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group, once if its row is repeated."""
    groups = stored(near_duplicate_groups(docs))
    others = broadcast_if_small(groups.where("doc_id <> group_id").select("doc_id").distinct())
    kept = docs.select(COLUMNS).join(others, "doc_id", "left_anti").select(COLUMNS)
    repeated = broadcast_if_small(groups.groupBy("doc_id").count().where("count > 1").select("doc_id"))
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.join(repeated, "doc_id", "left_anti").select(COLUMNS).union(once.select(COLUMNS))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    leaks = find_items(docs, table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.select(COLUMNS).join(broadcast_if_small(leaks), "doc_id", "left_anti").select(COLUMNS)


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The texts of the source mix: some repeated, the last of a source cut, some left out.

    Documents are told apart by their id, which the stages before leave unique; one without an id is left out.
    """
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("words"))
    taken = mix_sources(sized, F.col("words")).where("taken > 0").select("doc_id", "size", "taken")
    texts = mixed_texts(docs.select(COLUMNS).join(broadcast_if_small(taken), "doc_id"))
    return texts.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every text with its shard and its place there."""
    return shard_documents(docs.select("doc_id", "text", "lang", "source"))


STAGES = [
    ("quality", keep_good_texts),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", balance_sources),
    ("shards", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    folder = f"{checkpoint_dir(spark)}/pipeline-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
