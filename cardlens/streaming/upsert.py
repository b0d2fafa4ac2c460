"""Authorisations applied as upserts keyed by transaction_id, as they arrive.

The stream appends every arriving row to a folder of changes: a map-only job without
state, whatever the length of the history. :func:`current_rows` merges the changes: of
each transaction the version loaded last counts, so a late arrival of an older version
never replaces a newer one.

A restart resumes from the checkpoint. A batch that stopped half-way is appended again;
the merge sees its repeated rows once, so the table equals that of one uninterrupted run.
Nothing is ever overwritten or deleted. To keep the folder small, stop the stream, write
``current_rows`` to a new folder and go on there with the same checkpoint.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.sources.sinks import default_output
from cardlens.sources.tables import SCHEMAS, table_path

TARGET_COLUMNS = ["transaction_id", "customer_id", "account_id", "authorised_at", "loaded_at", "amount", "status"]


def newest_per_key(df: DataFrame) -> DataFrame:
    """The version of each transaction with the greatest ``loaded_at``; one without a load time counts as oldest."""
    packed = F.struct(*[F.col(c) for c in TARGET_COLUMNS if c != "transaction_id"])
    newest = F.max_by(packed, F.struct("loaded_at")).alias("_row")
    return df.groupBy("transaction_id").agg(newest).select("transaction_id", "_row.*")


def current_rows(spark: SparkSession, changes: str) -> DataFrame:
    """The table as it stands after all changes: one row per transaction_id."""
    return newest_per_key(spark.read.schema(SCHEMAS["card_auths"]).parquet(changes).select(*TARGET_COLUMNS))


def append_changes(batch: DataFrame, changes: str) -> None:
    batch.select(*TARGET_COLUMNS).write.mode("append").parquet(changes)


def is_folder(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory()


def start_upsert_stream(spark: SparkSession, source_dir: str, changes: str, checkpoint: str,
                        file_glob: str = "card_auths*.parquet", max_files_per_trigger: int | None = None,
                        available_now: bool = True):
    """Start the stream over Parquet files in ``source_dir`` matching ``file_glob``."""
    reader = spark.readStream.schema(SCHEMAS["card_auths"]).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = reader.parquet(source_dir).writeStream.option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(lambda batch, _: append_changes(batch, changes))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def card_auths_upsert_stream(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Run the upsert stream over the authorisation table until it has read all
    rows and return the merged table (one row per transaction_id)."""
    root = out or default_output(spark, "card_auths_upsert_stream")
    changes = os.path.join(root, "changes")
    # The table is one file or, when large, a folder of part files.
    source = table_path(base, "card_auths")
    source, files = (source, "*.parquet") if is_folder(spark, source) else (base, "card_auths.parquet")
    start_upsert_stream(spark, source, changes, os.path.join(root, "checkpoint"), file_glob=files).awaitTermination()
    return current_rows(spark, changes)
