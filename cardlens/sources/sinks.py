"""Writers. Each returns the written data read back, so later stages start from
files on shared storage instead of recomputing a long lineage."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def output_root(spark: SparkSession) -> str:
    """Folder for job outputs without an explicit path: ``<spark.checkpoint.dir>/tables``."""
    from cardlens.session import checkpoint_dir

    return os.path.join(checkpoint_dir(spark), "tables")


def default_output(spark: SparkSession, name: str) -> str:
    return os.path.join(output_root(spark), name)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Overwrite a Parquet table at ``path`` and return it read back."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path) if not partition_by else \
        df.sparkSession.read.parquet(path).select(*df.columns)


def write_delimited(df: DataFrame, path: str, sep: str = ";", single_file: bool = True) -> None:
    """Overwrite a headed delimited file set; ``single_file`` gathers one part file,
    which a reader downstream may require (its size is the result's size)."""
    out = df.repartition(1) if single_file else df
    out.write.mode("overwrite").option("header", True).option("sep", sep).option("emptyValue", "").csv(path)


def write_text(df: DataFrame, path: str) -> None:
    """Overwrite a text file set from a single string column."""
    df.write.mode("overwrite").text(path)
