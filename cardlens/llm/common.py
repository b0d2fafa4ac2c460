"""Helpers shared by the corpus jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlens.session import checkpoint_dir

BROADCAST_ROWS = 500_000
WORDS = "[^\\x20\\x09-\\x0D]+"


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and mark it for broadcast if it has at most ``BROADCAST_ROWS`` rows.

    Beyond that, joins shuffle both sides. Only for rows of a few numbers or hashes.
    """
    df = stored(df)
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def word_count(text: Column) -> Column:
    """Number of runs free of blanks and line breaks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def running_total(
    df: DataFrame,
    group: str,
    order: list[str],
    weight: str,
    rows: int,
    of_group: DataFrame | None = None,
    slice_rows: int = 200_000,
) -> DataFrame:
    """Add ``before``: the sum of ``weight`` over all earlier rows of the group.

    ``order`` starts with a uniform 64-bit hash. Its leading bits cut every group
    into slices of about ``slice_rows`` rows, so no task holds a whole group: slice
    totals are summed first, then each slice runs on its own. ``rows`` is the row
    count of ``df``, which must be stored, as it is read twice. Null groups count as
    one group. The columns of ``of_group``, one row per group, are added by way of the
    slice totals, so a large group doesn't meet in one task there either.
    """
    bits = max(4, (max(1, rows) // slice_rows).bit_length())
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-"))
    keyed = df.withColumns({"_slice": F.shiftrightunsigned(F.col(order[0]), 64 - bits), "_group": name})
    by_slice = keyed.groupBy("_group", "_slice").agg(F.sum(weight).alias("_sum"))
    earlier = Window.partitionBy("_group").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    by_slice = by_slice.withColumn("_start", F.coalesce(F.sum("_sum").over(earlier), F.lit(0))).drop("_sum")
    if of_group is not None:
        by_slice = by_slice.join(of_group.withColumn("_group", name).drop(group), "_group")
    inside = Window.partitionBy("_group", "_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        keyed.withColumn("_inside", F.coalesce(F.sum(weight).over(inside), F.lit(0)))
        .join(by_slice, ["_group", "_slice"])
        .withColumn("before", F.col("_start") + F.col("_inside"))
        .drop("_group", "_slice", "_start", "_inside")
    )
