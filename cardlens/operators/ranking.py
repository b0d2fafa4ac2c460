"""Distributed ordering: row numbers within groups, exact quantiles, running sums.

A window without ``partitionBy`` (or partitioned by a key holding a third of the
rows) runs in one task. These helpers instead range-partition the rows on
(group, order) so every task sorts a balanced slice, number rows inside each
slice, and add the count of rows of the same group in earlier slices. The
offset table has one row per (slice, group) that meet, so it stays small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlens.session import checkpoint_dir


def _partitions(df: DataFrame) -> int:
    conf = df.sparkSession.conf.get("spark.sql.shuffle.partitions") or "200"
    return max(1, int(conf))


def _slices(df: DataFrame, n: int, exprs: list) -> DataFrame:
    """``df`` in ``n`` sorted ranges, numbered by ``_slice``.

    The slices are used twice by the callers. Stored once, both uses see the same ones; planned twice, Spark would
    sample the range bounds anew and the slices would differ.
    """
    checkpoint_dir(df.sparkSession)
    return df.repartitionByRange(n, *exprs).withColumn("_slice", F.spark_partition_id()).checkpoint()


def _with_offsets(rows: DataFrame, offsets: DataFrame, group_cols: list[str]) -> DataFrame:
    """Join the offsets of each slice and group; null groups count as one."""
    there = {c: f"_of_{i}" for i, c in enumerate(group_cols)}
    offsets = offsets.withColumnsRenamed(there | {"_slice": "_of"})
    same = F.col("_slice") == F.col("_of")
    for here, other in there.items():
        same = same & F.col(here).eqNullSafe(F.col(other))
    return rows.join(offsets, same).drop("_slice", "_of", *there.values())


def row_number_within(df: DataFrame, group_cols: list[str], order_cols: list, out: str = "rn",
                      num_partitions: int | None = None) -> DataFrame:
    """Add ``out`` = 1-based position of each row within its group, ordered by
    ``order_cols`` (columns or Column expressions, ascending unless given with
    ``.desc()``). For a deterministic result the order must be unique within a
    group; equal rows are otherwise numbered in an arbitrary but consistent way.
    """
    n = num_partitions or _partitions(df)
    order_exprs = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    group_exprs = [F.col(c) for c in group_cols]
    sliced = _slices(df, n, [*group_exprs, *order_exprs])
    local_w = Window.partitionBy("_slice", *group_cols).orderBy(*order_exprs)
    numbered = sliced.withColumn("_local", F.row_number().over(local_w))
    sizes = numbered.groupBy("_slice", *group_cols).agg(F.max("_local").alias("_size"))
    before_w = (
        Window.partitionBy(*group_cols).orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(before_w), F.lit(0))).drop("_size")
    return (
        _with_offsets(numbered, offsets, group_cols)
        .withColumn(out, (F.col("_local") + F.col("_offset")).cast("bigint"))
        .drop("_local", "_offset")
    )


def exact_quantiles(df: DataFrame, group_cols: list[str], value_col: str, probs: list[float],
                    names: list[str] | None = None) -> DataFrame:
    """Quantiles with linear interpolation between order statistics (the
    ``percentile`` / type-7 definition) over non-null, non-NaN values.

    Returns one row per group with a column per probability (``names`` or
    ``q<prob>``) and ``n`` = number of values. Only the needed order statistics
    are joined back, so no group is ever held in one task's memory.
    """
    names = names or [f"q{p}" for p in probs]
    v = F.col(value_col).cast("double")
    base = df.select(*group_cols, v.alias("_v")).where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    tie = F.monotonically_increasing_id()
    ranked = row_number_within(base.withColumn("_tie", tie), group_cols, ["_v", "_tie"], out="_rn")
    counts = base.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("n"))
    pos_rows = []
    for p, name in zip(probs, names):
        h = (F.col("n") - 1) * F.lit(float(p))
        lo = F.floor(h)
        frac = h - lo
        pos_rows.append(F.struct(F.lit(name).alias("q"), (lo + 1).cast("bigint").alias("rn"), (1 - frac).alias("w")))
        pos_rows.append(F.struct(F.lit(name).alias("q"), (F.ceil(h) + 1).cast("bigint").alias("rn"),
                                 F.when(F.ceil(h) == lo, F.lit(0.0)).otherwise(frac).alias("w")))
    needed = counts.select(*group_cols, "n", F.explode(F.array(*pos_rows)).alias("_p")).select(
        *group_cols, "n", F.col("_p.q").alias("q"), F.col("_p.rn").alias("_rn"), F.col("_p.w").alias("w")
    )
    picked = needed.join(ranked.select(*group_cols, "_rn", "_v"), [*group_cols, "_rn"], "inner")
    agg = picked.groupBy(*group_cols, "n").pivot("q", names).agg(F.sum(F.col("_v") * F.col("w")))
    return agg


def running_total(df: DataFrame, order_cols: list, value_cols: list[str], group_cols: list[str] | None = None,
                  num_partitions: int | None = None) -> DataFrame:
    """Add ``cum_<col>`` = sum of ``col`` over rows up to and including this one in
    ``order_cols`` order (within ``group_cols`` when given). Order must be unique."""
    group_cols = group_cols or []
    n = num_partitions or _partitions(df)
    order_exprs = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    sliced = _slices(df, n, [*[F.col(g) for g in group_cols], *order_exprs])
    local_w = Window.partitionBy("_slice", *group_cols).orderBy(*order_exprs).rowsBetween(
        Window.unboundedPreceding, 0
    )
    out = sliced
    for c in value_cols:
        out = out.withColumn(f"_l_{c}", F.sum(c).over(local_w))
    sizes = out.groupBy("_slice", *group_cols).agg(*[F.sum(c).alias(f"_s_{c}") for c in value_cols])
    before_w = Window.partitionBy(*group_cols).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_slice", *group_cols,
        *[F.coalesce(F.sum(f"_s_{c}").over(before_w), F.lit(0)).alias(f"_o_{c}") for c in value_cols],
    )
    out = _with_offsets(out, offsets, group_cols)
    for c in value_cols:
        out = out.withColumn(f"cum_{c}", F.col(f"_l_{c}") + F.col(f"_o_{c}")).drop(f"_l_{c}", f"_o_{c}")
    return out
