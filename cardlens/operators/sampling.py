"""Seeded sampling with exact sizes, distributed.

Every row gets a pseudo-random key from a hash of its id and the seed, so the
choice depends only on the row and the seed, never on partitioning. Exact
"n per stratum" samples keep the rows whose key ranks below n in their stratum;
the ranks come from the range-partitioned numbering in
:mod:`cardlens.operators.ranking`, so a stratum holding most rows is still
numbered by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.operators.frames import with_scalars
from cardlens.operators.ranking import row_number_within


def hash_unit(seed: int, *cols: Column | str) -> Column:
    """Uniform value in [0, 1) from the seed and the given columns."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in cols])
    return (F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53)))


def sample_n_per_group(df: DataFrame, group_cols: list[str], id_cols: list[str], n: Column | int,
                       seed: int) -> DataFrame:
    """Exactly min(n, group size) rows per group, uniformly without replacement.

    ``n`` may be a column (a quota per group, already on the rows).
    """
    keyed = df.withColumn("_u", hash_unit(seed, *id_cols))
    ranked = row_number_within(keyed, group_cols, ["_u", *id_cols], out="_rn")
    limit = F.lit(n) if isinstance(n, int) else n
    return ranked.where(F.col("_rn") <= limit).drop("_u", "_rn")


def draw_with_replacement(ids: DataFrame, id_col: str, k: int, seed: int) -> DataFrame:
    """k draws with replacement, uniform over the distinct ids: id_col, draws.

    Draw j picks the id at position floor(u_j * N) of the ids ordered by their
    hash key; positions come from the distributed numbering.
    """
    spark = ids.sparkSession
    d = ids.select(id_col).distinct().withColumn("_u", hash_unit(seed, id_col))
    ranked = row_number_within(d, [], ["_u", id_col], out="_pos")
    total = d.agg(F.count(F.lit(1)).alias("_n"))
    draws = with_scalars(spark.range(k).withColumn("_v", hash_unit(seed + 1, F.col("id"))), total) \
        .select((F.floor(F.col("_v") * F.col("_n")) + 1).cast("bigint").alias("_pos"))
    counts = draws.groupBy("_pos").agg(F.count(F.lit(1)).cast("int").alias("draws"))
    return ranked.join(counts, "_pos").select(id_col, "draws")
