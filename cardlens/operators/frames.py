"""Small DataFrame helpers: latest row per key, shares, one-row scalars, unpivot."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_by(df: DataFrame, keys: list[str], order: list[Column | str]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple.

    A hash aggregate (``max_by`` over a struct), so a hot key combines map-side
    instead of sorting a whole group in one task.
    """
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in others])
    ordering = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])
    return df.groupBy(*keys).agg(F.max_by(packed, ordering).alias("_row")).select(*keys, "_row.*")


def latest_with_ties(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """All rows per ``keys`` that hold its greatest ``order``; null keys count as one, nulls in ``order`` are never the greatest."""
    there = {c: f"_of_{i}" for i, c in enumerate(keys)}
    last = df.groupBy(*[F.col(c).alias(there[c]) for c in keys]).agg(F.max(order).alias("_last"))
    same = F.col(order) == F.col("_last")
    for here, other in there.items():
        same = same & F.col(here).eqNullSafe(F.col(other))
    return df.join(last, same, "left_semi")


def cross_tab(df: DataFrame, row: str, column: str, value: str | None = None) -> DataFrame:
    """Sum of ``value``, or number of rows, for each pair of ``row`` and ``column`` that occurs, as ``total``, and its share of
    the row, of the column and of everything. Shares are null where the whole is 0. Nulls are values of their own."""
    what = F.count("*") if value is None else F.coalesce(F.sum(value), F.lit(0))
    cells = df.groupBy(row, column).agg(what.alias("total"))
    whole = lambda *by: F.sum("total").over(Window.partitionBy(*by))
    rows = cells.withColumns({"_row": whole(row), "_column": whole(column)})
    shares = {"row_share": F.col("_row"), "column_share": F.col("_column"), "share": F.col("_all")}
    return with_scalars(rows, cells.agg(F.sum("total").alias("_all"))).select(
        row, column, "total", *[F.when(whole != 0, F.col("total") / whole).alias(name) for name, whole in shares.items()])


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a global aggregate (exactly one row) to every row.

    The aggregate is computed once and its values enter the plan as typed
    literals, so the rows stay in one whole-stage-codegen projection and no
    join is planned. Only that single row reaches the driver.
    """
    row = one_row.first()
    values = [_literal(None if row is None else row[f.name], f.dataType).alias(f.name) for f in one_row.schema.fields]
    return df.select("*", *values)


def _literal(value, dtype) -> Column:
    """A typed literal column for a collected value, nested types included."""
    from pyspark.sql.types import ArrayType, MapType, StructType

    if value is None:
        return F.lit(None).cast(dtype)
    if isinstance(dtype, ArrayType):
        return F.array(*[_literal(v, dtype.elementType) for v in value]).cast(dtype)
    if isinstance(dtype, StructType):
        return F.struct(*[_literal(value[f.name], f.dataType).alias(f.name) for f in dtype.fields])
    if isinstance(dtype, MapType):
        kv = [c for k, v in value.items() for c in (_literal(k, dtype.keyType), _literal(v, dtype.valueType))]
        return (F.create_map(*kv) if kv else F.create_map()).cast(dtype)
    return F.lit(value).cast(dtype)


def with_share(df: DataFrame, count_col: str, out: str = "share", within: list[str] | None = None) -> DataFrame:
    """``out`` = count / total count (within ``within`` groups, or overall)."""
    within = within or []
    if within:
        tot = df.groupBy(*within).agg(F.sum(count_col).alias("_tot"))
        return df.join(tot, within, "left").withColumn(out, F.col(count_col) / F.col("_tot")).drop("_tot")
    tot = df.agg(F.sum(count_col).alias("_tot"))
    return with_scalars(df, tot).withColumn(out, F.col(count_col) / F.col("_tot")).drop("_tot")


def to_long(df: DataFrame, ids: list[str], columns: list[str], name: str = "column_name",
            value: str = "value", cast: str | None = "double") -> DataFrame:
    """Wide to long: one row per id and listed column."""
    items = [
        F.struct(F.lit(c).alias(name), (F.col(c).cast(cast) if cast else F.col(c)).alias(value))
        for c in columns
    ]
    return df.select(*ids, F.explode(F.array(*items)).alias("_kv")).select(*ids, f"_kv.{name}", f"_kv.{value}")


def top_k_within(df: DataFrame, group_cols: list[str], order: list[Column], k: int, rank: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order`` with their 1-based rank.

    ``row_number`` with a limit filter is planned with a partial group limit on
    each side of the shuffle, so a large group never travels whole.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w).cast("int")).where(F.col(rank) <= k)


def numeric_columns(df: DataFrame, exclude: list[str] | None = None) -> list[str]:
    from pyspark.sql.types import NumericType

    exclude = set(exclude or [])
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in exclude]
