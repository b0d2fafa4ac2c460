"""Banding: numeric edges to labels, quartile letters, count labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.operators.ranking import exact_quantiles


def band_left_closed(x: Column, edges: list[float], labels: list[str], null_label: str | None = None) -> Column:
    """labels[i] for edges[i-1] <= x < edges[i]; the last label for x >= edges[-1]."""
    if len(labels) != len(edges) + 1:
        raise ValueError("need one more label than edges")
    expr = F.when(x.isNull(), F.lit(null_label))
    for e, lab in zip(edges, labels):
        expr = expr.when(x < F.lit(e), F.lit(lab))
    return expr.otherwise(F.lit(labels[-1]))


def band_right_closed(x: Column, edges: list[float], labels: list[str], null_label: str | None = None) -> Column:
    """labels[i] for edges[i-1] < x <= edges[i]; the last label above the last edge."""
    if len(labels) != len(edges) + 1:
        raise ValueError("need one more label than edges")
    expr = F.when(x.isNull() | F.isnan(x.cast("double")), F.lit(null_label))
    for e, lab in zip(edges, labels):
        expr = expr.when(x <= F.lit(e), F.lit(lab))
    return expr.otherwise(F.lit(labels[-1]))


def quartile_letter(x: Column, q1: Column, q2: Column, q3: Column, suffix: str = "") -> Column:
    """'A'..'D' by quartile edges, a value equal to an edge going to the lower band;
    null or NaN go to D."""
    xd = x.cast("double")
    return (
        F.when(xd.isNull() | F.isnan(xd), F.lit("D" + suffix))
        .when(xd <= q1, F.lit("A" + suffix))
        .when(xd <= q2, F.lit("B" + suffix))
        .when(xd <= q3, F.lit("C" + suffix))
        .otherwise(F.lit("D" + suffix))
    )


def quartile_edges(df: DataFrame, columns: list[str], group_cols: list[str] | None = None) -> DataFrame:
    """Quartiles q1, q2, q3 of each column (long: column_name, q1, q2, q3 [, groups])."""
    group_cols = group_cols or []
    long = df.select(
        *group_cols,
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns
        ])).alias("_kv"),
    ).select(*group_cols, "_kv.column_name", "_kv.value")
    return exact_quantiles(long, [*group_cols, "column_name"], "value", [0.25, 0.5, 0.75], ["q1", "q2", "q3"])
