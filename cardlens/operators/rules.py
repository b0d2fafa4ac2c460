"""Association rules: combinations of traits that go with an outcome."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def known_traits(fields: list[str]) -> Column:
    """``name=value`` for each field; null, empty and unknown values are no traits."""
    return F.array_compact(F.array(*[F.when(~F.lower(c).isin("", "unknown"), F.concat(F.lit(f"{c}="), c)) for c in fields]))


def combinations(items: Column, most: int) -> Column:
    """All sets of one to ``most`` elements of a sorted array, joined by `` & ``, with their size."""
    grown = F.transform(items, lambda x, i: F.struct(x.alias("rule"), F.lit(1).alias("size"), i.alias("last")))
    sets = [grown]
    for _ in range(1, most):
        longer = lambda g: F.transform(
            F.slice(items, g["last"] + 2, F.size(items)),
            lambda x, j: F.struct(F.concat(g["rule"], F.lit(" & "), x).alias("rule"), (g["size"] + 1).alias("size"), (g["last"] + 1 + j).alias("last")),
        )
        grown = F.flatten(F.transform(grown, longer))
        sets.append(grown)
    return F.flatten(F.array(*sets))


def association_rules(rows: DataFrame, traits: str, target: str, most: int = 3, min_support: float = 0.01,
                      min_confidence: float = 0.1, min_lift: float = 1.0) -> DataFrame:
    """Rules that rows with all of up to ``most`` given ``traits`` (an array of strings) have the ``target`` (0 or 1).

    Returns ``conditions``, ``size``, ``customers`` (rows with all of them), ``support``, ``confidence`` and ``lift``. A set is
    never more frequent than its parts, so traits that are rare among the target's rows are dropped first; there are at
    most as many left as ``min_support`` allows. Rows with the same traits left are counted together before sets are formed.
    """
    total = rows.agg(F.count("*").alias("n"), F.sum(target).alias("hits")).first()
    if not total["hits"]:
        return rows.sparkSession.createDataFrame([], "conditions string, size int, customers long, support double, confidence double, lift double")
    least = min_support * total["n"] - 1e-9
    each = rows.select(F.explode(F.array_distinct(traits)).alias("trait"), target).groupBy("trait").agg(F.sum(target).alias("hits"))
    frequent = F.array(*[F.lit(r["trait"]) for r in each.where(F.col("hits") >= least).collect()]).cast("array<string>")
    held = rows.select(F.array_sort(F.array_intersect(F.col(traits), frequent)).alias("traits"), target)
    alike = held.groupBy("traits").agg(F.count("*").alias("n"), F.sum(target).alias("hits"))
    sets = alike.select("n", "hits", F.explode(combinations(F.col("traits"), most)).alias("_")).groupBy(
        F.col("_.rule").alias("conditions"), F.col("_.size").alias("size")).agg(F.sum("n").alias("customers"), F.sum("hits").alias("hits"))
    confidence = F.col("hits") / F.col("customers")
    found = sets.where(F.col("hits") >= least).select(
        "conditions", "size", "customers", (F.col("hits") / total["n"]).alias("support"), confidence.alias("confidence"),
        (confidence * total["n"] / total["hits"]).alias("lift"))
    return found.where((F.col("confidence") >= min_confidence) & (F.col("lift") >= min_lift))
