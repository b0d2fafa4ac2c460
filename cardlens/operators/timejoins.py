"""Joins on a key plus a day window, split by day cells so a hot key spreads.

A plain equi-join on customer_id with a range residual sends every row of a
customer to one task; one customer may hold a tenth of all rows. Joining on
(customer_id, cell) with cell = floor(day / width) instead spreads a hot
customer over its weeks. The left side is repeated into the cells its window
can reach, and each pair meets in exactly one cell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_EPOCH = "1970-01-01"


def _cell(day: F.Column, width: int) -> F.Column:
    return F.floor(F.datediff(day, F.lit(_EPOCH).cast("date")) / F.lit(width)).cast("bigint")


def forward_window_pairs(left: DataFrame, right: DataFrame, key: str, lday: str, rday: str,
                         lo: int, hi: int) -> DataFrame:
    """Inner pairs with equal ``key`` and lo <= right.day - left.day <= hi.

    Column names of the two sides must differ except for ``key``.
    """
    width = max(1, hi - lo + 1)
    r = right.withColumn("_cell", _cell(F.col(rday), width))
    first = F.floor((F.datediff(F.col(lday), F.lit(_EPOCH).cast("date")) + F.lit(lo)) / F.lit(width)).cast("bigint")
    last = F.floor((F.datediff(F.col(lday), F.lit(_EPOCH).cast("date")) + F.lit(hi)) / F.lit(width)).cast("bigint")
    l = left.withColumn("_cell", F.explode(F.sequence(first, last)))
    diff = F.datediff(F.col(rday), F.col(lday))
    return l.join(r, [key, "_cell"], "inner").where((diff >= lo) & (diff <= hi)).drop("_cell")


def forward_window_full_outer(left: DataFrame, right: DataFrame, key: str, lday: str, rday: str,
                              lid: str, rid: str, lo: int, hi: int) -> DataFrame:
    """Full outer version: matching pairs, plus unmatched rows of each side.

    Pairs come from :func:`forward_window_pairs`; unmatched rows are found by
    anti joins on the row ids ``lid`` and ``rid``.
    """
    pairs = forward_window_pairs(left, right, key, lday, rday, lo, hi)
    lonly = left.join(pairs.select(lid).distinct(), lid, "left_anti")
    ronly = right.join(pairs.select(rid).distinct(), rid, "left_anti")
    return pairs.unionByName(lonly, allowMissingColumns=True).unionByName(ronly, allowMissingColumns=True)
