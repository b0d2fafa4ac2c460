"""Closed-form test statistics as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pooled_t(n1: Column, m1: Column, v1: Column, n2: Column, m2: Column, v2: Column) -> Column:
    """Pooled-variance two-sample t of group 1 minus group 2; null when a group
    has fewer than two rows or the pooled variance is zero."""
    df = n1 + n2 - 2
    sp2 = ((n1 - 1) * v1 + (n2 - 1) * v2) / df
    se = F.sqrt(sp2 * (F.lit(1.0) / n1 + F.lit(1.0) / n2))
    return F.when((n1 >= 2) & (n2 >= 2) & (sp2 > 0), (m1 - m2) / se)


def two_proportion_z(x1: Column, n1: Column, x2: Column, n2: Column) -> Column:
    """Pooled two-proportion z of rate 1 minus rate 2; null when a group is empty
    or the pooled rate is 0 or 1."""
    p = (x1 + x2) / (n1 + n2)
    se = F.sqrt(p * (1 - p) * (F.lit(1.0) / n1 + F.lit(1.0) / n2))
    return F.when((n1 > 0) & (n2 > 0) & (p > 0) & (p < 1), (x1 / n1 - x2 / n2) / se)


def lift_pct(treated: Column, control: Column) -> Column:
    return F.when(control != 0, 100.0 * (treated / control - 1))
