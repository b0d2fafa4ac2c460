"""Binning against a binary target: weight of evidence, information value,
net weight of evidence for uplift, population stability."""

from __future__ import annotations

import bisect
import itertools
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlens.operators.frames import with_scalars
from cardlens.operators.ranking import running_total


def right_closed_bin_labels(edges: list[float]) -> list[str]:
    def fmt(x: float) -> str:
        return f"{x:g}"

    labels = [f"(-inf,{fmt(edges[0])}]"]
    for a, b in zip(edges, edges[1:]):
        labels.append(f"({fmt(a)},{fmt(b)}]")
    labels.append(f"({fmt(edges[-1])},inf)")
    return labels


def bin_expr(x: Column, edges: list[float], labels: list[str], missing: str = "missing") -> Column:
    expr = F.when(x.isNull() | F.isnan(x), F.lit(missing))
    for e, lab in zip(edges, labels):
        expr = expr.when(x <= F.lit(e), F.lit(lab))
    return expr.otherwise(F.lit(labels[-1]))


def woe_table(df: DataFrame, bin_col: str, target: str) -> DataFrame:
    """Per bin: count, share, events, non_events, event_rate, woe, iv, plus a
    'Totals' row with sums and total iv."""
    g = df.groupBy(F.col(bin_col).alias("bin")).agg(
        F.count(F.lit(1)).alias("count"),
        F.sum(F.col(target)).cast("bigint").alias("events"),
    ).withColumn("non_events", F.col("count") - F.col("events"))
    tot = g.agg(F.sum("count").alias("_n"), F.sum("events").alias("_e"), F.sum("non_events").alias("_ne"))
    t = with_scalars(g, tot)
    ne_share = F.col("non_events") / F.col("_ne")
    e_share = F.col("events") / F.col("_e")
    woe = F.when((F.col("events") > 0) & (F.col("non_events") > 0) & (F.col("_e") > 0) & (F.col("_ne") > 0),
                 F.log(ne_share / e_share))
    rows = t.select(
        "bin", "count", (F.col("count") / F.col("_n")).alias("share"), "events", "non_events",
        (F.col("events") / F.col("count")).alias("event_rate"),
        woe.alias("woe"),
        F.coalesce((ne_share - e_share) * woe, F.lit(0.0)).alias("iv"),
    )
    totals = rows.agg(
        F.lit("Totals").alias("bin"), F.sum("count").alias("count"), F.sum("share").alias("share"),
        F.sum("events").alias("events"), F.sum("non_events").alias("non_events"),
        (F.sum("events") / F.sum("count")).alias("event_rate"), F.lit(None).cast("double").alias("woe"),
        F.sum("iv").alias("iv"),
    )
    return rows.unionByName(totals)


def psi_verdict(psi: Column) -> Column:
    return F.when(psi < 0.1, "stable").when(psi < 0.25, "moderate").otherwise("shift")


def safe_log_ratio(a: float, b: float) -> float:
    return math.log(a / b)


def iv_term(e: float, ne: float, tot_e: float, tot_ne: float, smooth: float = 0.5) -> tuple[float, float]:
    """(woe, iv) of one bin, with ``smooth`` added to empty counts."""
    pe = (e if e > 0 else smooth) / tot_e
    pn = (ne if ne > 0 else smooth) / tot_ne
    woe = math.log(pn / pe)
    return woe, (pn - pe) * woe


def best_merge(stats: list[tuple[int, int]], total_e: float, total_ne: float, min_count: float,
               max_bins: int, trend: str) -> tuple[float, list[tuple[int, int]]]:
    """Merge consecutive pre-bins (events, non_events) into at most ``max_bins``
    bins of at least ``min_count`` rows whose event rates rise ('ascending') or
    fall ('descending'), maximising total IV. Exact dynamic programme over the
    pre-bins; returns (iv, [(first, last) pre-bin of each bin]) or (-inf, [])."""
    p = len(stats)
    ce = [0] * (p + 1)
    cn = [0] * (p + 1)
    for i, (e, ne) in enumerate(stats):
        ce[i + 1], cn[i + 1] = ce[i] + e, cn[i] + ne

    def seg(i: int, j: int) -> tuple[int, int]:
        return ce[j] - ce[i], cn[j] - cn[i]

    def rate(i: int, j: int) -> float:
        e, ne = seg(i, j)
        return e / (e + ne) if e + ne else 0.0

    def ok(prev: tuple[int, int], cur: tuple[int, int]) -> bool:
        a, b = rate(*prev), rate(*cur)
        return a <= b if trend == "ascending" else a >= b

    # best[(j, i, b)]: best IV of pre-bins [0, j) cut into b bins, the last being [i, j).
    best: dict[tuple[int, int, int], tuple[float, tuple[int, int, int] | None]] = {}
    for j in range(1, p + 1):
        for i in range(j):
            e, ne = seg(i, j)
            if e + ne < min_count:
                continue
            iv = iv_term(e, ne, total_e, total_ne)[1]
            if i == 0:
                best[(j, 0, 1)] = (iv, None)
                continue
            for b in range(2, max_bins + 1):
                cand = None
                for h in range(i):
                    prev = best.get((i, h, b - 1))
                    if prev is None or not ok((h, i), (i, j)):
                        continue
                    if cand is None or prev[0] > cand[0]:
                        cand = (prev[0], (i, h, b - 1))
                if cand is not None:
                    best[(j, i, b)] = (cand[0] + iv, cand[1])
    ends = [(v[0], k) for k, v in best.items() if k[0] == p]
    if not ends:
        return float("-inf"), []
    iv, key = max(ends, key=lambda t: (t[0], -t[1][2]))
    cuts = []
    while key is not None:
        j, i, _ = key
        cuts.append((i, j - 1))
        key = best[key][1]
    return iv, cuts[::-1]


MANY_CATEGORIES = 1_000


def best_category_cut(counts: list[tuple[int, int]], min_count: float) -> list[int]:
    """Group number, from 1, of each category (events, non-events), given by rising event rate.

    Neighbours are joined into groups of at least ``min_count`` rows with the greatest total information value, where a
    group without events or without non-events has none. Exact: the best cut of the first j categories follows from the
    best cuts of fewer. All are one group if they have too few rows.
    """
    events = [0, *itertools.accumulate(e for e, _ in counts)]
    others = [0, *itertools.accumulate(n for _, n in counts)]

    def value(i: int, j: int) -> float:
        e, n = events[j] - events[i], others[j] - others[i]
        return (n / others[-1] - e / events[-1]) * math.log(n / others[-1] * events[-1] / e) if e and n else 0.0

    best: list[tuple[float, int]] = [(0.0, 0)]
    for j in range(1, len(counts) + 1):
        large = (i for i in range(j) if events[j] + others[j] - events[i] - others[i] >= min_count and best[i][0] >= 0)
        best.append(max(((best[i][0] + value(i, j), i) for i in large), default=(-1.0, 0)))
    starts, j = [], len(counts)
    while j > 0:
        j = best[j][1]
        starts.append(j)
    return [bisect.bisect_right(starts[::-1], i) for i in range(len(counts))]


def category_groups(df: DataFrame, category: str, target: str, min_share: float = 0.05) -> DataFrame:
    """Groups of categories by event rate: ``category``, ``rows``, ``events``, ``rate``, ``group``, ``group_rate``.

    Missing values are group 0, a bin of their own. Beyond ``MANY_CATEGORIES`` categories, those whose rows lie in the same
    thousandth by event rate are joined first, so the driver gets a table of bounded size.
    """
    counts = df.groupBy(F.col(category).alias("category")).agg(F.count("*").alias("rows"), F.sum(target).cast("long").alias("events"))
    counts = counts.withColumn("rate", F.col("events") / F.col("rows")).checkpoint()
    known = counts.where("category IS NOT NULL")
    order = ["rate", "category"]
    if known.count() > MANY_CATEGORIES:
        placed = with_scalars(running_total(known, order, ["rows"]), known.agg(F.sum("rows").alias("_all")))
        known = placed.withColumn("_part", F.ceil(F.col("cum_rows") * MANY_CATEGORIES / F.col("_all"))).checkpoint()
    else:
        known = known.withColumn("_part", F.row_number().over(Window.orderBy(*order))).checkpoint()
    parts = known.groupBy("_part").agg(F.sum("rows").alias("rows"), F.sum("events").alias("events")).orderBy("_part").collect()
    cut = best_category_cut([(r["events"], r["rows"] - r["events"]) for r in parts], min_share * sum(r["rows"] for r in parts))
    groups = {}
    for r, g in zip(parts, cut):
        rows, events = groups.get(g, (0, 0))
        groups[g] = rows + r["rows"], events + r["events"]
    table = [(r["_part"], g, groups[g][1] / groups[g][0]) for r, g in zip(parts, cut)]
    named = df.sparkSession.createDataFrame(table, "_part long, group int, group_rate double")
    out = ["category", "rows", "events", "rate", "group", "group_rate"]
    missing = counts.where("category IS NULL").withColumns({"group": F.lit(0), "group_rate": F.col("rate")})
    return known.join(F.broadcast(named), "_part").select(*out).union(missing.select(*out))
