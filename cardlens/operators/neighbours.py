"""k-nearest-neighbour votes and density clusters.

:func:`density_clusters` is DBSCAN on a grid: identical positions are merged with a
weight first, cells of side ``eps / sqrt(2)`` holding ``min_pts`` or more
points are core without any distance test, the rest count neighbours through
a join with the nearby cells. Which core cells belong together is decided by boxes around
parts of their points, so dense cells are not compared point by point. They are linked into
clusters by iterative min-label propagation with the lineage cut by checkpoints.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlens.operators.vectorindex import build_index, search

COMPARISONS_A_POINT = 32
FINEST_LEVEL = 40


def _cells(cols: list[str], width: float) -> list[Column]:
    return [F.floor(F.col(c) / F.lit(width)).cast("long").alias(f"_c{i}") for i, c in enumerate(cols)]


def _near_cells(df: DataFrame, cols: list[str], width: float, reach: int, keep: list[str]) -> DataFrame:
    """``keep`` columns of each row repeated once per cell within ``reach`` cells
    of its own, with that cell's key in columns _c0, _c1, ...

    The offsets are one constant array, so the plan stays small whatever the
    number of dimensions."""
    offsets = F.array(*[F.array(*[F.lit(o) for o in off])
                        for off in itertools.product(range(-reach, reach + 1), repeat=len(cols))])
    rep = df.select(*keep, F.explode(offsets).alias("_off"))
    return rep.select(*keep, *[(F.floor(F.col(c) / F.lit(width)).cast("long") + F.col("_off")[i]).alias(f"_c{i}")
                               for i, c in enumerate(cols)])


def knn(train: DataFrame, test: DataFrame, features: list[str], k: int, id_col: str, label_col: str) -> DataFrame:
    """The ``k`` nearest training rows of every test row by Euclidean distance.

    Ties are broken by the smaller training id. Rows need non-null features.
    Returns ``id_col``, ``rank``, ``neighbour``, ``distance`` and the neighbour's
    ``label_col`` (fewer than ``k`` ranks only if training has fewer rows).
    """
    vector = F.array(*[F.col(c).cast("double") for c in features]).alias("vector")
    index = build_index(train.select(F.col(id_col).alias("id"), vector), k)
    found = search(index, test.select(F.col(id_col).alias("id"), vector), k)
    labels = train.select(F.col(id_col).alias("neighbour"), label_col)
    return found.join(labels, "neighbour").select(F.col("query").alias(id_col), "rank", "neighbour", "distance", label_col)


def majority_vote(neigh: DataFrame, id_col: str, label_col: str, tie: int = 1) -> DataFrame:
    """Majority 0/1 label among each row's neighbours; a tie takes ``tie``."""
    g = neigh.groupBy(id_col).agg(F.sum(label_col).alias("_pos"), F.count(F.lit(1)).alias("_n"))
    twice = 2 * F.col("_pos")
    pred = F.when(twice > F.col("_n"), 1).when(twice < F.col("_n"), 0).otherwise(tie)
    return g.select(id_col, pred.cast("int").alias("predicted"))


def _propagate_min(edges: DataFrame, nodes: DataFrame, checkpoint: bool = True) -> DataFrame:
    """Connected components: every node gets the smallest node id it is linked to.

    ``edges`` (a, b) undirected, ``nodes`` (node); returns (node, component).
    """
    und = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    if checkpoint:
        und = und.checkpoint()
    lab = nodes.select("node", F.col("node").alias("comp"))
    while True:
        nb = und.join(lab.withColumnRenamed("node", "b"), "b").groupBy("a").agg(F.min("comp").alias("m"))
        new = lab.join(nb.withColumnRenamed("a", "node"), "node", "left").select(
            "node", F.least("comp", F.coalesce("m", "comp")).alias("comp"))
        # Pointer jumping: take the label of the label, halving chain lengths.
        hop = new.alias("x").join(new.alias("y"), F.col("x.comp") == F.col("y.node"), "left").select(
            F.col("x.node").alias("node"), F.least(F.col("x.comp"), F.coalesce(F.col("y.comp"), F.col("x.comp"))).alias("comp"))
        if checkpoint:
            hop = hop.checkpoint()
        changed = hop.alias("n").join(lab.alias("o"), "node").where(F.col("n.comp") != F.col("o.comp")).limit(1).count()
        lab = hop
        if changed == 0:
            return lab


def _linked_cells(core: DataFrame, side: float, eps: float, checkpoint: bool = True) -> DataFrame:
    """Pairs (a, b) of cells of width ``side`` that hold points of ``core`` (x, y) within ``eps`` of each other.

    The boxes around two sets of points tell whether all of their points are that close, or none. Where they leave it
    open, the sets are halved along both axes and the parts compared. What is open in the end is compared point by
    point, as soon as that takes no more than ``COMPARISONS_A_POINT`` comparisons for each point of ``core``.
    """
    eps2 = eps * eps
    number = core.count()
    offsets = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"))
                        for i, j in itertools.product(range(-2, 3), repeat=2) if (i, j) > (0, 0)])

    def place(level: int) -> list[Column]:
        return [F.floor(F.col(c) / F.lit(side) * F.lit(float(2**level))).cast("long").alias(k) for c, k in (("x", "i"), ("y", "j"))]

    def boxes(level: int, name: str) -> DataFrame:
        ends = [f(c).alias(f"{c}{k}") for c in "xy" for k, f in enumerate((F.min, F.max))]
        found = core.groupBy(*place(level)).agg(F.count(F.lit(1)).cast("double").alias("n"), *ends)
        return found.select(F.struct(*found.columns).alias(name))

    def within(name: str, outer: str) -> Column:
        return (F.shiftright(f"{name}.i", 1) == F.col(f"{outer}.i")) & (F.shiftright(f"{name}.j", 1) == F.col(f"{outer}.j"))

    def squared(gap: Callable[[str], Column]) -> Column:
        return gap("x") * gap("x") + gap("y") * gap("y")

    between = lambda c: F.greatest(F.col(f"q.{c}0") - F.col(f"p.{c}1"), F.col(f"p.{c}0") - F.col(f"q.{c}1"), F.lit(0.0))
    across = lambda c: F.greatest(F.col(f"q.{c}1") - F.col(f"p.{c}0"), F.col(f"p.{c}1") - F.col(f"q.{c}0"))
    near = boxes(0, "p").withColumn("_off", F.explode(offsets))
    pairs = near.join(boxes(0, "q"), (F.col("p.i") + F.col("_off.i") == F.col("q.i")) & (F.col("p.j") + F.col("_off.j") == F.col("q.j")))
    links = []
    for level in range(FINEST_LEVEL):
        cell = lambda name: F.struct(*[F.shiftright(f"{name}.{k}", level).alias(c) for k, c in (("i", "_c0"), ("j", "_c1"))])
        close = pairs.where(squared(between) <= eps2).select("p", "q", cell("p").alias("a"), cell("q").alias("b"), (squared(across) <= eps2).alias("all"))
        close = close.checkpoint() if checkpoint else close.cache()
        links.append(close.where("all").select("a", "b").distinct())
        left = close.where("NOT all").join(links[-1], ["a", "b"], "left_anti")
        comparisons = left.agg(F.sum(F.col("p.n") * F.col("q.n"))).first()[0] or 0
        if comparisons <= COMPARISONS_A_POINT * number:
            break
        outer = left.select(F.col("p").alias("_p"), F.col("q").alias("_q"))
        pairs = outer.join(boxes(level + 1, "p"), within("p", "_p")).join(boxes(level + 1, "q"), within("q", "_q"))
    if comparisons:
        placed = core.select("x", "y", *place(level))
        one, other = [placed.select(F.struct("x", "y").alias(f"_{k}"), F.col("i").alias(f"{k}i"), F.col("j").alias(f"{k}j")) for k in "pq"]
        each = left.select("a", "b", *[F.col(f"{k}.{c}").alias(f"{k}{c}") for k in "pq" for c in "ij"]).join(one, ["pi", "pj"]).join(other, ["qi", "qj"])
        links.append(each.where(squared(lambda c: F.col(f"_p.{c}") - F.col(f"_q.{c}")) <= eps2).select("a", "b").distinct())
    return reduce(DataFrame.unionByName, links)


def density_clusters(points: DataFrame, id_col: str, x: str, y: str, eps: float, min_pts: int,
                     checkpoint: bool = True) -> DataFrame:
    """DBSCAN of 2-D points: ``id_col``, ``cluster`` (-1 for noise), ``is_core``.

    A point is core with at least ``min_pts`` points (itself included) within
    distance ``eps``; core points within ``eps`` of each other share a cluster;
    a non-core point within ``eps`` of a core point joins the cluster of one
    such point. Cluster numbers are 0, 1, ... in order of their smallest cell.
    """
    s = eps / math.sqrt(2.0)
    reach = 2  # cells of side eps/sqrt(2): a point within eps is at most two cells away
    eps2 = F.lit(eps * eps)
    pos = points.groupBy(F.col(x).alias("x"), F.col(y).alias("y")).agg(F.count(F.lit(1)).alias("w")).select(
        "x", "y", "w",
        F.floor(F.col("x") / s).cast("long").alias("_c0"), F.floor(F.col("y") / s).cast("long").alias("_c1"))
    cellw = pos.groupBy("_c0", "_c1").agg(F.sum("w").alias("cw"))
    pos = pos.join(cellw, ["_c0", "_c1"])
    if checkpoint:
        pos = pos.checkpoint()
    # Points of a cell holding min_pts or more are all within eps of each other: core.
    sparse = pos.where(F.col("cw") < min_pts)
    near = _near_cells(sparse, ["x", "y"], s, reach, ["x", "y"])
    counts = near.alias("p").join(pos.alias("q"), ["_c0", "_c1"]).where(
        (F.col("p.x") - F.col("q.x")) ** 2 + (F.col("p.y") - F.col("q.y")) ** 2 <= eps2
    ).groupBy(F.col("p.x").alias("x"), F.col("p.y").alias("y")).agg(F.sum("q.w").alias("n_eps"))
    flagged = pos.join(counts, ["x", "y"], "left").withColumn(
        "is_core", (F.col("cw") >= min_pts) | (F.coalesce(F.col("n_eps"), F.lit(0)) >= min_pts))
    if checkpoint:
        flagged = flagged.checkpoint()
    core = flagged.where("is_core").select("x", "y", "_c0", "_c1")
    cell_id = F.struct(F.col("_c0"), F.col("_c1"))
    # Two core cells are linked when some core points of theirs lie within eps.
    links = _linked_cells(core, s, eps, checkpoint)
    nodes = core.select(cell_id.alias("node")).distinct()
    comp = _propagate_min(links, nodes, checkpoint)
    number = comp.select("comp").distinct().withColumn(
        "cluster", (F.dense_rank().over(Window.orderBy("comp")) - 1).cast("int"))
    cell_cluster = comp.join(number, "comp").select(F.col("node._c0").alias("_c0"), F.col("node._c1").alias("_c1"), "cluster")
    core_pos = flagged.where("is_core").join(cell_cluster, ["_c0", "_c1"]).select("x", "y", "cluster")
    # Border points: the smallest cluster among core points within eps.
    border = _near_cells(flagged.where(~F.col("is_core")), ["x", "y"], s, reach, ["x", "y"]).alias("p").join(
            flagged.where("is_core").join(cell_cluster, ["_c0", "_c1"]).alias("q"), ["_c0", "_c1"]).where(
            (F.col("p.x") - F.col("q.x")) ** 2 + (F.col("p.y") - F.col("q.y")) ** 2 <= eps2
        ).groupBy(F.col("p.x").alias("x"), F.col("p.y").alias("y")).agg(F.min("q.cluster").alias("cluster"))
    labelled = flagged.select("x", "y", "is_core").join(core_pos.unionByName(border), ["x", "y"], "left")
    pts = points.select(id_col, F.col(x).alias("x"), F.col(y).alias("y"))
    return pts.join(labelled, ["x", "y"]).select(
        id_col, F.coalesce("cluster", F.lit(-1)).cast("int").alias("cluster"), "is_core")
