"""Shards of near-equal bytes by a k-d tree over document metadata."""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.llm.common import running_total, table
from cardlens.session import checkpoint_dir

SHARDS = 24
DIMENSION_BITS = 48
ROUND_BITS = 10
TOLERANCE = 0.001
SLICE_ROWS = 20_000


@dataclass
class Node:
    """A box of the tree that is still to hold ``leaves`` shards, ``first`` being its first."""

    first: int
    leaves: int
    sides: dict[str, int]
    bounds: dict[str, int]
    split: tuple[str, int] | None = None
    children: list[Node] = field(default_factory=list)


def category(value: Column, row: Column) -> Column:
    """Coordinate of a category: its hash leads, the row's hash spreads its rows."""
    return F.shiftleft(F.pmod(F.xxhash64(value), F.lit(1 << 16)), 32) + F.pmod(row, F.lit(1 << 32))


def magnitude(value: Column, row: Column) -> Column:
    """Coordinate of a size: its logarithm leads, the row's hash breaks ties."""
    step = F.least(F.lit((1 << 24) - 1), F.floor(F.log2(F.greatest(F.coalesce(value, F.lit(0)), F.lit(0)) + 1) * (1 << 18)))
    return F.shiftleft(step.cast("long"), 24) + F.pmod(row, F.lit(1 << 24))


def _number(nodes: list[Node], value: dict[int, Column | int]) -> Column:
    """``value`` of the node whose box holds the row."""
    out = F.lit(None)
    for node in nodes:
        inside = F.lit(True)
        for name, low in node.bounds.items():
            high = low + node.sides[name]
            if low > 0:
                inside = inside & (F.col(name) >= low)
            if high < 1 << DIMENSION_BITS:
                inside = inside & (F.col(name) < high)
        out = F.when(inside, value[node.first]).otherwise(out)
    return out


def _medians(points: DataFrame, nodes: list[Node]) -> dict[int, tuple[str, int]]:
    """Weighted median (or the share that the leaves ask for) of each node along its widest side.

    Each round counts bytes in 2**ROUND_BITS bins of the interval that holds the cut and
    keeps one bin. Only the bins' sums come back: at most nodes x 2**ROUND_BITS rows.
    """
    widest = {n.first: max(n.sides, key=lambda d: (n.sides[d], d)) for n in nodes}
    low = {n.first: n.bounds[widest[n.first]] for n in nodes}
    width = {n.first: n.sides[widest[n.first]] for n in nodes}
    below = dict.fromkeys(low, 0)
    total: dict[int, int] = {}
    open_nodes = [n for n in nodes if width[n.first]]  # an empty box is cut at its edge
    while open_nodes:
        step = {n.first: max(1, -(-width[n.first] >> ROUND_BITS)) for n in open_nodes}
        place = {n.first: F.floor((F.col(widest[n.first]) - low[n.first]) / step[n.first]) for n in open_nodes}
        binned = points.select(
            _number(open_nodes, {n.first: F.lit(n.first) for n in open_nodes}).alias("node"),
            _number(open_nodes, place).alias("bin"),
            "size",
        )
        most = max(-(-width[n.first] // step[n.first]) for n in open_nodes)
        sums = binned.where(F.col("node").isNotNull()).withColumn(
            "bin", F.greatest(F.lit(-1), F.least(F.col("bin"), F.lit(most)))
        )
        bins: dict[int, dict[int, int]] = {n.first: {} for n in open_nodes}
        for node, at, size in sums.groupBy("node", "bin").agg(F.sum("size")).collect():
            bins[node][at] = size
        still = []
        for n in open_nodes:
            k = n.first
            total.setdefault(k, sum(bins[k].values()))
            wanted = total[k] * (n.leaves // 2) / n.leaves
            count = -(-width[k] // step[k])
            passed = below[k]
            for at in range(count):
                size = bins[k].get(at, 0)
                if passed + size >= wanted or at == count - 1:
                    break
                passed += size
            over = passed + size - wanted
            fine = min(over, wanted - passed) <= TOLERANCE * total[k] / n.leaves
            if fine or step[k] == 1:
                low[k] += step[k] * (at + (over < wanted - passed))
            else:
                low[k], width[k], below[k] = low[k] + step[k] * at, step[k], passed
                still.append(n)
        open_nodes = still
    return {k: (widest[k], low[k]) for k in low}


def grow_tree(points: DataFrame, dimensions: list[str], shards: int) -> list[Node]:
    """Leaves of the tree; ``points`` has ``size`` and 48-bit coordinates and is read per level."""
    whole = 1 << DIMENSION_BITS
    level = [Node(0, shards, dict.fromkeys(dimensions, whole), dict.fromkeys(dimensions, 0))]
    done = []
    while level:
        done += [n for n in level if n.leaves == 1]
        level = [n for n in level if n.leaves > 1]
        cuts = _medians(points, level)
        halves = []
        for n in level:
            name, at = cuts[n.first]
            left = at - n.bounds[name]
            few = n.leaves // 2
            halves += [
                Node(n.first, few, n.sides | {name: left}, dict(n.bounds)),
                Node(n.first + few, n.leaves - few, n.sides | {name: n.sides[name] - left}, n.bounds | {name: at}),
            ]
        level = halves
    return done


def shard_documents(docs: DataFrame, shards: int | None = SHARDS, target_bytes: int | None = None) -> DataFrame:
    """The rows of ``docs``, texts included, with ``size``, ``text_crc32``, ``shard`` and ``slot``.

    ``docs`` has ``doc_id``, ``text``, ``lang`` and ``source``. The table is split at weighted
    medians along the widest of language, source and text length until there are
    ``shards`` leaves, or as many as ``target_bytes`` asks for. The size is the text's UTF-8
    bytes plus 8. Null texts count as empty; null metadata is a value of its own. Rows that
    share all metadata, repeated rows included, are spread by a hash, so a source with a
    third of the table or a large group of copies is split like any other; only rows
    equal in id, text, language and source stay together. So a row's shard doesn't depend on the files it was read from.
    ``slot`` counts from 0 in each shard. New columns replace those of the same name. An empty table gives an empty result. The rows are written once to the folder
    for checkpoints, by columns, so that the tree reads no texts.
    """
    text = F.coalesce("text", F.lit(""))
    row = F.xxhash64("doc_id", "text", "lang", "source")
    measured = docs.drop("shard", "slot").withColumns({"size": F.octet_length(text).cast("long") + 8, "text_crc32": F.crc32(text.cast("binary")), "_row": row})
    path = f"{checkpoint_dir(docs.sparkSession)}/shards-{uuid.uuid4().hex}"
    measured.withColumns(
        {
            "_lang": category(F.col("lang"), F.xxhash64("_row", F.lit(1))),
            "_source": category(F.col("source"), F.xxhash64("_row", F.lit(2))),
            "_length": magnitude(F.col("size"), F.xxhash64("_row", F.lit(3))),
        }
    ).write.parquet(path)
    placed = docs.sparkSession.read.parquet(path)
    rows, total = placed.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    if target_bytes:
        shards = max(1, -(-total // target_bytes))
    leaves = grow_tree(placed, ["_length", "_source", "_lang"], shards)
    shard = _number(leaves, {n.first: F.lit(n.first) for n in leaves}).cast("int")
    numbered = placed.withColumns({"shard": shard, "_one": F.lit(1)})
    slots = running_total(numbered, "shard", ["_row"], "_one", rows, slice_rows=SLICE_ROWS)
    return slots.withColumnRenamed("before", "slot").drop("_row", "_lang", "_source", "_length", "_one")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text", "lang", "source")
    return shard_documents(docs).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
