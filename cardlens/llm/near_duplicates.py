"""Near-duplicate texts: a similarity join on word n-grams with Bayesian pruning of candidates.

Texts that agree on a band of MinHash values are candidates. Candidates that hang together are compared in blocks:
MinHash values a few at a time, dropping a pair once it is improbable that it reaches the threshold, and the rest
exactly. Pairs stay inside the task that compares them; only links to a group's first member and counts leave it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.llm.common import broadcast_if_small, stored, table

WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_ROWS = 26, 6
TOLERANCE = 1e-6
STEP = 13
BLOCK = 384
SLICE = 1 << 19
BASE = 0x9E3779B97F4A7C15


@lru_cache(1)
def _powers(size: int = 2 * SLICE) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    steps = (np.full(size, b, np.uint64) for b in (BASE, pow(BASE, -1, 1 << 64)))
    return tuple(np.append(np.uint64(1), np.cumprod(s)) for s in steps)


@lru_cache(1)
def _minhash_factors() -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng(11)
    n = BANDS * BAND_ROWS
    return random.integers(0, 1 << 31, n, np.uint32) * np.uint32(2) + np.uint32(1), random.integers(0, 1 << 32, n, np.uint32)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: bytes) -> np.ndarray:
    """Hash of each word, words being runs of bytes above the blank; long texts are read slice by slice."""
    data = np.frombuffer(text, np.uint8)
    out = []
    start = 0
    while start < len(data):
        end = min(len(data), start + SLICE)
        if end < len(data):  # end the slice at a blank
            gap = np.flatnonzero(data[start:end] <= 32)
            while not len(gap) and end < len(data):
                end = min(len(data), end + SLICE)
                gap = np.flatnonzero(data[end - SLICE : end] <= 32) + (end - SLICE - start)
            end = start + int(gap[-1]) + 1 if len(gap) and end < len(data) else end
        part = data[start:end]
        inside = np.concatenate([[False], part > 32, [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        first, last = edges[::2], edges[1::2]
        up, down = _powers() if len(part) < 2 * SLICE else _powers.__wrapped__(len(part))
        sums = np.append(np.uint64(0), np.cumsum((part.astype(np.uint64) + np.uint64(1)) * up[: len(part)]))
        out.append(_mixed((sums[last] - sums[first]) * down[first]))
        start = end
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def shingle_set(text: bytes) -> np.ndarray:
    """Sorted distinct hashes of runs of ``WORDS`` words; of the whole text if it is shorter, none if it has no word."""
    words = word_hashes(text)
    if not len(words):
        return words
    size = min(WORDS, len(words))
    n = len(words) - size + 1
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = _mixed(total + words[k : k + n])
    return np.unique(total)


def minhash(shingles: np.ndarray) -> np.ndarray:
    a, b = _minhash_factors()
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    out = np.full(len(a), 0xFFFFFFFF, np.uint32)
    for start in range(0, len(low), 4096):
        part = low[start : start + 4096]
        np.minimum(out, (part[None, :] * a[:, None] + b[:, None]).min(axis=1), out=out)
    return out


@lru_cache(1)
def least_matches() -> list[tuple[int, int]]:
    """After how many MinHash values a pair needs how many matches to stay.

    With a uniform prior, the similarity of a pair with m matches among n values follows a Beta(m + 1, n - m + 1)
    distribution. A pair goes once the chance that it reaches ``SIMILARITY`` is below ``TOLERANCE``. For whole numbers that
    chance is a binomial sum.
    """
    out = []
    for n in range(STEP, BANDS * BAND_ROWS + 1, STEP):
        chance, m = 0.0, -1
        while chance < TOLERANCE:
            m += 1
            chance += math.comb(n + 1, m) * SIMILARITY**m * (1 - SIMILARITY) ** (n + 1 - m)
        out.append((n, m))
    return out


def similar_pairs(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Those of the given pairs whose sets have a Jaccard similarity of at least ``SIMILARITY``."""
    signs = np.array([minhash(s) for s in sets]).T.copy()
    matches, done = np.zeros(len(left), np.int16), 0
    for n, least in least_matches():
        for row in signs[done:n]:
            matches += row[left] == row[right]
        keep = matches >= least
        left, right, matches, done = left[keep], right[keep], matches[keep], n
        if not len(left):
            return left, right
    used = np.unique(np.concatenate([left, right]))
    place = np.zeros(len(sets), np.int64)
    place[used] = np.arange(len(used))
    sizes = np.array([len(sets[i]) for i in used])
    value, column, held = np.unique(np.concatenate([sets[i] for i in used]), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(used)), sizes)
    shared = held[column] > 1
    number = np.cumsum(held > 1) - 1
    row, column = row[shared], number[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    both = np.zeros((len(used), len(used)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, [start, start + 4096])
        table_ = np.zeros((len(used), 4096), np.float32)
        table_[row[a:b], column[a:b] - start] = 1
        both += table_ @ table_.T
    a, b = place[left], place[right]
    common = both[a, b]
    keep = common >= SIMILARITY * (sizes[a] + sizes[b] - common) - 1e-3
    return left[keep], right[keep]


def _first_of_group(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of n members the smallest member that links lead to."""
    first = np.arange(n)
    while True:
        before = first.copy()
        np.minimum.at(first, left, before[right])
        np.minimum.at(first, right, before[left])
        first = first[first]
        if (first == before).all():
            return first


def connected_groups(links: DataFrame) -> DataFrame:
    """``node`` and ``group``, the smallest node that links lead to, for all nodes of ``links`` (``a``, ``b``).

    Each round takes the smallest group of the neighbours and then follows that group's own. The groups only
    fall, so an unchanged sum ends the rounds.
    """
    links = stored(links.union(links.select("b", "a")).distinct())
    groups = stored(links.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("group")))
    total = None
    while (now := groups.agg(F.sum(F.col("group").cast("decimal(38, 0)"))).first()[0]) != total:
        total = now
        near = links.join(groups, F.col("b") == F.col("node")).select(F.col("a").alias("node"), "group")
        lower = groups.union(near).groupBy("node").agg(F.min("group").alias("group"))
        up = groups.select(F.col("node").alias("_node"), F.col("group").alias("_group"))
        groups = stored(
            lower.join(up, F.col("group") == F.col("_node"), "left").select("node", F.least("group", "_group").alias("group"))
        )
    return groups


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Near-duplicate group and number of links of each row: ``doc_id``, ``group_id``, ``same_text_id``, ``links``.

    Two texts are linked if the sets of their five-word runs have a Jaccard similarity of at least 0.8; case and white
    space don't count, and a text of fewer words is one run. ``links`` is the number of other rows linked to the row, copies included. ``group_id`` is the smallest
    ``doc_id`` that links lead to, ``same_text_id`` the smallest one with the same set. Null, empty and blank texts have
    no links and are groups of their own. Rows with a null ``doc_id`` are left out; rows that repeat a ``doc_id`` count each.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.utf8_lower(pc.fill_null(batch.column(1), "")).cast(pa.binary())
            high, low, bands = [], [], []
            for text in texts:
                shingles = shingle_set(text.as_py())
                if not len(shingles):
                    high.append(None), low.append(None), bands.append(None)
                    continue
                high.append(int(shingles.sum(dtype=np.uint64).view(np.int64)))
                low.append(int(np.bitwise_xor.reduce(_mixed(shingles)).view(np.int64)))
                rows = minhash(shingles).reshape(BANDS, BAND_ROWS).astype(np.uint64)
                value = np.arange(BANDS, dtype=np.uint64)
                for k in range(BAND_ROWS):
                    value = _mixed(value * np.uint64(BASE) + rows[:, k])
                bands.append(value.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(high, pa.int64()), pa.array(low, pa.int64()), pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "high", "low", "bands"],
            )

    docs = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text")
    described = stored(docs.mapInArrow(describe, "doc_id long, high long, low long, bands array<long>"))
    filled = described.where("high IS NOT NULL")
    # From here on a set stands for all rows that share it.
    sets = filled.groupBy("high", "low").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    firsts = filled.select("doc_id", "high", "low").join(sets, ["high", "low"])
    members = stored(firsts.select("doc_id", "first", "copies"))
    alone = members.where("doc_id = first").select("doc_id", "copies").distinct()
    bands = filled.join(alone, "doc_id").select("doc_id", F.explode("bands").alias("band"))
    buckets = bands.groupBy("band").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("_last")).where("a < _last")
    candidates = bands.join(buckets, "band").where("doc_id <> a").select("a", F.col("doc_id").alias("b"))
    groups = connected_groups(candidates)

    sizes = groups.groupBy("group").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = groups.join(sizes, "group").join(alone, F.col("node") == F.col("doc_id"))
    placed = placed.select("doc_id", "copies", "group", "blocks", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int").alias("block"))
    texts = docs.join(broadcast_if_small(placed), "doc_id").dropDuplicates(["doc_id"])
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    paired = texts.select("doc_id", "text", "copies", "group", "block", other).select(
        "*", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two")
    )

    def compare(batch: pa.Table) -> pa.Table:
        batch = batch.sort_by("doc_id")
        keys, copies, block = (batch.column(c).to_numpy() for c in ("doc_id", "copies", "block"))
        sets_ = [shingle_set(t.as_py()) for t in pc.utf8_lower(batch.column("text")).cast(pa.binary())]
        left, right = np.triu_indices(len(keys), 1)
        if batch.column("one")[0].as_py() != batch.column("two")[0].as_py():
            across = block[left] != block[right]
            left, right = left[across], right[across]
        left, right = similar_pairs(sets_, left, right)
        links = np.bincount(left, copies[right], len(keys)) + np.bincount(right, copies[left], len(keys))
        first = keys[_first_of_group(len(keys), left, right)]
        linked = links > 0
        return pa.table({"b": keys[linked], "a": first[linked], "links": links[linked].astype(np.int64)})

    linked = stored(paired.groupBy("group", "one", "two").applyInArrow(compare, "b long, a long, links long"))
    final = connected_groups(linked.select("a", "b"))
    counts = linked.groupBy("b").agg(F.sum("links").alias("links"))
    found = final.join(counts, F.col("node") == F.col("b"))
    with_links = members.join(found, F.col("first") == F.col("node"), "left").select(
        "doc_id",
        F.coalesce("group", "first").alias("group_id"),
        F.col("first").alias("same_text_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
    )
    blank = described.where("high IS NULL").select(
        "doc_id", F.col("doc_id").alias("group_id"), F.col("doc_id").alias("same_text_id"), F.lit(0).cast("long").alias("links")
    )
    return with_links.union(blank)


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicate_groups(table(spark, sf_dir, "documents"))
