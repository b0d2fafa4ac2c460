"""Nearest neighbours by an inverted vector index.

Vectors are filed in cells around learned centres. A search first looks into the cells nearest to the query; the distance
of its k-th find then rules out every cell that lies wholly farther away. The other cells are searched too, so the answer
is exact, or left out in fast mode. Cells and their queries meet in blocks of bounded size, so neither a crowded cell nor a
popular one falls to a single task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.operators.frames import top_k_within
from cardlens.session import checkpoint_dir

MAX_CELLS = 16_384
SAMPLE_PER_CELL = 16
BLOCK = 4_096
CHUNK = 256


@dataclass
class VectorIndex:
    """``members`` has ``id``, ``vector``, ``cell`` and ``block``; the arrays have one entry a cell."""

    members: DataFrame
    centres: np.ndarray
    radii: np.ndarray
    sizes: np.ndarray
    copies: int


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T, 0))


def _nearest(rows: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    parts = [_distances(rows[i : i + CHUNK], centres) for i in range(0, len(rows), CHUNK)]
    return np.concatenate([p.argmin(axis=1) for p in parts]), np.concatenate([p.min(axis=1) for p in parts])


def learn_centres(rows: np.ndarray, cells: int, rounds: int = 4) -> np.ndarray:
    """Centres of at most ``cells`` groups of ``rows``, by a few rounds of k-means."""
    centres = np.unique(rows, axis=0)
    centres = centres[np.random.default_rng(3).permutation(len(centres))[:cells]]
    for _ in range(rounds):
        cell = _nearest(rows, centres)[0]
        counts = np.bincount(cell, minlength=len(centres))
        sums = np.array([np.bincount(cell, column, len(centres)) for column in rows.T]).T
        centres = sums[counts > 0] / counts[counts > 0, None]
    return centres


def build_index(vectors: DataFrame, most: int, cells: int | None = None) -> VectorIndex:
    """File ``vectors`` (``id``, ``vector``: arrays of one length without nulls) for searches of up to ``most`` neighbours.

    Centres are learned from a sample of ``SAMPLE_PER_CELL`` rows a cell, every row is filed. There are as many cells as the
    square root of the rows, ``MAX_CELLS`` at most. Of rows with equal vectors only the ``most`` smallest ids can ever be
    an answer, so only these are kept.
    """
    checkpoint_dir(vectors.sparkSession)
    kept = top_k_within(vectors.select("id", "vector"), ["vector"], [F.col("id")], most, "_copy").drop("_copy").checkpoint()
    cells = cells or min(MAX_CELLS, max(1, round(kept.count() ** 0.5)))
    sample = kept.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_PER_CELL * cells).select("vector").toArrow()
    centres = learn_centres(_matrix(sample["vector"]), cells) if len(sample) else np.zeros((0, 1))
    sent = vectors.sparkSession.sparkContext.broadcast(centres)

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                cell, away = _nearest(_matrix(batch.column("vector")), sent.value)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell), pa.array(away)], ["id", "vector", "cell", "away"])

    kind = kept.schema["id"].dataType.simpleString()
    filed = kept.mapInArrow(file, f"id {kind}, vector array<double>, cell long, away double").checkpoint()
    held = filed.groupBy("cell").agg(F.count("*").alias("n"), F.max("away").alias("radius")).toArrow()
    radii, sizes = np.zeros(len(centres)), np.zeros(len(centres), np.int64)
    radii[held["cell"].to_numpy()], sizes[held["cell"].to_numpy()] = held["radius"].to_numpy(), held["n"].to_numpy()
    blocks = F.get(F.array(*map(F.lit, _blocks(sizes).tolist())), F.col("cell").cast("int")) if len(sizes) else F.lit(1)
    members = filed.select("id", "vector", "cell", F.pmod(F.xxhash64("id"), blocks).alias("block"))
    return VectorIndex(members, centres, radii, sizes, most)


def _blocks(sizes: np.ndarray) -> np.ndarray:
    return np.maximum(1, -(-sizes // BLOCK))


def _compare(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Up to ``k`` nearest members for each query of a block; equally near ones by their id."""

    def compare(queries: pa.Table, members: pa.Table) -> pa.Table:
        members = members.sort_by("id")
        rows, columns, squares = [np.zeros(0, int)], [np.zeros(0, int)], [np.zeros(0)]
        if len(members) and len(queries):
            sought, there = _matrix(queries["vector"]), _matrix(members["vector"])
            for start in range(0, len(sought), CHUNK):
                own = sought[start : start + CHUNK]
                rough = _distances(own, there) ** 2
                limit = np.partition(rough, min(k, len(there)) - 1, axis=1)[:, min(k, len(there)) - 1]
                scale = (own * own).sum(axis=1) + (there * there).sum(axis=1).max()
                row, column = np.nonzero(rough <= (limit + 1e-12 * scale)[:, None])  # rounding must not decide
                square = ((own[row] - there[column]) ** 2).sum(axis=1)
                order = np.lexsort((column, square, row))
                row, column, square = row[order], column[order], square[order]
                best = np.arange(len(row)) - np.searchsorted(row, row) < k
                rows.append(row[best] + start), columns.append(column[best]), squares.append(square[best])
        found = [queries["query"].take(np.concatenate(rows)), members["id"].take(np.concatenate(columns)), pa.array(np.concatenate(squares))]
        return pa.table(found, ["query", "neighbour", "square"])

    return compare


def search(index: VectorIndex, queries: DataFrame, k: int, probes: int = 4, exact: bool = True) -> DataFrame:
    """The ``k`` nearest members of each row of ``queries`` (``id``, ``vector``): ``query``, ``rank``, ``neighbour``, ``distance``.

    Equally near members come by their id. ``probes`` cells are searched at first, more if they hold under ``k`` rows.
    Without ``exact`` the search ends there and may miss neighbours in other cells. Queries must have unique ids.
    """
    if k > index.copies:
        raise ValueError(f"the index is built for up to {index.copies} neighbours")
    spark = queries.sparkSession
    kind, own = (df.schema["id"].dataType.simpleString() for df in (queries, index.members))
    result = f"query {kind}, neighbour {own}, square double"
    if not len(index.centres):
        return spark.createDataFrame([], f"query {kind}, rank int, neighbour {own}, distance double")
    sent = spark.sparkContext.broadcast((index.centres, index.radii, index.sizes))
    visit = f"query {kind}, vector array<double>, cell long"

    def visits(first: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        """The cells that a query looks into at first, or those left that may hold something as near as ``reach``."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            centres, radii, sizes = sent.value
            for batch in batches:
                for part in (batch.slice(i, CHUNK) for i in range(0, len(batch), CHUNK)):
                    away = _distances(_matrix(part.column("vector")), centres)
                    order = np.argsort(away, axis=1, kind="stable")
                    before = np.cumsum(sizes[order], axis=1) - sizes[order]
                    early = np.zeros_like(away, bool)
                    np.put_along_axis(early, order, (before < k) | (np.arange(len(centres)) < probes), axis=1)
                    if not first:
                        reach = part.column("reach").to_numpy()[:, None]
                        early = ~early & (away - radii <= reach + 1e-7 * (1 + away))
                    row, cell = np.nonzero(early & (sizes > 0))
                    yield pa.RecordBatch.from_arrays(
                        [part.column("query").take(pa.array(row)), part.column("vector").take(pa.array(row)), pa.array(cell)],
                        ["query", "vector", "cell"],
                    )

        return run

    def found_in(cells: DataFrame) -> DataFrame:
        cells = cells.checkpoint()
        asked = cells.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).cast("long").alias("parts"))
        held = spark.createDataFrame(list(enumerate(_blocks(index.sizes).tolist())), "cell long, blocks long")
        of_cell = F.broadcast(asked.join(held, "cell"))  # one row a cell
        there = cells.join(of_cell, "cell").select(
            "query", "vector", "cell", F.pmod(F.xxhash64("query"), "parts").alias("part"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
        )
        members = index.members.join(of_cell, "cell").select("id", "vector", "cell", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "block")
        keys = ["cell", "part", "block"]
        return there.groupBy(*keys).cogroup(members.groupBy(*keys)).applyInArrow(_compare(k), result)

    asked = queries.select(F.col("id").alias("query"), "vector")
    best = lambda df: top_k_within(df, ["query"], [F.col("square"), F.col("neighbour")], k)
    found = best(found_in(asked.mapInArrow(visits(True), visit)))
    if exact:
        found = found.drop("rank").checkpoint()
        reach = found.groupBy("query").agg(F.sqrt(F.max("square")).alias("reach"))
        found = best(found.union(found_in(asked.join(reach, "query").mapInArrow(visits(False), visit))))
    return found.select("query", "rank", "neighbour", F.sqrt("square").alias("distance"))
