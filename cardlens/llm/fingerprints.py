"""Document fingerprints by winnowing: the smallest k-gram hash of every window, with its position."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlens.llm.common import table

GRAM = 24
WINDOW = 25
BASE = 0x9E3779B97F4A7C15 | 1
BLOCK = 1 << 18


@lru_cache(1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, for one block and one k-gram."""
    inverse = pow(BASE, -1, 1 << 64)
    ones = np.ones(BLOCK + 4096, np.uint64)
    return tuple(np.cumprod(np.where(np.arange(len(ones)), ones * np.uint64(b), ones)) for b in (BASE, inverse))


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def gram_hashes(codes: np.ndarray, gram: int) -> np.ndarray:
    """Rolling hash of every run of ``gram`` code points; of the whole text if it is shorter."""
    if not len(codes):
        return np.zeros(0, np.uint64)
    gram = min(gram, len(codes))
    up, down = _powers()
    out = np.empty(len(codes) - gram + 1, np.uint64)
    for start in range(0, len(out), BLOCK):
        part = codes[start : start + BLOCK + gram - 1].astype(np.uint64) + np.uint64(1)
        sums = np.append(np.uint64(0), np.cumsum(part * up[: len(part)]))
        n = len(part) - gram + 1
        out[start : start + n] = (sums[gram:] - sums[:n]) * down[:n]
    return _mixed(out)


def winnow(text: str, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Positions and 32-bit hashes of the chosen k-grams, in order of position.

    Of equal minima the rightmost counts. Texts that share ``gram + window - 1`` characters in a
    row share a chosen k-gram there. An empty text has none, any other has at least one.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    hashes = gram_hashes(codes, gram) >> np.uint64(32)
    if not len(hashes):
        return np.zeros(0, np.int64), np.zeros(0, np.uint32)
    last = np.uint64(0xFFFFFFFF)
    least = hashes << np.uint64(32) | (last - np.arange(len(hashes), dtype=np.uint64))
    reach, window = 1, min(window, len(hashes))
    while reach < window:
        step = min(reach, window - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    chosen = least[np.append(True, least[1:] != least[:-1])]
    return (last - (chosen & last)).astype(np.int64), (chosen >> np.uint64(32)).astype(np.uint32)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of two fingerprints' hashes; 1 for two empty ones."""
    a, b = np.unique(a), np.unique(b)
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared / (len(a) + len(b) - shared) if len(a) or len(b) else 1.0


def digest(positions: np.ndarray, hashes: np.ndarray) -> str:
    """Short name of a fingerprint: equal exactly for equal positions and hashes."""
    return hashlib.blake2b(positions.astype("<i8").tobytes() + hashes.astype("<u4").tobytes(), digest_size=16).hexdigest()


def fingerprint_documents(docs: DataFrame, gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """Fingerprint of each row: ``doc_id``, ``n_chars`` and parallel arrays of positions and hashes.

    Null texts count as empty and have empty arrays. Repeated rows are kept; other columns are dropped.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            chosen = [winnow(t, gram, window) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([len(t) for t in texts], pa.int64()),
                    pa.array([p for p, _ in chosen], pa.list_(pa.int64())),
                    pa.array([h.astype(np.int64) for _, h in chosen], pa.list_(pa.int64())),
                ],
                ["doc_id", "n_chars", "positions", "hashes"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_chars long, positions array<long>, hashes array<long>"
    )


def with_successors(docs: DataFrame) -> DataFrame:
    """Rows in ascending ``doc_id``, cut into stretches that each also hold the row after their last.

    Columns: ``_stretch``, ``_guest`` (true for the row that only follows), ``doc_id`` and ``text``. The row
    after the last of all is the first. Stretches are equal spans of ids, four per shuffle partition; ids that
    are far from evenly spread make them uneven, not wrong.
    """
    rows = docs.select("doc_id", "text")
    low, high = rows.agg(F.min("doc_id"), F.max("doc_id")).first()
    stretches = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    span = ((high or 0) - (low or 0)) // stretches + 1
    placed = rows.withColumn("_stretch", F.floor((F.col("doc_id") - (low or 0)) / span))
    order, everything = Window.orderBy("_stretch"), Window.partitionBy()
    before = F.coalesce(F.lag("_stretch").over(order), F.max("_stretch").over(everything))
    firsts = placed.groupBy("_stretch").agg(F.min("doc_id").alias("_first")).select("_first", before.alias("_before"))
    # One row per stretch, so at most four times the shuffle partitions.
    guests = rows.join(F.broadcast(firsts), F.col("doc_id") == F.col("_first")).select(
        F.col("_before").alias("_stretch"), F.lit(True).alias("_guest"), "doc_id", "text"
    )
    both = placed.select("_stretch", F.lit(False).alias("_guest"), "doc_id", "text").union(guests)
    return both.repartition("_stretch").sortWithinPartitions("_stretch", "_guest", "doc_id", "text")


def compare_with_edits(docs: DataFrame, gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """How the fingerprint of each text holds up when half of the text is replaced.

    The edited text has the last half of the code points replaced by the first as many of the next
    document in ascending ``doc_id``. Null texts count as empty; rows with a null ``doc_id`` are left out. Of
    rows that share a ``doc_id`` each is followed by the next in order of text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            out = []
            for stretch, guest, key, text in zip(*(c.to_pylist() for c in batch.columns)):
                text = text or ""
                own = stretch, guest, key, text, winnow(text, gram, window)
                if held and held[0] == stretch and not held[1]:
                    out.append(compared(held, own))
                held = own
            yield pa.RecordBatch.from_pylist(out, schema)

    def compared(own: tuple, following: tuple) -> dict:
        _, _, key, text, found = own
        half = len(text) // 2
        edited = text[: len(text) - half] + following[3][:half]
        after = winnow(edited, gram, window)
        return {
            "doc_id": key,
            "n_chars": len(text),
            "edited_sha256": hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(),
            "fingerprint": digest(*found),
            "edited_fingerprint": digest(*after),
            "near_edited": likeness(found[1], after[1]),
            "near_next": likeness(found[1], following[4][1]),
        }

    schema = pa.schema(
        [("doc_id", pa.int64()), ("n_chars", pa.int64())]
        + [(n, pa.string()) for n in ("edited_sha256", "fingerprint", "edited_fingerprint")]
        + [(n, pa.float64()) for n in ("near_edited", "near_next")]
    )
    rows = with_successors(docs.where(F.col("doc_id").isNotNull()))
    return rows.mapInArrow(
        run,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double",
    )


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of all documents, compared with an edited text and with the next document."""
    return compare_with_edits(table(spark, sf_dir, "documents"))
