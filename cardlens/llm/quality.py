"""Text quality by a small convolutional network over bytes, trained and run in numpy.

The text is read in overlapping chunks of ``CHUNK`` bytes. Learned filters slide over the bytes; each chunk
keeps the strongest response of every filter. The mean of these maxima over all chunks and their maximum
go into one logistic unit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlens.llm.common import table

FILTERS = 16
WIDTH = 8
STRIDE = 4
CHUNK = 256
TRAINING_ROWS = 6_000
SLICE = 1 << 20


@dataclass
class Network:
    """``filters`` has a weight for each offset, byte and filter; ``output`` combines the pooled values."""

    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    offset: float

    def responses(self, data: np.ndarray) -> np.ndarray:
        """Filter responses at every ``STRIDE``-th byte of ``data``, whose length is a multiple of it plus ``WIDTH``."""
        steps = (len(data) - WIDTH) // STRIDE
        total = np.tile(self.bias, (steps, 1))
        for k in range(WIDTH):
            total += self.filters[k][data[k : k + steps * STRIDE : STRIDE]]
        return np.maximum(total, 0, out=total)

    def peaks(self, text: bytes, places: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
        """Strongest response of each filter in every half chunk of the whole text and, if asked for, where it is.

        Long texts are read slice by slice. There are at least two half chunks; the text ends in zero bytes.
        """
        half = CHUNK // 2
        size = max(2, -(-len(text) // half)) * half
        most, where = [], []
        for start in range(0, size, SLICE):
            end = min(size, start + SLICE)
            data = np.frombuffer(text[start : end + WIDTH].ljust(end - start + WIDTH, b"\0"), np.uint8)
            out = self.responses(data).reshape(-1, half // STRIDE, FILTERS)
            most.append(out.max(axis=1))
            if places:
                first = start // STRIDE + np.arange(len(out))[:, None] * (half // STRIDE)
                where.append(out.argmax(axis=1) + first)
        return np.concatenate(most), np.concatenate(where) if places else None

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Probability that each text is good."""
        pooled = np.zeros((len(texts), 2 * FILTERS), np.float32)
        for i, text in enumerate(texts):
            pooled[i] = pool(self.peaks(text)[0])
        return 1 / (1 + np.exp(-np.clip(pooled @ self.output + self.offset, -30, 30)))


def pool(peaks: np.ndarray) -> np.ndarray:
    """Mean over all chunks and maximum of each filter. A chunk is two halves; the next one shares its second half."""
    return np.concatenate([np.maximum(peaks[1:], peaks[:-1]).mean(axis=0, dtype=np.float64), peaks.max(axis=0)])


def train(texts: list[bytes], good: list[int], epochs: int = 6, seed: int = 5) -> Network:
    """Fit the network by Adam on the log loss, with both labels weighing the same.

    With only one label among the examples, or none, the network gives every text that label's side of one half (good if there is none).
    """
    random = np.random.default_rng(seed)
    y = np.array(good, np.float32)
    share = y.mean() if len(y) else 1.0
    net = Network(
        random.normal(0, 0.1, (WIDTH, 256, FILTERS)).astype(np.float32),
        np.full(FILTERS, 0.1, np.float32),
        random.normal(0, 0.1, 2 * FILTERS).astype(np.float32),
        0.0,
    )
    if share in (0, 1):
        net.output[:] = 0
        net.offset = 3.0 if share else -3.0
        return net
    weight = np.where(y == 1, 0.5 / share, 0.5 / (1 - share)).astype(np.float32)
    parts = [net.filters, net.bias, net.output, np.zeros(1, np.float32)]
    first, second = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    step = 0
    for _ in range(epochs):
        for rows in np.array_split(random.permutation(len(texts)), max(1, len(texts) // 32)):
            gradients = [np.zeros_like(p) for p in parts]
            for i in rows:
                peaks, place = net.peaks(texts[i], places=True)
                halves = len(peaks)
                data = np.frombuffer(texts[i].ljust(halves * CHUNK // 2 + WIDTH, b"\0"), np.uint8)
                second_half = peaks[1:] > peaks[:-1]
                pooled = pool(peaks)
                p = 1 / (1 + np.exp(-np.clip(pooled @ net.output + parts[3][0], -30, 30)))
                slope = (p - y[i]) * weight[i] / len(rows)
                gradients[2] += slope * pooled
                gradients[3] += slope
                to_peaks = np.zeros_like(peaks)
                share_of_chunk = slope * net.output[:FILTERS] / (halves - 1)
                to_peaks[1:] += second_half * share_of_chunk
                to_peaks[:-1] += ~second_half * share_of_chunk
                to_peaks[peaks.argmax(axis=0), np.arange(FILTERS)] += slope * net.output[FILTERS:]
                to_peaks *= peaks > 0
                gradients[1] += to_peaks.sum(axis=0)
                for k in range(WIDTH):
                    np.add.at(gradients[0][k], (data[place * STRIDE + k], np.arange(FILTERS)), to_peaks)
            step += 1
            for part, g, m, v in zip(parts, gradients, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                part -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    net.offset = float(parts[3][0])
    return net


def held_out(key: str = "doc_id"):
    """True for the third of the ids that never gives labels."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Network:
    """Train on at most ``rows`` labelled documents, half of each label where there are enough.

    Held-out ids are left out, as are null labels. The texts are read whole and held by the driver. The rows are the first
    in hash order, so the fit is the same on every run.
    """
    known = labels.where(~held_out() & F.col("quality").isin(0, 1)).select("doc_id", "quality").distinct()
    order = F.xxhash64("doc_id")
    chosen = None
    for label in (0, 1):
        part = known.where(F.col("quality") == label).orderBy(order, "doc_id").limit(rows // 2)
        chosen = part if chosen is None else chosen.union(part)
    chosen = chosen.withColumnRenamed("quality", "_good")
    text = F.coalesce("text", F.lit("")).cast("binary").alias("text")
    found = docs.select("doc_id", text).join(F.broadcast(chosen), "doc_id").collect()  # at most ``rows`` texts
    found.sort(key=lambda r: (r["doc_id"], r["text"]))
    return train([bytes(r["text"]) for r in found], [r["_good"] for r in found])


def score_quality(docs: DataFrame, network: Network) -> DataFrame:
    """Add ``score``, the probability that the whole text is good; null texts score like empty ones."""
    sent = docs.sparkSession.sparkContext.broadcast(network)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch.column("text"), "").cast(pa.binary()).to_pylist()
            scores = pa.array(sent.value.score(texts).astype(np.float64))
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, "score"])

    docs = docs.drop("score")
    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField("score", T.DoubleType())]))


def document_quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels of two thirds of the ids."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    scored = score_quality(docs, fit_quality(docs, table(spark, sf_dir, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
