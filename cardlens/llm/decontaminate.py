"""Find test items inside training texts: a BM25 index of the items, pruned by block maxima, then an exact check."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.llm.common import stored, table

SHINGLE = 5
OVERLAP = 0.8
UNIT = 32
ITEMS_PER_INDEX = 20_000
K1, B = 1.2, 0.75


def words_of(text: str | None) -> list[str]:
    return (text or "").lower().split()


def shingles(words: list[str]) -> set[tuple[str, ...]]:
    """Runs of five words; the whole text if it is shorter, nothing if it is empty."""
    return {tuple(words[i : i + SHINGLE]) for i in range(max(1, len(words) - SHINGLE + 1))} if words else set()


def overlap(part: set[tuple[str, ...]], words: list[str]) -> float:
    """Share of the shingles of ``part`` that stand in ``words``."""
    size = min(SHINGLE, len(next(iter(part))))
    return len(part.intersection(zip(*(words[k:] for k in range(size))))) / len(part)


def units_of(parts: list[str | None]) -> list[Counter]:
    """The words of an item, question and answer in a row, cut evenly into units of at most ``UNIT`` words."""
    words = [w for part in parts for w in words_of(part)]
    count = -(-len(words) // UNIT)
    return [Counter(words[len(words) * k // count : len(words) * (k + 1) // count]) for k in range(count)]


def words_that_may_lack(parts: list[str | None]) -> int:
    """How many words of an item a text may lack and still hold it.

    A lacking word takes at least one shingle with it that no other one takes: in a part with s different shingles, at most
    ``1 - OVERLAP`` of s may lack, times the most often that one of them is repeated.
    """
    total = 0
    for words in filter(None, map(words_of, parts)):
        size = min(SHINGLE, len(words))
        held = Counter(zip(*(words[k:] for k in range(size))))
        total += int((1 - OVERLAP) * len(held) + 1e-9) * max(held.values())
    return total


@dataclass
class WordWeights:
    """In how many of all ``units`` each word stands, and the units' mean number of words."""

    held: dict[str, int]
    units: int
    mean: float


class ItemIndex:
    """Inverted index of test items, cut evenly into units of at most ``UNIT`` words.

    The BM25 score of a passage for a unit is divided by the score of the unit for itself, so 1 means that
    every word of the unit is there. If a text holds an item, it lacks no more than the average share of lacking words in
    some unit; even if these are its heaviest words, the score reaches the unit's bound. Each unit is a block of
    the index. As in WAND, the words of a block are put in order, common ones first, and their impacts summed: words before
    the sum reaches the bound can't make a hit by themselves, so only the later, rare words open the block.
    """

    def __init__(self, items: list[tuple[int, str, str | None]], weights: WordWeights):
        self.items = [(key, [shingles(words_of(part)) for part in parts if words_of(part)]) for key, *parts in items]
        units, self.owner, self.longest, lacking = [], [], UNIT, []
        for i, (_, *parts) in enumerate(items):
            own = units_of(parts)
            total = sum(map(Counter.total, own))
            self.longest = max(self.longest, total)
            may_lack = words_that_may_lack(parts)
            units += own
            self.owner += [i] * len(own)
            lacking += [may_lack * unit.total() // total for unit in own]
        held = weights.held
        postings: dict[str, None] = {}
        self.bounds = []
        for u, unit in enumerate(units):
            norm = K1 * (1 - B + B * unit.total() / weights.mean)
            impact = {
                w: math.log(1 + (weights.units - held[w] + 0.5) / (held[w] + 0.5)) * n * (K1 + 1) / (n + norm) for w, n in unit.items()
            }
            whole = sum(impact.values())
            units[u] = {w: x / whole for w, x in impact.items()}
            self.bounds.append(1 - sum(sorted(units[u].values(), reverse=True)[: lacking[u]]) - 1e-9)
            postings.update(dict.fromkeys(unit))
        self.number = {w: i for i, w in enumerate(postings)}
        self.units = [{self.number[w]: x for w, x in unit.items()} for unit in units]
        self.opened_by: list[list[int]] = [[] for _ in postings]
        for u, unit in enumerate(units):
            total = 0.0
            for w in sorted(unit, key=lambda w: (-held[w], len(w), w)):
                total += unit[w]
                if total >= self.bounds[u]:
                    self.opened_by[self.number[w]].append(u)
        self.opens = np.array([bool(units) for units in self.opened_by] + [False])

    def search(self, text: str | None) -> list[tuple[int, int, float, float]]:
        """Items that the text holds: id, first word of the passage, score and share of shingles found.

        Passages start every ``UNIT`` words and reach as far as the longest item to both sides of twice as many, so an item lies
        whole in the passage of each of its words.
        """
        words = words_of(text)
        if not words or not self.number:
            return []
        terms = np.fromiter(map(self.number.get, words, repeat(len(self.number))), np.int64, len(words))
        last = max(0, -(-len(words) // UNIT) - 2)
        opened = set()
        for at in np.flatnonzero(self.opens[terms]).tolist():
            for u in self.opened_by[terms[at]]:
                opened.add((min(at // UNIT, last), u))
                opened.add((min(max(0, at // UNIT - 1), last), u))
        best: dict[int, tuple[int, float, float]] = {}
        passage, here, start, end = -1, set(), 0, 0
        for k, u in sorted(opened):
            if k != passage:
                passage, start, end = k, max(0, k * UNIT - self.longest), (k + 2) * UNIT + self.longest
                here = set(terms[start:end].tolist())
            score = sum(x for t, x in self.units[u].items() if t in here)
            i = self.owner[u]
            if score < self.bounds[u] or i in best and best[i][2] == 1:
                continue
            near = words[start:end]
            share = min(overlap(part, near) for part in self.items[i][1])
            if share >= OVERLAP and (i not in best or share > best[i][2]):
                best[i] = k * UNIT, score, share
        return [(self.items[i][0], *found) for i, found in best.items()]


def _word_counts(items: DataFrame) -> DataFrame:
    """``units`` that hold each word; a null word stands for all units, with their ``words``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for parts in zip(*(batch.column(c).to_pylist() for c in ("text", "answer"))):
                units = units_of(list(parts))
                out.append((None, len(units), sum(map(Counter.total, units))))
                out += [(w, 1, 0) for unit in units for w in unit]
            columns = list(zip(*out)) or [[]] * 3
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.string(), pa.int64(), pa.int64()])], ["word", "units", "words"])

    counted = items.select("text", "answer").mapInArrow(run, "word string, units long, words long")
    return counted.groupBy("word").agg(F.sum("units").alias("units"), F.sum("words").alias("words"))


def find_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row for each document and test item that it holds: ``doc_id``, ``item_id``, ``word``, ``score``, ``overlap``.

    ``items`` has ``item_id``, ``text`` (the question) and, if there is one, ``answer``. A document holds an item if at least
    ``OVERLAP`` of the five-word shingles of the question, and of the answer, stand near each other in it. Case and white space don't
    count. Empty items and texts match nothing. Every passage of every text is looked up. Long lists of
    items are searched in parts of ``ITEMS_PER_INDEX``, each small enough to be sent to every task; words weigh the same in
    all parts.
    """
    context = docs.sparkSession.sparkContext
    answer = F.col("answer") if "answer" in items.columns else F.lit(None).cast("string")
    items = items.select("item_id", "text", answer.alias("answer"))
    parts = -(-max(1, items.count()) // ITEMS_PER_INDEX)
    kind = {f.name: f.dataType.simpleString() for f in [*docs.select("doc_id").schema, *items.select("item_id").schema]}
    counts = stored(_word_counts(items))
    whole = counts.where("word IS NULL").first()
    found = None
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        used = counts.where("word IS NOT NULL")
        if parts > 1:
            used = used.join(_word_counts(own).select("word"), "word", "left_semi")
        held = {r["word"]: r["units"] for r in used.collect()}
        weights = WordWeights(held, whole["units"], whole["words"] / max(1, whole["units"])) if whole else WordWeights({}, 0, 1.0)
        index = context.broadcast(ItemIndex(sorted(map(tuple, own.collect()), key=str), weights))

        def run(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                out = [
                    (key, *hit) for key, text in zip(batch.column(0).to_pylist(), batch.column(1)) for hit in index.value.search(text.as_py())
                ]
                columns = list(zip(*out)) or [[]] * 5
                kinds = [batch.schema.types[0], None if out else pa.int64(), pa.int64(), pa.float64(), pa.float64()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, kinds)], ["doc_id", "item_id", "word", "score", "overlap"]
                )

        hits = docs.select("doc_id", "text").mapInArrow(
            run, f"doc_id {kind['doc_id']}, item_id {kind['item_id']}, word long, score double, overlap double"
        )
        found = hits if found is None else found.union(hits)
    return found


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents that hold an item of the benchmark."""
    return find_items(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))
