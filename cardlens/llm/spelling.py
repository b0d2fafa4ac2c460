"""Group spelling variants: rare words one edit away from a far more frequent one.

Letters are hashed to a few symbols. Each reduced word's whole neighbourhood of one edit is generated, which is small for a
small alphabet, and joined with the reduced words that occur. The words behind each match are then compared letter by
letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.llm.common import broadcast_if_small, stored

LETTERS = "A-Za-zÀ-ÿ"
MIN_LENGTH = 6
MIN_COUNT = 5
DOMINANCE = 5
SLICE = 1 << 20
HELD_WORDS = 1_000_000
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def lower_ascii(text: str) -> str:
    """``text`` with only A to Z in lower case."""
    return text.encode().translate(LOWER).decode()


def slices(text: str) -> Iterator[str]:
    """Parts of ``text`` of some ``SLICE`` characters, cut at blanks and so never inside a word."""
    start = 0
    while start < len(text):
        end = text.find(" ", start + SLICE)
        end = len(text) if end < 0 else end
        yield text[start:end]
        start = end


def count_words(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and ``n`` for every run of Latin letters with both at least as given, over whole texts; null texts have none."""
    runs = re.compile(f"[{LETTERS}]{{{min_length},}}")

    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text in batch.column(0):
                for part in slices(text.as_py()):
                    counts.update(runs.findall(lower_ascii(part)))
                if len(counts) > HELD_WORDS:
                    yield rows(counts)
                    counts.clear()
        yield rows(counts)

    counted = docs.where("text IS NOT NULL").select("text").mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _neighbourhood(reduced: Column, symbols: list[str]) -> Column:
    """Hashes of ``reduced`` itself and of all that a replaced or deleted symbol makes of it.

    Insertions are left to the other word of such a pair, which has one symbol more and reaches this one by a deletion.
    """
    places = F.sequence(F.lit(1), F.length(reduced))
    around = F.transform(places, lambda i: F.struct(F.substring(reduced, F.lit(1), i - 1).alias("a"), F.substring(reduced, i + 1, F.length(reduced)).alias("b")))
    middles = F.array(*map(F.lit, ["", *symbols]))
    edited = F.flatten(F.transform(around, lambda s: F.transform(middles, lambda m: F.xxhash64(F.concat(s["a"], m, s["b"])))))
    return F.array_distinct(F.concat(F.array(F.xxhash64(reduced)), edited))


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of ``words``, each way, that differ by exactly one inserted, deleted or replaced character.

    ``words`` (``word``, ``n``) must be stored and unique. The result has ``word``, ``n``, ``near`` and ``near_n``. The alphabet
    grows with the sixth root of the number of words, so that few words of usual length share a reduced word at any size.
    """
    size = max(4, round(words.count() ** (1 / 6)))
    symbols = [chr(0x100 + k) for k in range(size)]
    letters = F.split("word", "")
    reduced = F.array_join(F.transform(letters, lambda c: F.get(F.array(*map(F.lit, symbols)), F.ascii(c) % size)), "")
    coded = words.withColumn("reduced", reduced).withColumn("code", F.xxhash64("reduced"))
    vocabulary = coded.select("reduced", "code").distinct()
    reached = vocabulary.select("code", F.explode(_neighbourhood(F.col("reduced"), symbols)).alias("near_code"))
    present = broadcast_if_small(vocabulary.select(F.col("code").alias("near_code")))
    ahead = coded.select("word", "n", "code")
    behind = coded.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.col("code").alias("near_code"))
    pairs = reached.join(present, "near_code").join(ahead, "code").join(behind, "near_code")
    # Equally long words reach each other both ways.
    once = (F.length("near") < F.length("word")) | ((F.length("near") == F.length("word")) & (F.col("near") < F.col("word")))
    found = pairs.where(once & (F.levenshtein("word", "near", 1) == 1)).select("word", "n", "near", "near_n")
    way = F.explode(F.array(F.struct("word", "n", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))))
    return found.select(way.alias("_")).select("_.*")


def group_variants(words: DataFrame, dominance: int = DOMINANCE) -> DataFrame:
    """Add ``form``, ``form_n``, ``root`` and ``n_near`` to ``words`` (``word``, ``n``).

    ``form`` is the most frequent word one edit away, of equals the first in code-point order, if it is at least ``dominance``
    times as frequent; otherwise null. ``root`` is where the forms lead, the word itself if it has none. ``n_near`` counts the
    words one edit away. Repeated words are added up; null words are left out.
    """
    words = stored(words.where("word IS NOT NULL").groupBy("word").agg(F.sum("n").alias("n")))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best")
    near = near_words(words).groupBy("word", "n").agg(F.count("*").alias("n_near"), best)
    form_n = -F.col("best.less")
    dominant = form_n >= dominance * F.col("n")
    near = stored(
        near.select("word", "n_near", F.when(dominant, F.col("best.form")).alias("form"), F.when(dominant, form_n).alias("form_n"))
    )
    roots = stored(near.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    while True:  # each round doubles the steps taken; forms grow at least by the dominance each step, so rounds are few
        after = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        if roots.join(after, "root", "left_semi").isEmpty():
            break
        roots = stored(roots.join(after, "root", "left").select("word", F.coalesce("_next", "root").alias("root")))
    return (
        words.join(near, "word", "left")
        .join(roots, "word", "left")
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
    )
