"""Languages of a text: a mixture of learned languages, fitted to its character n-grams.

Every language has a distribution over hashed n-grams of letters, counted over all labelled texts. A text is taken as
drawn from a mixture of them. Expectation-maximisation estimates the shares; a language joins the mixture only if the
likelihood it adds outweighs a penalty for one more language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlens.llm.common import table

GRAM = 4
BUCKET_BITS = 15
SLICE = 1 << 16
PENALTY = 0.02
ROUNDS = 30
UNKNOWN = "und"
LETTER = "\\p{L}"


def letters_of(text: Column) -> Column:
    """Lower-case text with one blank for each run of other characters than letters and marks; a blank at both ends."""
    return F.concat(F.lit(" "), F.lower(F.regexp_replace(F.coalesce(text, F.lit("")), "[^\\p{L}\\p{M}]+", " ")), F.lit(" "))


def _buckets(data: np.ndarray) -> np.ndarray:
    """Bucket of each run of ``GRAM`` bytes."""
    steps = max(0, len(data) - GRAM + 1)
    value = np.zeros(steps, np.uint32)
    for k in range(GRAM):
        value = (value << np.uint32(8)) | data[k : k + steps]
    return (value * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)


def gram_counts(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a text's n-grams and how often each is given; long texts are counted slice by slice."""
    data = np.frombuffer(text, np.uint8)
    if len(data) <= SLICE:
        found = _buckets(data)
        return found, np.ones(len(found), np.float32)
    total = np.zeros(1 << BUCKET_BITS, np.int64)
    for start in range(0, len(data), SLICE):
        total += np.bincount(_buckets(data[start : start + SLICE + GRAM - 1]), minlength=len(total))
    found = np.flatnonzero(total)
    return found, total[found].astype(np.float32)


@dataclass
class LanguageModel:
    """``chances`` has a row a bucket and a column a language: the probability of the bucket in the language."""

    languages: list[str]
    chances: np.ndarray

    def mixture(self, text: bytes) -> tuple[list[int], np.ndarray]:
        """Languages of the text and their shares, the greatest share first.

        The mixture starts with the likeliest single language. What another could add to the log likelihood is at most
        the sum of its n-grams' chances relative to the mixture, less their number; it joins while that and the real gain are
        above the penalty, ``PENALTY`` for each n-gram.
        """
        found, weight = gram_counts(text)
        rows = self.chances[found]
        total = float(weight.sum())
        by_language = weight @ np.log(rows)
        chosen = [int(by_language.argmax())]
        shares, value, mixed = np.ones(1, np.float32), float(by_language.max()), rows[:, chosen[0]]
        while len(chosen) < len(self.languages):
            room = (weight / mixed) @ rows - total
            room[chosen] = -np.inf
            if room.max() <= PENALTY * total:
                break
            tried = [*chosen, int(room.argmax())]
            own = rows[:, tried]
            new = np.append(shares * (1 - 1 / len(tried)), 1 / len(tried)).astype(np.float32)
            for _ in range(ROUNDS):
                old, new = new, new * ((weight / (own @ new)) @ own) / total
                if np.abs(new - old).max() < 1e-3:
                    break
            both = own @ new
            gained = float(weight @ np.log(both))
            if gained - value <= PENALTY * total:
                break
            chosen, shares, value, mixed = tried, new, gained, both
        order = np.argsort(-shares, kind="stable")
        return [chosen[i] for i in order], shares[order]


def fit_languages(docs: DataFrame, language: str = "lang") -> LanguageModel:
    """Count the n-grams of all texts with a language. What comes to the driver is one table of buckets a language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()), strict=True):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                own = totals.setdefault(name, np.zeros(1 << BUCKET_BITS, np.int64))
                for start in range(0, len(data), SLICE):
                    own += np.bincount(_buckets(data[start : start + SLICE + GRAM - 1]), minlength=len(own))
        for name, own in totals.items():
            held = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(held), pa.string()), pa.array(held), pa.array(own[held])], ["language", "bucket", "n"])

    known = docs.where(F.col(language).isNotNull() & F.col("text").rlike(LETTER)).select(language, letters_of(F.col("text")))
    counts = known.mapInArrow(count, "language string, bucket long, n long").groupBy("language", "bucket").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(pc.unique(counts["language"]).to_pylist())
    seen = np.zeros((1 << BUCKET_BITS, len(languages)))
    column = pc.index_in(counts["language"], pa.array(languages, pa.string())).to_numpy()
    seen[counts["bucket"].to_numpy(), column] = counts["n"].to_numpy()
    if len(languages):  # a bucket that a language lacks has some of its chance over all languages
        overall = (seen.sum(axis=1) + 1) / (seen.sum() + len(seen))
        seen = (seen + 0.01 * len(seen) * overall[:, None]) / (seen.sum(axis=0) + 0.01 * len(seen))
    return LanguageModel(languages, seen.astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``languages``: language and share of the whole text for each language in it, the greatest share first.

    The list is empty if the text is null or has no letter, or if the model knows no language. Equal texts have equal lists.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        for batch in batches:
            out = []
            for text in batch.column("_letters").cast(pa.binary()):
                if not text.is_valid or not model.languages:
                    out.append([])
                    continue
                names, shares = model.mixture(text.as_py())
                out.append([{"language": model.languages[i], "share": float(min(1.0, s))} for i, s in zip(names, shares)])
            kept = batch.drop_columns(["_letters"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(out, kind)], [*kept.schema.names, "languages"])

    kind = pa.list_(pa.struct([("language", pa.string()), ("share", pa.float64())]))
    docs = docs.drop("languages")
    added = T.StructField("languages", T.ArrayType(T.StructType().add("language", "string").add("share", "double")))
    ready = docs.withColumn("_letters", F.when(F.col("text").rlike(LETTER), letters_of(F.col("text"))))
    return ready.mapInArrow(run, T.StructType([*docs.schema.fields, added]))


def held_out(key: str = "doc_id") -> Column:
    """True for the third of the ids that nothing is learned from."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main language of every document, learned from the labelled texts of two thirds of the ids."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    model = fit_languages(docs.where(~held_out()))
    found = identify_languages(docs.select("doc_id", held_out().alias("held_out"), "text"), model)
    main = F.get("languages", F.lit(0))
    return found.select(
        "doc_id",
        "held_out",
        F.coalesce(main["language"], F.lit(UNKNOWN)).alias("lang_pred"),
        F.coalesce(main["share"], F.lit(0.0)).alias("score"),
        "languages",
    )
