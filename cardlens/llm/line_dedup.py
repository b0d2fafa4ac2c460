"""Remove passages that an earlier document already has, inside lines or across them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.llm.common import BROADCAST_ROWS, broadcast_if_small, stored, table, word_count

MIN_WORDS = 50
BLANKS = "\\x20\\x09-\\x0D"
RUN_WORDS = 19


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _pairs(p: Column, q: Column) -> Column:
    return F.zip_with(p, q, lambda a, b: F.struct(a.alias("p"), b.alias("q")))


def _words(text: Column) -> Column:
    return F.split(F.trim(text, F.lit(" \t\n\x0b\f\r")), f"[{BLANKS}]+")


def _hash(words: Column, start: Column, count: Column) -> Column:
    return F.xxhash64(F.slice(words, start + 1, count))


def _over_windows(values: Column, width: int, count: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """``combine`` of the ``width`` longs from each of the first ``count`` places on, by spans that double in each step."""

    def widen(spans: Column, reach: int) -> Column:
        if reach == width:
            return F.slice(spans, F.lit(width), count)
        step = min(reach, width - reach)
        earlier = F.concat(F.array_repeat(F.lit(None).cast("long"), step), spans)
        return _let(F.zip_with(earlier, spans, lambda p, q: combine(p, q)), lambda wider: widen(wider, reach + step))

    return _let(values, lambda v: widen(v, 1))


def fingerprints(text: Column, min_words: int, width: int) -> Column:
    """Winnowed runs of ``width`` words: ``lows``, ``runs`` and ``high`` of the text.

    Every passage of ``min_words`` words is marked by the run in it whose first word has the least hash, of equals the
    rightmost. Equal passages have equal marks, wherever they stand. Passages that start from one of ``lows`` up to the
    next, the last up to ``high``, share a mark; ``runs`` holds the marks' hashes.
    """

    span = min_words - width + 1
    place = lambda rank: (-rank).bitwiseAND(F.lit((1 << 31) - 1)).cast("int")

    def marks(words: Column) -> Column:
        ranked = F.transform(words, lambda w, i: F.shiftleft(F.xxhash64(w), 32) - i)
        passages = F.greatest(F.size(words) - min_words + 1, F.lit(0))

        def found(least: Column) -> Column:
            def low(rank: Column, number: Column) -> Column:
                """A greater rank follows once the one before it has left the span, a lower one as soon as it enters."""
                before = F.get(least, number - 1)
                return F.when(number == 0, 0).when(rank > before, place(before) + 1).otherwise(place(rank) - span + 1)

            runs = F.transform(least, lambda rank: _hash(words, place(rank), F.lit(width)))
            return F.struct(F.transform(least, low).alias("lows"), runs.alias("runs"), passages.alias("high"))

        return _let(F.array_distinct(_over_windows(ranked, span, passages, F.least)), found)

    return _let(_words(text), marks)


def _without(text: Column, starts: Column, min_words: int) -> Column:
    """``text`` without the ``min_words`` words from each of the ascending ``starts`` on.

    A start marked ``near`` overlaps its first copy and counts only at the start of a line. A line break on either side
    of a removed passage stays.
    """
    blank = lambda token: F.regexp_extract(token, f"^[{BLANKS}]*", 0)
    breaks = lambda token: F.contains(blank(token), F.lit("\n"))

    def rebuild(tokens: Column) -> Column:
        count = F.size(tokens)
        cuts = F.transform(F.filter(starts, lambda s: ~s["near"] | breaks(F.get(tokens, s["at"]))), lambda s: s["at"])

        def spans(at: Column) -> Column:
            begin = F.concat(F.array(F.lit(0)), F.transform(at, lambda s: s + min_words))
            return F.filter(_pairs(begin, F.concat(at, F.array(count))), lambda k: k["q"] > k["p"])

        def join(kept: Column) -> Column:
            def piece(k: Column, number: Column) -> Column:
                own = F.get(tokens, k["p"])
                cut = F.get(tokens, F.get(kept, number - 1)["q"])
                lead = F.when(k["p"] == 0, blank(own)).when(number == 0, "").when(breaks(own) | ~breaks(cut), blank(own)).otherwise(blank(cut))
                words = F.array_join(F.slice(tokens, k["p"] + 1, k["q"] - k["p"]), "")
                end = F.when(k["q"] == count, F.regexp_extract(text, f"[{BLANKS}]*\\z", 0)).otherwise("")
                return F.concat(lead, F.ltrim(words, F.lit(" \t\n\x0b\f\r")), end)

            return F.array_join(F.transform(kept, piece), "")

        return _let(_let(cuts, spans), join)

    return _let(F.regexp_extract_all(text, F.lit(f"[{BLANKS}]*[^{BLANKS}]+"), F.lit(0)), rebuild)


def _broadcast_lists(df: DataFrame, lists: str) -> DataFrame:
    """Compute ``df`` once and mark it for broadcast if its lists have few entries in all."""
    df = stored(df)
    entries = df.agg(F.sum(F.size(lists))).first()[0] or 0
    return F.broadcast(df) if entries <= 4 * BROADCAST_ROWS else df


def _joined(spans: Column) -> Column:
    """Sorted spans from ``low`` up to ``high``, those that meet made one."""

    def join(s: Column) -> Column:
        lows = F.filter(s, lambda x, i: (i == 0) | (F.get(s, i - 1)["high"] < x["low"]))
        highs = F.filter(s, lambda x, i: (i == F.size(s) - 1) | (F.get(s, i + 1)["low"] > x["high"]))
        return F.zip_with(lows, highs, lambda l, h: F.struct(l["low"].alias("low"), h["high"].alias("high")))

    return _let(F.array_sort(spans), join)


def _thinned(starts: Column, min_words: int) -> Column:
    """The starts without those whose passage lies within that of their neighbours."""

    def thin(s: Column) -> Column:
        beside = lambda x, i, step: F.coalesce(F.get(s, i + step) == F.struct((x["at"] + step).alias("at"), F.lit(False).alias("near")), F.lit(False))
        return F.filter(s, lambda x, i: x["near"] | ~beside(x, i, -1) | ~beside(x, i, 1) | (x["at"] % min_words == 0))

    return _let(F.array_sort(starts), thin)


def repeated_windows(docs: DataFrame, min_words: int) -> DataFrame:
    """``_starts`` of passages of ``min_words`` words that an earlier place has too, for each document with any.

    A passage whose fingerprint occurs once has no copy. From every repeated fingerprint the match is extended both ways,
    word by word, over all passages that it marks.
    """
    key = ["doc_id", "_text"]
    long = docs.where(F.length("text") >= 2 * min_words - 1)
    marks = stored(long.select(*key, fingerprints(F.col("text"), min_words, min(RUN_WORDS, min_words)).alias("_")).select(*key, "_.*"))
    repeated = marks.select(F.explode("runs").alias("run")).groupBy("run").count().where("count > 1").select("run")
    spans = (
        marks.select(*key, "lows", "high", F.posexplode("runs").alias("_number", "run"))
        .select(*key, "run", F.get("lows", "_number").alias("low"), F.coalesce(F.get("lows", F.col("_number") + 1), "high").alias("high"))
        .join(broadcast_if_small(repeated), "run", "left_semi")
        .groupBy(*key)
        .agg(_joined(F.collect_list(F.struct("low", "high"))).alias("_spans"))
    )

    def hashed(words: Column) -> Column:
        def passages(s: Column) -> Column:
            count = s["high"] - s["low"]
            hashes = F.transform(F.slice(words, s["low"] + 1, count + min_words - 1), lambda w: F.xxhash64(w))
            return F.struct(s["low"].alias("low"), _over_windows(hashes, min_words, count, F.xxhash64).alias("windows"))

        return F.transform("_spans", passages)

    every = (
        stored(long.join(_broadcast_lists(spans, "_spans"), key).select(*key, _let(_words(F.col("text")), hashed).alias("_hashed")))
        .select(*key, F.explode("_hashed").alias("_"))
        .select(*key, "_.low", F.posexplode("_.windows").alias("_number", "window"))
        .select(*key, (F.col("low") + F.col("_number")).alias("at"), "window")
    )
    place = F.struct(*key, "at")
    first = every.groupBy("window").agg(F.min(place).alias("first"), F.count("*").alias("copies")).where("copies > 1")
    same = (F.col("doc_id") == F.col("first.doc_id")) & (F.col("_text") == F.col("first._text"))
    near = same & (F.col("at") < F.col("first.at") + min_words)
    later = every.join(broadcast_if_small(first.drop("copies")), "window").where(place > F.col("first"))
    found = later.groupBy(*key).agg(F.collect_list(F.struct("at", near.alias("near"))).alias("_starts"))
    return _broadcast_lists(found.withColumn("_starts", _thinned(F.col("_starts"), min_words)), "_starts")


def remove_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Drop later copies of passages with at least ``min_words`` words; add ``removed_lines`` and ``removed_words``.

    A passage may start and end anywhere in a line and run over several; blanks, line breaks and empty lines between its
    words don't matter. The first copy, by ``doc_id`` and then place, stays. Shorter repeats stay, as do null and empty
    texts and rows without a ``doc_id``. Rows equal in ``doc_id`` and text count as one document and are treated alike.
    Where a passage overlaps its own copy, as in a line said over and over, it is cut at the start of a line only. A text
    that only repeats others ends up empty.
    """
    docs = docs.drop("removed_lines", "removed_words").withColumn("_text", F.xxhash64("text"))
    named = docs.where("doc_id IS NOT NULL AND text IS NOT NULL")
    equal = named.groupBy("_text").agg(F.min("doc_id").alias("_first"), F.max("doc_id").alias("_last")).where("_first < _last")
    marked = docs.join(broadcast_if_small(equal.drop("_last")), "_text", "left").withColumn(
        "_copy", F.coalesce(F.col("doc_id") > F.col("_first"), F.lit(False))
    )
    originals = marked.where("NOT _copy AND doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", "_text", "text")
    starts = repeated_windows(originals, min_words)
    text = (
        F.when(F.col("_copy") & (word_count(F.col("text")) >= min_words), "")
        .when(F.col("_starts").isNotNull(), _without(F.col("text"), F.col("_starts"), min_words))
        .otherwise(F.col("text"))
    )
    lines = lambda c: F.when(F.col(c) == "", 0).otherwise(F.size(F.split(c, "\n")))
    changed = F.col("_new") != F.col("text")
    return (
        marked.join(starts, ["doc_id", "_text"], "left")
        .withColumn("_new", text)
        .withColumns(
            {
                "removed_lines": F.when(changed, lines("text") - lines("_new")).otherwise(0),
                "removed_words": F.when(changed, word_count(F.col("text")) - word_count(F.col("_new"))).otherwise(0),
            }
        )
        .withColumn("text", F.col("_new"))
        .select(*[c for c in docs.columns if c != "_text"], "removed_lines", "removed_words")
    )


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without the passages that earlier documents have."""
    return remove_repeated_lines(table(spark, sf_dir, "documents").select("doc_id", "text"))
