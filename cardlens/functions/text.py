"""Text cleaning and tokenising expressions (Java regular expressions, JVM side)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardlens.functions.keys import fold_accents

# Greeting words removed from chat text before mining.
GREETINGS = ["oi", "ola", "bom dia", "boa tarde", "boa noite", "obrigado", "obrigada", "valeu"]

# Default stop words for n-gram and word counts.
STOP_WORDS = ["a", "o", "e", "de", "da", "do", "que", "em", "um", "uma", "para", "com", "nao", "meu",
              "minha", "eu", "voce", "por", "se", "ja", "os", "as"]

ENTITY = r"&[A-Za-z]+;|&#[0-9]+;"
URL = r"(?i)(https?://|www\.)\S*"
SYMBOLS = r"[\p{S}\p{M}\p{Co}\p{Cs}\x{200D}]"
NOT_LETTER = r"[^a-z\s]"


def greeting_pattern(words: list[str] = GREETINGS) -> str:
    alts = sorted(words, key=len, reverse=True)
    return r"\b(" + "|".join(alts) + r")\b"


def clean_chat_text(text: Column, greetings: list[str] = GREETINGS) -> Column:
    """Entities and URLs removed, lower case, accents folded, symbols and emoji
    removed, digits and punctuation to spaces, greetings removed, single spaces."""
    t = F.regexp_replace(text, ENTITY, "")
    t = F.regexp_replace(t, URL, "")
    t = fold_accents(F.lower(t))
    t = F.regexp_replace(t, SYMBOLS, "")
    t = F.regexp_replace(t, NOT_LETTER, " ")
    return without_greetings(F.trim(F.regexp_replace(t, r"\s+", " ")), greetings)


def without_greetings(text: Column, greetings: list[str] = GREETINGS) -> Column:
    """Remove greetings from a text of words parted by single spaces.

    Removing one can bring two words together that form another one ("bom oi dia"). One pass over the text takes all
    that stand in it; only where that leaves one is the text folded word by word."""
    pattern = greeting_pattern(greetings)
    once = F.trim(F.regexp_replace(F.regexp_replace(text, pattern, " "), r"\s+", " "))
    # The one-element array makes Spark compute the text once, however often the lambda names it.
    return F.get(F.transform(F.array(once), lambda t: F.when(t.rlike(pattern), _fold_greetings(t, greetings)).otherwise(t)), F.lit(0))


def _fold_greetings(text: Column, greetings: list[str]) -> Column:
    """Drop each greeting when its last word arrives. Only words that greetings are made of go on the stack; those with
    the same ``run`` have no other word between them."""
    parts = F.array(*[F.lit(w) for w in sorted({w for g in greetings for w in g.split()})])
    words = F.split(text, " ")
    places = F.filter(F.transform(words, lambda w, i: F.struct(i.alias("i"), w.alias("w"))), lambda x: F.array_contains(parts, x["w"]))
    marked = F.transform(places, lambda x, k: F.struct(x["i"].alias("i"), x["w"].alias("w"), (x["i"] - k).alias("run")))

    def arrive(stack: Column, word: Column) -> Column:
        out = F.concat(stack, F.array(word))
        left = out
        for size in sorted({len(g.split()) for g in greetings}):
            tail = F.slice(out, F.greatest(F.size(out) - size + 1, F.lit(1)), F.lit(size))
            said = F.array_join(F.transform(F.filter(tail, lambda x: x["run"] == word["run"]), lambda x: x["w"]), " ")
            hit = said.isin([g for g in greetings if len(g.split()) == size])
            left = F.when(hit, F.slice(out, F.lit(1), F.greatest(F.size(out) - size, F.lit(0)))).otherwise(left)
        return left

    kept = F.transform(F.aggregate(marked, F.slice(marked, 1, 0), arrive), lambda x: x["i"])
    gone = F.array_except(F.transform(marked, lambda x: x["i"]), kept)
    return F.get(F.transform(F.array(gone), lambda out: F.array_join(F.filter(words, lambda w, i: ~F.array_contains(out, i)), " ")), F.lit(0))


def fold_lower(text: Column) -> Column:
    return fold_accents(F.lower(text))


def tokens(clean: Column) -> Column:
    return F.filter(F.split(clean, " "), lambda w: w != "")


def drop_words(toks: Column, words: list[str], min_len: int = 0) -> Column:
    stop = F.array(*[F.lit(w) for w in words])
    if min_len:
        return F.filter(toks, lambda w: ~F.array_contains(stop, w) & (F.length(w) >= min_len))
    return F.filter(toks, lambda w: ~F.array_contains(stop, w))


def ngrams(toks: Column, n: int) -> Column:
    """Word n-grams of consecutive tokens, joined by one space.

    The token array is shifted n times and the shifts are zipped together, so the
    lambdas only see their own arguments; the tokens are evaluated a fixed
    number of times per row instead of once per n-gram."""
    if n == 1:
        return toks
    count = F.greatest(F.size(toks) - n + 1, F.lit(0))
    shifts = [F.slice(toks, i + 1, count) for i in range(n)]
    out = shifts[0]
    for nxt in shifts[1:]:
        out = F.zip_with(out, nxt, lambda a, b: F.concat(a, F.lit(" "), b))
    return F.when(F.size(toks) >= n, out).otherwise(F.array().cast("array<string>"))
