"""Chat and e-mail text jobs: cleaning, boilerplate masking, topic tagging, n-grams, word counts,
coverage, subject flags and lexicon sentiment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.functions.dates import utc_day
from cardlens.functions.keys import lower_trim, strip_ws
from cardlens.functions.text import STOP_WORDS, clean_chat_text, drop_words, fold_lower, ngrams, tokens
from cardlens.operators.frames import top_k_within, with_share
from cardlens.sources.tables import read_table


def client_messages(spark: SparkSession, base: str) -> DataFrame:
    m = read_table(spark, base, "chat_messages")
    return m.where((lower_trim("sender") == "client") & F.col("text").isNotNull())


def chat_text_clean(spark: SparkSession, base: str) -> DataFrame:
    """Client messages cleaned for mining; blank results dropped."""
    m = client_messages(spark, base)
    # Unpacked from a one-element array, each text is cleaned once, not again for the filter.
    clean = F.explode(F.array(clean_chat_text(F.col("text"))))
    return m.select("message_id", "issue_id", clean.alias("clean")).where(F.col("clean") != "")


def _sql_clean(col: str) -> str:
    t = f"regexp_replace({col}, '&[A-Za-z]+;|&#[0-9]+;', '', 'g')"
    t = f"regexp_replace({t}, '(?i)(https?://|www\\.)\\S*', '', 'g')"
    t = f"strip_accents(lower({t}))"
    t = f"regexp_replace({t}, '[\\p{{S}}\\p{{M}}]', '', 'g')"
    t = f"regexp_replace({t}, '[^a-z\\s]', ' ', 'g')"
    g = "\\b(bom dia|boa tarde|boa noite|obrigado|obrigada|valeu|ola|oi)\\b"
    for _ in range(3):
        t = f"regexp_replace(regexp_replace({t}, '\\s+', ' ', 'g'), '{g}', ' ', 'g')"
    return f"trim(regexp_replace({t}, '\\s+', ' ', 'g'))"


CLIENT_CLEAN = f"""cm AS (
  SELECT message_id, issue_id, sent_at, {_sql_clean('text')} AS clean FROM chat_messages
  WHERE lower(regexp_replace(sender, '^\\s+|\\s+$', '', 'g')) = 'client' AND text IS NOT NULL
)"""

CHAT_TEXT_CLEAN_SQL = "WITH " + CLIENT_CLEAN + "\nSELECT message_id, issue_id, clean FROM cm WHERE clean <> ''"


def _top_ngrams_sql(ns: tuple[int, ...] = (1, 2, 3), k: int = 20) -> str:
    stop = ", ".join(f"'{w}'" for w in STOP_WORDS)
    parts = [
        f"""SELECT {n} AS n, array_to_string(list_slice(t, i, i + {n - 1}), ' ') AS ngram
  FROM (SELECT t, unnest(range(1, len(t) - {n} + 2)) AS i FROM w WHERE len(t) >= {n})"""
        for n in ns
    ]
    return (
        f"WITH {CLIENT_CLEAN},\nw AS (SELECT list_filter(string_split(clean, ' '), lambda x: x <> '' AND NOT list_contains([{stop}], x)) AS t"
        f" FROM cm WHERE clean <> ''),\ng AS ({' UNION ALL '.join(parts)}),\nc AS (SELECT n, ngram, count(*) AS freq FROM g GROUP BY 1, 2)\n"
        f"SELECT n, ngram, freq, CAST(row_number() OVER (PARTITION BY n ORDER BY freq DESC, ngram) AS INTEGER) AS rank FROM c\n"
        f"QUALIFY rank <= {k}"
    )


TOP_NGRAMS_SQL = _top_ngrams_sql()

# Ordered topic rules: the first rule with any keyword found in the text wins.
TOPIC_RULES = [
    ("card block", ["bloquead", "desbloque"]),
    ("invoice", ["fatura", "segunda via", "boleto"]),
    ("limit", ["limite"]),
    ("dispute", ["nao reconheco", "estorno", "cobrado duas"]),
    ("access", ["senha", "app nao abre"]),
    ("cancel", ["cancelar"]),
]


def chat_topic_tagger(spark: SparkSession, base: str, rules: list[tuple[str, list[str]]] = TOPIC_RULES,
                      default: str = "other") -> DataFrame:
    """Topic of each chat contact from ordered keyword rules over its client text."""
    m = client_messages(spark, base).select("issue_id", "sent_at", "message_id", fold_lower(F.col("text")).alias("t"))
    text = m.groupBy("issue_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("sent_at", "message_id", "t"))), lambda x: x["t"]), " ").alias("text")
    )
    chats = read_table(spark, base, "contacts").where(F.col("channel") == "chat").select("issue_id")
    j = chats.join(text, "issue_id", "left")
    topic = None
    for label, words in rules:
        cond = F.lit(False)
        for w in words:
            cond = cond | F.coalesce(F.col("text").contains(w), F.lit(False))
        topic = F.when(cond, label) if topic is None else topic.when(cond, label)
    return j.select("issue_id", topic.otherwise(default).alias("topic"))


def _client_tokens(spark: SparkSession, base: str, stop: list[str] | None = STOP_WORDS, min_len: int = 0) -> DataFrame:
    c = chat_text_clean(spark, base)
    toks = tokens(F.col("clean"))
    if stop is not None:
        toks = drop_words(toks, stop, min_len)
    return c.withColumn("tokens", toks)


def top_ngrams(spark: SparkSession, base: str, k: int = 20, ns: tuple[int, ...] = (1, 2, 3),
               stop: list[str] = STOP_WORDS) -> DataFrame:
    """The k most frequent word n-grams (ties alphabetical) for each n."""
    t = _client_tokens(spark, base, stop)
    grams = t.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("n"), ngrams(F.col("tokens"), n).alias("g")) for n in ns
    ])).alias("_n")).select("_n.n", F.explode("_n.g").alias("ngram"))
    counts = grams.groupBy("n", "ngram").agg(F.count(F.lit(1)).alias("freq"))
    return top_k_within(counts, ["n"], [F.col("freq").desc(), F.col("ngram")], k).select("n", "ngram", "freq", "rank")


def message_ngram_counts(spark: SparkSession, base: str, n: int = 3, stop: list[str] = STOP_WORDS) -> DataFrame:
    """How often each word n-gram stands in each client message."""
    grams = _client_tokens(spark, base, stop).select("message_id", F.explode(ngrams(F.col("tokens"), n)).alias("ngram"))
    return grams.groupBy("message_id", "ngram").agg(F.count("*").alias("freq"))


MESSAGE_NGRAM_COUNTS_SQL = f"""WITH {CLIENT_CLEAN},
w AS (SELECT message_id, list_filter(string_split(clean, ' '), lambda x: x <> '' AND NOT list_contains([{", ".join(f"'{w}'" for w in STOP_WORDS)}], x)) AS t FROM cm),
g AS (SELECT message_id, array_to_string(list_slice(t, i, i + 2), ' ') AS ngram FROM (SELECT message_id, t, unnest(range(1, len(t) - 1)) AS i FROM w))
SELECT message_id, ngram, count(*) AS freq FROM g GROUP BY 1, 2
"""


def _topic_of_contacts(spark: SparkSession, base: str) -> DataFrame:
    c = read_table(spark, base, "contacts")
    return c.select("issue_id", F.coalesce(lower_trim("topic_1"), F.lit("none")).alias("topic"), "bot_resolved",
                    F.coalesce(strip_ws("queue"), F.lit("none")).alias("queue"), "channel")


def top_ngrams_by_topic(spark: SparkSession, base: str, k: int = 10, n: int = 2) -> DataFrame:
    """The k most frequent bigrams per contact topic."""
    t = _client_tokens(spark, base).join(_topic_of_contacts(spark, base).select("issue_id", "topic"), "issue_id", "left")
    g = t.select(F.coalesce("topic", F.lit("none")).alias("topic"), F.explode(ngrams(F.col("tokens"), n)).alias("ngram"))
    counts = g.groupBy("topic", "ngram").agg(F.count(F.lit(1)).alias("freq"))
    return top_k_within(counts, ["topic"], [F.col("freq").desc(), F.col("ngram")], k).select("topic", "rank", "ngram", "freq")


def ngram_trend_weekly(spark: SparkSession, base: str, k: int = 5, n: int = 3) -> DataFrame:
    """Weekly top trigrams per topic and bot resolution with the number of weeks
    each was in the top k."""
    t = _client_tokens(spark, base).join(
        read_table(spark, base, "chat_messages").select("message_id", "sent_at"), "message_id"
    ).join(_topic_of_contacts(spark, base).select("issue_id", "topic", "bot_resolved"), "issue_id", "left")
    g = t.select(F.trunc(utc_day("sent_at"), "week").alias("week"), F.coalesce("topic", F.lit("none")).alias("topic"),
                 "bot_resolved", F.explode(ngrams(F.col("tokens"), n)).alias("ngram"))
    counts = g.groupBy("week", "topic", "bot_resolved", "ngram").agg(F.count(F.lit(1)).alias("freq"))
    top = top_k_within(counts, ["week", "topic", "bot_resolved"], [F.col("freq").desc(), F.col("ngram")], k)
    seen = top.groupBy("topic", "bot_resolved", "ngram").agg(F.countDistinct("week").alias("weeks_seen"))
    return top.join(seen, ["topic", "bot_resolved", "ngram"], "left").select(
        "week", "topic", "bot_resolved", "rank", "ngram", "freq", "weeks_seen"
    )


def word_freq_by_queue(spark: SparkSession, base: str, k: int = 15) -> DataFrame:
    """Top words per service queue (stop words and words under 3 letters removed)."""
    t = _client_tokens(spark, base, STOP_WORDS, 3).join(_topic_of_contacts(spark, base).select("issue_id", "queue"), "issue_id", "left")
    w = t.select(F.coalesce("queue", F.lit("none")).alias("queue"), F.explode("tokens").alias("word"))
    counts = w.groupBy("queue", "word").agg(F.count(F.lit(1)).alias("freq"))
    shares = with_share(counts, "freq", "share", ["queue"])
    return top_k_within(shares, ["queue"], [F.col("freq").desc(), F.col("word")], k).select("queue", "rank", "word", "freq", "share")


# Topic words whose presence in a client's text marks the contact as covered.
COVERAGE_WORDS = ["fatura", "cartao", "limite", "senha", "estorno", "cashback", "parcelamento"]


def topic_coverage_indicator(spark: SparkSession, base: str, words: list[str] = COVERAGE_WORDS) -> DataFrame:
    """Share of chat contacts whose client text names a known topic word, per queue."""
    pattern = r"\b(" + "|".join(words) + r")\b"
    m = client_messages(spark, base).select("issue_id", fold_lower(F.col("text")).rlike(pattern).cast("int").alias("hit"))
    hit = m.groupBy("issue_id").agg(F.max("hit").alias("covered"))
    chats = _topic_of_contacts(spark, base).where(F.col("channel") == "chat").select("issue_id", "queue")
    j = chats.join(hit, "issue_id", "left").withColumn("covered", F.coalesce("covered", F.lit(0)))
    return j.groupBy("queue").agg(F.count(F.lit(1)).alias("contacts"), F.sum("covered").cast("bigint").alias("covered")) \
        .withColumn("share", F.col("covered") / F.col("contacts"))


EMOJI = r"[\x{1F000}-\x{1FAFF}\x{2600}-\x{27BF}\x{2B00}-\x{2BFF}\x{FE0F}]"
SUBJECT_FLAGS = [
    ("has_emoji", None), ("has_exclamation", "!"), ("has_money", "r$"), ("invoice", "fatura"),
    ("limit", "limite"), ("cashback", "cashback"),
]


def delivered_emails(spark: SparkSession, base: str) -> DataFrame:
    """Sends of delivered e-mails that have a subject."""
    return read_table(spark, base, "email_sends").where(
        (F.col("kind") == "email") & (F.col("status") == "delivered") & F.col("subject").isNotNull())


def subject_flags(subject: F.Column) -> dict[str, F.Column]:
    """Each feature flag of a subject as 0 or 1."""
    low = fold_lower(subject)
    return {name: (subject.rlike(EMOJI) if part is None else low.contains(part)).cast("int") for name, part in SUBJECT_FLAGS}


def subject_feature_flags(spark: SparkSession, base: str) -> DataFrame:
    """Open rate of delivered e-mails with and without each subject feature."""
    s = delivered_emails(spark, base)
    items = [F.struct(F.lit(name).alias("flag"), c.alias("value")) for name, c in subject_flags(F.col("subject")).items()]
    long = s.select("messages", "opens", F.explode(F.array(*items)).alias("_f")).select("_f.*", "messages", "opens")
    g = long.groupBy("flag", "value").agg(F.sum("messages").alias("sends"), F.sum("opens").alias("opens"))
    return g.withColumn("open_rate", F.when(F.col("sends") > 0, F.col("opens") / F.col("sends")))


SUBJECT_FEATURE_FLAGS_SQL = """
WITH s AS (SELECT messages, opens, subject, strip_accents(lower(subject)) AS low FROM email_sends
           WHERE kind = 'email' AND status = 'delivered' AND subject IS NOT NULL),
l AS (
  SELECT 'has_emoji' AS flag, CAST(regexp_matches(subject, '[\\x{1F000}-\\x{1FAFF}\\x{2600}-\\x{27BF}\\x{2B00}-\\x{2BFF}\\x{FE0F}]') AS INTEGER) AS value, messages, opens FROM s
  UNION ALL SELECT 'has_exclamation', CAST(contains(low, '!') AS INTEGER), messages, opens FROM s
  UNION ALL SELECT 'has_money', CAST(contains(low, 'r$') AS INTEGER), messages, opens FROM s
  UNION ALL SELECT 'invoice', CAST(contains(low, 'fatura') AS INTEGER), messages, opens FROM s
  UNION ALL SELECT 'limit', CAST(contains(low, 'limite') AS INTEGER), messages, opens FROM s
  UNION ALL SELECT 'cashback', CAST(contains(low, 'cashback') AS INTEGER), messages, opens FROM s
)
SELECT flag, value, CAST(sum(messages) AS BIGINT) AS sends, CAST(sum(opens) AS BIGINT) AS opens,
       CASE WHEN sum(messages) > 0 THEN sum(opens) / sum(messages) END AS open_rate
FROM l GROUP BY 1, 2
"""

# Word polarity weights of the default sentiment lexicon (Portuguese, accents folded).
LEXICON = {
    "obrigado": 2.0, "obrigada": 2.0, "otimo": 3.0, "bom": 1.5, "boa": 1.5, "excelente": 3.0, "resolvido": 2.0,
    "perfeito": 3.0, "feliz": 2.5, "ajudou": 2.0, "rapido": 1.5, "gostei": 2.0,
    "ruim": -2.0, "pessimo": -3.0, "problema": -1.5, "errada": -2.0, "errado": -2.0, "absurdo": -3.0,
    "cancelar": -1.5, "demora": -1.5, "nunca": -1.0, "reclamacao": -2.0, "bloqueado": -1.5, "cobrado": -1.0,
    "fraude": -3.0, "insatisfeito": -2.5, "raiva": -3.0, "nao": -0.5,
}


def lexicon_sentiment(spark: SparkSession, base: str, lexicon: dict[str, float] | None = None,
                      alpha: float = 15.0, cut: float = 0.05) -> DataFrame:
    """Compound sentiment of client messages: the sum of word weights s mapped to
    s / sqrt(s^2 + alpha) in (-1, 1), banded at +-cut."""
    lex = lexicon or LEXICON
    m = client_messages(spark, base)
    words = F.filter(F.split(F.regexp_replace(fold_lower(F.col("text")), r"[^a-z]+", " "), " "), lambda w: w != "")
    lmap = F.create_map(*[x for k, v in lex.items() for x in (F.lit(k), F.lit(float(v)))])
    score = F.aggregate(F.transform(words, lambda w: F.coalesce(F.element_at(lmap, w), F.lit(0.0))), F.lit(0.0), lambda a, b: a + b)
    out = m.select("message_id", "issue_id", score.alias("raw"))
    comp = F.col("raw") / F.sqrt(F.col("raw") * F.col("raw") + F.lit(alpha))
    return out.select("message_id", "issue_id", comp.alias("compound")).withColumn(
        "band", F.when(F.col("compound") <= -cut, "negative").when(F.col("compound") >= cut, "positive").otherwise("neutral")
    )


# Ordered masking rules (rule name, replacement, pattern on the folded key).
MASK_RULES = [
    ("address", "endereço", r"\b(rua|avenida|cep)\b"),
    ("url", "url", r"\b(https?|www)\b"),
    ("blank", "", r"\bprotocolo\b"),
]
LETTER_ENTITY = r"&([A-Za-z])(acute|grave|circ|tilde|uml|cedil|ring);"


def message_key(text: F.Column) -> F.Column:
    """Lower-case, accent-free, punctuation-free form of a message for matching."""
    t = F.regexp_replace(text, LETTER_ENTITY, "$1")
    t = F.regexp_replace(fold_lower(t), r"[^a-z0-9]+", " ")
    return F.trim(F.regexp_replace(t, r"\s+", " "))


def chat_boilerplate_mask(spark: SparkSession, base: str, rules: list[tuple[str, str, str]] = MASK_RULES) -> DataFrame:
    """Every chat message with boilerplate removed before text mining: button
    answers blanked, and messages naming an address or a link replaced by a
    placeholder word, or blanked for protocol notices (first matching rule
    wins). ``rule`` says which rule fired."""
    return mask_messages(read_table(spark, base, "chat_messages"), rules)


def mask_messages(m: DataFrame, rules: list[tuple[str, str, str]] = MASK_RULES) -> DataFrame:
    """Boilerplate masking of a chat message table (see :func:`chat_boilerplate_mask`).

    A button answer is a client's message that repeats, but for case, accents and
    punctuation, a text that the bot sends: pressing a button sends its label."""
    k = m.where(F.col("text").isNotNull()).select(
        "message_id", "issue_id", "sender", "text", message_key(F.col("text")).alias("_key"),
        lower_trim("sender").alias("_who"),
    )
    offered = k.where(F.col("_who") == "bot").select("_key", F.lit("client").alias("_who"), F.lit(True).alias("_button")).distinct()
    k = k.join(offered, ["_key", "_who"], "left")
    rule = F.when(F.col("_button"), F.lit("button"))
    masked = F.when(F.col("_button"), F.lit(""))
    for name, repl, pat in rules:
        hit = F.col("_key").rlike(pat)
        rule = rule.when(hit, F.lit(name))
        masked = masked.when(hit, F.lit(repl))
    return k.select("message_id", "issue_id", "sender", masked.otherwise(F.col("text")).alias("masked"),
                    rule.alias("rule"))


def _mask_sql() -> str:
    key = ("trim(regexp_replace(regexp_replace(strip_accents(lower(regexp_replace(text, "
           f"'{LETTER_ENTITY}', '\\1', 'g'))), '[^a-z0-9]+', ' ', 'g'), '\\s+', ' ', 'g'))")
    button = "lower(trim(sender)) = 'client' AND k IN (SELECT k FROM m WHERE lower(trim(sender)) = 'bot')"
    rule = [f"WHEN {button} THEN 'button'"] + [f"WHEN regexp_matches(k, '{p}') THEN '{n}'" for n, _, p in MASK_RULES]
    masked = [f"WHEN {button} THEN ''"] + [f"WHEN regexp_matches(k, '{p}') THEN '{r}'" for _, r, p in MASK_RULES]
    return f"""
WITH m AS (SELECT message_id, issue_id, sender, text, {key} AS k FROM chat_messages WHERE text IS NOT NULL)
SELECT message_id, issue_id, sender, CASE {' '.join(masked)} ELSE text END AS masked,
       CASE {' '.join(rule)} END AS rule
FROM m
"""


CHAT_BOILERPLATE_MASK_SQL = _mask_sql()
