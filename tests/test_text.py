
from pyspark.sql import functions as F

from cardlens.functions.text import clean_chat_text
from cardlens.plans import text as job
from tests.conftest import sf_dir
from tests.oracle import assert_same, rows_of_spark, rows_of_sql

BASE = sf_dir("0.01")


def test_clean_matches_sql(spark):
    assert assert_same(job.chat_text_clean(spark, BASE), BASE, job.CHAT_TEXT_CLEAN_SQL, ["message_id"]) > 0


def test_clean_laws_on_odd_rows(spark):
    # Made-up chat lines with entities, a URL, emoji, digits and greetings.
    rows = [("Oi!! Minha FATURA &amp; veio errada 😡 https://x.co/a?b=1 R$ 50,00",),
            ("  Bom dia\n\tobrigado  ",), ("bom oi dia cartão",), ("ÇÃO 123",)]
    df = spark.createDataFrame(rows, "t string").select(clean_chat_text(F.col("t")).alias("c"))
    twice = df.select("c", clean_chat_text(F.col("c")).alias("c2")).collect()
    for r in twice:
        assert r["c"] == r["c2"]
        assert r["c"] == r["c"].lower() and "  " not in r["c"] and not any(ch.isdigit() for ch in r["c"])
    assert [r["c"] for r in twice] == ["minha fatura veio errada r", "", "cartao", "cao"]


def test_top_ngrams_match_sql(spark):
    assert assert_same(job.top_ngrams(spark, BASE), BASE, job.TOP_NGRAMS_SQL, ["n", "rank"]) == 60


def test_topic_tagger_rules(spark):
    rows = rows_of_spark(job.chat_topic_tagger(spark, BASE))
    chats = rows_of_sql(BASE, "SELECT count(*) AS n FROM contacts WHERE channel = 'chat'")[0]["n"]
    assert len(rows) == chats
    labels = {r["topic"] for r in rows}
    assert labels <= {"card block", "invoice", "limit", "dispute", "access", "cancel", "other"}


def test_grouped_word_counts(spark):
    for r in rows_of_spark(job.word_freq_by_queue(spark, BASE)):
        assert len(r["word"]) >= 3 and 0 < r["share"] <= 1
    by_topic = rows_of_spark(job.top_ngrams_by_topic(spark, BASE))
    assert all(len(r["ngram"].split(" ")) == 2 and r["rank"] <= 10 for r in by_topic)
    trend = rows_of_spark(job.ngram_trend_weekly(spark, BASE))
    assert all(r["week"].weekday() == 0 and 1 <= r["weeks_seen"] and r["rank"] <= 5 for r in trend)


def test_subject_flags_match_sql(spark):
    assert assert_same(job.subject_feature_flags(spark, BASE), BASE, job.SUBJECT_FEATURE_FLAGS_SQL, ["flag", "value"]) > 0


def test_coverage_and_sentiment(spark):
    cov = rows_of_spark(job.topic_coverage_indicator(spark, BASE))
    assert sum(r["contacts"] for r in cov) == rows_of_sql(BASE, "SELECT count(*) AS n FROM contacts WHERE channel = 'chat'")[0]["n"]
    sent = rows_of_spark(job.lexicon_sentiment(spark, BASE))
    for r in sent:
        assert -1 < r["compound"] < 1
        assert r["band"] == ("negative" if r["compound"] <= -0.05 else "positive" if r["compound"] >= 0.05 else "neutral")


def test_boilerplate_mask_matches_sql(spark):
    assert assert_same(job.chat_boilerplate_mask(spark, BASE), BASE, job.CHAT_BOILERPLATE_MASK_SQL, ["message_id"]) > 0


def test_boilerplate_mask_rules(spark):
    # Made-up chat lines for the test.
    rows = [(1, 10, "client", " &Eacute; outra coisa "), (2, 10, "client", "moro na Rua das Flores"),
            (3, 10, "bot", "veja https://example.org/x"), (4, 10, "bot", "seu protocolo é 123"),
            (5, 10, "client", "minha fatura veio errada"), (6, 10, "Bot ", "É outra coisa?"), (7, 10, "agent", "é outra coisa")]
    df = spark.createDataFrame(rows, "message_id long, issue_id long, sender string, text string")
    got = {r["message_id"]: (r["masked"], r["rule"]) for r in job.mask_messages(df).collect()}
    assert got == {1: ("", "button"), 2: ("endereço", "address"), 3: ("url", "url"), 4: ("", "blank"),
                   5: ("minha fatura veio errada", None), 6: ("É outra coisa?", None), 7: ("é outra coisa", None)}
