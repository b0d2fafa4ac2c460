"""Jobs and helpers on small made-up rows with answers written by hand."""

import json
import random
import re

from pyspark.sql import functions as F

from cardlens.functions.text import clean_chat_text, greeting_pattern
from cardlens.operators.frames import latest_with_ties
from cardlens.operators.members import latest_segment
from cardlens.operators.ranking import row_number_within, running_total
from cardlens.plans.ingest import customer_score_documents, number_text
from cardlens.plans.merchants import normalise_name
from cardlens.plans.profiles import CROSSTAB_STATE_LIMITS_SQL, crosstab_state_limits
from cardlens.plans.text import MESSAGE_NGRAM_COUNTS_SQL, message_ngram_counts
from tests.conftest import sf_dir
from tests.oracle import assert_same


def test_row_numbers_have_no_gap_with_other_columns(spark):
    # Wide rows in many files: enough for Spark to sample the range bounds.
    rows = spark.read.parquet(f"{sf_dir('0.1')}/card_auths.parquet").repartition(16)
    rows = rows.select("source", "merchant", "category", F.xxhash64(*rows.columns).alias("h"))
    numbered = row_number_within(rows, [], ["h"], out="n", num_partitions=16)
    total = rows.count()
    seen = numbered.agg(F.countDistinct("n"), F.min("n"), F.max("n"), F.count("merchant")).first()
    assert tuple(seen)[:3] == (total, 1, total)
    by_source = row_number_within(rows, ["source"], ["h"], out="n").groupBy("source").agg(
        F.count("*").alias("rows"), F.countDistinct("n").alias("numbers"), F.max("n").alias("last"))
    assert all(r.rows == r.numbers == r.last for r in by_source.collect())


def test_running_totals_have_no_gap_with_other_columns(spark):
    rows = spark.read.parquet(f"{sf_dir('0.1')}/card_auths.parquet").distinct().repartition(16)
    rows = rows.select("source", "merchant", "category", F.xxhash64(*rows.columns).alias("h"), F.lit(1).alias("one"))
    counted = running_total(rows, ["h"], ["one"], num_partitions=16).agg(F.countDistinct("cum_one"), F.max("cum_one")).first()
    assert tuple(counted) == (rows.count(),) * 2


def test_null_groups_are_numbered_too(spark):
    rows = spark.createDataFrame([(g, i, 2) for i, g in enumerate(["a", None, None, "a", None])], "g string, i int, v int")
    assert sorted(r.n for r in row_number_within(rows, ["g"], ["i"], out="n").where("g IS NULL").collect()) == [1, 2, 3]
    assert sorted(r.cum_v for r in running_total(rows, ["i"], ["v"], ["g"]).where("g IS NULL").collect()) == [2, 4, 6]


def test_greetings_go_at_any_depth(spark):
    text = "bom " * 6 + "oi " + "dia " * 6 + "fatura"
    df = spark.createDataFrame([(text,), ("",), (None,)], "t string").select(clean_chat_text(F.col("t")).alias("once"))
    got = df.select("once", clean_chat_text(F.col("once")).alias("twice")).collect()
    assert [r.once for r in got] == ["fatura", "", None] and all(r.once == r.twice for r in got)


def test_greetings_go_until_none_is_left(spark):
    pick = random.Random(2)
    texts = [" ".join(pick.choice("bom dia boa tarde noite oi x valeu".split()) for _ in range(pick.randint(0, 16))) for _ in range(400)]
    pattern = re.compile(greeting_pattern())
    for given, got in spark.createDataFrame([(t,) for t in texts], "t string").select("t", clean_chat_text(F.col("t"))).collect():
        while pattern.search(given):
            given = " ".join(pattern.sub(" ", given).split())
        assert got == given


def test_numbers_keep_all_digits(spark):
    values = [0.0, -1.5, 100.0, 1e7, 12345678.25, -2.5e20, 1.25e-5, 0.12345678901234567, float("nan"), None]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in values], "v double").select(number_text(F.col("v"))).collect()]
    assert got[:7] == ["0", "-1.5", "100", "10000000", "12345678.25", "-250000000000000000000", "0.0000125"]
    assert float(got[7]) == values[7] and got[8:] == ["", ""]


def test_null_scores_stay_in_documents(spark, tmp_path):
    rows = spark.createDataFrame([("a", "2023-01-01", "m", None), ("a", "2023-02-01", "m", 0.5)], "account_id string, d string, model_name string, score double")
    rows.select("account_id", F.col("d").cast("date").alias("score_month"), "model_name", "score").write.parquet(str(tmp_path / "score_history.parquet"))
    (doc,) = customer_score_documents(spark, str(tmp_path), out=str(tmp_path / "out")).collect()
    assert [r["score"] for r in json.loads(doc.document)["records"]] == [None, 0.5]


def test_spacing_does_not_change_merchant_names(spark):
    names = ["MERCX *Loja Azul LTDA", "mercx   *loja  azul", " MERCX*LOJA AZUL "]  # made-up names
    df = spark.createDataFrame([(n, None) for n in names], "m string, c string")
    assert {tuple(r) for r in df.select(*normalise_name(F.col("m"), F.col("c"))).collect()} == {("LOJA AZUL", "MERCX")}


def test_latest_segment_is_that_of_the_last_campaign(spark):
    rows = [(1, "7", "a"), (2, "7", None), (1, "8", "b"), (2, "8", " c "), (2, "8", None)]
    got = latest_segment(spark.createDataFrame(rows, "campaign_id long, customer_id string, segment string")).collect()
    assert [(r.customer_id.lstrip("0"), r.segment) for r in got] == [("8", "c")]


def test_ties_for_the_latest_row_stay(spark):
    rows = spark.createDataFrame([("a", 1, 1), ("a", 2, 2), ("a", 2, 3), (None, 5, 4), ("b", None, 5)], "k string, t int, v int")
    assert sorted(r.v for r in latest_with_ties(rows, ["k"], "t").collect()) == [2, 3, 4]


def test_cross_tab_and_ngram_counts_equal_sql(spark):
    assert assert_same(crosstab_state_limits(spark, sf_dir()), sf_dir(), CROSSTAB_STATE_LIMITS_SQL, ["state", "risk_type"]) > 50
    assert assert_same(message_ngram_counts(spark, sf_dir()), sf_dir(), MESSAGE_NGRAM_COUNTS_SQL, ["message_id", "ngram"]) > 500
