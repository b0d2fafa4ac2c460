import math

from pyspark.sql import functions as F

from cardlens.plans import sequences as job
from tests.conftest import sf_dir
from tests.oracle import assert_same, rows_of_spark

BASE = sf_dir("0.01")


def test_sequences_match_sql(spark):
    assert assert_same(job.contact_event_sequences(spark, BASE), BASE, job.CONTACT_EVENT_SEQUENCES_SQL,
                       ["customer_id", "contact_day", "topic"]) > 0
    assert assert_same(job.sequence_frequency(spark, BASE), BASE, job.SEQUENCE_FREQUENCY_SQL,
                       ["topic", "month", "sequence"]) > 0
    assert assert_same(job.sequence_entropy(spark, BASE), BASE, job.SEQUENCE_ENTROPY_SQL, ["customer_id"]) > 0


def test_collapse_then_drop(spark):
    df = spark.createDataFrame([(["a", "a", "login", "b", "b", "logout", "a"],)], "s array<string>")
    assert df.select(job.collapse_and_drop(F.col("s")).alias("c")).collect()[0]["c"] == ["a", "b", "a"]


def test_entropy_known_answers(spark):
    # ABCDE -> log2(5); AAAAAA -> 0; AACDE -> 1.9219
    rows = [("x", c) for c in "ABCDE"] + [("y", c) for c in "AAAAAA"] + [("z", c) for c in "AACDE"]
    df = spark.createDataFrame(rows, "customer_id string, event_name string")
    per = df.groupBy("customer_id", "event_name").count()
    tot = per.groupBy("customer_id").agg(F.sum("count").alias("n"))
    p = per.join(tot, "customer_id").withColumn("p", F.col("count") / F.col("n"))
    got = {r["customer_id"]: r["e"] for r in p.groupBy("customer_id").agg((-F.sum(F.col("p") * F.log2("p"))).alias("e")).collect()}
    assert math.isclose(got["x"], math.log2(5)) and abs(got["y"]) < 1e-12 and abs(got["z"] - 1.9219) < 1e-4


def test_ngram_shift_and_patterns(spark):
    rows = rows_of_spark(job.sequence_ngrams_before_after(spark, BASE))
    assert rows
    assert math.isclose(sum(r["share_after"] for r in rows), 1.0, rel_tol=1e-9) or all(r["count_after"] == 0 for r in rows)
    for r in rows:
        assert math.isclose(r["diff"], r["share_after"] - r["share_before"], abs_tol=1e-12)
    pats = rows_of_spark(job.frequent_event_patterns(spark, BASE))
    assert pats and all(r["support"] >= 0.05 and len(r["pattern"].split(" | ")) <= 5 for r in pats)
