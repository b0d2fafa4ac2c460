import json
import os

from pyspark.sql import functions as F

from cardlens.operators.purchases import latest_version
from cardlens.plans import ingest as job
from cardlens.sources.tables import read_table
from cardlens.streaming import upsert
from tests.conftest import sf_dir
from tests.oracle import rows_of_spark, rows_of_sql

BASE = sf_dir("0.01")


def test_ingest_card_auths(spark, scratch):
    clean = job.ingest_card_auths(spark, BASE, out=scratch)
    rows = rows_of_spark(clean)
    ids = [r["transaction_id"] for r in rows]
    assert len(ids) == len(set(ids))
    assert os.path.isdir(os.path.join(scratch, "clean")) and any(n.startswith("month=") for n in os.listdir(os.path.join(scratch, "clean")))
    q = spark.read.parquet(os.path.join(scratch, "quarantine"))
    assert q.where(F.col("reason").isNull()).count() == 0
    want = rows_of_sql(BASE, """
        SELECT count(DISTINCT transaction_id) AS n FROM card_auths
        WHERE regexp_matches(regexp_replace(customer_id, '^\\s+|\\s+$', '', 'g'), '^[0-9]{1,11}$')
          AND authorised_at IS NOT NULL AND amount IS NOT NULL AND NOT isnan(amount) AND source IN ('credit', 'prepaid')""")[0]["n"]
    assert len(rows) == want
    assert all(len(r["customer_id"]) == 11 and r["status"] == r["status"].strip().lower() for r in rows)
    # Rerunning gives the same rows.
    again = rows_of_spark(job.ingest_card_auths(spark, BASE, out=scratch))
    assert sorted(map(str, again)) == sorted(map(str, rows))


def test_app_events_ingest(spark, scratch):
    ev = rows_of_spark(job.app_events_ingest(spark, BASE, out=scratch))
    assert all(r["event_name"] and r["event_name"] == r["event_name"].strip().lower() for r in ev)
    assert len(ev) == len({tuple(sorted(r.items())) for r in ev})
    want = rows_of_sql(BASE, """
        SELECT count(*) AS n FROM (SELECT DISTINCT lpad(customer_id, 11, '0'), event_ts,
          lower(regexp_replace(event_name, '^\\s+|\\s+$', '', 'g')) AS e, session_id, platform FROM app_events)
        WHERE e IS NOT NULL AND e <> ''""")[0]["n"]
    assert len(ev) == want


def test_export_book_features_long(spark, scratch):
    rows = rows_of_spark(job.export_book_features_long(spark, BASE, out=scratch))
    files = [f for f in os.listdir(scratch) if f.endswith(".csv")]
    assert len(files) == 1
    with open(os.path.join(scratch, files[0])) as fh:
        assert fh.readline().strip() == "customer_id;feature;value;description;updated;ttl_days"
    for r in rows:
        assert "E" not in r["value"] and "," not in r["value"]
        if r["value"]:
            float(r["value"])
    assert {r["ttl_days"] for r in rows if r["feature"] == "days_past_due"} == {30}


def test_customer_score_documents(spark, scratch):
    docs = rows_of_spark(job.customer_score_documents(spark, BASE, out=scratch))
    d = json.loads(docs[0]["document"])
    assert set(d) == {"account_id", "records", "ttl_days"}
    months = [r["score_month"] for r in d["records"]]
    assert months == sorted(months)
    texts = spark.read.text(scratch).count()
    assert texts == len(docs)


def test_upsert_stream_restart_equals_batch(spark, scratch):
    # Split the table into arrival-ordered files; the stream sees the first
    # half, stops, then resumes from its checkpoint with the rest.
    src = os.path.join(scratch, "landing")
    auths = read_table(spark, BASE, "card_auths")
    ordered = auths.withColumn("_part", F.ntile(6).over(__import__("pyspark.sql").sql.Window.orderBy("loaded_at", "transaction_id")))
    parts = [ordered.where(F.col("_part") == k).drop("_part") for k in range(1, 7)]
    for k, p in enumerate(parts[:3]):
        p.coalesce(1).write.parquet(os.path.join(scratch, f"tmp{k}"))
    os.makedirs(src)

    def land(k):
        d = os.path.join(scratch, f"tmp{k}")
        f = [x for x in os.listdir(d) if x.endswith(".parquet")][0]
        os.rename(os.path.join(d, f), os.path.join(src, f"card_auths_{k:03d}.parquet"))

    for k in range(3):
        land(k)
    target, ckpt = os.path.join(scratch, "target"), os.path.join(scratch, "ckpt")
    upsert.start_upsert_stream(spark, src, target, ckpt, max_files_per_trigger=1).awaitTermination()
    for k, p in enumerate(parts[3:], start=3):
        p.coalesce(1).write.parquet(os.path.join(scratch, f"tmp{k}"))
        land(k)
    # The re-sent first file (a repeat of rows already applied) changes nothing.
    auths.limit(200).coalesce(1).write.parquet(os.path.join(scratch, "tmp9"))
    land(9)
    upsert.start_upsert_stream(spark, src, target, ckpt, max_files_per_trigger=1).awaitTermination()
    got = upsert.current_rows(spark, target)
    want = latest_version(auths.select(*upsert.TARGET_COLUMNS))
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
