"""The upsert stream after stops, late arrivals and repeats, and over a folder table."""

from pyspark.sql import functions as F

from cardlens.operators.purchases import latest_version
from cardlens.sources.tables import read_table
from cardlens.streaming.upsert import TARGET_COLUMNS, append_changes, card_auths_upsert_stream, current_rows
from tests.conftest import sf_dir


def test_batch_applied_again_after_a_stop_changes_nothing(spark, tmp_path):
    rows = read_table(spark, sf_dir("0.001"), "card_auths").select(*TARGET_COLUMNS)
    half = F.pmod(F.xxhash64("transaction_id", "loaded_at"), F.lit(2))
    changes = str(tmp_path / "changes")
    append_changes(rows.where(half == 0), changes)
    # As a crash in the middle of a batch leaves it: some of its rows are there, then it runs again.
    append_changes(rows.where(half == 1).sample(0.3, seed=1), changes)
    append_changes(rows.where(half == 1), changes)
    got, want = current_rows(spark, changes), latest_version(rows)
    assert got.count() == rows.select("transaction_id").distinct().count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_older_version_that_arrives_later_is_ignored(spark, tmp_path):
    # Made-up authorisations; the second file arrives last but was loaded first.
    row = "SELECT 't{}', 'c', 'a', TIMESTAMP '2023-01-01', {}, {}D, 'approved'"
    changes = str(tmp_path / "changes")
    for key, loaded, amount in ((1, "TIMESTAMP '2023-01-03'", 5), (1, "TIMESTAMP '2023-01-02'", 9), (2, "CAST(NULL AS TIMESTAMP)", 7)):
        append_changes(spark.sql(row.format(key, loaded, amount)).toDF(*TARGET_COLUMNS), changes)
    assert {(r.transaction_id, r.amount) for r in current_rows(spark, changes).collect()} == {("t1", 5.0), ("t2", 7.0)}


def test_folder_table_and_resume(spark, tmp_path):
    rows = read_table(spark, sf_dir("0.001"), "card_auths")
    base, out = str(tmp_path / "tables"), str(tmp_path / "out")
    table = f"{base}/card_auths.parquet"
    early = F.col("loaded_at") < F.lit("2023-07-01")
    rows.where(early).repartition(3).write.parquet(table)
    first = card_auths_upsert_stream(spark, base, out).count()
    rows.where(~early | early.isNull()).repartition(2).write.mode("append").parquet(table)
    got, want = card_auths_upsert_stream(spark, base, out), latest_version(rows.select(*TARGET_COLUMNS))
    assert 0 < first < want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
