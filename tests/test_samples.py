from collections import Counter

from cardlens.plans import samples as job
from tests.conftest import sf_dir
from tests.oracle import rows_of_spark, rows_of_sql

BASE = sf_dir("0.01")


def test_stratified_counts(spark):
    rows = rows_of_spark(job.stratified_sample(spark, BASE, n=50))
    c = Counter(r["flag"] for r in rows)
    assert len({r["customer_id"] for r in rows}) == len(rows)
    again = rows_of_spark(job.stratified_sample(spark, BASE, n=50))
    assert sorted(map(str, again)) == sorted(map(str, rows))
    assert all(v <= 50 for v in c.values())


def test_simple_sample_and_partitioning_independence(spark):
    a = {r["message_id"] for r in rows_of_spark(job.simple_random_sample(spark, BASE, n=100))}
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = {r["message_id"] for r in rows_of_spark(job.simple_random_sample(spark, BASE, n=100))}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b and len(a) == 100


def test_sample_size_formula(spark):
    rows = rows_of_spark(job.sample_size_then_sample(spark, BASE))
    n_pop = rows_of_sql(BASE, "SELECT count(*) AS n FROM contacts WHERE channel = 'chat'")[0]["n"]
    # z(0.995) = 2.5758; n0 = z^2 * 0.25 / 0.005^2 = 66349
    n0 = 2.5758293035489 ** 2 * 0.25 / 0.005 ** 2
    import math

    expect = math.ceil(n0 / (1 + (n0 - 1) / n_pop))
    assert rows and rows[0]["sample_size"] == expect and len(rows) == min(expect, n_pop)


def test_cohort_quota(spark):
    rows = rows_of_spark(job.cohort_weighted_sample(spark, BASE))
    sizes = {r["cohort"].date() if hasattr(r["cohort"], "date") else r["cohort"]: r["n"] for r in rows_of_sql(BASE, """
        SELECT CAST(date_trunc('month', CAST(timezone('UTC', created_at) AS DATE)) AS DATE) AS cohort, count(*) AS n
        FROM proposals GROUP BY 1""")}
    total = sum(sizes.values())
    n = total // 10
    got = Counter(r["cohort"] for r in rows)
    for k, size in sizes.items():
        assert got.get(k, 0) == min(size, int(n / len(sizes)))


def test_with_replacement_and_split(spark):
    rows = rows_of_spark(job.entity_sample_with_replacement(spark, BASE, k=30))
    draws = {}
    for r in rows:
        draws[r["customer_id"]] = r["draws"]
    assert sum(draws.values()) == 30
    full = rows_of_sql(BASE, "SELECT customer_id, count(*) AS n FROM card_auths GROUP BY 1")
    per = {r["customer_id"]: r["n"] for r in full}
    assert all(Counter(r["customer_id"] for r in rows)[c] == per[c] for c in draws)
    split = rows_of_spark(job.train_test_split(spark, BASE))
    share = sum(r["split"] == "test" for r in split) / len(split)
    assert abs(share - 0.2) < 4 * (0.2 * 0.8 / len(split)) ** 0.5


def test_oversample_balances(spark):
    rows = rows_of_spark(job.oversample_minority(spark, BASE))
    c = Counter(r["label"] for r in rows)
    assert len(c) == 2 and c[0] == c[1]
    ones = {r["customer_id"] for r in rows if r["label"] == 1}
    pop = rows_of_spark(job.referral_population(spark, BASE))
    assert ones == {r["customer_id"] for r in pop if r["label"] == 1}
