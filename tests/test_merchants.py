from pyspark.sql import functions as F

from cardlens.functions.similarity import jaro, min_shared_chars, similar_names
from cardlens.plans import merchants as job
from tests.conftest import sf_dir
from tests.oracle import rows_of_spark, rows_of_sql

BASE = sf_dir("0.01")


def test_jaro_known_values():
    assert abs(jaro("MARTHA", "MARHTA") - 0.944444444) < 1e-6
    assert abs(jaro("DIXON", "DICKSONX") - 0.766666667) < 1e-6
    assert jaro("", "A") == 0.0 and jaro("ABC", "ABC") == 1.0


def test_jaro_matches_duckdb():
    pairs = [("ACOUGUE CENTRAL", "ACOUGUEESTRELA"), ("BAR ESTRELA", "BARESTRELALAGO"), ("CRATE", "TRACE"), ("AB", "BA")]
    for a, b in pairs:
        d = rows_of_sql(BASE, f"SELECT jaro_similarity('{a}', '{b}') AS s")[0]["s"]
        assert abs(jaro(a, b) - d) < 1e-12


def test_long_names_are_compared_fast():
    from time import process_time

    # Names made up for the test: long common endings, as in full company names.
    ending = " COMERCIO DE PRODUTOS ALIMENTICIOS E VARIEDADES" * 12
    names = [f"{a}{b} {b}{a}{ending}" for a in "ABCDE" for b in "KLMNOPQRST"]
    start = process_time()
    found = set(similar_names(names, names, 0.85))
    assert found >= {(n, n, 1.0) for n in names} and process_time() - start < 4


def test_jaro_takes_the_first_free_match_in_reach():
    import random

    def by_definition(s, t):
        reach, free, a = max(max(len(s), len(t)) // 2 - 1, 0), list(range(len(t))), []
        for i, ch in enumerate(s):
            j = next((j for j in free if t[j] == ch and abs(i - j) <= reach), None)
            if j is not None:
                free.remove(j)
                a.append(ch)
        b, m = [t[j] for j in range(len(t)) if j not in free], len(a)
        return (m / len(s) + m / len(t) + (m - sum(x != y for x, y in zip(a, b)) / 2) / m) / 3 if m else 0.0

    pick = random.Random(2)
    for _ in range(5000):
        s, t = ("".join(pick.choices("ABC D", k=pick.randint(1, 14))) for _ in range(2))
        assert s == t or jaro(s, t) == by_definition(s, t)


def test_shared_char_bound_is_safe():
    # Exhaustive over short names on a small alphabet: every pair reaching the
    # threshold shares at least the bound's number of characters.
    import itertools
    from collections import Counter

    words = ["".join(p) for n in range(1, 6) for p in itertools.product("AB ", repeat=n)]
    for s in words:
        for t in words:
            if jaro(s, t) >= 0.85:
                shared = sum((Counter(s) & Counter(t)).values())
                assert shared >= min_shared_chars(len(s), 0.85) and shared >= min_shared_chars(len(t), 0.85)


def test_fuzzy_pairs_complete_against_all_pairs(spark):
    got = {(r["name_a"], r["name_b"]) for r in rows_of_spark(job.merchant_fuzzy_pairs(spark, BASE))}
    names = sorted({r["norm"] for r in rows_of_spark(job.merchant_name_normalise(spark, BASE)) if r["norm"]})
    want = set()
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            if jaro(a, b) >= 0.85:
                want.add((a, b))
    assert got == want and len(want) > 0


def test_normalise_laws(spark):
    rows = rows_of_spark(job.merchant_name_normalise(spark, BASE))
    for r in rows:
        n = r["norm"]
        assert n == n.upper() and "  " not in n and n == n.strip()
        assert not any(ch in n for ch in "ÁÀÂÃÉÊÍÓÔÕÚÇ")
    # Case and spacing of the raw name do not change the result.
    df = spark.createDataFrame([("Qpag*Padaria  Estrela ltda", "Serra Alta"), ("QPAG*PADARIA ESTRELA LTDA", "Serra Alta"),
                                ("Farmácia Sol Serra Alta", "Serra Alta")], "m string, c string")
    norm, proc = job.normalise_name(F.col("m"), F.col("c"))
    out = df.select(norm.alias("n"), proc.alias("p")).collect()
    assert out[0] == out[1] and out[0]["n"] == "PADARIA ESTRELA" and out[0]["p"] == "QPAG"
    assert out[2]["n"] == "FARMACIA SOL"
