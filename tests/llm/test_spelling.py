"""Spelling variants compared with all pairs of words."""

import random

from cardlens.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def test_groups_equal_brute_force(spark):
    pick = random.Random(4)
    counts = {"".join(pick.choice("abé") for _ in range(pick.randint(3, 8))): pick.choice([1, 5, 5, 30, 200, 1000]) for _ in range(700)}
    counts |= {"x": 3, "xy": 15, "xyz": 75, "xyzx": 375, "xyzxy": 1875, "日本語": 1, "日本": 9, "alone" * 20: 2}
    rows = [(w, n) for w, n in counts.items()] + [("x", 0), (None, 4)]
    got = {r.word: r for r in spelling.group_variants(spark.createDataFrame(rows, "word string, n long")).collect()}
    assert got.keys() == counts.keys()
    forms = {}
    for word, n in counts.items():
        near = [w for w in counts if one_edit(word, w)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if near and counts[best] >= 5 * n else None
        assert (got[word].n, got[word].n_near, got[word].form) == (n, len(near), forms[word])
        assert got[word].form_n == counts.get(forms[word])
    for word in counts:
        root = word
        while forms[root]:
            root = forms[root]
        assert got[word].root == root
    assert got["x"].root == "xyzxy"


def test_words_of_texts(spark):
    long = "Häufig " * 300_000
    texts = ["Strasse,STRASSE strasse5strasse\tÉTÉSÉT été", None, "", "kurz", "x" * 70, long]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    got = {r.word: r.n for r in spelling.count_words(docs, min_count=1).collect()}
    assert got == {"strasse": 4, "ÉtÉsÉt": 1, "x" * 70: 1, "häufig": 300_000}
    assert spelling.group_variants(spelling.count_words(docs.limit(0))).count() == 0
