"""Tuning, boosting, forest rules and grammars on small made-up rows and the real jobs."""

import random

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array

from cardlens.operators.boosting import first_trees, fit_softmax_trees
from cardlens.operators.grammar import sequence_grammar


def test_first_trees_are_the_model_boosted_less_often(spark):
    pick = random.Random(6)
    rows = [([pick.random(), pick.random()], float(pick.random() < 0.4)) for _ in range(300)]
    data = spark.createDataFrame(rows, "f array<double>, label double").withColumn("features", array_to_vector("f")).coalesce(1)
    long, short = (GBTClassifier(maxDepth=3, maxIter=n, seed=1).fit(data) for n in (6, 2))
    want = short.transform(data).select("f", vector_to_array("rawPrediction")[1].alias("m")).sort("f").collect()
    got = first_trees(long, data, 2).sort("f").collect()
    assert [r.rawPrediction for r in got] == pytest.approx([r.m for r in want])


def test_many_rounds_of_boosted_classes_are_predicted_in_one_short_plan(spark):
    rows = [([float(i % 7), float(i % 5)], "abc"[i % 7 % 3]) for i in range(210)]
    data = spark.createDataFrame(rows, "f array<double>, c string").withColumn("features", array_to_vector("f"))
    found = fit_softmax_trees(data, "c", rounds=12).predict(data).collect()
    assert len(found) == 210 and all(r.predicted == r.c for r in found)


def test_classes_of_boosted_trees(spark):
    pick = random.Random(3)
    points = [(pick.random(), pick.random()) for _ in range(600)]
    rows = [([x, y], "left" if x < 0.4 else "low" if y < 0.5 else "high", i % 4) for i, (x, y) in enumerate(points)]
    data = spark.createDataFrame(rows, "f array<double>, c string, part int").withColumn("features", array_to_vector("f"))
    model = fit_softmax_trees(data.where("part > 0"), "c", rounds=5)
    held = model.predict(data.where("part = 0")).collect()
    assert np.mean([r.predicted == r.c for r in held]) > 0.95
    assert all(sum(r.probabilities) == pytest.approx(1) and len(r.probabilities) == 3 for r in held)


def test_grammar_gives_back_every_sequence(spark):
    pick = random.Random(5)
    rows = [["a", "b", "c"] * pick.randint(0, 4) + [pick.choice("abcde") for _ in range(pick.randint(0, 6))] for _ in range(300)]
    given = spark.createDataFrame([(r,) for r in [*rows, None, ["a"] * 9]], "s array<string>")
    found, written = sequence_grammar(given, "s", 20)
    rules = {r.rule: r for r in found.collect()}

    def expand(symbol):
        return expand(rules[symbol].left) + expand(rules[symbol].right) if symbol in rules else [symbol]

    texts = written.collect()
    assert all([x for s in t.symbols for x in expand(s)] == t.sequence for t in texts)
    assert sum(t.rows for t in texts) == sum(bool(r) for r in rows) + 1
    assert all(r.expansion == expand(r.rule) and r.uses > 0 for r in rules.values())
    assert ["a", "b", "c"] in [r.expansion for r in rules.values()]
    assert sequence_grammar(given.limit(0), "s", 2)[0].count() == 0
