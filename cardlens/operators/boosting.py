"""Boosted trees for several classes (one regression tree a class and round, on softmax gradients) and shorter forms of boosted models."""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.operators.tuning import for_many_passes, side_by_side
from cardlens.session import checkpoint_dir

STEEPEST = 4.0


def first_trees(model: GBTClassificationModel, rows: DataFrame, trees: int) -> DataFrame:
    """Add ``rawPrediction``, the margin by the first ``trees`` trees: what the same model gives when it is boosted only so often."""
    columns, margin = rows.columns, F.lit(0.0)
    for k, (tree, weight) in enumerate(zip(model.trees[:trees], model.treeWeights)):
        rows = tree.setPredictionCol(f"_tree{k}").transform(rows)
        margin = margin + weight * F.col(f"_tree{k}")
    return rows.select(*columns, margin.alias("rawPrediction"))


def softmax(scores: Column) -> Column:
    powers = F.transform(scores, lambda s: F.exp(s - F.array_max(scores)))
    total = F.aggregate(powers, F.lit(0.0), lambda a, b: a + b)
    return F.transform(powers, lambda p: p / total)


@dataclass
class SoftmaxTrees:
    """``trees`` has a list of one tree a class for each round; ``start`` are the classes' first scores."""

    classes: list
    start: list[float]
    rate: float
    trees: list[list[DecisionTreeRegressionModel]] = field(default_factory=list)

    def add(self, rows: DataFrame, rounds: list[list[DecisionTreeRegressionModel]]) -> DataFrame:
        """Add the trees of ``rounds`` to the column ``scores``.

        Each class's sum is one expression over all rounds. An array built anew for each round would name the one before it
        once a class, and the plan would grow by that factor with every round."""
        columns = [c for c in rows.columns if c != "scores"]
        sums = [F.get("scores", F.lit(k)) for k in range(len(self.classes))]
        for number, trees in enumerate(rounds):
            for k, tree in enumerate(trees):
                rows = tree.setPredictionCol(f"_tree{number}_{k}").transform(rows)
                sums[k] = sums[k] + self.rate * F.col(f"_tree{number}_{k}")
        return rows.select(*columns, F.array(*sums).alias("scores"))

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``probabilities``, in the order of ``classes``, and ``predicted``, the likeliest class."""
        rows = self.add(rows.withColumn("scores", F.array(*map(F.lit, self.start))), self.trees)
        rows = rows.withColumn("probabilities", softmax(F.col("scores"))).drop("scores")
        likeliest = F.array_position("probabilities", F.array_max("probabilities")).cast("int") - 1
        return rows.withColumn("predicted", F.get(F.array(*map(F.lit, self.classes)), likeliest))


def fit_softmax_trees(rows: DataFrame, label: str, rounds: int = 10, depth: int = 3, rate: float = 0.3, seed: int = 42) -> SoftmaxTrees:
    """Fit on all ``rows`` with ``features`` and a non-null ``label``.

    Every leaf holds a Newton step: its rows' gradients over their curvature, which weighs the rows. The scores so far are
    stored after each round, so a round costs the same however many came before.
    """
    checkpoint_dir(rows.sparkSession)
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    classes = sorted(counts)
    model = SoftmaxTrees(classes, [math.log(counts[c] / sum(counts.values())) for c in classes], rate)
    state = rows.select("features", label, F.array(*map(F.lit, model.start)).alias("scores")).checkpoint()
    state = for_many_passes(state)
    for number in range(rounds):
        chances = state.withColumn("_p", softmax(F.col("scores")))

        def fit(k: int) -> DecisionTreeRegressionModel:
            p = F.get("_p", F.lit(k))
            weight = F.greatest(p * (1 - p), F.lit(1e-6))
            slope = ((F.col(label) == F.lit(classes[k])).cast("double") - p) / weight
            target = chances.select("features", F.greatest(F.least(slope, F.lit(STEEPEST)), F.lit(-STEEPEST)).alias("_slope"), weight.alias("_weight"))
            return DecisionTreeRegressor(labelCol="_slope", weightCol="_weight", maxDepth=depth, seed=seed + number).fit(target)

        model.trees.append(side_by_side(fit, range(len(classes))))
        if number < rounds - 1:
            state = model.add(state, model.trees[-1:]).checkpoint()
    return model
