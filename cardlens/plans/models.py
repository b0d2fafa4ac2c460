"""Model jobs on MLlib: k-means segments and their profile, bisecting k-means,
elbow curve, principal components, silhouette, forest explanations, logistic and
least-squares coefficient tables, tree rules, classifier comparison, boosted
propensity and spend models, cross-validated grid, single-model uplift, exact
k-nearest-neighbour classification and density (DBSCAN) clusters."""

from __future__ import annotations

import os
from statistics import fmean, pstdev

from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    RandomForestClassifier,
)
from pyspark.ml.clustering import BisectingKMeans, KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator, ClusteringEvaluator
from pyspark.ml.feature import PCA, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, GeneralizedLinearRegression, LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.functions.dates import in_utc_days, utc_day
from cardlens.functions.dist import t_p_value, z_p_value
from cardlens.functions.keys import nan_to_null, pad_id
from cardlens.operators.bands import band_right_closed
from cardlens.operators.boosting import first_trees
from cardlens.operators.customers import book_of_month, referral_flag
from cardlens.operators.features import assemble, hash_fold, hash_split, median_fill, standardise
from cardlens.operators.frames import latest_by, with_scalars
from cardlens.operators.members import latest_segment, member_keys
from cardlens.operators.neighbours import density_clusters as neighbour_clusters
from cardlens.operators.neighbours import knn, majority_vote
from cardlens.operators.purchases import approved_purchases
from cardlens.operators.ranking import row_number_within
from cardlens.operators.sampling import hash_unit
from cardlens.operators.treerules import tree_paths
from cardlens.operators.tuning import for_many_passes, side_by_side
from cardlens.plans.scores import referral_population
from cardlens.session import checkpoint_dir
from cardlens.sources import sinks
from cardlens.sources.tables import read_table

SEGMENT_FEATURES = ["current_limit", "used_own", "utilisation", "institutions", "days_past_due",
                    "purchases_online", "purchases_store"]
LOGIT_FEATURES = ["current_limit", "utilisation", "institutions", "days_past_due", "purchases_online", "purchases_store"]
BOOK_NUMERIC = ["current_limit", "used_own", "used_market", "utilisation", "institutions", "days_past_due",
                "purchases_online", "purchases_store", "transfers_in", "transfers_out"]
SEED = 42


def segment_rows(spark: SparkSession, base: str, year_month: int = 202312) -> DataFrame:
    """Latest books row of the month per customer with median-filled raw features."""
    b = book_of_month(read_table(spark, base, "monthly_books"), year_month).select("customer_id", *SEGMENT_FEATURES)
    return median_fill(b, SEGMENT_FEATURES)


def standard_rows(spark: SparkSession, base: str) -> DataFrame:
    raw = segment_rows(spark, base)
    return assemble(standardise(raw, SEGMENT_FEATURES), SEGMENT_FEATURES).select("customer_id", "features")


def kmeans_assign(rows: DataFrame, k: int = 5, seed: int = SEED):
    model = KMeans(k=k, seed=seed, maxIter=50, featuresCol="features").fit(rows)
    return model, model.transform(rows).select("customer_id", F.col("prediction").cast("int").alias("cluster"))


def kmeans_segments(spark: SparkSession, base: str, k: int = 5, seed: int = SEED) -> DataFrame:
    """k-means clusters of customers on standardised book features."""
    rows = standard_rows(spark, base).cache()
    return kmeans_assign(rows, k, seed)[1]


def bisecting_clusters(spark: SparkSession, base: str, k: int = 8, seed: int = SEED) -> DataFrame:
    """Divisive (bisecting k-means) clusters of customers into at most k groups."""
    rows = standard_rows(spark, base)
    model = BisectingKMeans(k=k, seed=seed, featuresCol="features").fit(rows)
    return model.transform(rows).select("customer_id", F.col("prediction").cast("int").alias("cluster"))


def elbow_curve(spark: SparkSession, base: str, k_max: int = 10, seed: int = SEED) -> DataFrame:
    """Within-cluster sum of squares for k = 1..k_max (k = 1 exact)."""
    rows = assemble(standardise(segment_rows(spark, base), SEGMENT_FEATURES), SEGMENT_FEATURES).cache()
    centred = rows.agg(*[F.avg(c).alias(c) for c in SEGMENT_FEATURES])
    total = with_scalars(rows, centred.select([F.col(c).alias(f"_m_{c}") for c in SEGMENT_FEATURES])).agg(
        sum(F.sum((F.col(c) - F.col(f"_m_{c}")) ** 2) for c in SEGMENT_FEATURES).alias("w")
    ).collect()[0]["w"]
    # The largest k take longest, so they start first.
    costs = side_by_side(lambda k: KMeans(k=k, seed=seed, maxIter=50).fit(rows).summary.trainingCost, range(k_max, 1, -1))
    out = [(1, float(total)), *[(k, float(cost)) for k, cost in enumerate(reversed(costs), 2)]]
    rows.unpersist()
    return spark.createDataFrame(out, "k int, wcss double")


def pca_components(spark: SparkSession, base: str) -> DataFrame:
    """Explained variance of each principal component of the standardised features."""
    rows = standard_rows(spark, base)
    d = len(SEGMENT_FEATURES)
    model = PCA(k=d, inputCol="features", outputCol="pc").fit(rows)
    ev = [float(x) for x in model.explainedVariance.toArray()]
    s = sum(ev)
    ev = [x / s for x in ev] if s > 0 else ev
    cum, acc = [], 0.0
    for x in ev:
        acc += x
        cum.append(acc)
    needed = next((i + 1 for i, c in enumerate(cum) if c >= 0.95 - 1e-12), d)
    return spark.createDataFrame([(i + 1, ev[i], cum[i], needed) for i in range(d)],
                                 "component int, explained double, cumulative double, needed_95 int")


def cluster_profile(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """Size, share, raw feature means and Q4 referral rate per k-means cluster."""
    labels = kmeans_segments(spark, base, k)
    raw = book_of_month(read_table(spark, base, "monthly_books"), 202312).select(
        "customer_id", "current_limit", "used_own", nan_to_null("utilisation").alias("utilisation"), "days_past_due"
    )
    flag = referral_flag(read_table(spark, base, "referrals"), "2023-10-01", "2023-12-31")
    j = labels.join(raw, "customer_id").join(flag, "customer_id", "left").withColumn("label", F.coalesce("label", F.lit(0)))
    g = j.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("customers"), F.avg("current_limit").alias("mean_current_limit"),
        F.avg("used_own").alias("mean_used_own"), F.avg("utilisation").alias("mean_utilisation"),
        F.avg("days_past_due").alias("mean_days_past_due"), F.avg("label").alias("referral_rate"),
    )
    tot = g.agg(F.sum("customers").alias("_t"))
    return with_scalars(g, tot).select(
        "cluster", "customers", (F.col("customers") / F.col("_t")).alias("share"), "mean_current_limit",
        "mean_used_own", "mean_utilisation", "mean_days_past_due", "referral_rate",
    )


def silhouette_score(spark: SparkSession, base: str) -> DataFrame:
    """Mean silhouette (squared Euclidean) of the member-segment labelling."""
    rows = standard_rows(spark, base)
    seg = latest_segment(read_table(spark, base, "campaign_members"))
    j = rows.join(seg, "customer_id")
    idx = StringIndexer(inputCol="segment", outputCol="label").fit(j).transform(j)
    ev = ClusteringEvaluator(featuresCol="features", predictionCol="label", metricName="silhouette",
                             distanceMeasure="squaredEuclidean")
    value = ev.evaluate(idx)
    n = idx.count()
    return spark.createDataFrame([(n, float(value))], "rows bigint, silhouette double")


def cluster_explain_forest(spark: SparkSession, base: str, trees: tuple[int, ...] = (10, 50, 100), seed: int = SEED) -> DataFrame:
    """Random forests predicting the k-means cluster: test accuracy per forest
    size and feature importances of the largest."""
    labels = kmeans_segments(spark, base)
    raw = segment_rows(spark, base)
    data = hash_split(assemble(raw.join(labels, "customer_id"), SEGMENT_FEATURES), "customer_id", 0.25, seed) \
        .withColumn("label", F.col("cluster").cast("double")).cache()
    train, test = data.where(F.col("split") == "train"), data.where(F.col("split") == "test")
    out = []
    model = None
    for t in trees:
        model = RandomForestClassifier(numTrees=t, seed=seed, labelCol="label").fit(train)
        pred = model.transform(test)
        acc = pred.agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("a")).collect()[0]["a"]
        out.append(("accuracy", t, None, float(acc) if acc is not None else None))
    imp = model.featureImportances.toArray()
    for f, v in zip(SEGMENT_FEATURES, imp):
        out.append(("importance", trees[-1], f, float(v)))
    data.unpersist()
    return spark.createDataFrame(out, "kind string, trees int, feature string, value double")


def logit_rows(spark: SparkSession, base: str) -> DataFrame:
    pop = referral_population(spark, base)
    cond = F.lit(True)
    for c in LOGIT_FEATURES:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
    return pop.where(cond).select("customer_id", "label", *[F.col(c).cast("double").alias(c) for c in LOGIT_FEATURES])


def logit_coefficients(spark: SparkSession, base: str) -> DataFrame:
    """Unpenalised logistic regression of referral on book features with
    standard errors from the inverse information, z and two-sided p-values."""
    rows = assemble(logit_rows(spark, base), LOGIT_FEATURES)
    glm = GeneralizedLinearRegression(family="binomial", link="logit", labelCol="label", maxIter=100, regParam=0.0)
    m = glm.fit(rows.withColumn("label", F.col("label").cast("double")))
    se = list(m.summary.coefficientStandardErrors)
    coefs = list(m.coefficients) + [m.intercept]
    terms = LOGIT_FEATURES + ["(Intercept)"]
    df = spark.createDataFrame([(t, float(c), float(s)) for t, c, s in zip(terms, coefs, se)], "term string, coef double, std_err double")
    z = F.col("coef") / F.col("std_err")
    return df.withColumn("z", z).withColumn("p_value", z_p_value(z))


WEEKDAYS = ["Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def ols_open_rate_calendar(spark: SparkSession, base: str, alpha: float = 0.05) -> DataFrame:
    """OLS of opened (0/1) on weekday and hour-band indicators with classical
    standard errors, t and p-values; kept marks p <= alpha."""
    s = read_table(spark, base, "email_sends").where((F.col("kind") == "email") & (F.col("status") == "delivered"))
    utc = F.to_utc_timestamp("sent_at", F.current_timezone())
    dow = F.dayofweek(utc)  # 1 = Sunday .. 7 = Saturday
    hour = F.hour(utc)
    names = {"Tuesday": 3, "Wednesday": 4, "Thursday": 5, "Friday": 6, "Saturday": 7, "Sunday": 1}
    cols = [F.when(dow == names[d], 1.0).otherwise(0.0).alias(f"weekday_{d}") for d in WEEKDAYS]
    cols += [F.when((hour >= 12) & (hour < 18), 1.0).otherwise(0.0).alias("hour_afternoon"),
             F.when(hour >= 18, 1.0).otherwise(0.0).alias("hour_evening")]
    rows = s.select(F.when(F.col("opens") > 0, 1.0).otherwise(0.0).alias("y"), *cols)
    feats = [f"weekday_{d}" for d in WEEKDAYS] + ["hour_afternoon", "hour_evening"]
    m = LinearRegression(featuresCol="features", labelCol="y", solver="normal", regParam=0.0).fit(assemble(rows, feats))
    sm = m.summary
    se, tv = list(sm.coefficientStandardErrors), list(sm.tValues)
    coefs = list(m.coefficients) + [m.intercept]
    terms = feats + ["(Intercept)"]
    dof = float(sm.degreesOfFreedom)
    df = spark.createDataFrame([(t, float(c), float(e), float(v)) for t, c, e, v in zip(terms, coefs, se, tv)],
                               "term string, coef double, std_err double, t double")
    return df.withColumn("p_value", t_p_value(F.col("t"), F.lit(dof))).withColumn(
        "kept", F.when(F.col("p_value") <= alpha, 1).otherwise(0).cast("int"))


def decision_tree_rules(spark: SparkSession, base: str, depths: tuple[int, ...] = (2, 3, 4), seed: int = SEED) -> DataFrame:
    """Depth-limited decision trees for referral, each leaf as a readable rule
    with the rows reaching it and their positives."""
    rows = logit_rows(spark, base).cache()
    data = assemble(rows, LOGIT_FEATURES).withColumn("label", F.col("label").cast("double"))
    parts = []
    for depth in depths:
        model = DecisionTreeClassifier(maxDepth=depth, seed=seed, labelCol="label").fit(data)
        leaves = tree_paths(model)
        leaf = None
        texts = []
        for i, path in enumerate(leaves):
            cond = F.lit(True)
            for f, op, thr in path:
                c = F.col(LOGIT_FEATURES[f])
                cond = cond & ((c <= F.lit(thr)) if op == "<=" else (c > F.lit(thr)))
            leaf = F.when(cond, F.lit(i)) if leaf is None else leaf.when(cond, F.lit(i))
            texts.append(" and ".join(f"{LOGIT_FEATURES[f]} {op} {thr!r}" for f, op, thr in path) or "all")
        rule_map = F.create_map(*[x for i, t in enumerate(texts) for x in (F.lit(i), F.lit(t))])
        g = rows.select(leaf.alias("leaf"), "label").groupBy("leaf").agg(
            F.count(F.lit(1)).alias("rows"), F.sum("label").cast("bigint").alias("positives")
        )
        parts.append(g.select(F.lit(depth).alias("depth"), F.col("leaf").cast("int"), F.element_at(rule_map, F.col("leaf")).alias("rule"),
                              "rows", "positives", (F.col("positives") / F.col("rows")).alias("rate")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _macro_f1(pred: DataFrame) -> DataFrame:
    per = pred.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("c"), (F.col("label") == c).cast("int").alias("a"), (F.col("prediction") == c).cast("int").alias("p"))
        for c in (0.0, 1.0)
    ])).alias("_x")).select("_x.*").groupBy("c").agg(F.sum("a").alias("a"), F.sum("p").alias("p"), F.sum(F.col("a") * F.col("p")).alias("tp"))
    f1 = F.when((F.col("a") + F.col("p")) > 0, 2 * F.col("tp") / (F.col("a") + F.col("p"))).otherwise(0.0)
    return per.agg(F.avg(f1).alias("macro_f1"))


def linear_classifier_compare(spark: SparkSession, base: str, seed: int = SEED) -> DataFrame:
    """Logistic regression, linear SVM and a one-hidden-layer network on the
    referral task: test accuracy, macro F1 and positives predicted."""
    rows = hash_split(logit_rows(spark, base), "customer_id", 0.25, seed)
    train_rows = rows.where(F.col("split") == "train")
    std = standardise(rows, LOGIT_FEATURES, fit_on=train_rows)
    data = assemble(std, LOGIT_FEATURES).withColumn("label", F.col("label").cast("double")).cache()
    train, test = data.where(F.col("split") == "train"), data.where(F.col("split") == "test")
    d = len(LOGIT_FEATURES)
    models = {
        "logistic": LogisticRegression(labelCol="label"),
        "linear_svm": LinearSVC(labelCol="label"),
        "mlp": MultilayerPerceptronClassifier(layers=[d, (d + 2) // 2, 2], seed=seed, labelCol="label"),
    }
    out = []
    classes = [r["label"] for r in train.select("label").distinct().collect()]
    for name, est in models.items():
        if len(classes) < 2:
            # One class in training: every model reduces to predicting it.
            pred = test.withColumn("prediction", F.lit(float(classes[0]) if classes else 0.0))
        else:
            pred = est.fit(train).transform(test)
        acc = pred.agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("acc"),
                       F.sum((F.col("prediction") == 1.0).cast("long")).alias("pos")).collect()[0]
        f1 = _macro_f1(pred).collect()[0]["macro_f1"]
        out.append((name, float(acc["acc"] or 0.0), float(f1 or 0.0), int(acc["pos"] or 0)))
    data.unpersist()
    return spark.createDataFrame(out, "model string, accuracy double, macro_f1 double, positives_predicted bigint")


PROPENSITY_FEATURES = BOOK_NUMERIC + ["spend_q2", "tx_q2", "app_days_q2"]


def propensity_rows(spark: SparkSession, base: str) -> DataFrame:
    """Referral population of June books with Q2 spend, count and app-use features."""
    pop = referral_population(spark, base).select("customer_id", "label", *BOOK_NUMERIC)
    p = approved_purchases(read_table(spark, base, "card_auths"), start="2023-04-01", end="2023-06-30").groupBy("customer_id").agg(
        F.sum("amount").alias("spend_q2"), F.count(F.lit(1)).cast("double").alias("tx_q2"))
    a = read_table(spark, base, "app_events").where(in_utc_days("event_ts", "2023-04-01", "2023-06-30")).groupBy(
        pad_id("customer_id").alias("customer_id")).agg(F.countDistinct(utc_day("event_ts")).cast("double").alias("app_days_q2"))
    j = pop.join(p, "customer_id", "left").join(a, "customer_id", "left").fillna(0.0, ["spend_q2", "tx_q2", "app_days_q2"])
    return hash_split(median_fill(j, BOOK_NUMERIC), "customer_id", 0.2, SEED)


def referral_propensity_model(spark: SparkSession, base: str, out: str | None = None, seed: int = SEED) -> DataFrame:
    """Boosted-tree referral propensity: fit on the train split, save the model,
    score every customer and write the scored table."""
    rows = assemble(propensity_rows(spark, base), PROPENSITY_FEATURES).withColumn("label_d", F.col("label").cast("double"))
    model = GBTClassifier(labelCol="label_d", seed=seed, maxIter=30, maxDepth=4).fit(rows.where(F.col("split") == "train"))
    root = out or sinks.default_output(spark, "referral_propensity_model")
    model.write().overwrite().save(os.path.join(root, "model"))
    scored = model.transform(rows).select("customer_id", "split", F.col("label").cast("int").alias("label"),
                                          vector_to_array("probability")[1].alias("probability"))
    return sinks.write_table(scored, os.path.join(root, "scores"))


PROPENSITY_EDGES = [0.2, 0.4, 0.7, 0.9]
PROPENSITY_LABELS = ["very low", "low", "medium", "high", "very high"]


def propensity_band_report(spark: SparkSession, base: str) -> DataFrame:
    """Observed referral rate per propensity band on the test split."""
    s = referral_propensity_model(spark, base).where(F.col("split") == "test")
    return s.groupBy(band_right_closed(F.col("probability"), PROPENSITY_EDGES, PROPENSITY_LABELS).alias("band")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("label").cast("bigint").alias("referrers")
    ).withColumn("rate", F.col("referrers") / F.col("customers"))


def grid_search_cv(spark: SparkSession, base: str, folds: int = 5, seed: int = SEED) -> DataFrame:
    """5-fold (customer-hash folds) grid over GBT depth and iterations by AUC.

    A model boosted 50 times holds the one boosted 20 times as its first trees, so each depth is fitted once a fold."""
    stored = assemble(propensity_rows(spark, base).where(F.col("split") == "train"), PROPENSITY_FEATURES).select(
        "features", F.col("label").cast("double").alias("label_d"), hash_fold("customer_id", folds, seed).alias("fold")).cache()
    if stored.select("fold").distinct().count() < folds:
        raise ValueError("a fold has no rows")
    rows = for_many_passes(stored)
    depths, iterations = [3, 5], [20, 50]
    judge = BinaryClassificationEvaluator(labelCol="label_d", metricName="areaUnderROC")

    def score(fit: tuple[int, int]) -> list[float]:
        depth, fold = fit
        out = F.col("fold") == fold
        model = GBTClassifier(labelCol="label_d", seed=seed, maxDepth=depth, maxIter=max(iterations)).fit(rows.where(~out))
        return [judge.evaluate(first_trees(model, rows.where(out), n)) for n in iterations]

    fits = [(d, k) for d in sorted(depths, reverse=True) for k in range(folds)]
    scores = dict(zip(fits, side_by_side(score, fits)))
    stored.unpersist()
    grid = [(d, n, [scores[d, k][i] for k in range(folds)]) for d in depths for i, n in enumerate(iterations)]
    means = [fmean(aucs) for _, _, aucs in grid]
    best = means.index(max(means))
    out = [(d, n, means[i], pstdev(aucs), int(i == best)) for i, (d, n, aucs) in enumerate(grid)]
    return spark.createDataFrame(out, "max_depth int, iterations int, mean_auc double, sd_auc double, best int")


def spend_regressor(spark: SparkSession, base: str, seed: int = SEED) -> DataFrame:
    """Boosted regression of Q4 spend from September books: R-squared and MAPE per split."""
    b = median_fill(book_of_month(read_table(spark, base, "monthly_books"), 202309).select("customer_id", *BOOK_NUMERIC), BOOK_NUMERIC)
    y = approved_purchases(read_table(spark, base, "card_auths"), start="2023-10-01", end="2023-12-31").groupBy("customer_id").agg(
        F.sum("amount").alias("target"))
    rows = hash_split(b.join(y, "customer_id", "left").fillna(0.0, ["target"]), "customer_id", 0.2, seed)
    data = assemble(rows, BOOK_NUMERIC).cache()
    model = GBTRegressor(labelCol="target", seed=seed, maxIter=30, maxDepth=4).fit(data.where(F.col("split") == "train"))
    pred = model.transform(data)
    mean_y = pred.groupBy("split").agg(F.avg("target").alias("_my"))
    j = pred.join(mean_y, "split")
    res = j.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        (1 - F.sum((F.col("target") - F.col("prediction")) ** 2) / F.sum((F.col("target") - F.col("_my")) ** 2)).alias("r2"),
        F.avg(F.when(F.col("target") > 0, F.abs((F.col("target") - F.col("prediction")) / F.col("target")))).alias("mape"),
    )
    return res


def uplift_rows(spark: SparkSession, base: str) -> DataFrame:
    """Campaign members with treatment, conversion and their latest book before the start."""
    from cardlens.operators.campaign import conversion, members_with_calendar
    from cardlens.plans.campaigns import purchase_calendar_of

    camps = read_table(spark, base, "campaigns")
    conv = conversion(members_with_calendar(member_keys(read_table(spark, base, "campaign_members")), camps,
                                            purchase_calendar_of(spark, base)))
    books = read_table(spark, base, "monthly_books").withColumn("customer_id", pad_id("customer_id")).select(
        "customer_id", "snapshot_date", *BOOK_NUMERIC)
    j = conv.join(camps.select("campaign_id", "start_date"), "campaign_id").join(books, "customer_id", "left").where(
        F.col("snapshot_date").isNull() | (F.col("snapshot_date") < F.col("start_date")))
    latest = latest_by(j.select("campaign_id", "customer_id", "group_name", "converted", "snapshot_date", *BOOK_NUMERIC),
                       ["campaign_id", "customer_id", "group_name"], ["snapshot_date"])
    keys = conv.select("campaign_id", "customer_id", "group_name", "converted")
    full = keys.join(latest.drop("converted"), ["campaign_id", "customer_id", "group_name"], "left")
    full = full.withColumn("treated", F.when(F.col("group_name") == "target", 1).otherwise(0).cast("int"))
    return hash_split(median_fill(full, BOOK_NUMERIC), "customer_id", 0.2, SEED)


def uplift_single_model(spark: SparkSession, base: str, trees: int = 200, seed: int = SEED) -> DataFrame:
    """Single-model uplift: a forest with treatment as a feature, every row
    scored with treatment on (p1) and off (p0); effect = p1 - p0."""
    known = F.col("campaign_id").isNotNull() & F.col("customer_id").isNotNull()
    data = uplift_rows(spark, base).withColumns({
        "_is": F.col("treated").cast("double"), "_on": F.lit(1.0), "_off": F.lit(0.0), "label": F.col("converted").cast("double")}).cache()
    train = assemble(data.where(F.col("split") == "train"), ["_is", *BOOK_NUMERIC])
    forest = RandomForestClassifier(numTrees=trees, seed=seed, labelCol="label", maxDepth=5).fit(train)
    forest.setPredictionCol("").setRawPredictionCol("")
    scored = data.where(known)
    for treated in ("_on", "_off"):
        scored = assemble(scored, [treated, *BOOK_NUMERIC], f"features{treated}")
        scored = forest.setFeaturesCol(f"features{treated}").setProbabilityCol(f"p{treated}").transform(scored)
    out = scored.select("campaign_id", "customer_id", "treated", "converted",
                        vector_to_array("p_on")[1].alias("p1"), vector_to_array("p_off")[1].alias("p0"))
    return out.withColumn("effect", F.col("p1") - F.col("p0"))


def effect_band(x: F.Column) -> F.Column:
    """Band of an uplift effect."""
    return F.when(x < -0.1, "worse").when(x <= 0, "indifferent").when(x <= 0.25, "slight").otherwise("strong")


def uplift_effect_bands(spark: SparkSession, base: str) -> DataFrame:
    """Uplift effects banded as worse, indifferent, slight and strong."""
    checkpoint_dir(spark)
    e = uplift_single_model(spark, base)
    g = e.groupBy(effect_band(F.col("effect")).alias("band")).agg(F.count(F.lit(1)).alias("rows"), F.avg("effect").alias("mean_effect"),
                                          F.avg("converted").alias("conversion_rate")).checkpoint()
    tot = g.agg(F.sum("rows").alias("_t"))
    return with_scalars(g, tot).select("band", "rows", (F.col("rows") / F.col("_t")).alias("share"), "mean_effect", "conversion_rate")


KNN_FEATURES = ["current_limit", "utilisation", "institutions", "days_past_due"]


def knn_classify(spark: SparkSession, base: str, k: int = 5, test_digits: tuple[str, ...] = ("0", "1")) -> DataFrame:
    """k-nearest-neighbour referral prediction for test customers (customer_id
    ending in one of ``test_digits``) from the training customers, on June
    books standardised with training statistics; ties in the vote predict 1."""
    checkpoint_dir(spark)
    pop = referral_population(spark, base).select("customer_id", "label", *KNN_FEATURES)
    pop = pop.withColumn("split", F.when(F.substring("customer_id", -1, 1).isin(*test_digits), "test").otherwise("train"))
    train_rows = pop.where(F.col("split") == "train")
    filled = median_fill(pop, KNN_FEATURES, fit_on=train_rows)
    std = standardise(filled, KNN_FEATURES, fit_on=filled.where(F.col("split") == "train")).cache()
    train, test = std.where(F.col("split") == "train"), std.where(F.col("split") == "test")
    neigh = knn(train, test, KNN_FEATURES, k, "customer_id", "label")
    votes = majority_vote(neigh, "customer_id", "label")
    return test.select("customer_id", "label").join(votes, "customer_id", "left").select(
        "customer_id", F.col("label").cast("int").alias("label"), F.col("predicted").cast("int").alias("predicted"))


def density_clusters(spark: SparkSession, base: str, eps: float = 0.03, min_pts: int = 5,
                     year_month: int = 202312) -> DataFrame:
    """DBSCAN of customers on (current_limit min-max scaled, utilisation clipped
    to [0, 1]) from their latest books row of the month; noise is cluster -1."""
    checkpoint_dir(spark)
    b = book_of_month(read_table(spark, base, "monthly_books"), year_month).select(
        "customer_id", nan_to_null("current_limit").alias("lim"), nan_to_null("utilisation").alias("u"))
    b = b.where(F.col("lim").isNotNull() & F.col("u").isNotNull())
    rng = b.agg(F.min("lim").alias("_lo"), F.max("lim").alias("_hi"))
    span = F.col("_hi") - F.col("_lo")
    pts = with_scalars(b, rng).select(
        "customer_id",
        F.when(span > 0, (F.col("lim") - F.col("_lo")) / span).otherwise(F.lit(0.0)).alias("x"),
        F.least(F.greatest(F.col("u"), F.lit(0.0)), F.lit(1.0)).alias("y"))
    return neighbour_clusters(pts, "customer_id", "x", "y", eps, min_pts)


def stratified_fold_f1(spark: SparkSession, base: str, folds: int = 5, seed: int = SEED) -> DataFrame:
    """Logistic regression for referral scored by macro F1 on each of ``folds``
    stratified folds, with the mean and sample sd over folds.

    Each class is numbered in a seeded hash order with the distributed row
    numbering (no class is sorted in one task) and dealt round-robin into
    folds, so every fold holds the class mix of the whole population."""
    rows = logit_rows(spark, base).withColumn("_h", hash_unit(seed, "customer_id"))
    dealt = row_number_within(rows, ["label"], ["_h", "customer_id"], out="_rn").withColumn(
        "fold", ((F.col("_rn") - 1) % folds).cast("int"))
    data = assemble(dealt, LOGIT_FEATURES).withColumn("label", F.col("label").cast("double")).cache()
    out = []
    for k in range(folds):
        train, test = data.where(F.col("fold") != k), data.where(F.col("fold") == k)
        classes = [r["label"] for r in train.select("label").distinct().collect()]
        if len(classes) < 2:
            # One class in training: the model reduces to predicting it.
            pred = test.withColumn("prediction", F.lit(float(classes[0]) if classes else 0.0))
        else:
            pred = LogisticRegression(labelCol="label").fit(train).transform(test)
        res = _macro_f1(pred).collect()[0]["macro_f1"]
        out.append((k, test.count(), float(res or 0.0)))
    data.unpersist()
    df = spark.createDataFrame(out, "fold int, test_rows bigint, macro_f1 double")
    stats = df.agg(F.avg("macro_f1").alias("mean_f1"), F.stddev_samp("macro_f1").alias("sd_f1"))
    return with_scalars(df, stats)


def _knn_sql() -> str:
    from cardlens.plans.sqlparts import pad, utc_day

    feats = KNN_FEATURES
    clean = ", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in feats)
    meds = ", ".join(f"quantile_cont({c}, 0.5) AS m_{c}" for c in feats)
    filled = ", ".join(f"coalesce(p.{c}, m.m_{c}) AS {c}" for c in feats)
    stats = ", ".join(f"avg({c}) AS mu_{c}, stddev_samp({c}) AS sd_{c}" for c in feats)
    std = ", ".join(f"(f.{c} - s.mu_{c}) / CASE WHEN s.sd_{c} > 0 THEN s.sd_{c} ELSE 1 END AS {c}" for c in feats)
    dist = " + ".join(f"(q.{c} - t.{c}) * (q.{c} - t.{c})" for c in feats)
    return f"""
WITH b AS (SELECT {pad('customer_id')} AS customer_id, {clean} FROM monthly_books WHERE year_month = 202306
           QUALIFY row_number() OVER (PARTITION BY {pad('customer_id')} ORDER BY snapshot_date DESC) = 1),
r AS (SELECT DISTINCT {pad('customer_id')} AS cid FROM referrals
      WHERE {utc_day('referred_at')} BETWEEN DATE '2023-07-01' AND DATE '2023-09-30'),
p AS (SELECT b.*, CASE WHEN r.cid IS NULL THEN 0 ELSE 1 END AS label,
        CASE WHEN right(b.customer_id, 1) IN ('0', '1') THEN 'test' ELSE 'train' END AS split
      FROM b LEFT JOIN r ON r.cid = b.customer_id),
m AS (SELECT {meds} FROM p WHERE split = 'train'),
f AS (SELECT p.customer_id, p.label, p.split, {filled} FROM p, m),
s AS (SELECT {stats} FROM f WHERE split = 'train'),
z AS (SELECT f.customer_id, f.label, f.split, {std} FROM f, s),
d AS (SELECT q.customer_id, q.label, t.label AS nlabel,
        row_number() OVER (PARTITION BY q.customer_id ORDER BY {dist}, t.customer_id) AS rk
      FROM z q, z t WHERE q.split = 'test' AND t.split = 'train')
SELECT customer_id, label, CASE WHEN 2 * sum(nlabel) >= count(*) THEN 1 ELSE 0 END AS predicted
FROM d WHERE rk <= 5 GROUP BY customer_id, label
"""


# Brute-force k-NN over every test and training pair (a check for small tables).
KNN_CLASSIFY_SQL = _knn_sql()
