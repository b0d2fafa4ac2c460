"""Scoring and monitoring jobs: binning tables, net information value,
population stability, score bands, ROC thresholds, rule evaluation and
association rules, segment band comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlens.functions.dist import z_p_value
from cardlens.functions.keys import nan_to_null, pad_id, strip_ws
from cardlens.functions.tests_stats import two_proportion_z
from cardlens.operators.bands import quartile_edges, quartile_letter
from cardlens.operators.binning import best_merge, bin_expr, iv_term, psi_verdict, right_closed_bin_labels, woe_table
from cardlens.operators.customers import book_of_month, referral_flag
from cardlens.operators.frames import latest_by, with_scalars, with_share
from cardlens.operators.members import latest_segment, member_keys
from cardlens.operators.ranking import exact_quantiles, row_number_within, running_total
from cardlens.plans.sqlparts import pad, trim, utc_day as sql_day
from cardlens.sources.tables import read_table

LABEL_START, LABEL_END = "2023-07-01", "2023-09-30"


def referral_population(spark: SparkSession, base: str, year_month: int = 202306,
                        start: str = LABEL_START, end: str = LABEL_END) -> DataFrame:
    """Customers with a books row in ``year_month`` (latest snapshot) and label =
    1 when they referred in [start, end]."""
    b = book_of_month(read_table(spark, base, "monthly_books"), year_month)
    flag = referral_flag(read_table(spark, base, "referrals"), start, end)
    return b.join(flag, "customer_id", "left").withColumn("label", F.coalesce("label", F.lit(0)).cast("int"))


def binning_table(spark: SparkSession, base: str, edges: tuple[float, ...] = (0.1, 0.3, 0.5, 0.8),
                  feature: str = "utilisation") -> DataFrame:
    """Bins of a books feature against the referral label with WoE and IV."""
    pop = referral_population(spark, base)
    labels = right_closed_bin_labels(list(edges))
    b = pop.select(bin_expr(F.col(feature), list(edges), labels).alias("bin"), "label")
    return woe_table(b, "bin", "label")


BINNING_TABLE_SQL = f"""
WITH b AS (SELECT {pad('customer_id')} AS cid, utilisation FROM monthly_books WHERE year_month = 202306
           QUALIFY row_number() OVER (PARTITION BY {pad('customer_id')} ORDER BY snapshot_date DESC) = 1),
r AS (SELECT DISTINCT {pad('customer_id')} AS cid FROM referrals WHERE {sql_day('referred_at')} BETWEEN DATE '2023-07-01' AND DATE '2023-09-30'),
p AS (SELECT CASE WHEN utilisation IS NULL OR isnan(utilisation) THEN 'missing' WHEN utilisation <= 0.1 THEN '(-inf,0.1]'
        WHEN utilisation <= 0.3 THEN '(0.1,0.3]' WHEN utilisation <= 0.5 THEN '(0.3,0.5]' WHEN utilisation <= 0.8 THEN '(0.5,0.8]'
        ELSE '(0.8,inf)' END AS bin, CASE WHEN r.cid IS NULL THEN 0 ELSE 1 END AS y FROM b LEFT JOIN r ON r.cid = b.cid),
g AS (SELECT bin, count(*) AS count, sum(y) AS events, count(*) - sum(y) AS non_events FROM p GROUP BY bin),
t AS (SELECT sum(count) AS n, sum(events) AS e, sum(non_events) AS ne FROM g),
w AS (SELECT g.*, count / n AS share, events / count AS event_rate,
        CASE WHEN events > 0 AND non_events > 0 THEN ln((non_events / ne) / (events / e)) END AS woe,
        non_events / ne - events / e AS d FROM g, t)
SELECT bin, count, share, events, non_events, event_rate, woe, coalesce(d * woe, 0.0) AS iv FROM w
UNION ALL SELECT 'Totals', sum(count), sum(share), sum(events), sum(non_events), sum(events) / sum(count), NULL,
  sum(coalesce(d * woe, 0.0)) FROM w
"""


def target_encoded_bins(spark: SparkSession, base: str, edges: tuple[float, ...] = (0.1, 0.3, 0.5, 0.8),
                        feature: str = "utilisation") -> DataFrame:
    """Each customer of the referral population with the bin of a books feature
    (right-closed edges, missing as its own bin) replaced by that bin's referral
    rate, ready to feed a model as a monotone numeric input."""
    pop = referral_population(spark, base)
    labels = right_closed_bin_labels(list(edges))
    b = pop.select("customer_id", "label", bin_expr(F.col(feature), list(edges), labels).alias("bin"))
    rates = b.groupBy("bin").agg(F.avg("label").alias("bin_event_rate"))
    # One row per bin: the edges bound the table, so broadcasting it is safe.
    return b.join(F.broadcast(rates), "bin").select("customer_id", "label", "bin", "bin_event_rate")


TARGET_ENCODED_BINS_SQL = f"""
WITH b AS (SELECT {pad('customer_id')} AS cid, utilisation FROM monthly_books WHERE year_month = 202306
           QUALIFY row_number() OVER (PARTITION BY {pad('customer_id')} ORDER BY snapshot_date DESC) = 1),
r AS (SELECT DISTINCT {pad('customer_id')} AS cid FROM referrals WHERE {sql_day('referred_at')} BETWEEN DATE '2023-07-01' AND DATE '2023-09-30'),
p AS (SELECT b.cid AS customer_id, CASE WHEN r.cid IS NULL THEN 0 ELSE 1 END AS label,
        CASE WHEN utilisation IS NULL OR isnan(utilisation) THEN 'missing' WHEN utilisation <= 0.1 THEN '(-inf,0.1]'
        WHEN utilisation <= 0.3 THEN '(0.1,0.3]' WHEN utilisation <= 0.5 THEN '(0.3,0.5]' WHEN utilisation <= 0.8 THEN '(0.5,0.8]'
        ELSE '(0.8,inf)' END AS bin FROM b LEFT JOIN r ON r.cid = b.cid)
SELECT customer_id, label, bin, avg(label) OVER (PARTITION BY bin) AS bin_event_rate FROM p
"""


def net_information_value(spark: SparkSession, base: str, bins: int = 10) -> DataFrame:
    """Net WoE per equal-frequency bin of current_limit across treatment and
    outcome, and the total net information value."""
    from cardlens.operators.campaign import conversion, members_with_calendar
    from cardlens.plans.campaigns import purchase_calendar_of

    members = member_keys(read_table(spark, base, "campaign_members"))
    camps = read_table(spark, base, "campaigns")
    conv = conversion(members_with_calendar(members, camps, purchase_calendar_of(spark, base)))
    books = read_table(spark, base, "monthly_books").withColumn("customer_id", pad_id("customer_id")).select(
        "customer_id", "snapshot_date", "current_limit"
    )
    starts = camps.select("campaign_id", "start_date")
    rows = conv.join(starts, "campaign_id").join(books, "customer_id").where(F.col("snapshot_date") < F.col("start_date"))
    feat = latest_by(rows.select("campaign_id", "customer_id", "group_name", "converted", "snapshot_date", "current_limit"),
                     ["campaign_id", "customer_id", "group_name"], ["snapshot_date"])
    probs = [k / bins for k in range(1, bins)]
    names = [f"e{k}" for k in range(1, bins)]
    edges = exact_quantiles(feat, [], "current_limit", probs, names).drop("n")
    x = F.col("current_limit")
    b = F.when(x <= F.col(names[0]), F.lit(1))
    for k in range(1, bins - 1):
        b = b.when(x <= F.col(names[k]), F.lit(k + 1))
    b = b.otherwise(F.lit(bins))
    t = F.when(F.col("group_name") == "target", 1).otherwise(0)
    lab = with_scalars(feat, edges).select(b.alias("bin"), t.alias("t"), F.col("converted").alias("y"))
    cells = lab.groupBy("bin").agg(*[
        F.sum(F.when((F.col("y") == y) & (F.col("t") == tt), 1).otherwise(0)).alias(f"c{y}{tt}") for y in (0, 1) for tt in (0, 1)
    ])
    totals = lab.agg(*[F.sum(F.when((F.col("y") == y) & (F.col("t") == tt), 1).otherwise(0)).alias(f"n{y}{tt}")
                       for y in (0, 1) for tt in (0, 1)])
    j = with_scalars(cells, totals)

    def p(y, tt):
        c = F.col(f"c{y}{tt}")
        return F.when(c == 0, F.lit(0.5)).otherwise(c) / F.col(f"n{y}{tt}")

    nwoe = F.log(p(1, 1) * p(0, 0) / (p(0, 1) * p(1, 0)))
    per = j.select(F.col("bin").cast("string").alias("bin"), nwoe.alias("nwoe"),
                   ((p(1, 1) * p(0, 0) - p(0, 1) * p(1, 0)) * nwoe).alias("niv"))
    total = per.agg(F.lit("total").alias("bin"), F.lit(None).cast("double").alias("nwoe"), F.sum("niv").alias("niv"))
    return per.unionByName(total)


def population_stability_index(spark: SparkSession, base: str, base_month: str = "2023-01-01", q: int = 10) -> DataFrame:
    """PSI of behaviour scores of each later month against the base month's deciles."""
    s = read_table(spark, base, "score_history").dropDuplicates().where(F.col("score").isNotNull() & ~F.isnan("score"))
    bm = F.to_date(F.lit(base_month))
    probs = [k / q for k in range(1, q)]
    names = [f"e{k}" for k in range(1, q)]
    edges = exact_quantiles(s.where(F.col("score_month") == bm), [], "score", probs, names).drop("n")
    x = F.col("score")
    b = F.when(x <= F.col(names[0]), F.lit(1))
    for k in range(1, q - 1):
        b = b.when(x <= F.col(names[k]), F.lit(k + 1))
    b = b.otherwise(F.lit(q))
    binned = with_scalars(s, edges).select("score_month", b.alias("bin"))
    counts = binned.groupBy("score_month", "bin").agg(F.count(F.lit(1)).alias("n"))
    shares = with_share(counts, "n", "share", ["score_month"])
    base_sh = shares.where(F.col("score_month") == bm).select("bin", F.col("share").alias("p"))
    months = shares.select("score_month").where(F.col("score_month") > bm).distinct()
    grid = months.join(F.broadcast(spark.range(1, q + 1).select(F.col("id").cast("int").alias("bin"))), how="cross")
    full = grid.join(shares.select("score_month", "bin", F.col("share").alias("c")), ["score_month", "bin"], "left") \
        .join(base_sh, "bin", "left")
    c = F.when(F.coalesce("c", F.lit(0.0)) == 0, F.lit(0.0001)).otherwise(F.col("c"))
    p = F.when(F.coalesce("p", F.lit(0.0)) == 0, F.lit(0.0001)).otherwise(F.col("p"))
    psi = full.groupBy("score_month").agg(F.sum((c - p) * F.log(c / p)).alias("psi"))
    return psi.select("score_month", "psi", psi_verdict(F.col("psi")).alias("verdict"))


POPULATION_STABILITY_INDEX_SQL = """
WITH s AS (SELECT DISTINCT * FROM score_history), v AS (SELECT * FROM s WHERE score IS NOT NULL AND NOT isnan(score)),
e AS (SELECT quantile_cont(score, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS q FROM v WHERE score_month = DATE '2023-01-01'),
b AS (SELECT score_month, CASE WHEN score <= q[1] THEN 1 WHEN score <= q[2] THEN 2 WHEN score <= q[3] THEN 3 WHEN score <= q[4] THEN 4
        WHEN score <= q[5] THEN 5 WHEN score <= q[6] THEN 6 WHEN score <= q[7] THEN 7 WHEN score <= q[8] THEN 8 WHEN score <= q[9] THEN 9
        ELSE 10 END AS bin FROM v, e),
sh AS (SELECT score_month, bin, count(*) / sum(count(*)) OVER (PARTITION BY score_month) AS share FROM b GROUP BY 1, 2),
g AS (SELECT m.score_month, k.bin FROM (SELECT DISTINCT score_month FROM sh WHERE score_month > DATE '2023-01-01') m,
        (SELECT range AS bin FROM range(1, 11)) k),
f AS (SELECT g.score_month, CASE WHEN coalesce(c.share, 0) = 0 THEN 0.0001 ELSE c.share END AS c,
        CASE WHEN coalesce(p.share, 0) = 0 THEN 0.0001 ELSE p.share END AS p
      FROM g LEFT JOIN sh c ON c.score_month = g.score_month AND c.bin = g.bin
      LEFT JOIN sh p ON p.score_month = DATE '2023-01-01' AND p.bin = g.bin)
SELECT score_month, sum((c - p) * ln(c / p)) AS psi,
  CASE WHEN sum((c - p) * ln(c / p)) < 0.1 THEN 'stable' WHEN sum((c - p) * ln(c / p)) < 0.25 THEN 'moderate' ELSE 'shift' END AS verdict
FROM f GROUP BY score_month
"""


def _scored_accounts(spark: SparkSession, base: str, month: str = "2023-06-01") -> DataFrame:
    """account_id, score, label for accounts scored in ``month`` with a customer."""
    s = read_table(spark, base, "score_history").dropDuplicates().where(
        (F.col("score_month") == F.to_date(F.lit(month))) & F.col("score").isNotNull() & ~F.isnan("score")
    ).select("account_id", "score")
    owners = read_table(spark, base, "monthly_books").groupBy("account_id").agg(
        F.min(pad_id("customer_id")).alias("customer_id")
    )
    flag = referral_flag(read_table(spark, base, "referrals"), LABEL_START, LABEL_END)
    return s.join(owners, "account_id").join(flag, "customer_id", "left").select(
        "account_id", "customer_id", "score", F.coalesce("label", F.lit(0)).cast("int").alias("label")
    )


def score_band_table(spark: SparkSession, base: str) -> DataFrame:
    """Referral rate per behaviour score rounded to one decimal (half to even)."""
    a = _scored_accounts(spark, base)
    return a.groupBy(F.bround("score", 1).alias("band")).agg(
        F.count(F.lit(1)).alias("accounts"), F.sum("label").cast("bigint").alias("events")
    ).withColumn("event_rate", F.col("events") / F.col("accounts"))


SCORED_ACCOUNTS = f"""s AS (SELECT DISTINCT account_id, score FROM (SELECT DISTINCT * FROM score_history)
      WHERE score_month = DATE '2023-06-01' AND score IS NOT NULL AND NOT isnan(score)),
o AS (SELECT account_id, min({pad('customer_id')}) AS cid FROM monthly_books GROUP BY 1),
r AS (SELECT DISTINCT {pad('customer_id')} AS cid FROM referrals WHERE {sql_day('referred_at')} BETWEEN DATE '2023-07-01' AND DATE '2023-09-30'),
a AS (SELECT s.account_id, s.score, CASE WHEN r.cid IS NULL THEN 0 ELSE 1 END AS label
      FROM s JOIN o USING (account_id) LEFT JOIN r ON r.cid = o.cid)"""

SCORE_BAND_TABLE_SQL = "WITH " + SCORED_ACCOUNTS + """
SELECT round_even(score, 1) AS band, count(*) AS accounts, sum(label) AS events, sum(label) / count(*) AS event_rate
FROM a GROUP BY 1
"""


def roc_threshold_choice(spark: SparkSession, base: str) -> DataFrame:
    """Thresholds of the June score against the referral label by the
    tpr = 1 - fpr crossing, G-mean and Youden rules."""
    a = _scored_accounts(spark, base)
    per = a.groupBy("score").agg(
        F.sum("label").alias("pos"), F.sum(1 - F.col("label")).alias("neg")
    )
    tot = per.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    cum = running_total(per, [F.col("score").desc()], ["pos", "neg"])
    t = with_scalars(cum, tot).select(
        F.col("score").alias("threshold"),
        (F.col("cum_pos") / F.col("P")).alias("tpr"), (F.col("cum_neg") / F.col("N")).alias("fpr"),
        "cum_pos", "cum_neg", "P", "N",
    )
    rules = {
        "crossing": F.struct(-F.abs(F.col("tpr") - (1 - F.col("fpr"))), F.col("threshold")),
        "gmean": F.struct(F.sqrt(F.col("tpr") * (1 - F.col("fpr"))), F.col("threshold")),
        "youden": F.struct(F.col("tpr") - F.col("fpr"), F.col("threshold")),
    }
    packed = F.struct("threshold", "tpr", "fpr", "cum_pos", "cum_neg", "P", "N")
    best = t.agg(*[F.max_by(packed, key).alias(name) for name, key in rules.items()])
    long = best.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.col(name).alias("r")) for name in rules
    ])).alias("_r")).select("_r.rule", "_r.r.*")
    tp, fp = F.col("cum_pos"), F.col("cum_neg")
    return long.select(
        "rule", "threshold", "tpr", "fpr",
        ((tp + (F.col("N") - fp)) / (F.col("P") + F.col("N"))).alias("accuracy"),
        F.when(tp + fp > 0, tp / (tp + fp)).alias("precision"),
        F.col("tpr").alias("recall"),
    )


ROC_THRESHOLD_CHOICE_SQL = "WITH " + SCORED_ACCOUNTS + """,
g AS (SELECT score, sum(label) AS pos, sum(1 - label) AS neg FROM a GROUP BY score),
c AS (SELECT score, sum(pos) OVER (ORDER BY score DESC) AS tp, sum(neg) OVER (ORDER BY score DESC) AS fp,
             sum(pos) OVER () AS P, sum(neg) OVER () AS N FROM g),
t AS (SELECT score AS threshold, tp / P AS tpr, fp / N AS fpr, tp, fp, P, N FROM c),
b AS (
  SELECT 'crossing' AS rule, * FROM t QUALIFY row_number() OVER (ORDER BY abs(tpr - (1 - fpr)), threshold DESC) = 1
  UNION ALL SELECT 'gmean', * FROM t QUALIFY row_number() OVER (ORDER BY sqrt(tpr * (1 - fpr)) DESC, threshold DESC) = 1
  UNION ALL SELECT 'youden', * FROM t QUALIFY row_number() OVER (ORDER BY tpr - fpr DESC, threshold DESC) = 1
)
SELECT rule, threshold, tpr, fpr, (tp + N - fp) / (P + N) AS accuracy, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
       tpr AS recall FROM b
"""


def classification_report(spark: SparkSession, base: str, positive_segments: tuple[str, ...] = ("A", "B")) -> DataFrame:
    """A rule-based segment as a referral classifier: per-class counts,
    precision, recall, F1, and overall accuracy (class -1)."""
    m = read_table(spark, base, "campaign_members").select(
        pad_id("customer_id").alias("customer_id"), strip_ws("segment").alias("segment")
    )
    pred = m.groupBy("customer_id").agg(
        F.max(F.when(F.col("segment").isin(*positive_segments), 1).otherwise(0)).alias("predicted")
    )
    ref = read_table(spark, base, "referrals").select(pad_id("customer_id").alias("customer_id")).distinct().withColumn("actual", F.lit(1))
    j = pred.join(ref, "customer_id", "left").select("predicted", F.coalesce("actual", F.lit(0)).alias("actual"))
    per = j.select(F.explode(F.array(
        *[F.struct(F.lit(c).alias("class"), (F.col("actual") == c).cast("int").alias("is_actual"),
                   (F.col("predicted") == c).cast("int").alias("is_pred")) for c in (0, 1)]
    )).alias("_c")).select("_c.*").groupBy("class").agg(
        F.sum("is_actual").cast("bigint").alias("support"), F.sum("is_pred").cast("bigint").alias("predicted_count"),
        F.sum(F.col("is_actual") * F.col("is_pred")).cast("bigint").alias("true_positive"),
    )
    prec = F.when(F.col("predicted_count") > 0, F.col("true_positive") / F.col("predicted_count"))
    rec = F.when(F.col("support") > 0, F.col("true_positive") / F.col("support"))
    rows = per.select("class", "support", "predicted_count", "true_positive", prec.alias("precision"), rec.alias("recall"))
    rows = rows.withColumn("f1", F.when((F.col("precision") + F.col("recall")) > 0,
                                        2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))))
    acc = j.agg(F.avg((F.col("actual") == F.col("predicted")).cast("double")).alias("precision")).select(
        F.lit(-1).alias("class"), F.lit(None).cast("bigint").alias("support"), F.lit(None).cast("bigint").alias("predicted_count"),
        F.lit(None).cast("bigint").alias("true_positive"), "precision", F.lit(None).cast("double").alias("recall"),
        F.lit(None).cast("double").alias("f1"),
    )
    return rows.withColumn("class", F.col("class").cast("int")).unionByName(acc.withColumn("class", F.col("class").cast("int")))


CLASSIFICATION_REPORT_SQL = f"""
WITH p AS (SELECT {pad('customer_id')} AS cid, max(CASE WHEN {trim('segment')} IN ('A', 'B') THEN 1 ELSE 0 END) AS predicted
           FROM campaign_members GROUP BY 1),
r AS (SELECT DISTINCT {pad('customer_id')} AS cid FROM referrals),
j AS (SELECT predicted, CASE WHEN r.cid IS NULL THEN 0 ELSE 1 END AS actual FROM p LEFT JOIN r USING (cid)),
c AS (SELECT k AS class, count(*) FILTER (WHERE actual = k) AS support, count(*) FILTER (WHERE predicted = k) AS predicted_count,
             count(*) FILTER (WHERE actual = k AND predicted = k) AS true_positive FROM j, (VALUES (0), (1)) v(k) GROUP BY k),
m AS (SELECT *, CASE WHEN predicted_count > 0 THEN true_positive / predicted_count END AS precision,
             CASE WHEN support > 0 THEN true_positive / support END AS recall FROM c)
SELECT CAST(class AS INTEGER) AS class, support, predicted_count, true_positive, precision, recall,
  CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END AS f1 FROM m
UNION ALL SELECT -1, NULL, NULL, NULL, avg(CASE WHEN actual = predicted THEN 1.0 ELSE 0.0 END), NULL, NULL FROM j
"""


def score_label_association_rules(spark: SparkSession, base: str, min_support: float = 0.01,
                                  min_confidence: float = 0.10, min_lift: float = 1.0) -> DataFrame:
    """Single-item rules between score decile and referral label."""
    a = _scored_accounts(spark, base)
    ranked = row_number_within(a, [], ["score", "account_id"], out="r")
    n = a.agg(F.count(F.lit(1)).alias("_n"))
    items = with_scalars(ranked, n).select(
        "account_id", "_n",
        F.concat(F.lit("decile="), F.ceil(10 * F.col("r") / F.col("_n")).cast("int").cast("string")).alias("d"),
        F.concat(F.lit("referred="), F.col("label").cast("string")).alias("y"),
    )
    both = items.groupBy("d", "y", "_n").agg(F.count(F.lit(1)).alias("nxy"))
    nd = items.groupBy("d").agg(F.count(F.lit(1)).alias("nd"))
    ny = items.groupBy("y").agg(F.count(F.lit(1)).alias("ny"))
    j = both.join(nd, "d").join(ny, "y")
    sup = F.col("nxy") / F.col("_n")
    fwd = j.select(F.col("d").alias("antecedent"), F.col("y").alias("consequent"), sup.alias("support"),
                   (F.col("nxy") / F.col("nd")).alias("confidence"), (F.col("ny") / F.col("_n")).alias("sy"))
    bwd = j.select(F.col("y").alias("antecedent"), F.col("d").alias("consequent"), sup.alias("support"),
                   (F.col("nxy") / F.col("ny")).alias("confidence"), (F.col("nd") / F.col("_n")).alias("sy"))
    rules = fwd.unionByName(bwd).withColumn("lift", F.col("confidence") / F.col("sy")).drop("sy")
    return rules.where((F.col("support") >= min_support) & (F.col("confidence") >= min_confidence) & (F.col("lift") >= min_lift))


SCORE_LABEL_ASSOCIATION_RULES_SQL = "WITH " + SCORED_ACCOUNTS + """,
i AS (SELECT account_id, 'decile=' || CAST(CAST(ceil(10.0 * row_number() OVER (ORDER BY score, account_id) / count(*) OVER ()) AS INTEGER) AS VARCHAR) AS d,
             'referred=' || CAST(label AS VARCHAR) AS y, count(*) OVER () AS n FROM a),
j AS (SELECT d, y, count(*) AS nxy, any_value(n) AS n FROM i GROUP BY 1, 2),
nd AS (SELECT d, count(*) AS nd FROM i GROUP BY 1), ny AS (SELECT y, count(*) AS ny FROM i GROUP BY 1),
rules AS (
  SELECT d AS antecedent, y AS consequent, nxy / n AS support, nxy / nd AS confidence, (nxy / nd) / (ny / n) AS lift
  FROM j JOIN nd USING (d) JOIN ny USING (y)
  UNION ALL
  SELECT y, d, nxy / n, nxy / ny, (nxy / ny) / (nd / n) FROM j JOIN nd USING (d) JOIN ny USING (y)
)
SELECT * FROM rules WHERE support >= 0.01 AND confidence >= 0.10 AND lift >= 1
"""


def _segment_bands(spark: SparkSession, base: str, features: list[str], year_month: int = 202312) -> DataFrame:
    """customer_id, segment and a quartile letter per feature (long: feature, band)."""
    seg = latest_segment(read_table(spark, base, "campaign_members"))
    b = book_of_month(read_table(spark, base, "monthly_books"), year_month).join(seg, "customer_id")
    edges = quartile_edges(b, features)
    long = b.select("customer_id", "segment", F.explode(F.array(*[
        F.struct(F.lit(f).alias("column_name"), F.col(f).cast("double").alias("value")) for f in features
    ])).alias("_f")).select("customer_id", "segment", "_f.*")
    j = long.join(F.broadcast(edges), "column_name")
    return j.select("customer_id", "segment", F.col("column_name").alias("feature"),
                    quartile_letter(F.col("value"), F.col("q1"), F.col("q2"), F.col("q3")).alias("band"))


def cluster_similar_bands(spark: SparkSession, base: str, alpha: float = 0.05) -> DataFrame:
    """Segment pairs and current_limit quartile bands whose shares do not differ
    (two-proportion z-test p-value above alpha)."""
    sb = _segment_bands(spark, base, ["current_limit"])
    size = sb.groupBy("segment").agg(F.count(F.lit(1)).alias("n"))
    cells = sb.groupBy("segment", "band").agg(F.count(F.lit(1)).alias("x"))
    segs = size.alias("a").join(size.alias("b"), F.col("a.segment") < F.col("b.segment")).select(
        F.col("a.segment").alias("seg_a"), F.col("b.segment").alias("seg_b"), F.col("a.n").alias("na"), F.col("b.n").alias("nb")
    )
    grid = segs.withColumn("band", F.explode(F.array(*[F.lit(b) for b in "ABCD"])))
    g = grid.join(cells.select(F.col("segment").alias("seg_a"), "band", F.col("x").alias("xa")), ["seg_a", "band"], "left") \
        .join(cells.select(F.col("segment").alias("seg_b"), "band", F.col("x").alias("xb")), ["seg_b", "band"], "left") \
        .fillna(0, ["xa", "xb"])
    z = two_proportion_z(F.col("xa"), F.col("na"), F.col("xb"), F.col("nb"))
    out = g.select("seg_a", "seg_b", "band", (F.col("xa") / F.col("na")).alias("p_a"), (F.col("xb") / F.col("nb")).alias("p_b"),
                   z.alias("z")).withColumn("p_value", z_p_value(F.col("z")))
    return out.where(F.col("p_value") > alpha)


def cluster_dominance(spark: SparkSession, base: str, dominant_share: float = 0.5, min_corr: float = 0.7) -> DataFrame:
    """Band shares per segment over current_limit and used_own quartiles, dominant
    cells and segments with highly correlated share profiles."""
    sb = _segment_bands(spark, base, ["current_limit", "used_own"])
    size = sb.where(F.col("feature") == "current_limit").groupBy("segment").agg(F.count(F.lit(1)).alias("n"))
    cells = sb.groupBy("segment", "feature", "band").agg(F.count(F.lit(1)).alias("x")).join(size, "segment") \
        .withColumn("share", F.col("x") / F.col("n"))
    per = cells.groupBy("segment").agg(
        F.count(F.when(F.col("share") > 0, 1)).alias("cells"),
        F.count(F.when(F.col("share") >= dominant_share, 1)).alias("dominant"),
    ).withColumn("dominant_share", F.when(F.col("cells") > 0, F.col("dominant") / F.col("cells")))
    keys = F.array(*[F.struct(F.lit(f).alias("feature"), F.lit(b).alias("band")) for f in ("current_limit", "used_own") for b in "ABCD"])
    full = size.select("segment", F.explode(keys).alias("_k")).select("segment", "_k.*").join(cells.select("segment", "feature", "band", "share"),
                                                                    ["segment", "feature", "band"], "left").fillna(0.0, ["share"])
    a = full.select(F.col("segment").alias("sa"), "feature", "band", F.col("share").alias("va"))
    b = full.select(F.col("segment").alias("sb"), "feature", "band", F.col("share").alias("vb"))
    corr = a.join(b, ["feature", "band"]).where(F.col("sa") != F.col("sb")).groupBy("sa", "sb").agg(F.corr("va", "vb").alias("r"))
    pairs = corr.groupBy(F.col("sa").alias("segment")).agg(F.count(F.when(F.col("r") > min_corr, 1)).alias("correlated_pairs"))
    return per.join(pairs, "segment", "left").select(
        "segment", "cells", "dominant", "dominant_share", F.coalesce("correlated_pairs", F.lit(0)).cast("bigint").alias("correlated_pairs")
    )


def optimal_binning(spark: SparkSession, base: str, feature: str = "utilisation", prebins: int = 20,
                    min_share: float = 0.05, max_bins: int = 8) -> DataFrame:
    """Information-value-maximising bins of a June books feature against the
    Q3 referral label.

    Pre-bins are cut at exact ``1/prebins`` quantiles (right-closed); their event
    counts come from one aggregation, so only ``prebins`` rows reach the driver.
    An exact dynamic programme then merges neighbouring pre-bins into at most
    ``max_bins`` bins of at least ``min_share`` of the rows with a monotone
    event rate (rising or falling, whichever gives more IV). Missing values form
    bin -1. WoE = ln(non-event share / event share), 0.5 standing in for an
    empty count."""
    pop = referral_population(spark, base)
    d = pop.select(nan_to_null(F.col(feature).cast("double")).alias("x"), F.col("label").cast("int").alias("y"))
    probs = [i / prebins for i in range(1, prebins)]
    names = [f"q{i}" for i in range(1, prebins)]
    qrow = exact_quantiles(d.withColumn("_g", F.lit(1)), ["_g"], "x", probs, names).collect()
    edges = sorted({float(qrow[0][n]) for n in names if qrow and qrow[0][n] is not None})
    pre = sum((F.when(F.col("x") > F.lit(e), 1).otherwise(0) for e in edges), F.lit(0))
    idx = F.when(F.col("x").isNull(), F.lit(-1)).otherwise(pre)
    stats = {r["i"]: (int(r["e"]), int(r["n"] - r["e"])) for r in d.groupBy(idx.alias("i")).agg(
        F.sum("y").alias("e"), F.count(F.lit(1)).alias("n")).collect()}
    missing = stats.pop(-1, (0, 0))
    lows = [float("-inf")] + edges
    highs = edges + [float("inf")]
    order = list(range(len(edges) + 1))
    seq = [stats.get(i, (0, 0)) for i in order]
    tot_e = sum(e for e, _ in seq) + missing[0]
    tot_ne = sum(n for _, n in seq) + missing[1]
    min_count = min_share * (tot_e + tot_ne)
    tried = [(*best_merge(seq, max(tot_e, 1), max(tot_ne, 1), min_count, max_bins, t), t) for t in ("ascending", "descending")]
    iv, cuts, trend = max(tried, key=lambda t: t[0])
    if not cuts:
        # No cut meets the size rule: one bin holds every non-missing row.
        cuts, trend = [(0, len(seq) - 1)], "single"
    rows = []
    for b, (i, j) in enumerate(cuts):
        e, ne = sum(s[0] for s in seq[i:j + 1]), sum(s[1] for s in seq[i:j + 1])
        rows.append((b, lows[i], highs[j], e, ne))
    if sum(missing):
        rows.append((-1, None, None, missing[0], missing[1]))
    out = []
    for b, lo, hi, e, ne in rows:
        woe, part = iv_term(e, ne, max(tot_e, 1), max(tot_ne, 1))
        out.append((b, lo, hi, e + ne, e, ne, e / (e + ne) if e + ne else None, woe, part, trend))
    df = spark.createDataFrame(out, "bin int, lower double, upper double, count bigint, events bigint, "
                                    "non_events bigint, event_rate double, woe double, iv double, trend string")
    return df.withColumn("total_iv", F.sum("iv").over(Window.partitionBy()))
