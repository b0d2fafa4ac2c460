"""Profiling jobs: null counts, value counts, describe, data quality, quartile
letters, outlier trim, imputation, correlations, cross-tabs and distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from cardlens.functions.dates import utc_day, utc_month
from cardlens.functions.keys import lower_trim, nan_to_null, upper_trim
from cardlens.operators.bands import quartile_edges, quartile_letter
from cardlens.operators.customers import book_of_month
from cardlens.operators.frames import cross_tab, numeric_columns, to_long, with_scalars, with_share
from cardlens.operators.ranking import exact_quantiles, running_total
from cardlens.plans.sqlparts import trim, utc_day as sql_day
from cardlens.sources.tables import read_table

BOOK_NUMERIC = [
    "current_limit", "used_own", "used_market", "utilisation", "institutions", "days_past_due",
    "purchases_online", "purchases_store", "transfers_in", "transfers_out",
]


def null_counts(spark: SparkSession, base: str, table: str = "card_auths") -> DataFrame:
    """Nulls per column of a table (NaN counted as null), with the row count and share."""
    df = read_table(spark, base, table)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in df.schema.fields:
        c = F.col(f.name)
        missing = c.isNull() | F.isnan(c) if isinstance(f.dataType, (DoubleType, FloatType)) else c.isNull()
        aggs.append(F.sum(F.when(missing, 1).otherwise(0)).cast("bigint").alias(f.name))
    wide = df.agg(*aggs)
    long = to_long(wide, ["_rows"], [f.name for f in df.schema.fields], value="nulls", cast="bigint")
    return long.select(
        "column_name", "nulls", F.col("_rows").alias("rows"),
        F.when(F.col("_rows") > 0, F.col("nulls") / F.col("_rows")).alias("share"),
    )


NULL_COUNTS_SQL = "\n UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL{nan}) AS nulls, count(*) AS rows, "
    f"(count(*) FILTER (WHERE {c} IS NULL{nan})) / count(*) AS share FROM card_auths"
    for c, nan in [
        ("transaction_id", ""), ("customer_id", ""), ("account_id", ""), ("source", ""),
        ("authorised_at", ""), ("loaded_at", ""), ("amount", " OR isnan(amount)"),
        ("available_limit", " OR isnan(available_limit)"), ("category", ""), ("merchant", ""),
        ("merchant_city", ""), ("is_withdrawal", ""), ("is_cancelled", ""), ("is_topup", ""),
        ("txn_type", ""), ("status", ""), ("return_code", ""), ("brand", ""),
    ]
)


def value_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows and share per purchase category key (lower-cased, trimmed; nulls dropped)."""
    a = read_table(spark, base, "card_auths")
    counts = a.select(lower_trim("category").alias("category")).where(F.col("category").isNotNull()) \
        .groupBy("category").agg(F.count(F.lit(1)).alias("n"))
    return with_share(counts, "n")


VALUE_COUNTS_SQL = f"""
SELECT {trim('lower(category)')} AS category, count(*) AS n, count(*) / sum(count(*)) OVER () AS share
FROM card_auths WHERE category IS NOT NULL GROUP BY 1
"""


def describe_numeric(spark: SparkSession, base: str) -> DataFrame:
    """count, mean, sample sd, min, quartiles and max of each numeric books column."""
    books = read_table(spark, base, "monthly_books")
    cols = numeric_columns(books, ["year_month"])
    long = to_long(books, [], cols).withColumn("value", nan_to_null("value")).where(F.col("value").isNotNull())
    stats = long.groupBy("column_name").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"),
    )
    q = exact_quantiles(long, ["column_name"], "value", [0.25, 0.5, 0.75], ["p25", "p50", "p75"]).drop("n")
    return stats.join(q, "column_name", "left").select(
        "column_name", "count", "mean", "std", "min", "p25", "p50", "p75", "max"
    )


DESCRIBE_NUMERIC_SQL = "\n UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
  quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM (SELECT CAST({c} AS DOUBLE) AS v FROM monthly_books WHERE {c} IS NOT NULL AND NOT isnan(CAST({c} AS DOUBLE)))"""
    for c in BOOK_NUMERIC
)


def data_quality_profile(spark: SparkSession, base: str, table: str = "proposals",
                         ids: tuple[str, ...] = ("proposal_id", "customer_id", "email")) -> DataFrame:
    """Per column: rows, nulls, distinct; for double columns centre, spread, skew
    and high outliers beyond p75 + 1.5 IQR."""
    df = read_table(spark, base, table)
    fields = [f for f in df.schema.fields if f.name not in ids]
    doubles = [f.name for f in fields if isinstance(f.dataType, (DoubleType, FloatType))]
    as_text = []
    for f in fields:
        c = F.col(f.name)
        if f.name in doubles:
            c = nan_to_null(c)
        as_text.append(F.struct(F.lit(f.name).alias("column_name"), c.cast("string").alias("value")))
    long = df.select(F.explode(F.array(*as_text)).alias("_kv")).select("_kv.*")
    basic = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(F.col("value").isNull(), 1).otherwise(0)).cast("bigint").alias("nulls"),
        F.countDistinct("value").alias("distinct"),
    )
    num = to_long(df, [], doubles).withColumn("value", nan_to_null("value")).where(F.col("value").isNotNull())
    nstats = num.groupBy("column_name").agg(
        F.min("value").alias("min"), F.max("value").alias("max"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("sd"), F.count("value").alias("nonnull"),
    )
    q = exact_quantiles(num, ["column_name"], "value", [0.25, 0.5, 0.75], ["p25", "median", "p75"]).drop("n")
    fence = q.select("column_name", "median", (F.col("p75") + 1.5 * (F.col("p75") - F.col("p25"))).alias("fence"))
    outl = num.join(fence, "column_name").groupBy("column_name").agg(
        F.sum(F.when(F.col("value") > F.col("fence"), 1).otherwise(0)).cast("bigint").alias("outliers")
    )
    numeric = nstats.join(fence, "column_name").join(outl, "column_name").select(
        "column_name", "min", "max", "mean", "median",
        F.when(F.col("mean") != 0, 100.0 * F.col("sd") / F.col("mean")).alias("cv_pct"),
        F.when(F.col("sd").isNotNull() & (F.col("sd") != 0), 3.0 * (F.col("mean") - F.col("median")) / F.col("sd")).alias("skew"),
        "outliers",
        (100.0 * F.col("outliers") / F.col("nonnull")).alias("outlier_pct"),
    )
    return basic.join(numeric, "column_name", "left").select(
        "column_name", "rows", "nulls", "distinct", "min", "max", "mean", "median", "cv_pct", "skew",
        "outliers", "outlier_pct",
    )


def quartile_discretise(spark: SparkSession, base: str, year_month: int = 202312) -> DataFrame:
    """Each numeric books column of the month's latest snapshot replaced by its
    quartile letter band 'A - col' .. 'D - col'."""
    rows = book_of_month(read_table(spark, base, "monthly_books"), year_month, pad=False)
    cols = numeric_columns(rows, ["year_month"])
    edges = quartile_edges(rows, cols)
    wide = edges.groupBy().pivot("column_name", cols).agg(
        F.first(F.struct("q1", "q2", "q3"))
    )
    out = with_scalars(rows, wide.select([F.col(c).alias(f"_e_{c}") for c in cols]))
    return out.select(
        "customer_id",
        *[quartile_letter(F.col(c), F.col(f"_e_{c}.q1"), F.col(f"_e_{c}.q2"), F.col(f"_e_{c}.q3"), f" - {c}").alias(c)
          for c in cols],
    )


def _latest_books_sql(year_month: int) -> str:
    return f"""latest_books AS (
  SELECT * FROM monthly_books WHERE year_month = {year_month}
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY snapshot_date DESC) = 1
)"""


QUARTILE_DISCRETISE_SQL = "WITH " + _latest_books_sql(202312) + ",\nq AS (SELECT " + ", ".join(
    f"quantile_cont(CASE WHEN NOT isnan(CAST({c} AS DOUBLE)) THEN CAST({c} AS DOUBLE) END, [0.25, 0.5, 0.75]) AS q_{c}"
    for c in BOOK_NUMERIC
) + " FROM latest_books)\nSELECT customer_id, " + ", ".join(
    f"""CASE WHEN {c} IS NULL OR isnan(CAST({c} AS DOUBLE)) THEN 'D - {c}' WHEN {c} <= q_{c}[1] THEN 'A - {c}'
  WHEN {c} <= q_{c}[2] THEN 'B - {c}' WHEN {c} <= q_{c}[3] THEN 'C - {c}' ELSE 'D - {c}' END AS {c}"""
    for c in BOOK_NUMERIC
) + "\nFROM latest_books, q"


def trim_outliers(spark: SparkSession, base: str, columns: tuple[str, ...] = ("current_limit", "used_own"),
                  k: float = 5.0) -> DataFrame:
    """Books rows with every listed column strictly between 0 and p75 + k*IQR."""
    books = read_table(spark, base, "monthly_books")
    edges = quartile_edges(books, list(columns))
    fences = edges.groupBy().pivot("column_name", list(columns)).agg(
        F.first(F.col("q3") + F.lit(k) * (F.col("q3") - F.col("q1")))
    ).select([F.col(c).alias(f"_f_{c}") for c in columns])
    keep = F.lit(True)
    for c in columns:
        keep = keep & (F.col(c) > 0) & (F.col(c) < F.col(f"_f_{c}"))
    return with_scalars(books, fences).where(F.coalesce(keep, F.lit(False))).select(
        "customer_id", "account_id", "year_month", "snapshot_date", *columns
    )


TRIM_OUTLIERS_SQL = """
WITH q AS (SELECT quantile_cont(current_limit, [0.25, 0.75]) AS a, quantile_cont(used_own, [0.25, 0.75]) AS b FROM monthly_books)
SELECT customer_id, account_id, year_month, snapshot_date, current_limit, used_own
FROM monthly_books, q
WHERE current_limit > 0 AND current_limit < a[2] + 5 * (a[2] - a[1])
  AND used_own > 0 AND used_own < b[2] + 5 * (b[2] - b[1])
"""


def impute_mode_median(spark: SparkSession, base: str,
                       ids: tuple[str, ...] = ("proposal_id", "customer_id", "email")) -> DataFrame:
    """Fill string columns with their mode (ties: smallest) and double columns
    with their median; other columns unchanged."""
    df = read_table(spark, base, "proposals")
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType) and f.name not in ids]
    doubles = [f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType)) and f.name not in ids]
    sl = to_long(df, [], strings, cast=None).where(F.col("value").isNotNull())
    counts = sl.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    modes = counts.groupBy("column_name").agg(
        F.min_by("value", F.struct(-F.col("n"), F.col("value"))).alias("fill")
    )
    medians = exact_quantiles(to_long(df, [], doubles), ["column_name"], "value", [0.5], ["fill"]).drop("n")
    mode_row = modes.groupBy().pivot("column_name", strings).agg(F.first("fill"))
    med_row = medians.groupBy().pivot("column_name", doubles).agg(F.first("fill"))
    out = with_scalars(with_scalars(df, mode_row.select([F.col(c).alias(f"_m_{c}") for c in strings])),
                       med_row.select([F.col(c).alias(f"_m_{c}") for c in doubles]))
    for c in strings:
        out = out.withColumn(c, F.coalesce(F.col(c), F.col(f"_m_{c}")))
    for c in doubles:
        out = out.withColumn(c, F.when(F.col(c).isNull() | F.isnan(c), F.col(f"_m_{c}")).otherwise(F.col(c)))
    return out.select(
        "proposal_id", "gender", "schooling", "occupation", "marital_status", "state", "zip", "risk_type",
        "declared_income", "approved_limit",
    )


def _mode_sql(c: str) -> str:
    return (f"(SELECT {c} FROM proposals WHERE {c} IS NOT NULL GROUP BY {c} "
            f"ORDER BY count(*) DESC, {c} LIMIT 1)")


IMPUTE_MODE_MEDIAN_SQL = "SELECT proposal_id, " + ", ".join(
    f"coalesce({c}, {_mode_sql(c)}) AS {c}" for c in
    ["gender", "schooling", "occupation", "marital_status", "state", "zip", "risk_type"]
) + ", " + ", ".join(
    f"CASE WHEN {c} IS NULL OR isnan({c}) THEN (SELECT quantile_cont({c}, 0.5) FROM proposals "
    f"WHERE NOT isnan({c})) ELSE {c} END AS {c}" for c in ["declared_income", "approved_limit"]
) + " FROM proposals"


def correlation_pairs(spark: SparkSession, base: str, threshold: float = 0.5, method: str = "pearson",
                      year_month: int = 202312) -> DataFrame:
    """Unordered pairs of numeric books features with |rho| above the threshold,
    each pair over rows where both values are present."""
    rows = book_of_month(read_table(spark, base, "monthly_books"), year_month, pad=False)
    cols = sorted(numeric_columns(rows, ["year_month"]))
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    clean = rows.select(F.monotonically_increasing_id().alias("_rid"), *[nan_to_null(c).alias(c) for c in cols])
    if method == "pearson":
        wide = clean.agg(*[F.corr(a, b).alias(f"{a}|{b}") for a, b in pairs])
        long = wide.select(F.explode(F.array(*[
            F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"), F.col(f"`{a}|{b}`").alias("rho"))
            for a, b in pairs
        ])).alias("_p")).select("_p.*")
    elif method == "spearman":
        long = _spearman(clean, pairs)
    else:
        raise ValueError("method must be pearson or spearman")
    return long.where(F.col("rho").isNotNull() & ~F.isnan("rho") & (F.abs("rho") > threshold))


def _spearman(clean: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """Spearman rho per pair: Pearson correlation of average ranks, ranks taken
    over the rows where both values are present. Ranks come from running counts
    of distinct values (distributed), never from one sorted group."""
    long = clean.select("_rid", F.explode(F.array(*[
        F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"), F.col(a).alias("x"), F.col(b).alias("y"))
        for a, b in pairs
    ])).alias("_p")).select("_rid", "_p.*").where(F.col("x").isNotNull() & F.col("y").isNotNull())
    ranked = long
    for side in ("x", "y"):
        cnt = long.groupBy("feature_a", "feature_b", side).agg(F.count(F.lit(1)).alias("_c"))
        cum = running_total(cnt, [side], ["_c"], ["feature_a", "feature_b"])
        avg_rank = cum.select("feature_a", "feature_b", side,
                              (F.col("cum__c") - F.col("_c") + (F.col("_c") + 1) / 2.0).alias(f"r{side}"))
        ranked = ranked.join(avg_rank, ["feature_a", "feature_b", side])
    return ranked.groupBy("feature_a", "feature_b").agg(F.corr("rx", "ry").alias("rho"))


CORRELATION_PAIRS_SQL = "WITH " + _latest_books_sql(202312) + ",\nc AS (\n" + "\n UNION ALL ".join(
    f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, corr(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE)) "
    f"FILTER (WHERE NOT isnan(CAST({a} AS DOUBLE)) AND NOT isnan(CAST({b} AS DOUBLE))) AS rho FROM latest_books"
    for i, a in enumerate(sorted(BOOK_NUMERIC)) for b in sorted(BOOK_NUMERIC)[i + 1:]
) + "\n)\nSELECT * FROM c WHERE rho IS NOT NULL AND NOT isnan(rho) AND abs(rho) > 0.5"


def crosstab_state_risk(spark: SparkSession, base: str) -> DataFrame:
    """Proposals by state and risk type with margins ('All') and row shares."""
    p = read_table(spark, base, "proposals").select(
        upper_trim("state").alias("state"), F.col("risk_type")
    ).where(F.col("state").isNotNull() & F.col("risk_type").isNotNull())
    cube = p.cube("state", "risk_type").agg(
        F.count(F.lit(1)).alias("n"), F.grouping("state").alias("gs"), F.grouping("risk_type").alias("gr")
    ).select(
        F.when(F.col("gs") == 1, "All").otherwise(F.col("state")).alias("state"),
        F.when(F.col("gr") == 1, "All").otherwise(F.col("risk_type")).alias("risk_type"),
        "n",
    )
    totals = cube.where(F.col("risk_type") == "All").select("state", F.col("n").alias("_st"))
    return cube.join(totals, "state").select("state", "risk_type", "n", (F.col("n") / F.col("_st")).alias("row_share"))


CROSSTAB_STATE_RISK_SQL = f"""
WITH p AS (SELECT upper({trim('state')}) AS state, risk_type FROM proposals WHERE state IS NOT NULL AND risk_type IS NOT NULL),
c AS (
  SELECT coalesce(state, 'All') AS state, coalesce(risk_type, 'All') AS risk_type, count(*) AS n
  FROM p GROUP BY CUBE (state, risk_type)
)
SELECT c.state, c.risk_type, c.n, c.n / t.n AS row_share
FROM c JOIN c t ON t.state = c.state AND t.risk_type = 'All'
"""


def crosstab_state_limits(spark: SparkSession, base: str) -> DataFrame:
    """Approved limits by state and risk type: their sum and its share of the state, of the risk type and of all."""
    p = read_table(spark, base, "proposals").select(upper_trim("state").alias("state"), "risk_type", "approved_limit")
    return cross_tab(p, "state", "risk_type", "approved_limit")


CROSSTAB_STATE_LIMITS_SQL = f"""
WITH c AS (SELECT upper({trim('state')}) AS state, risk_type, coalesce(sum(approved_limit), 0) AS total FROM proposals GROUP BY 1, 2)
SELECT *, total / nullif(sum(total) OVER (PARTITION BY state), 0) AS row_share,
  total / nullif(sum(total) OVER (PARTITION BY risk_type), 0) AS column_share, total / nullif(sum(total) OVER (), 0) AS share FROM c
"""


def approval_time_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Counts and shares of days from proposal to account opening and from user
    creation to proposal."""
    p = read_table(spark, base, "proposals")
    long = p.select(F.explode(F.array(
        F.struct(F.lit("approval_days").alias("measure"),
                 F.datediff(utc_day("account_opened_at"), utc_day("created_at")).alias("days")),
        F.struct(F.lit("signup_days").alias("measure"),
                 F.datediff(utc_day("created_at"), utc_day("user_created_at")).alias("days")),
    )).alias("_m")).select("_m.*").where(F.col("days").isNotNull())
    counts = long.groupBy("measure", "days").agg(F.count(F.lit(1)).alias("proposals"))
    return with_share(counts, "proposals", "share", ["measure"]).select("measure", F.col("days").cast("int"), "proposals", "share")


APPROVAL_TIME_DISTRIBUTION_SQL = f"""
WITH m AS (
  SELECT 'approval_days' AS measure, CAST({sql_day('account_opened_at')} - {sql_day('created_at')} AS INTEGER) AS days
  FROM proposals WHERE account_opened_at IS NOT NULL
  UNION ALL
  SELECT 'signup_days', CAST({sql_day('created_at')} - {sql_day('user_created_at')} AS INTEGER) FROM proposals
)
SELECT measure, days, count(*) AS proposals, count(*) / sum(count(*)) OVER (PARTITION BY measure) AS share
FROM m GROUP BY measure, days
"""


def approx_distinct_customers(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers per month and source (HyperLogLog++)."""
    a = read_table(spark, base, "card_auths")
    from cardlens.functions.keys import strip_ws

    return a.groupBy(utc_month("authorised_at").alias("month"), "source").agg(
        F.approx_count_distinct(strip_ws("customer_id"), rsd).alias("customers")
    )


def approx_median_available_limit(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median available limit per customer over credit rows (bounded
    memory per group whatever its size)."""
    from cardlens.functions.keys import pad_id

    a = read_table(spark, base, "card_auths").where(
        (F.col("source") == "credit") & F.col("available_limit").isNotNull()
    )
    return a.groupBy(pad_id("customer_id").alias("customer_id")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("available_limit", 0.5, accuracy).alias("median_limit"),
    )
