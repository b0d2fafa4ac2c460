"""What raises or lowers the opening and clicking of e-mails."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.functions.dates import utc_day
from cardlens.operators.regression import backward_elimination
from cardlens.operators.textvectors import gram
from cardlens.plans.text import delivered_emails, subject_flags

CALENDAR = ["year", "month", "weekday", "hour"]


def subject_rate_drivers(spark: SparkSession, base: str, limit: float = 0.05) -> DataFrame:
    """Two least-squares models over delivered e-mails: whether one is opened, and whether an opened one is clicked.

    Factors are the calendar of the sending time (each value against the lowest), the subject's flags and its number of
    words. Factors without effect at ``limit`` are dropped one by one. One row per model and term; ``dropped`` says when a
    term left, its estimate is that of the last model with it.
    """
    day, flags = utc_day("sent_at"), subject_flags(F.col("subject"))
    mails = delivered_emails(spark, base).select(
        F.year(day).alias("year"), F.month(day).alias("month"), (F.weekday(day) + 1).alias("weekday"),
        F.hour(F.to_utc_timestamp("sent_at", F.current_timezone())).alias("hour"),
        *[c.alias(name) for name, c in flags.items()],
        F.regexp_count("subject", F.lit(r"[^\s\p{Z}]+")).alias("words"),
        (F.col("opens") > 0).cast("int").alias("open"), (F.col("clicks") > 0).cast("int").alias("click"))
    rows = []
    for model, part in (("open", mails), ("click", mails.where("open = 1"))):
        found = part.agg(F.count("*").alias("n"), *[F.sort_array(F.collect_set(c)).alias(c) for c in CALENDAR]).first()
        if not found["n"]:
            continue
        columns = {("(Intercept)", "(Intercept)"): F.lit(1.0)}
        columns |= {(c, f"{c}={v}"): (F.col(c) == v).cast("double") for c in CALENDAR for v in found[c][1:]}
        columns |= {(c, c): F.col(c).cast("double") for c in [*flags, "words"]}
        named = [f"x{i}" for i in range(len(columns))]
        design = part.select(*[c.alias(x) for x, c in zip(named, columns.values())], F.col(model).cast("double").alias("y"))
        for t in backward_elimination(gram(design, [*named, "y"]), found["n"], list(columns), limit):
            rows.append((model, t.name, t.coef, t.std_err, t.t, t.p_value, t.dropped))
    kinds = "model string, term string, coef double, std_err double, t double, p_value double, dropped int"
    return spark.createDataFrame(rows, kinds)
