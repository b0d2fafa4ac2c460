"""Feature preparation for MLlib: median fill, standardisation, vectors, hash splits."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.functions.keys import nan_to_null
from cardlens.operators.frames import to_long, with_scalars
from cardlens.operators.ranking import exact_quantiles
from cardlens.operators.sampling import hash_unit


def infinite_to_zero(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.withColumns({c: F.when(F.abs(F.col(c).cast("double")) == float("inf"), 0.0).otherwise(F.col(c)) for c in cols})


def median_fill(df: DataFrame, cols: list[str], fit_on: DataFrame | None = None) -> DataFrame:
    """Infinities replaced by 0, then nulls and NaN by each column's exact median (of ``fit_on`` rows when given)."""
    df = infinite_to_zero(df, cols)
    src = infinite_to_zero(fit_on, cols) if fit_on is not None else df
    med = exact_quantiles(to_long(src, [], cols), ["column_name"], "value", [0.5], ["m"]).drop("n")
    row = med.groupBy().pivot("column_name", cols).agg(F.first("m")).select([F.col(c).alias(f"_med_{c}") for c in cols])
    out = with_scalars(df, row)
    for c in cols:
        out = out.withColumn(c, F.coalesce(nan_to_null(F.col(c).cast("double")), F.col(f"_med_{c}")))
    return out.drop(*[f"_med_{c}" for c in cols])


def standardise(df: DataFrame, cols: list[str], fit_on: DataFrame | None = None) -> DataFrame:
    """(x - mean) / sample sd per column (sd 0 leaves the centred value)."""
    src = fit_on if fit_on is not None else df
    stats = src.agg(*[F.avg(c).alias(f"_mu_{c}") for c in cols], *[F.stddev_samp(c).alias(f"_sd_{c}") for c in cols])
    out = with_scalars(df, stats)
    for c in cols:
        sd = F.col(f"_sd_{c}")
        out = out.withColumn(c, (F.col(c) - F.col(f"_mu_{c}")) / F.when((sd > 0) & sd.isNotNull(), sd).otherwise(F.lit(1.0)))
    return out.drop(*[f"_mu_{c}" for c in cols], *[f"_sd_{c}" for c in cols])


def robust_scale(df: DataFrame, cols: list[str]) -> DataFrame:
    """(x - median) / (p75 - p25) per column, with exact quantiles (a spread of 0 leaves the centred value)."""
    q = exact_quantiles(to_long(df, [], cols), ["column_name"], "value", [0.25, 0.5, 0.75], ["low", "mid", "high"])
    row = q.groupBy().pivot("column_name", cols).agg(F.first("low").alias("low"), F.first("mid").alias("mid"), F.first("high").alias("high"))
    out = with_scalars(df, row.select([F.col(c).alias(f"_q_{c}") for c in row.columns]))
    for c in cols:
        spread = F.col(f"_q_{c}_high") - F.col(f"_q_{c}_low")
        out = out.withColumn(c, (F.col(c) - F.col(f"_q_{c}_mid")) / F.when(spread > 0, spread).otherwise(F.lit(1.0)))
    return out.drop(*[f"_q_{c}" for c in row.columns])


def one_hot(df: DataFrame, columns: list[str] | None = None, most: int = 1000) -> tuple[DataFrame, list[str]]:
    """Add an indicator (0.0 or 1.0) for each value of each of ``columns``, all text columns by default, and list their names.

    ``state=SP`` marks the rows whose state is SP; a null has no indicator. Columns of more than ``most`` different values are
    no categories and raise an error.
    """
    columns = columns or [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    items = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.col(c).cast("string").alias("value")) for i, c in enumerate(columns)])).alias("_")
    values = df.select(items).select("_.*").where("value IS NOT NULL").distinct().orderBy("i", "value").limit(most * len(columns) + 1).collect()
    for i, c in enumerate(columns):
        if sum(r["i"] == i for r in values) > most:
            raise ValueError(f"{c} has more than {most} different values")
    named = {f"{columns[r['i']]}={r['value']}": F.coalesce((F.col(columns[r["i"]]).cast("string") == r["value"]).cast("double"), F.lit(0.0)) for r in values}
    return df.select("*", *[c.alias(name) for name, c in named.items()]), list(named)


def assemble(df: DataFrame, cols: list[str], out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=cols, outputCol=out, handleInvalid="keep").transform(df)


def hash_split(df: DataFrame, key: str, test_share: float, seed: int = 42) -> DataFrame:
    """Add split = 'test' / 'train' from a seeded hash of ``key``."""
    return df.withColumn("split", F.when(hash_unit(seed, key) < test_share, "test").otherwise("train"))


def hash_fold(key: str, folds: int, seed: int = 42) -> F.Column:
    return F.floor(hash_unit(seed + 7, key) * folds).cast("int")
