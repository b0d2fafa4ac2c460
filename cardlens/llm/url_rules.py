"""Block and allow rules for URLs: a blocked Bloom filter first, then an exact join."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.llm.common import table

RULES = """
SELECT * FROM VALUES
    ('block', 'net', '/'),
    ('allow', 'example.net', '/en/'),
    ('block', 'example.com', '/de/'),
    ('allow', 'org', '/fr/')
AS rules(verdict, host, path)
"""
FILTER_BLOCKS = 1 << 15
BITS_PER_KEY = 4

URL_VERDICTS_SQL = """
WITH rules(verdict, rule_host, rule_path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'), ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
), parsed AS (
    SELECT page_id,
           CASE WHEN contains(url, '://') THEN substr(url, strpos(url, '://') + 3) ELSE '' END AS rest
    FROM pages
), parts AS (
    SELECT page_id,
           translate(regexp_extract(rest, '^[^/?#]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(rest, '^[^/?#]*([^?#]*)', 1) AS path
    FROM parsed
), fits AS (
    SELECT page_id, verdict, rule_host || rule_path AS rule
    FROM parts JOIN rules
      ON (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path)
)
SELECT p.page_id, p.host, p.path, f.rule, coalesce(f.verdict, 'allow') AS verdict
FROM parts p
LEFT JOIN (SELECT page_id, arg_max(rule, length(rule)) AS rule, arg_max(verdict, length(rule)) AS verdict
           FROM fits GROUP BY page_id) f USING (page_id)
"""


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for null or a text without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, k), F.lit("")) for k in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def _place(key: Column) -> tuple[Column, Column]:
    """Block of the filter and the bits that a key sets in its 64-bit block."""
    spread = F.xxhash64(key)
    bits = [
        F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(spread, 20 + 6 * k).bitwiseAND(63).cast("int"))
        for k in range(BITS_PER_KEY)
    ]
    return spread.bitwiseAND(FILTER_BLOCKS - 1), reduce(Column.bitwiseOR, bits)


def judge_urls(urls: DataFrame, rules: DataFrame, url: str = "url", otherwise: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to ``urls``.

    ``rules`` has ``verdict``, ``host`` and ``path``. A rule fits its host and all
    subdomains if the path starts with the rule's; the longest rule wins, then the
    first in order. URLs that no rule fits get a null rule and ``otherwise``; null
    URLs are judged like empty ones. Every input row comes back once. Columns of
    ``urls`` named like the four new ones are replaced.

    Each URL is looked up under every host suffix and path prefix as long as some
    rule's. The filter has at most ``FILTER_BLOCKS`` rows however long the list is, so
    it can be broadcast; its false positives end in the exact join.
    """
    host, path = url_parts(F.col(url))
    named = urls.drop("host", "path", "rule", "verdict").withColumns({"host": host, "path": path})
    listed = rules.where(F.col("host").isNotNull() & F.col("path").isNotNull()).select(
        F.concat("host", "path").alias("rule"),
        F.size(F.split("host", r"\.")).alias("labels"),
        F.length("path").alias("path_length"),
        "verdict",
    )
    shapes = listed.agg(F.collect_set("labels").alias("labels"), F.collect_set("path_length").alias("path_lengths"))
    shape = shapes.first()  # distinct lengths only: at most as many as a URL has characters
    listed = listed.groupBy("rule").agg(F.min("verdict").alias("verdict"))
    block, bits = _place(F.col("rule"))
    bloom = listed.groupBy(block.alias("_block")).agg(F.bit_or(bits).alias("_set"))

    labels = F.split("host", r"\.")
    keys = [
        F.when(
            (F.size(labels) >= n) & (F.length("path") >= k),
            F.concat(F.substring_index("host", ".", -n), F.substring("path", 1, k)),
        )
        for n in sorted(shape["labels"])
        for k in sorted(shape["path_lengths"])
    ]
    looked_up = named.select("host", "path", F.explode(F.array_compact(F.array(*keys, F.lit(None).cast("string")))).alias("rule"))
    block, bits = _place(F.col("rule"))
    possible = looked_up.join(F.broadcast(bloom), (block == F.col("_block")) & (F.col("_set").bitwiseAND(bits) == bits))
    best = (
        possible.select("host", "path", "rule")
        .join(listed, "rule")
        .groupBy("host", "path")
        .agg(F.min(F.struct((-F.length("rule")).alias("_order"), "rule", "verdict")).alias("_best"))
    )
    return named.join(best, ["host", "path"], "left").select(
        *named.columns, "_best.rule", F.coalesce("_best.verdict", F.lit(otherwise)).alias("verdict")
    )


def page_url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdict of the URL rules on every page."""
    judged = judge_urls(table(spark, sf_dir, "pages").select("page_id", "url"), spark.sql(RULES))
    return judged.select("page_id", "host", "path", "rule", "verdict")
