"""Service desk jobs: agents per queue and hour, kinds of bot messages, what drives the channels' volumes."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.functions.dates import utc_day
from cardlens.functions.dist import t_quantile, t_two_sided
from cardlens.functions.keys import fold_accents, lower_trim, nan_to_null
from cardlens.operators.frames import with_scalars
from cardlens.sources.tables import read_table

# Kinds of bot messages: a text is of a kind if it holds all parts of one of the alternatives.
BOT_MESSAGE_TYPES = {
    "instruction": ["acesse", "clique", "selecione", "volta+tela", "tenho+opcoes"],
    "handover": ["vou+chamar", "vou+transferir", "alguem+equipe"],
    "problem": ["infelizmente", "desculpe", "nao entendi", "sistema+problemas"],
    "check": ["alguma+duvida", "precisa+ajuda", "ajudar+mais"],
}

BOT_MESSAGE_TYPES_SQL = r"""
WITH bot AS (
  SELECT c.queue, lower(strip_accents(m.text)) AS t
  FROM chat_messages m LEFT JOIN (SELECT DISTINCT issue_id, queue FROM contacts) c USING (issue_id)
  WHERE lower(regexp_replace(m.sender, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) = 'bot' AND m.text IS NOT NULL),
kinds(type, pattern) AS (VALUES
  ('instruction', 'acesse|clique|selecione|volta.*tela|tela.*volta|tenho.*opcoes|opcoes.*tenho'),
  ('handover', 'vou.*chamar|chamar.*vou|vou.*transferir|transferir.*vou|alguem.*equipe|equipe.*alguem'),
  ('problem', 'infelizmente|desculpe|nao entendi|sistema.*problemas|problemas.*sistema'),
  ('check', 'alguma.*duvida|duvida.*alguma|precisa.*ajuda|ajuda.*precisa|ajudar.*mais|mais.*ajudar'))
SELECT queue, type, count(*) AS messages, count(*) FILTER (regexp_matches(t, pattern, 's')) AS matched,
       count(*) FILTER (regexp_matches(t, pattern, 's')) / count(*) AS share
FROM bot, kinds GROUP BY queue, type
"""


def holds_any(text: Column, alternatives: list[str]) -> Column:
    """Whether ``text`` holds all ``+``-joined parts of one alternative, in any order. Case and accents don't matter."""
    folded = fold_accents(F.lower(text))
    found = F.lit(False)
    for alternative in alternatives:
        parts = F.lit(True)
        for part in alternative.split("+"):
            parts = parts & folded.contains(fold_accents(F.lower(F.lit(part))))
        found = found | parts
    return found


def bot_message_types(spark: SparkSession, base: str, types: dict[str, list[str]] | None = None) -> DataFrame:
    """Per service queue and kind of bot message: all bot messages, those of the kind, and their share.

    Messages without a contact or queue form the queue null."""
    types = types or BOT_MESSAGE_TYPES
    said = read_table(spark, base, "chat_messages").where((lower_trim("sender") == "bot") & F.col("text").isNotNull())
    flags = said.select("issue_id", *[holds_any(F.col("text"), words).cast("long").alias(name) for name, words in types.items()])
    # One row per contact before the join, so a long chat is no hot key.
    chats = flags.groupBy("issue_id").agg(F.count(F.lit(1)).alias("messages"), *[F.sum(name).alias(name) for name in types])
    queues = read_table(spark, base, "contacts").select("issue_id", "queue").where("issue_id IS NOT NULL").distinct()
    sums = chats.join(queues, "issue_id", "left").groupBy("queue").agg(
        F.sum("messages").alias("messages"), *[F.sum(name).alias(name) for name in types])
    kinds = F.explode(F.array(*[F.struct(F.lit(name).alias("type"), F.col(name).alias("matched")) for name in types]))
    return sums.select("queue", "messages", kinds.alias("kind")).select(
        "queue", "kind.type", "messages", "kind.matched", (F.col("kind.matched") / F.col("messages")).alias("share"))


def agents_needed(load: float, handle_minutes: float, within: float, service: float,
                  occupancy: float) -> tuple[int, float, float]:
    """Fewest agents for ``load`` Erlangs so that the share of chats answered within ``within`` minutes reaches
    ``service`` while agents are busy at most ``occupancy`` of their time; with both values reached.

    The chance of waiting is Erlang's C, from the usual recursion of Erlang's B."""
    blocked, n = 1.0, 0
    while True:
        n += 1
        blocked = load * blocked / (n + load * blocked)
        if n <= load:
            continue
        waits = blocked / (1 - load / n * (1 - blocked))
        level = 1 - waits * math.exp(-(n - load) * within / handle_minutes)
        if level >= service and load / n <= occupancy:
            return n, level, load / n


def queue_staffing(spark: SparkSession, base: str, within: float = 30, service: float = 0.6, occupancy: float = 0.9,
                   absence: float = 0.28) -> DataFrame:
    """Agents that each chat queue needs per weekday (1 = Monday) and hour, from the contacts the bot did not resolve.

    ``positions`` adds the agents who are away: ``absence`` is their share. Without a handling time above 0, the
    values that need it are null."""
    contacts = read_table(spark, base, "contacts")
    opened = F.to_utc_timestamp("opened_at", F.current_timezone())
    period = contacts.agg(F.min(utc_day("opened_at")).alias("first"), F.max(utc_day("opened_at")).alias("last"))
    chats = contacts.where("channel = 'chat' AND queue IS NOT NULL AND bot_resolved = 0 AND opened_at IS NOT NULL")
    hours = chats.groupBy("queue", (F.weekday(opened) + 1).alias("weekday"), F.hour(opened).alias("hour")).agg(
        F.count(F.lit(1)).alias("contacts"), (F.avg(nan_to_null("handle_seconds")) / 60).alias("handle_minutes"))
    # Days of this weekday in the period: whole weeks, and one more if the weekday is in the rest.
    days = F.date_diff("last", "first") + 1
    offset = F.pmod(F.col("weekday") - 1 - F.weekday("first"), F.lit(7))
    weekdays = F.floor((days - offset + 6) / 7)
    rates = with_scalars(hours, period).select(
        "queue", F.col("weekday").cast("int"), F.col("hour").cast("int"), "contacts",
        (F.col("contacts") / weekdays).alias("contacts_per_hour"), "handle_minutes")

    @F.pandas_udf("raw_positions int, service_level double, occupancy double")
    def staffing(per_hour: pd.Series, minutes: pd.Series) -> pd.DataFrame:
        rows = [agents_needed(r * m / 60, m, within, service, occupancy) if m > 0 else (None, None, None)
                for r, m in zip(per_hour, minutes)]
        out = pd.DataFrame(rows, columns=["raw_positions", "service_level", "occupancy"])
        return out.astype({"raw_positions": "Int32", "service_level": "float64", "occupancy": "float64"})

    staffed = rates.withColumn("need", staffing("contacts_per_hour", "handle_minutes"))
    positions = F.ceil(F.col("need.raw_positions") / F.lit(1 - absence) - 1e-9).cast("int")
    return staffed.select("queue", "weekday", "hour", "contacts", "contacts_per_hour", "handle_minutes",
                          "need.raw_positions", positions.alias("positions"), "need.service_level", "need.occupancy")


def least_squares(x: np.ndarray, y: np.ndarray) -> list[tuple[float | None, ...]]:
    """(coef, std_err, t, p_value, ci_low, ci_high) per column of ``x``; all null for a column that is a linear
    combination of earlier ones, all but coef where no degree of freedom is left."""
    kept, basis = [], np.zeros((len(y), 0))
    for j in range(x.shape[1]):
        rest = x[:, j].astype(float)
        for _ in range(2):  # the second pass removes what rounding left
            rest = rest - basis @ (basis.T @ rest)
        if np.linalg.norm(rest) > 1e-9 * max(np.linalg.norm(x[:, j]), 1e-300):
            kept.append(j)
            basis = np.column_stack([basis, rest / np.linalg.norm(rest)])
    out: list[tuple[float | None, ...]] = [(None,) * 6] * x.shape[1]
    used = x[:, kept]
    coef = np.linalg.lstsq(used, y, rcond=None)[0]
    free = len(y) - len(kept)
    if free > 0:
        inverse = np.linalg.pinv(used, rcond=1e-14)
        errors = np.sqrt(np.sum((y - used @ coef) ** 2) / free * np.sum(inverse**2, axis=1))
        reach = t_quantile(0.975, free)
    for i, j in enumerate(kept):
        c = float(coef[i])
        if free <= 0:
            out[j] = (c, None, None, None, None, None)
            continue
        e = float(errors[i])
        t = c / e if e > 0 else None
        out[j] = (c, e, t, t_two_sided(t, free), c - reach * e, c + reach * e)
    return out


def channel_volume_regression(spark: SparkSession, base: str) -> DataFrame:
    """Least squares of each channel's log monthly volume on year, month, the other channels' log volumes, the
    calendar and the price index, with standard errors, p-values and 95 % intervals.

    A group holds one channel's months, so its size is bounded by the calendar."""
    volumes = read_table(spark, base, "channel_volumes_monthly").where("channel IS NOT NULL AND month IS NOT NULL")
    log = F.when(F.col("volume") > 0, F.ln("volume")).when(F.col("volume") <= 0, 0.0)
    own = ["sundays", "carnival", "holidays", "restrictions", "price_index"]
    logs = volumes.select("month", "channel", log.alias("log_volume"), *[nan_to_null(F.col(c).cast("double")).alias(c) for c in own])
    others = logs.where("log_volume IS NOT NULL").groupBy("month").agg(
        F.map_from_entries(F.array_distinct(F.collect_list(F.struct("channel", "log_volume")))).alias("logs"))
    names = logs.agg(F.array_sort(F.collect_set("channel")).alias("names"))
    months = with_scalars(logs.dropna().join(others, "month"), names)
    others_logs = F.transform(F.array_except("names", F.array("channel")), lambda c: F.coalesce(F.col("logs")[c], F.lit(0.0)))
    months = months.select("channel", "month", "log_volume", *own, F.array_except("names", F.array("channel")).alias("names"),
                           others_logs.alias("logs"))

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("month")
        when = pd.to_datetime(rows["month"])
        terms = {"(Intercept)": np.ones(len(rows))}
        terms |= {f"year_{y}": (when.dt.year == y).to_numpy(float) for y in sorted(when.dt.year.unique())[1:]}
        terms |= {f"month_{m:02d}": (when.dt.month == m).to_numpy(float) for m in range(2, 13)}
        terms |= {f"ln_{c}": np.array([v[i] for v in rows["logs"]]) for i, c in enumerate(rows["names"].iloc[0])}
        terms |= {c: rows[c].to_numpy(float) for c in own}
        fitted = least_squares(np.column_stack(list(terms.values())), rows["log_volume"].to_numpy(float))
        out = pd.DataFrame(fitted, columns=["coef", "std_err", "t", "p_value", "ci_low", "ci_high"], dtype="float64")
        out.insert(0, "term", list(terms))
        out.insert(0, "channel", rows["channel"].iloc[0])
        return out

    return months.groupBy("channel").applyInPandas(
        fit, "channel string, term string, coef double, std_err double, t double, p_value double, ci_low double, ci_high double")
