"""Declared schemas of the raw extracts and a reader that applies them.

Reading with a declared schema keeps a job stable when a file arrives with an
extra or reordered column, and lets the Parquet scan prune to the columns a job
selects.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


S, L, I, D, TS, DT, B = StringType(), LongType(), IntegerType(), DoubleType(), TimestampType(), DateType(), BooleanType()

SCHEMAS: dict[str, StructType] = {
    "card_auths": _schema(
        ("transaction_id", S), ("customer_id", S), ("account_id", S), ("source", S),
        ("authorised_at", TS), ("loaded_at", TS), ("amount", D), ("available_limit", D),
        ("category", S), ("merchant", S), ("merchant_city", S), ("is_withdrawal", B),
        ("is_cancelled", B), ("is_topup", B), ("txn_type", S), ("status", S),
        ("return_code", S), ("brand", S),
    ),
    "campaigns": _schema(
        ("campaign_id", L), ("campaign_name", S), ("channel", S), ("objective", S),
        ("start_date", DT), ("end_date", DT), ("control_share", D),
    ),
    "campaign_members": _schema(
        ("campaign_id", L), ("customer_id", S), ("group_name", S), ("score", D), ("segment", S),
    ),
    "email_sends": _schema(
        ("send_id", L), ("campaign_id", L), ("customer_id", S), ("email", S), ("tool", S),
        ("kind", S), ("journey", S), ("activity", S), ("subject", S), ("status", S),
        ("sent_at", TS), ("opens", L), ("clicks", L), ("messages", L),
    ),
    "app_events": _schema(
        ("customer_id", S), ("event_ts", TS), ("event_name", S), ("session_id", S), ("platform", S),
    ),
    "contacts": _schema(
        ("issue_id", S), ("customer_id", S), ("channel", S), ("opened_at", TS), ("closed_at", TS),
        ("topic_1", S), ("topic_2", S), ("topic_3", S), ("queue", S), ("bot_resolved", I),
        ("auto_closed", I), ("wait_seconds", D), ("handle_seconds", D), ("satisfaction", D),
    ),
    "chat_messages": _schema(
        ("message_id", L), ("issue_id", S), ("sent_at", TS), ("sender", S), ("sender_name", S),
        ("text", S),
    ),
    "proposals": _schema(
        ("proposal_id", L), ("customer_id", S), ("email", S), ("origin", S), ("gender", S),
        ("schooling", S), ("occupation", S), ("marital_status", S), ("state", S), ("city", S),
        ("zip", S), ("birth_date", DT), ("created_at", TS), ("user_created_at", TS),
        ("account_opened_at", TS), ("declared_income", D), ("approved_limit", D),
        ("risk_type", S), ("approval_type", S),
    ),
    "monthly_books": _schema(
        ("customer_id", S), ("account_id", S), ("year_month", I), ("snapshot_date", DT),
        ("current_limit", D), ("used_own", D), ("used_market", D), ("utilisation", D),
        ("institutions", L), ("days_past_due", L), ("purchases_online", L),
        ("purchases_store", L), ("transfers_in", L), ("transfers_out", L),
    ),
    "score_history": _schema(
        ("account_id", S), ("score_month", DT), ("model_name", S), ("score", D),
    ),
    "referrals": _schema(
        ("referral_id", L), ("customer_id", S), ("referred_at", TS), ("channel", S),
        ("invitee_email", S), ("status", S),
    ),
}


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under folder ``base`` (``<base>/<name>.parquet``)."""
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one extract table, with its declared schema when one is known."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base, name))


def read_delimited(spark: SparkSession, path: str, name: str | None = None, schema: StructType | None = None,
                   sep: str = ";", header: bool = True) -> DataFrame:
    """Scan delimited text files (a file, a folder or a glob) as a typed table.

    The schema is the declared one of table ``name`` or the one given; headerless
    files take the schema's column names in order. No schema inference pass."""
    sch = schema if schema is not None else SCHEMAS[name]
    return (spark.read.schema(sch).option("header", header).option("sep", sep).option("encoding", "UTF-8")
            .option("mode", "PERMISSIVE").csv(path))


def run_sql_file(spark: SparkSession, path: str, tables: dict[str, DataFrame], **params: object) -> DataFrame:
    """Run the SQL statement in file ``path`` over ``tables`` (registered as temporary
    views under their keys) with named parameters (``:name`` markers)."""
    for view, df in tables.items():
        df.createOrReplaceTempView(view)
    with open(path, encoding="utf-8") as fh:
        text = fh.read().strip().rstrip(";")
    return spark.sql(text, args=params or None)
