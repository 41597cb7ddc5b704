"""The shop's tables and their typed forms.

A data folder holds one Parquet dataset per table, ``<folder>/<table>.parquet``.
The hot-tier tables (``user_transactions``, ``user_sessions``, ``kv_store``,
``kv_updates``, ``compaction_history``) are read through a :class:`Store`, as a
keyed store would be; the lake tables are plain Parquet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.functions.parse import text_amount, text_id, text_instant
from tierlake.sources.store import Store, file_store

TRANSACTION_KEYS = ["user_id", "transaction_id"]
SESSION_KEYS = ["user_id", "session_id"]

# Column order of the tables as stored.
HOT_TRANSACTION_COLUMNS = [
    "user_id", "transaction_id", "transaction_day", "transaction_date", "session_id",
    "amount", "merchant", "status", "written_at", "ttl_seconds",
]
ARCHIVE_COLUMNS = [c for c in HOT_TRANSACTION_COLUMNS if c != "status"]
HOT_SESSION_COLUMNS = [
    "user_id", "session_date", "ip_address", "mac_address", "session_end",
    "session_id", "session_start", "user_agent", "app_version",
]
LAKE_SESSION_COLUMNS = HOT_SESSION_COLUMNS[:-1]
LAKE_TRANSACTION_COLUMNS = [
    "user_id", "transaction_date", "amount", "merchant", "session_id", "transaction_id",
]


# Session settings that point the hot tier at a keyed-store connector instead
# of the files under the data folder. The connector takes its connection
# settings (hosts, port, consistency) from the session as usual.
HOT_FORMAT_CONF = "spark.tierlake.hot.format"
HOT_KEYSPACE_CONF = "spark.tierlake.hot.keyspace"


def hot_store(data_dir: str, spark: SparkSession | None = None) -> Store:
    """The hot tier.

    With ``spark.tierlake.hot.format`` set in the session, the tables come from
    that connector (in ``spark.tierlake.hot.keyspace``); otherwise they are
    the datasets under ``data_dir``.
    """
    fmt = spark.conf.get(HOT_FORMAT_CONF, None) if spark is not None else None
    if fmt:
        return Store(format=fmt, keyspace=spark.conf.get(HOT_KEYSPACE_CONF, None))
    return file_store(data_dir)


def hot(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return hot_store(data_dir, spark).table(spark, table)


def lake(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def session_parsers() -> dict[str, Column]:
    """Typed expression for each column of the session export."""
    return {
        "user_id": text_id("user_id"),
        "session_date": text_instant("session_date"),
        "ip_address": F.col("ip_address"),
        "mac_address": F.col("mac_address"),
        "session_end": text_instant("session_end"),
        "session_id": text_id("session_id"),
        "session_start": text_instant("session_start"),
        "user_agent": F.col("user_agent"),
    }


def transaction_parsers() -> dict[str, Column]:
    """Typed expression for each column of the transaction export."""
    return {
        "user_id": text_id("user_id"),
        "transaction_date": text_instant("transaction_date"),
        "amount": text_amount("amount"),
        "merchant": F.col("merchant"),
        "session_id": text_id("session_id"),
        "transaction_id": text_id("transaction_id"),
    }


def typed_lake_sessions(lake_sessions: DataFrame) -> DataFrame:
    """The all-string session export with ids and times typed; junk reads NULL."""
    return lake_sessions.select(*[e.alias(c) for c, e in session_parsers().items()])


def typed_lake_transactions(lake_transactions: DataFrame) -> DataFrame:
    """The all-string transaction export typed; junk reads NULL."""
    return lake_transactions.select(*[e.alias(c) for c, e in transaction_parsers().items()])


def keys_present(*cols: str):
    cond = None
    for c in cols:
        term = F.col(c).isNotNull()
        cond = term if cond is None else cond & term
    return cond
