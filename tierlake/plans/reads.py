"""Reading the tiers: whole tables, SQL names, key and day filters, previews.

Each job takes the session and the data folder and returns a DataFrame. Jobs
that register SQL names do so in their own session scope
(``SparkSession.newSession``: same cluster, separate views), so running a job
twice or next to another job never trips over a name left behind.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.functions.parse import ID_PATTERN, text_id
from tierlake.functions.sql_rules import sql_id
from tierlake.operators.profile import schema_drift
from tierlake.plans.tables import hot, hot_store, lake
from tierlake.sources.files import parquet_scan as read_parquet
from tierlake.sources.store import Store, quorum_read_level
from tierlake.sources.views import dataframe_view as name_dataframe
from tierlake.sources.views import source_view as name_source

# Connection settings of the second cluster the remote jobs read. These are
# placeholders: pass the real host, port and level to ``remote_store``. A
# file-backed store ignores them; a keyed-store connector uses them per read.
REMOTE_HOST = "cluster2-node1"
REMOTE_PORT = 9042
REMOTE_CONSISTENCY = "ONE"


def scoped_session(spark: SparkSession) -> SparkSession:
    """A session sharing ``spark``'s cluster with its own views and settings."""
    s = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if s.conf.get(key, None) != value and (s.conf.isModifiable(key) or not key.startswith("spark.sql.")):
            s.conf.set(key, value)
    return s


def refuse_taken_name(spark: SparkSession, name: str) -> None:
    """Fail as Spark does if the session has a temporary view of this name; the view stays as it is."""
    spark.range(0).createTempView(name)
    spark.catalog.dropTempView(name)


def remote_store(data_dir: str, host: str = REMOTE_HOST, port: int = REMOTE_PORT,
                 consistency: str = REMOTE_CONSISTENCY, spark: SparkSession | None = None) -> Store:
    """The second cluster, with connection settings that apply to its reads only."""
    return hot_store(data_dir, spark).with_connection(host=host, port=port, consistency=consistency)


def keyed_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole hot transaction table as stored: no filter, expiry or order."""
    return hot(spark, data_dir, "user_transactions")


def hot_table_sql_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register hot sessions as ``user_sessions`` (pushdown on) and select all of it."""
    refuse_taken_name(spark, "user_sessions")
    store = hot_store(data_dir, spark)
    s = scoped_session(spark)
    name_source(s, "user_sessions", store, "user_sessions", pushdown=True)
    return s.sql("SELECT * FROM user_sessions")


def source_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register hot transactions as ``user_transactions``; a taken name is an error."""
    refuse_taken_name(spark, "user_transactions")
    store = hot_store(data_dir, spark)
    s = scoped_session(spark)
    name_source(s, "user_transactions", store, "user_transactions", pushdown=True)
    return s.sql("SELECT * FROM user_transactions")


def dataframe_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name the lake session export ``user_sessions_2`` (replacing) and query it."""
    s = scoped_session(spark)
    name_dataframe(read_parquet(s, f"{data_dir.rstrip('/')}/lake_sessions.parquet"), "user_sessions_2")
    return s.sql("SELECT * FROM user_sessions_2")


def key_filter(spark: SparkSession, data_dir: str, user_id: int = 1) -> DataFrame:
    """One user's hot transactions; the equality filter is handed to the source."""
    return hot(spark, data_dir, "user_transactions").where(F.col("user_id") == F.lit(user_id))


def day_filter(spark: SparkSession, data_dir: str, day: str = "2026-03-21") -> DataFrame:
    """One day of hot transactions by the day partition key, handed to the source."""
    return hot(spark, data_dir, "user_transactions").where(
        F.col("transaction_day") == F.lit(dt.date.fromisoformat(day))
    )


def key_limit(spark: SparkSession, data_dir: str, user_id: int = 1, n: int = 5) -> DataFrame:
    """At most ``n`` sessions of one user, newest first (the store's clustering order).

    Planned as a per-task top-n merged once, so the user's rows are never
    sorted in one task.
    """
    return (
        hot(spark, data_dir, "user_sessions")
        .where(F.col("user_id") == F.lit(user_id))
        .orderBy(F.col("session_date").desc(), F.col("session_id").desc())
        .limit(n)
    )


def preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Up to ``n`` rows of the lake session export for inspection, in no set order.

    Values are returned whole; truncation is a concern of whoever displays them.
    """
    return lake(spark, data_dir, "lake_sessions").limit(n)


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lake transaction export with the schema stored in its files."""
    return read_parquet(spark, f"{data_dir.rstrip('/')}/lake_transactions.parquet")


def coerced_filter(spark: SparkSession, data_dir: str, user_id: int = 1) -> DataFrame:
    """Lake transactions whose text ``user_id`` reads as the integer ``user_id``.

    '1', '001' and ' 1 ' all match 1; junk ('x', 'NaN', '1e3', blanks) matches
    nothing and raises no error.
    """
    return lake(spark, data_dir, "lake_transactions").where(text_id("user_id") == F.lit(user_id))


LAKE_USER_LOOKUP_SQL = f"""
SELECT * FROM user_sessions
WHERE trim(user_id) RLIKE r'{ID_PATTERN}'
  AND try_cast(trim(user_id) AS BIGINT) = :user_id
"""


def lake_user_lookup(spark: SparkSession, data_dir: str, user_id: int = 1) -> DataFrame:
    """Name archived sessions ``user_sessions`` and select one user with SQL."""
    s = scoped_session(spark)
    name_dataframe(read_parquet(s, f"{data_dir.rstrip('/')}/lake_sessions.parquet"), "user_sessions")
    return s.sql(LAKE_USER_LOOKUP_SQL, args={"user_id": user_id})


def access_check(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Read the second cluster's compaction history and show up to ``n`` rows.

    The connection settings apply to this read only. An unreachable cluster
    fails the read instead of returning no rows.
    """
    return remote_store(data_dir, spark=spark).table(spark, "compaction_history").limit(n)


def remote_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """A whole table of the second cluster, nested columns included."""
    return remote_store(data_dir, spark=spark).table(spark, "compaction_history")


def consistent_remote_read(
    spark: SparkSession, data_dir: str, replication_factor: int = 3, write_level: str = "QUORUM"
) -> DataFrame:
    """Read remote hot sessions at a level that sees every acknowledged write.

    Writes acknowledged at ``write_level`` are visible to a read whose replica
    count overlaps them (read + write replicas > replication factor); the read
    level is chosen from that rule and set for this read only.
    """
    level = quorum_read_level(replication_factor, write_level)
    return remote_store(data_dir, consistency=level, spark=spark).table(spark, "user_sessions")


def schema_drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hot and lake schemas of sessions and of transactions, column by column."""
    pairs = {
        "sessions": (hot(spark, data_dir, "user_sessions").schema, lake(spark, data_dir, "lake_sessions").schema),
        "transactions": (
            hot(spark, data_dir, "user_transactions").schema,
            lake(spark, data_dir, "archived_transactions").schema,
        ),
    }
    return schema_drift(spark, pairs)


# Result SQL: plain-SQL statements of what the jobs above return, over the tables
# registered under their own names.
KEY_FILTER_SQL = "SELECT * FROM user_transactions WHERE user_id = 1"
DAY_FILTER_SQL = "SELECT * FROM user_transactions WHERE transaction_day = DATE '2026-03-21'"
KEY_LIMIT_SQL = "SELECT * FROM user_sessions WHERE user_id = 1 ORDER BY session_date DESC, session_id DESC LIMIT 5"
COERCED_FILTER_SQL = f"SELECT * FROM lake_transactions WHERE {sql_id('user_id')} = 1"
LAKE_USER_LOOKUP_RESULT_SQL = f"SELECT * FROM lake_sessions WHERE {sql_id('user_id')} = 1"
KEYED_TABLE_SCAN_SQL = "SELECT * FROM user_transactions"
HOT_TABLE_SQL_READ_SQL = "SELECT * FROM user_sessions"
SOURCE_VIEW_SQL = "SELECT * FROM user_transactions"
DATAFRAME_VIEW_SQL = "SELECT * FROM lake_sessions"
PARQUET_SCAN_SQL = "SELECT * FROM lake_transactions"
REMOTE_TABLE_SCAN_SQL = "SELECT * FROM compaction_history"
CONSISTENT_REMOTE_READ_SQL = "SELECT * FROM user_sessions"
