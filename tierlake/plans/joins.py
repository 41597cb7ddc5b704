"""Joins within and across tiers, and the JSON report built on one."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.functions.parse import text_id
from tierlake.functions.sql_rules import sql_id, typed_lake_sessions_sql
from tierlake.operators.joins import filtered_key_join, key_join, schema_merge_join as merge_join
from tierlake.operators.unions import union_strict as union_by_position
from tierlake.plans.reads import remote_store
from tierlake.plans.tables import (
    LAKE_SESSION_COLUMNS,
    LAKE_TRANSACTION_COLUMNS,
    SESSION_KEYS,
    hot,
    hot_store,
    lake,
    typed_lake_sessions,
)
from tierlake.session import new_path
from tierlake.sinks.files import bucketed_table, json_write
from tierlake.sources.files import json_scan

REPORT_SCHEMA = ", ".join(
    f"{c} string"
    for c in ["user_id", "session_id"]
    + [c for c in LAKE_TRANSACTION_COLUMNS if c not in SESSION_KEYS]
    + [c for c in LAKE_SESSION_COLUMNS if c not in SESSION_KEYS]
)


def hot_hot_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join of hot transactions and hot sessions on (user_id, session_id)."""
    return key_join(hot(spark, data_dir, "user_transactions"), hot(spark, data_dir, "user_sessions"),
                    SESSION_KEYS)


def colocated_hot_join(spark: SparkSession, data_dir: str, buckets: int | None = None,
                       tables: tuple[str, str] | None = None) -> DataFrame:
    """Full-join hot transactions and sessions stored bucketed on the join keys.

    Both tables are laid out in the same number of buckets hashed on
    (user_id, session_id) and sorted by them, so the sort-merge join reads
    matching buckets side by side: no exchange of rows and no sort.
    Transactions outside any session match nothing and would share one bucket
    for each user, so they are left out of the layout and added afterwards. Pass
    ``tables`` (transactions, sessions) to join catalog tables laid out
    earlier; otherwise both are laid out first. The bucket count defaults to
    the session's shuffle partition count; choose it so a bucket of the
    larger table is a task's worth.
    """
    if tables is None:
        n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        tag = uuid.uuid4().hex[:10]
        names = []
        alone = F.col("session_id").isNull()
        for table, rows in (("user_transactions", hot(spark, data_dir, "user_transactions").where(~alone)),
                            ("user_sessions", hot(spark, data_dir, "user_sessions"))):
            name = f"{table}_by_session_{tag}"
            bucketed_table(rows, name, SESSION_KEYS, n, new_path(spark, name))
            names.append(name)
        joined = key_join(spark.table(names[0]), spark.table(names[1]), SESSION_KEYS, colocated=True)
        # The join knows its files and buckets by now, so the catalog may forget the tables.
        for name in names:
            spark.sql(f"DROP TABLE {name}")
        return joined.unionByName(hot(spark, data_dir, "user_transactions").where(alone), allowMissingColumns=True)
    return key_join(spark.table(tables[0]), spark.table(tables[1]), SESSION_KEYS, colocated=True)


def cross_cluster_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join transactions from the first cluster with sessions from a second one.

    Each read carries its own connection settings, so both clusters are read
    in one session without touching session-wide configuration.
    """
    first = hot_store(data_dir, spark).table(spark, "user_transactions")
    second = remote_store(data_dir, consistency="LOCAL_QUORUM", spark=spark).table(spark, "user_sessions")
    return key_join(first, second, SESSION_KEYS)


def hot_lake_join(spark: SparkSession, data_dir: str, user_id: int = 1) -> DataFrame:
    """One user's hot transactions beside their archived lake sessions.

    The lake keys are read as bigint (trimmed digits; junk is NULL and never
    matches); the other lake columns keep their original text. The user filter
    is applied to each input before the full join.
    """
    txn = hot(spark, data_dir, "user_transactions")
    sessions = lake(spark, data_dir, "lake_sessions").select(
        text_id("user_id").alias("user_id"),
        text_id("session_id").alias("session_id"),
        *[c for c in LAKE_SESSION_COLUMNS if c not in SESSION_KEYS],
    )
    uid = F.lit(user_id)
    return filtered_key_join(txn, sessions, SESSION_KEYS, F.col("user_id") == uid, F.col("user_id") == uid)


def lake_lake_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join of the two string exports on their text keys as stored."""
    return key_join(lake(spark, data_dir, "lake_transactions"), lake(spark, data_dir, "lake_sessions"),
                    SESSION_KEYS)


def join_report(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Publish the lake-to-lake join once as JSON Lines; return the report as read.

    Writing to an existing path fails and leaves it unchanged.
    """
    out = out or new_path(spark, "join_report")
    json_write(lake_lake_join(spark, data_dir), out)
    return json_scan(spark, out, REPORT_SCHEMA)


def union_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lake session export appended to itself by position (every row twice).

    Appending the nine-column hot sessions to it instead is refused.
    """
    lake_sessions = lake(spark, data_dir, "lake_sessions")
    return union_by_position(lake_sessions, lake_sessions)


def schema_merge_join(spark: SparkSession, data_dir: str, user_id: int = 1) -> DataFrame:
    """Merge widened hot sessions with older lake sessions of one user.

    The lake rows are typed first; then a full join on the eight shared
    columns fuses rows equal (and non-NULL) in all of them. Lake-only rows read
    NULL in ``app_version``.
    """
    uid = F.lit(user_id)
    hot_sessions = hot(spark, data_dir, "user_sessions").where(F.col("user_id") == uid)
    lake_sessions = typed_lake_sessions(lake(spark, data_dir, "lake_sessions")).where(
        F.col("user_id") == uid
    )
    return merge_join(hot_sessions, lake_sessions)


# Result SQL: plain-SQL statements of what the jobs above return, over the tables
# registered under their own names.
HOT_HOT_JOIN_SQL = """
SELECT coalesce(t.user_id, s.user_id) AS user_id, coalesce(t.session_id, s.session_id) AS session_id,
       t.transaction_id, t.transaction_day, t.transaction_date, t.amount, t.merchant, t.status, t.written_at,
       t.ttl_seconds, s.session_date, s.ip_address, s.mac_address, s.session_end, s.session_start,
       s.user_agent, s.app_version
FROM user_transactions t FULL JOIN user_sessions s ON t.user_id = s.user_id AND t.session_id = s.session_id
"""

LAKE_LAKE_JOIN_SQL = """
SELECT coalesce(t.user_id, s.user_id) AS user_id, coalesce(t.session_id, s.session_id) AS session_id,
       t.transaction_date, t.amount, t.merchant, t.transaction_id,
       s.session_date, s.ip_address, s.mac_address, s.session_end, s.session_start, s.user_agent
FROM lake_transactions t FULL JOIN lake_sessions s ON t.user_id = s.user_id AND t.session_id = s.session_id
"""

HOT_LAKE_JOIN_SQL = f"""
WITH s AS (SELECT {sql_id('user_id')} AS user_id, {sql_id('session_id')} AS session_id, session_date, ip_address,
                  mac_address, session_end, session_start, user_agent FROM lake_sessions),
t AS (SELECT * FROM user_transactions WHERE user_id = 1)
SELECT coalesce(t.user_id, s.user_id) AS user_id, coalesce(t.session_id, s.session_id) AS session_id,
       t.transaction_id, t.transaction_day, t.transaction_date, t.amount, t.merchant, t.status, t.written_at,
       t.ttl_seconds, s.session_date, s.ip_address, s.mac_address, s.session_end, s.session_start, s.user_agent
FROM t FULL JOIN (SELECT * FROM s WHERE user_id = 1) s ON t.user_id = s.user_id AND t.session_id = s.session_id
"""

CROSS_CLUSTER_JOIN_SQL = HOT_HOT_JOIN_SQL

UNION_STRICT_SQL = "SELECT * FROM lake_sessions UNION ALL SELECT * FROM lake_sessions"

_SHARED_SESSION_COLUMNS = [
    "user_id", "session_date", "ip_address", "mac_address", "session_end", "session_id", "session_start",
    "user_agent",
]

SCHEMA_MERGE_JOIN_SQL = f"""
WITH h AS (SELECT * FROM user_sessions WHERE user_id = 1),
l AS (SELECT * FROM ({typed_lake_sessions_sql()}) WHERE user_id = 1)
SELECT {", ".join(f"coalesce(h.{c}, l.{c}) AS {c}" for c in _SHARED_SESSION_COLUMNS)}, h.app_version
FROM h FULL JOIN l ON {" AND ".join(f"h.{c} = l.{c}" for c in _SHARED_SESSION_COLUMNS)}
"""
