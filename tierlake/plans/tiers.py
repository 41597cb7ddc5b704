"""Jobs that read both tiers as one: unions, totals, timelines and reconciliation.

The hot tier and the lake overlap: a copied row stays hot until it expires,
the archive holds a rerun day twice, and the lake exports need typing before
their keys match. These jobs settle that overlap the same way everywhere:
one row per key, hot values winning, archive repeats counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.functions.parse import text_id
from tierlake.functions.sql_rules import sql_id, typed_lake_sessions_sql
from tierlake.operators.components import connected_components
from tierlake.operators.dedupe import distinct_rows, earliest_per_key, pick_one_per_key
from tierlake.operators.joins import key_join
from tierlake.operators.ordering import global_row_number, top_n_per_group
from tierlake.operators.unions import tier_union as union_tiers
from tierlake.plans.reads import remote_store
from tierlake.plans.tables import (
    HOT_TRANSACTION_COLUMNS,
    SESSION_KEYS,
    TRANSACTION_KEYS,
    hot,
    keys_present,
    lake,
    typed_lake_sessions,
)
from tierlake.session import work_root

AMOUNT_SUM = "decimal(22,2)"


def _sum_amount(col: str = "amount"):
    return F.coalesce(F.sum(col), F.lit(0)).cast(AMOUNT_SUM)


# ---------------------------------------------------------------- transactions


def unified_transactions(hot_txn: DataFrame, archive: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per (user_id, transaction_id) across the tiers.

    A key stored hot takes all values from the hot row (``source`` 'hot');
    otherwise the archive row, status NULL (``source`` 'lake'). Identical
    archive repeats count once; differing copies resolve to the latest
    written_at, then to the smallest values in column order (NULL smallest).
    Expiry is not applied.

    ``columns`` limits the output to the keys, ``source`` and those columns.
    All columns are read even so, because each can decide which copy wins:
    every report on the tiers sees the same copy.
    """
    hot_rows = hot_txn.select(*HOT_TRANSACTION_COLUMNS).withColumn("source", F.lit("hot"))
    lake_cols = [F.lit(None).cast("string").alias(c) if c == "status" else F.col(c) for c in HOT_TRANSACTION_COLUMNS]
    lake_rows = archive.select(*lake_cols).withColumn("source", F.lit("lake"))
    both = hot_rows.unionByName(lake_rows)
    picked = pick_one_per_key(
        both, TRANSACTION_KEYS, [F.col("source").asc(), F.col("written_at").desc_nulls_last()], null_smallest=True
    )
    if columns is None:
        return picked
    return picked.select(*TRANSACTION_KEYS, *[c for c in columns if c not in TRANSACTION_KEYS], "source")


def tier_union_transactions(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """One row per transaction across the hot tier and the archive, hot winning."""
    return unified_transactions(hot(spark, data_dir, "user_transactions"),
                                lake(spark, data_dir, "archived_transactions"), columns)


def daily_tier_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: transactions, exact amount and distinct users, each transaction once."""
    return (
        tier_union_transactions(spark, data_dir, ["transaction_day", "amount"])
        .groupBy("transaction_day")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            _sum_amount().alias("amount"),
            F.countDistinct("user_id").alias("users"),
        )
    )


def session_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hot session: its transactions across both tiers and their amount.

    Transactions are summed per session key before the join, so the join
    meets one row per session on each side.
    """
    per_session = (
        tier_union_transactions(spark, data_dir, ["session_id", "amount"])
        .where(F.col("session_id").isNotNull())
        .groupBy(*SESSION_KEYS)
        .agg(F.count(F.lit(1)).alias("transactions"), F.sum("amount").alias("amount"))
    )
    sessions = hot(spark, data_dir, "user_sessions").select(*SESSION_KEYS)
    return sessions.join(per_session, SESSION_KEYS, "left").select(
        *SESSION_KEYS,
        F.coalesce("transactions", F.lit(0)).cast("bigint").alias("transactions"),
        F.coalesce("amount", F.lit(0)).cast(AMOUNT_SUM).alias("amount"),
    )


def lake_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct archive row once (rows that differ anywhere all stay)."""
    return distinct_rows(lake(spark, data_dir, "archived_transactions"))


def tier_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: hot and lake keys, lake rows, keys in one tier only or both, amounts.

    Each tier is reduced to one row per key (with its day and amount) before
    the tiers meet, and the per-day counts come from one grouped pass.
    """
    hot_keys = hot(spark, data_dir, "user_transactions").select(
        *TRANSACTION_KEYS, "transaction_day", "amount"
    ).dropDuplicates([*TRANSACTION_KEYS, "transaction_day"])
    archive = lake(spark, data_dir, "archived_transactions")
    lake_keys = archive.groupBy(*TRANSACTION_KEYS, "transaction_day").agg(
        F.count(F.lit(1)).alias("copies"), F.max("amount").alias("amount")
    )
    h = hot_keys.select(*TRANSACTION_KEYS, "transaction_day", F.col("amount").alias("hot_amount"),
                        F.lit(True).alias("in_hot"))
    lk = lake_keys.select(*TRANSACTION_KEYS, "transaction_day", F.col("amount").alias("lake_amount"),
                          "copies", F.lit(True).alias("in_lake"))
    both = h.join(lk, [*TRANSACTION_KEYS, "transaction_day"], "full")
    in_hot = F.coalesce("in_hot", F.lit(False))
    in_lake = F.coalesce("in_lake", F.lit(False))
    return both.groupBy("transaction_day").agg(
        F.count(F.when(in_hot, 1)).alias("hot_keys"),
        F.count(F.when(in_lake, 1)).alias("lake_keys"),
        F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("lake_rows"),
        F.count(F.when(in_hot & ~in_lake, 1)).alias("only_hot"),
        F.count(F.when(in_lake & ~in_hot, 1)).alias("only_lake"),
        F.count(F.when(in_hot & in_lake, 1)).alias("both"),
        _sum_amount("hot_amount").alias("hot_amount"),
        _sum_amount("lake_amount").alias("lake_amount"),
    )


def approx_distinct_users_per_day(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct users per day over both tiers (HyperLogLog++).

    Repeats and rows present in both tiers do not change the estimate, so no
    deduplication (and no shuffle of whole rows) is needed; each task ships a
    fixed-size sketch per day.
    """
    cols = ["transaction_day", "user_id"]
    rows = hot(spark, data_dir, "user_transactions").select(*cols).unionByName(
        lake(spark, data_dir, "archived_transactions").select(*cols)
    )
    return rows.groupBy("transaction_day").agg(F.approx_count_distinct("user_id", rsd).alias("users"))


def approx_amount_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per day of the hot tier: exact count, approximate median and 95th percentile.

    ``accuracy`` bounds the rank error to about n/accuracy; each task keeps a
    fixed-size summary per day.
    """
    txn = hot(spark, data_dir, "user_transactions").where(F.col("amount").isNotNull())
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.95], accuracy)
    return txn.groupBy("transaction_day").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "transaction_day", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95")
    )


# ---------------------------------------------------------------- sessions


def lake_session_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed lake sessions with a full key (junk ids dropped)."""
    typed = typed_lake_sessions(lake(spark, data_dir, "lake_sessions"))
    return typed.where(keys_present(*SESSION_KEYS))


def session_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(user_id, session_id, session_start) of hot sessions plus lake sessions
    whose key is not hot.

    Lake rows need both key parts and a start; if lake copies of a key differ,
    the earliest start wins. That choice is a grouped minimum, combined
    map-side, so repeated exports shrink before the shuffle.
    """
    hot_sessions = hot(spark, data_dir, "user_sessions").select(*SESSION_KEYS, "session_start")
    lake_sessions = (
        lake_session_rows(spark, data_dir)
        .where(F.col("session_start").isNotNull())
        .groupBy(*SESSION_KEYS)
        .agg(F.min("session_start").alias("session_start"))
    )
    return union_tiers(hot_sessions, lake_sessions, SESSION_KEYS)


def tier_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hot and archived sessions as one table, the hot row winning on its key.

    Lake rows are typed (junk NULL); repeats and rows with a NULL key part
    are kept; app_version reads NULL for lake rows.
    """
    return union_tiers(hot(spark, data_dir, "user_sessions"),
                       typed_lake_sessions(lake(spark, data_dir, "lake_sessions")), SESSION_KEYS)


def latest_sessions_per_user(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Each user's ``n`` latest sessions across both tiers, ranked 1..n.

    Ties on the start go to the larger session id. Each map task keeps at most
    ``n`` rows per user before the shuffle, so a heavy user costs no more than
    a light one in the final step.
    """
    sessions = session_starts(spark, data_dir)
    ranked = top_n_per_group(sessions, ["user_id"],
                             [F.col("session_start").desc(), F.col("session_id").desc()], n)
    return ranked.select("user_id", "session_id", "session_start", F.col("rank").cast("int"))


def session_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hot transaction with its session's attributes, hot tier first, then lake."""
    txn = hot(spark, data_dir, "user_transactions").select("user_id", "transaction_id", "session_id", "amount")
    hot_s = hot(spark, data_dir, "user_sessions").select(
        *SESSION_KEYS, "session_start", "ip_address", "mac_address", F.lit("hot").alias("session_tier")
    )
    lake_s = earliest_per_key(lake_session_rows(spark, data_dir), SESSION_KEYS, "session_start").select(
        *SESSION_KEYS, "session_start", "ip_address", "mac_address", F.lit("lake").alias("session_tier")
    )
    sessions = union_tiers(hot_s, lake_s, SESSION_KEYS)
    # Purchases outside a session (NULL session_id) find nothing; key_join
    # spreads them instead of sending a heavy user's share to one task.
    return key_join(txn, sessions, SESSION_KEYS, "left").select(
        "user_id", "transaction_id", "session_id", "amount",
        "session_start", "ip_address", "mac_address", "session_tier",
    )


def orphan_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions naming a session that neither tier holds."""
    txn = tier_union_transactions(spark, data_dir, ["session_id"]).select(*TRANSACTION_KEYS, "session_id").where(
        F.col("session_id").isNotNull()
    )
    hot_keys = hot(spark, data_dir, "user_sessions").select(*SESSION_KEYS)
    lake_keys = lake(spark, data_dir, "lake_sessions").select(
        text_id("user_id").alias("user_id"), text_id("session_id").alias("session_id")
    ).where(keys_present(*SESSION_KEYS))
    known = hot_keys.unionByName(lake_keys).distinct()
    return txn.join(known, SESSION_KEYS, "left_anti").select("user_id", "transaction_id", "session_id")


def user_timeline(spark: SparkSession, data_dir: str, user_id: int = 1) -> DataFrame:
    """One user's sessions and transactions from both tiers, newest first.

    ``seq`` numbers the items by time (NULL last), then kind, then id
    descending. The user filter reaches every scan first, and the numbering
    runs in parallel even for the heaviest user.
    """
    uid = F.lit(user_id)
    txn = unified_transactions(
        hot(spark, data_dir, "user_transactions").where(F.col("user_id") == uid),
        lake(spark, data_dir, "archived_transactions").where(F.col("user_id") == uid),
        ["transaction_date", "amount"],
    ).select(
        F.lit("transaction").alias("kind"), F.col("transaction_id").alias("id"),
        F.col("transaction_date").alias("at"), "amount",
    )
    hot_s = hot(spark, data_dir, "user_sessions").where(F.col("user_id") == uid).select(*SESSION_KEYS, "session_start")
    # One item per lake session; differing copies give their earliest start.
    lake_s = typed_lake_sessions(lake(spark, data_dir, "lake_sessions")).where(
        (F.col("user_id") == uid) & F.col("session_id").isNotNull()
    ).groupBy(*SESSION_KEYS).agg(F.min("session_start").alias("session_start"))
    sessions = union_tiers(hot_s, lake_s, SESSION_KEYS).select(
        F.lit("session").alias("kind"), F.col("session_id").alias("id"),
        F.col("session_start").alias("at"), F.lit(None).cast("decimal(12,2)").alias("amount"),
    )
    items = txn.unionByName(sessions)
    return global_row_number(
        items, [F.col("at").desc_nulls_last(), F.col("kind").asc(), F.col("id").desc()], "seq"
    )


# ---------------------------------------------------------------- devices and the second cluster


def device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """(user_id, session_id, mac_address) of both tiers; lake ids typed, junk dropped."""
    hot_s = hot(spark, data_dir, "user_sessions").select(*SESSION_KEYS, "mac_address")
    lake_s = lake(spark, data_dir, "lake_sessions").select(
        text_id("user_id").alias("user_id"), text_id("session_id").alias("session_id"), "mac_address"
    ).where(keys_present(*SESSION_KEYS))
    return hot_s.unionByName(lake_s)


def device_sharing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices used by at least two users: distinct users and sessions per device."""
    s = device_sessions(spark, data_dir).where(F.col("mac_address").isNotNull())
    per_session = s.select("mac_address", *SESSION_KEYS).distinct()
    return (
        per_session.groupBy("mac_address")
        .agg(F.countDistinct("user_id").alias("users"), F.count(F.lit(1)).alias("sessions"))
        .where(F.col("users") >= 2)
    )


def shared_device_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users grouped into clusters connected by devices they share.

    Each device links its users to the device's least user id (a star, never
    all pairs), and the connected components of those links are the groups.
    Users with a device but no sharing form groups of one. The least ids are
    checkpointed before users meet them, so that adaptive execution can deal
    the users of a very common device to several tasks.
    """
    work_root(spark)
    hot_s = hot(spark, data_dir, "user_sessions").select("user_id", "mac_address")
    lake_s = lake(spark, data_dir, "lake_sessions").select(text_id("user_id").alias("user_id"), "mac_address")
    use = hot_s.unionByName(lake_s).where(keys_present("user_id", "mac_address")).distinct()
    hub = use.groupBy("mac_address").agg(F.min("user_id").alias("hub")).checkpoint()
    edges = use.join(hub, "mac_address").select(F.col("user_id").alias("src"), F.col("hub").alias("dst"))
    groups = connected_components(edges)
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "component").select(
        F.col("node").alias("user_id"), F.col("component").alias("group_id"), "group_size"
    )


def compaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table of the second cluster: compactions, bytes in and out, rows merged."""
    history = remote_store(data_dir, spark=spark).table(spark, "compaction_history")
    merged = F.aggregate(
        F.coalesce("rows_merged", F.array().cast("array<struct<sstables:int,rows:bigint>>")),
        F.lit(0).cast("bigint"),
        lambda acc, x: acc + F.coalesce(x["rows"], F.lit(0).cast("bigint")),
    )
    return history.groupBy("keyspace_name", "columnfamily_name").agg(
        F.count(F.lit(1)).alias("compactions"),
        F.sum("bytes_in").alias("bytes_in"),
        F.sum("bytes_out").alias("bytes_out"),
        F.sum(merged).alias("rows_merged"),
        F.min("compacted_at").alias("first_at"),
        F.max("compacted_at").alias("last_at"),
    )


# ---------------------------------------------------------------- result SQL
# Plain-SQL statements of what the jobs above return, over the tables
# registered under their own names; tests run them on another engine.

_UNIFIED_TRANSACTIONS_SQL = """
WITH both_tiers AS (
  SELECT user_id, transaction_id, transaction_day, transaction_date, session_id, amount, merchant,
         status, written_at, ttl_seconds, 'hot' AS source
  FROM user_transactions
  UNION ALL
  SELECT user_id, transaction_id, transaction_day, transaction_date, session_id, amount, merchant,
         CAST(NULL AS VARCHAR) AS status, written_at, ttl_seconds, 'lake' AS source
  FROM archived_transactions
)
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY user_id, transaction_id
    ORDER BY source, written_at DESC NULLS LAST, transaction_day NULLS FIRST, transaction_date NULLS FIRST,
             session_id NULLS FIRST, amount NULLS FIRST, merchant NULLS FIRST, status NULLS FIRST,
             ttl_seconds NULLS FIRST) AS rn
  FROM both_tiers) WHERE rn = 1
"""

TIER_UNION_TRANSACTIONS_SQL = _UNIFIED_TRANSACTIONS_SQL

DAILY_TIER_TOTALS_SQL = f"""
SELECT transaction_day, count(*) AS transactions, coalesce(sum(amount), 0) AS amount,
       count(DISTINCT user_id) AS users
FROM ({_UNIFIED_TRANSACTIONS_SQL}) GROUP BY transaction_day
"""

SESSION_TOTALS_SQL = f"""
WITH t AS ({_UNIFIED_TRANSACTIONS_SQL})
SELECT s.user_id, s.session_id, count(t.transaction_id) AS transactions,
       coalesce(sum(t.amount), 0) AS amount
FROM user_sessions s LEFT JOIN t ON s.user_id = t.user_id AND s.session_id = t.session_id
GROUP BY s.user_id, s.session_id
"""

LAKE_DEDUPE_SQL = "SELECT DISTINCT * FROM archived_transactions"

TIER_RECONCILE_SQL = """
WITH h AS (SELECT DISTINCT user_id, transaction_id, transaction_day, amount FROM user_transactions),
l AS (SELECT user_id, transaction_id, transaction_day, count(*) AS copies, max(amount) AS amount
      FROM archived_transactions GROUP BY ALL),
b AS (SELECT coalesce(h.transaction_day, l.transaction_day) AS transaction_day,
             h.user_id IS NOT NULL AS in_hot, l.user_id IS NOT NULL AS in_lake,
             h.amount AS hot_amount, l.amount AS lake_amount, l.copies
      FROM h FULL JOIN l USING (user_id, transaction_id, transaction_day))
SELECT transaction_day, count(*) FILTER (WHERE in_hot) AS hot_keys, count(*) FILTER (WHERE in_lake) AS lake_keys,
       coalesce(sum(copies), 0) AS lake_rows,
       count(*) FILTER (WHERE in_hot AND NOT in_lake) AS only_hot,
       count(*) FILTER (WHERE in_lake AND NOT in_hot) AS only_lake,
       count(*) FILTER (WHERE in_hot AND in_lake) AS both,
       coalesce(sum(hot_amount), 0) AS hot_amount, coalesce(sum(lake_amount), 0) AS lake_amount
FROM b GROUP BY transaction_day
"""

COMPACTION_SUMMARY_SQL = """
SELECT keyspace_name, columnfamily_name, count(*) AS compactions, sum(bytes_in) AS bytes_in,
       sum(bytes_out) AS bytes_out,
       sum(coalesce(list_sum(list_transform(rows_merged, lambda x: coalesce(x.rows, 0))), 0)) AS rows_merged,
       min(compacted_at) AS first_at, max(compacted_at) AS last_at
FROM compaction_history GROUP BY keyspace_name, columnfamily_name
"""

_DEVICE_SESSIONS_SQL = f"""
SELECT user_id, session_id, mac_address FROM user_sessions
UNION ALL
SELECT {sql_id('user_id')}, {sql_id('session_id')}, mac_address FROM lake_sessions
WHERE {sql_id('user_id')} IS NOT NULL AND {sql_id('session_id')} IS NOT NULL
"""

DEVICE_SHARING_REPORT_SQL = f"""
SELECT mac_address, count(DISTINCT user_id) AS users, count(DISTINCT (user_id, session_id)) AS sessions
FROM ({_DEVICE_SESSIONS_SQL}) WHERE mac_address IS NOT NULL
GROUP BY mac_address HAVING count(DISTINCT user_id) >= 2
"""

_LAKE_SESSION_ROWS_SQL = f"""
SELECT DISTINCT * FROM ({typed_lake_sessions_sql()})
WHERE user_id IS NOT NULL AND session_id IS NOT NULL
"""

UNIFIED_SESSIONS_SQL = f"""
SELECT user_id, session_id, session_start FROM user_sessions
UNION ALL
SELECT user_id, session_id, min(session_start) FROM ({_LAKE_SESSION_ROWS_SQL})
WHERE session_start IS NOT NULL AND (user_id, session_id) NOT IN (SELECT (user_id, session_id) FROM user_sessions)
GROUP BY user_id, session_id
"""

LATEST_SESSIONS_PER_USER_SQL = f"""
WITH s AS ({UNIFIED_SESSIONS_SQL})
SELECT user_id, session_id, session_start, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY session_start DESC, session_id DESC) AS rank
  FROM s) WHERE rank <= 3
"""

SESSION_ENRICHMENT_SQL = f"""
WITH lk AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, session_id
      ORDER BY session_start NULLS LAST, session_date, ip_address, mac_address, session_end, user_agent) AS rn
    FROM ({_LAKE_SESSION_ROWS_SQL})) WHERE rn = 1),
s AS (
  SELECT user_id, session_id, session_start, ip_address, mac_address, 'hot' AS session_tier FROM user_sessions
  UNION ALL
  SELECT user_id, session_id, session_start, ip_address, mac_address, 'lake' FROM lk
  WHERE (user_id, session_id) NOT IN (SELECT (user_id, session_id) FROM user_sessions))
SELECT t.user_id, t.transaction_id, t.session_id, t.amount, s.session_start, s.ip_address, s.mac_address,
       s.session_tier
FROM user_transactions t LEFT JOIN s ON t.user_id = s.user_id AND t.session_id = s.session_id
"""

ORPHAN_TRANSACTIONS_SQL = f"""
WITH t AS (SELECT user_id, transaction_id, session_id FROM ({_UNIFIED_TRANSACTIONS_SQL})
           WHERE session_id IS NOT NULL),
k AS (SELECT user_id, session_id FROM ({_DEVICE_SESSIONS_SQL}))
SELECT user_id, transaction_id, session_id FROM t
WHERE NOT EXISTS (SELECT 1 FROM k WHERE k.user_id = t.user_id AND k.session_id = t.session_id)
"""

TIER_UNION_SQL = f"""
WITH lk AS ({typed_lake_sessions_sql()})
SELECT * FROM user_sessions
UNION ALL
SELECT *, CAST(NULL AS VARCHAR) AS app_version FROM lk
WHERE NOT EXISTS (SELECT 1 FROM user_sessions h WHERE h.user_id = lk.user_id AND h.session_id = lk.session_id)
"""

USER_TIMELINE_SQL = f"""
WITH t AS (SELECT 'transaction' AS kind, transaction_id AS id, transaction_date AS "at", amount
           FROM ({_UNIFIED_TRANSACTIONS_SQL}) WHERE user_id = 1),
lk AS (SELECT user_id, session_id, min(session_start) AS session_start FROM ({typed_lake_sessions_sql()})
       WHERE user_id = 1 AND session_id IS NOT NULL GROUP BY user_id, session_id),
s AS (SELECT 'session' AS kind, session_id AS id, session_start AS "at", CAST(NULL AS DECIMAL(12,2)) AS amount
      FROM user_sessions WHERE user_id = 1
      UNION ALL
      SELECT 'session', session_id, session_start, NULL FROM lk
      WHERE NOT EXISTS (SELECT 1 FROM user_sessions h WHERE h.user_id = 1 AND h.session_id = lk.session_id))
SELECT *, row_number() OVER (ORDER BY "at" DESC NULLS LAST, kind, id DESC) AS seq
FROM (SELECT * FROM t UNION ALL SELECT * FROM s)
"""
