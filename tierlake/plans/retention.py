"""How long rows live, and where: expiry of archived rows, erasure of a user, and closing gaps in the archive.

These jobs change stored tables. The tables under ``data_dir`` are exports that other jobs read, so each job first lays out
what it changes in the session's shared folder, unless the hot tier is a store that takes upserts. The functions they
build on work on any table laid out that way, again and again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.functions.parse import ID_PATTERN, text_id
from tierlake.functions.sql_rules import sql_id
from tierlake.functions.ttl import instant
from tierlake.operators.dedupe import latest_per_key
from tierlake.operators.upsert import settle_batch
from tierlake.plans.landing import TYPED_TRANSACTION_LANDING_SQL, classify_transactions, land
from tierlake.plans.lifecycle import SNAPSHOT_AT
from tierlake.plans.tiers import TIER_UNION_TRANSACTIONS_SQL
from tierlake.plans.tables import (
    ARCHIVE_COLUMNS,
    HOT_TRANSACTION_COLUMNS,
    LAKE_TRANSACTION_COLUMNS,
    TRANSACTION_KEYS,
    hot_store,
    lake,
)
from tierlake.session import new_path, remove_path
from tierlake.sinks.files import parquet_append, parquet_create, parquet_partitioned
from tierlake.sinks.replace import finish_replacements, remove_rows
from tierlake.sinks.store import upsert_rows, writable_store
from tierlake.sources.store import Store

# ---------------------------------------------------------------- expiry of archived rows


def archived_for_good(hot_rows: DataFrame, archive: DataFrame) -> DataFrame:
    """Completed hot rows that never expire and of which the archive holds an equal copy (NULL equals NULL).

    Only such rows, and archive rows that never expire either, are compared. A row whose copy differs in any column of the
    archive isn't returned: it may have changed since.
    """
    finished = hot_rows.where(F.col("ttl_seconds").isNull() & (F.col("status") == F.lit("completed")))
    copies = archive.where(F.col("ttl_seconds").isNull()).select(*[F.col(c).alias(f"a_{c}") for c in ARCHIVE_COLUMNS])
    same = F.lit(True)
    for c in ARCHIVE_COLUMNS:
        same &= F.col(c) == F.col(f"a_{c}") if c in TRANSACTION_KEYS else F.col(c).eqNullSafe(F.col(f"a_{c}"))
    return finished.join(copies, same, "left_semi")


def expire_archived(spark: SparkSession, store: Store, archive: DataFrame, written_at: str | dt.datetime, ttl_seconds: int,
                    consistency: str | None = None) -> None:
    """Write the store's rows that are archived for good back with a time-to-live, so that it purges them itself.

    Only those rows are written. Once they have a time-to-live they are no longer due, so a second run writes nothing.
    """
    rows = store.table(spark, "user_transactions").select(*HOT_TRANSACTION_COLUMNS)
    due = archived_for_good(rows, archive).withColumns({
        "written_at": instant(written_at), "ttl_seconds": F.lit(ttl_seconds).cast("int")})
    upsert_rows(spark, store, "user_transactions", due, TRANSACTION_KEYS, ttl_seconds, consistency)


def expire_archived_rows(spark: SparkSession, data_dir: str, written_at: str = SNAPSHOT_AT, ttl_seconds: int = 604_800,
                         consistency: str = "LOCAL_QUORUM") -> DataFrame:
    """Give finished hot transactions that the archive holds a week to live; return the hot table after that."""
    store = writable_store(spark, hot_store(data_dir, spark), "user_transactions", TRANSACTION_KEYS)
    expire_archived(spark, store, lake(spark, data_dir, "archived_transactions"), written_at, ttl_seconds, consistency)
    return store.table(spark, "user_transactions").select(*HOT_TRANSACTION_COLUMNS)


def restore_purged(spark: SparkSession, store: Store, archive: DataFrame, since: dt.date, written_at: str | dt.datetime,
                   ttl_seconds: int, consistency: str | None = None) -> None:
    """Write archived transactions of the days from ``since`` on that the store no longer has back into it, to live for
    ``ttl_seconds``. Stored rows stay as they are, and a second run finds nothing to restore."""
    stored = store.table(spark, "user_transactions").select(*TRANSACTION_KEYS)
    # All days are settled first: the copy that wins may lie on an earlier day.
    rows = latest_per_key(archive.select(*ARCHIVE_COLUMNS), TRANSACTION_KEYS, "written_at", null_smallest=True)
    purged = rows.where(F.col("transaction_day") >= F.lit(since)).join(stored, TRANSACTION_KEYS, "left_anti").withColumns({
        "status": F.lit(None).cast("string"), "written_at": instant(written_at), "ttl_seconds": F.lit(ttl_seconds).cast("int")})
    upsert_rows(spark, store, "user_transactions", purged.select(*HOT_TRANSACTION_COLUMNS), TRANSACTION_KEYS, ttl_seconds,
                consistency)


def restore_purged_transactions(spark: SparkSession, data_dir: str, since: str = "2026-03-02", written_at: str = SNAPSHOT_AT,
                                ttl_seconds: int = 604_800, consistency: str = "LOCAL_QUORUM") -> DataFrame:
    """Bring purged purchases of the last 30 days back from the archive for a week; return the hot table after that."""
    store = writable_store(spark, hot_store(data_dir, spark), "user_transactions", TRANSACTION_KEYS)
    restore_purged(spark, store, lake(spark, data_dir, "archived_transactions"), dt.date.fromisoformat(since), written_at,
                   ttl_seconds, consistency)
    return store.table(spark, "user_transactions").select(*HOT_TRANSACTION_COLUMNS)


# ---------------------------------------------------------------- erasure of a user

# Tables with rows of users, in both tiers.
USER_TABLES = ["user_transactions", "user_sessions", "archived_transactions", "lake_sessions", "lake_transactions"]
USER_BUCKET = "user_bucket"


def _user(df: DataFrame) -> Column:
    """The user's number, also where ids are text (spaces and leading zeros don't count); NULL for junk."""
    return text_id("user_id") if dict(df.dtypes)["user_id"] == "string" else F.col("user_id")


def _unreadable(df: DataFrame) -> Column:
    junk = ~F.trim("user_id").rlike(ID_PATTERN) if dict(df.dtypes)["user_id"] == "string" else F.lit(False)
    return F.col("user_id").isNull() | junk


def lay_out_by_user(df: DataFrame, path: str, buckets: int) -> None:
    """Write a table so that all rows of a user lie in one of ``buckets`` partitions. Large partitions have several files."""
    bucket = F.pmod(F.xxhash64(_user(df)), F.lit(buckets)).cast("int")
    parquet_partitioned(df.withColumn(USER_BUCKET, bucket), path, [USER_BUCKET], one_file_per_partition=False, mode="errorifexists")


def erase_user(spark: SparkSession, root: str, user_id: int) -> DataFrame:
    """Erase a user from all tables under ``root``, laid out by :func:`lay_out_by_user`, and check that nothing is left.

    One row per table: ``table_name``, ``rows_before``, ``erased``, ``remaining``, and ``unreadable``: rows that stay though
    their id is NULL or no number, for someone to look at. Only the partition that holds the user is rewritten. The run
    can be stopped at any point and repeated: a table is either as it was, or its rewrite is finished first.
    """
    report = []
    for table in USER_TABLES:
        path, staged = f"{root}/{table}", new_path(spark, f"{table}_without_user")
        finish_replacements(spark, path)
        stored = spark.read.parquet(path)
        before = stored.count()
        erased = remove_rows(spark, path, USER_BUCKET, _user(stored) == F.lit(user_id), staged)
        if erased:
            remove_path(spark, staged)
        after = spark.read.parquet(path)
        remaining, unreadable, left = after.select(
            F.count(F.lit(1)), F.count_if(_unreadable(after)), F.count_if(_user(after) == F.lit(user_id))).first()
        if left or before != erased + remaining:
            raise RuntimeError(f"{table}: {left} rows of the user are left; {before} rows became {remaining}, {erased} erased")
        report.append((table, before, erased, remaining, unreadable))
    return spark.createDataFrame(
        report, "table_name string, rows_before bigint, erased bigint, remaining bigint, unreadable bigint")


def user_erasure(spark: SparkSession, data_dir: str, user_id: int = 1, buckets: int = 16) -> DataFrame:
    """Erase one user from both tiers and report per table what was erased and what remains."""
    store, root = hot_store(data_dir, spark), new_path(spark, "tables_by_user")
    if store.root is None:
        raise ValueError("rows of a connected store are deleted through the store")
    for table in USER_TABLES:
        lay_out_by_user(lake(spark, data_dir, table), f"{root}/{table}", buckets)
    return erase_user(spark, root, user_id)


# ---------------------------------------------------------------- transactions that only the text export holds


def backfill_archive(spark: SparkSession, export: DataFrame, archive: str, quarantine: str) -> DataFrame:
    """Append the transactions of the text export that the archive at ``archive`` lacks; return the rows added.

    Export rows are typed as in the landing of the export; those that can't be go to the new path ``quarantine``. If copies
    of a transaction differ, the one with the latest date wins, then the greatest session, amount and merchant. Files
    that the archive has stay untouched. The archive itself says what is missing, so a repeated run adds nothing, also
    after one that was stopped.
    """
    typed, added = new_path(spark, "export_typed"), new_path(spark, "export_added")
    land(classify_transactions(export), LAKE_TRANSACTION_COLUMNS, typed, quarantine)
    stored = spark.read.parquet(archive)
    missing = spark.read.parquet(typed).join(stored.select(*TRANSACTION_KEYS), TRANSACTION_KEYS, "left_anti")
    rows = settle_batch(missing, TRANSACTION_KEYS, ["transaction_date", "session_id", "amount", "merchant"])
    micros = F.unix_micros("transaction_date")
    rows = rows.withColumns({
        "transaction_day": F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int")),
        "written_at": F.lit(None).cast("timestamp"), "ttl_seconds": F.lit(None).cast("int")})
    # Kept apart as well: once appended, the rows are no longer missing.
    parquet_create(rows.select(*ARCHIVE_COLUMNS), added)
    parquet_append(spark.read.parquet(added), archive)
    remove_path(spark, typed)
    return spark.read.parquet(added)


def export_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add to a copy of the archive what only the old text export holds; return the rows added."""
    archive = new_path(spark, "archive_backfilled")
    parquet_create(lake(spark, data_dir, "archived_transactions"), archive)
    return backfill_archive(spark, lake(spark, data_dir, "lake_transactions"), archive, new_path(spark, "export_quarantine"))


# Result SQL: plain-SQL statements of what the jobs above return, over the tables registered under their own names.

_COPY = " AND ".join(f"a.{c} IS NOT DISTINCT FROM t.{c}" for c in ARCHIVE_COLUMNS)
EXPIRE_ARCHIVED_ROWS_SQL = f"""
WITH d AS (SELECT *, ttl_seconds IS NULL AND status IS NOT DISTINCT FROM 'completed'
             AND EXISTS (SELECT 1 FROM archived_transactions a WHERE {_COPY}) AS due FROM user_transactions t)
SELECT * EXCLUDE (due) REPLACE (
  CASE WHEN due THEN TIMESTAMPTZ '2026-04-01 00:00:00+00' ELSE written_at END AS written_at,
  CASE WHEN due THEN 604800 ELSE ttl_seconds END AS ttl_seconds) FROM d
"""

# Keys that the hot tier lacks are those whose winning copy comes from the lake.
RESTORE_PURGED_TRANSACTIONS_SQL = f"""
SELECT * FROM user_transactions
UNION ALL
SELECT * EXCLUDE (source) REPLACE (TIMESTAMPTZ '2026-04-01 00:00:00+00' AS written_at, 604800 AS ttl_seconds)
FROM ({TIER_UNION_TRANSACTIONS_SQL}) WHERE source = 'lake' AND transaction_day >= DATE '2026-03-02'
"""


def _erasure_sql(table: str) -> str:
    text = table.startswith("lake_")
    user = sql_id("user_id") if text else "user_id"
    unreadable = "user_id IS NULL OR NOT regexp_full_match(trim(user_id), '[0-9]+')" if text else "user_id IS NULL"
    return f"""SELECT '{table}' AS table_name, count(*) AS rows_before, count(*) FILTER (WHERE {user} = 1) AS erased,
       count(*) FILTER (WHERE {user} IS DISTINCT FROM 1) AS remaining, count(*) FILTER (WHERE {unreadable}) AS unreadable
FROM {table}"""


USER_ERASURE_SQL = "\nUNION ALL\n".join(map(_erasure_sql, USER_TABLES))

EXPORT_BACKFILL_SQL = f"""
SELECT user_id, transaction_id, CAST(timezone('UTC', transaction_date) AS DATE) AS transaction_day, transaction_date,
       session_id, amount, merchant, CAST(NULL AS TIMESTAMPTZ) AS written_at, CAST(NULL AS INTEGER) AS ttl_seconds
FROM (SELECT *, row_number() OVER (PARTITION BY user_id, transaction_id
        ORDER BY transaction_date DESC, session_id DESC NULLS LAST, amount DESC NULLS LAST, merchant DESC NULLS LAST) AS rn
      FROM ({TYPED_TRANSACTION_LANDING_SQL}) e
      WHERE NOT EXISTS (SELECT 1 FROM archived_transactions a
                        WHERE a.user_id = e.user_id AND a.transaction_id = e.transaction_id)) WHERE rn = 1
"""
