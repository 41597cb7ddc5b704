"""Data lifecycle: writing the lake, day offloads, archiving, expiry, compaction.

Every job writes below the session's work root (``spark.checkpoint.dir``),
never into its inputs, and returns what it wrote as read back from storage.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, StructField, StructType, TimestampNTZType

from tierlake.functions.sql_rules import typed_lake_sessions_sql
from tierlake.functions.ttl import expires_at, instant
from tierlake.operators.dedupe import latest_per_key
from tierlake.operators.expiry import ttl_expire as expire_rows
from tierlake.operators.expiry import ttl_expire_columns as expire_columns
from tierlake.plans.tables import (
    ARCHIVE_COLUMNS,
    HOT_SESSION_COLUMNS,
    HOT_TRANSACTION_COLUMNS,
    TRANSACTION_KEYS,
    hot,
    keys_present,
    lake,
    typed_lake_sessions,
)
from tierlake.session import new_path, remove_path, work_root
from tierlake.sinks.files import parquet_append as append_files
from tierlake.sinks.files import parquet_create as create_dataset
from tierlake.sinks.files import json_write as write_json
from tierlake.sinks.files import parquet_partitioned, parquet_single_file as write_one_file
from tierlake.sinks.replace import finish_replacements, replace_partitions
from tierlake.sources.files import json_scan as read_json
from tierlake.sources.files import read_if_there

SNAPSHOT_AT = "2026-04-01T00:00:00Z"


def _day(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def _select_schema(df: DataFrame, columns: Sequence[str]) -> StructType:
    fields = {f.name: f for f in df.schema.fields}
    return StructType([StructField(c, fields[c].dataType, True) for c in columns])


def row_checksum(df: DataFrame) -> tuple[int, int]:
    """Row count and an order-insensitive checksum of all values.

    Two DataFrames with the same rows (as a multiset) give the same pair; one
    aggregate pass, combined map-side.
    """
    row = df.select(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum(F.xxhash64(*[F.col(c) for c in df.columns]).cast("decimal(38,0)")), F.lit(0)).alias("h"),
    ).first()
    return int(row["n"]), int(row["h"])


# ---------------------------------------------------------------- writing lake datasets


def parquet_create(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the archive as a new Parquet dataset; an existing path is an error."""
    out = out or new_path(spark, "archive_copy")
    create_dataset(lake(spark, data_dir, "archived_transactions"), out)
    return spark.read.parquet(out)


def parquet_append(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Create a dataset from the archive, then append the archive to it once more."""
    out = out or new_path(spark, "archive_appended")
    archive = lake(spark, data_dir, "archived_transactions")
    create_dataset(archive, out)
    append_files(archive, out)
    return spark.read.parquet(out)


def parquet_single_file(spark: SparkSession, data_dir: str, day: str = "2026-03-01",
                        out: str | None = None) -> DataFrame:
    """Write one day of hot transactions as exactly one Parquet data file."""
    out = out or new_path(spark, "day_single_file")
    rows = hot(spark, data_dir, "user_transactions").where(F.col("transaction_day") == F.lit(_day(day)))
    write_one_file(rows, out, mode="errorifexists")
    return spark.read.parquet(out)


# ---------------------------------------------------------------- day offloads


def offload_one_day(hot_rows: DataFrame, day: str | dt.date, path: str, mode: str) -> None:
    """Copy one day of hot rows to ``path``: ``errorifexists`` creates the
    dataset, ``append`` adds to it (a repeated day is copied twice)."""
    hot_rows.where(F.col("transaction_day") == F.lit(_day(day))).write.mode(mode).parquet(path)


def offload_day(spark: SparkSession, data_dir: str, first_day: str = "2026-03-20",
                next_day: str = "2026-03-21", out: str | None = None) -> DataFrame:
    """First load creates the lake dataset from one day; the next load appends."""
    out = out or new_path(spark, "offload_day")
    txn = hot(spark, data_dir, "user_transactions")
    offload_one_day(txn, first_day, out, "errorifexists")
    offload_one_day(txn, next_day, out, "append")
    return spark.read.parquet(out)


def offload_days_partitioned(hot_rows: DataFrame, days: Sequence[str | dt.date], path: str,
                             day_column: str = "transaction_day", one_file_per_day: bool = True) -> None:
    """Copy the given days into ``path`` partitioned by day, one file per day unless told otherwise.

    Only the days loaded are replaced; rerunning a day gives the same content
    and a day with no rows leaves the dataset untouched.
    """
    wanted = [_day(d) for d in days]
    rows = hot_rows.where(F.col(day_column).isin(wanted))
    # Within a day's file, rows are ordered by key so user lookups on the lake
    # skip row groups.
    parquet_partitioned(rows, path, [day_column], one_file_per_day, sort_by=[c for c in TRANSACTION_KEYS if c in rows.columns])


def read_partitioned(spark: SparkSession, path: str, schema: StructType, columns: Sequence[str]) -> DataFrame:
    """A day-partitioned dataset read with a declared schema, columns in order."""
    return read_if_there(spark, schema, path).select(*columns)


def offload_partitioned(spark: SparkSession, data_dir: str, days: Sequence[str] = ("2026-03-20", "2026-03-21"),
                        rerun: str = "2026-03-20", out: str | None = None) -> DataFrame:
    """Offload each day by its own run into day partitions, then rerun one day."""
    out = out or new_path(spark, "offload_partitioned")
    txn = hot(spark, data_dir, "user_transactions")
    for d in [*days, rerun]:
        offload_days_partitioned(txn, [d], out)
    return read_partitioned(spark, out, _select_schema(txn, HOT_TRANSACTION_COLUMNS), HOT_TRANSACTION_COLUMNS)


def offload_pending_days(spark: SparkSession, hot_rows: DataFrame, after: dt.date | None, path: str,
                         ledger: str, stop_after: int | None = None) -> list[dt.date]:
    """Offload, one day at a time, every hot day later than ``after``.

    Each finished day is recorded in ``ledger`` after its partition is written.
    A restart skips recorded days; a day that was being written when the job
    stopped is written again and replaces its partial partition (dynamic
    partition overwrite), so nothing is lost or doubled. ``stop_after`` ends
    the run after that many days (to stop a long backfill in slices).
    Returns the days written by this run.
    """
    pending = hot_rows.select("transaction_day").distinct()
    if after is not None:
        pending = pending.where(F.col("transaction_day") > F.lit(after))
    # One row per finished day.
    done = {r[0] for r in read_if_there(spark, "transaction_day date", ledger).collect()}
    # One row per calendar day: bounded by the span of the data, not its size.
    days = sorted(r[0] for r in pending.collect() if r[0] not in done)
    written = []
    for d in days:
        if stop_after is not None and len(written) >= stop_after:
            break
        offload_days_partitioned(hot_rows, [d], path, one_file_per_day=False)
        spark.createDataFrame([(d,)], "transaction_day date").write.mode("append").parquet(ledger)
        written.append(d)
    return written


def offload_restart(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Offload every hot day later than the last archived day, restartably."""
    out = out or new_path(spark, "offload_restart")
    ledger = f"{out}_ledger"
    txn = hot(spark, data_dir, "user_transactions")
    last = lake(spark, data_dir, "archived_transactions").agg(F.max("transaction_day")).first()[0]
    offload_pending_days(spark, txn, last, out, ledger)
    return read_partitioned(spark, out, _select_schema(txn, HOT_TRANSACTION_COLUMNS), HOT_TRANSACTION_COLUMNS)


def audit_offload(spark: SparkSession, path: str, ledger: str) -> DataFrame:
    """Per day found in the offloaded dataset or its ledger: ``in_ledger`` and ``rows``.

    A day recorded but holding no rows, or holding rows but not recorded, is
    what a stopped or failed backfill leaves behind; both show here. The rows
    are counted from the day partitions (one aggregate, combined map-side).
    """
    counted = read_if_there(spark, "transaction_day date", path).groupBy("transaction_day").agg(F.count(F.lit(1)).alias("rows"))
    recorded = read_if_there(spark, "transaction_day date", ledger).distinct().withColumn(
        "in_ledger", F.lit(True)
    )
    return counted.join(recorded, "transaction_day", "full").select(
        "transaction_day",
        F.coalesce("in_ledger", F.lit(False)).alias("in_ledger"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
    )


def offload_audit(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Run the restartable offload, then audit its dataset against its ledger."""
    out = out or new_path(spark, "offload_audited")
    offload_restart(spark, data_dir, out=out)
    return audit_offload(spark, out, f"{out}_ledger")


def _day_stats(df: DataFrame) -> DataFrame:
    return df.groupBy("transaction_day").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64(*[F.col(c) for c in ARCHIVE_COLUMNS]).cast("decimal(38,0)")).alias("h"),
    )


def merge_late_rows(spark: SparkSession, lake_path: str, hot_rows: DataFrame) -> list[dt.date]:
    """Merge hot rows into the day-partitioned lake dataset at ``lake_path``.

    Scope: the days the lake holds. Per (user_id, transaction_id) of those
    days, a hot row wins (its status is dropped); otherwise the lake row,
    identical repeats once and, if copies differ, the latest written_at. Rows
    already purged from the hot tier stay. Returns the rewritten days.

    Only candidate days are read whole: days that hold hot rows, and every day
    that holds a copy of an incoming key or of one the lake has several times
    (found from the key columns alone). Their merged
    rows are staged once, and only days whose content differs from the lake
    (by row count and checksum) are replaced, through dynamic partition
    overwrite; all other days are never rewritten. The hot rows are read once:
    what arrives during the merge waits for the next one. A merge that was
    stopped while it replaced days is finished from its staged rows first.
    """
    finish_replacements(spark, lake_path)
    stored = read_if_there(spark, _select_schema(hot_rows, ARCHIVE_COLUMNS), lake_path)
    scope = stored.select("transaction_day").distinct()
    work_root(spark)
    incoming = hot_rows.select(*ARCHIVE_COLUMNS).join(scope, "transaction_day", "left_semi").checkpoint()
    repeated = stored.groupBy(*TRANSACTION_KEYS).count().where("count > 1").select(*TRANSACTION_KEYS)
    touched = incoming.select(*TRANSACTION_KEYS).union(repeated).distinct()
    held = stored.select("transaction_day", *TRANSACTION_KEYS).join(touched, TRANSACTION_KEYS, "left_semi")
    # One row per calendar day: bounded by the span of the data, not its size.
    candidates = sorted(
        r[0] for r in incoming.select("transaction_day").union(held.select("transaction_day")).distinct().collect()
    )
    if not candidates:
        return []
    lake_days = stored.where(F.col("transaction_day").isin(candidates))
    kept = lake_days.join(incoming.select(*TRANSACTION_KEYS), TRANSACTION_KEYS, "left_anti")
    merged = latest_per_key(kept, TRANSACTION_KEYS, "written_at", null_smallest=True).unionByName(incoming)
    # Staged first, under the work root: the rewrite must not read the
    # partitions it replaces.
    staged = new_path(spark, "late_row_merge_stage")
    parquet_partitioned(merged, staged, ["transaction_day"], one_file_per_partition=False, mode="errorifexists")
    staged_rows = spark.read.parquet(staged).select(*ARCHIVE_COLUMNS)
    before, after = _day_stats(lake_days).alias("b"), _day_stats(staged_rows).alias("a")
    changed = before.join(after, "transaction_day", "full").where(
        ~F.col("b.n").eqNullSafe(F.col("a.n")) | ~F.col("b.h").eqNullSafe(F.col("a.h"))
    ).select("transaction_day", F.col("a.n").isNull().alias("emptied")).collect()
    days = sorted(r["transaction_day"] for r in changed)
    if days:
        replace_partitions(spark, lake_path, staged, "transaction_day", days,
                           [r["transaction_day"] for r in changed if r["emptied"]])
    remove_path(spark, staged)
    return days


def late_row_merge(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Lay the archive out by day, merge late hot rows into it, and read it back."""
    out = out or new_path(spark, "lake_by_day")
    archive = lake(spark, data_dir, "archived_transactions")
    parquet_partitioned(archive, out, ["transaction_day"], one_file_per_partition=False, mode="errorifexists")
    merge_late_rows(spark, out, hot(spark, data_dir, "user_transactions"))
    return read_partitioned(spark, out, _select_schema(archive, ARCHIVE_COLUMNS), ARCHIVE_COLUMNS)


# ---------------------------------------------------------------- archive and expiry


def archive_rows(spark: SparkSession, rows: DataFrame, predicate: Column, history: str, keys: Sequence[str]) -> DataFrame:
    """Copy rows where ``predicate`` holds to ``history``, verify the copy, return the rows that it doesn't hold.

    The history is checked against the stored rows of its ``keys`` (count and checksum) before anything is returned; a
    mismatch raises. Rows whose predicate is NULL stay.

    A live store can change meanwhile. What is returned depends on what the history holds, not on the predicate, so a row
    that finishes after the copy stays, and no snapshot of the store is needed.
    """
    create_dataset(rows.where(predicate), history)
    copied = spark.read.schema(rows.schema).parquet(history)
    if row_checksum(copied.select(*rows.columns)) != row_checksum(
            rows.where(predicate).join(copied.select(*keys), list(keys), "left_semi").select(*rows.columns)):
        raise RuntimeError(f"archive at {history} does not hold exactly the selected rows")
    return rows.join(copied.select(*keys), list(keys), "left_anti").select(*rows.columns)


def archive_completed(spark: SparkSession, data_dir: str, history: str | None = None) -> DataFrame:
    """Archive completed hot transactions and return the rows that stay hot."""
    history = history or new_path(spark, "completed_history")
    txn = hot(spark, data_dir, "user_transactions")
    return archive_rows(spark, txn, F.col("status") == F.lit("completed"), history, TRANSACTION_KEYS)


def ttl_expire(spark: SparkSession, data_dir: str, as_of: str = SNAPSHOT_AT) -> DataFrame:
    """Hot transactions still live at ``as_of``."""
    return expire_rows(hot(spark, data_dir, "user_transactions"), "written_at", "ttl_seconds", instant(as_of))


def ttl_expire_columns(spark: SparkSession, data_dir: str, as_of: str = SNAPSHOT_AT) -> DataFrame:
    """The key-value table with per-column expiry applied at ``as_of``."""
    kv = hot(spark, data_dir, "kv_store")
    return expire_columns(kv, ["k"], {"v": ("written_at", "ttl_seconds"), "w": ("w_written_at", "w_ttl_seconds")},
                          instant(as_of))


def expiring_unarchived(spark: SparkSession, data_dir: str, as_of: str = SNAPSHOT_AT,
                        horizon: str = "2026-04-03T00:00:00Z") -> DataFrame:
    """Hot rows expiring in (as_of, horizon] that have no copy in the lake."""
    txn = hot(spark, data_dir, "user_transactions").withColumn(
        "expires_at", expires_at("written_at", "ttl_seconds")
    )
    due = txn.where((F.col("expires_at") > instant(as_of)) & (F.col("expires_at") <= instant(horizon)))
    archived = lake(spark, data_dir, "archived_transactions").select(*TRANSACTION_KEYS)
    return due.join(archived, TRANSACTION_KEYS, "left_anti").select(
        "user_id", "transaction_id", "transaction_day", "written_at", "expires_at"
    )


def offload_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day of the hot tier: how much is still only hot, and when it starts to expire.

    Output per ``transaction_day``: ``hot_rows``; ``archived`` (rows whose key
    has a lake copy); ``unarchived``; ``first_expiry``, the earliest instant an
    unarchived row expires (NULL if none has a TTL); ``never_expiring``,
    unarchived rows without a TTL. Days whose ``first_expiry`` is near are the
    ones to offload first. Lake keys are reduced to distinct pairs before the
    join, and the per-day counts combine map-side.
    """
    txn = hot(spark, data_dir, "user_transactions").select(
        *TRANSACTION_KEYS, "transaction_day", expires_at("written_at", "ttl_seconds").alias("expires_at"),
        F.col("ttl_seconds").isNull().alias("no_ttl"),
    )
    copied = lake(spark, data_dir, "archived_transactions").select(*TRANSACTION_KEYS).distinct() \
        .withColumn("copied", F.lit(True))
    rows = txn.join(copied, TRANSACTION_KEYS, "left").withColumn("copied", F.coalesce("copied", F.lit(False)))
    pending = ~F.col("copied")
    return rows.groupBy("transaction_day").agg(
        F.count(F.lit(1)).alias("hot_rows"),
        F.count(F.when(F.col("copied"), 1)).alias("archived"),
        F.count(F.when(pending, 1)).alias("unarchived"),
        F.min(F.when(pending, F.col("expires_at"))).alias("first_expiry"),
        F.count(F.when(pending & F.col("no_ttl"), 1)).alias("never_expiring"),
    )


# ---------------------------------------------------------------- time-window compaction


# Seconds per unit of a window size such as "1 hour" or "15 minutes".
_UNIT_SECONDS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}


def window_seconds(size: str) -> int:
    """The length of a window size string ("1 hour", "15 minutes") in seconds."""
    count, unit = size.split()
    seconds = int(count) * _UNIT_SECONDS[unit.lower().rstrip("s")]
    if seconds <= 0 or 86400 % seconds:
        raise ValueError(f"window {size!r} must divide a day evenly")
    return seconds


def _window_keys(ts: Column, dtype: DataType, seconds: int) -> tuple[Column, Column]:
    """Time-zone-free partition keys (calendar day, window number in the day) of ``ts``.

    A ``timestamp_ntz`` is read as written; a ``timestamp`` (an instant) by its
    UTC calendar, computed from epoch microseconds so the session time zone
    never enters.
    """
    if isinstance(dtype, TimestampNTZType):
        second_of_day = F.hour(ts) * 3600 + F.minute(ts) * 60 + F.floor(F.second(ts))
        return F.to_date(ts), (F.floor(second_of_day / F.lit(seconds))).cast("int")
    micros = F.unix_micros(ts)
    day = F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))
    slot = F.floor(F.pmod(micros, F.lit(86_400_000_000)) / F.lit(seconds * 1_000_000)).cast("int")
    return day, slot


def compact_by_window(df: DataFrame, time_col: str, out: str, size: str = "1 hour") -> None:
    """Rewrite ``df`` so that each time window's rows sit in exactly one file.

    Windows of ``size`` (which must divide a day evenly) start on multiples
    of their length from midnight UTC; a time on the boundary opens its
    window, and a NULL time keeps its row with a NULL window. The window
    start is kept as ``window_start`` (same type as ``time_col``). Rows are
    hashed by window to one task and written under
    ``window_day=<date>/window_slot=<n>`` sorted by time, so no file mixes
    windows and no directory level grows past a day's windows or the span's
    days. The keys do not depend on the session time zone.
    """
    seconds = window_seconds(size)
    dtype = df.schema[time_col].dataType
    ts = F.col(time_col)
    # A window expression drops rows whose time is NULL; such rows are kept
    # here with a NULL window_start (they land in the NULL partition).
    anchor = F.coalesce(ts, F.lit(0).cast("timestamp").cast(dtype))
    shaped = df.withColumn("window_start", F.when(ts.isNotNull(), F.window(anchor, size).start))
    day, slot = _window_keys(F.col("window_start"), dtype, seconds)
    shaped = shaped.withColumn("window_day", day).withColumn("window_slot", slot)
    # An explicit task count: the write costs per file as much as per byte, so
    # adaptive coalescing by bytes would leave too few writers for many windows.
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        shaped.repartition(tasks, "window_day", "window_slot")
        .sortWithinPartitions("window_day", "window_slot", time_col)
        .write.mode("errorifexists")
        .partitionBy("window_day", "window_slot")
        .parquet(out)
    )


def time_window_compact(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Rewrite hot transactions so each hour of transaction time sits in one file."""
    out = out or new_path(spark, "transactions_by_hour")
    txn = hot(spark, data_dir, "user_transactions")
    compact_by_window(txn, "transaction_date", out)
    schema = StructType([*_select_schema(txn, HOT_TRANSACTION_COLUMNS).fields,
                         StructField("window_start", txn.schema["transaction_date"].dataType, True)])
    return spark.read.schema(schema).parquet(out).select(*HOT_TRANSACTION_COLUMNS, "window_start")


def events_hourly_compact(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Rewrite the events table so each hour of event time sits in one file."""
    out = out or new_path(spark, "events_by_hour")
    events = lake(spark, data_dir, "events")
    compact_by_window(events, "ts", out)
    schema = StructType([*events.schema.fields, StructField("window_start", events.schema["ts"].dataType, True)])
    return spark.read.schema(schema).parquet(out).select(*events.columns, "window_start")


def events_offload_by_day(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Offload the events table into day partitions, one file per day, rerun-safe."""
    out = out or new_path(spark, "events_by_day")
    events = lake(spark, data_dir, "events")
    parquet_partitioned(events.withColumn("event_day", F.to_date("ts")), out, ["event_day"])
    schema = StructType([*events.schema.fields, StructField("event_day", DateType(), True)])
    return spark.read.schema(schema).parquet(out).select(*events.columns, "event_day")


# ---------------------------------------------------------------- schema evolution


def parquet_schema_merge(spark: SparkSession, data_dir: str, since: str = "2026-03-20",
                         out: str | None = None) -> DataFrame:
    """Append rows with an extra column to a lake dataset and read the superset.

    Files with and without ``status`` live side by side; reading with schema
    merging yields all ten columns, NULL status for the older files.
    """
    out = out or new_path(spark, "archive_widened")
    create_dataset(lake(spark, data_dir, "archived_transactions"), out)
    newer = hot(spark, data_dir, "user_transactions").where(F.col("transaction_day") >= F.lit(_day(since)))
    append_files(newer, out)
    return spark.read.option("mergeSchema", "true").parquet(out).select(*ARCHIVE_COLUMNS, "status")


def add_column(spark: SparkSession, data_dir: str, since: str = "2026-03-10") -> DataFrame:
    """Widen the session table with ``app_version``: old rows NULL, new rows valued.

    The typed lake sessions become a catalog table, the table gains the column
    with ``ALTER TABLE ... ADD COLUMNS``, and the newer hot sessions are
    inserted with their values. The catalog forgets the table afterwards; its
    files stay and are what is returned.
    """
    name = f"sessions_{uuid.uuid4().hex[:10]}"
    old = typed_lake_sessions(lake(spark, data_dir, "lake_sessions")).where(keys_present("user_id", "session_id"))
    path = new_path(spark, name)
    old.write.option("path", path).format("parquet").saveAsTable(name)
    spark.sql(f"ALTER TABLE {name} ADD COLUMNS (app_version STRING)")
    newer = hot(spark, data_dir, "user_sessions").where(F.col("session_start") >= instant(f"{since}T00:00:00Z"))
    newer.select(*HOT_SESSION_COLUMNS).write.insertInto(name)
    schema = spark.table(name).schema
    spark.sql(f"DROP TABLE {name}")
    return spark.read.schema(schema).parquet(path).select(*HOT_SESSION_COLUMNS)


# ---------------------------------------------------------------- JSON Lines copies


def _json_copy(spark: SparkSession, data_dir: str, single_file: bool, out: str | None) -> DataFrame:
    out = out or new_path(spark, "sessions_json")
    sessions = hot(spark, data_dir, "user_sessions")
    write_json(sessions, out, single_file=single_file)
    return read_json(spark, out, sessions.schema).select(*sessions.columns)


def json_write(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write hot sessions as JSON Lines in parallel and read them back whole."""
    return _json_copy(spark, data_dir, False, out)


def json_single_file(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write hot sessions as JSON Lines in exactly one part file and read it back."""
    return _json_copy(spark, data_dir, True, out)


# ---------------------------------------------------------------- result SQL
# Plain-SQL statements of what the jobs above return, over the tables by name.

TTL_EXPIRE_SQL = """
SELECT * FROM user_transactions
WHERE ttl_seconds IS NULL OR written_at + to_seconds(ttl_seconds) > TIMESTAMPTZ '2026-04-01 00:00:00+00'
"""

TTL_EXPIRE_COLUMNS_SQL = """
WITH f AS (SELECT k, v, w,
        written_at IS NOT NULL AND (ttl_seconds IS NULL
          OR written_at + to_seconds(ttl_seconds) > TIMESTAMPTZ '2026-04-01 00:00:00+00') AS v_live,
        w_written_at IS NOT NULL AND (w_ttl_seconds IS NULL
          OR w_written_at + to_seconds(w_ttl_seconds) > TIMESTAMPTZ '2026-04-01 00:00:00+00') AS w_live
      FROM kv_store)
SELECT k, CASE WHEN v_live THEN v END AS v, CASE WHEN w_live THEN w END AS w FROM f WHERE v_live OR w_live
"""

EXPIRING_UNARCHIVED_SQL = """
SELECT user_id, transaction_id, transaction_day, written_at, written_at + to_seconds(ttl_seconds) AS expires_at
FROM user_transactions t
WHERE written_at + to_seconds(ttl_seconds) > TIMESTAMPTZ '2026-04-01 00:00:00+00'
  AND written_at + to_seconds(ttl_seconds) <= TIMESTAMPTZ '2026-04-03 00:00:00+00'
  AND NOT EXISTS (SELECT 1 FROM archived_transactions a
                  WHERE a.user_id = t.user_id AND a.transaction_id = t.transaction_id)
"""

LATE_ROW_MERGE_SQL = """
WITH scope AS (SELECT DISTINCT transaction_day FROM archived_transactions),
h AS (SELECT user_id, transaction_id, transaction_day, transaction_date, session_id, amount, merchant,
             written_at, ttl_seconds FROM user_transactions
      WHERE transaction_day IN (SELECT transaction_day FROM scope)),
a AS (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id, transaction_id
          ORDER BY written_at DESC NULLS LAST, transaction_day NULLS FIRST, transaction_date NULLS FIRST,
                   session_id NULLS FIRST, amount NULLS FIRST, merchant NULLS FIRST, ttl_seconds NULLS FIRST) AS rn
        FROM archived_transactions) WHERE rn = 1)
SELECT * FROM h
UNION ALL
SELECT * FROM a WHERE NOT EXISTS (SELECT 1 FROM h WHERE h.user_id = a.user_id AND h.transaction_id = a.transaction_id)
"""

ARCHIVE_COMPLETED_SQL = "SELECT * FROM user_transactions WHERE status IS DISTINCT FROM 'completed'"

OFFLOAD_BACKLOG_SQL = """
WITH copied AS (SELECT DISTINCT user_id, transaction_id FROM archived_transactions),
t AS (SELECT h.transaction_day, h.ttl_seconds IS NULL AS no_ttl,
             h.written_at + to_seconds(h.ttl_seconds) AS expires_at, c.user_id IS NOT NULL AS is_copied
      FROM user_transactions h LEFT JOIN copied c USING (user_id, transaction_id))
SELECT transaction_day, count(*) AS hot_rows, count(*) FILTER (WHERE is_copied) AS archived,
       count(*) FILTER (WHERE NOT is_copied) AS unarchived,
       min(expires_at) FILTER (WHERE NOT is_copied) AS first_expiry,
       count(*) FILTER (WHERE NOT is_copied AND no_ttl) AS never_expiring
FROM t GROUP BY transaction_day
"""

OFFLOAD_AUDIT_SQL = """
SELECT transaction_day, true AS in_ledger, count(*) AS rows FROM user_transactions
WHERE transaction_day > (SELECT max(transaction_day) FROM archived_transactions)
GROUP BY transaction_day
"""

OFFLOAD_RESTART_SQL = """
SELECT * FROM user_transactions
WHERE transaction_day > (SELECT max(transaction_day) FROM archived_transactions)
"""

PARQUET_CREATE_SQL = "SELECT * FROM archived_transactions"
PARQUET_APPEND_SQL = "SELECT * FROM archived_transactions UNION ALL SELECT * FROM archived_transactions"
PARQUET_SINGLE_FILE_SQL = "SELECT * FROM user_transactions WHERE transaction_day = DATE '2026-03-01'"
OFFLOAD_DAY_SQL = (
    "SELECT * FROM user_transactions WHERE transaction_day IN (DATE '2026-03-20', DATE '2026-03-21')"
)
OFFLOAD_PARTITIONED_SQL = OFFLOAD_DAY_SQL
JSON_COPY_SQL = "SELECT * FROM user_sessions"

# Hours are cut on the UTC clock: epoch seconds rounded down to a multiple of 3600.
TIME_WINDOW_COMPACT_SQL = """
SELECT *, to_timestamp(floor(epoch(transaction_date) / 3600) * 3600) AS window_start FROM user_transactions
"""
EVENTS_HOURLY_COMPACT_SQL = "SELECT *, date_trunc('hour', ts) AS window_start FROM events"
EVENTS_OFFLOAD_BY_DAY_SQL = "SELECT *, CAST(ts AS DATE) AS event_day FROM events"

PARQUET_SCHEMA_MERGE_SQL = """
SELECT *, CAST(NULL AS VARCHAR) AS status FROM archived_transactions
UNION ALL
SELECT user_id, transaction_id, transaction_day, transaction_date, session_id, amount, merchant, written_at,
       ttl_seconds, status
FROM user_transactions WHERE transaction_day >= DATE '2026-03-20'
"""

ADD_COLUMN_SQL = f"""
SELECT *, CAST(NULL AS VARCHAR) AS app_version FROM ({typed_lake_sessions_sql()})
WHERE user_id IS NOT NULL AND session_id IS NOT NULL
UNION ALL
SELECT * FROM user_sessions WHERE session_start >= TIMESTAMPTZ '2026-03-10 00:00:00+00'
"""
