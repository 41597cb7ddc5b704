"""The keyed text-to-value table: settling write batches, upserts, visible state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.functions.ttl import instant
from tierlake.operators.expiry import ttl_expire_columns
from tierlake.operators.upsert import settle_batch, upsert, upsert_into, write_keyed_table
from tierlake.plans.tables import hot, hot_store
from tierlake.session import new_path

KV_COLUMNS = ["k", "v", "written_at", "ttl_seconds", "w", "w_written_at", "w_ttl_seconds"]
UPDATE_COLUMNS = ["k", "v", "w", "written_at", "ttl_seconds"]
# Per key the latest write wins; ties go to the greater v, then the greater w.
WRITE_ORDER = ["written_at", "v", "w"]


def settle_updates(updates: DataFrame) -> DataFrame:
    """One row per non-NULL key of a write batch, by the write order."""
    return settle_batch(updates.select(*UPDATE_COLUMNS), ["k"], WRITE_ORDER)


def as_table_rows(settled: DataFrame) -> DataFrame:
    """Settled writes as whole table rows: w shares the row's write time and TTL."""
    return settled.select(
        "k", "v", "written_at", "ttl_seconds", "w",
        F.col("written_at").alias("w_written_at"), F.col("ttl_seconds").alias("w_ttl_seconds"),
    )


def apply_updates(table: DataFrame, updates: DataFrame) -> DataFrame:
    """The table after upserting ``updates``; applying them twice changes nothing."""
    return upsert(table.select(*KV_COLUMNS), as_table_rows(settle_updates(updates)), ["k"])


def upsert_batch_settle(spark: SparkSession, data_dir: str) -> DataFrame:
    """The update batch settled to one row per key, NULL keys rejected."""
    return settle_updates(hot(spark, data_dir, "kv_updates"))


def keyed_table_write(spark: SparkSession, data_dir: str, out: str | None = None,
                      buckets: int | None = None) -> DataFrame:
    """Upsert the update batch into the key-value table; return the table after it.

    The table is kept partitioned by key bucket (``buckets`` defaults to the
    shuffle partition count), and the upsert rewrites only the buckets the
    batch touches. If the session names a connector for the hot tier, the
    settled batch goes to the store's own table instead, which upserts by key.
    """
    settled = as_table_rows(settle_updates(hot(spark, data_dir, "kv_updates")))
    store = hot_store(data_dir, spark)
    if store.root is None:
        store.append(settled, "kv_store")
        return store.table(spark, "kv_store").select(*KV_COLUMNS)
    out = out or new_path(spark, "kv_table")
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = hot(spark, data_dir, "kv_store").select(*KV_COLUMNS)
    write_keyed_table(table, out, ["k"], n)
    upsert_into(spark, out, settled, ["k"])
    return spark.read.schema(table.schema).parquet(out).select(*KV_COLUMNS)


def kv_state_as_of(spark: SparkSession, data_dir: str, as_of: str = "2026-04-01T01:00:00Z") -> DataFrame:
    """Visible key-value state after the upsert, with per-column expiry at ``as_of``."""
    table = keyed_table_write(spark, data_dir)
    return ttl_expire_columns(
        table, ["k"], {"v": ("written_at", "ttl_seconds"), "w": ("w_written_at", "w_ttl_seconds")}, instant(as_of)
    )


# Result SQL: plain-SQL statements of what the jobs above return, over the tables
# registered under their own names.
UPSERT_BATCH_SETTLE_SQL = """
SELECT k, v, w, written_at, ttl_seconds FROM (
  SELECT *, row_number() OVER (PARTITION BY k
    ORDER BY written_at DESC NULLS LAST, v DESC NULLS LAST, w DESC NULLS LAST, ttl_seconds DESC NULLS LAST) AS rn
  FROM kv_updates WHERE k IS NOT NULL) WHERE rn = 1
"""

KEYED_TABLE_WRITE_SQL = f"""
WITH b AS ({UPSERT_BATCH_SETTLE_SQL})
SELECT k, v, written_at, ttl_seconds, w, written_at AS w_written_at, ttl_seconds AS w_ttl_seconds FROM b
UNION ALL
SELECT k, v, written_at, ttl_seconds, w, w_written_at, w_ttl_seconds FROM kv_store
WHERE k NOT IN (SELECT k FROM b)
"""

KV_STATE_AS_OF_SQL = f"""
WITH t AS ({KEYED_TABLE_WRITE_SQL}),
f AS (SELECT k, v, w,
        written_at IS NOT NULL AND (ttl_seconds IS NULL
          OR written_at + to_seconds(ttl_seconds) > TIMESTAMPTZ '2026-04-01 01:00:00+00') AS v_live,
        w_written_at IS NOT NULL AND (w_ttl_seconds IS NULL
          OR w_written_at + to_seconds(w_ttl_seconds) > TIMESTAMPTZ '2026-04-01 01:00:00+00') AS w_live
      FROM t)
SELECT k, CASE WHEN v_live THEN v END AS v, CASE WHEN w_live THEN w END AS w FROM f WHERE v_live OR w_live
"""
