"""Landing the all-string exports: typing, quarantine, profiles, conversion."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.functions.parse import fails, text_amount, text_id, text_instant
from tierlake.functions.sql_rules import sql_amount, sql_id, sql_instant, typed_lake_sessions_sql
from tierlake.operators.profile import column_profile
from tierlake.plans.tables import (
    LAKE_SESSION_COLUMNS,
    LAKE_TRANSACTION_COLUMNS,
    keys_present,
    lake,
    session_parsers,
    transaction_parsers,
    typed_lake_transactions,
)
from tierlake.session import new_path
from tierlake.sinks.files import parquet_create
from tierlake.sources.files import csv_scan

# Columns checked for a transaction row, in the order a failure is reported.
TRANSACTION_CHECK_ORDER = ["user_id", "transaction_id", "transaction_date", "amount", "session_id"]


def _transaction_reason() -> Column:
    parsed = transaction_parsers()
    reason = F.when(fails("session_id", parsed["session_id"]), F.lit("session_id"))
    for c in reversed(TRANSACTION_CHECK_ORDER[:-1]):
        reason = F.when(parsed[c].isNull(), F.lit(c)).otherwise(reason)
    return reason


def classify_transactions(raw: DataFrame) -> DataFrame:
    """Raw export rows with their typed values and the first failing column.

    A row is good when user_id, transaction_id, transaction_date and amount
    parse, and session_id is NULL or parses; ``reason`` is NULL then.
    """
    parsed = transaction_parsers()
    return raw.select(
        *[F.col(c).alias(f"raw_{c}") for c in LAKE_TRANSACTION_COLUMNS],
        *[parsed[c].alias(f"typed_{c}") for c in LAKE_TRANSACTION_COLUMNS],
        _transaction_reason().alias("reason"),
    )


def classify_sessions(raw: DataFrame) -> DataFrame:
    """Raw session rows with typed values; good when both ids and the start parse."""
    parsed = session_parsers()
    reason = (
        F.when(text_id("user_id").isNull(), F.lit("user_id"))
        .when(text_id("session_id").isNull(), F.lit("session_id"))
        .when(text_instant("session_start").isNull(), F.lit("session_start"))
    )
    return raw.select(
        *[F.col(c).alias(f"raw_{c}") for c in LAKE_SESSION_COLUMNS],
        *[parsed[c].alias(f"typed_{c}") for c in LAKE_SESSION_COLUMNS],
        reason.alias("reason"),
    )


def land(classified: DataFrame, columns: list[str], typed_path: str, quarantine_path: str,
         sort_by: tuple[str, ...] = ("user_id",)) -> None:
    """Write good rows typed to ``typed_path`` and failing rows, as received
    plus their reason, to ``quarantine_path``. Both paths must be new.

    Each write scans the export on its own, so no copy of it is held on the
    executors; typing is cheap next to that. Typed rows are sorted by ``sort_by``
    within each file, so lookups on the typed copy (by user, typically) skip
    most row groups.
    """
    good = classified.where(F.col("reason").isNull()).select(
        *[F.col(f"typed_{c}").alias(c) for c in columns]
    )
    bad = classified.where(F.col("reason").isNotNull()).select(
        *[F.col(f"raw_{c}").alias(c) for c in columns], "reason"
    )
    parquet_create(good, typed_path, sort_by=sort_by)
    parquet_create(bad, quarantine_path)


def typed_transaction_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type the transaction export, quarantining rows that fail; return the typed rows."""
    typed_path, quarantine_path = new_path(spark, "transactions_typed"), new_path(spark, "transactions_quarantine")
    land(classify_transactions(lake(spark, data_dir, "lake_transactions")), LAKE_TRANSACTION_COLUMNS,
         typed_path, quarantine_path)
    return spark.read.parquet(typed_path)


def landing_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the transaction export and return the quarantined rows with reasons."""
    typed_path, quarantine_path = new_path(spark, "transactions_typed"), new_path(spark, "transactions_quarantine")
    land(classify_transactions(lake(spark, data_dir, "lake_transactions")), LAKE_TRANSACTION_COLUMNS,
         typed_path, quarantine_path)
    return spark.read.parquet(quarantine_path)


def typed_session_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type the session export; rows whose ids or start fail are quarantined.

    session_date and session_end of a kept row are NULL where they fail.
    """
    typed_path, quarantine_path = new_path(spark, "sessions_typed"), new_path(spark, "sessions_quarantine")
    land(classify_sessions(lake(spark, data_dir, "lake_sessions")), LAKE_SESSION_COLUMNS,
         typed_path, quarantine_path)
    return spark.read.parquet(typed_path)


def landing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column of the transaction export: rows, nulls, blanks, bad, distinct values.

    Ids must be digit strings, the date an ISO instant with a +0000 offset and
    the amount digits with up to two decimals; the merchant has no rule.
    """
    raw = lake(spark, data_dir, "lake_transactions")
    rules = {
        "user_id": text_id("user_id"),
        "transaction_id": text_id("transaction_id"),
        "session_id": text_id("session_id"),
        "transaction_date": text_instant("transaction_date"),
        "amount": text_amount("amount"),
    }
    return column_profile(raw, rules)


# Columns the text export and the typed archive both carry, besides the key.
DRIFT_COLUMNS = ["transaction_date", "amount", "merchant", "session_id"]


def export_archive_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column, how many transactions differ between the typed text export and the archive.

    Both lake copies hold older transactions. ``compared`` counts the
    (user_id, transaction_id) that both have; ``mismatched`` those of them with
    a copy in the export and one in the archive that differ in the column, NULL
    equal to NULL. A column that never disagrees can be served from the archive
    alone. Each copy is reduced to distinct rows before the join, the verdict
    per transaction reuses the join's partitioning, and the per-column counts
    combine map-side.
    """
    keys = ["user_id", "transaction_id"]
    export = typed_lake_transactions(lake(spark, data_dir, "lake_transactions")).where(
        keys_present(*keys)
    ).select(*keys, *DRIFT_COLUMNS).dropDuplicates()
    archive = lake(spark, data_dir, "archived_transactions").select(*keys, *DRIFT_COLUMNS).dropDuplicates()
    pairs = export.select(*keys, *[F.col(c).alias(f"e_{c}") for c in DRIFT_COLUMNS]).join(
        archive.select(*keys, *[F.col(c).alias(f"a_{c}") for c in DRIFT_COLUMNS]), keys
    )
    verdicts = pairs.groupBy(*keys).agg(*[
        F.bool_or(~F.col(f"e_{c}").eqNullSafe(F.col(f"a_{c}"))).alias(c) for c in DRIFT_COLUMNS
    ])
    checks = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("differs")) for c in DRIFT_COLUMNS])
    return (
        verdicts.select(F.explode(checks).alias("check"))
        .groupBy(F.col("check.column_name").alias("column_name"))
        .agg(F.count(F.lit(1)).alias("compared"),
             F.count(F.when(F.col("check.differs"), 1)).alias("mismatched"))
    )


def csv_to_parquet(spark: SparkSession, pairs: Iterable[tuple[str, str]]) -> list[DataFrame]:
    """Convert each CSV (header names, all strings) to a new Parquet dataset.

    Values are unchanged and empty fields become NULL. An existing output path
    fails its conversion and is left untouched. Returns the datasets as read
    back, in the order given.
    """
    out = []
    for csv_path, parquet_path in pairs:
        parquet_create(csv_scan(spark, csv_path), parquet_path)
        out.append(spark.read.parquet(parquet_path))
    return out



# Result SQL: plain-SQL statements of what the jobs above return, over the tables
# registered under their own names.
_CHECKED_TRANSACTIONS_SQL = f"""
SELECT *, {sql_id('user_id')} AS p_user_id, {sql_id('transaction_id')} AS p_transaction_id,
       {sql_instant('transaction_date')} AS p_transaction_date, {sql_amount('amount')} AS p_amount,
       {sql_id('session_id')} AS p_session_id
FROM lake_transactions
"""

TYPED_TRANSACTION_LANDING_SQL = f"""
SELECT p_user_id AS user_id, p_transaction_date AS transaction_date, p_amount AS amount, merchant,
       p_session_id AS session_id, p_transaction_id AS transaction_id
FROM ({_CHECKED_TRANSACTIONS_SQL})
WHERE p_user_id IS NOT NULL AND p_transaction_id IS NOT NULL AND p_transaction_date IS NOT NULL
  AND p_amount IS NOT NULL AND (session_id IS NULL OR p_session_id IS NOT NULL)
"""

LANDING_QUARANTINE_SQL = f"""
SELECT user_id, transaction_date, amount, merchant, session_id, transaction_id,
       CASE WHEN p_user_id IS NULL THEN 'user_id' WHEN p_transaction_id IS NULL THEN 'transaction_id'
            WHEN p_transaction_date IS NULL THEN 'transaction_date' WHEN p_amount IS NULL THEN 'amount'
            ELSE 'session_id' END AS reason
FROM ({_CHECKED_TRANSACTIONS_SQL})
WHERE p_user_id IS NULL OR p_transaction_id IS NULL OR p_transaction_date IS NULL OR p_amount IS NULL
   OR (session_id IS NOT NULL AND p_session_id IS NULL)
"""

TYPED_SESSION_LANDING_SQL = f"""
SELECT * FROM ({typed_lake_sessions_sql()})
WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND session_start IS NOT NULL
"""


def _profile_sql(column: str, parsed: str | None) -> str:
    bad = (f"count(*) FILTER (WHERE {column} IS NOT NULL AND trim({column}) <> '' AND {parsed} IS NULL)"
           if parsed else "0")
    return f"""SELECT '{column}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {column} IS NULL) AS nulls,
       count(*) FILTER (WHERE trim({column}) = '') AS blanks, {bad} AS bad,
       count(DISTINCT {column}) AS distinct_values FROM lake_transactions"""


LANDING_PROFILE_SQL = "\nUNION ALL\n".join([
    _profile_sql("user_id", sql_id("user_id")),
    _profile_sql("transaction_date", sql_instant("transaction_date")),
    _profile_sql("amount", sql_amount("amount")),
    _profile_sql("merchant", None),
    _profile_sql("session_id", sql_id("session_id")),
    _profile_sql("transaction_id", sql_id("transaction_id")),
])


EXPORT_ARCHIVE_DRIFT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(DISTINCT (user_id, transaction_id)) AS compared,
       count(DISTINCT (user_id, transaction_id)) FILTER (WHERE e.{c} IS DISTINCT FROM a.{c}) AS mismatched
FROM (SELECT DISTINCT {sql_id('user_id')} AS user_id, {sql_id('transaction_id')} AS transaction_id,
             {sql_instant('transaction_date')} AS transaction_date, {sql_amount('amount')} AS amount, merchant,
             {sql_id('session_id')} AS session_id
      FROM lake_transactions
      WHERE {sql_id('user_id')} IS NOT NULL AND {sql_id('transaction_id')} IS NOT NULL) e
JOIN (SELECT DISTINCT user_id, transaction_id, transaction_date, amount, merchant, session_id
      FROM archived_transactions) a USING (user_id, transaction_id)"""
    for c in DRIFT_COLUMNS
)
