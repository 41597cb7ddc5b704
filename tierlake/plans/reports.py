"""Reports for product and data teams: purchases by session, session lengths by release, merchant names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierlake.operators.asof import asof_join
from tierlake.operators.percentiles import exact_percentiles
from tierlake.plans.tables import TRANSACTION_KEYS, hot, lake
from tierlake.plans.tiers import TIER_UNION_TRANSACTIONS_SQL, UNIFIED_SESSIONS_SQL, session_starts, tier_union_transactions

MINUTE = 60_000_000  # in microseconds


def purchase_session_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each purchase made outside a session, with the last session that its user had started by then.

    Purchases and sessions come from both tiers, each once. Sessions started at the same instant: the larger id wins.
    """
    purchases = tier_union_transactions(spark, data_dir, ["transaction_date", "session_id"]).where(
        F.col("session_id").isNull()).select(*TRANSACTION_KEYS, "transaction_date")
    sessions = session_starts(spark, data_dir).where(F.col("session_start").isNotNull())
    return asof_join(purchases, sessions, ["user_id"], "transaction_date", "session_start", ties=["session_id"])


def session_duration_by_app_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per app version and UTC day, the closed hot sessions and their median and 95th percentile in seconds.

    A session that ends before it starts has a negative duration and counts. Percentiles are durations that occur.
    """
    start = F.unix_micros("session_start")
    sessions = hot(spark, data_dir, "user_sessions").select(
        "app_version", F.date_from_unix_date(F.floor(start / F.lit(1440 * MINUTE)).cast("int")).alias("session_day"),
        (F.unix_micros("session_end") - start).alias("duration"))
    found = exact_percentiles(sessions, ["app_version", "session_day"], "duration", {"p50": 50, "p95": 95},
                              width=MINUTE, count="sessions")
    return found.select("app_version", "session_day", "sessions", (F.col("p50") / 1_000_000).alias("p50_seconds"),
                        (F.col("p95") / 1_000_000).alias("p95_seconds"))


def merchant_spelling_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every merchant spelling in the text export and the archive, with the one name to use for its merchant.

    Spellings that differ only in case or in spaces at their ends name one merchant. Its most frequent spelling without
    those spaces is ``canonical`` (the lowest by code point, if several are). ``export_rows`` and ``archive_rows`` count
    the rows with exactly this spelling. Each step groups what the one before counted, so a merchant with a large share
    of the rows is a single row by then.
    """
    export = lake(spark, data_dir, "lake_transactions").select("merchant", F.lit(1).alias("e"), F.lit(0).alias("a"))
    archive = lake(spark, data_dir, "archived_transactions").select("merchant", F.lit(0).alias("e"), F.lit(1).alias("a"))
    spellings = export.unionByName(archive).where(F.col("merchant").isNotNull()).groupBy("merchant").agg(
        F.sum("e").alias("export_rows"), F.sum("a").alias("archive_rows")).withColumn("trimmed", F.trim("merchant"))
    spellings = spellings.withColumn("folded", F.lower("trimmed"))
    names = spellings.groupBy("folded", "trimmed").agg(F.sum(F.col("export_rows") + F.col("archive_rows")).alias("rows"))
    names = names.groupBy("folded").agg(F.min(F.struct((-F.col("rows")).alias("fewer"), "trimmed")).alias("best"))
    return spellings.join(names, "folded").select(
        "merchant", F.col("best.trimmed").alias("canonical"), "export_rows", "archive_rows")


def weekly_user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the users who first started a session in a given week, how many started one in each later week.

    Weeks begin on Monday, UTC; sessions come from both tiers. A user's many sessions become one row per week before the
    user's first week is sought, so a heavy user weighs no more than the weeks in the data.
    """
    days = F.floor(F.unix_micros("session_start") / F.lit(1440 * MINUTE))
    # Day 0, 1 January 1970, was a Thursday.
    weeks = session_starts(spark, data_dir).where(F.col("session_start").isNotNull()).select(
        "user_id", F.floor((days + 3) / 7).alias("week")).distinct()
    weeks = weeks.withColumn("cohort", F.min("week").over(Window.partitionBy("user_id")))
    active = weeks.groupBy("cohort", "week").agg(F.count(F.lit(1)).alias("active_users"))
    # One row per pair of weeks from here on.
    whole = F.max(F.when(F.col("week") == F.col("cohort"), F.col("active_users"))).over(Window.partitionBy("cohort"))
    return active.select(F.date_from_unix_date((F.col("cohort") * 7 - 3).cast("int")).alias("cohort_week"),
                         (F.col("week") - F.col("cohort")).cast("int").alias("weeks_later"), "active_users",
                         whole.alias("cohort_users"))


# Result SQL: plain-SQL statements of what the jobs above return, over the tables registered under their own names.

PURCHASE_SESSION_ATTRIBUTION_SQL = f"""
WITH p AS (SELECT user_id, transaction_id, transaction_date FROM ({TIER_UNION_TRANSACTIONS_SQL}) WHERE session_id IS NULL),
s AS (SELECT * FROM ({UNIFIED_SESSIONS_SQL}) WHERE session_start IS NOT NULL)
SELECT p.user_id, p.transaction_id, p.transaction_date,
       max((s.session_start, s.session_id))[2] AS session_id, max(s.session_start) AS session_start
FROM p LEFT JOIN s ON s.user_id = p.user_id AND s.session_start <= p.transaction_date
GROUP BY p.user_id, p.transaction_id, p.transaction_date
"""

SESSION_DURATION_BY_APP_VERSION_SQL = """
WITH d AS (SELECT app_version, CAST(timezone('UTC', session_start) AS DATE) AS session_day,
                  (epoch_us(session_end) - epoch_us(session_start)) / 1000000 AS seconds
           FROM user_sessions WHERE session_start IS NOT NULL AND session_end IS NOT NULL)
SELECT app_version, session_day, count(*) AS sessions, quantile_disc(seconds, 0.5) AS p50_seconds,
       quantile_disc(seconds, 0.95) AS p95_seconds
FROM d GROUP BY app_version, session_day
"""

MERCHANT_SPELLING_MAP_SQL = """
WITH s AS (SELECT merchant, trim(merchant) AS trimmed, lower(trim(merchant)) AS folded, sum(e) AS export_rows, sum(a) AS archive_rows
           FROM (SELECT merchant, 1 AS e, 0 AS a FROM lake_transactions
                 UNION ALL SELECT merchant, 0, 1 FROM archived_transactions)
           WHERE merchant IS NOT NULL GROUP BY merchant),
t AS (SELECT folded, trimmed, row_number() OVER (PARTITION BY folded ORDER BY sum(export_rows + archive_rows) DESC, trimmed) AS place
      FROM s GROUP BY folded, trimmed)
SELECT s.merchant, t.trimmed AS canonical, s.export_rows, s.archive_rows FROM s JOIN t ON s.folded = t.folded AND t.place = 1
"""

WEEKLY_USER_RETENTION_SQL = f"""
WITH w AS (SELECT DISTINCT user_id, CAST(date_trunc('week', timezone('UTC', session_start)) AS DATE) AS week
           FROM ({UNIFIED_SESSIONS_SQL}) WHERE session_start IS NOT NULL),
c AS (SELECT user_id, min(week) AS cohort_week FROM w GROUP BY user_id),
n AS (SELECT cohort_week, count(*) AS cohort_users FROM c GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) / 7 AS INTEGER) AS weeks_later, count(*) AS active_users, any_value(cohort_users) AS cohort_users
FROM w JOIN c USING (user_id) JOIN n USING (cohort_week) GROUP BY cohort_week, week
"""
