"""Each job against the plain-SQL statement of its result, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, duckdb_rows
from tierlake.plans import joins, kv, landing, lifecycle, reads, reports, retention, tiers

from tierlake.streaming import jobs as streams

CASES = [
    ("keyed_table_scan", reads.keyed_table_scan, reads.KEYED_TABLE_SCAN_SQL),
    ("hot_table_sql_read", reads.hot_table_sql_read, reads.HOT_TABLE_SQL_READ_SQL),
    ("source_view", reads.source_view, reads.SOURCE_VIEW_SQL),
    ("dataframe_view", reads.dataframe_view, reads.DATAFRAME_VIEW_SQL),
    ("parquet_scan", reads.parquet_scan, reads.PARQUET_SCAN_SQL),
    ("remote_table_scan", reads.remote_table_scan, reads.REMOTE_TABLE_SCAN_SQL),
    ("consistent_remote_read", reads.consistent_remote_read, reads.CONSISTENT_REMOTE_READ_SQL),
    ("union_strict", joins.union_strict, joins.UNION_STRICT_SQL),
    ("schema_merge_join", joins.schema_merge_join, joins.SCHEMA_MERGE_JOIN_SQL),
    ("parquet_create", lifecycle.parquet_create, lifecycle.PARQUET_CREATE_SQL),
    ("parquet_append", lifecycle.parquet_append, lifecycle.PARQUET_APPEND_SQL),
    ("parquet_single_file", lifecycle.parquet_single_file, lifecycle.PARQUET_SINGLE_FILE_SQL),
    ("offload_day", lifecycle.offload_day, lifecycle.OFFLOAD_DAY_SQL),
    ("offload_partitioned", lifecycle.offload_partitioned, lifecycle.OFFLOAD_PARTITIONED_SQL),
    ("json_write", lifecycle.json_write, lifecycle.JSON_COPY_SQL),
    ("json_single_file", lifecycle.json_single_file, lifecycle.JSON_COPY_SQL),
    ("time_window_compact", lifecycle.time_window_compact, lifecycle.TIME_WINDOW_COMPACT_SQL),
    ("events_hourly_compact", lifecycle.events_hourly_compact, lifecycle.EVENTS_HOURLY_COMPACT_SQL),
    ("events_offload_by_day", lifecycle.events_offload_by_day, lifecycle.EVENTS_OFFLOAD_BY_DAY_SQL),
    ("parquet_schema_merge", lifecycle.parquet_schema_merge, lifecycle.PARQUET_SCHEMA_MERGE_SQL),
    ("add_column", lifecycle.add_column, lifecycle.ADD_COLUMN_SQL),
    ("stream_offload_completed", streams.stream_offload_completed, streams.STREAM_OFFLOAD_COMPLETED_SQL),
    ("stream_hourly_totals", streams.stream_hourly_totals, streams.STREAM_HOURLY_TOTALS_SQL),
    ("stream_kv_upsert", streams.stream_kv_upsert, kv.KEYED_TABLE_WRITE_SQL),
    ("key_filter", reads.key_filter, reads.KEY_FILTER_SQL),
    ("day_filter", reads.day_filter, reads.DAY_FILTER_SQL),
    ("key_limit", reads.key_limit, reads.KEY_LIMIT_SQL),
    ("coerced_filter", reads.coerced_filter, reads.COERCED_FILTER_SQL),
    ("lake_user_lookup", reads.lake_user_lookup, reads.LAKE_USER_LOOKUP_RESULT_SQL),
    ("hot_hot_join", joins.hot_hot_join, joins.HOT_HOT_JOIN_SQL),
    ("colocated_hot_join", joins.colocated_hot_join, joins.HOT_HOT_JOIN_SQL),
    ("cross_cluster_join", joins.cross_cluster_join, joins.HOT_HOT_JOIN_SQL),
    ("lake_lake_join", joins.lake_lake_join, joins.LAKE_LAKE_JOIN_SQL),
    ("join_report", joins.join_report, joins.LAKE_LAKE_JOIN_SQL),
    ("hot_lake_join", joins.hot_lake_join, joins.HOT_LAKE_JOIN_SQL),
    ("typed_transaction_landing", landing.typed_transaction_landing, landing.TYPED_TRANSACTION_LANDING_SQL),
    ("landing_quarantine", landing.landing_quarantine, landing.LANDING_QUARANTINE_SQL),
    ("typed_session_landing", landing.typed_session_landing, landing.TYPED_SESSION_LANDING_SQL),
    ("landing_profile", landing.landing_profile, landing.LANDING_PROFILE_SQL),
    ("ttl_expire", lifecycle.ttl_expire, lifecycle.TTL_EXPIRE_SQL),
    ("ttl_expire_columns", lifecycle.ttl_expire_columns, lifecycle.TTL_EXPIRE_COLUMNS_SQL),
    ("expiring_unarchived", lifecycle.expiring_unarchived, lifecycle.EXPIRING_UNARCHIVED_SQL),
    ("late_row_merge", lifecycle.late_row_merge, lifecycle.LATE_ROW_MERGE_SQL),
    ("archive_completed", lifecycle.archive_completed, lifecycle.ARCHIVE_COMPLETED_SQL),
    ("offload_restart", lifecycle.offload_restart, lifecycle.OFFLOAD_RESTART_SQL),
    ("offload_backlog", lifecycle.offload_backlog, lifecycle.OFFLOAD_BACKLOG_SQL),
    ("offload_audit", lifecycle.offload_audit, lifecycle.OFFLOAD_AUDIT_SQL),
    ("export_archive_drift", landing.export_archive_drift, landing.EXPORT_ARCHIVE_DRIFT_SQL),
    ("tier_union_transactions", tiers.tier_union_transactions, tiers.TIER_UNION_TRANSACTIONS_SQL),
    ("daily_tier_totals", tiers.daily_tier_totals, tiers.DAILY_TIER_TOTALS_SQL),
    ("session_totals", tiers.session_totals, tiers.SESSION_TOTALS_SQL),
    ("lake_dedupe", tiers.lake_dedupe, tiers.LAKE_DEDUPE_SQL),
    ("tier_reconcile", tiers.tier_reconcile, tiers.TIER_RECONCILE_SQL),
    ("compaction_summary", tiers.compaction_summary, tiers.COMPACTION_SUMMARY_SQL),
    ("device_sharing_report", tiers.device_sharing_report, tiers.DEVICE_SHARING_REPORT_SQL),
    ("latest_sessions_per_user", tiers.latest_sessions_per_user, tiers.LATEST_SESSIONS_PER_USER_SQL),
    ("session_enrichment", tiers.session_enrichment, tiers.SESSION_ENRICHMENT_SQL),
    ("orphan_transactions", tiers.orphan_transactions, tiers.ORPHAN_TRANSACTIONS_SQL),
    ("tier_union", tiers.tier_union, tiers.TIER_UNION_SQL),
    ("user_timeline", tiers.user_timeline, tiers.USER_TIMELINE_SQL),
    ("upsert_batch_settle", kv.upsert_batch_settle, kv.UPSERT_BATCH_SETTLE_SQL),
    ("keyed_table_write", kv.keyed_table_write, kv.KEYED_TABLE_WRITE_SQL),
    ("kv_state_as_of", kv.kv_state_as_of, kv.KV_STATE_AS_OF_SQL),
    ("purchase_session_attribution", reports.purchase_session_attribution, reports.PURCHASE_SESSION_ATTRIBUTION_SQL),
    ("session_duration_by_app_version", reports.session_duration_by_app_version,
     reports.SESSION_DURATION_BY_APP_VERSION_SQL),
    ("merchant_spelling_map", reports.merchant_spelling_map, reports.MERCHANT_SPELLING_MAP_SQL),
    ("expire_archived_rows", retention.expire_archived_rows, retention.EXPIRE_ARCHIVED_ROWS_SQL),
    ("user_erasure", retention.user_erasure, retention.USER_ERASURE_SQL),
    ("stream_hourly_totals_watermarked", streams.stream_hourly_totals_watermarked,
     streams.STREAM_HOURLY_TOTALS_WATERMARKED_SQL),
    ("stream_record_purchases", streams.stream_record_purchases, streams.STREAM_RECORD_PURCHASES_SQL),
    ("restore_purged_transactions", retention.restore_purged_transactions, retention.RESTORE_PURGED_TRANSACTIONS_SQL),
    ("weekly_user_retention", reports.weekly_user_retention, reports.WEEKLY_USER_RETENTION_SQL),
    ("export_backfill", retention.export_backfill, retention.EXPORT_BACKFILL_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_result_sql(spark, data_root, name, job, sql, folder):
    data_dir = str(data_root / folder)
    assert_same_rows(job(spark, data_dir), duckdb_rows(data_dir, sql))


@pytest.mark.parametrize("name,job,sql", [c for c in CASES if c[0] in (
    "time_window_compact", "stream_hourly_totals", "expiring_unarchived", "kv_state_as_of",
    "typed_transaction_landing", "add_column", "user_timeline")], ids=lambda v: v if isinstance(v, str) else "")
def test_results_do_not_depend_on_the_session_time_zone(spark, data_root, name, job, sql):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        data_dir = str(data_root / "sf0.01")
        assert_same_rows(job(spark, data_dir), duckdb_rows(data_dir, sql))
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
