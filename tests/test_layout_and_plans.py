"""File layouts, save modes, reruns, restarts and physical plans."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.conftest import as_multiset
from tierlake.plans import joins, kv, lifecycle, reads, tiers
from tierlake.plans.tables import HOT_TRANSACTION_COLUMNS, hot
from tierlake.sinks.files import csv_write, json_write, parquet_create
from tierlake.sources.files import csv_scan, json_scan
from tierlake.sources.store import file_store, quorum_read_level
from tierlake.sources.views import source_view
from tierlake.streaming import jobs as streams


def data_files(path: str, ext: str = "parquet") -> list[str]:
    return [f for f in glob.glob(f"{path}/**/*.{ext}", recursive=True) if "_spark_metadata" not in f]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_key_and_day_filters_reach_the_scan(spark, sf001):
    for df, needle in ((reads.key_filter(spark, sf001), "EqualTo(user_id,1)"),
                       (reads.day_filter(spark, sf001), "EqualTo(transaction_day")):
        assert needle in plan_text(df)


def test_hot_lake_join_filters_both_inputs_before_the_join(spark, sf001):
    df = joins.hot_lake_join(spark, sf001)
    plan = plan_text(df)
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    hot_scans = [line for line in scans if "user_transactions.parquet" in line]
    lake_scans = [line for line in scans if "lake_sessions.parquet" in line]
    assert hot_scans and all("EqualTo(user_id,1)" in line for line in hot_scans)
    # The lake id is text, so its filter runs right above the scan, below every join.
    assert lake_scans and plan.count("= 1)") >= len(lake_scans)
    assert all(r.user_id == 1 for r in df.select("user_id").collect())


def test_colocated_join_exchanges_no_rows(spark, sf001):
    df = joins.colocated_hot_join(spark, sf001)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in final and "Exchange" not in final


def test_top_n_plans_a_partial_group_limit(spark, sf001):
    plan = plan_text(tiers.latest_sessions_per_user(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_source_view_refuses_a_taken_name(spark, sf001):
    s = reads.scoped_session(spark)
    first = source_view(s, "user_transactions", file_store(sf001), "user_transactions")
    with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
        source_view(s, "user_transactions", file_store(sf001), "user_sessions")
    assert s.table("user_transactions").columns == first.columns


def test_single_file_and_append(spark, sf001, scratch):
    out = f"{scratch}/day"
    lifecycle.parquet_single_file(spark, sf001, out=out)
    assert len(data_files(out)) == 1
    rows = hot(spark, sf001, "user_transactions").where("transaction_day = DATE'2026-03-02'")
    from tierlake.sinks.files import parquet_single_file
    parquet_single_file(rows, out, mode="append")
    assert len(data_files(out)) == 2


def test_existing_path_is_refused_and_untouched(spark, sf001, scratch):
    out = f"{scratch}/copy"
    first = lifecycle.parquet_create(spark, sf001, out=out)
    n = first.count()
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        lifecycle.parquet_create(spark, sf001, out=out)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        joins.join_report(spark, sf001, out=out)
    assert spark.read.parquet(out).count() == n


def test_offload_partitioned_is_repeatable(spark, sf001, scratch):
    out = f"{scratch}/by_day"
    once = as_multiset(lifecycle.offload_partitioned(spark, sf001, out=out).collect())
    day_dirs = glob.glob(f"{out}/transaction_day=*")
    assert len(day_dirs) == 2 and all(len(data_files(d)) == 1 for d in day_dirs)
    txn = hot(spark, sf001, "user_transactions")
    lifecycle.offload_days_partitioned(txn, ["2026-03-21", "2030-01-01"], out)
    again = spark.read.schema(txn.select(*HOT_TRANSACTION_COLUMNS).schema).parquet(out).select(*HOT_TRANSACTION_COLUMNS)
    assert as_multiset(again.collect()) == once
    want = txn.where(F.col("transaction_day").isin("2026-03-20", "2026-03-21")).collect()
    assert once == as_multiset(want)


def test_offload_restart_resumes_without_loss_or_doubles(spark, sf001, scratch):
    txn = hot(spark, sf001, "user_transactions")
    out, ledger = f"{scratch}/lake", f"{scratch}/ledger"
    first = lifecycle.offload_pending_days(spark, txn, None, out, ledger, stop_after=3)
    rest = lifecycle.offload_pending_days(spark, txn, None, out, ledger)
    assert len(first) == 3 and not set(first) & set(rest)
    got = spark.read.schema(txn.schema).parquet(out).select(*txn.columns)
    assert as_multiset(got.collect()) == as_multiset(txn.collect())


def test_event_day_and_hour_layouts(spark, data_root, scratch):
    d = str(data_root / "sf0.001")
    days = lifecycle.events_offload_by_day(spark, d, out=f"{scratch}/days")
    assert all(len(data_files(p)) == 1 for p in glob.glob(f"{scratch}/days/event_day=*"))
    assert days.count() == spark.read.parquet(f"{d}/events.parquet").count()
    hours = lifecycle.events_hourly_compact(spark, d, out=f"{scratch}/hours")
    hour_dirs = glob.glob(f"{scratch}/hours/window_day=*/window_slot=*")
    assert hour_dirs and all(len(data_files(p)) == 1 for p in hour_dirs)
    bad = hours.where(
        (F.col("ts") < F.col("window_start")) | (F.col("ts") >= F.col("window_start") + F.expr("INTERVAL 1 HOUR"))
    )
    assert bad.count() == 0
    assert dict(hours.dtypes)["window_start"] == "timestamp_ntz"


def test_compaction_keeps_rows_without_a_time(spark, data_root, scratch):
    d = str(data_root / "odd")
    events = spark.read.parquet(f"{d}/events.parquet")
    out = lifecycle.events_hourly_compact(spark, d, out=f"{scratch}/hours")
    assert as_multiset(out.drop("window_start").collect()) == as_multiset(events.collect())
    assert out.where("ts IS NULL AND window_start IS NOT NULL").count() == 0


def test_time_window_compact_keeps_rows_and_windows(spark, sf001, scratch):
    out = f"{scratch}/hours"
    df = lifecycle.time_window_compact(spark, sf001, out=out)
    txn = hot(spark, sf001, "user_transactions")
    assert as_multiset(df.drop("window_start").collect()) == as_multiset(txn.collect())
    per_file = spark.read.parquet(out).groupBy(F.input_file_name()).agg(F.countDistinct("window_start").alias("w"))
    assert per_file.where("w > 1").count() == 0


def test_archive_completed_splits_the_input(spark, sf001, scratch):
    history = f"{scratch}/history"
    rest = lifecycle.archive_completed(spark, sf001, history=history)
    txn = hot(spark, sf001, "user_transactions")
    both = as_multiset(rest.collect()) + as_multiset(spark.read.parquet(history).collect())
    assert both == as_multiset(txn.collect())
    assert rest.where("status = 'completed'").count() == 0


def test_csv_and_json_round_trips(spark, sf001, scratch):
    lake_sessions = spark.read.parquet(f"{sf001}/lake_sessions.parquet")
    csv_write(lake_sessions, f"{scratch}/csv")
    assert as_multiset(csv_scan(spark, f"{scratch}/csv").collect()) == as_multiset(lake_sessions.collect())
    sessions = hot(spark, sf001, "user_sessions")
    json_write(sessions, f"{scratch}/json", single_file=True)
    assert len(data_files(f"{scratch}/json", "json")) == 1
    back = json_scan(spark, f"{scratch}/json", sessions.schema)
    assert as_multiset(back.collect()) == as_multiset(sessions.collect())


def test_schema_evolution(spark, sf001):
    merged = lifecycle.parquet_schema_merge(spark, sf001)
    assert merged.columns[-1] == "status" and merged.where("status IS NOT NULL").count() > 0
    widened = lifecycle.add_column(spark, sf001)
    assert widened.columns[-1] == "app_version"
    assert widened.where("app_version IS NOT NULL").count() > 0


def test_keyed_write_is_repeatable(spark, sf001):
    table = kv.keyed_table_write(spark, sf001)
    again = kv.apply_updates(table, hot(spark, sf001, "kv_updates"))
    assert as_multiset(again.collect()) == as_multiset(table.collect())
    assert table.groupBy("k").count().where("count > 1").count() == 0


def test_streams_survive_restarts(spark, sf001, scratch):
    # Split the update batch into files by write time, stream two files per
    # micro-batch, stop after the first run and restart from the checkpoint.
    updates = spark.read.parquet(f"{sf001}/kv_updates.parquet")
    src = f"{scratch}/updates"
    parquet_create(updates.repartitionByRange(6, "written_at"), src)
    work = f"{scratch}/kv"
    first = streams.start_kv_upsert(streams.stream_table(spark, src, updates.schema, max_files=2),
                                    f"{work}/changes", f"{work}/cp")
    first.processAllAvailable()
    first.stop()
    second = streams.start_kv_upsert(streams.stream_table(spark, src, updates.schema, max_files=2),
                                     f"{work}/changes", f"{work}/cp")
    streams.run_until_drained(second)
    final = streams.kv_table_with_changes(spark, hot(spark, sf001, "kv_store"), f"{work}/changes")
    assert as_multiset(final.collect()) == as_multiset(kv.keyed_table_write(spark, sf001).collect())
    compacted = streams.compact_kv_log(spark, hot(spark, sf001, "kv_store"), f"{work}/changes", f"{work}/v2")
    assert as_multiset(compacted.collect()) == as_multiset(final.collect())


def test_stream_offload_exactly_once(spark, sf001, scratch):
    txn = spark.read.parquet(f"{sf001}/user_transactions.parquet")
    src = f"{scratch}/txn"
    parquet_create(txn.repartition(4), src)
    out, cp = f"{scratch}/lake", f"{scratch}/cp"
    for _ in range(2):
        q = streams.start_offload_completed(streams.stream_table(spark, src, txn.schema, max_files=1), out, cp)
        streams.run_until_drained(q)
    got = spark.read.parquet(out).select(*txn.columns)
    assert as_multiset(got.collect()) == as_multiset(txn.where("status = 'completed'").collect())


def test_hourly_totals_match_the_rule(spark, sf001):
    got = {r.window_start: (r.transactions, r.amount) for r in streams.stream_hourly_totals(spark, sf001).collect()}
    txn = streams.on_time_rows(spark.read.parquet(f"{sf001}/user_transactions.parquet"))
    want = txn.groupBy("window").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("a")).collect()
    assert got == {r.window.start: (r.n, r.a or 0) for r in want}


def test_approximations_within_bounds(spark, sf001):
    approx = {r.transaction_day: r.users for r in tiers.approx_distinct_users_per_day(spark, sf001).collect()}
    rows = hot(spark, sf001, "user_transactions").select("transaction_day", "user_id").unionByName(
        spark.read.parquet(f"{sf001}/archived_transactions.parquet").select("transaction_day", "user_id"))
    exact = {r.transaction_day: r.c for r in rows.groupBy("transaction_day").agg(F.countDistinct("user_id").alias("c")).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
    q = tiers.approx_amount_quantiles(spark, sf001).collect()
    amounts = {}
    for r in hot(spark, sf001, "user_transactions").where("amount IS NOT NULL").collect():
        amounts.setdefault(r.transaction_day, []).append(float(r.amount))
    import math
    for r in q:
        vals = sorted(amounts[r.transaction_day])
        n = len(vals)
        assert r.n == n
        for qq, got in ((0.5, r.p50), (0.95, r.p95)):
            target = math.ceil(qq * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_remote_read_fails_when_unreachable(spark, scratch):
    with pytest.raises(AnalysisException):
        reads.remote_store(f"{scratch}/nowhere").table(spark, "compaction_history").collect()
    assert quorum_read_level(3, "QUORUM") == "QUORUM"
    assert quorum_read_level(3, "ONE") == "ALL"
    assert quorum_read_level(3, "ALL") == "ONE"


def test_shared_device_groups_cover_each_user_once(spark, sf001):
    groups = tiers.shared_device_groups(spark, sf001)
    assert groups.groupBy("user_id").count().where("count > 1").count() == 0
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("n"), F.max("group_size").alias("s"),
                                           F.min("user_id").alias("m"))
    assert sizes.where("n != s OR m != group_id").count() == 0


def test_work_root_is_the_checkpoint_folder(spark):
    from tierlake.session import new_path, work_root

    root = work_root(spark)
    assert root == spark.sparkContext.getCheckpointDir().rstrip("/")
    assert new_path(spark, "x").startswith(root) and not os.path.exists(new_path(spark, "x"))


def test_outer_joins_spread_rows_that_cannot_match(spark):
    from tierlake.operators.joins import key_join

    left = spark.createDataFrame([(1, None, i) for i in range(400)] + [(1, 5, -1)], "u long, s long, x long")
    right = spark.createDataFrame([(1, 5, "y"), (1, None, "z")], "u long, s long, y string")
    for how in ("left", "full", "right"):
        out = key_join(left, right, ["u", "s"], how)
        assert "__s" in plan_text(out) and out.columns == ["u", "s", "x", "y"]
        assert as_multiset(out.collect()) == as_multiset(left.join(right, ["u", "s"], how).collect())
    split = key_join(left, right, ["u", "s"], split_hot_keys=True)
    plan = plan_text(split)
    assert "FullOuter" not in plan and "LeftAnti" in plan and "LeftOuter" in plan
    assert as_multiset(split.collect()) == as_multiset(left.join(right, ["u", "s"], "full").collect())


def test_split_full_join_shuffles_each_side_once(spark, sf001):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        from tierlake.operators.joins import key_join

        df = key_join(hot(spark, sf001, "user_transactions"), hot(spark, sf001, "user_sessions"),
                      ["user_id", "session_id"], split_hot_keys=True)
        df.collect()
        final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    # Left rows, right rows (shared by both joins) and the left keys alone.
    shuffles = [line for line in final.splitlines() if "Exchange hashpartitioning" in line and "Reused" not in line]
    assert len(shuffles) == 3 and "ReusedExchange" in final


def test_hourly_totals_survive_a_restart(spark, sf001, scratch):
    txn = spark.read.parquet(f"{sf001}/user_transactions.parquet")
    src = f"{scratch}/txn"
    parquet_create(txn.repartitionByRange(5, "written_at"), src)
    out, cp = f"{scratch}/totals", f"{scratch}/cp"
    first = streams.start_hourly_totals(streams.stream_table(spark, src, txn.schema, max_files=1), out, cp)
    first.processAllAvailable()
    first.stop()
    second = streams.start_hourly_totals(streams.stream_table(spark, src, txn.schema, max_files=1), out, cp)
    streams.run_until_drained(second)
    got = {r.window_start: (r.transactions, r.amount) for r in streams.hourly_totals(spark, out).collect()}
    want = streams.on_time_rows(txn).groupBy("window").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("a"))
    assert got == {r.window.start: (r.n, r.a or 0) for r in want.collect()}


def test_day_reads_prune_partitions(spark, sf001, scratch):
    out = f"{scratch}/by_day"
    lifecycle.offload_partitioned(spark, sf001, out=out)
    one_day = spark.read.parquet(out).where(F.col("transaction_day") == F.lit("2026-03-21").cast("date"))
    plan = plan_text(one_day)
    assert "PartitionFilters: [isnotnull(transaction_day" in plan and "2026-03-21" in plan
    assert one_day.count() == hot(spark, sf001, "user_transactions").where("transaction_day = DATE'2026-03-21'").count()


def test_shared_device_groups_against_union_find(spark, data_root):
    d = str(data_root / "odd")
    from tierlake.functions.parse import text_id

    hot_use = spark.read.parquet(f"{d}/user_sessions.parquet").select("user_id", "mac_address")
    lake_use = spark.read.parquet(f"{d}/lake_sessions.parquet").select(text_id("user_id").alias("user_id"),
                                                                       "mac_address")
    pairs = {(r.user_id, r.mac_address) for r in hot_use.unionByName(lake_use).collect()
             if r.user_id is not None and r.mac_address is not None}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first_user = {}
    for user, mac in pairs:
        find(user)
        if mac in first_user:
            a, b = find(user), find(first_user[mac])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            first_user[mac] = user
    members = {}
    for user in parent:
        members.setdefault(find(user), []).append(user)
    want = {u: (min(m), len(m)) for m in members.values() for u in m}
    got = {r.user_id: (r.group_id, r.group_size) for r in tiers.shared_device_groups(spark, d).collect()}
    assert got == want


def test_schema_drift_states(spark, sf001):
    rows = {(r.pair, r.column_name): (r.hot_type, r.lake_type, r.state)
            for r in reads.schema_drift_check(spark, sf001).collect()}
    assert rows[("sessions", "user_id")] == ("bigint", "string", "type_differs")
    assert rows[("sessions", "app_version")] == ("string", None, "hot_only")
    assert rows[("sessions", "ip_address")] == ("string", "string", "same")
    assert rows[("transactions", "status")] == ("string", None, "hot_only")
    assert rows[("transactions", "amount")] == ("decimal(12,2)", "decimal(12,2)", "same")
    assert len([k for k in rows if k[0] == "sessions"]) == 9 and len([k for k in rows if k[0] == "transactions"]) == 10


def test_previews_are_rows_of_their_input(spark, data_root):
    d = str(data_root / "odd")
    for job, table in ((reads.preview, "lake_sessions"), (reads.access_check, "compaction_history")):
        source = as_multiset(spark.read.parquet(f"{d}/{table}.parquet").collect())
        shown = as_multiset(job(spark, d).collect())
        assert sum(shown.values()) == min(20, sum(source.values()))
        assert not shown - source


def test_filters_through_a_source_view_reach_the_scan(spark, sf001):
    s = reads.scoped_session(spark)
    source_view(s, "user_sessions", file_store(sf001), "user_sessions")
    df = s.sql("SELECT * FROM user_sessions WHERE user_id = 1")
    assert "PushedFilters: [IsNotNull(user_id), EqualTo(user_id,1)]" in plan_text(df)
    assert df.count() == hot(spark, sf001, "user_sessions").where("user_id = 1").count()


def test_key_lookup_on_a_bucketed_table_reads_one_bucket(spark, sf001, scratch):
    name = "sessions_by_user_for_lookup"
    hot(spark, sf001, "user_sessions").write.bucketBy(8, "user_id").option("path", f"{scratch}/t").saveAsTable(name)
    previous = spark.conf.get("spark.sql.sources.bucketing.autoBucketedScan.enabled")
    spark.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", "false")
    try:
        lookup = spark.table(name).where("user_id = 1")
        assert "SelectedBucketsCount: 1 out of 8" in plan_text(lookup)
        assert lookup.count() == hot(spark, sf001, "user_sessions").where("user_id = 1").count()
    finally:
        spark.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", previous)
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def test_offload_restart_replaces_a_half_written_day(spark, sf001, scratch):
    txn = hot(spark, sf001, "user_transactions")
    out, ledger = f"{scratch}/lake", f"{scratch}/ledger"
    done = lifecycle.offload_pending_days(spark, txn, None, out, ledger, stop_after=2)
    # A crash after writing part of the next day but before recording it.
    days = sorted(r[0] for r in txn.select("transaction_day").distinct().collect())
    half = days[len(done)]
    partial = txn.where(F.col("transaction_day") == F.lit(half)).limit(3).drop("transaction_day")
    partial.write.mode("append").parquet(f"{out}/transaction_day={half.isoformat()}")
    lifecycle.offload_pending_days(spark, txn, None, out, ledger)
    got = spark.read.schema(txn.schema).parquet(out).select(*txn.columns)
    assert as_multiset(got.collect()) == as_multiset(txn.collect())


def test_landed_files_are_sorted_by_user(spark, sf001, scratch):
    import pyarrow.parquet as pq

    from tierlake.plans.landing import classify_transactions, land
    from tierlake.plans.tables import LAKE_TRANSACTION_COLUMNS

    raw = spark.read.parquet(f"{sf001}/lake_transactions.parquet")
    land(classify_transactions(raw), LAKE_TRANSACTION_COLUMNS, f"{scratch}/typed", f"{scratch}/bad")
    files = data_files(f"{scratch}/typed")
    assert files
    for f in files:
        users = pq.read_table(f, columns=["user_id"]).column("user_id").to_pylist()
        assert users == sorted(users)


def test_compaction_takes_any_window_that_divides_a_day(spark, sf001, scratch):
    txn = hot(spark, sf001, "user_transactions")
    lifecycle.compact_by_window(txn, "transaction_date", f"{scratch}/q", "15 minutes")
    back = spark.read.parquet(f"{scratch}/q")
    assert back.count() == txn.count()
    off = back.where(
        (F.col("transaction_date") < F.col("window_start"))
        | (F.col("transaction_date") >= F.col("window_start") + F.expr("INTERVAL 15 MINUTES"))
        | (F.minute("window_start") % 15 != 0)
    )
    assert off.count() == 0
    per_file = back.groupBy(F.input_file_name()).agg(F.countDistinct("window_start").alias("w"))
    assert per_file.where("w > 1").count() == 0
    with pytest.raises(ValueError):
        lifecycle.window_seconds("7 hours")


def test_plain_day_offload_appends_a_repeated_day_twice(spark, sf001, scratch):
    txn = hot(spark, sf001, "user_transactions")
    out = f"{scratch}/days"
    lifecycle.offload_one_day(txn, "2026-03-20", out, "errorifexists")
    lifecycle.offload_one_day(txn, "2026-03-20", out, "append")
    day = txn.where("transaction_day = DATE'2026-03-20'")
    assert as_multiset(spark.read.parquet(out).collect()) == as_multiset(day.collect() + day.collect())


def test_offload_audit_shows_unrecorded_and_empty_days(spark, sf001, scratch):
    txn = hot(spark, sf001, "user_transactions")
    out, ledger = f"{scratch}/lake", f"{scratch}/ledger"
    done = lifecycle.offload_pending_days(spark, txn, None, out, ledger, stop_after=2)
    days = sorted(r[0] for r in txn.select("transaction_day").distinct().collect())
    half = days[len(done)]
    txn.where(F.col("transaction_day") == F.lit(half)).limit(2).drop("transaction_day").write.parquet(
        f"{out}/transaction_day={half.isoformat()}")
    audit = {r.transaction_day: (r.in_ledger, r.rows) for r in lifecycle.audit_offload(spark, out, ledger).collect()}
    assert audit[half] == (False, 2)
    assert all(audit[d][0] and audit[d][1] > 0 for d in done)


def test_offloaded_history_reads_as_one_dataset(spark, sf001, scratch):
    out = f"{scratch}/by_day"
    history = lifecycle.offload_partitioned(spark, sf001, out=out)
    plan = plan_text(history)
    assert plan.count("FileScan parquet") == 1 and "Union" not in plan


def test_source_view_carries_connection_settings(spark, sf001):
    s = reads.scoped_session(spark)
    remote = reads.remote_store(sf001, host="cluster2-node1", port=9042, consistency="QUORUM")
    view = source_view(s, "remote_sessions", remote, "user_sessions")
    assert view.count() == hot(spark, sf001, "user_sessions").count()
