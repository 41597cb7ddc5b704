"""Jobs that rewrite stored tables can be stopped anywhere and repeated. All rows are made up."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tierlake.operators.upsert import upsert_into, write_keyed_table
from tierlake.plans import lifecycle, retention
from tierlake.plans.tables import ARCHIVE_COLUMNS, HOT_TRANSACTION_COLUMNS, TRANSACTION_KEYS, hot
from tierlake.sinks import replace
from tierlake.sinks.store import upsert_rows, writable_store
from tierlake.sources.store import Store, file_store


class Stopped(Exception):
    pass


@pytest.fixture()
def stop_while_replacing(monkeypatch):
    """The next replacement removes nothing and writes a part only, as a run that is killed there."""
    whole = replace._replace

    def part(spark, path, staged, column, replaced, emptied):
        if len(replaced) > 1:
            whole(spark, path, staged, column, replaced[:1], [e for e in emptied if e == replaced[0]])
        raise Stopped

    monkeypatch.setattr(replace, "_replace", part)
    return lambda: monkeypatch.setattr(replace, "_replace", whole)


def transactions(spark, data_root, rows):
    """Rows of (user, transaction, day of March, merchant, status, ttl)."""
    schema = hot(spark, f"{data_root}/sf0.001", "user_transactions").select(*HOT_TRANSACTION_COLUMNS).schema
    return spark.createDataFrame(
        [(u, t, dt.date(2026, 3, d), dt.datetime(2026, 3, d), None, None, m, s, dt.datetime(2026, 3, d), ttl)
         for u, t, d, m, s, ttl in rows], schema)


def test_a_stopped_merge_is_finished_from_its_staged_rows(spark, data_root, scratch, stop_while_replacing):
    lake = f"{scratch}/lake"
    old = transactions(spark, data_root, [(1, 1, 1, "old", None, None), (2, 2, 2, "old", None, None), (3, 3, 3, "purged", None, None)])
    old.select(*ARCHIVE_COLUMNS).write.partitionBy("transaction_day").parquet(lake)
    late = transactions(spark, data_root, [(1, 1, 1, "new", None, None), (2, 2, 2, "new", None, None)])
    with pytest.raises(Stopped):
        lifecycle.merge_late_rows(spark, lake, late)
    stop_while_replacing()
    # The hot rows are gone by the time the merge runs again.
    assert lifecycle.merge_late_rows(spark, lake, late.limit(0)) == []
    assert {(r.user_id, r.merchant) for r in spark.read.parquet(lake).collect()} == {(1, "new"), (2, "new"), (3, "purged")}
    assert replace.finish_replacements(spark, lake) == 0


def test_a_stopped_upsert_is_finished(spark, scratch, stop_while_replacing):
    path = f"{scratch}/table"
    table = spark.range(40).select(F.col("id").alias("k"), F.lit("old").alias("v"))
    write_keyed_table(table, path, ["k"], 4)
    with pytest.raises(Stopped):
        upsert_into(spark, path, table.withColumn("v", F.lit("new")), ["k"])
    stop_while_replacing()
    upsert_into(spark, path, table.where("k = 0"), ["k"])
    assert Counter(r.v for r in spark.read.parquet(path).collect()) == {"new": 39, "old": 1}


def test_only_rows_with_an_equal_copy_expire(spark, data_root, scratch):
    rows = [(1, 1, 1, "same", "completed", None), (1, 2, 1, None, "completed", None), (1, 3, 1, "differs", "completed", None),
            (1, 4, 1, "missing", "completed", None), (1, 5, 1, "open", "pending", None), (1, 6, 1, "expires", "completed", 9),
            (1, 7, 1, "no status", None, None)]
    transactions(spark, data_root, rows).write.parquet(f"{scratch}/user_transactions.parquet")
    archive = transactions(spark, data_root, [(u, t, d, "other" if t == 3 else m, s, ttl) for u, t, d, m, s, ttl in rows if t != 4])
    archive = archive.select(*ARCHIVE_COLUMNS).union(archive.select(*ARCHIVE_COLUMNS))
    export = file_store(scratch)
    store = writable_store(spark, export, "user_transactions", TRANSACTION_KEYS)
    assert store.root != scratch and writable_store(spark, store, "user_transactions", TRANSACTION_KEYS) is store
    for written in ("2026-04-01T00:00:00Z", "2026-05-01T00:00:00Z"):
        retention.expire_archived(spark, store, archive, written, 60)
        got = store.table(spark, "user_transactions").select("transaction_id", "ttl_seconds", F.month("written_at")).collect()
        assert sorted(map(tuple, got)) == [(1, 60, 4), (2, 60, 4), (3, None, 3), (4, None, 3), (5, None, 3), (6, 9, 3), (7, None, 3)]
    assert export.table(spark, "user_transactions").where("ttl_seconds = 60").count() == 0


def test_a_connector_gets_the_time_to_live_and_consistency_of_one_write(spark, monkeypatch):
    written = []
    monkeypatch.setattr(Store, "append", lambda self, df, table, **more: written.append((self.options, table, more)))
    store = Store(format="connector", keyspace="shop").with_connection(host="db.invalid")
    upsert_rows(spark, store, "t", spark.range(1), ["id"], ttl_seconds=60, consistency="quorum")
    (options, table, more), = written
    assert (table, more) == ("t", {"ttl_seconds": 60})
    assert options["spark.cassandra.output.consistency.level"] == "QUORUM" and len(store.options) == 1


def test_an_erasure_stopped_between_tables_can_be_repeated(spark, data_root, scratch, stop_while_replacing):
    ids = {"user_transactions": [1, 1, 2], "user_sessions": [2], "archived_transactions": [1],
           "lake_sessions": ["001", " 1 ", "1", "x", None, "11"], "lake_transactions": ["1e0", "2", "1"]}
    for table, users in ids.items():
        kind = "string" if table.startswith("lake_") else "long"
        frame = spark.createDataFrame([(u, i) for i, u in enumerate(users)], f"user_id {kind}, other int")
        retention.lay_out_by_user(frame, f"{scratch}/{table}", 3)
    with pytest.raises(Stopped):
        retention.erase_user(spark, scratch, 1)
    stop_while_replacing()
    report = {r.table_name: tuple(r)[1:] for r in retention.erase_user(spark, scratch, 1).collect()}
    # The first table's rewrite was staged when the run stopped, so it is finished before rows are counted.
    assert report == {"user_transactions": (1, 0, 1, 0), "user_sessions": (1, 0, 1, 0), "archived_transactions": (1, 1, 0, 0),
                      "lake_sessions": (6, 3, 3, 2), "lake_transactions": (3, 1, 2, 1)}
    assert all(r.erased == 0 for r in retention.erase_user(spark, scratch, 1).collect())
    assert {r.user_id for r in spark.read.parquet(f"{scratch}/lake_sessions").collect()} == {"x", None, "11"}


def test_backfill_twice_adds_once(spark, data_root, scratch):
    archive = f"{scratch}/archive"
    transactions(spark, data_root, [(1, 1, 1, "kept", None, None)]).select(*ARCHIVE_COLUMNS).write.parquet(archive)
    files = {p: p.stat().st_mtime_ns for p in Path(archive).glob("part-*")}
    at = "2026-02-0{}T23:59:59.000+0000".format
    export = spark.createDataFrame(
        [("1", at(1), "1", "ignored", None, "1"), ("2", at(1), "1", "older", "5", "2"), ("02", at(2), "2", "a", None, "2"),
         ("2", at(2), "2", "b", None, "2"), ("2", at(2), "2", "b", None, "2"), ("x", at(2), "2", "junk", None, "3")],
        "user_id string, transaction_date string, amount string, merchant string, session_id string, transaction_id string")
    added = retention.backfill_archive(spark, export, archive, f"{scratch}/junk").collect()
    assert [(r.user_id, r.transaction_id, r.transaction_day, r.merchant, r.written_at) for r in added] == [
        (2, 2, dt.date(2026, 2, 2), "b", None)]
    assert retention.backfill_archive(spark, export, archive, f"{scratch}/junk-again").count() == 0
    assert spark.read.parquet(archive).count() == 2 and spark.read.parquet(f"{scratch}/junk").count() == 1
    assert all(p.stat().st_mtime_ns == at for p, at in files.items())
