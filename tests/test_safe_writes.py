"""Jobs that rewrite stored data keep it whole, and read tables however they are stored."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tierlake.functions.parse import text_amount, text_id
from tierlake.operators.joins import key_join
from tierlake.operators.upsert import settle_batch, upsert_into, write_keyed_table
from tierlake.plans import kv, landing, lifecycle, reads
from tierlake.plans.tables import ARCHIVE_COLUMNS, hot
from tierlake.streaming import jobs


@pytest.mark.parametrize("job", [jobs.stream_offload_completed, jobs.stream_kv_upsert, jobs.stream_hourly_totals])
def test_streams_read_a_file_and_a_folder_alike(spark, data_root, scratch, job):
    source = str(data_root / "sf0.001")
    for table in ("user_transactions", "kv_store", "kv_updates"):
        spark.read.parquet(f"{source}/{table}.parquet").repartition(3).write.parquet(f"{scratch}/{table}.parquet")
    rows = [sorted(map(str, job(spark, folder).collect())) for folder in (source, scratch)]
    assert rows[0] and rows[0] == rows[1]


def test_streams_over_empty_tables(spark, data_root, scratch):
    for table in ("user_transactions", "kv_store", "kv_updates"):
        spark.read.parquet(f"{data_root}/sf0.001/{table}.parquet").limit(0).write.parquet(f"{scratch}/{table}.parquet")
    for job in (jobs.stream_offload_completed, jobs.stream_kv_upsert, jobs.stream_hourly_totals, kv.keyed_table_write):
        assert job(spark, scratch).collect() == []


def _archive(spark, data_root, rows):
    schema = hot(spark, f"{data_root}/sf0.001", "user_transactions").select(*ARCHIVE_COLUMNS).schema
    at = lambda day, hour=0: dt.datetime(2026, 3, day, hour)
    return spark.createDataFrame(
        [(user, 1, dt.date(2026, 3, day), at(day), None, None, merchant, at(day, hour), None)
         for user, day, hour, merchant in rows], schema)


def test_late_merge_settles_copies_on_two_days(spark, data_root, scratch):
    lake = f"{scratch}/lake"
    # User 1 has copies on two days, user 2's hot copy moved from day 3 to day 1, user 3 stays as it is.
    _archive(spark, data_root, [(1, 1, 1, "old"), (1, 2, 2, "new"), (2, 3, 1, "old"), (3, 1, 1, "kept")]).write.partitionBy(
        "transaction_day").parquet(lake)
    lifecycle.merge_late_rows(spark, lake, _archive(spark, data_root, [(2, 1, 5, "moved")]))
    left = spark.read.parquet(lake).select("user_id", F.dayofmonth("transaction_day"), "merchant")
    assert sorted(map(tuple, left.collect())) == [(1, 2, "new"), (2, 1, "moved"), (3, 1, "kept")]


def test_late_merge_into_an_empty_lake(spark, data_root, scratch):
    lake = f"{scratch}/lake"
    _archive(spark, data_root, []).write.partitionBy("transaction_day").parquet(lake)
    assert lifecycle.merge_late_rows(spark, lake, _archive(spark, data_root, [(1, 1, 1, "x")])) == []


def test_upsert_uses_the_buckets_the_table_was_written_with(spark, scratch):
    path = f"{scratch}/table"
    table = spark.range(50).select(F.col("id").alias("k"), F.lit("old").alias("v"))
    write_keyed_table(table, path, ["k"], 16)
    for partitions in ("3", "8"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        upsert_into(spark, path, settle_batch(table.withColumn("v", F.lit(partitions)), ["k"], ["v"]), ["k"])
    stored = spark.read.parquet(path)
    assert stored.count() == 50 and stored.where("v = '8'").count() == 50


def test_no_pending_day_is_an_empty_offload(spark, scratch, data_root):
    rows = hot(spark, f"{data_root}/sf0.001", "user_transactions")
    out = f"{scratch}/out"
    assert lifecycle.offload_pending_days(spark, rows, dt.date(2030, 1, 1), out, f"{out}_ledger") == []
    assert lifecycle.read_partitioned(spark, out, rows.schema, rows.columns).count() == 0
    assert lifecycle.audit_offload(spark, out, f"{out}_ledger").count() == 0


def test_text_ending_in_a_line_break_is_junk(spark):
    df = spark.createDataFrame([("12\n",), ("1.5\n",), (" 12 ",)], "t string")
    assert [tuple(r) for r in df.select(text_id("t"), text_amount("t").cast("double")).collect()] == [
        (None, None), (None, None), (12, 12.0)]


def test_a_taken_view_name_is_refused_and_left_alone(spark, data_root):
    folder = str(data_root / "sf0.001")
    spark.range(3).createTempView("user_transactions")
    try:
        with pytest.raises(AnalysisException):
            reads.source_view(spark, folder)
        assert spark.table("user_transactions").count() == 3
    finally:
        spark.catalog.dropTempView("user_transactions")
    assert reads.source_view(spark, folder).count() == reads.source_view(spark, folder).count() > 0


def test_outer_join_carries_map_columns(spark):
    left = spark.sql("SELECT * FROM VALUES (1, map('a', 1)), (CAST(NULL AS INT), map('b', 2)) AS t(k, m)")
    assert key_join(left, spark.sql("SELECT 1 AS k, 'x' AS v"), ["k"]).count() == 2


def test_drift_counts_a_transaction_once(spark, data_root, scratch):
    _archive(spark, data_root, [(1, 10, 0, "old"), (1, 10, 5, "new"), (2, 11, 0, "same")]).write.parquet(
        f"{scratch}/archived_transactions.parquet")
    spark.createDataFrame(
        [("1", "2026-03-10T00:00:00.000+0000", None, "new", None, "1"),
         ("2", "2026-03-11T00:00:00.000+0000", None, "same", None, "1")],
        "user_id string, transaction_date string, amount string, merchant string, session_id string, transaction_id string",
    ).write.parquet(f"{scratch}/lake_transactions.parquet")
    found = {r["column_name"]: (r["compared"], r["mismatched"])
             for r in landing.export_archive_drift(spark, scratch).collect()}
    assert found == {"transaction_date": (2, 0), "amount": (2, 0), "merchant": (2, 1), "session_id": (2, 0)}
